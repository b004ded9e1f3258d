"""Scan a folder tree of CSV run files into run lines with their file path
and 1-based line number, ready for the panel ingest.

Files need not agree on their columns: each line is read as text and its values
are bound to the names in its own file's header. Line numbers are recovered
without sorting whole files: rows of one file split arrive in order inside one
task, so a row's position in its split is its ``monotonically_increasing_id``
minus the split's smallest id, and the split's offset in its file is the row
count of the file's earlier splits (a small table, one row per split).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A value after its comma: quoted parts, which may hold commas, and others.
VALUE = r',((?:"[^"]*+"|[^,"]++|")*+)'


def _values(line: Column) -> Column:
    """The values of a CSV line, without the quotes around them."""
    bare = lambda x: F.when(x.rlike(r'(?s)^".*"$'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(VALUE), F.lit(1)), bare)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def read_run_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    exclude: Sequence[str] = (),
    pattern: str = "*.csv",
    max_lines: int | None = None,
    with_header: bool = False,
) -> DataFrame:
    """Rows of every matching CSV file under ``paths`` (searched
    recursively): ``file_path``, ``line_no`` and the schema's columns, and if
    ``with_header`` the names in the file's own ``header`` (an array).

    ``exclude`` lists file names left out of the scan (runs recorded
    differently, read on their own); ``max_lines`` keeps the first lines of
    each file. ``NA``, a column that the file lacks and text that does not
    parse under the declared type become null; declare a column as string to
    keep it raw. A value may not hold a line break.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    df = reader.text(list(paths) if not isinstance(paths, str) else paths).where("value != ''")
    df = df.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    if exclude:
        df = df.where(~F.element_at(F.split("file_path", "/"), -1).isin(list(exclude)))
    blocks = df.groupBy("file_path", "block").agg(
        F.count("*").alias("n"), F.min("row_id").alias("first_id"), F.min_by("value", "row_id").alias("first_line")
    )
    in_file = Window.partitionBy("file_path").orderBy("block")
    earlier = F.coalesce(F.sum("n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("file_path", "block", "first_id", earlier.alias("offset"), _values(F.first("first_line").over(in_file)).alias("header"))
    # The header is line 0.
    line_no = F.col("offset") + F.col("row_id") - F.col("first_id")
    lines = df.join(blocks, ["file_path", "block"]).withColumn("line_no", line_no.cast("long")).where("line_no > 0")
    if max_lines is not None:
        lines = lines.where(F.col("line_no") <= max_lines)
    lines = lines.select("file_path", "line_no", "header", _values(F.col("value")).alias("values"))

    def named(field: T.StructField) -> Column:
        text = F.get("values", F.array_position("header", F.lit(field.name)).cast("int") - 1)
        return F.nullif(text, F.lit("NA")).try_cast(field.dataType).alias(field.name)

    return lines.select("file_path", "line_no", *["header"] * with_header, *map(named, schema.fields))
