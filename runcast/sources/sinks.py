"""Sinks: durable tables and wide files for downstream tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame reading it
    back; the read-back has no lineage to the inputs."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def single_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``df`` reduced to ``keys`` and ``value``. Fails if rows repeat a key,
    for neither of their values could be chosen over the other."""
    repeated = F.raise_error(F.concat_ws(" ", F.lit("more than one row for"), *[F.col(f"`{k}`").cast("string") for k in keys]))
    once = df.groupBy(*keys).agg(F.count("*").alias("_rows"), F.first(value).alias(value))
    return once.select(*keys, F.when(F.col("_rows") == 1, F.col(value)).otherwise(repeated).alias(value))


def pivot_wide(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    value: str,
    keys: Sequence,
    fill=None,
    prefix: str = "",
) -> DataFrame:
    """Long ``(ids, key, value)`` to one column per key value.

    ``keys`` is the explicit column list (for example the class list), so
    the output schema never depends on which values happen to occur and
    Spark does not need an extra pass to discover them.  Fails if rows
    repeat an ``(ids, key)``.
    """
    wide = single_values(df, [*ids, key], value).groupBy(*ids).pivot(key, list(keys)).agg(F.first(value))
    wide = wide.select(*ids, *[F.col(f"`{k}`").alias(f"{prefix}{k}") for k in keys])
    if fill is not None:
        wide = wide.fillna(fill, subset=[f"{prefix}{k}" for k in keys])
    return wide


def write_wide_csv(
    df: DataFrame,
    path: str,
    ids: Sequence[str],
    key: str,
    value: str,
    keys: Sequence,
    fill=None,
) -> None:
    """Write a wide CSV file (header, ``NA`` for missing) from a long table."""
    wide = pivot_wide(df, ids, key, value, keys, fill=fill)
    wide.write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(path)
