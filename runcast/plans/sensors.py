"""Sensor-state runs: from raw run lines to a clean panel, column profiles,
step distances and label summaries.

A *run file* is one unit's recording, one line per second, stored under a
``train/`` or ``test/`` folder and named after the unit.  The *panel* keeps
the first 60 lines of every file as one row per ``(type, unit, time)``.
Every panel group is therefore bounded at 60 rows, whatever the size of the
raw file, which is what lets per-unit windows below run without salting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runcast.functions import nan_to_null, plain_decimal, role_from_path, unit_from_path
from runcast.session import run_folder, small_values
from runcast.sources.runfiles import read_run_files
from runcast.sources.sinks import write_table
from runcast.sources.tables import SCHEMAS, SENSOR_NAMES, TEXT_SENSORS, read_table

KEYS = ["type", "unit", "time"]
MAX_LINES = 60


# ---------------------------------------------------------------- panel

def sensor_panel(runs: DataFrame, max_lines: int = MAX_LINES) -> DataFrame:
    """Raw run lines -> one panel row per kept line.

    The line cap is a filter on ``line_no``, so Parquet skips row groups of
    long files and lines beyond the cap never reach a shuffle.  Repeated
    lines (same file and line number) are copies and are kept once.
    """
    sensors = [c for c in runs.columns if c not in ("file_path", "line_no", "time")]
    kept = runs.where(F.col("line_no").between(1, max_lines)).dropDuplicates(["file_path", "line_no"])
    return kept.select(
        role_from_path("file_path").alias("type"),
        unit_from_path("file_path").alias("unit"),
        F.col("time"),
        *[
            F.col(c) if c in TEXT_SENSORS else nan_to_null(c).alias(c)
            for c in sensors
        ],
    )


def panel(spark: SparkSession, root: str) -> DataFrame:
    return sensor_panel(read_table(spark, root, "sensor_runs"))


def load_sensor_panel(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the run lines into the panel and write it as a table."""
    return write_table(panel(spark, root), run_folder(spark, "sensor_panel"))


def run_file_panel(spark: SparkSession, folder: str, apart: Sequence[str] = ()) -> DataFrame:
    """Stack the CSV run files under ``folder`` by column name and write them
    as one panel: ``type``, ``unit``, ``line``, ``time`` and the sensors.

    Files named in ``apart`` stay out of the bulk read and are added after it.
    Sensors that a file lacks are null; a table ``lacking`` beside the panel
    lists these files with the missing names."""
    fields = [f for f in SCHEMAS["sensor_runs"].fields if f.name not in ("file_path", "line_no")]
    schema = StructType(fields)
    lines = read_run_files(spark, folder, schema, exclude=apart, max_lines=MAX_LINES, with_header=True)
    if apart:
        added = [read_run_files(spark, folder, schema, pattern=name, max_lines=MAX_LINES, with_header=True) for name in apart]
        lines = reduce(DataFrame.unionByName, added, lines)
    base = run_folder(spark, "run_files")
    missing = F.array_except(F.array(*[F.lit(f.name) for f in fields]), "header")
    first = lines.where("line_no = 1").select("file_path", missing.alias("missing"))
    write_table(first.where(F.size("missing") > 0), f"{base}/lacking")
    return write_table(
        lines.select(
            role_from_path("file_path").alias("type"), unit_from_path("file_path").alias("unit"),
            F.col("line_no").cast("int").alias("line"), *[f.name for f in fields],
        ),
        f"{base}/panel",
    )


def sensor_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in KEYS]


# ---------------------------------------------------------------- profile

def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: distinct values (missing counts as one value),
    missing values, whether every present value is a number, and whether
    cleaning keeps the column.

    The profile runs in long form -- one ``(column, value)`` row per cell --
    so its cost grows with cells rather than with the number of aggregate
    expressions, and a 5,000-column panel is one two-stage aggregation.
    """
    columns = columns or sensor_columns(df)
    types = dict(df.dtypes)
    cells = []
    for c in columns:
        if types[c] == "string":
            num, txt = F.lit(None).cast("double"), F.col(c)
            missing = F.col(c).isNull()
            bad = F.col(c).isNotNull() & ~plain_decimal(c)
        else:
            num, txt = nan_to_null(F.col(c).cast("double")), F.lit(None).cast("string")
            missing = F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
            bad = F.lit(False)
        cells.append(
            F.struct(
                F.lit(c).alias("sensor"),
                num.alias("num"),
                txt.alias("txt"),
                missing.alias("missing"),
                bad.alias("bad"),
            )
        )
    long = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    per_value = long.groupBy("sensor", "num", "txt").agg(
        F.count("*").alias("rows"),
        F.max(F.col("missing").cast("int")).alias("missing"),
        F.max(F.col("bad").cast("int")).alias("bad"),
    )
    prof = per_value.groupBy("sensor").agg(
        F.count("*").alias("distinct_values"),
        F.sum(F.when(F.col("missing") == 1, F.col("rows")).otherwise(0)).alias("null_values"),
        (F.max("bad") == 0).alias("numeric"),
    )
    return prof.select(
        "sensor",
        F.col("distinct_values").cast("bigint"),
        F.col("null_values").cast("bigint"),
        "numeric",
        (F.col("numeric") & (F.col("null_values") == 0) & (F.col("distinct_values") > 2)).alias("kept"),
    )


def sensor_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every sensor column of the panel, train and test together."""
    return column_profile(panel(spark, root))


def kept_sensors(profile: DataFrame) -> list[str]:
    """The kept column names, in name order (one row per column reaches the
    driver; the number of columns bounds it)."""
    return small_values(profile.where("kept"), "sensor")


def numeric_view(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keys plus the given sensors as doubles (numeric text is parsed)."""
    types = dict(df.dtypes)
    return df.select(
        *KEYS,
        *[
            (F.trim(F.col(c)).cast("double") if types[c] == "string" else F.col(c)).alias(c)
            for c in columns
        ],
    )


def clean_panel_wide(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """The panel reduced to kept sensors, wide, and the kept names."""
    kept = kept_sensors(column_profile(df))
    return numeric_view(df, kept), kept


def to_long(wide: DataFrame, columns: list[str]) -> DataFrame:
    if not columns:
        return wide.sparkSession.createDataFrame(
            [], "type string, unit bigint, time bigint, sensor string, value double"
        )
    return wide.select(
        *KEYS,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(c).alias("value")) for c in columns])
        ).alias("c"),
    ).select(*KEYS, "c.sensor", "c.value")


def clean_sensor_panel(spark: SparkSession, root: str) -> DataFrame:
    """Drop useless sensors and write the cleaned panel in long form."""
    wide, kept = clean_panel_wide(panel(spark, root))
    return write_table(to_long(wide, kept), run_folder(spark, "clean_panel"))


# ---------------------------------------------------------------- correlation

def correlated_columns(wide: DataFrame, columns: list[str], threshold: float = 1.0) -> DataFrame:
    """Mark columns perfectly correlated with an earlier, non-redundant one.

    The correlation matrix is computed by MLlib as one distributed Gramian
    aggregation; only the p x p matrix (p = number of kept columns) comes
    back to the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = wide.sparkSession
    columns = sorted(columns)
    if not columns:
        return spark.createDataFrame([], "sensor string, redundant boolean, duplicate_of string")
    vec = VectorAssembler(inputCols=columns, outputCol="v").transform(wide.select(*columns))
    matrix = Correlation.corr(vec, "v", "pearson").head()[0].toArray()
    redundant: dict[str, str | None] = {}
    for j, b in enumerate(columns):
        dup = None
        for i in range(j):
            a = columns[i]
            if redundant[a] is None and abs(matrix[i][j]) >= threshold - 1e-9:
                dup = a
                break
        redundant[b] = dup
    rows = [(c, redundant[c] is not None, redundant[c]) for c in columns]
    return spark.createDataFrame(rows, "sensor string, redundant boolean, duplicate_of string")


def drop_correlated_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Kept sensors that repeat an earlier sensor up to scale and sign."""
    wide, kept = clean_panel_wide(panel(spark, root))
    return correlated_columns(wide, kept)


# ---------------------------------------------------------------- distances

def standardized_vectors(wide: DataFrame, columns: list[str]) -> DataFrame:
    """``(type, unit, time, z)``: each sensor standardized over all rows by
    its mean and sample standard deviation.  The per-sensor statistics are
    one row per column and come back to the driver as literals.  With no
    kept sensor the vectors are empty and every step distance is 0."""
    if not columns:
        return wide.select(*KEYS, F.array().cast("array<double>").alias("z"))
    stats = wide.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns],
        *[F.stddev_samp(c).alias(f"s_{c}") for c in columns],
    ).head()
    z = [
        F.try_divide(F.col(c) - F.lit(stats[f"m_{c}"]), F.lit(stats[f"s_{c}"])).cast("double")
        for c in columns
    ]
    return wide.select(*KEYS, F.array(*z).alias("z"))


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean norm of a - b for two equally long arrays."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def step_distances(wide: DataFrame, columns: list[str]) -> DataFrame:
    """Distance between consecutive standardized rows of each unit; null on
    a unit's first row.  Windows are per ``(type, unit)``, at most 60 rows."""
    vec = standardized_vectors(wide, columns)
    w = Window.partitionBy("type", "unit").orderBy("time")
    prev = F.lag("z").over(w)
    return vec.select(
        *KEYS,
        F.when(prev.isNotNull(), euclidean(F.col("z"), prev)).alias("distance"),
    )


def distances(spark: SparkSession, root: str) -> DataFrame:
    wide, kept = clean_panel_wide(panel(spark, root))
    return step_distances(wide, kept)


def step_distance(spark: SparkSession, root: str) -> DataFrame:
    """How far each unit's standardized sensor state moves per second."""
    return distances(spark, root)


def change_points(dist: DataFrame, first: int = 1, last: int = 15) -> DataFrame:
    """Per unit, the time in ``[first, last]`` with the largest step; the
    earliest time wins ties.  A two-stage aggregate, no window."""
    best = (
        dist.where(F.col("time").between(first, last) & F.col("distance").isNotNull())
        .groupBy("type", "unit")
        .agg(F.max(F.struct(F.col("distance"), (-F.col("time")).alias("neg_time"))).alias("b"))
    )
    return best.select(
        "type",
        "unit",
        (-F.col("b.neg_time")).alias("change_time"),
        F.col("b.distance").alias("distance"),
    )


def change_point(spark: SparkSession, root: str) -> DataFrame:
    """For each unit, the second in 1..15 where its sensor state jumps most."""
    return change_points(distances(spark, root))


# ---------------------------------------------------------------- labels

def train_units(pan: DataFrame) -> DataFrame:
    return pan.where(F.col("type") == "train").select("unit").distinct()


def class_support_table(labels: DataFrame, pan: DataFrame) -> DataFrame:
    labelled = labels.groupBy("label").agg(F.count("*").alias("labelled_units"))
    with_runs = (
        labels.join(train_units(pan), labels["id"] == F.col("unit"), "left_semi")
        .groupBy("label")
        .agg(F.countDistinct("id").alias("panel_units"))
    )
    return labelled.join(with_runs, "label", "left").select(
        "label",
        F.col("labelled_units").cast("bigint"),
        F.coalesce("panel_units", F.lit(0)).cast("bigint").alias("panel_units"),
        (F.col("labelled_units") == 1).alias("singleton"),
    )


def class_support(spark: SparkSession, root: str) -> DataFrame:
    """Per class: labelled units, units with a training run, singleton flag."""
    return class_support_table(read_table(spark, root, "unit_labels"), panel(spark, root))


def labelled_train_units(labels: DataFrame, pan: DataFrame) -> DataFrame:
    """``(unit, label)`` for train units of the panel that have a label."""
    return train_units(pan).join(
        labels.select(F.col("id").alias("unit"), "label"), "unit"
    )


def extremes(labelled: DataFrame, k: int = 5) -> DataFrame:
    """The k labels with most and fewest units; ties by smaller label.

    The ranking windows run over the per-label count table (one row per
    class), never over fact rows."""
    counts = labelled.groupBy("label").agg(F.countDistinct("unit").alias("units"))
    major = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("units"), "label"))
    ).withColumn("side", F.lit("major"))
    minor = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy("units", "label"))
    ).withColumn("side", F.lit("minor"))
    return (
        major.unionByName(minor)
        .where(F.col("rank") <= k)
        .select("side", F.col("rank").cast("int"), "label", F.col("units").cast("bigint"))
    )


def label_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The five most and five least frequent classes among training runs."""
    return extremes(labelled_train_units(read_table(spark, root, "unit_labels"), panel(spark, root)))


def _extreme_label_points(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pan = panel(spark, root)
    wide, kept = clean_panel_wide(pan)
    dist = step_distances(wide, kept)
    labelled = labelled_train_units(read_table(spark, root, "unit_labels"), pan)
    ext = extremes(labelled).groupBy("label").agg(F.max("units").alias("label_units"))
    units = labelled.join(ext, "label")
    points = dist.where(F.col("type") == "train").join(units, "unit").where(F.col("distance").isNotNull())
    return points, ext


def label_distance_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean step distance over time for each major and minor class."""
    points, _ = _extreme_label_points(spark, root)
    return points.groupBy("label", "time").agg(
        F.avg("distance").alias("mean_distance"),
        F.count("*").cast("bigint").alias("units"),
        F.max("label_units").cast("bigint").alias("label_units"),
    )


def smooth_distance_trend(spark: SparkSession, root: str, span: float = 0.75) -> DataFrame:
    """Local quadratic (tricube-weighted) trend of distance on time for each
    major and minor class, fitted at each observed time."""
    from runcast.operators.smoothing import local_quadratic

    points, _ = _extreme_label_points(spark, root)
    return local_quadratic(points, "label", "time", "distance", span=span).select(
        "label", F.col("time").cast("bigint"), "fitted", F.col("points").cast("bigint")
    )


# ---------------------------------------------------------------- run quality

def incomplete_run_table(pan: DataFrame, length: int = MAX_LINES) -> DataFrame:
    inside = F.col("time").between(0, length - 1)
    per = pan.groupBy("type", "unit").agg(
        F.count("*").alias("rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.countDistinct(F.when(inside, F.col("time"))).alias("present"),
        F.count(F.when(~inside, 1)).alias("extra"),
    )
    return per.select(
        "type",
        "unit",
        F.col("rows").cast("bigint"),
        "first_time",
        "last_time",
        (F.lit(length) - F.col("present")).cast("bigint").alias("missing"),
        F.col("extra").cast("bigint"),
    ).where((F.col("missing") > 0) | (F.col("extra") > 0))


def incomplete_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose kept seconds are not exactly 0..59."""
    return incomplete_run_table(panel(spark, root))


def label_coverage(labels: DataFrame, pan: DataFrame) -> DataFrame:
    units = pan.select("type", "unit").distinct()
    train = units.where(F.col("type") == "train").select("unit")
    test = units.where(F.col("type") == "test").select("unit")
    lab = labels.select(F.col("id"), "label")
    without_run = lab.join(units.select(F.col("unit").alias("id")), "id", "left_anti").select(
        F.lit("label_without_run").alias("issue"), "id", "label"
    )
    no_label = train.join(lab.select(F.col("id").alias("unit")), "unit", "left_anti").select(
        F.lit("train_without_label").alias("issue"), F.col("unit").alias("id"), F.lit(None).cast("int").alias("label")
    )
    on_test = (
        lab.join(test.select(F.col("unit").alias("id")), "id", "left_semi")
        .join(train.select(F.col("unit").alias("id")), "id", "left_anti")
        .select(F.lit("label_on_test").alias("issue"), "id", "label")
    )
    return without_run.unionByName(no_label).unionByName(on_test)


def label_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Labels without a run, training runs without a label, labels on test runs."""
    return label_coverage(read_table(spark, root, "unit_labels"), panel(spark, root))


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the jobs above return, over tables registered
# under their own names; the tests run them on DuckDB and compare.

_NUMERIC_SENSORS = [s for s in SENSOR_NAMES if s not in TEXT_SENSORS]

PANEL_SQL = (
    "SELECT regexp_extract(file_path, '([^/]+)/[^/]+$', 1) AS type, "
    "CAST(regexp_extract(file_path, '([0-9]+)[.][A-Za-z]+$', 1) AS BIGINT) AS unit, time, "
    + ", ".join(f"CASE WHEN CAST({s} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {s} END AS {s}" for s in _NUMERIC_SENSORS)
    + ", " + ", ".join(TEXT_SENSORS)
    + " FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY file_path, line_no) AS copy"
    " FROM sensor_runs WHERE line_no BETWEEN 1 AND 60) WHERE copy = 1"
)

_PROFILE_PARTS = [
    f"SELECT '{s}' AS sensor, COUNT(DISTINCT {s}) + CASE WHEN COUNT({s}) < COUNT(*) THEN 1 ELSE 0 END "
    f"AS distinct_values, COUNT(*) - COUNT({s}) AS null_values, TRUE AS numeric FROM p"
    for s in _NUMERIC_SENSORS
] + [
    f"SELECT '{s}', COUNT(DISTINCT {s}) + CASE WHEN COUNT({s}) < COUNT(*) THEN 1 ELSE 0 END, "
    f"COUNT(*) - COUNT({s}), COALESCE(BOOL_AND(regexp_matches(trim({s}), "
    r"'^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$')), TRUE) FROM p"
    for s in TEXT_SENSORS
]

SENSOR_COLUMN_PROFILE_SQL = (
    f"WITH p AS ({PANEL_SQL}), prof AS ({' UNION ALL '.join(_PROFILE_PARTS)}) "
    "SELECT sensor, distinct_values, null_values, numeric, "
    "numeric AND null_values = 0 AND distinct_values > 2 AS kept FROM prof"
)

CLASS_SUPPORT_SQL = f"""
WITH p AS ({PANEL_SQL}), tu AS (SELECT DISTINCT unit FROM p WHERE type = 'train')
SELECT label, COUNT(*) AS labelled_units,
       COUNT(DISTINCT CASE WHEN id IN (SELECT unit FROM tu) THEN id END) AS panel_units,
       COUNT(*) = 1 AS singleton
FROM unit_labels GROUP BY label
"""

LABEL_EXTREMES_SQL = f"""
WITH p AS ({PANEL_SQL}), tu AS (SELECT DISTINCT unit FROM p WHERE type = 'train'),
c AS (SELECT label, COUNT(DISTINCT id) AS units FROM unit_labels
      WHERE id IN (SELECT unit FROM tu) GROUP BY label),
m AS (SELECT 'major' AS side, ROW_NUMBER() OVER (ORDER BY units DESC, label) AS rank, label, units FROM c
      UNION ALL
      SELECT 'minor', ROW_NUMBER() OVER (ORDER BY units, label), label, units FROM c)
SELECT side, CAST(rank AS INTEGER) AS rank, label, units FROM m WHERE rank <= 5
"""

INCOMPLETE_RUNS_SQL = f"""
WITH p AS ({PANEL_SQL}),
g AS (SELECT type, unit, COUNT(*) AS rows, MIN(time) AS first_time, MAX(time) AS last_time,
             60 - COUNT(DISTINCT CASE WHEN time BETWEEN 0 AND 59 THEN time END) AS missing,
             COUNT(*) FILTER (WHERE time NOT BETWEEN 0 AND 59) AS extra
      FROM p GROUP BY type, unit)
SELECT * FROM g WHERE missing > 0 OR extra > 0
"""

LABEL_COVERAGE_SQL = f"""
WITH p AS ({PANEL_SQL}), u AS (SELECT DISTINCT type, unit FROM p)
SELECT 'label_without_run' AS issue, id, label FROM unit_labels
 WHERE id NOT IN (SELECT unit FROM u)
UNION ALL
SELECT 'train_without_label', unit, CAST(NULL AS INTEGER) FROM u
 WHERE type = 'train' AND unit NOT IN (SELECT id FROM unit_labels)
UNION ALL
SELECT 'label_on_test', id, label FROM unit_labels
 WHERE id IN (SELECT unit FROM u WHERE type = 'test')
   AND id NOT IN (SELECT unit FROM u WHERE type = 'train')
"""
