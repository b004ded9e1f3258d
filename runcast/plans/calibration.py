"""Blending and rule-based calibration of class probabilities.

Three models score every unit.  The blend is their equal-weight mean; the
calibrations then pull some units' blended scores toward their top classes
(sharpen) or toward the uniform distribution (flatten), choosing the units
by what is known about their predicted class: how many training units it
has, or how well it did on held-out units.  Every calibration starts from
the blend; none is chained onto another.

Class sets (singleton classes, well-validated classes) are small dimension
tables, one row per class; they reach the driver through a bounded collect
and return as ``isin`` literals, so no fact table is ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runcast.functions.columns import role_from_path, unit_from_path
from runcast.operators.scores import (
    MODELS,
    N_CLASSES,
    dense_classes,
    flatten,
    log_loss_by_group,
    select_ids,
    sharpen,
    soft_vote,
    with_top,
)
from runcast.operators.quantiles import exact_quantiles
from runcast.session import cut_lineage, run_folder, small_values
from runcast.sources.sinks import single_values, write_table, write_wide_csv
from runcast.sources.tables import read_table


def class_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "class_scores")


def blended(spark: SparkSession, root: str) -> DataFrame:
    return soft_vote(class_scores(spark, root))


def write_submission(df: DataFrame, spark: SparkSession, name: str, column: str = "prob", fill=0.0) -> None:
    """Wide file, one column per class seen in the scores, absent as 0."""
    labels = small_values(df, "label")
    write_wide_csv(df, run_folder(spark, name), ["id"], "label", column, labels, fill=fill)


def soft_vote_scores(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight blend of the three models' class probabilities."""
    out = blended(spark, root)
    write_submission(out, spark, "soft_vote")
    return out


def max_pool_table(scores: DataFrame) -> DataFrame:
    """Highest probability any model lists for a pair; null if any listed
    value is null (a missing value is not evidence of a low one)."""
    return scores.groupBy("id", "label").agg(
        F.when(F.count(F.when(F.col("prob").isNull(), 1)) == 0, F.max("prob")).alias("prob")
    )


def max_pool_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and class, the highest probability any model gives."""
    return max_pool_table(class_scores(spark, root))


def validation_summary_table(val: DataFrame) -> DataFrame:
    return val.groupBy("true_label").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.when(F.count(F.when(F.col("pred").isNull(), 1)) == 0, F.avg("pred")).alias("mean_pred"),
    )


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per true class of held-out units: rows and mean outcome."""
    return validation_summary_table(read_table(spark, root, "validation_outcomes"))


# ---------------------------------------------------------------- class sets

def singleton_labels(labels: DataFrame) -> list[int]:
    """Classes with exactly one training unit."""
    return small_values(labels.groupBy("label").count().where("count = 1"), "label")


def labels_by_support(val: DataFrame, counts: tuple[int, ...], mean_pred: float | None = None) -> list[int]:
    """Classes whose number of validation rows is in ``counts`` (and whose
    mean outcome equals ``mean_pred`` when given)."""
    summary = validation_summary_table(val).where(F.col("rows").isin(list(counts)))
    if mean_pred is not None:
        summary = summary.where(F.col("mean_pred") == mean_pred)
    return small_values(summary, "true_label")


def labels_min_support(val: DataFrame, min_rows: int, mean_pred: float) -> list[int]:
    summary = validation_summary_table(val).where(
        (F.col("rows") >= min_rows) & (F.col("mean_pred") == mean_pred)
    )
    return small_values(summary, "true_label")


def sharpened(scores: DataFrame, labels: list[int]) -> DataFrame:
    """Sharpen ids whose top labels include one of ``labels``."""
    marked = select_ids(with_top(scores), labels)
    return marked.select("id", "label", sharpen("selected").alias("prob"))


# ---------------------------------------------------------------- calibrations

def singleton_calibrated(spark: SparkSession, root: str) -> DataFrame:
    labels = singleton_labels(read_table(spark, root, "unit_labels"))
    return sharpened(blended(spark, root), labels)


def singleton_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Sharpen units predicted as a class with a single training unit."""
    out = singleton_calibrated(spark, root)
    write_submission(out, spark, "singleton_calibration")
    return out


def singleton_band_calibration(spark: SparkSession, root: str, cut: float = 0.5) -> DataFrame:
    """Singleton sharpening for confident (top >= cut) and unconfident units
    separately, both results side by side."""
    labels = singleton_labels(read_table(spark, root, "unit_labels"))
    scored = with_top(blended(spark, root))
    scored = select_ids(scored, labels, "high", F.col("top_prob") >= cut)
    scored = select_ids(scored, labels, "low", F.col("top_prob") < cut)
    return scored.select(
        "id", "label", sharpen("high").alias("prob_high"), sharpen("low").alias("prob_low")
    )


def singleton_flatten(spark: SparkSession, root: str, classes: int = N_CLASSES) -> DataFrame:
    """Flatten units predicted as a singleton class toward uniform."""
    labels = singleton_labels(read_table(spark, root, "unit_labels"))
    scored = select_ids(with_top(blended(spark, root)), labels).select("id", "label", "prob", "selected")
    dense = dense_classes(scored.select("id", "label", "prob"), classes)
    chosen = scored.where("selected").select("id").distinct().withColumn("selected", F.lit(True))
    dense = dense.join(chosen, "id", "left").fillna(False, subset=["selected"])
    return dense.select("id", "label", flatten("selected", classes=classes).alias("prob"))


def support_calibrated(spark: SparkSession, root: str) -> DataFrame:
    labels = labels_by_support(read_table(spark, root, "validation_outcomes"), (4,))
    return sharpened(blended(spark, root), labels)


def support_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Sharpen units whose predicted class had exactly four validation units."""
    out = support_calibrated(spark, root)
    write_submission(out, spark, "support_calibration")
    return out


def reliable_calibrated(spark: SparkSession, root: str) -> DataFrame:
    labels = labels_by_support(read_table(spark, root, "validation_outcomes"), (3, 4), mean_pred=1.0)
    return sharpened(blended(spark, root), labels)


def reliable_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Sharpen units whose predicted class had 3 or 4 validation units, all right."""
    out = reliable_calibrated(spark, root)
    write_submission(out, spark, "reliable_calibration")
    return out


def two_way_calibration(spark: SparkSession, root: str, classes: int = N_CLASSES) -> DataFrame:
    """Sharpen units predicted as well-validated classes, flatten those
    predicted as poorly validated ones, over the full class grid."""
    val = read_table(spark, root, "validation_outcomes")
    good = labels_min_support(val, 3, 1.0)
    poor = labels_min_support(val, 3, 0.0)
    scored = with_top(blended(spark, root))
    scored = select_ids(scored, good, "good")
    scored = select_ids(scored, poor, "poor")
    ids = scored.groupBy("id").agg(
        F.max("good").alias("good"),
        F.max("poor").alias("poor"),
        F.map_from_entries(F.collect_list(F.struct("label", "is_top"))).alias("tops"),
    )
    dense = dense_classes(scored.select("id", "label", "prob"), classes).join(ids, "id")
    dense = dense.withColumn("is_top", F.coalesce(F.element_at("tops", F.col("label")), F.lit(False)))
    action = F.when(F.col("good"), "sharpen").when(F.col("poor"), "flatten").otherwise("none")
    dense = dense.withColumn("action", action)
    dense = dense.withColumn("sharp", F.col("action") == "sharpen").withColumn("flat", F.col("action") == "flatten")
    prob = F.when(F.col("sharp"), sharpen("sharp")).otherwise(flatten("flat", classes=classes))
    return dense.select("id", "label", prob.alias("prob"), "action")


# ---------------------------------------------------------------- evaluation

def calibration_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Multiclass log loss of each model, the blend and each calibration."""
    raw = class_scores(spark, root).dropDuplicates(["model", "id", "label"])
    variants = [
        raw.where(F.col("model") == m).select(F.lit(m).alias("variant"), "id", "label", "prob")
        for m in MODELS
    ]
    variants += [
        blended(spark, root).withColumn("variant", F.lit("soft_vote")),
        singleton_calibrated(spark, root).withColumn("variant", F.lit("singleton")),
        support_calibrated(spark, root).withColumn("variant", F.lit("support")),
        reliable_calibrated(spark, root).withColumn("variant", F.lit("reliable")),
    ]
    allv = variants[0]
    for v in variants[1:]:
        allv = allv.unionByName(v)
    truth = read_table(spark, root, "unit_labels").select("id", F.col("label").alias("true_label"))
    return log_loss_by_group(allv, truth, "variant")


def top_label_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of the top blended probability, singleton-predicted
    units against the rest."""
    labels = singleton_labels(read_table(spark, root, "unit_labels"))
    scored = select_ids(with_top(blended(spark, root)), labels)
    tops = scored.groupBy("id").agg(F.max("top_prob").alias("top"), F.max("selected").alias("singleton"))
    tops = cut_lineage(tops)
    counts = tops.groupBy("singleton").agg(F.count("*").cast("bigint").alias("ids"))
    quartiles = exact_quantiles(tops, "singleton", "top", "id", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    box = counts.join(quartiles, "singleton", "left")
    iqr = F.col("q3") - F.col("q1")
    fenced = tops.join(box, "singleton").withColumn(
        "inside", (F.col("top") >= F.col("q1") - 1.5 * iqr) & (F.col("top") <= F.col("q3") + 1.5 * iqr)
    )
    return fenced.groupBy("singleton", "ids", "q1", "median", "q3").agg(
        F.min(F.when(F.col("inside"), F.col("top"))).alias("lower_whisker"),
        F.max(F.when(F.col("inside"), F.col("top"))).alias("upper_whisker"),
        F.count(F.when(~F.col("inside"), 1)).cast("bigint").alias("outliers"),
    )


# ---------------------------------------------------------------- vote weights

def every_weighting(df: DataFrame, step: int) -> DataFrame:
    """Each row of ``df`` with each triple of the models' weights in percent."""
    first, second, third = MODELS
    df = df.withColumn(first, F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step))))
    df = df.withColumn(second, F.explode(F.sequence(F.lit(0), 100 - F.col(first), F.lit(step))))
    return df.withColumn(third, 100 - F.col(first) - F.col(second))


def weight_losses(scores: DataFrame, truth: DataFrame, step: int = 10) -> DataFrame:
    """Log loss of every weighting of the three models, in steps of ``step``
    percent. A unit is reduced to each model's total and its probability of
    the true class before the weightings are tried, so classes are read once."""
    value = F.coalesce("prob", F.lit(0.0))
    units = truth.groupBy("id").agg(F.min("label").alias("true_label"))
    listed = scores.groupBy("id", "label").agg(*[F.max(F.when(F.col("model") == m, value)).alias(m) for m in MODELS])
    hit = F.col("label") == F.col("true_label")
    per_unit = listed.join(units, "id").groupBy("id").agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{m}_total") for m in MODELS],
        *[F.coalesce(F.sum(F.when(hit, F.col(m))), F.lit(0.0)).alias(f"{m}_hit") for m in MODELS],
    )
    tried = every_weighting(per_unit, step)
    total, found = (sum((F.col(m) * F.col(f"{m}_{x}") for m in MODELS), F.lit(0.0)) for x in ("total", "hit"))
    p = F.when(total > 0, found / total).otherwise(F.lit(1.0 / N_CLASSES))
    losses = tried.groupBy(*MODELS).agg(
        F.count("*").alias("ids"), F.avg(-F.log(F.greatest(p, F.lit(1e-15)))).alias("log_loss")
    )
    every = every_weighting(scores.sparkSession.range(1), step).drop("id")
    out = every.join(losses, list(MODELS), "left").withColumn("ids", F.coalesce("ids", F.lit(0)).cast("bigint"))
    # Only the few dozen weightings pass through this window.
    tied = F.coalesce(F.col("log_loss") <= F.col("lowest") + 1e-9, F.lit(False))
    out = out.withColumn("lowest", F.min("log_loss").over(Window.partitionBy()))
    order = Window.orderBy(tied.desc(), F.desc("forest"), F.desc("boosted"))
    return out.withColumn("best", F.row_number().over(order) == 1).drop("lowest")


def vote_weight_search(spark: SparkSession, root: str) -> DataFrame:
    """Which weights of the three models give the lowest log loss."""
    return weight_losses(class_scores(spark, root), read_table(spark, root, "unit_labels"))


# ---------------------------------------------------------------- submission

def class_arrays(scores: DataFrame, classes: int = N_CLASSES) -> DataFrame:
    """One row per id with its probabilities of classes ``0 .. classes - 1``
    in order, 0 where none is listed. Fails if an id lists a class twice."""
    listed = single_values(scores, ["id", "label"], "prob")
    entries = listed.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("label", "prob"))).alias("m"))
    grid = F.sequence(F.lit(0), F.lit(classes - 1))
    return entries.select("id", F.transform(grid, lambda c: F.coalesce(F.element_at("m", c), F.lit(0.0))).alias("probs"))


def wide_submission(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated probabilities of all classes for each test unit.

    Writes the submission as a CSV file with a column per class, and two
    reports: ``unscored`` test units and scores of ``unknown_classes``."""
    base = run_folder(spark, "wide_submission")
    files = read_table(spark, root, "sensor_runs").select("file_path").distinct()
    units = files.where(role_from_path("file_path") == "test").select(unit_from_path("file_path").alias("id"))
    units = cut_lineage(units.where("id is not null").distinct())
    scores = cut_lineage(support_calibrated(spark, root).join(units, "id", "left_semi"))
    known = F.coalesce(F.col("label").between(0, N_CLASSES - 1), F.lit(False))
    scores.where(~known).write.parquet(f"{base}/unknown_classes")
    units.join(scores, "id", "left_anti").write.parquet(f"{base}/unscored")
    out = write_table(class_arrays(scores.where(known)), f"{base}/rows")
    columns = [f"probs[{c}] AS `{c}`" for c in range(N_CLASSES)]
    out.selectExpr("id", *columns).write.option("header", True).csv(f"{base}/submission")
    return out


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the jobs above return, over tables registered
# under their own names; the tests run them on DuckDB and compare.

_BLEND_SQL = """
s AS (
  SELECT id, label, SUM(COALESCE(prob, 0)) / 3.0 AS prob
  FROM (SELECT DISTINCT model, id, label, prob FROM class_scores)
  GROUP BY id, label
),
t AS (
  SELECT s.*, MAX(prob) OVER (PARTITION BY id) AS top,
         prob >= MAX(prob) OVER (PARTITION BY id) - 1e-12 AS is_top
  FROM s
)"""

SOFT_VOTE_SQL = f"WITH {_BLEND_SQL} SELECT id, label, prob FROM s"

MAX_POOL_SQL = """
SELECT id, label, CASE WHEN COUNT(*) = COUNT(prob) THEN MAX(prob) END AS prob
FROM class_scores GROUP BY id, label
"""

VALIDATION_SUMMARY_SQL = """
SELECT true_label, COUNT(*) AS rows,
       CASE WHEN COUNT(*) = COUNT(pred) THEN AVG(pred) END AS mean_pred
FROM validation_outcomes GROUP BY true_label
"""

_SINGLETONS_SQL = "SELECT label FROM unit_labels GROUP BY label HAVING COUNT(*) = 1"


def _sharpen_sql(chosen: str) -> str:
    return f"""
WITH {_BLEND_SQL},
chosen AS ({chosen}),
sel AS (SELECT DISTINCT id FROM t WHERE is_top AND label IN (SELECT * FROM chosen))
SELECT id, label,
       CASE WHEN id IN (SELECT id FROM sel)
            THEN 0.5 * prob + 0.5 * CASE WHEN is_top THEN 1 ELSE 0 END
            ELSE prob END AS prob
FROM t
"""


SINGLETON_CALIBRATION_SQL = _sharpen_sql(_SINGLETONS_SQL)
SUPPORT_CALIBRATION_SQL = _sharpen_sql(
    "SELECT true_label FROM validation_outcomes GROUP BY true_label HAVING COUNT(*) = 4"
)
RELIABLE_CALIBRATION_SQL = _sharpen_sql(
    "SELECT true_label FROM validation_outcomes GROUP BY true_label "
    "HAVING COUNT(*) IN (3, 4) AND COUNT(*) = COUNT(pred) AND AVG(pred) = 1"
)

SINGLETON_BAND_CALIBRATION_SQL = f"""
WITH {_BLEND_SQL},
sel AS (SELECT id, MAX(top) AS top FROM t
        WHERE is_top AND label IN ({_SINGLETONS_SQL}) GROUP BY id)
SELECT t.id, t.label,
  CASE WHEN sel.top >= 0.5 THEN 0.5 * prob + 0.5 * CASE WHEN is_top THEN 1 ELSE 0 END ELSE prob END AS prob_high,
  CASE WHEN sel.top < 0.5 THEN 0.5 * prob + 0.5 * CASE WHEN is_top THEN 1 ELSE 0 END ELSE prob END AS prob_low
FROM t LEFT JOIN sel ON t.id = sel.id
"""

SINGLETON_FLATTEN_SQL = f"""
WITH {_BLEND_SQL},
sel AS (SELECT DISTINCT id FROM t WHERE is_top AND label IN ({_SINGLETONS_SQL})),
grid AS (SELECT i.id, c.label FROM (SELECT DISTINCT id FROM s) i,
         (SELECT CAST(range AS INTEGER) AS label FROM range(198)) c)
SELECT g.id, g.label,
  CASE WHEN g.id IN (SELECT id FROM sel) THEN 0.5 * COALESCE(s.prob, 0) + 0.5 / 198
       ELSE COALESCE(s.prob, 0) END AS prob
FROM grid g LEFT JOIN s ON g.id = s.id AND g.label = s.label
"""

TWO_WAY_CALIBRATION_SQL = f"""
WITH {_BLEND_SQL},
v AS (SELECT true_label, COUNT(*) AS n, COUNT(pred) AS k, AVG(pred) AS m
      FROM validation_outcomes GROUP BY true_label),
good AS (SELECT DISTINCT id FROM t WHERE is_top AND label IN
         (SELECT true_label FROM v WHERE n >= 3 AND n = k AND m = 1)),
poor AS (SELECT DISTINCT id FROM t WHERE is_top AND label IN
         (SELECT true_label FROM v WHERE n >= 3 AND n = k AND m = 0)),
grid AS (SELECT i.id, c.label FROM (SELECT DISTINCT id FROM s) i,
         (SELECT CAST(range AS INTEGER) AS label FROM range(198)) c),
g AS (
  SELECT grid.id, grid.label, COALESCE(t.prob, 0) AS p, COALESCE(t.is_top, FALSE) AS is_top,
    CASE WHEN grid.id IN (SELECT id FROM good) THEN 'sharpen'
         WHEN grid.id IN (SELECT id FROM poor) THEN 'flatten' ELSE 'none' END AS action
  FROM grid LEFT JOIN t ON grid.id = t.id AND grid.label = t.label
)
SELECT id, label,
  CASE action WHEN 'sharpen' THEN 0.5 * p + 0.5 * CASE WHEN is_top THEN 1 ELSE 0 END
              WHEN 'flatten' THEN 0.5 * p + 0.5 / 198 ELSE p END AS prob,
  action
FROM g
"""

TOP_LABEL_CONFIDENCE_SQL = f"""
WITH {_BLEND_SQL},
ids AS (
  SELECT id, MAX(top) AS top,
         BOOL_OR(is_top AND label IN ({_SINGLETONS_SQL})) AS singleton
  FROM t GROUP BY id
),
box AS (
  SELECT singleton, COUNT(*) AS ids,
         quantile_cont(top, 0.25) AS q1, quantile_cont(top, 0.5) AS median,
         quantile_cont(top, 0.75) AS q3
  FROM ids GROUP BY singleton
)
SELECT b.singleton, b.ids, b.q1, b.median, b.q3,
  MIN(CASE WHEN i.top BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1) THEN i.top END) AS lower_whisker,
  MAX(CASE WHEN i.top BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1) THEN i.top END) AS upper_whisker,
  COUNT(*) FILTER (WHERE NOT (i.top BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1))) AS outliers
FROM box b JOIN ids i ON b.singleton = i.singleton
GROUP BY b.singleton, b.ids, b.q1, b.median, b.q3
"""


def _sharpened_cte(name: str, chosen: str) -> str:
    return f"""{name} AS (
  SELECT id, label,
         CASE WHEN id IN (SELECT DISTINCT id FROM t WHERE is_top AND label IN ({chosen}))
              THEN 0.5 * prob + 0.5 * CASE WHEN is_top THEN 1 ELSE 0 END ELSE prob END AS prob
  FROM t
)"""


CALIBRATION_SCOREBOARD_SQL = f"""
WITH {_BLEND_SQL},
{_sharpened_cte("singleton", _SINGLETONS_SQL)},
{_sharpened_cte("support", "SELECT true_label FROM validation_outcomes GROUP BY true_label HAVING COUNT(*) = 4")},
{_sharpened_cte("reliable", "SELECT true_label FROM validation_outcomes GROUP BY true_label "
                "HAVING COUNT(*) IN (3, 4) AND COUNT(*) = COUNT(pred) AND AVG(pred) = 1")},
v AS (
  SELECT model AS variant, id, label, COALESCE(prob, 0) AS prob
  FROM (SELECT DISTINCT ON (model, id, label) * FROM class_scores)
  UNION ALL SELECT 'soft_vote', id, label, prob FROM s
  UNION ALL SELECT 'singleton', id, label, prob FROM singleton
  UNION ALL SELECT 'support', id, label, prob FROM support
  UNION ALL SELECT 'reliable', id, label, prob FROM reliable
),
per AS (
  SELECT v.variant, v.id, SUM(v.prob) AS total, SUM(CASE WHEN v.label = u.label THEN v.prob END) AS hit
  FROM v JOIN unit_labels u ON v.id = u.id GROUP BY v.variant, v.id
)
SELECT variant, COUNT(*) AS ids,
       AVG(-ln(greatest(CASE WHEN total > 0 THEN COALESCE(hit, 0) / total ELSE 1.0 / 198 END, 1e-15))) AS log_loss
FROM per GROUP BY variant
"""

VOTE_WEIGHT_SQL = """
WITH u AS (SELECT id, MIN(label) AS true_label FROM unit_labels GROUP BY id),
s AS (SELECT model, id, label, MAX(COALESCE(prob, 0)) AS p FROM class_scores GROUP BY ALL),
w AS (SELECT CAST(f.range * 10 AS INTEGER) AS forest, CAST(b.range * 10 AS INTEGER) AS boosted,
             CAST(100 - 10 * f.range - 10 * b.range AS INTEGER) AS extra_trees
      FROM range(11) f, range(11) b WHERE f.range + b.range <= 10),
t AS (SELECT w.*, s.id,
             SUM(p * CASE model WHEN 'forest' THEN forest WHEN 'boosted' THEN boosted ELSE extra_trees END) AS total,
             SUM(CASE WHEN s.label = true_label
                 THEN p * CASE model WHEN 'forest' THEN forest WHEN 'boosted' THEN boosted ELSE extra_trees END ELSE 0 END) AS hit
      FROM s JOIN u ON s.id = u.id, w GROUP BY ALL),
l AS (SELECT forest, boosted, extra_trees, COUNT(*) AS ids,
             AVG(-ln(greatest(CASE WHEN total > 0 THEN hit / total ELSE 1 / 198 END, 1e-15))) AS log_loss
      FROM t GROUP BY ALL)
SELECT *, ROW_NUMBER() OVER (ORDER BY log_loss <= (SELECT MIN(log_loss) FROM l) + 1e-9 DESC, forest DESC, boosted DESC) = 1 AS best
FROM l
"""
