"""Operators over long-form class scores ``(id, label, prob)``.

Scores stay long: one row per id and class with a non-zero probability.
Every per-id computation (top labels, selection, sharpening) is a window
partitioned by ``id``; an id holds at most one row per class, so these
groups are bounded by the number of classes however many ids there are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MODELS = ("forest", "boosted", "extra_trees")
N_CLASSES = 198
WEIGHT = 0.5


def by_id() -> Window:
    return Window.partitionBy("id")


def soft_vote(scores: DataFrame, models: Iterable[str] = MODELS) -> DataFrame:
    """Equal-weight mean of the models' probabilities per ``(id, label)``.

    A model that does not list a pair contributes 0, as does a null
    probability.  Each model contributes at most once per pair, so copies of
    a row cannot count twice.  The input is hash-partitioned by ``id`` once;
    the aggregation and every later per-id window reuse that partitioning.
    """
    models = list(models)
    parts = [
        F.coalesce(F.max(F.when(F.col("model") == m, F.coalesce(F.col("prob"), F.lit(0.0)))), F.lit(0.0))
        for m in models
    ]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return (
        scores.repartition("id")
        .groupBy("id", "label")
        .agg((total / F.lit(float(len(models)))).alias("prob"))
    )


TIE = 1e-12


def with_top(scores: DataFrame) -> DataFrame:
    """Adds ``top_prob`` (the id's largest probability) and ``is_top``
    (this label ties the largest); ties all count as top labels.  Blended
    values that differ only by floating-point summation order (below 1e-12)
    count as tied."""
    top = F.max("prob").over(by_id())
    return scores.withColumn("top_prob", top).withColumn(
        "is_top", F.coalesce(F.col("prob") >= F.col("top_prob") - F.lit(TIE), F.lit(False))
    )


def select_ids(scored: DataFrame, labels: list[int], name: str = "selected", extra: Column | None = None) -> DataFrame:
    """Marks ids having at least one top label in ``labels`` (and, if given,
    meeting ``extra``, an id-level condition such as a confidence band)."""
    hit = F.col("is_top") & F.col("label").isin(labels) if labels else F.lit(False)
    flag = F.max(hit.cast("int")).over(by_id()) == 1
    if extra is not None:
        flag = flag & extra
    return scored.withColumn(name, flag)


def sharpen(flag: str, w: float = WEIGHT) -> Column:
    """Selected ids move toward their top labels: ``w p + (1 - w) t``."""
    p = F.col("prob")
    target = F.when(F.col("is_top"), 1.0).otherwise(0.0)
    return F.when(F.col(flag), F.lit(w) * p + F.lit(1 - w) * target).otherwise(p)


def flatten(flag: str, w: float = WEIGHT, classes: int = N_CLASSES) -> Column:
    """Selected ids move toward the uniform distribution over ``classes``."""
    p = F.col("prob")
    return F.when(F.col(flag), F.lit(w) * p + F.lit((1 - w) / classes)).otherwise(p)


def dense_classes(scores: DataFrame, classes: int = N_CLASSES) -> DataFrame:
    """Every id with every class ``0 .. classes - 1``; unlisted classes get 0.

    Per id, the listed probabilities are gathered into a map (at most one
    entry per class) and the class grid is exploded from a sequence, so no
    join against a class table is needed.
    """
    per_id = scores.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "prob"))).alias("m")
    )
    return per_id.select(
        "id", F.explode(F.sequence(F.lit(0), F.lit(classes - 1))).alias("label"), "m"
    ).select("id", "label", F.coalesce(F.element_at("m", F.col("label")), F.lit(0.0)).alias("prob"))


def log_loss_by_group(scores: DataFrame, truth: DataFrame, group: str, classes: int = N_CLASSES) -> DataFrame:
    """Multiclass log loss per ``group`` on ids with a known class.

    ``scores`` is ``(group, id, label, prob)``; ``truth`` is
    ``(id, true_label)``.  Probabilities are normalised per id; an id whose
    probabilities sum to 0 gets ``1 / classes`` for every class.
    """
    joined = scores.join(truth, "id")
    per_id = joined.groupBy(group, "id").agg(
        F.sum(F.coalesce("prob", F.lit(0.0))).alias("total"),
        F.sum(F.when(F.col("label") == F.col("true_label"), F.coalesce("prob", F.lit(0.0)))).alias("hit"),
    )
    p = F.when(F.col("total") > 0, F.coalesce(F.col("hit"), F.lit(0.0)) / F.col("total")).otherwise(
        F.lit(1.0 / classes)
    )
    return per_id.groupBy(group).agg(
        F.count("*").cast("bigint").alias("ids"),
        F.avg(-F.log(F.greatest(p, F.lit(1e-15)))).alias("log_loss"),
    )
