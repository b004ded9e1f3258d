"""Exact quantiles per group without gathering a group into one task.

A quantile at fraction f of n values is the linear interpolation between
the order statistics at position ``1 + (n - 1) f``.  The values are sorted
by a range-partitioned shuffle on ``(group, value, tiebreak)``; with a
unique tiebreak even a group made of one repeated value spreads over many
partitions.  Each partition's row count per group gives the rank offset of
its first row, the rows inside a partition are numbered locally, and only
the few rows at the wanted ranks survive to the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcast.session import cut_lineage


def exact_quantiles(df: DataFrame, group: str, value: str, tiebreak: str, fractions: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """``(group, <name>...)``: for each named fraction, the exact quantile of
    the non-null ``value`` rows of each group.  ``tiebreak`` must be unique
    per row (an id); it only spreads equal values over partitions."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(group, value, tiebreak).where(F.col(value).isNotNull())
    placed = cut_lineage(
        rows.repartitionByRange(parts, group, value, tiebreak).withColumn("pid", F.spark_partition_id())
    )
    # One row per (partition, group): the number of rows it holds and how
    # many rows of the same group lie in earlier partitions.
    counts = placed.groupBy("pid", group).agg(F.count("*").alias("c"))
    before = Window.partitionBy(group).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("c").over(before), F.lit(0))).withColumn(
        "n", F.sum("c").over(Window.partitionBy(group))
    )
    local = F.row_number().over(Window.partitionBy("pid", group).orderBy(value, tiebreak))
    numbered = placed.withColumn("r", local)
    on = (numbered["pid"] == offsets["pid"]) & numbered[group].eqNullSafe(offsets[group])
    ranked = numbered.join(offsets, on).select(
        numbered[group].alias(group), value, (F.col("offset") + F.col("r")).alias("rank"), "n"
    )
    pos = {name: F.lit(1.0) + (F.col("n") - 1) * F.lit(float(f)) for name, f in fractions.items()}
    wanted = F.lit(False)
    for p in pos.values():
        wanted = wanted | (F.col("rank") == F.floor(p)) | (F.col("rank") == F.ceil(p))
    picked = ranked.where(wanted)
    aggs = []
    for name, p in pos.items():
        aggs.append(F.max(F.when(F.col("rank") == F.floor(p), F.col(value))).alias(f"{name}_lo"))
        aggs.append(F.max(F.when(F.col("rank") == F.ceil(p), F.col(value))).alias(f"{name}_hi"))
        aggs.append(F.first(p - F.floor(p)).alias(f"{name}_d"))
    ends = picked.groupBy(group).agg(*aggs)
    return ends.select(
        group,
        *[
            (F.col(f"{n}_lo") + F.col(f"{n}_d") * (F.col(f"{n}_hi") - F.col(f"{n}_lo"))).alias(n)
            for n in fractions
        ],
    )
