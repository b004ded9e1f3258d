"""Exact k nearest neighbours (Euclidean) within one table of points, by
comparing blocks of points.

Copies collapse first: points with the same vector become one distinct
point that carries its ``k + 1`` smallest keys.  The keys are picked with a
limited window, which Spark applies per map partition before the shuffle,
so a vector held by a third of all points moves only ``k + 1`` rows per
partition and never becomes a group of all-pairs comparisons.

Distinct points are compared in blocks, and a task keeps only each point's
nearest ``k + 1`` of a block, so pairs of points are never rows and dense
regions cost no more than others.  A point's nearest of all blocks are then
merged, and each original point takes its vector's list without itself.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcast.operators.blocks import compare_blocks, found_pairs, lowest
from runcast.session import cut_lineage, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: The most points of a block, and how many distances are worked out at once.
BLOCK, CELLS = 20_000, 200_000


def _nearest_of_block(keep: int):
    """The ``keep`` points of one block nearest to each point of another."""

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        right, found = right.sort_by("pid"), []
        a, b = left["pid"].to_numpy(), right["pid"].to_numpy()
        if len(a) and len(b):
            x, y = (np.array(t["vec"].to_pylist(), float).reshape(len(t), -1).T for t in (left, right))
            step = max(1, CELLS // len(b))
            for low in range(0, len(a), step):
                square = 0.0
                for mine, other in zip(x[:, low : low + step], y):
                    apart = mine[:, None] - other
                    square += apart * apart
                row, column, value = lowest(np.sqrt(square), keep)
                found.append((a[low : low + step][row], b[column], value))
        return found_pairs(found, left.schema.field("pid").type, "distance")

    return nearest


def k_nearest(points: DataFrame, key: str, vec: str, k: int, block: int = BLOCK) -> DataFrame:
    """``(key, neighbour, rank, distance)`` for each point's k nearest other
    points (fewer if the table is smaller), ties by smaller neighbour key. A
    task compares at most about ``block`` points with as many others."""
    pts = cut_lineage(points.select(key, vec))
    want = min(k, max(pts.count() - 1, 0))
    kind = dict(pts.dtypes)[key]
    if want == 0:
        return pts.sparkSession.createDataFrame([], f"{key} {kind}, neighbour {kind}, rank int, distance double")
    keep = want + 1
    first = F.row_number().over(Window.partitionBy(vec).orderBy(key))
    distinct = cut_lineage(
        pts.withColumn("r", first).where(F.col("r") <= keep)
        .groupBy(vec).agg(F.array_sort(F.collect_list(key)).alias("keys"))
        .withColumn("pid", F.col("keys")[0])
    )
    ours = distinct.select("pid", F.col(vec).alias("vec"))
    found = compare_blocks(ours, ours, "pid", _nearest_of_block(keep), f"a {kind}, b {kind}, distance double", block)

    def best(entries: DataFrame, by: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("a").orderBy("distance", by))
        return entries.withColumn("r", rank).where(F.col("r") <= keep).drop("r")

    # No copy of a point beyond the nearest k + 1 distinct ones can be among the nearest k + 1.
    near = best(found, "b").join(distinct.select(F.col("pid").alias("b"), "keys"), "b")
    near = best(near.select("a", "distance", F.explode("keys").alias("nb")), "nb")
    # At most k + 1 entries per distinct point, sorted by distance then key.
    lists = near.groupBy("a").agg(F.array_sort(F.collect_list(F.struct("distance", "nb"))).alias("near"))
    by_vec = distinct.select(vec, F.col("pid").alias("a")).join(lists, "a").select(vec, "near")
    mine = pts.join(by_vec, vec).select(
        key, F.slice(F.filter("near", lambda e: e["nb"] != F.col(key)), 1, want).alias("near")
    )
    return mine.select(key, F.posexplode("near").alias("pos", "e")).select(
        key, F.col("e.nb").alias("neighbour"), (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.distance").alias("distance"),
    )
