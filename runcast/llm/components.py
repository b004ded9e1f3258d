"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcast.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of one integer type. Returns one row
    ``(node, root)`` for every node that has a link to another node; ``root``
    is the smallest node that it can reach.

    Every step links each node's larger neighbours to its smallest one, then
    does the same with its smaller neighbours, until nothing changes: the
    links are then stars around the roots. A step is one aggregation, which
    combines before its shuffle, and one join, whose hot keys adaptive
    execution splits; no neighbour list is ever gathered."""
    a, b = links.columns
    now = cut_lineage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    mark = _mark(now)
    while mark[0]:
        now = cut_lineage(_small_star(_large_star(now)))
        was, mark = mark, _mark(now)
        if was == mark:
            break
    members = now.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return members.union(roots)


def _mark(links: DataFrame) -> tuple:
    """A checksum of a link table, whose rows are distinct."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``labels`` (each named by its smallest position)
    that the links ``a[i] - b[i]`` between positions connect."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        new = new[labels]
        if np.array_equal(new, labels):
            return labels
        labels = new
