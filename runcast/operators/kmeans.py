"""K-means for many small groups at once (one colour palette per image).

Each image is at most 20 x 20 pixels, so a group is bounded; Spark
partitions the work by image and a short NumPy Lloyd iteration runs inside
each group through ``applyInArrow``.  Pixels are first reduced to distinct
colours with a count, and the count is the weight, so repeated colours cost
nothing.  Several seeded restarts run per group (k-means++ starts) and the
lowest squared error wins.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcast.session import ship_with_tasks

ASSIGN_SCHEMA = "group_key bigint, k int, r int, g int, b int, cluster int, n bigint, cr double, cg double, cb double, sse double"
_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
ASSIGNED = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, ASSIGN_SCHEMA.split(", "))])


def _starts(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` k-means++ centres; the first of them are those for a smaller k."""
    rng, centers, d2 = np.random.default_rng(seed), np.full((k, points.shape[1]), np.inf), 1.0
    for i in range(k):
        mass = weights * d2
        if mass.sum() <= 0:
            break
        share = np.cumsum(mass / mass.sum())
        centers[i] = points[np.searchsorted(share / share[-1], rng.random(), side="right")]
        d2 = np.minimum(d2 if i else np.inf, ((points - centers[i]) ** 2).sum(axis=1))
    return centers


def lloyd(points: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted k-means from several ``starts`` (start, centre, coordinate) side
    by side; returns (labels, centers) of the one with the lowest squared error.
    Runs to a fixed point, so every point ends nearest its own centre. A
    centre without points is infinitely far away."""
    runs, k, size = starts.shape
    centers, labels, moving = starts.copy(), np.full((runs, len(points)), -1), np.arange(runs)
    columns = points.T.copy()
    summed = [np.tile(v, runs) for v in (weights, *(weights * columns))]

    def distances(some: np.ndarray) -> np.ndarray:
        return sum(np.square(column - some[:, :, i, None]) for i, column in enumerate(columns))

    while True:
        new = distances(centers[moving]).argmin(axis=1)
        moved = (new != labels[moving]).any(axis=1)
        moving, new = moving[moved], new[moved]
        if not len(moving):
            break
        labels[moving] = new
        at = (new + np.arange(len(moving))[:, None] * k).ravel()
        count, *sums = [np.bincount(at, v[: len(at)], len(moving) * k) for v in summed]
        mean = np.full((len(count), size), np.inf)
        np.divide(np.stack(sums, 1), count[:, None], out=mean, where=count[:, None] > 0)
        centers[moving] = mean.reshape(-1, k, size)
    best = (distances(centers).min(axis=1) * weights).sum(axis=1).argmin()
    used, labels = np.unique(labels[best], return_inverse=True)
    return labels, centers[best][used]


def _fit_group(ks: list[int], restarts: int = 4):
    """The clusters of one group's colours for every k."""

    def fit(colors: pa.Table) -> pa.Table:
        colors = colors.sort_by([(c, "ascending") for c in "rgb"])  # so that the start does not depend on the order of arrival
        seed = colors["group_key"][0].as_py() * 1009
        points = np.stack([colors[c].to_numpy() for c in "rgb"], 1).astype(float)
        weights = colors["n"].to_numpy().astype(float)
        most = min(max(ks), len(points))
        starts = np.stack([_starts(points, weights, most, seed + r) for r in range(restarts)])
        parts = []
        for k in ks:
            labels, centers = lloyd(points, weights, starts[:, :k])
            mine = centers[labels]
            error = ((points - mine) ** 2).sum(axis=1) * weights
            parts.append((np.full(len(points), k), labels, *mine.T, error))
        found = dict(zip(("k", "cluster", "cr", "cg", "cb", "sse"), map(np.concatenate, zip(*parts))))
        found |= {c: np.tile(colors[c].to_numpy(), len(ks)) for c in colors.column_names}
        return pa.table([pa.array(found[f.name]).cast(f.type) for f in ASSIGNED], ASSIGNED)

    return fit


def group_kmeans(colors: DataFrame, group: str, ks: list[int]) -> DataFrame:
    """K-means per ``(group, k)`` over ``(group, r, g, b, n)`` colour counts.

    Returns one row per group, k and distinct colour with its cluster, its
    count, the cluster mean and the colour's weighted squared error.  A group's
    starts serve every k.
    """
    ship_with_tasks(sys.modules[__name__])
    groups = colors.select(F.col(group).cast("bigint").alias("group_key"), "r", "g", "b", "n")
    out = groups.groupBy("group_key").applyInArrow(_fit_group([int(k) for k in ks]), ASSIGN_SCHEMA)
    return out.withColumnRenamed("group_key", group)
