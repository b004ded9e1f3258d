"""The last steps of k-means over a large table: centres move to the means of
their points until no point changes its centre.

Each pass sums the points of every centre inside the tasks; a task returns one
row of sums, and these are added up in the order of the partitions. Equal
assignments therefore give equal centres to the last bit, whichever task ends
first, and the passes end.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcast.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances less the point's own squared length."""
    return (centers**2).sum(1) - 2 * points @ centers.T


def _points(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(-1, size)


def _sums(centers: np.ndarray):
    """Per task: the sums and numbers of the points of each centre, and the
    total squared distance."""
    k, size = centers.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sums, cost = np.zeros((k, size + 1)), 0.0
        for batch in batches:
            points = _points(batch["point"], size)
            far = _distances(points, centers)
            near = far.argmin(1)
            cost += far.min(1).sum() + (points**2).sum()
            mine = (near == np.arange(k)[:, None]).astype(float)
            sums += np.concatenate([mine @ points, mine.sum(1, keepdims=True)], 1)
        row = [[TaskContext.get().partitionId()], [sums.tobytes()], [cost]]
        yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1], pa.binary()), pa.array(row[2], pa.float64())], ["part", "sums", "cost"])

    return add


def settled_centers(points: DataFrame, column: str, centers: np.ndarray) -> np.ndarray:
    """``centers`` moved until every point of ``column`` (arrays of doubles) is
    nearest to the mean of its own centre's points. Moves that no longer lower
    the total distance are between centres equally near, and end it too."""
    rows, last = points.select(F.col(column).alias("point")), np.inf
    while True:
        parts = rows.mapInArrow(_sums(centers), "part int, sums binary, cost double").collect()  # one row a task
        parts.sort(key=lambda r: r.part)
        total = sum(np.frombuffer(r.sums, float).reshape(len(centers), -1) for r in parts)
        cost, count = sum(r.cost for r in parts), total[:, -1:]
        moved = np.where(count > 0, total[:, :-1] / np.maximum(count, 1), centers)
        if np.array_equal(moved, centers) or cost >= last:
            return centers
        centers, last = moved, cost


def nearest(column: str, centers: np.ndarray) -> Column:
    """The position of the centre nearest to each point, from 0."""

    def find(points: pa.Array) -> pa.Array:
        return pa.array(_distances(_points(points, centers.shape[1]), centers).argmin(1), pa.int32())

    return F.arrow_udf(find, "int", F.ArrowUDFType.SCALAR)(column)
