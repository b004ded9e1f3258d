"""Logistic regressions that each leave out one fold, fitted side by side.

The models of all folds learn in the same passes over the data. Each model fills
missing values with the medians of its own training rows and scales by their
spread. Both are linear in the row's values, its missing marks and a constant, so
tasks add up gradients over these columns for all models at once, and the driver,
which holds a few numbers per column and fold, turns them into each model's step.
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

#: How many points of equal weight stand for a fold's values of a column.
POINTS = 500


def _columns(numbers: pa.Array, groups: pa.Array) -> np.ndarray:
    """Per row: its numbers (0 if missing), missing marks, groups and a one."""
    known = np.asarray(numbers.flatten(), float).reshape(len(numbers), -1)
    missing = np.isnan(known)
    groups = np.asarray(groups.flatten(), float).reshape(len(groups), -1)
    return np.concatenate([np.where(missing, 0, known), missing, groups, np.ones((len(known), 1))], 1)


def _chances(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(columns @ weights, -500, 500)))


def _medians(rows: DataFrame, folds: int) -> np.ndarray:
    """By fold and number: the median of the other folds, to about 0.1 %."""
    size = rows.select(F.max(F.size("numbers"))).head()[0] or 0
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    values = rows.select("fold", F.posexplode("numbers").alias("i", "value")).where(~F.isnan("value"))
    found = values.groupBy("fold", "i").agg(F.count("*"), F.percentile_approx("value", ranks, 2000)).collect()  # one row a fold and number
    medians = np.zeros((folds, size))
    for i in range(size):
        parts = [(fold, count, points) for fold, number, count, points in found if number == i]
        if parts:
            points = np.concatenate([p for _, _, p in parts])
            weight, fold = (np.repeat(x, POINTS) for x in ([n for _, n, _ in parts], [f for f, _, _ in parts]))
            order = np.argsort(points, kind="stable")
            for k in range(folds):
                share = np.cumsum((weight * (fold != k))[order])
                medians[k, i] = points[order][np.searchsorted(share, share[-1] / 2)] if share[-1] else 0
    return medians


def _sums(weights: np.ndarray | None, folds: int):
    """A task's sums. Without ``weights`` of models: for each fold, the columns,
    their squares and the rows' weight; else all gradients and a curvature."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0.0, 0.0]
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = _columns(batch["numbers"], batch["groups"])
            y, w, fold = (batch[c].to_numpy() for c in ("y", "w", "fold"))
            mine = fold[:, None] == np.arange(folds)
            if weights is None:
                new = mine.T @ np.concatenate([columns, w[:, None]], 1), mine.T @ columns**2
            else:
                p = _chances(columns, weights)
                bend = w * (p * (1 - p)).mean(1)
                new = columns.T @ (~mine * w[:, None] * (p - y[:, None])), columns.T @ (columns * bend[:, None])
            total = [a + b for a, b in zip(total, new)]
        if np.ndim(total[0]):
            yield pa.RecordBatch.from_pydict({"first": [total[0].tobytes()], "second": [total[1].tobytes()]})

    return add


def fit(rows: DataFrame, folds: int, penalty: float = 0.01, passes: int = 25) -> np.ndarray:
    """The weights of one model per fold, which saw all other folds; for
    :func:`score`. ``rows``: ``numbers`` (array, NaN where missing), ``groups``
    (array of 0 and 1), ``y`` (0 or 1), ``w`` (the row's weight) and ``fold``."""

    def summed(weights: np.ndarray | None, *widths: int) -> list[np.ndarray]:
        parts = rows.mapInArrow(_sums(weights, folds), "first binary, second binary").collect()  # one row a task
        return [sum(np.frombuffer(p[i], float) for p in parts).reshape(-1, width) for i, width in enumerate(widths)]

    medians = _medians(rows, folds)
    numbers = medians.shape[1]
    size = 2 * numbers + (rows.select(F.max(F.size("groups"))).head()[0] or 0) + 1
    sums, squares = (x.sum(0) - x for x in summed(None, size + 1, size))
    count, weight = np.maximum(sums[:, size - 1], 1), np.maximum(sums[:, size], 1e-9)
    # A model's inputs, from the columns: missing marks bring in the median, and all but the constant are scaled.
    inputs = np.zeros((folds, size, size - numbers))
    at = np.arange(numbers)
    inputs[:, at, at], inputs[:, numbers + at, at] = 1, medians
    rest = np.arange(numbers, size - numbers)
    inputs[:, numbers + rest, rest] = 1
    mean = np.einsum("kc,kci->ki", sums[:, :size], inputs) / count[:, None]
    spread = np.sqrt(np.maximum(np.einsum("kc,kci->ki", squares, inputs**2) / count[:, None] - mean**2, 0))
    spread[:, -1] = 1
    inputs *= np.divide(1, spread, out=np.zeros_like(spread), where=spread > 1e-9 * np.abs(mean))[:, None, :]
    held = np.full(size - numbers, penalty)
    held[-1] = 0
    model = np.zeros((folds, size - numbers))
    for _ in range(passes):
        slopes, bend = summed(np.einsum("kci,ki->ck", inputs, model), folds, size)
        # The folds' models differ little, so one curvature serves all.
        bend = np.einsum("kci,cd,kdj->kij", inputs, bend / weight.max(), inputs) + np.diag(held + 1e-9)
        slope = np.einsum("kci,ck->ki", inputs, slopes) / weight[:, None] + held * model
        step = np.linalg.solve(bend, slope[..., None])[..., 0]
        model -= step
        if np.abs(step).max() < 1e-6:
            break
    return np.einsum("kci,ki->ck", inputs, model)


def score(weights: np.ndarray) -> Column:
    """The probability that ``y`` is 1, by the model that did not see the row's
    fold, from the columns ``numbers``, ``groups`` and ``fold``."""

    def chance(numbers: pa.Array, groups: pa.Array, fold: pa.Array) -> pa.Array:
        if not len(fold):
            return pa.array([], pa.float64())
        own = weights.T[fold.to_numpy()]
        found = (_columns(numbers, groups) * own).sum(1)
        return pa.array(1 / (1 + np.exp(-np.clip(found, -500, 500))))

    return F.arrow_udf(chance, "double", F.ArrowUDFType.SCALAR)("numbers", "groups", "fold")
