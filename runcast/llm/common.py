"""Helpers shared by the text operators."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcast.session import cut_lineage, ship_with_tasks

ship_with_tasks(sys.modules[__package__])


def as_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of a text column; a null text is an empty one."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b""))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a binary array on end, without a copy,
    and the offsets at which each value starts (one more than values)."""
    wide = pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def crc_remainder(doc_id: Column | str, parts: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo
    ``parts``. A document without an id falls in no fold (null)."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased code points of all texts of an array on end, and the
    offsets at which each text starts (one more than texts). Null texts are
    empty ones."""
    lower = [(t or "").lower() for t in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, lower)])
    return np.frombuffer("".join(lower).encode("utf-32-le", "replace"), "<u4"), offsets


def ngram_hashes(codes: np.ndarray, sizes: tuple[int, ...]):
    """For each n of ``sizes`` (rising), n and the 32-bit hash of the n
    codes that start at each position with n codes left."""
    code_hash = codes * np.uint32(0x9E3779B1)
    code_hash ^= code_hash >> np.uint32(15)
    rolled, n = code_hash, 1
    for size in sizes:
        while n < size:
            rolled = rolled[:-1] * np.uint32(0x85EBCA6B) + code_hash[n:]
            n += 1
        yield size, rolled ^ (rolled >> np.uint32(16))


def portions(texts: pa.Array, size: int = 1_000_000):
    """Slices of an array of texts (or lists) of about ``size`` bytes (or
    values), so that what is computed for each takes bounded memory; a longer
    text is a slice by itself."""
    lengths = pc.list_value_length(texts) if pa.types.is_list(texts.type) else pc.binary_length(texts)
    ends, start = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with two more columns: ``place``, the position (from 0) among
    the rows of the same ``group`` by the columns ``order``, and ``group_size``.
    ``group`` must not be null. The rows are sorted over all tasks, so that a
    group of any size is spread; only counts of each group and task are joined."""
    rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = cut_lineage(rows.withColumn("_at", F.monotonically_increasing_id()))  # the task, then the row in it
    counts = rows.groupBy(group, F.shiftright("_at", 33).alias("_task")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("_group"), "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("group_size")
    )
    same = (F.col(group) == F.col("_group")) & (F.shiftright("_at", 33) == F.col("_task"))
    return rows.join(starts, same).withColumn("place", F.col("_at") + F.col("_shift")).drop("_group", "_task", "_at", "_shift")
