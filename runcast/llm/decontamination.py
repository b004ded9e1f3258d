"""Benchmark passages in training text, found through FM-indexes.

Benchmark items are cut into phrases of consecutive words. Each task indexes
its shard of the training text: the suffixes are sorted, their preceding words
kept in a wavelet tree that counts any word before any place, and every 16th
suffix position is remembered. A phrase is then searched backwards, word by
word, for all phrases at once; its occurrences are located by stepping back to
a remembered position, and the words they cover are merged into spans.

Words that no phrase holds cannot be part of a match. They only separate, and
stretches of the text too short for any phrase between them are left out of
the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.llm.common import as_bytes, portions
from runcast.sources.tables import read_table

WINDOW = 13
#: Bytes of benchmark text that one search holds in memory; a larger benchmark
#: is searched in several blocks.
BLOCK_BYTES = 8_000_000
#: Bytes of training text in one index, and the step of remembered positions.
SHARD_BYTES, STEP = 8_000_000, 16
#: Digits, ASCII letters (lower-cased) and all bytes of other characters are
#: kept, anything else separates words.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class Phrases:
    """Distinct phrases as rows of word numbers from 1, filled up with 0 in
    front, and the items that hold each."""

    numbers: dict[bytes, int]
    rows: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, benchmark: list[tuple[str | None, bytes]]) -> Phrases:
        numbers: dict[bytes, int] = {}
        found: dict[tuple, set] = {}
        for item, text in benchmark:
            ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
                found.setdefault(tuple(ids[i : i + WINDOW]), set()).add(item)
        rows = np.array([(0,) * (WINDOW - len(p)) + p for p in found], np.int64).reshape(-1, WINDOW)
        return cls(numbers, rows, [sorted(i for i in s if i is not None) for s in found.values()])


class FMIndex:
    """Over ``text``, words numbered from 1 with 0 between stretches."""

    def __init__(self, text: np.ndarray):
        n, gaps = len(text), text == 0
        # Each 0 sorts by its place, so no comparison of suffixes passes it.
        rank, width = np.where(gaps, np.cumsum(gaps), text + gaps.sum()), 1
        order = np.argsort(rank, kind="stable")
        while True:
            ranked = rank[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[0, ranked[1:] != ranked[:-1]])
            if rank[order[-1]] == n - 1:
                break
            rank = rank * (n + 1) + np.r_[rank[width:] + 1, np.zeros(min(width, n), np.int64)][:n]
            order, width = np.argsort(rank, kind="stable"), width * 2
        before = text[order - 1]  # the first suffix is preceded by the last word, a 0
        self.starts = np.r_[0, np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))]
        self.before = before
        self.marked = (order % STEP == 0) | (before == 0)
        self.nth_mark, self.positions = np.cumsum(self.marked) - 1, order[self.marked]
        self.levels = []  # of the wavelet tree: ones up to each place, and all zeros
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (before >> bit) & 1
            self.levels.append((bit, np.r_[0, np.cumsum(ones)], n - int(ones.sum())))
            before = np.r_[before[ones == 0], before[ones == 1]]

    def rank(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each word is among the first ``place`` of ``before``."""
        first = np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            one = (word >> bit) & 1 == 1
            first, place = (np.where(one, zeros + ones[x], x - ones[x]) for x in (first, place))
        return place - first

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the phrase's row, and where in the text it begins."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        which = np.flatnonzero(phrases.max(1, initial=0) < len(self.starts) - 1)
        for column in phrases.T[::-1]:
            which = which[(high > low)[which]]
            now = which[column[which] > 0]
            word = column[now]
            low[now], high[now] = (self.starts[word] + self.rank(word, x[now]) for x in (low, high))
        which = which[(high > low)[which]]
        count = (high - low)[which]
        phrase = np.repeat(which, count)
        row = np.repeat(low[which] - np.cumsum(count) + count, count) + np.arange(count.sum())
        start, steps, left = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(left):
            done = self.marked[row]
            start[left[done]] = self.positions[self.nth_mark[row[done]]] + steps
            left, row, steps = left[~done], row[~done], steps + 1
            word = self.before[row]
            row = self.starts[word] + self.rank(word, row)
        return phrase, start


def _stretches(ids: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts of ``ids`` between zeros that have ``shortest`` words or
    more, each followed by a 0, and the place of each word in ``ids``."""
    edge = np.flatnonzero(np.diff(np.r_[0, ids > 0, 0]))
    begin, end = edge[::2], edge[1::2]
    long = end - begin >= shortest
    begin, size = begin[long], (end - begin)[long] + 1
    place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    return ids[place], place


def _find(texts: pa.Array, phrases: Phrases) -> Iterator[tuple]:
    """For each text: its number of words, the spans of words that phrases
    cover, and the items of these phrases."""
    number, ids, sizes = phrases.numbers.get, [], []
    for text in texts:
        words = words_of(text.as_py())
        sizes.append(len(words))
        ids += [np.fromiter(map(number, words, repeat(0)), np.int64, len(words)), np.zeros(1, np.int64)]
    ends = np.cumsum(np.array(sizes) + 1)
    ids = np.concatenate(ids)
    text, place = _stretches(ids, int((phrases.rows > 0).sum(1).min(initial=WINDOW)))
    spans, items = [[] for _ in sizes], [set() for _ in sizes]
    if len(text) and len(phrases.rows):
        phrase, start = FMIndex(text).search(phrases.rows)
        start = place[start]
        cover = np.zeros(len(ids) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + (phrases.rows[phrase] > 0).sum(1), -1)
        edge = np.flatnonzero(np.diff(np.r_[0, np.cumsum(cover) > 0]))
        for begin, end in zip(edge[::2].tolist(), edge[1::2].tolist()):
            doc = int(np.searchsorted(ends, begin, "right"))
            first = int(ends[doc]) - sizes[doc] - 1
            spans[doc].append({"start": begin - first, "end": end - first})
        pairs = np.unique(np.searchsorted(ends, start, "right") * len(phrases.rows) + phrase)
        for doc, p in zip((pairs // len(phrases.rows)).tolist(), (pairs % len(phrases.rows)).tolist()):
            items[doc].update(phrases.items[p])
    return zip(sizes, spans, map(sorted, items))


SPANS = "array<struct<start: bigint, end: bigint>>"


def _search(text: Column, phrases: Phrases) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])

    def search(texts: pa.Array) -> pa.Array:
        rows = [r for part in portions(texts, SHARD_BYTES) for r in _find(part, phrases)]
        return pa.array([dict(zip(("n_words", "spans", "items"), r)) for r in rows], kind)

    return F.arrow_udf(search, f"struct<n_words: bigint, spans: {SPANS}, items: array<string>>", F.ArrowUDFType.SCALAR).asNondeterministic()(text)


def _merge_spans(lists: pa.Array) -> pa.Array:
    out = []
    for spans in lists.to_pylist():
        merged: list[dict] = []
        for span in sorted(spans, key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        out.append(merged)
    return pa.array(out, lists.type)


def _blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    rows, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), as_bytes("text")).toLocalIterator():
        rows.append((item, bytes(text)))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield Phrases.of(rows)
            rows, size = [], 0
    yield Phrases.of(rows)


def benchmark_overlap(text: Column | str, benchmark: DataFrame) -> Column:
    """A struct for each text: ``n_words``, ``spans`` (merged, from the first
    covered word to behind the last) and ``items``, the sorted ids of the
    benchmark items (``item_id``, ``text``) with a phrase in the text.

    A phrase is ``WINDOW`` words of an item in a row, or a shorter item whole.
    Null texts have no words. An item without an id covers words but is not
    listed; repeated ids are listed once."""
    found = [_search(as_bytes(text), phrases) for phrases in _blocks(benchmark)]
    if len(found) == 1:
        return found[0]
    spans = F.arrow_udf(_merge_spans, SPANS, F.ArrowUDFType.SCALAR)(F.flatten(F.array(*[f["spans"] for f in found])))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in found]))))
    return F.struct(found[0]["n_words"].alias("n_words"), spans.alias("spans"), items.alias("items"))


def _judged(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row`` (the document), ``found`` and what follows from it."""
    found = docs.select(F.struct(*docs.columns).alias("row"), benchmark_overlap("text", benchmark).alias("found"))
    covered = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    judged = found.select("row", "found", covered.alias("n_hit"))
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("found.n_words")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``n_words``,
    ``n_hit`` (words inside benchmark phrases), the ``spans`` and ``items``
    of :func:`benchmark_overlap`, and whether the document is contaminated:
    at least a twentieth of its words is hit."""
    judged = _judged(docs.select("doc_id", "text"), benchmark)
    return judged.select("row.doc_id", "found.n_words", "n_hit", "found.spans", "found.items", "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all columns."""
    return _judged(docs, benchmark).where("not contaminated").select("row.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Search every document for passages of the benchmark."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
