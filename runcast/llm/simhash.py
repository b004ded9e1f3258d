"""Near-duplicate documents by SimHash fingerprints and a Gray-order
hierarchical index.

A fingerprint condenses the word shingles of a text into 64 bits; texts that
share most shingles differ in few bits. To find all fingerprints within a few
bits of each other, they are first spread over the cluster by pairs of equal
bit blocks: of ``d + 2`` blocks, at least two are untouched by ``d``
differing bits, so each link meets in one group. Within a group the
fingerprints are sorted by Gray rank, which puts those with equal patterns
side by side, and an index is built over them: an upper node holds the bits
that all fingerprints below it share. Two nodes are compared by the bits that
both hold; once these differ in too many, everything below is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.llm.common import as_bytes
from runcast.llm.components import connected_components, join_labels
from runcast.session import cut_lineage
from runcast.sources.tables import read_table

SEED = 42
#: Fingerprints of one group that one task compares; larger groups are split.
GROUP_ROWS = 8192
#: Children of a node of the index, and node pairs compared at a time.
FAN, PAIRS = 8, 1_000_000


def fingerprint(text: bytes, words: int) -> int:
    """The signed 64-bit SimHash of a text: a bit is set if it is set in over
    half of the XXH64 hashes of the text's shingles of ``words`` words,
    repeats included. Fewer words form one shingle; no words give 0."""
    parts = text.lower().split()
    if not parts:
        return 0
    words = min(words, len(parts))
    line = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(parts) - words + 1]
    ends = ends[words - 1 :]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 100_000):
        cut = zip(starts[at : at + 100_000].tolist(), ends[at : at + 100_000].tolist())
        hashes = np.array([digest(line[a:b], SEED) for a, b in cut], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(text: Column | str, words: int) -> Column:
    """The SimHash (long) of a text column; null and blank texts give 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), words) for x in texts], pa.int64())

    return simhash(as_bytes(text))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """The hierarchy over fingerprints of several groups. ``group`` and
    ``code`` must be sorted by group, then Gray rank. Level 0 holds the
    fingerprints; each node above holds up to ``FAN`` neighbours of the level
    below, of one group, until each group has a single top node."""

    def __init__(self, group: np.ndarray, code: np.ndarray):
        self.levels = [(code, np.full(len(code), ~np.uint64(0)), None, None)]
        ones = zeros = code  # bits that are set in all below, and in any
        while True:
            new = np.r_[True, group[1:] != group[:-1]]
            start = np.flatnonzero(new)
            if len(start) == len(group):
                break
            place = np.arange(len(group)) - start[np.cumsum(new) - 1]
            first = np.flatnonzero(place % FAN == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(zeros, first)
            self.levels.append((ones, ~(ones ^ zeros), first, np.diff(np.r_[first, len(group)])))
            group = group[first]

    def components(self, distance: int) -> np.ndarray:
        """For each fingerprint, the first position of those that it reaches
        by links of at most ``distance`` bits within its group."""
        code = self.levels[0][0]
        labels = np.arange(len(code))
        top = len(self.levels) - 1
        whole = np.arange(len(self.levels[top][0]))
        todo = [(top, whole, whole)]
        while todo:
            level, a, b = todo.pop()
            if level == 0:
                labels = join_labels(labels, a, b)
                continue
            _, _, first, count = self.levels[level]
            sizes = count[a] * count[b]
            if (total := int(sizes.sum())) > PAIRS and len(a) > 1:
                half = len(a) // 2
                todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            pair = np.repeat(np.arange(len(a)), sizes)
            nth = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            below_a = first[a[pair]] + nth // count[b[pair]]
            below_b = first[b[pair]] + nth % count[b[pair]]
            held, mask = self.levels[level - 1][:2]
            apart = np.bitwise_count((held[below_a] ^ held[below_b]) & mask[below_a] & mask[below_b])
            keep = (apart <= distance) & ((below_a < below_b) if level == 1 else (below_a <= below_b))
            below_a, below_b = below_a[keep], below_b[keep]
            if level == 1:  # what is linked already needs no second link
                fresh = labels[below_a] != labels[below_b]
                below_a, below_b = below_a[fresh], below_b[fresh]
            if len(below_a):
                todo.append((level - 1, below_a, below_b))
        return labels


def _group_links(group: np.ndarray, code: np.ndarray, node: np.ndarray, distance: int) -> pa.RecordBatch:
    order = np.lexsort((gray_rank(code), group))
    group, code, node = group[order], code[order], node[order]
    same = group[1:] == group[:-1]
    shared = np.r_[same, False] | np.r_[False, same]  # alone in its group: no links
    group, code, node = group[shared], code[shared], node[shared]
    root = GrayIndex(group, code).components(distance) if len(code) else np.empty(0, int)
    linked = root != np.arange(len(root))
    return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])


def _links(distance: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            if not batch.num_rows:
                continue
            rest = [np.concatenate([x, y.to_numpy(zero_copy_only=False)]) for x, y in zip(rest, batch.columns)]
            full = int(np.searchsorted(rest[0], rest[0][-1]))  # the last group may go on
            if full:
                yield _group_links(rest[0][:full], rest[1][:full].view(np.uint64), rest[2][:full], distance)
                rest = [x[full:] for x in rest]
        if len(rest[0]):
            yield _group_links(rest[0], rest[1].view(np.uint64), rest[2], distance)

    return search


def fingerprint_links(codes: DataFrame, distance: int) -> DataFrame:
    """``codes`` has distinct fingerprints ``code`` and their names ``node``
    (both long). Returns links ``(a, b)`` between nodes that connect the same
    nodes as all pairs of fingerprints within ``distance`` bits would, but no
    more than one link for each fingerprint and group."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = codes.select(
        "code", "node", F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])).alias("key")
    )
    # A very large group becomes parts, and each pair of parts a group of its own.
    large = keyed.groupBy("key").count().where(F.col("count") > GROUP_ROWS)
    large = large.select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("key", F.least(part, other), F.greatest(part, other)))
    grouped = keyed.join(large, "key", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(meets)).alias("key"), "code", "node"
    )
    return grouped.repartition("key").sortWithinPartitions("key").mapInArrow(_links(distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` has ``doc_id`` (integer) and ``text``; other columns are
    ignored. Returns for each row ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``: the smallest id reachable over links of at most
    ``distance`` differing bits.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Rows that repeat are all returned. A row without an id is returned
    with the component of its fingerprint, and joins no two others."""
    coded = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprints("text", words).alias("code")))
    codes = cut_lineage(coded.groupBy("code").agg(F.min("doc_id").alias("node")))
    roots = connected_components(fingerprint_links(codes.where("node is not null"), distance))
    classes = codes.join(roots, "node", "left").select("code", F.coalesce("root", "node").alias("component_id"))
    return coded.join(classes, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each component of near-duplicate
    rows (see :func:`near_duplicates`), one row stays, that with the smallest
    id. Rows without an id and rows that repeat one count like any other."""
    rows = cut_lineage(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("at")))
    found = near_duplicates(rows.select(F.col("at").alias("doc_id"), "row.text"), words, distance)
    ids = rows.select("at", F.col("row.doc_id").alias("id")).join(found.select(F.col("doc_id").alias("at"), "component_id"), "at")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "at"))
    kept = ids.groupBy("component_id").agg(first.alias("first")).select("first.at")
    return rows.join(kept, "at", "left_semi").select("row.*")


def document_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of 4 words, links of
    at most 4 differing bits."""
    return near_duplicates(read_table(spark, root, "documents"))
