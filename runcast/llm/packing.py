"""Best-fit packing of documents into token sequences of fixed length.

How many sequences are needed depends only on how many pieces there are of
each length, so that is all the packing looks at: a table of at most
``capacity`` counts, however large the corpus. First, dominance reduction in
the manner of Martello and Toth settles sequences for good: a set of up to
three pieces is fixed if no other set with the same longest piece could do
better. The pieces left are placed longest first, each into the fullest
sequence that still has room. Both steps treat all pieces of a length at once.
The plan then tells each piece its sequence by its number among those of its
length.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from functools import lru_cache
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runcast.llm.common import numbered
from runcast.session import cut_lineage
from runcast.sources.tables import read_table

#: Tokens of a sequence, and the id that ends a document.
CAPACITY, END = 2048, 0
#: Words whose tokens a Python worker remembers.
CACHED_WORDS = 600_000
#: A word with the white space before it. Byte-level tokens never cross from
#: one such unit into the next. (The four separators U+001C to U+001F are
#: white space to Python, but not to the tokenizer.)
UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: Units that the tokenizer splits after the letters only. Its model takes the
#: letters directly, once their bytes are written as characters: those that
#: show in Latin-1 as they are, the others as the characters from U+0100 on.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTES = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in SHOWN)}
BLANK = chr(BYTES[ord(" ")])


class Encoder(dict):
    """Token ids by unit, as little-endian 32-bit numbers on end. Units are
    encoded when they are first looked up."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.model = self.tokenizer.model

    def __missing__(self, unit: str) -> bytes:
        plain = PLAIN.fullmatch(unit)
        if plain and plain[2]:
            found = self[plain[1]] + self[plain[2]]
        else:
            if plain:
                word = unit.replace(" ", BLANK) if unit.isascii() else unit.encode().decode("latin-1").translate(BYTES)
                ids = [t.id for t in self.model.tokenize(word)]
            else:
                ids = self.tokenizer.encode(unit, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[unit] = found
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, UNIT.findall(text)))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, job: str) -> Encoder:
    """The encoder that a Python worker uses for all its tasks of one job, so
    that it encodes a word once, not once a task. Another job starts afresh."""
    return Encoder(tokenizer)


def cut_points(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start and end. Only the first can be
    shorter than ``capacity``."""
    return [0, *range((length - 1) % capacity + 1, length + 1, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """``docs`` has ``doc_id`` and ``text`` (null: empty); ``tokenizer`` is a
    tokenizer's JSON. Returns a row for each piece of at most ``capacity``
    tokens of a document with its end: ``doc_id``, ``piece`` (from 0),
    ``start``, ``length``, ``ids_crc32`` and, ``with_ids``, their ``ids``."""
    fields = {"start": "bigint", "length": "bigint", "ids_crc32": "bigint"} | ({"ids": "binary"} if with_ids else {})
    arrow = pa.list_(pa.struct([(n, pa.binary() if t == "binary" else pa.int64()) for n, t in fields.items()]))

    job = uuid4().hex

    def pieces(texts):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = shared_encoder(tokenizer, job)
        for batch in texts:
            rows = []
            for text in batch:
                ids = encoder.encode(text.as_py() or "") + struct.pack("<I", END)
                cuts = cut_points(len(ids) // 4, capacity)
                parts = [(a, b - a, ids[4 * a : 4 * b]) for a, b in zip(cuts, cuts[1:])]
                rows.append([dict(zip(fields, (start, length, crc32(part), part))) for start, length, part in parts])
            yield pa.array(rows, arrow)

    kind = f"array<struct<{', '.join(f'{n}: {t}' for n, t in fields.items())}>>"
    found = docs.select("doc_id", F.arrow_udf(pieces, kind, F.ArrowUDFType.SCALAR_ITER).asNondeterministic()("text").alias("pieces"))
    return found.select("doc_id", F.posexplode("pieces").alias("piece", "at")).select("doc_id", "piece", "at.*")


class Plan:
    """Where the pieces of each length go, in runs: from piece ``first`` of
    length ``length``, ``each`` pieces a sequence, side by side from
    ``offset``, in sequences counted up from ``sequence``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        """``counts``: number of pieces by length, from 1 to ``capacity``."""
        self.capacity, self.left, self.sequences = capacity, dict(counts), 0
        self.used = dict.fromkeys(counts, 0)
        self.runs: list[tuple[int, int, int, int, int]] = []
        while self._reduce():
            pass
        self.fixed, self.rest = self.sequences, dict(self.left)
        self._best_fit()

    def _place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.used[length], sequence, each, offset))
        self.used[length] += count
        self.left[length] -= count

    def _fix(self, pieces: tuple[int, ...]) -> None:
        """Give as many sequences as there can be to exactly these lengths."""
        times = min(self.left[p] // pieces.count(p) for p in pieces)
        for i, length in enumerate(pieces):
            self._place(length, times, self.sequences, 1, sum(pieces[:i]))
        self.sequences += times

    def _dominant(self, longest: int, lengths: list[int]) -> tuple[int, ...] | None:
        """A set with ``longest`` that is as good as every other: what any
        other set puts beside ``longest`` fits into the places of this one's
        pieces, so the two can be exchanged. ``lengths``: those left, rising."""
        room = self.capacity - longest
        free = lambda n, *taken: self.left[n] - (n == longest) - taken.count(n)
        smallest = [n for n in lengths[:4] for _ in range(min(3, free(n)))][:3]
        if not smallest or smallest[0] > room:
            return (longest,)

        def largest(limit: int, *taken: int) -> int:
            i = bisect_left(lengths, limit + 1) - 1
            while i >= 0 and free(lengths[i], *taken) < 1:
                i -= 1
            return lengths[i] if i >= 0 else 0

        second = largest(room)
        if second == room or sum(smallest[:2]) > room or len(smallest) < 2:
            return longest, second
        if len(smallest) == 3 and sum(smallest) <= room:
            return None  # more than two others may fit; not tried further
        pairs = ((n, largest(min(room - n, n), n)) for n in lengths if n < room and free(n))
        if max((a + b for a, b in pairs if b), default=0) <= second:
            return longest, second
        third = largest(room - second, second)
        longer = [n for n in lengths[bisect_left(lengths, third + 1) :][:3] for _ in range(min(2, free(n)))][:2]
        if third and (len(longer) < 2 or sum(longer) > room):
            return longest, second, third
        return None

    def _reduce(self) -> bool:
        """Fix dominant sets for each length from the longest down; whether
        there were any."""
        before = self.sequences
        for longest in sorted(self.left, reverse=True):
            while self.left[longest]:
                found = self._dominant(longest, sorted(n for n, k in self.left.items() if k))
                if not found:
                    break
                self._fix(found)
        return self.sequences > before

    def _best_fit(self) -> None:
        rooms: list[int] = []  # with room for more, rising
        open_: dict[int, list[tuple[int, int]]] = {}  # runs of sequences by room

        def add(room: int, first: int, count: int) -> None:
            if room and count:
                if room not in open_:
                    insort(rooms, room)
                open_.setdefault(room, []).append((first, count))

        for length in sorted(self.left, reverse=True):
            while count := self.left[length]:
                i = bisect_left(rooms, length)
                if i < len(rooms):
                    room = rooms[i]
                    first, sequences = open_[room].pop()
                    if not open_[room]:
                        del open_[room], rooms[i]
                else:
                    room, first = self.capacity, self.sequences
                    sequences = -(-count // (room // length))
                    self.sequences += sequences
                each = min(room // length, count)
                full = min(sequences, count // each)
                self._place(length, full * each, first, each, self.capacity - room)
                add(room - each * length, first, full)
                add(room, first + full, sequences - full)

    def assign(self, length: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, by their length and their number
        among those of that length."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        key = lambda length, place: length << np.int64(40) | place
        _, first, sequence, each, offset = runs[np.searchsorted(key(runs[:, 0], runs[:, 1]), key(length, place), "right") - 1].T
        return sequence + (place - first) // each, offset + (place - first) % each * length


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Place every piece of ``docs`` (see :func:`token_pieces`; other columns
    are ignored) in a sequence: its columns with ``sequence_id`` and
    ``offset``. Sequences have no gaps. ``with_ids`` adds the tokens.

    Null and empty texts are one token, their end. Rows that repeat an id are
    packed each by itself. An empty table needs no sequences."""
    pieces = token_pieces(docs, tokenizer, capacity, with_ids)
    pieces = cut_lineage(pieces.withColumn("row", F.monotonically_increasing_id()))
    plan = Plan({r.length: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)  # at most ``capacity`` rows

    def assign(length: pa.Array, place: pa.Array) -> pa.Array:
        found = plan.assign(length.to_numpy(zero_copy_only=False), place.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    places = F.arrow_udf(assign, "struct<sequence_id: bigint, offset: bigint>", F.ArrowUDFType.SCALAR)("length", "place")
    placed = numbered(pieces, "length", ["doc_id", "piece", "row"]).withColumn("at", places)
    return placed.select(*[c for c in pieces.columns if c != "row"], "at.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The tokens of each sequence (``sequence_id``, ``ids``: little-endian
    32-bit numbers on end), from pieces packed ``with_ids``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most a sequence's capacity
    whole = F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(whole.alias("ids"))


def byte_level_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer in a tokenizer folder, by default that of the
    environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    packed = pack_documents(read_table(spark, root, "documents"), byte_level_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
