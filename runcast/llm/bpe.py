"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Of all tokens that a byte prefix can end in, exactly one belongs to a valid
BPE encoding of that prefix. A table of these last tokens, filled from left to
right, therefore holds the encodings of all prefixes at once: walking it
backwards gives the tokens, appended bytes only extend it, and after an edit
it stays valid up to the first changed byte.

A token may follow another if merging the bytes of both together gives just
these two, that is, if no merge crosses their border; a sequence in which this holds for all neighbours is the encoding
of its bytes.
"""

from __future__ import annotations

import base64
import math
import os
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.llm.common import portions
from runcast.sources.tables import read_table

#: The pattern that splits a text into pieces, each encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens a task remembers, and pairs of tokens that it has tried.
CACHED_WORDS, CACHED_PAIRS = 150_000, 1 << 18
#: Bytes of text, or tokens, that a task turns over at a time.
PORTION = 1_000_000
#: A word with the blanks before it. No piece goes past such a word's end,
#: unless white space other than blanks follows (``OTHER_SPACE``).
WORD = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: lines of a base64 token and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixTable:
    """The last token of every prefix of ``data``, bytes that can grow."""

    def __init__(self, codec: Codec, data: bytes = b""):
        self.codec, self.data, self.last = codec, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes. Of the tokens that end at a byte, the one that may follow
        the last token before it is the last token there."""
        start, codec = len(self.data), self.codec
        self.data += more
        self.last += [None] * len(more)
        last, tried, follows = self.last, codec.tried, codec.follows
        behind = max(0, start - codec.longest)  # a token may begin in the bytes before
        for end, (size, token) in codec.finder.iter(self.data[behind:].decode("latin-1")):
            end += behind
            if end < start or last[end] is not None:
                continue
            if size > end:
                last[end] = token
                continue
            before = last[end - size]
            valid = tried.get(before << 32 | token)
            if follows(before, token) if valid is None else valid:
                last[end] = token

    def cut(self, size: int) -> None:
        """Keep the first ``size`` bytes."""
        self.data, self.last = self.data[:size], self.last[:size]

    def tokens(self) -> list[int]:
        if self.data in self.codec.ranks:  # a piece that is a token is that token
            return [self.codec.ranks[self.data]]
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.codec.bytes_of[out[-1]])
        return out[::-1]


class Codec:
    """Encodes and decodes by one table of ranks. ``cuts``, found from the
    ranks if not given, says after how many bytes the two tokens meet that
    are merged into each token; a token that no merges lead to has none."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, cuts: dict[bytes, int] | None = None):
        self.ranks, self.bytes_of = ranks, {i: b for b, i in ranks.items()}
        self.split = regex.compile(pattern)
        self.cuts = {t: cut for t in ranks if (cut := self._cut(t))} if cuts is None else cuts
        self.longest = max(map(len, ranks))
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) == 1 or token in self.cuts:
                self.finder.add_word(token.decode("latin-1"), (len(token), rank))
        self.finder.make_automaton()
        self.tried: dict[int, bool] = {}  # which tokens may follow which
        self.edges: tuple[dict, dict] = {}, {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _cut(self, token: bytes) -> int | None:
        """Merge the bytes of a token by rank until two tokens are left."""
        ranks, parts = self.ranks, [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return len(parts[0]) if len(parts) == 2 else None

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The tokens that stand at an end of a token (side 0: its start, 1:
        its end) while it is merged from bytes, with the rank of the merge
        that ends each one's time."""
        if token in self.edges[side]:
            return self.edges[side][token]
        data, edge = self.bytes_of[token], [(self.bytes_of[token], math.inf)]
        while len(data) > 1:
            rank, cut = self.ranks[data], self.cuts[data]
            data = data[cut:] if side else data[:cut]
            edge.append((data, rank))
        edge = self.edges[side][token] = edge[::-1]
        return edge

    def follows(self, before: int, token: int) -> bool:
        if len(self.tried) > CACHED_PAIRS:
            self.tried.clear()
        valid = self.tried[before << 32 | token] = self._unbroken(before, token)
        return valid

    def _unbroken(self, before: int, token: int) -> bool:
        """Whether no merge crosses the border between two tokens: one would
        if it ranks below the merges that await the tokens at the border.
        Of equal merges, the leftmost comes first."""
        left, right, i, j = self._edge(before, 1), self._edge(token, 0), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            rank = self.ranks.get(a + b, math.inf)
            if rank < a_ends and rank <= b_ends:
                return rank == math.inf
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        ids = [self.ranks[data]] if data in self.ranks else PrefixTable(self, data).tokens()
        return struct.pack(f"<{len(ids)}i", *ids)

    def _word(self, word: str) -> bytes:
        tokens = self.older.get(word)
        if tokens is None:
            pieces = self.split.findall(word)
            tokens = b"".join([self.words.get(p) or self._word(p) for p in pieces]) if len(pieces) > 1 else self._piece(word)
        self.words[word] = tokens
        return tokens

    def encode(self, text: str) -> np.ndarray:
        if OTHER_SPACE.search(text):
            return np.frombuffer(b"".join(map(self._piece, self.split.findall(text))), "<i4")
        if len(self.words) > CACHED_WORDS:  # those still in use come back from the older ones
            self.words, self.older = {}, self.words
        known, word = self.words.get, self._word
        return np.frombuffer(b"".join([known(w) or word(w) for w in WORD.findall(text)]), "<i4")

    def decode(self, tokens) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, tokens))


class EncodedText:
    """A text that keeps its tokens while it is appended to and edited; only
    the pieces around a change are split and encoded again."""

    def __init__(self, codec: Codec, text: str = ""):
        self.codec, self.text = codec, ""
        self.starts: list[int] = []
        self.tables: list[PrefixTable] = []
        self.append(text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        shift = len(new) - (end - start)
        text = self.text[:start] + new + self.text[end:]
        # How a piece is cut depends on its first three characters and on the one behind it.
        keep = len(self.starts)
        ends = self.starts[1:] + [len(self.text)]
        while keep and max(self.starts[keep - 1] + 3, ends[keep - 1] + 1) > start:
            keep -= 1
        old = {s + shift: i for i, s in enumerate(self.starts) if s >= end}
        begin = self.starts[keep] if keep < len(self.starts) else len(self.text)
        changed = self.tables[keep] if begin < start else None  # its first bytes stay
        starts, tables = self.starts[:keep], self.tables[:keep]
        for match in self.codec.split.finditer(text, begin):
            at = match.start()
            if at >= start + len(new) and at in old:  # from here on nothing differs
                starts += [s + shift for s in self.starts[old[at] :]]
                tables += self.tables[old[at] :]
                break
            data = match.group().encode()
            table, changed = changed or PrefixTable(self.codec), None
            table.cut(len(os.path.commonprefix([table.data, data])))
            table.append(data[len(table.data) :])
            starts.append(at)
            tables.append(table)
        self.text, self.starts, self.tables = text, starts, tables

    def tokens(self) -> list[int]:
        return [t for table in self.tables for t in table.tokens()]


def token_ids(text: Column | str, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids (array of int) of a text column, without special
    tokens; null and empty texts have none."""

    cuts = Codec(ranks, pattern).cuts

    def encode(texts):
        codec = Codec(ranks, pattern, cuts)
        for batch in (part for batch in texts for part in portions(batch, PORTION)):
            ids = [codec.encode(t or "") for t in batch.to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))

    return F.arrow_udf(encode, "array<int>", F.ArrowUDFType.SCALAR_ITER).asNondeterministic()(text)


def token_bytes(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of token ids stands for (null: null)."""

    def decode(lists):
        known = sorted(ranks.items(), key=lambda x: x[1])
        vocabulary = pa.array([token for token, _ in known], pa.binary())
        place = np.full(known[-1][1] + 1, -1)
        place[[i for _, i in known]] = np.arange(len(known))
        for batch in (part for batch in lists for part in portions(batch, PORTION)):
            offsets = np.asarray(batch.offsets)
            tokens = place[batch.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]]
            if (tokens < 0).any():
                raise ValueError("an id is not in the vocabulary")
            data = vocabulary.take(pa.array(tokens))
            ends = np.frombuffer(data.buffers()[1], np.int32)[offsets - offsets[0]] if len(data) else np.zeros(len(offsets), np.int32)
            whole = pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), data.buffers()[2] if len(data) else pa.py_buffer(b"")])
            yield whole if not batch.null_count else pa.array([b if ok else None for b, ok in zip(whole.to_pylist(), batch.is_valid().to_pylist())], pa.binary())

    return F.arrow_udf(decode, "binary", F.ArrowUDFType.SCALAR_ITER).asNondeterministic()(ids)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``doc_id`` and ``text`` (other columns are ignored) as
    one row each: ``doc_id``, ``n_tokens`` and ``token_ids``."""
    encoded = docs.select("doc_id", token_ids("text", ranks).alias("token_ids"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


def multilingual_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The byte-level vocabulary for many languages in a tokenizer folder,
    by default that of the environment variable TOKENIZER_DIR."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode its tokens, and return its number of
    tokens with digests of the ids and of the decoded bytes."""
    ranks = multilingual_ranks()
    encoded = encode_documents(read_table(spark, root, "documents"), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", "n_tokens", F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(token_bytes("token_ids", ranks), 256).alias("decoded_sha256")
    )
