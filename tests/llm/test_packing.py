import struct
from functools import cache
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runcast.llm import packing
from tests.llm.rows import documents

TOKENIZER = packing.byte_level_tokenizer()
THEIRS = Tokenizer.from_str(TOKENIZER)
THEIRS.encode_special_tokens = True
ENCODER = packing.Encoder(TOKENIZER)
TEXTS = st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(list("aetn 's.,*_\n\t\r\x1c\x85\xa0 19éß"))), max_size=60)


def ids_of(data):
    return list(struct.unpack(f"<{len(data) // 4}I", data))


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_same_tokens_as_the_whole_text(text):
    assert ids_of(ENCODER.encode(text)) == THEIRS.encode(text, add_special_tokens=False).ids


def fewest(lengths, capacity):
    """The fewest sequences for a few lengths, by trying all ways."""

    @cache
    def need(rest, room):
        if not rest:
            return 0
        ways = [1 + need(rest, capacity)] if room < capacity and room < max(rest) else []
        for i, n in enumerate(rest):
            if n <= room and n not in rest[:i]:
                ways.append(need(rest[:i] + rest[i + 1 :], room - n))
        return min(ways)

    return 1 + need(tuple(sorted(lengths, reverse=True)), capacity) if lengths else 0


def placed(lengths, capacity):
    """Plans for ``lengths`` and checks that sequences are full side by side."""
    length = np.array(sorted(lengths), np.int64)
    counts = {int(n): int(k) for n, k in zip(*np.unique(length, return_counts=True))}
    plan = packing.Plan(counts, capacity)
    place = np.arange(len(length)) - np.searchsorted(length, length)
    sequence, offset = plan.assign(length, place)
    order = np.lexsort((offset, sequence))
    sequence, offset, length = sequence[order], offset[order], length[order]
    new = np.r_[True, sequence[1:] != sequence[:-1]]
    assert (offset[new] == 0).all() and ((offset + length)[:-1][~new[1:]] == offset[1:][~new[1:]]).all()
    assert (offset + length <= capacity).all()
    assert len(np.unique(sequence)) == plan.sequences
    return plan


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9))
def test_fixed_sets_lose_nothing(lengths):
    plan = placed(lengths, 12)
    rest = [n for n, k in plan.rest.items() for _ in range(k)]
    assert plan.fixed + fewest(rest, 12) == fewest(lengths, 12)


def test_many_pieces_come_close_to_the_bound():
    rng = np.random.default_rng(5)
    lengths = np.minimum(rng.lognormal(6, 1.2, 40_000).astype(int) + 1, 2048)
    plan = placed(lengths, 2048)
    assert plan.sequences <= -(-lengths.sum() // 2048) * 1.001 + 1
    assert placed([1500] * 7 + [600] * 5, 2048).sequences == 9
    assert packing.Plan({}, 2048).sequences == 0


def test_documents(spark):
    texts = ["Hello world", None, "", " \n ", "word " * 5000, "x" * 30_000, "Hello world", "<|endoftext|>", (0, "again"), (None, "no id")]
    docs = documents(spark, texts).repartition(3)
    packed = packing.pack_documents(docs, TOKENIZER, 100, with_ids=True)
    rows = packed.collect()
    want = sorted(THEIRS.encode((t[1] if isinstance(t, tuple) else t) or "", add_special_tokens=False).ids + [0] for t in texts)
    pieces = {}
    for r in sorted(rows, key=lambda r: r.piece):
        ids = ids_of(r.ids)
        assert crc32(r.ids) == r.ids_crc32 and len(ids) == r.length
        assert r.length == 100 or r.piece == 0
        pieces.setdefault(r.doc_id, []).append((r.start, ids))
    for i, text in enumerate(texts[1:8], 1):
        found = pieces[i]
        assert sum((ids for _, ids in found), []) == THEIRS.encode(text or "", add_special_tokens=False).ids + [0]
        assert [start for start, _ in found] == [sum(len(x) for _, x in found[:k]) for k in range(len(found))]
    whole = {r.sequence_id: ids_of(r.ids) for r in packing.sequences(packed).collect()}
    assert sum(map(len, whole.values())) == sum(map(len, want))
    assert all(whole[r.sequence_id][r.offset : r.offset + r.length] == ids_of(r.ids) for r in rows)
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0
