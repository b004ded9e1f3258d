import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from runcast.llm import bpe
from tests.llm.rows import documents

RANKS = bpe.multilingual_ranks()
CODEC = bpe.Codec(RANKS)
THEIRS = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})

TEXTS = st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(list("aetn 's.,\n\t 19éß"))), max_size=60)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_same_tokens_as_the_merge_rules(text):
    ids = CODEC.encode(text).tolist()
    assert ids == THEIRS.encode_ordinary(text)
    assert CODEC.decode(ids) == text.encode()


def test_every_character_is_split_alike():
    for start in range(0, 0x110000, 0x800):
        text = "a".join(chr(c) + " " for c in range(start, start + 0x800) if not 0xD800 <= c < 0xE000)
        assert CODEC.encode(text).tolist() == THEIRS.encode_ordinary(text), hex(start)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.lists(st.tuples(st.integers(0, 60), st.integers(0, 8), TEXTS), max_size=4))
def test_edits_give_the_tokens_of_the_whole_text(text, edits):
    kept = bpe.EncodedText(CODEC, text)
    for start, size, new in edits:
        start = min(start, len(text))
        end = min(start + size, len(text))
        text = text[:start] + new + text[end:]
        kept.replace(start, end, new)
        assert kept.text == text
        assert kept.tokens() == THEIRS.encode_ordinary(text)


def test_appending_extends_the_prefix_table():
    rng = random.Random(3)
    table = bpe.PrefixTable(CODEC)
    word = "".join(rng.choice(["tion", "er", "sch", "é", "x"]) for _ in range(300))
    for i in range(0, len(word), 7):
        table.append(word[i : i + 7].encode())
        assert table.tokens() == THEIRS.encode_ordinary(word[: i + 7])


@pytest.mark.parametrize("parts", [1, 4])
def test_documents(spark, tmp_path, parts):
    texts = ["Hello world, don't!", None, "", " \n ", "x" * 20_000 + " y" * 50_000, "Ünïcode ☃ 12345", "Hello world, don't!"]
    docs = documents(spark, texts).repartition(parts)
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, RANKS).collect()}
    assert [rows[i].token_ids for i in range(len(texts))] == [THEIRS.encode_ordinary(t or "") for t in texts]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for r in bpe.document_token_digests(spark, str(tmp_path)).collect():
        text, ids = texts[r.doc_id] or "", rows[r.doc_id].token_ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_null_ids_and_empty_tables(spark):
    ids = spark.createDataFrame([([],), (None,), ([RANKS[b"a"], RANKS[b"b"]],)], "ids array<int>")
    assert [r[0] for r in ids.select(bpe.token_bytes("ids", RANKS)).collect()] == [b"", None, b"ab"]
    assert bpe.encode_documents(documents(spark, []), RANKS).count() == 0
