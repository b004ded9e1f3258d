import random
from zlib import crc32

import numpy as np

from runcast.llm import language_id
from tests.llm.rows import documents

WORDS = {"a": ["the", "thing", "with", "other"], "b": ["über", "schön", "nicht", "auch"], "c": ["être", "avoir", "quoi", "été"]}


def test_mixtures_are_taken_apart(spark):
    """Texts in three small languages made up for the test."""
    rng = random.Random(8)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    train = documents(spark, [text("a", 30) for _ in range(30)], "a").union(documents(spark, [text("b", 30) for _ in range(20)], "b"))
    train = train.union(documents(spark, [text("c", 30) for _ in range(20)], "c")).union(documents(spark, ["zz zz", None], None))
    model = language_id.learn_languages(train)
    assert model.names == ["a", "b", "c"]
    texts = [text("a", 40), text("b", 3), text("a", 60) + " " + text("c", 30), None, "", "12 ?!", "語", text("b", 60_000), "😀 🎉🎉", "𠀀"]
    rows = {r.doc_id: r for r in language_id.identify(documents(spark, texts), model).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["a", "b", "a", "und", "und", "und"] and rows[7].lang_pred == "b"
    assert (rows[8].lang_pred, rows[8].score) == ("und", 0) and rows[9].lang_pred in model.names
    assert rows[6].lang_pred in model.names and rows[0].score == 1 and rows[3].score == 0
    assert 0.55 < rows[2].score < 0.8 and rows[2].shares[1] == 0 < rows[2].shares[2]


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text"], None)
    model = language_id.learn_languages(docs)
    assert [r.lang_pred for r in language_id.identify(docs, model).collect()] == ["und"]
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_shares_do_not_depend_on_other_texts():
    """Each text by itself, against plain steps on it until it has settled."""
    rng = np.random.default_rng(3)
    texts = 40
    text = np.sort(np.r_[np.arange(texts), rng.integers(0, texts, 900)])
    count, chances = rng.integers(1, 5, len(text)), rng.dirichlet(np.ones(4), len(text))
    start = np.full((texts, 4), 0.25)
    shares, likelihood = language_id.mixture_shares(chances, count, text, start)
    steps = []
    for t in range(texts):
        p, n, now = chances[text == t], count[text == t], start[t]
        for step in range(10_000):
            before, now = now, sum(c * row * now / (row @ now) for row, c in zip(p, n)) / n.sum()
            if abs(now - before).max() < language_id.TOLERANCE:
                break
        steps.append(step)
        assert np.allclose(shares[t], now, atol=1e-9) and np.isclose(likelihood[t], n @ np.log(p @ now))
    assert max(steps) > 30 > min(steps)


def test_held_out_documents(spark, tmp_path):
    docs = documents(spark, [" ".join(WORDS["a"])] * 20, "a").union(documents(spark, [(i, " ".join(WORDS["b"])) for i in range(20, 60)], "b"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = language_id.document_languages(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows if r.held_out} == {i for i in range(60) if crc32(str(i).encode()) % 4 == 2}
    assert all(r.lang_pred == ("a" if r.doc_id < 20 else "b") for r in rows)
