import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from runcast.llm import language_model as lm
from tests.llm.rows import documents


def test_gradients_match_differences(monkeypatch):
    """One window of two texts: the analytic gradient of a few weights."""
    rng = np.random.default_rng(1)
    shapes = {"gates": (lm.HEAD * lm.WORDS + lm.TAIL + 1, 3 * lm.STATE), "turn": (lm.STATE, 3 * lm.STATE), "classes": (lm.STATE, lm.HEAD + lm.TAIL), "class_bias": (lm.HEAD + lm.TAIL,), "words": (lm.HEAD, lm.STATE, lm.WORDS), "word_bias": (lm.HEAD, lm.WORDS)}
    w = {k: rng.normal(0, 0.3, s) for k, s in shapes.items()}
    texts = [np.array([3, 40, 1030, 3, 7]), np.array([5, 1040])]
    before = lm.log_chances(w, texts).sum()
    monkeypatch.setattr(lm, "RATE", 1e-5)
    after = lm.log_chances(lm.train(w, texts), texts).sum()
    assert after > before  # the first step of Adam follows the gradient's signs
    moved = {k: lm.train(w, texts)[k] - w[k] for k in w}
    for name, at in [("turn", (2, 5)), ("turn", (3, 60)), ("gates", (3, 30)), ("gates", (40, 70)), ("classes", (1, 2))]:
        up = {k: v.copy() for k, v in w.items()}
        up[name][at] += 1e-4
        slope = lm.log_chances(up, texts).sum() - before
        assert np.sign(slope) == np.sign(moved[name][at]), (name, at)


def test_lanes_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(lm, "LANES", 5)
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 1000, n).astype(np.int16) for n in [1, 1, 70, 3, 40, 33, 8, 65, 2, 90, 31]]
    lanes = lm.Lanes(texts)
    for text, lane, first in zip(texts, lanes.lane, lanes.first):
        assert (lanes.codes[first : first + len(text), lane] == text).all()
        assert (lanes.inputs[first : first + len(text), lane] == np.r_[lm.START, text[:-1]]).all()
    assert lanes.active.sum() == sum(map(len, texts)) and lanes.codes.size < 1.5 * lanes.active.sum()
    w = {k: v.astype(float) for k, v in lm.Vocabulary.start_weights(made_up_counts()).items()}
    w["classes"] += rng.normal(0, 1, w["classes"].shape)
    alone = [lm.log_chances(w, [text])[0] for text in texts]  # no state goes on into the next text
    assert np.allclose(lm.log_chances(w, texts), alone, rtol=1e-4)


def made_up_counts():
    counts = lm.Vocabulary.__new__(lm.Vocabulary)
    counts.counts, counts.tail_mass = np.arange(1, 1001)[::-1].astype(float), np.full(lm.TAIL, 9.0)
    return counts


def test_held_out_documents(spark, tmp_path):
    docs = documents(spark, [f"word{i % 3}" for i in range(60)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = lm.document_likelihoods(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows if r.held_out} == {i for i in range(60) if crc32(str(i).encode()) % 7 == 2}
    assert rows[0].train_tokens == 2 * sum(not r.held_out for r in rows)


def test_scores(spark, monkeypatch):
    """Documents in two small languages made up for the test: the state tells
    which one a text is in, which single word counts cannot."""
    monkeypatch.setattr(lm, "PARTS", 3)
    monkeypatch.setattr(lm, "LANES", 4)  # few texts, so smaller steps through them
    monkeypatch.setattr(lm, "COMMON", 20)
    rng = random.Random(6)
    words = [[f"{p}{i}" for i in range(30)] for p in ("ka", "zu")]
    texts = [" ".join(rng.choice(words[i % 2]) for _ in range(rng.randint(10, 60))) for i in range(300)] + [None, "", "Never SEEN", "ka1 " * 30_000]
    docs = documents(spark, texts).coalesce(1)
    rows = {r.doc_id: r for r in lm.language_model_scores(docs, F.col("doc_id") < 200).collect()}
    counts = Counter(t for x in texts[:200] for t in lm.tokens_of(x.encode()))
    total, types = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = lm.tokens_of((text or "").encode())
        want = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in tokens)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0
    held_out = [rows[i] for i in range(200, 300)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 2 * len(held_out)


def test_every_text_trains_the_weights(spark, monkeypatch):
    """With a training step that only counts its texts, copies among them."""
    monkeypatch.setattr(lm, "PARTS", 6)
    monkeypatch.setattr(lm, "train", lambda w, texts: w | {"turn": w["turn"] + len(texts)})
    texts = documents(spark, [f"text {i}" for i in range(150)] + ["copy"] * 50).coalesce(1).select(F.col("text").cast("binary"))
    vocabulary = lm.Vocabulary(spark.createDataFrame([(b"text", 0, 150)], "word binary, tail int, n long"))
    added = lm.fit_weights(texts, vocabulary)["turn"] - vocabulary.start_weights()["turn"]
    assert np.allclose(added, 200, atol=1e-2)


def test_nothing_to_learn_from(spark):
    rows = lm.language_model_scores(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert [r.base_score for r in rows] == [0, 0] and all(r.n_known == 0 for r in rows)
    assert lm.language_model_scores(documents(spark, []), F.lit(True)).count() == 0
