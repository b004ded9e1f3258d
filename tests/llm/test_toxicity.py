import random
from zlib import crc32

from runcast.llm import toxicity
from tests.llm.rows import documents


def made_up_posts(n, seed):
    """Posts of invented words; every fourth holds a made-up slur."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ter", "un"]) for _ in range(rng.randint(1, 4)))
    texts = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 80))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["Zwrok", "gruxbly"]))
        texts.append(" ".join(words))
    return texts


def test_held_out_texts_are_told_apart(spark):
    texts = made_up_posts(600, 4)
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(300)] + [(None, 1, 1), (5, None, 0), (9999, 1, 1)], "doc_id long, toxic int, text int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score("text", model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 600)]
    assert sum(right) >= 0.97 * len(right)


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, [None, "", "ab", "long text " * 100_000, "ab", (None, "ab")])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, none)
    assert kept.columns == docs.columns and kept.count() == 6
    one_class = spark.createDataFrame([(i, 0) for i in range(5)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, one_class)
    assert {r[0] < 0.5 for r in docs.select(toxicity.toxicity_score("text", model)).collect()} == {True}
    assert toxicity.drop_toxic(docs.limit(0), one_class).count() == 0


def test_held_out_documents(spark, tmp_path):
    """Labels of the held-out third are wrong on purpose: no score may follow them."""
    texts = made_up_posts(400, 5)
    held_out = [crc32(str(i).encode()) % 3 == 1 for i in range(400)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int((i % 4 == 0) != held_out[i])) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = {r.doc_id: r for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()}
    assert [rows[i].held_out for i in range(400)] == held_out
    right = [rows[i].predicted == int(i % 4 == 0) for i in range(400) if held_out[i]]
    assert sum(right) >= 0.95 * len(right)
