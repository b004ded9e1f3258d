import random

import corpus_pipeline
from tests.llm.rows import documents


def made_up_texts():
    """Invented words; the slur and the benchmark item are made up as well."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice(["ba", "do", "fi", "lun", "mer", "so", "tak", "vi"]) for _ in range(rng.randint(2, 4)))
    text = lambda: [word() for _ in range(60)]
    return text, [text() for _ in range(120)]


def test_all_stages(spark, tmp_path):
    text, clean = made_up_texts()
    item = text()[:20]
    toxic = [[*t[:30], "gruxbly", *t[30:]] for t in (text() for _ in range(60))]
    rows = [" ".join(t) for t in clean + toxic]
    n = len(rows)
    rows += [" ".join(clean[3]), " ".join(clean[5] + item), "too short", None, ""]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 120)) for i in range(n)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("item", " ".join(item))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(kept) == list(range(120))
    assert all(r.n_tokens == len(r.token_ids) > 60 for r in kept.values())


def test_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "token_ids"] and found.count() == 0
