import random
import re

import pytest

from runcast.llm import decontamination
from tests.llm.rows import documents

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, benchmark):
    doc, hit, items = words(text), set(), set()
    for item, t in benchmark:
        w = words(t)
        size = min(13, len(w))
        for phrase in [w[i : i + size] for i in range(len(w) - size + 1)] if w else []:
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == phrase:
                    hit.update(range(at, at + size))
                    items.add(str(item))
    return len(doc), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(doc)


@pytest.mark.parametrize("block_bytes, shortest", [(8_000_000, 3), (300, 14), (8_000_000, 1)])
def test_same_as_searching_every_phrase(spark, monkeypatch, block_bytes, shortest):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 3000)
    rng = random.Random(shortest)
    vocabulary = ["The", "of", "é", "über", "7", "x1", "and", "to"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", ".\n"]) for _ in range(n))
    benchmark = [(i, text(rng.randint(shortest, 30))) for i in range(12)] + [(50, None), (51, "?!")]
    texts = [None, "", "...", benchmark[0][1] * 40, text(2000)]
    for _ in range(60):
        item = benchmark[rng.randrange(12)][1].upper().replace("É", "é").replace("Ü", "ü")
        start = rng.randrange(5)
        texts.append(text(rng.randint(0, 60)) + item[start:] + text(rng.randint(0, 300)))
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    rows = decontamination.contamination(documents(spark, texts), table).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == brute(texts[r.doc_id], benchmark), texts[r.doc_id]
        assert sum(s.end - s.start for s in r.spans) == r.n_hit


def test_clean_documents_stay(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = documents(spark, [item, "a b c", None, item[:20], item + " other" * 1000, item])
    benchmark = spark.createDataFrame([(None, item), (3, item), (3, item)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]
    assert decontamination.contamination(docs, benchmark).where("doc_id = 0").first()["items"] == ["3"]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 6
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).count() == 0
