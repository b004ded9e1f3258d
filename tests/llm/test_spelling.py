import random
import re
from collections import Counter
from zlib import crc32

from runcast.llm import spelling
from tests.llm.rows import documents


def near(a, b):
    """Whether one inserted, deleted or replaced letter tells a and b apart."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def forms(counts):
    """All pairs compared: word, form, root, n, n_near, form_n."""
    found = {}
    for word, n in counts.items():
        others = sorted((w for w in counts if w != word and near(w, word)), key=lambda w: (-counts[w], w))
        form = others[0] if others and counts[others[0]] >= 5 * n else None
        found[word] = form, len(others)
    rows = set()
    for word, (form, count) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, counts[word], count, counts[form] if form else None))
    return rows


def made_up_words():
    """Words of few letters made up for the test, with long and short ones,
    so that many are near each other and letters repeat."""
    rng = random.Random(8)
    words = {"".join(rng.choice("aabÿÀ") for _ in range(rng.choice([1, 3, 4, 5, 7, 8, 9, 10]))) for _ in range(500)}
    stem = "abcdefghijklmnop"
    words |= {stem, stem[1:], stem[:-1], stem[:9] + stem[10:], stem + "p", stem + "pp", "x" + stem, stem.replace("c", "d")}
    return {w: rng.choice([5, 5, 26, 130, 131, 700, 4000]) for w in words}


def test_equals_comparing_all_pairs(spark):
    counts = made_up_words()
    got = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == forms(counts)
    assert len({r.root for r in got if r.form}) > 3 and any(r.root != r.form for r in got if r.form)


def words_of(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{doc_id}:{run}".encode())
            if doc_id is not None and h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def test_documents(spark, tmp_path):
    rng = random.Random(2)
    words = ["Spelling", "ÉCOLEÀb", "naïveté", "variants", "short", "Dictionary×", "日本語letters", "don't", "x" * 30_000]
    docs = [(i, " \t,".join(rng.choices(words, k=40))) for i in range(90)]
    docs += [(3, None), (4, ""), (None, "Spelling " * 6), (5, "Spelling"), (5, "Spelling")]
    want = words_of(docs)
    assert len(want) > 6
    table = documents(spark, docs).repartition(3)
    assert {r.word: r.n for r in spelling.count_words(table, misspelled=True).collect()} == want
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert {tuple(r) for r in spelling.document_spellings(spark, str(tmp_path)).collect()} == forms(want)
    assert spelling.spelling_forms(spelling.count_words(table.limit(0))).count() == 0
