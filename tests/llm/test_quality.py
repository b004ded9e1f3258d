import random
import re
from collections import Counter

from runcast.llm import quality
from tests.llm.rows import documents


def brute_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_counts_match_their_definition(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "bé", "c|", "d\n", "\t", "\x1c"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", " \n\n", "x y\nx y\nx y\n", "☃ " * 30_000]
    verdicts = quality.quality_verdicts(documents(spark, texts))
    assert verdicts.columns[:6] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = verdicts.collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = brute_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_thresholds_follow_language_and_source(spark, monkeypatch):
    """The same share of symbols passes where it is usual and fails elsewhere."""
    monkeypatch.setattr(quality, "GROUP_DOCUMENTS", 20)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    plain = [" ".join(word() for _ in range(40)) for _ in range(40)]
    table = [" | ".join(word() for _ in range(40)) for _ in range(40)]
    docs = documents(spark, plain + table[:1], source="prose").union(
        documents(spark, [(100 + i, t) for i, t in enumerate(table)], source="tables")
    ).union(documents(spark, [(200, table[0]), (201, plain[0])], lang=None, source=None))
    kept = {r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()}
    assert kept >= {*range(40), *range(100, 140), 201} and 40 not in kept
    left = quality.drop_low_quality(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept


def test_pages_of_repeated_lines_fail(spark):
    """A page made up for the test: a line repeats after every long paragraph."""
    rng = random.Random(3)
    paragraph = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(30))
    texts = ["\n".join(paragraph() for _ in range(5)) for _ in range(20)] + ["\n".join(paragraph() + "\nRead more" for _ in range(20))]
    assert {r.doc_id for r in quality.quality_verdicts(documents(spark, texts)).where("kept").collect()} == {*range(20)}


def test_each_measure_has_a_limit_for_each_group(spark, monkeypatch):
    """Two sources made up for the test, with outliers of each kind: what
    stands apart in one is usual in the other."""
    monkeypatch.setattr(quality, "GROUP_DOCUMENTS", 50)
    rng = random.Random(4)

    def text(length, symbols, repeats):
        words = ["".join(rng.choice("abcdefgh") for _ in range(length)) for _ in range(60)]
        words = [w + "|" * symbols for w in words]
        lines = [" ".join(words[i : i + 6]) for i in range(0, 60, 6)]
        return "\n".join(lines + ["More here"] * (repeats + 1))

    usual = {"a": (5, 0, 0), "b": (9, 2, 3)}
    odd = {"a": [(9, 0, 0), (5, 2, 0), (5, 0, 3)], "b": [(15, 2, 3), (9, 6, 3), (9, 2, 6)]}
    docs = [documents(spark, [(1000 * k + i, text(*usual[s])) for i in range(97)] + [(1000 * k + 100 + i, text(*o)) for i, o in enumerate(odd[s])], source=s) for k, s in enumerate("ab")]
    docs = docs[0].union(docs[1])
    a, b = quality.group_limits(docs.select("lang", "source", quality.text_counts("text").alias("counts"))).orderBy("g_source").collect()
    assert all(a[m] < b[m] for m in quality._measures())
    rejected = {r.doc_id for r in quality.quality_verdicts(docs).where("not kept and not base_failed").collect()}
    assert rejected == {100, 101, 102, 1100, 1101, 1102}


def test_empty_table(spark):
    assert quality.quality_verdicts(documents(spark, [])).count() == 0
    assert quality.drop_low_quality(documents(spark, [None, "x"])).count() == 0


def test_ordinary_groups_are_kept_whole(spark):
    """Word lengths spread evenly: the longest are no outliers. One text far
    beyond them, in enough copies to show in the quantiles, is."""
    even = [" ".join(f"{k:0{3 + i % 6}d}" for k in range(100, 130)) for i in range(150)]
    kept = quality.drop_low_quality(documents(spark, even))
    assert kept.count() == len(even)
    far = [" ".join(f"{k:040d}" for k in range(30))] * 8
    assert quality.drop_low_quality(documents(spark, even + far)).count() == len(even)
