"""Spelling variants grouped under their most frequent form.

Words are near if one inserted, deleted or replaced letter tells them apart.
They are found through two tries, one of the words read forwards and one of
the words read backwards. A word cut in two is a pair of nodes: one for the
letters before the cut, one for those after it. Leaving out a letter gives the
pair around the gap. Two words with the same pair around a gap differ by the
letter in it; a word whose gap gives the pair of another word's cut has one
letter more. So an exact join on pairs of integers finds all neighbours, and a
pair is shared by no more words than the alphabet has letters, and one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.session import cut_lineage
from runcast.sources.tables import read_table

#: Shortest words that are compared, their fewest occurrences, and how many
#: times more frequent the form of a word must be.
LETTERS, OCCURRENCES, TIMES = 6, 5, 5
#: Of all words of a document, one in so many lacks a letter in the job below.
MISSPELLED = 199
FLUSH = 300_000
#: Bytes of Latin-1 text, lower-cased in A to Z; what is no letter is blank.
LATIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Trie nodes of up to so many letters are numbered by the letters themselves.
#: Many words share them, so they would be hot keys in a join.
SHALLOW = 8
#: What a pair of nodes stands for: a letter left out, one left out that is
#: the same as the letter before it, or a cut.
GAP, SAME, CUT = 0, 1, 2


def misspell(word: bytes, name: bytes) -> bytes:
    """``word`` (Latin-1), without a letter if the checksum of the document's
    ``name`` and the word says so."""
    h = crc32(word if word.isascii() else word.decode("latin-1").encode(), crc32(name + b":"))
    if h % MISSPELLED:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, misspelled: bool = False) -> DataFrame:
    """``word`` and ``n`` of all words of ``docs`` (``doc_id``, ``text``) with
    at least ``LETTERS`` letters and ``OCCURRENCES`` occurrences. ``misspelled``
    first takes a letter out of some words; a row without an id keeps its own."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = (text.as_py() or "").encode("latin-1", "replace").translate(LATIN).split()
                if not misspelled or doc_id is None:
                    total.update(w for w in words if len(w) >= LETTERS)
                else:
                    name = str(doc_id).encode()
                    for word, n in Counter(w for w in words if len(w) >= LETTERS).items():
                        word = misspell(word, name)
                        if len(word) >= LETTERS:
                            total[word] += n
                if len(total) > FLUSH:
                    yield rows(total)
                    total = Counter()
        yield rows(total)

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES)


def _letters_number(letters: Column) -> Column:
    """Up to eight letters as one number: their bytes in Latin-1."""
    return F.conv(F.hex(F.encode(letters, "ISO-8859-1")), 16, -10).cast("long")


def trie_nodes(words: DataFrame, backwards: bool) -> DataFrame:
    """``words`` has ``id`` and ``word``. Returns ``id`` and ``nodes``: the
    numbers of the trie nodes of its first 0, 1, 2, ... letters, or of its last
    letters if ``backwards``."""
    part = (lambda w, i: F.right(w, i)) if backwards else (lambda w, i: F.left(w, i))
    shallow = F.transform(F.sequence(F.lit(0), F.least(F.length("word"), F.lit(SHALLOW))), lambda i: _letters_number(part(F.col("word"), i)))
    deep = words.where(F.length("word") > SHALLOW).select("id", "word", F.explode(F.sequence(F.lit(SHALLOW + 1), F.length("word"))).alias("i"))
    deep = deep.select("id", "i", part(F.col("word"), F.col("i")).alias("letters"))
    # The last byte of these numbers is 0, which is no letter.
    table = cut_lineage(deep.select("letters").distinct().withColumn("node", F.shiftleft(F.monotonically_increasing_id() + 1, 8)))
    found = deep.join(table, "letters").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("i", "node"))).alias("deep"))
    nodes = F.concat(shallow, F.coalesce(F.transform("deep", lambda n: n["node"]), F.array().cast("array<bigint>")))
    return words.join(found, "id", "left").select("id", nodes.alias("nodes"))


def near_words(words: DataFrame) -> DataFrame:
    """``words`` has distinct ``id`` (long) and ``word``. Returns for each
    ``id`` with near words their number ``n_near`` and the smallest of their
    ids, ``nearest``."""
    tries = words.join(trie_nodes(words, False).withColumnRenamed("nodes", "before"), "id").join(trie_nodes(words, True).withColumnRenamed("nodes", "after"), "id")
    size = F.length("word")

    def pair(i: Column, skipped: int, kind: Column) -> Column:
        return F.struct(F.get("before", i).alias("before"), F.get("after", size - i - skipped).alias("after"), kind.cast("tinyint").alias("kind"))

    def gap(i: Column) -> Column:
        return pair(i, 1, F.when((i > 0) & (F.substring("word", i, F.lit(1)) == F.substring("word", i + 1, F.lit(1))), SAME).otherwise(GAP))

    gaps = F.transform(F.sequence(F.lit(0), size - 1), gap)
    cuts = F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, 0, F.lit(CUT)))
    pairs = tries.where(size > 0).select("id", F.explode(F.concat(gaps, cuts)).alias("at")).select("id", "at.*")
    met = pairs.groupBy("before", "after").agg(F.collect_list(F.struct("id", "kind")).alias("met")).where(F.size("met") > 1)
    # Taking out either of two equal letters gives the same word: only the first counts.
    def near(word: Column) -> Column:
        longer = lambda a, b: (a["kind"] == GAP) & (b["kind"] == CUT)
        replaced = lambda a, b: (a["kind"] != CUT) & (b["kind"] != CUT) & (a["id"] != b["id"])
        return F.transform(F.filter("met", lambda other: replaced(word, other) | longer(word, other) | longer(other, word)), lambda other: other["id"])

    found = met.select(F.explode(F.transform("met", lambda word: F.struct(word["id"].alias("id"), near(word).alias("near")))).alias("at"))
    return found.where(F.size("at.near") > 0).groupBy("at.id").agg(F.sum(F.size("at.near")).alias("n_near"), F.min(F.array_min("at.near")).alias("nearest"))


def spelling_forms(counts: DataFrame) -> DataFrame:
    """``counts`` has distinct words ``word`` with their occurrences ``n``.
    Returns for each ``word``, ``form`` (its most frequent near word, the first
    in order of code points of those, if it is ``TIMES`` times as frequent, else
    null), ``root`` (the last of the forms that follow from it; the word itself
    if none), ``n``, ``n_near`` and ``form_n``."""
    # Ids rise from the most frequent word on, so the smallest is the best form.
    words = cut_lineage(counts.select("word", "n").orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()))
    best = words.select(F.col("id").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    linked = cut_lineage(near_words(words.select("id", "word")).join(words, "id").join(best, "nearest").withColumn("follows", F.col("form_n") >= TIMES * F.col("n")))
    last = linked.where("follows").select("id", F.col("nearest").alias("last"))
    while True:  # each round doubles the steps taken; each step makes n grow
        on = last.select(F.col("id").alias("last"), F.col("last").alias("beyond"))
        last = cut_lineage(last.join(on, "last", "left").select("id", F.coalesce("beyond", "last").alias("last"), F.col("beyond").isNotNull().alias("moved")))
        if not last.where("moved").take(1):
            break
        last = last.drop("moved")
    roots = last.select("id", "last").join(words.select(F.col("id").alias("last"), F.col("word").alias("root")), "last").select("id", "root")
    found = linked.select("id", "n_near", F.when(F.col("follows"), F.struct("form", "form_n")).alias("best"))
    return words.join(found, "id", "left").join(roots, "id", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "best.form_n"
    )


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Group the words of all documents, after taking a letter out of some."""
    return spelling_forms(count_words(read_table(spark, root, "documents"), misspelled=True))
