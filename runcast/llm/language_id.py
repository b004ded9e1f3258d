"""Languages of documents as mixtures.

A document is taken as a mixture of languages, each a distribution over
character trigrams learned from labelled texts. Expectation maximisation finds
the shares of the languages that make its trigrams likeliest. Since one more
language never makes them less likely, each has to earn a penalty; the set of
languages with the best penalised likelihood is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.llm.common import characters, crc_remainder, ngram_hashes, portions
from runcast.sources.tables import read_table

BUCKETS = 1 << 15
#: A text's shares have settled once none moves by more in a step.
TOLERANCE = 1e-3
#: What a further language must add to the log-likelihood, for each unit of the
#: log of the number of trigrams. Trigrams overlap, so it is over one half.
PENALTY = 3.0
NO_LANGUAGE = "und"


@dataclass
class LanguageModel:
    names: list[str]
    chances: np.ndarray  # of each trigram bucket (rows) in each language


def _padded(text: Column | str) -> Column:
    """Blanks at both ends, so that every letter is the middle of a trigram
    that lies within its text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))


class Trigrams:
    """Finds the trigrams around letters; anything else counts as a blank."""

    def __init__(self):
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The text and the bucket of every trigram."""
        codes, offsets = characters(texts)
        letter = self.letter[codes]
        codes = np.where(letter, codes, np.uint32(32)).astype(np.uint32)
        at = np.flatnonzero(letter)
        hashes = next(ngram_hashes(codes, (3,)))[1] if len(codes) > 2 else np.empty(0, np.uint32)
        return np.searchsorted(offsets, at, "right") - 1, (hashes[at - 1] & np.uint32(BUCKETS - 1)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trigrams, counts = Trigrams(), {}
    for batch in batches:
        langs, at = np.array(batch["lang"].to_pylist(), object), 0
        for texts in portions(batch["text"]):
            text, bucket = trigrams(texts)
            of = langs[at : at + len(texts)][text]
            for lang in set(langs[at : at + len(texts)]):
                counts[lang] = counts.get(lang, 0) + np.bincount(bucket[of == lang], minlength=BUCKETS)
            at += len(texts)
    for lang, count in counts.items():
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(count[seen])], ["lang", "bucket", "n"])


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` with a ``text`` and a ``lang``."""
    rows = docs.where("lang is not null and text is not null").select("lang", _padded("text").alias("text"))
    counts = rows.mapInArrow(_count_trigrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()  # a row for each language and bucket at most
    names = sorted(set(rows["lang"]))
    table = np.full((BUCKETS, len(names)), 0.5)
    table[rows["bucket"].to_numpy(np.int64), np.searchsorted(names, rows["lang"].to_numpy(str)) if names else []] += rows["n"].to_numpy(float)
    return LanguageModel(names, table / table.sum(0))


def mixture_shares(chances: np.ndarray, count: np.ndarray, text: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation for many texts at once, each until its own
    shares have settled. Row i of ``chances`` says how likely each language is
    to give a trigram that occurs ``count[i]`` times in text ``text[i]``
    (rising, none left out). Languages whose start in ``shares`` is 0 stay
    out. Returns shares and likelihoods."""
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    shares, moving = shares.copy(), np.arange(len(starts))
    rows, times, of, first = chances, count, text, starts
    while len(moving):
        joint = rows * shares[of]
        new = np.add.reduceat(joint * (times / joint.sum(1))[:, None], first)
        new /= new.sum(1, keepdims=True)
        go_on = np.abs(new - shares[moving]).max(1) >= TOLERANCE
        shares[moving] = new
        if not go_on.all():
            moving = moving[go_on]
            left = np.repeat(go_on, np.diff(np.r_[first, len(of)]))
            rows, times, of = rows[left], times[left], of[left]
            first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]][: len(of)])
    return shares, np.add.reduceat(count * np.log((chances * shares[text]).sum(1)), starts)


def _best_sets(model: LanguageModel, text: np.ndarray, bucket: np.ndarray, texts: int) -> np.ndarray:
    """The shares of the chosen languages in each text (0: not chosen)."""
    found = np.zeros((texts, len(model.names)))
    pair, count = np.unique(text * BUCKETS + bucket, return_counts=True)
    if not len(pair) or not model.names:
        return found
    known, text = np.unique(pair // BUCKETS, return_inverse=True)
    chances, k = model.chances[pair % BUCKETS], len(model.names)
    starts = np.searchsorted(text, np.arange(len(known)))
    cost = PENALTY * np.log(np.add.reduceat(count, starts) + 1)
    alone = np.add.reduceat(np.log(chances) * count[:, None], starts)
    shares = np.eye(k)[alone.argmax(1)]
    best = alone.max(1)
    everything, reach = mixture_shares(chances, count, text, np.full((len(known), k), 1 / k))
    # No set is likelier than all languages together, so most texts are settled.
    open_texts = np.flatnonzero(reach - cost > best)
    place = np.argsort(np.argsort(-everything, axis=1), axis=1)
    for size in range(2, k + 1):
        if not len(open_texts):
            break
        rows = np.isin(text, open_texts)
        start = (place[open_texts] < size) / size
        tried, likelihood = mixture_shares(chances[rows], count[rows], np.searchsorted(open_texts, text[rows]), start)
        value = likelihood - cost[open_texts] * (size - 1)
        better = value > best[open_texts]
        best[open_texts[better]], shares[open_texts[better]] = value[better], tried[better]
    found[known] = shares
    return found


def language_shares(text: Column | str, model: LanguageModel) -> Column:
    """The share of each of the model's languages in a text, an array in the
    order of ``model.names``. It is all 0 where a text has no letter."""

    def shares(batches):
        trigrams = Trigrams()
        for batch in batches:
            for texts in portions(batch):
                found = _best_sets(model, *trigrams(texts), len(texts))
                yield pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))

    return F.arrow_udf(shares, "array<double>", F.ArrowUDFType.SCALAR_ITER).asNondeterministic()(_padded(text))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the share of that language) and
    ``shares`` for each row of ``docs``. Texts that are null or have no letter
    are in no language (``und``, score 0)."""
    names = F.array(*map(F.lit, model.names)).cast("array<string>")
    found = docs.select("doc_id", language_shares("text", model).alias("shares"))
    found = found.withColumn("score", F.coalesce(F.array_max("shares"), F.lit(0.0)))
    name = F.get(names, (F.array_position("shares", F.col("score")) - 1).cast("int"))
    return found.select("doc_id", F.when(F.col("score") > 0, name).otherwise(NO_LANGUAGE).alias("lang_pred"), F.least("score", F.lit(1.0)).alias("score"), "shares")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is
    held out from learning (crc32 of the id, modulo 4)."""
    docs = read_table(spark, root, "documents")
    model = learn_languages(docs.where(crc_remainder("doc_id", 4) != 2))
    found = identify(docs, model)
    return found.select("doc_id", F.coalesce(crc_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
