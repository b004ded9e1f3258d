"""Toxicity scores from a linear classifier over character n-grams.

A feature says whether an n-gram occurs in a text. It is scaled by its naive
Bayes log-count ratio, the log of how much more often toxic texts hold it than
others, so n-grams that tell nothing weigh nothing however common they are;
logistic regression is fitted on the scaled features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.llm.common import characters, crc_remainder, ngram_hashes, portions
from runcast.session import cut_lineage
from runcast.sources.tables import read_table

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 20
#: Labelled texts of each class that the classifier is fitted on, at most.
TEXTS_PER_CLASS = 4000
#: N-grams are used whose ratio is more than so many standard errors from 0,
#: however many they are. At 2, tens of thousands would pass by chance.
SURE = 3.5
#: Texts of a score from here on count as toxic.
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    buckets: np.ndarray  # of the n-grams used, rising
    weights: np.ndarray
    bias: float


def _occurrences(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every n-gram, each pair once; if ``wanted`` (a flag
    for each bucket) is given, of those n-grams only."""
    codes, offsets = characters(texts)
    pairs = [np.empty(0, np.int64)]
    for size, hashes in ngram_hashes(codes, SIZES):
        bucket = hashes & np.uint32(BUCKETS - 1)
        at = np.arange(len(bucket)) if wanted is None else np.flatnonzero(wanted[bucket])
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + size <= offsets[text + 1]
        pairs.append(text[inside] * BUCKETS + bucket[at[inside]])
    both = np.unique(np.concatenate(pairs))
    return both // BUCKETS, both % BUCKETS


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
        at = 0
        for texts in portions(batch["text"]):
            text, bucket = _occurrences(texts)
            found, place = np.unique(bucket, return_inverse=True)
            positive = np.bincount(place, toxic[at + text], len(found)).astype(np.int64)
            at += len(texts)
            total = np.bincount(place, minlength=len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(positive), pa.array(total - positive)], ["bucket", "positive", "negative"])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) whose id has a
    ``toxic`` label (0 or 1) in ``labels``; where labels repeat, one 1 is
    enough. At most ``TEXTS_PER_CLASS`` of each class are used, chosen by a
    hash of the id, and the share of each class among all labels sets the
    bias. Without labelled texts of both classes the model has no features
    and scores every text by that share."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = math.log((toxic + 0.5) / (total - toxic + 0.5)) if total else -math.inf
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_CLASS) for c in (0, 1)]
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where("text is not null").select("text", "toxic"))
    n, positives = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < positives < n:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior)

    counts = sample.mapInArrow(_class_counts, "bucket long, positive long, negative long").groupBy("bucket").agg(F.sum("positive").alias("p"), F.sum("negative").alias("q"))
    p, q = (F.col("p") + 1) / (positives + 2), (F.col("q") + 1) / (n - positives + 2)
    ratio = F.log(p / q)
    error = F.sqrt(1 / (F.col("p") + 1) + 1 / (F.col("q") + 1))
    # No more rows than BUCKETS.
    sure = counts.select("bucket", ratio.alias("ratio")).where(F.abs(ratio) > SURE * error).orderBy("bucket").toPandas()
    if sure.empty:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior)
    buckets, ratios = sure["bucket"].to_numpy(), sure["ratio"].to_numpy()
    wanted = np.zeros(BUCKETS, bool)
    wanted[buckets] = True

    def held(texts: pa.Array) -> pa.Array:
        names, counts = [np.empty(0, np.int64)], [[0]]
        for part in portions(texts):
            text, bucket = _occurrences(part, wanted)
            names.append(bucket)
            counts.append(np.bincount(text, minlength=len(part)))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(names)).cast(pa.string()))

    ngrams = F.arrow_udf(held, "array<string>", F.ArrowUDFType.SCALAR)
    rows = sample.select(ngrams("text").alias("ngrams"), F.col("toxic").cast("double").alias("label"))
    found = CountVectorizerModel.from_vocabulary([str(b) for b in buckets], "ngrams", "found").transform(rows)
    rows = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="found", outputCol="features").transform(found)
    fitted = LogisticRegression(regParam=1e-4, standardization=False, maxIter=60).fit(rows)
    bias = fitted.intercept + prior - math.log(positives / (n - positives))
    return ToxicityModel(buckets, fitted.coefficients.toArray() * ratios, bias)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1. Null and empty texts, which
    hold no n-gram, get the score of the bias alone."""

    def score(batches):
        weights = np.zeros(BUCKETS)
        weights[model.buckets] = model.weights
        wanted = weights != 0
        for batch in batches:
            odds = [np.empty(0)]
            for texts in portions(batch):
                text, bucket = _occurrences(texts, wanted)
                odds.append(model.bias + np.bincount(text, weights[bucket], len(texts)))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(odds), -500, 500))))

    return F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR_ITER).asNondeterministic()(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels outside the held-out third (crc32 of the id, modulo 3)."""
    return labels.select("doc_id", "toxic").where(crc_remainder("doc_id", 3) != 1)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that a classifier trained on ``labels``
    finds toxic. Columns stay as they are; null and empty texts stay."""
    model = fit_toxicity(docs, training_labels(labels))
    blank = F.coalesce(F.length("text"), F.lit(0)) == 0
    return docs.where((toxicity_score("text", model) < THRESHOLD) | blank)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out
    for measuring how good the scores are. A document without an id counts as
    not held out."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, training_labels(read_table(spark, root, "labels")))
    scored = docs.select("doc_id", F.coalesce(crc_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
