"""Prepare a text corpus for training a language model.

Each stage takes the documents that the stage before it kept, as a table that
was written and read again, so a lost executor or a failed stage repeats one
stage only. All stages but the last return documents with the columns they
came with; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runcast.llm import bpe, decontamination, quality, simhash, toxicity
from runcast.session import cut_lineage
from runcast.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.drop_low_quality(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, words=4, distance=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left: ``doc_id, n_tokens, token_ids``."""
    return bpe.encode_documents(docs, bpe.multilingual_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_low_quality),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
