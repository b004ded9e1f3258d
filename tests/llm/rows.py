"""Small document tables made up for the tests."""

from pyspark.sql import types as T

#: Like the table of documents, with two more columns of names that
#: operators use themselves.
DOCUMENTS = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]
    + [T.StructField(n, T.StringType()) for n in ("lang", "source", "score", "key", "n_words")]
)


def documents(spark, texts, lang="en", source="a"):
    """One row per text, ids counting up from 0; a pair gives its own id."""
    rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, source, "x", "y", None) for i, t in rows], DOCUMENTS)
