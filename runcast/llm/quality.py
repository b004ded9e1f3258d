"""Quality rules whose thresholds follow the corpus.

Fixed cutoffs suit one language and one source and misjudge the others. Here
each rule's cutoff comes from the upper quantiles of its measure among the
documents of the same language and source: it lies in the widest gap between
them, where outliers part from the rest. The quantiles are kept as mergeable sketches:
one pass builds a sketch for each language and source, and merging them gives
those of the whole language and of the corpus, which judge groups too small to
speak for themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.llm.common import as_bytes
from runcast.session import cut_lineage
from runcast.sources.tables import read_table

WINDOW = 5
#: A group with fewer documents is judged by the next larger one.
GROUP_DOCUMENTS = 200
SYMBOLS = b"#*$%&|<>"
SPACES, INNER_BYTES = b" \t\n\v\f\r", bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _repeated_words(words: list[bytes]) -> int:
    """Words inside the windows of ``WINDOW`` words that occur twice or more,
    told apart by 64-bit hashes."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        window = (window ^ (window >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : i + count]
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    twice = np.r_[same, False] | np.r_[False, same]
    steps = np.zeros(len(words) + 1, np.int64)
    steps[order[twice]] += 1
    steps[order[twice] + WINDOW] -= 1
    return int((np.cumsum(steps) > 0).sum())


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.translate(None, SPACES + INNER_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
    )


def text_counts(text: Column | str) -> Column:
    """A struct of the counts in ``COUNTS`` for a text column: words, code
    points in words, symbol characters, lines that repeat an earlier one, words
    in repeated windows, and lines with a word. Null counts as empty."""

    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([_count(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c.copy()) for c in rows.T], list(COUNTS))

    kind = ", ".join(f"{c}: bigint" for c in COUNTS)
    return F.arrow_udf(count, f"struct<{kind}>", F.ArrowUDFType.SCALAR).asNondeterministic()(as_bytes(text))


#: A limit is sought between the quantiles at the ranks from 0.9 on. From the
#: median to the first of them is the group's ordinary spread.
RANKS = [0.5, *(0.9 + i / 100 for i in range(10)), 1.0]
#: Size of the sketches; ranks are right to about 0.3%.
SKETCH = 1000


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("counts.n_words"), F.lit(1))
    return {
        "symbol_share": F.col("counts.n_symbols") / F.greatest(F.col("counts.word_chars"), F.lit(1)),
        "word_length": F.col("counts.word_chars") / words,
        "dup_line_share": F.col("counts.n_dup_lines") / F.greatest(F.col("counts.n_lines"), F.lit(1)),
    }


def _base_failed() -> Column:
    """Too short to judge, or over a fifth of the words are repetition."""
    return (F.col("counts.n_words") < 10) | (100 * F.col("counts.n_repeat_words") > 20 * F.col("counts.n_words"))


def tail_limit(quantiles: Column) -> Column:
    """The middle of the widest gap between neighbouring quantiles of the tail
    (see ``RANKS``), if it is wider than the group's ordinary spread: values
    past it stand apart from the rest. Else the largest value, so that the
    upper end of an ordinary group is kept."""
    gap = lambda i: F.struct((quantiles[i] - quantiles[i - 1]).alias("gap"), ((quantiles[i] + quantiles[i - 1]) / 2).alias("limit"))
    widest = F.array_max(F.transform(F.sequence(F.lit(2), F.lit(len(RANKS) - 1)), gap))
    return F.when(widest["gap"] > quantiles[1] - quantiles[0], widest["limit"]).otherwise(quantiles[len(RANKS) - 1])


def _limits(sketches: DataFrame) -> list[Column]:
    """The limit of each measure, and the sketched rows ``n``."""
    quantiles = {m: F.array(*[F.kll_sketch_get_quantile_double(m, F.lit(p)) for p in RANKS]) for m in _measures()}
    return [*[tail_limit(q).alias(m) for m, q in quantiles.items()], F.kll_sketch_get_n_double(next(iter(quantiles))).alias("n")]


def group_limits(counted: DataFrame) -> DataFrame:
    """``counted`` has ``lang``, ``source`` and the struct ``counts``. Returns
    ``g_lang``, ``g_source`` (nulls are groups of their own) and for each
    measure the limit of the group: its own, that of its language or that of
    all, whichever is the first with enough documents."""
    measures = list(_measures())
    sound = counted.where(~_base_failed()).select("lang", "source", *[v.alias(k) for k, v in _measures().items()])
    sketches = cut_lineage(sound.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m, F.lit(SKETCH)).alias(m) for m in measures]))
    merged = [F.kll_merge_agg_double(m).alias(m) for m in measures]
    by_lang = sketches.groupBy(F.col("lang").alias("of_lang")).agg(*merged)
    by_lang = by_lang.select("of_lang", F.struct(*_limits(by_lang)).alias("by_lang"))
    whole = sketches.agg(*merged)
    whole = whole.select(*_limits(whole)).first() if sketches.take(1) else None
    own = sketches.select("lang", "source", F.struct(*_limits(sketches)).alias("own"))
    both = own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))

    def chosen(measure: str) -> Column:
        first = F.when(F.col("own.n") >= GROUP_DOCUMENTS, F.col(f"own.{measure}"))
        first = first.when(F.col("by_lang.n") >= GROUP_DOCUMENTS, F.col(f"by_lang.{measure}"))
        return first.otherwise(F.lit(whole[measure] if whole else None).cast("double")).alias(measure)

    # Written, so that its size is known when it is joined.
    return cut_lineage(both.select(F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), *map(chosen, measures)))


def _judge(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """``counted`` with the columns ``base_failed`` and ``kept``."""
    same = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
    passed = F.lit(True)
    for name, value in _measures().items():
        passed &= F.coalesce(value <= F.col(name), F.lit(True))
    return counted.join(limits, same, "left").select(
        *counted.columns, _base_failed().alias("base_failed"), (~_base_failed() & passed).alias("kept")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other
    columns are ignored. Returns for each row ``doc_id``, the counts,
    ``base_failed`` and ``kept``. Null and empty texts fail the base rules."""
    counted = cut_lineage(docs.select("doc_id", "lang", "source", text_counts("text").alias("counts")))
    return _judge(counted, group_limits(counted)).select("doc_id", "counts.*", "base_failed", "kept")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, with all
    their columns."""
    limits = group_limits(cut_lineage(docs.select("lang", "source", text_counts("text").alias("counts"))))
    counted = docs.select(F.struct(*docs.columns).alias("row"), "lang", "source", text_counts("text").alias("counts"))
    return _judge(counted, limits).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return quality_verdicts(read_table(spark, root, "documents"))
