"""Log-likelihood of documents under a gated recurrent language model.

The output softmax is factored: the state first predicts a class of words,
then the word within it. Frequent words form classes of their own in order of
frequency. All other words fall into classes by their ending; within these, a
word is as likely as its count in the whole training corpus says, so the model
covers any vocabulary. Training is truncated backpropagation through time;
tasks train on their own texts and their weights are averaged. For scoring,
the state is carried from window to window to the end of each document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heapreplace
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.llm.common import as_bytes, crc_remainder
from runcast.session import cut_lineage
from runcast.sources.tables import read_table

#: Classes of frequent words, words in each, classes by ending, state size.
HEAD, WORDS, TAIL, STATE = 32, 32, 32, 24
#: Steps of a window, and lanes that are read side by side.
WINDOW, LANES = 32, 256
#: Training texts are dealt to this many parts, which train the recurrent
#: weights one after another. A task lays out so many words at a time.
PARTS, RATE, PORTION = 2, 0.01, 4_000_000
#: Weights that tasks send together.
BLOCK = 4096
#: Stands before the first word of a text.
START = HEAD * WORDS + TAIL
#: Words whose counts every task holds; those of rarer words are joined.
COMMON = 100_000
FLUSH = 300_000
END = b""


def tokens_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _tail(word: bytes) -> int:
    return crc32(word[-2:]) % TAIL


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(map(_tail, words), pa.int32()), pa.array(counts.values(), pa.int64())], ["word", "tail", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens_of(text.as_py()))
            if len(counts) > FLUSH:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


class Vocabulary:
    """The common words with their counts, and the totals of all others."""

    def __init__(self, counts: DataFrame):
        """``counts`` has one row for each ``word`` with ``tail`` and ``n``."""
        common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow().to_pydict()
        self.rank = {w: i for i, w in enumerate(common["word"])}
        self.counts = np.array(common["n"], float)
        self.code = np.array([i if i < HEAD * WORDS else HEAD * WORDS + t for i, t in enumerate(common["tail"])], np.int64)
        totals = {r.tail: (r.n, r.v) for r in counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
        self.tokens, self.types = (sum(t[i] for t in totals.values()) for i in (0, 1))
        mass = np.array([sum(totals.get(k, (0, 0))) + 1 for k in range(TAIL)], float)
        for tail, n in zip(common["tail"][: HEAD * WORDS], common["n"]):
            mass[tail] -= n + 1
        self.tail_mass = mass  # of the words outside the frequent ones, each counted once more, and an unseen one

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Codes and counts + 1 of the tokens, and those not common."""
        words = tokens_of(text)
        rank = np.fromiter(map(self.rank.get, words, repeat(-1)), np.int64, len(words))
        if not len(self.rank):
            return np.array([HEAD * WORDS + _tail(w) for w in words]), np.ones(len(words)), words
        code, count = self.code[rank], self.counts[rank] + 1
        rest = np.flatnonzero(rank < 0)
        missing = [words[i] for i in rest]
        code[rest], count[rest] = [HEAD * WORDS + _tail(w) for w in missing], 1
        return code, count, missing

    def start_weights(self) -> dict[str, np.ndarray]:
        """A model without memory that gives each word its own frequency."""
        rng, head = np.random.default_rng(7), np.zeros(HEAD * WORDS)
        frequent = self.counts[: HEAD * WORDS] + 1
        head[: len(frequent)] = frequent
        head = head.reshape(HEAD, WORDS)
        small = lambda *shape: rng.normal(0, 0.1, shape)
        weights = {
            "gates": small(HEAD * WORDS + TAIL + 1, 3 * STATE), "turn": small(STATE, 3 * STATE), "classes": np.zeros((STATE, HEAD + TAIL)),
            "class_bias": np.log(np.r_[head.sum(1), self.tail_mass] + 1e-9), "words": np.zeros((HEAD, STATE, WORDS)), "word_bias": np.log(head + 1e-9),
        }
        return {k: v.astype(np.float32) for k, v in weights.items()}


def _softmax(scores: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``scores`` has a row for each choice and a column for each place. The
    log chance of the choice ``of`` each place, and the chances of all."""
    scores -= scores.max(0)
    found = scores[of, np.arange(len(of))]
    chances = np.exp(scores, out=scores)
    total = chances.sum(0)
    chances /= total
    return found - np.log(total), chances


def _outputs(w: dict, states: np.ndarray, codes: np.ndarray, gradient: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log chance of each code after its state: of its class, and of
    the word in it if it is a frequent one. With ``gradient``, adds to it and
    returns the gradient of the states too."""
    head = codes < HEAD * WORDS
    of = np.where(head, codes // WORDS, codes - HEAD * WORDS + HEAD)
    found, error = _softmax(w["classes"].T @ states.T + w["class_bias"][:, None], of)
    back = None
    if gradient is not None:
        error[of, np.arange(len(of))] -= 1
        gradient["classes"] += (error @ states).T
        gradient["class_bias"] += error.sum(1)
        back = error.T @ w["classes"].T
    order = np.flatnonzero(head)
    order = order[np.argsort(of[order], kind="stable")]
    edges = np.searchsorted(of[order], np.arange(HEAD + 1))
    states, words, logs = states[order], codes[order] % WORDS, np.empty(len(order), found.dtype)
    more = np.empty_like(states)
    for k in np.flatnonzero(np.diff(edges)):
        at = slice(edges[k], edges[k + 1])
        logs[at], error = _softmax(w["words"][k].T @ states[at].T + w["word_bias"][k][:, None], words[at])
        if gradient is not None:
            error[words[at], np.arange(error.shape[1])] -= 1
            gradient["words"][k] += (error @ states[at]).T
            gradient["word_bias"][k] += error.sum(1)
            more[at] = error.T @ w["words"][k].T
    found[order] += logs
    if back is not None:
        back[order] += more
    return found, back


class Lanes:
    """Texts laid end to end in lanes of about the same length, so that nearly
    every place of every step holds a word. ``codes`` and ``inputs`` (the code
    before, or ``START``) have a row for each step; of these, the first
    ``active`` lanes go on. There are no more lanes than the longest text
    leaves full."""

    def __init__(self, texts: list[np.ndarray]):
        self.sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-self.sizes, kind="stable")
        count = max(1, min(LANES, int(self.sizes.sum() // max(1, self.sizes.max(initial=0)))))
        ends, lane_of = [(0, k) for k in range(count)], np.zeros(len(texts), np.int64)
        for i in order:  # the next longest text goes to the shortest lane
            size, lane = ends[0]
            lane_of[i] = lane
            heapreplace(ends, (size + int(self.sizes[i]), lane))
        filled = np.zeros(count, np.int64)
        for size, lane in ends:
            filled[lane] = size
        rank = np.empty(count, np.int64)
        rank[np.argsort(-filled, kind="stable")] = np.arange(count)
        self.steps = int(filled.max())
        self.active = (filled[None, :] > np.arange(0, self.steps)[:, None]).sum(1)
        self.lane, self.first, at = rank[lane_of], np.empty(len(texts), np.int64), np.zeros(count, np.int64)
        codes = np.zeros((count, self.steps), np.int16)
        inputs = np.zeros_like(codes)
        for i, text in enumerate(texts):  # long and short texts mix along a lane
            lane, start, end = self.lane[i], at[self.lane[i]], at[self.lane[i]] + len(text)
            codes[lane, start:end] = text
            inputs[lane, start], inputs[lane, start + 1 : end] = START, text[:-1]
            self.first[i], at[lane] = start, end
        self.codes, self.inputs = codes.T.copy(), inputs.T.copy()

    def windows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, self.steps, WINDOW):
            part = slice(start, start + WINDOW)
            yield start, self.inputs[part], self.codes[part], self.active[part]


def _run(w: dict, h: np.ndarray, inputs: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The steps of a window from the state ``h``, which is cleared where a
    text starts: the last state, and for each step the state before it, the
    gates, the new content, its recurrent part and the state after it."""
    given, kept = np.split(w["gates"][_flat(inputs, active)], np.cumsum(active)[:-1]), []
    fresh = (inputs == START).any(1)
    for x, row, n, new_text in zip(given, inputs, active, fresh):
        h = np.where(row[:n, None] == START, np.float32(0), h[:n]) if new_text else h[:n]
        turned = h @ w["turn"]
        gates = np.tanh((x[:, : 2 * STATE] + turned[:, : 2 * STATE]) * np.float32(0.5))
        gates *= np.float32(0.5)
        gates += np.float32(0.5)  # the logistic function
        keep, reset, turned = gates[:, :STATE], gates[:, STATE:], turned[:, 2 * STATE :]
        new = np.tanh(x[:, 2 * STATE :] + reset * turned)
        kept.append((h, keep, reset, new, turned, after := new + keep * (h - new)))
        h = after
    return h, kept


def _flat(rows: np.ndarray, active: np.ndarray) -> np.ndarray:
    """The active places of a window, step by step."""
    return np.concatenate([row[:n] for row, n in zip(rows, active)])


def train(w: dict, texts: list[np.ndarray]) -> dict:
    """Truncated backpropagation: the state goes on from window to window to
    the end of its text, gradients end at the window's start. Steps are scaled
    as by Adam."""
    w = {k: v.copy() for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    lanes = Lanes(texts)
    h = np.zeros((LANES, STATE), np.float32)
    for start, inputs, codes, active in lanes.windows():
        g = {k: np.zeros_like(v) for k, v in w.items()}
        h, kept = _run(w, h, inputs, active)
        old, keep, reset, new, turned, states = map(np.concatenate, zip(*kept))
        _, back = _outputs(w, states, _flat(codes, active), g)
        # What a state's gradient is multiplied by for each gate and the content,
        # and for what these passed on from the state before.
        content = (1 - keep) * (1 - new**2)
        slopes = np.stack([(old - new) * keep * (1 - keep), content * turned * reset * (1 - reset), content], 1)
        passed = slopes.copy()
        passed[:, 2] *= reset
        later, turn, fresh = np.zeros((0, STATE), np.float32), w["turn"].T.copy(), (inputs == START).any(1)
        ends = np.cumsum(active)
        for t in reversed(range(len(active))):
            at = slice(ends[t] - active[t], ends[t])
            d = back[at]
            d[: len(later)] += later
            later = (passed[at] * d[:, None]).reshape(len(d), -1) @ turn
            later += d * keep[at]
            if fresh[t]:
                later *= inputs[t, : active[t], None] != START
        gates, through = ((x * back[:, None]).reshape(len(back), -1) for x in (slopes, passed))
        g["turn"] += old.T @ through
        read = _flat(inputs, active)
        order = np.argsort(read, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(read[order]) != 0])
        g["gates"][read[order[first]]] = np.add.reduceat(gates[order], first)
        steps = start // WINDOW + 1
        for k, grad in g.items():
            grad /= len(read)
            mean[k] += 0.1 * (grad - mean[k])
            square[k] += 0.01 * (grad**2 - square[k])
            w[k] -= RATE * (mean[k] / (1 - 0.9**steps)) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-6)
    return w


def log_chances(w: dict, texts: list[np.ndarray]) -> np.ndarray:
    """The natural log chance of each whole text of codes."""
    lanes = Lanes(texts)
    h, logs = np.zeros((LANES, STATE), np.float32), np.zeros(lanes.codes.shape, np.float32)
    for start, inputs, codes, active in lanes.windows():
        h, kept = _run(w, h, inputs, active)
        found, _ = _outputs(w, np.concatenate([k[-1] for k in kept]), _flat(codes, active))
        for t, part in enumerate(np.split(found, np.cumsum(active)[:-1]), start):
            logs[t, : len(part)] = part
    return np.array([logs[a : a + n, lane].sum(dtype=float) for lane, a, n in zip(lanes.lane, lanes.first, lanes.sizes)])


def fit_weights(texts: DataFrame, vocabulary: Vocabulary) -> dict:
    """``texts`` has a column ``text`` (binary). Each round trains on one part
    of the texts in every task; the mean of the tasks' weights, by texts
    read, starts the next round. Every text is in one part. Rows are dealt
    without regard to their text, so copies spread over all parts."""

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([vocabulary.encode(t.as_py())[0].astype(np.int16).tobytes() for t in texts], pa.binary())

    w = vocabulary.start_weights()
    part_of = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(PARTS))
    coded = texts.select(part_of.alias("part"), F.arrow_udf(encode, "binary", F.ArrowUDFType.SCALAR)("text").alias("codes"))
    coded = cut_lineage(coded.sortWithinPartitions("part"))  # so that a round skips most of what it does not train on
    for part in range(PARTS if vocabulary.tokens else 0):

        def local(batches: Iterator[pa.RecordBatch], w=w) -> Iterator[pa.RecordBatch]:
            read, texts, words = 0, [], 0
            for batch in batches:
                for text in batch["codes"]:
                    texts.append(np.frombuffer(text.as_py(), np.int16))
                    read, words = read + 1, words + len(texts[-1])
                    if words > PORTION:
                        w, texts, words = train(w, texts), [], 0
            if read:
                w = train(w, texts) if texts else w
                flat = np.concatenate([v.ravel() for v in w.values()])
                blocks = [flat[i : i + BLOCK] for i in range(0, len(flat), BLOCK)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int64()), pa.array(blocks, pa.list_(pa.float32())), pa.array([read] * len(blocks), pa.int64())], ["i", "x", "n"])

        def mean(weights: pa.Table) -> pa.Table:
            x = np.average(np.stack(weights["x"].to_pylist()), axis=0, weights=weights["n"].to_numpy())
            return pa.table({"i": weights["i"][:1], "x": pa.array([x], pa.list_(pa.float32()))})

        trained = coded.where(F.col("part") == part).select("codes").mapInArrow(local, "i long, x array<float>, n long")
        blocks = trained.groupBy("i").applyInArrow(mean, "i long, x array<float>").orderBy("i").toArrow()["x"].to_pylist()
        if blocks:
            cuts = np.cumsum([v.size for v in w.values()])[:-1]
            w = {k: x.reshape(v.shape) for (k, v), x in zip(w.items(), np.split(np.concatenate(blocks).astype(np.float32), cuts))}
    return w


def _score(text: Column, vocabulary: Vocabulary, w: dict) -> Column:
    tail_log = np.log10(vocabulary.tail_mass)
    fields = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counts", pa.float64()), ("model", pa.float64()), ("rest", pa.list_(pa.binary()))]

    def score(texts: pa.Array) -> pa.Array:
        rows, codes = [], []
        for text in texts:
            code, count, rest = vocabulary.encode(text.as_py())
            tail = code >= HEAD * WORDS
            within = np.log10(count[tail]).sum() - tail_log[code[tail] - HEAD * WORDS].sum()
            rows.append([len(code), len(code) - len(rest), np.log10(count).sum(), within, rest])
            codes.append(code.astype(np.int16))
        for row, log in zip(rows, log_chances(w, codes) / math.log(10)):
            row[3] += log
        return pa.array([dict(zip((k for k, _ in fields), r)) for r in rows], pa.struct(fields))

    kind = "struct<n_tokens: bigint, n_known: bigint, counts: double, model: double, rest: array<binary>>"
    return F.arrow_udf(score, kind, F.ArrowUDFType.SCALAR).asNondeterministic()(text)


def language_model_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``; null: empty) by a
    model of the rows for which ``training`` holds. Returns ``doc_id``,
    ``n_tokens`` (words and the end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 chance by word counts alone) and
    ``score`` (log10 chance by the model). Without training rows every word
    is unseen."""
    learn = docs.where(training).select(as_bytes("text").alias("text"))
    counts = cut_lineage(learn.mapInArrow(_count_words, "word binary, tail int, n long").groupBy("word", "tail").agg(F.sum("n").alias("n")))
    vocabulary = Vocabulary(counts)
    w = fit_weights(learn, vocabulary)
    scored = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _score(as_bytes("text"), vocabulary, w).alias("s"))
    scored = cut_lineage(scored.select("doc_id", "row", "s.*"))
    rare = scored.select("row", F.explode("rest").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known"))
    more, every = F.coalesce("more", F.lit(0.0)), F.lit(math.log10(vocabulary.tokens + vocabulary.types + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + more - F.col("n_tokens") * every).alias("base_score"), (F.col("model") + more).alias("score"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a seventh is held out from learning."""
    held_out = F.coalesce(crc_remainder("doc_id", 7) == 2, F.lit(False))
    found = language_model_scores(read_table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
