"""Merkle manifest of a dataset, with a proof for every document.

Each document is a leaf. The leaves of a language form a tree of its own, and
the roots of these trees form the tree above them, so one digest stands for
the whole dataset, and a document is checked against it by its proof: the
digests beside its path to the root.

The proofs are made as octopus multiproofs. Documents are dealt in blocks of
neighbouring leaves. A block needs few digests that it cannot derive from its
own leaves; it works out the smallest set of these, fetches each once, derives
the nodes that its leaves share, and reads off all of its proofs.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runcast.llm.common import crc_remainder, numbered
from runcast.session import cut_lineage
from runcast.sources.tables import read_table

#: Neighbouring nodes that are hashed into one.
FAN = 8
#: Leaves whose proofs are made together, and levels that are hashed together.
BLOCK, LEVELS = 1000, 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: What stands before and after a path's node on each level, from the leaf up.
PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields, each written with its length so that
    no two documents read alike. ``changed`` gives other values for fields."""

    def written(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.concat(*map(written, FIELDS)))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def missing_nodes(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The fewest nodes, as level and index, that with the leaves at
    ``places`` give the root of a tree of ``size`` leaves and every node
    beside their paths."""
    missing, level, known = [], 0, np.unique(places)
    while size > 1:
        above = np.unique(known // FAN)
        beside = (above[:, None] * FAN + np.arange(FAN)).ravel()
        missing += [(level, int(i)) for i in np.setdiff1d(beside[beside < size], known)]
        known, size, level = above, -(-size // FAN), level + 1
    return missing


def paths(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> dict[int, list[dict[str, str]]]:
    """For each of ``leaves`` (digests by place in a tree of ``size``), the
    digests before and after its path on each level, from the leaves up."""
    level, known, steps = 0, dict(leaves), []
    while size > 1:
        known |= {i: d for (at, i), d in fetched.items() if at == level}
        above = {}
        for parent in {i // FAN for i in known}:
            below = range(parent * FAN, min(parent * FAN + FAN, size))
            if all(i in known for i in below):
                above[parent] = "".join(known[i] for i in below)
        steps.append(above)
        known = {i: sha256(text.encode()).hexdigest() for i, text in above.items()}
        size, level = -(-size // FAN), level + 1
    shared: dict[tuple[int, int], list] = {}

    def path(level: int, i: int) -> list[dict[str, str]]:
        if level == len(steps):
            return []
        if (found := shared.get((level, i))) is None:
            text, cut = steps[level][i // FAN], i % FAN * 64
            found = shared[level, i] = [{"before": text[:cut], "after": text[cut + 64 :]}, *path(level + 1, i // FAN)]
        return found

    return {i: path(0, i) for i in leaves}


def _table(kind: str, *columns: list) -> pa.Table:
    """An Arrow table of ``columns``, named and typed as ``kind`` says."""
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    fields = [field.split() for field in kind.split(", ")]
    return pa.table([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


NODES, NEEDS = "tree string, level int, i long, size long, digest string", "tree string, block long, level int, i long"


def _nodes_above(below: pa.Table) -> pa.Table:
    """The nodes of the next ``LEVELS`` levels over neighbouring nodes."""
    below, rows = below.sort_by("i"), []
    tree, level, first, size = (below[c][0].as_py() for c in ("tree", "level", "i", "size"))
    nodes = below["digest"].to_pylist()
    for level in range(level + 1, level + 1 + LEVELS):
        if size == 1:
            break
        nodes = [sha256("".join(nodes[i : i + FAN]).encode()).hexdigest() for i in range(0, len(nodes), FAN)]
        first, size = first // FAN, -(-size // FAN)
        rows += [(tree, level, first + i, size, node) for i, node in enumerate(nodes)]
    return _table(NODES, *zip(*rows))


def _needs(block: pa.Table) -> pa.Table:
    tree, number, size = (block[c][0].as_py() for c in ("tree", "block", "group_size"))
    nodes = missing_nodes(block["place"].to_numpy(), size)
    return _table(NEEDS, [tree] * len(nodes), [number] * len(nodes), [level for level, _ in nodes], [i for _, i in nodes])


def _with_path(block: pa.Table, fetched: pa.Table) -> pa.Table:
    places = block["place"].to_pylist()
    nodes = {(n["level"], n["i"]): n["digest"] for n in fetched.to_pylist()}
    found = paths(dict(zip(places, block["digest"].to_pylist())), nodes, block["group_size"][0].as_py())
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return block.drop_columns(["block", "place", "group_size"]).append_column("path", pa.array([found[p] for p in places], kind))


def tree_paths(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """``leaves`` has ``tree`` (string, not null) and ``digest``. Returns its
    rows with ``path``, and the ``root`` of each ``tree``."""
    leaves = numbered(leaves, "tree", order)
    levels = [leaves.select("tree", F.lit(0).alias("level"), F.col("place").alias("i"), F.col("group_size").alias("size"), "digest")]
    while (below := levels[-1].where((F.col("level") == LEVELS * (len(levels) - 1)) & (F.col("size") > 1))).take(1):
        levels.append(cut_lineage(below.groupBy("tree", F.floor(F.col("i") / FAN**LEVELS)).applyInArrow(_nodes_above, NODES)))
    nodes = reduce(DataFrame.unionByName, levels)
    blocks = leaves.withColumn("block", F.floor(F.col("place") / BLOCK))
    needs = blocks.select("tree", "block", "place", "group_size").groupBy("tree", "block").applyInArrow(_needs, NEEDS)
    fetched = needs.join(nodes.drop("size"), ["tree", "level", "i"])
    kept = blocks.drop("block", "place", "group_size").schema
    proven = blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_with_path, kept.add("path", PATH))
    return proven, nodes.where("size = 1").select("tree", F.col("digest").alias("root"))


def dataset_proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """``docs`` has the columns ``FIELDS``; others are ignored. Returns for
    each row ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root`` and
    ``path``, its proof for :func:`fold`. ``received`` is a text that was
    delivered in place of ``text``; ``received_leaf`` is the leaf with it.

    Nulls are told apart from empty values, and a null language is one of its
    own. Rows that repeat are leaves of their own, side by side. An empty
    table has no root and gives no rows."""
    other = leaf_digest(text=F.col("text") if received is None else received)
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))  # a null comes before all languages
    leaves = cut_lineage(docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest"), other.alias("received_leaf"), F.monotonically_increasing_id().alias("row")))
    proven, subroots = tree_paths(leaves, ["doc_id", "digest", "row"])
    tops, root = tree_paths(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest")), ["of"])
    tops = cut_lineage(tops.join(root, "tree").select("of", F.col("digest").alias("subroot"), "root", F.col("path").alias("rest")))
    return proven.join(tops, F.col("tree") == F.col("of")).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "rest").alias("path"), "received_leaf"
    )


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Check every document against the manifest. A third of the texts arrives
    in lower case, which the check must notice."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    received = F.when(crc_remainder("doc_id", 3) == 0, lowered).otherwise(F.col("text"))
    proofs = dataset_proofs(read_table(spark, root, "documents"), received)
    beside = F.array_join(F.transform("path", lambda n: F.concat(n["before"], n["after"])), "")
    folded = proofs.select("doc_id", "leaf", "subroot", "root", digest(beside).alias("proof_sha256"), fold(F.col("received_leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
