"""Placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, each claiming the first slot it prefers
that is still free, until the table is full. A row's key is hashed to a slot,
and the slot's owner is its shard. All shards own the same number of slots
within one, and when a shard is added or removed, few rows of the other
shards move.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.sources.tables import read_table

#: Slots of the table: a prime, a hundred or more for each shard. This bounds
#: what is broadcast, whatever the number of rows.
SLOTS = 65_537


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the owner of every slot. The names must
    differ; ``slots`` must be a prime above their number."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, and a slot each")
    turns = []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        first, step = int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:]) % (slots - 1) + 1
        turns.append([first, step])
    owners, free = [-1] * slots, slots
    while free:
        for shard, turn in enumerate(turns):
            while owners[turn[0]] >= 0:
                turn[0] = (turn[0] + turn[1]) % slots
            owners[turn[0]], free = shard, free - 1
            if not free:
                break
    return owners


def place(df: DataFrame, key: Column, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard`` for a key column; rows
    of equal keys share a slot, and so do all rows whose key is null. Columns
    of these names in ``df`` are replaced."""
    owners = [(i, shards[o]) for i, o in enumerate(slot_owners(shards, slots))]
    table = df.sparkSession.createDataFrame(owners, "slot int, shard string")
    rows = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(table), "slot").select(*[c for c in df.columns if c not in ("slot", "shard")], "slot", "shard")


def document_shards(spark: SparkSession, root: str, shards: int = 64) -> DataFrame:
    """The training shard of every document, chosen by its id."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    docs = read_table(spark, root, "documents").select("doc_id", "source", F.length("text").alias("n_chars"))
    return place(docs, F.col("doc_id"), names)
