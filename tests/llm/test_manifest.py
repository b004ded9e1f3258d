import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from runcast.llm import manifest

KIND = "doc_id long, text string, lang string, source string, n_chars long, root string, path string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root over a list of digests and the digests beside each leaf's path."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, i in zip(proofs, at):
            run = i // 8 * 8
            proof += [level[j] for j in range(run, min(run + 8, len(level))) if j != i]
        at, level = [i // 8 for i in at], [h(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], proofs


def whole(rows):
    """What the job returns for rows made up for the test, one by one."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    order = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))) for x in langs}
    trees = [tree([leaf(r, r[1]) for r in order[x]]) for x in langs]
    root, tops = tree([t[0] for t in trees])
    out = []
    for x, (subroot, proofs), top in zip(langs, trees, tops):
        for r, proof in zip(order[x], proofs):
            changed = r[0] is not None and crc32(str(r[0]).encode()) % 3 == 0 and r[1] is not None and any("A" <= c <= "Z" for c in r[1])
            out.append((r[0], leaf(r, r[1]), subroot, root, h(*proof, *top), not changed))
    return sorted(out, key=str)


ROWS = {
    "one row": [(5, "A", "en", "a", 1)],
    "lone languages": [(i, "Text", x, "a", 4) for i, x in enumerate(["en", None, "", "é", "fr"])],
    "odd rows": [(1, "Ä b", "en", None, None), (1, "Ä b", "en", None, None), (None, None, None, None, None), (None, "", "en", "", 0), (2, "x" * 40_000, "en", "a", 9)],
    "large tree": [(i * 7 % 1201 - 40, f"Text {i}", "en" if i % 9 else "de", f"s{i % 4}", i) for i in range(1201)],
    "many languages": [(i, "t", f"l{i % 75}", "a", 1) for i in range(150)],
}


@pytest.mark.parametrize("name", ROWS)
def test_equals_the_tree_built_at_once(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(manifest, "BLOCK", 30)  # blocks that end inside runs
    rows = ROWS[name]
    spark.createDataFrame([(*r, "x", "y") for r in rows], KIND).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got], key=str) == whole(rows)


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.dataset_proofs(spark.createDataFrame([], KIND)).count() == 0


def test_fetched_nodes_are_enough_and_none_is_spare():
    rng = random.Random(4)
    for size in (1, 8, 9, 65, 700):
        leaves = [h(str(i)) for i in range(size)]
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append([h(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
        _, proofs = tree(leaves)
        for count in {1, min(5, size), size}:
            places = rng.sample(range(size), count)
            need = manifest.missing_nodes(np.array(places), size)
            fetched = {(a, i): levels[a][i] for a, i in need}
            found = manifest.paths({p: leaves[p] for p in places}, fetched, size)
            for p in places:
                assert "".join(s["before"] + s["after"] for s in found[p]) == "".join(proofs[p])
            below = {(a, i // 8**a) for i in places for a in range(len(levels))}
            assert not below & set(need)  # nothing that the leaves themselves give
            beside = {(a, j) for i in places for a in range(len(levels) - 1) for j in range(i // 8 ** (a + 1) * 8, min(i // 8 ** (a + 1) * 8 + 8, len(levels[a])))}
            assert set(need) == beside - below


def test_a_path_folds_to_the_root(spark):
    docs = spark.createDataFrame([(*r, "x", "y") for r in ROWS["lone languages"]], KIND)
    proofs = manifest.dataset_proofs(docs)
    assert proofs.where(manifest.fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
