import random

import numpy as np
import pytest
import xxhash

from runcast.llm import simhash
from runcast.llm.components import connected_components
from tests.llm.rows import documents


def brute_fingerprint(text, words):
    parts = text.encode().lower().split()
    if not parts:
        return 0
    n = min(words, len(parts))
    hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i : i + n]), 42) for i in range(len(parts) - n + 1)]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_roots(codes, distance):
    """Smallest position reachable from each, over all pairs."""
    root = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= distance and root[j] > root[i]:
                    root[j], changed = root[i], True
    return root


def near_codes(rng, n):
    """Random codes, half of them a few flipped bits from another."""
    codes = []
    while len(codes) < n:
        code = rng.getrandbits(64)
        if codes and rng.random() < 0.6:
            code = rng.choice(codes)
            for _ in range(rng.randint(1, 6)):
                code ^= 1 << rng.randrange(64)
        if code not in codes:
            codes.append(code)
    return codes


def test_gray_rank_is_the_place_in_the_gray_sequence():
    place = np.arange(1000, dtype=np.uint64)
    assert (simhash.gray_rank(place ^ (place >> np.uint64(1))) == place).all()


@pytest.mark.parametrize("group_rows", [8192, 7])
def test_links_equal_all_pairs(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(simhash, "PAIRS", 50)
    codes = near_codes(random.Random(5), 150)
    signed = [(c - (1 << 64) if c >> 63 else c, i) for i, c in enumerate(codes)]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "code long, node long"), 4)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(codes))] == brute_roots(codes, 4)


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_documents_with_odd_rows(spark):
    long_text = "word another third " * 50_000
    texts = ["One two three four five", "one TWO\tthree\nfour five", None, "", " \n", "è É z", "single", long_text, (1, "one TWO\tthree\nfour five"), (None, "single"), (None, "alone here")]
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in rows if r.doc_id is not None}
    for i, t in enumerate(texts[:8]):
        assert got[i][0] == f"{brute_fingerprint(t or '', 4):016x}"
    assert [got[i][1] for i in range(8)] == [0, 0, 2, 2, 2, 5, 6, 7]
    assert sorted(str(r.component_id) for r in rows if r.doc_id is None) == ["6", "None"]


def test_one_of_each_stays(spark):
    docs = documents(spark, ["a b c d e", "A b c d e", "quite another text here", None, ""])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    same, other = "a b c d e", "quite another text here"
    docs = documents(spark, [(None, same), (7, same), (5, same), (5, same), (None, other), (None, other)])
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == [(5, same), (None, other)]
