import random
from collections import Counter
from itertools import combinations

import pytest

from runcast.llm import sharding, url_rules
from tests.llm.rows import documents


def test_slots_are_even_and_stay_when_a_shard_goes():
    names = [f"s{i}" for i in range(20)]
    before = [names[o] for o in sharding.slot_owners(names, 4003)]
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    left = names[:7] + names[8:]
    after = [left[o] for o in sharding.slot_owners(left, 4003)]
    moved = sum(a != b for a, b in zip(before, after) if a != "s7")
    assert moved < 0.1 * len(before)
    with pytest.raises(ValueError):
        sharding.slot_owners(["a", "a"])


def test_every_row_is_placed_once(spark):
    docs = documents(spark, [(i, "x") for i in [*range(500), 3, 3, None, None]]).withColumnRenamed("key", "shard")
    rows = sharding.place(docs, docs.doc_id, ["a", "b", "c"], 101).collect()
    assert len(rows) == 504 and {r.shard for r in rows} == {"a", "b", "c"}
    assert len({(r.doc_id, r.slot, r.shard) for r in rows}) == 501
    assert sharding.place(docs.limit(0), docs.doc_id, ["a"], 101).count() == 0


def test_given_rules_then_mined_ones(spark):
    urls = [f"http://h{i}.example.net/de/{i}.html" for i in range(40)]
    urls += [f"http://h{i}.example.net/en/{i}" for i in range(40)]
    urls += ["HTTP://A.Example.ORG/de/9?x", "http://b.org/en/1", None, "no scheme/de/", "http://x.net", "x://NET/", "http://a.org/fr/1#a?b", "http://notexample.com/de/", urls[0]]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, token string")
    rows = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert rows[0] == ("h0.example.net", "/de/0.html", "net/", "block") == rows[88]
    assert rows[40] == ("h0.example.net", "/en/0", "example.net/en/", "allow")
    assert rows[80] == ("a.example.org", "/de/9", None, "block")  # like the blocked ones
    assert rows[81][2:] == (None, "allow")
    assert rows[82] == ("", "", None, "allow") == rows[83]
    assert rows[84][:3] == ("x.net", "", None) and rows[85] == ("net", "/", "net/", "block")
    assert rows[86] == ("a.org", "/fr/1", "org/fr/", "allow") and rows[87][2] is None
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_a_blocked_folder_does_not_block_its_host(spark):
    urls = [f"http://h{i % 4}.example.com/{folder}/{i}" for i in range(60) for folder in ("de", "en")] + [f"http://h.org/{folder}/{i}" for i in range(9) for folder in ("de", "en")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {(r.host.split(".")[-1], r.path[:4], r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert verdicts == {("com", "/de/", "block"), ("com", "/en/", "allow"), ("org", "/de/", "block"), ("org", "/en/", "allow")}


def test_larger_rules_block_nothing_more(spark):
    rng = random.Random(3)
    rules = {i: sorted(rng.sample("abcdefg", rng.randint(1, 4))) for i in range(12)}
    rules = {i: t for i, t in rules.items() if t not in [rules[k] for k in range(i)]}
    small = {r.rule_id: set(r.tokens) for r in url_rules.smallest_rules(spark.createDataFrame(list(rules.items()), "rule_id long, tokens array<string>")).collect()}
    assert set(small) == {i for i, t in rules.items() if not any(set(u) < set(t) for u in rules.values())}
    for size in range(8):
        for held in combinations("abcdefg", size):
            assert any(t <= {*held} for t in small.values()) == any({*t} <= {*held} for t in rules.values())
