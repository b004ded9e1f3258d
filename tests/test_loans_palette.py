import pytest
from pyspark.sql import functions as F

from runcast.plans import palette
from tests.oracle import assert_same


def test_dominant_colors_laws(spark, sf001):
    dom = palette.dominant_colors(spark, sf001)
    opaque = palette.opaque_pixels(spark, sf001).groupBy("image_id").count()
    joined = dom.groupBy("image_id").agg(F.sum("pixels").alias("s"), F.max("rank").alias("k")).join(opaque, "image_id")
    for r in joined.collect():
        assert r.s == r["count"] and r.k <= 5
    assert all(r.hex == "#%02X%02X%02X" % (r.r, r.g, r.b) for r in dom.collect())


def test_palette_sweep_laws(spark, sf001):
    rows = palette.palette_k_sweep(spark, sf001).collect()
    by = {(r.image_id, r.k): r.sse for r in rows}
    for (img, k), sse in by.items():
        assert sse >= 0
        if (img, k - 1) in by:
            assert sse <= 1.1 * by[(img, k - 1)] + 1e-6


def test_global_palette_shares(spark, sf001):
    rows = palette.global_palette(spark, sf001).collect()
    assert len(rows) == 16 and abs(sum(r.share for r in rows) - 1) < 1e-9
    assert sum(r.pixels for r in rows) == palette.opaque_pixels(spark, sf001).count()


def test_k_nearest_matches_brute_force(spark):
    import random

    from runcast.operators.neighbours import k_nearest

    rnd = random.Random(5)
    pts = [(i, [rnd.gauss(0, 1) for _ in range(3)]) for i in range(120)]
    pts += [(200, [9.0, 9.0, 9.0])]  # a far outlier needs several rounds
    df = spark.createDataFrame(pts, "id long, v array<double>")
    got = {(r.id, r.rank): r.neighbour for r in k_nearest(df, "id", "v", 5).collect()}
    for i, v in pts:
        d = sorted((sum((a - b) ** 2 for a, b in zip(v, w)), j) for j, w in pts if j != i)[:5]
        assert [got[(i, r)] for r in range(1, 6)] == [j for _, j in d]


def test_k_nearest_with_many_copies_matches_brute_force(spark):
    import random

    from runcast.operators.neighbours import k_nearest

    rnd = random.Random(7)
    pts = [(i, [0.5, -0.25, 1.0]) for i in range(60)]  # one vector held by most points
    pts += [(100 + i, [1.0, 1.0, 1.0]) for i in range(3)]  # a copy group smaller than k
    pts += [(200 + i, [rnd.gauss(0, 1) for _ in range(3)]) for i in range(30)]
    rnd.shuffle(pts)
    df = spark.createDataFrame(pts, "id long, v array<double>")
    got = {}
    for r in k_nearest(df, "id", "v", 5).collect():
        got.setdefault(r.id, {})[r.rank] = r.neighbour
    for i, v in pts:
        d = sorted((sum((a - b) ** 2 for a, b in zip(v, w)), j) for j, w in pts if j != i)[:5]
        assert [got[i][r] for r in range(1, 6)] == [j for _, j in d]


def test_k_nearest_tiny_tables(spark):
    from runcast.operators.neighbours import k_nearest

    one = spark.createDataFrame([(1, [0.0, 0.0])], "id long, v array<double>")
    assert k_nearest(one, "id", "v", 5).count() == 0
    two = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.0, 0.0])], "id long, v array<double>")
    assert sorted((r.id, r.neighbour, r.rank) for r in k_nearest(two, "id", "v", 5).collect()) == [(1, 2, 1), (2, 1, 1)]


def test_k_nearest_merges_the_nearest_of_many_blocks(spark):
    from runcast.operators.neighbours import k_nearest

    points = {i: (float(i * i % 37), float(i * 7 % 11), float(i % 3)) for i in range(80)}
    df = spark.createDataFrame([(i, list(v)) for i, v in points.items()], "id long, v array<double>")
    got = {(r.id, r.rank): r.neighbour for r in k_nearest(df, "id", "v", 4, block=20).collect()}
    for i, v in points.items():
        near = sorted((sum((x - y) ** 2 for x, y in zip(v, w)), j) for j, w in points.items() if j != i)
        assert [got[i, rank] for rank in range(1, 5)] == [j for _, j in near[:4]]
