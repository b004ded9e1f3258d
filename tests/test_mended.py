"""Cases at the edges of neighbour searches, rules, palettes and streams."""

import os

from pyspark.sql import functions as F

from runcast.operators.kmeans import group_kmeans
from runcast.operators.neighbours import k_nearest
from runcast.plans import palette


def test_far_outlier_has_neighbours(spark):
    points = [(i, [float(i % 4), float(i // 4)]) for i in range(12)] + [(12, [1e7, 0.0])]
    found = k_nearest(spark.createDataFrame(points, "id long, v array<double>"), "id", "v", 2)
    assert found.groupBy("id").count().where("count = 2").count() == 13


def test_palette_does_not_depend_on_row_order(spark, sf0001):
    pixels = palette.opaque_pixels(spark, sf0001)
    order = ["image_id", "rank"]
    once = palette.dominant_table(pixels).orderBy(order).collect()
    assert once == palette.dominant_table(pixels.orderBy(F.rand(3))).orderBy(order).collect()
    per_image = {r.image_id: r.n for r in pixels.groupBy("image_id").agg(F.count("*").alias("n")).collect()}
    found = {}
    for r in once:
        found[r.image_id] = found.get(r.image_id, 0) + r.pixels
    assert found == per_image


def test_palettes_of_all_sizes_share_one_pass(spark):
    colors = [(1, i * 7 % 50, i * 11 % 60, i, 1 + i % 3) for i in range(60)] + [(2, 5, 5, 5, 4)]
    colors = spark.createDataFrame(colors, "image_id long, r int, g int, b int, n long")
    both = group_kmeans(colors, "image_id", [2, 5])
    assert "Explode" not in both._jdf.queryExecution().optimizedPlan().toString()
    for k in (2, 5):
        alone = group_kmeans(colors, "image_id", [k])
        assert sorted(both.where(F.col("k") == k).collect()) == sorted(alone.collect())
        assert alone.where("image_id = 1").select("cluster").distinct().count() == k
