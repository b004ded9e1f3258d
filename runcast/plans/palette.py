"""Image colours: pixel validation, per-image palettes (k-means), pixel
quantisation, palette-size sweeps, one shared palette, colour barcodes and
regional colour profiles.

Images are small (20 x 20 pixels), so per-image work is bounded per group;
pixels are reduced to distinct colours with counts before any clustering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runcast.functions import hex_color, title_case
from runcast.operators.kmeans import group_kmeans
from runcast.session import run_folder
from runcast.sources.images import image_pixels, read_images
from runcast.sources.sinks import write_table
from runcast.sources.tables import read_table

SIDE = 20
OPAQUE = 255


def unique_pixels(pixels: DataFrame) -> DataFrame:
    """One row per ``(image_id, x, y)``; repeated rows are copies."""
    return pixels.dropDuplicates(["image_id", "x", "y"])


def opaque_pixels(spark: SparkSession, root: str) -> DataFrame:
    px = read_table(spark, root, "pixels").where(F.col("a") == OPAQUE)
    return unique_pixels(px).select(
        "image_id", F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"),
        F.col("r").cast("int").alias("r"), F.col("g").cast("int").alias("g"), F.col("b").cast("int").alias("b"),
    )


def image_pixel_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate pixels; quarantine invalid rows, report images without
    exactly 400 pixels, and write the opaque pixel table."""
    px = unique_pixels(read_table(spark, root, "pixels"))
    frames = read_table(spark, root, "frames").select("image_id", F.lit(True).alias("known"))
    px = px.join(frames, "image_id", "left")
    in_range = F.lit(True)
    for c in ("r", "g", "b"):
        in_range = in_range & F.col(c).between(0, 255)
    for c in ("x", "y"):
        in_range = in_range & F.col(c).between(0, SIDE - 1)
    reason = (
        F.when(F.col("known").isNull(), "unknown image")
        .when(~F.coalesce(in_range, F.lit(False)), "value out of range")
    )
    checked = px.withColumn("reason", reason)
    base = run_folder(spark, "pixels")
    checked.where(F.col("reason").isNotNull()).drop("known").write.mode("overwrite").parquet(f"{base}/quarantine")
    counts = px.groupBy("image_id").agg(F.count("*").alias("pixels")).join(frames, "image_id", "full")
    counts = counts.select("image_id", F.coalesce("pixels", F.lit(0)).alias("pixels")).where(F.col("pixels") != SIDE * SIDE)
    counts.write.mode("overwrite").parquet(f"{base}/incomplete_images")
    valid = checked.where(F.col("reason").isNull() & (F.col("a") == OPAQUE)).select(
        "image_id", *[F.col(c).cast("int").alias(c) for c in ("x", "y", "r", "g", "b")]
    )
    return write_table(valid, f"{base}/opaque")


def image_file_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of image files, named by their ``image_id``, into one row
    per pixel. Writes the pixel table, and the report of files that hold no
    readable image; these do not stop the job."""
    images = read_images(spark, folder)
    image_id = F.regexp_extract("path", r"([0-9]+)[.][A-Za-z]+$", 1).try_cast("bigint")
    base = run_folder(spark, "image_files")
    images.where("data is null").select("path", image_id.alias("image_id")).write.parquet(f"{base}/unreadable")
    return write_table(image_pixels(images.withColumn("image_id", image_id), "image_id"), f"{base}/pixels")


def color_counts(px: DataFrame) -> DataFrame:
    return px.groupBy("image_id", "r", "g", "b").agg(F.count("*").alias("n"))


def palettes(px: DataFrame, ks: list[int]) -> DataFrame:
    """Per image and k: cluster assignment of each distinct colour."""
    return group_kmeans(color_counts(px), "image_id", ks)


def dominant_table(px: DataFrame, k: int = 5) -> DataFrame:
    fit = palettes(px, [k])
    clusters = fit.groupBy("image_id", "cluster").agg(
        F.first("cr").alias("cr"), F.first("cg").alias("cg"), F.first("cb").alias("cb"), F.sum("n").alias("pixels")
    )
    out = clusters.select(
        "image_id",
        F.round("cr").cast("int").alias("r"),
        F.round("cg").cast("int").alias("g"),
        F.round("cb").cast("int").alias("b"),
        "pixels",
    ).withColumn("hex", hex_color("r", "g", "b"))
    rank = F.row_number().over(Window.partitionBy("image_id").orderBy(F.desc("pixels"), "hex"))
    return out.withColumn("rank", rank.cast("int")).select("image_id", "rank", "r", "g", "b", "pixels", "hex")


def dominant_colors(spark: SparkSession, root: str) -> DataFrame:
    """Five representative colours per image, with hex codes."""
    return dominant_table(opaque_pixels(spark, root))


def quantize_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Each opaque pixel recoloured to its image's nearest representative
    colour (ties to the more common colour)."""
    px = opaque_pixels(spark, root)
    reps = dominant_table(px).select(
        "image_id", "rank", F.col("r").alias("pr"), F.col("g").alias("pg"), F.col("b").alias("pb")
    )
    d2 = (F.col("r") - F.col("pr")) ** 2 + (F.col("g") - F.col("pg")) ** 2 + (F.col("b") - F.col("pb")) ** 2
    cand = px.join(reps, "image_id").withColumn("d2", d2)
    best = cand.groupBy("image_id", "x", "y").agg(
        F.min(F.struct("d2", "rank", "pr", "pg", "pb")).alias("m")
    )
    return best.select("image_id", "x", "y", F.col("m.pr").alias("r"), F.col("m.pg").alias("g"), F.col("m.pb").alias("b"))


def palette_k_sweep(spark: SparkSession, root: str, ks: tuple[int, ...] = tuple(range(2, 9))) -> DataFrame:
    """Squared colour error of per-image palettes for k = 2..8."""
    fit = palettes(opaque_pixels(spark, root), list(ks))
    return fit.groupBy("image_id", "k").agg(
        F.sum("sse").alias("sse"), F.countDistinct("cluster").cast("int").alias("colors")
    )


def global_palette(spark: SparkSession, root: str, k: int = 16, seed: int = 1) -> DataFrame:
    """One shared palette over all images: weighted MLlib k-means over the
    distinct colours (a bounded set, at most 256^3)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from runcast.session import cut_lineage

    px = opaque_pixels(spark, root)
    colors = px.groupBy("r", "g", "b").agg(F.count("*").cast("double").alias("n"))
    vec = cut_lineage(
        VectorAssembler(inputCols=["r", "g", "b"], outputCol="features").transform(
            colors.select(*[F.col(c).cast("double") for c in ("r", "g", "b")], "n")
        )
    )
    best = None
    for s in range(3):
        model = KMeans(k=k, seed=seed + s, weightCol="n", maxIter=100, tol=1e-6).fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[1]:
            best = (model, cost)
    model = best[0]
    assigned = model.transform(vec)
    total = assigned.agg(F.sum("n")).head()[0]
    per = assigned.groupBy("prediction").agg(
        F.sum(F.col("n") * F.col("r")).alias("sr"),
        F.sum(F.col("n") * F.col("g")).alias("sg"),
        F.sum(F.col("n") * F.col("b")).alias("sb"),
        F.sum("n").alias("pixels"),
    )
    out = per.select(
        F.round(F.col("sr") / F.col("pixels")).cast("int").alias("r"),
        F.round(F.col("sg") / F.col("pixels")).cast("int").alias("g"),
        F.round(F.col("sb") / F.col("pixels")).cast("int").alias("b"),
        F.col("pixels").cast("bigint").alias("pixels"),
        (F.col("pixels") / F.lit(total)).alias("share"),
    )
    # The ranking window runs over the k cluster rows only.
    rank = F.row_number().over(Window.orderBy(F.desc("pixels"), "r", "g", "b"))
    return out.withColumn("rank", rank.cast("int")).select("rank", "r", "g", "b", "pixels", "share")


def image_means(px: DataFrame) -> DataFrame:
    """Mean colour per image, channels rounded half up, as a hex code."""
    m = px.groupBy("image_id").agg(*[F.avg(c).alias(c) for c in ("r", "g", "b")])
    return m.select("image_id", hex_color(*[F.floor(F.col(c) + 0.5) for c in ("r", "g", "b")]).alias("hex"))


def color_barcode(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the images' mean colours joined in release-date order
    (undated last, ties by image).

    A range-partitioned shuffle on (source, undated, release, image) puts
    contiguous runs of a source in each partition; each run is joined into
    one piece there, and a source's pieces are joined in partition order.
    A source holding a third of all images is spread over many tasks; only
    the finished barcode, which is the output row itself, is in one place."""
    means = image_means(opaque_pixels(spark, root))
    frames = read_table(spark, root, "frames").select("image_id", "source", "released")
    rows = means.join(frames, "image_id").select(
        "source", F.col("released").isNull().alias("undated"), "released", "image_id", "hex"
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, "source", "undated", "released", "image_id").withColumn(
        "pid", F.spark_partition_id()
    )
    in_order = F.sort_array(F.collect_list(F.struct("undated", "released", "image_id", "hex")))
    pieces = placed.groupBy("source", "pid").agg(
        F.count("*").alias("n"),
        F.min("released").alias("lo"),
        F.max("released").alias("hi"),
        F.array_join(F.transform(in_order, lambda s: s["hex"]), "").alias("piece"),
    )
    per = pieces.groupBy("source").agg(
        F.sum("n").cast("bigint").alias("images"),
        F.min("lo").alias("first_release"),
        F.max("hi").alias("last_release"),
        F.sort_array(F.collect_list(F.struct("pid", "piece"))).alias("pieces"),
    )
    return per.select(
        "source", "images", "first_release", "last_release",
        F.array_join(F.transform("pieces", lambda s: s["piece"]), "").alias("barcode"),
    )


def palette_by_region(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Top colour cells by share of pixels per country, continent and overall."""
    px = opaque_pixels(spark, root)
    cell = (F.floor(F.col("r") / 64) * 16 + F.floor(F.col("g") / 64) * 4 + F.floor(F.col("b") / 64)).cast("int")
    frames = read_table(spark, root, "frames").select("image_id", "continent", title_case("country").alias("country"))
    cells = px.groupBy("image_id", cell.alias("cell")).agg(F.count("*").alias("n")).join(frames, "image_id")
    grouped = cells.groupingSets(
        [["continent", "country", "cell"], ["continent", "cell"], ["cell"]], "continent", "country", "cell"
    ).agg(
        F.sum("n").alias("n"),
        F.grouping("continent").alias("g_continent"),
        F.grouping("country").alias("g_country"),
    )
    level = F.when(F.col("g_country") == 0, "country").when(F.col("g_continent") == 0, "continent").otherwise("all")
    grouped = grouped.withColumn("level", level)
    grp = Window.partitionBy("level", "continent", "country")
    out = grouped.withColumn("share", F.col("n") / F.sum("n").over(grp)).withColumn(
        "rank", F.row_number().over(grp.orderBy(F.desc("share"), "cell")).cast("int")
    )
    return out.where(F.col("rank") <= top).select("level", "continent", "country", "rank", "cell", "share")


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the exact jobs above return, over tables
# registered under their own names; the tests run them on DuckDB and compare.

_OPAQUE_SQL = "SELECT DISTINCT ON (image_id, x, y) * FROM pixels WHERE a = 255"

IMAGE_PIXEL_INGEST_SQL = """
SELECT p.image_id, CAST(p.x AS INTEGER) AS x, CAST(p.y AS INTEGER) AS y,
       CAST(p.r AS INTEGER) AS r, CAST(p.g AS INTEGER) AS g, CAST(p.b AS INTEGER) AS b
FROM (SELECT DISTINCT ON (image_id, x, y) * FROM pixels) p
WHERE p.a = 255 AND p.image_id IN (SELECT image_id FROM frames)
  AND p.r BETWEEN 0 AND 255 AND p.g BETWEEN 0 AND 255 AND p.b BETWEEN 0 AND 255
  AND p.x BETWEEN 0 AND 19 AND p.y BETWEEN 0 AND 19
"""

COLOR_BARCODE_SQL = f"""
WITH m AS (
  SELECT image_id, printf('#%02X%02X%02X', CAST(floor(AVG(r) + 0.5) AS INTEGER),
                         CAST(floor(AVG(g) + 0.5) AS INTEGER), CAST(floor(AVG(b) + 0.5) AS INTEGER)) AS hex
  FROM ({_OPAQUE_SQL}) GROUP BY image_id
)
SELECT f.source, COUNT(*) AS images, MIN(f.released) AS first_release, MAX(f.released) AS last_release,
       string_agg(m.hex, '' ORDER BY f.released NULLS LAST, f.image_id) AS barcode
FROM m JOIN frames f ON m.image_id = f.image_id GROUP BY f.source
"""

PALETTE_BY_REGION_SQL = f"""
WITH px AS (
  SELECT CAST(floor(r / 64) * 16 + floor(g / 64) * 4 + floor(b / 64) AS INTEGER) AS cell, f.continent,
         array_to_string(list_transform(string_split(lower(trim(f.country)), ' '),
                                        lambda w: upper(w[1]) || w[2:]), ' ') AS country
  FROM ({_OPAQUE_SQL}) p JOIN frames f ON p.image_id = f.image_id
),
g AS (
  SELECT 'country' AS level, continent, country, cell, COUNT(*) AS n FROM px GROUP BY ALL
  UNION ALL SELECT 'continent', continent, NULL, cell, COUNT(*) FROM px GROUP BY continent, cell
  UNION ALL SELECT 'all', NULL, NULL, cell, COUNT(*) FROM px GROUP BY cell
),
s AS (
  SELECT level, continent, country, cell,
         n / SUM(n) OVER (PARTITION BY level, continent, country) AS share
  FROM g
),
r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY level, continent, country ORDER BY share DESC, cell) AS INTEGER) AS rank
  FROM s
)
SELECT level, continent, country, rank, cell, share FROM r WHERE rank <= 3
"""
