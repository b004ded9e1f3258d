"""Local quadratic regression with tricube weights (LOESS, degree 2),
evaluated directly at every observed x of each group.

Points are first reduced to one row per ``(group, x)`` with a count and a
sum of y, so the work grows with the number of distinct x values per group,
not with the number of points.  Each evaluation x then needs the weighted
moments over the group's distinct x values; the 3 x 3 normal equations are
solved in column expressions by Cramer's rule, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def local_quadratic(points: DataFrame, group: str, x: str, y: str, span: float = 0.75) -> DataFrame:
    """``(group, x, fitted, points)`` for groups with at least 4 points and
    3 distinct x values.  The neighbourhood of x holds the
    ``floor(span * n)`` nearest points, counted with multiplicity."""
    grid = points.groupBy(group, x).agg(
        F.count("*").alias("c"), F.sum(y).alias("sy")
    )
    sizes = grid.groupBy(group).agg(
        F.sum("c").alias("n"), F.count("*").alias("distinct_x")
    ).where((F.col("n") >= 4) & (F.col("distinct_x") >= 3))
    grid = grid.join(sizes.select(group, "n"), group)
    at = grid.select(group, F.col(x).alias("at_x"), "n")
    pairs = at.join(grid.select(group, x, "c", "sy"), group).withColumn(
        "gap", F.abs(F.col(x) - F.col("at_x")).cast("double")
    )
    near = Window.partitionBy(group, "at_x").orderBy("gap").rangeBetween(Window.unboundedPreceding, 0)
    pairs = pairs.withColumn("cum", F.sum("c").over(near)).withColumn(
        "q", F.floor(F.col("n") * F.lit(span))
    )
    reach = Window.partitionBy(group, "at_x")
    pairs = pairs.withColumn(
        "dmax", F.min(F.when(F.col("cum") >= F.col("q"), F.col("gap"))).over(reach)
    )
    ratio = F.col("gap") / F.col("dmax")
    pairs = pairs.withColumn(
        "w", F.when(F.col("gap") < F.col("dmax"), F.pow(1 - F.pow(ratio, 3), 3)).otherwise(0.0)
    ).withColumn("u", (F.col(x) - F.col("at_x")).cast("double"))
    wc = F.col("w") * F.col("c")
    ws = F.col("w") * F.col("sy")
    u = F.col("u")
    m = pairs.groupBy(group, "at_x").agg(
        F.sum(wc).alias("s0"),
        F.sum(wc * u).alias("s1"),
        F.sum(wc * u * u).alias("s2"),
        F.sum(wc * u * u * u).alias("s3"),
        F.sum(wc * u * u * u * u).alias("s4"),
        F.sum(ws).alias("t0"),
        F.sum(ws * u).alias("t1"),
        F.sum(ws * u * u).alias("t2"),
        F.max("n").alias("points"),
    )
    s0, s1, s2, s3, s4 = (F.col(f"s{i}") for i in range(5))
    t0, t1, t2 = (F.col(f"t{i}") for i in range(3))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    num = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    scale = F.greatest(F.abs(s0 * s2 * s4), F.lit(1e-300))
    fitted = F.when(F.abs(det) > scale * 1e-12, num / det)
    return m.select(group, F.col("at_x").alias(x), fitted.alias("fitted"), "points")
