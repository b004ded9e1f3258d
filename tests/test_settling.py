import numpy as np

from runcast.operators.settling import nearest, settled_centers


def test_points_end_nearest_to_the_mean_of_their_own_centre(spark):
    x = np.random.default_rng(5).normal(size=(400, 3)) * 1e3
    points = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "id long, p array<double>").repartition(7)
    centers = settled_centers(points, "p", x[:9] + 0.1)
    near = {r.id: r.c for r in points.select("id", nearest("p", centers).alias("c")).collect()}
    own = np.array([near[i] for i in range(400)])
    means = np.array([x[own == c].mean(0) for c in range(9)])
    assert np.allclose(means, centers)
    assert (((x[:, None] - means) ** 2).sum(2).argmin(1) == own).all()


def test_a_centre_without_points_stays(spark):
    points = spark.createDataFrame([([0.0],), ([2.0],)], "p array<double>")
    assert settled_centers(points, "p", np.array([[5.0], [99.0]])).tolist() == [[1.0], [99.0]]
