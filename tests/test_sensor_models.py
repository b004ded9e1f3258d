import pytest
from pyspark.sql import functions as F

from runcast.plans import sensor_models as sm
from tests.oracle import assert_same

CASES = [
    (sm.cluster_vote_predictions, sm.CLUSTER_VOTE_SQL),
    (sm.cluster_label_heatmap, sm.CLUSTER_LABEL_HEATMAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), root, sql)


def test_cluster_votes_golden(spark):
    # Cluster 1: labels 0, 0, 1; cluster 2: label 1; cluster 3: none.
    clusters = spark.createDataFrame(
        [("train", 1, 1), ("train", 2, 1), ("train", 3, 1), ("train", 4, 2), ("test", 10, 1), ("test", 11, 2), ("test", 12, 3)],
        "type string, unit long, cluster int",
    )
    labelled = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "unit long, label int")
    got = {(r.unit, r.label): r.prob for r in sm.cluster_votes(clusters, labelled, [0, 1]).collect()}
    assert got[(10, 0)] == 0.667 and got[(10, 1)] == 0.333
    assert got[(11, 0)] == 0.0 and got[(11, 1)] == 1.0
    assert got[(12, 0)] is None and got[(12, 1)] is None


def test_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 16), (5, 8), (1, 3)], "k long, n long")
    got = [r.s for r in df.select(sm.share3(F.col("k"), F.col("n")).alias("s")).collect()]
    assert got == [0.062, 0.625, 0.333]


def test_trajectory_clusters_laws(spark, sf001):
    import numpy as np

    from runcast.plans.sensors import clean_panel_wide, panel

    pan = panel(spark, sf001)
    wide, kept = clean_panel_wide(pan)
    traj = {(r.type, r.unit): np.array(r.trajectory) for r in sm.trajectories(wide, kept).collect()}
    assert all(len(v) == 59 for v in traj.values())
    clusters = {(r.type, r.unit): r.cluster for r in sm.trajectory_clusters(spark, sf001).collect()}
    assert set(clusters) == set(traj)
    k = 100 if len(traj) > 100 else (len(traj) + 1) // 2
    assert set(clusters.values()) == set(range(1, k + 1))
    means = {c: np.mean([traj[u] for u in traj if clusters[u] == c], axis=0) for c in set(clusters.values())}
    for u, v in traj.items():
        own = ((v - means[clusters[u]]) ** 2).sum()
        assert all(own <= ((v - m) ** 2).sum() + 1e-6 for m in means.values())


def test_forest_unit_classes_laws(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = sm.forest_unit_classes(spark, root)
    train = sm.SensorData(spark, root).trainable()
    classes = set(r.label for r in train.select("label").distinct().collect())
    rows = out.collect()
    assert {r.label for r in rows} == classes
    assert all(0.0 <= r.prob <= 1.0 for r in rows)
    sums = out.groupBy("unit").agg(F.sum("prob").alias("s")).collect()
    assert all(r.s >= 1 - 1e-9 for r in sums)


def test_mean_models_sum_to_one(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for out in (sm.extra_trees_classes(spark, root), sm.boosted_classes(spark, root)):
        sums = out.groupBy("unit").agg(F.sum("prob").alias("s")).collect()
        assert sums and all(abs(r.s - 1) < 1e-6 for r in sums)


def test_cross_validation_has_one_best(spark, sf001):
    rows = sm.forest_cross_validation(spark, sf001).collect()
    assert sum(r.best for r in rows) == 1
    assert all(0 <= r.accuracy <= 1 and r.kappa <= 1 for r in rows)


def test_tune_boosting_grid(spark, sf001):
    rows = sm.tune_boosting(spark, sf001).collect()
    assert len(rows) == 9 and sum(r.best for r in rows) == 1
    assert all(r.log_loss >= 0 for r in rows)
    best = [r for r in rows if r.best][0]
    assert best.log_loss == min(r.log_loss for r in rows)


def test_unit_folds_keep_units_whole_and_spread_classes(spark, sf001):
    folded = sm.unit_folds(sm.SensorData(spark, sf001).trainable(), 5)
    per_unit = folded.groupBy("unit").agg(F.countDistinct("fold").alias("n")).collect()
    assert all(r.n == 1 for r in per_unit)
    spread = folded.select("label", "unit", "fold").distinct().groupBy("label").agg(
        F.countDistinct("fold").alias("f"), F.countDistinct("unit").alias("u")
    ).collect()
    assert all(r.f == min(r.u, 5) for r in spread)


def test_forest_holdout_accounts_for_every_unit(spark, sf001):
    root = sf001
    r = sm.forest_holdout_accuracy(spark, root).first()
    units = {u.unit for u in sm.trainable_sensor_rows(spark, root).select("unit").distinct().collect()}
    assert (r.train_units, r.holdout_units) == (sum(u % 5 > 0 for u in units), sum(u % 5 == 0 for u in units))
    assert 0 <= r.accuracy <= 1 and (r.accuracy * r.holdout_units).is_integer()


def test_held_out_scores_come_from_the_other_folds(spark):
    # Made-up runs: the level of one sensor tells the class; class 9 is in one fold only.
    rows = [(u, t, u % 2, [float(u % 2) + t / 100]) for u in range(1, 11) for t in (10, 11)] + [(20, 10, 9, [5.0])]
    rows = spark.createDataFrame(rows, "unit long, time long, label int, features array<double>")
    scores = sm.held_out_scores(rows).collect()
    assert {r.model for r in scores} == {"forest", "extra_trees", "boosted"}
    assert not [r for r in scores if r.id == 20 and r.label == 9]
    for model in ("forest", "extra_trees", "boosted"):
        for unit in range(1, 11):
            probs = {r.label: r.prob for r in scores if r.id == unit and r.model == model}
            assert abs(sum(probs.values()) - 1) < 1e-9 and max(probs, key=probs.get) == unit % 2


def test_forest_learns_more_than_100_classes(spark):
    rows = spark.range(240).selectExpr("id AS unit", "id AS time", "CAST(id % 120 AS INT) AS label", "array(CAST(id % 120 AS DOUBLE)) AS features")
    scored, _ = sm.fit_score_forest(rows, rows, list(range(120)), trees=2, depth=3)
    assert scored.select("label").distinct().count() == 120
