import pytest

from runcast.plans import calibration as cal
from tests.oracle import assert_same

CASES = [
    (cal.soft_vote_scores, cal.SOFT_VOTE_SQL),
    (cal.max_pool_scores, cal.MAX_POOL_SQL),
    (cal.validation_summary, cal.VALIDATION_SUMMARY_SQL),
    (cal.singleton_calibration, cal.SINGLETON_CALIBRATION_SQL),
    (cal.support_calibration, cal.SUPPORT_CALIBRATION_SQL),
    (cal.reliable_calibration, cal.RELIABLE_CALIBRATION_SQL),
    (cal.singleton_band_calibration, cal.SINGLETON_BAND_CALIBRATION_SQL),
    (cal.singleton_flatten, cal.SINGLETON_FLATTEN_SQL),
    (cal.two_way_calibration, cal.TWO_WAY_CALIBRATION_SQL),
    (cal.top_label_confidence, cal.TOP_LABEL_CONFIDENCE_SQL),
    (cal.calibration_scoreboard, cal.CALIBRATION_SCOREBOARD_SQL),
    (cal.vote_weight_search, cal.VOTE_WEIGHT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), root, sql)


def test_sharpen_keeps_ties_and_flatten_goes_uniform(spark):
    from pyspark.sql import functions as F

    from runcast.operators.scores import dense_classes, flatten, select_ids, sharpen, with_top

    rows = [(1, 0, 0.6), (1, 1, 0.3), (1, 2, 0.1), (2, 0, 0.4), (2, 1, 0.4), (2, 2, 0.2)]
    df = spark.createDataFrame(rows, "id long, label int, prob double")
    out = select_ids(with_top(df), [0, 1]).select("id", "label", sharpen("selected").alias("p"))
    got = {(r.id, r.label): round(r.p, 6) for r in out.collect()}
    assert got[(1, 0)] == 0.8 and got[(1, 1)] == 0.15 and got[(1, 2)] == 0.05
    assert got[(2, 0)] == 0.7 and got[(2, 1)] == 0.7 and got[(2, 2)] == 0.1
    flat = spark.createDataFrame([(1, 0, 0.7), (1, 1, 0.1), (1, 2, 0.1), (1, 3, 0.1)], "id long, label int, prob double")
    dense = dense_classes(flat, 4).withColumn("sel", F.lit(True))
    vals = sorted(round(r.p, 6) for r in dense.select(flatten("sel", classes=4).alias("p")).collect())
    assert vals == [0.175, 0.175, 0.175, 0.475]


def test_calibration_scoreboard_laws(spark, sf001):
    rows = cal.calibration_scoreboard(spark, sf001).collect()
    assert {r.variant for r in rows} == {
        "forest", "boosted", "extra_trees", "soft_vote", "singleton", "support", "reliable"
    }
    for r in rows:
        assert 0 <= r.log_loss <= 34.54 + 1e-9


def test_exact_quantiles_match_linear_interpolation(spark):
    import random

    import numpy as np

    from runcast.operators.quantiles import exact_quantiles

    rnd = random.Random(3)
    rows = [("one", 1, 0.4), ("two", 2, 0.1), ("two", 3, 0.9), ("two", 4, None)]
    rows += [("hot", 10 + i, 0.75) for i in range(300)]  # one value repeated by most rows
    rows += [("hot", 400 + i, rnd.random()) for i in range(201)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    fr = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p9": 0.9}
    got = {r.g: r for r in exact_quantiles(df, "g", "v", "id", fr, partitions=7).collect()}
    assert set(got) == {"one", "two", "hot"}
    for g in got:
        vals = [v for gg, _, v in rows if gg == g and v is not None]
        for name, f in fr.items():
            assert abs(got[g][name] - float(np.percentile(vals, 100 * f))) < 1e-12


def test_class_arrays_hold_every_class_and_refuse_repeated_entries(spark):
    rows = spark.createDataFrame([(1, 0, 0.25), (1, 2, 0.75), (2, 1, None)], "id long, label int, prob double")
    got = {r.id: r.probs for r in cal.class_arrays(rows, 4).collect()}
    assert got == {1: [0.25, 0.0, 0.75, 0.0], 2: [0.0] * 4}
    with pytest.raises(Exception, match="more than one row for 1 2"):
        cal.class_arrays(rows.unionByName(rows.where("label = 2")), 4).collect()


def test_submission_has_the_scored_test_units(spark, sf0001):
    rows = cal.wide_submission(spark, sf0001).collect()
    files = spark.read.parquet(f"{sf0001}/sensor_runs.parquet").select("file_path").distinct().collect()
    units = {int(f.file_path[5:-4]) for f in files if f.file_path.startswith("test/")}
    scores = {(r.id, r.label): r.prob for r in cal.support_calibration(spark, sf0001).collect()}
    assert sorted(r.id for r in rows) == sorted(units & {i for i, _ in scores})
    for r in rows:
        assert r.probs == pytest.approx([scores.get((r.id, c), 0.0) for c in range(198)])
