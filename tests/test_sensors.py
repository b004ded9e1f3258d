import pytest

from runcast.plans import sensors
from tests.oracle import assert_same

CASES = [
    (sensors.load_sensor_panel, sensors.PANEL_SQL),
    (sensors.sensor_column_profile, sensors.SENSOR_COLUMN_PROFILE_SQL),
    (sensors.class_support, sensors.CLASS_SUPPORT_SQL),
    (sensors.label_extremes, sensors.LABEL_EXTREMES_SQL),
    (sensors.incomplete_runs, sensors.INCOMPLETE_RUNS_SQL),
    (sensors.label_coverage_report, sensors.LABEL_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), root, sql)


def test_unit_and_role_from_path(spark):
    from runcast.functions import role_from_path, unit_from_path

    df = spark.createDataFrame([("./train/30.csv",), ("test/1154.csv",), ("s3://b/x/test/7.csv",)], "p string")
    rows = df.select(role_from_path("p").alias("r"), unit_from_path("p").alias("u")).collect()
    assert [(r.r, r.u) for r in rows] == [("train", 30), ("test", 1154), ("test", 7)]


def test_profile_drops_low_cardinality_missing_and_text(spark):
    # a: constant, b: two values, c: has a null, d: text with junk, e: kept.
    rows = [("train", 1, 0, 1.0, 0.0, 1.0, "1", 1.0), ("train", 1, 1, 1.0, 1.0, 2.0, "2", 2.0),
            ("train", 1, 2, 1.0, 0.0, None, "Bad", 3.0)]
    df = spark.createDataFrame(rows, "type string, unit long, time long, a double, b double, c double, d string, e double")
    prof = {r.sensor: r for r in sensors.column_profile(df).collect()}
    assert [prof[c].distinct_values for c in "abcde"] == [1, 2, 3, 3, 3]
    assert [c for c in "abcde" if prof[c].kept] == ["e"]


def test_step_distance_golden(spark):
    rows = [("train", 1, 0, 0.0, 0.0), ("train", 1, 1, 3.0, 4.0), ("train", 1, 2, 3.0, 4.0),
            ("train", 2, 0, 6.0, 8.0), ("train", 2, 1, 6.0, 8.0), ("train", 2, 2, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "type string, unit long, time long, x double, y double")
    got = {(r.unit, r.time): r.distance for r in sensors.step_distances(df, ["x", "y"]).collect()}
    assert got[(1, 0)] is None and got[(2, 0)] is None
    assert round(got[(1, 1)], 6) == 1.581139 and got[(1, 2)] == 0.0
    assert got[(2, 1)] == 0.0 and round(got[(2, 2)], 6) == 3.162278


def test_change_point_prefers_earliest_tie(spark):
    rows = [("t", 1, 0, None), ("t", 1, 1, 2.0), ("t", 1, 2, 5.0), ("t", 1, 3, 5.0), ("t", 1, 16, 9.0)]
    df = spark.createDataFrame(rows, "type string, unit long, time long, distance double")
    (r,) = sensors.change_points(df).collect()
    assert (r.change_time, r.distance) == (2, 5.0)


def test_panel_caps_lines_and_survives_shuffling(spark, sf001):
    from runcast.sources.tables import read_table

    runs = read_table(spark, sf001, "sensor_runs")
    a = sensors.sensor_panel(runs)
    b = sensors.sensor_panel(runs.unionByName(runs.sample(0.3, seed=1)).repartition(7))
    assert a.count() == b.count() == a.select("type", "unit", "time").distinct().count()
    assert a.groupBy("type", "unit").count().agg({"count": "max"}).head()[0] <= 60


def test_smoothing_recovers_a_quadratic(spark):
    from runcast.operators.smoothing import local_quadratic

    pts = [(1, t, 0.5 * t * t - t + 2.0) for t in range(10) for _ in range(2)]
    df = spark.createDataFrame(pts, "g int, t long, y double")
    for r in local_quadratic(df, "g", "t", "y").collect():
        assert abs(r.fitted - (0.5 * r.t * r.t - r.t + 2.0)) < 1e-6
        assert r.points == 20


def test_correlated_sensor_marked(spark, sf001):
    out = {r.sensor: r for r in sensors.drop_correlated_sensors(spark, sf001).collect()}
    assert out["s033"].redundant and out["s033"].duplicate_of == "s001"
    assert not out["s001"].redundant
