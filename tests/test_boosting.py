import numpy as np
from pyspark.sql import functions as F
from runcast.plans import sensor_models as sm


def made_up_rows(count, seed):
    """Four classes that two of three features tell apart, made up for the
    test; no single feature does."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(count, 3))
    label = 2 * (x[:, 0] > 0.3) + (x[:, 1] * np.sign(x[:, 0] - 0.3) > 0)
    return x, label.astype(int)


def table(spark, x, label):
    rows = [(i, 0, int(c) * 10, i % 5, f.tolist()) for i, (c, f) in enumerate(zip(label, x))]
    return spark.createDataFrame(rows, "unit long, time long, label int, fold int, features array<double>").repartition(3)


def test_held_out_log_loss_beats_class_frequencies(spark):
    x, label = made_up_rows(900, 2)
    rows = table(spark, x, label)
    train, test = rows.where("unit >= 180"), rows.where("unit < 180")
    p = {(r.unit, r.label): r.p for r in sm.boosted_scores(train.drop("fold"), test, [0, 10, 20, 30]).collect()}
    assert np.allclose([sum(p[i, c] for c in (0, 10, 20, 30)) for i in range(180)], 1)
    loss = -np.mean([np.log(p[i, int(label[i]) * 10]) for i in range(180)])
    shares = np.bincount(label[180:]) / 720
    assert loss < 0.6 * -np.mean(np.log(shares[label[:180]]))


def test_without_classes_or_features(spark):
    rows = table(spark, np.zeros((6, 0)), np.array([0, 0, 1, 1, 1, 1]))
    p = {r.label: r.p for r in sm.boosted_scores(rows, rows.limit(1), [0, 10]).collect()}
    assert np.isclose(p[10], 2 / 3)
    assert {r.p for r in sm.boosted_scores(rows.where(F.col("label") == 10), rows, [10]).collect()} == {1.0}
