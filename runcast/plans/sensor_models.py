"""Sensor-state models: training rows, forests, randomized trees, boosted
trees, cross-validation, feature importances, trajectory clustering and
cluster-vote predictions, and the whole job from raw runs to a calibrated
class-probability file.

Every model treats one panel second as one sample; unit-level outputs come
from aggregating the per-second probabilities of a unit (max or mean), so
scoring is a distributed ``transform`` followed by a ``groupBy(unit, label)``.
Class lists are small (one entry per class) and are the only model metadata
that reaches the driver besides the fitted models themselves.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runcast.operators import boosting, forest as forests
from runcast.operators.settling import nearest, settled_centers
from runcast.plans.sensors import (
    clean_panel_wide,
    correlated_columns,
    labelled_train_units,
    panel,
    step_distances,
)
from runcast.session import cut_lineage, run_folder, small_values
from runcast.sources.sinks import write_table, write_wide_csv
from runcast.sources.tables import read_table

MIN_TIME = 10
MIN_UNITS = 3
TREES = 50
SEED = 1234
BOOSTING_ROUNDS = 20


# ---------------------------------------------------------------- feature rows

class SensorData:
    """The cleaned wide panel with a feature array per row, the feature
    names, and the unit labels, computed once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.panel = cut_lineage(panel(spark, root))
        wide, kept = clean_panel_wide(self.panel)
        red = correlated_columns(wide, kept)
        redundant = {r["sensor"] for r in red.where("redundant").collect()}
        self.kept = sorted(kept)
        self.names = [c for c in self.kept if c not in redundant]
        self.wide = wide
        self.frame = wide.select(
            "type", "unit", "time",
            F.array(*[F.col(c).cast("double") for c in self.names]).cast("array<double>").alias("features"),
        )
        self.labels = read_table(spark, root, "unit_labels")

    def trainable(self, min_units: int = MIN_UNITS) -> DataFrame:
        lab = self.labels.select(F.col("id").alias("unit"), "label")
        rows = self.frame.where((F.col("type") == "train") & (F.col("time") >= MIN_TIME)).join(lab, "unit")
        big = rows.groupBy("label").agg(F.countDistinct("unit").alias("units")).where(F.col("units") >= min_units)
        keep = small_values(big, "label")
        return rows.where(F.col("label").isin(keep)).select("unit", "time", "label", "features")

    def scoring(self) -> DataFrame:
        return self.frame.where((F.col("type") == "test") & (F.col("time") >= MIN_TIME)).select("unit", "time", "features")


def trainable_sensor_rows(spark: SparkSession, root: str) -> DataFrame:
    """Classifier training rows: labelled train units from second 10, classes
    with at least three units, non-redundant kept sensors as features."""
    return SensorData(spark, root).trainable()


# ---------------------------------------------------------------- helpers

def constant_scores(test: DataFrame, classes: list[int]) -> DataFrame:
    """With a single trained class, every row gets probability 1 for it."""
    return test.select("unit", "time", F.lit(int(classes[0])).alias("label"), F.lit(1.0).alias("p"))


def has_features(rows: DataFrame) -> bool:
    """False when cleaning kept no sensor, so there is nothing to split on."""
    return bool(rows.select(F.max(F.size("features"))).head()[0] or 0)


def prior_scores(train: DataFrame, test: DataFrame, classes: list[int]) -> DataFrame:
    """Without features, every row gets the training class frequencies."""
    total = train.count()
    freq = train.groupBy("label").agg((F.count("*") / F.lit(float(total))).alias("p"))
    rows = test.select("unit", "time", F.explode(F.array(*[F.lit(int(c)) for c in classes])).alias("label"))
    return rows.join(freq, "label", "left").select("unit", "time", "label", F.coalesce("p", F.lit(0.0)).alias("p"))


def fit_score_forest(train: DataFrame, test: DataFrame, classes: list[int], **kw) -> tuple[DataFrame, object]:
    if len(classes) < 2:
        return constant_scores(test, classes), None
    if not has_features(train):
        return prior_scores(train, test, classes), None
    data = BinnedRows(train, classes)
    model = data.forest(**kw)
    return data.scores(test, model), model


def unit_max(rows: DataFrame) -> DataFrame:
    return rows.groupBy("unit", "label").agg(F.max("p").alias("prob"))


def unit_mean_normalised(rows: DataFrame) -> DataFrame:
    """Mean per unit and class of per-row probabilities, normalised so each
    unit's probabilities sum to 1."""
    from pyspark.sql import Window

    mean = rows.groupBy("unit", "label").agg(F.avg("p").alias("prob"))
    total = F.sum("prob").over(Window.partitionBy("unit"))
    return mean.withColumn("prob", F.when(total > 0, F.col("prob") / total).otherwise(F.col("prob")))


def classes_of(train: DataFrame) -> list[int]:
    return small_values(train, "label")


# ---------------------------------------------------------------- models

def forest_classes(data: SensorData) -> tuple[DataFrame, object, list[int]]:
    train = cut_lineage(data.trainable())
    classes = classes_of(train)
    rows, model = fit_score_forest(train, data.scoring(), classes)
    return unit_max(rows), model, classes


def forest_unit_classes(spark: SparkSession, root: str) -> DataFrame:
    """50-tree forest on per-second rows; per test unit, each class's
    highest probability over its seconds.  Writes the table."""
    out, _, _ = forest_classes(SensorData(spark, root))
    return write_table(out, run_folder(spark, "forest_unit_classes"))


def extra_classes(data: SensorData) -> tuple[DataFrame, object, list[int]]:
    """Randomized trees: no resampling, random feature subsets per split."""
    train = cut_lineage(data.trainable())
    classes = classes_of(train)
    rows, model = fit_score_forest(train, data.scoring(), classes, bootstrap=False, seed=SEED + 1)
    return unit_mean_normalised(rows), model, classes


def extra_trees_classes(spark: SparkSession, root: str) -> DataFrame:
    """Randomized-trees classifier; per test unit, mean class probabilities."""
    return extra_classes(SensorData(spark, root))[0]


class BinnedRows:
    """Training rows with binned features for boosting; ``fold`` is null for
    all rows if they have none."""

    def __init__(self, train: DataFrame, classes: list[int]):
        self.classes, self.size = classes, train.select(F.max(F.size("features"))).head()[0] or 0
        self.edges = boosting.bin_edges(train, self.size)
        fold = F.col("fold") if "fold" in train.columns else F.lit(None)
        idx = F.array_position(F.array(*[F.lit(int(c)) for c in classes]), F.col("label")) - 1
        self.rows = train.select(
            boosting.binned("features", self.edges).alias("bins"), idx.alias("idx"), fold.alias("fold"), F.xxhash64("unit", "time").alias("key")
        )

    def fit(self, models: list[boosting.Model], rounds: int) -> list[boosting.Model]:
        return boosting.fit(self.rows, len(self.classes), self.size, models, rounds)

    def forest(
        self, trees: int = TREES, seed: int = SEED, bootstrap: bool = True, depth: int = 12, subset: int | None = None, held_out: int | None = None
    ) -> forests.Forest:
        """A forest that tries ``subset`` features at each split (if not given,
        the square root of all) and does not see the fold ``held_out``."""
        subset = subset or math.ceil(math.sqrt(self.size))
        rows = self.rows if held_out is None else self.rows.where(F.col("fold") != held_out)
        return forests.fit(rows, len(self.classes), self.size, trees, depth, subset, seed, bootstrap)

    def scores(self, test: DataFrame, model: boosting.Model | forests.Forest) -> DataFrame:
        """``(unit, time, label, p)`` for every row of ``test`` and class."""
        score = forests.score if isinstance(model, forests.Forest) else boosting.score
        probs = score(boosting.binned("features", self.edges), model)
        lits = F.array(*[F.lit(int(c)) for c in self.classes])
        return test.select("unit", "time", F.posexplode(probs).alias("pos", "p")).select("unit", "time", F.element_at(lits, F.col("pos") + 1).alias("label"), "p")


def boosted_scores(train: DataFrame, test: DataFrame, classes: list[int], depth: int = 3, step: float = 0.1, rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Per-row probabilities of all classes from one boosted model."""
    if len(classes) < 2:
        return constant_scores(test, classes)
    if not has_features(train):
        return prior_scores(train, test, classes)
    data = BinnedRows(train, classes)
    return data.scores(test, data.fit([boosting.Model(depth, step)], rounds)[0])


def boosted(data: SensorData) -> DataFrame:
    train = cut_lineage(data.trainable())
    classes = classes_of(train)
    return unit_mean_normalised(boosted_scores(train, data.scoring(), classes))


def boosted_classes(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees over all classes; per test unit, normalised
    mean class probabilities."""
    return boosted(SensorData(spark, root))


# ---------------------------------------------------------------- validation

def unit_folds(rows: DataFrame, folds: int = 5, seed: int = 29) -> DataFrame:
    """Stratified folds by unit: within each class, units are dealt to
    folds round-robin in a hashed order, so a unit never spans folds and
    every class with at least ``folds`` units appears in every fold.  The
    dealing window runs over one row per unit, not over sensor rows."""
    from pyspark.sql import Window

    units = rows.select("unit", "label").distinct()
    order = Window.partitionBy("label").orderBy(F.xxhash64("unit", F.lit(seed)), "unit")
    dealt = units.withColumn("fold", ((F.row_number().over(order) - 1) % folds).cast("int"))
    return rows.join(dealt.select("unit", "fold"), "unit")


def kappa_accuracy(pred: DataFrame) -> DataFrame:
    """Row accuracy and Cohen's kappa of ``prediction`` against ``idx``."""
    n = F.sum("c")
    conf = pred.groupBy("idx", "prediction").agg(F.count("*").alias("c"))
    total = conf.agg(n.alias("n")).head()["n"]
    agree = conf.where(F.col("idx") == F.col("prediction")).agg(F.sum("c")).head()[0] or 0
    rows_ = conf.groupBy("idx").agg(F.sum("c").alias("a"))
    cols_ = conf.groupBy("prediction").agg(F.sum("c").alias("b"))
    chance = rows_.join(cols_, rows_["idx"] == cols_["prediction"]).agg(F.sum(F.col("a") * F.col("b"))).head()[0] or 0
    po = agree / total
    pe = chance / (total * total)
    kappa = (po - pe) / (1 - pe) if pe < 1 else 0.0
    return po, kappa


def forest_cross_validation(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Five-fold (by unit) cross-validation of the forest over features per
    split: 2, (2 + p) / 2 and p."""
    data = SensorData(spark, root)
    train = data.trainable()
    classes = classes_of(train)
    p = len(data.names)
    if p == 0 or len(classes) < 2:
        return spark.createDataFrame([], "features_per_split int, accuracy double, kappa double, best boolean")
    candidates = sorted({min(2, p), (2 + p) // 2, p})
    binned = BinnedRows(cut_lineage(unit_folds(train, folds)), classes)
    rows = binned.rows = cut_lineage(binned.rows)

    def one(task):
        m, k = task
        fit_rows = rows.where(F.col("fold") != k)
        held = rows.where(F.col("fold") == k)
        if held.limit(1).count() == 0 or fit_rows.limit(1).count() == 0:
            return m, k, None
        scored = held.select("idx", forests.score("bins", binned.forest(subset=m, held_out=k)).alias("p"))
        return m, k, kappa_accuracy(scored.select("idx", (F.array_position("p", F.array_max("p")) - 1).alias("prediction")))

    tasks = [(m, k) for m in candidates for k in range(folds)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        results = list(pool.map(one, tasks))
    agg: dict[int, list] = {m: [] for m in candidates}
    for m, _, r in results:
        if r is not None:
            agg[m].append(r)
    table = []
    for m in candidates:
        acc = sum(r[0] for r in agg[m]) / len(agg[m]) if agg[m] else None
        kap = sum(r[1] for r in agg[m]) / len(agg[m]) if agg[m] else None
        table.append((m, acc, kap))
    best = sorted([t for t in table if t[1] is not None], key=lambda t: (-t[1], t[0]))
    best_m = best[0][0] if best else None
    out = [(int(m), float(a) if a is not None else None, float(k) if k is not None else None, m == best_m) for m, a, k in table]
    return spark.createDataFrame(out, "features_per_split int, accuracy double, kappa double, best boolean")


def shared_top_features(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    """Sensors ranked in the top k by importance in both the forest and the
    randomized-trees model."""
    data = SensorData(spark, root)
    _, rf, _ = forest_classes(data)
    _, et, _ = extra_classes(data)

    def ranks(model) -> dict[str, int]:
        imp = model.importances.tolist() if model is not None else [0.0] * len(data.names)
        order = sorted(range(len(data.names)), key=lambda i: (-imp[i], data.names[i]))
        return {data.names[i]: r + 1 for r, i in enumerate(order)}

    fr, er = ranks(rf), ranks(et)
    rows = [(s, fr[s], er[s]) for s in data.names if fr[s] <= k and er[s] <= k]
    return spark.createDataFrame(rows, "sensor string, forest_rank int, extra_rank int")


def top_labels(probs: DataFrame, keys: list[str]) -> DataFrame:
    """``top_label`` per ``keys``: the class with the largest ``prob``; of
    classes equal up to rounding, the smallest."""
    best = F.min(F.struct((-F.round("prob", 12)).alias("p"), "label"))
    return probs.groupBy(*keys).agg(best.alias("best")).select(*keys, F.col("best.label").alias("top_label"))


def unit_classes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("unit").agg(F.min("label").alias("true_label"))


def forest_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often the forest finds the class of units that it was not trained
    on (those divisible by 5), and how often the most common class is right."""
    rows = cut_lineage(SensorData(spark, root).trainable())
    held = F.col("unit") % 5 == 0
    train, test = rows.where(~held), rows.where(held)
    units = cut_lineage(unit_classes(rows))
    counts = units.agg(F.count(F.when(~held, 1)).alias("train_units"), F.count(F.when(held, 1)).alias("holdout_units"))
    common = units.where(~held).groupBy("true_label").count().orderBy(F.desc("count"), "true_label").first()
    label = F.lit(common and common["true_label"]).cast("int")
    truth = units.where(held)
    if common and truth.head(1):
        scored, _ = fit_score_forest(train, test, classes_of(train))
        right = truth.join(top_labels(unit_max(scored), ["unit"]), "unit").agg(
            F.avg((F.col("true_label") == label).cast("double")).alias("common_accuracy"),
            F.avg((F.col("true_label") == F.col("top_label")).cast("double")).alias("accuracy"),
        )
    else:
        right = spark.range(1).select(*[F.lit(None).cast("double").alias(c) for c in ("common_accuracy", "accuracy")])
    # Both sides have exactly one row.
    one = F.lit(1).alias("one")
    return counts.select("*", one).join(right.select("*", one), "one").select(
        "train_units", "holdout_units", label.alias("common_label"), "common_accuracy", "accuracy"
    )


def held_out_scores(rows: DataFrame, folds: int = 5) -> DataFrame:
    """``(model, id, label, prob)`` of every unit, from models trained on the
    other folds (unit modulo ``folds``); each unit's probabilities sum to 1.
    Units whose other folds are empty are left out."""
    fold, parts = F.col("unit") % folds, []
    every = classes_of(rows)
    models = [boosting.Model(3, 0.1, k) for k in range(folds)]
    if grown := len(every) > 1 and has_features(rows):  # those of all folds in the same passes
        binned = BinnedRows(rows.withColumn("fold", fold), every)
        binned.rows = cut_lineage(binned.rows)
        binned.fit(models, BOOSTING_ROUNDS)
    for k in range(folds):
        train, test = rows.where(fold != k), rows.where(fold == k)
        if not (train.head(1) and test.head(1)):
            continue
        classes = classes_of(train)

        def trees(**kw) -> DataFrame:
            if not grown:
                return fit_score_forest(train, test, classes, **kw)[0]
            return binned.scores(test, binned.forest(held_out=k, **kw)).where(F.col("label").isin(classes))

        scored = {
            "forest": unit_max(trees()),
            "extra_trees": unit_mean_normalised(trees(bootstrap=False, seed=SEED + 1)),
            "boosted": unit_mean_normalised(
                binned.scores(test, models[k]).where(F.col("label").isin(classes)) if grown else boosted_scores(train, test, classes)
            ),
        }
        for model, probs in scored.items():
            total = F.sum("prob").over(Window.partitionBy("unit"))
            # Written one by one, so that no task needs more than one model.
            parts.append(cut_lineage(probs.select(F.lit(model).alias("model"), F.col("unit").alias("id"), "label", (F.col("prob") / total).alias("prob"))))
    empty = rows.sparkSession.createDataFrame([], "model string, id bigint, label int, prob double")
    return reduce(DataFrame.unionByName, parts, empty)


def heldout_unit_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of three models and their mean on labelled units that they
    never saw. Writes the ``class_scores`` and the mean's
    ``validation_outcomes``, in the form that calibration reads."""
    rows = cut_lineage(SensorData(spark, root).trainable())
    base = run_folder(spark, "heldout")
    scores = write_table(held_out_scores(rows), f"{base}/class_scores")
    blend = scores.groupBy("id", "label").agg((F.sum("prob") / 3).alias("prob")).withColumn("model", F.lit("blend"))
    probs = scores.unionByName(blend).withColumnRenamed("id", "unit").join(unit_classes(rows), "unit")
    keys = ["unit", "model", "true_label"]
    true = probs.groupBy(*keys).agg(F.coalesce(F.sum(F.when(F.col("label") == F.col("true_label"), F.col("prob"))), F.lit(0.0)).alias("true_prob"))
    out = true.join(top_labels(probs, keys), keys).select(
        "unit", "model", "true_label", "top_label", "true_prob", (F.col("top_label") == F.col("true_label")).cast("double").alias("pred")
    )
    out = write_table(out, f"{base}/outcomes")
    out.where("model = 'blend'").select("unit", "true_label", "pred").write.parquet(f"{base}/validation_outcomes")
    return out


# ---------------------------------------------------------------- clustering

def trajectories(wide: DataFrame, kept: list[str], length: int = 60) -> DataFrame:
    """One row per unit with a complete 60-row panel: its 59 step distances
    in time order (a unit holds at most 60 rows, so the gather is bounded)."""
    dist = step_distances(wide, kept)
    per = dist.groupBy("type", "unit").agg(
        F.count("*").alias("rows"),
        F.sort_array(F.collect_list(F.when(F.col("distance").isNotNull(), F.struct("time", "distance")))).alias("steps"),
    )
    return per.where(F.col("rows") == length).select(
        "type", "unit", F.transform("steps", lambda s: s["distance"]).alias("trajectory")
    )


def cluster_units(traj: DataFrame, max_k: int = 100, seed: int = 7, restarts: int = 3) -> DataFrame:
    """k-means over trajectories; the best of a few seeded restarts, continued
    until no unit changes its cluster. There are ``max_k`` clusters, or half
    as many as units if there are no more than ``max_k`` of these, so that units
    share clusters at every size."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec = cut_lineage(traj.withColumn("vec", array_to_vector("trajectory")))
    n = vec.count()
    if n == 0:
        return vec.select("type", "unit", F.lit(None).cast("int").alias("cluster")).limit(0)
    # Identical trajectories cannot seed separate clusters; k never exceeds
    # the number of distinct trajectories (cluster numbers stay within 1..k).
    k = min(max_k if n > max_k else -(-n // 2), vec.select("trajectory").distinct().count())
    if k < 2:
        return vec.select("type", "unit", F.lit(1).alias("cluster"))
    models = [KMeans(k=k, seed=seed + r, featuresCol="vec", maxIter=100).fit(vec) for r in range(restarts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    centers = settled_centers(vec, "trajectory", np.array(best.clusterCenters()))
    return vec.select("type", "unit", (nearest("trajectory", centers) + 1).cast("int").alias("cluster"))


def trajectory_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Units grouped by the shape of their 59-step distance trajectory; also
    writes the report of runs without a complete 60-row grid."""
    from runcast.plans.sensors import incomplete_run_table

    pan = cut_lineage(panel(spark, root))
    incomplete_run_table(pan).write.mode("overwrite").parquet(run_folder(spark, "incomplete_runs"))
    wide, kept = clean_panel_wide(pan)
    return cluster_units(trajectories(wide, kept))


def stand_in_clusters(pan: DataFrame, clusters: int = 20) -> DataFrame:
    """Deterministic clusters: 1 + (unit mod 20)."""
    return pan.select("type", "unit").distinct().withColumn("cluster", (F.col("unit") % clusters + 1).cast("int"))


def share3(count: Column, total: Column) -> Column:
    """count / total rounded to 3 decimals, halves to even, computed exactly
    from the integers (no binary rounding of the ratio)."""
    thousandths = count * 1000
    q = F.floor(thousandths / total)
    rem = thousandths - q * total
    up = (rem * 2 > total) | ((rem * 2 == total) & (q % 2 == 1))
    return ((q + F.when(up, 1).otherwise(0)) / F.lit(1000.0)).cast("double")


def cluster_votes(clusters: DataFrame, labelled: DataFrame, classes: list[int]) -> DataFrame:
    """Each test unit gets the label distribution of labelled train units in
    its cluster (3 decimals); all null if the cluster has none."""
    train = clusters.where(F.col("type") == "train").join(labelled, "unit")
    counts = train.groupBy("cluster", "label").agg(F.countDistinct("unit").alias("n"))
    from pyspark.sql import Window

    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy("cluster")))
    dist = counts.groupBy("cluster").agg(
        F.map_from_entries(F.collect_list(F.struct("label", share3(F.col("n"), F.col("total"))))).alias("shares")
    )
    test = clusters.where(F.col("type") == "test").select("unit", "cluster").join(dist, "cluster", "left")
    lits = F.array(*[F.lit(int(c)) for c in classes])
    out = test.select("unit", "shares", F.explode(lits).alias("label"))
    prob = F.when(F.col("shares").isNotNull(), F.coalesce(F.element_at("shares", F.col("label")), F.lit(0.0)))
    return out.select("unit", "label", prob.alias("prob"))


def _votes(spark: SparkSession, root: str, clusters: DataFrame, pan: DataFrame, name: str) -> DataFrame:
    labelled = labelled_train_units(read_table(spark, root, "unit_labels"), pan)
    classes = small_values(labelled, "label")
    out = cluster_votes(clusters, labelled, classes)
    write_wide_csv(out, run_folder(spark, name), ["unit"], "label", "prob", classes)
    return out


def cluster_vote_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Test units' class distributions from stand-in clusters; writes the
    wide prediction file."""
    pan = panel(spark, root)
    return _votes(spark, root, stand_in_clusters(pan), pan, "cluster_votes")


def cluster_route_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Whole clustering route: trajectories, k-means, cluster votes."""
    pan = cut_lineage(panel(spark, root))
    wide, kept = clean_panel_wide(pan)
    clusters = cluster_units(trajectories(wide, kept))
    return _votes(spark, root, clusters, pan, "cluster_route")


def cluster_label_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Units per stand-in cluster and class with their share of the cluster;
    test and unlabelled units appear under a null class."""
    from pyspark.sql import Window

    pan = panel(spark, root)
    clusters = stand_in_clusters(pan)
    labels = read_table(spark, root, "unit_labels").select(F.col("id").alias("unit"), F.col("label").alias("l"))
    units = clusters.join(labels, "unit", "left").withColumn(
        "label", F.when(F.col("type") == "train", F.col("l"))
    )
    cells = units.groupBy("cluster", "label").agg(F.count("*").alias("units"))
    cells = cells.withColumn("total", F.sum("units").over(Window.partitionBy("cluster")))
    totals = cells.groupBy("label").agg(F.sum("units").alias("all_units"))
    # Ranking runs over one row per class.
    ranks = totals.withColumn(
        "label_rank",
        F.dense_rank().over(Window.orderBy(F.col("label").isNull(), F.desc("all_units"), "label")).cast("int"),
    )
    ranks = ranks.select(F.col("label").alias("ranked_label"), "label_rank")
    return cells.join(ranks, cells["label"].eqNullSafe(ranks["ranked_label"])).select(
        "cluster", "label", F.col("units").cast("bigint"), share3(F.col("units"), F.col("total")).alias("ratio"), "label_rank"
    )


def cluster_feature_forest(spark: SparkSession, root: str) -> DataFrame:
    """Forest whose inputs add each unit's trajectory cluster, one-hot."""
    data = SensorData(spark, root)
    clusters = cut_lineage(cluster_units(trajectories(data.wide, data.kept)))
    k = clusters.agg(F.max("cluster")).head()[0] or 0
    onehot = F.transform(F.sequence(F.lit(1), F.lit(max(k, 1))), lambda c: F.when(F.col("cluster") == c, 1.0).otherwise(0.0))

    def with_cluster(rows: DataFrame, role: str) -> DataFrame:
        c = clusters.where(F.col("type") == role).select("unit", "cluster")
        return rows.join(c, "unit", "left").withColumn("features", F.concat("features", onehot)).drop("cluster")

    train = cut_lineage(with_cluster(data.trainable(), "train"))
    classes = classes_of(train)
    rows, _ = fit_score_forest(train, with_cluster(data.scoring(), "test"), classes)
    return unit_max(rows)


# ---------------------------------------------------------------- whole job

def sensor_classification_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Raw runs -> cleaned panel -> forest, randomized trees and boosted
    trees -> equal-weight blend -> support calibration -> submission file."""
    from pyspark.sql import Window

    from runcast.operators.scores import select_ids, sharpen, with_top
    from runcast.plans.calibration import labels_by_support

    base = run_folder(spark, "end_to_end")
    data = SensorData(spark, root)
    from runcast.plans.sensors import to_long

    write_table(to_long(data.wide, data.kept), f"{base}/clean_panel")
    train = cut_lineage(data.trainable())
    classes = classes_of(train)
    test = data.scoring()
    rf_rows, _ = fit_score_forest(train, test, classes)
    et_rows, _ = fit_score_forest(train, test, classes, bootstrap=False, seed=SEED + 1)
    models = {
        "forest": unit_max(rf_rows),
        "extra_trees": unit_mean_normalised(et_rows),
        "boosted": unit_mean_normalised(boosted_scores(train, test, classes)),
    }
    parts = []
    for name, df in models.items():
        norm = df.withColumn("prob", F.col("prob") / F.sum("prob").over(Window.partitionBy("unit")))
        written = write_table(norm.withColumn("model", F.lit(name)), f"{base}/model={name}")
        parts.append(written)
    allm = parts[0]
    for p in parts[1:]:
        allm = allm.unionByName(p)
    blend = allm.groupBy(F.col("unit").alias("id"), "label").agg((F.sum("prob") / F.lit(float(len(parts)))).alias("prob"))
    chosen = labels_by_support(read_table(spark, root, "validation_outcomes"), (4,))
    cal = select_ids(with_top(blend), chosen).select(F.col("id").alias("unit"), "label", sharpen("selected").alias("prob"))
    out = write_table(cal, f"{base}/calibrated")
    write_wide_csv(out, f"{base}/submission", ["unit"], "label", "prob", classes, fill=0.0)
    return out


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the exact jobs above return, over tables
# registered under their own names; the tests run them on DuckDB and compare.

def _share3_sql(k: str, n: str) -> str:
    """k / n to 3 decimals, halves to even, from the integers."""
    q = f"(({k}) * 1000 // ({n}))"
    rem = f"(({k}) * 1000 - {q} * ({n}))"
    up = f"(CASE WHEN 2 * {rem} > ({n}) OR (2 * {rem} = ({n}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"CAST(({q} + {up}) AS DOUBLE) / 1000"


def _units_sql() -> str:
    from runcast.plans.sensors import PANEL_SQL

    return f"SELECT DISTINCT type, unit, CAST(unit % 20 + 1 AS INTEGER) AS cluster FROM ({PANEL_SQL})"


CLUSTER_VOTE_SQL = f"""
WITH u AS ({_units_sql()}),
lab AS (SELECT u.unit, u.cluster, l.label FROM u JOIN unit_labels l ON u.unit = l.id WHERE u.type = 'train'),
labels AS (SELECT DISTINCT label FROM lab),
tot AS (SELECT cluster, COUNT(*) AS n FROM lab GROUP BY cluster),
cnt AS (SELECT cluster, label, COUNT(*) AS k FROM lab GROUP BY cluster, label)
SELECT t.unit, labels.label,
       CASE WHEN tot.n IS NULL THEN NULL ELSE {_share3_sql('COALESCE(cnt.k, 0)', 'tot.n')} END AS prob
FROM (SELECT unit, cluster FROM u WHERE type = 'test') t CROSS JOIN labels
LEFT JOIN tot ON t.cluster = tot.cluster
LEFT JOIN cnt ON cnt.cluster = t.cluster AND cnt.label = labels.label
"""

CLUSTER_LABEL_HEATMAP_SQL = f"""
WITH u AS ({_units_sql()}),
x AS (SELECT u.cluster, CASE WHEN u.type = 'train' THEN l.label END AS label
      FROM u LEFT JOIN unit_labels l ON u.unit = l.id),
c AS (SELECT cluster, label, COUNT(*) AS units FROM x GROUP BY cluster, label),
t AS (SELECT cluster, SUM(units) AS total FROM c GROUP BY cluster),
r AS (SELECT label, CAST(ROW_NUMBER() OVER (ORDER BY label IS NULL, SUM(units) DESC, label) AS INTEGER) AS label_rank
      FROM c GROUP BY label)
SELECT c.cluster, c.label, c.units, {_share3_sql('c.units', 't.total')} AS ratio, r.label_rank
FROM c JOIN t ON c.cluster = t.cluster JOIN r ON c.label IS NOT DISTINCT FROM r.label
"""


# ---------------------------------------------------------------- tuning

def unit_log_loss(rows: DataFrame, truth: DataFrame) -> float:
    """Mean over units of -ln(max(p_true, 1e-15)), with unit probabilities
    the normalised mean of per-row probabilities."""
    probs = unit_mean_normalised(rows)
    joined = truth.join(probs, (truth["unit"] == probs["unit"]) & (truth["label"] == probs["label"]), "left")
    loss = -F.log(F.greatest(F.coalesce(probs["prob"], F.lit(0.0)), F.lit(1e-15)))
    return joined.agg(F.avg(loss)).head()[0]


def tune_boosting(spark: SparkSession, root: str, depths=(3, 5, 7), steps=(0.05, 0.1, 0.3),
                  folds: int = 5, rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Boosting depth and step size chosen by unit-fold cross-validated
    multiclass log loss. The models of all settings and folds grow together, in
    the same passes over the rows."""
    data = SensorData(spark, root)
    train = cut_lineage(unit_folds(data.trainable(), folds))
    classes = classes_of(train)
    settings = [(d, s) for d in depths for s in steps]
    held = small_values(train, "fold")
    models = [boosting.Model(d, s, k) for d, s in settings for k in held]
    if len(classes) > 1 and has_features(train) and len(held) > 1:
        binned = BinnedRows(train, classes)
        binned.fit(models, rounds)
        scores = lambda m: binned.scores(train.where(F.col("fold") == m.held_out), m)
    else:  # nothing to learn: the frequencies of the other folds
        scores = lambda m: prior_scores(train.where(F.col("fold") != m.held_out), train.where(F.col("fold") == m.held_out), classes)
    truth = unit_classes(train).withColumnRenamed("true_label", "label")
    with ThreadPoolExecutor(max_workers=8) as pool:
        losses = list(pool.map(lambda m: unit_log_loss(scores(m), truth.join(train.where(F.col("fold") == m.held_out).select("unit").distinct(), "unit")), models))
    table = []
    for i, (d, s) in enumerate(settings):
        found = losses[i * len(held) : (i + 1) * len(held)]
        table.append((int(d), float(s), sum(found) / len(found) if found else None))
    ranked = sorted([t for t in table if t[2] is not None], key=lambda t: (t[2], t[0], t[1]))
    best = ranked[0][:2] if ranked else None
    out = [(d, s, loss, (d, s) == best) for d, s, loss in table]
    return spark.createDataFrame(out, "max_depth int, step_size double, log_loss double, best boolean")
