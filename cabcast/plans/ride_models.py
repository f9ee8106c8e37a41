"""Ride-duration and ride-class models, and clustering of ride endpoints.

Log duration is modelled by least squares on ride indicators, coordinates and
haversine distance, by a depth-5 tree on the coordinates, and by boosted trees
with early stopping on the held-out fifth.  A depth-5 classification tree
predicts the duration class from the coordinates.  K-means groups the stacked
pickup and drop-off points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.calendar import parse_datetime_text
from cabcast.functions.numeric import haversine_km
from cabcast.operators.boosting import Boosted, Boosting, boost
from cabcast.operators.encoders import dummy_encode
from cabcast.operators.evaluate import accuracy, classification_report, confusion_matrix
from cabcast.operators.models import (
    Clustering, LinearModel, bins_for, gram_matrices, kmeans, leaf_id_column, load_model, save_model, split_counts,
    tree_classifier, tree_nodes, tree_regressor,
)
from cabcast.operators.prepare import stack_points, top_bottom_k
from cabcast.operators.ranking import contiguous_row_index
from cabcast.operators.splits import split_random
from cabcast.plans.rides import (
    CLASSES, COORDS, INDICATOR_GROUPS, INDICATORS, SEED, TEST_FRACTION, parsed_rides,
    stratified_rides,
)
from cabcast.session import ensure_checkpoint_dir, job_dir
from cabcast.sources.stages import artefact_dir, path_exists, write_stage
from cabcast.sources.tables import read_table

TARGET = "log_trip_duration"
DISTANCE = "distance_haversine"
FEATURES = [*INDICATORS, *COORDS, DISTANCE]
# Map box of the study area: longitude -74.03 to -73.77, latitude 40.63 to 40.85.
MAP_BOX = {"pickup_longitude": (-74.03, -73.77), "pickup_latitude": (40.63, 40.85)}


def duration_frame(rides: DataFrame) -> DataFrame:
    """(id, split, features..., log_trip_duration); rows with a NULL feature dropped."""
    parsed = parsed_rides(rides)
    frame = dummy_encode(parsed, INDICATOR_GROUPS, keep=["id", *COORDS, TARGET])
    frame = frame.withColumn(DISTANCE, haversine_km(*[F.col(c) for c in COORDS]))
    frame = frame.na.drop(subset=[*COORDS, DISTANCE, TARGET])
    return split_random(frame, "id", TEST_FRACTION, SEED).select("id", "split", *FEATURES, TARGET)


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return duration_frame(read_table(spark, data_dir, "rides")).checkpoint()


def _rmse(df: DataFrame, where: str = "split = 'test'") -> DataFrame:
    e = F.col("prediction") - F.col(TARGET)
    return df.where(where).agg(F.count(F.lit(1)).alias("n_test"),
                               F.sqrt(F.avg(e * e)).alias("test_rmse"))


def fit_linear(frame: DataFrame) -> LinearModel:
    return LinearModel.fit(frame.where(F.col("split") == "train"), FEATURES, TARGET)


def ride_duration_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of log duration; model and test RMSE are saved."""
    frame = _frame(spark, data_dir)
    model = fit_linear(frame)
    model.save(spark, job_dir(spark, "ride_duration_linear", "model"))
    out = model.transform(frame).select("id", "split", TARGET, "prediction")
    write_stage(_rmse(out), job_dir(spark, "ride_duration_linear", "test_rmse"))
    return out


def top_bottom_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest and ten smallest least-squares coefficients with feature names."""
    model = fit_linear(_frame(spark, data_dir))
    coefs = model.coefficient_table(spark)
    return top_bottom_k(coefs, "coefficient", 10, "feature").select("end", "feature", "coefficient")


def _fit_tree(frame: DataFrame) -> PipelineModel:
    train = frame.where(F.col("split") == "train")
    return tree_regressor(COORDS, TARGET, max_depth=5, bins=bins_for(train, COORDS), seed=SEED).fit(train)


def ride_duration_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 regression tree of log duration on the four coordinates; tree saved."""
    frame = _frame(spark, data_dir)
    model = _fit_tree(frame)
    save_model(model, job_dir(spark, "ride_duration_tree", "model"))
    return model.transform(frame).select("id", "split", TARGET, "prediction")


# At most 20 rounds of depth-7 trees, each on 90% of rows and features; training stops after two
# rounds without gain on the held-out rows.
BOOSTING = Boosting(rounds=20, max_depth=7, learning_rate=0.3, leaf_penalty=1.0, row_share=0.9,
                    feature_share="0.9", patience=2, seed=SEED)


def fit_boosted(frame: DataFrame, settings: Boosting = BOOSTING, bins: int | None = None) -> Boosted:
    """Boosted trees on the training rows, stopped early by the test rows' error."""
    train, test = (frame.where(F.col("split") == split) for split in ("train", "test"))
    return boost(train, FEATURES, TARGET, settings, held_out=test, bins=bins)


def ride_duration_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees for log duration with early stopping; model, rounds and RMSE saved."""
    frame = _frame(spark, data_dir)
    fitted = fit_boosted(frame)
    save_model(fitted.model, job_dir(spark, "ride_duration_boosted", "model"))
    out = fitted.model.transform(frame).select("id", "split", TARGET, "prediction")
    write_stage(_rmse(out).withColumn("rounds", F.lit(fitted.rounds)),
                job_dir(spark, "ride_duration_boosted", "report"))
    return out


# The study's grid: depth-6 trees, at most 50 rounds, 10 rounds of patience.
TUNING_RATES = (0.1, 0.3)
TUNING_LEAVES = (20, 25, 30)
TUNING = replace(BOOSTING, rounds=50, max_depth=6, patience=10)


def tune_ride_duration_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the boosted duration model for each learning rate and leaf size.

    The models are fitted side by side on one stored table and one split; the best one is saved.
    """
    frame = _frame(spark, data_dir)
    bins = bins_for(frame, FEATURES)
    grid = [(rate, rows) for rate in TUNING_RATES for rows in TUNING_LEAVES]

    def fit(choice: tuple[float, int]) -> Boosted:
        return fit_boosted(frame, replace(TUNING, learning_rate=choice[0], min_rows=choice[1]), bins)

    with ThreadPool(3) as pool:
        fitted = pool.map(inheritable_thread_target(fit), grid)
    rows = []
    for (rate, leaf), found in zip(grid, fitted):
        errors = {r["split"]: r["rmse"] for r in found.model.transform(frame).groupBy("split").agg(
            F.sqrt(F.avg((F.col("prediction") - F.col(TARGET)) ** 2)).alias("rmse")).collect()}
        rows.append((rate, leaf, found.rounds, errors.get("train"), errors.get("test")))
    # The grid is in order of preference, so the first of equal errors counts.
    best = min(range(len(rows)), key=lambda i: rows[i][-1])
    save_model(fitted[best].model, job_dir(spark, "tune_ride_duration_boosting", "model"))
    return spark.createDataFrame([(*row, i == best) for i, row in enumerate(rows)],
                                 "learning_rate double, min_leaf_rows int, rounds_kept int, train_rmse double, "
                                 "test_rmse double, is_best boolean")


def feature_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features the boosted log-duration model splits on most often."""
    frame = _frame(spark, data_dir)
    path = job_dir(spark, "feature_split_counts", "model")
    save_model(fit_boosted(frame).model, path)
    counts = split_counts(spark, path, FEATURES)
    return counts.orderBy(F.col("n_splits").desc(), F.col("feature")).limit(10)


N_FOLDS = 5


def cross_validate(frame: DataFrame, folds: int = N_FOLDS) -> DataFrame:
    """R² per contiguous fold of least squares fitted on the other folds.

    Rows are ordered by id then every column and cut into contiguous blocks, the
    first ``n mod folds`` one row longer.  One pass builds a Gram matrix per
    fold; each fold's training Gram matrix is the total minus its own.
    """
    order = ["id", *[c for c in frame.columns if c != "id"]]
    indexed = contiguous_row_index(frame, order, "row_index")
    n = indexed.count()
    q, rem = divmod(n, folds)
    boundary = rem * (q + 1)
    r = F.col("row_index")
    fold = F.when(r < boundary, F.floor(r / (q + 1)) + 1).otherwise(
        F.floor((r - boundary) / F.lit(max(q, 1))) + rem + 1).cast("int")
    data = indexed.withColumn("fold", fold)
    grams = gram_matrices(data, FEATURES, TARGET, group="fold")
    total = sum(grams.values())
    pred = None
    for k, g in sorted(grams.items()):
        expr = LinearModel.from_gram(FEATURES, total - g).prediction()
        pred = F.when(F.col("fold") == k, expr) if pred is None else pred.when(F.col("fold") == k, expr)
    y = F.col(TARGET)
    scored = data.withColumn("prediction", pred)
    e = F.col("prediction") - y
    g = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"), F.sum(e * e).alias("sse"),
                                   F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    tss = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n_test")
    return g.select("fold", "n_test", (1 - F.col("sse") / tss).alias("r2"))


def cross_validate_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated R² of the least-squares log-duration model."""
    frame = _frame(spark, data_dir).drop("split")
    return cross_validate(frame)


def ride_duration_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the mean, least-squares, tree and boosted models on one split.

    Also writes the five-fold R² of the linear model and the boosted model's
    most-split features beside the result.
    """
    frame = _frame(spark, data_dir)
    train_mean = frame.where(F.col("split") == "train").agg(F.avg(TARGET)).first()[0]
    scored = {"mean": frame.withColumn("prediction", F.lit(float(train_mean)))}
    scored["linear"] = fit_linear(frame).transform(frame)
    scored["tree"] = _fit_tree(frame).transform(frame)
    boosted = fit_boosted(frame).model
    scored["boosted"] = boosted.transform(frame)
    path = job_dir(spark, "ride_duration_study", "boosted_model")
    save_model(boosted, path)
    write_stage(split_counts(spark, path, FEATURES).orderBy(F.col("n_splits").desc(), "feature")
                .limit(10), job_dir(spark, "ride_duration_study", "top_split_features"))
    write_stage(cross_validate(frame.drop("split")), job_dir(spark, "ride_duration_study",
                                                             "cross_validated_r2"))
    rows = None
    for name, df in scored.items():
        part = _rmse(df.select("split", TARGET, "prediction")).withColumn("model", F.lit(name))
        rows = part if rows is None else rows.unionByName(part)
    return rows.select("model", "n_test", "test_rmse")


# ---------------------------------------------------------------------------
# Duration classes from coordinates
# ---------------------------------------------------------------------------

def class_frame(rides: DataFrame) -> DataFrame:
    split = stratified_rides(rides)
    return split.na.drop(subset=COORDS).select("id", "split", "duration_bin", *COORDS)


def fit_class_tree(frame: DataFrame):
    train = frame.where(F.col("split") == "train")
    return tree_classifier(COORDS, "duration_bin", max_depth=5, bins=bins_for(train, COORDS), seed=SEED).fit(train)


def ride_class_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 Gini tree predicting the duration class from coordinates; test scores saved."""
    ensure_checkpoint_dir(spark)
    frame = class_frame(read_table(spark, data_dir, "rides")).checkpoint()
    model = fit_class_tree(frame)
    save_model(model, job_dir(spark, "ride_class_tree", "model"))
    out = model.transform(frame).select("id", "split", "duration_bin",
                                        F.col("prediction").cast("int").alias("predicted"))
    test = out.where(F.col("split") == "test")
    write_stage(accuracy(test, "duration_bin", "predicted"), job_dir(spark, "ride_class_tree", "accuracy"))
    cm = confusion_matrix(test, "duration_bin", "predicted", CLASSES)
    write_stage(cm, job_dir(spark, "ride_class_tree", "confusion_matrix"))
    write_stage(classification_report(cm), job_dir(spark, "ride_class_tree", "report"))
    return out


def decision_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaf of the class tree as a pickup-coordinate rectangle clipped to the map box.

    Bounds come from the split thresholds on pickup longitude and latitude along
    the path to the leaf; row counts assign every kept ride to its leaf with one
    nested expression built from the tree.
    """
    ensure_checkpoint_dir(spark)
    frame = class_frame(read_table(spark, data_dir, "rides")).checkpoint()
    path = job_dir(spark, "decision_regions", "model")
    save_model(fit_class_tree(frame), path)
    nodes = tree_nodes(spark, path)
    by_id = {n["id"]: n for n in nodes}
    children = {n["left"] for n in nodes} | {n["right"] for n in nodes}
    root = next(n for n in nodes if n["id"] not in children)
    leaves = []

    def walk(node, bounds):
        if node["left"] < 0:
            leaves.append((node["id"], int(node["prediction"]), dict(bounds)))
            return
        name = COORDS[node["feature"]]
        lo, hi = bounds.get(name, (-math.inf, math.inf))
        left, right = dict(bounds), dict(bounds)
        left[name] = (lo, min(hi, node["threshold"]))
        right[name] = (max(lo, node["threshold"]), hi)
        walk(by_id[node["left"]], left)
        walk(by_id[node["right"]], right)

    walk(root, {})
    rows = []
    for leaf, cls, bounds in leaves:
        rect = []
        for name in ("pickup_longitude", "pickup_latitude"):
            lo, hi = bounds.get(name, (-math.inf, math.inf))
            box_lo, box_hi = MAP_BOX[name]
            rect += [max(lo, box_lo), min(hi, box_hi)]
        rows.append((leaf, cls, *rect, rect[0] < rect[1] and rect[2] < rect[3]))
    regions = spark.createDataFrame(rows, "leaf int, predicted int, lon_min double, lon_max double, "
                                          "lat_min double, lat_max double, inside_box boolean")
    counts = frame.withColumn("leaf", leaf_id_column(nodes, COORDS)).groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("split") == "train").alias("n_train"))
    return regions.join(counts, "leaf", "left").fillna(0, ["n_rows", "n_train"])


# ---------------------------------------------------------------------------
# Clustering of ride endpoints
# ---------------------------------------------------------------------------

POINT = ["longitude", "latitude"]
ENDPOINTS = {"pickup": ("pickup_longitude", "pickup_latitude"),
             "dropoff": ("dropoff_longitude", "dropoff_latitude")}


def endpoint_points(rides: DataFrame) -> DataFrame:
    return stack_points(rides, "id", ENDPOINTS).na.drop(subset=POINT)


def endpoint_clusters(spark: SparkSession, data_dir: str, refit: bool = False) -> PipelineModel:
    """The k-means model (k = 100) of all ride endpoints of this input: the saved one, or one
    fitted and saved now, with its centre table beside it."""
    path = artefact_dir(spark, "ride_clusters", data_dir)
    if not refit and path_exists(spark, f"{path}/centres/_SUCCESS"):
        return load_model(f"{path}/model")
    ensure_checkpoint_dir(spark)
    points = endpoint_points(read_table(spark, data_dir, "rides")).checkpoint()
    model = kmeans(POINT, k=100, seed=SEED, tol=1e-9).fit(points)
    save_model(model, f"{path}/model")
    write_stage(cluster_centres(spark, model), f"{path}/centres")
    return model


def cluster_centres(spark: SparkSession, model: PipelineModel) -> DataFrame:
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.stages[-1].clusterCenters())]
    return spark.createDataFrame(centres, "cluster int, longitude double, latitude double")


def label_endpoints(rides: DataFrame, model: PipelineModel) -> DataFrame:
    """``rides`` with ``pickup_cluster`` and ``dropoff_cluster``, NULL for points with a NULL or
    NaN coordinate."""
    columns, out = rides.columns, rides
    for role, (x, y) in ENDPOINTS.items():
        known = ~(F.isnull(x) | F.isnull(y) | F.isnan(x) | F.isnan(y))
        # Any number will do for unknown points: their label is discarded.
        placed = out.withColumns({"longitude": F.when(known, F.col(x)).otherwise(0.0),
                                  "latitude": F.when(known, F.col(y)).otherwise(0.0)})
        columns = [*columns, f"{role}_cluster"]
        out = model.transform(placed).withColumn(
            f"{role}_cluster", F.when(known, F.col("cluster").cast("int"))).select(*columns)
    return out


def cluster_ride_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means (k = 100) on all ride endpoints; each ride's pickup and drop-off cluster.

    The centre table is written beside the result.  The fitted model is saved for this input, so that
    other jobs and new rides get the same labels.
    """
    model = endpoint_clusters(spark, data_dir, refit=True)
    write_stage(cluster_centres(spark, model), job_dir(spark, "cluster_ride_endpoints", "centres"))
    return label_endpoints(read_table(spark, data_dir, "rides").select("id", *COORDS), model) \
        .select("id", "pickup_cluster", "dropoff_cluster")


def cluster_feature_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with the clusters of their endpoints as features, beside the fields that the duration
    models use; a model table with an indicator column per cluster is written too."""
    rides = parsed_rides(read_table(spark, data_dir, "rides"))
    labelled = label_endpoints(rides, endpoint_clusters(spark, data_dir)).select(
        "id", "vendor_id", "passenger_count", "store_and_fwd_flag", "Month", "Hour", "dayofweek",
        "pickup_cluster", "dropoff_cluster", TARGET)
    enriched = write_stage(labelled, job_dir(spark, "cluster_feature_enrichment", "rides"))
    indicators = [F.coalesce((F.col(f"{role}_cluster") == k).cast("int"), F.lit(0)).alias(f"{letter}_{k}")
                  for role, letter in (("pickup", "p"), ("dropoff", "d")) for k in range(100)]
    write_stage(enriched.select("*", *indicators), job_dir(spark, "cluster_feature_enrichment", "model_table"))
    return enriched


def district_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per pickup district and day, districts being the clusters of ride endpoints; days
    without rides in a district are 0."""
    model = endpoint_clusters(spark, data_dir)
    known = ~(F.isnan("pickup_longitude") | F.isnan("pickup_latitude"))
    rides = (read_table(spark, data_dir, "rides").where(known)
             .withColumn("day", F.to_date(parse_datetime_text("pickup_datetime"))).where("day is not null"))
    counts = (label_endpoints(rides, model).groupBy(F.col("pickup_cluster").alias("district"), "day")
              .agg(F.count("*").alias("rides")).checkpoint())
    centres = cluster_centres(spark, model).withColumnRenamed("cluster", "district")
    # One row per district and day at most: two small tables.
    axis = centres.crossJoin(counts.select("day").distinct())
    return axis.join(counts, ["district", "day"], "left").fillna(0, ["rides"]) \
        .select("district", "longitude", "latitude", "day", "rides")


SWEEP_KS = range(2, 30)
# Points in the silhouette sample, and those compared with all others at once.
SILHOUETTE_SAMPLE = 30000
SILHOUETTE_BLOCK = 100


def silhouette_sample(points: DataFrame, size: int = SILHOUETTE_SAMPLE) -> DataFrame:
    """The ``size`` points with the smallest hashes, the same for any partitioning."""
    return points.orderBy(F.xxhash64("id", *POINT), *POINT).limit(size)


def silhouettes(points: DataFrame, labels: list[str], size: int = SILHOUETTE_SAMPLE) -> dict[str, float]:
    """The mean silhouette of each clustering in ``labels`` over ``size`` of the points.

    The sample is small enough to send to every task, and each task compares a block of it with the whole.
    A point alone in its cluster counts as 0.
    """
    spark = points.sparkSession
    sample = silhouette_sample(points, size).select(*POINT, *labels).toPandas()
    sent = spark.sparkContext.broadcast((sample[POINT].to_numpy(float), sample[labels].to_numpy(int)))

    def compare(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        where, clusters = sent.value
        for start in (int(s) for block in blocks for s in block["id"]):
            rows = slice(start, start + SILHOUETTE_BLOCK)
            apart = np.sqrt(((where[rows, None] - where[None]) ** 2).sum(axis=2))
            totals = []
            for own in clusters.T:
                sizes = np.bincount(own)
                sums = apart @ np.eye(len(sizes))[own]
                mine = np.arange(len(sums)), own[rows]
                inside = sums[mine] / np.maximum(sizes[own[rows]] - 1, 1)
                with np.errstate(invalid="ignore", divide="ignore"):
                    outside = sums / sizes
                outside[:, sizes == 0] = np.inf
                outside[mine] = np.inf
                nearest = outside.min(axis=1)
                widest = np.maximum(inside, nearest)
                good = (sizes[own[rows]] > 1) & (widest > 0) & np.isfinite(nearest)
                totals.append(float(((nearest - inside)[good] / widest[good]).sum()))
            yield pd.DataFrame({"clustering": range(len(totals)), "total": totals})

    starts = spark.range(0, len(sample), SILHOUETTE_BLOCK,
                         numPartitions=max(1, min(len(sample) // SILHOUETTE_BLOCK, 60)))
    found = starts.mapInPandas(compare, "clustering int, total double").groupBy("clustering").agg(F.sum("total").alias("total"))
    return {labels[r["clustering"]]: r["total"] / len(sample) for r in found.collect()}


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette (Euclidean) of k-means on ride endpoints for k = 2..29.

    Inertia covers all points, the silhouette 30,000 of them.
    """
    ensure_checkpoint_dir(spark)
    points = endpoint_points(read_table(spark, data_dir, "rides")).checkpoint()
    fitted = dict(zip(SWEEP_KS, Clustering(POINT, SWEEP_KS, seed=SEED, tol=1e-6).fit_all(points)))
    labelled = silhouette_sample(points).checkpoint()
    for k, (model, _) in fitted.items():
        labelled = model.transform(labelled).drop("features").withColumnRenamed("cluster", f"k{k}")
    scores = silhouettes(labelled, [f"k{k}" for k in SWEEP_KS])
    return spark.createDataFrame([(k, inertia, scores.get(f"k{k}")) for k, (_, inertia) in fitted.items()],
                                 "k int, inertia double, silhouette double")
