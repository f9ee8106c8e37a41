"""Models recover planted signals; ranks and splits keep their exact laws.

All generated inputs here are made up for the tests, with fixed seeds.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabcast.operators._kernels import arima as K
from cabcast.operators._kernels import neural as NN
from cabcast.operators.forecasting import neural_one_step
from cabcast.operators.models import Clustering, LinearModel, assembler, kmeans
from cabcast.operators.ranking import contiguous_row_index
from cabcast.operators.splits import split_stratified


def test_least_squares_recovers_planted_line(spark):
    rng = np.random.default_rng(7)
    a, b, u = rng.normal(size=(3, 2000))
    y = 3 + 2 * a - b + rng.normal(scale=0.01, size=2000)
    df = spark.createDataFrame([(float(x1), float(x2), float(x3), float(t))
                                for x1, x2, x3, t in zip(a, b, u, y)], "a double, b double, u double, y double")
    model = LinearModel.fit(df, ["a", "b", "u"], "y")
    assert model.intercept == pytest.approx(3, abs=0.01)
    assert model.coefficients[0] == pytest.approx(2, abs=0.01)
    assert model.coefficients[1] == pytest.approx(-1, abs=0.01)
    assert abs(model.coefficients[2]) < 0.01


def test_collinear_indicators_give_unique_predictions(spark):
    rng = np.random.default_rng(3)
    g = rng.integers(0, 3, size=600)
    y = np.array([1.0, 2.0, 5.0])[g] + rng.normal(scale=0.1, size=600)
    rows = [tuple(int(g_i == k) for k in range(3)) + (float(t),) for g_i, t in zip(g, y)]
    df = spark.createDataFrame(rows, "g0 int, g1 int, g2 int, y double")
    pred = LinearModel.fit(df, ["g0", "g1", "g2"], "y").transform(df).toPandas()
    means = pred.groupby(["g0", "g1", "g2"])["y"].mean().to_numpy()
    fitted = pred.groupby(["g0", "g1", "g2"])["prediction"].mean().to_numpy()
    assert np.allclose(means, fitted, atol=1e-9)


def test_arima_kernel_recovers_ar_and_ma():
    rng = np.random.default_rng(0)
    e = rng.standard_normal((40, 2001))
    ar = np.zeros((40, 2000))
    for t in range(1, 2000):
        ar[:, t] = 0.7 * ar[:, t - 1] + e[:, t]
    ma = e[:, 1:] + 0.5 * e[:, :-1]
    fit_ar = K.fit_css(ar, K.Order(1, 0, 0))
    fit_ma = K.fit_css(ma, K.Order(0, 0, 1))
    assert np.all(np.abs(fit_ar.params[:, 0] - 0.7) < 0.1)
    assert np.all(np.abs(fit_ma.params[:, 0] - 0.5) < 0.1)


def test_batched_fits_equal_single_fits_for_ragged_series():
    rng = np.random.default_rng(1)
    order = K.Order(1, 0, 1, 1, 0, 1, 7)
    ys = [rng.standard_normal(n) for n in (90, 61, 85)]
    width = max(map(len, ys))
    mat = np.zeros((3, width))
    for i, y in enumerate(ys):
        mat[i, width - len(y):] = y
    batch = K.fit_css(mat, order, lengths=np.array([len(y) for y in ys]))
    for i, y in enumerate(ys):
        single = K.fit_css(y[None, :], order)
        assert np.allclose(single.params[0], batch.params[i], atol=1e-7)


def test_random_walk_forecast_and_interval():
    y = np.array([[1.0, 2.0, 4.0]])
    fc, psi = K.forecast(y, np.zeros((1, 0)), K.Order(0, 1, 0), 3)
    assert fc.tolist() == [[4.0, 4.0, 4.0]] and psi.tolist() == [[1.0, 1.0, 1.0]]


@pytest.mark.parametrize("network", ["mlp", "lstm"])
def test_network_gradients_equal_finite_differences(network):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(3, 7, 2)), rng.normal(size=(3, 7))
    w = NN._start(network, 2, [np.random.default_rng(s) for s in range(3)])
    predicted, seen = NN._forward(network, w, x)
    found = NN._gradients(network, w, seen, 2 * (predicted - y))
    for name, layer in w.items():
        for place in [(0, 0, 0), (1, -1, 0), (2, 1, layer.shape[2] // 2)]:
            loss = []
            for shift in (1e-5, -1e-5):
                moved = {k: v.copy() for k, v in w.items()}
                moved[name][place] += shift
                loss.append(((NN._forward(network, moved, x)[0] - y) ** 2).sum())
            assert found[name][place] == pytest.approx((loss[0] - loss[1]) / 2e-5, rel=1e-4, abs=1e-6)


@pytest.mark.parametrize("network", ["mlp", "lstm"])
def test_series_networks_learn_alone_and_beat_the_mean(spark, network):
    # Made-up series: alternating levels, of different lengths; one constant and one too short.
    day = dt.date(2024, 1, 1)
    values = {"long": [100 + 50 * (-1) ** i for i in range(200)], "short": [10 + 5 * (-1) ** i for i in range(60)],
              "flat": [7] * 30, "tiny": [3, 4]}
    rows = [(name, day + dt.timedelta(days=i), v) for name, vs in values.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "series string, day date, count long")
    found = neural_one_step(df, ["series"], "day", "count", network, epochs=60).toPandas().sort_values(["series", "day"])
    assert found.groupby("series").size().to_dict() == {"long": 199, "short": 59, "flat": 29}
    for name, part in found.groupby("series"):
        assert part["actual"].tolist() == values[name][1:]
        assert (part["split"] == "train").sum() == int(0.9 * len(values[name])) - 1
    test = found[(found["series"] == "long") & (found["split"] == "test")]
    assert ((test["prediction"] - test["actual"]) ** 2).mean() < 0.2 * test["actual"].var()
    alone = neural_one_step(df.where("series = 'short'"), ["series"], "day", "count", network, epochs=60).toPandas()
    assert np.allclose(alone.sort_values("day")["prediction"], found.loc[found["series"] == "short", "prediction"])


def test_contiguous_row_index_matches_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("v"))
    idx = contiguous_row_index(df, ["v"], num_partitions=7)
    w = Window.orderBy("v")
    check = idx.withColumn("rn", F.row_number().over(w) - 1)
    assert check.where(F.col("rn") != F.col("row_index")).count() == 0


def test_stratified_split_has_exact_class_counts(spark):
    df = spark.range(0, 3001).select(F.col("id").cast("string").alias("id"),
                                     (F.col("id") % 4).cast("int").alias("label"))
    out = split_stratified(df, "label", 0.2, 42)
    counts = {r.label: (r.c, r.t) for r in out.groupBy("label").agg(
        F.count("*").alias("c"), F.count_if(F.col("split") == "test").alias("t")).collect()}
    for label, (c, t) in counts.items():
        assert t == math.floor(0.2 * c + 0.5)


def test_kmeans_labels_are_nearest_centres(spark):
    rng = np.random.default_rng(5)
    centres = rng.uniform(0, 10, size=(6, 2))
    pts = np.concatenate([c + rng.normal(scale=0.1, size=(100, 2)) for c in centres])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")
    model = kmeans(["x", "y"], k=6, seed=1, max_iter=100, tol=0.0).fit(df)
    fitted = np.array(model.stages[-1].clusterCenters())
    labelled = model.transform(df).select("x", "y", "cluster").toPandas()
    d = ((labelled[["x", "y"]].to_numpy()[:, None, :] - fitted[None]) ** 2).sum(-1)
    assert (d.argmin(1) == labelled["cluster"].to_numpy()).all()


def test_clusterings_fitted_together_equal_those_of_mllib(spark):
    points = np.random.default_rng(3).normal(size=(3000, 2)).cumsum(axis=0) / 20
    df = spark.createDataFrame([(float(a), float(b)) for a, b in points], "x double, y double").repartition(3).localCheckpoint()
    for k, (model, cost) in zip((2, 7), Clustering(["x", "y"], (2, 7), seed=4, tol=1e-9).fit_all(df)):
        plain = KMeans(featuresCol="features", k=k, seed=4, maxIter=1000, tol=1e-9).fit(assembler(["x", "y"]).transform(df))
        assert np.allclose(model.stages[-1].clusterCenters(), plain.clusterCenters(), atol=1e-8)
        assert math.isclose(cost, plain.summary.trainingCost, rel_tol=1e-8)
