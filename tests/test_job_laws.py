"""The jobs' stated laws hold on the sample tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.plans import daily_series, profiling, ride_models, rides, time_series_models
from cabcast.session import job_dir


def test_duration_tree_has_few_leaves_and_beats_the_mean(spark, sf001):
    out = ride_models.ride_duration_tree(spark, sf001).toPandas()
    assert out["prediction"].nunique() <= 32
    train, test = out[out.split == "train"], out[out.split == "test"]
    base = math.sqrt(((test.log_trip_duration - train.log_trip_duration.mean()) ** 2).mean())
    assert math.sqrt(((test.log_trip_duration - test.prediction) ** 2).mean()) < base


def test_linear_residuals_sum_to_zero_on_train(spark, sf001):
    out = ride_models.ride_duration_linear(spark, sf001).toPandas()
    train = out[out.split == "train"]
    assert abs((train.log_trip_duration - train.prediction).sum()) < 1e-6 * len(train)


def test_class_tree_beats_majority_share_on_train(spark, sf001):
    out = ride_models.ride_class_tree(spark, sf001).toPandas()
    train = out[out.split == "train"]
    assert (train.duration_bin == train.predicted).mean() >= train.duration_bin.value_counts(
        normalize=True).max()
    assert out.groupby(["split", "duration_bin"]).size().min() >= 0


def test_cluster_labels_are_nearest_written_centres(spark, sf0001):
    out = ride_models.cluster_ride_endpoints(spark, sf0001).toPandas()
    centres = spark.read.parquet(job_dir(spark, "cluster_ride_endpoints", "centres")) \
        .orderBy("cluster").toPandas()[["longitude", "latitude"]].to_numpy()
    raw = spark.read.parquet(f"{sf0001}/rides.parquet").select(
        "id", "pickup_longitude", "pickup_latitude").toPandas()
    merged = raw.merge(out, on="id").drop_duplicates()
    pts = merged[["pickup_longitude", "pickup_latitude"]].to_numpy()
    nearest = ((pts[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    assert (nearest == merged["pickup_cluster"].to_numpy()).mean() > 0.999


def test_approximate_quantiles_are_within_the_rank_error(spark, sf001):
    approx = profiling.approx_zone_quantiles(spark, sf001).toPandas().set_index("PULocationID")
    counts = profiling.hourly_zone_counts(spark.read.parquet(f"{sf001}/trips.parquet")).toPandas()
    for zone, grp in counts.groupby("PULocationID"):
        values = np.sort(grp["n"].to_numpy())
        n = len(values)
        for col, p in (("p75", 0.75), ("p99", 0.99)):
            positions = np.where(values == approx.loc[zone, col])[0] + 1
            assert positions.size and np.min(np.abs(positions - p * n)) <= max(1, 0.01 * n)


def test_cardinality_estimates_are_close_and_exact_when_small(spark, sf001):
    est = {r.column: r.n_distinct_est for r in profiling.approx_category_cardinality(spark, sf001).collect()}
    exact = {r.column: r.n_distinct for r in profiling.infer_feature_types(spark, sf001).collect()}
    for col, n in exact.items():
        if col in est:
            if n <= 15:
                assert est[col] == n
            else:
                assert abs(est[col] - n) <= 0.15 * n


def test_minmax_scaling_round_trips(spark, sf001):
    out = daily_series.minmax_scale_series(spark, sf001).toPandas()
    bounds = spark.read.parquet(job_dir(spark, "minmax_scale_series", "bounds")).toPandas()
    merged = out.merge(bounds, on="PULocationID")
    span = np.where(merged.hi == merged.lo, 1.0, merged.hi - merged.lo)
    assert np.allclose(merged.scaled * span + merged.lo, merged["count"])
    train = merged[merged.split == "train"]
    assert train.scaled.between(0, 1).all()


def test_duration_study_laws(spark, sf001):
    out = {r.model: r for r in ride_models.ride_duration_study(spark, sf001).collect()}
    assert len({r.n_test for r in out.values()}) == 1
    for m in ("linear", "tree", "boosted"):
        assert out[m].test_rmse < out["mean"].test_rmse
    assert out["boosted"].test_rmse < out["linear"].test_rmse


def test_backtest_covers_every_zone_and_validation_hour(spark, sf0001):
    bt = time_series_models.arima_rolling_backtest(spark, sf0001)
    zones = bt.select("PULocationID").distinct().count()
    assert bt.count() == zones * 168
    assert bt.where(F.col("status") == "ok").where(F.col("prediction").isNull()).count() == 0


def test_random_split_share_is_within_bound(spark, sf001):
    ids = rides.split_rides_random(spark, sf001).distinct().toPandas()
    n = ids.id.nunique()
    share = (ids.split == "test").mean()
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)
    assert ids.groupby("id").split.nunique().max() == 1


@pytest.mark.parametrize("job", ["forecast_intervals", "arma_root_check", "sarima_fit_daily"])
def test_daily_model_jobs_return_rows(spark, sf001, job):
    assert getattr(time_series_models, job)(spark, sf001).count() > 0


def test_saved_demand_tree_reloads_to_the_same_predictions(spark, sf001):
    from cabcast.operators.models import load_model
    from cabcast.plans import demand_models
    from cabcast.sources.stages import artefact_dir
    scored = demand_models.train_tree_demand(spark, sf001)
    model = load_model(artefact_dir(spark, "train_tree_demand", sf001, "model"))
    table = demand_models.lag_table(spark, sf001)
    again = model.transform(table).select(*demand_models.PANEL_KEYS, F.col("prediction").alias("p2"))
    joined = scored.join(again, demand_models.PANEL_KEYS)
    assert joined.count() == scored.count()
    assert joined.where(F.abs(F.col("prediction") - F.col("p2")) > 1e-9).count() == 0
    train = scored.where(F.col("split") == "train").agg(F.min("qty_travels"), F.max("qty_travels")).first()
    assert scored.where((F.col("prediction") < train[0]) | (F.col("prediction") > train[1])).count() == 0


def test_demand_intervals_are_in_trips_on_a_whole_calendar(spark):
    # Made-up series: a weekly pattern with a little noise, and one day without trips near the end.
    noise = random.Random(5)
    first = dt.date(2024, 1, 1)
    week = [100, 110, 120, 130, 160, 200, 90]
    planted = {first + dt.timedelta(days=i): round(week[i % 7] * noise.uniform(0.95, 1.05)) for i in range(120)}
    gap = first + dt.timedelta(days=117)
    counts = spark.createDataFrame([("planted", day, n) for day, n in planted.items() if day != gap],
                                   "series string, day date, count long")
    rows = time_series_models.demand_intervals(counts).orderBy("day").collect()
    assert [r.day for r in rows] == [first + dt.timedelta(days=i) for i in range(115, 120)]
    assert [r.actual for r in rows] == [0 if r.day == gap else planted[r.day] for r in rows]
    assert all(r.status == "ok" and 0 <= r.lower <= r.forecast <= r.upper for r in rows)
    assert all(abs(r.forecast - planted[r.day]) < 0.3 * planted[r.day] for r in rows)
    assert rows[-1].upper / rows[-1].lower > rows[0].upper / rows[0].lower


@pytest.mark.parametrize("job", ["arima_backtest_scores", "sarima_backtest_scores"])
def test_backtest_scores_cover_the_week(spark, sf0001, job):
    rows = getattr(time_series_models, job)(spark, sf0001).collect()
    assert rows and all(r.n_hours == 168 for r in rows)
    assert all(0 <= r.mae <= r.rmse + 1e-12 for r in rows)
