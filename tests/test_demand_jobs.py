"""Neighbouring demand, the coming hour's forecast, zone scores and ride clusters keep their laws.

Trips and zones built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.plans import demand_models, next_hour_forecast, ride_models
from cabcast.plans.demand_features import PICKUP, ZONE, _panel_all_hours, build_lags
from cabcast.plans.ride_models import POINT, silhouettes
from cabcast.session import job_dir
from cabcast.sources.tables import read_table


@pytest.fixture(autouse=True)
def few_rounds(monkeypatch):
    monkeypatch.setattr(demand_models, "BOOSTING", replace(demand_models.BOOSTING, rounds=5, learning_rate=0.3))


def test_later_trips_change_no_feature_of_the_coming_hour(spark, sf0001):
    now = "2024-02-20 09:00:00"
    trips = read_table(spark, sf0001, "trips")
    weather = next_hour_forecast.weather_stage(read_table(spark, sf0001, "weather"))
    all_trips = next_hour_forecast.latest_features(trips, weather, now)
    known = next_hour_forecast.latest_features(trips.where(F.col(PICKUP) < F.lit(now).cast("timestamp_ntz")), weather, now)
    assert sorted(map(str, all_trips.collect())) == sorted(map(str, known.collect()))
    # Where the zone had trips in the latest hour, the features are those of the lag table.
    table = build_lags(_panel_all_hours(spark, sf0001)).where("year_month_day_hour = '2024-02-20 08'")
    features = [c for c in demand_models.FEATURES if c != ZONE]
    same = {r[ZONE]: [float(r[c]) for c in features] for r in all_trips.collect()}
    rows = table.collect()
    assert rows and all([float(r[c]) for c in features] == same[r[ZONE]] for r in rows)


def test_forecast_covers_every_zone_and_is_stored_as_a_further_run(spark, sf0001):
    trips = read_table(spark, sf0001, "trips").where(f"{PICKUP} >= '2024-01-01' and {PICKUP} < '2024-04-01'")
    runs = job_dir(spark, "next_hour_forecast", "runs")
    for _ in range(2):
        found = next_hour_forecast.next_hour_forecast(spark, sf0001).toPandas()
    assert set(found[ZONE]) == {r[ZONE] for r in trips.select(ZONE).distinct().collect()}
    assert np.isfinite(found["prediction"]).all() and not found[ZONE].duplicated().any()
    stored = spark.read.parquet(runs)
    assert stored.columns == read_table(spark, sf0001, "forecasts").columns
    sizes = {r["run_id"]: r["count"] for r in stored.groupBy("run_id").count().collect()}
    highest = read_table(spark, sf0001, "forecasts").agg(F.max("run_id")).first()[0]
    assert sizes == {highest + 1: len(found), highest + 2: len(found)}


def test_zone_scores_follow_from_the_scored_rows(spark, sf0001):
    found = demand_models.test_split_zone_report(spark, sf0001).toPandas().set_index(ZONE).sort_index()
    scored = spark.read.parquet(job_dir(spark, "test_split_zone_report", "scored")).toPandas()
    assert set(scored["split"]) == {"test"} and found["n_test"].sum() == len(scored)
    for name in ("mean", "tree", "boosting"):
        errors = (scored[name] - scored["qty_travels"]).abs()
        assert np.allclose(errors.groupby(scored[ZONE]).mean(), found[f"{name}_mae"])
        assert np.allclose((errors ** 2).groupby(scored[ZONE]).mean() ** 0.5, found[f"{name}_rmse"])
    assert scored["mean"].nunique() == 1


def test_linear_demand_residuals_vanish_against_every_measure(spark, sf0001):
    scored = demand_models.train_linear_demand(spark, sf0001)
    panel = spark.read.parquet(job_dir(spark, "scale_panel_features", "scaled"))
    keys = ["split", "year_month_day_hour", ZONE]
    train = scored.join(panel.drop("qty_travels"), keys).where("split = 'train'").toPandas()
    left = train["qty_travels"] - train["prediction"]
    assert abs(left.sum()) < 1e-6 * len(train)
    for measure in demand_models.PANEL_MEASURES:
        assert abs((left * train[measure]).sum()) < 1e-6 * len(train)


def test_ride_labels_are_nearest_centres_and_centres_are_means(spark, odd):
    rides = ride_models.cluster_feature_enrichment(spark, odd)
    centres = ride_models.cluster_centres(spark, ride_models.endpoint_clusters(spark, odd)).toPandas()[["longitude", "latitude"]].to_numpy()
    table = read_table(spark, odd, "rides")
    assert rides.count() == table.count()
    labelled = ride_models.label_endpoints(table, ride_models.endpoint_clusters(spark, odd)).toPandas()
    where, labels = [], []
    for role in ("pickup", "dropoff"):
        points = labelled[[f"{role}_longitude", f"{role}_latitude"]].to_numpy(float)
        known = np.isfinite(points).all(axis=1)
        assert labelled[f"{role}_cluster"].isna().to_numpy().tolist() == (~known).tolist()
        where.append(points[known])
        labels.append(labelled[f"{role}_cluster"].to_numpy(float)[known].astype(int))
    where, labels = np.concatenate(where), np.concatenate(labels)
    far = ((where[:, None] - centres[None]) ** 2).sum(axis=2)
    assert np.allclose(far[np.arange(len(far)), labels], far.min(axis=1), atol=1e-9)
    for k in set(labels.tolist()):
        assert np.allclose(where[labels == k].mean(axis=0), centres[k], atol=1e-6)


def test_district_rides_add_up(spark, odd):
    found = ride_models.district_daily_demand(spark, odd).toPandas()
    rides = ride_models.parsed_rides(read_table(spark, odd, "rides")).where(
        "date is not null and not isnan(pickup_longitude) and not isnan(pickup_latitude)")
    days = {r["date"]: r["count"] for r in rides.groupBy("date").count().collect()}
    assert found.groupby("day")["rides"].sum().to_dict() == days
    assert (found.groupby("day").size() == found["district"].nunique()).all()


def test_silhouettes_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    points, labels = rng.normal(size=(230, 2)), rng.integers(0, 4, size=230)
    labels[0] = 9
    rows = [(str(i), float(x), float(y), int(c), int(x > 0)) for i, ((x, y), c) in enumerate(zip(points, labels))]
    df = spark.createDataFrame(rows, "id string, longitude double, latitude double, random int, halves int")
    found = silhouettes(df.repartition(5), ["random", "halves"])
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    for name, own in (("random", labels), ("halves", (points[:, 0] > 0).astype(int))):
        scores = []
        for i in range(len(own)):
            same = (own == own[i]) & (np.arange(len(own)) != i)
            a = apart[i, same].mean() if same.any() else None
            b = min(apart[i, own == k].mean() for k in set(own.tolist()) - {own[i]})
            scores.append(0.0 if a is None else (b - a) / max(a, b))
        assert found[name] == pytest.approx(np.mean(scores), abs=1e-12)
    few = silhouettes(df, ["halves"], size=50)
    assert few == silhouettes(df.repartition(7).orderBy(F.desc("id")), ["halves"], size=50)
    assert POINT == ["longitude", "latitude"]


def test_grid_search_marks_one_best_model(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ride_models, "TUNING", replace(ride_models.TUNING, rounds=2))
    found = ride_models.tune_ride_duration_boosting(spark, sf0001).toPandas()
    assert len(found) == 6 and found["is_best"].sum() == 1
    assert found.loc[found["is_best"], "test_rmse"].item() == found["test_rmse"].min()
    assert found["rounds_kept"].between(1, 2).all()
