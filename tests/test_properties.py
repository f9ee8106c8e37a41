"""Results do not depend on how the input is partitioned, and past features never see
future rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabcast.plans import demand_features, rides


def _lags(spark, trips, weather):
    return demand_features.build_lags(
        demand_features.panel_from_split(demand_features.build_split(trips), weather,
                                         demand_features.FIXED_PERIOD_ENCODER), "past")


def test_lag_table_survives_repartitioning(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    weather = demand_features.weather_stage(spark.read.parquet(f"{sf0001}/weather.parquet"))
    a = _lags(spark, trips, weather)
    b = _lags(spark, trips.repartition(7, "VendorID"), weather)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changing_future_rows_never_changes_past_lags(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    weather = demand_features.weather_stage(spark.read.parquet(f"{sf0001}/weather.parquet"))
    cut = F.lit("2024-02-15 00:00:00").cast("timestamp_ntz")
    # Later trips are duplicated, a made-up change that only touches the future.
    changed = trips.unionByName(trips.where(F.col("tpep_pickup_datetime") >= cut))
    cols = [c for c in _lags(spark, trips, weather).columns if c.endswith(("_l1", "_l2", "_l3"))]
    early = F.col("year_month_day_hour") < "2024-02-14 20"
    a = _lags(spark, trips, weather).where(early).select("year_month_day_hour", "PULocationID", *cols)
    b = _lags(spark, changed, weather).where(early).select("year_month_day_hour", "PULocationID", *cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stratified_split_survives_repartitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/rides.parquet")
    a = rides.stratified_rides(raw).select("id", "split")
    b = rides.stratified_rides(raw.repartition(5)).select("id", "split")
    assert a.exceptAll(b).count() == 0
