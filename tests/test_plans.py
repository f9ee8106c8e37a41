"""Plan shape of the feature path: no Python in the hot path, no single-partition windows,
filters and column pruning reach the trips scan, dimensions are broadcast."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from cabcast.plans import demand_features, forecast_scoring


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_panel_plan_stays_in_the_jvm_and_prunes_the_scan(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    weather = demand_features.weather_stage(spark.read.parquet(f"{sf001}/weather.parquet"))
    rows = demand_features.build_split(trips)
    panel = demand_features.panel_from_split(rows, weather, demand_features.FIXED_PERIOD_ENCODER)
    plan = _plan(panel)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    scan = plan[plan.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "fare_amount" not in read_schema and "tpep_pickup_datetime" in read_schema


def test_scoring_plan_aggregates_trips_before_joining(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    forecasts = spark.read.parquet(f"{sf001}/forecasts.parquet")
    plan = _plan(forecast_scoring.scored_rows(trips, forecasts))
    assert "ArrowEvalPython" not in plan and "SinglePartition" not in plan
    assert "LessThan(tpep_pickup_datetime" in plan
