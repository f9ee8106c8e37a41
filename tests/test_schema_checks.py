"""Jobs stop before writing anything when an input lacks a required column."""

from __future__ import annotations

import os
import tempfile

import pytest

from cabcast.plans import demand_features, profiling
from cabcast.session import job_dir
from cabcast.sources.stages import path_exists
from cabcast.sources.tables import MissingColumnsError


@pytest.fixture(scope="module")
def broken_dir(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("weather", "zones", "rides", "forecasts"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(os.path.join(folder, f"{name}.parquet"))
    spark.read.parquet(f"{sf0001}/trips.parquet").drop("Airport_fee") \
        .write.parquet(os.path.join(folder, "trips.parquet"))
    spark.read.parquet(f"{sf0001}/weather.parquet").drop("SnowDepth") \
        .write.parquet(os.path.join(folder, "weather_without_snow.parquet"))
    return folder


def test_schema_report_flags_the_missing_column(spark, broken_dir):
    report = {r.column: r for r in profiling.validate_trip_schema(spark, broken_dir).collect()}
    assert report["Airport_fee"].present is False and report["Airport_fee"].actual_type is None
    assert report["Airport_fee"].n_null is None and report["VendorID"].type_ok is True


def test_enrichment_stops_before_writing(spark, broken_dir):
    target = job_dir(spark, "enrich_trips", "enriched")
    before = path_exists(spark, target + "/_SUCCESS")
    with pytest.raises(MissingColumnsError) as err:
        demand_features.enrich_trips(spark, broken_dir)
    assert "Airport_fee" in str(err.value)
    assert path_exists(spark, target + "/_SUCCESS") == before


def test_weather_stage_reports_missing_columns(spark, broken_dir):
    from cabcast.operators.prepare import weather_stage
    weather = spark.read.parquet(os.path.join(broken_dir, "weather_without_snow.parquet"))
    with pytest.raises(MissingColumnsError) as err:
        weather_stage(weather)
    assert err.value.missing == ["SnowDepth"]
