"""A forecast of the coming hour's trips for every pickup zone, kept as a run beside earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.calendar import hour_bucket
from cabcast.operators.panel import lag_features
from cabcast.operators.prepare import ntz, weather_stage
from cabcast.plans.demand_features import (
    FIXED_PERIOD_ENCODER, HOUR_INDEX, LAG_OFFSETS, LAG_VALUES, PANEL_MEASURES, PICKUP, SPLIT_BOUNDS, ZONE,
    build_split, panel_from_split,
)
from cabcast.plans.demand_models import saved_model
from cabcast.session import ensure_checkpoint_dir, job_dir
from cabcast.sources.stages import path_exists
from cabcast.sources.tables import read_table

NOW = "2024-04-01 00:00:00"


def latest_features(trips: DataFrame, weather: DataFrame, now: str) -> DataFrame:
    """The demand models' features of every zone with a trip before ``now``, for the hour before it.

    Only the last hours are aggregated.  A zone without trips in the latest hour has sums of 0
    there, and the day's weather and weekday.
    """
    known = trips.where((F.col(PICKUP) >= ntz(SPLIT_BOUNDS[0])) & (F.col(PICKUP) < ntz(now)) & F.col(ZONE).isNotNull())
    since = ntz(now) - F.expr(f"INTERVAL {max(LAG_OFFSETS) + 1} HOURS")
    latest = ntz(now) - F.expr("INTERVAL 1 HOUR")
    recent = panel_from_split(build_split(known.where(F.col(PICKUP) >= since)), weather, FIXED_PERIOD_ENCODER).checkpoint()
    # A trip in no zone tells what the latest hour looks like without any trips.
    silent = trips.sparkSession.range(1).select(*[
        {PICKUP: latest, ZONE: F.lit(0), "passenger_count": F.lit(0)}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in trips.schema.fields])
    blank = panel_from_split(build_split(silent), weather, FIXED_PERIOD_ENCODER).first().asDict()
    zeros = {c: F.lit(0 if c.endswith("_sum") else blank[c]).cast(recent.schema[c].dataType).alias(c)
             for c in recent.columns if c != ZONE}
    zeros |= {c: F.lit(blank[c]).cast(recent.schema[c].dataType).alias(c) for c in ("split", "year_month_day_hour", HOUR_INDEX)}
    at_latest = recent.where(F.col(HOUR_INDEX) == blank[HOUR_INDEX])
    missing = known.select(ZONE).distinct().join(at_latest.select(ZONE), ZONE, "left_anti")
    panel = recent.unionByName(missing.select(ZONE, *zeros.values()))
    return lag_features(panel, [ZONE], HOUR_INDEX, LAG_VALUES, LAG_OFFSETS, fill=-1.0).where(
        F.col(HOUR_INDEX) == blank[HOUR_INDEX])


def append_run(forecasts: DataFrame, path: str, earlier: DataFrame, model: str, now: str) -> int:
    """Add ``forecasts`` (zone, forecast_hour, prediction) to the runs stored below ``path``, in the
    layout of the forecasts table, under the number after the highest of these and ``earlier``."""
    spark = forecasts.sparkSession
    numbers = [earlier.agg(F.max("run_id")).first()[0]]
    if path_exists(spark, path):
        numbers.append(spark.read.schema(earlier.schema).parquet(path).agg(F.max("run_id")).first()[0])
    run_id = max((n for n in numbers if n is not None), default=0) + 1
    run = forecasts.select(F.lit(run_id).cast("long").alias("run_id"), F.lit(model).alias("model"),
                           ntz(now).alias("created_at"), ZONE, "forecast_hour", "prediction")
    run.write.mode("append").parquet(path)
    return run_id


def next_hour_forecast(spark: SparkSession, data_dir: str, now: str = NOW) -> DataFrame:
    """Trips expected in the hour from ``now`` per pickup zone, by the saved boosting model.

    The forecast is also appended to the stored runs.
    """
    ensure_checkpoint_dir(spark)
    trips = read_table(spark, data_dir, "trips")
    features = latest_features(trips, weather_stage(read_table(spark, data_dir, "weather")), now)
    predicted = saved_model(spark, data_dir, "train_boosted_demand").transform(features).select(ZONE, "prediction")
    last_hour = (trips.where(hour_bucket(PICKUP) == ntz(now) - F.expr("INTERVAL 1 HOUR"))
                 .where((F.col(PICKUP) >= ntz(now) - F.expr("INTERVAL 1 HOUR")) & (F.col(PICKUP) < ntz(now)))
                 .groupBy(ZONE).agg(F.count("VendorID").alias("last_hour_trips")))
    out = predicted.join(last_hour, ZONE, "left").select(
        ZONE, ntz(now).alias("forecast_hour"), F.coalesce("last_hour_trips", F.lit(0)).alias("last_hour_trips"),
        "prediction").checkpoint()
    append_run(out, job_dir(spark, "next_hour_forecast", "runs"), read_table(spark, data_dir, "forecasts"), "boosting", now)
    return out
