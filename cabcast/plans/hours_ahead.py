"""Demand two and three hours ahead, for vehicles that need longer than an hour to get there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.calendar import hour_bucket, hour_index
from cabcast.operators.evaluate import regression_metrics
from cabcast.operators.models import save_model
from cabcast.operators.prepare import bounded_broadcast, ntz
from cabcast.plans.demand_features import (
    HOUR_INDEX, PANEL_KEYS, PICKUP, SPLIT_BOUNDS, ZONE, _panel_all_hours, build_lags,
)
from cabcast.plans.demand_models import fit_tree
from cabcast.session import ensure_checkpoint_dir, job_dir
from cabcast.sources.stages import artefact_dir, write_stage
from cabcast.sources.tables import read_table

HORIZONS = (2, 3)


def later_demand(panel_all_hours: DataFrame, trips: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """The training and validation rows of the lag table once per ``horizon``, with the zone's trips
    so many hours later as ``actual``.

    Rows whose later hour lies behind the last hour of their split are left out; hours without
    trips count as 0.
    """
    last = panel_all_hours.groupBy("split").agg(F.max(HOUR_INDEX).alias("last"))
    hour = hour_index(F.concat("year_month_day_hour", F.lit(":00:00")).cast("timestamp_ntz"))
    rows = (build_lags(panel_all_hours, "past").where(F.col("split").isin("train", "valid"))
            .select(F.explode(F.array(*map(F.lit, horizons))).alias("horizon"), "*")
            .withColumn("later", hour + F.col("horizon"))
            .join(bounded_broadcast(last, materialize=True), "split").where(F.col("later") <= F.col("last")))
    counts = (trips.where((F.col(PICKUP) >= ntz(SPLIT_BOUNDS[0])) & F.col(ZONE).isNotNull())
              .groupBy(ZONE, hour_index(hour_bucket(PICKUP)).alias("later")).agg(F.count("VendorID").alias("actual")))
    return rows.join(counts, [ZONE, "later"], "left").fillna(0, ["actual"]).drop("later", "last")


def forecast_hours_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per zone two and three hours after each hour, by a regression tree per horizon; the
    models and their errors per split are saved."""
    ensure_checkpoint_dir(spark)
    trips = read_table(spark, data_dir, "trips", [PICKUP, ZONE, "VendorID"])
    rows = later_demand(_panel_all_hours(spark, data_dir), trips).checkpoint()
    parts = []
    for horizon in HORIZONS:
        ahead = rows.where(F.col("horizon") == horizon)
        model = fit_tree(ahead.where(F.col("split") == "train"), "actual")
        save_model(model, artefact_dir(spark, "forecast_hours_ahead", data_dir, f"model_{horizon}"))
        parts.append(model.transform(ahead).select("horizon", *PANEL_KEYS, "actual", "prediction"))
    scored = write_stage(reduce(DataFrame.unionByName, parts), job_dir(spark, "forecast_hours_ahead", "predictions"))
    write_stage(regression_metrics(scored, "actual", "prediction", ["horizon", "split"])
                .select("horizon", "split", "n", "rmse", "mae"), job_dir(spark, "forecast_hours_ahead", "metrics"))
    return scored
