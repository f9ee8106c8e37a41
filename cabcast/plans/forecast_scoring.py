"""Scoring stored forecast runs against actual hourly demand.

A run is scored on every (zone, hour) of the validation week that had at least
one trip, for the zones the run forecasts.  Missing, NULL or NaN predictions
score as 0 and are counted as filled.  Also: the wide per-zone forecast layout
and its inverse, and the gap-free hourly demand axis that backtests start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.calendar import hour_bucket
from cabcast.functions.numeric import nan_to_null
from cabcast.operators.aggregates import box_plot_stats
from cabcast.operators.evaluate import regression_metrics as metrics_by
from cabcast.operators.panel import densify, pivot_wide, unpivot_long
from cabcast.operators.prepare import bounded_broadcast, ntz
from cabcast.session import ensure_checkpoint_dir
from cabcast.sources.tables import read_table

PICKUP = "tpep_pickup_datetime"
ZONE = "PULocationID"
RUN_KEYS = ["run_id", ZONE, "forecast_hour"]
# The validation week: 1 February 00:00 up to (not including) 8 February 2024.
VALID_WEEK = ("2024-02-01", "2024-02-08")
# Zones laid out as columns of the wide forecast table.
WIDE_ZONES = [163, 79, 161]


def hourly_actuals(trips: DataFrame, lo: str, hi: str) -> DataFrame:
    """(zone, forecast_hour, actual) for hours with at least one trip row."""
    rows = trips.where((F.col(PICKUP) >= ntz(lo)) & (F.col(PICKUP) < ntz(hi))
                       & F.col(ZONE).isNotNull())
    return rows.groupBy(ZONE, hour_bucket(PICKUP).alias("forecast_hour")) \
        .agg(F.count("VendorID").alias("actual"))


def attach_forecast_rows(trips: DataFrame, forecasts: DataFrame,
                         week: tuple[str, str] = VALID_WEEK) -> DataFrame:
    """(run_id, model, zone, hour, actual, prediction) for every scored cell; prediction raw."""
    actuals = hourly_actuals(trips, *week)
    run_zones = forecasts.select("run_id", "model", ZONE).distinct()
    # A zone may have most of the trips, so the hours aren't shuffled by zone.
    cells = actuals.join(bounded_broadcast(run_zones), ZONE)
    stored = forecasts.select(*RUN_KEYS, "prediction")
    return cells.join(stored, RUN_KEYS, "left")


def scored_rows(trips: DataFrame, forecasts: DataFrame) -> DataFrame:
    rows = attach_forecast_rows(trips, forecasts)
    clean = nan_to_null("prediction")
    return rows.select("run_id", "model", ZONE, "forecast_hour", F.col("actual").cast("double"),
                       F.coalesce(clean, F.lit(0.0)).alias("prediction"),
                       clean.isNull().cast("int").alias("filled"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    trips = read_table(spark, data_dir, "trips", [PICKUP, ZONE, "VendorID"])
    forecasts = read_table(spark, data_dir, "forecasts")
    return trips, forecasts


def attach_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's stored forecast for every validation-week zone and hour that had trips."""
    rows = attach_forecast_rows(*_inputs(spark, data_dir))
    return rows.select("run_id", ZONE, "forecast_hour", "actual", "prediction")


def compare_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of every stored run against actual hourly trips, with the actuals' level."""
    trips, forecasts = _inputs(spark, data_dir)
    s = scored_rows(trips, forecasts)
    err = F.col("prediction") - F.col("actual")
    m = s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.sum("filled").cast("long").alias("n_filled"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.avg("actual").alias("actual_mean"), F.stddev_samp("actual").alias("actual_std"))
    runs = forecasts.select("run_id", "model").distinct()
    return runs.join(m, "run_id", "left").select(
        "run_id", "model", F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"),
        F.coalesce("n_filled", F.lit(0)).cast("long").alias("n_filled"),
        "rmse", "mae", "actual_mean", "actual_std")


def forecast_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of actual hourly trips and of each run's predictions."""
    ensure_checkpoint_dir(spark)
    s = scored_rows(*_inputs(spark, data_dir)).checkpoint()
    long = s.select("run_id", F.inline(F.array(
        F.struct(F.lit("actual").alias("series"), F.col("actual").alias("value")),
        F.struct(F.lit("prediction").alias("series"), F.col("prediction").alias("value")))))
    return box_plot_stats(long, ["run_id", "series"])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, R² and RSS of the stored forecasts per model family."""
    s = scored_rows(*_inputs(spark, data_dir))
    return metrics_by(s, "actual", "prediction", ["model"]).select("model", "n", "rss", "rmse",
                                                                   "mae", "r2")


def wide_forecasts(forecasts: DataFrame, zones: list[int] = WIDE_ZONES) -> DataFrame:
    return pivot_wide(forecasts, ["run_id", "forecast_hour"], ZONE, "prediction", zones,
                      name="zone_{value}")


def pivot_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts with one column per chosen zone, one row per run and hour."""
    return wide_forecasts(read_table(spark, data_dir, "forecasts"))


def unpivot_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide forecast table back to one row per run, hour and zone."""
    wide = wide_forecasts(read_table(spark, data_dir, "forecasts"))
    long = unpivot_long(wide, ["run_id", "forecast_hour"], [f"zone_{z}" for z in WIDE_ZONES],
                        "_column", "prediction")
    return long.select("run_id", "forecast_hour",
                       F.regexp_extract("_column", r"zone_(\d+)", 1).cast("int").alias(ZONE),
                       "prediction")


# Hours modelled by the backtests: training and validation periods together.
BACKTEST_SPAN = ("2024-01-01", "2024-02-08")


def dense_hourly_counts(trips: DataFrame, span: tuple[str, str] = BACKTEST_SPAN) -> DataFrame:
    """(zone, hour, qty) on one inclusive hourly axis shared by all zones, gaps as 0."""
    rows = trips.where((F.col(PICKUP) >= ntz(span[0])) & (F.col(PICKUP) < ntz(span[1]))
                       & F.col(ZONE).isNotNull()).withColumn("hour", hour_bucket(PICKUP))
    ensure_checkpoint_dir(trips.sparkSession)
    counts = rows.groupBy(ZONE, "hour").agg(F.count("VendorID").alias("qty")).checkpoint()
    bounds = counts.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    if bounds["lo"] is None:
        return counts
    lo, hi = (b.strftime("%Y-%m-%d %H:%M:%S") for b in (bounds["lo"], bounds["hi"]))
    return densify(counts, [ZONE], "hour", lo, hi, "1 HOUR", {"qty": 0}) \
        .select(ZONE, "hour", F.col("qty").cast("long"))


def densify_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone's hourly trip counts on one gap-free axis, zero-filled."""
    trips = read_table(spark, data_dir, "trips", [PICKUP, ZONE, "VendorID"])
    return dense_hourly_counts(trips)
