"""From raw trips, weather and zones to the lagged hourly demand table.

Stages, in order: weather stage -> enriched trips -> time split -> calendar
features -> encoder fit (train only) -> encoding -> hourly zone panel -> lags,
with a standardised panel as a side output.  Each public function here is one
job taking ``(spark, data_dir)``; :func:`demand_feature_table` runs them all as
one resumable pipeline whose stage tables are overwritten on every run.

The zone lookup feeds no panel column, so the panel is aggregated from trips
enriched with weather only; joining zones first would repeat the trips of a
duplicated zone key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.calendar import (
    PERIODS_OF_DAY, calendar_columns, hour_bucket, hour_index, hour_key,
)
from cabcast.operators.encoders import CategoryEncoders, StandardScaler
from cabcast.operators.panel import (
    aggregate_panel, drop_last_bucket, lag_features, next_period_target, next_row_target,
)
from cabcast.operators.prepare import concat_tables, enrich_trips as enrich, ntz, weather_stage
from cabcast.operators.splits import split_by_time
from cabcast.session import ensure_checkpoint_dir, job_dir
from cabcast.sources.stages import StageStore, artefact_dir, input_signature, path_exists, write_stage
from cabcast.sources.tables import read_table

PICKUP = "tpep_pickup_datetime"
ZONE = "PULocationID"
# Train from 1 January, validation from 1 February, test from 8 February 2024.
SPLIT_BOUNDS = ("2024-01-01", "2024-02-01", "2024-02-08")
# Columns removed before encoding and never used as features.
ENCODER_EXCLUDE = ["store_and_fwd_flag", "service_zone_PU", "Borough_PU", "new_snow",
                   "snow_depth", "Borough_DO", "Precipitation", "service_zone_DO"]
MAX_CATEGORIES = 15
PERIOD_COLUMNS = [f"period_of_day_{label}_sum" for label, _ in PERIODS_OF_DAY]
PANEL_MEASURES = ["Maximum_max", "Minimum_max", "passenger_count_sum", "day_of_week_max",
                  *PERIOD_COLUMNS]
PANEL_KEYS = ["split", "year_month_day_hour", ZONE]
TARGET = "qty_travels"
LAG_VALUES = [*PANEL_MEASURES, TARGET]
LAG_OFFSETS = (1, 2, 3)
HOUR_INDEX = "hour_index"

FIXED_PERIOD_ENCODER = CategoryEncoders(
    dropped=[], vocabulary={"period_of_day": [label for label, _ in PERIODS_OF_DAY]})


# ---------------------------------------------------------------------------
# Stage builders (pure DataFrame transformations)
# ---------------------------------------------------------------------------

def build_split(df: DataFrame) -> DataFrame:
    return split_by_time(df, PICKUP, *SPLIT_BOUNDS)


def build_featured(df: DataFrame) -> DataFrame:
    """Add weekday, hour, period of day, day key and hour key from the pickup time."""
    return df.withColumns(calendar_columns(PICKUP))


def fit_encoders(featured_train: DataFrame) -> CategoryEncoders:
    """Fit on training rows; the split label itself is not a feature."""
    return CategoryEncoders.fit(featured_train.drop("split"), ENCODER_EXCLUDE, PICKUP,
                                MAX_CATEGORIES)


def build_panel_all_hours(encoded: DataFrame) -> DataFrame:
    """Hourly (split, hour, zone) panel with next hour's count; last hours kept.

    ``encoded`` carries ``split``, the filled weather columns, the calendar
    columns and the ``period_of_day_*`` indicators.
    """
    periods = [c[: -len("_sum")] for c in PERIOD_COLUMNS]
    aggs = {"Maximum": ["max"], "Minimum": ["max"], "passenger_count": ["sum"],
            "day_of_week": ["max"], **{p: ["sum"] for p in periods}}
    rows = encoded.where(F.col(ZONE).isNotNull())
    panel = aggregate_panel(
        rows.withColumn("_hour", hour_bucket(PICKUP)), ["split", "_hour", ZONE],
        {**aggs, "VendorID": ["count"]})
    panel = panel.withColumns({HOUR_INDEX: hour_index("_hour"),
                               "year_month_day_hour": hour_key("_hour")})
    panel = next_period_target(panel, [ZONE], HOUR_INDEX, "VendorID_count", TARGET,
                               within="split")
    return panel.select(*PANEL_KEYS, *PANEL_MEASURES, TARGET, HOUR_INDEX)


def panel_from_split(split_trips: DataFrame, weather: DataFrame,
                     encoders: CategoryEncoders) -> DataFrame:
    """The all-hours panel from split trips, the weather stage and the encoders."""
    rows = encoders.one_hot(build_featured(enrich(split_trips, weather, zones=None)))
    return build_panel_all_hours(rows)


def finish_panel(panel_all_hours: DataFrame) -> DataFrame:
    """Drop each split's latest hour (its target would cross into the next split)."""
    return drop_last_bucket(panel_all_hours, ["split"], HOUR_INDEX) \
        .select(*PANEL_KEYS, *PANEL_MEASURES, TARGET)


def build_lags(panel_all_hours: DataFrame, direction: str = "past") -> DataFrame:
    """Values of the same zone 1-3 clock hours earlier (or later), across splits, -1 if absent."""
    lagged = lag_features(panel_all_hours, [ZONE], HOUR_INDEX, LAG_VALUES, LAG_OFFSETS,
                          direction=direction, fill=-1.0)
    lag_cols = [f"{c}_l{i}" for i in LAG_OFFSETS for c in LAG_VALUES]
    return drop_last_bucket(lagged, ["split"], HOUR_INDEX) \
        .select(*PANEL_KEYS, *PANEL_MEASURES, TARGET, *lag_cols)


def build_scaled(panel: DataFrame, scaler: StandardScaler) -> DataFrame:
    return scaler.transform(panel).select(*PANEL_KEYS, *PANEL_MEASURES, TARGET)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather export as a stage table with clean column names; nothing else changes."""
    weather = read_table(spark, data_dir, "weather")
    return write_stage(weather_stage(weather), job_dir(spark, "ingest_weather", "weather"))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips joined to the day's weather and to pickup and drop-off zones, filled."""
    trips = _read(spark, data_dir, "trips")
    weather = weather_stage(_read(spark, data_dir, "weather"))
    zones = _read(spark, data_dir, "zones")
    return write_stage(enrich(trips, weather, zones), job_dir(spark, "enrich_trips", "enriched"))


def concat_trip_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack trip batches by column name: the table twice, then a three-column slice."""
    trips = _read(spark, data_dir, "trips")
    batches = [trips, trips, trips.select("VendorID", ZONE, PICKUP)]
    return write_stage(concat_tables(batches), job_dir(spark, "concat_trip_batches", "combined"))


def split_trips_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips labelled train / valid / test by pickup time, written per split."""
    trips = _read(spark, data_dir, "trips")
    return write_stage(build_split(trips), job_dir(spark, "split_trips_by_time", "split"),
                       partition_by=["split"])


def trip_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with weekday, hour, period of day, day key and hour key.

    The stage table is written per split; trips outside the split periods (late,
    broken-clock or missing times) go to an ``outside`` partition, so every trip
    is kept.
    """
    trips = _read(spark, data_dir, "trips")
    labelled = _label_split(build_featured(trips))
    out = write_stage(labelled, job_dir(spark, "trip_calendar_features", "featured"),
                      partition_by=["split"])
    return out.drop("split")


def _label_split(df: DataFrame) -> DataFrame:
    """The split label of each row's pickup time, ``outside`` when it belongs to none."""
    t = F.col(PICKUP)
    train, valid, test = SPLIT_BOUNDS
    label = (F.when(t.isNull() | (t < ntz(train)), F.lit("outside"))
             .when(t < ntz(valid), F.lit("train")).when(t < ntz(test), F.lit("valid"))
             .otherwise(F.lit("test")))
    return df.select(label.alias("split"), *df.columns)


def _featured_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = _read(spark, data_dir, "trips")
    weather = weather_stage(_read(spark, data_dir, "weather"))
    zones = _read(spark, data_dir, "zones")
    return build_featured(build_split(enrich(trips, weather, zones)))


def fit_category_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinal and one-hot vocabularies on the training trips and save them."""
    featured = _featured_splits(spark, data_dir)
    encoders = fit_encoders(featured.where(F.col("split") == "train"))
    encoders.save(spark, artefact_dir(spark, "fit_category_encoders", data_dir, "encoders"))
    return encoders.table(spark)


def _saved_encoders(spark: SparkSession, data_dir: str, featured: DataFrame) -> CategoryEncoders:
    """The encoders saved for this input, fitting and saving them first if absent."""
    path = artefact_dir(spark, "fit_category_encoders", data_dir, "encoders")
    if not path_exists(spark, path + "/selection/_SUCCESS"):
        fit_encoders(featured.where(F.col("split") == "train")).save(spark, path)
    return CategoryEncoders.load(spark, path)


def encode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split of the featured trips with the saved selection and one-hot encoding."""
    featured = _featured_splits(spark, data_dir)
    encoders = _saved_encoders(spark, data_dir, featured)
    return write_stage(encoders.one_hot(featured), job_dir(spark, "encode_trips", "encoded"),
                       partition_by=["split"])


def ordinal_encode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split of the featured trips with the saved selection and ordinal codes."""
    featured = _featured_splits(spark, data_dir)
    encoders = _saved_encoders(spark, data_dir, featured)
    return write_stage(encoders.ordinal(featured), job_dir(spark, "ordinal_encode_trips", "encoded"),
                       partition_by=["split"])


def _panel_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-hours panel, checkpointed: it is small (zones x hours) and read twice."""
    ensure_checkpoint_dir(spark)
    trips = _read(spark, data_dir, "trips")
    weather = weather_stage(_read(spark, data_dir, "weather"))
    return panel_from_split(build_split(trips), weather, FIXED_PERIOD_ENCODER).checkpoint()


def hourly_zone_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per split, pickup hour and zone with next hour's trip count as target."""
    panel = finish_panel(_panel_all_hours(spark, data_dir))
    return write_stage(panel, job_dir(spark, "hourly_zone_panel", "panel"), partition_by=["split"])


def scale_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's eight measures standardised with train-only means and deviations."""
    panel = finish_panel(_panel_all_hours(spark, data_dir))
    scaler = StandardScaler.fit(panel.where(F.col("split") == "train"), PANEL_MEASURES)
    scaler.save(spark, job_dir(spark, "scale_panel_features", "scaler"))
    return write_stage(build_scaled(panel, scaler), job_dir(spark, "scale_panel_features", "scaled"),
                       partition_by=["split"])


def lag_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with each zone's values 1, 2 and 3 clock hours earlier."""
    lags = build_lags(_panel_all_hours(spark, data_dir), "past")
    return write_stage(lags, job_dir(spark, "lag_feature_table", "lags"), partition_by=["split"])


def lag_features_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal offset features of the original study: values 1-3 hours later."""
    return build_lags(_panel_all_hours(spark, data_dir), "future")


def panel_next_row_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original study's target: the count of the next (hour, zone) row in its split."""
    trips = _read(spark, data_dir, "trips").where(F.col(ZONE).isNotNull())
    rows = build_split(trips).withColumn("_hour", hour_bucket(PICKUP))
    panel = rows.groupBy("split", "_hour", ZONE).agg(F.count("VendorID").alias("n"))
    out = next_row_target(panel, "split", "_hour", ZONE, "n", TARGET)
    return out.select("split", hour_key("_hour").alias("year_month_day_hour"), ZONE, "n", TARGET)


def run_demand_features(spark: SparkSession, data_dir: str, root: str | None = None,
                        resume: bool = True) -> dict[str, DataFrame]:
    """Run every stage in order, writing each stage table; resume finished stages.

    Returns the stage tables by name.  Encoders and the scaler are fitted on
    training rows only and saved below ``root``.
    """
    trips = _read(spark, data_dir, "trips")
    weather_raw = _read(spark, data_dir, "weather")
    zones = _read(spark, data_dir, "zones")
    root = root or job_dir(spark, "demand_feature_table")
    store = StageStore(spark, root, input_signature(spark, data_dir, "trips", "weather", "zones"), resume=resume)
    out: dict[str, DataFrame] = {}
    out["weather"] = store.stage("weather", lambda: weather_stage(weather_raw))
    out["enriched"] = store.stage("enriched", lambda: enrich(trips, out["weather"], zones))
    out["split"] = store.stage("split", lambda: build_split(trips), partition_by=["split"])
    out["featured"] = store.stage("featured", lambda: build_featured(build_split(out["enriched"])),
                                  partition_by=["split"])

    def fitted_vocabulary() -> DataFrame:
        encoders = fit_encoders(out["featured"].where(F.col("split") == "train"))
        encoders.save(spark, f"{root}/encoder_model")
        return encoders.table(spark)

    out["encoders"] = store.stage("encoders", fitted_vocabulary)
    encoders = CategoryEncoders.load(spark, f"{root}/encoder_model")
    out["encoded"] = store.stage("encoded", lambda: encoders.one_hot(out["featured"]),
                                 partition_by=["split"])
    out["panel_all_hours"] = store.stage(
        "panel_all_hours", lambda: panel_from_split(out["split"], out["weather"], encoders))
    out["panel"] = store.stage("panel", lambda: finish_panel(out["panel_all_hours"]),
                               partition_by=["split"])

    def scaled() -> DataFrame:
        scaler = StandardScaler.fit(out["panel"].where(F.col("split") == "train"), PANEL_MEASURES)
        scaler.save(spark, f"{root}/scaler_model")
        return build_scaled(out["panel"], scaler)

    out["scaled"] = store.stage("scaled", scaled, partition_by=["split"])
    out["lags"] = store.stage("lags", lambda: build_lags(out["panel_all_hours"], "past"),
                              partition_by=["split"])
    return out


def demand_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry job: raw trips, weather and zones to the lagged hourly demand table."""
    return run_demand_features(spark, data_dir)["lags"]


__all__ = [
    "SPLIT_BOUNDS", "ENCODER_EXCLUDE", "PANEL_MEASURES", "LAG_VALUES",
    "ingest_weather", "enrich_trips", "concat_trip_batches", "split_trips_by_time",
    "trip_calendar_features", "fit_category_encoders", "encode_trips", "ordinal_encode_trips",
    "hourly_zone_panel", "scale_panel_features", "lag_feature_table", "lag_features_future",
    "panel_next_row_target", "run_demand_features", "demand_feature_table",
]
