"""Delivery checks and descriptive summaries of the input tables.

Profiles, schema validation, typed weather fields, per-zone time spans, daily
summaries, hourly-demand quantiles and deviations, five-number summaries,
feature-type inference, category frequencies and cardinality screens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.functions.calendar import calendar_columns, hour_bucket, parse_day_month_year
from cabcast.functions.numeric import parse_decimal_text
from cabcast.operators.aggregates import (
    five_number_summary, long_values, mean_std, profile_table, quantile_columns, type_name,
    value_counts,
)
from cabcast.operators.encoders import distinct_counts
from cabcast.operators.panel import aggregate_panel
from cabcast.operators.prepare import enrich_trips as enrich, ntz, weather_stage
from cabcast.plans.demand_features import ENCODER_EXCLUDE
from cabcast.sources.tables import read_table

INPUT_TABLES = ["trips", "zones", "weather", "rides", "forecasts"]
PICKUP = "tpep_pickup_datetime"
ZONE = "PULocationID"
# Hourly demand is measured over the first quarter of 2024.
DEMAND_SPAN = ("2024-01-01", "2024-04-01")


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and missing values of every column of every input table."""
    frames = [profile_table(spark.read.parquet(f"{data_dir}/{t}.parquet"), t) for t in INPUT_TABLES]
    return reduce(DataFrame.unionByName, frames)


# Columns the demand jobs need from trips, with their expected Spark types.
REQUIRED_TRIP_TYPES = [
    ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"), ("PULocationID", "int"),
    ("DOLocationID", "int"), ("passenger_count", "double"), ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"), ("congestion_surcharge", "double"), ("Airport_fee", "double"),
]


def trip_schema_report(trips: DataFrame) -> DataFrame:
    """One row per required column: present, actual type, type check and NULL count."""
    spark = trips.sparkSession
    types = {f.name: type_name(f.dataType) for f in trips.schema.fields}
    present = [c for c, _ in REQUIRED_TRIP_TYPES if c in types]
    nulls = trips.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]).first() \
        if present else {}
    rows = []
    for c, expected in REQUIRED_TRIP_TYPES:
        actual = types.get(c)
        ok = actual is not None and (actual == expected or
                                     (expected == "timestamp_ntz" and actual == "timestamp"))
        rows.append((c, expected, actual is not None, actual, ok,
                     int(nulls[c]) if actual is not None else None))
    schema = ("column string, expected_type string, present boolean, actual_type string, "
              "type_ok boolean, n_null bigint")
    return spark.createDataFrame(rows, schema)


def validate_trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check trips for the columns and types the demand jobs need."""
    return trip_schema_report(spark.read.parquet(f"{data_dir}/trips.parquet"))


def cast_weather_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather text fields as typed values; unreadable text becomes NULL."""
    w = read_table(spark, data_dir, "weather")
    return w.select(parse_day_month_year("Date").alias("day"), "Maximum", "Minimum", "Average",
                    parse_decimal_text("Precipitation").alias("precipitation"),
                    parse_decimal_text("NewSnow").alias("new_snow"),
                    parse_decimal_text("SnowDepth").alias("snow_depth"))


def zone_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's first and last pickup time and row count."""
    t = read_table(spark, data_dir, "trips", [ZONE, PICKUP]).where(F.col(ZONE).isNotNull())
    g = t.groupBy(ZONE).agg(F.count(F.lit(1)).alias("n_rows"),
                            F.count_if(F.col(PICKUP).isNull()).alias("n_null_time"),
                            F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup"))
    return g.select(ZONE, "n_rows", "n_null_time", "first_pickup", "last_pickup",
                    hour_bucket("first_pickup").alias("first_hour"),
                    hour_bucket("last_pickup").alias("last_hour"))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_table(spark, data_dir, "trips")
    weather = weather_stage(read_table(spark, data_dir, "weather"))
    zones = read_table(spark, data_dir, "zones")
    return enrich(trips, weather, zones)


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips condensed to one row per pickup day."""
    rows = _enriched(spark, data_dir).where(F.col(PICKUP).isNotNull()) \
        .withColumns(calendar_columns(PICKUP))
    periods = {f"period_of_day_{p}": F.when(F.col("period_of_day") == p, 1).otherwise(0)
               for p in ("dawn", "morning", "afternoon", "evening")}
    rows = rows.withColumns(periods)
    out = aggregate_panel(rows, ["year_month_day"], {
        "VendorID": ["count"], "Maximum": ["max"], "Minimum": ["max"],
        "passenger_count": ["sum", "count"], "day_of_week": ["max"],
        **{p: ["sum"] for p in periods}})
    return out.select("year_month_day", "VendorID_count", "Maximum_max", "Minimum_max",
                      "passenger_count_sum", "passenger_count_count", "day_of_week_max",
                      *[F.col(f"{p}_sum").cast("long").alias(f"{p}_sum") for p in periods])


def hourly_zone_counts(trips: DataFrame, span: tuple[str, str] = DEMAND_SPAN) -> DataFrame:
    """(zone, hour, n): trips with non-null VendorID per zone and clock hour with any row."""
    rows = trips.where((F.col(PICKUP) >= ntz(span[0])) & (F.col(PICKUP) < ntz(span[1]))
                       & F.col(ZONE).isNotNull())
    return rows.groupBy(ZONE, hour_bucket(PICKUP).alias("hour")).agg(F.count("VendorID").alias("n"))


def zone_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """75th and 99th percentiles (linear interpolation) of hourly trips per zone."""
    counts = hourly_zone_counts(read_table(spark, data_dir, "trips", [ZONE, PICKUP, "VendorID"]))
    qagg, qcols = quantile_columns("n", [0.75, 0.99], ["p75", "p99"])
    return counts.groupBy(ZONE).agg(F.count("*").alias("n_hours"), qagg).select(ZONE, "n_hours", *qcols)


def approx_zone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 75th and 99th percentiles of hourly trips per zone (rank error 1e-4 n)."""
    counts = hourly_zone_counts(read_table(spark, data_dir, "trips", [ZONE, PICKUP, "VendorID"]))
    qagg, qcols = quantile_columns("n", [0.75, 0.99], ["p75", "p99"], approx=True, accuracy=10000)
    return counts.groupBy(ZONE).agg(F.count("*").alias("n_hours"), qagg) \
        .select(ZONE, "n_hours", *[c.cast("long") for c in qcols])


def zone_demand_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample and population deviation of hourly trips per zone."""
    counts = hourly_zone_counts(read_table(spark, data_dir, "trips", [ZONE, PICKUP, "VendorID"]))
    out = mean_std(counts, [ZONE], "n").withColumnRenamed("n", "n_hours")
    return out.select(ZONE, "n_hours", "mean", "std_sample", "std_population")


SUMMARY_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]


def trip_five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of the main trip measures, NULL and NaN ignored."""
    trips = read_table(spark, data_dir, "trips", SUMMARY_COLUMNS)
    return five_number_summary(long_values(trips, SUMMARY_COLUMNS), ["column"])


def _enriched_featured(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir).withColumns(calendar_columns(PICKUP))


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counts of text columns; exact for small counts."""
    df = _enriched_featured(spark, data_dir)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = distinct_counts(df, text, exact_below=100, rsd=0.03)
    return spark.createDataFrame([(c, counts[c][0]) for c in text],
                                 "column string, n_distinct_est bigint")


def infer_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each remaining column of the enriched, featured trips as categorical, numerical,
    other text or time, with its exact distinct count."""
    df = _enriched_featured(spark, data_dir)
    cols = [f for f in df.schema.fields if f.name not in set(ENCODER_EXCLUDE)]
    # Each count reads its own column alone, with only the lookup that it comes from.  Values are
    # compared in their native types, so -0.0 and 0.0 count once.
    n_distinct = reduce(DataFrame.unionByName, [
        df.select(f.name).distinct().agg(F.lit(f.name).alias("column"), F.count(f.name).alias("n_distinct")) for f in cols])
    spark_types = spark.createDataFrame(
        [(f.name, type_name(f.dataType), _kind_base(f.dataType)) for f in cols],
        "column string, type string, _base string")
    out = spark_types.join(n_distinct, "column", "left").fillna(0, ["n_distinct"])
    kind = (F.when(F.col("_base") == "text",
                   F.when(F.col("n_distinct") <= 15, "categorical").otherwise("other"))
            .otherwise(F.col("_base")))
    return out.select("column", "type", F.col("n_distinct").cast("long"), kind.alias("kind"))


def _kind_base(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "time"
    return "numerical"


CODED_COLUMNS = ["VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type"]


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the coded trip columns."""
    return value_counts(read_table(spark, data_dir, "trips", CODED_COLUMNS), CODED_COLUMNS)
