"""Readers for the demand study's input tables, with declared schemas.

Every reader checks that the columns a job needs are present and reports all
missing ones at once, before any stage is written.  Reading goes through
``spark.read.parquet`` so filters and column selections reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabcast.sources.stages import write_stage

TRIPS_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
])

ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Maximum", T.DoubleType()),
    T.StructField("Minimum", T.DoubleType()),
    T.StructField("Average", T.DoubleType()),
    T.StructField("Departure", T.DoubleType()),
    T.StructField("HDD", T.LongType()),
    T.StructField("CDD", T.LongType()),
    T.StructField("Precipitation", T.StringType()),
    T.StructField("NewSnow", T.StringType()),
    T.StructField("SnowDepth", T.StringType()),
])

RIDES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("dropoff_datetime", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("trip_duration", T.LongType()),
])

FORECASTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("forecast_hour", T.TimestampNTZType()),
    T.StructField("prediction", T.DoubleType()),
])

SCHEMAS: Mapping[str, T.StructType] = {
    "trips": TRIPS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "rides": RIDES_SCHEMA,
    "forecasts": FORECASTS_SCHEMA,
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table} lacks required columns: {', '.join(missing)}")
        self.table = table
        self.missing = missing


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise listing every missing column."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder (plain or gzip-compressed)."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str,
               required: Iterable[str] | None = None) -> DataFrame:
    """Read one of the study's tables from ``data_dir``.

    ``required`` defaults to every column of the table's declared schema.
    """
    df = scan_parquet(spark, table_path(data_dir, name))
    if required is None:
        required = SCHEMAS[name].fieldNames() if name in SCHEMAS else []
    return require_columns(df, required, name)


def scan_csv(spark: SparkSession, path: str, sep: str = ",",
             schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header row, with a declared schema or all-string columns."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "PERMISSIVE")
    return reader.csv(path)


def ingest_csv(spark: SparkSession, source: str, destination: str, sep: str = ",",
               renames: Mapping[str, str] | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Convert a CSV export to a Parquet stage table with cleaned column names.

    Column names are trimmed and inner blanks become underscores unless
    ``renames`` names them explicitly; the table is overwritten and read back.
    """
    df = scan_csv(spark, source, sep, schema)
    mapping = {c: (renames or {}).get(c, "_".join(c.strip().split())) for c in df.columns}
    return write_stage(df.withColumnsRenamed(mapping), destination)
