"""Reference SQL (DuckDB dialect) for the profiling jobs, for checking them in tests."""

from __future__ import annotations

from cabcast.plans.demand_features_sql import ENRICHED_SELECT, WEATHER_DAYS_CTE
from cabcast.sources.tables import SCHEMAS

_FLOAT_TYPES = {"double", "float"}


def _profile_sql() -> str:
    parts = []
    for table in ["trips", "zones", "weather", "rides", "forecasts"]:
        for i, f in enumerate(SCHEMAS[table].fields, start=1):
            t = f.dataType.simpleString()
            miss = f'"{f.name}" IS NULL' + (f' OR isnan("{f.name}")' if t in _FLOAT_TYPES else "")
            parts.append(
                f"SELECT '{table}' AS \"table\", '{f.name}' AS \"column\", CAST({i} AS INTEGER) "
                f"AS position, '{t}' AS type, count(*) AS n_rows, "
                f"count(*) - count_if({miss}) AS n_present, count_if({miss}) AS n_missing "
                f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLES_SQL = _profile_sql()

_REQUIRED = [("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"),
             ("PULocationID", "int"), ("DOLocationID", "int"), ("passenger_count", "double"),
             ("RatecodeID", "double"), ("store_and_fwd_flag", "string"),
             ("congestion_surcharge", "double"), ("Airport_fee", "double")]

VALIDATE_TRIP_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS expected_type, true AS present, '{t}' AS actual_type, "
    f"true AS type_ok, count_if({c} IS NULL) AS n_null FROM trips" for c, t in _REQUIRED)


def _decimal(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
            f"([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({col}) AS DOUBLE) END")


CAST_WEATHER_FIELDS_SQL = f"""
SELECT CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) AS day, Maximum, Minimum, Average,
       {_decimal('Precipitation')} AS precipitation, {_decimal('NewSnow')} AS new_snow,
       {_decimal('SnowDepth')} AS snow_depth
FROM weather"""

ZONE_TIME_BOUNDS_SQL = """
SELECT PULocationID, count(*) AS n_rows, count_if(tpep_pickup_datetime IS NULL) AS n_null_time,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       date_trunc('hour', min(tpep_pickup_datetime)) AS first_hour,
       date_trunc('hour', max(tpep_pickup_datetime)) AS last_hour
FROM trips WHERE PULocationID IS NOT NULL GROUP BY PULocationID"""

DAILY_TRIP_SUMMARY_SQL = f"""
WITH {WEATHER_DAYS_CTE},
enriched AS ({ENRICHED_SELECT})
SELECT year_month_day, count(VendorID) AS VendorID_count, max(Maximum) AS Maximum_max,
       max(Minimum) AS Minimum_max, sum(passenger_count) AS passenger_count_sum,
       count(passenger_count) AS passenger_count_count,
       CAST(max(isodow(tpep_pickup_datetime) - 1) AS INTEGER) AS day_of_week_max,
       CAST(count_if(hour(tpep_pickup_datetime) < 6) AS BIGINT) AS period_of_day_dawn_sum,
       CAST(count_if(hour(tpep_pickup_datetime) BETWEEN 6 AND 11) AS BIGINT)
         AS period_of_day_morning_sum,
       CAST(count_if(hour(tpep_pickup_datetime) BETWEEN 12 AND 17) AS BIGINT)
         AS period_of_day_afternoon_sum,
       CAST(count_if(hour(tpep_pickup_datetime) >= 18) AS BIGINT) AS period_of_day_evening_sum
FROM enriched WHERE tpep_pickup_datetime IS NOT NULL GROUP BY year_month_day"""

_HOURLY = """
WITH hc AS (
  SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hr, count(VendorID) AS n
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01'
    AND tpep_pickup_datetime < TIMESTAMP '2024-04-01' AND PULocationID IS NOT NULL
  GROUP BY ALL
)"""

ZONE_DEMAND_QUANTILES_SQL = f"""{_HOURLY}
SELECT PULocationID, count(*) AS n_hours, quantile_cont(n, 0.75) AS p75,
       quantile_cont(n, 0.99) AS p99
FROM hc GROUP BY PULocationID"""

ZONE_DEMAND_MEAN_STD_SQL = f"""{_HOURLY}
SELECT PULocationID, count(*) AS n_hours, avg(n) AS mean, stddev_samp(n) AS std_sample,
       stddev_pop(n) AS std_population
FROM hc GROUP BY PULocationID"""

_SUMMARY = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]

TRIP_FIVE_NUMBER_SUMMARY_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS x FROM trips" for c in _SUMMARY) + """)
SELECT col AS "column", count(*) AS n, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY col"""

# Columns of the enriched, featured trips left after the encoder exclusions, with types.
_FEATURE_TYPES = [
    ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "double"),
    ("trip_distance", "double"), ("RatecodeID", "double"), ("PULocationID", "int"),
    ("DOLocationID", "int"), ("payment_type", "bigint"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"),
    ("tolls_amount", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("congestion_surcharge", "double"), ("Airport_fee", "double"), ("year_month_day", "string"),
    ("Maximum", "double"), ("Minimum", "double"), ("Average", "double"),
    ("LocationID_PU", "int"), ("Zone_PU", "string"), ("LocationID_DO", "int"),
    ("Zone_DO", "string"), ("day_of_week", "int"), ("hour_of_day", "int"),
    ("period_of_day", "string"), ("year_month_day_hour", "string"),
]


def _kind(t: str, col: str) -> str:
    if t == "string":
        return f"CASE WHEN count(DISTINCT {col}) <= 15 THEN 'categorical' ELSE 'other' END"
    if t.startswith("timestamp"):
        return "'time'"
    return "'numerical'"


INFER_FEATURE_TYPES_SQL = f"""
WITH {WEATHER_DAYS_CTE},
enriched AS ({ENRICHED_SELECT}),
f AS (
  SELECT *, isodow(tpep_pickup_datetime) - 1 AS day_of_week,
         hour(tpep_pickup_datetime) AS hour_of_day,
         CASE WHEN hour(tpep_pickup_datetime) < 6 THEN 'dawn'
              WHEN hour(tpep_pickup_datetime) < 12 THEN 'morning'
              WHEN hour(tpep_pickup_datetime) < 18 THEN 'afternoon'
              WHEN hour(tpep_pickup_datetime) < 24 THEN 'evening' END AS period_of_day,
         strftime(tpep_pickup_datetime, '%Y-%m-%d %H') AS year_month_day_hour
  FROM enriched
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, count(DISTINCT {c}) AS n_distinct, "
    f"{_kind(t, c)} AS kind FROM f" for c, t in _FEATURE_TYPES)

CATEGORY_VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'VendorID' AS col, CAST(VendorID AS VARCHAR) AS value FROM trips
  UNION ALL SELECT 'RatecodeID', CASE WHEN RatecodeID = floor(RatecodeID)
       THEN CAST(CAST(RatecodeID AS BIGINT) AS VARCHAR) ELSE CAST(RatecodeID AS VARCHAR) END
       FROM trips
  UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag FROM trips
  UNION ALL SELECT 'payment_type', CAST(payment_type AS VARCHAR) FROM trips
)
SELECT col AS "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL"""
