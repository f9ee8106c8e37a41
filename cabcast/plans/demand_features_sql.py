"""Reference SQL for the demand-feature jobs, for checking them in tests.

Each constant states in plain SQL (DuckDB dialect, tables as views named
``trips``, ``weather``, ``zones``) what the job of the same name returns.
"""

from __future__ import annotations

TRIP_COLUMNS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
                "trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, "
                "payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
                "improvement_surcharge, total_amount, congestion_surcharge, Airport_fee")


def _fill(expr: str, value: str) -> str:
    return f"COALESCE(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END, {value})"


WEATHER_DAYS_CTE = """
wx AS (
  SELECT CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) AS wday, Maximum, Minimum, Average,
         Precipitation, new_snow, snow_depth
  FROM (SELECT DISTINCT Date, Maximum, Minimum, Average, Precipitation,
               NewSnow AS new_snow, SnowDepth AS snow_depth FROM weather)
  WHERE try_strptime(Date, '%d/%m/%Y') IS NOT NULL
)"""

_SPLIT = ("CASE WHEN tpep_pickup_datetime < TIMESTAMP '2024-02-01' THEN 'train' "
          "WHEN tpep_pickup_datetime < TIMESTAMP '2024-02-08' THEN 'valid' ELSE 'test' END")

ENRICHED_SELECT = f"""
  SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime,
         {_fill('t.passenger_count', '0.0')} AS passenger_count, t.trip_distance,
         {_fill('t.RatecodeID', '0.0')} AS RatecodeID,
         COALESCE(t.store_and_fwd_flag, 'NULL_VALUE') AS store_and_fwd_flag,
         t.PULocationID, t.DOLocationID, t.payment_type, t.fare_amount, t.extra, t.mta_tax,
         t.tip_amount, t.tolls_amount, t.improvement_surcharge, t.total_amount,
         {_fill('t.congestion_surcharge', '0.0')} AS congestion_surcharge,
         {_fill('t.Airport_fee', '0.0')} AS Airport_fee,
         strftime(t.tpep_pickup_datetime, '%Y%m%d') AS year_month_day,
         {_fill('wx.Maximum', '41.0')} AS Maximum, {_fill('wx.Minimum', '28.0')} AS Minimum,
         {_fill('wx.Average', '35.0')} AS Average,
         COALESCE(wx.Precipitation, '0') AS Precipitation, COALESCE(wx.new_snow, '0') AS new_snow,
         COALESCE(wx.snow_depth, '0') AS snow_depth,
         pu.LocationID AS LocationID_PU, COALESCE(pu.Borough, 'NULL_VALUE') AS Borough_PU,
         COALESCE(pu.Zone, 'NULL_VALUE') AS Zone_PU,
         COALESCE(pu.service_zone, 'NULL_VALUE') AS service_zone_PU,
         dz.LocationID AS LocationID_DO, COALESCE(dz.Borough, 'NULL_VALUE') AS Borough_DO,
         COALESCE(dz.Zone, 'NULL_VALUE') AS Zone_DO,
         COALESCE(dz.service_zone, 'NULL_VALUE') AS service_zone_DO
  FROM trips t
  LEFT JOIN wx ON CAST(t.tpep_pickup_datetime AS DATE) = wx.wday
  LEFT JOIN (SELECT DISTINCT * FROM zones) pu ON t.PULocationID = pu.LocationID
  LEFT JOIN (SELECT DISTINCT * FROM zones) dz ON t.DOLocationID = dz.LocationID"""

_CALENDAR = """
  isodow(tpep_pickup_datetime) - 1 AS day_of_week, hour(tpep_pickup_datetime) AS hour_of_day,
  CASE WHEN hour(tpep_pickup_datetime) < 6 THEN 'dawn' WHEN hour(tpep_pickup_datetime) < 12
       THEN 'morning' WHEN hour(tpep_pickup_datetime) < 18 THEN 'afternoon'
       WHEN hour(tpep_pickup_datetime) < 24 THEN 'evening' END AS period_of_day"""

INGEST_WEATHER_SQL = """
SELECT Date, Maximum, Minimum, Average, Departure, HDD, CDD, Precipitation,
       NewSnow AS new_snow, SnowDepth AS snow_depth
FROM weather"""

ENRICH_TRIPS_SQL = f"WITH {WEATHER_DAYS_CTE}\n{ENRICHED_SELECT}"

CONCAT_TRIP_BATCHES_SQL = f"""
SELECT {TRIP_COLUMNS} FROM trips
UNION ALL SELECT {TRIP_COLUMNS} FROM trips
UNION ALL SELECT VendorID, tpep_pickup_datetime, NULL, NULL, NULL, NULL, NULL, PULocationID,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM trips"""

SPLIT_TRIPS_BY_TIME_SQL = f"""
SELECT {_SPLIT} AS split, {TRIP_COLUMNS}
FROM trips WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01'"""

TRIP_CALENDAR_FEATURES_SQL = f"""
SELECT {TRIP_COLUMNS},
  CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
  CASE WHEN hour(tpep_pickup_datetime) < 6 THEN 'dawn' WHEN hour(tpep_pickup_datetime) < 12
       THEN 'morning' WHEN hour(tpep_pickup_datetime) < 18 THEN 'afternoon'
       WHEN hour(tpep_pickup_datetime) < 24 THEN 'evening' END AS period_of_day,
  strftime(tpep_pickup_datetime, '%Y%m%d') AS year_month_day,
  strftime(tpep_pickup_datetime, '%Y-%m-%d %H') AS year_month_day_hour
FROM trips"""

_FEATURED = f"""
{WEATHER_DAYS_CTE},
enriched AS ({ENRICHED_SELECT}),
featured AS (
  SELECT {_SPLIT} AS split, *, {_CALENDAR},
         strftime(tpep_pickup_datetime, '%Y-%m-%d %H') AS year_month_day_hour
  FROM enriched WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01'
)"""

# Text columns that are candidates for categorical encoding.
_CANDIDATES = ["year_month_day", "Zone_PU", "Zone_DO", "period_of_day", "year_month_day_hour"]

FIT_CATEGORY_ENCODERS_SQL = f"""
WITH {_FEATURED},
vals AS (
  {' UNION ALL '.join(
      f"SELECT '{c}' AS col, {c} AS value, tpep_pickup_datetime AS ts FROM featured "
      f"WHERE split = 'train' AND {c} IS NOT NULL" for c in _CANDIDATES)}
),
firsts AS (SELECT col, value, min(ts) AS first_seen FROM vals GROUP BY col, value),
cats AS (SELECT col FROM firsts GROUP BY col HAVING count(*) <= 15)
SELECT col AS "column", value,
       CAST(row_number() OVER (PARTITION BY col ORDER BY first_seen, value) - 1 AS INTEGER)
         AS ordinal,
       col || '_' || value AS indicator
FROM firsts WHERE col IN (SELECT col FROM cats)"""

_ENCODED_BASE = """split, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
  trip_distance, RatecodeID, PULocationID, DOLocationID, payment_type, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  Airport_fee, year_month_day, Maximum, Minimum, Average, LocationID_PU, Zone_PU,
  LocationID_DO, Zone_DO, CAST(day_of_week AS INTEGER) AS day_of_week,
  CAST(hour_of_day AS INTEGER) AS hour_of_day, year_month_day_hour"""

ENCODE_TRIPS_SQL = f"""
WITH {_FEATURED}
SELECT {_ENCODED_BASE},
  CAST(CASE WHEN period_of_day = 'dawn' THEN 1 ELSE 0 END AS INTEGER) AS period_of_day_dawn,
  CAST(CASE WHEN period_of_day = 'morning' THEN 1 ELSE 0 END AS INTEGER) AS period_of_day_morning,
  CAST(CASE WHEN period_of_day = 'afternoon' THEN 1 ELSE 0 END AS INTEGER)
    AS period_of_day_afternoon,
  CAST(CASE WHEN period_of_day = 'evening' THEN 1 ELSE 0 END AS INTEGER) AS period_of_day_evening
FROM featured"""

ORDINAL_ENCODE_TRIPS_SQL = f"""
WITH {_FEATURED}
SELECT {_ENCODED_BASE},
  CAST(CASE period_of_day WHEN 'dawn' THEN 0 WHEN 'morning' THEN 1 WHEN 'afternoon' THEN 2
       WHEN 'evening' THEN 3 END AS INTEGER) AS period_of_day
FROM featured"""

_MEASURES = ["Maximum_max", "Minimum_max", "passenger_count_sum", "day_of_week_max",
             "period_of_day_dawn_sum", "period_of_day_morning_sum",
             "period_of_day_afternoon_sum", "period_of_day_evening_sum"]
_LAG_VALUES = _MEASURES + ["qty_travels"]

_PANEL = f"""
{WEATHER_DAYS_CTE},
prow AS (
  SELECT {_SPLIT} AS split, date_trunc('hour', t.tpep_pickup_datetime) AS hr, t.PULocationID,
         t.VendorID, {_fill('wx.Maximum', '41.0')} AS mx, {_fill('wx.Minimum', '28.0')} AS mn,
         {_fill('t.passenger_count', '0.0')} AS pc,
         isodow(t.tpep_pickup_datetime) - 1 AS dow, hour(t.tpep_pickup_datetime) AS h
  FROM trips t LEFT JOIN wx ON CAST(t.tpep_pickup_datetime AS DATE) = wx.wday
  WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND t.PULocationID IS NOT NULL
),
p AS (
  SELECT split, hr, PULocationID, max(mx) AS Maximum_max, max(mn) AS Minimum_max,
         sum(pc) AS passenger_count_sum, CAST(max(dow) AS INTEGER) AS day_of_week_max,
         CAST(sum(CASE WHEN h < 6 THEN 1 ELSE 0 END) AS BIGINT) AS period_of_day_dawn_sum,
         CAST(sum(CASE WHEN h >= 6 AND h < 12 THEN 1 ELSE 0 END) AS BIGINT)
           AS period_of_day_morning_sum,
         CAST(sum(CASE WHEN h >= 12 AND h < 18 THEN 1 ELSE 0 END) AS BIGINT)
           AS period_of_day_afternoon_sum,
         CAST(sum(CASE WHEN h >= 18 THEN 1 ELSE 0 END) AS BIGINT) AS period_of_day_evening_sum,
         count(VendorID) AS n
  FROM prow GROUP BY split, hr, PULocationID
),
pt AS (
  SELECT p.*, CAST(COALESCE(nx.n, 0) AS BIGINT) AS qty_travels
  FROM p LEFT JOIN p nx ON nx.split = p.split AND nx.PULocationID = p.PULocationID
                       AND nx.hr = p.hr + INTERVAL 1 HOUR
),
lasth AS (SELECT split, max(hr) AS mh FROM pt GROUP BY split)"""

_PANEL_COLUMNS = ("split, strftime(hr, '%Y-%m-%d %H') AS year_month_day_hour, PULocationID, "
                  + ", ".join(_LAG_VALUES))

HOURLY_ZONE_PANEL_SQL = f"""
WITH {_PANEL}
SELECT {_PANEL_COLUMNS} FROM pt JOIN lasth USING (split) WHERE hr < mh"""


def _lag_sql(sign: str) -> str:
    lag_cols, joins = [], []
    for i in (1, 2, 3):
        for c in _LAG_VALUES:
            lag_cols.append(f"CAST(COALESCE(o{i}.{c}, -1) AS DOUBLE) AS {c}_l{i}")
        joins.append(f"LEFT JOIN pt o{i} ON o{i}.PULocationID = pt.PULocationID "
                     f"AND o{i}.hr = pt.hr {sign} INTERVAL {i} HOUR")
    base = ", ".join(f"pt.{c}" for c in _LAG_VALUES)
    return f"""
WITH {_PANEL}
SELECT pt.split, strftime(pt.hr, '%Y-%m-%d %H') AS year_month_day_hour, pt.PULocationID,
       {base}, {', '.join(lag_cols)}
FROM pt JOIN lasth ON lasth.split = pt.split
{' '.join(joins)}
WHERE pt.hr < lasth.mh"""


LAG_FEATURE_TABLE_SQL = _lag_sql("-")
LAG_FEATURES_FUTURE_SQL = _lag_sql("+")
DEMAND_FEATURE_TABLE_SQL = LAG_FEATURE_TABLE_SQL


def _scaled_sql() -> str:
    stats = ", ".join(
        f"avg({c}) AS m_{c}, CASE WHEN COALESCE(stddev_pop({c}), 0) = 0 THEN 1.0 "
        f"ELSE stddev_pop({c}) END AS s_{c}" for c in _MEASURES)
    scaled = ", ".join(f"(CAST({c} AS DOUBLE) - m_{c}) / s_{c} AS {c}" for c in _MEASURES)
    return f"""
WITH {_PANEL},
panel AS (SELECT {_PANEL_COLUMNS} FROM pt JOIN lasth USING (split) WHERE hr < mh),
st AS (SELECT {stats} FROM panel WHERE split = 'train')
SELECT split, year_month_day_hour, PULocationID, {scaled}, qty_travels FROM panel, st"""


SCALE_PANEL_FEATURES_SQL = _scaled_sql()

PANEL_NEXT_ROW_TARGET_SQL = f"""
WITH g AS (
  SELECT {_SPLIT} AS split, date_trunc('hour', tpep_pickup_datetime) AS hr, PULocationID,
         count(VendorID) AS n
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND PULocationID IS NOT NULL
  GROUP BY ALL
),
o AS (
  SELECT *, lead(n) OVER (PARTITION BY split ORDER BY hr, PULocationID) AS nxt FROM g
)
SELECT split, strftime(hr, '%Y-%m-%d %H') AS year_month_day_hour, PULocationID, n,
       CAST(nxt AS BIGINT) AS qty_travels
FROM o WHERE nxt IS NOT NULL"""
