"""Reference SQL (DuckDB dialect) for the streaming hourly demand job, for tests."""

STREAMING_HOURLY_ZONE_DEMAND_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       PULocationID, count(*) AS n_rows, count(VendorID) AS n_trips
FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
GROUP BY ALL"""
