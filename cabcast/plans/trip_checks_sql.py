"""Reference SQL (DuckDB dialect) for the trip checks and the vehicle balance."""

QUARANTINE_TRIPS_SQL = """
SELECT * EXCLUDE (nth), concat_ws(',',
    CASE WHEN nth > 1 THEN 'repeat' END,
    CASE WHEN VendorID IS NULL THEN 'no_vendor' END,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup' END,
    CASE WHEN tpep_pickup_datetime < '2024-01-01' OR tpep_pickup_datetime >= '2024-04-01' THEN 'out_of_span' END,
    CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'reversed' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM zones WHERE LocationID = PULocationID)
           OR NOT EXISTS (SELECT 1 FROM zones WHERE LocationID = DOLocationID) THEN 'unknown_zone' END) AS faults
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
        trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee) AS nth FROM trips)
"""

ZONE_VEHICLE_BALANCE_SQL = """
WITH ends AS (
    SELECT PULocationID AS LocationID, date_trunc('hour', tpep_pickup_datetime) AS hour, 1 AS d, 0 AS a
    FROM trips WHERE VendorID IS NOT NULL AND tpep_pickup_datetime >= '2024-01-01'
    UNION ALL
    SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1
    FROM trips WHERE VendorID IS NOT NULL AND tpep_dropoff_datetime >= '2024-01-01'
)
SELECT LocationID, hour, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals, sum(a - d)::BIGINT AS net,
       (sum(sum(a - d)) OVER (PARTITION BY LocationID ORDER BY hour))::BIGINT AS balance
FROM ends GROUP BY LocationID, hour
"""
