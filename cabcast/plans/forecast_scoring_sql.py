"""Reference SQL (DuckDB dialect) for the forecast-scoring jobs, for checking them in tests."""

from __future__ import annotations

_CELLS = """
WITH act AS (
  SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS forecast_hour,
         count(VendorID) AS actual
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-02-01'
    AND tpep_pickup_datetime < TIMESTAMP '2024-02-08' AND PULocationID IS NOT NULL
  GROUP BY ALL
),
rz AS (SELECT DISTINCT run_id, model, PULocationID FROM forecasts),
cells AS (
  SELECT rz.run_id, rz.model, rz.PULocationID, act.forecast_hour, act.actual, f.prediction
  FROM rz JOIN act USING (PULocationID)
  LEFT JOIN forecasts f ON f.run_id = rz.run_id AND f.PULocationID = rz.PULocationID
                       AND f.forecast_hour = act.forecast_hour
),
s AS (
  SELECT run_id, model, PULocationID, forecast_hour, CAST(actual AS DOUBLE) AS actual,
         COALESCE(CASE WHEN isnan(prediction) THEN NULL ELSE prediction END, 0.0) AS prediction,
         CASE WHEN prediction IS NULL OR isnan(prediction) THEN 1 ELSE 0 END AS filled
  FROM cells
)"""

ATTACH_FORECASTS_SQL = _CELLS + """
SELECT run_id, PULocationID, forecast_hour, actual, prediction FROM cells"""

COMPARE_DEMAND_MODELS_SQL = _CELLS + """,
m AS (
  SELECT run_id, count(*) AS n_scored, CAST(sum(filled) AS BIGINT) AS n_filled,
         sqrt(avg((prediction - actual) ^ 2)) AS rmse, avg(abs(prediction - actual)) AS mae,
         avg(actual) AS actual_mean, stddev_samp(actual) AS actual_std
  FROM s GROUP BY run_id
)
SELECT r.run_id, r.model, COALESCE(m.n_scored, 0) AS n_scored, COALESCE(m.n_filled, 0) AS n_filled,
       m.rmse, m.mae, m.actual_mean, m.actual_std
FROM (SELECT DISTINCT run_id, model FROM forecasts) r LEFT JOIN m USING (run_id)"""

FORECAST_DISTRIBUTION_REPORT_SQL = _CELLS + """,
l AS (
  SELECT run_id, 'actual' AS series, actual AS v FROM s
  UNION ALL SELECT run_id, 'prediction', prediction FROM s
),
q AS (
  SELECT run_id, series, count(*) AS n, min(v) AS minimum, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
  FROM l GROUP BY ALL
)
SELECT q.run_id, q.series, q.n, q.minimum, q.q1, q.median, q.q3, q.maximum,
       min(CASE WHEN l.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.v END) AS low_whisker,
       max(CASE WHEN l.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.v END) AS high_whisker,
       count_if(l.v < q.q1 - 1.5 * (q.q3 - q.q1) OR l.v > q.q3 + 1.5 * (q.q3 - q.q1))
         AS n_outliers
FROM q JOIN l USING (run_id, series)
GROUP BY q.run_id, q.series, q.n, q.minimum, q.q1, q.median, q.q3, q.maximum"""

REGRESSION_METRICS_SQL = _CELLS + """
SELECT model, count(*) AS n, sum((prediction - actual) ^ 2) AS rss,
       sqrt(sum((prediction - actual) ^ 2) / count(*)) AS rmse,
       avg(abs(prediction - actual)) AS mae,
       CASE WHEN sum(actual * actual) - sum(actual) * sum(actual) / count(*) > 1e-9
            THEN 1 - sum((prediction - actual) ^ 2)
                 / (sum(actual * actual) - sum(actual) * sum(actual) / count(*)) END AS r2
FROM s GROUP BY model"""

PIVOT_FORECASTS_SQL = """
SELECT run_id, forecast_hour,
       max(CASE WHEN PULocationID = 163 THEN prediction END) AS zone_163,
       max(CASE WHEN PULocationID = 79 THEN prediction END) AS zone_79,
       max(CASE WHEN PULocationID = 161 THEN prediction END) AS zone_161
FROM forecasts GROUP BY run_id, forecast_hour"""

UNPIVOT_FORECASTS_SQL = f"""
WITH w AS ({PIVOT_FORECASTS_SQL})
SELECT run_id, forecast_hour, 163 AS PULocationID, zone_163 AS prediction FROM w
UNION ALL SELECT run_id, forecast_hour, 79, zone_79 FROM w
UNION ALL SELECT run_id, forecast_hour, 161, zone_161 FROM w"""

DENSIFY_ZONE_HOURS_SQL = """
WITH r AS (
  SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour, VendorID FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01'
    AND tpep_pickup_datetime < TIMESTAMP '2024-02-08' AND PULocationID IS NOT NULL
),
c AS (SELECT PULocationID, hour, count(VendorID) AS qty FROM r GROUP BY ALL),
axis AS (
  SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM c
),
z AS (SELECT DISTINCT PULocationID FROM c)
SELECT z.PULocationID, axis.hour, CAST(COALESCE(c.qty, 0) AS BIGINT) AS qty
FROM z CROSS JOIN axis LEFT JOIN c ON c.PULocationID = z.PULocationID AND c.hour = axis.hour"""
