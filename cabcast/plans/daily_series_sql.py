"""Reference SQL (DuckDB dialect) for the daily-series jobs, for checking them in tests."""

from __future__ import annotations

SERIES_CTE = """
z AS (SELECT DISTINCT PULocationID FROM trips WHERE PULocationID IS NOT NULL),
c AS (
  SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS day, count(VendorID) AS n
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01'
    AND tpep_pickup_datetime < TIMESTAMP '2024-04-01' AND PULocationID IS NOT NULL
  GROUP BY ALL
),
s AS (
  SELECT z.PULocationID, CAST(d.day AS DATE) AS day, CAST(COALESCE(c.n, 0) AS BIGINT) AS count
  FROM z CROSS JOIN (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31',
                                                   INTERVAL 1 DAY)) AS day) d
  LEFT JOIN c ON c.PULocationID = z.PULocationID AND c.day = CAST(d.day AS DATE)
)"""

_W = "OVER (PARTITION BY PULocationID ORDER BY day)"

SERIES_SHIFT_SQL = f"""WITH {SERIES_CTE}
SELECT PULocationID, day, count, lag(count, 1) {_W} AS count_shift_1,
       lag(count, 7) {_W} AS count_shift_7 FROM s"""

SERIES_DIFFERENCE_SQL = f"""WITH {SERIES_CTE}
SELECT PULocationID, day, count, count - lag(count, 1) {_W} AS diff_1,
       count - lag(count, 7) {_W} AS diff_7 FROM s"""

_LOGDIFF = f"""
ld AS (
  SELECT PULocationID, day, count, lag(count) {_W} AS prev FROM s
)"""

LOG_DIFFERENCE_SERIES_SQL = f"""WITH {SERIES_CTE}, {_LOGDIFF}
SELECT PULocationID, day, count, ln(count) - ln(prev) AS log_diff
FROM ld WHERE count > 0 AND prev > 0"""

ROLLING_MEAN_SERIES_SQL = f"""WITH {SERIES_CTE}
SELECT PULocationID, day, count,
  CASE WHEN count(count) OVER (PARTITION BY PULocationID ORDER BY day
                               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
       THEN avg(count) OVER (PARTITION BY PULocationID ORDER BY day
                             ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS rolling_mean,
  CASE WHEN count(count) OVER (PARTITION BY PULocationID ORDER BY day
                               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
       THEN stddev_samp(count) OVER (PARTITION BY PULocationID ORDER BY day
                                     ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END
       AS rolling_std
FROM s"""

# With decay w = 19/21: ewma_t = sum_j w^(t-j) x_j / sum_j w^(t-j), written with w^-j sums.
EWMA_SERIES_SQL = f"""WITH {SERIES_CTE},
p AS (SELECT *, row_number() {_W} - 1 AS t FROM s)
SELECT PULocationID, day, count,
  sum(count * pow(19.0 / 21.0, -t)) OVER (PARTITION BY PULocationID ORDER BY day
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * pow(19.0 / 21.0, t)
  / ((1 - pow(19.0 / 21.0, t + 1)) / (1 - 19.0 / 21.0)) AS ewma
FROM p"""

CUMULATIVE_SERIES_SQL = f"""WITH {SERIES_CTE}
SELECT PULocationID, day, count,
  CAST(sum(count) OVER (PARTITION BY PULocationID ORDER BY day
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM s"""

INVERT_LOG_DIFFERENCE_SQL = f"""WITH {SERIES_CTE}
SELECT PULocationID, day, count, CAST(count AS DOUBLE) AS rebuilt FROM s
WHERE PULocationID IN (SELECT PULocationID FROM s GROUP BY PULocationID HAVING min(count) > 0)"""

LOOKBACK_SAMPLES_SQL = f"""WITH {SERIES_CTE},
l AS (SELECT PULocationID, day, count, lag(count) {_W} AS prev FROM s)
SELECT PULocationID, day, [CAST(prev AS DOUBLE)] AS history, CAST(count AS DOUBLE) AS target
FROM l WHERE prev IS NOT NULL"""

TRIM_SERIES_SQL = f"""WITH {SERIES_CTE},
r AS (SELECT *, row_number() {_W} AS rn FROM s)
SELECT PULocationID, day, count FROM r WHERE rn > 31"""

SPLIT_SERIES_BY_FRACTION_SQL = f"""WITH {SERIES_CTE},
r AS (SELECT *, row_number() {_W} AS rn,
             count(*) OVER (PARTITION BY PULocationID) AS n FROM s)
SELECT PULocationID, day, count,
       CASE WHEN rn <= floor(0.9 * n) THEN 'train' ELSE 'test' END AS split FROM r"""

MINMAX_SCALE_SERIES_SQL = f"""WITH {SERIES_CTE},
r AS (SELECT *, row_number() {_W} AS rn,
             count(*) OVER (PARTITION BY PULocationID) AS n FROM s),
sp AS (SELECT *, CASE WHEN rn <= floor(0.9 * n) THEN 'train' ELSE 'test' END AS split FROM r),
b AS (SELECT PULocationID, min(count) AS lo, max(count) AS hi FROM sp
      WHERE split = 'train' GROUP BY PULocationID)
SELECT PULocationID, day, split, count,
       (count - lo) / CASE WHEN hi = lo THEN 1.0 ELSE CAST(hi - lo AS DOUBLE) END AS scaled
FROM sp JOIN b USING (PULocationID)"""

_ACF = f"""WITH {SERIES_CTE},
d AS (SELECT PULocationID, day, count - avg(count) OVER (PARTITION BY PULocationID) AS dv FROM s),
den AS (SELECT PULocationID, sum(dv * dv) AS den, count(*) AS n FROM d GROUP BY PULocationID),
lags AS (SELECT unnest(range(1, 21)) AS lag),
num AS (
  SELECT a.PULocationID, lags.lag, sum(a.dv * b.dv) AS num
  FROM d a CROSS JOIN lags
  JOIN d b ON b.PULocationID = a.PULocationID AND b.day = a.day - CAST(lags.lag AS INTEGER)
  GROUP BY ALL
)"""

ACF_BY_SERIES_SQL = _ACF + """
SELECT den.PULocationID, CAST(lags.lag AS INTEGER) AS lag,
       CASE WHEN den.den > 1e-12 THEN COALESCE(num.num, 0) / den.den END AS r,
       1.96 / sqrt(den.n) AS band
FROM den CROSS JOIN lags
LEFT JOIN num ON num.PULocationID = den.PULocationID AND num.lag = lags.lag"""

_RESID = f"""WITH {SERIES_CTE}, {_LOGDIFF},
e AS (SELECT PULocationID, day, ln(count) - ln(prev) AS e FROM ld WHERE count > 0 AND prev > 0)"""

DURBIN_WATSON_TEST_SQL = _RESID + f""",
dd AS (SELECT PULocationID, e, e - lag(e) {_W} AS d FROM e)
SELECT PULocationID, CAST(count(*) AS INTEGER) AS n,
       CASE WHEN sum(e * e) > 0 THEN COALESCE(sum(d * d), 0) / sum(e * e) END AS statistic
FROM dd GROUP BY PULocationID HAVING count(*) >= 2"""

JARQUE_BERA_TEST_SQL = _RESID + """,
m AS (SELECT PULocationID, e - avg(e) OVER (PARTITION BY PULocationID) AS d FROM e),
g AS (SELECT PULocationID, count(*) AS n, avg(d ^ 2) AS m2, avg(d ^ 3) AS m3, avg(d ^ 4) AS m4
      FROM m GROUP BY PULocationID),
k AS (SELECT PULocationID, n,
             CASE WHEN m2 > 1e-300 THEN m3 / pow(m2, 1.5) END AS s,
             CASE WHEN m2 > 1e-300 THEN m4 / (m2 * m2) END AS k FROM g WHERE n >= 3)
SELECT PULocationID, CAST(n AS INTEGER) AS n, n / 6.0 * (s * s + (k - 3) ^ 2 / 4) AS statistic,
       exp(-(n / 6.0 * (s * s + (k - 3) ^ 2 / 4)) / 2) AS p_value, s AS skewness, k AS kurtosis
FROM k"""
