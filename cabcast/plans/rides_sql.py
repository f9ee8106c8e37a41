"""Reference SQL (DuckDB dialect) for the ride preparation jobs, for checking them in tests."""

from __future__ import annotations

_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
       "[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def ts(col: str) -> str:
    return _TS.format(c=col)


PARSE_RIDE_TIMES_SQL = f"""
WITH p AS (SELECT *, {ts('pickup_datetime')} AS pickup_ts, {ts('dropoff_datetime')} AS dropoff_ts
           FROM rides)
SELECT id, pickup_ts, dropoff_ts, CAST(pickup_ts AS DATE) AS date,
       CAST(hour(pickup_ts) AS INTEGER) AS Hour, CAST(isodow(pickup_ts) - 1 AS INTEGER) AS dayofweek,
       CAST(month(pickup_ts) AS INTEGER) AS Month, CAST(dayofyear(pickup_ts) AS INTEGER) AS dayofyear,
       trip_duration, ln(1 + trip_duration) AS log_trip_duration
FROM p"""

_CUTS = """
cuts AS (SELECT avg(ln(1 + trip_duration)) AS m, stddev_pop(ln(1 + trip_duration)) AS s FROM rides)"""


def bins(x: str) -> str:
    return (f"CAST(CASE WHEN {x} IS NULL THEN NULL WHEN {x} < m - 2 * s THEN 0 "
            f"WHEN {x} < m - s THEN 1 WHEN {x} < m THEN 2 WHEN {x} < m + s THEN 3 "
            f"WHEN {x} < m + 2 * s THEN 4 ELSE 5 END AS INTEGER)")


RIDE_DURATION_CLASSES_SQL = f"""WITH {_CUTS}
SELECT id, ln(1 + trip_duration) AS log_trip_duration, {bins('ln(1 + trip_duration)')} AS duration_bin
FROM rides, cuts"""

_IND = ([("vi", "vendor_id", [1, 2]), ("pc", "passenger_count", list(range(10))),
         ("sf", "store_and_fwd_flag", ["'N'", "'Y'"]), ("m", "month(pu)", list(range(1, 7))),
         ("h", "hour(pu)", list(range(24))), ("dow", "(isodow(pu) - 1)", list(range(7)))])

DUMMY_ENCODE_RIDES_SQL = "WITH r AS (SELECT *, " + ts("pickup_datetime") + " AS pu FROM rides)\nSELECT id, " + \
    ", ".join(f"CAST(CASE WHEN {src} = {v} THEN 1 ELSE 0 END AS INTEGER) AS {p}_{str(v).strip(chr(39))}"
              for p, src, vals in _IND for v in vals) + " FROM r"

STACK_ENDPOINTS_SQL = """
SELECT id, 'pickup' AS role, pickup_longitude AS longitude, pickup_latitude AS latitude FROM rides
UNION ALL
SELECT id, 'dropoff', dropoff_longitude, dropoff_latitude FROM rides"""

_HAV = ("2 * 6371 * asin(least(1.0, sqrt(pow(sin((radians(dropoff_latitude) - "
        "radians(pickup_latitude)) / 2), 2) + cos(radians(pickup_latitude)) * "
        "cos(radians(dropoff_latitude)) * pow(sin((radians(dropoff_longitude) - "
        "radians(pickup_longitude)) / 2), 2))))")

_SCORED = f"""WITH {_CUTS},
sc AS (
  SELECT {bins('ln(1 + trip_duration)')} AS actual, {bins(f'ln(1 + 120 + 180 * {_HAV})')} AS predicted
  FROM rides, cuts
  WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
    AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
)"""

CLASSIFICATION_ACCURACY_SQL = _SCORED + """
SELECT count(*) AS n, count_if(actual = predicted) AS n_correct,
       count(*) - count_if(actual = predicted) AS n_wrong,
       count_if(actual = predicted) / count(*) AS accuracy FROM sc"""

CONFUSION_MATRIX_SQL = _SCORED + """,
grid AS (SELECT CAST(a AS INTEGER) AS actual, CAST(p AS INTEGER) AS predicted
         FROM range(6) t1(a), range(6) t2(p))
SELECT g.actual, g.predicted, CAST(count(sc.actual) AS BIGINT) AS n
FROM grid g LEFT JOIN sc ON sc.actual = g.actual AND sc.predicted = g.predicted
GROUP BY g.actual, g.predicted"""

CLASSIFICATION_REPORT_SQL = _SCORED + """,
labels AS (SELECT CAST(l AS INTEGER) AS label FROM range(6) t(l)),
per AS (
  SELECT label, count_if(sc.actual = label AND sc.predicted = label) AS tp,
         count_if(sc.actual = label) AS support, count_if(sc.predicted = label) AS pred
  FROM labels, sc GROUP BY label
),
m AS (
  SELECT label, CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall, support FROM per
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0 END AS f1 FROM m)
SELECT CAST(label AS VARCHAR) AS label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
       CAST(sum(support) AS BIGINT) FROM f"""

RIDE_DURATION_HISTOGRAM_SQL = """
WITH v AS (SELECT ln(1 + trip_duration) AS x FROM rides WHERE trip_duration IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 25 AS w FROM v),
c AS (SELECT CASE WHEN w > 0 THEN least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 25) ELSE 1 END
             AS bin, count(*) AS n FROM v, b GROUP BY ALL),
axis AS (SELECT CAST(k AS INTEGER) AS bin FROM range(1, 26) t(k))
SELECT axis.bin, lo + (axis.bin - 1) * w AS lower, lo + axis.bin * w AS upper,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM axis CROSS JOIN b LEFT JOIN c ON c.bin = axis.bin"""

DAILY_RIDE_COUNTS_SQL = f"""
WITH r AS (SELECT CAST({ts('pickup_datetime')} AS DATE) AS day, id FROM rides)
SELECT day, CAST(dayofyear(day) AS INTEGER) AS day_of_year, count(id) AS count
FROM r WHERE day IS NOT NULL GROUP BY day"""
