"""Daily trip-count series per pickup zone, their transforms and diagnostics.

The series: for every non-null pickup zone in trips and every day of the study
span, the number of trips with a non-null vendor picked up that day (0 when
none).  The residual series used by the diagnostics is its day-over-day log
difference, days with a zero count left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.operators import diagnostics as diag
from cabcast.operators import series as ser
from cabcast.operators.encoders import MinMaxScaler
from cabcast.operators.splits import split_by_fraction, trim_series as trim
from cabcast.session import job_dir
from cabcast.sources.tables import read_table

PICKUP = "tpep_pickup_datetime"
ZONE = "PULocationID"
KEYS = [ZONE]
# The daily study covers 1 January to 31 March 2024 (91 days).
DAILY_SPAN = ("2024-01-01", "2024-03-31")
NLAGS = 20


def zone_daily_series(trips: DataFrame, span: tuple[str, str] = DAILY_SPAN) -> DataFrame:
    """(PULocationID, day, count) on the full day axis of every zone."""
    return ser.daily_counts(trips, ZONE, PICKUP, "VendorID", *span)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_daily_series(read_table(spark, data_dir, "trips", [ZONE, PICKUP, "VendorID"]))


def residual_series(daily: DataFrame) -> DataFrame:
    """Day-over-day log differences per zone, days with a zero count left out."""
    return ser.log_difference(daily, KEYS, "day", "count", "e").select(ZONE, "day", "e")


def series_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-day and previous-week counts of each zone's daily series."""
    s = ser.shift(_series(spark, data_dir), KEYS, "day", "count", 1, "count_shift_1")
    return ser.shift(s, KEYS, "day", "count", 7, "count_shift_7")


def series_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and weekly differences of each zone's daily count."""
    s = ser.difference(_series(spark, data_dir), KEYS, "day", "count", 1, "diff_1")
    return ser.difference(s, KEYS, "day", "count", 7, "diff_7")


def log_difference_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change in the log of each zone's daily count."""
    return ser.log_difference(_series(spark, data_dir), KEYS, "day", "count", "log_diff")


def rolling_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-day mean and sample deviation of each zone's daily count."""
    return ser.rolling_mean_std(_series(spark, data_dir), KEYS, "day", "count", 20)


def ewma_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted moving average (span 20) of each zone's daily count."""
    return ser.ewma(_series(spark, data_dir), KEYS, "day", "count", 20.0, "ewma")


def cumulative_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each zone's daily count."""
    return ser.cumulative_sum(_series(spark, data_dir), KEYS, "day", "count", "running_total")


def invert_log_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts rebuilt from log differences and each zone's first count.

    Only zones whose counts are all positive, so every difference exists.
    """
    s = _series(spark, data_dir)
    wk = Window.partitionBy(*KEYS)
    s = s.withColumn("_min", F.min("count").over(wk)).where(F.col("_min") > 0).drop("_min")
    diffs = ser.log_difference(s, KEYS, "day", "count", "log_diff").select(ZONE, "day", "log_diff")
    first = s.withColumn("first_count", F.first("count").over(
        Window.partitionBy(*KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
    built = first.join(diffs, [ZONE, "day"], "left")
    return ser.invert_log_difference(built, KEYS, "day", "log_diff", "first_count", "rebuilt") \
        .select(ZONE, "day", "count", "rebuilt")


def lookback_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's count with the previous day's count as a one-step history."""
    out = ser.lookback_samples(_series(spark, data_dir), KEYS, "day", "count", 1)
    return out.select(ZONE, "day", "history", "target")


def trim_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's daily counts without its first 31 days."""
    return trim(_series(spark, data_dir), KEYS, "day", head=31)


def split_series_by_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 90/10 holdout of each zone's daily counts."""
    return split_by_fraction(_series(spark, data_dir), KEYS, "day", 0.9)


def minmax_scale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts scaled to [0, 1] per zone with training-day bounds; bounds saved."""
    s = split_by_fraction(_series(spark, data_dir), KEYS, "day", 0.9)
    scaler = MinMaxScaler.fit(s.where(F.col("split") == "train"), KEYS, "count")
    scaler.save(job_dir(spark, "minmax_scale_series", "bounds"))
    return scaler.transform(s, "scaled").select(ZONE, "day", "split", "count", "scaled")


def acf_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation at lags 1-20 of each zone's daily count, with the 95% band."""
    return diag.acf_with_band(_series(spark, data_dir), KEYS, "day", "count", NLAGS)


def pacf_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation at lags 1-20 of each zone's daily count (Yule-Walker)."""
    return diag.partial_autocorrelation(_series(spark, data_dir), KEYS, "day", "count", NLAGS)


def _residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_series(_series(spark, data_dir))


def adf_test_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF test with constant and trend on each zone's log-differenced daily demand."""
    return diag.adf_by_series(_residuals(spark, data_dir), KEYS, "day", "e", min_n=20)


def variance_break_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual variance of the last third against the first third, per zone."""
    return diag.variance_break(_residuals(spark, data_dir), KEYS, "day", "e")


def jarque_bera_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jarque-Bera normality test of each zone's residual series."""
    return diag.jarque_bera(_residuals(spark, data_dir), KEYS, "e")


def ljung_box_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ljung-Box test for remaining autocorrelation in each zone's residual series."""
    return diag.ljung_box(_residuals(spark, data_dir), KEYS, "day", "e", 10)


def durbin_watson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durbin-Watson statistic of each zone's residual series."""
    return diag.durbin_watson(_residuals(spark, data_dir), KEYS, "day", "e")


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal quantile-quantile points of each zone's standardised residuals."""
    return diag.normal_qq(_residuals(spark, data_dir), KEYS, "e")
