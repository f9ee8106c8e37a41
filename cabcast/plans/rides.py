"""Ride-level preparation for the duration studies and the daily ride series.

Parsing of the text times, log-duration classes, seeded and stratified splits,
fixed-vocabulary indicators, endpoint stacking, a distance-based stand-in class
prediction with its scores, the log-duration histogram and daily ride counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.calendar import parse_datetime_text, weekday0
from cabcast.functions.numeric import haversine_km, log1p_col, sigma_bins
from cabcast.operators.aggregates import histogram
from cabcast.operators.encoders import dummy_encode
from cabcast.operators.evaluate import accuracy, classification_report as report, confusion_matrix as confusion
from cabcast.operators.prepare import stack_points
from cabcast.operators.splits import split_random, split_stratified
from cabcast.sources.tables import read_table

COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
CLASSES = list(range(6))
SEED = 42
TEST_FRACTION = 0.2


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def parsed_rides(rides: DataFrame) -> DataFrame:
    """Rides with parsed times, calendar fields and the log duration."""
    pu = parse_datetime_text("pickup_datetime")
    return rides.withColumns({
        "pickup_ts": pu, "dropoff_ts": parse_datetime_text("dropoff_datetime"),
    }).withColumns({
        "date": F.to_date("pickup_ts"), "Hour": F.hour("pickup_ts").cast("int"),
        "dayofweek": weekday0("pickup_ts").cast("int"), "Month": F.month("pickup_ts").cast("int"),
        "dayofyear": F.dayofyear("pickup_ts").cast("int"),
        "log_trip_duration": log1p_col("trip_duration"),
    })


def parse_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed pickup and drop-off times with the calendar fields the studies use."""
    return parsed_rides(_rides(spark, data_dir)).select(
        "id", "pickup_ts", "dropoff_ts", "date", "Hour", "dayofweek", "Month", "dayofyear",
        "trip_duration", "log_trip_duration")


def duration_cuts(rides: DataFrame) -> tuple[float, float]:
    """Mean and population deviation of the log duration over all rows."""
    row = rides.agg(F.avg(log1p_col("trip_duration")).alias("m"),
                    F.stddev_pop(log1p_col("trip_duration")).alias("s")).first()
    return float(row["m"] or 0.0), float(row["s"] or 0.0)


def with_duration_classes(rides: DataFrame) -> DataFrame:
    m, s = duration_cuts(rides)
    x = log1p_col("trip_duration")
    return rides.withColumns({"log_trip_duration": x, "duration_bin": sigma_bins(x, m, s)})


def ride_duration_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's log duration and its class 0-5 cut at the mean and +-1, +-2 deviations."""
    return with_duration_classes(_rides(spark, data_dir)).select("id", "log_trip_duration",
                                                                 "duration_bin")


def split_rides_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split by id, independent of partitioning."""
    return split_random(_rides(spark, data_dir), "id", TEST_FRACTION, SEED).select("id", "split")


def stratified_rides(rides: DataFrame) -> DataFrame:
    classed = with_duration_classes(rides)
    return split_stratified(classed, "duration_bin", TEST_FRACTION, SEED, columns=rides.columns)


def split_rides_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split keeping each duration class's share; exactly round(0.2 c) test rows per class."""
    return stratified_rides(_rides(spark, data_dir)).select("id", "duration_bin", "split")


# Fixed vocabularies of the ride indicators: vendors 1-2, 0-9 passengers, the two
# store-and-forward flags, months 1-6, hours 0-23 and weekdays 0-6 (Monday 0).
INDICATOR_GROUPS = {
    "vi": ("vendor_id", [1, 2]),
    "pc": ("passenger_count", list(range(10))),
    "sf": ("store_and_fwd_flag", ["N", "Y"]),
    "m": ("Month", list(range(1, 7))),
    "h": ("Hour", list(range(24))),
    "dow": ("dayofweek", list(range(7))),
}
INDICATORS = [f"{p}_{v}" for p, (_, vals) in INDICATOR_GROUPS.items() for v in vals]


def ride_indicators(rides: DataFrame, keep: list[str]) -> DataFrame:
    return dummy_encode(parsed_rides(rides), INDICATOR_GROUPS, keep=keep)


def dummy_encode_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named 0/1 indicators of vendor, passengers, flag, month, hour and weekday."""
    return ride_indicators(_rides(spark, data_dir), ["id"])


def stack_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off coordinates of every ride as one point set."""
    return stack_points(_rides(spark, data_dir), "id", {
        "pickup": ("pickup_longitude", "pickup_latitude"),
        "dropoff": ("dropoff_longitude", "dropoff_latitude")})


def distance_class_predictions(rides: DataFrame) -> DataFrame:
    """Actual class and a stand-in prediction from distance: ln(1 + 120 + 180 km)."""
    m, s = duration_cuts(rides)
    x = log1p_col("trip_duration")
    km = haversine_km(*[F.col(c) for c in COORDS])
    guess = F.log(F.lit(1.0) + F.lit(120.0) + F.lit(180.0) * km)
    scored = rides.where(F.greatest(*[F.col(c).isNull() for c in COORDS]) == F.lit(False))
    return scored.select("id", sigma_bins(x, m, s).alias("actual"),
                         sigma_bins(guess, m, s).alias("predicted"))


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the distance-based class prediction."""
    return accuracy(distance_class_predictions(_rides(spark, data_dir)), "actual", "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per (actual, predicted) duration class, all 36 pairs."""
    return confusion(distance_class_predictions(_rides(spark, data_dir)), "actual", "predicted",
                     CLASSES)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class with macro and weighted averages."""
    cm = confusion(distance_class_predictions(_rides(spark, data_dir)), "actual", "predicted",
                   CLASSES)
    return report(cm)


def ride_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 equal-width bins of ln(1 + trip_duration)."""
    rides = _rides(spark, data_dir).select(log1p_col("trip_duration").alias("x"))
    return histogram(rides, "x", 25)


def daily_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per pickup date: the daily demand series of the time-series studies."""
    r = _rides(spark, data_dir).withColumn("day", F.to_date(parse_datetime_text("pickup_datetime")))
    return (r.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.count("id").alias("count"))
            .select("day", F.dayofyear("day").cast("int").alias("day_of_year"), "count"))
