"""Trip records checked before use, and the balance of vehicles that they leave in each zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.functions.calendar import hour_bucket
from cabcast.operators.prepare import bounded_broadcast, ntz
from cabcast.session import job_dir
from cabcast.sources.stages import write_stage
from cabcast.sources.tables import read_table

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
SPAN = ("2024-01-01", "2024-04-01")


def mark_repeats(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether a row equals another one in every column, one row of each group spared.

    NULL equals NULL and NaN equals NaN.  Only hashes of all rows are shuffled; the rows themselves
    only where a hash occurs more than once.
    """
    # Adding 0.0 turns -0.0 into 0.0, which it equals.
    same = [F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in df.schema.fields]
    hashed = df.withColumn("_hash", F.xxhash64(*same))
    often = bounded_broadcast(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), materialize=True)
    first = F.row_number().over(Window.partitionBy("_hash", *same).orderBy(F.lit(0))) == 1
    single = hashed.join(often, "_hash", "left_anti").withColumn(name, F.lit(False))
    return single.unionByName(hashed.join(often, "_hash", "left_semi").withColumn(name, ~first)).drop("_hash")


def trip_faults(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``trips`` with ``faults``: the names of a row's faults, joined by commas; empty if it has none."""
    ids = bounded_broadcast(zones.select(F.col("LocationID").alias("_zone")).where("_zone is not null").distinct())
    rows = mark_repeats(trips, "_repeat")
    for role in ("PU", "DO"):
        rows = rows.join(ids.withColumnRenamed("_zone", f"_{role}"), F.col(f"{role}LocationID") == F.col(f"_{role}"), "left")
    faults = {
        "repeat": F.col("_repeat"),
        "no_vendor": F.col("VendorID").isNull(),
        "no_pickup": F.col(PICKUP).isNull(),
        "out_of_span": (F.col(PICKUP) < ntz(SPAN[0])) | (F.col(PICKUP) >= ntz(SPAN[1])),
        "reversed": F.col(DROPOFF) < F.col(PICKUP),
        "unknown_zone": F.col("_PU").isNull() | F.col("_DO").isNull(),
    }
    return rows.select(*trips.columns, F.concat_ws(",", *[F.when(found, name) for name, found in faults.items()]).alias("faults"))


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its faults.  Usable trips and faulty ones are written apart, in one pass, to the
    folders ``usable=true`` and ``usable=false``; the number of rows per fault is written beside."""
    checked = trip_faults(read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones"))
    written = write_stage(checked.withColumn("usable", F.col("faults") == ""), job_dir(spark, "quarantine_trips", "trips"),
                          partition_by=["usable"])
    report = (written.where(~F.col("usable")).select(F.explode(F.split("faults", ",")).alias("fault"))
              .groupBy("fault").agg(F.count("*").alias("n_rows")))
    write_stage(report, job_dir(spark, "quarantine_trips", "report"))
    return written.drop("usable")


def zone_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that leave and reach each zone per hour, and what has piled up there since the start."""
    trips = read_table(spark, data_dir, "trips", ["VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID"])
    ends = trips.where("VendorID is not null").select(F.inline(F.array(
        F.struct(F.col("PULocationID").alias("LocationID"), F.col(PICKUP).alias("at"), F.lit(1).alias("leaves")),
        F.struct(F.col("DOLocationID").alias("LocationID"), F.col(DROPOFF).alias("at"), F.lit(0).alias("leaves")))))
    hourly = (ends.where(F.col("at") >= ntz(SPAN[0])).groupBy("LocationID", hour_bucket("at").alias("hour"))
              .agg(F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals")))
    so_far = Window.partitionBy("LocationID").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("arrivals") - F.col("departures")
    return hourly.withColumn("net", net).withColumn("balance", F.sum("net").over(so_far))
