"""Hourly trip counts per pickup zone, maintained as trip files stream in.

Trip files arriving in a folder are read with Structured Streaming and counted
per (clock hour, pickup zone) with a stateful aggregation in ``update`` mode,
so an hour already emitted is emitted again, with its new totals, when late
rows for it arrive.  No watermark is set: late rows of any age are counted,
and the state holds one small row per (hour, zone) seen.

Each micro-batch of updated totals is written to its own ``batch_id=N``
folder, overwriting that folder if the batch is replayed after a failure; the
checkpoint records which files and batches are done.  Together this gives
exactly-once results across restarts.  The current table is the latest
written totals per key.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcast.functions.calendar import hour_bucket
from cabcast.session import fingerprint, job_dir
from cabcast.sources.stages import file_states, path_exists, read_text, write_text
from cabcast.sources.tables import TRIPS_SCHEMA, table_path

#: Trip files that one batch of the registered stream counts.
FILES_PER_BATCH = 1000

PICKUP = "tpep_pickup_datetime"
ZONE = "PULocationID"
KEYS = ["window_start", ZONE]


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Counts per (hour, zone) of rows with a pickup time and zone; works on streams too."""
    rows = trips.where(F.col(PICKUP).isNotNull() & F.col(ZONE).isNotNull())
    return rows.groupBy(hour_bucket(PICKUP).alias("window_start"), F.col(ZONE)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("VendorID").alias("n_trips"))


def start_hourly_demand_stream(spark: SparkSession, source_dir: str, output_dir: str,
                               checkpoint_dir: str, file_glob: str | None = None,
                               files_per_trigger: int = 1,
                               available_now: bool = True) -> StreamingQuery:
    """Start the stream over trip files in ``source_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(TRIPS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    counts = hourly_counts(reader.parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}"))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def current_hourly_demand(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest totals per (hour, zone) from the stream's written batches."""
    if not path_exists(spark, output_dir):
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, "
                                         "PULocationID int, n_rows bigint, n_trips bigint")
    written = spark.read.parquet(output_dir)
    latest = written.groupBy(*KEYS).agg(F.max_by(F.struct("n_rows", "n_trips"), "batch_id")
                                        .alias("_t"))
    return latest.select("window_start",
                         F.timestamp_add("HOUR", F.lit(1), "window_start").alias("window_end"),
                         ZONE, F.col("_t.n_rows").alias("n_rows"), F.col("_t.n_trips").alias("n_trips"))


def run_hourly_demand_stream(spark: SparkSession, source_dir: str, root: str,
                             file_glob: str | None = None, files_per_trigger: int = 1) -> DataFrame:
    """Process every trip file present (resuming from earlier progress) and return the totals."""
    query = start_hourly_demand_stream(spark, source_dir, f"{root}/output", f"{root}/checkpoint",
                                       file_glob, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_hourly_demand(spark, f"{root}/output")


def streaming_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trip counts per pickup zone maintained over the trips table as a stream.

    Files added since the last run continue it.  If a file that was counted has changed or is
    gone, its trips can't be taken back, so the stream starts anew.
    """
    base = job_dir(spark, "streaming_hourly_zone_demand", fingerprint(data_dir.rstrip("/")))
    path = table_path(data_dir, "trips")
    files = file_states(spark, path)
    progress = json.loads(read_text(spark, f"{base}/counted_files.json") or '{"start": 0, "files": {}}')
    if any(files.get(name) != state for name, state in progress["files"].items()):
        progress["start"] += 1
    write_text(spark, f"{base}/counted_files.json", json.dumps({"start": progress["start"], "files": files}))
    # The file source reads folders: a table in one file is picked out of its folder.
    folder, only = (data_dir, "trips.parquet") if len(files) == 1 and next(iter(files)).endswith("/trips.parquet") else (path, None)
    return run_hourly_demand_stream(spark, folder, f"{base}/start_{progress['start']}", only, FILES_PER_BATCH)
