"""The streaming hourly counts equal batch counts, with late files and a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cabcast.streaming.hourly_demand import hourly_counts, run_hourly_demand_stream


def test_stream_with_late_files_and_restart_equals_batch(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ordered = trips.withColumn("_k", F.pmod(F.xxhash64(*trips.columns), F.lit(3)))
    # The last file holds December rows that arrive after January hours were emitted.
    parts = [ordered.where((F.col("_k") == k) & ~(F.month("tpep_pickup_datetime") == 12))
             for k in range(3)]
    parts.append(ordered.where(F.month("tpep_pickup_datetime") == 12))
    for i, part in enumerate(parts):
        part.drop("_k").coalesce(1).write.parquet(os.path.join(src, f"batch{i}"))
    expected = hourly_counts(trips).orderBy("window_start", "PULocationID").collect()
    run_hourly_demand_stream(spark, os.path.join(src, "*"), root)
    again = run_hourly_demand_stream(spark, os.path.join(src, "*"), root)
    got = again.drop("window_end").orderBy("window_start", "PULocationID").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
