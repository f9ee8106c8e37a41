"""Jobs that keep results between runs notice when their input was replaced."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cabcast.plans import demand_features
from cabcast.sources.stages import StageStore, write_stage
from cabcast.streaming.hourly_demand import hourly_counts, streaming_hourly_zone_demand

TABLES = ("weather", "zones")


def _trips_total(df) -> int:
    return df.agg(F.sum("n_rows")).first()[0]


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_counts_folder_tables_and_starts_anew_after_a_replacement(spark, sf0001, parts):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    data_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    trips.repartition(parts).write.parquet(f"{data_dir}/trips.parquet")
    expected = _trips_total(hourly_counts(trips))
    assert _trips_total(streaming_hourly_zone_demand(spark, data_dir)) == expected
    trips.repartition(1).write.mode("append").parquet(f"{data_dir}/trips.parquet")
    assert _trips_total(streaming_hourly_zone_demand(spark, data_dir)) == 2 * expected
    trips.limit(100).write.mode("overwrite").parquet(f"{data_dir}/trips.parquet")
    assert _trips_total(streaming_hourly_zone_demand(spark, data_dir)) == _trips_total(hourly_counts(trips.limit(100)))


def test_feature_table_follows_a_replaced_input(spark, sf0001):
    data_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        shutil.copy(f"{sf0001}/{name}.parquet", data_dir)
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    total = lambda df: df.agg(F.sum("qty_travels")).first()[0]
    trips.where("VendorID = 1").write.parquet(f"{data_dir}/trips.parquet")
    few = total(demand_features.demand_feature_table(spark, data_dir))
    trips.write.mode("overwrite").parquet(f"{data_dir}/trips.parquet")
    assert total(demand_features.demand_feature_table(spark, data_dir)) > few
    assert total(demand_features.demand_feature_table(spark, data_dir)) == total(
        demand_features.lag_feature_table(spark, data_dir))


def test_stopped_run_leaves_nothing_that_vouches_for_its_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    StageStore(spark, root, "first").stage("rows", lambda: spark.range(3))

    def stops():
        write_stage(spark.range(100), f"{root}/rows")
        raise RuntimeError("stopped between table and marker")

    with pytest.raises(RuntimeError):
        StageStore(spark, root, "second").stage("rows", stops)
    assert StageStore(spark, root, "first").stage("rows", lambda: spark.range(3)).count() == 3


def test_empty_partitioned_stage_reads_back(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/empty"
    empty = spark.createDataFrame([], "split string, n int")
    assert write_stage(empty, path, ["split"]).columns == ["split", "n"]
