"""Stage tables are overwritten, and a rerun resumes from finished stages."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cabcast.sources.stages import OPEN_FILES_CONF, StageStore, write_stage


def test_resume_reuses_finished_stages_and_rebuilds_changed_ones(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls = []

    def build(tag):
        calls.append(tag)
        return spark.range(5).withColumn("tag", F.lit(tag))

    first = StageStore(spark, root, signature="inputs-a")
    first.stage("one", lambda: build("a"), params={"p": 1})
    second = StageStore(spark, root, signature="inputs-a")
    out = second.stage("one", lambda: build("b"), params={"p": 1})
    assert calls == ["a"] and second.reused == ["one"]
    assert {r.tag for r in out.collect()} == {"a"}
    third = StageStore(spark, root, signature="inputs-b")
    out = third.stage("one", lambda: build("c"), params={"p": 1})
    assert calls == ["a", "c"] and {r.tag for r in out.collect()} == {"c"}
    assert out.count() == 5


def test_partitioned_tables_are_written_without_sorting(spark, monkeypatch):
    before, during = spark.conf.get(OPEN_FILES_CONF), []
    parquet = DataFrameWriter.parquet

    def watched(self, *args, **options):
        during.append(int(spark.conf.get(OPEN_FILES_CONF)))
        return parquet(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    # More values than files that may stay open: the rest is written too.
    rows = spark.range(200, numPartitions=2).withColumn("part", (F.col("id") % 20).cast("int"))
    out = write_stage(rows, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table", partition_by=["part"])
    assert sorted(map(tuple, out.collect())) == [(i, i % 20) for i in range(200)]
    # Spark sorts a task's rows by partition unless several files may be open at once.
    assert during[0] > 0 and spark.conf.get(OPEN_FILES_CONF) == before
