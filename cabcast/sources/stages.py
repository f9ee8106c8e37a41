"""Stage tables: overwrite-only Parquet outputs that later jobs read back.

Each stage is written with ``mode("overwrite")`` so a rerun replaces it, and is
read back from storage so the next stage starts from a short lineage.  A
:class:`StageStore` also records a fingerprint of the inputs and parameters
beside each finished stage, so a rerun after a stop resumes from the last
completed stage instead of recomputing everything.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabcast.session import fingerprint, job_dir

#: Files of a partitioned table that a task keeps open at once; with more partition values than that, it sorts the rest.
OPEN_FILES_CONF, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 8

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that owns it."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (overwriting) through the cluster file system."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file through the cluster file system; None if absent."""
    if not path_exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                compression: str = "zstd") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back.

    With few partition values per task, rows go straight to their partition's file: no task sorts
    its rows first.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        writer.parquet(path)
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)
    # The written schema also reads back a table without rows, which may have no files.
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    if partition_by:
        # Partition columns come back last; restore the written column order.
        out = out.select(*df.columns)
    return out


def file_states(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Size and modification time of every file at or below ``path``; empty if there is none."""
    fs, hpath = _fs(spark, path)
    states = {}
    if fs.exists(hpath):
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            states[str(status.getPath().toString())] = [int(status.getLen()), int(status.getModificationTime())]
    return states


def input_signature(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Digest of the tables' files (all tables of the folder if none is named) with their sizes
    and times: it changes when an input is replaced, also in place."""
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in tables] or [data_dir.rstrip("/")]
    return fingerprint(*[sorted(file_states(spark, p).items()) for p in paths])


def artefact_dir(spark: SparkSession, job: str, data_dir: str, *parts: str) -> str:
    """Folder of a fitted artefact that other jobs load, keyed by the input's files, so that a
    model fitted on one delivery is never applied to another's features."""
    return job_dir(spark, job, fingerprint(data_dir.rstrip("/"), input_signature(spark, data_dir)), *parts)


class StageStore:
    """Resumable, overwrite-only stage tables below one folder."""

    def __init__(self, spark: SparkSession, root: str, signature: object = None,
                 resume: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.signature = signature
        self.resume = resume
        self.completed: list[str] = []
        self.reused: list[str] = []
        self.seconds: dict[str, float] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _marker(self, name: str) -> str:
        return f"{self.root}/_done/{name}.json"

    def _key(self, name: str, params: object) -> str:
        return fingerprint(name, self.signature, params)

    def _stored(self, name: str) -> dict | None:
        text = read_text(self.spark, self._marker(name))
        return json.loads(text) if text else None

    def is_done(self, name: str, params: object = None) -> bool:
        if not path_exists(self.spark, self.path(name) + "/_SUCCESS"):
            return False
        stored = self._stored(name)
        return bool(stored) and stored["key"] == self._key(name, params)

    def stage(self, name: str, build: Callable[[], DataFrame],
              partition_by: Sequence[str] | None = None, params: object = None) -> DataFrame:
        """Return stage ``name``, building and writing it unless already done."""
        start = time.time()
        if self.resume and self.is_done(name, params):
            self.reused.append(name)
            schema = T.StructType.fromJson(self._stored(name)["schema"])
            return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())
        # Until the new table is complete, nothing may vouch for what lies there.
        write_text(self.spark, self._marker(name), "")
        df = build()
        out = write_stage(df, self.path(name), partition_by)
        write_text(self.spark, self._marker(name),
                   json.dumps({"key": self._key(name, params), "schema": df.schema.jsonValue()}))
        self.completed.append(name)
        self.seconds[name] = round(time.time() - start, 3)
        return out
