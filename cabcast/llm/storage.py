"""Tables that a job writes once and reads several times, in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.session import job_dir

#: A table is broadcast only when it was counted and has at most this many short rows.
BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared folder and read it back.

    Later reads start from those files, so work is neither repeated nor lost with an
    executor.  Every call uses its own folder; nothing written earlier is read.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name below the shared folder that no other run uses."""
    return job_dir(spark, name, uuid.uuid4().hex)


def small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``rows`` rows; a longer one is
    joined by a shuffle."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
