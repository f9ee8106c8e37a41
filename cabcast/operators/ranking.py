"""Exact ranks over very large tables without a single-task window.

A window with no partition key sorts every row in one task.  These helpers
give the same exact answers with bounded per-task work: a range-partitioned
sort with per-partition offsets, and a two-level search for the k-th smallest
value of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.session import ensure_checkpoint_dir


def contiguous_row_index(df: DataFrame, order: Sequence[str], index_col: str = "row_index",
                         num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    The table is range-partitioned and sorted within partitions, checkpointed
    (so partitions stay fixed), then each partition numbers its rows from the
    count of all rows in earlier partitions.  Without ``num_partitions`` the
    partition count is left to adaptive execution, which sizes it to the data.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    ordered = ranged.sortWithinPartitions(*order).checkpoint()
    counts = dict(ordered.groupBy(F.spark_partition_id().alias("pid")).count()
                  .rdd.map(lambda r: (r["pid"], r["count"])).collect())
    offsets, total = {}, 0
    for pid in range(ordered.rdd.getNumPartitions()):
        offsets[pid] = total
        total += counts.get(pid, 0)
    schema = T.StructType(ordered.schema.fields + [T.StructField(index_col, T.LongType(), False)])

    def number(batches):
        start = offsets.get(TaskContext.get().partitionId(), 0)
        for pdf in batches:
            pdf[index_col] = pd.RangeIndex(start, start + len(pdf)).to_numpy(dtype="int64")
            start += len(pdf)
            yield pdf

    return ordered.mapInPandas(number, schema)


# Leading hash bits used to bucket values: 65,536 buckets keep the final exact
# ranking step to about 1/65,536 of a group.
BUCKET_BITS = 16


def hash_bucket(h: str, bits: int = BUCKET_BITS):
    """Top ``bits`` bits of a 64-bit hash, unsigned: buckets in unsigned hash order."""
    return F.shiftrightunsigned(F.col(h), 64 - bits).cast("int")


def kth_smallest_per_group(df: DataFrame, group: str, value: str, k: DataFrame,
                           bits: int = BUCKET_BITS) -> DataFrame:
    """Exact k-th smallest distinct 64-bit hash ``value`` per group (unsigned order).

    ``k`` holds ``(group, k)`` with 1-based ``k``; groups with ``k = 0`` get no
    row.  Level one counts values per (group, bucket of leading bits) and finds
    the bucket holding the k-th value; level two ranks only that bucket's rows.
    Returns ``(group, cut_bucket, cut_value)``.
    """
    vals = df.select(group, value).distinct().withColumn("_bucket", hash_bucket(value, bits))
    per_bucket = vals.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    located = (per_bucket.withColumn("_cum", F.sum("_n").over(w))
               .join(k.where(F.col("k") > 0), group)
               .where((F.col("_cum") >= F.col("k")) & (F.col("_cum") - F.col("_n") < F.col("k")))
               .select(group, F.col("_bucket").alias("cut_bucket"),
                       (F.col("k") - (F.col("_cum") - F.col("_n"))).alias("_k_in_bucket")))
    in_bucket = vals.join(F.broadcast(located), (vals[group] == located[group])
                          & (vals["_bucket"] == located["cut_bucket"])).drop(located[group])
    rank_w = Window.partitionBy(group).orderBy(value)
    return (in_bucket.withColumn("_rn", F.row_number().over(rank_w))
            .where(F.col("_rn") == F.col("_k_in_bucket"))
            .select(group, "cut_bucket", F.col(value).alias("cut_value")))
