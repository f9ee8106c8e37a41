"""Train / validation / test splits: by time, by fraction, seeded and stratified.

Seeded splits hash the seed with a row identity, so the assignment does not
depend on partitioning or reruns (Spark's ``rand`` does).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.operators.prepare import bounded_broadcast, ntz
from cabcast.operators.ranking import hash_bucket, kth_smallest_per_group

_UNIT = float(2 ** 53)


def split_by_time(df: DataFrame, ts: str, train_start: str, valid_start: str, test_start: str,
                  split_col: str = "split") -> DataFrame:
    """``train`` in [train, valid), ``valid`` in [valid, test), ``test`` from test on.

    Rows with a NULL time or one before ``train_start`` are dropped; the split
    column comes first.  The time filter is on the raw column, so it reaches
    the Parquet scan.
    """
    t = F.col(ts)
    split = (F.when(t < ntz(valid_start), F.lit("train"))
             .when(t < ntz(test_start), F.lit("valid"))
             .otherwise(F.lit("test")))
    return df.where(t >= ntz(train_start)).select(split.alias(split_col), *df.columns)


def split_by_fraction(df: DataFrame, keys: Sequence[str], order: str, fraction: float,
                      split_col: str = "split", extra: int = 0) -> DataFrame:
    """Chronological holdout per key: the first ``floor(fraction n) + extra`` rows train."""
    w = Window.partitionBy(*keys).orderBy(order)
    wn = Window.partitionBy(*keys)
    n_train = F.floor(F.count(F.lit(1)).over(wn) * F.lit(fraction)) + F.lit(extra)
    return df.withColumn(split_col, F.when(F.row_number().over(w) <= n_train, "train")
                         .otherwise("test"))


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A pseudo-random number in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def split_random(df: DataFrame, id_col: str, test_fraction: float = 0.2, seed: int = 42,
                 split_col: str = "split") -> DataFrame:
    """Each id is ``test`` with probability ``test_fraction``, from the seed and id alone."""
    return df.withColumn(split_col, F.when(unit_hash(seed, id_col) < test_fraction, "test")
                         .otherwise("train"))


def split_stratified(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = 42,
                     split_col: str = "split", columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``round(test_fraction c)`` (half up) distinct rows of each class are test.

    Distinct rows are identified by a seeded 64-bit hash of ``columns`` (all by
    default), which also orders them pseudo-randomly; exact repeats share it and
    so share a split.  The per-class cut-off hash is found by
    :func:`kth_smallest_per_group`, so no class is ranked in one task.
    """
    cols = list(columns or df.columns)
    hashed = df.withColumn("_row_hash", F.xxhash64(F.lit(seed), *cols))
    distinct = hashed.select(label, "_row_hash").distinct()
    k = (distinct.groupBy(label).agg(F.count("*").alias("_c"))
         .select(label, F.floor(F.col("_c") * F.lit(test_fraction) + F.lit(0.5)).cast("long").alias("k")))
    cuts = kth_smallest_per_group(distinct, label, "_row_hash", k)
    bucket = hash_bucket("_row_hash")
    is_test = (F.col("cut_bucket").isNotNull()
               & ((bucket < F.col("cut_bucket"))
                  | ((bucket == F.col("cut_bucket")) & (F.col("_row_hash") <= F.col("cut_value")))))
    out = hashed.join(bounded_broadcast(cuts, materialize=True), label, "left")
    return (out.withColumn(split_col, F.when(is_test, "test").otherwise("train"))
            .select(*df.columns, split_col))


def trim_series(df: DataFrame, keys: Sequence[str], order: str, head: int = 0,
                tail: int = 0) -> DataFrame:
    """Drop the first ``head`` and last ``tail`` rows of each key's series."""
    w = Window.partitionBy(*keys).orderBy(order)
    wd = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    out = df
    if head:
        out = out.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > head).drop("_rn")
    if tail:
        out = out.withColumn("_rd", F.row_number().over(wd)).where(F.col("_rd") > tail).drop("_rd")
    return out
