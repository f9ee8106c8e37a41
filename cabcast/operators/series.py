"""Per-series window operators: shifts, differences, rolling and weighted means.

Every operator takes the series keys and an order column and partitions by the
keys, so rows never mix across series.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.operators.prepare import ntz
from cabcast.session import ensure_checkpoint_dir


def _w(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def shift(df: DataFrame, keys: Sequence[str], order: str, col: str, n: int, name: str) -> DataFrame:
    """Value ``n`` rows earlier in the same series (NULL before the start)."""
    return df.withColumn(name, F.lag(col, n).over(_w(keys, order)))


def difference(df: DataFrame, keys: Sequence[str], order: str, col: str, n: int,
               name: str) -> DataFrame:
    return df.withColumn(name, F.col(col) - F.lag(col, n).over(_w(keys, order)))


def log_difference(df: DataFrame, keys: Sequence[str], order: str, col: str,
                   name: str = "log_diff") -> DataFrame:
    """``ln(x_t) - ln(x_{t-1})``; rows where it is undefined (first, or a zero) are dropped."""
    prev = F.lag(col, 1).over(_w(keys, order))
    out = df.withColumn("_prev", prev)
    ok = (F.col(col) > 0) & (F.col("_prev") > 0)
    return (out.where(ok).withColumn(name, F.log(F.col(col).cast("double"))
                                     - F.log(F.col("_prev").cast("double"))).drop("_prev"))


def rolling_mean_std(df: DataFrame, keys: Sequence[str], order: str, col: str, window: int,
                     mean_name: str = "rolling_mean", std_name: str = "rolling_std") -> DataFrame:
    """Trailing mean and sample deviation over ``window`` rows; NULL until the window is full."""
    w = _w(keys, order).rowsBetween(1 - window, 0)
    full = F.count(col).over(w) == window
    x = F.col(col).cast("double")
    return df.withColumns({mean_name: F.when(full, F.avg(x).over(w)),
                           std_name: F.when(full, F.stddev_samp(x).over(w))})


def ewma(df: DataFrame, keys: Sequence[str], order: str, col: str, span: float,
         name: str = "ewma") -> DataFrame:
    """Adjusted exponentially weighted mean over all rows so far, ``alpha = 2 / (span + 1)``.

    ``sum_j (1-alpha)^j x[t-j] / sum_j (1-alpha)^j``; NULL values are skipped, keys must not be
    NULL.  Series are sorted
    within partitions and read once in blocks: the mean and the weight of all earlier rows are
    handed from block to block, so a series may be longer than memory.
    """
    decay = 1.0 - 2.0 / (span + 1.0)
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.DoubleType())])

    def scan(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        series, mean, weight = None, 0.0, 0.0
        for block in blocks:
            means = np.full(len(block), np.nan)
            for key, rows in block.groupby(list(keys), sort=False, dropna=False).indices.items():
                if key != series:
                    series, mean, weight = key, 0.0, 0.0
                values = pd.Series(block[col].to_numpy(dtype=float, na_value=np.nan)[rows])
                fade = decay ** values.notna().cumsum().to_numpy()
                here = (1.0 - fade) / (1.0 - decay)
                local = values.ewm(alpha=1.0 - decay, adjust=True, ignore_na=True).mean().fillna(0.0).to_numpy()
                with np.errstate(invalid="ignore"):
                    means[rows] = (here * local + weight * fade * mean) / (here + weight * fade)
                weight = here[-1] + weight * fade[-1]
                mean = means[rows[-1]] if weight else 0.0
            yield block.assign(**{name: means})

    return df.repartition(*keys).sortWithinPartitions(*keys, order).mapInPandas(scan, schema)


def cumulative_sum(df: DataFrame, keys: Sequence[str], order: str, col: str,
                   name: str = "running_total") -> DataFrame:
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(col).over(w))


def invert_log_difference(df: DataFrame, keys: Sequence[str], order: str, diff: str,
                          first: str, name: str = "rebuilt") -> DataFrame:
    """Levels from log differences: ``exp(ln(first) + running sum of differences)``.

    ``first`` is a column holding each series' first level; the row with a NULL
    difference (the first) gets the first level itself.
    """
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.coalesce(F.col(diff), F.lit(0.0))).over(w)
    return df.withColumn(name, F.exp(F.log(F.col(first).cast("double")) + total))


def lookback_samples(df: DataFrame, keys: Sequence[str], order: str, col: str, look_back: int,
                     history: str = "history", target: str = "target") -> DataFrame:
    """Each row's previous ``look_back`` values (oldest first) as an array, plus its value."""
    w = _w(keys, order).rowsBetween(-look_back, -1)
    hist = F.collect_list(F.col(col).cast("double")).over(w)
    return (df.withColumn(history, hist).where(F.size(history) == look_back)
            .withColumn(target, F.col(col).cast("double")))


def daily_counts(df: DataFrame, key: str, ts: str, counted: str, start: str, end: str,
                 name: str = "count") -> DataFrame:
    """(key, day, count) for every non-null key of ``df`` and every day in [start, end].

    ``count`` counts rows with non-null ``counted`` on that day, 0 when none.  The rows are read
    once; their counts are stored, and the day axis is generated per key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    end_excl = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    day = F.when((F.col(ts) >= ntz(start)) & (F.col(ts) < end_excl), F.to_date(ts))
    counts = (df.where(F.col(key).isNotNull()).groupBy(key, day.alias("day"))
              .agg(F.count(counted).alias(name)).checkpoint())
    axis = counts.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    return axis.join(counts, [key, "day"], "left").fillna(0, [name])
