"""Summary aggregates: profiles, quantiles, five-number summaries, histograms, counts.

Exact quantiles of raw measures come from :func:`value_tally`, a distributed
selection in which no task holds all values of a key.  Keys with few different
values, such as a zone's hourly counts, use Spark's ``percentile`` aggregate
(:func:`quantile_columns`), or ``percentile_approx`` with ``approx=True``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.operators.prepare import BROADCAST_ROW_LIMIT
from cabcast.session import ensure_checkpoint_dir

FLOATING = (T.FloatType, T.DoubleType)


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column: position, type, row count, present and missing counts.

    Missing means NULL, or NaN in floating columns.  One aggregate pass.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, FLOATING):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                        F.lit(type_name(f.dataType)).alias("type"),
                        F.col(f"_m{i}").alias("n_missing")) for i, f in enumerate(fields)]
    return (counts.select(F.col("_n").alias("n_rows"), F.inline(F.array(*structs)))
            .select(F.lit(table).alias("table"), "column", F.col("position").cast("int"),
                    "type", "n_rows", (F.col("n_rows") - F.col("n_missing")).alias("n_present"),
                    "n_missing"))


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                drop_missing: bool = True) -> DataFrame:
    """(keep..., column, value) rows of numeric columns as double, NULL/NaN dropped."""
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
               for c in columns]
    out = df.select(*keep, F.inline(F.array(*structs)))
    if drop_missing:
        out = out.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return out


def quantile_columns(value: str | Column, probs: Sequence[float], names: Sequence[str],
                     approx: bool = False, accuracy: int = 10000) -> tuple[Column, list[Column]]:
    """An aggregate of the quantiles as an array, and columns extracting each one."""
    v = F.col(value) if isinstance(value, str) else value
    if approx:
        agg = F.percentile_approx(v, list(probs), accuracy)
    else:
        agg = F.percentile(v, F.array(*[F.lit(float(p)) for p in probs]))
    return agg.alias("_q"), [F.col("_q")[i].alias(n) for i, n in enumerate(names)]


def value_tally(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """How often each value occurs per key, with the number of smaller values.

    Returns ``keys...``, ``value``, ``n``, ``below`` (rows of the key with smaller values) and
    ``total`` (rows of the key).  Values are counted before the shuffle and then dealt by range, so
    a key with very many different values spreads over tasks; where its values start in each range
    follows from the ranges' totals.  The table is stored, for callers that read it again.
    """
    ensure_checkpoint_dir(long.sparkSession)
    key = F.struct(*keys).alias("_key")
    counts = (long.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("_value"))
              .agg(F.count("*").alias("n")))
    dealt = (counts.repartitionByRange("_key", "_value").withColumn("_range", F.spark_partition_id())
             .checkpoint())
    in_order = Window.partitionBy("_key").orderBy("_range")
    ranges = (dealt.groupBy("_key", "_range").agg(F.sum("n").alias("_rows"))
              .withColumns({"_before": F.sum("_rows").over(in_order) - F.col("_rows"),
                            "total": F.sum("_rows").over(Window.partitionBy("_key"))}))
    # One column for both, or Spark would be content to bring all ranges of a key together.
    part = F.struct("_key", "_range").alias("_part")
    below = F.col("_before") + F.sum("n").over(Window.partitionBy("_part").orderBy("_value")) - F.col("n")
    return (dealt.withColumn("_part", part).join(ranges.select(part, "_before", "total"), "_part")
            .select("_key.*", F.col("_value").alias(value), "n", below.alias("below"), "total").checkpoint())


def exact_quantiles(tally: DataFrame, keys: Sequence[str], probs: Mapping[str, float],
                    value: str = "value") -> DataFrame:
    """``n``, minimum, maximum and the named quantiles per key of a :func:`value_tally`.

    A quantile ``p`` is interpolated between the values at the positions around ``p (n - 1)``,
    counted from 0.
    """
    aggs = {"n": F.max("total"), "minimum": F.min(value), "maximum": F.max(value)}
    for name, p in probs.items():
        position = F.lit(float(p)) * (F.col("total") - 1)
        for side, at in (("low", F.floor(position)), ("high", F.ceil(position))):
            aggs[f"_{name}_{side}"] = F.min(F.when(F.col("below") + F.col("n") > at, F.col(value).cast("double")))
    stats = tally.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggs.items()])

    def between(name: str, p: float) -> Column:
        position = F.lit(float(p)) * (F.col("n") - 1)
        low, high = F.col(f"_{name}_low"), F.col(f"_{name}_high")
        part = position - F.floor(position)
        return F.when(part == 0, low).otherwise((1 - part) * low + part * high).alias(name)

    return stats.select(*keys, "n", F.col("minimum").cast("double").alias("minimum"),
                        *[between(name, p) for name, p in probs.items()],
                        F.col("maximum").cast("double").alias("maximum"))


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def five_number_summary(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """n, minimum, quartiles (linear interpolation) and maximum per key."""
    return exact_quantiles(value_tally(long, keys, value), keys, QUARTILES, value)


def box_plot_stats(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Five-number summary plus 1.5-IQR whiskers and the number of outliers per key.

    A value lies outside the whiskers exactly when it lies outside the fences
    ``q1 - 1.5 iqr`` and ``q3 + 1.5 iqr``.  The input is read once; quartiles and
    whiskers both come from the stored tally of its values.
    """
    tally = value_tally(long, keys, value)
    stats = exact_quantiles(tally, keys, QUARTILES, value).checkpoint()
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select(*keys, (F.col("q1") - 1.5 * iqr).alias("_lo"),
                          (F.col("q3") + 1.5 * iqr).alias("_hi"))
    if stats.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        fences = F.broadcast(fences)
    v = F.col(value)
    whiskers = tally.join(fences, list(keys)).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).cast("double").alias("low_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).cast("double").alias("high_whisker"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("n"))).alias("n_outliers"))
    return stats.join(whiskers, list(keys), "left").select(
        *keys, "n", "minimum", "q1", "median", "q3", "maximum", "low_whisker", "high_whisker",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"))


def mean_std(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean with sample (n-1) and population (n) standard deviations per key."""
    v = F.col(value).cast("double")
    return df.groupBy(*keys).agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                                 F.stddev_samp(v).alias("std_sample"),
                                 F.stddev_pop(v).alias("std_population"))


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum, empty bins kept.

    Bin k covers [lo + (k-1)w, lo + kw); the maximum falls in the last bin.
    """
    v = F.col(value).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = vals.groupBy(b.alias("bin")).agg(F.count("*").alias("n"))
    axis = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (axis.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def value_text(c: str, dtype: T.DataType) -> Column:
    """Text of a value: whole floating numbers without a fraction, text as stored."""
    x = F.col(c)
    if isinstance(dtype, FLOATING):
        whole = (x == F.floor(x)) & (F.abs(x) < F.lit(9.0e15))
        return F.when(whole, x.cast("long").cast("string")).otherwise(x.cast("string"))
    return x.cast("string")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n) for every non-null value of each column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = [F.struct(F.lit(c).alias("column"), value_text(c, types[c]).alias("value"))
               for c in columns]
    return (df.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count("*").alias("n")))
