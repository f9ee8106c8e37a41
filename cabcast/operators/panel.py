"""Panels of (keys, time bucket, measures): aggregation, targets, lags, densify, pivots.

Time offsets use range frames on an integer bucket index, so a missing bucket
yields the fill value instead of jumping to an older row (which ``lag`` would
do).  Windows are partitioned by the series keys of an aggregated panel, never
over raw fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.operators.prepare import bounded_broadcast, ntz

_AGGS = {
    "count": F.count, "sum": F.sum, "max": F.max, "min": F.min, "mean": F.avg,
}


def aggregate_panel(df: DataFrame, keys: Sequence[str | Column],
                    aggs: Mapping[str, Sequence[str]]) -> DataFrame:
    """Group by ``keys`` and aggregate, naming outputs ``{col}_{fn}``.

    NULL values are skipped; a sum over only NULLs is 0.  Spark plans this as a
    partial (map-side) and a final hash aggregate, so a hot key is combined
    before the shuffle.
    """
    exprs = []
    for col, fns in aggs.items():
        for fn in fns:
            expr = _AGGS[fn](F.col(col))
            if fn == "sum":
                expr = F.coalesce(expr, F.lit(0).cast(df.schema[col].dataType))
            exprs.append(expr.alias(f"{col}_{fn}"))
    return df.groupBy(*keys).agg(*exprs)


def next_period_target(panel: DataFrame, keys: Sequence[str], index: str, value: str,
                       target: str, horizon: int = 1, within: str | None = None) -> DataFrame:
    """``target`` is ``value`` of the same keys ``horizon`` buckets later, 0 if absent.

    With ``within`` (a column constant over time ranges, such as a split label)
    the later row counts only when it has the same ``within`` value.  The window
    is then partitioned by ``keys`` alone, so it shares its shuffle with lag
    windows on the same keys.
    """
    w = Window.partitionBy(*keys).orderBy(index).rangeBetween(horizon, horizon)
    later = F.max(value).over(w)
    if within is not None:
        later = F.when(F.max(within).over(w) == F.col(within), later)
    return panel.withColumn(target, F.coalesce(later, F.lit(0)).cast("long"))


def drop_last_bucket(panel: DataFrame, group: Sequence[str], index: str) -> DataFrame:
    """Drop rows at each group's latest bucket."""
    last = panel.groupBy(*group).agg(F.max(index).alias("_last"))
    return (panel.join(bounded_broadcast(last, materialize=True), list(group), "left")
            .where(F.col(index) < F.col("_last")).drop("_last"))


def next_row_target(panel: DataFrame, group: str, index: str, key: str, value: str,
                    target: str) -> DataFrame:
    """``target`` is ``value`` of the next row in (index, key) order within ``group``.

    Computed as ``lead`` inside each bucket plus a one-row-per-bucket hand-over
    table (the first key's value of the next bucket), so no window spans a whole
    group.  The group's last row is dropped.
    """
    in_bucket = Window.partitionBy(group, index).orderBy(key)
    buckets = panel.groupBy(group, index).agg(F.min_by(value, key).alias("_first"))
    nxt = Window.partitionBy(group).orderBy(index)
    handover = buckets.select(group, index, F.lead("_first").over(nxt).alias("_next_first"))
    out = (panel.withColumn("_lead", F.lead(value).over(in_bucket))
           .join(bounded_broadcast(handover, materialize=True), [group, index], "left")
           .withColumn(target, F.coalesce(F.col("_lead"), F.col("_next_first")).cast("long")))
    return out.where(F.col(target).isNotNull()).drop("_lead", "_next_first")


def lag_features(panel: DataFrame, keys: Sequence[str], index: str, values: Sequence[str],
                 offsets: Sequence[int] = (1, 2, 3), direction: str = "past",
                 fill: float = -1.0, name: str = "{col}_l{i}") -> DataFrame:
    """Values of the same keys ``i`` buckets earlier (or later), ``fill`` when absent.

    All offsets share one partitioning and ordering, so Spark evaluates them in
    one window operator after one shuffle.
    """
    if direction not in ("past", "future"):
        raise ValueError("direction must be 'past' or 'future'")
    base = Window.partitionBy(*keys).orderBy(index)
    exprs = {}
    for i in offsets:
        off = -i if direction == "past" else i
        w = base.rangeBetween(off, off)
        for col in values:
            exprs[name.format(col=col, i=i)] = F.coalesce(
                F.max(F.col(col).cast("double")).over(w), F.lit(float(fill)))
    return panel.withColumns(exprs)


def densify(panel: DataFrame, keys: Sequence[str], time_col: str, lo: str, hi: str,
            step: str, values: Mapping[str, object], key_source: DataFrame | None = None) -> DataFrame:
    """Every key on one gap-free axis from ``lo`` to ``hi`` (inclusive), gaps filled.

    The axis is generated per key with ``explode(sequence(...))`` on the distinct
    keys, then the panel is left-joined onto it.
    """
    source = key_source if key_source is not None else panel
    axis = (source.select(*keys).distinct()
            .select(*keys, F.explode(F.sequence(ntz(lo), ntz(hi), F.expr(f"INTERVAL {step}")))
                    .alias(time_col)))
    out = axis.join(panel, [*keys, time_col], "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def pivot_wide(df: DataFrame, ids: Sequence[str], key: str, value: str,
               key_values: Sequence[object], name: str = "{value}") -> DataFrame:
    """One column per listed key value; cells hold the stored value (NaN kept)."""
    wide = df.groupBy(*ids).pivot(key, list(key_values)).agg(F.max(value))
    return wide.withColumnsRenamed({str(v): name.format(value=v) for v in key_values})


def unpivot_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                 variable: str, value: str) -> DataFrame:
    """One row per (row, column) cell, NULL cells included."""
    return df.unpivot(list(ids), list(columns), variable, value)


def offset_join(panel: DataFrame, keys: Sequence[str], index: str, values: Sequence[str],
                offsets: Sequence[int] = (1, 2, 3), direction: str = "past",
                fill: float = -1.0, name: str = "{col}_l{i}") -> DataFrame:
    """The same columns as :func:`lag_features`, built by one left self-join per offset.

    Each offset joins the panel to itself on the keys and the shifted bucket.
    :func:`lag_features` gives identical results with a single shuffle and is
    preferred; this form suits callers that must join against another table's
    buckets.
    """
    sign = -1 if direction == "past" else 1
    out = panel
    for i in offsets:
        side = panel.select(*keys, (F.col(index) - F.lit(sign * i)).alias(index),
                            *[F.col(c).cast("double").alias(name.format(col=c, i=i)) for c in values])
        out = out.join(side, [*keys, index], "left")
    fills = {name.format(col=c, i=i): F.coalesce(F.col(name.format(col=c, i=i)), F.lit(float(fill)))
             for i in offsets for c in values}
    return out.withColumns(fills)


def restore_splits(split_keys: DataFrame, features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Give each split its own rows back after features were computed over all splits.

    ``split_keys`` holds the keys (and split label) of the rows to keep.
    """
    return split_keys.join(features, list(keys), "left")
