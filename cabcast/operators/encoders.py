"""Fitted feature transformers: category encoders, standard and min-max scalers.

Fitting is a distributed aggregate whose result is small and bounded (at most
``max_categories`` values per column, two numbers per scaled column), so it is
collected and applied as plain column expressions.  Per-key statistics (one row
per series) stay a DataFrame and are joined back instead.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.operators.prepare import bounded_broadcast


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def distinct_counts(df: DataFrame, columns: Sequence[str], exact_below: int = 100,
                    rsd: float = 0.03) -> dict[str, tuple[int, bool]]:
    """Distinct non-null count per column: ``{column: (count, exact)}``.

    One HyperLogLog pass screens every column; columns estimated at or below
    ``exact_below`` are then counted exactly from their (few) distinct values.
    """
    if not columns:
        return {}
    approx = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns]).first()
    small = [c for c in columns if approx[c] <= exact_below]
    out = {c: (int(approx[c]), False) for c in columns}
    if small:
        exact = (values_long(df, small).groupBy("column").agg(F.count_distinct("value").alias("n"))
                 .collect())
        exact_map = {r["column"]: int(r["n"]) for r in exact}
        for c in small:
            out[c] = (exact_map.get(c, 0), True)
    return out


def values_long(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(extra..., column, value) rows for the non-null values of text ``columns``."""
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
               for c in columns]
    return (df.select(*extra, F.inline(F.array(*structs)))
            .where(F.col("value").isNotNull()))


@dataclass
class CategoryEncoders:
    """Column selection plus ordinal and one-hot vocabularies.

    ``dropped`` are columns removed before encoding; ``vocabulary`` maps each
    categorical column to its values in ordinal order (order of first
    appearance, ties by value).
    """

    dropped: list[str] = field(default_factory=list)
    vocabulary: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, exclude: Sequence[str], order_col: str,
            max_categories: int = 15) -> "CategoryEncoders":
        candidates = [c for c in _text_columns(train) if c not in set(exclude)]
        counts = distinct_counts(train, candidates, exact_below=max(100, 4 * max_categories), rsd=0.03)
        categorical = [c for c in candidates
                       if counts[c][1] and counts[c][0] <= max_categories]
        vocab: dict[str, list[str]] = {c: [] for c in categorical}
        if categorical:
            rows = (values_long(train, categorical, extra=[order_col])
                    .groupBy("column", "value").agg(F.min(order_col).alias("first_seen"))
                    .collect())
            by_col: dict[str, list] = {}
            for r in rows:
                by_col.setdefault(r["column"], []).append(
                    (r["first_seen"] is None, r["first_seen"], r["value"]))
            for c, items in by_col.items():
                vocab[c] = [v for _, _, v in sorted(items, key=lambda t: (t[0], t[1] or 0, t[2]))]
        return cls(dropped=[c for c in exclude if c in train.columns], vocabulary=vocab)

    def table(self, spark: SparkSession) -> DataFrame:
        """The fitted vocabularies as rows (column, value, ordinal, indicator)."""
        rows = [(c, v, i, f"{c}_{v}") for c, vals in self.vocabulary.items()
                for i, v in enumerate(vals)]
        return spark.createDataFrame(
            rows, "column string, value string, ordinal int, indicator string")

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/vocabulary")
        meta = json.dumps({"dropped": self.dropped, "columns": list(self.vocabulary)})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode(
            "overwrite").json(f"{path}/selection")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEncoders":
        meta = json.loads(spark.read.json(f"{path}/selection").first()["meta"])
        vocab: dict[str, list[str]] = {c: [] for c in meta["columns"]}
        for r in spark.read.parquet(f"{path}/vocabulary").orderBy("column", "ordinal").collect():
            vocab[r["column"]].append(r["value"])
        return cls(dropped=meta["dropped"], vocabulary=vocab)

    def _base(self, df: DataFrame) -> list[str]:
        drop = set(self.dropped) | set(self.vocabulary)
        return [c for c in df.columns if c not in drop]

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column by ``{col}_{value}`` 0/1 columns at the end.

        NULL and values unseen in training give all zeros.
        """
        extra = [F.when(F.col(c) == F.lit(v), 1).otherwise(0).cast("int").alias(f"{c}_{v}")
                 for c, vals in self.vocabulary.items() for v in vals]
        return df.select(*self._base(df), *extra)

    def ordinal(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column by its ordinal code, moved to the end.

        NULL and values unseen in training give NULL.
        """
        extra = []
        for c, vals in self.vocabulary.items():
            expr = F.lit(None).cast("int")
            if vals:
                expr = F.when(F.col(c) == F.lit(vals[0]), 0)
                for i, v in enumerate(vals[1:], start=1):
                    expr = expr.when(F.col(c) == F.lit(v), i)
            extra.append(expr.cast("int").alias(c))
        return df.select(*self._base(df), *extra)


@dataclass
class StandardScaler:
    """``(x - mean) / std`` with the population deviation; a constant column uses 1."""

    stats: dict[str, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "StandardScaler":
        aggs = []
        for c in columns:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                     F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
        row = train.agg(*aggs).first()
        stats = {}
        for c in columns:
            m, s = row[f"m_{c}"], row[f"s_{c}"]
            stats[c] = (float(m) if m is not None else 0.0,
                        float(s) if s not in (None, 0.0) else 1.0)
        return cls(stats)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: ((F.col(c).cast("double") - F.lit(m)) / F.lit(s))
                               for c, (m, s) in self.stats.items()})

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.col(c) * F.lit(s) + F.lit(m)
                               for c, (m, s) in self.stats.items()})

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(c, m, s) for c, (m, s) in self.stats.items()]
        spark.createDataFrame(rows, "column string, mean double, std double").coalesce(1) \
            .write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StandardScaler":
        return cls({r["column"]: (r["mean"], r["std"]) for r in spark.read.parquet(path).collect()})


class MinMaxScaler:
    """Per-key ``(x - lo) / (hi - lo)`` fitted on training rows; divisor 1 when hi = lo.

    The fitted table has one row per key and is joined back, never collected.
    """

    def __init__(self, keys: Sequence[str], column: str, bounds: DataFrame):
        self.keys, self.column, self.bounds = list(keys), column, bounds

    @classmethod
    def fit(cls, train: DataFrame, keys: Sequence[str], column: str) -> "MinMaxScaler":
        bounds = train.groupBy(*keys).agg(F.min(column).cast("double").alias("lo"),
                                          F.max(column).cast("double").alias("hi"))
        return cls(keys, column, bounds)

    def _span(self) -> Column:
        return F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))

    def transform(self, df: DataFrame, output: str) -> DataFrame:
        out = df.join(bounded_broadcast(self.bounds, materialize=True), self.keys, "left")
        return out.withColumn(output, (F.col(self.column).cast("double") - F.col("lo")) / self._span()) \
            .drop("lo", "hi")

    def inverse(self, df: DataFrame, scaled: str, output: str) -> DataFrame:
        out = df.join(bounded_broadcast(self.bounds, materialize=True), self.keys, "left")
        return out.withColumn(output, F.col(scaled) * self._span() + F.col("lo")).drop("lo", "hi")

    def save(self, path: str) -> None:
        self.bounds.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, keys: Sequence[str], column: str) -> "MinMaxScaler":
        return cls(keys, column, spark.read.parquet(path))


def dummy_encode(df: DataFrame, groups: Mapping[str, tuple[str | Column, Sequence[object]]],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Fixed-vocabulary 0/1 indicators ``{prefix}_{value}``; NULL or unknown give zeros.

    ``groups`` maps a prefix to (source column or expression, vocabulary).
    """
    cols = [F.col(c) for c in keep]
    for prefix, (source, values) in groups.items():
        src = F.col(source) if isinstance(source, str) else source
        for v in values:
            cols.append(F.when(src == F.lit(v), 1).otherwise(0).cast("int").alias(f"{prefix}_{v}"))
    return df.select(*cols)
