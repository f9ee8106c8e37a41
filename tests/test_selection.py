"""Exact quantiles and weighted means over values that spread over many tasks.

The generated series are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cabcast.operators.aggregates import box_plot_stats, exact_quantiles, value_tally
from cabcast.operators.series import ewma


@pytest.fixture
def long(spark):
    rng = np.random.default_rng(8)
    rows = [("wide", float(v)) for v in rng.normal(size=3000)] + [("few", float(v)) for v in rng.integers(0, 5, 400)]
    rows += [("one", 7.0), ("void", None), (None, 1.0), (None, 2.0)]
    return spark.createDataFrame(rows, "k string, value double")


def test_quantiles_equal_numpy(long):
    probs = {"p1": 0.01, "q1": 0.25, "median": 0.5, "p99": 0.99}
    tally = value_tally(long.repartition(13), ["k"])
    found = {r["k"]: r for r in exact_quantiles(tally, ["k"], probs).collect()}
    given = long.toPandas().dropna(subset=["value"])
    assert set(found) == {"wide", "few", "one", None}
    for key, row in found.items():
        values = given.loc[given["k"].isna() if key is None else given["k"] == key, "value"].to_numpy()
        assert row["n"] == len(values) and (row["minimum"], row["maximum"]) == (values.min(), values.max())
        for name, p in probs.items():
            assert row[name] == pytest.approx(np.quantile(values, p), abs=1e-12)


def test_a_key_with_many_values_spreads_over_tasks(spark, long):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tally = value_tally(long.where("k = 'wide'"), ["k"])
        sizes = [r["count"] for r in tally.selectExpr("spark_partition_id() as p").groupBy("p").count().collect()]
        assert len(sizes) > 3 and max(sizes) < 3000 / 2
        assert tally.selectExpr("max(below + n) as last").first()["last"] == 3000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_whiskers_and_outliers_equal_pandas(long):
    for row in box_plot_stats(long.where("k is not null"), ["k"]).collect():
        values = np.array([r["value"] for r in long.where(f"k = '{row['k']}'").collect()])
        q1, q3 = np.quantile(values, [0.25, 0.75])
        inside = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
        assert (row["low_whisker"], row["high_whisker"]) == (inside.min(), inside.max())
        assert row["n_outliers"] == len(values) - len(inside)


@pytest.mark.parametrize("block", [3, 10_000])
def test_weighted_mean_remembers_all_earlier_blocks(spark, block):
    rng = np.random.default_rng(1)
    # The first value is so large that it still counts after hundreds of rows.
    series = {"a": [1e20, *rng.uniform(size=400).tolist()], "b": [None, 2.0, None, 4.0], "c": [5.0]}
    df = spark.createDataFrame([(k, t, v) for k, vs in series.items() for t, v in enumerate(vs)], "k string, t int, x double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(block))
    try:
        found = ewma(df, ["k"], "t", "x", 20.0).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for key, values in series.items():
        expected = pd.Series(values, dtype=float).ewm(span=20, adjust=True, ignore_na=True).mean()
        got = found[found["k"] == key].sort_values("t")["ewma"]
        assert np.allclose(got, expected, rtol=1e-9, equal_nan=True)
