"""Hand-worked cases: targets and offsets, statistics, calendar keys and splits.

All input rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cabcast.functions.calendar import calendar_columns, hour_index
from cabcast.operators.aggregates import histogram
from cabcast.operators.encoders import CategoryEncoders, StandardScaler
from cabcast.operators.panel import lag_features, next_period_target, next_row_target
from cabcast.operators.splits import split_by_time


def _panel(spark):
    # hour, zone, n: zone 163 has no trips in hour 1.
    rows = [(0, 79, 3), (0, 163, 5), (1, 79, 4), (2, 79, 2), (2, 163, 7), (3, 79, 6), (3, 163, 1)]
    return spark.createDataFrame(rows, "h long, zone int, n long").withColumn("split", F.lit("train"))


def test_targets_and_offsets(spark):
    p = _panel(spark)
    default = next_period_target(p, ["split", "zone"], "h", "n", "target")
    default = {(r.h, r.zone): r.target for r in default.collect()}
    assert default[(0, 79)] == 4 and default[(0, 163)] == 0 and default[(1, 79)] == 2
    assert default[(2, 79)] == 6 and default[(2, 163)] == 1
    literal = next_row_target(p, "split", "h", "zone", "n", "target")
    literal = {(r.h, r.zone): r.target for r in literal.collect()}
    assert literal == {(0, 79): 5, (0, 163): 4, (1, 79): 2, (2, 79): 7, (2, 163): 6, (3, 79): 1}
    past = lag_features(p, ["zone"], "h", ["n"], (1,), "past")
    past = {(r.h, r.zone): r.n_l1 for r in past.collect()}
    assert past == {(0, 79): -1, (0, 163): -1, (1, 79): 3, (2, 79): 4, (2, 163): -1,
                    (3, 79): 2, (3, 163): 7}
    future = lag_features(p, ["zone"], "h", ["n"], (1,), "future")
    future = {(r.h, r.zone): r.n_l1 for r in future.collect()}
    assert future == {(0, 79): 4, (0, 163): -1, (1, 79): 2, (2, 79): 6, (2, 163): 1,
                      (3, 79): -1, (3, 163): -1}


def _series(spark, values):
    return spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(values)],
                                 "k int, t int, x double")


def test_histogram_puts_maximum_in_last_bin(spark):
    s = _series(spark, [0, 1, 2, 3, 4, 5])
    bins = histogram(s, "x", 5).orderBy("bin").collect()
    assert [b.n for b in bins] == [1, 1, 1, 1, 2]
    assert sum(b.n for b in bins) == 6


CALENDAR_CASES = [
    ("2024-01-01 00:00:00", 0, 0, "dawn", "20240101", "2024-01-01 00"),
    ("2024-01-07 05:59:59", 6, 5, "dawn", "20240107", "2024-01-07 05"),
    ("2024-01-08 06:00:00", 0, 6, "morning", "20240108", "2024-01-08 06"),
    ("2024-02-29 11:30:00", 3, 11, "morning", "20240229", "2024-02-29 11"),
    ("2024-02-29 12:00:00", 3, 12, "afternoon", "20240229", "2024-02-29 12"),
    ("2024-03-10 02:30:00", 6, 2, "dawn", "20240310", "2024-03-10 02"),
    ("2024-03-10 17:00:00", 6, 17, "afternoon", "20240310", "2024-03-10 17"),
    ("2024-03-10 18:00:00", 6, 18, "evening", "20240310", "2024-03-10 18"),
    ("2024-03-10 23:59:00", 6, 23, "evening", "20240310", "2024-03-10 23"),
    ("2008-12-31 23:00:00", 2, 23, "evening", "20081231", "2008-12-31 23"),
]


def test_calendar_columns_read_the_naive_clock(spark):
    rows = [(dt.datetime.fromisoformat(c[0]),) for c in CALENDAR_CASES] + [(None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz").withColumns(calendar_columns("ts"))
    got = {r.ts: r for r in df.collect()}
    for ts, dow, hour, period, day, hour_text in CALENDAR_CASES:
        r = got[dt.datetime.fromisoformat(ts)]
        assert (r.day_of_week, r.hour_of_day, r.period_of_day, r.year_month_day,
                r.year_month_day_hour) == (dow, hour, period, day, hour_text)
    assert all(v is None for k, v in got[None].asDict().items())


def test_hour_index_steps_one_per_clock_hour_across_the_clock_change(spark):
    rows = [(dt.datetime(2024, 3, 10, h, 0),) for h in range(5)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz").select(hour_index("ts").alias("i"))
    values = sorted(r.i for r in df.collect())
    assert [b - a for a, b in zip(values, values[1:])] == [1, 1, 1, 1]


def test_split_boundaries(spark):
    times = ["2023-12-31 23:59:59", "2024-01-01 00:00:00", "2024-01-31 23:59:59",
             "2024-02-01 00:00:00", "2024-02-08 00:00:00"]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(t),) for t in times] + [(None,)],
                               "ts timestamp_ntz")
    out = {r.ts.isoformat(sep=" "): r.split
           for r in split_by_time(df, "ts", "2024-01-01", "2024-02-01", "2024-02-08").collect()}
    assert out == {"2024-01-01 00:00:00": "train", "2024-01-31 23:59:59": "train",
                   "2024-02-01 00:00:00": "valid", "2024-02-08 00:00:00": "test"}


def test_category_threshold_and_unseen_values(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(hours=i), f"v{i % 15}", f"w{i % 16}") for i in range(64)]
    train = spark.createDataFrame(rows, "ts timestamp_ntz, fifteen string, sixteen string")
    enc = CategoryEncoders.fit(train, [], "ts", 15)
    assert list(enc.vocabulary) == ["fifteen"]
    assert enc.vocabulary["fifteen"][:3] == ["v0", "v1", "v2"]
    valid = spark.createDataFrame([(base, "unseen", "x"), (base, None, "y")],
                                  "ts timestamp_ntz, fifteen string, sixteen string")
    hot = enc.one_hot(valid).collect()
    assert all(sum(r[f"fifteen_v{i}"] for i in range(15)) == 0 for r in hot)
    assert all(r.fifteen is None for r in enc.ordinal(valid).collect())


def test_csv_ingest_round_trip_and_small_helpers(spark, tmp_path):
    from cabcast.functions.calendar import offset_keys
    from cabcast.functions.numeric import log_transform
    from cabcast.operators.prepare import apply_stages
    from cabcast.sources.tables import ingest_csv
    # A made-up two-row weather export with a blank in a column name.
    src = tmp_path / "weather.csv"
    src.write_text("Date;New Snow;Maximum\n1/2/2024;T;40\n02/02/2024;0.5;41\n")
    out = ingest_csv(spark, str(src), str(tmp_path / "stage"), sep=";")
    assert out.columns == ["Date", "New_Snow", "Maximum"] and out.count() == 2
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 0), 9.0)], "h timestamp_ntz, x double")
    keys = df.select(*[c.alias(n) for n, c in offset_keys("h", 2).items()]).first()
    assert keys.h_1 == dt.datetime(2024, 3, 10, 0, 0) and keys.h_2 == dt.datetime(2024, 3, 9, 23, 0)
    back = df.select(log_transform(log_transform("x"), inverse=True).alias("y")).first().y
    assert back == pytest.approx(9.0)
    staged = apply_stages(df, [lambda d: d.withColumn("y", F.col("x") * 2),
                               StandardScaler({"y": (18.0, 1.0)})])
    assert staged.first().y == pytest.approx(0.0)


def test_offset_join_equals_range_frame_lags(spark):
    from cabcast.operators.panel import offset_join, restore_splits
    p = _panel(spark)
    by_window = lag_features(p, ["zone"], "h", ["n"], (1, 2), "past")
    by_join = offset_join(p, ["zone"], "h", ["n"], (1, 2), "past")
    cols = ["h", "zone", "n_l1", "n_l2"]
    assert sorted(map(tuple, by_window.select(cols).collect())) == \
        sorted(map(tuple, by_join.select(cols).collect()))
    kept = restore_splits(p.where(F.col("h") < 2).select("h", "zone"), by_window, ["h", "zone"])
    assert kept.count() == 3
