"""Boosting against trees worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from cabcast.operators.models import bins_for


@pytest.fixture(scope="module")
def steps(spark):
    rows = [(x, y) for x, level in ((0.0, 1.0), (1.0, 3.0), (2.0, 9.0), (3.0, 11.0)) for y in (level - 1, level + 1)]
    return spark.createDataFrame([*rows, (0.0, None)], "x double, y double")


def _predictions(model, df):
    return {r["x"]: r["prediction"] for r in model.transform(df).collect()}


def test_thresholds_follow_the_number_of_values(spark):
    df = spark.range(300).selectExpr("id as zone", "id % 2 as flag")
    assert 300 < bins_for(df, ["zone", "flag"]) < 400
    assert bins_for(df, ["flag"]) == 32
