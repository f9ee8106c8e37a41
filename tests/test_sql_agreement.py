"""Every job that has reference SQL agrees with it on the sample and odd tables."""

from __future__ import annotations

import pytest

from cabcast.plans import daily_series, demand_features, forecast_scoring, profiling, rides, trip_checks
from cabcast.plans import daily_series_sql, demand_features_sql, forecast_scoring_sql
from cabcast.plans import profiling_sql, rides_sql, trip_checks_sql
from oracle import compare

MODULES = [
    (demand_features, demand_features_sql),
    (profiling, profiling_sql),
    (forecast_scoring, forecast_scoring_sql),
    (daily_series, daily_series_sql),
    (rides, rides_sql),
    (trip_checks, trip_checks_sql),
]

CASES = [(job, sql, name.removesuffix("_SQL").lower())
         for job, sql in MODULES for name in dir(sql) if name.endswith("_SQL")]


@pytest.mark.parametrize("job,sql,name", CASES, ids=[c[2] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, name, which):
    data_dir = f"{data_root}/{which}"
    result = getattr(job, name)(spark, data_dir)
    problems = compare(result, getattr(sql, f"{name.upper()}_SQL"), data_dir)
    assert not problems, problems
