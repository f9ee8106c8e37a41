"""Series models and reports: values follow from what the jobs write or from a plain recomputation."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcast.plans import demand_models, daily_series, profiling, time_series_models
from cabcast.session import job_dir


def test_arima_fits_cover_every_order_and_state_their_squares(spark, sf0001):
    found = time_series_models.arima_fit_by_series(spark, sf0001).toPandas()
    assert found["order"].nunique() == 3
    squares = ((found["value"] - found["fitted"]) ** 2).groupby([found["PULocationID"], found["order"]]).sum()
    stated = found.groupby(["PULocationID", "order"])["rss"].agg(["min", "max"])
    assert np.allclose(squares, stated["min"]) and np.allclose(squares, stated["max"])


def test_root_moduli_are_those_of_the_fitted_polynomials(spark, sf0001):
    found = time_series_models.arma_root_check(spark, sf0001).toPandas().set_index("series")
    fitted = time_series_models.sarima_fit_daily(spark, sf0001).toPandas()
    assert len(found) == fitted["series"].nunique()
    for series, terms in fitted.groupby("series"):
        b = dict(zip(terms["term"], terms["estimate"]))
        ar = [abs(r) for c, lag in ((b["ar.L1"], 1), (b["ar.S.L7"], 7)) for r in np.roots([-c, *[0] * (lag - 1), 1])]
        # Polynomials without lags have no roots at all.
        assert found.loc[series, "ar_min_modulus"] == pytest.approx(min(ar, default=np.inf), rel=1e-6)
        assert found.loc[series, "ar_outside_unit_circle"] == (min(ar, default=np.inf) > 1)


def test_qq_points_are_sorted_standard_values(spark, sf0001):
    found = daily_series.residual_qq_points(spark, sf0001).toPandas().sort_values(["PULocationID", "i"])
    for _, points in found.groupby("PULocationID"):
        assert points["i"].tolist() == list(range(1, len(points) + 1))
        assert points["sample"].is_monotonic_increasing and points["theoretical"].is_monotonic_increasing
        assert abs(points["sample"].mean()) < 1e-9 and points["sample"].std(ddof=0) == pytest.approx(1)
        assert np.allclose(points["theoretical"], -points["theoretical"].to_numpy()[::-1], atol=1e-6)


def test_distinct_counts_read_one_column_each(spark, sf0001):
    plan = profiling.infer_feature_types(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_results_report_has_box_plots_of_every_model(spark, sf0001, monkeypatch):
    monkeypatch.setattr(demand_models, "BOOSTING", replace(demand_models.BOOSTING, rounds=3))
    report = demand_models.demand_results_report(spark, sf0001).toPandas().set_index("model")
    assert set(report.index) == {"target", "tree", "boosting", "arima"}
    plots = spark.read.parquet(job_dir(spark, "demand_results_report", "box_plot"))
    kinds = {(r["model"], r["split"], r["series"]) for r in plots.collect()}
    assert kinds == {(m, s, v) for m in ("tree", "boosting", "arima") for s in ("train", "valid")
                     for v in ("actual", "prediction") if (m, s) != ("arima", "train")}
    errors = report.drop("target")
    assert (errors["mae_valid"] <= errors["rmse_valid"]).all() and plots.where(F.col("median").isNull()).isEmpty()
