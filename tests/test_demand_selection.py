"""Feature selection, model search and longer horizons against plain recomputation.

Numbers built here are made up for the tests.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from cabcast.operators.models import load_model
from cabcast.operators.stepwise import forward_selection
from cabcast.plans import demand_selection, hours_ahead
from cabcast.plans.demand_features import PICKUP, ZONE, _panel_all_hours, build_lags
from cabcast.session import job_dir
from cabcast.sources.stages import artefact_dir
from cabcast.sources.tables import read_table


def _errors(train: np.ndarray, valid: np.ndarray, columns: list[int]) -> tuple[float, float]:
    """RMSE on both sets of least squares on ``columns``; the last column is the target."""
    def design(rows):
        return np.column_stack([np.ones(len(rows)), rows[:, columns]])
    beta = np.linalg.lstsq(design(train), train[:, -1], rcond=None)[0]
    return tuple(float(np.sqrt(np.mean((design(rows) @ beta - rows[:, -1]) ** 2))) for rows in (train, valid))


def _sums(rows: np.ndarray) -> np.ndarray:
    full = np.column_stack([np.ones(len(rows)), rows])
    return full.T @ full


@pytest.mark.parametrize("seed", range(5))
def test_forward_selection_equals_refitting_every_candidate(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(400, 8)) + 5
    x[:, 3] = 7                               # constant
    x[:, 5] = x[:, 0]                         # repeats the first
    x[:, 6] = x[:, 1] - 2 * x[:, 2]           # follows from two others
    y = 3 * x[:, 0] - 2 * x[:, 1] + x[:, 2] + 0.5 * x[:, 4] + rng.normal(size=400)
    rows = np.column_stack([x, y])
    train, valid = rows[:250], rows[250:]
    found = forward_selection(_sums(train), _sums(valid), list("abcdefgh"))
    chosen, error = [], _errors(train, valid, [])
    expected = [(None, *error)]
    while True:
        rank = np.linalg.matrix_rank(np.column_stack([np.ones(250), train[:, chosen]]))
        free = [c for c in range(8) if np.linalg.matrix_rank(np.column_stack([np.ones(250), train[:, [*chosen, c]]])) > rank]
        tried = [(round(_errors(train, valid, [*chosen, c])[1], 9), c) for c in free]
        if not tried or min(tried)[0] > 0.999 * expected[-1][2]:
            break
        chosen.append(min(tried)[1])
        expected.append(("abcdefgh"[chosen[-1]], *_errors(train, valid, chosen)))
    assert [s.feature for s in found] == [e[0] for e in expected] and len(found) > 3
    assert np.allclose([s[1:] for s in found], [e[1:] for e in expected], rtol=1e-8)


def test_model_search_marks_and_saves_the_best_of_each_kind(spark, sf0001, monkeypatch):
    monkeypatch.setattr(demand_selection, "BOOSTED_ROUNDS", (2, 4))
    found = demand_selection.tune_demand_models(spark, sf0001).toPandas()
    assert len(found) == 13 and found.groupby("model")["is_best"].sum().to_dict() == {"tree": 1, "boosting": 1}
    assert np.allclose(found["score"], found["valid_rmse"] + (found["valid_rmse"] - found["train_rmse"]).abs())
    best = found[found["is_best"]].set_index("model")["score"]
    assert best.to_dict() == found.groupby("model")["score"].min().to_dict()
    trees = found[found["model"] == "tree"].sort_values("max_depth")
    assert (trees.groupby("min_leaf_rows")["train_rmse"].diff().dropna() <= 1e-9).all()
    boosted = found[found["model"] == "boosting"].sort_values("n_trees")
    assert (boosted.groupby("max_depth")["train_rmse"].diff().dropna() <= 1e-9).all()
    tested = spark.read.parquet(job_dir(spark, "tune_demand_models", "test_errors")).toPandas().set_index("model")
    test = build_lags(_panel_all_hours(spark, sf0001)).where("split = 'test'")
    for kind in ("tree", "boosting"):
        model = load_model(artefact_dir(spark, "tune_demand_models", sf0001, kind))
        rmse = model.transform(test).agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("qty_travels"), 2)))).first()[0]
        assert rmse == pytest.approx(tested.loc[kind, "test_rmse"])


def test_later_demand_counts_the_trips_of_the_later_hour(spark, sf0001):
    found = hours_ahead.forecast_hours_ahead(spark, sf0001).toPandas()
    trips = read_table(spark, sf0001, "trips", [PICKUP, ZONE, "VendorID"]).toPandas().dropna(subset=[PICKUP, ZONE])
    trips["hour"] = trips[PICKUP].dt.floor("h")
    counts = trips.groupby([ZONE, "hour"])["VendorID"].count().to_dict()
    hours = found["year_month_day_hour"].map(lambda text: np.datetime64(text.replace(" ", "T")))
    later = hours + found["horizon"].map(lambda h: np.timedelta64(h, "h"))
    assert [counts.get(key, 0) for key in zip(found[ZONE], later)] == found["actual"].tolist()
    bounds = {"train": ("2024-01-01", "2024-02-01"), "valid": ("2024-02-01", "2024-02-08")}
    lags = build_lags(_panel_all_hours(spark, sf0001)).select("split", "year_month_day_hour", ZONE).toPandas()
    for split, (start, end) in bounds.items():
        last = trips.loc[(trips["hour"] >= start) & (trips["hour"] < end), "hour"].max()
        own = lags.loc[lags["split"] == split, "year_month_day_hour"].map(lambda text: np.datetime64(text.replace(" ", "T")))
        for horizon in (2, 3):
            rows = found[(found["split"] == split) & (found["horizon"] == horizon)]
            assert len(rows) == (own + np.timedelta64(horizon, "h") <= last).sum()
            train = found.loc[(found["split"] == "train") & (found["horizon"] == horizon), "actual"]
            assert rows["prediction"].between(train.min(), train.max()).all()
    errors = spark.read.parquet(job_dir(spark, "forecast_hours_ahead", "metrics"))
    assert errors.count() == 4 and errors.where("mae > rmse + 1e-9").isEmpty()
