"""Which features and which model settings forecast the coming hour's demand best.

Features are added one by one as long as they lower the validation error.  Tree and boosting
settings are compared on validation error, with a penalty for models that fit the training rows
much better or worse than the validation rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.operators.boosting import Boosting, boost, first_rounds
from cabcast.operators.models import (
    LinearModel, bins_for, gram_matrices, save_model, score_models, tree_regressor,
)
from cabcast.operators.stepwise import forward_selection
from cabcast.plans.demand_features import PANEL_KEYS, TARGET, _panel_all_hours, build_lags
from cabcast.plans.demand_models import FEATURES, SEED, ZONE, save_reports
from cabcast.plans.neighbour_demand import COLUMNS as NEIGHBOUR_COLUMNS
from cabcast.plans.neighbour_demand import lags_with_neighbours
from cabcast.session import ensure_checkpoint_dir, job_dir
from cabcast.sources.stages import artefact_dir, path_exists, write_stage

CANDIDATES = [*[c for c in FEATURES if c != ZONE], *NEIGHBOUR_COLUMNS]


def select_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that lower the validation error of a linear demand model, in the order in which
    they were added; the list is saved for ``train_selected_demand``.

    Without training or validation rows nothing can be chosen: one step, with NULL errors.
    """
    table = lags_with_neighbours(spark, data_dir).where(F.col("split").isin("train", "valid"))
    sums = gram_matrices(table, CANDIDATES, TARGET, group="split")
    steps = forward_selection(sums["train"], sums["valid"], CANDIDATES) if len(sums) == 2 else [(None, None, None)]
    found = spark.createDataFrame([(i, *step) for i, step in enumerate(steps)],
                                  "step int, feature string, train_rmse double, valid_rmse double")
    return write_stage(found.coalesce(1), artefact_dir(spark, "select_demand_features", data_dir, "steps"))


def selected_features(spark: SparkSession, data_dir: str) -> list[str]:
    """The saved feature list for this input, chosen first if there is none."""
    path = artefact_dir(spark, "select_demand_features", data_dir, "steps")
    steps = spark.read.parquet(path) if path_exists(spark, path + "/_SUCCESS") else select_demand_features(spark, data_dir)
    return [r["feature"] for r in steps.where("feature is not null").orderBy("step").collect()]


def train_selected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of next hour's trips on the selected features; model, errors and box plots saved."""
    features = selected_features(spark, data_dir)
    table = lags_with_neighbours(spark, data_dir).where(F.col("split").isin("train", "valid"))
    model = LinearModel.fit(table.where(F.col("split") == "train"), features, TARGET)
    model.save(spark, artefact_dir(spark, "train_selected_demand", data_dir, "model"))
    scored = write_stage(model.transform(table).select(*PANEL_KEYS, TARGET, "prediction"),
                         job_dir(spark, "train_selected_demand", "predictions"))
    save_reports(spark, "train_selected_demand", scored)
    return scored


class Candidate(NamedTuple):
    """Settings of one model of the search; a single tree has ``n_trees`` 1."""

    model: str
    max_depth: int
    min_leaf_rows: int
    n_trees: int


TREES = [Candidate("tree", depth, rows, 1) for depth in (5, 10, 20) for rows in (3, 15, 50)]
BOOSTED_DEPTHS, BOOSTED_ROUNDS = (3, 5), (50, 100)
BOOSTING = Boosting(rounds=max(BOOSTED_ROUNDS), max_depth=max(BOOSTED_DEPTHS), learning_rate=0.1, min_rows=3, seed=SEED)
#: Models fitted at the same time; each is a chain of short jobs.
PARALLEL_FITS = 4


def _fit_candidates(train: DataFrame) -> dict[Candidate, PipelineModel]:
    """Every model of the search; shorter boosted models are the first rounds of the longest."""
    bins = bins_for(train, FEATURES)

    def tree(candidate: Candidate) -> dict[Candidate, PipelineModel]:
        estimator = tree_regressor(FEATURES, TARGET, candidate.max_depth, bins, candidate.min_leaf_rows, SEED)
        return {candidate: estimator.fit(train)}

    def boosted(depth: int) -> dict[Candidate, PipelineModel]:
        settings = replace(BOOSTING, max_depth=depth, rounds=max(BOOSTED_ROUNDS))
        longest = boost(train, FEATURES, TARGET, settings, bins=bins).model
        return {Candidate("boosting", depth, settings.min_rows, n): first_rounds(longest, n) for n in BOOSTED_ROUNDS}

    session = train.sparkSession
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        # The longest fits start first.
        fits = [*[pool.submit(inheritable_thread_target(session)(boosted), d) for d in BOOSTED_DEPTHS],
                *[pool.submit(inheritable_thread_target(session)(tree), c) for c in TREES]]
        return {candidate: model for fit in fits for candidate, model in fit.result().items()}


def tune_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation error of every tree and boosting setting, the best of each marked.

    A model's score is its validation error plus the gap between both errors.  The best model of
    each kind is saved, and its error on the test split is written.
    """
    ensure_checkpoint_dir(spark)
    table = build_lags(_panel_all_hours(spark, data_dir), "past").checkpoint()
    models = _fit_candidates(table.where(F.col("split") == "train"))
    names = {f"m{i}": candidate for i, candidate in enumerate(models)}
    scored = score_models(table, {name: models[c] for name, c in names.items()})
    errors = {r["split"]: r for r in scored.groupBy("split").agg(
        *[F.sqrt(F.avg(F.pow(F.col(name) - F.col(TARGET), 2))).alias(name) for name in names]).collect()}

    def rmse(split: str, name: str) -> float | None:
        return errors[split][name] if split in errors else None

    rows, best = [], {}
    for name, c in names.items():
        train, valid = rmse("train", name), rmse("valid", name)
        score = None if valid is None else valid + abs(valid - train)
        rows.append((*c, train, valid, score))
        rank = (score is None, score, c.max_depth, -c.min_leaf_rows, c.n_trees)
        if c.model not in best or rank < best[c.model][0]:
            best[c.model] = rank, name
    chosen = {names[name]: name for _, name in best.values()}
    for candidate in chosen:
        save_model(models[candidate], artefact_dir(spark, "tune_demand_models", data_dir, candidate.model))
    write_stage(spark.createDataFrame([(*c, rmse("test", name)) for c, name in chosen.items()],
                                      "model string, max_depth int, min_leaf_rows int, n_trees int, test_rmse double"),
                job_dir(spark, "tune_demand_models", "test_errors"))
    return spark.createDataFrame(
        [(*row, Candidate(*row[:4]) in chosen) for row in rows],
        "model string, max_depth int, min_leaf_rows int, n_trees int, train_rmse double, valid_rmse double, "
        "score double, is_best boolean")
