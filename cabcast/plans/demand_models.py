"""Next-hour demand models on the lagged hourly panel, and their comparison.

A regression tree and gradient-boosted trees are fitted on the training rows
of the lag table and scored on training and validation rows.  Each job saves
its model, train/validation errors and box-plot statistics of actual and
predicted values.  The results report reloads the saved models and sets them
beside the stored ARIMA forecast runs and the target's own level.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.operators.aggregates import box_plot_stats
from cabcast.operators.boosting import Boosting, boost
from cabcast.operators.evaluate import compare_models, finish_comparison
from cabcast.operators.models import (
    LinearModel, bins_for, load_model, save_model, score_models, tree_regressor,
)
from cabcast.plans.demand_features import (
    LAG_OFFSETS, LAG_VALUES, PANEL_KEYS, PANEL_MEASURES, TARGET, _panel_all_hours, build_lags,
    scale_panel_features,
)
from cabcast.plans.forecast_scoring import scored_rows
from cabcast.session import ensure_checkpoint_dir, job_dir
from cabcast.sources.stages import artefact_dir, path_exists, write_stage
from cabcast.sources.tables import read_table

ZONE = "PULocationID"
FEATURES = [ZONE, *PANEL_MEASURES, *[f"{c}_l{i}" for i in LAG_OFFSETS for c in LAG_VALUES]]
SEED = 777
# Regression tree: depth 40 (capped at the engine's limit), at least 15 rows per leaf.
TREE_PARAMS = dict(max_depth=40, min_rows=15, seed=SEED)
BOOSTING = Boosting(rounds=500, max_depth=5, learning_rate=0.01, min_rows=3, seed=SEED)


def lag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lagged hourly panel (train and valid rows), checkpointed for iterative fits."""
    ensure_checkpoint_dir(spark)
    lags = build_lags(_panel_all_hours(spark, data_dir), "past")
    return lags.where(F.col("split").isin("train", "valid")).checkpoint()


def _score(model: PipelineModel, table: DataFrame) -> DataFrame:
    return model.transform(table).select(*PANEL_KEYS, TARGET, "prediction")


def save_reports(spark: SparkSession, job: str, scored: DataFrame) -> None:
    metrics = compare_models(scored, TARGET, ["prediction"])
    write_stage(metrics, job_dir(spark, job, "metrics"))
    long = _actual_and_predicted(scored, job, TARGET, "prediction")
    write_stage(box_plot_stats(long, ["split", "series"]), job_dir(spark, job, "box_plot"))


def fit_tree(train: DataFrame, target: str = TARGET) -> PipelineModel:
    return tree_regressor(FEATURES, target, bins=bins_for(train, FEATURES), **TREE_PARAMS).fit(train)


def fit_boosting(train: DataFrame) -> PipelineModel:
    return boost(train, FEATURES, TARGET, BOOSTING).model


def _train(spark: SparkSession, data_dir: str, job: str, fit: Callable[[DataFrame], PipelineModel]) -> DataFrame:
    table = lag_table(spark, data_dir)
    model = fit(table.where(F.col("split") == "train"))
    save_model(model, artefact_dir(spark, job, data_dir, "model"))
    scored = write_stage(_score(model, table), job_dir(spark, job, "predictions"))
    save_reports(spark, job, scored)
    return scored


def train_tree_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree of next hour's trips per zone; model, errors and box plots saved."""
    return _train(spark, data_dir, "train_tree_demand", fit_tree)


def train_boosted_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees of next hour's trips per zone; model, errors and box plots saved."""
    return _train(spark, data_dir, "train_boosted_demand", fit_boosting)


def train_linear_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of next hour's trips on the scaled panel; model, errors and box plots saved."""
    table = scale_panel_features(spark, data_dir).where(F.col("split").isin("train", "valid"))
    model = LinearModel.fit(table.where(F.col("split") == "train"), PANEL_MEASURES, TARGET)
    model.save(spark, artefact_dir(spark, "train_linear_demand", data_dir, "model"))
    scored = write_stage(model.transform(table).select(*PANEL_KEYS, TARGET, "prediction"),
                         job_dir(spark, "train_linear_demand", "predictions"))
    save_reports(spark, "train_linear_demand", scored)
    return scored


SAVED_MODELS = {"tree": "train_tree_demand", "boosting": "train_boosted_demand"}


def saved_model(spark: SparkSession, data_dir: str, job: str) -> PipelineModel:
    path = artefact_dir(spark, job, data_dir, "model")
    if not path_exists(spark, path + "/metadata"):
        {"train_tree_demand": train_tree_demand,
         "train_boosted_demand": train_boosted_demand}[job](spark, data_dir)
    return load_model(path)


def test_split_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the saved tree and boosting models on the test split per zone, beside those of
    always predicting the training mean; the scored rows are written too."""
    ensure_checkpoint_dir(spark)
    lags = build_lags(_panel_all_hours(spark, data_dir), "past")
    mean = lags.where(F.col("split") == "train").agg(F.avg(TARGET)).first()[0]
    models = ["mean", *SAVED_MODELS]
    scored = score_models(lags.where(F.col("split") == "test"),
                          {name: saved_model(spark, data_dir, job) for name, job in SAVED_MODELS.items()})
    scored = write_stage(scored.select(*PANEL_KEYS, TARGET, F.lit(mean).cast("double").alias("mean"), *SAVED_MODELS),
                         job_dir(spark, "test_split_zone_report", "scored"))
    errors = []
    for name in models:
        e = F.col(name) - F.col(TARGET)
        errors += [F.sqrt(F.avg(e * e)).alias(f"{name}_rmse"), F.avg(F.abs(e)).alias(f"{name}_mae")]
    return scored.groupBy(ZONE).agg(F.count("*").alias("n_test"), F.avg(TARGET).alias("actual_mean"), *errors)


def demand_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved tree and boosting models and stored ARIMA runs on train and validation error.

    The ``target`` row holds the target's mean (RMSE columns) and sample
    deviation (MAE columns).  ARIMA runs are scored on the validation week only.  Box-plot
    statistics of actual and predicted values are written per model and split.
    """
    scored = score_models(lag_table(spark, data_dir),
                          {name: saved_model(spark, data_dir, job) for name, job in SAVED_MODELS.items()})
    scored = scored.select(*PANEL_KEYS, TARGET, *SAVED_MODELS).checkpoint()
    models = compare_models(scored, TARGET, list(SAVED_MODELS))
    trips = read_table(spark, data_dir, "trips", ["tpep_pickup_datetime", ZONE, "VendorID"])
    forecasts = read_table(spark, data_dir, "forecasts").where(F.col("model") == "arima")
    arima = scored_rows(trips, forecasts).checkpoint()
    e = F.col("prediction") - F.col("actual")
    arima_row = arima.agg(F.sqrt(F.avg(e * e)).alias("rmse_valid"),
                          F.avg(F.abs(e)).alias("mae_valid")).select(
        F.lit("arima").alias("model"), F.lit(None).cast("double").alias("rmse_train"),
        "rmse_valid", F.lit(None).cast("double").alias("mae_train"), "mae_valid")
    long = reduce(DataFrame.unionByName, [
        _actual_and_predicted(scored, m, TARGET, m) for m in SAVED_MODELS
    ], _actual_and_predicted(arima.withColumn("split", F.lit("valid")), "arima", "actual", "prediction"))
    write_stage(box_plot_stats(long, ["split", "model", "series"]),
                job_dir(spark, "demand_results_report", "box_plot"))
    return models.unionByName(finish_comparison(arima_row))


def _actual_and_predicted(scored: DataFrame, model: str, actual: str, prediction: str) -> DataFrame:
    """Both values of every row below each other: (split, model, series, value)."""
    return scored.select("split", F.lit(model).alias("model"), F.inline(F.array(
        F.struct(F.lit("actual").alias("series"), F.col(actual).cast("double").alias("value")),
        F.struct(F.lit("prediction").alias("series"), F.col(prediction).alias("value")))))
