"""ARIMA-family studies, rolling backtests and neural forecasts of demand.

Hourly backtests refit a model for every zone and validation hour on the
previous 24 hourly counts.  Daily studies model the day-over-day log change of
daily demand: every pickup zone's trip counts, plus the rides table's daily
count as its own series.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.functions.calendar import parse_datetime_text
from cabcast.functions.distributions import f_cdf_col
from cabcast.operators import series as ser
from cabcast.operators._kernels.arima import Order, roots_outside_unit_circle
from cabcast.operators.diagnostics import adf_by_series
from cabcast.operators.forecasting import (
    fit_series_model, history_windows, neural_one_step, order_grid_bic, rolling_one_step,
    series_arrays,
)
from cabcast.operators.prepare import ntz
from cabcast.plans.daily_series import residual_series, zone_daily_series
from cabcast.plans.forecast_scoring import BACKTEST_SPAN, VALID_WEEK, dense_hourly_counts
from cabcast.session import ensure_checkpoint_dir, job_dir
from cabcast.sources.stages import write_stage
from cabcast.sources.tables import read_table

ZONE = "PULocationID"
PICKUP = "tpep_pickup_datetime"
WINDOW = 24
ARIMA_ORDER = Order(p=3, d=1, q=3)
SARIMA_ORDER = Order(p=3, d=1, q=3, P=3, D=1, Q=3, s=5)
DAILY_SARIMA = Order(p=1, d=0, q=1, P=1, D=0, Q=1, s=7)
#: The same model for levels instead of day-over-day changes.
LEVEL_SARIMA = Order(p=1, d=1, q=1, P=1, D=0, Q=1, s=7)
FIT_ORDERS = [Order(1, 1, 0), Order(0, 1, 1), Order(1, 2, 3)]


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_table(spark, data_dir, "trips", [PICKUP, ZONE, "VendorID"])
    return dense_hourly_counts(trips, BACKTEST_SPAN)


def rolling_backtest(dense: DataFrame, order: Order, window: int = WINDOW,
                     start: str = VALID_WEEK[0], end: str = VALID_WEEK[1]) -> DataFrame:
    """One-step forecasts for every zone and hour in [start, end) from ``window`` prior hours."""
    first = (dt.datetime.fromisoformat(start) - dt.timedelta(hours=window)).isoformat(sep=" ")
    near = dense.where(F.col("hour") >= ntz(first))
    hist = history_windows(near, [ZONE], "hour", "qty", window)
    origins = hist.where((F.col("hour") >= ntz(start)) & (F.col("hour") < ntz(end)))
    out = rolling_one_step(origins, [ZONE], "hour", "qty", order)
    return out.select(ZONE, F.col("hour").alias("forecast_hour"), F.col("qty").alias("actual"),
                      "prediction", "status", F.lit(order.label()).alias("order"))


def arima_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(3,1,3) refitted on the previous 24 hourly counts for every zone and validation hour."""
    return rolling_backtest(_hourly(spark, data_dir), ARIMA_ORDER)


def backtest_scores(bt: DataFrame) -> DataFrame:
    """Per-zone error of a rolling backtest; failed fits score as 0 and are counted."""
    pred = F.coalesce(F.col("prediction"), F.lit(0.0))
    err = pred - F.col("actual")
    return bt.groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("n_hours"), F.count_if(F.col("status") != "ok").alias("n_failed"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.avg("actual").alias("actual_mean"))


def arima_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the rolling ARIMA(3,1,3) backtest per zone over the validation week,
    scored like stored forecast runs (failed fits count as 0)."""
    return backtest_scores(rolling_backtest(_hourly(spark, data_dir), ARIMA_ORDER))


def sarima_backtest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the rolling seasonal ARIMA (3,1,3)(3,1,3,5) backtest per zone over the
    validation week, scored like stored forecast runs (failed fits count as 0)."""
    return backtest_scores(rolling_backtest(_hourly(spark, data_dir), SARIMA_ORDER))


def sarima_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA (3,1,3)(3,1,3,5) refitted on the previous 24 hourly counts."""
    return rolling_backtest(_hourly(spark, data_dir), SARIMA_ORDER)


def _zone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_daily_series(read_table(spark, data_dir, "trips", [ZONE, PICKUP, "VendorID"]))


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """BIC of ARMA(p, q), p and q in 0..4 with d = 0, per zone's daily count; best order flagged."""
    arrays = series_arrays(_zone_daily(spark, data_dir), [ZONE], "day", "count")
    grid = order_grid_bic(arrays, [ZONE], range(5), range(5), d=0)
    w = Window.partitionBy(ZONE).orderBy(F.col("bic").asc_nulls_last(), "p", "q")
    ranked = grid.withColumn("_r", F.row_number().over(w))
    return ranked.withColumn("is_best", (F.col("_r") == 1) & F.col("bic").isNotNull()).drop("_r")


def daily_log_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series, day, e): log changes of daily demand for every zone and for all rides."""
    zones = residual_series(_zone_daily(spark, data_dir)).select(
        F.concat(F.lit("zone_"), F.col(ZONE).cast("string")).alias("series"), "day", "e")
    rides = read_table(spark, data_dir, "rides", ["id", "pickup_datetime"])
    counts = (rides.withColumn("day", F.to_date(parse_datetime_text("pickup_datetime")))
              .where(F.col("day").isNotNull()).groupBy("day").agg(F.count("id").alias("count"))
              .withColumn("series", F.lit("rides")))
    ride_e = ser.log_difference(counts, ["series"], "day", "count", "e").select("series", "day", "e")
    return zones.unionByName(ride_e)


def _daily_fit(spark: SparkSession, data_dir: str, train_fraction: float | None = None):
    return fit_series_model(daily_log_series(spark, data_dir), ["series"], "day", "e", DAILY_SARIMA,
                            train_fraction=train_fraction)


def sarima_fit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA (1,0,1)(1,0,1,7) per daily series: coefficients, standard errors and
    likelihood, AIC and BIC; standardised residuals are written beside the result."""
    fits = write_stage(_daily_fit(spark, data_dir), job_dir(spark, "sarima_fit_daily", "fits"))
    write_stage(fits.where(F.col("kind") == "residual").select(
        "series", F.col("t").alias("day"), "actual", "fitted", "residual", "std_residual"),
        job_dir(spark, "sarima_fit_daily", "residuals"))
    return fits.where(F.col("kind").isin("param")).select(
        "series", "term", "estimate", "std_err", "loglik", "aic", "bic", "sigma2", "n_obs", "status")


def demand_intervals(counts: DataFrame) -> DataFrame:
    """Forecasts of the last 5% of each series' days with 95% intervals, in the units of
    ``count``; ``counts`` holds one row per ``series`` and ``day``.

    Days missing between a series' first and last count as 0, so that seven rows earlier is
    the same weekday.  The model works on log(1 + count) and its intervals widen with every
    step.  Fits that fail give NULL forecasts, with a status.
    """
    following = F.lead("day").over(Window.partitionBy("series").orderBy("day"))
    covered = F.sequence("day", F.coalesce(F.date_sub(following, 1), "day"))
    whole = (counts.withColumn("covered", covered).withColumn("on", F.explode("covered"))
             .select("series", F.col("on").alias("day"),
                     F.log1p(F.when(F.col("on") == F.col("day"), F.col("count")).otherwise(0)).alias("level")))
    fits = fit_series_model(whole, ["series"], "day", "level", LEVEL_SARIMA, train_fraction=0.95)

    def trips(column: str) -> Column:
        return F.when(F.col("status") == "ok", F.greatest(F.expm1(column), F.lit(0.0)))

    return fits.where(F.col("kind") == "forecast").select(
        "series", F.col("t").alias("day"), "step", F.round(F.expm1("actual")).alias("actual"),
        trips("fitted").alias("forecast"), trips("lower").alias("lower"), trips("upper").alias("upper"), "status")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips of every zone and of all rides, forecast over the last 5% of days with 95%
    intervals by a seasonal ARIMA fitted on the first 95%."""
    return demand_intervals(_daily_counts_all(spark, data_dir))


def arma_root_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each fitted daily model's AR and MA roots all lie outside the unit circle."""
    params = _daily_fit(spark, data_dir).where(F.col("kind") == "param")
    names = DAILY_SARIMA.names()
    per = params.groupBy("series").agg(F.map_from_entries(F.collect_list(
        F.struct("term", "estimate"))).alias("m"))
    per = per.select("series", F.array(*[F.col("m")[n] for n in names]).alias("params"))
    order = DAILY_SARIMA

    def roots(pdf):
        import numpy as np
        ar, ma = [], []
        for p in pdf["params"]:
            a, m = roots_outside_unit_circle(np.asarray(p, dtype=float), order)
            ar.append(a)
            ma.append(m)
        pdf = pdf[["series"]].copy()
        pdf["ar_min_modulus"], pdf["ma_min_modulus"] = ar, ma
        return pdf

    out = per.groupBy("series").applyInPandas(
        roots, "series string, ar_min_modulus double, ma_min_modulus double")
    return out.select("series", "ar_min_modulus", "ma_min_modulus",
                      (F.col("ar_min_modulus") > 1).alias("ar_outside_unit_circle"),
                      (F.col("ma_min_modulus") > 1).alias("ma_outside_unit_circle"),
                      ((F.col("ar_min_modulus") > 1) & (F.col("ma_min_modulus") > 1))
                      .alias("all_outside"))


def arima_fit_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA (1,1,0), (0,1,1) and (1,2,3) fitted to each zone's log-differenced daily demand:
    in-sample fitted values and the residual sum of squares."""
    ensure_checkpoint_dir(spark)
    e = residual_series(_zone_daily(spark, data_dir)).checkpoint()
    rss = F.sum(F.pow("residual", 2)).over(Window.partitionBy(ZONE))
    return reduce(DataFrame.unionByName, [
        fit_series_model(e, [ZONE], "day", "e", order).where(F.col("kind") == "residual").select(
            ZONE, F.lit(order.label()).alias("order"), F.col("t").alias("day"), F.col("actual").alias("value"),
            "fitted", rss.alias("rss")) for order in FIT_ORDERS])


def daily_demand_sarima_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ride demand: log-difference, ADF, seasonal ARIMA on 95%, residual tests,
    forecast of the rest; one summary row per series."""
    rides = read_table(spark, data_dir, "rides", ["id", "pickup_datetime"])
    counts = (rides.withColumn("day", F.to_date(parse_datetime_text("pickup_datetime")))
              .where(F.col("day").isNotNull()).groupBy("day").agg(F.count("id").alias("count"))
              .withColumn("series", F.lit("rides")))
    ensure_checkpoint_dir(spark)
    e = ser.log_difference(counts, ["series"], "day", "count", "e").select("series", "day", "e").checkpoint()
    adf = adf_by_series(e, ["series"], "day", "e", min_n=20)
    fits = fit_series_model(e, ["series"], "day", "e", DAILY_SARIMA, train_fraction=0.95).checkpoint()
    model = fits.where(F.col("kind") == "model").select("series", "aic", "bic", "n_obs", "status")
    resid = fits.where(F.col("kind") == "residual")
    fc = fits.where(F.col("kind") == "forecast")
    r = F.col("std_residual")
    wk = Window.partitionBy("series").orderBy("t")
    rstats = (resid.withColumn("_pos", F.row_number().over(wk))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("series")))
              .withColumn("_d", r - F.lag(r).over(wk))
              .groupBy("series").agg(
                  F.sqrt(F.avg(F.pow("residual", 2))).alias("rmse_in_sample"),
                  F.skewness(r).alias("skewness"), (F.kurtosis(r) + 3).alias("kurtosis"),
                  F.count(r).alias("n_resid"),
                  (F.sum(F.pow("_d", 2)) / F.sum(F.pow(r, 2))).alias("durbin_watson"),
                  F.first("_n").alias("_n"),
                  F.sum(F.when(F.col("_pos") > F.col("_n") - F.floor(F.col("_n") / 3 + 0.5),
                               F.pow(r, 2))).alias("_last"),
                  F.sum(F.when(F.col("_pos") <= F.floor(F.col("_n") / 3 + 0.5), F.pow(r, 2)))
                  .alias("_first")))
    jb = F.col("n_resid") / 6 * (F.pow("skewness", 2) + F.pow(F.col("kurtosis") - 3, 2) / 4)
    h = F.floor(F.col("_n") / 3 + 0.5)
    rstats = rstats.withColumns({"jarque_bera": jb, "jarque_bera_p": F.exp(-jb / 2),
                                 "variance_break": F.col("_last") / F.col("_first"), "_h": h})
    cdf = f_cdf_col(F.col("variance_break"), F.col("_h"), F.col("_h"))
    rstats = rstats.withColumn("variance_break_p", 2 * F.least(cdf, 1 - cdf))
    err = F.col("fitted") - F.col("actual")
    fstats = fc.groupBy("series").agg(F.sqrt(F.avg(err * err)).alias("rmse_out_of_sample"),
                                      F.count(F.lit(1)).alias("n_forecast"),
                                      F.avg(((F.col("actual") >= F.col("lower"))
                                             & (F.col("actual") <= F.col("upper"))).cast("double"))
                                      .alias("interval_coverage"))
    out = (model.join(adf.select("series", F.col("statistic").alias("adf_statistic"),
                                 F.col("p_value").alias("adf_p_value"), "used_lag"), "series", "left")
           .join(rstats, "series", "left").join(fstats, "series", "left"))
    return out.select("series", "n_obs", "adf_statistic", "adf_p_value", "used_lag", "aic", "bic",
                      "rmse_in_sample", "rmse_out_of_sample", "n_forecast", "interval_coverage",
                      "jarque_bera", "jarque_bera_p", "skewness", "kurtosis", "durbin_watson",
                      "variance_break", "variance_break_p", "status")


def _daily_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = _zone_daily(spark, data_dir).select(
        F.concat(F.lit("zone_"), F.col(ZONE).cast("string")).alias("series"), "day", "count")
    rides = read_table(spark, data_dir, "rides", ["id", "pickup_datetime"])
    ride_counts = (rides.withColumn("day", F.to_date(parse_datetime_text("pickup_datetime")))
                   .where(F.col("day").isNotNull()).groupBy("day")
                   .agg(F.count("id").alias("count")).withColumn("series", F.lit("rides")))
    return zones.unionByName(ride_counts.select("series", "day", "count"))


def _network_forecast(spark: SparkSession, data_dir: str, network: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    counts = _daily_counts_all(spark, data_dir).checkpoint()
    return neural_one_step(counts, ["series"], "day", "count", network)


def mlp_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step daily demand forecasts per series from a 50-50-1 network, look-back 1."""
    return _network_forecast(spark, data_dir, "mlp")


def lstm_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step daily demand forecasts per series from a 50-unit LSTM, look-back 1."""
    return _network_forecast(spark, data_dir, "lstm")
