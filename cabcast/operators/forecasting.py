"""Distributed ARIMA-family and neural forecasting over many series.

Rolling backtests turn each (series, forecast origin) into one row holding its
history window, hash-repartition those rows so every core gets work even for a
single series, and fit all windows of an Arrow batch at once with the
vectorised kernel.  Whole-series fits run as grouped pandas functions, one
bounded series per group.  Failed or too-short fits yield NULL with a status
instead of failing the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.operators._kernels import arima as K
from cabcast.operators._kernels import neural as NN
from cabcast.operators.encoders import MinMaxScaler
from cabcast.operators.series import lookback_samples
from cabcast.operators.splits import split_by_fraction


def _partitions(df: DataFrame) -> int:
    """One partition per core: fits are CPU-bound, so an explicit count keeps adaptive
    execution from packing many small rows (each a whole fit) into a single task."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def history_windows(dense: DataFrame, keys: Sequence[str], time_col: str, value: str,
                    window: int) -> DataFrame:
    """Each row with the ``window`` previous values of its series as an array."""
    w = Window.partitionBy(*keys).orderBy(time_col).rowsBetween(-window, -1)
    return dense.withColumn("history", F.collect_list(F.col(value).cast("double")).over(w)) \
        .where(F.size("history") == window)


def rolling_one_step(origins: DataFrame, keys: Sequence[str], time_col: str, actual: str,
                     order: K.Order) -> DataFrame:
    """Refit ``order`` on each row's history and forecast the row's value."""
    key_fields = [origins.schema[k] for k in [*keys, time_col]]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + \
        f", {actual} double, prediction double, status string"
    cols = [*keys, time_col, actual]

    def fit(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            hist = np.stack(pdf["history"].to_numpy()).astype(float)
            w = K.difference(hist, order)
            status = np.full(len(pdf), "ok", dtype=object)
            pred = np.full(len(pdf), np.nan)
            if w.shape[1] <= order.n_params:
                status[:] = "too_short"
            else:
                res = K.fit_css(w, order)
                fc, _ = K.forecast(hist, res.params, order, 1, t0=res.t0)
                pred = fc[:, 0]
                bad = ~(res.ok & np.isfinite(pred))
                status[bad] = "failed"
                pred[bad] = np.nan
            out = pdf[cols].copy()
            out[actual] = out[actual].astype(float)
            out["prediction"] = pred
            out["status"] = status
            yield out

    return (origins.select(*cols, "history").repartition(_partitions(origins), *keys, time_col)
            .mapInPandas(fit, schema)
            .withColumn("prediction", F.when(~F.isnan("prediction"), F.col("prediction"))))


def series_arrays(df: DataFrame, keys: Sequence[str], order_col: str, value: str) -> DataFrame:
    """One row per series with its values in time order (series are bounded in length)."""
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("t"),
                                             F.col(value).cast("double").alias("v"))))
        .alias("_s")).select(*keys, F.col("_s.v").alias("values"), F.col("_s.t").alias("times"))


def order_grid_bic(arrays: DataFrame, keys: Sequence[str], ps: Sequence[int], qs: Sequence[int],
                   d: int = 0) -> DataFrame:
    """BIC of every (p, q) order for every series, all scored on the same rows."""
    grid = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(q).alias("q")) for p in ps for q in qs])
    cand = arrays.select(*keys, "values", F.explode(grid).alias("o")).select(
        *keys, "values", F.col("o.p").alias("p"), F.col("o.q").alias("q"))
    t0 = max(ps)
    key_fields = [arrays.schema[k] for k in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + \
        ", p int, q int, bic double, n_obs int, status string"

    def fit(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            lengths = pdf["values"].map(len)
            outs = []
            for (p, q, n), grp in pdf.groupby([pdf["p"], pdf["q"], lengths]):
                order = K.Order(p=int(p), d=d, q=int(q))
                y = np.stack(grp["values"].to_numpy()).astype(float)
                w = K.difference(y, order)
                out = grp[[*keys, "p", "q"]].copy()
                if w.shape[1] - t0 <= order.n_params + 1:
                    out["bic"], out["n_obs"], out["status"] = np.nan, 0, "too_short"
                else:
                    res = K.fit_css(w, order, t0=t0)
                    bic = res.bic()
                    out["bic"] = np.where(res.ok, bic, np.nan)
                    out["n_obs"] = res.n_eff
                    out["status"] = np.where(res.ok, "ok", "failed")
                outs.append(out)
            yield pd.concat(outs)

    # Co-locate each order's rows so the kernel fits them in large batches; split each
    # order over a few series buckets when there are more cores than orders.
    n_orders = len(ps) * len(qs)
    buckets = max(1, -(-_partitions(cand) // n_orders))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    return (cand.repartition(_partitions(cand), "p", "q", bucket).mapInPandas(fit, schema)
            .withColumn("bic", F.when(~F.isnan("bic"), F.col("bic"))))


def _series_seed(key: object) -> int:
    return int(hashlib.sha1(repr(key).encode()).hexdigest()[:8], 16)


def fit_series_model(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
                     order: K.Order, horizon: int = 0, train_fraction: float | None = None):
    """Per-series fit of ``order``: parameters, residuals and optional forecasts.

    Returns one long DataFrame with a ``kind`` column: ``model`` (fit statistics),
    ``param`` (one row per term), ``residual`` (one row per fitted observation)
    and ``forecast`` (one row per step with a 95% interval).  Forecasts cover the
    rows after the first ``floor(train_fraction n) + 1`` when ``train_fraction``
    is given, else ``horizon`` steps past the end.  All series of an Arrow batch
    are fitted together by the vectorised kernel.
    """
    arrays = series_arrays(df, keys, order_col, value)
    key_fields = [df.schema[k] for k in keys]
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    t_type = df.schema[order_col].dataType.simpleString()
    schema = (f"{key_schema}, kind string, term string, estimate double, std_err double, "
              f"t {t_type}, step int, actual double, fitted double, residual double, "
              f"std_residual double, lower double, upper double, loglik double, aic double, "
              f"bic double, sigma2 double, n_obs int, status string")
    names = order.names()
    columns = [*keys, "kind", "term", "estimate", "std_err", "t", "step", "actual", "fitted",
               "residual", "std_residual", "lower", "upper", "loglik", "aic", "bic", "sigma2",
               "n_obs", "status"]

    def frame(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=columns)
        for c in ("kind", "term", "status", "t", *keys):
            out[c] = pd.Series([r.get(c) for r in rows], dtype=object)
        for c in ("step", "n_obs"):
            out[c] = out[c].astype("Int32")
        return out

    def fit(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            ys = [np.asarray(v, dtype=float) for v in pdf["values"]]
            times = [list(t) for t in pdf["times"]]
            n_trains = [len(y) if train_fraction is None
                        else min(len(y), int(np.floor(train_fraction * len(y))) + 1) for y in ys]
            ws = [K.difference(y[None, :nt], order)[0] if nt > order.diff_span else np.zeros(0)
                  for y, nt in zip(ys, n_trains)]
            feasible = [i for i, w in enumerate(ws) if len(w) > order.n_params + 1]
            rows: list[dict] = []
            res = None
            if feasible:
                width = max(len(ws[i]) for i in feasible)
                mat = np.zeros((len(feasible), width))
                lengths = np.array([len(ws[i]) for i in feasible])
                for r, i in enumerate(feasible):
                    mat[r, width - lengths[r]:] = ws[i]
                res = K.fit_css(mat, order, lengths=lengths)
            pos = {i: r for r, i in enumerate(feasible)}
            for i, y in enumerate(ys):
                base = {k: pdf[k].iloc[i] for k in keys}
                if i not in pos:
                    rows.append({**base, "kind": "model", "status": "too_short",
                                 "n_obs": int(len(ws[i]))})
                    continue
                r = pos[i]
                params = res.params[r:r + 1]
                t0 = int(res.t0[r])
                sigma2 = float(res.sigma2[r])
                ok = bool(res.ok[r])
                stats = {"loglik": float(res.loglik()[r]), "aic": float(res.aic()[r]),
                         "bic": float(res.bic()[r]), "sigma2": sigma2,
                         "n_obs": int(res.n_eff[r]), "status": "ok" if ok else "failed"}
                rows.append({**base, "kind": "model", **stats})
                se = np.sqrt(np.clip(np.diag(res.cov[r]), 0, None)) if order.n_params else []
                for j, name in enumerate(names):
                    rows.append({**base, "kind": "param", "term": name,
                                 "estimate": float(params[0, j]),
                                 "std_err": float(se[j]) if np.isfinite(se[j]) else None, **stats})
                nt = n_trains[i]
                fitted = K.fitted_values(y[None, :nt], params, order, t0=t0)[0]
                sd = np.sqrt(sigma2) if sigma2 > 0 else np.nan
                for t in range(nt):
                    if np.isfinite(fitted[t]):
                        e = y[t] - fitted[t]
                        rows.append({**base, "kind": "residual", "t": times[i][t], "actual": y[t],
                                     "fitted": fitted[t], "residual": e, "std_residual": e / sd})
                steps = (len(y) - nt) if train_fraction is not None else horizon
                if steps > 0:
                    fc, psi = K.forecast(y[None, :nt], params, order, steps, t0=t0)
                    var = sigma2 * np.cumsum(psi[0] ** 2)
                    for h in range(steps):
                        idx = nt + h
                        rows.append({**base, "kind": "forecast", "status": stats["status"], "step": h + 1,
                                     "t": times[i][idx] if idx < len(y) else None,
                                     "actual": y[idx] if idx < len(y) else None,
                                     "fitted": fc[0, h],
                                     "lower": fc[0, h] - 1.96 * np.sqrt(var[h]),
                                     "upper": fc[0, h] + 1.96 * np.sqrt(var[h])})
            yield frame(rows)

    return arrays.repartition(_partitions(arrays), *keys).mapInPandas(fit, schema)


def neural_one_step(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
                    network: str, train_fraction: float = 0.9, look_back: int = 1,
                    epochs: int = 20) -> DataFrame:
    """One-step forecasts per series from a small network on min-max scaled values.

    The first ``floor(train_fraction n)`` values of a series train; the scaler and the network
    see no others.  Every row with ``look_back`` earlier values is predicted, in the units of
    ``value``; series without such a training row are left out.  Each series has its own network,
    seeded from its key; those of an Arrow batch train side by side.
    """
    split = split_by_fraction(df.select(*keys, order_col, value), keys, order_col, train_fraction)
    scaler = MinMaxScaler.fit(split.where(F.col("split") == "train"), keys, value)
    samples = lookback_samples(scaler.transform(split, "scaled"), keys, order_col, "scaled", look_back)
    # Training samples come first, since they are the earliest.
    series = samples.groupBy(*keys).agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.sort_array(F.collect_list(F.struct(order_col, "history", "target"))).alias("samples"),
    ).where(F.col("n_train") > 0).select(
        *keys, "n_train", F.flatten("samples.history").alias("x"), F.col("samples.target").alias("y"),
        F.col(f"samples.{order_col}").alias("times"))
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    t_type = df.schema[order_col].dataType.simpleString()

    def fit(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            lengths = pdf["y"].map(len)
            x = np.zeros((len(pdf), lengths.max(), look_back))
            y = np.zeros((len(pdf), lengths.max()))
            for i, (history, target) in enumerate(zip(pdf["x"], pdf["y"])):
                x[i, :len(target)] = np.reshape(history, (-1, look_back))
                y[i, :len(target)] = target
            seeds = [_series_seed(key) for key in pdf[list(keys)].itertuples(index=False, name=None)]
            weights = NN.train(network, x, y, pdf["n_train"].to_numpy(), seeds, epochs)
            found = NN.predict(network, weights, x)
            yield pdf[[*keys, "times"]].assign(found=[row[:n] for row, n in zip(found, lengths)])

    fitted = (series.repartition(_partitions(series), *keys)
              .mapInPandas(fit, f"{key_schema}, times array<{t_type}>, found array<double>")
              .select(*keys, F.inline(F.arrays_zip("times", "found"))).withColumnRenamed("times", order_col))
    return (scaler.inverse(fitted, "found", "prediction").join(split, [*keys, order_col])
            .select(*keys, order_col, "split", F.col(value).cast("double").alias("actual"), "prediction"))
