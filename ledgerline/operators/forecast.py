"""Many-series forecasting: ARIMA order search and fits, trend-and-seasonality
fits, forecasts, the weighted ensemble and its expanding-window backtest.

Each series is one group of a grouped pandas job, which also cuts its folds; the
per-group work is a small NumPy fit. Groups are spread over an explicit
number of partitions so that adaptive coalescing does not pack many small,
CPU-heavy groups into one task. A group holds one series' rows, which are
bounded by its span of days.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import arima, seasonal
from ledgerline.operators.backtest import ape, fold_plan, fold_test_rows
from ledgerline.operators.series import future_calendar
from ledgerline.session import checkpointed, ship_library

EPOCH = dt.date(1970, 1, 1)
# Seasonal weight of the ensemble, in tenths, unless a backtest finds a better one.
DEFAULT_TENTHS = 6

ORDER_SEARCH_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()), T.StructField("q", T.IntegerType()),
    T.StructField("aic", T.DoubleType()), T.StructField("n_candidates", T.IntegerType()),
    T.StructField("n_obs", T.IntegerType()), T.StructField("status", T.StringType()),
])

ARIMA_MODEL_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()), T.StructField("q", T.IntegerType()),
    T.StructField("ar", T.ArrayType(T.DoubleType())), T.StructField("ma", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()), T.StructField("aic", T.DoubleType()),
    T.StructField("n_obs", T.IntegerType()), T.StructField("w_tail", T.ArrayType(T.DoubleType())),
    T.StructField("e_tail", T.ArrayType(T.DoubleType())), T.StructField("y_last", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

SEASONAL_MODEL_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("t0", T.DoubleType()),
    T.StructField("span", T.DoubleType()), T.StructField("scale", T.DoubleType()),
    T.StructField("beta", T.ArrayType(T.DoubleType())), T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("weekly", T.BooleanType()), T.StructField("yearly", T.BooleanType()),
    T.StructField("sigma", T.DoubleType()), T.StructField("delta_scale", T.DoubleType()),
    T.StructField("n_obs", T.IntegerType()), T.StructField("status", T.StringType()),
])

STEP_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("step", T.IntegerType()),
    T.StructField("yhat", T.DoubleType()), T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
])

FOLD_FORECAST_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("fold", T.IntegerType()),
    T.StructField("step", T.IntegerType()), T.StructField("seasonal_yhat", T.DoubleType()),
    T.StructField("arima_yhat", T.DoubleType()),
])


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    ship_library(df.sparkSession)
    n = max(1, 2 * df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def _days(ds: pd.Series) -> np.ndarray:
    return (pd.to_datetime(ds) - pd.Timestamp(EPOCH)).dt.days.to_numpy(dtype=float)


def _freq_days(days: np.ndarray) -> int:
    if len(days) < 2:
        return 1
    gaps = np.diff(np.sort(days))
    return int(gaps[0]) if np.all(gaps == gaps[0]) and gaps[0] > 0 else 1


def _arima_row(series_id, y, order):
    if order is None:
        chosen, fits = arima.search_order(y)
        fit = next((f for f in fits if f["order"] == chosen), None)
        if fit is None:
            fit = arima.fit_css(y, chosen) if len(y) > 6 else None
    else:
        fit = arima.fit_css(y, tuple(order))
    if fit is None:
        p, d, q = order or arima.FALLBACK_ORDER
        return {"series_id": series_id, "p": p, "d": d, "q": q, "ar": None, "ma": None, "sigma2": None, "aic": None,
                "n_obs": len(y), "w_tail": None, "e_tail": None, "y_last": None, "status": "insufficient_data"}
    p, d, q = fit["order"]
    return {"series_id": series_id, "p": p, "d": d, "q": q, "ar": fit["ar"], "ma": fit["ma"], "sigma2": fit["sigma2"],
            "aic": fit["aic"], "n_obs": fit["n_obs"], "w_tail": fit["w_tail"], "e_tail": fit["e_tail"],
            "y_last": fit["y_last"], "status": "ok"}


def arima_order_search(series: DataFrame) -> DataFrame:
    """Per series, the (p, d, q) with the lowest AIC among the 16 candidates."""

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        y = pdf["y"].to_numpy(dtype=float)
        order, fits = arima.search_order(y)
        best = next((f for f in fits if f["order"] == order), None)
        return pd.DataFrame([{
            "series_id": pdf["series_id"].iloc[0], "p": order[0], "d": order[1], "q": order[2],
            "aic": best["aic"] if best else None, "n_candidates": len(fits), "n_obs": len(y),
            "status": "ok" if best else "fallback",
        }])

    return _spread(series.select("series_id", "ds", "y"), "series_id").groupBy("series_id").applyInPandas(search, ORDER_SEARCH_SCHEMA)


def arima_fit(series: DataFrame, order: tuple[int, int, int] | None = None) -> DataFrame:
    """One ARIMA model row per series, at ``order`` or at the searched order."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        return pd.DataFrame([_arima_row(pdf["series_id"].iloc[0], pdf["y"].to_numpy(dtype=float), order)])

    return _spread(series.select("series_id", "ds", "y"), "series_id").groupBy("series_id").applyInPandas(fit, ARIMA_MODEL_SCHEMA)


def _arima_steps(model: dict, horizon: int) -> np.ndarray:
    fit = {"order": (model["p"], model["d"], model["q"]), "ar": list(model["ar"]), "ma": list(model["ma"]),
           "w_tail": list(model["w_tail"]), "e_tail": list(model["e_tail"]), "y_last": model["y_last"]}
    return arima.forecast(fit, horizon)


def arima_forecast(models: DataFrame, series: DataFrame, horizon: int = 30, freq: int | str | None = None) -> DataFrame:
    """Point forecasts for steps 1..horizon from fitted models, dated by each series' calendar.

    A series without a usable model keeps its rows, with a NULL forecast and
    the model's status.
    """

    def run(batches):
        for pdf in batches:
            rows = []
            for m in pdf.to_dict("records"):
                if m["status"] != "ok":
                    continue
                for i, v in enumerate(_arima_steps(m, horizon), start=1):
                    rows.append({"series_id": m["series_id"], "step": i, "yhat": float(v), "yhat_lower": None, "yhat_upper": None})
            yield pd.DataFrame(rows, columns=[f.name for f in STEP_SCHEMA.fields])

    ship_library(models.sparkSession)
    steps = models.mapInPandas(run, STEP_SCHEMA)
    cal = future_calendar(series, horizon, freq)
    out = cal.join(steps, ["series_id", "step"], "left").join(models.select("series_id", "status"), "series_id", "left")
    return out.select("series_id", "step", "ds", F.col("yhat").alias("arima_forecast"), F.coalesce("status", F.lit("no_model")).alias("status"))


def seasonal_fit(series: DataFrame, weekly="auto", yearly="auto", changepoint_prior: float = seasonal.CHANGEPOINT_PRIOR,
                 seasonality_prior: float = seasonal.SEASONALITY_PRIOR) -> DataFrame:
    """One trend-and-seasonality model row per series."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        m = seasonal.fit(_days(pdf["ds"]), pdf["y"].to_numpy(dtype=float), weekly, yearly, changepoint_prior, seasonality_prior)
        sid = pdf["series_id"].iloc[0]
        if m is None:
            empty = dict.fromkeys(f.name for f in SEASONAL_MODEL_SCHEMA.fields)
            return pd.DataFrame([empty | {"series_id": sid, "n_obs": len(pdf), "status": "insufficient_data"}])
        return pd.DataFrame([{"series_id": sid, **m, "status": "ok"}])

    return _spread(series.select("series_id", "ds", "y"), "series_id").groupBy("series_id").applyInPandas(fit, SEASONAL_MODEL_SCHEMA)


def seasonal_forecast(models: DataFrame, series: DataFrame, horizon: int = 30, interval_width: float = 0.95,
                      freq: int | str | None = None) -> DataFrame:
    """Forecasts with intervals at each series' future calendar dates.

    A series without a usable model keeps its rows, with NULL forecasts and
    the model's status.
    """
    cal = future_calendar(series, horizon, freq)
    todo = cal.join(models.where(F.col("status") == "ok"), "series_id")
    schema = T.StructType([T.StructField("series_id", T.StringType()), T.StructField("step", T.IntegerType()),
                           T.StructField("ds", T.DateType()), T.StructField("yhat", T.DoubleType()),
                           T.StructField("yhat_lower", T.DoubleType()), T.StructField("yhat_upper", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        m = pdf.iloc[0].to_dict()
        yhat, lo, hi = seasonal.predict(m, _days(pdf["ds"]), interval_width)
        return pd.DataFrame({"series_id": pdf["series_id"], "step": pdf["step"], "ds": pdf["ds"],
                             "yhat": yhat, "yhat_lower": lo, "yhat_upper": hi})

    ship_library(todo.sparkSession)
    found = todo.groupBy("series_id").applyInPandas(run, schema).drop("ds")
    out = cal.join(found, ["series_id", "step"], "left").join(models.select("series_id", "status"), "series_id", "left")
    return out.select("series_id", "step", "ds", "yhat", "yhat_lower", "yhat_upper", F.coalesce("status", F.lit("no_model")).alias("status"))


def _nan_free(c):
    return F.when(~F.isnan(c), c)


def check_weights(seasonal_weight: float, arima_weight: float) -> None:
    if abs(seasonal_weight + arima_weight - 1.0) > 1e-9:
        raise ValueError(f"ensemble weights must sum to 1, got {seasonal_weight} + {arima_weight}")


def _future_days(days: np.ndarray, horizon: int, freq: int | str | None) -> np.ndarray:
    """Day numbers of steps 1..horizon, as ``future_calendar`` dates them."""
    steps = np.arange(1, horizon + 1)
    if freq == "month":
        last = np.datetime64(int(days.max()), "D").astype("datetime64[M]")
        return (last + steps).astype("datetime64[D]").astype(float)
    return days.max() + (freq or _freq_days(days)) * steps


def _fit_both(pdf: pd.DataFrame, horizon: int, order, seasonal_kwargs, freq: int | str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Seasonal and ARIMA forecasts for steps 1..horizon from one training frame."""
    pdf = pdf.sort_values("ds")
    days = _days(pdf["ds"])
    y = pdf["y"].to_numpy(dtype=float)
    future = _future_days(days, horizon, freq)
    m = seasonal.fit(days, y, **seasonal_kwargs)
    s_hat = seasonal.predict(m, future)[0] if m is not None else np.full(horizon, np.nan)
    row = _arima_row(None, y, order)
    a_hat = _arima_steps(row, horizon) if row["status"] == "ok" else np.full(horizon, np.nan)
    return s_hat, a_hat


def ensemble_forecast(series: DataFrame, horizon: int = 30, seasonal_weight: float = 0.6, arima_weight: float = 0.4,
                      arima_order=None, seasonal_kwargs: dict | None = None, freq: int | str | None = None) -> DataFrame:
    """Weighted blend of the seasonal and ARIMA forecasts per series and step (intervals dropped).

    ``freq`` is that of ``future_calendar``.
    """
    check_weights(seasonal_weight, arima_weight)
    kw = dict(seasonal_kwargs or {})
    schema = T.StructType([T.StructField("series_id", T.StringType()), T.StructField("step", T.IntegerType()),
                           T.StructField("seasonal_yhat", T.DoubleType()), T.StructField("arima_yhat", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        s_hat, a_hat = _fit_both(pdf, horizon, arima_order, kw, freq)
        return pd.DataFrame({"series_id": pdf["series_id"].iloc[0], "step": np.arange(1, horizon + 1, dtype="int32"),
                             "seasonal_yhat": s_hat, "arima_yhat": a_hat})

    steps = _spread(series.select("series_id", "ds", "y"), "series_id").groupBy("series_id").applyInPandas(run, schema)
    cal = future_calendar(series, horizon, freq)
    blend = F.lit(seasonal_weight) * F.col("seasonal_yhat") + F.lit(arima_weight) * F.col("arima_yhat")
    return cal.join(steps, ["series_id", "step"]).select("series_id", "step", "ds", "seasonal_yhat", "arima_yhat",
                                                         blend.alias("ensemble_yhat"))


def fold_forecasts(series: DataFrame, plan: DataFrame, horizon: int, arima_order=None, seasonal_kwargs: dict | None = None) -> DataFrame:
    """Seasonal and ARIMA forecasts of every fold in ``plan``, fitted to the fold's first ``train_size`` rows.

    Each series reaches its task once: its folds are beginnings of the same rows.
    """
    kw = dict(seasonal_kwargs or {})

    def run(rows: pd.DataFrame, folds: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ds")
        parts = [pd.DataFrame(columns=FOLD_FORECAST_SCHEMA.names)]
        for fold, size in zip(folds["fold"], folds["train_size"]):
            s_hat, a_hat = _fit_both(rows.iloc[:size], horizon, arima_order, kw)
            parts.append(pd.DataFrame({"series_id": rows["series_id"].iloc[0], "fold": int(fold), "step": np.arange(1, horizon + 1, dtype="int32"),
                                       "seasonal_yhat": s_hat, "arima_yhat": a_hat}))
        return pd.concat(parts[1:] or parts)

    rows = _spread(series.select("series_id", "ds", "y"), "series_id").groupBy("series_id")
    return rows.cogroup(_spread(plan.select("series_id", "fold", "train_size"), "series_id").groupBy("series_id")).applyInPandas(run, FOLD_FORECAST_SCHEMA)


def _fold_steps(series: DataFrame, plan: DataFrame, horizon: int, arima_order, seasonal_kwargs) -> DataFrame:
    """Test rows of every fold beside what both models forecast for them."""
    found = fold_forecasts(series, plan, horizon, arima_order, seasonal_kwargs)
    tests = fold_test_rows(series, plan, with_last_train=False).withColumnRenamed("j", "step")
    return tests.join(found, ["series_id", "fold", "step"])


def _blend(seasonal_weight: float, arima_weight: float) -> F.Column:
    return F.lit(seasonal_weight) * F.col("seasonal_yhat") + F.lit(arima_weight) * F.col("arima_yhat")


def _mape(forecast: F.Column) -> F.Column:
    return F.avg(_nan_free(ape(F.col("y"), forecast)))


def ensemble_backtest(series: DataFrame, n_splits: int = 5, horizon: int = 30, seasonal_weight: float = 0.6,
                      arima_weight: float = 0.4, arima_order=None, seasonal_kwargs: dict | None = None) -> DataFrame:
    """Refit the ensemble on every fold of every series; MAPE of the ensemble and of each model.

    A series too short for any fold has one row without fold and scores, with
    status 'insufficient_data'.
    """
    check_weights(seasonal_weight, arima_weight)
    all_folds = fold_plan(series, n_splits, horizon)
    scored = _fold_steps(series, all_folds.where(F.col("status") == "ok"), horizon, arima_order, seasonal_kwargs)
    out = scored.groupBy("series_id", "fold", "train_size", "test_size").agg(
        _mape(_blend(seasonal_weight, arima_weight)).alias("mape"),
        _mape(F.col("seasonal_yhat")).alias("seasonal_mape"),
        _mape(F.col("arima_yhat")).alias("arima_mape"),
    ).select("series_id", F.col("fold").cast("int").alias("fold"), "train_size", "test_size", "mape", "seasonal_mape", "arima_mape",
             F.lit("ok").alias("status"))
    short = all_folds.where(F.col("status") != "ok").select("series_id", "fold", "train_size", "test_size", "status")
    return out.unionByName(short, allowMissingColumns=True)


def tuned_weights(series: DataFrame, n_splits: int = 5, horizon: int = 30, threshold: float = 0.08, arima_order=None,
                  seasonal_kwargs: dict | None = None) -> DataFrame:
    """Per series with folds, the seasonal weight in tenths whose blend has the lowest mean fold MAPE.

    Ties, and series without any MAPE, take the weight nearest the default of
    0.6, then the lower. ``default_mape`` is the mean at 0.6. Status is
    'refused' where a fold's MAPE at the chosen weight is above ``threshold``.
    All weights are scored in one pass over the forecasts.
    """
    plan = fold_plan(series, n_splits, horizon).where(F.col("status") == "ok")
    steps = _fold_steps(series, plan, horizon, arima_order, seasonal_kwargs)
    folds = steps.groupBy("series_id", "fold").agg(F.array(*[_mape(_blend(w / 10, (10 - w) / 10)) for w in range(11)]).alias("mapes"))
    weights = folds.select("series_id", F.posexplode("mapes").alias("tenths", "mape")).groupBy("series_id", "tenths").agg(
        F.avg("mape").alias("mean"), F.max("mape").alias("worst"))
    order = F.struct(F.col("mean").isNull().alias("unknown"), "mean", F.abs(F.col("tenths") - DEFAULT_TENTHS).alias("away"), "tenths", "worst")
    best = weights.groupBy("series_id").agg(F.min(order).alias("best"), F.max(F.when(F.col("tenths") == DEFAULT_TENTHS, F.col("mean"))).alias("default_mape"))
    return best.select("series_id", (F.col("best.tenths") / 10).alias("seasonal_weight"), F.col("best.mean").alias("mean_mape"), "default_mape",
                       F.when(F.col("best.worst") > threshold, "refused").otherwise("ok").alias("status"))


def tuned_forecasts(series: DataFrame, n_splits: int = 5, horizon: int = 30, threshold: float = 0.08, arima_order=None,
                    seasonal_kwargs: dict | None = None) -> DataFrame:
    """Forecasts at each series' best backtested weight, for the series that pass the accuracy gate.

    The others keep their rows without a forecast: status 'refused' above
    ``threshold``, 'insufficient_data' if too short for any fold.
    """
    tuned = checkpointed(tuned_weights(series, n_splits, horizon, threshold, arima_order, seasonal_kwargs))
    passed = series.join(tuned.where("status = 'ok'").select("series_id"), "series_id", "left_semi")
    found = ensemble_forecast(passed, horizon, arima_order=arima_order, seasonal_kwargs=seasonal_kwargs)
    found = found.select("series_id", "step", _nan_free(F.col("seasonal_yhat")).alias("seasonal_yhat"), _nan_free(F.col("arima_yhat")).alias("arima_yhat"))
    rows = future_calendar(series, horizon).join(tuned, "series_id", "left").join(found, ["series_id", "step"], "left")
    yhat = F.col("seasonal_weight") * F.col("seasonal_yhat") + (1 - F.col("seasonal_weight")) * F.col("arima_yhat")
    return rows.select("series_id", "step", "ds", "seasonal_weight", "mean_mape", "default_mape",
                       F.coalesce("status", F.lit("insufficient_data")).alias("status"), "seasonal_yhat", "arima_yhat", yhat.alias("yhat"))
