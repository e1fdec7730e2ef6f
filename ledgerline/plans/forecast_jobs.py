"""Forecasting and backtesting jobs over a folder of tables.

Daily series come from ``daily_series`` (cleaned first) or are built from
staged transactions as daily spend per channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import backtest as bt
from ledgerline.operators import forecast as fc
from ledgerline.operators import series as ser
from ledgerline.operators import hierarchy, staging
from ledgerline.session import checkpointed, new_work_dir
from ledgerline.sources import tables

HORIZON = 30
N_SPLITS = 5
GATE_THRESHOLD = 0.08


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's daily series, cleaned."""
    return ser.clean_series(tables.daily_series(spark, data_dir))


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(clean_series(spark, data_dir))


def series_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend per channel from staged transactions."""
    return ser.series_from_transactions(staging.stage_transactions(tables.raw_txns(spark, data_dir)))


def _channel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(series_from_transactions(spark, data_dir).select("series_id", "ds", "y"))


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 30 forecast dates per series."""
    return ser.future_calendar(clean_series(spark, data_dir), HORIZON)


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window folds per series (5 splits, horizon 30)."""
    return bt.backtest_folds(clean_series(spark, data_dir), N_SPLITS, HORIZON)


def mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of the previous-value forecast per series."""
    return bt.mape_previous_value(clean_series(spark, data_dir))


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold MAPEs of the last-value forecast."""
    return bt.naive_backtest(clean_series(spark, data_dir), N_SPLITS, HORIZON)


def mape_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope of fold MAPE per series."""
    return bt.mape_trend(naive_backtest(spark, data_dir))


def mape_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8% accuracy gate per series on the last-value backtest."""
    return bt.mape_gate(naive_backtest(spark, data_dir), GATE_THRESHOLD)


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold PASS/FAIL/UNDEFINED and mean MAPE."""
    return bt.backtest_summary(naive_backtest(spark, data_dir), GATE_THRESHOLD)


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-AIC ARIMA order per series."""
    return fc.arima_order_search(_series(spark, data_dir))


def arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ARIMA model row per series."""
    return fc.arima_fit(_series(spark, data_dir))


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day ARIMA forecasts per series."""
    s = _series(spark, data_dir)
    return fc.arima_forecast(checkpointed(fc.arima_fit(s)), s, HORIZON)


def seasonal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trend-and-seasonality model row per series."""
    return fc.seasonal_fit(_series(spark, data_dir))


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day seasonal forecasts with 95% intervals per series."""
    s = _series(spark, data_dir)
    return fc.seasonal_forecast(checkpointed(fc.seasonal_fit(s)), s, HORIZON)


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day 0.6/0.4 ensemble forecasts per series."""
    return fc.ensemble_forecast(_series(spark, data_dir), HORIZON)


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble, seasonal and ARIMA MAPE on every fold of every series."""
    return fc.ensemble_backtest(_series(spark, data_dir), N_SPLITS, HORIZON)


def tuned_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day forecasts at each series' best ensemble weight, for series that pass the 8% gate."""
    return fc.tuned_forecasts(_series(spark, data_dir), N_SPLITS, HORIZON, GATE_THRESHOLD)


def gate_and_report(spark: SparkSession, folds: DataFrame, report_dir: str) -> DataFrame:
    """Gate every series on its fold MAPEs and write the fold report as Parquet."""
    folds = checkpointed(folds)
    summary = bt.backtest_summary(folds, GATE_THRESHOLD)
    gate = bt.scored_gate(folds, GATE_THRESHOLD).select(
        "series_id", F.col("passed").alias("series_passed"), "max_mape", "failing_folds", F.col("status").alias("series_status"))
    sizes = folds.select(F.col("series_id").alias("_s"), F.col("fold").alias("_f"), "train_size", "test_size", "seasonal_mape", "arima_mape")
    same = (F.col("series_id") == F.col("_s")) & F.col("fold").eqNullSafe(F.col("_f"))
    report = summary.join(gate, "series_id").join(sizes, same).drop("_s", "_f")
    report.write.mode("overwrite").parquet(report_dir)
    return spark.read.parquet(report_dir)


def backtest_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean series, backtest the ensemble, gate every series at 8% MAPE, write the fold report."""
    folds = fc.ensemble_backtest(_series(spark, data_dir), N_SPLITS, HORIZON)
    return gate_and_report(spark, folds, new_work_dir(spark, "fold_report"))


def channel_backtest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and gate ensemble forecasts of daily spend per channel."""
    folds = checkpointed(fc.ensemble_backtest(_channel_series(spark, data_dir), N_SPLITS, HORIZON))
    return bt.scored_gate(folds, GATE_THRESHOLD)


def channel_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 30 days of daily spend per channel from the ensemble."""
    return fc.ensemble_forecast(_channel_series(spark, data_dir), HORIZON)


def _merchant_series(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staging.stage_transactions(tables.raw_txns(spark, data_dir))
    return checkpointed(ser.series_from_transactions(stg, key="merchant_category").select("series_id", "ds", "y"))


def merchant_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 30 days of daily spend per merchant category from the ensemble."""
    return fc.ensemble_forecast(_merchant_series(spark, data_dir), HORIZON)


def merchant_backtest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and gate ensemble forecasts of daily spend per merchant category."""
    folds = checkpointed(fc.ensemble_backtest(_merchant_series(spark, data_dir), N_SPLITS, HORIZON))
    return bt.scored_gate(folds, GATE_THRESHOLD)


def coherent_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 30 days of daily spend in total, per merchant category and per channel within it, adding up."""
    return hierarchy.coherent_spend_forecast(staging.stage_transactions(tables.raw_txns(spark, data_dir)), HORIZON)


def monthly_default_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of every credit tier in its next 12 months, from the ensemble over its months.

    A tier that a model cannot be fitted to keeps its rows, without the blend
    and with status 'insufficient_data'.
    """
    months = checkpointed(ser.rate_by_month(staging.stage_transactions(tables.raw_txns(spark, data_dir))))
    found = fc.ensemble_forecast(months, 12, freq="month").withColumnRenamed("series_id", "credit_tier")
    sizes = months.groupBy(F.col("series_id").alias("credit_tier")).agg(F.count(F.lit(1)).cast("int").alias("n_months"))
    finite = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for c in ("seasonal_yhat", "arima_yhat", "ensemble_yhat")}
    status = F.when(F.col("ensemble_yhat").isNull(), "insufficient_data").otherwise("ok")
    return found.withColumns(finite).join(sizes, "credit_tier").select(
        "credit_tier", "step", "n_months", "ds", "seasonal_yhat", "arima_yhat", "ensemble_yhat", status.alias("status"))
