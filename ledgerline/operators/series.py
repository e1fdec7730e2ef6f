"""Daily series for forecasting: shaping, building from transactions, calendars.

Series are long tables ``(series_id, ds, y)``. Work per series (gaps, row
numbers) uses windows partitioned by series_id: a series holds one row per
day, so its size is bounded by its span of days, whatever the table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_COLUMNS = ["series_id", "ds", "y"]


class MissingColumnsError(ValueError):
    """A series input lacks a required column."""


def clean_series(df: DataFrame, key: str = "series_id", date_col: str = "ds", value_col: str = "y") -> DataFrame:
    """Check columns, drop NULL/NaN values and collapse loaded-twice rows.

    One row per series and day; missing days stay missing (the series closes
    up) and zeros and outliers are kept.
    """
    missing = [c for c in (key, date_col, value_col) if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"series input has missing columns: {missing}")
    kept = df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    return kept.groupBy(F.col(key).alias("series_id"), F.col(date_col).cast("date").alias("ds")).agg(
        F.max(F.col(value_col).cast("double")).alias("y")
    )


def series_from_transactions(staged: DataFrame, key: str = "channel") -> DataFrame:
    """Daily spend per key value: one row per (series_id, ds) with activity.

    y is the day's summed amount as double and n_txns its row count; days
    without transactions are absent, not zero.
    """
    return (
        staged.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("series_id"), F.col("txn_date").alias("ds"))
        .agg(F.sum("amount").cast("double").alias("y"), F.count(F.lit(1)).alias("n_txns"))
    )


def numbered(series: DataFrame) -> DataFrame:
    """Add ``rn``: 1..n by ds within each series."""
    w = Window.partitionBy("series_id").orderBy("ds")
    return series.withColumn("rn", F.row_number().over(w))


def rate_by_month(staged: DataFrame, key: str = "credit_tier") -> DataFrame:
    """Defaults per transaction of each month with rows, one series per non-NULL key value."""
    return (
        staged.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("series_id"), F.trunc("txn_date", "month").alias("ds"))
        .agg((F.sum("default_flag") / F.count(F.lit(1))).alias("y"))
    )


def future_calendar(series: DataFrame, horizon: int = 30, freq: int | str | None = None) -> DataFrame:
    """Future dates per series: last date + step * frequency, steps 1..horizon.

    ``freq`` is a number of days or ``"month"`` (first days of months). By
    default it is g days when every gap between consecutive dates is g, else 1
    day (irregular gaps or a single row).
    """
    w = Window.partitionBy("series_id").orderBy("ds")
    gaps = series.select("series_id", "ds", F.datediff("ds", F.lag("ds").over(w)).alias("gap"))
    per = gaps.groupBy("series_id").agg(
        F.max("ds").alias("last_ds"), F.min("gap").alias("gmin"), F.max("gap").alias("gmax")
    )
    days = F.when(F.col("gmin").isNotNull() & (F.col("gmin") == F.col("gmax")), F.col("gmin")).otherwise(F.lit(1))
    if freq == "month":
        ds = F.add_months(F.trunc("last_ds", "month"), F.col("step"))
    else:
        ds = F.date_add("last_ds", F.col("step") * (days if freq is None else F.lit(freq)))
    steps = per.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select("series_id", F.col("step").cast("int").alias("step"), ds.alias("ds"))
