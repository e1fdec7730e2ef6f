"""Customer dimension and per-customer default rates from staged transactions.

Both are one grouped aggregation over customer_id. Every aggregate used here
(min, max, count, sum, ``mode``, ``max_by``) combines partially before the
shuffle, so a customer that holds a large share of all rows costs one small
partial state per input partition, not one huge group in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import mean_to_cents, round_ratio

DIMENSION_COLUMNS = [
    "customer_id", "first_txn_date", "last_txn_date", "total_transactions", "total_spend",
    "avg_transaction_amount", "dominant_credit_tier", "current_ltv_segment", "lifetime_defaults",
    "ever_churned", "customer_tenure_days", "first_ingested_at",
]

RATE_COLUMNS = [
    "customer_id", "txns_last_90d", "defaults_last_90d", "lifetime_defaults",
    "most_recent_txn_date", "rolling_90d_default_rate",
]

WINDOW_DAYS = 90


def as_date(value: dt.date | str | None) -> Column:
    """A date literal; None means today on the session clock."""
    if value is None:
        return F.current_date()
    return F.lit(value).cast("date")


def as_timestamp(value: dt.datetime | str | None) -> Column:
    """A timestamp_ntz literal; None means now on the session clock."""
    if value is None:
        return F.localtimestamp()
    return F.lit(value).cast("timestamp_ntz")


def customer_facts(staged: DataFrame, as_of: dt.date | str | None = None, window_days: int = WINDOW_DAYS,
                   within: Sequence[str] = ()) -> DataFrame:
    """One row per customer (and value of the columns ``within``) with the dimension columns and trailing-window counts.

    The window holds txn_date >= as_of - window_days, so it also holds any
    date after as_of. ``defaults_in_window`` is NULL when the window is empty.
    """
    in_window = F.col("txn_date") >= F.date_sub(as_date(as_of), window_days)
    latest_key = F.struct("ingested_at", "txn_date", "transaction_id")
    agg = staged.groupBy(*within, "customer_id").agg(
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast("decimal(38,2)").alias("total_spend"),
        F.mode("credit_tier", deterministic=True).alias("dominant_credit_tier"),
        F.max_by("ltv_segment", latest_key).alias("current_ltv_segment"),
        F.sum("default_flag").cast("long").alias("lifetime_defaults"),
        F.max("churn_flag").cast("int").alias("ever_churned"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.count_if(in_window).alias("txns_last_90d"),
        F.sum(F.when(in_window, F.col("default_flag"))).cast("long").alias("defaults_last_90d"),
        F.count("amount").alias("_amount_rows"),
    )
    return agg.select(
        "*",
        mean_to_cents(F.col("total_spend"), F.col("_amount_rows")).alias("avg_transaction_amount"),
        F.datediff("last_txn_date", "first_txn_date").alias("customer_tenure_days"),
        F.col("last_txn_date").alias("most_recent_txn_date"),
        F.when(F.col("txns_last_90d") == 0, F.lit(0.0))
        .otherwise(round_ratio(F.col("defaults_last_90d"), F.col("txns_last_90d"), 4))
        .alias("rolling_90d_default_rate"),
    ).drop("_amount_rows")


def customer_dimension(staged: DataFrame) -> DataFrame:
    """Customer dimension: dates, counts, spend, modal tier, latest segment, defaults, churn, tenure.

    ``dominant_credit_tier`` is the most frequent non-NULL tier, ties to the
    lowest; ``current_ltv_segment`` is the segment of the row greatest on
    (ingested_at, txn_date, transaction_id), NULL ingested_at lowest.
    """
    return customer_facts(staged).select(*DIMENSION_COLUMNS)


def default_rates(staged: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Trailing 90-day and lifetime defaults per customer and the rounded 90-day rate."""
    return customer_facts(staged, as_of).select(*RATE_COLUMNS)
