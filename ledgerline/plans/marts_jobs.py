"""Year-end jobs over a folder of tables: staging, the customer dimension and marts.

Each function takes a session and the folder holding ``raw_txns.parquet`` and
returns the DataFrame of one report, computed at the book's close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import customers as cust
from ledgerline.operators import marts, monthly, staging
from ledgerline.plans.settings import CLOSE_DATE, CLOSE_RUN_TS, MID_YEAR_DATE
from ledgerline.session import checkpointed
from ledgerline.sources import tables


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions of the folder's landing rows."""
    return staging.stage_transactions(tables.raw_txns(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows normalised and typed, one row per row."""
    return staging.clean_transactions(tables.raw_txns(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions: the latest version of every transaction id."""
    return staged(spark, data_dir)


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension over staged transactions."""
    return cust.customer_dimension(staged(spark, data_dir))


def default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 90-day and lifetime defaults per customer at the close."""
    return cust.default_rates(staged(spark, data_dir), CLOSE_DATE)


def default_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default-risk exposure mart at the close."""
    return marts.default_risk(staged(spark, data_dir), CLOSE_DATE, CLOSE_RUN_TS)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores at the close."""
    return marts.rfm_scores(customer_dimension(spark, data_dir), CLOSE_DATE).select(*marts.RFM_COLUMNS)


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn-risk mart with quintiles as computed (most active customers score 1)."""
    return marts.churn_risk(customer_dimension(spark, data_dir), CLOSE_DATE, CLOSE_RUN_TS)


def churn_risk_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn-risk mart with the documented scoring (5 is best everywhere)."""
    return marts.churn_risk(customer_dimension(spark, data_dir), CLOSE_DATE, CLOSE_RUN_TS, documented=True)


def approx_churn_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn-risk quintiles from sampled edges placed by exact counts."""
    out = marts.churn_risk(customer_dimension(spark, data_dir), CLOSE_DATE, CLOSE_RUN_TS, approximate=True)
    return out.drop("ever_churned", "current_ltv_segment", "mart_updated_at")


def tenure_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One to four dated tenure epochs per customer."""
    return marts.tenure_epochs(customer_dimension(spark, data_dir)).drop("current_ltv_segment")


def ltv_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 lifetime-value history."""
    return marts.ltv_scd2(customer_dimension(spark, data_dir), CLOSE_RUN_TS)


def ltv_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's lifetime-value segment valid at mid-2023."""
    return marts.segment_as_of(ltv_scd2(spark, data_dir), MID_YEAR_DATE)


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk bucket, churn label and current segment per customer."""
    stg = staged(spark, data_dir)
    facts = checkpointed(cust.customer_facts(stg, CLOSE_DATE))
    dim = facts.select(*cust.DIMENSION_COLUMNS)
    risk = marts.default_risk_from_facts(facts, CLOSE_RUN_TS)
    churn = marts.churn_risk(dim, CLOSE_DATE, CLOSE_RUN_TS)
    history = marts.ltv_scd2(dim, CLOSE_RUN_TS)
    return marts.customer_risk_profile(dim, risk, churn, history)


def risk_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, spend and mean default rate per risk bucket and modal tier."""
    return marts.risk_bucket_summary(default_risk(spark, data_dir))


def churn_label_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and ever-churned customers per churn label and segment."""
    return marts.churn_label_by_segment(churn_risk(spark, data_dir))


def customer_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the dimension columns and the trailing 90-day default counts at the close."""
    return cust.customer_facts(staged(spark, data_dir), CLOSE_DATE).select(
        *dict.fromkeys(cust.DIMENSION_COLUMNS + cust.RATE_COLUMNS))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend and active customers per cohort and month since the first transaction."""
    return monthly.cohort_lifetime_value(staged(spark, data_dir))


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers move between default-risk buckets from one month end to the next."""
    return monthly.risk_migration(staged(spark, data_dir))


def risk_bucket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's default-risk buckets and the days on which they changed."""
    return monthly.risk_bucket_history(staged(spark, data_dir))


def ltv_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's lifetime-value segments as they changed from load to load."""
    return monthly.segment_history(tables.raw_txns(spark, data_dir))


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and corrected rows changed each month's figures from one month of loads to the next."""
    return monthly.restatement_history(tables.raw_txns(spark, data_dir))


def mart_label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each risk bucket and churn label defaulted or fell silent in the next 90 days."""
    return monthly.label_backtest(staged(spark, data_dir))


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per customer at the close, learned from who fell silent in the last 90 days."""
    return marts.churn_probability(staged(spark, data_dir), CLOSE_DATE)
