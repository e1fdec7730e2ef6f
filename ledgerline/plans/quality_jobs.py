"""Data-check jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import customers as cust
from ledgerline.operators import marts, quality, staging
from ledgerline.plans.settings import CLOSE_DATE, CLOSE_RUN_TS, MIN_FOLDER_ROWS
from ledgerline.session import checkpointed
from ledgerline.sources import tables


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every landing column."""
    return quality.not_null_check(tables.raw_txns(spark, data_dir))


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing transaction ids, as stored, that occur more than once."""
    return quality.unique_check(tables.raw_txns(spark, data_dir), "transaction_id")


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing values outside the declared sets, per rule and value."""
    return quality.accepted_values_check(tables.raw_txns(spark, data_dir), tables.dq_rules(spark, data_dir))


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing amounts outside the declared inclusive range."""
    return quality.range_check(tables.raw_txns(spark, data_dir), tables.dq_rules(spark, data_dir))


def landing_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows breaking the declared length and digit limits."""
    return quality.landing_constraint_violations(tables.raw_txns(spark, data_dir))


def row_count_gate(spark: SparkSession, data_dir: str, min_rows: int = MIN_FOLDER_ROWS) -> DataFrame:
    """The folder's landing rows unchanged, or an error when there are fewer than ``min_rows``."""
    return quality.row_count_gate(tables.raw_txns(spark, data_dir), min_rows)


def checked_relations(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Landing rows and every relation the jobs build, at the book's close."""
    raw = tables.raw_txns(spark, data_dir)
    stg = checkpointed(staging.stage_transactions(raw))
    facts = checkpointed(cust.customer_facts(stg, CLOSE_DATE))
    dim = facts.select(*cust.DIMENSION_COLUMNS)
    return {
        "raw_txns": raw,
        "staged_txns": stg,
        "customers": dim,
        "default_risk": marts.default_risk_from_facts(facts, CLOSE_RUN_TS),
        "churn_risk": marts.churn_risk(dim, CLOSE_DATE, CLOSE_RUN_TS),
        "ltv_history": marts.ltv_scd2(dim, CLOSE_RUN_TS),
    }


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check over landing rows and the built relations."""
    return quality.quality_report(tables.dq_rules(spark, data_dir), checked_relations(spark, data_dir))


def quality_report_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check over each landing load as if it were the whole table.

    A load is the rows with one ``ingested_at``; those without form one load.
    Staged rows, customers and marts are built within each load, all loads in
    the same jobs, so a bad load shows whatever came before or after it.
    """
    load = ["load"]
    raw = tables.raw_txns(spark, data_dir).withColumn("load", F.struct("ingested_at"))  # a key that is never NULL itself
    cleaned = staging.clean_transactions(raw).withColumn("load", F.struct("ingested_at"))
    stg = checkpointed(staging.latest_versions(cleaned, load))
    facts = checkpointed(cust.customer_facts(stg, CLOSE_DATE, within=load))
    dim = facts.select("load", *cust.DIMENSION_COLUMNS)
    relations = {
        "raw_txns": raw,
        "staged_txns": stg,
        "customers": dim,
        "default_risk": marts.default_risk_from_facts(facts, CLOSE_RUN_TS, load),
        "churn_risk": marts.churn_risk_within(dim, load, CLOSE_DATE, CLOSE_RUN_TS),
        "ltv_history": marts.ltv_scd2(dim, CLOSE_RUN_TS, load),
    }
    report = quality.quality_report_within(tables.dq_rules(spark, data_dir), relations, "load", facts.select("load").distinct())
    return report.select("load.ingested_at", *quality.REPORT_COLUMNS)
