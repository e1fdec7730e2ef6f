"""Streaming jobs over the landing table of a folder, read as a file stream.

Each job runs its stream until all available landing rows are consumed and
returns the maintained table. State, checkpoints and tables go to a fresh
folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import customers as cust
from ledgerline.operators import marts
from ledgerline.plans.settings import CLOSE_DATE, CLOSE_RUN_TS
from ledgerline.session import new_work_dir
from ledgerline.sources import landing, tables
from ledgerline.streaming import landing_stream as ls

STREAM_GATE_MIN_ROWS = 100


def _upsert(spark: SparkSession, data_dir: str, facts: bool = False, daily: bool = False, churn: bool = False):
    work = new_work_dir(spark, "stream")
    h = ls.StagingUpsert(f"{work}/staged", f"{work}/customers" if facts else None,
                         f"{work}/series" if daily else None, as_of=CLOSE_DATE,
                         churn_root=f"{work}/churn" if churn else None, run_ts=CLOSE_RUN_TS)
    ls.start_staging_stream(spark, tables.table_path(data_dir, "raw_txns"), f"{work}/checkpoint", h)
    return h


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_staged(spark, _upsert(spark, data_dir).staged_root)


def stream_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _upsert(spark, data_dir, facts=True)
    return landing.read_committed(spark, h.facts_root, ls.fact_schema(spark, CLOSE_DATE)).select(*cust.DIMENSION_COLUMNS)


def stream_default_window(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _upsert(spark, data_dir, facts=True)
    return landing.read_committed(spark, h.facts_root, ls.fact_schema(spark, CLOSE_DATE)).select(*cust.RATE_COLUMNS)


def stream_series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _upsert(spark, data_dir, daily=True)
    return landing.read_committed(spark, h.series_root, "series_id string, ds date, y double, n_txns bigint")


def stream_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn-risk mart, ranked anew over all customers after every micro-batch."""
    h = _upsert(spark, data_dir, facts=True, churn=True)
    schema = marts.churn_risk(spark.createDataFrame([], ls.fact_schema(spark, CLOSE_DATE)), CLOSE_DATE, CLOSE_RUN_TS).schema
    return landing.read_committed(spark, h.churn_root, schema)


def stream_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_gate")
    return ls.batch_gate_stream(spark, tables.table_path(data_dir, "raw_txns"), f"{work}/gate", f"{work}/checkpoint",
                                STREAM_GATE_MIN_ROWS)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_checks")
    return ls.quality_counts_stream(spark, tables.table_path(data_dir, "raw_txns"), tables.dq_rules(spark, data_dir),
                                    f"{work}/checks", f"{work}/checkpoint")
