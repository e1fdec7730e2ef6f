"""Reading the input tables.

Tables live as Parquet under one folder, one ``<name>.parquet`` each. Readers
apply the declared schema so that a batch with drifting physical types is
rejected or cast at the scan, not deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table of the folder, with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_txns(spark: SparkSession, path: str) -> DataFrame:
    """Landed transaction rows, read with the landing schema."""
    return spark.read.schema(schemas.RAW_TXNS).parquet(path)


def read_daily_series(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_dq_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DQ_RULES).parquet(path)


def raw_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_txns(spark, table_path(data_dir, "raw_txns"))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_daily_series(spark, table_path(data_dir, "daily_series"))


def dq_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dq_rules(spark, table_path(data_dir, "dq_rules"))
