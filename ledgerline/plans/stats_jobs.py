"""Statistics jobs over staged transactions of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import staging, stats
from ledgerline.session import checkpointed
from ledgerline.sources import tables


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions, materialised once: every test reads them several times."""
    return checkpointed(staging.stage_transactions(tables.raw_txns(spark, data_dir)))


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and expected counts of merchant category by default flag."""
    t = stats.contingency(staged_rows(spark, data_dir), "merchant_category", "default_flag")
    return t.select("row_value", F.col("col_value").cast("string").alias("col_value"), "observed", "expected")


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of merchant category against default flag."""
    return stats.chi_square(staged_rows(spark, data_dir), "merchant_category", "default_flag")


def chi_square_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chi-square test within each channel."""
    rows = staged_rows(spark, data_dir).where(F.col("channel").isNotNull())
    t = stats.round_chi_square(stats.chi_square_table(rows, "merchant_category", "default_flag", by=["channel"]))
    return t.select("channel", "n", "chi2_stat", "p_value", "dof", "cramers_v", "is_significant")


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test of amount between default flags 0 and 1."""
    return stats.mann_whitney(staged_rows(spark, data_dir), "amount", "default_flag", (0, 1))


def mann_whitney_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Mann-Whitney test within each merchant category."""
    rows = staged_rows(spark, data_dir).where(F.col("merchant_category").isNotNull())
    t = stats.round_mann_whitney(stats.mann_whitney_table(rows, "amount", "default_flag", (0, 1), by=["merchant_category"]))
    cats = rows.select("merchant_category").distinct()
    out = cats.join(t, "merchant_category", "left")
    return out.select(
        "merchant_category",
        F.coalesce("n0", F.lit(0)).cast("long").alias("n0"),
        F.coalesce("n1", F.lit(0)).cast("long").alias("n1"),
        "U_statistic", "p_value", "rank_biserial_r", "is_significant",
        F.coalesce("status", F.lit("empty")).alias("status"),
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, median, mean, IQR and population std of amount per default flag."""
    return stats.round_group_stats(stats.group_stats_table(staged_rows(spark, data_dir), "amount", "default_flag"))


def statistics_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five standard tests over staged transactions."""
    return stats.statistics_battery(staged_rows(spark, data_dir))


def statistics_battery_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five standard tests per calendar month."""
    rows = staged_rows(spark, data_dir).withColumn("month", F.trunc("txn_date", "month"))
    return stats.statistics_battery(rows, by=["month"]).select("month", *stats.BATTERY_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quartiles and 95th percentile per merchant category."""
    rows = staged_rows(spark, data_dir).where(F.col("merchant_category").isNotNull())
    return stats.approx_quantiles(rows, "amount", ["merchant_category"])
