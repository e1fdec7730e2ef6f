"""Staged transactions: typed, normalised rows reduced to one version per id.

Text keys and labels are case-normalised and trimmed, money becomes
decimal(18,2) and missing flags default to 0. Deduplication keeps, for every
normalised transaction id, the version with the latest ``ingested_at`` (NULL
earliest), ties going to the greatest row on the remaining columns. That
choice is the maximum of a total order, so it is associative, commutative and
idempotent: the result does not depend on row order, partitioning, how rows
are split into loads, or loads being replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import lower_trim, upper_trim
from ledgerline.schemas import STAGED_COLUMNS

# Columns after transaction_id, in the order that breaks ties between versions.
VERSION_ORDER = [
    "ingested_at", "customer_id", "txn_date", "amount", "merchant_category", "channel",
    "credit_tier", "default_flag", "churn_flag", "ltv_segment",
]


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Normalise text, cast types and default the flags; one row out per row in.

    Money is cast from the double's shortest decimal spelling, halves away from
    zero (1.005 -> 1.01). A non-finite amount, which no decimal can hold,
    becomes NULL instead of failing the load.
    """
    return raw.select(
        lower_trim(F.col("transaction_id")).alias("transaction_id"),
        lower_trim(F.col("customer_id")).alias("customer_id"),
        F.col("txn_date").cast("date").alias("txn_date"),
        F.expr("try_cast(amount AS DECIMAL(18,2))").alias("amount"),
        lower_trim(F.col("merchant_category")).alias("merchant_category"),
        lower_trim(F.col("channel")).alias("channel"),
        upper_trim(F.col("credit_tier")).alias("credit_tier"),
        F.coalesce(F.col("default_flag").cast("int"), F.lit(0)).alias("default_flag"),
        F.coalesce(F.col("churn_flag").cast("int"), F.lit(0)).alias("churn_flag"),
        upper_trim(F.col("ltv_segment")).alias("ltv_segment"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    )


def latest_versions(cleaned: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the winning version of each cleaned transaction id, or of each id within the columns ``within``.

    Top-1 per id by (ingested_at, other columns) descending, NULLs last, which
    is a total order on distinct rows, so the winner is unique up to exact
    copies. Spark plans the rank filter as a partial group limit before the
    shuffle on transaction_id and a final one after it.
    """
    order = [F.col(c).desc_nulls_last() for c in VERSION_ORDER]
    w = Window.partitionBy(*within, "transaction_id").orderBy(*order)
    return cleaned.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*within, *STAGED_COLUMNS)


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Raw landed rows to staged transactions (clean, then latest version per id)."""
    return latest_versions(clean_transactions(raw))


def merge_batch(staged: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """Upsert a raw batch into staged rows: the batch's best version of an id
    replaces the staged one when it wins the version order; new ids are added.

    Because the winner is a maximum, merging is the dedup of the union, and a
    batch merged twice changes nothing.
    """
    return latest_versions(staged.select(*STAGED_COLUMNS).unionByName(clean_transactions(raw_batch)))
