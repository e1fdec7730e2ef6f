"""Plain SQL statements of the landing, merge, replay and streaming jobs, with ``raw_txns`` registered."""

from ledgerline.plans.marts_sql import (
    CHURN_RISK_SQL,
    CUSTOMER_DIMENSION_SQL,
    DEFAULT_RISK_SQL,
    LTV_SCD2_SQL,
    STAGED_TRANSACTIONS_SQL,
)

LANDED_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows_loaded FROM raw_txns"

# Merging later loads into staged rows, replaying loads and streaming all give the staged table.
MERGED_STAGED_SQL = STAGED_TRANSACTIONS_SQL

BUILD_MARTS_SQL = f"""
SELECT 'staged_txns' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM ({STAGED_TRANSACTIONS_SQL})
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM ({CUSTOMER_DIMENSION_SQL})
UNION ALL SELECT 'default_risk', CAST(count(*) AS BIGINT) FROM ({DEFAULT_RISK_SQL})
UNION ALL SELECT 'churn_risk', CAST(count(*) AS BIGINT) FROM ({CHURN_RISK_SQL})
UNION ALL SELECT 'ltv_history', CAST(count(*) AS BIGINT) FROM ({LTV_SCD2_SQL})
"""

STREAM_BATCH_GATE_SQL = """
SELECT ingested_at, CAST(count(*) AS BIGINT) AS row_count, count(*) >= 100 AS passed FROM raw_txns GROUP BY ingested_at
"""
