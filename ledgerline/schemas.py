"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# Landed transaction rows, exactly as daily loads append them.
RAW_TXNS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("credit_tier", T.StringType()),
    T.StructField("default_flag", T.IntegerType()),
    T.StructField("churn_flag", T.IntegerType()),
    T.StructField("ltv_segment", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

RAW_COLUMNS = [f.name for f in RAW_TXNS.fields]

# Cleaned and staged transaction rows.
STAGED_TXNS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("credit_tier", T.StringType()),
    T.StructField("default_flag", T.IntegerType()),
    T.StructField("churn_flag", T.IntegerType()),
    T.StructField("ltv_segment", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

STAGED_COLUMNS = [f.name for f in STAGED_TXNS.fields]

# One value per series and day, as fed to forecasting.
DAILY_SERIES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("y", T.DoubleType()),
])

# Declared data checks.
DQ_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("relation", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("allowed_values", T.ArrayType(T.StringType())),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])

# Declared length and digit limits of the landing table's columns.
LANDING_TEXT_LIMITS = {
    "transaction_id": 36,
    "customer_id": 36,
    "merchant_category": 64,
    "channel": 32,
    "credit_tier": 32,
    "ltv_segment": 32,
}
LANDING_FLAG_COLUMNS = ["default_flag", "churn_flag"]
