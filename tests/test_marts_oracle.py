"""Staging, customer and mart jobs against their SQL statements, on the small and the odd tables."""

import pytest

from compare import assert_same_rows, duck_tables, sf_dir
from ledgerline.plans import marts_jobs as jobs
from ledgerline.plans import marts_sql as sql

CASES = [
    ("clean_transactions", sql.CLEAN_TRANSACTIONS_SQL),
    ("dedup_transactions", sql.STAGED_TRANSACTIONS_SQL),
    ("customer_dimension", sql.CUSTOMER_DIMENSION_SQL),
    ("default_rates", sql.DEFAULT_RATES_SQL),
    ("default_risk", sql.DEFAULT_RISK_SQL),
    ("rfm_scores", sql.RFM_SCORES_SQL),
    ("churn_risk", sql.CHURN_RISK_SQL),
    ("churn_risk_documented", sql.CHURN_RISK_DOCUMENTED_SQL),
    ("tenure_epochs", sql.TENURE_EPOCHS_SQL),
    ("ltv_scd2", sql.LTV_SCD2_SQL),
    ("ltv_segment_as_of", sql.LTV_SEGMENT_AS_OF_SQL),
    ("customer_risk_profile", sql.CUSTOMER_RISK_PROFILE_SQL),
    ("risk_bucket_summary", sql.RISK_BUCKET_SUMMARY_SQL),
    ("churn_label_by_segment", sql.CHURN_LABEL_BY_SEGMENT_SQL),
    ("customer_facts", sql.CUSTOMER_FACTS_SQL),
    ("cohort_lifetime_value", sql.COHORT_LIFETIME_VALUE_SQL),
    ("risk_migration", sql.RISK_MIGRATION_SQL),
    ("ltv_segment_history", sql.LTV_SEGMENT_HISTORY_SQL),
    ("risk_bucket_history", sql.RISK_BUCKET_HISTORY_SQL),
    ("restatement_history", sql.RESTATEMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, statement):
    d = sf_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck_tables(d), statement)
