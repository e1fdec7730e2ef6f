"""Landing checks against their SQL statements, the full report's shape, and the row-count gate."""

import pytest

from compare import assert_same_rows, duck_tables, sf_dir
from ledgerline.operators import quality
from ledgerline.plans import quality_jobs as jobs
from ledgerline.plans import quality_sql as sql

CASES = [
    ("not_null_check", sql.NOT_NULL_CHECK_SQL),
    ("unique_check", sql.UNIQUE_CHECK_SQL),
    ("accepted_values_check", sql.ACCEPTED_VALUES_CHECK_SQL),
    ("range_check", sql.RANGE_CHECK_SQL),
    ("landing_constraint_violations", sql.LANDING_CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, folder, name, statement):
    d = sf_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck_tables(d), statement)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quality_report_has_every_rule(spark, folder):
    d = sf_dir(folder)
    rep = {r.rule_id: r for r in jobs.quality_report(spark, d).collect()}
    rules = duck_tables(d).sql("SELECT rule_id, relation, check_name FROM dq_rules").fetchall()
    assert set(rep) == {r[0] for r in rules}
    raw_unique = [r for r in rules if r[1] == "raw_txns" and r[2] == "unique"][0][0]
    assert rep[raw_unique].passed is False and rep[raw_unique].failures > 0
    staged_unique = [r for r in rules if r[1] == "staged_txns" and r[2] == "unique"][0][0]
    assert rep[staged_unique].failures == 0
    for r in rep.values():
        assert r.failures is not None and r.passed == (r.failures == 0)


def test_quality_report_counts_rows(spark):
    # Made-up rows: one NULL id, one id twice, one bad flag.
    raw = spark.createDataFrame(
        [("a", 1), ("a", 0), (None, 2), ("b", None)], "transaction_id string, default_flag int")
    rules = spark.createDataFrame(
        [(1, "t", "transaction_id", "not_null", None, None, None),
         (2, "t", "transaction_id", "unique", None, None, None),
         (3, "t", "default_flag", "accepted_values", ["0", "1"], None, None),
         (4, "t", "default_flag", "between", None, 0.0, 1.0)],
        "rule_id long, relation string, column_name string, check_name string, allowed_values array<string>, min_value double, max_value double")
    got = {r.rule_id: (r.failures, r.passed) for r in quality.quality_report(rules, {"t": raw}).collect()}
    assert got == {1: (1, False), 2: (2, False), 3: (1, False), 4: (1, False)}


def test_row_count_gate(spark):
    df = spark.range(10).toDF("x")
    assert quality.row_count_gate(df, 10).count() == 10
    with pytest.raises(ValueError, match="Record count validation FAILED"):
        quality.row_count_gate(df, 11)
