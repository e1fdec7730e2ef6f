"""Plain SQL statements of the landing checks, with ``raw_txns`` and ``dq_rules`` registered."""

from ledgerline.schemas import LANDING_FLAG_COLUMNS, LANDING_TEXT_LIMITS, RAW_COLUMNS

NOT_NULL_CHECK_SQL = "SELECT column_name, failures, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures FROM raw_txns"
    for c in RAW_COLUMNS
) + "\n)"

UNIQUE_CHECK_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS occurrences
FROM raw_txns WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""

ACCEPTED_VALUES_CHECK_SQL = """
WITH r AS (SELECT rule_id, column_name, allowed_values FROM dq_rules
           WHERE relation = 'raw_txns' AND check_name = 'accepted_values'),
v AS (SELECT 'default_flag' AS column_name, CAST(default_flag AS VARCHAR) AS value FROM raw_txns
      UNION ALL SELECT 'churn_flag', CAST(churn_flag AS VARCHAR) FROM raw_txns
      UNION ALL SELECT 'ltv_segment', ltv_segment FROM raw_txns)
SELECT r.rule_id, r.column_name, v.value AS bad_value, CAST(count(*) AS BIGINT) AS row_count
FROM r JOIN v USING (column_name)
WHERE v.value IS NOT NULL AND NOT list_contains(r.allowed_values, v.value)
GROUP BY r.rule_id, r.column_name, v.value
"""

RANGE_CHECK_SQL = """
SELECT r.rule_id, r.column_name,
       CAST(count(t.amount) FILTER (WHERE t.amount < r.min_value OR t.amount > r.max_value) AS BIGINT) AS failures,
       count(t.amount) FILTER (WHERE t.amount < r.min_value OR t.amount > r.max_value) = 0 AS passed
FROM dq_rules r CROSS JOIN raw_txns t
WHERE r.relation = 'raw_txns' AND r.check_name = 'between' AND r.column_name = 'amount'
GROUP BY r.rule_id, r.column_name
"""

LANDING_CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT transaction_id, '{c}_length' AS rule, {c} AS value FROM raw_txns WHERE length({c}) > {n}"
     for c, n in LANDING_TEXT_LIMITS.items()]
    + [f"SELECT transaction_id, '{c}_digits' AS rule, CAST({c} AS VARCHAR) AS value FROM raw_txns WHERE {c} < -9 OR {c} > 9"
       for c in LANDING_FLAG_COLUMNS]
)
