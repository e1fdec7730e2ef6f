"""Plain SQL statements of what the staging and mart jobs compute.

They are written for an ANSI-style engine with ``raw_txns`` registered as a
table, and serve as independent statements of the results: the jobs
themselves are DataFrame plans, these are the specifications they are tested
against. Year-end parameters are those of ``ledgerline.plans.settings``.
"""

CLEAN_TRANSACTIONS_SQL = """
SELECT lower(trim(transaction_id, ' ')) AS transaction_id,
       lower(trim(customer_id, ' ')) AS customer_id,
       txn_date,
       CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount,
       lower(trim(merchant_category, ' ')) AS merchant_category,
       lower(trim(channel, ' ')) AS channel,
       upper(trim(credit_tier, ' ')) AS credit_tier,
       coalesce(default_flag, 0) AS default_flag,
       coalesce(churn_flag, 0) AS churn_flag,
       upper(trim(ltv_segment, ' ')) AS ltv_segment,
       ingested_at
FROM raw_txns
"""

STAGED_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at DESC NULLS LAST, customer_id DESC NULLS LAST, txn_date DESC NULLS LAST,
             amount DESC NULLS LAST, merchant_category DESC NULLS LAST, channel DESC NULLS LAST,
             credit_tier DESC NULLS LAST, default_flag DESC NULLS LAST, churn_flag DESC NULLS LAST,
             ltv_segment DESC NULLS LAST) AS rn
  FROM ({CLEAN_TRANSACTIONS_SQL}) c
) WHERE rn = 1
"""

CUSTOMER_DIMENSION_SQL = f"""
WITH staged AS ({STAGED_TRANSACTIONS_SQL}),
agg AS (
  SELECT customer_id,
         min(txn_date) AS first_txn_date,
         max(txn_date) AS last_txn_date,
         CAST(count(*) AS BIGINT) AS total_transactions,
         CAST(sum(amount) AS DECIMAL(38,2)) AS total_spend,
         CAST(sum(amount) * 100 AS HUGEINT) AS cents,
         count(amount) AS n_amount,
         CAST(sum(default_flag) AS BIGINT) AS lifetime_defaults,
         CAST(max(churn_flag) AS INTEGER) AS ever_churned,
         min(ingested_at) AS first_ingested_at
  FROM staged GROUP BY customer_id
),
tiers AS (
  SELECT customer_id, credit_tier,
         row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, credit_tier ASC) AS rn
  FROM staged WHERE credit_tier IS NOT NULL GROUP BY customer_id, credit_tier
),
latest AS (
  SELECT customer_id, ltv_segment,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY ingested_at DESC NULLS LAST, txn_date DESC, transaction_id DESC) AS rn
  FROM staged
)
SELECT a.customer_id, first_txn_date, last_txn_date, total_transactions, total_spend,
       CAST(sign(cents) * ((2 * abs(cents) + n_amount) // (2 * n_amount)) / 100 AS DECIMAL(38,2)) AS avg_transaction_amount,
       t.credit_tier AS dominant_credit_tier,
       l.ltv_segment AS current_ltv_segment,
       lifetime_defaults, ever_churned,
       CAST(last_txn_date - first_txn_date AS INTEGER) AS customer_tenure_days,
       first_ingested_at
FROM agg a
LEFT JOIN (SELECT * FROM tiers WHERE rn = 1) t USING (customer_id)
LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l USING (customer_id)
"""

DEFAULT_RATES_SQL = f"""
WITH staged AS ({STAGED_TRANSACTIONS_SQL}),
w AS (
  SELECT customer_id,
         CAST(count(*) FILTER (WHERE txn_date >= DATE '2023-12-31' - INTERVAL 90 DAY) AS BIGINT) AS txns_last_90d,
         CAST(sum(default_flag) FILTER (WHERE txn_date >= DATE '2023-12-31' - INTERVAL 90 DAY) AS BIGINT) AS defaults_last_90d,
         CAST(sum(default_flag) AS BIGINT) AS lifetime_defaults,
         max(txn_date) AS most_recent_txn_date
  FROM staged GROUP BY customer_id
)
SELECT customer_id, txns_last_90d, defaults_last_90d, lifetime_defaults, most_recent_txn_date,
       CASE WHEN txns_last_90d = 0 THEN 0.0
            ELSE sign(defaults_last_90d) * ((2 * abs(defaults_last_90d) * 10000 + txns_last_90d) // (2 * txns_last_90d)) / 10000.0
       END AS rolling_90d_default_rate
FROM w
"""

DEFAULT_RISK_SQL = f"""
WITH r AS ({DEFAULT_RATES_SQL}), c AS ({CUSTOMER_DIMENSION_SQL})
SELECT r.customer_id, c.dominant_credit_tier, r.txns_last_90d, r.defaults_last_90d, r.rolling_90d_default_rate,
       r.lifetime_defaults,
       CASE WHEN r.rolling_90d_default_rate >= 0.15 OR r.lifetime_defaults >= 5 THEN 'CRITICAL'
            WHEN r.rolling_90d_default_rate >= 0.08 OR c.dominant_credit_tier IN ('SUBPRIME', 'DEEP_SUBPRIME') THEN 'HIGH'
            WHEN r.rolling_90d_default_rate >= 0.03 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_bucket,
       c.customer_tenure_days, c.total_spend, r.most_recent_txn_date,
       TIMESTAMP '2024-01-01 00:00:00' AS mart_updated_at
FROM r LEFT JOIN c USING (customer_id)
"""

RFM_SCORES_SQL = f"""
WITH c AS ({CUSTOMER_DIMENSION_SQL}),
b AS (SELECT customer_id, CAST(DATE '2023-12-31' - last_txn_date AS INTEGER) AS days_since_last_txn,
             total_transactions AS frequency, total_spend AS monetary FROM c),
s AS (
  SELECT *, CAST(6 - ntile(5) OVER (ORDER BY days_since_last_txn ASC, customer_id ASC) AS INTEGER) AS recency_score,
         CAST(ntile(5) OVER (ORDER BY frequency DESC, customer_id ASC) AS INTEGER) AS frequency_score,
         CAST(ntile(5) OVER (ORDER BY monetary DESC, customer_id ASC) AS INTEGER) AS monetary_score
  FROM b
)
SELECT *, CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS rfm_composite_score FROM s
"""

RFM_SCORES_DOCUMENTED_SQL = RFM_SCORES_SQL.replace(
    "CAST(ntile(5) OVER (ORDER BY frequency DESC", "CAST(6 - ntile(5) OVER (ORDER BY frequency DESC"
).replace("CAST(ntile(5) OVER (ORDER BY monetary DESC", "CAST(6 - ntile(5) OVER (ORDER BY monetary DESC")


def _churn_sql(scores_sql: str) -> str:
    return f"""
WITH s AS ({scores_sql}), c AS ({CUSTOMER_DIMENSION_SQL}),
q AS (SELECT *, CAST(ntile(5) OVER (ORDER BY rfm_composite_score DESC, customer_id ASC) AS INTEGER) AS churn_risk_quintile FROM s)
SELECT q.customer_id, days_since_last_txn, frequency, monetary, recency_score, frequency_score, monetary_score,
       rfm_composite_score, churn_risk_quintile,
       ['VERY_LOW', 'LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH'][churn_risk_quintile] AS churn_risk_label,
       c.ever_churned, c.current_ltv_segment, TIMESTAMP '2024-01-01 00:00:00' AS mart_updated_at
FROM q JOIN c USING (customer_id)
"""


CHURN_RISK_SQL = _churn_sql(RFM_SCORES_SQL)
CHURN_RISK_DOCUMENTED_SQL = _churn_sql(RFM_SCORES_DOCUMENTED_SQL)

TENURE_EPOCHS_SQL = f"""
WITH c AS ({CUSTOMER_DIMENSION_SQL}),
n AS (SELECT customer_id, first_txn_date, customer_tenure_days AS t,
             CASE WHEN customer_tenure_days <= 0 THEN 1
                  ELSE least(4, greatest(1, customer_tenure_days // 90)) END AS n_epochs FROM c),
e AS (SELECT n.*, CAST(g.e AS INTEGER) AS epoch_num FROM n, generate_series(1, 4) AS g(e) WHERE g.e <= n.n_epochs)
SELECT customer_id, epoch_num, CAST(n_epochs AS INTEGER) AS n_epochs,
       CAST(first_txn_date + CAST(((epoch_num - 1) * greatest(t, 0)) // n_epochs AS INTEGER) AS DATE) AS effective_date,
       CASE WHEN epoch_num = n_epochs THEN DATE '9999-12-31'
            ELSE CAST(first_txn_date + CAST((epoch_num * greatest(t, 0)) // n_epochs AS INTEGER) AS DATE) END AS expiry_date,
       epoch_num = n_epochs AS is_current
FROM e
"""

LTV_SCD2_SQL = f"""
WITH e AS ({TENURE_EPOCHS_SQL}), c AS ({CUSTOMER_DIMENSION_SQL})
SELECT md5(e.customer_id || '|' || strftime(effective_date, '%Y-%m-%d')) AS surrogate_key,
       e.customer_id,
       CASE WHEN is_current OR n_epochs = 1 THEN c.current_ltv_segment
            WHEN epoch_num = 1 THEN 'STARTER'
            WHEN epoch_num = 2 AND n_epochs >= 3 THEN 'GROWTH'
            WHEN epoch_num = 3 AND n_epochs = 4 THEN 'LOYAL'
            ELSE c.current_ltv_segment END AS ltv_segment,
       effective_date, expiry_date, is_current, TIMESTAMP '2024-01-01 00:00:00' AS updated_at
FROM e JOIN c USING (customer_id)
"""

LTV_SEGMENT_AS_OF_SQL = f"""
SELECT customer_id, ltv_segment, effective_date, expiry_date, is_current FROM ({LTV_SCD2_SQL})
WHERE effective_date <= DATE '2023-06-30' AND DATE '2023-06-30' < expiry_date
"""

CUSTOMER_RISK_PROFILE_SQL = f"""
SELECT c.customer_id, r.risk_bucket, r.rolling_90d_default_rate, h.churn_risk_label, h.rfm_composite_score,
       l.ltv_segment, c.total_spend
FROM ({CUSTOMER_DIMENSION_SQL}) c
LEFT JOIN ({DEFAULT_RISK_SQL}) r USING (customer_id)
LEFT JOIN ({CHURN_RISK_SQL}) h USING (customer_id)
LEFT JOIN (SELECT customer_id, ltv_segment FROM ({LTV_SCD2_SQL}) WHERE is_current) l USING (customer_id)
"""

RISK_BUCKET_SUMMARY_SQL = f"""
SELECT risk_bucket, dominant_credit_tier, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_spend, avg(rolling_90d_default_rate) AS avg_default_rate
FROM ({DEFAULT_RISK_SQL}) GROUP BY risk_bucket, dominant_credit_tier
"""

CHURN_LABEL_BY_SEGMENT_SQL = f"""
SELECT churn_risk_label, current_ltv_segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE ever_churned = 1) AS BIGINT) AS ever_churned_customers
FROM ({CHURN_RISK_SQL}) GROUP BY churn_risk_label, current_ltv_segment
"""

CUSTOMER_FACTS_SQL = f"""
SELECT c.*, r.txns_last_90d, r.defaults_last_90d, r.most_recent_txn_date, r.rolling_90d_default_rate
FROM ({CUSTOMER_DIMENSION_SQL}) c JOIN ({DEFAULT_RATES_SQL}) r USING (customer_id)
"""

COHORT_LIFETIME_VALUE_SQL = f"""
WITH staged AS ({STAGED_TRANSACTIONS_SQL}),
first AS (SELECT customer_id, date_trunc('month', min(txn_date)) AS cohort FROM staged GROUP BY customer_id),
size AS (SELECT cohort, count(*) AS customers FROM first GROUP BY cohort),
months AS (
  SELECT cohort, customers, unnest(generate_series(cohort, (SELECT max(txn_date) FROM staged), INTERVAL 1 MONTH)) AS month FROM size
),
spent AS (
  SELECT cohort, date_trunc('month', txn_date) AS month, count(DISTINCT customer_id) AS active, sum(amount) AS spend
  FROM staged JOIN first USING (customer_id) GROUP BY ALL
),
run AS (
  SELECT m.cohort, m.month, customers, coalesce(active, 0) AS active, coalesce(spend, 0) AS spend,
         CAST(sum(coalesce(spend, 0)) OVER (PARTITION BY m.cohort ORDER BY m.month) AS DECIMAL(38,2)) AS total
  FROM months m LEFT JOIN spent s ON s.cohort = m.cohort AND s.month = m.month
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS month_number, customers,
       active AS active_customers, spend, total AS cumulative_spend,
       sign(total) * ((2 * CAST(abs(total) * 100 AS HUGEINT) + customers) // (2 * customers)) / 100.0 AS avg_lifetime_value
FROM run
"""

RISK_MIGRATION_SQL = f"""
WITH staged AS ({STAGED_TRANSACTIONS_SQL}),
ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(txn_date)), max(txn_date), INTERVAL 1 MONTH)) AS m FROM staged)
),
seen AS (SELECT month_end, s.* FROM ends JOIN staged s ON txn_date <= month_end),
counts AS (
  SELECT month_end, customer_id, count(*) FILTER (WHERE txn_date >= month_end - 90) AS n,
         coalesce(sum(default_flag) FILTER (WHERE txn_date >= month_end - 90), 0) AS d, sum(default_flag) AS lifetime
  FROM seen GROUP BY ALL
),
tiers AS (
  SELECT month_end, customer_id, credit_tier,
         row_number() OVER (PARTITION BY month_end, customer_id ORDER BY count(*) DESC, credit_tier) AS rn
  FROM seen WHERE credit_tier IS NOT NULL GROUP BY month_end, customer_id, credit_tier
),
rates AS (
  SELECT c.*, credit_tier,
         CASE WHEN n = 0 THEN 0 ELSE sign(d) * ((2 * abs(d) * 10000 + n) // (2 * n)) / 10000.0 END AS rate
  FROM counts c LEFT JOIN (FROM tiers WHERE rn = 1) t USING (month_end, customer_id)
),
buckets AS (
  SELECT month_end, customer_id,
         CASE WHEN rate >= 0.15 OR lifetime >= 5 THEN 'CRITICAL'
              WHEN rate >= 0.08 OR credit_tier IN ('SUBPRIME', 'DEEP_SUBPRIME') THEN 'HIGH'
              WHEN rate >= 0.03 THEN 'MEDIUM' ELSE 'LOW' END AS to_bucket
  FROM rates
),
moves AS (SELECT *, lag(to_bucket) OVER (PARTITION BY customer_id ORDER BY month_end) AS from_bucket FROM buckets)
SELECT month_end, from_bucket, to_bucket, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, from_bucket) AS share
FROM moves GROUP BY month_end, from_bucket, to_bucket
"""

RISK_BUCKET_HISTORY_SQL = f"""
WITH staged AS ({STAGED_TRANSACTIONS_SQL}),
days AS (SELECT CAST(unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY)) AS DATE) AS day FROM staged),
seen AS (SELECT day, s.* FROM days JOIN staged s ON txn_date <= day),
counts AS (
  SELECT day, customer_id, count(*) FILTER (WHERE txn_date >= day - 90) AS n,
         coalesce(sum(default_flag) FILTER (WHERE txn_date >= day - 90), 0) AS d, sum(default_flag) AS lifetime
  FROM seen GROUP BY ALL
),
tiers AS (
  SELECT day, customer_id, credit_tier, row_number() OVER (PARTITION BY day, customer_id ORDER BY count(*) DESC, credit_tier) AS rn
  FROM seen WHERE credit_tier IS NOT NULL GROUP BY day, customer_id, credit_tier
),
rates AS (
  SELECT c.*, credit_tier, CASE WHEN n = 0 THEN 0 ELSE sign(d) * ((2 * abs(d) * 10000 + n) // (2 * n)) / 10000.0 END AS rate
  FROM counts c LEFT JOIN (FROM tiers WHERE rn = 1) t USING (day, customer_id)
),
buckets AS (
  SELECT day, customer_id,
         CASE WHEN rate >= 0.15 OR lifetime >= 5 THEN 'CRITICAL'
              WHEN rate >= 0.08 OR credit_tier IN ('SUBPRIME', 'DEEP_SUBPRIME') THEN 'HIGH'
              WHEN rate >= 0.03 THEN 'MEDIUM' ELSE 'LOW' END AS risk_bucket
  FROM rates
),
opened AS (
  SELECT * FROM buckets QUALIFY risk_bucket IS DISTINCT FROM lag(risk_bucket) OVER (PARTITION BY customer_id ORDER BY day)
),
closed AS (SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS following FROM opened)
SELECT md5(customer_id || '|' || strftime(day, '%Y-%m-%d')) AS surrogate_key, customer_id, risk_bucket, day AS effective_date,
       coalesce(following, DATE '9999-12-31') AS expiry_date, following IS NULL AS is_current
FROM closed
"""

LTV_SEGMENT_HISTORY_SQL = f"""
WITH versions AS (
  SELECT *, CAST(ingested_at AS DATE) AS load, row_number() OVER (
    PARTITION BY CAST(ingested_at AS DATE), transaction_id
    ORDER BY ingested_at DESC, customer_id DESC NULLS LAST, txn_date DESC NULLS LAST, amount DESC NULLS LAST,
             merchant_category DESC NULLS LAST, channel DESC NULLS LAST, credit_tier DESC NULLS LAST, default_flag DESC,
             churn_flag DESC, ltv_segment DESC NULLS LAST) AS rn
  FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE ingested_at IS NOT NULL
),
latest AS (
  SELECT customer_id, load, ltv_segment, row_number() OVER (
    PARTITION BY customer_id, load ORDER BY ingested_at DESC, txn_date DESC, transaction_id DESC) AS newest
  FROM versions WHERE rn = 1
),
steps AS (
  SELECT customer_id, load, ltv_segment, lag(ltv_segment) OVER w AS before, row_number() OVER w AS place
  FROM latest WHERE newest = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY load)
),
opened AS (
  SELECT *, lead(load) OVER (PARTITION BY customer_id ORDER BY load) AS following
  FROM steps WHERE place = 1 OR ltv_segment IS DISTINCT FROM before
)
SELECT md5(customer_id || '|' || strftime(load, '%Y-%m-%d')) AS surrogate_key, customer_id, ltv_segment, load AS effective_date,
       coalesce(following, DATE '9999-12-31') AS expiry_date, following IS NULL AS is_current
FROM opened
"""

RESTATEMENT_HISTORY_SQL = f"""
WITH cleaned AS ({CLEAN_TRANSACTIONS_SQL}),
loads AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS DATE) AS load_month,
         max(ingested_at) AS latest
  FROM cleaned
),
versions AS (
  SELECT load_month, c.*, row_number() OVER (
    PARTITION BY load_month, transaction_id
    ORDER BY ingested_at DESC NULLS LAST, customer_id DESC NULLS LAST, txn_date DESC NULLS LAST, amount DESC NULLS LAST,
             merchant_category DESC NULLS LAST, channel DESC NULLS LAST, credit_tier DESC NULLS LAST, default_flag DESC,
             churn_flag DESC, ltv_segment DESC NULLS LAST) AS rn
  FROM loads JOIN cleaned c ON date_trunc('month', coalesce(ingested_at, latest)) <= load_month
),
cells AS (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS txn_month, load_month, count(*) AS n, coalesce(sum(amount), 0) AS spend, sum(default_flag) AS defaults
  FROM versions WHERE rn = 1 GROUP BY ALL
),
months AS (SELECT txn_month, min(load_month) AS first FROM cells GROUP BY txn_month)
SELECT m.txn_month, l.load_month, coalesce(n, 0) AS transactions, coalesce(spend, 0) AS spend, defaults / n AS default_rate,
       coalesce(spend, 0) - lag(coalesce(spend, 0)) OVER (PARTITION BY m.txn_month ORDER BY l.load_month) AS spend_change
FROM months m JOIN loads l ON l.load_month >= first LEFT JOIN cells c ON c.txn_month = m.txn_month AND c.load_month = l.load_month
"""
