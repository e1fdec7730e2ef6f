"""Plain SQL statements of the series and stand-in backtest jobs, with
``daily_series`` and ``raw_txns`` registered (horizon 30, 5 splits, gate 8%)."""

from ledgerline.plans.marts_sql import STAGED_TRANSACTIONS_SQL

CLEAN_SERIES_SQL = """
SELECT series_id, ds, max(y) AS y FROM daily_series
WHERE y IS NOT NULL AND NOT isnan(y)
GROUP BY series_id, ds
"""

SERIES_FROM_TRANSACTIONS_SQL = f"""
SELECT channel AS series_id, txn_date AS ds, CAST(sum(amount) AS DOUBLE) AS y, CAST(count(*) AS BIGINT) AS n_txns
FROM ({STAGED_TRANSACTIONS_SQL}) WHERE channel IS NOT NULL GROUP BY channel, txn_date
"""

FUTURE_CALENDAR_SQL = f"""
WITH s AS ({CLEAN_SERIES_SQL}),
g AS (SELECT series_id, ds, ds - lag(ds) OVER (PARTITION BY series_id ORDER BY ds) AS gap FROM s),
f AS (SELECT series_id, max(ds) AS last_ds,
             CASE WHEN min(gap) IS NOT NULL AND min(gap) = max(gap) THEN min(gap) ELSE 1 END AS freq FROM g GROUP BY series_id)
SELECT series_id, CAST(step AS INTEGER) AS step, CAST(last_ds + CAST(step * freq AS INTEGER) AS DATE) AS ds
FROM f, range(1, 31) t(step)
"""

_NUMBERED = f"""
SELECT series_id, ds, y, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS rn FROM ({CLEAN_SERIES_SQL})
"""

_PLAN = f"""
WITH c AS (SELECT series_id, count(*) AS n FROM ({CLEAN_SERIES_SQL}) GROUP BY series_id),
m AS (SELECT series_id, n, greatest(60, n // 6) AS min_train FROM c),
p AS (SELECT *, greatest(1, (n - min_train - 30) // 4) AS step FROM m)
SELECT series_id, n, min_train, step, CAST(f AS INTEGER) AS fold, CAST(min_train + (f - 1) * step AS INTEGER) AS train_size
FROM p, range(1, 6) t(f)
WHERE n >= min_train + 30 AND min_train + (f - 1) * step + 30 <= n
"""

BACKTEST_FOLDS_SQL = f"""
WITH num AS ({_NUMBERED}), plan AS ({_PLAN}),
c AS (SELECT series_id, count(*) AS n FROM ({CLEAN_SERIES_SQL}) GROUP BY series_id)
SELECT plan.series_id, fold, train_size, 30 AS test_size,
       a.ds AS train_end_ds, b.ds AS test_start_ds, e.ds AS test_end_ds, 'ok' AS status
FROM plan
JOIN num a ON a.series_id = plan.series_id AND a.rn = plan.train_size
JOIN num b ON b.series_id = plan.series_id AND b.rn = plan.train_size + 1
JOIN num e ON e.series_id = plan.series_id AND e.rn = plan.train_size + 30
UNION ALL
SELECT series_id, NULL, NULL, NULL, NULL, NULL, NULL, 'insufficient_data' FROM c
WHERE n < greatest(60, n // 6) + 30
"""

MAPE_SQL = f"""
WITH p AS (SELECT series_id, y AS actual, lag(y) OVER (PARTITION BY series_id ORDER BY ds) AS fc FROM ({CLEAN_SERIES_SQL}))
SELECT series_id, count(CASE WHEN actual <> 0 AND fc IS NOT NULL THEN 1 END) AS n_scored,
       avg(CASE WHEN actual <> 0 THEN abs(actual - fc) / abs(actual) END) AS mape
FROM p GROUP BY series_id
"""

NAIVE_BACKTEST_SQL = f"""
WITH num AS ({_NUMBERED}), plan AS ({_PLAN})
SELECT plan.series_id, plan.fold, plan.train_size, 30 AS test_size,
       avg(CASE WHEN t.y <> 0 THEN abs(t.y - l.y) / abs(t.y) END) AS mape
FROM plan
JOIN num l ON l.series_id = plan.series_id AND l.rn = plan.train_size
JOIN num t ON t.series_id = plan.series_id AND t.rn > plan.train_size AND t.rn <= plan.train_size + 30
GROUP BY plan.series_id, plan.fold, plan.train_size
"""

MAPE_TREND_SQL = f"""
SELECT series_id, CAST(count(*) AS INTEGER) AS n_folds,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE coalesce(regr_slope(mape, fold), 0.0) END AS slope,
       CASE WHEN count(*) = 1 THEN false ELSE coalesce(regr_slope(mape, fold), 0.0) > 0 END AS degrading
FROM ({NAIVE_BACKTEST_SQL}) WHERE mape IS NOT NULL GROUP BY series_id
"""

MAPE_GATE_SQL = f"""
SELECT series_id, NOT coalesce(bool_or(mape > 0.08), false) AS passed, max(mape) AS max_mape,
       coalesce(list_sort(list(fold) FILTER (WHERE mape > 0.08)), []) AS failing_folds
FROM ({NAIVE_BACKTEST_SQL}) GROUP BY series_id
"""

BACKTEST_SUMMARY_SQL = f"""
SELECT series_id, fold, mape,
       CASE WHEN mape IS NULL THEN 'UNDEFINED' WHEN mape > 0.08 THEN 'FAIL' ELSE 'PASS' END AS status,
       avg(mape) OVER (PARTITION BY series_id) AS mean_mape
FROM ({NAIVE_BACKTEST_SQL})
"""
