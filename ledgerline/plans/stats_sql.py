"""Plain SQL statements of the statistics jobs that SQL can state, with ``raw_txns`` registered.

Chi-square tails use Q(a, x) = 1 - sum_j x^(a+j) e^(-x) / Gamma(a+j+1), summed
to 2,000 terms, which is exact to far below the reported precision for the
statistics these tables produce.
"""

from ledgerline.plans.marts_sql import STAGED_TRANSACTIONS_SQL


def _chi_square_sql(a: str, b: str, by: str | None) -> str:
    key = f"{by}, " if by else ""
    keyed = f"{by}" if by else "0"
    return f"""
WITH s AS ({STAGED_TRANSACTIONS_SQL}),
k AS (SELECT {keyed} AS g, {a} AS a, {b} AS b FROM s WHERE {a} IS NOT NULL AND {b} IS NOT NULL {f"AND {by} IS NOT NULL" if by else ""}),
cells AS (SELECT g, a, b, count(*) AS o FROM k GROUP BY g, a, b),
ra AS (SELECT g, a, sum(o) AS rt FROM cells GROUP BY g, a),
cb AS (SELECT g, b, sum(o) AS ct FROM cells GROUP BY g, b),
nn AS (SELECT g, sum(o) AS n FROM cells GROUP BY g),
grid AS (SELECT ra.g, ra.a, cb.b, coalesce(cells.o, 0) AS o, CAST(rt AS DOUBLE) * ct / n AS e, n
         FROM ra JOIN cb USING (g) JOIN nn USING (g) LEFT JOIN cells ON cells.g = ra.g AND cells.a = ra.a AND cells.b = cb.b),
d AS (SELECT g, count(DISTINCT a) AS r, count(DISTINCT b) AS kk, any_value(n) AS n FROM grid GROUP BY g),
st AS (SELECT g, r, kk, d.n AS n, CAST((r - 1) * (kk - 1) AS INTEGER) AS dof,
              sum(power(CASE WHEN (r - 1) * (kk - 1) = 1 THEN greatest(abs(o - e) - 0.5, 0) ELSE abs(o - e) END, 2) / e) AS raw_stat
       FROM grid JOIN d USING (g) GROUP BY g, r, kk, d.n),
st2 AS (SELECT *, CASE WHEN dof = 0 THEN 0.0 ELSE raw_stat END AS stat FROM st),
pv AS (SELECT st2.*, CASE WHEN dof = 0 OR stat <= 0 THEN 1.0
                     ELSE greatest(0.0, 1 - (SELECT sum(exp((dof / 2.0 + j) * ln(stat / 2.0) - stat / 2.0 - lgamma(dof / 2.0 + j + 1)))
                                             FROM range(0, 2000) t(j))) END AS p
       FROM st2)
SELECT {"g AS " + by + ", " if by else ""}CAST(n AS BIGINT) AS n, round(stat, 4) AS chi2_stat, round(p, 6) AS p_value, dof,
       CASE WHEN dof = 0 THEN NULL ELSE round(sqrt(stat / (n * (least(r, kk) - 1))), 4) END AS cramers_v,
       p < 0.05 AS is_significant{", r, kk" if not by else ""}
FROM pv
"""


CHI_SQUARE_SQL = f"""
SELECT 'chi_square' AS test, 'merchant_category' AS col_categorical, 'default_flag' AS col_binary,
       chi2_stat, p_value, dof, [CAST(r AS INTEGER), CAST(kk AS INTEGER)] AS expected_freq_shape, cramers_v, is_significant,
       0.05 AS alpha
FROM ({_chi_square_sql("merchant_category", "default_flag", None)})
"""

CHI_SQUARE_BY_CHANNEL_SQL = _chi_square_sql("merchant_category", "default_flag", "channel")

CONTINGENCY_TABLE_SQL = f"""
WITH s AS ({STAGED_TRANSACTIONS_SQL}),
k AS (SELECT merchant_category AS a, default_flag AS b FROM s WHERE merchant_category IS NOT NULL AND default_flag IS NOT NULL),
cells AS (SELECT a, b, count(*) AS o FROM k GROUP BY a, b),
ra AS (SELECT a, sum(o) AS rt FROM cells GROUP BY a),
cb AS (SELECT b, sum(o) AS ct FROM cells GROUP BY b),
nn AS (SELECT sum(o) AS n FROM cells)
SELECT ra.a AS row_value, CAST(cb.b AS VARCHAR) AS col_value, CAST(coalesce(cells.o, 0) AS BIGINT) AS observed,
       CAST(rt AS DOUBLE) * ct / n AS expected
FROM ra CROSS JOIN cb CROSS JOIN nn LEFT JOIN cells ON cells.a = ra.a AND cells.b = cb.b
"""

GROUP_STATS_SQL = f"""
WITH s AS ({STAGED_TRANSACTIONS_SQL})
SELECT default_flag AS group_value, CAST(count(*) AS BIGINT) AS n,
       round(quantile_cont(CAST(amount AS DOUBLE), 0.5), 4) AS median,
       round(avg(CAST(amount AS DOUBLE)), 4) AS mean,
       round(quantile_cont(CAST(amount AS DOUBLE), 0.75) - quantile_cont(CAST(amount AS DOUBLE), 0.25), 4) AS iqr,
       round(stddev_pop(CAST(amount AS DOUBLE)), 4) AS std
FROM s WHERE default_flag IS NOT NULL AND amount IS NOT NULL
GROUP BY default_flag
"""
