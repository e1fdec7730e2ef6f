"""Approximate quantiles and quintiles stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from compare import sf_dir
from ledgerline.operators import marts, ranking
from ledgerline.plans import marts_jobs, stats_jobs


def test_amount_quantiles_within_rank_error(spark):
    d = sf_dir("sf0.01")
    got = {r.merchant_category: r for r in stats_jobs.approx_amount_quantiles(spark, d).collect()}
    staged = stats_jobs.staged_rows(spark, d).where(F.col("merchant_category").isNotNull())
    values = {}
    for r in staged.select("merchant_category", F.col("amount").cast("double").alias("v")).collect():
        values.setdefault(r.merchant_category, []).append(r.v)
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].n == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            lo = max(1, math.floor(q * n - 0.01 * n))
            hi = min(n, math.ceil(q * n + 0.01 * n))
            assert getattr(got[cat], col) in vs[lo - 1: hi], (cat, q)


def test_approx_quintiles_match_exact_when_fully_sampled(spark):
    d = sf_dir("sf0.01")
    approx = {r.customer_id: r for r in marts_jobs.approx_churn_quintiles(spark, d).collect()}
    exact = {r.customer_id: r for r in marts_jobs.churn_risk(spark, d).collect()}
    assert set(approx) == set(exact)
    for k, r in exact.items():
        a = approx[k]
        assert (a.recency_score, a.frequency_score, a.monetary_score, a.churn_risk_quintile) == (
            r.recency_score, r.frequency_score, r.monetary_score, r.churn_risk_quintile)


def test_approx_tiles_error_bounds_with_a_small_sample(spark):
    n = 20000
    df = spark.range(n).select(F.format_string("c%06d", "id").alias("id"), (F.col("id") % 37).alias("x"))
    got = ranking.approx_tiles(df, ["x", "id"], 5, "t", total=n, sample_rows=4000).collect()
    exact = sorted(((r.x, r.id) for r in got))
    rank = {k: i + 1 for i, k in enumerate(exact)}
    tiles = {(r.x, r.id): r.t for r in got}
    q, rem = divmod(n, 5)
    sizes = [q + 1 if t < rem else q for t in range(5)]
    starts = [1 + sum(sizes[:t]) for t in range(5)]

    def exact_tile(i):
        return max(t + 1 for t in range(5) if starts[t] <= i)

    prev = 0
    for key in exact:
        t = tiles[key]
        assert t >= prev
        prev = t
        i = rank[key]
        window = range(max(1, i - int(0.005 * n)), min(n, i + int(0.005 * n)) + 1)
        assert t in {exact_tile(j) for j in window}
    counts = [sum(1 for v in tiles.values() if v == t + 1) for t in range(5)]
    assert all(abs(c - s) <= 0.01 * n for c, s in zip(counts, sizes))
