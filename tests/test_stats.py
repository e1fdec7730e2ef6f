"""Hypothesis tests: known values, a brute-force U, range-split invariance and SQL statements."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_tables, sf_dir
from ledgerline.functions.distributions import arrangements_up_to, exact_two_sided_p
from ledgerline.operators import ranking, stats
from ledgerline.plans import stats_jobs as jobs
from ledgerline.plans import stats_sql as sql


def _table(spark, matrix):
    rows = []
    for i, row in enumerate(matrix):
        for j, count in enumerate(row):
            rows += [(f"r{i}", j)] * count
    return spark.createDataFrame(rows, "a string, b int")


def test_chi_square_yates(spark):
    r = stats.chi_square(_table(spark, [[10, 20], [20, 10]]), "a", "b").first()
    assert (r.chi2_stat, r.p_value, r.dof, r.cramers_v) == (5.4, 0.020137, 1, 0.3)
    assert r.expected_freq_shape == [2, 2] and r.is_significant


def test_chi_square_zero_cells(spark):
    r = stats.chi_square(_table(spark, [[10, 0], [0, 10], [5, 5]]), "a", "b").first()
    assert (r.chi2_stat, r.p_value, r.dof, r.cramers_v) == (20.0, 0.000045, 2, 0.8165)


def test_chi_square_single_column_has_no_v(spark):
    r = stats.chi_square(_table(spark, [[3], [4]]), "a", "b").first()
    assert (r.chi2_stat, r.p_value, r.dof, r.cramers_v) == (0.0, 1.0, 0, None)


def test_contingency_fills_zero_cells(spark):
    t = stats.contingency(_table(spark, [[10, 0], [0, 10], [5, 5]]), "a", "b").collect()
    assert len(t) == 6 and sum(r.observed for r in t) == 30
    assert abs(sum(r.expected for r in t) - 30) < 1e-9


def _u_frame(spark, x, y):
    return spark.createDataFrame([(float(v), 0) for v in x] + [(float(v), 1) for v in y], "v double, g int")


def test_mann_whitney_exact(spark):
    r = stats.mann_whitney(_u_frame(spark, [1, 2, 3], [4, 5, 6]), "v", "g").first()
    assert (r.U_statistic, r.p_value, r.rank_biserial_r) == (0.0, 0.1, 1.0)


def test_mann_whitney_ties(spark):
    r = stats.mann_whitney(_u_frame(spark, [1, 2, 2], [2, 3, 4]), "v", "g").first()
    assert (r.U_statistic, r.p_value, r.rank_biserial_r) == (1.0, 0.16416, 0.7778)


def test_mann_whitney_empty_group_raises(spark):
    with pytest.raises(ValueError, match="empty"):
        stats.mann_whitney(_u_frame(spark, [1, 2, 3], []), "v", "g")


def test_group_stats_descriptives(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (4.0, 0), (8.0, 0)], "v double, g int")
    r = stats.round_group_stats(stats.group_stats_table(df, "v", "g")).first()
    assert (r.n, r.median, r.mean, r.iqr, r.std) == (4, 3.0, 3.75, 3.25, 2.681)


def test_exact_u_matches_enumeration():
    for m, n in [(1, 1), (1, 6), (2, 3), (3, 3), (3, 7), (5, 6), (8, 2)]:
        found = [sum(a > b for i, a in enumerate(chosen) for b in range(m + n) if b not in chosen) for chosen in itertools.combinations(range(m + n), m)]
        for u in range(m * n + 1):
            assert arrangements_up_to(u, *sorted((m, n))) == sum(x <= u for x in found)
            assert exact_two_sided_p(u, m, n) == min(1, 2 * sum(x <= min(u, m * n - u) for x in found) / len(found))
    assert exact_two_sided_p(0, 3, 3) == pytest.approx(0.1)


def test_exact_u_of_a_few_rows_against_very_many():
    """The sum of eight uniform ranks is nearly normal; the work does not grow with the other group."""
    m, n = 8, 10**12
    sd = math.sqrt(m * n * (m + n + 1) / 12)
    for z in (0.5, 1.0, 2.0):
        p = exact_two_sided_p(m * n / 2 + z * sd, n, m)
        assert p == pytest.approx(math.erfc(z / math.sqrt(2)), abs=0.01)
        assert p == exact_two_sided_p(m * n / 2 - z * sd, m, n)


def test_chi_square_of_sparse_and_weighted_tables(spark):
    """Most cells of these tables are empty; every one of them counts."""
    rng = random.Random(3)
    rows = [(k, rng.randrange(9), rng.randrange(7) ** 2 // 6, rng.randint(1, 4)) for k in range(3) for _ in range(14)]
    found = stats.chi_square_table(spark.createDataFrame(rows, "key int, a int, b int, w int"), "a", "b", ["key"], weight="w").collect()
    for r in found:
        own = [x[1:] for x in rows if x[0] == r.key]
        total = sum(w for *_, w in own)
        cells = [(sum(w for x, y, w in own if (x, y) == (a, b)), sum(w for x, _, w in own if x == a) * sum(w for _, y, w in own if y == b) / total)
                 for a in {x for x, *_ in own} for b in {y for _, y, _ in own}]
        assert len(cells) == r.r * r.k and r.n == total
        assert r.chi2_stat == pytest.approx(sum((o - e) ** 2 / e for o, e in cells))


def test_u_equals_pairwise_count_per_key_across_ranges(spark):
    rng = random.Random(7)
    rows = [(k, float(rng.randint(0, 40)), rng.choice([0, 1])) for k in ("a", "b", "c") for _ in range(120)]
    rows += [("d", 5.0, 0)]  # a key with one group empty
    df = spark.createDataFrame(rows, "k string, v double, g int")
    got = {r.k: r for r in stats.mann_whitney_table(df, "v", "g", by=["k"]).collect()}
    for k in ("a", "b", "c"):
        x = [v for kk, v, g in rows if kk == k and g == 0]
        y = [v for kk, v, g in rows if kk == k and g == 1]
        u = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in x for b in y)
        assert got[k].U_statistic == pytest.approx(u)
        assert got[k].status == "ok"
    assert got["d"].status == "empty" and got["d"].U_statistic is None


def test_running_sums_do_not_depend_on_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), i, rng.randint(1, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, o int, w int")
    one = ranking.running_sums(df, ["o"], ["w"], ["k"], ranges=1)
    many = ranking.running_sums(df, ["o"], ["w"], ["k"], ranges=7)
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in many.collect())
    assert a == b
    for k, o, w in rows[:20]:
        want = sum(ww for kk, oo, ww in rows if kk == k and oo < o)
        assert [r[3] for r in a if r[0] == k and r[1] == o] == [want]


def test_exact_tiles_match_ntile_when_spans_are_narrowed(spark):
    rng = random.Random(5)
    rows = [(f"c{i:03d}", rng.randint(0, 6)) for i in range(103)]
    df = spark.createDataFrame(rows, "id string, x int")
    got = {r.id: r.t for r in ranking.exact_tiles(df, ["x", "id"], 5, "t", sample_rows=20).collect()}
    want = {r.id: r.t for r in df.select("id", F.expr("ntile(5) over (order by x, id)").alias("t")).collect()}
    assert got == want


def test_numbers_and_sums_keep_rows_with_null_keys(spark):
    rows = [(None if i % 2 else "a", i % 5 if i % 3 else None, 1) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, o int, w int").withColumn("id", F.monotonically_increasing_id())
    sums = ranking.running_sums(df, ["o", "id"], ["w"], ["k"], ranges=6).collect()
    numbers = ranking.row_numbers(df, ["k"], ["o"], "n", ranges=6).collect()
    for found, name in ((sums, "w_before"), (numbers, "n")):
        for key in (None, "a"):
            assert sorted(r[name] for r in found if r.k == key) == list(range(20))
    assert [r.o for r in sorted(numbers, key=lambda r: r.n) if r.k == "a"] == sorted((r[1] for r in rows if r[0] == "a"), key=lambda o: (o is not None, o))


STATEMENTS = [
    ("contingency_table", sql.CONTINGENCY_TABLE_SQL),
    ("chi_square", sql.CHI_SQUARE_SQL),
    ("chi_square_by_channel", sql.CHI_SQUARE_BY_CHANNEL_SQL),
    ("group_stats", sql.GROUP_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,statement", STATEMENTS, ids=[s[0] for s in STATEMENTS])
def test_stats_match_sql(spark, folder, name, statement):
    d = sf_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck_tables(d), statement)


def test_battery_rows(spark):
    out = jobs.statistics_battery(spark, sf_dir("sf0.001")).collect()
    assert len(out) == 5 and {r.status for r in out} <= {"ok", "failed"}
    by_month = jobs.statistics_battery_by_month(spark, sf_dir("sf0.001"))
    assert by_month.groupBy("month").count().where("count != 5").count() == 0


def test_exact_tiles_with_small_samples(spark):
    rng = random.Random(11)
    rows = [(f"k{i:05d}", rng.randint(-50, 50), rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, x int, m double")
    got = {r.id: r.t for r in ranking.exact_tiles(df, ["x", "m", "id"], 5, "t", sample_rows=100).collect()}
    want = {r.id: r.t for r in df.select("id", F.expr("ntile(5) over (order by x, m, id)").alias("t")).collect()}
    assert got == want


def test_battery_statistics_worked_out_by_hand(spark):
    # Made-up rows. Tables of 10, 20, 20 and 10 rows: each cell is 5 off its expected 15, so with Yates' correction
    # chi-square is 4 * 4.5^2 / 15 = 5.4 and V is sqrt(5.4 / 60) = 0.3. Every amount of flag 0 is below those of flag 1.
    rows = [(c, "web", c, flag, flag, 1.0 + flag) for c, flag, n in (("a", 0, 10), ("a", 1, 20), ("b", 0, 20), ("b", 1, 10)) for _ in range(n)]
    df = spark.createDataFrame(rows, "merchant_category string, channel string, ltv_segment string, default_flag int, churn_flag int, amount double")
    got = {r.test_id: r for r in stats.statistics_battery(df).collect()}
    for name in ("chi_square:merchant_category:default_flag", "chi_square:ltv_segment:default_flag"):
        r = got[name]
        assert (r.statistic, r.p_value, r.effect, r.dof, r.is_significant, r.status) == (5.4, 0.020137, 0.3, 1, True, "ok")
    r = got["chi_square:channel:churn_flag"]
    assert (r.statistic, r.p_value, r.effect, r.dof, r.is_significant) == (0.0, 1.0, None, 0, False)
    for name in ("mann_whitney:amount:default_flag", "mann_whitney:amount:churn_flag"):
        r = got[name]
        assert (r.statistic, r.effect, r.dof, r.is_significant, r.status) == (0.0, 1.0, None, True, "ok")
