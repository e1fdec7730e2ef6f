"""Hypothesis tests as distributed aggregates, optionally per key.

Rows reduce to cell counts (chi-square) or to counts per distinct value
(Mann-Whitney, quantiles) on the executors; only one row per test and key
reaches a probability function. Ranks and order statistics come from running
sums over the distinct values, cut into ranges, so a large group is never
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.distributions import chi2_sf, exact_u_p, normal_two_sided
from ledgerline.operators.ranking import running_sums
from ledgerline.session import checkpointed, ship_library

EXACT_U_MAX_GROUP = 8


_ALL = "_all_rows"


def _with_key(df: DataFrame, by: Sequence[str]) -> tuple[list[str], DataFrame]:
    """Key columns to group on; a constant key when the test runs over all rows."""
    by = list(by)
    if by:
        return by, df
    return [_ALL], df.withColumn(_ALL, F.lit(0))


def _valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def _rows(weight: str | None, counted: Column | None = None) -> Column:
    """Number of rows (that ``counted`` holds for); with ``weight`` a row stands for so many."""
    one = F.lit(1) if weight is None else F.col(weight)
    return F.sum(one if counted is None else F.when(counted, one).otherwise(0))


def _seen_cells(df: DataFrame, a: str, b: str, by: list[str], weight: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Counts of the (a, b) pairs that occur, of each a and of each b, and the size of each key's table."""
    kept = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = kept.groupBy(*by, F.col(a).alias("row_value"), F.col(b).alias("col_value")).agg(_rows(weight).alias("observed"))
    rows = cells.groupBy(*by, "row_value").agg(F.sum("observed").alias("row_total"))
    cols = cells.groupBy(*by, "col_value").agg(F.sum("observed").alias("col_total"))
    inverse = [F.sum(1 / F.col(c)).alias(f"{c}_inverse") for c in ("row_total", "col_total")]
    dims = rows.groupBy(*by).agg(F.sum("row_total").cast("long").alias("n"), F.count("*").alias("r"), inverse[0])
    return cells, rows, cols, dims.join(cols.groupBy(*by).agg(F.count("*").alias("k"), inverse[1]), by)


def _expected() -> Column:
    return (F.col("row_total").cast("double") * F.col("col_total") / F.col("n")).alias("expected")


def contingency(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Observed and expected counts of every (a, b) value pair, per key.

    Rows with NULL a or b are dropped. Pairs never seen together appear with
    observed 0. expected = row total x column total / n.
    """
    by, df = _with_key(df, by)
    cells, rows, cols, dims = _seen_cells(df, a, b, by)
    # Every row value meets every column value of its key: the table's cells.
    grid = rows.join(cols, by).join(dims, by).join(cells, [*by, "row_value", "col_value"], "left")
    observed = F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed")
    return grid.select(*by, "row_value", "col_value", observed, _expected(), "n").drop(_ALL)


def chi_square_table(
    df: DataFrame, a: str, b: str, by: Sequence[str] = (), alpha: float = 0.05, weight: str | None = None
) -> DataFrame:
    """Chi-square test of independence of a and b per key, with Cramer's V.

    Only pairs that occur are gone through: each other cell adds its expected
    count, and these sum up to n less the expected counts of the cells seen.
    dof = (r - 1)(k - 1); for dof 1 Yates' correction replaces |O - E|, the same
    in all four cells, by max(|O - E| - 0.5, 0). dof 0 gives statistic 0, p 1 and
    V NULL. Values are unrounded; see ``round_chi_square``. ``weight`` names a
    column that says how many rows each row stands for.
    """
    by, df = _with_key(df, by)
    cells, rows, cols, dims = _seen_cells(df, a, b, by, weight)
    gap = F.col("observed") - F.col("expected")
    seen = cells.join(rows, [*by, "row_value"]).join(cols, [*by, "col_value"]).join(dims.select(*by, "n"), by).withColumn("expected", _expected())
    sums = seen.groupBy(*by).agg(
        F.sum(gap * gap / F.col("expected")).alias("seen"), F.sum("expected").alias("expected"), F.count("*").alias("cells"), F.max(F.abs(gap)).alias("gap"))
    stats = dims.join(sums, by).withColumn("dof", ((F.col("r") - 1) * (F.col("k") - 1)).cast("int"))
    corrected = F.greatest(F.col("gap") - 0.5, F.lit(0.0))
    unseen = F.when(F.col("cells") < F.col("r") * F.col("k"), F.col("n") - F.col("expected")).otherwise(0.0)
    stat = (
        F.when(F.col("dof") == 0, F.lit(0.0))
        .when(F.col("dof") == 1, corrected * corrected * F.col("n") * F.col("row_total_inverse") * F.col("col_total_inverse"))
        .otherwise(F.col("seen") + unseen)
    )
    stats = stats.withColumn("chi2_stat", stat)
    v = F.sqrt(F.try_divide(F.col("chi2_stat"), F.col("n") * (F.least("r", "k") - F.lit(1))))
    p = chi2_sf(F.col("chi2_stat"), F.col("dof"))
    return stats.select(
        *[k for k in by if k != _ALL], "n", "r", "k", "dof", "chi2_stat",
        p.alias("p_value"),
        F.when(F.col("dof") == 0, F.lit(None).cast("double")).otherwise(v).alias("cramers_v"),
        (p < F.lit(alpha)).alias("is_significant"),
    )


def round_chi_square(t: DataFrame) -> DataFrame:
    return t.withColumns({
        "chi2_stat": F.round("chi2_stat", 4),
        "p_value": F.round("p_value", 6),
        "cramers_v": F.round("cramers_v", 4),
    })


def chi_square(df: DataFrame, col_categorical: str, col_binary: str, alpha: float = 0.05) -> DataFrame:
    """One-row chi-square report: statistic, p, dof, table shape, Cramer's V, significance."""
    t = round_chi_square(chi_square_table(df, col_categorical, col_binary, alpha=alpha))
    return t.select(
        F.lit("chi_square").alias("test"),
        F.lit(col_categorical).alias("col_categorical"),
        F.lit(col_binary).alias("col_binary"),
        "chi2_stat", "p_value", "dof",
        F.array(F.col("r").cast("int"), F.col("k").cast("int")).alias("expected_freq_shape"),
        "cramers_v", "is_significant",
        F.lit(alpha).alias("alpha"),
    )


def _value_counts(df: DataFrame, value: str, group: str, groups: Sequence[int], by: Sequence[str], weight: str | None = None) -> DataFrame:
    g0, g1 = groups
    kept = df.where(_valid(F.col(value)) & F.col(group).isin([g0, g1]))
    return kept.groupBy(*by, F.col(value).cast("double").alias("v")).agg(
        _rows(weight, F.col(group) == g0).alias("c0"),
        _rows(weight, F.col(group) == g1).alias("c1"),
    )


def mann_whitney_table(
    df: DataFrame, value: str, group: str, groups: Sequence[int] = (0, 1), by: Sequence[str] = (), alpha: float = 0.05,
    weight: str | None = None,
) -> DataFrame:
    """Two-sided Mann-Whitney U of ``value`` between two groups, per key.

    U belongs to the first group: U = sum over distinct values of
    c0 * (group-1 rows below + c1 / 2), which equals R0 - n0(n0 + 1)/2 on
    mid-ranks. p is exact without ties when a group has at most 8 rows, else
    the tie-corrected normal approximation with continuity correction.
    status is 'empty' (and the test values NULL) when a group has no rows.
    ``weight`` names a column that says how many rows each row stands for.
    """
    by = list(by)
    ship_library(df.sparkSession)
    vc = _value_counts(df, value, group, groups, by, weight)
    ranked = running_sums(vc, ["v"], ["c1"], by)
    per = ranked.groupBy(*by).agg(
        F.sum("c0").cast("long").alias("n0"),
        F.sum("c1").cast("long").alias("n1"),
        F.sum(F.col("c0").cast("double") * (F.col("c1_before").cast("double") + F.col("c1") / F.lit(2.0))).alias("U"),
        F.sum(F.pow((F.col("c0") + F.col("c1")).cast("double"), 3) - (F.col("c0") + F.col("c1")).cast("double")).alias("ties"),
        F.max(F.col("c0") + F.col("c1")).alias("max_tie"),
    )
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    big_n = n0 + n1
    var = n0 * n1 / F.lit(12.0) * (big_n + F.lit(1.0) - F.try_divide(F.col("ties"), big_n * (big_n - F.lit(1.0))))
    s = F.sqrt(var)
    z = F.when(s > 0, (F.abs(F.col("U") - n0 * n1 / F.lit(2.0)) - F.lit(0.5)) / s)
    approx_p = F.when(s > 0, normal_two_sided(z)).otherwise(F.lit(1.0))
    use_exact = (F.col("max_tie") <= 1) & (F.least("n0", "n1") <= EXACT_U_MAX_GROUP) & (F.least("n0", "n1") > 0)
    empty = (F.col("n0") == 0) | (F.col("n1") == 0)
    out = per.withColumn("_exact", exact_u_p(F.col("U"), F.col("n0"), F.col("n1"), use_exact))
    p = F.when(use_exact, F.col("_exact")).otherwise(approx_p)
    return out.select(
        *by, "n0", "n1",
        F.when(empty, None).otherwise(F.col("U")).alias("U_statistic"),
        F.when(empty, None).otherwise(p).alias("p_value"),
        F.when(empty, None).otherwise(F.lit(1.0) - F.lit(2.0) * F.col("U") / (n0 * n1)).alias("rank_biserial_r"),
        F.when(empty, None).otherwise(p < F.lit(alpha)).alias("is_significant"),
        F.when(empty, F.lit("empty")).otherwise(F.lit("ok")).alias("status"),
    )


def round_mann_whitney(t: DataFrame) -> DataFrame:
    return t.withColumns({
        "U_statistic": F.round("U_statistic", 4),
        "p_value": F.round("p_value", 6),
        "rank_biserial_r": F.round("rank_biserial_r", 4),
    })


def group_stats_table(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Per key and non-NULL group: n, median, mean, IQR and population std of value.

    Quantiles interpolate linearly at position q(n - 1) between order
    statistics, read off running counts over the distinct values.
    """
    by = list(by)
    keys = [*by, "group_value"]
    kept = df.where(_valid(F.col(value)) & F.col(group).isNotNull()).select(
        *by, F.col(group).alias("group_value"), F.col(value).cast("double").alias("v")
    )
    moments = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("std")
    )
    counts = kept.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_sums(counts, ["v"], ["c"], keys).join(moments.select(*keys, "n"), keys)
    aggs = []
    for q in (0.25, 0.5, 0.75):
        h = F.lit(q) * (F.col("n") - F.lit(1))
        for side, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("c_before") <= pos) & (pos < F.col("c_before") + F.col("c"))
            aggs.append(F.max(F.when(hit, F.col("v"))).alias(f"q{int(q * 100)}_{side}"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    out = picked.join(moments, keys)

    def quant(q):
        h = F.lit(q) * (F.col("n") - F.lit(1))
        frac = h - F.floor(h)
        lo, hi = F.col(f"q{int(q * 100)}_lo"), F.col(f"q{int(q * 100)}_hi")
        return lo + frac * (hi - lo)

    return out.select(
        *keys, F.col("n").cast("long").alias("n"),
        quant(0.5).alias("median"), "mean", (quant(0.75) - quant(0.25)).alias("iqr"), "std",
    )


def round_group_stats(t: DataFrame) -> DataFrame:
    return t.withColumns({c: F.round(c, 4) for c in ("median", "mean", "iqr", "std")})


def mann_whitney(df: DataFrame, col_continuous: str, col_group: str, group_values: Sequence[int] = (0, 1), alpha: float = 0.05) -> DataFrame:
    """One-row Mann-Whitney report with rank-biserial r and per-group descriptives.

    Raises ValueError mentioning 'empty' when either group has no rows.
    """
    t = round_mann_whitney(mann_whitney_table(df, col_continuous, col_group, group_values, alpha=alpha))
    g = round_group_stats(group_stats_table(df.where(F.col(col_group).isin(list(group_values))), col_continuous, col_group))
    g0 = int(group_values[0])
    gs = g.agg(F.sort_array(F.collect_list(F.struct(
        (F.col("group_value") != F.lit(g0)).alias("_later"),
        F.col("group_value").cast("int").alias("group"), "n", "median", "mean", "iqr", "std",
    ))).alias("gs")).select(F.transform("gs", lambda x: x.dropFields("_later")).alias("group_stats"))
    row = t.first()
    if row is None or row.status == "empty":
        raise ValueError(f"Mann-Whitney test needs two non-empty groups; a group of {col_group} in {list(group_values)} is empty")
    # Both sides hold exactly one row.
    one = F.lit(0).alias("_one")
    return t.select("*", one).join(gs.select("*", one), "_one").select(
        F.lit("mann_whitney").alias("test"),
        F.lit(col_continuous).alias("col_continuous"),
        F.lit(col_group).alias("col_group"),
        F.array(*[F.lit(int(x)) for x in group_values]).alias("group_values"),
        "U_statistic", "p_value", "rank_biserial_r", "is_significant",
        F.lit(alpha).alias("alpha"),
        "group_stats",
    )


# The standard battery: three chi-square tests and two U tests of amount.
BATTERY_CHI_SQUARE = [("merchant_category", "default_flag"), ("channel", "churn_flag"), ("ltv_segment", "default_flag")]
BATTERY_MANN_WHITNEY = [("amount", "default_flag"), ("amount", "churn_flag")]
BATTERY_COLUMNS = ["test_id", "statistic", "p_value", "effect", "dof", "is_significant", "status"]


def statistics_battery(df: DataFrame, by: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Run the five standard tests, per key; a test that cannot run is 'failed'.

    Rows are first reduced to a count per combination of the columns tested.
    These counts are unpivoted into one long table for the three chi-square
    tests and one for the two U tests, each tested in one keyed job, so no row
    of the input is ever copied. Keys are those present
    in the input; a (key, test) pair without a result (no usable rows, an
    empty group) gets status 'failed' and NULL values.
    """
    by = list(by)
    keys = [*by, "test_id"]
    columns = {c: None for pair in BATTERY_CHI_SQUARE for c in pair}
    combinations = checkpointed(df.groupBy(*by, *columns).agg(F.count(F.lit(1)).alias("n_rows")))
    columns = {c: None for pair in BATTERY_MANN_WHITNEY for c in pair}
    values = df.groupBy(*by, *columns).agg(F.count(F.lit(1)).alias("n_rows"))
    chi_long = combinations.select(*by, "n_rows", F.explode(F.array(*[
        F.struct(F.lit(f"chi_square:{a}:{b}").alias("test_id"), F.col(a).cast("string").alias("a"), F.col(b).cast("long").alias("b"))
        for a, b in BATTERY_CHI_SQUARE
    ])).alias("t")).select(*by, "n_rows", "t.*")
    chi = round_chi_square(chi_square_table(chi_long, "a", "b", keys, alpha, "n_rows")).select(
        *keys, F.col("chi2_stat").alias("statistic"), "p_value", F.col("cramers_v").alias("effect"), "dof",
        "is_significant", F.when(F.col("n") > 0, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
    )
    mw_long = values.select(*by, "n_rows", F.explode(F.array(*[
        F.struct(F.lit(f"mann_whitney:{v}:{g}").alias("test_id"), F.col(v).cast("double").alias("v"), F.col(g).cast("long").alias("g"))
        for v, g in BATTERY_MANN_WHITNEY
    ])).alias("t")).select(*by, "n_rows", "t.*")
    mw = round_mann_whitney(mann_whitney_table(mw_long, "v", "g", (0, 1), keys, alpha, "n_rows")).where(F.col("status") == "ok").select(
        *keys, F.col("U_statistic").alias("statistic"), "p_value", F.col("rank_biserial_r").alias("effect"),
        F.lit(None).cast("int").alias("dof"), "is_significant", F.lit("ok").alias("status"),
    )
    results = chi.unionByName(mw)
    ids = [f"chi_square:{a}:{b}" for a, b in BATTERY_CHI_SQUARE] + [f"mann_whitney:{v}:{g}" for v, g in BATTERY_MANN_WHITNEY]
    tests = F.explode(F.array(*[F.lit(i) for i in ids])).alias("test_id")
    grid = combinations.select(*by).distinct().select(*by, tests) if by else df.sparkSession.range(1).select(tests)
    out = grid.join(results, keys, "left")
    return out.select(
        *by, "test_id", "statistic", "p_value", "effect", "dof", "is_significant",
        F.coalesce(F.col("status"), F.lit("failed")).alias("status"),
    )


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of value per key (rank error about n / accuracy) and exact n."""
    qs = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    out = df.where(_valid(F.col(value))).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
