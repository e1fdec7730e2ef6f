"""Expanding-window backtests, MAPE scoring, accuracy gates and reports.

Folds are defined on row positions within each series: with n rows, horizon
h and k splits, min_train = max(2h, n div (k + 1)) and step =
max(1, (n - min_train - h) div max(1, k - 1)); fold f trains on the first
min_train + (f - 1) step rows and tests on the next h, and folds running past
the end are dropped. Test rows are generated per fold (h of them) and joined
on (series_id, row number), so no fold is ever paired with a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.series import numbered

FOLD_COLUMNS = ["series_id", "fold", "train_size", "test_size", "train_end_ds", "test_start_ds", "test_end_ds", "status"]


class MapeGateError(AssertionError):
    """A series failed its accuracy gate."""


def fold_plan(series: DataFrame, n_splits: int = 5, horizon: int = 30) -> DataFrame:
    """Per series: n, min_train, step and one row per fold that fits (or one 'insufficient_data' row)."""
    per = series.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    min_train = F.greatest(F.lit(2 * horizon), F.floor(n / F.lit(n_splits + 1))).cast("int")
    per = per.withColumn("min_train", min_train)
    step = F.greatest(F.lit(1), F.floor((n - F.col("min_train") - F.lit(horizon)) / F.lit(max(1, n_splits - 1)))).cast("int")
    per = per.withColumn("step", step).withColumn("enough", n >= F.col("min_train") + F.lit(horizon))
    folds = per.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("fold"))
    folds = folds.withColumn("train_size", (F.col("min_train") + (F.col("fold") - 1) * F.col("step")).cast("int"))
    ok = folds.where(F.col("enough") & (F.col("train_size") + F.lit(horizon) <= n)).select(
        "series_id", F.col("fold").cast("int").alias("fold"), "train_size", F.lit(horizon).alias("test_size"), "n",
        F.lit("ok").alias("status"),
    )
    short = per.where(~F.col("enough")).select(
        "series_id", F.lit(None).cast("int").alias("fold"), F.lit(None).cast("int").alias("train_size"),
        F.lit(None).cast("int").alias("test_size"), "n", F.lit("insufficient_data").alias("status"),
    )
    return ok.unionByName(short)


def backtest_folds(series: DataFrame, n_splits: int = 5, horizon: int = 30) -> DataFrame:
    """Train and test bounds of every fold, with their dates, per series."""
    plan = fold_plan(series, n_splits, horizon)
    ok = plan.where(F.col("status") == "ok")
    marks = ok.select(
        "series_id", "fold",
        F.explode(F.array(
            F.struct(F.lit("train_end").alias("mark"), F.col("train_size").alias("rn")),
            F.struct(F.lit("test_start").alias("mark"), (F.col("train_size") + 1).alias("rn")),
            F.struct(F.lit("test_end").alias("mark"), (F.col("train_size") + F.col("test_size")).alias("rn")),
        )).alias("m"),
    ).select("series_id", "fold", "m.mark", "m.rn")
    dated = marks.join(numbered(series).select("series_id", "rn", "ds"), ["series_id", "rn"])
    dates = dated.groupBy("series_id", "fold").agg(*[
        F.max(F.when(F.col("mark") == m, F.col("ds"))).alias(f"{m}_ds") for m in ("train_end", "test_start", "test_end")
    ])
    ok_out = ok.join(dates, ["series_id", "fold"]).select(*FOLD_COLUMNS)
    short = plan.where(F.col("status") != "ok").select(
        "series_id", "fold", "train_size", "test_size",
        *[F.lit(None).cast("date").alias(f"{m}_ds") for m in ("train_end", "test_start", "test_end")], "status",
    )
    return ok_out.unionByName(short)


def ape(actual: Column, forecast: Column) -> Column:
    """|actual - forecast| / |actual|, NULL for a zero or missing actual."""
    return F.when(actual != 0, F.abs(actual - forecast) / F.abs(actual))


def mape_previous_value(series: DataFrame) -> DataFrame:
    """MAPE of the previous-value forecast per series, ignoring zero actuals."""
    w = Window.partitionBy("series_id").orderBy("ds")
    pairs = series.select("series_id", F.col("y").alias("actual"), F.lag("y").over(w).alias("forecast"))
    err = ape(F.col("actual"), F.col("forecast"))
    return pairs.groupBy("series_id").agg(F.count(err).alias("n_scored"), F.avg(err).alias("mape"))


def fold_test_rows(series: DataFrame, plan: DataFrame, with_last_train: bool = True) -> DataFrame:
    """Test rows of every 'ok' fold (j = 1..h), plus its last training row as j = 0."""
    ok = plan.where(F.col("status") == "ok")
    first = 0 if with_last_train else 1
    steps = ok.select("series_id", "fold", "train_size", "test_size",
                      F.explode(F.sequence(F.lit(first), F.col("test_size"))).alias("j"))
    steps = steps.withColumn("rn", F.col("train_size") + F.col("j"))
    return steps.join(numbered(series).select("series_id", "rn", "ds", "y"), ["series_id", "rn"])


def naive_backtest(series: DataFrame, n_splits: int = 5, horizon: int = 30) -> DataFrame:
    """Score the last-value forecast (y of the fold's last training row) on every fold."""
    rows = fold_test_rows(series, fold_plan(series, n_splits, horizon))
    w = Window.partitionBy("series_id", "fold")
    last = F.max(F.when(F.col("j") == 0, F.col("y"))).over(w)
    scored = rows.withColumn("last_y", last).where(F.col("j") > 0)
    err = ape(F.col("y"), F.col("last_y"))
    return scored.groupBy("series_id", "fold", "train_size", "test_size").agg(F.avg(err).alias("mape")).select(
        "series_id", F.col("fold").cast("int").alias("fold"), "train_size", "test_size", "mape"
    )


def mape_trend(folds: DataFrame) -> DataFrame:
    """Least-squares slope of fold MAPE on fold number per series; degrading when > 0."""
    scored = folds.where(F.col("mape").isNotNull())
    per = scored.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.regr_slope(F.col("mape"), F.col("fold").cast("double")).alias("slope"),
    )
    slope = F.when(F.col("n_folds") == 1, F.lit(0.0)).otherwise(F.coalesce(F.col("slope"), F.lit(0.0)))
    return per.select("series_id", "n_folds", slope.alias("slope")).withColumn("degrading", F.col("slope") > 0)


def mape_gate(folds: DataFrame, threshold: float = 0.08, metric: str = "mape") -> DataFrame:
    """Per series: passed unless some fold's MAPE is strictly above threshold (NULLs never fail)."""
    above = F.col(metric) > F.lit(threshold)
    return folds.groupBy("series_id").agg(
        (~F.coalesce(F.bool_or(above), F.lit(False))).alias("passed"),
        F.max(metric).alias("max_mape"),
        F.sort_array(F.collect_list(F.when(above, F.col("fold").cast("int")))).alias("failing_folds"),
    )


def scored_gate(folds: DataFrame, threshold: float = 0.08, metric: str = "mape") -> DataFrame:
    """``mape_gate`` for a backtest that names every series: one without any score does not pass, and
    its status says 'insufficient_data'."""
    gate = mape_gate(folds, threshold, metric)
    scored = F.col("max_mape").isNotNull()
    return gate.withColumns({"passed": F.col("passed") & scored, "status": F.when(scored, "ok").otherwise("insufficient_data")})


def assert_mape_gate(gate: DataFrame | None, threshold: float = 0.08) -> None:
    """Raise when a gated series failed; gating before a backtest exists raises too.

    The message counts all failing series and details the 20 worst.
    """
    if gate is None:
        raise MapeGateError("MAPE GATE FAILED: no backtest has been run")
    failing = gate.where(~F.col("passed"))
    if n := failing.count():
        worst = failing.orderBy(F.desc_nulls_last("max_mape"), "series_id").limit(20).collect()
        detail = ", ".join(f"{r.series_id}: " + ("no score" if r.max_mape is None else f"max {r.max_mape:.4f}, folds {list(r.failing_folds)}") for r in worst)
        raise MapeGateError(f"MAPE GATE FAILED at threshold {threshold} for {n} series: {detail}")


def backtest_summary(folds: DataFrame, threshold: float = 0.08, metric: str = "mape") -> DataFrame:
    """Per fold PASS / FAIL / UNDEFINED and the series' mean MAPE on every row."""
    w = Window.partitionBy("series_id")
    status = F.when(F.col(metric).isNull(), "UNDEFINED").when(F.col(metric) > F.lit(threshold), "FAIL").otherwise("PASS")
    return folds.select(
        "series_id", F.col("fold").cast("int").alias("fold"), F.col(metric).alias("mape"),
        status.alias("status"), F.avg(metric).over(w).alias("mean_mape"),
    )
