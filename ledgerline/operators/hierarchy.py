"""Forecasts of daily spend at three levels that add up: total, merchant category, channel within category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.forecast import ensemble_forecast
from ledgerline.session import checkpointed

KEYS = ["level", "merchant_category", "channel"]


def level_series(staged: DataFrame) -> DataFrame:
    """Daily spend per series of each level, on every day from the first to the last of all; days without rows are 0.

    NULL is a category or channel like any other. ``series_id`` names the keys.
    """
    cells = checkpointed(staged.where(F.col("txn_date").isNotNull()).groupBy("merchant_category", "channel", F.col("txn_date").alias("ds")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("y")))
    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), category.alias("merchant_category"), channel.alias("channel")) for level, category, channel in (
        ("total", none, none), ("category", F.col("merchant_category"), none), ("channel", F.col("merchant_category"), F.col("channel")))])
    days = cells.select(F.explode(levels).alias("key"), "ds", "y").groupBy(F.to_json("key").alias("series_id"), "key", "ds").agg(F.sum("y").cast("double").alias("y"))
    first, last = cells.agg(F.min("ds"), F.max("ds")).first()
    every = days.select("series_id", "key").distinct().withColumn("ds", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    return every.join(days.drop("key"), ["series_id", "ds"], "left").select("series_id", "key.*", "ds", F.coalesce("y", F.lit(0.0)).alias("y"))


def reconcile(base: DataFrame) -> DataFrame:
    """Add ``yhat``: of all values that add up on each ``ds``, those with the least squared distance from ``base_yhat``.

    At that optimum the corrections of a channel, its category and the total sum
    to 0. So the correction of a category follows from the total's and from
    sums over its channels, and that of the total from sums over categories.
    """
    value = F.col("base_yhat")

    def of(level: str) -> Column:
        return F.col("level") == level

    categories = base.where(~of("total")).groupBy("ds", "merchant_category").agg(
        F.count_if(of("channel")).alias("k"), F.sum(F.when(of("category"), value)).alias("own"), F.sum(F.when(of("channel"), value)).alias("parts"))
    categories = categories.withColumns({"gap": F.col("own") - F.col("parts"), "weight": 1 / (1 + F.col("k"))})
    sums = categories.groupBy("ds").agg(
        F.sum("own").alias("all_own"), F.sum(F.col("gap") * F.col("weight")).alias("gaps"), F.sum(F.col("k") * F.col("weight")).alias("shares"))
    totals = base.where(of("total")).select("ds", value.alias("top")).join(sums, "ds").select(
        "ds", ((F.col("top") - F.col("all_own") + F.col("gaps")) / (1 + F.col("shares"))).alias("off_total"))
    off = categories.join(totals, "ds").select(
        F.col("ds").alias("_ds"), F.col("merchant_category").alias("_category"), ((F.col("gap") - F.col("k") * F.col("off_total")) * F.col("weight")).alias("off_category"))
    same = (F.col("ds") == F.col("_ds")) & F.col("merchant_category").eqNullSafe(F.col("_category")) & ~of("total")
    found = base.join(totals, "ds").join(off, same, "left")
    change = F.when(of("total"), F.col("off_total")).when(of("category"), F.col("off_category")).otherwise(-F.col("off_total") - F.col("off_category"))
    return found.select(*base.columns, (value - change).alias("yhat"))


def coherent_spend_forecast(staged: DataFrame, horizon: int = 30, **models) -> DataFrame:
    """Ensemble forecasts of every series and the coherent ones nearest to them.

    ``models`` are options of ``ensemble_forecast``. Where one of its models
    can't be fitted, the other stands alone. Under two days of data give no rows.
    """
    series = checkpointed(level_series(staged))
    if series.select("ds").distinct().limit(2).count() < 2:
        series = series.limit(0)
    found = ensemble_forecast(series, horizon, freq=1, **models)
    finite = [F.when(F.abs(c) < float("inf"), F.col(c)) for c in ("ensemble_yhat", "seasonal_yhat", "arima_yhat")]
    keys = series.select("series_id", *KEYS).distinct()
    base = checkpointed(found.join(keys, "series_id").select(*KEYS, "step", "ds", F.coalesce(*finite, F.lit(0.0)).alias("base_yhat")))
    return reconcile(base)
