"""Marts over the customer dimension: default risk, RFM churn scoring and the
lifetime-value history, plus point-in-time and summary views of them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import logistic
from ledgerline.operators.customers import as_date, as_timestamp, customer_facts
from ledgerline.operators.ranking import approx_tiles, exact_tiles, tiles_within
from ledgerline.session import checkpointed

# Risk buckets, first match wins on the rounded 90-day rate.
CRITICAL_RATE, CRITICAL_LIFETIME_DEFAULTS = 0.15, 5
HIGH_RATE, HIGH_RISK_TIERS = 0.08, ["SUBPRIME", "DEEP_SUBPRIME"]
MEDIUM_RATE = 0.03

# Churn-risk labels for quintiles 1 to 5.
CHURN_LABELS = ["VERY_LOW", "LOW", "MEDIUM", "HIGH", "VERY_HIGH"]

# Segments given to the earlier epochs of a synthesised tenure history.
EPOCH_SEGMENTS = {1: "STARTER", 2: "GROWTH", 3: "LOYAL"}
EPOCH_DAYS, MAX_EPOCHS = 90, 4
OPEN_END = dt.date(9999, 12, 31)

DEFAULT_RISK_COLUMNS = [
    "customer_id", "dominant_credit_tier", "txns_last_90d", "defaults_last_90d",
    "rolling_90d_default_rate", "lifetime_defaults", "risk_bucket", "customer_tenure_days",
    "total_spend", "most_recent_txn_date", "mart_updated_at",
]
RFM_COLUMNS = [
    "customer_id", "days_since_last_txn", "frequency", "monetary", "recency_score",
    "frequency_score", "monetary_score", "rfm_composite_score",
]
SCORE_COLUMNS = ["recency_score", "frequency_score", "monetary_score"]
CHURN_COLUMNS = RFM_COLUMNS + [
    "churn_risk_quintile", "churn_risk_label", "ever_churned", "current_ltv_segment", "mart_updated_at",
]
LTV_COLUMNS = ["surrogate_key", "customer_id", "ltv_segment", "effective_date", "expiry_date", "is_current", "updated_at"]


def risk_bucket(rate, lifetime_defaults, tier):
    return (
        F.when((rate >= CRITICAL_RATE) | (lifetime_defaults >= CRITICAL_LIFETIME_DEFAULTS), "CRITICAL")
        .when((rate >= HIGH_RATE) | F.coalesce(tier.isin(HIGH_RISK_TIERS), F.lit(False)), "HIGH")
        .when(rate >= MEDIUM_RATE, "MEDIUM")
        .otherwise("LOW")
    )


def default_risk_from_facts(facts: DataFrame, run_ts=None, within: Sequence[str] = ()) -> DataFrame:
    """Risk bucket and exposure per customer from fused customer facts; keeps the columns ``within``."""
    return facts.select(
        "*",
        risk_bucket(F.col("rolling_90d_default_rate"), F.col("lifetime_defaults"), F.col("dominant_credit_tier")).alias("risk_bucket"),
        as_timestamp(run_ts).alias("mart_updated_at"),
    ).select(*within, *DEFAULT_RISK_COLUMNS)


def default_risk(staged: DataFrame, as_of=None, run_ts=None) -> DataFrame:
    """Default-risk exposure mart: 90-day rate, lifetime defaults, modal tier and a
    LOW/MEDIUM/HIGH/CRITICAL bucket per customer.

    The rate and the dimension come from one aggregation over staged rows, so
    the mart needs no join between two customer-level tables.
    """
    return default_risk_from_facts(customer_facts(staged, as_of), run_ts)


def _rfm_base(customers: DataFrame, as_of, within: Sequence[str] = ()) -> DataFrame:
    return customers.select(
        *within,
        "customer_id",
        F.datediff(as_date(as_of), F.col("last_txn_date")).alias("days_since_last_txn"),
        F.col("total_transactions").alias("frequency"),
        F.col("total_spend").alias("monetary"),
        "ever_churned",
        "current_ltv_segment",
    ).withColumns({"_neg_frequency": -F.col("frequency"), "_neg_monetary": -F.col("monetary")})


def rfm_scores(customers: DataFrame, as_of=None, documented: bool = False, approximate: bool = False) -> DataFrame:
    """Recency, frequency and monetary quintile scores and their sum (3 to 15).

    recency_score = 6 - tile by days since last transaction ascending. By
    default frequency_score and monetary_score are the tile by the value
    descending, so the most frequent and highest-spending customers score 1;
    with ``documented=True`` both are flipped so that 5 is best everywhere.
    Every order breaks ties by customer_id ascending. Tile edges are
    found exactly by sampling and counting (``approximate=True``: near enough
    in one counting pass).
    """
    return _scored(customers, as_of, documented, approximate)[0]


def _scored(customers: DataFrame, as_of, documented: bool, approximate: bool) -> tuple[DataFrame, int]:
    """RFM scores and the number of customers scored."""
    base = checkpointed(_rfm_base(customers, as_of))
    total = base.count()

    def tiles(df, order, name):
        if approximate:
            return approx_tiles(df, order, 5, name, total=total)
        return exact_tiles(df, order, 5, name, total=total)

    scored = tiles(base, ["days_since_last_txn", "customer_id"], "_t_recency")
    scored = tiles(scored, ["_neg_frequency", "customer_id"], "_t_frequency")
    scored = tiles(scored, ["_neg_monetary", "customer_id"], "_t_monetary")
    flip = (lambda c: F.lit(6) - c) if documented else (lambda c: c)
    return scored.select(
        "*",
        (F.lit(6) - F.col("_t_recency")).alias("recency_score"),
        flip(F.col("_t_frequency")).alias("frequency_score"),
        flip(F.col("_t_monetary")).alias("monetary_score"),
    ).withColumn(
        "rfm_composite_score", (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int")
    ), total


def churn_risk(customers: DataFrame, as_of=None, run_ts=None, documented: bool = False, approximate: bool = False) -> DataFrame:
    """Churn-risk mart: RFM scores, a quintile over the composite score
    (descending, ties by customer_id) and its VERY_LOW..VERY_HIGH label."""
    scores, total = _scored(customers, as_of, documented, approximate)
    scores = scores.withColumn("_neg_composite", -F.col("rfm_composite_score"))
    if approximate:
        out = approx_tiles(scores, ["_neg_composite", "customer_id"], 5, "churn_risk_quintile", total=total)
    else:
        out = exact_tiles(scores, ["_neg_composite", "customer_id"], 5, "churn_risk_quintile", total=total)
    return _labelled(out, run_ts)


def _labelled(scored: DataFrame, run_ts, within: Sequence[str] = ()) -> DataFrame:
    labels = F.array(*[F.lit(x) for x in CHURN_LABELS])
    out = scored.select(
        "*",
        F.element_at(labels, F.col("churn_risk_quintile")).alias("churn_risk_label"),
        as_timestamp(run_ts).alias("mart_updated_at"),
    )
    return out.select(*within, *CHURN_COLUMNS)


def churn_risk_within(customers: DataFrame, within: Sequence[str], as_of=None, run_ts=None) -> DataFrame:
    """The churn-risk mart of every group of customers by itself, all groups in the same passes."""
    base = checkpointed(_rfm_base(customers, as_of, within))
    tiled = tiles_within(base, within, ["days_since_last_txn", "_neg_frequency", "_neg_monetary"], "customer_id", 5)
    scored = checkpointed(tiled.withColumns({
        "recency_score": F.lit(6) - F.col("days_since_last_txn_tile"),
        "frequency_score": F.col("_neg_frequency_tile"),
        "monetary_score": F.col("_neg_monetary_tile"),
    }).withColumn("rfm_composite_score", sum((F.col(c) for c in SCORE_COLUMNS), F.lit(0)))
        .withColumn("_neg_composite", -F.col("rfm_composite_score")))
    out = tiles_within(scored, within, ["_neg_composite"], "customer_id", 5)
    return _labelled(out.withColumnRenamed("_neg_composite_tile", "churn_risk_quintile"), run_ts, within)


def churn_labels_within(base: DataFrame, within: Sequence[str]) -> DataFrame:
    """``churn_risk_label``, and ``documented_label`` by the documented scoring, of every customer in each group.

    ``base`` has days_since_last_txn, _neg_frequency and _neg_monetary per customer.
    """
    tiled = tiles_within(base, within, ["days_since_last_txn", "_neg_frequency", "_neg_monetary"], "customer_id", 5)
    recency, others = 6 - F.col("days_since_last_txn_tile"), F.col("_neg_frequency_tile") + F.col("_neg_monetary_tile")
    scored = checkpointed(tiled.select(*within, "customer_id", (-(recency + others)).alias("_coded"), (-(recency + 12 - others)).alias("_documented")))
    labels = F.array(*[F.lit(x) for x in CHURN_LABELS])
    return tiles_within(scored, within, ["_coded", "_documented"], "customer_id", 5).select(
        *within, "customer_id", F.element_at(labels, F.col("_coded_tile")).alias("churn_risk_label"),
        F.element_at(labels, F.col("_documented_tile")).alias("documented_label"))


def tenure_epochs(customers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Split each customer's tenure into 1 to 4 contiguous dated epochs.

    n = min(4, max(1, floor(T / 90))) for tenure T > 0, else 1. Epoch e starts
    at first_txn_date + floor((e - 1) T / n) and ends where the next starts;
    the last ends on 9999-12-31 and is current.
    """
    t = F.col("customer_tenure_days")
    n = F.when(t <= 0, F.lit(1)).otherwise(F.least(F.lit(MAX_EPOCHS), F.greatest(F.lit(1), F.floor(t / EPOCH_DAYS).cast("int"))))
    base = customers.select(*within, "customer_id", "first_txn_date", "customer_tenure_days", "current_ltv_segment", n.cast("int").alias("n_epochs"))
    t_nonneg = F.greatest(F.col("customer_tenure_days"), F.lit(0))

    def start(e):
        return F.date_add(F.col("first_txn_date"), F.floor((e - F.lit(1)) * t_nonneg / F.col("n_epochs")).cast("int"))

    e = F.col("epoch_num")
    return base.select("*", F.explode(F.sequence(F.lit(1), F.col("n_epochs"))).alias("epoch_num")).select(
        *within,
        "customer_id",
        e.cast("int").alias("epoch_num"),
        "n_epochs",
        start(e).alias("effective_date"),
        F.when(e == F.col("n_epochs"), F.lit(OPEN_END)).otherwise(start(e + F.lit(1))).alias("expiry_date"),
        (e == F.col("n_epochs")).alias("is_current"),
        "current_ltv_segment",
    )


def ltv_scd2(customers: DataFrame, run_ts=None, within: Sequence[str] = ()) -> DataFrame:
    """Lifetime-value history as a type-2 dimension, one row per tenure epoch.

    The current epoch (and a single-epoch customer) carries the latest
    segment; earlier epochs are STARTER, GROWTH and LOYAL in turn. The key is
    the MD5 of customer_id, '|' and the ISO effective date. This history is
    synthesised from tenure, not observed.
    """
    ep = tenure_epochs(customers, within)
    e, n = F.col("epoch_num"), F.col("n_epochs")
    segment = (
        F.when(F.col("is_current") | (n == 1), F.col("current_ltv_segment"))
        .when(e == 1, F.lit(EPOCH_SEGMENTS[1]))
        .when((e == 2) & (n >= 3), F.lit(EPOCH_SEGMENTS[2]))
        .when((e == 3) & (n == 4), F.lit(EPOCH_SEGMENTS[3]))
        .otherwise(F.col("current_ltv_segment"))
    )
    key = F.md5(F.concat(F.col("customer_id"), F.lit("|"), F.date_format("effective_date", "yyyy-MM-dd")))
    return ep.select(
        *within,
        key.alias("surrogate_key"),
        "customer_id",
        segment.alias("ltv_segment"),
        "effective_date",
        "expiry_date",
        "is_current",
        as_timestamp(run_ts).alias("updated_at"),
    )


def segment_as_of(ltv_history: DataFrame, on_date) -> DataFrame:
    """Each customer's segment valid on a date: effective_date <= d < expiry_date."""
    d = as_date(on_date)
    return ltv_history.where((F.col("effective_date") <= d) & (d < F.col("expiry_date"))).select(
        "customer_id", "ltv_segment", "effective_date", "expiry_date", "is_current"
    )


def customer_risk_profile(customers: DataFrame, risk: DataFrame, churn: DataFrame, ltv_history: DataFrame) -> DataFrame:
    """One row per customer: risk bucket and rate, churn label and score, current segment, spend.

    All four inputs are keyed by customer_id, so this is a chain of equi-joins
    on one key that Spark plans over a single hash partitioning.
    """
    current = ltv_history.where(F.col("is_current")).select("customer_id", "ltv_segment")
    return (
        customers.select("customer_id", "total_spend")
        .join(risk.select("customer_id", "risk_bucket", "rolling_90d_default_rate"), "customer_id", "left")
        .join(churn.select("customer_id", "churn_risk_label", "rfm_composite_score"), "customer_id", "left")
        .join(current, "customer_id", "left")
        .select("customer_id", "risk_bucket", "rolling_90d_default_rate", "churn_risk_label", "rfm_composite_score", "ltv_segment", "total_spend")
    )


def risk_bucket_summary(risk: DataFrame) -> DataFrame:
    """Customers, spend and mean 90-day default rate per risk bucket and modal tier."""
    return risk.groupBy("risk_bucket", "dominant_credit_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spend").cast("decimal(38,2)").alias("total_spend"),
        F.avg("rolling_90d_default_rate").alias("avg_default_rate"),
    )


def churn_label_by_segment(churn: DataFrame) -> DataFrame:
    """Customers and ever-churned customers per churn label and current segment."""
    return churn.groupBy("churn_risk_label", "current_ltv_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("ever_churned") == 1).alias("ever_churned_customers"),
    )


def churn_probability(staged: DataFrame, as_of, silent_days: int = 90) -> DataFrame:
    """Probability of churn per customer, from a logistic model on the RFM scores.

    The model learns from the scores ``silent_days`` before ``as_of`` who had no
    transaction since. Scores take few values, so it is fitted on a count per
    combination, at most 125 rows, whatever the number of customers.
    """
    rows = checkpointed(staged)
    end, cutoff = as_date(as_of), F.date_sub(as_date(as_of), silent_days)
    day = F.col("txn_date")

    def scores(until) -> DataFrame:
        return rfm_scores(customer_facts(rows.where(day <= until), until), until).select("customer_id", *SCORE_COLUMNS)

    active = rows.where((day > cutoff) & (day <= end)).select("customer_id", F.lit(0).alias("silent")).distinct()
    labelled = scores(cutoff).join(active, "customer_id", "left")
    cells = labelled.groupBy(*SCORE_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("silent").isNull()).alias("silent")).toPandas()
    intercept, *weights = logistic.fit(cells[SCORE_COLUMNS].to_numpy(float), cells["n"].to_numpy(float), cells["silent"].to_numpy(float)).tolist()
    log_odds = sum((F.lit(w) * F.col(c) for w, c in zip(weights, SCORE_COLUMNS)), F.lit(intercept))
    return scores(end).select("*", (1 / (1 + F.exp(-log_odds))).alias("churn_probability"))
