"""Months compared: cohort value, migration between risk buckets, observed segment history,
restated figures, and how the marts' labels came true.

Rows are first reduced to one per customer and month (or load), with partial
aggregates before the shuffle. Windows then run over a customer's months,
which the calendar bounds, however many transactions the customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import mean_to_cents, round_ratio
from ledgerline.operators.customers import WINDOW_DAYS
from ledgerline.operators.marts import OPEN_END, churn_labels_within, risk_bucket
from ledgerline.operators.staging import clean_transactions, latest_versions
from ledgerline.session import checkpointed


def month_number(date: Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(number: Column) -> Column:
    """First day of a month given by ``month_number``."""
    return F.make_date(F.floor(number / 12).cast("int"), F.pmod(number, F.lit(12)) + 1, F.lit(1))


def cohort_lifetime_value(staged: DataFrame) -> DataFrame:
    """Spend and activity of every cohort in each month since its customers' first transaction.

    A cohort is the month of a customer's earliest transaction. It has a row
    for every month up to the latest of all transactions, also without activity.
    """
    monthly = staged.groupBy("customer_id", month_number(F.col("txn_date")).alias("month")).agg(F.sum("amount").alias("spend"))
    joined = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cells = checkpointed(joined.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spend").alias("spend")))
    last = F.lit(cells.agg(F.max("month")).first()[0]).cast("int")
    months = cells.where("cohort = month").select(
        "cohort", F.col("active_customers").alias("customers"), F.explode(F.sequence("cohort", last)).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month")
    spend = F.coalesce("spend", F.lit(0)).cast("decimal(38,2)")
    return months.join(cells, ["cohort", "month"], "left").withColumns({
        "spend": spend, "cumulative_spend": F.sum(spend).over(so_far).cast("decimal(38,2)"),
    }).select(
        month_start(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("month_number"),
        "customers",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        "spend",
        "cumulative_spend",
        mean_to_cents(F.col("cumulative_spend"), F.col("customers")).alias("avg_lifetime_value"),
    )


def month_end_buckets(staged: DataFrame) -> DataFrame:
    """Default-risk bucket of every customer at each month end since the first transaction.

    The trailing window of 90 days ends with the month. It always holds that
    month and the one before, and parts of the two before those, which are
    counted apart when rows are reduced to months.
    """
    day, flag = F.col("txn_date"), F.col("default_flag")
    reaches = {k: F.date_sub(F.last_day(F.add_months(day, k)), WINDOW_DAYS) <= day for k in (2, 3)}
    counts = [F.count(F.lit(1)).alias("n0"), F.sum(flag).alias("d0")]
    for k, inside in reaches.items():
        counts += [F.count_if(inside).alias(f"n{k}"), F.sum(F.when(inside, flag).otherwise(0)).alias(f"d{k}")]
    found = checkpointed(staged.groupBy("customer_id", F.col("credit_tier").alias("tier"), month_number(day).alias("month")).agg(*counts))
    last = F.lit(found.agg(F.max("month")).first()[0]).cast("int")
    # One shuffle by customer serves every later step.
    of_tier = Window.partitionBy("customer_id", "tier").orderBy("month")
    until = F.coalesce(F.lead("month").over(of_tier) - 1, last)
    names = [f"{kind}{k}" for kind in "nd" for k in (0, *reaches)]
    every = found.repartition("customer_id").withColumn("until", until).withColumn("at", F.explode(F.sequence("month", "until"))).select(
        "customer_id", "tier", F.col("at").alias("month"), *[F.when(F.col("at") == F.col("month"), F.col(c)).otherwise(0).alias(c) for c in names])

    def trailing(kind: str) -> Column:
        parts = [(f"{kind}0", 1), (f"{kind}2", 2), (f"{kind}3", 3)]
        return sum((F.lag(name, months, 0).over(of_tier) for name, months in parts), F.col(f"{kind}0"))

    tiers = every.select(
        "customer_id", "tier", "month", trailing("n").alias("n"), trailing("d").alias("d"),
        F.sum("n0").over(of_tier).alias("all_n"), F.sum("d0").over(of_tier).alias("all_d"))
    most = F.min(F.when(F.col("tier").isNotNull(), F.struct(-F.col("all_n"), F.col("tier").alias("tier"))))
    rated = tiers.groupBy("customer_id", "month").agg(F.sum("n").alias("n"), F.sum("d").alias("d"), F.sum("all_d").alias("defaults"), most.alias("most"))
    rate = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(round_ratio(F.col("d"), F.col("n"), 4))
    return rated.select("customer_id", "month", risk_bucket(rate, F.col("defaults"), F.col("most.tier")).alias("risk_bucket"))


def risk_migration(staged: DataFrame) -> DataFrame:
    """Customers per pair of risk buckets at a month end and the one before, and their share of the earlier bucket."""
    before = F.lag("risk_bucket").over(Window.partitionBy("customer_id").orderBy("month"))
    pairs = month_end_buckets(staged).select("month", before.alias("from_bucket"), F.col("risk_bucket").alias("to_bucket"))
    counted = pairs.groupBy("month", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("customers"))
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy("month", "from_bucket"))
    return counted.select(F.last_day(month_start(F.col("month"))).alias("month_end"), "from_bucket", "to_bucket", "customers", share.alias("share"))


def risk_bucket_history(staged: DataFrame) -> DataFrame:
    """Type-2 history of each customer's default-risk bucket, exact to the day.

    A bucket can change on days with transactions and on the day after one has
    left the trailing window, so only these days are looked at, up to the
    latest transaction of all.
    """
    daily = checkpointed(staged.groupBy("customer_id", F.col("txn_date").alias("day"), F.col("credit_tier").alias("tier")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("default_flag").alias("d")))
    last = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    # Counts per tier only grow, so the most frequent tier so far is the greatest count seen on any day.
    seen = F.sum("n").over(Window.partitionBy("customer_id", "tier").orderBy("day"))
    tiers = daily.repartition("customer_id").withColumn("most", F.when(F.col("tier").isNotNull(), F.struct((-seen).alias("n"), "tier")))
    enters = F.struct("day", "n", "d", F.col("d").alias("defaults"), "most")
    leaves = F.struct(F.date_add("day", WINDOW_DAYS + 1).alias("day"), (-F.col("n")).alias("n"), (-F.col("d")).alias("d"), F.lit(0).cast("long").alias("defaults"), F.lit(None).alias("most"))
    events = tiers.select("customer_id", F.explode(F.array(enters, leaves)).alias("e")).groupBy("customer_id", "e.day").agg(
        *[F.sum(f"e.{c}").alias(c) for c in ("n", "d", "defaults")], F.min("e.most").alias("most")).where(F.col("day") <= last)
    days = Window.partitionBy("customer_id").orderBy("day")
    so_far = events.select("customer_id", "day", *[F.sum(c).over(days).alias(c) for c in ("n", "d", "defaults")], F.min("most").over(days).alias("most"))
    rate = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(round_ratio(F.col("d"), F.col("n"), 4))
    rated = so_far.select("customer_id", "day", risk_bucket(rate, F.col("defaults"), F.col("most.tier")).alias("risk_bucket"))
    opened = rated.withColumn("before", F.lag("risk_bucket").over(days)).where(~F.col("risk_bucket").eqNullSafe(F.col("before")))
    return opened.withColumn("next", F.lead("day").over(days)).select(
        F.md5(F.concat("customer_id", F.lit("|"), F.date_format("day", "yyyy-MM-dd"))).alias("surrogate_key"),
        "customer_id", "risk_bucket", F.col("day").alias("effective_date"),
        F.coalesce("next", F.lit(OPEN_END)).alias("expiry_date"), F.col("next").isNull().alias("is_current"))


def segment_history(raw: DataFrame) -> DataFrame:
    """Type-2 history of each customer's lifetime-value segment as the loads showed it.

    A load is one date of ``ingested_at``; rows without one are left out. A
    version opens where a load's segment differs from that of the customer's
    load before; NULL is a segment like any other.
    """
    rows = clean_transactions(raw.where(F.col("ingested_at").isNotNull())).withColumn("load", F.to_date("ingested_at"))
    seen = latest_versions(rows, within=["load"]).groupBy("customer_id", "load").agg(
        F.max_by("ltv_segment", F.struct("ingested_at", "txn_date", "transaction_id")).alias("ltv_segment"))
    loads = Window.partitionBy("customer_id").orderBy("load")
    changed = (F.row_number().over(loads) == 1) | ~F.col("ltv_segment").eqNullSafe(F.lag("ltv_segment").over(loads))
    opened = seen.withColumn("opens", changed).where("opens").withColumn("next", F.lead("load").over(loads))
    return opened.select(
        F.md5(F.concat("customer_id", F.lit("|"), F.date_format("load", "yyyy-MM-dd"))).alias("surrogate_key"),
        "customer_id",
        "ltv_segment",
        F.col("load").alias("effective_date"),
        F.coalesce("next", F.lit(OPEN_END)).alias("expiry_date"),
        F.col("next").isNull().alias("is_current"),
    )


def restatement_history(raw: DataFrame) -> DataFrame:
    """Transactions, spend and default rate of every month as known after each month of loads.

    A transaction counts in its month from the load month that brought a version
    until one that replaces it, so each version is one gain and at most one
    loss, and only those sums are accumulated. Rows without ``ingested_at``
    join at the last load month and never replace others; rows without
    ``txn_date`` belong to no month. ``spend_change`` is NULL in a month's first row.
    """
    rows = clean_transactions(raw)
    loaded = month_number(F.col("ingested_at"))
    last = F.lit(rows.agg(F.max(loaded)).first()[0]).cast("int")
    of_id = Window.partitionBy("transaction_id").orderBy("load")
    seen = latest_versions(rows.withColumn("load", F.coalesce(loaded, last)).where(F.col("load").isNotNull()), within=["load"])
    seen = seen.withColumn("_nth", F.row_number().over(of_id)).where((F.col("_nth") == 1) | F.col("ingested_at").isNotNull())
    until = F.lead("load").over(of_id)
    events = seen.withColumn("until", until).where(F.col("txn_date").isNotNull()).select(
        month_number(F.col("txn_date")).alias("month"), "amount", "default_flag",
        F.explode(F.array(F.struct("load", F.lit(1).alias("sign")), F.struct(F.col("until").alias("load"), F.lit(-1).alias("sign")))).alias("event"),
    ).where("event.load IS NOT NULL")
    sign = F.col("event.sign")
    changes = checkpointed(events.groupBy("month", F.col("event.load").alias("load")).agg(
        F.sum(sign).alias("n"), F.sum(sign * F.coalesce("amount", F.lit(0))).alias("spend"), F.sum(sign * F.col("default_flag")).alias("defaults")))
    months = changes.groupBy("month").agg(F.min("load").alias("first")).select("month", F.explode(F.sequence("first", last)).alias("load"))
    by_load = Window.partitionBy("month").orderBy("load")
    known = months.join(changes, ["month", "load"], "left").select(
        "month", "load", *[F.sum(F.coalesce(c, F.lit(0))).over(by_load).alias(c) for c in ("n", "spend", "defaults")])
    spend = F.col("spend").cast("decimal(38,2)")
    return known.select(
        month_start(F.col("month")).alias("txn_month"), month_start(F.col("load")).alias("load_month"), F.col("n").alias("transactions"),
        spend.alias("spend"), F.when(F.col("n") > 0, F.col("defaults") / F.col("n")).alias("default_rate"),
        (spend - F.lag(spend).over(by_load)).cast("decimal(38,2)").alias("spend_change"))


def numbered_customers(staged: DataFrame) -> DataFrame:
    """The same rows with a number for each ``customer_id``, in the order of the ids; NULL stays NULL.

    A customer has a row at every month end, so a short key keeps later shuffles small.
    """
    rows = checkpointed(staged)
    ids = rows.select("customer_id").where("customer_id IS NOT NULL").distinct()
    numbers = checkpointed(ids.orderBy("customer_id").withColumn("_number", F.monotonically_increasing_id()))
    return checkpointed(rows.join(numbers, "customer_id", "left").select(*[F.col("_number").alias(c) if c == "customer_id" else c for c in rows.columns]))


def label_backtest(staged: DataFrame) -> DataFrame:
    """How often the marts' labels at past month ends came true in the next 90 days.

    Every customer seen by a month end is labelled from the rows up to it: by
    default risk, and by churn risk under both scorings. A hit is a default, or
    90 days of silence. Month ends with fewer than 90 days after them are left
    out. ``base_rate`` is the share of hits among all customers of the month end.
    """
    staged = numbered_customers(staged.select("customer_id", "txn_date", "amount", "default_flag", "credit_tier"))
    day, month = F.col("txn_date"), month_number(F.col("txn_date"))
    # The 90 days after a month end reach into the next four months.
    near = {k: F.datediff(day, F.last_day(F.add_months(day, -k))) <= WINDOW_DAYS for k in range(1, 5)}
    after = [F.struct(F.lit(k).alias("k"), F.coalesce(F.bool_or(inside), F.lit(False)).alias("active"),
                      F.coalesce(F.bool_or(inside & (F.col("default_flag") > 0)), F.lit(False)).alias("defaulted")) for k, inside in near.items()]
    found = checkpointed(staged.groupBy("customer_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spend"), F.max(day).alias("last_day"), F.array(*after).alias("after")))
    # The last month end that has 90 days after it.
    latest = F.date_sub(F.lit(found.agg(F.max("last_day")).first()[0]).cast("date"), WINDOW_DAYS - 1)
    final = month_number(latest) - 1
    of_customer = Window.partitionBy("customer_id").orderBy("month")
    outcomes = found.select("customer_id", "month", F.explode("after").alias("a")).groupBy("customer_id", (F.col("month") - F.col("a.k")).alias("month")).agg(
        F.bool_or("a.active").alias("active"), F.bool_or("a.defaulted").alias("defaulted"))
    so_far = found.select(
        "customer_id", "month", "last_day", (-F.sum("n").over(of_customer)).alias("_neg_frequency"), (-F.sum("spend").over(of_customer)).alias("_neg_monetary"),
        F.least(F.coalesce(F.lead("month").over(of_customer) - 1, final), final).alias("until")).where("month <= until")
    base = so_far.withColumn("month", F.explode(F.sequence("month", "until"))).withColumn(
        "days_since_last_txn", F.datediff(F.last_day(month_start(F.col("month"))), "last_day")).drop("last_day", "until")
    labelled = churn_labels_within(checkpointed(base), ["month"]).join(month_end_buckets(staged), ["customer_id", "month"]).join(outcomes, ["customer_id", "month"], "left")
    silent, defaulted = ~F.coalesce("active", F.lit(False)), F.coalesce("defaulted", F.lit(False))
    marts = [("default_risk", "risk_bucket", defaulted), ("churn_risk", "churn_risk_label", silent), ("churn_risk_documented", "documented_label", silent)]
    rows = labelled.select("month", F.explode(F.array(*[F.struct(F.lit(m).alias("mart"), F.col(c).alias("label"), hit.alias("hit")) for m, c, hit in marts])).alias("r"))
    counts = rows.groupBy("month", "r.mart", "r.label").agg(F.count(F.lit(1)).alias("customers"), F.count_if("r.hit").alias("hits"))
    of_mart = Window.partitionBy("month", "mart")
    return counts.select(F.last_day(month_start(F.col("month"))).alias("month_end"), "mart", "label", "customers", "hits", (F.col("hits") / F.col("customers")).alias("hit_rate"),
                         (F.sum("hits").over(of_mart) / F.sum("customers").over(of_mart)).alias("base_rate"))
