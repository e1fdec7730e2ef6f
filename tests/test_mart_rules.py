"""Boundary cases and laws of the staging and mart rules, on rows the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from compare import rows_of_spark, sf_dir
from ledgerline.operators import customers as cust
from ledgerline.operators import marts, monthly, staging
from ledgerline.schemas import STAGED_TXNS
from ledgerline.sources import tables

D0 = dt.date(2022, 1, 1)
AS_OF = dt.date(2023, 12, 31)


def _staged(spark, rows):
    """Staged rows from (customer, date, default_flag, tier) tuples; ids are made up for the test."""
    out = []
    for i, (c, d, flag, tier) in enumerate(rows):
        out.append((f"t{i}", c, d, None, "x", "web", tier, flag, 0, "LOYAL", dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(out, "transaction_id string, customer_id string, txn_date date, amount double, "
                               "merchant_category string, channel string, credit_tier string, default_flag int, "
                               "churn_flag int, ltv_segment string, ingested_at timestamp_ntz")
    return df.withColumn("amount", F.lit(10).cast("decimal(18,2)")).select(*[f.name for f in STAGED_TXNS.fields])


def test_epoch_counts_and_offsets(spark):
    tenures = [0, 179, 180, 269, 270, 359, 360, 365]
    rows = [(f"c{t}", D0, 0, "PRIME") for t in tenures] + [(f"c{t}", D0 + dt.timedelta(days=t), 0, "PRIME") for t in tenures]
    dim = cust.customer_dimension(_staged(spark, rows))
    ep = marts.tenure_epochs(dim).collect()
    n = {r.customer_id: r.n_epochs for r in ep}
    assert [n[f"c{t}"] for t in tenures] == [1, 1, 2, 2, 3, 3, 4, 4]
    starts = sorted((r.effective_date - D0).days for r in ep if r.customer_id == "c365")
    assert starts == [0, 91, 182, 273]


def test_surrogate_key_example(spark):
    dim = cust.customer_dimension(_staged(spark, [("c1", D0, 0, "PRIME")]))
    row = marts.ltv_scd2(dim, dt.datetime(2024, 1, 1)).first()
    assert row.surrogate_key == "a13e1f67ddee2ef4d7f954d1e857c514"
    assert row.is_current and row.expiry_date == dt.date(9999, 12, 31)


def test_risk_window_edges(spark):
    rows = [("a", AS_OF - dt.timedelta(days=91), 1, "PRIME"), ("a", AS_OF - dt.timedelta(days=90), 1, "PRIME"),
            ("a", AS_OF + dt.timedelta(days=1), 0, "PRIME"), ("b", D0, 1, "PRIME")]
    got = {r.customer_id: r for r in cust.default_rates(_staged(spark, rows), AS_OF).collect()}
    assert (got["a"].txns_last_90d, got["a"].defaults_last_90d, got["a"].lifetime_defaults) == (2, 1, 2)
    assert got["a"].rolling_90d_default_rate == 0.5
    assert (got["b"].txns_last_90d, got["b"].defaults_last_90d, got["b"].rolling_90d_default_rate) == (0, None, 0.0)


def test_risk_buckets(spark):
    recent = AS_OF - dt.timedelta(days=5)
    rows = []
    for name, defaults, total in (("crit", 3, 20), ("high", 2, 25), ("med", 3, 100), ("low", 2, 100)):
        rows += [(name, recent, 1 if i < defaults else 0, "PRIME") for i in range(total)]
    rows += [("sub", recent, 0, "SUBPRIME"), ("many", D0, 1, "PRIME")] + [("many", D0, 1, "PRIME")] * 4
    got = {r.customer_id: r.risk_bucket for r in marts.default_risk(_staged(spark, rows), AS_OF).collect()}
    assert got == {"crit": "CRITICAL", "high": "HIGH", "med": "MEDIUM", "low": "LOW", "sub": "HIGH", "many": "CRITICAL"}


def test_history_laws(spark):
    raw = tables.raw_txns(spark, sf_dir("odd"))
    dim = cust.customer_dimension(staging.stage_transactions(raw))
    hist = marts.ltv_scd2(dim, dt.datetime(2024, 1, 1)).collect()
    by = {}
    for r in hist:
        by.setdefault(r.customer_id, []).append(r)
    assert set(by) == {r.customer_id for r in dim.collect()}
    for rows in by.values():
        rows.sort(key=lambda r: r.effective_date)
        assert sum(r.is_current for r in rows) == 1 and rows[-1].is_current
        for a, b in zip(rows, rows[1:]):
            assert a.expiry_date == b.effective_date and a.effective_date < b.effective_date
    assert len({r.surrogate_key for r in hist}) == len(hist)


def test_dedup_ignores_partitioning_and_replays(spark):
    raw = tables.raw_txns(spark, sf_dir("odd"))
    want = rows_of_spark(staging.stage_transactions(raw))
    shuffled = raw.repartition(7, F.rand(3))
    assert rows_of_spark(staging.stage_transactions(shuffled)) == want
    assert rows_of_spark(staging.stage_transactions(raw.unionByName(raw.limit(500)))) == want
    again = staging.clean_transactions(staging.clean_transactions(raw).withColumn("amount", F.col("amount").cast("double")))
    assert rows_of_spark(again) == rows_of_spark(staging.clean_transactions(raw))


def test_labels_at_a_past_month_end_are_those_of_the_marts(spark):
    """Counts and outcomes of one month end, from the marts built on the rows up to it."""
    staged = staging.stage_transactions(tables.raw_txns(spark, sf_dir("sf0.001"))).cache()
    found = monthly.label_backtest(staged).cache()
    latest = staged.agg(F.max("txn_date")).first()[0]
    ends = sorted({r.month_end for r in found.collect()})
    assert all((latest - e).days >= 90 for e in ends) and (latest - ends[-1]).days < 90 + 31
    end = ends[len(ends) // 2]
    known, later = staged.where(F.col("txn_date") <= F.lit(end)), staged.where(F.datediff("txn_date", F.lit(end)).between(1, 90))
    after = {r.customer_id: r.bad for r in later.groupBy("customer_id").agg(F.max("default_flag").alias("bad")).collect()}
    customers = cust.customer_dimension(known)
    labels = {
        "default_risk": [(r.risk_bucket, after.get(r.customer_id, 0) > 0) for r in marts.default_risk(known, end).collect()],
        "churn_risk": [(r.churn_risk_label, r.customer_id not in after) for r in marts.churn_risk(customers, end).collect()],
        "churn_risk_documented": [(r.churn_risk_label, r.customer_id not in after) for r in marts.churn_risk(customers, end, documented=True).collect()],
    }
    want = {(m, label): (sum(x == label for x, _ in rows), sum(hit for x, hit in rows if x == label)) for m, rows in labels.items() for label, _ in rows}
    got = {(r.mart, r.label): (r.customers, r.hits) for r in found.collect() if r.month_end == end}
    assert got == want


def test_numbers_keep_the_order_of_customers(spark):
    ids = ["b", "a", None, "c", "a", "B", "é"]
    rows = monthly.numbered_customers(spark.createDataFrame([(c, i) for i, c in enumerate(ids)], "customer_id string, row int")).collect()
    numbers = {r.row: r.customer_id for r in rows}
    assert len(rows) == len(ids) and numbers[2] is None and numbers[1] == numbers[4]
    assert numbers[5] < numbers[1] < numbers[0] < numbers[3] < numbers[6]
