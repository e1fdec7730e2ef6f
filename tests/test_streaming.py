"""Streaming jobs fed load by load from files, stopped and restarted, against the batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark, sf_dir
from ledgerline.operators import customers as cust
from ledgerline.operators import marts, series, staging
from ledgerline.plans.settings import CLOSE_DATE, CLOSE_RUN_TS
from ledgerline.sources import landing, tables
from ledgerline.streaming import landing_stream as ls


def _load_files(spark, raw, folder, groups=6):
    """Write raw rows as numbered load files in ingestion order, unstamped rows last."""
    days = sorted(r.d for r in raw.select(F.to_date("ingested_at").alias("d")).distinct().collect() if r.d)
    cuts = [days[i * len(days) // groups] for i in range(1, groups)]
    day = F.to_date("ingested_at")
    bounds = [None] + cuts + [None]
    for i in range(groups):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (day >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (day < F.lit(bounds[i + 1]))
        raw.where(cond & F.col("ingested_at").isNotNull()).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    raw.where(F.col("ingested_at").isNull()).coalesce(1).write.parquet(os.path.join(folder, f"part{groups:03d}"))


@pytest.fixture(scope="module")
def stream_input(spark):
    raw = tables.raw_txns(spark, sf_dir("odd"))
    work = tempfile.mkdtemp(prefix="ledgerline-stream-")
    staging_dir = os.path.join(work, "loads")
    _load_files(spark, raw, staging_dir)
    flat = os.path.join(work, "flat")
    os.makedirs(flat)
    for sub in sorted(os.listdir(staging_dir)):
        for f in sorted(os.listdir(os.path.join(staging_dir, sub))):
            if f.endswith(".parquet"):
                os.rename(os.path.join(staging_dir, sub, f), os.path.join(flat, f"{sub}-{f}"))
    return raw, flat, work


def test_upsert_stream_survives_a_stop(spark, stream_input):
    raw, flat, work = stream_input
    root = os.path.join(work, "run1")
    h = ls.StagingUpsert(f"{root}/staged", f"{root}/facts", f"{root}/series", as_of=CLOSE_DATE, fail_on_batch=2,
                        churn_root=f"{root}/churn", run_ts=CLOSE_RUN_TS)
    with pytest.raises(Exception):
        ls.start_staging_stream(spark, flat, f"{root}/checkpoint", h, max_files_per_trigger=2)
    ls.start_staging_stream(spark, flat, f"{root}/checkpoint", h, max_files_per_trigger=2)
    staged = staging.stage_transactions(raw)
    assert rows_of_spark(landing.read_staged(spark, h.staged_root)) == rows_of_spark(staged)
    facts_schema = cust.customer_facts(staged, CLOSE_DATE).select(*ls.FACT_COLUMNS).schema
    facts = landing.read_committed(spark, h.facts_root, facts_schema)
    assert rows_of_spark(facts.select(*cust.DIMENSION_COLUMNS)) == rows_of_spark(cust.customer_dimension(staged))
    assert rows_of_spark(facts.select(*cust.RATE_COLUMNS)) == rows_of_spark(cust.default_rates(staged, CLOSE_DATE))
    churn = marts.churn_risk(cust.customer_dimension(staged), CLOSE_DATE, CLOSE_RUN_TS)
    assert rows_of_spark(landing.read_committed(spark, h.churn_root, churn.schema)) == rows_of_spark(churn)
    daily = landing.read_committed(spark, h.series_root, "series_id string, ds date, y double, n_txns bigint")
    assert rows_of_spark(daily) == rows_of_spark(series.series_from_transactions(staged))


def test_gate_stream_counts_loads_in_full(spark, stream_input):
    raw, flat, work = stream_input
    root = os.path.join(work, "gate")
    got = ls.batch_gate_stream(spark, flat, f"{root}/t", f"{root}/cp", 20, max_files_per_trigger=1)
    want = raw.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("row_count")).withColumn("passed", F.col("row_count") >= 20)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_quality_stream_has_a_row_per_load_and_rule(spark, stream_input):
    raw, flat, work = stream_input
    root = os.path.join(work, "checks")
    rules = tables.dq_rules(spark, sf_dir("odd"))
    got = ls.quality_counts_stream(spark, flat, rules, f"{root}/t", f"{root}/cp", max_files_per_trigger=3)
    n_rules = rules.where("relation = 'raw_txns' AND check_name != 'unique'").count()
    n_loads = raw.select("ingested_at").distinct().count()
    assert got.count() == n_rules * n_loads
    nulls = got.join(rules.where("check_name = 'not_null' AND column_name = 'transaction_id'"), "rule_id")
    assert nulls.agg(F.sum("failures")).first()[0] == raw.where(F.col("transaction_id").isNull()).count()


def test_gate_counts_a_load_split_over_micro_batches(spark):
    raw = tables.raw_txns(spark, sf_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="ledgerline-split-")
    flat = os.path.join(work, "flat")
    os.makedirs(flat)
    half = F.pmod(F.xxhash64("transaction_id"), F.lit(2))
    for i in (0, 1):
        out = os.path.join(work, f"half{i}")
        raw.where(half == i).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.rename(os.path.join(out, f), os.path.join(flat, f"half{i}.parquet"))
    got = ls.batch_gate_stream(spark, flat, f"{work}/t", f"{work}/cp", 5, max_files_per_trigger=1)
    want = raw.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("row_count")).withColumn("passed", F.col("row_count") >= 5)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_new_stream_over_an_existing_table_loses_nothing(spark):
    raw = tables.raw_txns(spark, sf_dir("odd")).limit(300)
    work = tempfile.mkdtemp(prefix="ledgerline-stream-")
    first, second = raw.where(F.pmod(F.xxhash64("transaction_id"), F.lit(2)) == 0), raw.where(F.pmod(F.xxhash64("transaction_id"), F.lit(2)) == 1)
    for name, rows in (("first", first), ("second", second)):
        rows.coalesce(1).write.parquet(f"{work}/{name}")
        handler = ls.StagingUpsert(f"{work}/staged")
        ls.start_staging_stream(spark, f"{work}/{name}", f"{work}/checkpoint-{name}", handler)
    assert rows_of_spark(landing.read_staged(spark, f"{work}/staged")) == rows_of_spark(staging.stage_transactions(first.union(second)))
