"""Checks, marts and tiles of many groups at once against the same work on each group alone."""

import random

import pytest
from compare import rows_of_duck, rows_of_spark, sf_dir
from pyspark.sql import functions as F

from ledgerline.operators import customers, marts, quality, staging
from ledgerline.operators.ranking import tiles_within
from ledgerline.plans import quality_jobs
from ledgerline.plans.settings import CLOSE_DATE, CLOSE_RUN_TS
from ledgerline.sources import tables


@pytest.mark.parametrize("accuracy", [400, 2])
def test_tiles_of_all_groups_equal_ntile(spark, accuracy):
    import duckdb

    rng = random.Random(accuracy)
    sizes = {"one": 1, "three": 3, "seven": 7, "ties": 900, "large": 3000}
    rows = [(g, i * 7919 % 10007, rng.choice([None, 1, 1, 1, 2]) if g == "ties" else rng.randrange(500), rng.gauss(0, 9)) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "grp string, id long, a int, b double").repartition(6)
    con = duckdb.connect()
    con.execute("CREATE TABLE t (grp VARCHAR, id BIGINT, a INT, b DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", rows)
    tile = "ntile(5) OVER (PARTITION BY grp ORDER BY {} NULLS FIRST, id)"
    want = rows_of_duck(con, f"SELECT grp, id, {tile.format('a')}, {tile.format('b')} FROM t")
    found = tiles_within(df, ["grp"], ["a", "b"], "id", 5, accuracy=accuracy)
    assert rows_of_spark(found.select("grp", "id", "a_tile", "b_tile")) == want
    assert tiles_within(df.where("false"), ["grp"], ["a", "b"], "id", 5).count() == 0


def test_tiles_and_unique_keys_do_not_shuffle_whole_rows(spark):
    df = spark.createDataFrame([(i % 3, str(i), i * 7 % 50) for i in range(200)], "grp int, id string, a int")
    tiled = tiles_within(df, ["grp"], ["a"], "id", 5)
    repeated = quality.repeated_keys(df.union(df.where("id = '7'")), "id", ["grp"])
    assert "Exchange hashpartitioning" not in tiled._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in repeated._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in repeated.collect()] == [(1, "7", 2)]


def test_churn_mart_of_each_group_equals_the_mart_of_its_rows(spark):
    raw = tables.raw_txns(spark, sf_dir("sf0.01"))
    cleaned = staging.clean_transactions(raw).withColumn("half", F.month("txn_date") > 6)
    staged = staging.latest_versions(cleaned, ["half"])
    found = marts.churn_risk_within(customers.customer_facts(staged, CLOSE_DATE, within=["half"]), ["half"], CLOSE_DATE, CLOSE_RUN_TS)
    for half in (True, False):
        alone = customers.customer_dimension(staging.latest_versions(cleaned.where(F.col("half") == half)))
        want = marts.churn_risk(alone, CLOSE_DATE, CLOSE_RUN_TS)
        assert rows_of_spark(found.where(F.col("half") == half).drop("half")) == rows_of_spark(want)


def test_report_of_each_load_equals_the_report_of_its_rows(spark, tmp_path):
    loads = F.when(F.col("ingested_at") < "2023-01-01", F.lit("2022-12-31")).when(F.col("ingested_at").isNotNull(), F.lit("2024-01-01"))
    raw = tables.raw_txns(spark, sf_dir("odd")).withColumn("ingested_at", loads.cast("timestamp_ntz"))
    raw.write.parquet(str(tmp_path / "all" / "raw_txns.parquet"))
    rules = tables.dq_rules(spark, sf_dir("odd"))
    rules.write.parquet(str(tmp_path / "all" / "dq_rules.parquet"))
    found = quality_jobs.quality_report_by_load(spark, str(tmp_path / "all")).collect()
    assert len(found) == 3 * rules.count()
    for load in {r.ingested_at for r in found}:
        folder = tmp_path / str(load)
        raw.where(F.col("ingested_at").eqNullSafe(F.lit(load).cast("timestamp_ntz"))).write.parquet(str(folder / "raw_txns.parquet"))
        rules.write.parquet(str(folder / "dq_rules.parquet"))
        alone = quality_jobs.quality_report(spark, str(folder))
        assert sorted(tuple(r)[1:] for r in found if r.ingested_at == load) == sorted(map(tuple, alone.collect()))
