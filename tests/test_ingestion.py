"""Landing writes, the ingestion job, merges, resumable replays, daily runs and the mart build."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark, sf_dir
from ledgerline.operators import quality, staging
from ledgerline.plans import ingestion_jobs as jobs
from ledgerline.plans import marts_jobs
from ledgerline.schemas import RAW_TXNS
from ledgerline.sources import landing, tables


def _raw(spark, folder="sf0.001"):
    return tables.raw_txns(spark, sf_dir(folder))


def _fresh():
    return tempfile.mkdtemp(prefix="ledgerline-ingest-")


def test_overwrite_round_trip(spark):
    raw = _raw(spark)
    path = os.path.join(_fresh(), "landing")
    assert landing.land_overwrite(raw.limit(10), path) == 10
    n = landing.land_overwrite(raw, path)
    back = landing.read_landing(spark, path)
    assert n == raw.count() == back.count()
    assert back.schema == RAW_TXNS
    assert rows_of_spark(back) == rows_of_spark(raw)


def test_append_keeps_earlier_rows(spark):
    raw = _raw(spark)
    path = os.path.join(_fresh(), "landing")
    first = landing.land_append(raw, path)
    second = landing.land_append(raw, path)
    assert first == second == raw.count()
    assert landing.read_landing(spark, path).count() == 2 * first


def test_ingest_gate_and_replay(spark):
    raw = _raw(spark)
    work = _fresh()
    lp, sp = os.path.join(work, "landing"), os.path.join(work, "staged")
    with pytest.raises(ValueError, match="Record count validation FAILED"):
        jobs.ingest_batch(spark, raw, lp, sp, min_rows=raw.count() + 1)
    assert landing.read_landing(spark, lp).count() == 0
    r1 = jobs.ingest_batch(spark, raw, lp, sp, min_rows=raw.count()).first()
    staged_once = rows_of_spark(landing.read_staged(spark, sp))
    r2 = jobs.ingest_batch(spark, raw, lp, sp, min_rows=raw.count()).first()
    assert r1.rows_read == r1.rows_loaded == raw.count() == r2.rows_loaded
    assert r1.staged_rows == r2.staged_rows
    assert landing.read_landing(spark, lp).count() == 2 * raw.count()
    assert rows_of_spark(landing.read_staged(spark, sp)) == staged_once


def test_merge_equals_full_dedup_and_is_idempotent(spark):
    raw = _raw(spark, "odd")
    want = rows_of_spark(staging.stage_transactions(raw))
    cut = F.col("ingested_at") < F.lit("2022-09-01").cast("timestamp_ntz")
    staged = staging.stage_transactions(raw.where(cut))
    later = raw.where(~F.coalesce(cut, F.lit(False)))
    once = staging.merge_batch(staged, later)
    assert rows_of_spark(once) == want
    assert rows_of_spark(staging.merge_batch(once, later)) == want


def test_dedup_boundary_cases(spark):
    # Made-up versions of one transaction: the spelling differs, the later load wins.
    rows = [
        (" A", "c1", dt.date(2023, 1, 1), 10.0, "x", "web", "prime", 0, 0, "growth", dt.datetime(2023, 1, 2)),
        ("a", "c1", dt.date(2023, 1, 1), 12.0, "x", "web", "prime", 1, 0, "growth", dt.datetime(2023, 1, 5)),
        ("b", "c2", dt.date(2023, 1, 1), 5.0, None, None, None, None, None, None, None),
        ("b", "c2", dt.date(2023, 1, 1), 5.0, "y", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, RAW_TXNS)
    got = {r.transaction_id: r for r in staging.stage_transactions(df).collect()}
    assert set(got) == {"a", "b"}
    assert float(got["a"].amount) == 12.0 and got["a"].default_flag == 1
    assert got["b"].merchant_category == "y" and got["b"].default_flag == 0


def test_resume_after_stop_equals_one_run(spark):
    raw = _raw(spark)
    want = rows_of_spark(staging.stage_transactions(raw))
    root = os.path.join(_fresh(), "staged")
    landing.init_staged(spark, root)

    def crash(version):
        if version == 3:
            raise RuntimeError("stopped inside a commit")

    with pytest.raises(InterruptedError):
        jobs.apply_loads(spark, raw, root, loads_per_commit=40, stop_after_commits=2)
    with pytest.raises(RuntimeError, match="inside a commit"):
        jobs.apply_loads(spark, raw, root, loads_per_commit=40, before_commit=crash)
    assert landing.last_commit(spark, root).version == 2
    assert rows_of_spark(landing.read_staged(spark, root)) != want
    out = jobs.apply_loads(spark, raw, root, loads_per_commit=40)
    assert rows_of_spark(out) == want
    again = jobs.apply_loads(spark, raw, root, loads_per_commit=40)
    assert rows_of_spark(again) == want
    one_by_one = os.path.join(_fresh(), "staged")
    landing.init_staged(spark, one_by_one)
    assert rows_of_spark(jobs.apply_loads(spark, raw.where("ingested_at < '2022-03-01'"), one_by_one)) == rows_of_spark(
        staging.stage_transactions(raw.where("ingested_at < '2022-03-01'")))


def test_later_and_late_loads_are_applied_after_a_finished_run(spark):
    raw = _raw(spark).where("ingested_at < '2022-06-01' or ingested_at is null")
    root = os.path.join(_fresh(), "staged")
    day = F.to_date("ingested_at")
    first = raw.where(day.isNull() | ((day < "2022-05-01") & (day != "2022-03-10")))
    jobs.apply_loads(spark, first, root, loads_per_commit=50)
    version = landing.last_commit(spark, root).version
    jobs.apply_loads(spark, first, root, loads_per_commit=50)
    assert landing.last_commit(spark, root).version == version
    # Now with a later load, one with an earlier date, and one more row without a date.
    unstamped = raw.limit(1).withColumns({"transaction_id": F.lit("new"), "ingested_at": F.lit(None).cast("timestamp_ntz")})
    full = raw.union(unstamped)
    assert rows_of_spark(jobs.apply_loads(spark, full, root, loads_per_commit=50)) == rows_of_spark(staging.stage_transactions(full))


def test_a_refused_batch_writes_nothing(spark):
    work = _fresh()
    with pytest.raises(quality.RecordCountError, match="Record count validation FAILED"):
        jobs.ingest_batch(spark, _raw(spark), os.path.join(work, "landing"), os.path.join(work, "staged"))
    assert not os.listdir(work)


def test_build_marts_counts_and_rebuild(spark):
    wh = os.path.join(_fresh(), "warehouse")
    first = {r.relation: r.row_count for r in jobs.build_marts(spark, _raw(spark), wh, "2023-12-31", "2024-01-01 00:00:00").collect()}
    assert set(first) == {"staged_txns", "customers", "default_risk", "churn_risk", "ltv_history"}
    assert first["default_risk"] == first["churn_risk"] == first["customers"]
    again = {r.relation: r.row_count for r in jobs.build_marts(spark, _raw(spark), wh, "2023-12-31", "2024-01-01 00:00:00").collect()}
    assert first == again
    kept = {t.name for t in spark.catalog.listTables() if not t.isTemporary}
    assert {"default_risk", "churn_risk", "ltv_history"} <= kept
    want = marts_jobs.churn_risk(spark, sf_dir("sf0.001"))
    assert rows_of_spark(spark.table("churn_risk")) == rows_of_spark(want.select(*spark.table("churn_risk").columns))


def test_catalog_landing_table_append(spark):
    raw = _raw(spark).limit(50)
    name = "landing_append_check"
    loc = os.path.join(_fresh(), "tbl")
    landing.create_landing_table(spark, name, loc)
    assert landing.table_location(spark, name) == loc and spark.table(name).count() == 0
    assert landing.land_append_table(raw, name, chunk_rows=20) == 50
    assert landing.land_append_table(raw, name) == 50
    landing.create_landing_table(spark, name, loc)
    assert rows_of_spark(spark.table(name)) == rows_of_spark(raw.union(raw))
    assert [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in RAW_TXNS]
    files = [f for _, _, names in os.walk(os.path.join(loc, "batches")) for f in names if f.endswith(".parquet")]
    assert len(files) >= 4
    assert landing.land_overwrite(raw.limit(3), loc) == 3
    assert spark.table(name).count() == 3


def _stop():
    raise RuntimeError("stopped before the commit")


@pytest.mark.parametrize("write", [landing.land_append, landing.land_overwrite])
def test_a_landing_write_shows_all_its_rows_or_none(spark, write):
    raw = _raw(spark).limit(40)
    name = f"landing_{write.__name__}_check"
    path = os.path.join(_fresh(), "landing")
    landing.create_landing_table(spark, name, path)
    landing.land_append(raw, path)
    before = rows_of_spark(raw)
    bad = raw.repartition(4).withColumn("amount", F.when(F.col("transaction_id") == raw.first().transaction_id, F.raise_error("bad row").cast("double")).otherwise(F.col("amount")))
    with pytest.raises(Exception, match="bad row"):
        write(bad, path)
    with pytest.raises(RuntimeError, match="before the commit"):
        write(raw, path, before_commit=_stop)
    assert rows_of_spark(landing.read_landing(spark, path)) == before == rows_of_spark(spark.table(name))
    assert write(raw, path) == 40


def test_a_failed_publish_leaves_the_old_table(spark):
    path, name = os.path.join(_fresh(), "t"), "published_check"
    table = lambda *values: spark.createDataFrame([(v,) for v in values], "v int")
    assert jobs.publish_table(table(1, 2), name, path) == 2
    fails = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 77, F.raise_error("bad row").cast("int")).otherwise(F.col("id").cast("int")).alias("v"))
    with pytest.raises(Exception, match="bad row"):
        jobs.publish_table(fails, name, path)
    assert sorted(r.v for r in spark.table(name).collect()) == [1, 2]
    held = spark.table(name)
    assert jobs.publish_table(table(3), name, path) == 1
    assert [r.v for r in spark.table(name).collect()] == [3] and sorted(r.v for r in held.collect()) == [1, 2]
    assert jobs.publish_table(table(3).withColumn("w", F.lit("x")), name, path) == 1
    assert spark.table(name).columns == ["v", "w"]


def test_ingest_with_marts_and_checks(spark):
    raw = _raw(spark)
    work = _fresh()
    out = jobs.ingest_batch(spark, raw, os.path.join(work, "landing"), os.path.join(work, "staged"), min_rows=1,
                            warehouse=os.path.join(work, "wh"), rules=tables.dq_rules(spark, sf_dir("sf0.001")),
                            as_of="2023-12-31", run_ts="2024-01-01 00:00:00").first()
    report = spark.read.parquet(os.path.join(work, "wh", "quality_report"))
    assert out.rows_loaded == raw.count()
    assert report.count() == tables.dq_rules(spark, sf_dir("sf0.001")).count()


def test_merges_write_their_own_rows_until_they_outnumber_the_table(spark):
    raw = _raw(spark).where("ingested_at is not null")
    root = os.path.join(_fresh(), "staged")
    part = F.pmod(F.xxhash64("transaction_id", "amount"), F.lit(8))
    landing.commit_staged(spark, root, staging.stage_transactions(raw.where(part < 4)), 1, 1)
    for i in range(4, 8):
        jobs.merge_into_staged(spark, root, raw.where(part == i))
        assert rows_of_spark(landing.read_staged(spark, root)) == rows_of_spark(staging.stage_transactions(raw.where(part <= i)))
    assert os.listdir(os.path.join(root, "data")) == ["version=1"]
    jobs.merge_into_staged(spark, root, raw)
    assert len(os.listdir(os.path.join(root, "data"))) == 2
    assert rows_of_spark(landing.read_staged(spark, root)) == rows_of_spark(staging.stage_transactions(raw))
    assert rows_of_spark(landing.read_staged(spark, root, 1)) == rows_of_spark(staging.stage_transactions(raw.where(part < 4)))


def test_a_refused_relation_keeps_its_published_table(spark):
    rules = spark.createDataFrame(
        [(1, "checked_a", "v", "not_null"), (2, "checked_b", "v", "not_null"), (3, "checked_b", "v", "unique")],
        "rule_id long, relation string, column_name string, check_name string",
    ).selectExpr("*", "cast(null as array<string>) allowed_values", "cast(null as double) min_value", "cast(null as double) max_value")
    table = lambda *values: spark.createDataFrame([(v,) for v in values], "v int")
    publish = lambda a, b: {r.relation: r for r in jobs.publish_checked(spark, {"checked_a": a, "checked_b": b}, rules, _fresh()).collect()}
    first = publish(table(1, 2), table(None, 5, 5))
    assert first["checked_a"].published and first["checked_a"].row_count == 2
    assert not first["checked_b"].published and first["checked_b"].failed_rules == [2, 3] and first["checked_b"].row_count == 3
    assert not spark.catalog.tableExists("checked_b")
    second = publish(table(None), table(7))
    assert second["checked_a"].failed_rules == [1] and second["checked_b"].published
    assert sorted(r.v for r in spark.table("checked_a").collect()) == [1, 2]
    assert [r.v for r in spark.table("checked_b").collect()] == [7]


def test_daily_runs_equal_one_load_after_the_other(spark):
    raw = _raw(spark, "odd")
    day = F.to_date("ingested_at").alias("day")
    cleaned = staging.clean_transactions(raw).select("*", day).collect()
    loads = {}
    for r in cleaned:
        loads.setdefault(r.day, []).append(r)
    # A version wins by its load time and then its other columns, missing values lowest.
    version = lambda r: [(r[c] is not None, r[c]) for c in staging.VERSION_ORDER]
    staged, want = {}, []
    for load in sorted(loads, key=lambda d: (d is None, d or 0)):
        rows, new, updated = loads[load], 0, 0
        if len(rows) >= 15:
            best = {}
            for r in rows:
                best[r.transaction_id] = max(best.get(r.transaction_id, r), r, key=version)
            new = len(best.keys() - staged.keys())
            updated = sum(i in staged and version(r) > version(staged[i]) for i, r in best.items())
            staged |= {i: r for i, r in best.items() if i not in staged or version(r) > version(staged[i])}
        landed = len(rows) if len(rows) >= 15 else 0
        want.append((load, len(rows), "loaded" if landed else "refused", landed, new, updated, len(staged)))
    assert {w[2] for w in want} == {"loaded", "refused"} and sum(w[5] for w in want) > 0
    order = lambda rows: sorted(map(tuple, rows), key=str)
    root, table = os.path.join(_fresh(), "staged"), "daily_landing_check"
    landing.create_landing_table(spark, table, os.path.join(_fresh(), "landing"))
    assert order(jobs.run_daily_loads(spark, raw, table, root, 15).collect()) == order(want)
    assert {r.transaction_id for r in landing.read_staged(spark, root).collect()} == set(staged)
    assert rows_of_spark(landing.read_staged(spark, root)) == rows_of_spark(staging.stage_transactions(spark.table(table)))
    # The same loads in two runs, one after the other.
    root, table = os.path.join(_fresh(), "staged"), "daily_landing_twice_check"
    landing.create_landing_table(spark, table, os.path.join(_fresh(), "landing"))
    early = F.coalesce(F.col("ingested_at") < "2023-02-15", F.lit(False))
    found = [*jobs.run_daily_loads(spark, raw.where(early), table, root, 15).collect(), *jobs.run_daily_loads(spark, raw.where(~early), table, root, 15).collect()]
    assert order(found) == order(want)
