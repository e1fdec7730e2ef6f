"""Daily ingestion: gate, land, stage; merging loads; resumable replays; the mart build.

Landing and staged tables are folders passed in by the caller. The functions
of (spark, data_dir) run the jobs on a folder of tables, writing into a fresh
folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import customers as cust
from ledgerline.operators import marts, quality, staging
from ledgerline.plans.settings import CLOSE_DATE, CLOSE_RUN_TS, MIN_BATCH_ROWS, MIN_FOLDER_ROWS, MIN_LOAD_ROWS
from ledgerline.schemas import STAGED_TXNS
from ledgerline.session import checkpointed, new_work_dir
from ledgerline.sources import landing, tables

RUN_SCHEMA = "rows_read bigint, rows_loaded bigint, staged_rows bigint"


def rebuild_staged(spark: SparkSession, landing_path: str, staged_root: str) -> int:
    """Rebuild staged transactions from the whole landing table as a new committed version."""
    rec = landing.last_commit(spark, staged_root)
    version = 1 if rec is None else rec.version + 1
    staged = staging.stage_transactions(landing.read_landing(spark, landing_path))
    return landing.commit_staged(spark, staged_root, staged, version, loads_applied=version)


def ingest_batch(spark: SparkSession, batch: DataFrame, landing_path: str, staged_root: str,
                 min_rows: int = MIN_BATCH_ROWS, chunk_rows: int | None = None, warehouse: str | None = None,
                 rules: DataFrame | None = None, as_of=None, run_ts=None) -> DataFrame:
    """Gate a raw batch, append it to the landing table and rebuild staged transactions.

    Fails before any write when the batch has fewer than ``min_rows`` rows.
    Replaying a batch doubles its landing rows but leaves the staged table
    unchanged, since staging keeps one version per id. With ``warehouse`` the
    marts are rebuilt there too, and with ``rules`` the declared checks are
    run and written beside them (``<warehouse>/quality_report``).
    """
    batch = landing.as_landing_rows(batch)
    rows_read = batch.count()
    if rows_read < min_rows:
        raise quality.RecordCountError(f"Record count validation FAILED: {rows_read} rows < minimum {min_rows}")
    rows_loaded = landing.land_append(batch, landing_path, chunk_rows)
    staged_rows = rebuild_staged(spark, landing_path, staged_root)
    if warehouse is not None:
        landed = landing.read_landing(spark, landing_path)
        build_marts(spark, landed, warehouse, as_of, run_ts)
        if rules is not None:
            rels = {name: spark.table(name) for name in ("staged_txns", "customers", "default_risk", "churn_risk", "ltv_history")}
            rels["raw_txns"] = landed
            write_table(quality.quality_report(rules, rels), f"{warehouse}/quality_report")
    return spark.createDataFrame([(rows_read, rows_loaded, staged_rows)], RUN_SCHEMA)


def ingestion_job(spark: SparkSession, data_dir: str, min_rows: int = MIN_FOLDER_ROWS) -> DataFrame:
    """The daily load of raw_txns into a fresh landing table; nothing is written below ``min_rows``."""
    work = new_work_dir(spark, "ingestion")
    batch = tables.read_raw_txns(spark, tables.table_path(data_dir, "raw_txns"))
    return ingest_batch(spark, batch, f"{work}/landing", f"{work}/staged", min_rows)


def land_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw_txns to a landing table that already holds rows; rows loaded."""
    work = new_work_dir(spark, "landing_append")
    raw = tables.raw_txns(spark, data_dir)
    landing.land_append(raw.where(F.col("ingested_at") < F.lit("2023-01-01").cast("timestamp_ntz")), f"{work}/landing")
    n = landing.land_append(raw, f"{work}/landing")
    return spark.createDataFrame([(n,)], "rows_loaded bigint")


def land_batch_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a landing folder with raw_txns; rows written."""
    work = new_work_dir(spark, "landing_overwrite")
    n = landing.land_overwrite(tables.raw_txns(spark, data_dir), f"{work}/landing")
    return spark.createDataFrame([(n,)], "rows_loaded bigint")


def merge_into_staged(spark: SparkSession, staged_root: str, raw_batch: DataFrame, loads: int = 1) -> int:
    """Upsert a raw batch into the staged table as its next committed version.

    Only the batch's own rows are written, but for the occasional compaction.
    """
    rec = landing.last_commit(spark, staged_root)
    version = 1 if rec is None else rec.version + 1
    applied = loads if rec is None else rec.loads_applied + loads
    landing.commit_load(spark, staged_root, staging.stage_transactions(raw_batch), version, applied)
    landing.compact_staged(spark, staged_root)
    return version


def merge_batch_into_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the rows landed before 2023, then merge every later (or unstamped) row as one batch."""
    work = new_work_dir(spark, "merge")
    raw = tables.raw_txns(spark, data_dir)
    early = F.col("ingested_at") < F.lit("2023-01-01").cast("timestamp_ntz")
    root = f"{work}/staged"
    landing.commit_staged(spark, root, staging.stage_transactions(raw.where(early)), 1, 1)
    merge_into_staged(spark, root, raw.where(~F.coalesce(early, F.lit(False))))
    return landing.read_staged(spark, root)


def load_keys(raw: DataFrame) -> dict[str, object]:
    """The loads of a raw table in order, by key: one per ingestion date, the unstamped rows last.

    A key names the date and sums up the load's rows, so rows that arrive
    later for a date, or without one, make a new key.
    """
    content = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))
    rows = raw.groupBy(F.to_date("ingested_at").alias("day")).agg(F.count(F.lit(1)).alias("n"), content.alias("content")).collect()
    rows.sort(key=lambda r: (r.day is None, r.day or 0))
    return {f"{r.day or 'unstamped'}/{r.n}/{r.content}": r.day for r in rows}


def apply_loads(spark: SparkSession, raw: DataFrame, log_root: str, loads_per_commit: int = 1,
                stop_after_commits: int | None = None, before_commit=None) -> DataFrame:
    """Apply raw loads in order to a staged table kept as a committed load log; resume after a stop.

    Each commit appends the cleaned rows of the next ``loads_per_commit``
    loads and is atomic (rows first, then the commit record with the keys of
    its loads). A restart, or a later run over more loads, applies exactly the
    loads whose keys are in no record; a commit stopped half way is invisible
    and is redone. The staged table is the latest version of every
    id over the committed loads, the same maximum a merge computes, so
    applying the loads one at a time or together gives the same rows.
    ``stop_after_commits`` and ``before_commit`` let a caller stop the run
    between commits or inside one.
    """
    applied = landing.applied_loads(spark, log_root)
    days = load_keys(raw)
    keys = [k for k in days if k not in applied]
    rec = landing.last_commit(spark, log_root)
    version = 0 if rec is None else int(rec.version)
    done = commits = 0
    day = F.to_date("ingested_at")
    while done < len(keys):
        names = keys[done: done + loads_per_commit]
        group = [days[k] for k in names]
        dated = [k for k in group if k is not None]
        cond = day.isin(dated) if dated else F.lit(False)
        if None in group:
            cond = cond | F.col("ingested_at").isNull()
        version += 1
        landing.commit_load(spark, log_root, staging.clean_transactions(raw.where(cond)), version, len(applied) + done + len(group),
                            before_commit, names)
        done += len(group)
        commits += 1
        if stop_after_commits is not None and commits >= stop_after_commits and done < len(keys):
            raise InterruptedError(f"stopped after {commits} commits, {done} of {len(keys)} loads applied")
    return landing.read_staged(spark, log_root)


def resume_ingestion_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw_txns load by load (committing a month of loads at a time), stopping
    once part way and restarting; the result equals one uninterrupted run."""
    work = new_work_dir(spark, "resume")
    raw = checkpointed(tables.raw_txns(spark, data_dir))
    root = f"{work}/staged"
    landing.init_staged(spark, root)
    try:
        apply_loads(spark, raw, root, loads_per_commit=31, stop_after_commits=3)
    except InterruptedError:
        pass
    out = f"{work}/staged_table"
    apply_loads(spark, raw, root, loads_per_commit=31).write.mode("overwrite").parquet(out)
    return spark.read.schema(STAGED_TXNS).parquet(out)


def run_daily_loads(spark: SparkSession, raw: DataFrame, landing_table: str, staged_root: str, min_rows: int = MIN_BATCH_ROWS) -> DataFrame:
    """Take in the daily loads of ``raw`` as if one run handled each in turn; one row per load.

    A load is the rows ingested on one date; those without a time come last. A
    load with fewer than ``min_rows`` rows is refused and changes nothing. The
    others are appended to the catalog landing table and merged into the staged
    transactions. All loads are handled in the same few jobs: an id is new in the
    first accepted load that holds it, and updated in each later one whose best
    version beats all before.
    """
    rows = checkpointed(landing.as_landing_rows(raw).withColumn("load_date", F.to_date("ingested_at")))
    sizes = rows.groupBy("load_date").agg(F.count("*").alias("rows_read"))
    accepted = checkpointed(sizes.withColumn("status", F.when(F.col("rows_read") >= min_rows, "loaded").otherwise("refused")))
    refused = accepted.where("status = 'refused'").withColumnRenamed("load_date", "refused_date")
    taken = rows.join(refused, F.col("load_date").eqNullSafe(F.col("refused_date")), "left_anti")

    cleaned = staging.clean_transactions(taken).withColumn("load_date", F.to_date("ingested_at"))
    known = landing.read_staged(spark, staged_root).withColumn("load_date", F.lit(None).cast("date"))
    versions = staging.latest_versions(cleaned, ["load_date"]).withColumn("turn", F.when(F.col("load_date").isNull(), 2).otherwise(1))
    versions = versions.unionByName(known.withColumn("turn", F.lit(0)))
    earlier = Window.partitionBy("transaction_id").orderBy("turn", "load_date").rowsBetween(Window.unboundedPreceding, -1)
    version = F.struct(*staging.VERSION_ORDER)
    changes = versions.select("turn", "load_date", version.alias("version"), F.max(version).over(earlier).alias("before")).where("turn > 0")
    counts = changes.groupBy("load_date").agg(
        F.count_if(F.col("before").isNull()).alias("new_transactions"), F.count_if(F.col("version") > F.col("before")).alias("updated_transactions"))
    counts = counts.withColumnRenamed("load_date", "counted_date")
    report = accepted.join(counts, F.col("load_date").eqNullSafe(F.col("counted_date")), "left").na.fill(0, ["new_transactions", "updated_transactions"])
    in_turn = Window.orderBy(F.col("load_date").asc_nulls_last())  # one row for each day
    report = checkpointed(report.select(
        "load_date", "rows_read", "status", F.when(F.col("status") == "loaded", F.col("rows_read")).otherwise(0).alias("rows_loaded"),
        "new_transactions", "updated_transactions", (F.sum("new_transactions").over(in_turn) + known.count()).alias("staged_rows")))

    landing.land_append_table(taken, landing_table)
    merge_into_staged(spark, staged_root, taken, accepted.where("status = 'loaded'").count())
    return report


def daily_ingestion_runs(spark: SparkSession, data_dir: str, min_rows: int = MIN_LOAD_ROWS) -> DataFrame:
    """Every daily load of raw_txns through gate, landing table and staged transactions, from empty tables."""
    work = new_work_dir(spark, "daily_runs")
    table = f"landing_{uuid.uuid4().hex}"
    landing.create_landing_table(spark, table, f"{work}/landing")
    return run_daily_loads(spark, tables.raw_txns(spark, data_dir), table, f"{work}/staged", min_rows)


def write_table(df: DataFrame, path: str) -> int:
    """Fully replace a Parquet table, returning its row count from the write itself."""
    obs = Observation("rows")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return int(obs.get["n"])


def publish_table(df: DataFrame, name: str, path: str) -> int:
    """Replace a catalog table in full by rows written to a new folder under ``path``; returns its row count.

    The catalog entry moves to the new folder in one step once all rows are there,
    so a write that fails leaves the old table as it was, and readers see one or
    the other. Only a table whose columns change is dropped and created again,
    also after the write. Earlier folders stay for readers that still use them.
    """
    spark = df.sparkSession
    folder = f"{path}/{uuid.uuid4().hex}"
    rows = write_table(df, folder)
    spark.catalog.dropTempView(name)
    columns = [(f.name, f.dataType) for f in df.schema]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source="parquet")
    return rows


def build_marts(spark: SparkSession, raw: DataFrame, warehouse: str, as_of=None, run_ts=None) -> DataFrame:
    """Publish staged_txns and customers as views and write the three marts as catalog tables.

    Staged rows and customer facts are materialised once and shared by every
    mart. Returns one row per relation with its row count.
    """
    staged = checkpointed(staging.stage_transactions(raw))
    facts = checkpointed(cust.customer_facts(staged, as_of))
    dim = facts.select(*cust.DIMENSION_COLUMNS)
    staged.createOrReplaceTempView("staged_txns")
    dim.createOrReplaceTempView("customers")
    counts = [("staged_txns", staged.count()), ("customers", facts.count())]
    outputs = {
        "default_risk": marts.default_risk_from_facts(facts, run_ts),
        "churn_risk": marts.churn_risk(dim, as_of, run_ts),
        "ltv_history": marts.ltv_scd2(dim, run_ts),
    }
    for name, df in outputs.items():
        counts.append((name, publish_table(df, name, f"{warehouse}/{name}")))
    return spark.createDataFrame(counts, "relation string, row_count bigint")


def publish_checked(spark: SparkSession, built: dict[str, DataFrame], rules: DataFrame, warehouse: str) -> DataFrame:
    """Replace the catalog table of each relation whose declared checks all pass.

    A relation with a failing check is refused: its table, if there is one,
    stays as it was. Returns one row per relation with its row count, the
    failed rules and whether it was published.
    """
    built = {name: checkpointed(df) for name, df in built.items()}
    report = quality.quality_report(rules.where(F.col("relation").isin(list(built))), built)
    failed: dict[str, list[int]] = {name: [] for name in built}
    for r in report.where(~F.col("passed")).orderBy("rule_id").collect():  # no more rows than declared rules
        failed[r.relation].append(r.rule_id)
    rows = []
    for name, df in built.items():
        n = df.count() if failed[name] else publish_table(df, name, f"{warehouse}/{name}")
        rows.append((name, n, failed[name], not failed[name]))
    return spark.createDataFrame(rows, "relation string, row_count bigint, failed_rules array<bigint>, published boolean")


def publish_checked_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three marts at the close and publish those that pass their declared checks."""
    staged = checkpointed(staging.stage_transactions(tables.raw_txns(spark, data_dir)))
    facts = checkpointed(cust.customer_facts(staged, CLOSE_DATE))
    dim = facts.select(*cust.DIMENSION_COLUMNS)
    built = {
        "default_risk": marts.default_risk_from_facts(facts, CLOSE_RUN_TS),
        "churn_risk": marts.churn_risk(dim, CLOSE_DATE, CLOSE_RUN_TS),
        "ltv_history": marts.ltv_scd2(dim, CLOSE_RUN_TS),
    }
    return publish_checked(spark, built, tables.dq_rules(spark, data_dir), new_work_dir(spark, "warehouse"))


def build_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full model build over raw_txns at the book's close."""
    return build_marts(spark, tables.raw_txns(spark, data_dir), new_work_dir(spark, "warehouse"), CLOSE_DATE, CLOSE_RUN_TS)
