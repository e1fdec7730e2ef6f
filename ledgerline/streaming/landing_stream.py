"""Landing rows as a stream: staged transactions, the customer dimension, default
windows and daily series kept current per micro-batch; per-load gates and checks.

Upserting jobs use ``foreachBatch``: each micro-batch adds its own rows to the
staged table and writes the next version of every maintained table, each published
by a commit record that names the stream and its batch (see
``ledgerline.sources.landing``). A batch replayed after a restart finds its own
record and is not applied again; one from a new stream never does, so nothing
is lost or counted twice. The stream's checkpoint records which input files
have been consumed.

Derived tables are recomputed only for what a batch touched: the customers
(or channel-days) of the batch's winning versions and of the versions they
replaced, read from the new staged table and swapped into the old table. Only
the churn mart is ranked anew, as every quintile depends on all customers.
Per-load counts are stateful streaming aggregations keyed by ingested_at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators import customers as cust
from ledgerline.operators import marts, quality, series, staging
from ledgerline.schemas import RAW_TXNS, STAGED_TXNS
from ledgerline.sources import landing

FACT_COLUMNS = list(dict.fromkeys(cust.DIMENSION_COLUMNS + cust.RATE_COLUMNS))


def fact_schema(spark: SparkSession, as_of=None) -> StructType:
    """Columns of the maintained customer facts."""
    return cust.customer_facts(spark.createDataFrame([], STAGED_TXNS), as_of).select(*FACT_COLUMNS).schema


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing rows arriving as Parquet files in the folder ``path``, with the landing schema.

    A path ending in ``.parquet`` that names one file of a folder streams that
    folder restricted to files of that name.
    """
    reader = spark.readStream.schema(RAW_TXNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and _is_file(spark, path):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single Parquet file rather than a folder of them."""
    files = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(files) == 1 and files[0].path.rstrip("/").endswith(path.rstrip("/").rpartition("/")[2])


def _committed_version(spark: SparkSession, root: str) -> int:
    rec = landing.last_commit(spark, root)
    return 0 if rec is None else int(rec.version)


def _swap(old: DataFrame, fresh: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """old rows outside ``touched`` keys, plus the recomputed rows."""
    return old.join(touched, keys, "left_anti").unionByName(fresh.select(*old.columns))


class StagingUpsert:
    """foreachBatch handler: merge a micro-batch into the staged table and refresh derived tables.

    ``customer_facts_root`` maintains the customer dimension with the
    trailing-window default counts at ``as_of``; ``series_root`` the daily
    spend per channel; ``churn_root`` the churn-risk mart, which needs the
    customer facts. Any may be None.
    """

    def __init__(self, staged_root: str, customer_facts_root: str | None = None, series_root: str | None = None,
                 as_of=None, fail_on_batch: int | None = None, churn_root: str | None = None, run_ts=None):
        if churn_root is not None and customer_facts_root is None:
            raise ValueError("the churn mart is ranked from the customer facts: name a folder for them too")
        self.staged_root = staged_root
        self.facts_root = customer_facts_root
        self.series_root = series_root
        self.churn_root = churn_root
        self.as_of = as_of
        self.run_ts = run_ts
        self.fail_on_batch = fail_on_batch
        self.stream = ""

    def _commit_derived(self, root: str, df: DataFrame, load: str) -> None:
        version = _committed_version(df.sparkSession, root) + 1
        landing.commit_table(df.sparkSession, root, df, version, version, loads=[load])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load = f"{self.stream}#{batch_id}"
        if self.fail_on_batch is not None and batch_id == self.fail_on_batch:
            self.fail_on_batch = None
            raise RuntimeError(f"stopped inside micro-batch {batch_id}")
        held = landing.version_of_load(spark, self.staged_root, load)
        version = held or _committed_version(spark, self.staged_root) + 1
        if held is None:
            landing.commit_load(spark, self.staged_root, staging.stage_transactions(batch), version, version, loads=[load])
        self._refresh(spark, version, load)
        landing.compact_staged(spark, self.staged_root)

    def _refresh(self, spark: SparkSession, version: int, load: str) -> None:
        """Bring the derived tables to a staged version that added ``load``."""
        if self.facts_root is None and self.series_root is None:
            return
        before = landing.read_staged(spark, self.staged_root, version - 1)
        after = landing.read_staged(spark, self.staged_root, version)
        ids = landing.read_load(spark, self.staged_root, version).select("transaction_id")
        replaced = before.join(ids, "transaction_id", "left_semi")
        winners = after.join(ids, "transaction_id", "left_semi")
        changed = replaced.unionByName(winners)
        if self.facts_root is not None and landing.version_of_load(spark, self.facts_root, load) is None:
            touched = changed.select("customer_id").distinct()
            fresh = cust.customer_facts(after.join(touched, "customer_id", "left_semi"), self.as_of).select(*FACT_COLUMNS)
            old = landing.read_committed(spark, self.facts_root, fresh.schema, _committed_version(spark, self.facts_root) or None)
            self._commit_derived(self.facts_root, _swap(old, fresh, touched, ["customer_id"]), load)
        if self.series_root is not None and landing.version_of_load(spark, self.series_root, load) is None:
            touched = changed.where(F.col("channel").isNotNull()).select(
                F.col("channel").alias("series_id"), F.col("txn_date").alias("ds")).distinct()
            days = after.join(touched.withColumnsRenamed({"series_id": "channel", "ds": "txn_date"}), ["channel", "txn_date"], "left_semi")
            fresh = series.series_from_transactions(days)
            old = landing.read_committed(spark, self.series_root, fresh.schema, _committed_version(spark, self.series_root) or None)
            self._commit_derived(self.series_root, _swap(old, fresh, touched, ["series_id", "ds"]), load)
        if self.churn_root is not None and landing.version_of_load(spark, self.churn_root, load) is None:
            facts = landing.read_committed(spark, self.facts_root, fact_schema(spark, self.as_of))
            self._commit_derived(self.churn_root, marts.churn_risk(facts, self.as_of, self.run_ts), load)


def start_staging_stream(spark: SparkSession, source: str, checkpoint: str, handler: StagingUpsert,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the upserting stream over all available input and return the (finished) query.

    The checkpoint folder is the stream's identity in the commit records.
    """
    handler.stream = checkpoint
    q = (read_landing_stream(spark, source, max_files_per_trigger).writeStream
         .foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return q


class CompleteTable:
    """foreachBatch handler for complete-mode aggregates: each batch's full result is a new version."""

    def __init__(self, root: str, finish=None):
        self.root = root
        self.finish = finish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.finish(batch) if self.finish else batch
        landing.commit_table(batch.sparkSession, self.root, out, batch_id + 1, batch_id + 1)


def _run_complete(spark: SparkSession, agg: DataFrame, root: str, checkpoint: str, finish=None) -> None:
    q = (agg.writeStream.outputMode("complete")
         .foreachBatch(CompleteTable(root, finish))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def batch_gate_stream(spark: SparkSession, source: str, root: str, checkpoint: str, min_rows: int,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per load (one ingested_at value) and whether the load met ``min_rows``.

    A load split over several micro-batches is counted in full by the
    streaming state; the state holds one count per load.
    """
    rows = read_landing_stream(spark, source, max_files_per_trigger)
    agg = rows.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("row_count"))

    def finish(b: DataFrame) -> DataFrame:
        return b.withColumn("passed", F.col("row_count") >= F.lit(min_rows))

    _run_complete(spark, agg, root, checkpoint, finish)
    return landing.read_committed(spark, root, "ingested_at timestamp_ntz, row_count bigint, passed boolean")


def quality_counts_stream(spark: SparkSession, source: str, rules: DataFrame, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Failures of every row-level landing rule per load, zeros included."""
    rs = (rules.where((F.col("relation") == "raw_txns") & (F.col("check_name") != "unique"))
          .orderBy("rule_id").collect())
    rows = read_landing_stream(spark, source, max_files_per_trigger)
    agg = rows.groupBy("ingested_at").agg(*[
        F.count_if(quality.failing(r.check_name, F.col(r.column_name), r.allowed_values, r.min_value, r.max_value)).alias(f"r{r.rule_id}")
        for r in rs
    ])

    def finish(b: DataFrame) -> DataFrame:
        items = [F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.col(f"r{r.rule_id}").cast("long").alias("failures")) for r in rs]
        return b.select("ingested_at", F.explode(F.array(*items)).alias("e")).select("ingested_at", "e.rule_id", "e.failures")

    _run_complete(spark, agg, root, checkpoint, finish)
    return landing.read_committed(spark, root, "ingested_at timestamp_ntz, rule_id bigint, failures bigint")
