"""The landing table and the staged transactions table as Parquet folders.

Landing rows are appended or replaced as given, each batch in a folder of its own
(``<path>/batches/batch=<id>``). A batch is part of the table once a one-row record
names it (``<path>/commits/<id>``), written after all its rows, so a write that fails
or stops anywhere shows none of them. The staged table is kept as
numbered versions. A version is either whole, ``<root>/data/version=N``, or adds
the rows of some loads to the one before, ``<root>/loads/v<N>``. Each is published
by a one-row commit record under ``<root>/commits/v<N>`` written only after its
data is complete, so a write that stops half way is never visible and is simply
redone. Readers take the last whole version and what was added since, and keep
the latest version of every id. Once the added rows outnumber the whole
version's, a new whole one is written, so each row is rewritten few times
however many loads arrive. Records also name the loads they hold, which lets a
restarted run skip them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.staging import latest_versions
from ledgerline.schemas import RAW_COLUMNS, RAW_TXNS, STAGED_COLUMNS, STAGED_TXNS


def _write_counted(df: DataFrame, path: str, mode: str, chunk_rows: int | None = None) -> int:
    obs = Observation("rows_written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode)
    if chunk_rows:
        writer = writer.option("maxRecordsPerFile", chunk_rows)
    writer.parquet(path)
    return int(obs.get["n"])


def as_landing_rows(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_TXNS.fields])


BATCH_SCHEMA = "batch string, turn long, replaces boolean, rows long"


def _batches(spark: SparkSession, path: str) -> DataFrame:
    """Records of all committed batches; none where the table does not exist yet."""
    return read_if_present(spark, f"{path}/commits", BATCH_SCHEMA, recursiveFileLookup="true")


def _land(df: DataFrame, path: str, replaces: bool, chunk_rows: int | None = None, before_commit: Callable[[], None] | None = None) -> int:
    spark, batch = df.sparkSession, f"b{uuid.uuid4().hex}"
    rows = _write_counted(as_landing_rows(df), f"{path}/batches/batch={batch}", "error", chunk_rows)
    if before_commit is not None:
        before_commit()
    turn = (_batches(spark, path).agg(F.max("turn")).first()[0] or 0) + 1
    record = {"batch": F.lit(batch), "turn": F.lit(turn).cast("long"), "replaces": F.lit(replaces), "rows": F.lit(rows).cast("long")}
    spark.range(1, numPartitions=1).select(*[c.alias(n) for n, c in record.items()]).write.parquet(f"{path}/commits/{batch}")
    return rows


def land_overwrite(df: DataFrame, path: str, before_commit: Callable[[], None] | None = None) -> int:
    """Replace the landing rows by exactly these; returns rows written. Readers see the old rows until all new ones are there."""
    return _land(df, path, True, before_commit=before_commit)


def land_append(df: DataFrame, path: str, chunk_rows: int | None = None, before_commit: Callable[[], None] | None = None) -> int:
    """Append rows to the landing table unchanged, all or none of them; returns rows loaded.

    ``chunk_rows`` caps the rows per written file. ``before_commit`` is called when
    all rows are written but not yet visible.
    """
    return _land(df, path, False, chunk_rows, before_commit)


_LOCATION = "landing.path"


def create_landing_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the landing table in the session catalog if it does not exist.

    It is a view of the committed batches under ``location`` (by default a folder
    of the warehouse), so other sessions see whole batches only. NOT NULL and key
    constraints are checked by the declared data checks, not by the table.
    """
    if spark.catalog.tableExists(table):
        return
    path = (location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{table}").rstrip("/")
    if _batches(spark, path).isEmpty():
        land_append(spark.createDataFrame([], RAW_TXNS), path)
    commits = f"parquet.`{path}/commits/*`"
    spark.sql(f"""
        CREATE VIEW {table} TBLPROPERTIES ('{_LOCATION}' = '{path}') AS
        SELECT {", ".join(RAW_COLUMNS)} FROM parquet.`{path}/batches`
        WHERE batch IN (SELECT batch FROM {commits} WHERE turn >= (SELECT coalesce(max(turn), 0) FROM {commits} WHERE replaces))""")


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of a catalog landing table."""
    return spark.sql(f"SHOW TBLPROPERTIES {table} ('{_LOCATION}')").first().value


def land_append_table(df: DataFrame, table: str, chunk_rows: int | None = None) -> int:
    """Append rows to a catalog landing table (created first if absent), all or none of them; returns rows loaded."""
    spark = df.sparkSession
    create_landing_table(spark, table)
    return land_append(df, table_location(spark, table), chunk_rows)


def read_if_present(spark: SparkSession, path: str, schema, **options: str) -> DataFrame:
    """A Parquet folder, or no rows where the path does not exist; any other fault is raised."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all committed batches since the last that replaced the others; an absent folder reads as an empty table."""
    batches = _batches(spark, path).collect()  # one short record for each batch landed
    first = max((b.turn for b in batches if b.replaces), default=0)
    paths = [f"{path}/batches/batch={b.batch}" for b in batches if b.turn >= first]
    if not paths:
        return spark.createDataFrame([], RAW_TXNS)
    return spark.read.schema(RAW_TXNS).parquet(*paths).select(*RAW_COLUMNS)


COMMIT_SCHEMA = "version long, loads_applied long, rows long, loads array<string>, whole boolean"


def _write_record(spark: SparkSession, root: str, version: int, loads_applied: int, rows: int, loads: Sequence[str], whole: bool) -> None:
    record = spark.range(1, numPartitions=1).select(
        F.lit(version).cast("long").alias("version"), F.lit(loads_applied).cast("long").alias("loads_applied"),
        F.lit(rows).cast("long").alias("rows"), F.array(*[F.lit(k) for k in loads]).cast("array<string>").alias("loads"), F.lit(whole).alias("whole"))
    record.write.mode("overwrite").parquet(f"{root}/commits/v{version:010d}")


def _commits(spark: SparkSession, root: str) -> DataFrame:
    """All commit records; none where the table does not exist yet."""
    return read_if_present(spark, f"{root}/commits", COMMIT_SCHEMA, recursiveFileLookup="true")


def applied_loads(spark: SparkSession, root: str) -> set[str]:
    """Keys of all loads that committed versions hold."""
    return {r.key for r in _commits(spark, root).select(F.explode("loads").alias("key")).collect()}


def version_of_load(spark: SparkSession, root: str, key: str) -> int | None:
    """The committed version that first held a load, if any."""
    return _commits(spark, root).where(F.array_contains("loads", key)).agg(F.min("version")).first()[0]


def init_staged(spark: SparkSession, root: str) -> None:
    """Start an empty staged table at a new root (no version committed yet)."""
    spark.createDataFrame([], COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/commits/v{0:010d}")


def last_commit(spark: SparkSession, root: str):
    """The highest committed version's record (version, loads_applied, rows), or None."""
    return _commits(spark, root).orderBy(F.col("version").desc()).limit(1).first()


def read_committed(spark: SparkSession, root: str, schema, version: int | None = None) -> DataFrame:
    """Rows of a committed version (the latest by default); empty if none."""
    if version is None:
        rec = last_commit(spark, root)
        version = None if rec is None else rec.version
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/data/version={version}")


def _since_whole(spark: SparkSession, root: str, version: int | None = None):
    """The last whole version's record (or None) and the records after it, up to ``version``."""
    records = _commits(spark, root).where("version > 0")
    if version is not None:
        records = records.where(F.col("version") <= version)
    whole = records.where("whole").orderBy(F.col("version").desc()).limit(1).first()
    after = records.where(F.col("version") > (whole.version if whole else 0)).select("version", "rows").collect()
    return whole, sorted(after)


def read_staged(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The staged transactions of the latest (or a given) committed version."""
    whole, added = _since_whole(spark, root, version)
    paths = [f"{root}/data/version={whole.version}"] if whole else []
    paths += [f"{root}/loads/v{r.version:010d}" for r in added]
    if not paths:
        return spark.createDataFrame([], STAGED_TXNS)
    rows = spark.read.schema(STAGED_TXNS).parquet(*paths).select(*STAGED_COLUMNS)
    return latest_versions(rows) if added else rows


def read_load(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The rows that one version added."""
    return spark.read.schema(STAGED_TXNS).parquet(f"{root}/loads/v{version:010d}")


def compact_staged(spark: SparkSession, root: str) -> bool:
    """Write a whole version if the rows added since the last one outnumber it; returns whether it did."""
    whole, added = _since_whole(spark, root)
    if not added or (whole and sum(r.rows for r in added) <= whole.rows):
        return False
    last = last_commit(spark, root)
    commit_staged(spark, root, read_staged(spark, root), last.version + 1, last.loads_applied)
    return True


def commit_table(spark: SparkSession, root: str, df: DataFrame, version: int, loads_applied: int,
                 before_commit=None, loads: Sequence[str] = ()) -> int:
    """Write a version's data, then its commit record; returns the version's rows.

    ``before_commit`` is called between the two steps (used to check that a stop
    there leaves no visible change).
    """
    rows = _write_counted(df, f"{root}/data/version={version}", "overwrite")
    if before_commit is not None:
        before_commit(version)
    _write_record(spark, root, version, loads_applied, rows, loads, whole=True)
    return rows


def commit_staged(spark: SparkSession, root: str, df: DataFrame, version: int, loads_applied: int,
                  before_commit=None, loads: Sequence[str] = ()) -> int:
    """Commit a version of the staged transactions table."""
    return commit_table(spark, root, df.select(*STAGED_COLUMNS), version, loads_applied, before_commit, loads)


def commit_load(spark: SparkSession, root: str, rows: DataFrame, version: int, loads_applied: int,
                before_commit=None, loads: Sequence[str] = ()) -> int:
    """Add cleaned load rows to the staged table as a version: the rows, then their commit record.

    A folder without a commit record is ignored by readers and overwritten when
    retried.
    """
    n = _write_counted(rows, f"{root}/loads/v{version:010d}", "overwrite")
    if before_commit is not None:
        before_commit(version)
    _write_record(spark, root, version, loads_applied, n, loads, whole=False)
    return n
