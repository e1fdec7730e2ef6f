"""A corpus made ready for training in five stages, from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run``
writes every result as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe_lexicon, language_id, line_runs, simhash_index, template_leaks
from ledgerline.llm.jobs import held_out, read_table
from ledgerline.session import checkpointed


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, with ``lang`` as predicted. Texts without letters, or unlike all
    labelled ones, go."""
    labelled = read_table(spark, sf_dir, "documents").where(~F.coalesce(held_out(), F.lit(False)))
    found = language_id.identify(docs, language_id.train(labelled), carry=docs.columns)
    return found.where("accepted").select(*[F.col("language").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those of which nothing is left go."""
    shorter = line_runs.remove_repeated_runs(docs)
    left = shorter.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; those without an id come last."""
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    keyed = rows.select("text", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row").alias("_key"))
    found = simhash_index.near_duplicates(keyed, key="_key")
    firsts = found.where(F.col("_key").eqNullSafe(F.col("component_id"))).select("_key._row")
    return rows.join(firsts, "_row", "left_semi").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    leaks = template_leaks.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), key="_row").select("_row").distinct()
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as unsigned 32-bit little-endian numbers, and the text decoded from them."""
    return bpe_lexicon.encode_documents(docs).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language identification", identified),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
