"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe_lexicon,
    language_id,
    lexicon_fingerprints,
    line_runs,
    main_text,
    rule_cascade,
    shard_balance,
    simhash_index,
    template_leaks,
    token_archive,
    vector_whitening,
    vocabulary_links,
    warc_index,
)
from ledgerline.llm.batches import filled
from ledgerline.llm.neighbours import map_with_next
from ledgerline.session import checkpointed, new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> F.Column:
    """Documents whose labels are never learned from: a quarter, by checksum of the id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = language_id.train(documents.where(~F.coalesce(held_out(), F.lit(False))).select("text", "lang"))
    found = language_id.identify(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "cross_entropy", "accepted")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    encoded = bpe_lexicon.encode_documents(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the token archive."""
    path = new_work_dir(spark, "token_archive")
    token_archive.write_archive(read_table(spark, folder, "documents"), path)
    return token_archive.read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest and record type of every page, looked up in the archives written from all pages."""
    pages = read_table(spark, folder, "pages")
    path = new_work_dir(spark, "web_archive")
    warc_index.write_archives(pages, path)
    found = warc_index.read_captures(spark, path, pages.select("page_id", "url"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text.extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, also with exchanged values."""
    return template_leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return rule_cascade.judge(read_table(spark, folder, "documents"))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier document or line already has."""
    return line_runs.remove_repeated_runs(read_table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with equal texts kept together as far as equal shards allow."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("hub"), F.monotonically_increasing_id().alias("node"),
    )
    rows = checkpointed(rows)
    links = rows.select("node", F.struct("hub", "text_crc32", "size").alias("hub"))
    placed = shard_balance.balanced_shards(rows.drop("hub"), links)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash_index.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first 16 principal components, with exact deviations from the mean."""
    found = vector_whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how like it are those of an edited copy and of the next document.

    The edit replaces the last quarter of the text by the beginning of the next
    document; a good fingerprint tells it from an unrelated text.
    """
    documents = read_table(spark, folder, "documents")
    lexicon = spark.sparkContext.broadcast(lexicon_fingerprints.learn_lexicon(documents))

    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = filled(rows.column(1)).to_pylist()
        edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for t, after in zip(texts, texts[1:])]
        own, other = (lexicon_fingerprints.fingerprint_texts(pa.array(t, pa.string()), lexicon.value) for t in (texts, edited))
        columns = [
            rows.column(0).slice(0, len(edited)), [len(t) for t in texts[:-1]], [hashlib.sha256(t.encode()).hexdigest() for t in edited], own[:-1], other,
            [*map(lexicon_fingerprints.likeness, own, other)], [*map(lexicon_fingerprints.likeness, own, own[1:])],
        ]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_with_next(documents, compare, schema)


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how common its links are in the corpus."""
    found = vocabulary_links.align_documents(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    documents = found.documents.select("chunk", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest)
    scored = documents.join(found.scores(), ["chunk", "place"], "left").na.fill(0, ["n_best", "count_sum"])
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
