"""Token ids of a corpus in compact files: canonical Huffman codes from global counts.

An archive is a folder with two Parquet tables. ``codes`` holds the code length
of every id in use; canonical codes follow from the lengths alone. ``blocks``
holds runs of documents in key order, each with its own bit string, so that any
block is decoded without the others. A checkpoint in bits every 1,024 ids lets
one block be decoded at many places at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import filled, slices
from ledgerline.llm.word_pieces import PRETOKEN, byte_symbols, vocabulary_json
from ledgerline.session import new_work_dir, ship_library

MAX_BITS = 18
CHECKPOINT_IDS = 1024
BLOCK_BYTES = 2 << 20
_LOOK_AHEAD = r"|\s+(?!\S)"
_REPEATED_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}"


class TextEncoder:
    """Whole texts to ids by tiktoken, with ranks and special tokens of a byte-level vocabulary of the tokenizers library.

    Ids are those of that library, which itself encodes the texts whose runs of
    white space are too long for tiktoken's pattern matcher.
    """

    def __init__(self, definition: str):
        import tiktoken

        parsed, symbols = json.loads(definition), byte_symbols()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.definition = definition
        # The look-ahead decides only where white space repeats, and is slow to match.
        patterns = PRETOKEN.pattern.replace(_LOOK_AHEAD, ""), PRETOKEN.pattern
        self.encodings = [tiktoken.Encoding("byte-level", pat_str=p, mergeable_ranks=ranks, special_tokens=special) for p in patterns]

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null counts as empty."""
        texts = filled(texts)
        return [*map(self.encode, texts.to_pylist(), pc.match_substring_regex(texts, _REPEATED_SPACE).to_pylist())]

    def encode(self, text: str, repeated_space: bool = True) -> np.ndarray:
        try:
            return self.encodings[repeated_space].encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(1)
def _encoder(definition: str) -> TextEncoder:
    """The worker's encoder, kept from task to task."""
    return TextEncoder(definition)


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal prefix-code lengths of at most ``limit`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} ids need codes longer than {limit} bits")
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.int64)
    level, leaves = single, [np.ones(n, bool)]
    for _ in range(limit - 1):
        even = len(level) // 2 * 2
        merged = np.concatenate([single, level[0:even:2] + level[1:even:2]])
        rank = np.argsort(merged, kind="stable")
        level = merged[rank]
        leaves.append(rank < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(leaves):
        own = int(leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    result = np.empty(n, np.int64)
    result[order] = lengths
    return result


def canonical_codes(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids ordered by length and value, with their lengths and codes."""
    order = np.lexsort((ids, lengths))
    ids, lengths = ids[order], lengths[order]
    widest = int(lengths[-1]) if len(lengths) else 1
    room = np.int64(1) << (widest - lengths)
    return ids, lengths, (np.cumsum(room) - room) >> (widest - lengths)


def pack(codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Codes written one after the other, and the bit at which each begins."""
    ends = np.cumsum(lengths)
    begins = ends - lengths
    word, shift = begins >> 5, 64 - (begins & 31) - lengths
    wide = codes.astype(np.uint64) << shift.astype(np.uint64)
    n = int(ends[-1] >> 5) + 3 if len(ends) else 2
    out = np.bincount(word, (wide >> np.uint64(32)).astype(np.float64), n)  # sums under 2^32 are exact
    out += np.bincount(word + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    return out.astype(np.uint64).astype(">u4").tobytes(), begins


def unpack(bits: bytes, checkpoints: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """Decode ``n`` ids; all stretches between checkpoints advance together, one id a step."""
    symbols, lengths, widest = table
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    out = np.zeros((CHECKPOINT_IDS, len(checkpoints)), np.uint32)
    at = checkpoints.astype(np.int64)
    for step in range(min(CHECKPOINT_IDS, n)):
        if step == n - (len(checkpoints) - 1) * CHECKPOINT_IDS:
            at = at[:-1]  # the last stretch is shorter
        word = at >> 5
        window = words[word] << np.uint64(32) | words[word + 1]
        code = (window >> (64 - widest - (at & 31)).astype(np.uint64)) & np.uint64((1 << widest) - 1)
        out[step, : len(at)] = symbols[code]
        at = at + lengths[code]
    return out.T.reshape(-1)[:n]


def write_archive(documents: DataFrame, path: str, text: str = "text", key: str = "doc_id", end_id: int = 0, vocabulary: str | None = None) -> None:
    """Encode every whole text, append ``end_id`` and write all ids in ascending key order.

    A null or empty text is its end id alone. Rows with equal keys all stay, in
    no set order among themselves. Other columns are not read.
    """
    spark = documents.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(vocabulary_json(vocabulary))
    kind = documents.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, end = 0, np.array([end_id], np.uint32)
        for part in slices(batches, text, BLOCK_BYTES):
            encoded = _encoder(definition.value).encode_all(part.column(text))
            ids = np.concatenate([x for own in encoded for x in (own, end)])
            sizes = pa.array([len(own) + 1 for own in encoded], pa.int64())
            lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), x) for x in (part.column(key), sizes)]
            own = [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([before])]
            yield pa.RecordBatch.from_arrays([*own, *lists, pa.array([ids.astype("<u4").tobytes()], pa.binary())], ["part", "before", "keys", "sizes", "ids"])
            before += len(ids)

    ordered = documents.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    plain = new_work_dir(spark, "token_ids")
    ordered.mapInArrow(encode, f"part int, before long, keys array<{kind}>, sizes array<long>, ids binary").write.option("compression", "zstd").parquet(plain)
    encoded = spark.read.parquet(plain)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.collect()  # no more rows than the vocabulary has ids
    ids = np.array([r.id for r in rows], np.int64)
    lengths = code_lengths(np.array([r.n for r in rows], np.int64))
    spark.createDataFrame([*zip(ids.tolist(), lengths.tolist())], "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")
    ordered_ids, ordered_lengths, codes = canonical_codes(ids, lengths)
    code_of, length_of = np.zeros((2, int(ids.max(initial=0)) + 1), np.int64)
    code_of[ordered_ids], length_of[ordered_ids] = codes, ordered_lengths
    table = spark.sparkContext.broadcast((code_of, length_of))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code_of, length_of = table.value
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                ids = np.frombuffer(part.column("ids")[0].as_buffer(), "<u4")
                bits, begins = pack(code_of[ids], length_of[ids])
                marks = pa.array([begins[::CHECKPOINT_IDS].tolist()], pa.list_(pa.int64()))
                kept = [part.column(c) for c in ("part", "before", "keys", "sizes")]
                yield pa.RecordBatch.from_arrays([*kept, marks, pa.array([bits], pa.binary())], ["part", "before", "keys", "sizes", "checkpoints", "bits"])

    blocks = f"part int, before long, keys array<{kind}>, sizes array<long>, checkpoints array<long>, bits binary"
    encoded.mapInArrow(compress, blocks).write.option("compression", "none").parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document: its key, ``start`` (ids of all documents before it), ``n_tokens``
    with the end id, and ``ids`` (unsigned 32-bit little-endian numbers)."""
    ship_library(spark)
    blocks = spark.read.parquet(f"{path}/blocks")
    rows = spark.read.parquet(f"{path}/codes").collect()
    ids, lengths, _ = canonical_codes(np.array([r.id for r in rows], np.int64), np.array([r.bits for r in rows], np.int64))
    widest = int(lengths[-1]) if len(lengths) else 1
    room = 1 << (widest - lengths)
    fill = max(0, (1 << widest) - int(room.sum()))
    decode_table = np.append(np.repeat(ids, room), np.zeros(fill, np.int64)).astype(np.uint32), np.append(np.repeat(lengths, room), np.ones(fill, np.int64)), widest
    # One number for each write task of the archive.
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).collect()
    offset, total = {}, 0
    for r in sorted(parts, key=lambda r: r.part):
        offset[r.part] = total
        total += r.n
    shared = spark.sparkContext.broadcast((decode_table, offset))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, offset = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                sizes = part.column("sizes").flatten().to_numpy()
                ends = np.append(0, np.cumsum(sizes))
                marks = part.column("checkpoints").flatten().to_numpy()
                found = memoryview(unpack(part.column("bits")[0].as_py(), marks, int(ends[-1]), table).astype("<u4").tobytes())
                start = offset[part.column("part")[0].as_py()] + part.column("before")[0].as_py() + ends[:-1]
                own = pa.array([found[4 * a : 4 * b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("keys").flatten(), pa.array(start), pa.array(sizes), own], [key, "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, f"`{key}` {kind}, start long, n_tokens long, ids binary")
