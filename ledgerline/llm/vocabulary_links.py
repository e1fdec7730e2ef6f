"""How the tokens of two tokenizers overlap, and how often each pair of ids does in a whole corpus.

Texts are cut before spaces, where both tokenizers start a token, so each
distinct piece is encoded and aligned once. Links between ids are counted on
storage: every part of the corpus leaves one sorted run of pairs for each radix
of the second id, and a few runs at a time are merged until one is left. Sorted
by the second id, it shows that id's most frequent partner as it goes by; the
runs are then read again to give each document the counts of its links.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import filled, list_ends, slices
from ledgerline.llm.word_pieces import cut, token_bytes, vocabulary_json
from ledgerline.session import checkpointed, ship_library

PIECE_FILE = "piece_bpe_32k.model"
RADIXES = 16
FAN_IN = 32
BLOCK_ROWS = 1 << 16
BATCH_PIECES = 1 << 13
PART_BYTES = 2 << 20
_IDS = pa.list_(pa.int64())
_FIGURES = ("n_a", "n_b", "n_groups", "n_links")


def grouped(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    """Lists of consecutive values, from the offsets at which they start and end."""
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + count - 1`` of each entry, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Encoders:
    """Both tokenizers over pieces that begin with a space, and the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.first.encode_special_tokens = True
        self.first.no_padding()
        self.first.no_truncation()
        names = [(i, self.second.id_to_piece(i)) for i in range(len(self.second))]
        second = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in names]
        self.bytes = token_bytes(definition), pa.array(second, pa.binary())
        self.space = self.second.piece_to_id("▁")

    def encode(self, pieces: pa.StringArray) -> list[pa.ListArray]:
        """Ids of every piece by either tokenizer; the second adds the leading space itself."""
        found = []
        for start in range(0, len(pieces), BATCH_PIECES):
            batch = pieces.slice(start, BATCH_PIECES).to_pylist()
            first = [e.ids for e in self.first.encode_batch_fast(batch, add_special_tokens=False)]
            second = [ids or [self.space] * len(p) for p, ids in zip(batch, self.second.encode([p[1:] for p in batch], num_threads=1))]
            found.append([pa.array(ids, _IDS) for ids in (first, second)])
        return [pa.concat_arrays(ids) for ids in zip(*found)] or [pa.array([], _IDS)] * 2


@lru_cache(1)
def _encoders(definition: str, model: bytes) -> Encoders:
    """The worker's tokenizers, kept from task to task."""
    return Encoders(definition, model)


class Aligned(NamedTuple):
    """Per piece: whether both tokenizers give its bytes back, figures, groups as text, and links as pairs of ids."""

    whole: np.ndarray
    figures: np.ndarray
    groups: pa.StringArray
    link_ends: np.ndarray
    links: np.ndarray  # second id times 2 ** 32, plus first id


def align(pieces: pa.StringArray, encoders: Encoders) -> Aligned:
    """Align the tokens of every distinct piece by their byte ranges."""
    lists = encoders.encode(pieces)
    spelled = [pc.binary_join(grouped(names.take(ids.flatten()), list_ends(ids)), b"") for ids, names in zip(lists, encoders.bytes)]
    whole = pc.and_(*(pc.equal(s, pieces.cast(pa.binary())) for s in spelled))
    own = [pc.if_else(whole, ids, pa.scalar([], ids.type)) for ids in lists]
    (a, b), (piece_a, piece_b) = ([x.flatten().to_numpy() for x in own], [np.diff(list_ends(x)) for x in own])
    end_a, end_b = (np.cumsum(pc.binary_length(names.take(pa.array(ids))).to_numpy().astype(np.int64)) for ids, names in zip((a, b), encoders.bytes))
    piece = np.repeat(np.arange(len(pieces)), piece_a)
    shared = np.intersect1d(end_a, end_b, assume_unique=True)
    group_piece = piece[np.searchsorted(end_a, shared)]
    sides = []
    for ids, ends in ((a, end_a), (b, end_b)):
        cuts = np.append(0, np.searchsorted(ends, shared) + 1)
        sides.append(pc.binary_join(grouped(pa.array(ids).cast(pa.string()), cuts), ","))
    texts = pc.binary_join_element_wise(*sides, "|")
    groups = pc.binary_join(grouped(texts, np.searchsorted(group_piece, np.arange(len(pieces) + 1))), ";")
    begin_a = np.append(0, end_a[:-1])[: len(end_a)]
    partner = np.searchsorted(end_b, begin_a, side="right")
    partners = np.searchsorted(end_b, end_a) - partner + 1
    links = b[spread(partner, partners)] << 32 | np.repeat(a, partners)
    link_ends = np.searchsorted(np.repeat(piece, partners), np.arange(len(pieces) + 1))
    figures = np.stack([piece_a, piece_b, np.bincount(group_piece, minlength=len(pieces)), np.diff(link_ends)])
    return Aligned(whole.to_numpy(zero_copy_only=False), figures, groups, link_ends, links)


def write_run(**columns: np.ndarray) -> bytes:
    """Sorted rows as a stream of zstd-compressed blocks."""
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        for start in range(0, max(1, batch.num_rows), BLOCK_ROWS):
            out.write_batch(batch.slice(start, BLOCK_ROWS))
    return sink.getvalue().to_pybytes()


def read_run(run: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """The blocks of a run that have rows, as arrays."""
    for batch in pa.ipc.open_stream(run):
        if batch.num_rows:
            yield tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def merge_runs(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Summed counts of all pairs in key order, with one block of each run in memory.

    A heap holds the last key of every open block. Rows up to the least of them are complete.
    """
    readers, blocks, heap = [read_run(r) for r in runs], {}, []

    def refill(run: int) -> None:
        blocks.pop(run, None)
        if block := next(readers[run], None):
            blocks[run] = block[:2]
            heapq.heappush(heap, (int(block[0][-1]), run))

    for run in range(len(readers)):
        refill(run)
    while heap:
        bound, ready = heap[0][0], []
        for run, (keys, counts) in blocks.items():
            n = int(np.searchsorted(keys, bound, side="right"))
            ready.append((keys[:n], counts[:n]))
            blocks[run] = keys[n:], counts[n:]
        yield totals(*map(np.concatenate, zip(*ready)))
        while heap and heap[0][0] == bound:
            refill(heapq.heappop(heap)[1])


def _merge_group(table: pa.Table) -> pa.Table:
    """One run from a few: pairs, counts, and whether no other first id shares more links with the second id."""
    found = [*merge_runs(table["run"].to_pylist())]
    keys, counts = map(np.concatenate, zip(*found)) if found else np.zeros((2, 0), np.int64)
    starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
    most = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(keys)))) if len(keys) else counts
    run = write_run(key=keys, count=counts, best=counts == most)
    return pa.table({"radix": table["radix"][:1], "part": table["part"][:1], "run": [run]})


def _scores(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """What the links of each document in a few runs add to its scores."""
    keys, count, best = (np.concatenate(c) for c in zip(*read_run(counts["run"][0].as_py()))) if documents.num_rows else [None] * 3
    found = []
    for chunk, run in zip(documents["chunk"].to_pylist(), documents["run"].to_pylist()):
        sums = np.zeros((2, 0), np.int64)
        for key, times, place in read_run(run):
            at = np.searchsorted(keys, key)
            sums = np.pad(sums, ((0, 0), (0, max(0, int(place.max()) + 1 - sums.shape[1]))))
            np.add.at(sums[0], place, np.where(best[at], times, 0))
            np.add.at(sums[1], place, count[at] * times)
        place = np.flatnonzero(sums[1])
        found.append(pa.table({"chunk": np.full(len(place), chunk), "place": place, "n_best": sums[0, place], "count_sum": sums[1, place]}))
    empty = pa.schema([(n, pa.int64()) for n in ("chunk", "place", "n_best", "count_sum")]).empty_table()
    return pa.concat_tables([empty, *found])


class Alignment:
    """Aligned documents on storage. ``chunk`` and ``place`` together name a document."""

    def __init__(self, table: DataFrame, key: str):
        self.documents = table.where("radix IS NULL").select("chunk", "place", key, *_FIGURES, "groups")
        self._runs = table.where("radix IS NOT NULL").select("chunk", "radix", "run")
        self._chunks = self._runs.select("chunk").distinct().count()

    def _parts(self, runs: DataFrame, column: str, n: int) -> tuple[DataFrame, int]:
        """Deal the runs of a radix into parts of about ``FAN_IN``."""
        parts = max(1, -(-n // FAN_IN))
        return runs.withColumn("part", F.pmod(F.xxhash64(column), F.lit(parts))), parts

    def _counted(self) -> DataFrame:
        """One run for each radix with the counts of all its pairs."""
        runs, parts = self._parts(self._runs, "chunk", self._chunks)
        while True:
            runs = checkpointed(runs.select("radix", "part", "run").groupBy("radix", "part").applyInArrow(_merge_group, "radix int, part long, run binary"))
            if parts == 1:
                return runs.select("radix", "run")
            runs, parts = self._parts(runs.withColumnRenamed("part", "last"), "last", parts)

    def pair_counts(self) -> DataFrame:
        """``a``, ``b``, ``links`` (how often tokens of these ids overlap) and ``best`` (no other ``a`` has more with this ``b``)."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for blob in batch.column(0).to_pylist():
                    for key, count, best in read_run(blob):
                        yield pa.RecordBatch.from_pydict({"a": key & 0xFFFFFFFF, "b": key >> 32, "links": count, "best": best})

        return self._counted().select("run").mapInArrow(run, "a long, b long, links long, best boolean")

    def scores(self) -> DataFrame:
        """``chunk``, ``place``, ``n_best`` (links to the most frequent partner of the second id) and
        ``count_sum`` (corpus-wide counts of all links) of every document with links."""
        runs, parts = self._parts(self._runs, "chunk", self._chunks)
        counts = self._counted().withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        pairs = runs.groupBy("radix", "part").cogroup(counts.groupBy("radix", "part"))
        found = pairs.applyInArrow(_scores, "chunk long, place long, n_best long, count_sum long")
        return found.groupBy("chunk", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _aligned_part(part: pa.RecordBatch, chunk: int, encoders: Encoders) -> Iterator[pa.RecordBatch]:
    """The documents of one part with their figures, then its runs of links, one for each radix."""
    names = ["chunk", "place", part.schema.names[0], *_FIGURES, "groups", "radix", "run"]
    n = part.num_rows
    texts = filled(part.column(1))
    lists = cut(pc.binary_join_element_wise("", texts, " "))
    coded = lists.flatten().dictionary_encode()
    found = align(coded.dictionary, encoders)
    place, piece = np.repeat(np.arange(n), np.diff(list_ends(lists))), coded.indices.to_numpy()
    lost = np.bincount(place, ~found.whole[piece], n) > 0
    lost |= pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    kept = ~lost[place] & (found.figures[0][piece] > 0)
    place, piece = place[kept], piece[kept]
    groups = pc.binary_join(grouped(found.groups.take(pa.array(piece)), np.searchsorted(place, np.arange(n + 1))), ";")
    sums = [pa.array(np.bincount(place, f[piece], n).astype(np.int64)) for f in found.figures]
    own = [pa.array(np.full(n, chunk)), pa.array(np.arange(n)), part.column(0), *sums, groups, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())]
    yield pa.RecordBatch.from_arrays(own, names)

    distinct, times = np.unique(piece * n + place, return_counts=True)
    piece, place = np.divmod(distinct, n)
    links = found.figures[3][piece]
    pairs, rank = np.unique(found.links, return_inverse=True)
    both = rank[spread(found.link_ends[piece], links)] * n + np.repeat(place, links)
    both, times = totals(both, np.repeat(times, links))
    pair, place = pairs[both // n], both % n
    radix = (pair >> 32) % RADIXES
    runs = [(r, write_run(key=pair[radix == r], times=times[radix == r], place=place[radix == r])) for r in np.unique(radix).tolist()]
    m = len(runs)
    own = [pa.array(np.full(m, chunk)), pa.nulls(m, pa.int64()), pa.nulls(m, part.column(0).type), *[pa.nulls(m, pa.int64())] * 4, pa.nulls(m, pa.string())]
    yield pa.RecordBatch.from_arrays([*own, pa.array([r for r, _ in runs], pa.int32()), pa.array([b for _, b in runs], pa.binary())], names)


def aligned_parts(batches: Iterator[pa.RecordBatch], text: str, partition: int, encoders: Encoders) -> Iterator[pa.RecordBatch]:
    """Align keys and texts in parts of bounded size. The arrays of a part are freed before the next is read."""
    for number, part in enumerate(slices(batches, text, PART_BYTES)):
        yield from _aligned_part(part, partition << 32 | number, encoders)


def align_documents(documents: DataFrame, text: str = "text", key: str = "doc_id", vocabulary: str | None = None, pieces: str | None = None) -> Alignment:
    """Encode each text, after a space, with a byte-level and a SentencePiece vocabulary and align the tokens.

    ``Alignment.documents`` has one row per document: ``key``, the numbers of
    tokens, groups and links, and ``groups``: ids between byte offsets at which
    tokens of both end, as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those
    that either tokenizer does not give back byte for byte, have no tokens:
    zeros and an empty text. Repeated rows and null keys stay; an empty table
    gives no rows. The vocabulary files default to those in TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    ship_library(spark)
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        shared = spark.sparkContext.broadcast((vocabulary_json(vocabulary), file.read()))
    kind = documents.schema[key].dataType.simpleString()
    figures = ", ".join(f"{f} long" for f in _FIGURES)
    schema = f"chunk long, place long, `{key}` {kind}, {figures}, groups string, radix int, run binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        return aligned_parts(batches, text, TaskContext.get().partitionId(), _encoders(*shared.value))

    return Alignment(checkpointed(documents.select(key, text).mapInArrow(run, schema)), key)
