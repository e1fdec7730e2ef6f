"""Near-duplicate detection by SimHash with a Gray-order hierarchical index.

Fingerprints that differ in few bits agree on most blocks of bits. The upper
nodes of the index hold what fingerprints share under each mask of such blocks;
below them fingerprints are sorted by Gray rank, where neighbours differ in few
bits, and grouped level by level under the bits that all members share. Two
groups whose shared bits already differ too often are skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import filled, map_text
from ledgerline.llm.components import connected_components
from ledgerline.session import checkpointed, ship_library

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_FAN = 16
_PAIRS = 1 << 20


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words)) - 1
    digest, seed = xxhash.xxh64_intdigest, SEED
    spans = zip(starts[: len(starts) - width].tolist(), ends[width:].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, len(words) - width)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every whole text."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([text_fingerprint(t, shingle_words) for t in filled(part.column(text)).to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([part.column(key), pa.array(found.view(np.int64))], [key, "fingerprint"])

    kind = documents.schema[key].dataType.simpleString()
    return map_text(documents.select(key, text), text, run, f"`{key}` {kind}, fingerprint long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the Gray order of 64-bit numbers."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def _children(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a child of a and a child of b; ``first`` bounds each node's children."""
    wide, high = first[b + 1] - first[b], first[a + 1] - first[a]
    count = wide * high
    pair = np.repeat(np.arange(len(a)), count)
    inner = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    x, y = first[a][pair] + inner // wide[pair], first[b][pair] + inner % wide[pair]
    return x, y


def linked_prints(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints of one group that differ in at most ``max_bits`` bits.

    ``groups`` is ascending. Per group enough links come back to connect all
    that are linked: each fingerprint with the first that it reaches.
    """
    order = np.lexsort((gray_rank(prints), groups))
    prints, groups = prints[order], groups[order]
    # Levels from the fingerprints up: bits set in all members, bits set in any, group, first child.
    levels = [(prints, prints, groups, None)]
    while len(levels[-1][2]) > len(np.unique(levels[-1][2])):
        every, some, owner, _ = levels[-1]
        begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        place = np.arange(len(owner)) - np.repeat(begin, np.diff(np.append(begin, len(owner))))
        first = np.flatnonzero(place % _FAN == 0)
        levels.append((np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first), owner[first], np.append(first, len(owner))))
    top = np.arange(len(levels[-1][2]))
    stack, left, right = [(len(levels) - 1, top, top)], [], []
    while stack:
        depth, a, b = stack.pop()
        if len(a) > _PAIRS // _FAN**2 and depth:
            half = len(a) // 2
            stack += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
            continue
        if not depth:
            left.append(a)
            right.append(b)
            continue
        every, some, _, _ = levels[depth - 1]
        x, y = _children(levels[depth][3], a, b)
        # Bits that all of one side have and none of the other has differ in every pair below.
        apart = np.bitwise_count(every[x] & ~some[y] | every[y] & ~some[x])
        close = (apart <= max_bits) & (x < y if depth == 1 else x <= y)
        if close.any():
            stack.append((depth - 1, x[close], y[close]))
    if not left:
        return prints[:0], prints[:0]
    a, b = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(prints))
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(len(prints))
    return prints[moved], prints[label[moved]]


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    The 64 bits are cut into ``max_bits`` + 3 blocks; close fingerprints agree on
    at least three of them, and meet under that mask. An upper node shares three
    blocks, so it can never hold more than the remaining bits can tell apart.
    """
    ship_library(prints.sparkSession)
    blocks = np.array_split(np.arange(64), max_bits + 3)
    masks = [sum(1 << int(bit) for block in chosen for bit in block) for chosen in combinations(blocks, 3)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    patterns = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m)).cast("long")).alias("pattern")) for i, m in enumerate(masks)])
    nodes = prints.select("fingerprint", F.explode(patterns).alias("node")).groupBy("node").agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prints")
            sizes = np.diff(lists.offsets.to_numpy())
            found = lists.flatten().to_numpy().astype(np.int64).view(np.uint64)
            a, b = linked_prints(found, np.repeat(np.arange(len(sizes)), sizes), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return nodes.select("prints").mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (long) and ``component_id``, the smallest key that
    chains of fingerprints at most ``max_bits`` bits apart reach.

    Texts without a word, null ones included, have fingerprint 0 and link like
    any other. Rows with equal keys each get a row.
    """
    marked = checkpointed(fingerprints(documents, text, key, shingle_words))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min(key).alias("_least")))
    joined = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select("fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_group"))
    grouped = checkpointed(grouped)
    least = grouped.groupBy("_group").agg(F.min("_least").alias("component_id"))
    named = grouped.join(least, "_group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
