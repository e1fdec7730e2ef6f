"""Benchmark decontamination that also finds questions with exchanged values.

Words become a template: numbers, units and names turn into typed placeholders.
Windows of five template words are joined by hash between documents and
benchmark items. A document that has most of an item's windows in one place
holds the item, provided that each value of the item was replaced there by one
and the same value.
Windows of the plain words in lower case are joined as well, since a copy in
other case has other names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import filled, list_ends, slices
from ledgerline.session import checkpointed, ship_library

WINDOW_WORDS = 5
LITERAL_WORDS = 2
MIN_SHARE = 0.8
FILTER_BITS = 1 << 24

NUMBER = r"^[+-]?[$€£]?\d[\d.,:/]*(?:st|nd|rd|th|%)?$"
# Units of length, mass, volume, time, temperature, speed, data and money.
UNITS = (
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "celsius fahrenheit degrees mph kmh kb mb gb tb cent cents dollar dollars euro euros usd eur gbp percent"
).split()


def template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.StringArray, np.ndarray]:
    """The template words of all texts in a row.

    Returns each text's bounds, a code per template word and per plain word,
    whether it is a placeholder, the distinct words, and the distinct word at each place. A capital makes a
    word a name unless a sentence begins there. Words of punctuation alone are
    left out.
    """
    lists = pc.ascii_split_whitespace(filled(texts))
    found = lists.flatten().dictionary_encode()
    index, raw = found.indices.to_numpy(), found.dictionary
    core = pc.replace_substring_regex(raw, r"^[^\p{L}\p{N}$€£+-]+|[^\p{L}\p{N}%]+$", "")
    lower = pc.utf8_lower(core)
    flag = lambda values: values.to_numpy(zero_copy_only=False)
    number, unit = flag(pc.match_substring_regex(core, NUMBER)), flag(pc.is_in(lower, pa.array(UNITS)))
    capital = flag(pc.match_substring_regex(core, r"^\p{Lu}")) & ~unit & ~number
    ends_sentence = flag(pc.match_substring_regex(raw, r"[.!?:][^\p{L}\p{N}]*$"))
    code = np.fromiter((xxhash.xxh64_intdigest(w) for w in lower.to_pylist()), np.uint64, len(lower))
    typed = np.where(number, np.uint64(1), np.where(unit, np.uint64(2), code))
    ends = list_ends(lists)
    begins = np.append(True, ends_sentence[index[:-1]])[: len(index)]
    begins[ends[:-1][np.diff(ends) > 0]] = True
    name = capital[index] & ~begins
    keep = flag(pc.greater(pc.binary_length(core), 0))[index]
    codes = np.where(name, np.uint64(3), typed[index])[keep]
    return np.append(0, np.cumsum(keep))[ends], codes, code[index][keep], name[keep] | (number | unit)[index[keep]], lower, index[keep]


def _mixed(codes: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Hash of the window that begins at each of the first ``n`` words."""
    mixed = np.full(n, seed, np.uint64)
    for k in range(WINDOW_WORDS if n else 0):
        mixed = (mixed ^ codes[k : n + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Text, place, hash and kind of every window, in arrays that run in parallel.

    Windows of template words, which need enough literal ones, come before those of plain words.
    """
    ends, codes, plain, slot, words, index = template(texts)
    n = max(0, len(codes) - WINDOW_WORDS + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    whole = owner[:n] == owner[WINDOW_WORDS - 1 :][:n]
    slots = np.append(0, np.cumsum(slot))
    literal = WINDOW_WORDS - (slots[WINDOW_WORDS:][:n] - slots[:n]) >= LITERAL_WORDS
    typed, every = np.flatnonzero(whole & literal), np.flatnonzero(whole)
    at = np.append(typed, every)
    mixed = np.append(_mixed(codes, n, 0)[typed], _mixed(plain, n, 1)[every])
    return owner[at], at - ends[owner[at]], mixed, at, np.arange(len(at)) >= len(typed), (slot, words, index)


def _window_rows(part: pa.RecordBatch, text: str, key: str, wanted: np.ndarray | None) -> pa.RecordBatch:
    owner, place, mixed, at, plain, (slot, words, index) = windows(part.column(text))
    if wanted is not None:
        bit = (mixed % np.uint64(FILTER_BITS)).astype(np.int64)
        ok = (wanted[bit >> 3] >> (bit & 7)) & 1 == 1
        owner, place, mixed, at, plain = owner[ok], place[ok], mixed[ok], at[ok], plain[ok]
    names = words.to_pylist() if len(at) else []
    values = [[] if same else [names[index[i]] for i in range(a, a + WINDOW_WORDS) if slot[i]] for a, same in zip(at.tolist(), plain.tolist())]
    columns = [part.column(key).take(pa.array(owner)), part.column("row").take(pa.array(owner)), pa.array(place), pa.array(mixed.view(np.int64)), pa.array(plain), pa.array(values, pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["key", "row", "place", "hash", "plain", "slots"])


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item: str = "item_id", item_text: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold a benchmark item, in any case or with other numbers, units or names.

    One row per ``key`` and ``item`` with ``share``, the part of the item's
    windows found, and ``consistency``, the part of the item's values that were
    replaced consistently (1 without any); both are at least ``min_share``.
    Each occurrence is judged by itself, so other versions of the item nearby do
    not matter; an item cut up by other text is judged by all its pieces together.
    Null texts hold nothing. Items with fewer than five words have no window
    and are never found. Rows equal in key count as one document.

    Document windows first pass a bit filter of fixed size made from the
    benchmark, so nearly all are left out before the join, however large
    either side is.
    """
    ship_library(documents.sparkSession)
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((documents, key), (benchmark, item))]
    schema = "key {}, row long, place long, hash long, plain boolean, slots array<string>"

    def of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, item_text):
            yield _window_rows(part, item_text, item, None)

    row = F.monotonically_increasing_id().alias("row")
    items = benchmark.select(item, item_text, row).mapInArrow(of_items, schema.format(kinds[1]))
    items = items.select(F.col("key").alias("item"), F.col("place").alias("item_place"), "hash", "plain", F.col("slots").alias("item_slots"))
    # Hashes are unsigned: pmod of the signed value is the same, as the filter's size divides 2^64.
    bits = items.select(F.pmod("hash", F.lit(FILTER_BITS)).cast("int").alias("bit")).distinct().toArrow()["bit"].to_numpy()
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    np.bitwise_or.at(wanted, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        for part in slices(batches, text):
            yield _window_rows(part, text, key, shared.value)

    found = checkpointed(documents.select(key, text, row).mapInArrow(of_documents, schema.format(kinds[0])).join(items, ["hash", "plain"]))
    sizes = items.groupBy("item", "plain").agg(F.countDistinct("item_place").alias("windows"), F.max("item_place").alias("last"))
    # An occurrence begins where the item would. Added or missing words shift its windows, by up to a
    # quarter of the item within one spot; spots overlap by half. The spot without a row is the whole document.
    # Structs are equal also where their fields are null.
    step = F.floor((F.col("last") + WINDOW_WORDS) / 4)
    begin = F.floor((F.col("place") - F.col("item_place")) / step)
    spot = lambda row, begin: F.struct("key", "item", "plain", row.cast("long").alias("row"), begin.cast("long").alias("begin"))
    spots = F.array(spot(F.col("row"), begin), spot(F.col("row"), begin - 1), spot(F.lit(None), F.lit(None)))
    found = found.join(sizes.select("item", "plain", "last"), ["item", "plain"]).withColumn("spot", F.explode(spots))
    shares = found.groupBy("spot", "item", "plain").agg(F.countDistinct("item_place").alias("n")).join(sizes.drop("last"), ["item", "plain"]).where(F.col("n") >= min_share * F.col("windows"))
    pairs = found.select("spot", F.explode(F.arrays_zip("item_slots", "slots")).alias("pair")).groupBy("spot", "pair").agg(F.count("*").alias("n"))
    values = pairs.groupBy("spot", "pair.item_slots").agg(F.max("n").alias("most"), F.sum("n").alias("all"))
    consistent = values.groupBy("spot").agg((F.sum("most") / F.sum("all")).alias("consistency"))
    judged = shares.join(consistent, "spot", "left").select("spot", (F.col("n") / F.col("windows")).alias("share"), F.coalesce("consistency", F.lit(1.0)).alias("consistency"))
    best = judged.where(F.col("consistency") >= min_share).groupBy("spot.key", "spot.item").agg(F.max(F.struct("share", "consistency")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "best.share", "best.consistency")
