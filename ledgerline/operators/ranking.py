"""Exact tiles, row numbers and running sums without a single-partition window.

An unpartitioned window (``ntile(5) over (order by x)``) moves every row into
one task. Tiles need only the few keys at which they start, and those are found
by sampling and counting, without a shuffle. Row numbers and running sums cut
the order into ranges instead:

1. Rows are range-partitioned on the sort key (Spark samples the boundaries
   and places rows by binary search) and sorted within each range. The result
   is written once as a Parquet table, so each row's range and position are
   frozen: a retried or repeated read sees the same numbering.
2. Each range is totalled; a running sum over those totals gives each range's
   offset.
3. Rows are numbered or summed within their range and the offset is added.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import checkpointed

SAMPLE_ROWS = 20_000
_POSITION_BITS = 33
_SEED = 20220101


def split_into_ranges(df: DataFrame, key_cols: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Range-partition and sort rows by ``key_cols``, adding ``_range`` (0-based) and ``_pos``
    (0-based position within the range), materialised so both are fixed.

    Without ``ranges`` their number follows the session's shuffle partitions
    and, with adaptive execution, the size of the data.
    """
    parts = df.repartitionByRange(ranges, *key_cols) if ranges else df.repartitionByRange(*key_cols)
    frozen = checkpointed(parts.sortWithinPartitions(*key_cols).withColumn("_id", F.monotonically_increasing_id()))
    mask = (1 << _POSITION_BITS) - 1
    return frozen.select(
        *df.columns,
        F.shiftright(F.col("_id"), _POSITION_BITS).cast("int").alias("_range"),
        F.col("_id").bitwiseAND(F.lit(mask)).alias("_pos"),
    )


def _add_offsets(split: DataFrame, totals: DataFrame, group_cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Join ``_o_<name>``, the sum of ``_t_<name>`` over a group's earlier ranges. NULL keys form groups.

    The offsets are materialised, so their size is known and few of them are
    broadcast instead of shuffling all rows.
    """
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = checkpointed(totals.select(
        F.col("_range").alias("_r"),
        *[c for c in totals.columns if c == "_first"],
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
        *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in names],
    ))
    same = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)]
    return split.join(offsets, reduce(lambda a, b: a & b, same, F.col("_range") == F.col("_r")))


def row_numbers(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str, ranges: int | None = None) -> DataFrame:
    """Add a gapless 0-based number within ``group_cols`` by ``order_cols``; rows with equal keys
    are numbered in no set order, fixed once."""
    split = split_into_ranges(df, [*group_cols, *order_cols], ranges)
    totals = split.groupBy(*group_cols, "_range").agg(F.count("*").alias("_t_n"), F.min("_pos").alias("_first"))
    placed = _add_offsets(split, totals, group_cols, ["n"])
    return placed.select(*df.columns, (F.col("_pos") - F.col("_first") + F.col("_o_n")).alias(name))


def running_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    partition_cols: Sequence[str],
    ranges: int | None = None,
    suffix: str = "_before",
) -> DataFrame:
    """Add ``<value><suffix>``: the sum of value over rows strictly earlier in
    ``order_cols`` within ``partition_cols`` (0 for the first row).

    Ranges are cut on (partition_cols, order_cols), so one large partition is
    spread over many ranges and many small ones share a range. The order must
    be unique within a partition; rows with NULL keys form partitions too.
    """
    split = split_into_ranges(df, [*partition_cols, *order_cols], ranges)
    within = Window.partitionBy(*partition_cols, "_range").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    totals = split.groupBy(*partition_cols, "_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    local = split.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_l_{v}") for v in value_cols])
    out = _add_offsets(local, totals, partition_cols, value_cols)
    return out.select(*df.columns, *[(F.col(f"_l_{v}") + F.col(f"_o_{v}")).alias(f"{v}{suffix}") for v in value_cols])


def tile_starts(total: int, tiles: int) -> list[int]:
    """1-based rank at which each tile after the first starts."""
    q, r = divmod(total, tiles)
    starts, pos = [], 1
    for t in range(1, tiles):
        pos += q + 1 if t <= r else q
        starts.append(pos)
    return starts


def _lex_less(cols: Sequence[str], values: Sequence, types: Sequence[T.DataType]) -> Column:
    """Row key < literal key in ascending order with NULLs first, as scalar comparisons.

    Plain comparisons keep the expression inside generated code, unlike a
    struct comparison against a struct literal.
    """
    result = F.lit(False)
    equal_prefix = F.lit(True)
    for c, v, t in zip(cols, values, types):
        col = F.col(c)
        if v is None:
            less, equal = F.lit(False), col.isNull()
        else:
            lit = F.lit(v).cast(t)
            less = col.isNull() | (col < lit)
            equal = col.isNotNull() & (col == lit)
        result = result | (equal_prefix & less)
        equal_prefix = equal_prefix & equal
    return result


def sample_sorted_keys(df: DataFrame, key_cols: Sequence[str], total: int, sample_rows: int, seed: int = _SEED) -> list[tuple]:
    """A sorted uniform sample of the key columns, of about sample_rows rows."""
    sample = df.select(*key_cols)
    if total > sample_rows:
        sample = sample.sample(fraction=sample_rows / total, seed=seed)
    return [tuple(r) for r in sample.orderBy(*key_cols).collect()]


def keys_at_ranks(df: DataFrame, key_cols: Sequence[str], ranks: Sequence[int], total: int, sample_rows: int = SAMPLE_ROWS) -> list[tuple]:
    """The keys at the given 1-based ranks in a unique ascending order, without a shuffle of the rows.

    Each rank keeps a span of keys that holds it. A pass samples the wide spans
    and counts the rows below a few sampled keys, which shrinks a span to about
    1/50 of its rows; spans of at most ``sample_rows`` rows are read and sorted.
    """
    types = [df.schema[c].dataType for c in key_cols]
    # Per rank: first key of the span, first key after it, rows below, rows inside.
    spans: dict[int, tuple] = {r: (None, None, 0, total) for r in ranks}

    def inside(span: tuple) -> Column:
        low, high = span[:2]
        above = F.lit(True) if low is None else ~_lex_less(key_cols, low, types)
        return above if high is None else above & _lex_less(key_cols, high, types)

    step = 0
    while wide := {s for s in spans.values() if s[3] > sample_rows}:
        step += 1
        picks: dict[tuple, None] = {}
        samples = {s: sample_sorted_keys(df.where(inside(s)), key_cols, s[3], sample_rows, _SEED + step) for s in wide}
        for rank, span in spans.items():
            if keys := samples.get(span):
                at, reach = (rank - span[2]) * len(keys) // span[3], math.ceil(2 * math.sqrt(len(keys)))
                picks |= dict.fromkeys(keys[min(max(i, 0), len(keys) - 1)] for i in (at - reach, at, at + reach))
        if not picks:
            continue
        row = df.agg(*[F.count_if(_lex_less(key_cols, k, types)).alias(f"b{i}") for i, k in enumerate(picks)]).first()
        below = sorted((row[i], k) for i, k in enumerate(picks))
        for rank, (low, high, under, size) in spans.items():
            over = under + size
            for n, key in below:
                if under < n < rank:
                    low, under = key, n
                if rank <= n < over:
                    high, over = key, n
            spans[rank] = (low, high, under, over - under)
    found = {s: df.where(inside(s)).select(*key_cols).orderBy(*key_cols).collect() for s in set(spans.values())}
    return [tuple(found[spans[r]][r - spans[r][2] - 1]) for r in ranks]


def _tile_from(order_cols: Sequence[str], edges: Sequence[tuple], types: Sequence[T.DataType]) -> Column:
    """1 + the number of tile starts at or below the row's key."""
    tile = F.lit(1)
    for edge in edges:
        tile = tile + F.when(~_lex_less(order_cols, edge, types), F.lit(1)).otherwise(F.lit(0))
    return tile.cast("int")


def exact_tiles(df: DataFrame, order_cols: Sequence[str], tiles: int, name: str, total: int | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``ntile(tiles) over (order by order_cols)`` for a unique order: the keys at which tiles start are
    found exactly, and every row is placed by comparing with them."""
    if total is None:
        total = df.count()
    starts = [s for s in tile_starts(total, tiles) if s <= total]
    edges = keys_at_ranks(df, order_cols, starts, total, sample_rows) if starts else []
    return df.withColumn(name, _tile_from(order_cols, edges, [df.schema[c].dataType for c in order_cols]))


def tiles_within(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str], tie_col: str, tiles: int,
                 margin: float = 0.01, accuracy: int = 400) -> DataFrame:
    """Add ``<value>_tile``, ``ntile(tiles) over (partition by group_cols order by value, tie)``, for each
    value column and all groups at once.

    A quantile sketch per group brackets the value at which each tile starts,
    and one pass over the rows counts those below every bracket. Only rows inside
    a bracket are then sorted, which gives the exact keys at which tiles start. A
    group whose sketch (of rank error 1 / ``accuracy``) misses a start by more than
    ``margin`` of its rows is sorted whole. ``tie_col`` must be unique
    within a group; NULL values come first. Group columns must not be NULL.
    """
    by, starts = list(group_cols), range(1, tiles)
    places = [min(1.0, max(0.0, t / tiles + side)) for t in starts for side in (-margin, margin)]

    def number(v: str) -> Column:
        return F.coalesce(F.col(v).cast("double"), F.lit(float("-inf")))

    def bracket(v: str, t: int) -> tuple[Column, Column]:
        return F.col(f"_b_{v}")[2 * t - 2], F.col(f"_b_{v}")[2 * t - 1]

    def near(v: str) -> Column:
        return reduce(lambda a, b: a | b, [number(v).between(*bracket(v, t)) for t in starts])

    def rank(t: int) -> Column:
        """0-based rank at which tile t + 1 starts; the group's size or more where it has no such tile."""
        return F.lit(t) * F.floor(F.col("_n") / tiles) + F.least(F.lit(t), F.col("_n") % tiles)

    brackets = [F.percentile_approx(number(v), places, accuracy).alias(f"_b_{v}") for v in value_cols]
    sketch = checkpointed(df.groupBy(*by).agg(F.count("*").alias("_n"), *brackets))
    counts = []
    for v in value_cols:
        for t in starts:
            low, high = bracket(v, t)
            counts += [F.count_if(number(v) < low).alias(f"_u_{v}_{t}"), F.count_if(number(v) <= high).alias(f"_o_{v}_{t}"),
                       F.count_if((number(v) < low) & ~near(v)).alias(f"_s_{v}_{t}")]
    spans = checkpointed(sketch.join(df.join(sketch, by).groupBy(*by).agg(*counts), by))
    out = df
    for v in value_cols:
        held = [(rank(t) >= F.col("_n")) | ((F.col(f"_u_{v}_{t}") <= rank(t)) & (rank(t) < F.col(f"_o_{v}_{t}"))) for t in starts]
        sorted_whole = ~reduce(lambda a, b: a & b, held)
        inside = df.join(spans, by).where(near(v) | sorted_whole).select(*by, v, tie_col)
        skipped = {t: F.when(sorted_whole, 0).otherwise(F.col(f"_s_{v}_{t}")) for t in starts}
        first = [F.max(F.when(F.col("_number") == rank(t) - skipped[t], F.struct(v, tie_col))).alias(f"_e{t}") for t in starts]
        # One row per group, materialised like the offsets so that the rows need no shuffle.
        edges = checkpointed(row_numbers(inside, by, [v, tie_col], "_number").join(spans, by).groupBy(*by).agg(*first))
        reached = [F.when(F.struct(v, tie_col) >= F.col(f"_e{t}"), 1).otherwise(0) for t in starts]
        out = out.join(edges, by).withColumn(f"{v}_tile", sum(reached, F.lit(1))).drop(*[f"_e{t}" for t in starts])
    return out


def approx_tiles(
    df: DataFrame,
    order_cols: Sequence[str],
    tiles: int,
    name: str,
    total: int | None = None,
    sample_rows: int = 20_000,
    candidates_per_edge: int = 8,
) -> DataFrame:
    """Tiles from edges chosen on a sample and placed by exact counts; rows are never shuffled.

    1. A bounded uniform sample of the sort key gives, for each tile start, a
       window of candidate keys (four standard errors either side of the
       sampled position, thinned to ``candidates_per_edge``).
    2. One aggregate pass counts the rows below every candidate, which gives
       each candidate's exact rank.
    3. Each tile starts at the candidate whose exact rank is nearest its exact
       start, and a row's tile is 1 + the number of starts at or below its key.

    Tiles never decrease along the order. A tile edge misses its exact start by
    at most half the rank gap between neighbouring candidates, about
    2 n / (candidates_per_edge * sqrt(m)) for a sample of m keys: under 0.2% of
    n for the defaults, and exact when the sample holds every row. The
    candidates are few enough (about 36) for one generated-code pass.
    """
    if total is None:
        total = df.count()
    if total == 0:
        return df.withColumn(name, F.lit(None).cast("int"))
    keys = sample_sorted_keys(df, order_cols, total, sample_rows)
    m = len(keys)
    types = [df.schema[c].dataType for c in order_cols]
    starts = [s for s in tile_starts(total, tiles) if s <= total]
    if not starts:
        return df.withColumn(name, F.lit(1))
    if m >= total:
        edges = [keys[s - 1] for s in starts]
    else:
        spread = max(2, math.ceil(2 * math.sqrt(m)))
        picks: set[int] = set()
        for start in starts:
            pos = min(m - 1, max(0, math.floor((start - 1) * m / total)))
            lo, hi = max(0, pos - spread), min(m - 1, pos + spread)
            step = max(1, (hi - lo) // candidates_per_edge)
            picks.update(range(lo, hi + 1, step))
            picks.add(pos)
        cand = [keys[i] for i in sorted(picks)]
        row = df.agg(*[F.count_if(_lex_less(order_cols, c, types)).alias(f"b{j}") for j, c in enumerate(cand)]).first()
        below = [row[f"b{j}"] for j in range(len(cand))]
        edges = []
        for start in starts:
            best = min(range(len(cand)), key=lambda j: (abs(below[j] + 1 - start), j))
            edges.append(cand[best])
    return df.withColumn(name, _tile_from(order_cols, edges, types))
