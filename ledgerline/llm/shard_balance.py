"""Sharding by balanced label propagation.

Linked documents start in hashed shards. Round by round, the documents of each hub
vote for the shard where most of them are, and those that are elsewhere move there
if its quota has room. A shard that too many hubs claim takes the largest ones; the
others vote again among the shards with room for them. Documents without links then
fill the shards up, so that row counts are equal to within one.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import row_numbers, running_sums
from ledgerline.session import checkpointed

SHARDS = 40
MAX_ROUNDS = 12
SIZE_LEVELS = 64


def _loads(placed: DataFrame, shards: int) -> list[int]:
    counts = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    return [counts.get(s, 0) for s in range(shards)]


def _by_shard(column: str, values: list) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col(column) + 1)


def _quotas(rows: int, shards: int) -> list[int]:
    least, more = divmod(rows, shards)
    return [least + (s < more) for s in range(shards)]


def _cut(links: DataFrame, most: int) -> DataFrame:
    """Links with the ``size`` of their hub; hubs of over ``most`` documents become as few parts as fit."""
    sizes = links.groupBy("hub").agg(F.count("*").alias("size")).where("size > 1")
    sized = checkpointed(links.join(sizes, "hub").select("node", F.xxhash64("hub").alias("hub"), "size"))
    parts = row_numbers(sized.where(F.col("size") > most), ["hub"], ["node"], "_n").withColumn("_part", F.floor(F.col("_n") / most))
    parts = parts.select("node", F.xxhash64("hub", "_part").alias("hub"), F.least(F.lit(most), F.col("size") - F.col("_part") * most).alias("size"))
    return sized.where(F.col("size") <= most).unionByName(parts.where("size > 1"))


def _claims(state: DataFrame, quotas: list[int], loads: dict[tuple[int, int], int]) -> DataFrame:
    """The shard that each hub votes for, as ``goal`` with its ``votes``: of those with room, the one with most of its documents.

    Room is what hubs of the same or a higher size level leave, as smaller ones give way.
    """
    rooms = [(level, [q - sum(loads.get((s, k), 0) for k in range(level, SIZE_LEVELS)) for s, q in enumerate(quotas)]) for level in range(SIZE_LEVELS)]
    rooms = F.broadcast(state.sparkSession.createDataFrame(rooms, "level int, rooms array<long>"))
    votes = state.groupBy("hub", "size", "level", "held", "shard").agg(F.count("*").alias("n")).join(rooms, "level")
    fits = F.col("held").eqNullSafe(F.col("shard")) | (F.element_at("rooms", F.col("shard") + 1) >= F.col("size"))
    choice = F.max(F.when(fits, F.struct("n", F.xxhash64("hub", "shard").alias("tie"), "shard")))
    chosen = votes.groupBy("hub", "size").agg(choice.alias("own"), F.first("rooms").alias("rooms"))
    elsewhere = F.array_max(F.transform("rooms", lambda room, s: F.struct((room >= F.col("size")).alias("fits"), F.xxhash64("hub", s).alias("tie"), s.alias("shard"))))
    return chosen.select("hub", "size", F.coalesce("own.n", F.lit(0)).alias("votes"), F.coalesce("own.shard", elsewhere["shard"]).alias("goal"))


def propagate(nodes: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = MAX_ROUNDS) -> DataFrame:
    """``shard`` of every linked node, and the hub that it is ``tied`` to there (null if that found no room).

    ``nodes`` has a unique ``node``; ``links`` has ``node`` and ``hub``, and nodes
    with a hub in common are linked. Votes are counts by hub and shard, so
    neither pairs nor whole groups are ever formed. Tied nodes never exceed a
    shard's quota. Ends when every hub is together, nothing changes, or after
    ``rounds``.
    """
    quotas = _quotas(nodes.count(), shards)
    start = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
    level = F.length(F.bin("size"))
    state = checkpointed(_cut(links, max(1, min(quotas))).select("node", "hub", "size", level.alias("level"), start.alias("shard"), F.lit(None).cast("int").alias("held")))
    loads: dict[tuple[int, int], int] = {}
    for _ in range(rounds):
        claims = _claims(state, quotas, loads).withColumn("_order", -F.col("size"))
        ranked = running_sums(claims, ["_order", "hub"], ["size"], ["goal"])
        won = ranked.where(F.col("size_before") + F.col("size") <= _by_shard("goal", quotas)).select("hub", "votes", "goal")
        # A node of several hubs follows the one with most votes.
        lead = F.max(F.when(F.col("goal").isNotNull(), F.struct("votes", "hub", "goal"))).over(Window.partitionBy("node"))
        moved = state.join(won, "hub", "left").withColumn("_to", F.coalesce(lead["goal"], "shard"))
        state = checkpointed(moved.select("node", "hub", "size", "level", F.col("_to").alias("shard"), F.col("goal").alias("held"), (F.col("_to") != F.col("shard")).alias("moved")))
        apart = F.count_if(~F.col("held").eqNullSafe(F.col("shard")))
        seen = state.groupBy("held", "level").agg(F.count("*").alias("n"), apart.alias("apart"), F.count_if("moved").alias("moved")).collect()
        before, loads = loads, {(r["held"], r["level"]): r["n"] for r in seen if r["held"] is not None}
        if not any(r["apart"] for r in seen) or (loads == before and not any(r["moved"] for r in seen)):
            break
    return state.groupBy("node").agg(F.max("shard").alias("shard"), F.max(F.when(F.col("held") == F.col("shard"), F.col("hub"))).alias("tied"))


def settle(placed: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row a ``shard`` and a ``slot`` so that counts differ by one at most; ``tied`` rows stay if they can."""
    numbered = checkpointed(row_numbers(placed.withColumn("_loose", F.col("tied").isNull()), ["shard"], ["_loose", "tied", "node"], "slot"))
    loads = _loads(numbered, shards)
    quotas = _quotas(sum(loads), shards)
    kept = numbered.where(F.col("slot") < _by_shard("shard", quotas))
    over = row_numbers(numbered.where(F.col("slot") >= _by_shard("shard", quotas)), [], ["tied", "node"], "_n")
    # Free places are numbered shard by shard; the n-th surplus row takes the n-th.
    free = [max(0, q - load) for q, load in zip(quotas, loads)]
    ends = list(accumulate(free))
    goal = sum((F.when(F.col("_n") >= end, 1).otherwise(0) for end in ends), F.lit(0))
    over = over.withColumn("shard", goal.cast("int"))
    over = over.withColumn("slot", F.col("_n") - _by_shard("shard", [e - f for e, f in zip(ends, free)]) + _by_shard("shard", loads)).drop("_n")
    return kept.unionByName(over).drop("_loose", "tied")


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``nodes`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Row counts differ by at most one. Linked nodes share a shard unless its
    quota forbids it; a hub too large for one shard fills as few as it can.
    Nodes without links go where there is room. An empty table stays empty.
    """
    linked = checkpointed(propagate(nodes, links, shards))
    rooms = [max(0, q - load) for q, load in zip(_quotas(nodes.count(), shards), _loads(linked, shards))]
    draw = F.pmod(F.xxhash64("node"), F.lit(max(1, sum(rooms))))
    start = F.least(sum((F.when(draw >= end, 1).otherwise(0) for end in accumulate(rooms)), F.lit(0)), F.lit(shards - 1))
    placed = nodes.join(linked, "node", "left").withColumn("shard", F.coalesce("shard", start).cast("int"))
    return settle(placed, shards)
