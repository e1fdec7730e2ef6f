"""Declared data checks as distributed aggregates.

Row-level checks (not_null, accepted_values, between) of one relation run as
one scan and one global aggregate; each uniqueness check is one count grouped by its column.
Failures are counted in rows. Rules come from the declared checks table, a
small fixed table, so it is read into the driver to build the expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import LANDING_FLAG_COLUMNS, LANDING_TEXT_LIMITS
from ledgerline.session import checkpointed

REPORT_COLUMNS = ["rule_id", "relation", "column_name", "check_name", "failures", "passed"]


class RecordCountError(ValueError):
    """A batch is smaller than the minimum a load must have."""


def row_count_gate(batch: DataFrame, min_rows: int = 500_000) -> DataFrame:
    """Return the batch unchanged if it has at least ``min_rows`` rows, else raise.

    The count is an action taken before anything is written.
    """
    n = batch.count()
    if n < min_rows:
        raise RecordCountError(f"Record count validation FAILED: {n} rows < minimum {min_rows}")
    return batch


def as_text(c: Column) -> Column:
    """Text form used by accepted_values: integers in decimal, booleans true/false."""
    return c.cast("string")


def failing(check_name: str, c: Column, allowed=None, lo=None, hi=None) -> Column:
    """Predicate of a row failing a row-level check (NULL counts only for not_null)."""
    if check_name == "not_null":
        return c.isNull()
    if check_name == "accepted_values":
        return c.isNotNull() & ~as_text(c).isin(list(allowed or []))
    if check_name == "between":
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c.cast("double") < F.lit(lo))
        if hi is not None:
            bad = bad | (c.cast("double") > F.lit(hi))
        return c.isNotNull() & bad
    raise ValueError(f"not a row-level check: {check_name}")


def not_null_check(df: DataFrame) -> DataFrame:
    """NULL count of every column: column_name, failures, passed."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.unpivot([], df.columns, "column_name", "failures")
    return stacked.select("column_name", F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("passed"))


def unique_check(df: DataFrame, column: str = "transaction_id", by: Sequence[str] = ()) -> DataFrame:
    """Values of ``column`` occurring in two or more rows (of one group ``by``), compared as stored."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def repeated_keys(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """The rows of ``unique_check`` for keys that are mostly unique.

    Keys are first counted by their hashes, which are short to shuffle. Only rows
    whose hash repeats can fail, and these are counted by the keys themselves.
    """
    keys = df.where(F.col(column).isNotNull()).select(*by, column, F.xxhash64(*by, column).alias("_hash"))
    hashes = checkpointed(keys.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    return unique_check(keys.join(hashes, "_hash", "left_semi"), column, by)


def _rules_for(rules: DataFrame, relation: str, checks: list[str]) -> list:
    return (
        rules.where((F.col("relation") == relation) & F.col("check_name").isin(checks))
        .orderBy("rule_id")
        .collect()
    )


def accepted_values_check(df: DataFrame, rules: DataFrame, relation: str = "raw_txns") -> DataFrame:
    """Distinct values outside the declared sets, with their row counts.

    One scan: every row yields a (rule, value) entry per failing rule; entries
    are then counted per rule and value with a partial aggregate.
    """
    rs = _rules_for(rules, relation, ["accepted_values"])
    if not rs:
        return df.sparkSession.createDataFrame([], "rule_id bigint, column_name string, bad_value string, row_count bigint")
    entries = F.array(*[
        F.when(failing("accepted_values", F.col(r.column_name), r.allowed_values),
               F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.lit(r.column_name).alias("column_name"),
                        as_text(F.col(r.column_name)).alias("bad_value")))
        for r in rs
    ])
    bad = df.select(F.explode(F.filter(entries, lambda x: x.isNotNull())).alias("e")).select("e.*")
    return bad.groupBy("rule_id", "column_name", "bad_value").agg(F.count(F.lit(1)).alias("row_count"))


def range_check(df: DataFrame, rules: DataFrame, relation: str = "raw_txns") -> DataFrame:
    """Rows outside each declared inclusive range: rule_id, column_name, failures, passed."""
    rs = _rules_for(rules, relation, ["between"])
    if not rs:
        return df.sparkSession.createDataFrame([], "rule_id bigint, column_name string, failures bigint, passed boolean")
    counts = df.agg(*[
        F.count_if(failing("between", F.col(r.column_name), lo=r.min_value, hi=r.max_value)).alias(f"r{i}")
        for i, r in enumerate(rs)
    ])
    rows = [F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.lit(r.column_name).alias("column_name"),
                     F.col(f"r{i}").cast("long").alias("failures")) for i, r in enumerate(rs)]
    out = counts.select(F.explode(F.array(*rows)).alias("e")).select("e.*")
    return out.withColumn("passed", F.col("failures") == 0)


def landing_constraint_violations(raw: DataFrame) -> DataFrame:
    """One row per raw row and broken landing limit: transaction_id, rule, value.

    Text columns are limited in characters, flags to one digit (-9..9). NULLs
    break no limit. A row breaking two limits gives two rows.
    """
    checks = []
    for col, limit in LANDING_TEXT_LIMITS.items():
        c = F.col(col)
        checks.append(F.when(F.char_length(c) > limit, F.struct(F.lit(f"{col}_length").alias("rule"), c.cast("string").alias("value"))))
    for col in LANDING_FLAG_COLUMNS:
        c = F.col(col)
        checks.append(F.when((c < -9) | (c > 9), F.struct(F.lit(f"{col}_digits").alias("rule"), c.cast("string").alias("value"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return raw.select("transaction_id", F.explode(found).alias("v")).select("transaction_id", "v.rule", "v.value")


def _relation_counts(df: DataFrame, rules: list, by: Sequence[str] = ()) -> list[DataFrame]:
    """Failure counts of one relation's rules, as tables of (rule_id, failures), per group ``by``.

    All row-level rules share one global aggregate. A uniqueness rule shuffles
    hashes of its own column, and those values that may repeat.
    """
    known = [r for r in rules if r.column_name in df.columns]
    row_level = [r for r in known if r.check_name != "unique"]
    parts = []
    if row_level:
        totals = df.groupBy(*by).agg(*[
            F.count_if(failing(r.check_name, F.col(r.column_name), r.allowed_values, r.min_value, r.max_value)).alias(f"f{r.rule_id}")
            for r in row_level
        ])
        cells = [F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), F.col(f"f{r.rule_id}").alias("failures")) for r in row_level]
        parts.append(totals.select(*by, F.explode(F.array(*cells)).alias("e")).select(*by, "e.*"))
    for r in known:
        if r.check_name == "unique":
            repeated = F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failures")
            parts.append(repeated_keys(df, r.column_name, by).groupBy(*by).agg(repeated).select(*by, F.lit(r.rule_id).cast("long").alias("rule_id"), "failures"))
    return parts


def quality_report(rules: DataFrame, relations: dict[str, DataFrame]) -> DataFrame:
    """Run every declared check over the named relations; one result row per rule.

    A failing check never stops the report. A rule naming an unknown relation
    or column reports NULL failures and does not pass.
    """
    all_rules = rules.orderBy("rule_id").collect()
    parts: list[DataFrame] = []
    for relation in sorted({r.relation for r in all_rules}):
        df = relations.get(relation)
        if df is None:
            continue
        parts += _relation_counts(df, [r for r in all_rules if r.relation == relation])
    if parts:
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
    else:
        counts = rules.sparkSession.createDataFrame([], "rule_id bigint, failures bigint")
    meta = rules.select("rule_id", "relation", "column_name", "check_name")
    # The declared rules are a small fixed table; the counts hold at most one row per rule.
    out = meta.join(F.broadcast(counts), "rule_id", "left")
    return out.select(*REPORT_COLUMNS[:-1], F.coalesce(F.col("failures") == 0, F.lit(False)).alias("passed"))


def quality_report_within(rules: DataFrame, relations: dict[str, DataFrame], by: str, groups: DataFrame) -> DataFrame:
    """Run every declared check over each group of rows by itself: one result row per value of ``by`` in
    ``groups`` and rule.

    Every relation has the column ``by``, never NULL. All groups are counted in
    the same jobs. Rules are reported as in ``quality_report``.
    """
    all_rules = rules.orderBy("rule_id").collect()
    parts, known = [], set()
    for relation, df in relations.items():
        own = [r for r in all_rules if r.relation == relation and r.column_name in df.columns]
        known |= {r.rule_id for r in own}
        parts += _relation_counts(df, own, [by])
    cells = [F.struct(*[F.lit(r[c]).alias(c) for c in REPORT_COLUMNS[:4]], F.lit(0 if r.rule_id in known else None).cast("long").alias("none")) for r in all_rules]
    if not parts:
        parts = [groups.where("false").select(by, F.lit(0).alias("rule_id"), F.lit(0).alias("failures"))]
    counts = reduce(DataFrame.unionByName, parts)
    grid = groups.select(by, F.explode(F.array(*cells)).alias("r")).select(by, "r.*") if cells else groups.where("false").select(by, *[F.lit(None).alias(c) for c in (*REPORT_COLUMNS[:4], "none")])
    out = grid.join(counts, [by, "rule_id"], "left").withColumn("failures", F.coalesce("failures", "none"))
    return out.select(by, *REPORT_COLUMNS[:-1], F.coalesce(F.col("failures") == 0, F.lit(False)).alias("passed"))
