"""Removal of line runs that repeat across a corpus, with DataFrame operations only.

Texts are sequences of line ids. Prefix doubling sorts their suffixes: the rank
of a suffix by its first 2k lines comes from sorting the pairs of ranks by k
lines, at its start and k lines on. Suffixes that share a prefix form one
longest-common-prefix interval of the order. Every shortest run of at least
``min_words`` words is looked up in its interval, whose first member in
document order is the original; the others are later copies. Together these
runs cover exactly the maximal repeated runs of that many words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpointed

MIN_WORDS = 40


def _ranked(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """Ranks in the order of ``by`` for the values that occur more than once; others end no shared prefix."""
    shared = rows.groupBy(*by).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return shared.orderBy(*by).withColumn(name, F.monotonically_increasing_id())


def repeated_runs(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated runs as ``doc``, ``start`` and ``length`` in lines.

    ``lines`` has ``doc`` (orderable), ``pos`` (gapless from 0), ``line`` (its
    id) and ``words`` (at least 1). Runs may overlap.
    """
    shared = lines.join(_ranked(lines, ["line"], "rank"), "line").dropDuplicates(["doc", "pos"]).select("doc", "pos", "words", "rank")
    in_doc = Window.partitionBy("doc").orderBy("pos")
    stretch = shared.withColumn("stretch", F.col("pos") - F.row_number().over(in_doc))
    in_stretch = Window.partitionBy("doc", "stretch").orderBy("pos")
    suffixes = checkpointed(stretch.withColumn("through", F.sum("words").over(in_stretch)).withColumn("before", F.col("through") - F.col("words")))
    # The shortest run of min_words from each line on, and up to each line.
    ahead = Window.partitionBy("doc", "stretch").orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("doc", "stretch").orderBy("through").rangeBetween(1 - min_words, 0)
    sized = lambda frame: suffixes.select("doc", "pos", F.count("*").over(frame).cast("int").alias("length"), F.sum("words").over(frame).alias("sum")).where(F.col("sum") >= min_words)
    runs = checkpointed(
        sized(ahead).select("doc", F.col("pos").alias("start"), "length")
        .union(sized(behind).select("doc", (F.col("pos") - F.col("length") + 1).alias("start"), "length"))
        .distinct()
    )
    ranks, span, found = suffixes.select("doc", "pos", "rank"), 1, []
    while True:
        # A run of span to 2 * span - 1 lines is the overlap of two prefixes of span lines.
        own = runs.where(F.col("length").between(span, 2 * span - 1))
        head = ranks.select("doc", F.col("pos").alias("start"), F.col("rank").alias("head"))
        tail = ranks.select("doc", F.col("pos").alias("last"), F.col("rank").alias("tail"))
        found.append(own.join(head, ["doc", "start"]).withColumn("last", F.col("start") + F.col("length") - span).join(tail, ["doc", "last"]).drop("last"))
        if 2 * span > min_words:
            break
        following = ranks.select("doc", (F.col("pos") - span).alias("pos"), F.col("rank").alias("next"))
        pairs = ranks.join(following, ["doc", "pos"])
        deeper = _ranked(pairs, ["rank", "next"], "deeper")
        ranks = checkpointed(pairs.join(deeper, ["rank", "next"]).select("doc", "pos", F.col("deeper").alias("rank")))
        if ranks.isEmpty():
            break
        span *= 2
    members = found[0]
    for more in found[1:]:
        members = members.union(more)
    interval = ["length", "head", "tail"]
    members = checkpointed(members)
    originals = members.groupBy(*interval).agg(F.min(F.struct("doc", "start")).alias("original"), F.count("*").alias("n")).where("n > 1")
    return members.join(originals, interval).where(F.struct("doc", "start") != F.col("original")).select("doc", "start", "length")


def remove_repeated_runs(documents: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every later copy of a repeated run of whole lines with at least ``min_words`` words.

    Returns all rows and columns with the shortened ``text``, and
    ``lines_removed``. The copy under the smallest key, and the earliest inside
    a text, stays. Words are counted as single spaces plus one. Null and empty
    texts stay as they are. Rows equal in key and text count as one document
    and are shortened alike. A text of which nothing is left becomes empty.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text"))
    lines = documents.select(doc.alias("doc"), F.posexplode(F.split(F.col(text), "\n", -1)).alias("pos", "_line")).select(
        "doc", "pos",
        F.struct(F.xxhash64("_line").alias("a"), F.xxhash64(F.lit(1), "_line").alias("b")).alias("line"),
        (F.length("_line") - F.length(F.replace("_line", F.lit(" "), F.lit(""))) + 1).cast("long").alias("words"),
    )
    copies = repeated_runs(checkpointed(lines), min_words)
    removed = copies.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("pos")).groupBy("doc").agg(F.collect_set("pos").alias("_removed"))
    removed = removed.select(F.col("doc.key").alias("_key"), F.col("doc.text").alias("_hash"), "_removed")
    joined = documents.join(removed, documents[key].eqNullSafe(F.col("_key")) & (F.xxhash64(documents[text]) == F.col("_hash")), "left")
    parts = F.split(F.col(text), "\n", -1)
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_removed")))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    changed = F.when(F.col("_removed").isNull(), F.col(text)).otherwise(shorter)
    return joined.select(*[changed.alias(c) if c == text else documents[c] for c in documents.columns], F.coalesce(F.size("_removed"), F.lit(0)).alias("lines_removed"))
