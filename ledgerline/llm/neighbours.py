"""Functions of each document and the next one in key order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.session import checkpointed, ship_library


def map_with_next(documents: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Apply ``function`` to runs of documents in ascending key order, null keys first.

    It gets the key and text of several documents and returns one row of
    ``schema`` for each but the last, which only follows the others. After the
    last document comes the first. Texts are shuffled once; the two at the ends
    of each partition are paired afterwards. Equal keys follow the order of their
    texts' hashes. An empty table gives no rows.
    """
    spark = documents.sparkSession
    ship_library(spark)
    kind = documents.schema[key].dataType.simpleString()
    results = spark.createDataFrame([], schema).toArrow().schema
    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None

        def end(name: str, row: pa.RecordBatch) -> pa.RecordBatch:
            columns = [pa.array([part], pa.int32()), pa.array([name]), *row.columns, *(pa.nulls(1, f.type) for f in results)]
            return pa.RecordBatch.from_arrays(columns, ["part", "end", "k", "t", *results.names])

        for batch in slices(batches, "t"):
            if last is None:
                yield end("first", batch.slice(0, 1))
            else:
                batch = pa.concat_batches([last, batch])
            last = batch.slice(batch.num_rows - 1)
            if batch.num_rows > 1:
                found = function(batch)
                empty = [pa.nulls(found.num_rows, t) for t in (pa.int32(), pa.string(), *batch.schema.types)]
                yield pa.RecordBatch.from_arrays([*empty, *found.columns], ["part", "end", "k", "t", *results.names])
        if last is not None:
            yield end("last", last)

    order = ["k", F.xxhash64("t")]
    found = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, f"part int, end string, k {kind}, t string, {schema}"))
    parts = [r.part for r in found.where("end = 'first'").select("part").orderBy("part").collect()]  # one for each partition
    following = spark.createDataFrame([*zip(parts, parts[1:] + parts[:1])], "part int, next int")
    firsts = found.where("end = 'first'").select(F.col("part").alias("next"), F.col("k").alias("next_k"), F.col("t").alias("next_t"))
    pairs = found.where("end = 'last'").select("part", "k", "t").join(following, "part").join(firsts, "next").select("k", "t", "next_k", "next_t")

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            for row in range(batch.num_rows):
                own = batch.slice(row, 1)
                both = [pa.concat_arrays([own.column(c), own.column(c + 2)]) for c in (0, 1)]
                yield function(pa.RecordBatch.from_arrays(both, ["k", "t"]))

    return found.where("end IS NULL").select(*results.names).union(pairs.mapInArrow(join_ends, schema))
