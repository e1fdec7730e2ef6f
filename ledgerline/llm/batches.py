"""Running Arrow functions over text tables in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerline.session import ship_library

SLICE_BYTES = 8 << 20


def filled(column: pa.Array) -> pa.Array:
    """The strings of a column, with nulls as empty texts."""
    return pc.fill_null(column.cast(pa.string()), "")


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def map_text(df: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to bounded slices of ``df``; nothing is shuffled."""
    ship_library(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        for part in slices(batches, column, limit):
            yield function(part)

    return df.mapInArrow(run, schema)


def list_ends(lists: pa.ListArray) -> np.ndarray:
    """Offsets of each list into ``lists.flatten()``, starting from 0."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]
