"""Approximate frequencies of hashed items in a table of fixed size, summed over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

COUNTERS = 1 << 20
_BLOCKS = 16


def counter(hashes: np.ndarray) -> np.ndarray:
    """The counter of each item; items that share one count together."""
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def counted(texts: DataFrame, items: Callable[[pa.Array], Iterable[np.ndarray]]) -> np.ndarray:
    """Add up the items that ``items`` finds in the one text column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for hashes in items(batch.column(0)):
                total += np.bincount(counter(hashes), minlength=COUNTERS)
        parts = total.reshape(_BLOCKS, -1).astype("<i8")
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), "<i8") for x in table["counts"])
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    out = np.zeros((_BLOCKS, COUNTERS // _BLOCKS), np.int64)
    for row in texts.mapInArrow(count, "block int, counts binary").groupBy("block").applyInArrow(add, "block int, counts binary").collect():
        out[row.block] = np.frombuffer(row.counts, "<i8")
    return out.ravel()
