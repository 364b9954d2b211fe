"""Exact running totals and row positions without a window over a whole group.

A window ``partitionBy(group).orderBy(score)`` sends an entire group (for
example a whole data split) to one task. Instead the rows are range
partitioned on (group, order) into chunks of bounded size; each chunk keeps
its own running sums, the chunk totals form a small table whose prefix sums
give each chunk's offset, and the offsets are broadcast back. The chunks are
written once and read for both uses: planned twice, they could get different
boundaries, and rows would be lost between them. Range
boundaries only affect balance, so the result is exact, and a key that
breaks ties splits even a large block of equal scores across chunks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                   measures: dict[str, Column | str]) -> DataFrame:
    """Add, for every row, the sum of each measure over rows of its group up to and including it.

    ``order_cols`` must order the rows of a group without ties for the
    result to be deterministic (end it with a unique key).
    """
    vals = {f"_m{i}": (F.col(m) if isinstance(m, str) else m) for i, m in enumerate(measures.values())}
    names = dict(zip(measures.keys(), vals.keys()))
    base = df.withColumns(vals)
    keys = [*group_cols, *order_cols]
    chunks = base.repartitionByRange(*keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    # Row id = (partition << 33) + position in the sorted partition.
    chunks = chunks.withColumns({"_chunk": F.shiftright(mid, 33), "_idx": mid.bitwiseAND(F.lit(_LOW_BITS))})
    path = f"{shared_dir(df.sparkSession)}/chunks/{uuid.uuid4().hex}"
    chunks.write.parquet(path)
    chunks = df.sparkSession.read.schema(chunks.schema).parquet(path)
    local = (Window.partitionBy(*group_cols, "_chunk").orderBy("_idx")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_local = chunks.withColumns({f"_l{v}": F.sum(v).over(local) for v in vals})
    totals = chunks.groupBy(*group_cols, "_chunk").agg(*[F.sum(v).alias(f"_t{v}") for v in vals])
    before = (Window.partitionBy(*group_cols).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group_cols, "_chunk",
                            *[F.coalesce(F.sum(f"_t{v}").over(before), F.lit(0)).alias(f"_o{v}") for v in vals])
    # One row per (group, chunk): bounded by partitions plus groups.
    out = with_local.join(F.broadcast(offsets), [*group_cols, "_chunk"], "inner")
    return out.select(*df.columns, *[(F.col(f"_o{v}") + F.col(f"_l{v}")).alias(name)
                                     for name, v in names.items()])


def row_positions(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                  name: str = "position") -> DataFrame:
    """1-based position of each row within its group in ``order_cols`` order."""
    return running_totals(df, group_cols, order_cols, {name: F.lit(1).cast("bigint")})
