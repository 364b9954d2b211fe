"""Exact top-k search by inner product over sharded vectors, with MaxScore pruning.

Every dimension is a query term with a posting column per shard. A term's bound is the most that it
can add within the shard. Terms are taken in order of how far their contributions range: the wide
(essential) ones are added up for all rows, the rest only for rows whose sum so far plus the
remaining bounds can still reach the query's k-th best score. The shards' lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SHARD_ROWS = 16_384
_QUERY_ROWS = 1_024
_STEP = 8  # terms added between two checks
_EXACT = float(1 << 53)


def quantise(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``v``: integer parts floor(scale * x). Null vectors, and those with null or non-finite parts, are left out."""
    x = F.col(vector_col).cast("array<double>")
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return rows.filter(usable).select(F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("v"))


def _matrix(ids: list, vectors: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return np.array(ids, np.int64), out


def search_shard(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's best rows of one shard: query id, row ids, scores; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    top = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * rows.shape[1]
    kind = np.float64 if top < _EXACT else np.int64  # floats add faster, and exactly below 2**53
    postings = np.ascontiguousarray(rows.T.astype(kind))
    high, low = postings.max(axis=1), postings.min(axis=1)
    for query_id, q in zip(query_ids, queries.astype(kind)):
        most, least = np.maximum(q * high, q * low), np.minimum(q * high, q * low)
        terms = np.argsort(least - most, kind="stable")
        rest = np.append(np.cumsum(most[terms][::-1])[::-1], 0)  # bound of the terms not yet added
        floor = np.append(np.cumsum(least[terms][::-1])[::-1], 0)
        alive, score = None, np.zeros(ids.size, kind)
        for at in range(0, terms.size, _STEP):
            some = terms[at:at + _STEP]
            score = score + q[some] @ (postings[some] if alive is None else postings[np.ix_(some, alive)])
            done = min(at + _STEP, terms.size)
            if done >= terms.size // 2 and score.size > 4 * k:
                # The k-th best sum, with the least that is still to come, is a sure lower bound.
                sure = np.partition(score, -k - 1)[-k - 1] + floor[done]
                keep = score + rest[done] >= sure
                if 2 * np.count_nonzero(keep) < keep.size:
                    alive = np.flatnonzero(keep) if alive is None else alive[keep]
                    score = score[keep]
        found = ids if alive is None else ids[alive]
        other = found != query_id
        found, score = found[other], score[other]
        if found.size > k:
            enough = score >= np.partition(score, -k)[-k]
            found, score = found[enough], score[enough]
        best = np.lexsort((found, -score))[:k]
        yield int(query_id), found[best], score[best].astype(np.int64)


def top_k(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner products for every query, a query's own id left out.

    Both frames have ``id`` and ``v`` as :func:`quantise` gives them; shorter vectors count as padded
    with zeros. Returns ``query_id, rank, id, score``; ties go to the smaller id. Queries go in blocks
    to every shard, so no task holds more than one block and one shard.
    """
    def packed(df: DataFrame, size: int, name: str) -> DataFrame:
        parts = max(1, -(-df.count() // size))
        return (df.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias(name))
                .agg(F.collect_list(F.struct("id", "v")).alias(f"{name}_rows"))), parts

    shards, _ = packed(rows, _SHARD_ROWS, "shard")
    blocks, n_blocks = packed(queries, _QUERY_ROWS, "block")
    pairs = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).withColumn("block", F.col("block").cast("bigint")).join(blocks, "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch.column(0), batch.column(1)):
                shard, block = shard.values, block.values
                c, q = shard.field("v").to_pylist(), block.field("v").to_pylist()
                width = max(map(len, c + q), default=0)
                if not width:
                    width = 1
                found = list(search_shard(*_matrix(shard.field("id").to_pylist(), c, width), *_matrix(block.field("id").to_pylist(), q, width), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [f[1].size for f in found]).astype(np.int64)),
                     pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                    ["query_id", "id", "score"])

    found = pairs.select("shard_rows", "block_rows").mapInArrow(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all embeddings."""
    vectors = quantise(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding", 64)
    found = top_k(vectors.filter(F.col("id") % 20 == 0), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
