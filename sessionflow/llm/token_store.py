"""Token ids in compact files: Simple-8b words, ordered by document, with an offset for every block of ids.

Each 64-bit word holds a 4-bit selector and as many ids as fit at the selector's width. Ids of 60
bits or more are escaped: an escape word, then the id in a word of its own. Ids are coded in blocks
of 128 that start on a word, so blocks are found by offset and all blocks of a batch are coded and
decoded together.

The files are Parquet with one row per document: ``doc_id``, ``shard`` and ``shard_start`` (ids
before the document in its shard), ``n_tokens``, ``block_words`` (where each block starts in
``words``) and ``words``. Shards are ranges of ``doc_id`` in ascending order, rows ascend within them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.staging import Staging

BLOCK = 128
#: Bits per id for selectors 1 to 14; a word holds 60 // bits of them. 15 escapes.
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_ESCAPE = 15
_COUNTS = np.array([1, *(60 // w for w in WIDTHS), 1])
_SELECTOR_OF_BITS = np.searchsorted(WIDTHS, np.arange(65)) + 1  # by the id's bit length


def _selectors(ids: np.ndarray) -> np.ndarray:
    """The narrowest selector each id fits."""
    if ids.size and ids.max() < 1 << 31:
        bits = np.frexp(ids.astype(np.float64))[1]
    else:
        bits = np.zeros(ids.size, np.int64)
        for shift in (32, 16, 8, 4, 2, 1):
            high = (ids >> (bits + shift).astype(np.uint64)) > 0
            bits += shift * high
        bits += ids > 0
    return _SELECTOR_OF_BITS[bits]


def encode(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code several id sequences, laid end to end in ``ids``.

    Returns the words, each block's first word, and each sequence's first block (plus the ends).
    """
    ids = ids.astype(np.uint64)
    blocks = -(-lengths // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    begin = np.repeat(np.cumsum(lengths) - lengths, blocks) + BLOCK * (
        np.arange(first_block[-1]) - np.repeat(first_block[:-1], blocks))
    stop = np.minimum(begin + BLOCK, np.repeat(np.cumsum(lengths), blocks))
    if not ids.size:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), first_block
    need = _selectors(ids).astype(np.int8)
    best = np.full(ids.size, _ESCAPE, np.int8)
    left = np.repeat(stop, stop - begin) - np.arange(ids.size)  # ids up to the block's end
    for selector in range(len(WIDTHS), 0, -1):
        wide = np.concatenate([[0], np.cumsum(need > selector, dtype=np.int32)])
        end = np.arange(ids.size) + np.minimum(_COUNTS[selector], left)
        best[wide[end] == wide[:-1]] = selector  # the last that fits holds most
    # Walk all blocks at once: each step places one word per block that has ids left.
    at, owner, starts, owners = begin.copy(), np.arange(begin.size), [], []
    while at.size:
        starts.append(at)
        owners.append(owner)
        at = at + _COUNTS[best[at]]
        more = at < stop[owner]
        at, owner = at[more], owner[more]
    start, owner = np.concatenate(starts), np.concatenate(owners)
    order = np.argsort(start, kind="stable")
    start, owner = start[order], owner[order]
    selector = best[start]
    size = 1 + (selector == _ESCAPE)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    words[place] = selector.astype(np.uint64)
    for s in range(1, _ESCAPE):
        chosen = np.flatnonzero(selector == s)
        for i in range(_COUNTS[s]):
            inside = chosen[start[chosen] + i < stop[owner[chosen]]]
            words[place[inside]] |= ids[start[inside] + i] << np.uint64(4 + i * WIDTHS[s - 1])
    escaped = np.flatnonzero(selector == _ESCAPE)
    words[place[escaped] + 1] = ids[start[escaped]]
    per_block = np.bincount(owner, size, begin.size).astype(np.int64)
    return words, np.concatenate([[0], np.cumsum(per_block)]), first_block


def decode(words: np.ndarray, block_words: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Ids of blocks that start at ``block_words`` (plus the end) and hold ``block_ids`` ids each."""
    out = np.zeros(int(block_ids.sum()), np.uint64)
    if not out.size:
        return out
    selector = (words & np.uint64(15)).astype(np.int8)
    # A raw word after an escape looks like any other; step over it where escapes occur.
    head = np.ones(words.size, bool)
    for i in np.flatnonzero(selector == _ESCAPE):
        if head[i]:
            head[i + 1] = False
    head = np.flatnonzero(head)
    selector = selector[head]
    block = np.searchsorted(block_words, head, side="right") - 1
    count = _COUNTS[selector]
    before = np.cumsum(count) - count
    first = np.searchsorted(head, block_words[:-1])
    end = np.cumsum(block_ids)
    place = (end - block_ids)[block] + before - before[first[block]]
    for s in range(1, _ESCAPE):
        chosen = np.flatnonzero(selector == s)
        mask = np.uint64((1 << WIDTHS[s - 1]) - 1)
        for i in range(_COUNTS[s]):
            inside = chosen[place[chosen] + i < end[block[chosen]]]
            out[place[inside] + i] = words[head[inside]] >> np.uint64(4 + i * WIDTHS[s - 1]) & mask
    escaped = np.flatnonzero(selector == _ESCAPE)
    out[place[escaped]] = words[head[escaped] + 1]
    return out


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every whole text (null: empty), append ``end_id`` and write the files described above.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Texts are dealt out
    by ranges of ``doc_id`` before they are encoded, so each is encoded once.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sessionflow.llm.tokens import ChunkEncoder

        encoder, shard, done = ChunkEncoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                coded = [x + end for x in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                lengths = np.array([len(x) // 4 for x in coded])
                words, block_words, first_block = encode(np.frombuffer(b"".join(coded), "<u4"), lengths)
                starts = done + np.cumsum(lengths) - lengths
                done += int(lengths.sum())
                rows = [(block_words[a:b + 1] - block_words[a], words[block_words[a]:block_words[b]].tobytes())
                        for a, b in zip(first_block, first_block[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([shard] * len(rows), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array([r[0][:-1].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                     pa.array([r[1] for r in rows], pa.binary())],
                    ["doc_id", "shard", "shard_start", "n_tokens", "block_words", "words"])

    schema = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, block_words array<int>, words binary"
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(code, schema).write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit, little-endian)."""
    files = spark.read.parquet(path)
    # One row per shard, far fewer than documents.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (files.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
              .select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                doc_id, start, n_tokens, block_words, words = batch.slice(at, 500).columns
                sizes = [len(x) // 8 for x in words.to_pylist()]
                lengths = n_tokens.to_numpy()
                blocks = -(-lengths // BLOCK)
                block_ids = np.full(int(blocks.sum()), BLOCK)
                block_ids[np.cumsum(blocks)[lengths > 0] - 1] = (lengths - 1)[lengths > 0] % BLOCK + 1
                offsets = np.repeat(np.cumsum(sizes) - sizes, blocks) + block_words.flatten().to_numpy()
                joined = np.frombuffer(b"".join(words.to_pylist()), np.uint64)
                ids = decode(joined, np.append(offsets, joined.size), block_ids).astype("<u4").tobytes()
                end = 4 * np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [doc_id, start, n_tokens, pa.array([ids[a:b] for a, b in zip(end - 4 * lengths, end)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (files.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("_before")).alias("start"), "n_tokens", "block_words", "words")
            .mapInArrow(plain, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def token_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' ids to files, read them back and describe each document's ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = f"{Staging(spark, 'tokens').root}/files"
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
