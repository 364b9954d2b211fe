"""Pack documents into fixed windows of tokens, each filled with lexical neighbours of its first document.

Documents are dealt to shards of bounded size so that those with the same rarest-looking token pair
stay near each other. Every shard builds an inverted index of BM25 weights over token ids, with document
frequencies of the whole corpus, so a word weighs the same in every shard. The longest
unused document seeds a window; the index returns its unused neighbours, best first, and they fill the
window. The last one is cut to fit, and what is left of it stays in the index for another window, so
only the last window of a shard has padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.counters import counted, counter
from sessionflow.llm.staging import Staging
from sessionflow.llm.words import mix

WINDOW = 1024
#: Tokens in a shard, about. More give closer neighbours and longer lists.
_SHARD_TOKENS = 1 << 20
_K1, _B = 1.2, 0.75


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sessionflow.llm.tokens import ChunkEncoder

        encoder, end = ChunkEncoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(x + end, "<u4") for x in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                near = [mix(i[1:].astype(np.uint64) << np.uint64(32) | i[:-1]).min(initial=2**64 - 1) for i in ids]
                # Two bytes an id where the ids allow it; the width shows from the length.
                small = [i.astype("<u2").tobytes() if i.max() < 1 << 16 else i.tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(len, ids), pa.int64()), pa.array(np.array(near, np.uint64).view(np.int64)), pa.array(small, pa.binary())],
                                                 ["doc_id", "doc_tokens", "near", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, doc_tokens bigint, near bigint, ids binary")


class Frequencies(NamedTuple):
    texts: int
    mean_size: float
    holders: np.ndarray  # number of texts with each token


def _tokens(ids: bytes, count: int) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * count else "<u4")


def corpus_frequencies(encoded: DataFrame, window: int) -> Frequencies:
    """Frequencies over what is left of all texts after their whole windows."""
    def distinct(rows: pa.Array) -> Iterator[np.ndarray]:
        # All texts at once: each array that is yielded costs a pass over all counters.
        found = [np.unique(_tokens(ids, count)[count - count % window:])
                 for count, ids in zip(rows.field("doc_tokens").to_pylist(), rows.field("ids").to_pylist())]
        if found:
            yield np.concatenate(found).astype(np.uint64)

    left = encoded.select((F.col("doc_tokens") % window).alias("size")).filter("size > 0")
    texts, mean_size = left.agg(F.count("*"), F.avg("size")).first()
    holders = counted(encoded.filter(F.col("doc_tokens") % window > 0).select(F.struct("doc_tokens", "ids")), distinct)
    return Frequencies(texts, mean_size or 0.0, np.trim_zeros(holders, "b"))


def _own_frequencies(texts: list[np.ndarray]) -> Frequencies:
    holders = np.bincount(counter(np.concatenate([np.unique(t) for t in texts]).astype(np.uint64)))
    return Frequencies(len(texts), sum(t.size for t in texts) / len(texts), holders)


class _Index:
    """BM25 postings of short token sequences; the weight of a term in over half of the corpus is 0, so it has none."""

    def __init__(self, texts: list[np.ndarray], corpus: Frequencies):
        owner = np.repeat(np.arange(len(texts)), [t.size for t in texts])
        term, count = np.unique(np.concatenate(texts).astype(np.uint64) << np.uint64(32) | owner.astype(np.uint64), return_counts=True)
        self.owner = (term & np.uint64(0xFFFFFFFF)).astype(np.int64)
        term = term >> np.uint64(32)
        self.terms, self.first, postings = np.unique(term, return_index=True, return_counts=True)
        df = corpus.holders[counter(self.terms)]
        idf = np.log(np.maximum((corpus.texts - df + 0.5) / (df + 0.5), 1))
        sizes = np.array([t.size for t in texts])
        length = _K1 * (1 - _B + _B * sizes / corpus.mean_size)
        self.weight = np.repeat(idf, postings) * count * (_K1 + 1) / (count + length[self.owner])
        self.postings = np.where(idf > 0, postings, 0)
        self.size = len(texts)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """BM25 score of every sequence for the distinct terms of a query, all of which are indexed."""
        at = np.searchsorted(self.terms, np.unique(query))
        many = self.postings[at]
        places = np.repeat(self.first[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.bincount(self.owner[places], self.weight[places], self.size)


def fill_windows(texts: list[np.ndarray], window: int, corpus: Frequencies | None = None) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as pieces ``(text, start, length)``; every token lies in exactly one piece.

    Without ``corpus`` the texts are the whole corpus.
    """
    start = np.zeros(len(texts), np.int64)
    left = np.array([t.size for t in texts], np.int64)
    for i in np.flatnonzero(left >= window).tolist():  # whole windows of one text need no neighbours
        while left[i] >= window:
            yield [(i, int(start[i]), window)]
            start[i] += window
            left[i] -= window
    rest = np.flatnonzero(left > 0)
    if not rest.size:
        return
    ends = [texts[i][start[i]:] for i in rest]
    index = _Index(ends, corpus or _own_frequencies(ends))
    for seed in np.argsort(-left[rest], kind="stable").tolist():
        i = rest[seed]
        if not left[i]:
            continue
        pieces, room = [(int(i), int(start[i]), int(left[i]))], window - int(left[i])
        scores = index.scores(texts[i][start[i]:])
        left[i] = 0
        for j in rest[np.argsort(-scores, kind="stable")].tolist():
            if not room:
                break
            if left[j]:
                take = min(room, int(left[j]))
                pieces.append((j, int(start[j]), take))
                start[j] += take
                left[j] -= take
                room -= take
        yield pieces


def pack(docs: DataFrame, stage: Staging, tokenizer: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: its tokens and its place in a sequence.

    ``docs`` needs ``doc_id`` (unique) and ``text``; a null text is empty. Each document ends with
    ``end_id``. Returns ``doc_id, start, length, doc_tokens, sequence_id, offset`` and ``ids``
    (unsigned 32-bit, little-endian).
    """
    encoded = stage.write(_encoded(docs, tokenizer, end_id), "encoded")
    shards = max(1, (encoded.agg(F.sum("doc_tokens")).first()[0] or 0) // _SHARD_TOKENS)
    corpus = corpus_frequencies(encoded, window)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist())]
        if not rows:
            return
        texts = [_tokens(ids, n) for _, n, ids in rows]
        shard, out = TaskContext.get().partitionId() << 32, []

        def batch():
            columns = list(zip(*out))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.binary())],
                                              ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for sequence, pieces in enumerate(fill_windows(texts, window, corpus)):
            offset = 0
            for i, start, length in pieces:
                out.append((rows[i][0], start, length, rows[i][1], shard | sequence, offset, texts[i][start:start + length].astype("<u4").tobytes()))
                offset += length
            if len(out) >= 2000:
                yield batch()
                out.clear()
        if out:
            yield batch()

    return (encoded.repartitionByRange(int(shards), "near", "doc_id").sortWithinPartitions("near", "doc_id").select("doc_id", "doc_tokens", "ids")
            .mapInArrow(place, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 1024 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = pack(docs, Staging(spark, "packing"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
