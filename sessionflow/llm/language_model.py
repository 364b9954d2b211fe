"""Score texts with a word-pair language model held in Elias-Fano tries, one for each shard of contexts.

Every text is a chain of words that ends with an end token, which is also the context of the first
word; so each token is a context exactly once. Word pairs go to the shard of their context. A shard
counts the pairs of training texts, builds a trie from them and answers for all texts:

- Level 1 holds the contexts, level 2 the pairs as ``rank of context * words + rank of word``. Both are
  rising sequences, kept as Elias-Fano codes: low bits in full, high bits in unary.
- A pair is found by successor search among the codes that share its context's range.
- Discounted probabilities and back-off weights are quantised to 16 bits.

A context with a large share of all words would fill its shard, so its pairs are split by word. Its total
count is then known only after all shards are done; answers name the context, and a short table of such
contexts completes them.

Levels lie in a memory-mapped scratch file while their shard is scored. Answers return to the batch of
texts they came from and are interpolated with word probabilities there. The corpus is never in one place.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.counters import counted, counter
from sessionflow.llm.staging import Staging
from sessionflow.llm.words import mix, slices, words

#: Word pairs in a shard, about.
_SHARD_PAIRS = 2_000_000
_BITS = 47  # of a word's hash; one more bit of the six bytes tells training texts
_END = np.uint64((1 << _BITS) - 1)
_STEPS = 65_535
_SPLIT = 1 << 31  # marks a count that names a split context instead
_WHOLE = 1e9  # pairs of split contexts are quantised as shares of this many
_DISCOUNT = 0.75
_RANGE = 12.0  # decimal orders of magnitude that quantised values span
#: Pairs looked up at once, about. Each look-up decodes the unary parts of its shard, so it must not be small.
_LOOK_UP = 1 << 19


class EliasFano:
    """A rising sequence of distinct whole numbers in about ``2 + log2(range / count)`` bits each."""

    def __init__(self, values: np.ndarray, file):
        self.size = values.size
        span = int(values[-1]) + 1 if values.size else 1
        self.low_bits = max(0, (span // max(1, values.size)).bit_length() - 1)
        kind = np.uint16 if self.low_bits <= 16 else np.uint32 if self.low_bits <= 32 else np.uint64
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        unary = np.zeros((int(high[-1]) if high.size else 0) + values.size + 2, np.uint8)
        unary[high + np.arange(values.size)] = 1
        self.low = _mapped((values & np.uint64((1 << self.low_bits) - 1)).astype(kind), file)
        self.high = _mapped(np.packbits(unary), file)
        self.unary_bits = unary.size

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each number, or -1."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.unary_bits) == 0)
        starts = np.concatenate([[0], zeros - np.arange(zeros.size)])  # where each high part begins
        high = np.minimum(wanted >> np.uint64(self.low_bits), np.uint64(starts.size - 2)).astype(np.int64)
        inside = (wanted >> np.uint64(self.low_bits)) == high.astype(np.uint64)
        low = (wanted & np.uint64((1 << self.low_bits) - 1)).astype(self.low.dtype)
        a, b = starts[high], starts[high + 1]
        end = b.copy()
        while np.any(a < b):  # first place whose low bits are not smaller
            open_ = np.flatnonzero(a < b)
            middle = (a[open_] + b[open_]) // 2
            less = self.low[middle] < low[open_]
            a[open_[less]] = middle[less] + 1
            b[open_[~less]] = middle[~less]
        found = inside & (a < end)
        found[found] = self.low[a[found]] == low[found]
        return np.where(found, a, -1)


def _mapped(values: np.ndarray, file) -> np.ndarray:
    if not values.size:
        return values
    start = file.seek(0, 2)
    start += -start % 8
    file.seek(start)
    file.write(values.tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", start, values.shape)


def _quantised(p: np.ndarray) -> np.ndarray:
    """Probabilities as steps of their logarithm; 0 stays 0."""
    steps = 1 + np.rint((np.log10(np.maximum(p, 1e-300)) / _RANGE + 1) * (_STEPS - 1))
    return np.where(p > 0, np.clip(steps, 1, _STEPS), 0).astype("<u2")


def _plain(q: np.ndarray) -> np.ndarray:
    return np.where(q > 0, 10 ** (((q.astype(np.float64) - 1) / (_STEPS - 1) - 1) * _RANGE), 0)


class ContextTrie:
    """Counts and discounted probabilities of the pairs of one shard's contexts."""

    def __init__(self, context: np.ndarray, word: np.ndarray, file, busy: np.ndarray | None = None):
        contexts, place, self.count = np.unique(context, return_inverse=True, return_counts=True)
        found, at = np.unique(word, return_inverse=True)
        self.n_words = np.uint64(max(1, found.size))
        pairs, times = np.unique(place.astype(np.uint64) * self.n_words + at.astype(np.uint64), return_counts=True)
        once, twice = np.count_nonzero(times == 1), np.count_nonzero(times == 2)
        discount = once / (once + 2 * twice) if once and twice else _DISCOUNT
        owner = (pairs // self.n_words).astype(np.int64)
        self.contexts, self.words, self.pairs = (EliasFano(x, file) for x in (contexts, found, pairs))
        split = np.zeros(contexts.size, bool) if busy is None else busy[counter(contexts)]
        followers = np.bincount(owner, minlength=contexts.size)
        self.split = (contexts[split], self.count[split], followers[split])
        self.whole = self.count[~split]
        probability = np.where(split[owner], (times - _DISCOUNT) / _WHOLE, (times - discount) / self.count[owner])
        self.probability = _mapped(_quantised(probability), file)
        self.back_off = _mapped(_quantised(discount * followers / self.count), file)
        self.busy = busy

    def look_up(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """Count of each context, and the quantised probability and back-off weight of its pair."""
        count, probability, back_off = np.zeros(context.size, "<u4"), np.zeros(context.size, "<u2"), np.full(context.size, _STEPS, "<u2")
        at, word_at = self.contexts.find(context), self.words.find(word)
        known = at >= 0
        count[known], back_off[known] = self.count[at[known]], self.back_off[at[known]]
        if self.busy is not None:
            named = self.busy[counter(context)]
            count[named] = _SPLIT | (context[named] & np.uint64(_SPLIT - 1)).astype(np.int64)
        both = np.flatnonzero(known & (word_at >= 0))
        pair = self.pairs.find(at[both].astype(np.uint64) * self.n_words + word_at[both].astype(np.uint64))
        probability[both[pair >= 0]] = self.probability[pair[pair >= 0]]
        return count, probability, back_off


def _contexts(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in slices(column):
        yield words(data, offsets, lower=True).hashes >> np.uint64(64 - _BITS)
        yield np.full(offsets.size - 1, _END)


_ROW = "batch bigint, shard int, payload binary, ids array<bigint>, sizes array<int>"


def _rows(batches: list[int], shards: list[int], payloads: list[bytes], ids=None, sizes=None) -> pa.RecordBatch:
    """Rows of the exchange; only a single row has ``ids`` or ``sizes``."""
    one = lambda x: [x] if len(batches) == 1 else [None] * len(batches)
    return pa.RecordBatch.from_arrays([pa.array(batches, pa.int64()), pa.array(shards, pa.int32()), pa.array(payloads, pa.binary()),
                                       pa.array(one(ids), pa.list_(pa.int64())), pa.array(one(sizes), pa.list_(pa.int32()))], ["batch", "shard", "payload", "ids", "sizes"])


def _packed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Six bytes of each number, contexts and words apart: equal contexts in a row then compress well."""
    return np.stack([context, word]).astype("<u8").view(np.uint8).reshape(2, -1, 8)[:, :, :6]


def _unpacked(payloads: list[bytes]) -> np.ndarray:
    raw = np.concatenate([np.frombuffer(p, np.uint8).reshape(2, -1, 6) for p in payloads], axis=1)
    wide = np.zeros((2, raw.shape[1], 8), np.uint8)
    wide[:, :, :6] = raw
    return wide.view("<u8")[:, :, 0]


def _look_ups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of whole batches, first and after the last, that are looked up together."""
    first = total = 0
    for i, size in enumerate(sizes):
        total += size
        if total >= _LOOK_UP or i + 1 == len(sizes):
            yield first, i + 1
            first, total = i + 1, 0


def score_texts(docs: DataFrame, stage: Staging, training: Column) -> DataFrame:
    """Scores of every text by a model of those where ``training`` holds.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); A-Z count as a-z. Returns ``doc_id, n_tokens,
    n_known, train_tokens, base_score`` (word counts plus one) and ``score``, both log10 of the whole text.
    """
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(max(1, volume // 6 // _SHARD_PAIRS))

    # Counters with more than a quarter of a shard: at most four for each shard.
    many = counted(docs.select("text"), _contexts)
    busy = docs.sparkSession.sparkContext.broadcast(np.packbits(many > _SHARD_PAIRS // 4))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, spread = TaskContext.get().partitionId() << 32, np.unpackbits(busy.value).astype(bool)
        for batch in batches:
            flags = batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint64)
            for row, end, data, offsets in slices(batch.column(1), 1 << 21):
                found = words(data, offsets, lower=True)
                many = np.diff(found.first) + 1
                token = np.insert(found.hashes >> np.uint64(64 - _BITS), found.first[1:], _END)
                first = np.cumsum(many) - many
                context = np.concatenate([[_END], token[:-1]]).astype(np.uint64)
                context[first] = _END
                key = np.where(spread[counter(context)], mix(context ^ mix(token)), mix(context))
                shard = (key >> np.uint64(33)) % np.uint64(shards)
                order = np.lexsort((context, shard))
                raw = _packed((context << np.uint64(1) | np.repeat(flags[row:end], many))[order], token[order])
                cuts = np.searchsorted(shard[order], np.arange(shards + 1))
                used = np.flatnonzero(np.diff(cuts)).tolist()
                yield _rows([number] * len(used), used, [raw[:, cuts[s]:cuts[s + 1]].tobytes() for s in used])
                # The texts travel with their batch's number and wait among the shards' answers. High bytes, mostly 0, come together.
                yield _rows([number], [-1 - number % shards], [order.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()],
                            batch.column(0).slice(row, end - row).to_pylist(), many.tolist())
                number += 1

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored(shard: int, held: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
            marked, word = _unpacked([p for _, p in held])
            context, train = marked >> np.uint64(1), (marked & np.uint64(1)).astype(bool)
            with tempfile.TemporaryFile() as file:
                trie = ContextTrie(context[train], word[train], file, np.unpackbits(busy.value).astype(bool))
                del train, marked
                yield _rows([-1], [shard], [b""], [int(trie.whole.sum()), trie.whole.size])
                for name, count, followers in zip(*(x.tolist() for x in trie.split)):
                    yield _rows([-2], [shard], [b""], [name, count, followers])
                ends = np.cumsum([0] + [len(p) // 12 for _, p in held])
                for first, after in _look_ups(np.diff(ends).tolist()):
                    start = ends[first]
                    found = trie.look_up(context[start:ends[after]], word[start:ends[after]])
                    yield _rows([number for number, _ in held[first:after]], [shard] * (after - first),
                                [b"".join(x[ends[i] - start:ends[i + 1] - start].tobytes() for x in found) for i in range(first, after)])

        current, held = None, []
        for batch in batches:
            for i, (number, shard, payload) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
                if shard < 0:
                    yield batch.slice(i, 1)
                    continue
                if shard != current and held:
                    yield from scored(current, held)
                    held = []
                current = shard
                held.append((number, payload))
        if held:
            yield from scored(current, held)

    texts = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    answers = (texts.mapInArrow(split, _ROW).repartition(shards, F.when(F.col("shard") < 0, -1 - F.col("shard")).otherwise(F.col("shard")))
               .sortWithinPartitions("shard", "batch").mapInArrow(answer, _ROW))
    answers = stage.write(answers, "answers")
    n, v = answers.where("batch = -1").agg(F.sum(F.get("ids", F.lit(0))), F.sum(F.get("ids", F.lit(1)))).first()
    # Few contexts are busy: those of at most four counters for each shard.
    parts = answers.where("batch = -2").select(*[F.get("ids", F.lit(i)).alias(c) for i, c in enumerate(("name", "n", "followers"))])
    table = parts.groupBy("name").agg(F.sum("n"), F.sum("followers")).collect()
    names, totals, followers = (np.array([r[i] for r in sorted(table, key=lambda r: r[0] % _SPLIT)], np.int64) for i in range(3))
    n, v = (n or 0) + int(totals.sum()), (v or 0) + names.size
    whole, names = np.log10(n + v + 1), names % _SPLIT

    def gather(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("shard", "payload", "ids", "sizes"))), key=lambda r: r[0])
        _, order, ids, sizes = rows[0]
        order, many = np.frombuffer(order, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0], np.array(sizes)
        parts = [(np.frombuffer(p, "<u4", len(p) // 8), np.frombuffer(p, "<u2", len(p) // 8, len(p) // 2), np.frombuffer(p, "<u2", len(p) // 8, len(p) // 4 * 3)) for _, p, _, _ in rows[1:]]
        count, probability, back_off = (np.empty(order.size, x.dtype) for x in parts[0])
        for out, x in zip((count, probability, back_off), zip(*parts)):
            out[order] = np.concatenate(x)
        probability, back_off, count = _plain(probability), _plain(back_off), count.astype(np.int64)
        split = np.flatnonzero(count >= _SPLIT)
        known = np.isin(count[split] - _SPLIT, names)  # the others are in no training text
        count[split[~known]], back_off[split[~known]] = 0, 1
        split = split[known]
        at = np.searchsorted(names, count[split] - _SPLIT)
        probability[split] *= _WHOLE / totals[at]
        back_off[split] = _DISCOUNT * followers[at] / totals[at]
        count[split] = totals[at]
        # A token's own count came with the pair it is the context of: the next one, or the text's first for the end.
        first = np.cumsum(many) - many
        own = np.concatenate([count[1:], count[:1]])
        own[first + many - 1] = count[first]
        single = np.log10(own + 1.0) - whole
        both = np.log10(probability + back_off * 10 ** single)
        add = lambda x: np.add.reduceat(x, first)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": pa.array(many, pa.int64()), "n_known": pa.array(add((own > 0).astype(np.int64))),
                         "base_score": add(single), "score": add(both)})

    scored = answers.where("batch >= 0").groupBy("batch").applyInArrow(gather, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("bigint").alias("train_tokens"), "base_score", "score")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them, chosen by id."""
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 7 == 2
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), Staging(spark, "scores"), ~held_out("doc_id"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
