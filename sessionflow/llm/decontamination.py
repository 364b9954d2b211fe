"""Benchmark passages in training texts: which words they cover, which items they come from, and their removal.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z. An
item's windows are its runs of ten words, or the whole of a shorter item. Their hashes go to every task as
one set. Each run of words of a text that hits the set is compared with the item's own words before it counts.

The set is limited in size: a larger benchmark is cut into blocks of items, and the texts are scanned once for each.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.words import Words, mix, powers, slices, words

WINDOW = 10
#: Bytes of item text behind one broadcast set, about; the set itself takes some five times as much.
BLOCK_BYTES = 16 << 20
_SPACE = 0x20
_SPAN = ["word", "word_end", "start", "end"]
_FOUND = T.StructType([T.StructField("n_words", T.LongType()),
                       T.StructField("spans", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in _SPAN]))),
                       T.StructField("items", T.ArrayType(T.StringType()))])

# Every byte as it counts in a word, or a space.
_NORMAL = np.full(256, _SPACE, np.uint8)
for _low, _high, _shift in (("0", "9", 0), ("a", "z", 0), ("A", "Z", 32)):
    _NORMAL[ord(_low):ord(_high) + 1] = np.arange(ord(_low), ord(_high) + 1) + _shift
_NORMAL[128:] = np.arange(128, 256)


def _normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words with single spaces between them: bytes, offsets, and the place of each byte in ``data``."""
    plain = _NORMAL[data]
    keep = plain != _SPACE
    keep[1:] |= keep[:-1].copy()
    return plain[keep], np.concatenate([[0], np.cumsum(keep)])[offsets], np.flatnonzero(keep)


def _runs(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within a text, and its first word."""
    n = found.hashes.size
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(found.hashes * up[:n], out=sums[1:])
    at = np.flatnonzero(np.repeat(found.first[1:], np.diff(found.first)) - np.arange(n) >= size)
    return mix((sums[at + size] - sums[at]) * down[at]), at


class Windows(NamedTuple):
    """The items' windows of one length, by hash; a hash has an entry for each item with it."""

    hashes: np.ndarray   # distinct, in order
    maybe: np.ndarray    # whether any hash has these low bits
    entries: np.ndarray  # first entry of each hash, then their number
    item: np.ndarray     # each entry's item
    start: np.ndarray    # bytes of the window in the items' text
    end: np.ndarray


class ItemWindows(NamedTuple):
    text: bytes
    ids: pa.Array
    windows: dict[int, Windows]


def item_windows(items: pa.Table) -> ItemWindows:
    """Windows of the items of a table ``id, text``."""
    column = items["text"].combine_chunks()
    parts = [_normalised(data, offsets)[:2] for _, _, data, offsets in slices(column, BLOCK_BYTES)] or [(np.zeros(0, np.uint8), np.zeros(1, np.int64))]
    before = np.cumsum([0] + [p.size for p, _ in parts])
    text = np.concatenate([p for p, _ in parts])
    offsets = np.concatenate([[0], *[o[1:] + b for (_, o), b in zip(parts, before)]])
    found = words(text, offsets)
    count = np.diff(found.first)
    windows = {}
    for size in np.unique(np.minimum(count[count > 0], WINDOW)).tolist():
        hashes, at = _runs(found, size)
        item = np.searchsorted(found.first, at, side="right") - 1
        whole = (count[item] == size) | (size == WINDOW)
        hashes, at, item = hashes[whole], at[whole], item[whole]
        order = np.lexsort((item, hashes))
        hashes, at, item = hashes[order], at[order], item[order]
        new = np.ones(hashes.size, bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1])
        hashes, at, item = hashes[new], at[new], item[new]
        distinct, first = np.unique(hashes, return_index=True)
        maybe = np.zeros(1 << max(16, 3 + int(distinct.size).bit_length()), bool)
        maybe[distinct & np.uint64(maybe.size - 1)] = True
        windows[size] = Windows(distinct, maybe, np.append(first, hashes.size), item, found.start[at], found.end[at + size - 1])
    return ItemWindows(text.tobytes(), items["id"].combine_chunks(), windows)


def _hits(known: ItemWindows, text: np.ndarray, found: Words) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Whether each word lies in an occurring window, and pairs of a word and an item whose window starts there."""
    edges, pairs, raw = np.zeros(found.hashes.size + 1, np.int64), [], None
    for size, w in known.windows.items():
        hashes, at = _runs(found, size)
        near = np.flatnonzero(w.maybe[hashes & np.uint64(w.maybe.size - 1)])
        spot = np.minimum(np.searchsorted(w.hashes, hashes[near]), w.hashes.size - 1)
        same = w.hashes[spot] == hashes[near]
        if not same.any():
            continue
        raw = text.tobytes() if raw is None else raw
        for i, s in zip(at[near[same]].tolist(), spot[same].tolist()):
            passage = raw[found.start[i]:found.end[i + size - 1]]
            items = [int(w.item[e]) for e in range(w.entries[s], w.entries[s + 1]) if known.text[w.start[e]:w.end[e]] == passage]
            if items:
                edges[i] += 1
                edges[i + size] -= 1
                pairs += [(i, item) for item in items]
    return np.cumsum(edges)[:-1] > 0, pairs


def _lists(owner: np.ndarray, size: int, values: pa.Array) -> pa.ListArray:
    """Values as one list for each of ``size`` owners; ``owner`` is in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(size + 1)), pa.int32()), values)


def _scan(text: Column, spark: SparkSession, items: pa.Table) -> Column:
    """Words of each text, spans that the items' windows cover, and the ids of the items found."""
    shared = spark.sparkContext.broadcast(item_windows(items))

    def scan(column: pa.Array) -> pa.Array:
        known, parts = shared.value, []
        for row, stop, data, offsets in slices(column):
            plain, bounds, places = _normalised(data, offsets)
            found = words(plain, bounds)
            hit, pairs = _hits(known, plain, found)
            owner = np.repeat(np.arange(stop - row), np.diff(found.first))
            edge = np.ones(hit.size + 1, bool)
            edge[1:-1] = (owner[1:] != owner[:-1])
            first = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
            last = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]])))
            text_of = owner[first]
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if first.size else np.zeros(data.size + 1, np.int64)
            begin = characters[offsets[text_of]]
            spans = [first - found.first[text_of], last + 1 - found.first[text_of],
                     characters[places[found.start[first]]] - begin, characters[places[found.end[last] - 1] + 1] - begin]
            listed = np.array(sorted({(int(owner[i]), item) for i, item in pairs}), np.int64).reshape(-1, 2)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(found.first)), _lists(text_of, stop - row, pa.StructArray.from_arrays([pa.array(s) for s in spans], _SPAN)),
                 _lists(listed[:, 0], stop - row, known.ids.take(pa.array(listed[:, 1])))], _FOUND.names))
        return pa.concat_arrays(parts)

    return F.arrow_udf(scan, _FOUND)(text)


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` words inside benchmark windows, their ``spans`` and the ids of the ``items`` found.

    ``items`` has ``item_id`` and ``text``. A span has its first word and the word after it, and the same in
    characters; spans may overlap where a benchmark takes several blocks. Rows of one item count as one; an
    item without an id covers words but is not listed. A null text has no words. ``doc_id`` is unique; other columns are ignored.
    """
    spark = docs.sparkSession
    known = items.select(F.col("item_id").cast("string").alias("id"), "text").filter("text is not null")
    blocks = math.ceil((known.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / BLOCK_BYTES)
    parts = []
    for i in range(blocks):
        block = known.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).toArrow()
        found = docs.select("doc_id", _scan(F.col("text"), spark, block).alias("found"))
        parts.append(found.select("doc_id", "found.n_words", "found.spans", "found.items"))
    found = parts[0]
    if blocks > 1:
        for part in parts[1:]:
            found = found.union(part)
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
                                            F.flatten(F.collect_list("items")).alias("items"))
    add = lambda acc, s: F.struct(F.greatest(acc["to"], s["word_end"]).alias("to"),
                                  (acc["n"] + F.greatest(s["word_end"] - F.greatest(acc["to"], s["word"]), F.lit(0))).alias("n"))
    none = F.struct(F.lit(0).cast("bigint").alias("to"), F.lit(0).cast("bigint").alias("n"))
    return found.select("doc_id", "n_words", F.aggregate("spans", none, add, lambda acc: acc["n"]).alias("n_hit"), "spans",
                        F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"))


@F.arrow_udf(T.StringType())
def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the characters inside their spans, which are in order."""
    out = []
    for t, cuts in zip(text, spans):
        t, at, kept = t.as_py(), 0, []
        for cut in cuts.as_py() or ():
            kept.append(t[at:max(at, cut["start"])])
            at = max(at, cut["end"])
        out.append("".join([*kept, t[at:]]) if kept else t)
    return pa.array(out, pa.string())


def remove_passages(docs: DataFrame, found: DataFrame, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the spans that :func:`find_passages` found, or without the documents that have any.

    All columns stay, whatever their names; only ``text`` changes.
    """
    longest = max(map(len, docs.columns))
    key, spans = (name.ljust(longest + 1, "_") for name in ("id", "spans"))  # longer than any name in use
    hits = found.filter("n_hit > 0").select(F.col("doc_id").alias(key), F.col("spans").alias(spans))
    if whole_documents:
        return docs.join(hits, F.col("doc_id") == F.col(key), "left_anti")
    joined = docs.join(hits, F.col("doc_id") == F.col(key), "left")
    return joined.withColumn("text", F.when(F.col(spans).isNotNull(), _without("text", spans)).otherwise(F.col("text"))).select(*docs.columns)


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words and items in every document."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
