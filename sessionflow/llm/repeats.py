"""Remove long repeated byte strings, by longest-previous-factor arrays over suffixes in order.

A window is a string of ``length`` bytes. Sorting all suffixes of a corpus in one place is out of the
question, and needless: equal windows have the same smallest inner hash (of ``_INNER`` bytes), so each
run of windows with one smallest hash is a piece of text that only meets pieces with that hash.

1. Runs whose smallest hash occurs once in the corpus cannot repeat and are dropped.
2. Equal pieces become one, with the place of its first copy.
3. Pieces with the same hash are laid end to end, ordered by first place, and their suffixes are
   ordered by prefix doubling up to ``length`` bytes. There the previous smaller position tells
   whether a window has an earlier match, the next one whether it has a later one.
4. A hash with very many different pieces (the edge of a passage that countless texts quote) would
   fill one task; its windows are counted by their own hash instead, which Spark combines before
   it shuffles. The result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.staging import Staging
from sessionflow.llm.words import byte_hashes, slices, text_buffers

_INNER = 96
_PIECES = 1500     # different pieces of one hash that still fit one sort
_CHUNK = 1 << 20   # bytes sorted together
_PLACES = 24       # low bits that hold a position while minima are found
_SPANS = "array<struct<start: int, end: int>>"


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one smallest inner hash: text, first window (in ``data``), windows, hash."""
    if data.size < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    inner = byte_hashes(data, _INNER)
    low = (inner >> np.uint64(_PLACES) << np.uint64(_PLACES)) | np.arange(inner.size, dtype=np.uint64)
    width, have = length - _INNER + 1, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    place = (low & np.uint64((1 << _PLACES) - 1)).astype(np.int64)  # of each window's smallest hash
    start = np.arange(place.size)
    owner = np.searchsorted(offsets, start, side="right") - 1
    inside = start + length <= offsets[owner + 1]
    new = np.ones(place.size, bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    stops = np.append(np.flatnonzero(new | ~inside), place.size)
    count = stops[np.searchsorted(stops, first, side="right")] - first
    return owner[first], first, count, inner[place[first]]


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = (1 << _PLACES) - length
        for batch in batches:
            for row, _, data, offsets in slices(batch.column(1)):
                for cut in range(0, max(1, data.size), most):  # only a single very long text has more than one cut
                    part = data[cut:cut + most + length - 1]
                    owner, first, count, inner = _runs(part, np.minimum(offsets, part.size) if cut == 0 else np.array([0, part.size]), length)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(owner + row)), pa.array(first + cut - offsets[owner]), pa.array(count.astype(np.int32)), pa.array(inner.view(np.int64))],
                        ["doc_id", "start", "windows", "inner"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id bigint, start bigint, windows int, inner bigint")


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ordered = keys[order]
    out = np.empty(keys.size, np.uint64)
    out[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]).astype(np.uint64)
    return out


def previous_and_next(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the ``length`` bytes at each start also stand at an earlier, and at a later, start.

    Suffixes are ordered by their first ``length`` bytes, then by position. The longest previous
    factor of a suffix is the longer match with its previous or next smaller position in that order;
    one of ``length`` bytes or more is right before it.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(data.size, np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i:i + data.size]
    ranks, depth, base = _ranks(keys), 8, np.uint64(data.size + 1)

    def joined(at, shift):
        after = np.minimum(at + shift, data.size)
        return ranks[at] * base + np.append(ranks + np.uint64(1), np.uint64(0))[after]

    while 2 * depth <= length:
        ranks, depth = _ranks(joined(np.arange(data.size), depth)), 2 * depth
    keys = joined(starts, length - depth)
    order = np.lexsort((starts, keys))
    same = keys[order][1:] == keys[order][:-1]
    earlier, later = np.zeros(starts.size, bool), np.zeros(starts.size, bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _spans(flags: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> list[list[dict]]:
    """Runs of set flags for each piece, whose windows lie end to end."""
    out = []
    for a, n in zip(firsts.tolist(), counts.tolist()):
        part = flags[a:a + n]
        if part.all():
            out.append([{"start": 0, "end": n}])
        elif not part.any():
            out.append([])
        else:
            edge = np.flatnonzero(np.diff(np.concatenate([[False], part, [False]]).astype(np.int8)))
            out.append([{"start": int(x), "end": int(y)} for x, y in zip(edge[::2], edge[1::2])])
    return out


def _sorted_pieces(pieces: DataFrame, length: int) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(table: pa.Table) -> pa.RecordBatch:
            column = table["piece"].combine_chunks()
            data, offsets = text_buffers(column if isinstance(column, pa.Array) else column.chunk(0))
            data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
            counts = table["windows"].to_numpy()
            firsts = np.cumsum(counts) - counts
            starts = np.arange(counts.sum()) + np.repeat(offsets[:-1] - firsts, counts)
            earlier, later = previous_and_next(data, starts, length)
            more = np.repeat(table["copies"].to_numpy() > 1, counts)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return pa.RecordBatch.from_arrays(
                [table["inner"].combine_chunks(), table["sign"].combine_chunks(), pa.array(_spans(earlier | later | more, firsts, counts), kind), pa.array(_spans(earlier, firsts, counts), kind)],
                ["inner", "sign", "anywhere", "earlier"])

        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            sizes = np.cumsum(batch.column(2).to_numpy() + length - 1)
            ends, at = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, batch.num_rows), 0
            if waiting and waiting[-1].column(0)[-1].as_py() != keys[0] and size >= _CHUNK:
                yield done(pa.Table.from_batches(waiting))
                waiting, size = [], 0
            for end in ends[:-1].tolist():  # a hash's pieces stay together
                if size + sizes[end - 1] - (sizes[at - 1] if at else 0) >= _CHUNK:
                    yield done(pa.Table.from_batches([*waiting, batch.slice(at, end - at)]))
                    waiting, size, at = [], 0, end
            waiting.append(batch.slice(at))
            size += sizes[-1] - (sizes[at - 1] if at else 0)
        if waiting:
            yield done(pa.Table.from_batches(waiting))

    return (pieces.repartition("inner").sortWithinPartitions("inner", "first").select("inner", "sign", "windows", "copies", "piece")
            .mapInArrow(match, f"inner bigint, sign bigint, anywhere {_SPANS}, earlier {_SPANS}"))


def _counted_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """The same as :func:`_sorted_pieces`, by counts of each window's hash."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [byte_hashes(np.frombuffer(p, np.uint8), length).view(np.int64) for p in batch.column(5).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(hashes, pa.list_(pa.int64()))], ["inner", "sign", "windows", "copies", "first", "hashes"])

    signed = (pieces.select("inner", "sign", "windows", "copies", "first", "piece")
              .mapInArrow(sign, "inner bigint, sign bigint, windows int, copies bigint, first struct<doc_id: bigint, start: bigint>, hashes array<bigint>"))
    windows = signed.select("inner", "sign", "copies", "first", F.posexplode("hashes").alias("at", "hash"))
    place = F.struct(F.col("first.doc_id").alias("d"), (F.col("first.start") + F.col("at")).alias("s"))
    again = windows.groupBy("hash").agg(F.sum("copies").alias("n"), F.min(place).alias("least")).filter("n > 1")
    found = (windows.join(again, "hash").groupBy("inner", "sign")
             .agg(F.collect_list("at").alias("anywhere"), F.collect_list(F.when(F.col("least") < place, F.col("at"))).alias("earlier")))

    def spans(c):  # neighbouring windows as one span: where runs start, zipped with where they end
        edge = lambda step: F.filter(F.sort_array(c), lambda x: ~F.array_contains(c, x + step))
        return F.zip_with(edge(-1), edge(1), lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")))

    return found.select("inner", "sign", spans("anywhere").alias("anywhere"), spans("earlier").alias("earlier"))


def remove_repeats(docs: DataFrame, stage: Staging, length: int = 400, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` of every document: removed byte spans, and the bytes left.

    A byte goes if a string of ``length`` bytes over it also stands earlier in the corpus (by
    ``doc_id``, then position), or anywhere else if not ``keep_first``. Matches stay within documents,
    may overlap, and are judged on the input. ``docs`` needs ``doc_id`` (unique) and ``text``; null
    texts are empty.
    """
    runs = stage.write(_find_runs(docs, length), "runs")
    shared = runs.groupBy("inner").count().filter("count > 1").select("inner")
    runs = runs.join(shared, "inner", "left_semi")
    per_doc = runs.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "windows", "inner")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            lists = batch.column(2)
            many = np.diff(lists.offsets.to_numpy())
            start, windows, inner = (lists.flatten().field(i) for i in range(3))
            begin = np.repeat(offsets[:-1], many) + start.to_numpy()
            pieces = [data[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + windows.to_numpy() + length - 1).tolist())]
            for at in range(0, len(pieces), 5000):
                yield pa.RecordBatch.from_arrays([pa.repeat(0, 0).cast(pa.int64()) if not len(pieces) else batch.column(0).take(pa.array(np.repeat(np.arange(many.size), many)[at:at + 5000])),
                                                  start.slice(at, 5000), windows.slice(at, 5000), inner.slice(at, 5000), pa.array(pieces[at:at + 5000], pa.binary())],
                                                 ["doc_id", "start", "windows", "inner", "piece"])

    pieces = (docs.select("doc_id", "text").join(per_doc, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "runs")
              .mapInArrow(cut, "doc_id bigint, start bigint, windows int, inner bigint, piece binary").withColumn("sign", F.xxhash64("piece")))
    pieces = stage.write(pieces, "pieces")
    stage.drop("runs")
    place = F.struct("doc_id", "start")
    counted = pieces.groupBy("inner", "sign", "windows").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    texts = pieces.select(F.col("doc_id").alias("_d"), F.col("start").alias("_s"), "piece")
    crowded = counted.groupBy("inner").agg(F.count("*").alias("different"), F.sum("copies").alias("all"))
    # Each different piece once, with its text from its first place. A hash left with one piece and one copy is unique.
    firsts = stage.write(counted.join(crowded, "inner"), "firsts")
    different = firsts.join(texts, (F.col("first.doc_id") == F.col("_d")) & (F.col("first.start") == F.col("_s")))
    columns = ["inner", "sign", "windows", "copies", "first", "piece"]
    matched = _sorted_pieces(different.filter(F.col("different") <= _PIECES).select(columns), length).union(
        _counted_pieces(different.filter(F.col("different") > _PIECES).select(columns), length))
    matched = stage.write(matched.filter(F.size("anywhere") > 0), "matched")
    spans = F.col("anywhere")
    if keep_first:
        spans = F.when(F.col("first") == place, F.col("earlier")).otherwise(F.array(F.struct(F.lit(0).alias("start"), F.col("windows").alias("end"))))
    found = pieces.drop("piece").join(matched, ["inner", "sign"])
    if keep_first:
        found = found.join(firsts.select("inner", "sign", "first"), ["inner", "sign"])
    gone = found.select("doc_id", F.explode(F.transform(spans, lambda s: F.struct((F.col("start") + s["start"]).alias("start"), (F.col("start") + s["end"] + length - 1).alias("end")))).alias("s"))
    gone = stage.write(gone.groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_list("s")).alias("gone")), "gone")
    stage.drop("pieces", "firsts", "matched")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                data, offsets = text_buffers(part.column(1))
                removed, kept = [], []
                for a, b, gone in zip(offsets.tolist(), offsets[1:].tolist(), part.column(2).to_pylist()):
                    merged: list[dict] = []
                    for s in gone or ():
                        if merged and s["start"] <= merged[-1]["end"]:
                            merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                        else:
                            merged.append(s)
                    edges = [0, *(x for s in merged for x in (s["start"], s["end"])), b - a]
                    removed.append(merged)
                    kept.append(b"".join(data[a + x:a + y].tobytes() for x, y in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(offsets)), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                                 ["doc_id", "n_bytes", "removed", "kept"])

    return (docs.select("doc_id", "text").join(gone, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "gone")
            .mapInArrow(strip, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"))


def repeat_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand anywhere else."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), Staging(spark, "repeats"), keep_first=False)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
