"""Spelling variants: words one edit apart, and the more frequent form that each leads to.

Two words are near if one inserted, deleted or replaced character turns one into the other. Then their
common prefix and common suffix together reach the longer length minus one. Words are compared that way in
dense tiles of code points, padded to one width, and only within blocks: a single edit lies in one quarter
of a word and leaves the other three as they are, so near words share a block named for these three. A
block's words differ in one quarter alone, which keeps blocks small however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.staging import Staging

LETTERS = "A-Za-zÀ-ÿ"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = 4


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of letters of every text, with A-Z as a-z. A null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]+)"))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


def word_counts(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and its number ``n`` for words of ``shortest`` characters and ``least`` occurrences or more."""
    long = words.filter(F.length("word") >= shortest)
    return long.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def _blocks(counts: DataFrame) -> DataFrame:
    """A row for each word and block. A word of ``size`` characters meets its equals there, and words with one more."""
    rows = []
    for extra in (0, 1):
        size = F.length("word") - extra
        for part in range(_PARTS):
            start, end = (F.floor(size * p / _PARTS).cast("int") for p in (part, part + 1))
            rest = F.concat(F.substring("word", F.lit(1), start), F.substring("word", end + extra + 1, F.length("word")))
            rows.append(F.struct(size.alias("size"), F.lit(part).alias("part"), F.xxhash64(size, F.lit(part), rest).alias("block")))
    return counts.select("word", "n", F.inline(F.array(*rows)))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, cut so that a block never spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch["block"].to_numpy()
        if not block.size:
            continue
        last = int(np.flatnonzero(block != block[-1])[-1]) + 1 if block[0] != block[-1] else 0
        if held and (last or held[-1]["block"][-1].as_py() != block[0]):
            if held[-1]["block"][-1].as_py() == block[0]:
                first = int(np.argmax(block != block[0]))
                yield pa.Table.from_batches([*held, batch.slice(0, first)])
                batch, last = batch.slice(first), last - first
            else:
                yield pa.Table.from_batches(held)
            held = []
        if last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _near_rows(block: np.ndarray, part: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of near words within blocks, all of words with ``size`` or ``size + 1`` characters; each pair once.

    The n-th step compares every row with the n-th one after it, for all blocks at once.
    """
    left_aligned = words.astype(f"<U{size + 1}").view("<u4").reshape(words.size, size + 1)
    longer = left_aligned[:, -1] != 0
    right_aligned = np.where(longer[:, None], left_aligned, np.roll(left_aligned, 1, axis=1))
    ends = np.array([size * (p + 1) // _PARTS for p in range(_PARTS)])
    pairs = [np.zeros((2, 0), np.int64)]
    for step in range(1, words.size):
        a = np.flatnonzero(block[step:] == block[:-step])
        if not a.size:
            break
        a = a[~(longer[a] & longer[a + step])]
        b = a + step
        prefix = (left_aligned[a] != left_aligned[b]).argmax(axis=1)
        suffix = (right_aligned[a] != right_aligned[b])[:, ::-1].argmax(axis=1)
        near = prefix + suffix >= size - 1 + (longer[a] | longer[b])
        # Words with a doubled letter can share several blocks; the one of the first difference counts.
        place = np.minimum(np.searchsorted(ends, prefix, side="right"), _PARTS - 1)
        near &= (part[a] == place) & (part[b] == place)
        pairs.append(np.stack([a[near], b[near]]))
    return tuple(np.concatenate(pairs, axis=1))


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each near word of every word. Words in ``counts`` are distinct."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            sizes = table["size"].to_numpy()
            for size in np.unique(sizes).tolist():  # one width at a time, so that a long word pads no other
                rows = table.filter(pa.array(sizes == size))
                words, n = rows["word"].combine_chunks(), rows["n"].combine_chunks()
                found = _near_rows(rows["block"].to_numpy(), rows["part"].to_numpy(), np.array(words.to_pylist()), size)
                for a, b in (found, found[::-1]):
                    yield pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b)), n.take(pa.array(b))], ["word", "near", "near_n"])

    rows = _blocks(counts).repartition("size", "block").sortWithinPartitions("size", "block")
    return rows.mapInArrow(compare, "word string, near string, near_n bigint")


def spelling_forms(words: DataFrame, stage: Staging, times: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word that :func:`word_counts` keeps.

    ``words`` has one ``word`` for each occurrence; other columns are ignored, and so are nulls. A word's form is its most
    frequent near word (the first in code-point order among equals), if that is at least ``times`` as frequent as
    the word; else null. The root is where forms lead in the end, or the word itself.
    """
    counts = stage.write(word_counts(words), "counts")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = counts.join(best, "word", "left")
    more = -F.col("best.n") >= times * F.col("n")
    forms = stage.write(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(more, F.col("best.near")).alias("form"),
                                      F.when(more, -F.col("best.n")).alias("form_n")), "forms")
    # Each step doubles how far a root reaches. Counts at least double along a chain, so a few steps do.
    roots, step, moved = forms.filter("form is not null").select("word", F.col("form").alias("root")), 0, True
    while moved:
        after = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        jumped = stage.write(roots.join(after, F.col("root") == F.col("at"), "left")
                             .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots_{step}")
        moved = bool(jumped.filter("moved").limit(1).count())
        roots, step = jumped.select("word", "root"), step + 1
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
