"""Fill-in-the-middle examples: a document is cut in three and its middle moved to the end.

Cuts fall between tokens (a word with the blanks before it, or blanks at the end of a text). Every byte
of a text has one of four classes: whether it ends a token, and whether it begins a character. A wavelet
matrix over the classes answers how many bytes of a class lie before a position. Two ranks add up to the
tokens before a position and two others to its characters, so both cuts are found by bisection, for
many texts at once, without a list of tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.llm.words import SEPARATORS, slices

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Byte classes: 2 for the end of a token, plus 1 for the first byte of a character.
TOKEN_ENDS, CHARACTERS = (2, 3), (1, 3)
_CUT = ["n", "prefix_chars", "middle_chars"]


class WaveletMatrix:
    """A sequence of small numbers with fast counts of each number before any position.

    Each level holds one bit of every number, the highest first, and moves numbers with a 0 bit to the
    front for the next level. It takes about two bits a number and level.
    """

    def __init__(self, numbers: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (numbers >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(packed.size // 8 + 1, np.uint64)
            words.view(np.uint8)[:packed.size] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, numbers.size - int(before[-1])))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    def rank(self, number: int, position: np.ndarray) -> np.ndarray:
        """How often ``number`` occurs before each position."""
        start, end = np.zeros(1, np.int64), position
        for bit, words, before, zeros in self.levels:
            ones = []
            for at in (start, end):
                below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones.append(before[at >> 6] + np.bitwise_count(words[at >> 6] & below))
            start, end = (zeros + ones[0], zeros + ones[1]) if number >> bit & 1 else (start - ones[0], end - ones[1])
        return end - start

    def count(self, numbers: tuple[int, ...], position: np.ndarray) -> np.ndarray:
        """How many of ``numbers`` lie before each position."""
        return sum(self.rank(n, position) for n in numbers)


def _classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class of every byte of the texts that ``offsets`` delimits."""
    blank = np.isin(data, np.frombuffer(SEPARATORS, np.uint8))
    ends = np.zeros(data.size, bool)
    ends[:-1] = ~blank[:-1] & blank[1:]
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return ends.astype(np.uint8) << 1 | ((data & 0xC0) != 0x80)


def _cut(matrix: WaveletMatrix, start: np.ndarray, end: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Where the first ``tokens`` tokens of each text end, by bisection."""
    goal = matrix.count(TOKEN_ENDS, start) + tokens
    low, high = start, end
    while np.any(low < high):
        middle = (low + high) >> 1
        enough = matrix.count(TOKEN_ENDS, middle) >= goal
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    return low


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in _CUT]))
def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Tokens of each text, and the characters before and between two cuts.

    Two whole numbers, taken modulo the tokens plus one, say after how many tokens the cuts fall, in any order.
    """
    found = [np.zeros((3, 0), np.int64)]
    draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
    for row, stop, data, offsets in slices(text):
        matrix = WaveletMatrix(_classes(data, offsets), 2)
        start, end = offsets[:-1], offsets[1:]
        n = matrix.count(TOKEN_ENDS, end) - matrix.count(TOKEN_ENDS, start)
        chosen = np.sort(draws[:, row:stop] % (n + 1), axis=0)
        places = [start, *(_cut(matrix, start, end, c) for c in chosen)]
        found.append(np.stack([n, *np.diff([matrix.count(CHARACTERS, p) for p in places], axis=0)]))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], _CUT)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id``, ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars`` and the new text as ``output``.

    ``percent`` of the documents are cut; of these, ``suffix_first`` percent put the suffix before the
    prefix (``spm``), the others the prefix first (``psm``). Choices depend on ``seed`` and ``doc_id`` alone. A
    text that is null, empty or has one of the marks stays as it is (``plain``, with null lengths). Rows
    that share a ``doc_id`` each give a row, cut by the same draws. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draw(2) % 100 >= percent), "plain")
            .when(draw(3) % 100 < suffix_first, "spm").otherwise("psm"))
    cut = docs.select("doc_id", text.alias("text"), form.alias("form"), cuts(text, draw(0), draw(1)).alias("cut"))
    head, middle = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    before = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), head))
    after = F.concat(F.lit(SUFFIX), F.substring("text", head + middle + 1, F.length("text")))
    moved = F.concat(F.lit(MIDDLE), F.substring("text", head + 1, middle))
    output = (F.when(F.col("form") == "psm", F.concat(before, after, moved))
              .when(F.col("form") == "spm", F.concat(after, before, moved)).otherwise(F.col("text")))
    moves = F.col("form") != "plain"
    return cut.select("doc_id", "cut.n", "form", F.when(moves, F.col("cut.prefix_chars")).alias("prefix_chars"),
                      F.when(moves, F.col("cut.middle_chars")).alias("middle_chars"), output.alias("output"))


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text of an ``output`` of :func:`fill_in_middle` (a null text comes back empty)."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {f: F.concat(*[F.get(parts, F.lit(i)) for i in places]) for f, places in order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(output)


def infilling_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut every document and describe the new text and the one restored from it by their hashes."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
