"""Delete later copies of repeated runs of lines.

Texts are sequences of line ids. Distributed prefix doubling names every suffix by its first lines:
the name of ``2 k`` lines comes from the names of its two halves, so a few rounds reach any length.
Ordered by these names, suffixes with a common prefix of ``least`` lines or more form one interval;
the earliest suffix of an interval is kept, and the prefixes of all others are deleted. Overlapping
prefixes add up to the whole of each maximal repeated run. Runs of fewer lines count once they hold
enough words, so a long passage on one line goes too, and a short common line stays. Lines that occur
once are dropped before the first round, so the work follows the repeated lines, not the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.staging import Staging

_BLANK = " \t\x0b\x0c\r"
_WORD = r"[^\x20\x09-\x0D]+"


def _shared(suffixes: DataFrame) -> DataFrame:
    """Suffixes whose name occurs twice or more."""
    return suffixes.join(suffixes.groupBy("name").count().filter("count > 1").select("name"), "name", "left_semi")


def _lengthened(suffixes: DataFrame, by: int) -> DataFrame:
    """Join each name and its lines with those of the suffix ``by`` lines on; suffixes without one cannot be as long."""
    lines = Window.partitionBy("doc_id").orderBy("line").rangeBetween(by, by)
    joined = suffixes.withColumn("_next", F.first(F.struct("name", "places", "after")).over(lines)).filter("_next is not null")
    return joined.select("doc_id", "line", F.xxhash64("name", "_next.name").alias("name"),
                         F.concat(F.slice("places", 1, by), "_next.places").alias("places"), "before", F.col("_next.after").alias("after"))


def repeated_lines(docs: DataFrame, stage: Staging, least: int = 3, words: int = 50) -> DataFrame:
    """``doc_id`` and ``gone``: the lines (from 0) that lie in later copies. Runs pass over lines without a word."""
    named = F.array_compact(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x, i: F.when(
        F.btrim(x, F.lit(_BLANK)) != "", F.struct(F.array(i).alias("places"), F.xxhash64(x).alias("name"), F.regexp_count(x, F.lit(_WORD)).alias("words")))))
    single = _shared(docs.select("doc_id", F.posexplode(named).alias("line", "_line")).select("doc_id", "line", "_line.*"))
    # Words of the document's shared lines up to each line: a shared run has no other lines, so differences count its words.
    after = F.sum("words").over(Window.partitionBy("doc_id").orderBy("line"))
    suffixes = {1: stage.write(single.withColumn("after", after).select(
        "doc_id", "line", "name", "places", (F.col("after") - F.col("words")).alias("before"), "after"), "suffixes1")}
    for length in range(2, least + 1):
        half = 1 << ((length - 1).bit_length() - 1)
        suffixes[length] = stage.write(_shared(_lengthened(suffixes[half], length - half)), f"suffixes{length}")
    runs = reduce(DataFrame.unionAll, [
        (found if length == least else found.filter(F.col("after") - F.col("before") >= words)).select("doc_id", "line", "name", "places", F.lit(length).alias("length"))
        for length, found in suffixes.items()])
    place = F.struct("doc_id", "line")
    first = runs.groupBy("length", "name").agg(F.min(place).alias("first"))
    later = runs.join(first, ["length", "name"]).filter(place > F.col("first"))
    return later.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("gone"))


def delete_repeated_lines(docs: DataFrame, stage: Staging, least: int = 3, words: int = 50) -> DataFrame:
    """``docs`` with its texts shortened, and ``removed_lines``.

    A run of ``least`` lines or more, or of at least ``words`` words, that stands earlier in the corpus
    (by ``doc_id``, then line) is deleted; its first copy stays. ``doc_id`` is unique. Null texts stay null; texts may end up empty.
    All other columns are kept, whatever their names; only an earlier ``removed_lines`` is replaced.
    """
    gone = stage.write(repeated_lines(docs, stage, least, words), "gone")
    stage.drop(*(f"suffixes{length}" for length in range(1, least + 1)))
    # Whole rows as one column each, so that no names can clash. The lists grow with the corpus: never broadcast them.
    rows, lists = docs.select(F.struct("*").alias("doc")), gone.select(F.struct("*").alias("cut")).hint("merge")
    joined = rows.join(lists, F.col("doc.doc_id") == F.col("cut.doc_id"), "left").select(
        "doc", F.col("cut.gone").alias("gone"), F.when(F.col("cut.gone").isNotNull(), F.split("doc.text", "\n")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(left)
    return joined.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c != "removed_lines"],
                         F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))


def unrepeated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without later copies of runs of three lines or more, or of 50 words or more."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return delete_repeated_lines(docs, Staging(spark, "lines"))
