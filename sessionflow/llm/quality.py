"""Quality rules: surface measures of a text, and how much its n-grams resemble trusted documents.

N-grams (single words and word pairs) are hashed into a fixed number of buckets. Two
smoothed multinomials over the buckets, one from trusted documents and one from the whole corpus,
give each bucket a log-likelihood ratio. A text's score is the mean ratio over its n-grams, so length
does not matter, and every text at or above the threshold passes. Everything is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.staging import Staging

BUCKETS = 1 << 14
#: Trusted documents that the target multinomial is fitted on, at most; corpus counts use every document.
TRUSTED_SAMPLE = 20_000
#: Mean log ratio per n-gram below which a text counts as unlike the trusted documents.
THRESHOLD = -0.15
_RARE_BLANKS = "\t\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _any(text: Column, characters: str) -> Column:
    """Whether a text has one of the characters: several fast scans, far cheaper than translating every text."""
    return reduce(Column.__or__, (F.contains(text, F.lit(c)) for c in characters))


def _pieces(text: Column) -> Column:
    """The text cut at every blank, empty pieces included."""
    plain = F.when(_any(text, _RARE_BLANKS), F.translate(text, _RARE_BLANKS, " " * len(_RARE_BLANKS))).otherwise(text)
    return F.split(F.replace(plain, F.lit("\n"), F.lit(" ")), " ")


def _hashes(pieces: Column) -> Column:
    return F.transform(F.filter(pieces, lambda w: w != ""), lambda w: F.xxhash64(w))


def _single(h: Column) -> Column:
    return h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _pair(h: Column, after: Column) -> Column:
    """Bucket of a word and the word after it; null at the text's end."""
    return F.shiftright(h, 17).bitwiseXOR(after).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def base_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, the words' ``hashes`` and the surface measures of every text; a null text has no words.

    ``n_repeat_words`` counts words inside 5-word windows that the text has twice or more,
    ``n_dup_lines`` lines with a word that equal an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" " + _RARE_BLANKS)) != "")
    symbols = F.when(_any(text, _SYMBOLS), F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).otherwise(0)
    first = docs.select("doc_id", _pieces(text).alias("_pieces"), lines.alias("_lines"), F.length(text).alias("_length"), symbols.cast("bigint").alias("n_symbols"))
    hashed = first.select("doc_id", (F.col("_length") - F.size("_pieces") + 1).cast("bigint").alias("word_chars"), "n_symbols",
                          (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"), _hashes(F.col("_pieces")).alias("hashes"))
    hashed = hashed.withColumn("n_words", F.size("hashes").cast("bigint"))
    after = lambda i, k: F.get("hashes", i + k)
    windows = hashed.withColumn("_w", F.when(F.size("hashes") >= 5, F.transform(
        F.slice("hashes", 1, F.size("hashes") - 4), lambda h, i: F.xxhash64(h, after(i, 1), after(i, 2), after(i, 3), after(i, 4)))))
    # Sorted windows with their places: equal neighbours are repeats. Only texts with repeats are sorted.
    placed = F.sort_array(F.transform("_w", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = windows.withColumn("_s", F.when(F.size(F.array_distinct("_w")) < F.size("_w"), placed)).drop("_w")
    same = lambda s, i, k: F.coalesce(F.get("_s", i + k)["h"] == s["h"], F.lit(False))
    places = F.transform(F.filter("_s", lambda s, i: same(s, i, -1) | same(s, i, 1)), lambda s: s["i"])
    repeats = some.withColumn("_r", F.when(F.col("_s").isNotNull(), F.sort_array(places))).drop("_s")
    covered = F.aggregate(F.transform("_r", lambda p, i: F.least(F.coalesce(F.get("_r", i + 1) - p, F.lit(5)), F.lit(5))), F.lit(0), lambda a, b: a + b)
    return repeats.select("doc_id", "hashes", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row: the log ratio of every bucket, trusted against corpus, as an array.

    ``trusted`` has one ``doc_id`` column and at most ``TRUSTED_SAMPLE`` rows, hence the broadcast.
    Without trusted documents all ratios are 0.
    """
    known = F.broadcast(trusted.select(F.col("doc_id").alias("_id"), F.lit(1).alias("_t")))
    grams = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, F.col("doc_id") == F.col("_id"), "left")
             .select("_t", _hashes(_pieces(F.col("text"))).alias("_h"))
             .select("_t", F.explode(F.concat(F.transform("_h", _single), F.transform("_h", lambda h, i: _pair(h, F.get("_h", i + 1))))).alias("b"))
             .filter("b is not null"))
    counts = grams.groupBy("b").agg(F.count("*").alias("raw"), F.count("_t").alias("good"))
    # A dense array makes each lookup one step.
    every = counts.select("b", "raw", "good").unionByName(docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("b"), F.lit(0).alias("raw"), F.lit(0).alias("good")))
    dense = every.groupBy("b").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    listed = dense.agg(F.array_sort(F.collect_list(F.struct("b", "raw", "good"))).alias("c"), F.sum("raw").alias("r"), F.sum("good").alias("g"))
    # The trusted counts are smoothed with BUCKETS n-grams spread as in the corpus: no evidence gives a ratio of 0.
    ratio = lambda c: F.when((F.col("g") > 0) & (c["raw"] > 0), F.log((c["good"] * F.col("r") / c["raw"] + BUCKETS) / (F.col("g") + BUCKETS))).otherwise(0.0)
    return listed.select(F.transform("c", ratio).alias("ratios"))


def trusted_sample(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic, at most ``TRUSTED_SAMPLE``, chosen by hash."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_SAMPLE)


def judge(docs: DataFrame, trusted: DataFrame, stage: Staging) -> DataFrame:
    """Measures, ``base_failed``, ``llr`` and ``kept`` for every document, as a stored table.

    A filter on the verdict then reads it, instead of repeating the measures inside the condition.

    Fails on the surface: under 10 words, or more than a fifth of them in repeated windows.
    """
    # The driver holds BUCKETS numbers, whatever the corpus; as a folded constant they cost the tasks no copy per row.
    known = bucket_ratios(docs, trusted).first().ratios
    ratios = F.split(F.lit(",".join(f"{r:.5f}" for r in known)), ",").cast("array<double>")
    measured = base_measures(docs)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    ratio = lambda h, i: F.get(ratios, _single(h)) + F.coalesce(F.get(ratios, _pair(h, F.get("hashes", i + 1))), F.lit(0.0))
    total = F.aggregate(F.transform("hashes", ratio), F.lit(0.0), lambda a, b: a + b)
    scored = measured.withColumn("llr", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(0.0))
    return stage.write(scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.col("llr") >= THRESHOLD)).alias("kept"), "llr"), "verdicts")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document against those labelled good."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet"), trusted_sample(spark.read.parquet(f"{sf_dir}/labels.parquet")),
                 Staging(spark, "quality"))
