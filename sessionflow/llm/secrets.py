"""Secrets in texts: fixed patterns, and other key-like tokens that only few owners have.

A token that many repositories or owners share is an example copied from documentation; one that a
single owner has looks live. Every key-like token of the corpus is hashed, its distinct repositories
and owners are counted, and the rare ones are reported beside the fixed patterns. What the fixed patterns
find is always reported, with a verdict by the same count. DataFrame functions only.

Positions count characters. Spark's pattern functions return matches without positions, so each match
comes with the text between it and the match before, and lengths add up to positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.staging import Staging

#: Kind, pattern, and the fewest characters of the pattern's last group; in the order that breaks ties.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"(AKIA[A-Z0-9]{14,})", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
#: Key-like: long, and with a lower-case letter, a capital and a digit.
KEY_LIKE = r"((?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,})"
_BLOCK = 128  # matches
_SPAN = "array<struct<start: bigint, kind: int, end: bigint, value: string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and in whatever lambda it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, kind: int, pattern: str, least: int) -> Column:
    """Spans of all matches from left to right that do not overlap, short ones dropped afterwards.

    Matches are placed within blocks first, and blocks within the text next: adding to one long array would copy it
    for every match.
    """
    whole = rf"\G(?s:(.*?))({pattern})"
    parts = [F.regexp_extract_all(text, F.lit(whole), F.lit(group)) for group in (1, 2, 3)]
    joined = F.arrays_zip(*[p.alias(n) for p, n in zip(parts, ("gap", "all", "value"))])
    step = lambda acc, m: F.struct(
        (acc["at"] + F.length(m["gap"]) + F.length(m["all"])).alias("at"),
        F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + F.length(m["gap"])).alias("start"), F.lit(kind).alias("kind"),
            (acc["at"] + F.length(m["gap"]) + F.length(m["all"])).alias("end"), m["value"].alias("value")))).alias("spans"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("spans"))
    blocks = lambda found: F.transform(F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(_BLOCK)),
                                       lambda first: F.aggregate(F.slice(found, first, _BLOCK), start, step))
    begins = lambda placed: F.aggregate(placed, F.array(F.lit(0).cast("bigint")), lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["at"])))
    moved = lambda block, by: F.transform(block["spans"], lambda s: F.struct(
        (s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end"), s["value"].alias("value")))
    # The last block's end begins no block, so the lists differ by one.
    laid = lambda placed: F.flatten(F.zip_with(placed, F.slice(begins(placed), F.lit(1), F.size(placed)), moved))
    spans = F.filter(_once(joined, lambda found: _once(blocks(found), laid)), lambda s: F.length(s["value"]) >= least)
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(_SPAN))


def find_spans(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """``doc_id``, ``repository``, ``owner``, ``base`` spans and key-like ``candidates`` of every text (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    base = [_matches(text, i, pattern, least) for i, (_, pattern, least) in enumerate(PATTERNS)]
    return docs.select("doc_id", repository.alias("repository"), owner.alias("owner"), F.sort_array(F.concat(*base)).alias("base"),
                       _matches(text, len(PATTERNS), KEY_LIKE, 20).alias("candidates"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k, _, _ in PATTERNS], F.lit("key"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan(found: DataFrame, most_repositories: int = 3, most_owners: int = 2) -> DataFrame:
    """Base counts, all spans, and a verdict for each base span per document. Ids are unique.

    ``found`` is a stored result of :func:`find_spans`. A key-like token counts as a secret if at most
    ``most_repositories`` repositories and ``most_owners`` owners have it and it lies in no base span.
    Null repositories or owners count as one each. ``base_verdicts`` has ``live`` or ``example`` for each base
    span in order: a value that more repositories or owners have is an example.
    """
    spans = found.select("doc_id", "repository", "owner", F.explode(F.concat("base", "candidates")).alias("s"))
    tokens = spans.withColumn("token", F.sha2(F.col("s.value"), 256))
    # Distinct owners first, so that a token copied everywhere is one row per owner before it is counted.
    places = tokens.select("token", F.coalesce("repository", F.lit("")).alias("repository"), F.coalesce("owner", F.lit("")).alias("owner")).distinct()
    common = (places.groupBy("token").agg(F.count_distinct("repository").alias("r"), F.count_distinct("owner").alias("o"))
              .filter((F.col("r") > most_repositories) | (F.col("o") > most_owners)).select("token", F.lit(True).alias("common")))
    fixed = F.col("s.kind") < len(PATTERNS)
    # A token lies in a base span if, of those that begin before the token ends, the last to end does so after the token begins.
    begun = Window.partitionBy("doc_id").orderBy(F.when(fixed, F.col("s.start")).otherwise(F.col("s.end") - 1))
    outside = F.coalesce(F.col("reached") <= F.col("s.start"), F.lit(True))
    judged = tokens.withColumn("reached", F.max(F.when(fixed, F.col("s.end"))).over(begun)).join(common, "token", "left").withColumn("common", F.col("common").isNotNull())
    owned = (judged.filter(fixed | (outside & ~F.col("common"))).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_list(F.when(~fixed, F.col("s"))).alias("more"),
                  F.sort_array(F.collect_list(F.when(fixed, F.struct("s", "common")))).alias("judged")))
    verdicts = F.transform("judged", lambda j: F.when(j["common"], F.lit("example")).otherwise(F.lit("live")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return (found.join(owned, F.col("doc_id") == F.col("_id"), "left")
            .select("doc_id", *[count(i).alias(f"n_{k}") for i, (k, _, _) in enumerate(PATTERNS)], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                    _listed(F.sort_array(F.concat("base", F.coalesce("more", F.array().cast(_SPAN))))).alias("spans"),
                    F.coalesce(F.array_join(verdicts, ","), F.lit("")).alias("base_verdicts")))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document; a source stands for an owner, its texts in one language for a repository."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return scan(Staging(spark, "secrets").write(find_spans(docs, F.concat_ws("/", "source", "lang"), F.col("source")), "found"))
