"""Segment label cleaning and readable channel labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.columns import clean_label, strip_ws, title_words

SEGMENT_DIMS = ["device_category", "geo_country", "channel_source", "channel_medium", "channel_segment"]

# Mediums that carry no information, so the fallback label names only the source.
PLACEHOLDER_MEDIUMS = ["(none)", "(not set)", "<other>", "(data deleted)"]


def clean_dimensions(df: DataFrame, cols: list[str] = SEGMENT_DIMS) -> DataFrame:
    """Strip labels; NULL, empty, ``nan`` and ``None`` become ``(not set)``."""
    return df.withColumns({c: clean_label(c) for c in cols if c in df.columns})


def _rule_matches(segments: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (segment, rule) pair where an exact or substring rule applies.

    Exact rules are an equi-join on the normalised text. Substring rules are
    also an equi-join: each segment emits its substrings of every pattern
    length in use, so no nested-loop comparison of all pairs is needed and
    the rule table may be of any size.
    """
    norm = rules.select(
        "rule_id", "rule_order", F.lower(F.col("match_type")).alias("match_type"), "channel_label",
        F.lower(strip_ws("pattern")).alias("p"))
    exact = (segments.join(norm.where(F.col("match_type") == "exact"),
                           segments["t"] == norm["p"], "inner")
             .select("channel_segment", F.lit(1).alias("step"), "rule_order", "rule_id", "channel_label"))
    contains_rules = norm.where((F.col("match_type") == "contains") & (F.length("p") > 0))
    lengths = contains_rules.select(F.length("p").alias("len")).distinct()
    # One row per segment and usable pattern length (lengths are few: they
    # come from the rule table, so this side is tiny and broadcast).
    starts = (segments.join(F.broadcast(lengths), F.length("t") >= F.col("len"), "inner")
              .select("channel_segment", "t", "len",
                      F.explode(F.sequence(F.lit(1), F.length("t") - F.col("len") + 1)).alias("pos")))
    pieces = starts.select("channel_segment", F.substring("t", F.col("pos"), F.col("len")).alias("piece")).distinct()
    contains = (pieces.join(contains_rules, pieces["piece"] == contains_rules["p"], "inner")
                .select("channel_segment", F.lit(2).alias("step"), "rule_order", "rule_id", "channel_label"))
    return exact.unionByName(contains)


def label_channels(df: DataFrame, rules: DataFrame, col: str = "channel_segment") -> DataFrame:
    """Readable channel label for every distinct value of ``col``.

    Exact rules win over substring rules; within a kind the lowest
    ``rule_order`` then ``rule_id`` wins. Unmatched values that look
    machine-made (long hex runs, over 55 characters, three or more dots) are
    ``Other technical traffic``; the rest get ``{Source} [{medium}] traffic``.
    """
    segments = (df.select(F.col(col).alias("channel_segment")).where(F.col("channel_segment").isNotNull())
                .distinct().withColumn("t", F.lower(strip_ws("channel_segment"))))
    best = (_rule_matches(segments, rules)
            .groupBy("channel_segment")
            .agg(F.min(F.struct("step", "rule_order", "rule_id", "channel_label")).alias("m")))
    v = F.col("channel_segment")
    t = F.col("t")
    technical = (t.rlike("[0-9a-f]{24}") | (F.length(v) > 55)
                 | (F.length(v) - F.length(F.regexp_replace(v, r"\.", "")) >= 3))
    has_sep = F.instr(t, " / ") > 0
    source = F.when(has_sep, F.substring_index(t, " / ", 1)).otherwise(t)
    medium = F.when(has_sep, F.expr("substr(t, instr(t, ' / ') + 3)"))
    pretty = title_words(F.translate(F.regexp_replace(source, r"www\.|\.com|\.org|\.net", ""), "_-", "  "))
    fallback = F.when(medium.isNull() | medium.isin(*PLACEHOLDER_MEDIUMS), F.concat(pretty, F.lit(" traffic"))) \
        .otherwise(F.concat(pretty, F.lit(" "), medium, F.lit(" traffic")))
    out = segments.join(best, "channel_segment", "left")
    return out.select(
        "channel_segment",
        F.when(F.col("m").isNotNull(), F.col("m.channel_label"))
        .when(technical, F.lit("Other technical traffic")).otherwise(fallback).alias("channel_label"),
        F.when(F.col("m.step") == 1, F.lit("exact")).when(F.col("m.step") == 2, F.lit("contains"))
        .when(technical, F.lit("technical")).otherwise(F.lit("fallback")).alias("rule"),
    )
