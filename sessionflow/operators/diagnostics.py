"""Weekly funnel diagnostics: site rates, segment gaps, issue scoring and ranking.

Everything here reads the weekly fact tables, whose size depends on the
number of weeks and segments rather than on the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.columns import capped_rate, lookup, positive_ratio
from sessionflow.functions.funnel import FUNNEL, FunnelSpec
from sessionflow.operators.channels import clean_dimensions

SEGMENT_TYPES = ["device_category", "geo_country", "channel_segment"]
WEEK = "week_start_date"
AVERAGES = ["avg_session_duration_sec", "avg_engagement_time_msec"]


def _weighted(avg: str, weight: str = "n_sessions") -> Column:
    """Mean of per-group averages weighted by sessions, skipping missing averages."""
    w = F.col(weight).cast("double")
    return F.try_divide(F.sum(F.col(avg) * w), F.sum(F.when(F.col(avg).isNotNull(), w)))


def rollup_sessions(fact: DataFrame, by: list[str]) -> DataFrame:
    """Sum session counts to a coarser grain and re-weight the averages by sessions."""
    agg = fact.groupBy(*by).agg(
        F.sum("n_sessions").cast("bigint").alias("n_sessions"),
        F.sum("n_purchases").cast("bigint").alias("n_purchases"),
        *[_weighted(a).alias(a) for a in AVERAGES],
    )
    return agg.select(*by, "n_sessions", "n_purchases",
                      positive_ratio("n_purchases", "n_sessions").alias("purchase_rate"), *AVERAGES)


def rollup_funnel(fact: DataFrame, by: list[str]) -> DataFrame:
    """Sum step reach to any grain, keeping the step."""
    return (fact.groupBy(*by, "funnel_step")
            .agg(F.sum("n_sessions_reaching_step").cast("bigint").alias("n_sessions_reaching_step")))


def pivot_funnel(fact: DataFrame, by: list[str], funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """One zero-filled count column per funnel step, even for steps never seen."""
    wide = (rollup_funnel(fact, by).groupBy(*by).pivot("funnel_step", list(funnel.steps))
            .agg(F.sum("n_sessions_reaching_step")))
    return wide.select(*by, *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in funnel.steps])


def funnel_weekly_rates(fact_sessions: DataFrame, fact_funnel: DataFrame,
                        funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Site-wide weekly reach, capped adjacent-step rates and non-standard flags."""
    base = rollup_sessions(fact_sessions, [WEEK])
    steps = pivot_funnel(fact_funnel, [WEEK], funnel)
    joined = base.join(steps, WEEK, "left")
    counts = [F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in funnel.steps]
    joined = joined.select(WEEK, "n_sessions", "n_purchases", "purchase_rate", *AVERAGES, *counts)
    rates = [capped_rate(b, a).alias(f"{a}_to_{b}_rate") for a, b in funnel.transitions]
    flags = [(F.col(b) > F.col(a)).alias(f"{a}_to_{b}_nonstandard_flag") for a, b in funnel.transitions]
    any_flag = F.lit(False)
    for a, b in funnel.transitions:
        any_flag = any_flag | (F.col(b) > F.col(a))
    return joined.select(
        WEEK, "n_sessions", "n_purchases", "purchase_rate", *AVERAGES, *funnel.steps,
        positive_ratio(funnel.steps[0], "n_sessions").alias(f"pct_sessions_reaching_{funnel.steps[0]}"),
        *rates, *flags,
        positive_ratio("n_purchases", "n_sessions").alias("overall_purchase_rate"),
        any_flag.alias("any_nonstandard_step_flag"),
    )


def stack_segments(df: DataFrame, types: list[str]) -> DataFrame:
    """One row per input row and segment type, with ``segment_type`` and ``segment_value``."""
    pairs = F.array(*[F.struct(F.lit(t).alias("segment_type"), F.col(t).alias("segment_value")) for t in types])
    rest = [c for c in df.columns if c not in types]
    return df.select(*rest, F.inline(pairs))


def segment_base_weekly(fact_sessions: DataFrame, fact_funnel: DataFrame,
                        types: list[str] = SEGMENT_TYPES, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Per week and segment (one dimension at a time): session totals and step counts."""
    by = [WEEK, "segment_type", "segment_value"]
    sess = rollup_sessions(stack_segments(clean_dimensions(fact_sessions), types), by)
    steps = pivot_funnel(stack_segments(clean_dimensions(fact_funnel), types), by, funnel)
    joined = sess.join(steps, by, "left")
    return joined.select(*by, "n_sessions", "n_purchases", "purchase_rate",
                         *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in funnel.steps])


def segment_step_metrics(base: DataFrame, site: DataFrame, labels: DataFrame,
                         min_sessions: int = 100, cap: bool = True,
                         funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Per week, segment and transition: conversion against the site, gaps, losses and flags.

    ``site`` is :func:`funnel_weekly_rates` (one row per week, so it is
    broadcast); ``labels`` is :func:`label_channels` output for the channel
    segments. ``cap=False`` gives uncapped rates and ``gap * e`` losses.
    """
    site_cols = [F.col(s).alias(f"site_{s}") for s in funnel.steps]
    site_small = F.broadcast(site.select(WEEK, *site_cols))
    joined = base.join(site_small, WEEK, "inner")
    trans = F.array(*[F.struct(
        F.lit(a).alias("step_from"), F.lit(b).alias("step_to"),
        F.col(a).alias("e"), F.col(b).alias("l"),
        F.col(f"site_{a}").alias("A"), F.col(f"site_{b}").alias("B"),
        F.col(f"site_{funnel.purchase}").alias("P"),
    ) for a, b in funnel.transitions])
    rows = joined.select(WEEK, "segment_type", "segment_value", "n_sessions", "n_purchases",
                         F.col("purchase_rate").alias("segment_purchase_rate"), F.inline(trans))
    rate = capped_rate if cap else positive_ratio
    current = rate("l", "e")
    baseline = rate("B", "A")
    down = rate("P", "B")
    gap = baseline - current
    if cap:
        lost = F.when((F.col("e") > 0) & baseline.isNotNull(),
                      F.greatest(baseline * F.col("e") - F.col("l"), F.lit(0.0))).otherwise(F.lit(0.0))
    else:
        lost = gap * F.col("e")
    metrics = rows.select(
        WEEK, "segment_type", "segment_value", "n_sessions", "n_purchases", "segment_purchase_rate",
        "step_from", "step_to",
        F.col("e").alias("earlier_step_sessions"), F.col("l").alias("later_step_sessions"),
        current.alias("current_step_conversion"), baseline.alias("baseline_step_conversion"),
        gap.alias("conversion_gap"), lost.alias("lost_next_step_sessions"),
        (lost * down).alias("estimated_lost_purchases"),
    )
    flagged = metrics.withColumns({
        "nonstandard_path_flag": F.col("later_step_sessions") > F.col("earlier_step_sessions"),
        "qualifies_min_volume_flag": F.col("earlier_step_sessions") >= F.lit(min_sessions),
        "under_baseline_flag": F.coalesce(F.col("conversion_gap") > 0, F.lit(False)),
    }).withColumn("issue_candidate_flag", F.col("qualifies_min_volume_flag") & F.col("under_baseline_flag")
                  & ~F.col("nonstandard_path_flag"))
    lab = labels.select(F.col("channel_segment").alias("lab_value"), F.col("channel_label").alias("lab"))
    out = flagged.join(lab, (F.col("segment_type") == F.lit("channel_segment"))
                       & (F.col("segment_value") == F.col("lab_value")), "left")
    display = F.coalesce(F.col("lab"), F.col("segment_value"))
    return out.select(
        WEEK, "segment_type", "segment_value",
        F.col("segment_value").alias("segment_value_raw"),
        display.alias("segment_value_clean"), display.alias("segment_value_display"),
        "n_sessions", "n_purchases", "segment_purchase_rate", "step_from", "step_to",
        "earlier_step_sessions", "later_step_sessions", "current_step_conversion",
        "baseline_step_conversion", "conversion_gap", "lost_next_step_sessions", "estimated_lost_purchases",
        "nonstandard_path_flag", "qualifies_min_volume_flag", "under_baseline_flag", "issue_candidate_flag",
    )


def issue_label(funnel: FunnelSpec = FUNNEL) -> Column:
    """``{segment}: {from} to {to} drop-off`` with readable step names."""
    return F.concat(F.col("segment_value_display"), F.lit(": "), lookup(funnel.labels, "step_from"),
                    F.lit(" to "), lookup(funnel.labels, "step_to"), F.lit(" drop-off"))


def average_pct_rank(x: str | Column, by: list[str]) -> Column:
    """Tie-averaged rank over ``by`` divided by the group size; a constant group gets 1.0.

    ``(smaller + (equal + 1) / 2) / n``. The value must not be NULL.
    """
    v = F.col(x) if isinstance(x, str) else x
    group = Window.partitionBy(*by)
    tied = Window.partitionBy(*by, v)
    n = F.count(F.lit(1)).over(group)
    equal = F.count(F.lit(1)).over(tied)
    smaller = F.rank().over(group.orderBy(v)) - 1
    return F.when(equal == n, F.lit(1.0)).otherwise((smaller + (equal + 1) / 2.0) / n)


def score_issues(metrics: DataFrame, weights: tuple[float, float] = (0.7, 0.3),
                 funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Score one week's candidates by impact (lost purchases) and severity (gap) ranks."""
    cands = (metrics.where("issue_candidate_flag")
             .withColumns({"_impact": F.coalesce("estimated_lost_purchases", F.lit(0.0)),
                           "_severity": F.coalesce("conversion_gap", F.lit(0.0))}))
    scored = cands.withColumns({
        "impact_pct": average_pct_rank("_impact", [WEEK]),
        "severity_pct": average_pct_rank("_severity", [WEEK]),
    }).withColumn("issue_score", F.lit(weights[0]) * F.col("impact_pct") + F.lit(weights[1]) * F.col("severity_pct"))
    return scored.withColumn("issue_label", issue_label(funnel)).drop("_impact", "_severity")


TOP_ISSUE_COLUMNS = [
    WEEK, "issue_rank_within_week", "issue_label", "segment_type", "segment_value_display",
    "segment_value_clean", "segment_value_raw", "segment_value", "step_from", "step_to",
    "earlier_step_sessions", "later_step_sessions", "current_step_conversion", "baseline_step_conversion",
    "conversion_gap", "lost_next_step_sessions", "estimated_lost_purchases", "issue_score",
]


def top_issues_weekly(scored: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-scoring issues per week.

    The rank is compared with a literal, which Spark plans as a per-group
    limit before the window.
    """
    order = Window.partitionBy(WEEK).orderBy(
        F.desc("issue_score"), F.desc(F.coalesce("estimated_lost_purchases", F.lit(0.0))),
        "segment_type", "segment_value", "step_from")
    ranked = scored.withColumn("issue_rank_within_week", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("issue_rank_within_week") <= n).select(*TOP_ISSUE_COLUMNS)


def funnel_reach_share(rates: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Each step's share of sessions in the latest week."""
    latest = rates.agg(F.max(WEEK).alias(WEEK))
    week = rates.join(latest, WEEK, "inner")
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step_order"), F.lit(s).alias("funnel_step"),
                               F.col(s).alias("sessions_reaching_step")) for i, s in enumerate(funnel.steps)])
    return week.select(WEEK, "n_sessions", F.inline(steps)).select(
        WEEK, "step_order", "funnel_step", "sessions_reaching_step", "n_sessions",
        positive_ratio("sessions_reaching_step", "n_sessions").alias("reach_share"))


def largest_segments(fact_sessions: DataFrame, labels: DataFrame, n: int = 8,
                     types: list[str] = SEGMENT_TYPES) -> DataFrame:
    """Biggest values of each segment dimension over all weeks, with purchase rate and label."""
    stacked = stack_segments(clean_dimensions(fact_sessions), types)
    agg = stacked.groupBy("segment_type", "segment_value").agg(
        F.sum("n_sessions").cast("bigint").alias("n_sessions"),
        F.sum("n_purchases").cast("bigint").alias("n_purchases"))
    w = Window.partitionBy("segment_type").orderBy(F.desc("n_sessions"), "segment_value")
    top = agg.withColumn("segment_rank", F.row_number().over(w)).where(F.col("segment_rank") <= n)
    lab = labels.select(F.col("channel_segment").alias("lab_value"), F.col("channel_label").alias("lab"))
    out = top.join(lab, (F.col("segment_type") == "channel_segment") & (F.col("segment_value") == F.col("lab_value")),
                   "left")
    return out.select("segment_type", "segment_rank", "segment_value",
                      F.coalesce("lab", "segment_value").alias("segment_label"), "n_sessions", "n_purchases",
                      positive_ratio("n_purchases", "n_sessions").alias("purchase_rate"))


def segment_transition_rates(metrics: DataFrame, segment_type: str = "device_category") -> DataFrame:
    """Capped transition rates per segment value over all weeks."""
    agg = (metrics.where(F.col("segment_type") == segment_type)
           .groupBy("segment_value", "step_from", "step_to")
           .agg(F.sum("earlier_step_sessions").cast("bigint").alias("earlier_step_sessions"),
                F.sum("later_step_sessions").cast("bigint").alias("later_step_sessions")))
    return agg.select(F.col("segment_value").alias(segment_type), "step_from", "step_to",
                      "earlier_step_sessions", "later_step_sessions",
                      capped_rate("later_step_sessions", "earlier_step_sessions").alias("transition_rate"))


def largest_losses(metrics: DataFrame, n: int = 10) -> DataFrame:
    """Candidates with the most estimated lost purchases across all weeks."""
    ordered = (metrics.where("issue_candidate_flag")
               .orderBy(F.desc_nulls_last("estimated_lost_purchases"), WEEK, "segment_type", "segment_value",
                        "step_from")
               .limit(n))
    w = Window.orderBy(F.desc_nulls_last("estimated_lost_purchases"), WEEK, "segment_type", "segment_value",
                       "step_from")
    # The window runs over at most n rows left by the global top-n.
    return ordered.select(F.row_number().over(w).alias("loss_rank"), WEEK, "segment_type", "segment_value",
                          "step_from", "step_to", "estimated_lost_purchases", "conversion_gap")


def channel_label_volume(sessions_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct non-null-user sessions per clean channel segment and its label."""
    clean = clean_dimensions(sessions_df.select("user_pseudo_id", "ga_session_id", "channel_segment"),
                             ["channel_segment"])
    joined = clean.join(labels.select("channel_segment", "channel_label"), "channel_segment", "left")
    valid = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    return (joined.groupBy("channel_segment", "channel_label")
            .agg(F.count_distinct(F.when(valid, F.struct("user_pseudo_id", "ga_session_id"))).alias("n_sessions")))


# Signs that a channel label is still a raw host, hash or ad server, in priority order.
NOISE_PATTERNS = [
    ("safeframe", "safeframe"), ("googlesyndication", "googlesyndication"), ("hex_run", "[0-9a-f]{24}"),
    (".com", r"\.com"), (".org", r"\.org"), (".net", r"\.net"), (".ru", r"\.ru"),
    ("appspot", "appspot"), ("doubleclick", "doubleclick"), ("2mdn", "2mdn"),
]


def noisy_label_audit(named_tables: dict[str, DataFrame]) -> DataFrame:
    """Channel display labels that still look like domains, hashes or ad hosts."""
    parts = [df.where(F.col("segment_type") == "channel_segment")
             .select(F.lit(name).alias("output_table"), "segment_value", "segment_value_display")
             for name, df in named_tables.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    low = F.lower(F.col("segment_value_display"))
    reason = F.lit(None).cast("string")
    for label, pattern in reversed(NOISE_PATTERNS):
        reason = F.when(low.rlike(pattern), F.lit(label)).otherwise(reason)
    return stacked.distinct().withColumn("reason", reason).where(F.col("reason").isNotNull())
