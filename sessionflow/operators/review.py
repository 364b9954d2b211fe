"""Review lists: funnel path labels, monotonic paths, review pools and prioritised candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.columns import SESSION_KEY, clean_label, lookup
from sessionflow.functions.funnel import FUNNEL, FunnelSpec

K = SESSION_KEY
BEFORE_FIRST = "before_view_item"

# Display order of the review groups in reports.
GROUP_ORDER = {"browse_intervention": 1, "cart_intervention": 2, "late_recovery": 3}


def _flag(step: str):
    return F.coalesce(F.col(f"reached_{step}"), F.lit(0)) == 1


def funnel_path_labels(rows: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Furthest pre-purchase stage reached and where the session dropped off."""
    stage = F.lit(BEFORE_FIRST)
    for s in funnel.pre_purchase:
        stage = F.when(_flag(s), F.lit(s)).otherwise(stage)
    dropoff = (F.when(F.col("y_purchase") == 1, F.lit("purchased"))
               .when(stage == BEFORE_FIRST, F.lit(BEFORE_FIRST))
               .otherwise(F.concat(F.lit("after_"), stage)))
    return rows.select(*K, stage.alias("last_observed_funnel_stage"), dropoff.alias("dropoff_after_stage"))


def non_monotonic_mask(funnel: FunnelSpec = FUNNEL):
    """True when a pre-purchase step was reached without the step before it."""
    steps = funnel.pre_purchase
    bad = F.lit(False)
    for a, b in zip(steps[:-1], steps[1:]):
        bad = bad | (_flag(b) & ~_flag(a))
    return bad


def non_monotonic_sessions(rows: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    return rows.select(*K, F.when(non_monotonic_mask(funnel), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
                       .alias("is_monotonic_funnel_path"))


def review_pool_members(ranks: DataFrame, rows: DataFrame) -> DataFrame:
    """Test-week, non-buying, monotonic sessions with their (disjoint) review group."""
    joined = ranks.join(rows.drop("y_purchase"), K, "inner")
    eligible = joined.where((F.col("data_split") == "test") & (F.col("y_purchase") == 0)
                            & ~non_monotonic_mask())
    group = (F.when(_flag("begin_checkout"), F.lit("late_recovery"))
             .when(_flag("add_to_cart"), F.lit("cart_intervention"))
             .when(_flag("view_item"), F.lit("browse_intervention")))
    return eligible.withColumn("review_group", group).where(F.col("review_group").isNotNull())


def review_pools(members: DataFrame) -> DataFrame:
    """Size of each of the three pools, zero when empty."""
    spark = members.sparkSession
    groups = spark.createDataFrame([(g,) for g in GROUP_ORDER], "review_group string")
    counts = members.groupBy("review_group").agg(F.count(F.lit(1)).alias("pool_size"))
    return groups.join(counts, "review_group", "left").select(
        "review_group", F.coalesce("pool_size", F.lit(0)).cast("bigint").alias("pool_size"))


CANDIDATE_COLUMNS = [
    "review_group", "within_group_priority_rank", *K, "week_start_date", "candidate_ranking_score",
    "purchase_likelihood_score", "raw_purchase_model_score", "within_group_priority_score",
    "within_group_priority_band", "priority_rule", "suggested_action", "device_category", "geo_country",
    "channel_segment", "last_observed_funnel_stage", "dropoff_after_stage",
]


def priority_band(score, bands=(0.8, 0.5, 0.2)):
    return (F.when(score >= bands[0], "very_high").when(score >= bands[1], "high")
            .when(score >= bands[2], "medium").otherwise("review"))


def priority_candidates(members: DataFrame, current_scores: DataFrame, groups: DataFrame,
                        paths: DataFrame, bands=(0.8, 0.5, 0.2)) -> DataFrame:
    """Top sessions of each pool by the group's own ranking model, with priority and band.

    The per-group limit compares a row number with the group's ``top_n``;
    the groups table has a few rows and is broadcast.
    """
    settings = groups.select("review_group", "top_n", "ranked_by", "action_text")
    with_model = members.join(settings, "review_group", "inner")
    scores = current_scores.where(F.col("score").isNotNull()).select(
        *K, F.col("model_name").alias("ranked_by"), F.col("score").alias("candidate_ranking_score"))
    scored = with_model.join(scores, [*K, "ranked_by"], "inner")
    order = Window.partitionBy("review_group").orderBy(F.desc("candidate_ranking_score"), *K)
    # A literal bound lets Spark keep only that many rows per group in each
    # task before the shuffle; the group's own top_n then applies.
    largest = groups.agg(F.max("top_n")).first()[0] or 0
    kept = (scored.withColumn("within_group_priority_rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("within_group_priority_rank") <= F.lit(int(largest)))
            .where(F.col("within_group_priority_rank") <= F.col("top_n")))
    m = F.count(F.lit(1)).over(Window.partitionBy("review_group"))
    prio = F.when(m == 1, F.lit(1.0)).otherwise(
        F.lit(1.0) - (F.col("within_group_priority_rank") - 1).cast("double") / (m - 1).cast("double"))
    out = kept.withColumn("within_group_priority_score", prio).join(paths, K, "left")
    return out.select(
        "review_group", "within_group_priority_rank", *K, "week_start_date", "candidate_ranking_score",
        "purchase_likelihood_score", "raw_purchase_model_score", "within_group_priority_score",
        priority_band(F.col("within_group_priority_score"), bands).alias("within_group_priority_band"),
        F.concat(F.lit("top_"), F.col("top_n").cast("string"), F.lit("_"), F.col("review_group"), F.lit("_by_"),
                 F.col("ranked_by")).alias("priority_rule"),
        F.col("action_text").alias("suggested_action"), "device_category", "geo_country", "channel_segment",
        "last_observed_funnel_stage", "dropoff_after_stage")


def review_group_summary(candidates: DataFrame) -> DataFrame:
    """Per group: candidates, likelihood mean, median and maximum, mean priority and ranking score."""
    agg = candidates.groupBy("review_group").agg(
        F.count_distinct(*K).alias("n_candidates"),
        F.avg("purchase_likelihood_score").alias("avg_likelihood"),
        F.median("purchase_likelihood_score").alias("median_likelihood"),
        F.max("purchase_likelihood_score").alias("max_likelihood"),
        F.avg("within_group_priority_score").alias("avg_priority_score"),
        F.avg("candidate_ranking_score").alias("avg_ranking_score"))
    return agg.withColumn("display_order", lookup(GROUP_ORDER, "review_group", 99).cast("int"))


def review_channel_mix(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Candidates and mean likelihood per group and readable channel."""
    lab = labels.select(F.col("channel_segment").alias("_seg"), "channel_label")
    joined = candidates.withColumn("_seg", clean_label("channel_segment")).join(lab, "_seg", "left")
    return joined.groupBy("review_group", "channel_label").agg(
        F.count_distinct(*K).alias("n_candidates"), F.avg("purchase_likelihood_score").alias("avg_likelihood"))


def top_review_rows(candidates: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` candidates of each group."""
    return candidates.where(F.col("within_group_priority_rank") <= n).select(
        "review_group", "within_group_priority_rank", *K, "candidate_ranking_score", "purchase_likelihood_score",
        "within_group_priority_score", "within_group_priority_band", "dropoff_after_stage")
