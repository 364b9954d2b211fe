"""Data-quality audits over the event table, the curated tables and the reports.

Each check reduces to a small result table; none collects session-level data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.columns import SESSION_KEY, positive_ratio
from sessionflow.functions.funnel import FUNNEL, FunnelSpec

K = SESSION_KEY


def events_quality(events: DataFrame) -> DataFrame:
    """Rows, users, sessions, session-id and item coverage, purchases and shard date range."""
    pair = F.when(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull(),
                  F.concat("user_pseudo_id", F.lit("-"), F.col("ga_session_id").cast("string")))
    return events.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_pseudo_id").alias("n_users"),
        F.count_distinct(pair).alias("approx_user_session_pairs"),
        F.count_if(F.col("ga_session_id").isNotNull()).alias("n_rows_with_session_id"),
        F.count_if(F.coalesce(F.size("items"), F.lit(0)) > 0).alias("n_rows_with_items"),
        F.count_if(F.col("event_name") == "purchase").alias("n_purchase_rows"),
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"))


def leakage_validation(events: DataFrame, sessions_df: DataFrame, items: DataFrame, steps: DataFrame,
                       funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Recount pre-purchase events and item rows independently and look for post-purchase steps."""
    keyed = events.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    cut = keyed.where(F.col("event_name") == funnel.purchase).groupBy(*K).agg(
        F.min("event_timestamp").alias("cut"))
    marked = keyed.join(cut, K, "left")
    before = F.col("cut").isNull() | (F.col("event_timestamp") < F.col("cut"))
    expected = marked.groupBy(*K).agg(
        F.count_if(before).alias("exp_events"),
        F.sum(F.when(before, F.coalesce(F.size("items"), F.lit(0))).otherwise(0)).alias("exp_items"))
    s = sessions_df.select(*K, "n_events").join(expected, K, "left")
    i = items.select(*K, "n_item_rows").join(expected, K, "left")
    sess = s.agg(F.count(F.lit(1)).alias("n_session_rows_checked"),
                 F.count_if(F.col("n_events") != F.coalesce("exp_events", F.lit(0)))
                 .alias("n_session_event_count_mismatches"))
    itm = i.agg(F.count(F.lit(1)).alias("n_item_rows_checked"),
                F.count_if(F.col("n_item_rows") != F.coalesce("exp_items", F.lit(0)))
                .alias("n_item_count_mismatches"))
    post = (steps.where(F.col("funnel_step") != funnel.purchase).join(cut, K, "inner")
            .agg(F.count_if(F.col("first_step_ts") >= F.col("cut")).alias("n_post_purchase_funnel_steps")))
    out = sess.crossJoin(itm).crossJoin(post)
    return out.withColumn("passed", (F.col("n_session_event_count_mismatches") == 0)
                          & (F.col("n_item_count_mismatches") == 0)
                          & (F.col("n_post_purchase_funnel_steps") == 0))


# Grain and purpose of each curated table, for the table dictionary.
TABLE_NOTES = {
    "events_base": ("event", "Flattened events with session id, context and nested items"),
    "sessions": ("session", "Pre-purchase behaviour, attribution, date and week per session"),
    "funnel_steps": ("session, funnel step", "First time each session reached each step"),
    "session_label": ("session", "Purchase label"),
    "funnel_features": ("session", "Reach flags and step latencies before purchase"),
    "items_session": ("session", "Item counts, prices and quantities before purchase"),
    "purchase_orders": ("session, purchase key", "De-duplicated purchase orders"),
    "fact_sessions_weekly": ("week, device, country, channel", "Weekly session fact"),
    "fact_funnel_weekly": ("week, device, country, channel, step", "Weekly funnel fact"),
}


def table_dictionary(spark: SparkSession, sizes: dict[str, tuple[int, int]], notes: dict[str, tuple[str, str]] = TABLE_NOTES) -> DataFrame:
    """Known rows and columns of each table, with grain and purpose."""
    rows = [(name, *size, *notes.get(name, ("", ""))) for name, size in sizes.items()]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int, grain string, purpose string")


def duplicate_keys(df: DataFrame, keys: list, name: str) -> DataFrame:
    """Duplicate groups, rows in them and surplus rows; NULL is an ordinary key value."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.agg(F.count(F.lit(1)).alias("n_duplicate_groups"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows_in_groups")).select(
        F.lit(name).alias("table_name"), "n_duplicate_groups", "n_rows_in_groups",
        (F.col("n_rows_in_groups") - F.col("n_duplicate_groups")).alias("n_surplus_rows"))


def _key_fingerprint(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of distinct keys and two sums over their hashes. Equal key sets agree in all three; others practically never do."""
    parts = [*keys, *[F.col(k).isNull() for k in keys]]  # a hash alone skips nulls
    hashed = df.select(*keys).distinct().select(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))
    return hashed.agg(F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.sum(F.col("b").cast("decimal(38,0)")).alias("b"))


def _key_differences(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    lk = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    rk = right.select(*keys).distinct().withColumn("_r", F.lit(True))
    same = reduce(Column.__and__, (lk[k].eqNullSafe(rk[k]) for k in keys))
    return lk.join(rk, same, "full").agg(F.count("_l").alias("n_left_keys"), F.count("_r").alias("n_right_keys"),
                                         F.count_if(F.col("_r").isNull()).alias("n_missing"), F.count_if(F.col("_l").isNull()).alias("n_extra"))


def key_alignment(left: DataFrame, tables: dict[str, DataFrame], keys: list[str] = K) -> DataFrame:
    """Distinct keys of ``left`` and of each table, and the missing and extra ones. NULLs compare equal.

    Fingerprints of the keys are compared first; only tables whose keys differ are joined with ``left``.
    """
    prints = reduce(DataFrame.unionByName, [_key_fingerprint(df, keys).withColumn("i", F.lit(i)) for i, df in enumerate([left, *tables.values()])])
    found = {r.i: (r.n, r.a, r.b) for r in prints.collect()}  # one row per table
    rows = []
    for i, (name, df) in enumerate(tables.items(), 1):
        counts = (found[0][0], found[i][0], 0, 0) if found[i] == found[0] else tuple(_key_differences(left, df, keys).first())
        rows.append((name, *counts, counts[2:] == (0, 0)))
    return left.sparkSession.createDataFrame(
        rows, "table_name string, n_left_keys bigint, n_right_keys bigint, n_missing bigint, n_extra bigint, aligned boolean")


def funnel_reach_totals(features: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Sessions per step; whether totals never rise through payment; whether purchases exceed payments."""
    sums = features.agg(*[F.coalesce(F.sum(f"reached_{s}"), F.lit(0)).cast("bigint").alias(f"sessions_reached_{s}")
                          for s in funnel.steps])
    pre = [f"sessions_reached_{s}" for s in funnel.pre_purchase]
    non_inc = F.lit(True)
    for a, b in zip(pre[:-1], pre[1:]):
        non_inc = non_inc & (F.col(a) >= F.col(b))
    return sums.select("*", non_inc.alias("non_increasing_through_payment"),
                       (F.col(f"sessions_reached_{funnel.purchase}") > F.col(pre[-1]))
                       .alias("purchases_exceed_payments"))


def funnel_monotonicity(df: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Per adjacent pair of step columns: rows checked and rows where the later step is larger."""
    pairs = funnel.transitions
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.count_if(F.coalesce(F.col(b), F.lit(0)) > F.coalesce(F.col(a), F.lit(0))).alias(f"v{i}")
                   for i, (a, b) in enumerate(pairs)])
    rows = F.array(*[F.struct(F.lit(a).alias("step_from"), F.lit(b).alias("step_to"),
                              F.col("n").alias("n_rows_checked"), F.col(f"v{i}").alias("n_violations"))
                     for i, (a, b) in enumerate(pairs)])
    return agg.select(F.inline(rows)).withColumn("monotonic", F.col("n_violations") == 0)


def curated_audit(counts: dict[str, int], duplicates: DataFrame, alignment: DataFrame,
                  leakage: DataFrame, reach: DataFrame) -> DataFrame:
    """One-row report: row ``counts``, equal grain, unique keys, alignment, leakage and funnel checks."""
    dup = duplicates.agg(
        (F.sum(F.when(F.col("table_name") == "sessions", F.col("n_surplus_rows")).otherwise(0)) == 0)
        .alias("session_keys_unique"),
        (F.sum(F.when(F.col("table_name") == "purchase_orders", F.col("n_surplus_rows")).otherwise(0)) == 0)
        .alias("order_keys_unique"))
    ali = alignment.agg(F.min(F.col("aligned").cast("int")).cast("boolean").alias("all_tables_aligned"))
    out = (dup.withColumns({name: F.lit(n).cast("bigint") for name, n in counts.items()}).crossJoin(ali)
           .crossJoin(leakage.select(F.col("passed").alias("leakage_passed")))
           .crossJoin(reach.select(F.col("non_increasing_through_payment").alias("funnel_non_increasing"))))
    out = out.withColumn("same_session_grain",
                         (F.col("n_sessions") == F.col("n_session_label"))
                         & (F.col("n_sessions") == F.col("n_funnel_features"))
                         & (F.col("n_sessions") == F.col("n_items_session")))
    checks = ["same_session_grain", "session_keys_unique", "order_keys_unique", "all_tables_aligned",
              "leakage_passed", "funnel_non_increasing"]
    every = F.lit(True)
    for ch in checks:
        every = every & F.coalesce(F.col(ch), F.lit(False))
    return out.select("n_sessions", "n_session_label", "n_funnel_features", "n_items_session", "n_orders",
                      *checks, every.alias("all_checks_passed"))


def weekly_coverage(fact: DataFrame, quality: DataFrame, start: str, end: str) -> DataFrame:
    """Weeks, first and last week, totals and rate beside the requested and observed dates."""
    agg = fact.agg(F.count_distinct("week_start_date").alias("n_weeks"),
                   F.min("week_start_date").alias("first_week"), F.max("week_start_date").alias("last_week"),
                   F.sum("n_sessions").cast("bigint").alias("total_sessions"),
                   F.sum("n_purchases").cast("bigint").alias("total_purchases"))
    return agg.crossJoin(quality.select("min_event_date", "max_event_date")).select(
        "n_weeks", "first_week", "last_week", "total_sessions", "total_purchases",
        positive_ratio("total_purchases", "total_sessions").alias("overall_purchase_rate"),
        F.lit(start).alias("requested_start"), F.lit(end).alias("requested_end"),
        F.col("min_event_date").alias("observed_min_date"), F.col("max_event_date").alias("observed_max_date"))


def reconcile_facts(fact_sessions: DataFrame, fact_funnel: DataFrame, sessions_df: DataFrame,
                    label: DataFrame, steps: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Weekly fact totals beside the session-level counts they should equal."""
    f_s = fact_sessions.agg(F.sum("n_sessions").cast("bigint").alias("f_sessions"),
                            F.sum("n_purchases").cast("bigint").alias("f_buyers"))
    f_f = fact_funnel.agg(
        F.sum(F.when(F.col("funnel_step") == funnel.purchase, F.col("n_sessions_reaching_step"))).cast("bigint")
        .alias("f_purchase"),
        F.sum(F.when(F.col("funnel_step") == funnel.steps[0], F.col("n_sessions_reaching_step"))).cast("bigint")
        .alias("f_view"))
    s = sessions_df.agg(F.count(F.lit(1)).alias("s_sessions"))
    lab = label.agg(F.sum("y_purchase").cast("bigint").alias("s_buyers"))
    st = steps.where(F.col("user_pseudo_id").isNotNull()).agg(
        F.count_if(F.col("funnel_step") == funnel.purchase).alias("s_purchase"),
        F.count_if(F.col("funnel_step") == funnel.steps[0]).alias("s_view"))
    one = f_s.crossJoin(f_f).crossJoin(s).crossJoin(lab).crossJoin(st)
    rows = F.array(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(a), F.lit(0)).alias("fact_value"),
                              F.coalesce(F.col(b), F.lit(0)).alias("session_value"))
                     for n, a, b in [("sessions", "f_sessions", "s_sessions"),
                                     ("purchasing_sessions", "f_buyers", "s_buyers"),
                                     ("purchase_step", "f_purchase", "s_purchase"),
                                     ("view_step", "f_view", "s_view")]])
    return one.select(F.inline(rows)).withColumn("matches", F.col("fact_value") == F.col("session_value"))


# Name fragments that suggest a feature leaks the outcome, in reporting order.
LEAKAGE_TERMS = ["purchase", "transaction", "revenue", "order", "value", "tax", "shipping_amount"]


def feature_audit(rows: DataFrame, numeric: list[str], categorical: list[str],
                  groups: dict[str, tuple[str, str]]) -> DataFrame:
    """Per feature: presence, kind, null rate, ablation block, report group and leakage terms."""
    spark = rows.sparkSession
    feats = [(f, "numeric") for f in numeric] + [(f, "categorical") for f in categorical]
    present = [f for f, _ in feats if f in rows.columns]
    nulls = rows.agg(*[F.avg(F.col(f).isNull().cast("double")).alias(f) for f in present]) if present else None
    rates = (nulls.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("null_rate"))
                                             for f in present]))) if present else None)
    spec = spark.createDataFrame(
        [(f, f in rows.columns, kind, groups.get(f, (None, None))[0], groups.get(f, (None, None))[1])
         for f, kind in feats],
        "feature string, present boolean, kind string, ablation_block string, report_group string")
    out = spec.join(rates, "feature", "left") if rates is not None else spec.withColumn("null_rate", F.lit(None))
    name = F.lower(F.col("feature"))
    terms = F.filter(F.array(*[F.lit(t) for t in LEAKAGE_TERMS]), lambda t: F.instr(name, t) > 0)
    return out.select("feature", "present", "kind", F.col("null_rate").cast("double").alias("null_rate"),
                      "ablation_block", "report_group", F.array_join(terms, ",").alias("leakage_terms"))


def decision_audit(summary: DataFrame, rates: DataFrame, candidates: DataFrame, best: DataFrame) -> DataFrame:
    """Weeks covered, latest issue count, final model, rows per row type and candidates per group."""
    weeks = rates.agg(F.count_distinct("week_start_date").cast("string").alias("v")).select(
        F.lit("weeks_covered").alias("check_name"), F.lit(None).cast("string").alias("detail"), "v")
    issues = summary.where(F.col("row_type") == "issue")
    latest = issues.agg(F.max("week_start_date").alias("_w"))
    latest_n = issues.join(latest, issues["week_start_date"] == latest["_w"], "inner").agg(
        F.count(F.lit(1)).cast("string").alias("v")).select(
        F.lit("latest_week_issues").alias("check_name"), F.lit(None).cast("string").alias("detail"), "v")
    model = best.select(F.lit("final_model").alias("check_name"), F.lit(None).cast("string").alias("detail"),
                        F.col("model").alias("v"))
    types = summary.groupBy("row_type").agg(F.count(F.lit(1)).cast("string").alias("v")).select(
        F.lit("rows_per_type").alias("check_name"), F.col("row_type").alias("detail"), "v")
    groups = candidates.groupBy("review_group").agg(F.count(F.lit(1)).cast("string").alias("v")).select(
        F.lit("candidates_per_group").alias("check_name"), F.col("review_group").alias("detail"), "v")
    out = weeks.unionByName(latest_n).unionByName(model).unionByName(types).unionByName(groups)
    return out.withColumnRenamed("v", "value")
