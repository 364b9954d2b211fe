"""Numeric checks of the ranking, weighting, evaluation and priority formulas."""

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import diagnostics, evaluation, review


def test_tie_averaged_percentile(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", 20.0), ("a", 40.0), ("b", 7.0), ("b", 7.0),
                                ("b", 7.0)], "g string, x double")
    got = df.select("g", "x", diagnostics.average_pct_rank("x", ["g"]).alias("p")).collect()
    a = sorted((r.x, r.p) for r in got if r.g == "a")
    assert [p for _, p in a] == [0.25, 0.625, 0.625, 1.0]
    assert {r.p for r in got if r.g == "b"} == {1.0}


def test_weighted_average_skips_missing(spark):
    df = spark.createDataFrame([("w", 1, 0, 10.0, 1.0), ("w", 5, 0, None, 1.0), ("w", 2, 0, 40.0, 1.0)],
                               "week_start_date string, n_sessions bigint, n_purchases bigint, "
                               "avg_session_duration_sec double, avg_engagement_time_msec double")
    row = diagnostics.rollup_sessions(df, ["week_start_date"]).first()
    assert row.avg_session_duration_sec == pytest.approx(30.0)
    assert row.n_sessions == 8


def _preds(spark, labels, scores):
    rows = [(f"u{i}", i, "test", "m", y, s) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "user_pseudo_id string, ga_session_id bigint, data_split string, "
                                       "model string, y_purchase bigint, score double")


def test_average_precision_roc_and_brier(spark):
    preds = _preds(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert evaluation.average_precision(preds).first().pr_auc == pytest.approx(0.833333, abs=1e-6)
    assert evaluation.roc_auc(preds).first().roc_auc == pytest.approx(0.75)
    assert evaluation.brier_score(preds).first().brier_score == pytest.approx(0.158125)


def test_ties_form_one_threshold(spark):
    preds = _preds(spark, [1, 0, 1, 0], [0.5, 0.5, 0.5, 0.5])
    assert evaluation.roc_auc(preds).first().roc_auc == pytest.approx(0.5)
    assert evaluation.average_precision(preds).first().pr_auc == pytest.approx(0.5)
    curve = evaluation.pr_curve(preds).collect()
    assert len(curve) == 2


def test_ranking_cutoffs_share_and_count(spark):
    labels = [1] * 3 + [0] * 97
    scores = [1.0 - i / 1000 for i in range(100)]
    cut = {r.cutoff_label: r for r in evaluation.ranking_cutoffs(_preds(spark, labels, scores)).collect()}
    assert cut["top_1pct"].k_n == 1 and cut["top_1pct"].positives_captured_n == 1
    assert cut["top_5pct"].k_n == 5 and cut["top_5pct"].recall_at_k == pytest.approx(1.0)
    assert cut["top_250"].k_n == 100
    assert cut["top_100"].lift_at_k == pytest.approx(1.0)


def test_running_totals_match_a_window(spark):
    from pyspark.sql import Window
    from sessionflow.functions.ranking import running_totals
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000).alias("v"),
                                     F.col("id"))
    got = running_totals(df.repartition(7), ["g"], ["v", "id"], {"c": "v"})
    w = Window.partitionBy("g").orderBy("v", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("c", F.sum("v").over(w))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == 5000


def test_priority_scores_and_bands(spark):
    members = spark.createDataFrame(
        [(f"u{i}", i, "browse_intervention", None, None, "x", "y", "z") for i in range(5)],
        "user_pseudo_id string, ga_session_id bigint, review_group string, week_start_date date, "
        "purchase_likelihood_score double, device_category string, geo_country string, channel_segment string")
    members = members.withColumn("raw_purchase_model_score", F.lit(None).cast("double"))
    scores = spark.createDataFrame([(f"u{i}", i, "boosted_raw", 0.9 - i / 10) for i in range(5)],
                                   "user_pseudo_id string, ga_session_id bigint, model_name string, score double")
    groups = spark.createDataFrame([("browse_intervention", 50, "boosted_raw", "act")],
                                   "review_group string, top_n bigint, ranked_by string, action_text string")
    paths = spark.createDataFrame([], "user_pseudo_id string, ga_session_id bigint, "
                                      "last_observed_funnel_stage string, dropoff_after_stage string")
    out = review.priority_candidates(members, scores, groups, paths).orderBy("within_group_priority_rank").collect()
    assert [r.within_group_priority_score for r in out] == [1.0, 0.75, 0.5, 0.25, 0.0]
    assert [r.within_group_priority_band for r in out] == ["very_high", "high", "high", "medium", "review"]


def test_capped_loss_vector(spark):
    base = spark.createDataFrame([("w", "device_category", "desktop", 10, 1, 0.1, 303, 0, 0, 0, 0, 0)],
                                 "week_start_date string, segment_type string, segment_value string, "
                                 "n_sessions bigint, n_purchases bigint, purchase_rate double, view_item bigint, "
                                 "add_to_cart bigint, begin_checkout bigint, add_shipping_info bigint, "
                                 "add_payment_info bigint, purchase bigint")
    site = spark.createDataFrame([("w", 537, 1, 95, 0, 0, 13)],
                                 "week_start_date string, view_item bigint, add_to_cart bigint, "
                                 "begin_checkout bigint, add_shipping_info bigint, add_payment_info bigint, "
                                 "purchase bigint")
    labels = spark.createDataFrame([], "channel_segment string, channel_label string, rule string")
    m = diagnostics.segment_step_metrics(base, site, labels).where(F.col("step_from") == "view_item").first()
    assert m.lost_next_step_sessions == pytest.approx(0.564246, abs=1e-6)
    assert m.estimated_lost_purchases == pytest.approx(0.564246, abs=1e-6)
