"""The issue chain on weekly facts with known drop-offs, from step metrics to decisions. All facts are made up."""

import datetime as dt

import pytest

from sessionflow.operators import diagnostics
from sessionflow.operators.reports import segment_weekly_trend

WEEKS = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in (0, 1, 3)]  # one week is missing
SEGMENT = "device_category string, geo_country string, channel_source string, channel_medium string, channel_segment string"


@pytest.fixture(scope="module")
def issues(spark):
    """Phones lose carts in every week and views in the last; desktops do better than the site."""
    carts = {"desktop": (400, 400, 400), "phone": (100, 50, 100)}
    views = {"desktop": (1000, 1000, 1000), "phone": (1000, 1000, 1000)}
    sessions, steps = [], []
    for device in carts:
        for i, week in enumerate(WEEKS):
            at = (week, device, "NZ", "search", "organic", "search / organic")
            checkouts = carts[device][i] if device == "desktop" else 20
            sessions.append((*at, 1000, checkouts, 60.0, 1000.0))
            for step, n in (("view_item", views[device][i]), ("add_to_cart", carts[device][i]), *[
                    (s, checkouts) for s in ("begin_checkout", "add_shipping_info", "add_payment_info", "purchase")]):
                steps.append((*at, step, n))
    fact = spark.createDataFrame(sessions, f"week_start_date date, {SEGMENT}, n_sessions bigint, n_purchases bigint, "
                                           "avg_session_duration_sec double, avg_engagement_time_msec double")
    funnel = spark.createDataFrame(steps, f"week_start_date date, {SEGMENT}, funnel_step string, n_sessions_reaching_step bigint")
    labels = spark.createDataFrame([("search / organic", "Organic search")], "channel_segment string, channel_label string")
    metrics = diagnostics.segment_step_metrics(diagnostics.segment_base_weekly(fact, funnel),
                                               diagnostics.funnel_weekly_rates(fact, funnel), labels, min_sessions=60)
    scored = diagnostics.score_issues(metrics)
    return metrics, scored, diagnostics.top_issues_weekly(scored).cache()


def test_scores_and_ranks(issues):
    _, scored, top = issues
    found = {(WEEKS.index(r.week_start_date), r.issue_rank_within_week): r for r in top.collect()}
    # In the middle week the phones' 50 carts are too few for an issue of their own.
    assert {k: r.step_from for k, r in found.items()} == {
        (0, 1): "view_item", (0, 2): "add_to_cart", (1, 1): "view_item", (2, 1): "view_item", (2, 2): "add_to_cart"}
    views = found[0, 1]
    assert (views.segment_type, views.segment_value) == ("device_category", "phone")
    assert views.issue_label == "phone: product view to cart drop-off"
    # The site turns 500 of 2000 views into carts, and 420 of 500 carts into purchases; phones 100 of 1000 views.
    assert views.conversion_gap == pytest.approx(0.15)
    assert views.lost_next_step_sessions == pytest.approx(150)
    assert views.estimated_lost_purchases == pytest.approx(150 * 420 / 500)
    # Largest loss but smaller gap: 0.7 * 1 + 0.3 * 0.5; the other way round for carts.
    assert views.issue_score == pytest.approx(0.85)
    assert found[0, 2].issue_score == pytest.approx(0.65)
    assert found[1, 1].issue_score == pytest.approx(1.0)
    assert scored.count() == 5


def test_largest_losses_cover_all_weeks(issues):
    losses = diagnostics.largest_losses(issues[0], 2).collect()
    assert [r.segment_value for r in losses] == ["phone", "phone"]


def test_growing_gap(issues):
    rows = {r.week_start_date: r for r in segment_weekly_trend(issues[0])
            .where("segment_value = 'phone' and step_from = 'view_item'").collect()}
    assert [rows[w].weeks_growing for w in WEEKS] == [0, 1, 0]
    assert rows[WEEKS[1]].gap_change == pytest.approx(0.025)
    assert rows[WEEKS[2]].previous_gap is None
