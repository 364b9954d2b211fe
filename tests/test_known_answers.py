"""Profiles, reports, review lists and decisions on small made-up tables with known answers."""

import datetime as dt

import pytest

from sessionflow.operators import curated, diagnostics, modeling, profiling, quality, review
from tests.events_factory import event, frame

W1, W2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
KEYS = "user_pseudo_id string, ga_session_id bigint"


def tuples(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture(scope="module")
def raw(spark):
    blank = (" \t", None, None, None)
    rows = [event("page_view", 0, params={"page_title": blank}, country=" "), event("purchase", 1, params={"value": (None, None, 2.5, None)}),
            event("page_view", 2, sid=None, country=None), event("page_view", 3, device=None, params={"campaign": (None,) * 4})]
    return frame(spark, rows).cache()


def test_raw_profiles(raw):
    found = {r.param_key: r.found for r in profiling.param_key_availability(raw).collect()}
    assert {k for k, v in found.items() if v} == {"ga_session_id", "ga_session_number", "page_title", "campaign", "value"}
    assert len(found) == len(profiling.MODELLING_KEYS) + len(profiling.REPORTING_KEYS)
    assert tuples(profiling.param_coverage(raw, ["ga_session_id", "campaign", "term"])) == [
        ("ga_session_id", 4, 3, 3, 0.75), ("campaign", 4, 1, 0, 0.0), ("term", 4, 0, 0, 0.0)]
    fields = {r.field_path: (r.null_rate, r.empty_rate) for r in profiling.segment_field_profile(raw).collect()}
    assert (fields["geo.country"], fields["device.category"], fields["geo.city"]) == ((0.25, 0.25), (0.25, 0.0), (1.0, 0.0))


def test_table_profiles(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, None), ("", None)], "x string, y int")
    assert tuples(profiling.null_profile(df)) == [("x", "string", 0.25, False), ("y", "int", 1.0, True)]
    assert tuples(profiling.value_counts(df, ["x"], 2), "value_rank") == [("x", 1, "a", 2, 3), ("x", 2, None, 1, 3)]


FACT = "week_start_date date, device_category string, geo_country string, channel_source string, channel_medium string, channel_segment string"


def test_segment_reports(spark):
    fact = spark.createDataFrame([(w, d, "NZ", "a.com", "referral", "a.com / referral", n, p) for w, d, n, p in
                                  [(W1, "phone", 10, 1), (W2, " phone ", 20, 2), (W2, None, 5, 0), (W2, "tablet", 5, 5)]], FACT + ", n_sessions bigint, n_purchases bigint")
    labels = spark.createDataFrame([("a.com / referral", "Partner")], "channel_segment string, channel_label string")
    top = {(r.segment_type, r.segment_rank): tuple(r)[2:] for r in diagnostics.largest_segments(fact, labels, 2).collect()}
    assert top["device_category", 1] == ("phone", "phone", 30, 3, 0.1)
    assert top["device_category", 2] == ("(not set)", "(not set)", 5, 0, 0.0)
    assert top["channel_segment", 1] == ("a.com / referral", "Partner", 40, 8, 0.2)
    sessions = spark.createDataFrame([("u", 1, " a.com / referral"), ("u", 1, "a.com / referral"), (None, 2, "a.com / referral"), ("v", 1, None)], KEYS + ", channel_segment string")
    assert tuples(diagnostics.channel_label_volume(sessions, labels), "channel_segment") == [("(not set)", None, 1), ("a.com / referral", "Partner", 1)]
    steps = "week_start_date date, n_sessions bigint, " + ", ".join(f"{s} bigint" for s in ("view_item", "add_to_cart", "begin_checkout", "add_shipping_info", "add_payment_info", "purchase"))
    share = diagnostics.funnel_reach_share(spark.createDataFrame([(W1, 9, 9, 9, 9, 9, 9, 9), (W2, 10, 8, 4, 2, 2, 1, 0)], steps))
    assert [r.reach_share for r in share.orderBy("step_order").collect()] == [0.8, 0.4, 0.2, 0.2, 0.1, 0.0]
    assert {r.week_start_date for r in share.collect()} == {W2}


def test_transitions_and_noisy_labels(spark):
    metrics = spark.createDataFrame([("device_category", "phone", "phone", "a", "b", 10, 5), ("device_category", "phone", "phone", "a", "b", 10, 20),
                                     ("device_category", "tv", "tv", "a", "b", 0, 1), ("channel_segment", "x", "Shop.COM", "a", "b", 1, 1),
                                     ("channel_segment", "y", "0123456789abcdef01234567", "a", "b", 1, 1), ("channel_segment", "z", "Search", "a", "b", 1, 1)],
                                    "segment_type string, segment_value string, segment_value_display string, step_from string, step_to string, earlier_step_sessions bigint, later_step_sessions bigint")
    assert tuples(diagnostics.segment_transition_rates(metrics), "device_category") == [("phone", "a", "b", 20, 25, 1.0), ("tv", "a", "b", 0, 1, None)]
    assert {tuple(r) for r in diagnostics.noisy_label_audit({"m": metrics}).collect()} == {
        ("m", "x", "Shop.COM", ".com"), ("m", "y", "0123456789abcdef01234567", "hex_run")}


def test_model_table(spark):
    items = [("A", None, None, "Cat", 10.0, 1), ("A", None, None, "Cat", 10.0, 1)]
    rows = [event("view_item", 0, items=items, source=" news "), event("view_item", 4), event("page_view", 6), event("page_view", 0, user=None)]
    events = curated.events_base(frame(spark, rows))
    sessions = curated.sessions(events)
    labels = spark.createDataFrame([("news / organic", "News")], "channel_segment string, channel_label string")
    table = modeling.model_table(sessions, curated.funnel_features(events, sessions), curated.items_session(events, sessions),
                                 curated.session_label(sessions, curated.funnel_steps(events)), labels)
    assert table.columns == modeling.MODEL_TABLE_COLUMNS
    row, = table.collect()  # a session without a user has no row
    assert (row.events_per_event_type, row.item_rows_per_distinct_item, row.has_item_activity, row.channel_label, row.y_purchase) == (1.5, 2.0, 1, "News", 0)
    audit = {r.feature: r for r in quality.feature_audit(table.drop("n_events"), modeling.NUMERIC, modeling.CATEGORICAL, modeling.FEATURE_GROUPS).collect()}
    assert len(audit) == 33 and (audit["n_events"].present, audit["n_events"].null_rate) == (False, None)
    assert (audit["geo_region"].null_rate, audit["geo_country"].null_rate, audit["geo_region"].report_group) == (1.0, 0.0, "geography")


def test_decision_audit(spark):
    summary = spark.createDataFrame([("issue", W1), ("issue", W2), ("issue", W2), ("model_evidence", W2)], "row_type string, week_start_date date")
    rates = spark.createDataFrame([(W1,), (W2,)], "week_start_date date")
    candidates = spark.createDataFrame([("a",), ("a",), ("b",)], "review_group string")
    best = spark.createDataFrame([("m",)], "model string")
    got = {(r.check_name, r.detail): r.value for r in quality.decision_audit(summary, rates, candidates, best).collect()}
    assert got == {("weeks_covered", None): "2", ("latest_week_issues", None): "2", ("final_model", None): "m", ("rows_per_type", "issue"): "3",
                   ("rows_per_type", "model_evidence"): "1", ("candidates_per_group", "a"): "2", ("candidates_per_group", "b"): "1"}
