"""Shop reports on a few made-up visits, and files that come back as they were written."""

import datetime as dt
import tempfile

import pytest

from sessionflow.operators import curated, reports
from sessionflow.sources import current_exports, export_tables, import_scores, read_table
from tests.events_factory import event, frame

HOUR, WEEK = 3600, 7 * 24 * 3600


def order(code, revenue):
    return (code, revenue, 1, 0.0, 0.0, 1)


def page(url):
    return {"page_location": (url, None, None, None)}


MUG, UNNAMED = ("m1", "Mug", None, "Kitchen", 5.0, 2), (None, None, None, "Toys", None, None)


@pytest.fixture(scope="module")
def shop(spark):
    rows = [
        event("page_view", 0, sid=1, source="news", medium="email", params=page("https://shop.test/a?x=1")),
        event("view_item", 5, sid=1, source="news", medium="email", items=[MUG, UNNAMED], params=page("https://shop.test/b")),
        # Comes back directly, hours later and within the same hour as another visit, and buys twice.
        event("page_view", 5 * HOUR, sid=2, source="(direct)", medium="(none)", params=page("https://shop.test/a#top")),
        event("add_to_cart", 5 * HOUR + 1, sid=2, source="(direct)", medium="(none)", items=[MUG]),
        event("purchase", 5 * HOUR + 9, sid=2, source="(direct)", medium="(none)", items=[MUG], ecommerce=order("t1", 10.0)),
        event("purchase", 5 * HOUR + 9, sid=2, source="(direct)", medium="(none)", items=[MUG], ecommerce=order("t1", 10.0)),
        event("page_view", WEEK, sid=3, source="ads", medium="cpc"),
        event("purchase", WEEK + 60, sid=4, source="(direct)", medium="(none)", ecommerce=order("t2", None)),
        # No user: the order keeps its own channel.
        event("purchase", 60, user=None, sid=9, source="ads", medium="cpc", ecommerce=order("t3", 7.0)),
        event("page_view", 2 * WEEK, user="u2", sid=5, source="ads", medium="cpc"),
    ]
    events = curated.events_base(frame(spark, rows)).cache()
    sessions = curated.sessions(events).cache()
    label = curated.session_label(sessions, curated.funnel_steps(events)).cache()
    return events, sessions, label


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_revenue_goes_to_the_last_visit_with_a_source(shop):
    events, sessions, _ = shop
    got = by(reports.revenue_attribution(curated.purchase_orders(events), sessions), "channel_segment")
    assert {k: tuple(r)[1:] for k, r in got.items()} == {
        "(direct) / (none)": (2, 10.0, 0, 0.0), "news / email": (0, 0.0, 1, 10.0), "ads / cpc": (1, 7.0, 2, 7.0)}


def test_weekly_order_revenue(spark, shop):
    events, sessions, _ = shop
    labels = spark.createDataFrame([("ads / cpc", "Ads")], "channel_segment string, channel_label string")
    got = reports.order_revenue_weekly(curated.purchase_orders(events), sessions, labels).collect()
    assert {(r.week_start_date.day, r.channel_segment, r.channel_label, r.n_orders, r.revenue) for r in got} == {
        (1, "(direct) / (none)", None, 1, 10.0), (1, "ads / cpc", "Ads", 1, 7.0), (8, "(direct) / (none)", None, 1, 0.0)}


def test_product_funnel_counts_orders_once(shop):
    got = by(reports.product_funnel(shop[0]), "item_key")
    assert tuple(got["m1"]) == ("m1", "Mug", 1, 1, 1, 1.0, 1.0, 2, 10.0)
    assert tuple(got["Toys"]) == ("Toys", None, 1, 0, 0, 0.0, None, 0, 0.0)


def test_retention_fills_empty_weeks(shop):
    got = reports.user_retention_weekly(shop[1]).orderBy("cohort_week", "weeks_since").collect()
    assert [(r.cohort_week.day, r.weeks_since, r.cohort_users, r.active_users, r.retention_rate) for r in got] == [
        (1, 0, 1, 1, 1.0), (1, 1, 1, 1, 1.0), (1, 2, 1, 0, 0.0), (15, 0, 1, 1, 1.0)]


def test_landing_pages(shop):
    got = by(reports.landing_page_conversion(shop[0], shop[2]), "landing_page")
    assert {k: (r.n_sessions, r.n_purchases) for k, r in got.items()} == {"https://shop.test/a": (2, 1), "(not set)": (4, 1)}


def test_periods(shop):
    _, sessions, label = shop
    rows = reports.labelled_sessions(sessions, label)
    got = by(reports.period_comparison(rows.where("ga_session_id < 3"), rows.where("ga_session_id = 3")), "segment_type", "segment_value")
    assert tuple(got["all", "all"])[2:] == (2, 1, 1, 1, 0, 0.5, 0.0, 0.5)
    assert tuple(got["channel_segment", "ads / cpc"])[2:] == (0, 1, -1, 0, 0, None, 0.0, None)
    nothing = reports.period_comparison(rows.limit(0), rows.limit(0)).collect()
    assert [tuple(r) for r in nothing] == [("all", "all", 0, 0, 0, 0, 0, None, None, None)]


def test_score_bands(spark, shop):
    _, sessions, label = shop
    scores = spark.createDataFrame([("u1", 1, "m", 0.3), ("u1", 2, "m", 1.0), ("u1", 8, "m", 0.5), ("u2", 5, "m", float("nan"))],
                                   "user_pseudo_id string, ga_session_id bigint, model_name string, score double")
    got = by(reports.score_reliability_weekly(scores, reports.labelled_sessions(sessions, label)), "score_band")
    assert {k: tuple(r)[3:] for k, r in got.items()} == {3: (1, 0, 0.3, 0.0, 0.5), 9: (1, 1, 1.0, 1.0, 0.5)}


def test_cube_subsets_add_up(shop):
    events, sessions, _ = shop
    fact = curated.fact_funnel_weekly(sessions, curated.funnel_steps(events))
    cube = reports.funnel_cube_weekly(fact)
    free = ["device_category", "geo_country", "channel_segment"]
    sums = {}
    for r in cube.collect():
        key = tuple(r[c] is None for c in free)
        sums[key] = sums.get(key, 0) + r.n_sessions_reaching_step
    assert len(sums) == 8 and set(sums.values()) == {fact.groupBy().sum("n_sessions_reaching_step").first()[0]}


TEXTS = [None, "", " a ", 'say "hi", ok', "two\nlines", "cr\r\nlf", "tail\r", "back\\slash", '\\"', "Köln 日本", "nan", "\t", '"', "#x", "'"]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_exports_come_back_unchanged(spark, fmt):
    time = dt.datetime(2024, 1, 1, 2, 3, 4, 567891)
    rows = [(t, dt.date(2024, 1, 2), time, x) for t, x in zip(TEXTS, [1.5, float("inf"), float("nan"), None] * 4)]
    df = spark.createDataFrame(rows + rows[:2], "t string, d date, at timestamp, x double")
    folder = tempfile.mkdtemp(prefix="export-test-")
    export_tables({"one": df.limit(1), "none": df.limit(0)}, folder, fmt)
    got = by(export_tables({"one": df, "none": df.limit(0)}, folder, fmt), "table_name")
    assert (got["one"].n_rows, got["one"].n_columns, got["none"].n_rows, got["none"].n_columns) == (len(TEXTS) + 2, 4, 0, 4)
    latest = by(current_exports(spark, folder), "table_name")["one"]
    assert latest.path == got["one"].path
    back = read_table(spark, latest.path, fmt, df.schema, multiLine=fmt == "csv")
    key = lambda r: repr(tuple(r))
    want = [(t, d, at, x if x == 1.5 else None) for t, d, at, x in rows + rows[:2]]
    assert sorted(map(key, back.collect())) == sorted(map(key, want))


def test_bad_values_empty_only_their_field(spark):
    text = "user_pseudo_id string, ga_session_id string, model_name string, model_version string, score string, scored_at string"
    rows = [("u", "0012", "m", "", "inf", "2024-01-02 03:04:05.678901"), (None, "2", " m", None, "n/a", "2025-02-30 00:00:00"),
            ("u", "3", "m", "v", "0.25", "unknown"), ("u", "4", "m", "v", "NaN", None)]
    folder = tempfile.mkdtemp(prefix="import-test-")
    path = export_tables({"log": spark.createDataFrame(rows, text)}, folder).first().path
    got = [tuple(r) for r in import_scores(spark, path).orderBy("ga_session_id").collect()]
    assert got == [("u", "0012", "m", "", None, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)), (None, "2", " m", None, None, None),
                   ("u", "3", "m", "v", 0.25, None), ("u", "4", "m", "v", None, None)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        import_scores(spark, f"{folder}/missing")


def test_abandoned_carts(spark):
    pen, cheap = (None, "Pen", None, None, None, None), ("m1", None, None, None, 4.0, 1)
    twice = event("add_to_cart", 10, sid=1, items=[MUG, pen])
    bought = event("purchase", 50, user="u2", sid=None, ecommerce=order("t", 1.0))
    rows = [
        # The same row delivered twice counts once. One mug is taken out again, and its price has fallen.
        twice, twice, event("add_to_cart", 20, sid=1, items=[cheap]), event("remove_from_cart", 5, sid=1, items=[cheap]),
        event("remove_from_cart", 30, sid=1, items=[("gone", None, None, None, 1.0, 1)]),
        # Bought later outside any session; a cart filled after that stays.
        event("add_to_cart", 40, user="u2", sid=2, items=[MUG]), bought, event("add_to_cart", 60, user="u2", sid=3, items=[MUG]),
        event("add_to_cart", 50, user="u2", sid=4, items=[MUG]),
        # Bought in the session, before its cart was filled.
        event("purchase", 1, user="u3", sid=5, ecommerce=order("t", 1.0)), event("add_to_cart", 2, user="u3", sid=5, items=[MUG]),
        event("add_to_cart", 2, user=None, sid=6, items=[MUG]), event("add_to_cart", 2, user="u4", sid=None, items=[MUG]), event("add_to_cart", 2, user="u4", sid=7),
    ]
    got = by(reports.abandoned_carts(reports.cart_events(frame(spark, rows))), "ga_session_id", "item_key")
    assert {k: (r.item_name, r.quantity_left, r.unit_price, r.value_left, r.last_cart_time.second) for k, r in got.items()} == {
        (1, "m1"): ("Mug", 2, 4.0, 8.0, 20), (1, "Pen"): ("Pen", 1, None, None, 20), (3, "m1"): ("Mug", 2, 5.0, 10.0, 0)}
