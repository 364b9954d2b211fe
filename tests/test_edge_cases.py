"""Hand-built sessions with known answers for the pre-purchase cut-off and curated tables."""

from pyspark.sql import functions as F

from sessionflow.operators import curated
from tests.events_factory import event, frame


def _build(spark, rows):
    raw = frame(spark, rows).where(F.col("event_date").between("20231201", "20240301"))
    ev = curated.events_base(raw)
    sess = curated.sessions(ev)
    steps = curated.funnel_steps(ev)
    return ev, sess, steps


def _one(df, **keys):
    cond = None
    for k, v in keys.items():
        c = F.col(k).isNull() if v is None else F.col(k) == v
        cond = c if cond is None else cond & c
    rows = df.where(cond).collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_full_funnel(spark):
    rows = [event(n, t) for n, t in [("view_item", 0), ("add_to_cart", 10), ("begin_checkout", 25),
                                     ("add_shipping_info", 30), ("add_payment_info", 50), ("purchase", 60),
                                     ("view_item", 70)]]
    ev, sess, steps = _build(spark, rows)
    s = _one(sess, user_pseudo_id="u1")
    assert s.n_events == 5 and s.session_duration_seconds == 50.0
    feats = _one(curated.funnel_features(ev, sess), user_pseudo_id="u1")
    assert (feats.t_view_to_cart_sec, feats.t_cart_to_checkout_sec, feats.t_checkout_to_shipping_sec,
            feats.t_shipping_to_payment_sec, feats.t_payment_to_purchase_sec) == (10.0, 15.0, 5.0, 20.0, None)
    assert steps.count() == 6
    assert _one(curated.session_label(sess, steps), user_pseudo_id="u1").y_purchase == 1


def test_opens_with_purchase(spark):
    ev, sess, steps = _build(spark, [event("purchase", 0), event("view_item", 5)])
    s = _one(sess, user_pseudo_id="u1")
    assert s.n_events == 0 and s.session_duration_seconds == 0.0
    assert s.session_start_ts == s.session_end_ts
    assert steps.count() == 1


def test_tie_with_purchase_is_excluded(spark):
    ev, sess, steps = _build(spark, [event("view_item", 0), event("add_payment_info", 9), event("purchase", 9)])
    assert _one(sess, user_pseudo_id="u1").n_events == 1
    feats = _one(curated.funnel_features(ev, sess), user_pseudo_id="u1")
    assert feats.reached_add_payment_info == 0 and feats.reached_purchase == 1


def test_out_of_order_latency_is_null(spark):
    ev, sess, _ = _build(spark, [event("add_to_cart", 0), event("view_item", 5), event("add_to_cart", 9)])
    feats = _one(curated.funnel_features(ev, sess), user_pseudo_id="u1")
    assert feats.reached_view_item == 1 and feats.reached_add_to_cart == 1
    assert feats.t_view_to_cart_sec is None


def test_no_session_id_and_null_user(spark):
    rows = [event("page_view", 0, user="u2", sid=None),
            event("view_item", 0, user=None, sid=7), event("purchase", 5, user=None, sid=7),
            event("add_to_cart", 9, user=None, sid=7)]
    ev, sess, steps = _build(spark, rows)
    assert ev.count() == 4
    assert sess.where(F.col("user_pseudo_id") == "u2").count() == 0
    s = _one(sess, user_pseudo_id=None)
    assert s.n_events == 3 and s.user_session_key is None
    assert steps.where(F.col("user_pseudo_id").isNull()).count() == 3
    assert _one(curated.session_label(sess, steps), user_pseudo_id=None).y_purchase == 0
    feats = _one(curated.funnel_features(ev, sess), user_pseudo_id=None)
    assert feats.reached_view_item == 0 and feats.reached_purchase == 0
    assert curated.purchase_orders(ev).count() == 1


def test_week_boundary_uses_session_start(spark):
    ev, sess, steps = _build(spark, [event("view_item", -1), event("add_to_cart", 1)])
    s = _one(sess, user_pseudo_id="u1")
    assert str(s.week_start_date) == "2023-12-25"
    fact = curated.fact_funnel_weekly(sess, steps)
    assert {str(r.week_start_date) for r in fact.collect()} == {"2023-12-25"}


def test_late_attribute_and_channel_fallback(spark):
    rows = [event("view_item", 0, country=None, source="  "), event("purchase", 5, country="NZ", source="news")]
    _, sess, _ = _build(spark, rows)
    s = _one(sess, user_pseudo_id="u1")
    assert s.geo_country == "NZ"
    assert s.channel_segment == "news / organic"


def test_engaged_flag_slots(spark):
    rows = [event("page_view", 0, user="a", params={"session_engaged": (None, 1, None, None)}),
            event("page_view", 0, user="b", params={"session_engaged": ("1", None, None, None)}),
            event("page_view", 0, user="c", params={"session_engaged": ("yes", None, None, None)})]
    ev = curated.events_base(frame(spark, rows))
    got = {r.user_pseudo_id: r.session_engaged_flag for r in ev.collect()}
    assert got == {"a": 1, "b": 1, "c": None}


def test_items_counts(spark):
    items = [("A", None, "Brand", "Cat", 10.0, None), (None, "B", None, None, 30.0, 2),
             ("A", None, None, "Cat", None, 1)]
    rows = [event("view_item", 0, items=items), event("page_view", 5, items=[]),
            event("page_view", 6, user="u9", items=None)]
    ev, sess, _ = _build(spark, rows)
    it = curated.items_session(ev, sess)
    a = _one(it, user_pseudo_id="u1")
    assert (a.n_item_rows, a.n_distinct_item_id, a.avg_item_price, a.max_item_price, a.qty_sum) == (3, 2, 20.0,
                                                                                                     30.0, 4)
    b = _one(it, user_pseudo_id="u9")
    assert (b.n_item_rows, b.avg_item_price, b.example_brand) == (0, 0.0, None)


def test_repeated_purchases_make_orders(spark):
    def buy(t, tid):
        return event("purchase", t, ecommerce=(tid, 1.0, 1, 0.0, 0.0, 1))
    rows = [buy(1, "T1"), buy(2, "T1"), buy(3, "T2"), buy(4, None), buy(4, None), buy(5, None)]
    ev = curated.events_base(frame(spark, rows))
    got = sorted(r.event_timestamp for r in curated.purchase_orders(ev).collect())
    assert len(got) == 4
    assert [int((t - got[0]) / 1e6) for t in got] == [0, 2, 3, 4]
