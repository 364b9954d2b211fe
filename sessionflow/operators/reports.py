"""Shop reports over sessions, orders and scores: periods, revenue, products, retention, landing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.columns import (
    NOT_SET, SESSION_KEY, capped_rate, clean_label, earliest, micros_to_ts, positive_ratio, strip_ws)
from sessionflow.functions.funnel import FUNNEL, FunnelSpec
from sessionflow.operators.channels import clean_dimensions
from sessionflow.operators.curated import events_base, first_purchases
from sessionflow.operators.diagnostics import SEGMENT_TYPES, WEEK, stack_segments

K = SESSION_KEY
USER = K[0]
DIRECT_SOURCES = ("(direct)", NOT_SET)
_HOUR = 3_600_000_000  # microseconds


def labelled_sessions(sessions: DataFrame, label: DataFrame) -> DataFrame:
    """Sessions with ``y_purchase``; sessions without a user are never labelled as buyers."""
    return sessions.join(label.select(*K, "y_purchase"), K, "left").withColumn("y_purchase", F.coalesce("y_purchase", F.lit(0)))


def period_comparison(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Sessions and purchase rate of two sets of labelled sessions, overall and per segment.

    Without any session, the overall row remains with zero counts and missing rates.
    """
    def counted(df: DataFrame, now: int) -> DataFrame:
        rows = clean_dimensions(df.select(*SEGMENT_TYPES, "y_purchase")).withColumn("all", F.lit("all"))
        return stack_segments(rows, ["all", *SEGMENT_TYPES]).select(
            "segment_type", "segment_value", F.lit(now).alias("now"), F.lit(1).alias("n"), "y_purchase")

    overall = current.sparkSession.range(1).select(F.lit("all").alias("segment_type"), F.lit("all").alias("segment_value"),
                                                   F.lit(1).alias("now"), F.lit(0).alias("n"), F.lit(0).alias("y_purchase"))
    rows = counted(current, 1).unionByName(counted(previous, 0)).unionByName(overall)
    total = lambda c, now: F.sum(F.when(F.col("now") == now, F.col(c)).otherwise(0)).cast("bigint")
    sums = rows.groupBy("segment_type", "segment_value").agg(
        total("n", 1).alias("current_sessions"), total("n", 0).alias("previous_sessions"),
        total("y_purchase", 1).alias("current_purchases"), total("y_purchase", 0).alias("previous_purchases"))
    rates = [positive_ratio(f"{p}_purchases", f"{p}_sessions") for p in ("current", "previous")]
    return sums.select("segment_type", "segment_value", "current_sessions", "previous_sessions",
                       (F.col("current_sessions") - F.col("previous_sessions")).alias("sessions_change"),
                       "current_purchases", "previous_purchases", rates[0].alias("current_purchase_rate"),
                       rates[1].alias("previous_purchase_rate"), (rates[0] - rates[1]).alias("purchase_rate_change"))


def _orders_with_channel(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders with the cleaned channel of their own session; missing users compare as equal."""
    own = sessions.select(*[F.col(k).alias(f"_{k}") for k in K], clean_label("channel_segment").alias("own_channel"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in K]
    return orders.join(own, same, "left").select(*K, "event_timestamp", WEEK, "own_channel",
                                                 F.coalesce("purchase_revenue", F.lit(0.0)).alias("revenue"))


def order_revenue_weekly(orders: DataFrame, sessions: DataFrame, labels: DataFrame) -> DataFrame:
    """Orders and their revenue per purchase week and channel of the buying session."""
    sums = (_orders_with_channel(orders, sessions).groupBy(WEEK, F.col("own_channel").alias("channel_segment"))
            .agg(F.count("*").alias("n_orders"), F.sum("revenue").alias("revenue")))
    return sums.join(labels.select("channel_segment", "channel_label"), "channel_segment", "left").select(
        WEEK, "channel_segment", "channel_label", "n_orders", "revenue")


def revenue_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Revenue per channel of the buying session, beside the channel that last brought the buyer in.

    The last visit with a non-direct source at or before the order counts, else the buying session.
    It is searched within the order's hour first and among the best visits of earlier hours next, so a
    very active visitor is spread over tasks by hour and one task sees a row per hour, not per visit.
    """
    hour = F.floor(F.col("event_timestamp") / _HOUR).alias("hour")
    visit = F.struct("session_start_ts", "ga_session_id", clean_label("channel_segment").alias("channel"))
    visits = (sessions.where(F.col(USER).isNotNull() & ~F.lower(strip_ws("channel_source")).isin(*DIRECT_SOURCES))
              .select(USER, F.col("session_start_ts").alias("event_timestamp"), visit.alias("visit")))
    bought = _orders_with_channel(orders, sessions).select(USER, "event_timestamp", "own_channel", "revenue")
    timeline = bought.unionByName(visits, allowMissingColumns=True).select("*", hour)
    # Rows of the same time are peers in the default frame, so a visit that starts with the order counts.
    within = Window.partitionBy(USER, "hour").orderBy("event_timestamp")
    seen = timeline.withColumn("visit", F.max("visit").over(within)).where(F.col("revenue").isNotNull())
    before = Window.partitionBy(USER).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (timeline.where(F.col(USER).isNotNull()).groupBy(USER, "hour").agg(F.max("visit").alias("visit"))
             .select(USER, "hour", F.max("visit").over(before).alias("earlier")))
    credited = F.coalesce("visit.channel", "earlier.channel", "own_channel")
    sides = F.array(*[F.struct(c.alias("channel_segment"), F.lit(own).alias("own")) for c, own in ((F.col("own_channel"), True), (credited, False))])
    rows = seen.join(hours, [USER, "hour"], "left").select("revenue", F.inline(sides))
    part = lambda own, value: F.sum(F.when(F.col("own") == own, value).otherwise(F.lit(0)))
    return rows.groupBy("channel_segment").agg(
        part(True, F.lit(1)).cast("bigint").alias("own_orders"), part(True, F.col("revenue")).alias("own_revenue"),
        part(False, F.lit(1)).cast("bigint").alias("credited_orders"), part(False, F.col("revenue")).alias("credited_revenue"))


def product_funnel(events: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Per product: sessions that viewed, added and bought it, units sold and revenue.

    A product is known by its id, else its name, else its category. Sales count each order once.
    """
    stages = {"view_item": "sessions_viewed", "add_to_cart": "sessions_added", funnel.purchase: "sessions_bought"}
    key = F.coalesce("it.item_id", "it.item_name", "it.item_category").alias("item_key")
    held = (events.where(F.col("ga_session_id").isNotNull() & F.col("event_name").isin(*stages))
            .select(*K, "event_name", F.explode("items").alias("it"))
            .select(*K, "event_name", key, F.col("it.item_name").alias("item_name")).where("item_key is not null"))
    per_session = held.groupBy("item_key", *K).agg(
        F.max("item_name").alias("item_name"),
        *[F.max((F.col("event_name") == stage).cast("int")).alias(c) for stage, c in stages.items()])
    reach = per_session.groupBy("item_key").agg(F.max("item_name").alias("item_name"),
                                                *[F.sum(c).cast("bigint").alias(c) for c in stages.values()])
    units = F.coalesce("it.quantity", F.lit(1))
    sold = (first_purchases(events, ["items"], funnel).select(F.explode("first.items").alias("it")).groupBy(key)
            .agg(F.sum(units).alias("units_sold"), F.sum(F.coalesce("it.price", F.lit(0.0)) * units).alias("item_revenue")))
    return reach.join(sold, "item_key", "left").select(
        "item_key", "item_name", *stages.values(),
        capped_rate("sessions_added", "sessions_viewed").alias("view_to_cart_rate"),
        capped_rate("sessions_bought", "sessions_added").alias("cart_to_purchase_rate"),
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("item_revenue", F.lit(0.0)).alias("item_revenue"))


def segment_weekly_trend(metrics: DataFrame) -> DataFrame:
    """Each segment's conversion gap beside the week before, and for how many weeks it has been growing.

    A missing week or gap ends a run. Windows hold one row per week.
    """
    weeks = Window.partitionBy("segment_type", "segment_value", "step_from", "step_to").orderBy(WEEK)
    previous = F.when(F.lag(WEEK).over(weeks) == F.date_sub(WEEK, 7), F.lag("conversion_gap").over(weeks))
    change = F.col("conversion_gap") - F.col("previous_gap")
    rows = (metrics.withColumn("previous_gap", previous)
            .withColumn("gap_change", F.when(F.abs(change) <= 1e-9, F.lit(0.0)).otherwise(change))
            .withColumn("_grows", F.coalesce(F.col("gap_change") > 0, F.lit(False))))
    stopped = F.max(F.when(~F.col("_grows"), F.col(WEEK))).over(weeks)
    return rows.withColumn("weeks_growing", (F.date_diff(WEEK, stopped) / 7).cast("bigint")).select(
        WEEK, "segment_type", "segment_value", "segment_value_display", "step_from", "step_to", "conversion_gap",
        "previous_gap", "gap_change", "weeks_growing", "issue_candidate_flag")


def user_retention_weekly(sessions: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many return in each week up to the latest."""
    users = (sessions.where(F.col(USER).isNotNull()).groupBy(USER)
             .agg(F.min(WEEK).alias("cohort_week"), F.collect_set(WEEK).alias("weeks")))  # at most one entry a week
    since = lambda day: (F.date_diff(day, F.col("cohort_week")) / 7).cast("int")
    active = (users.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", since(F.col("week")).alias("weeks_since")).agg(F.count("*").alias("active_users")))
    sizes = active.where("weeks_since = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    latest = active.agg(F.max(F.expr("date_add(cohort_week, weeks_since * 7)")).alias("latest"))
    grid = sizes.join(latest).select("cohort_week", "cohort_users", F.explode(F.sequence(F.lit(0), since(F.col("latest")))).alias("weeks_since"))
    n = F.coalesce("active_users", F.lit(0))
    return grid.join(active, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_users", n.alias("active_users"), (n / F.col("cohort_users")).alias("retention_rate"))


def _band(score: Column) -> Column:
    """Tenths from 0 to 9, compared with the same decimal bounds that people read."""
    return sum(((score >= F.lit(b / 10)).cast("int") for b in range(1, 10)), F.lit(0))


def score_reliability_weekly(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Mean score against purchase rate in ten score bands per week and model, and each band's share."""
    rows = (scores.where(F.col("score").isNotNull() & ~F.isnan("score")).select(*K, "model_name", "score")
            .join(labelled.select(*K, WEEK, "y_purchase"), K))
    bands = rows.groupBy(WEEK, "model_name", _band(F.col("score")).alias("score_band")).agg(
        F.count("*").alias("n_sessions"), F.sum("y_purchase").cast("bigint").alias("n_purchases"), F.avg("score").alias("avg_score"))
    return bands.select("*", (F.col("n_purchases") / F.col("n_sessions")).alias("purchase_rate"),
                        (F.col("n_sessions") / F.sum("n_sessions").over(Window.partitionBy(WEEK, "model_name"))).alias("session_share"))


def landing_page_conversion(events: DataFrame, label: DataFrame) -> DataFrame:
    """Sessions and purchase rate per first page, without query strings and fragments."""
    page = F.substring_index(F.substring_index("page_location", "?", 1), "#", 1)
    landed = (events.where(F.col("ga_session_id").isNotNull()).groupBy(*K)
              .agg(F.coalesce(earliest(page), F.lit(NOT_SET)).alias("landing_page")))
    sums = labelled_sessions(landed, label).groupBy("landing_page").agg(
        F.count("*").alias("n_sessions"), F.sum("y_purchase").cast("bigint").alias("n_purchases"))
    return sums.withColumn("purchase_rate", F.col("n_purchases") / F.col("n_sessions"))


def funnel_cube_weekly(fact_funnel: DataFrame) -> DataFrame:
    """Weekly step counts for every subset of device, country and channel; null means all values."""
    fixed, free = [WEEK, "funnel_step"], SEGMENT_TYPES
    subsets = [[*fixed, *[c for i, c in enumerate(free) if chosen >> i & 1]] for chosen in range(1 << len(free))]
    return (clean_dimensions(fact_funnel).groupingSets([[F.col(c) for c in s] for s in subsets], *fixed, *free)
            .agg(F.sum("n_sessions_reaching_step").cast("bigint").alias("n_sessions_reaching_step"))
            .select(WEEK, *free, "funnel_step", "n_sessions_reaching_step"))


def products_bought_together(events: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance (``lift``).

    Products are known as in :func:`product_funnel`. A re-sent purchase, a repeated item and its quantity change nothing.
    """
    key = lambda i: F.coalesce(i["item_id"], i["item_name"], i["item_category"])
    products = F.array_sort(F.array_distinct(F.array_compact(F.transform("first.items", key))))
    orders = first_purchases(events, ["items"], funnel).select(products.alias("products")).where(F.size("products") > 0)
    n_orders = orders.agg(F.count("*").alias("n_orders"))  # one row
    single = orders.select(F.explode("products").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    # Each product with those after it: a pair appears in one direction only.
    later = orders.select(F.posexplode("products").alias("place", "item_a"), "products")
    pairs = (later.select("item_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together")))
    counted = (pairs.join(single.select(F.col("item").alias("item_a"), F.col("n").alias("orders_a")), "item_a")
               .join(single.select(F.col("item").alias("item_b"), F.col("n").alias("orders_b")), "item_b").crossJoin(F.broadcast(n_orders)))
    together = F.col("orders_together")
    return counted.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", (together / F.col("orders_a")).alias("share_of_a"),
                          (together / F.col("orders_b")).alias("share_of_b"), (together * F.col("n_orders") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


CART_CHANGES = ("add_to_cart", "remove_from_cart")


def cart_events(raw: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Raw events that change carts or buy them, flattened. Rows that repeat in every field count once."""
    rows = raw.where(F.col("event_name").isin(*CART_CHANGES, funnel.purchase)).distinct()
    return events_base(rows).select(*K, "event_name", "event_timestamp", "items")


def abandoned_carts(events: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Products and value left in the carts of sessions whose user bought nothing from then on.

    ``events`` is a stored result of :func:`cart_events`. Products are known as in :func:`product_funnel`. The price
    is the latest one seen when the product was added. A purchase without a session still counts for its user.
    """
    at = F.col("event_timestamp")
    when = lambda name: F.when(F.col("event_name") == name, at)
    bought = events.where((F.col("event_name") == funnel.purchase) & F.col(USER).isNotNull()).groupBy(USER).agg(F.max(at).alias("last_purchase"))
    own = events.where(F.col(USER).isNotNull() & F.col("ga_session_id").isNotNull())
    carts = own.groupBy(*K).agg(F.min(when("add_to_cart")).alias("first_add"), F.max(when("add_to_cart")).alias("last_add"),
                                F.count(when(funnel.purchase)).alias("purchases"))
    left = (carts.where("first_add is not null and purchases = 0").join(bought, USER, "left")
            .where("last_purchase is null or last_purchase < first_add").select(*K, micros_to_ts("last_add").alias("last_cart_time")))
    sign = F.when(F.col("event_name") == "add_to_cart", 1).otherwise(-1)
    priced = F.when((F.col("event_name") == "add_to_cart") & F.col("it.price").isNotNull(), F.struct(at, F.col("it.price").alias("price")))
    items = (own.where(F.col("event_name").isin(*CART_CHANGES)).select(*K, "event_name", "event_timestamp", F.explode("items").alias("it"))
             .withColumn("item_key", F.coalesce("it.item_id", "it.item_name", "it.item_category")).where("item_key is not null")
             .groupBy(*K, "item_key").agg(F.max("it.item_name").alias("item_name"), F.sum(sign * F.coalesce("it.quantity", F.lit(1))).alias("quantity_left"),
                                          F.max(priced)["price"].alias("unit_price")))
    return items.where("quantity_left > 0").join(left, K).select(
        *K, "item_key", "item_name", "quantity_left", "unit_price", (F.col("quantity_left") * F.col("unit_price")).alias("value_left"), "last_cart_time")
