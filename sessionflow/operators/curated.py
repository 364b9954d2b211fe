"""Curated tables: raw events to sessions, funnel steps, labels, features and weekly facts.

A session is the pair (``user_pseudo_id``, ``ga_session_id``). Behavioural
features use only events strictly before the session's first purchase; the
cut-off is found by an aggregation (map-side combined, so a hot session does
not overload one task) and joined back on the session key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.columns import (
    MICROS_PER_SECOND,
    NOT_SET,
    SESSION_KEY,
    earliest,
    micros_to_ts,
    non_blank,
    param,
    utc_date,
    week_start,
)
from sessionflow.functions.funnel import FUNNEL, FunnelSpec

K = SESSION_KEY
DIMS = ["week_start_date", "device_category", "geo_country",
        "channel_source", "channel_medium", "channel_segment"]

INT_PARAMS = ["ga_session_id", "ga_session_number"]
STRING_PARAMS = ["page_location", "page_referrer", "page_title"]
CHANNEL_PARAMS = ["source", "medium", "campaign", "term", "content"]


def events_base(raw: DataFrame) -> DataFrame:
    """Flatten event parameters and nested context into one row per event.

    Each parameter is read from its own value slot of the first element with
    that key. ``session_engaged`` is the integer slot, else the string slot
    when it holds an integer literal. ``ecommerce`` and ``items`` stay nested.
    """
    engaged = F.coalesce(param("session_engaged", "int_value"),
                         param("session_engaged", "string_value").try_cast("bigint"))
    return raw.select(
        "event_date",
        "event_timestamp",
        micros_to_ts("event_timestamp").alias("event_time"),
        "event_name",
        "user_pseudo_id",
        "user_id",
        *[param(k, "int_value").alias(k) for k in INT_PARAMS],
        engaged.alias("session_engaged_flag"),
        param("engagement_time_msec", "int_value").alias("engagement_time_msec"),
        *[param(k, "string_value").alias(k) for k in STRING_PARAMS],
        F.col("event_dimensions.hostname").alias("hostname"),
        *[param(k, "string_value").alias(f"ep_{k}") for k in CHANNEL_PARAMS],
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("device_os"),
        F.col("device.web_info.browser").alias("device_browser"),
        F.col("geo.country").alias("geo_country"),
        F.col("geo.region").alias("geo_region"),
        F.col("geo.city").alias("geo_city"),
        F.col("traffic_source.source").alias("traffic_source_source"),
        F.col("traffic_source.medium").alias("traffic_source_medium"),
        F.col("traffic_source.name").alias("traffic_source_name"),
        "ecommerce",
        "items",
        "platform",
        "stream_id",
    )


def purchase_cutoffs(events: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Earliest purchase timestamp per session with a non-null user."""
    return (events
            .where(F.col("ga_session_id").isNotNull() & F.col("user_pseudo_id").isNotNull()
                   & (F.col("event_name") == F.lit(funnel.purchase)))
            .groupBy(*K)
            .agg(F.min("event_timestamp").alias("first_purchase_ts")))


# What the session tables read of an event, once it is marked.
MARKED_COLUMNS = [
    *K, "event_name", "event_timestamp", "first_purchase_ts", "is_model_event", "engagement_time_msec", "session_engaged_flag",
    "ga_session_number", "device_category", "device_os", "device_browser", "geo_country", "geo_region", "geo_city",
    "ep_source", "ep_medium", "ep_campaign", "ep_term", "traffic_source_source", "traffic_source_medium", "traffic_source_name", "items",
]


def mark_pre_conversion(events: DataFrame, funnel: FunnelSpec = FUNNEL, cutoffs: DataFrame | None = None) -> DataFrame:
    """Keep events with a session id; add ``first_purchase_ts`` and ``is_model_event``.

    An event is pre-purchase when its session has no purchase or it is
    strictly earlier than the first one. The equi-join never matches a NULL
    user, so such sessions have no cut-off. Events that are already marked
    come back as they are: a run stores them once and every session table
    reads that copy. ``cutoffs`` may be a stored copy of
    :func:`purchase_cutoffs`: while it is small, which Spark only knows of a
    stored table, the events are not shuffled.
    """
    if "is_model_event" in events.columns:
        return events
    keyed = events.where(F.col("ga_session_id").isNotNull())
    marked = keyed.join(purchase_cutoffs(events, funnel) if cutoffs is None else cutoffs, on=K, how="left")
    pre = F.col("first_purchase_ts").isNull() | (F.col("event_timestamp") < F.col("first_purchase_ts"))
    return marked.withColumn("is_model_event", pre)


# Where each context column comes from: the first source with a value in any event wins.
_CONTEXT = {
    "ga_session_number": ["ga_session_number"],
    **{c: [c] for c in ("device_category", "device_os", "device_browser", "geo_country", "geo_region", "geo_city")},
    "channel_source": ["ep_source", "traffic_source_source"],
    "channel_medium": ["ep_medium", "traffic_source_medium"],
    "channel_campaign": ["ep_campaign", "traffic_source_name"],
    "channel_term": ["ep_term"],
}
_DEFAULTED = ("device_category", "geo_country", "channel_source", "channel_medium", "channel_campaign")


def _known(column: str) -> Column:
    """The earliest value of a context column in any event of the session."""
    return F.coalesce(*map(earliest, _CONTEXT[column]), *([F.lit(NOT_SET)] if column in _DEFAULTED else []))


def sessions(events: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """One row per session: its context from all events, its behaviour from those before a purchase.

    Sessions that open with their purchase have no behaviour. One aggregation, combined before the shuffle, gives
    everything; a session's set of event names stays as small as the shop's list of them.
    """
    before = lambda c: F.when(F.col("is_model_event"), F.col(c))
    texts = {s: non_blank(s) for column, sources in _CONTEXT.items() if column.startswith("channel_") for s in sources}
    rolled = mark_pre_conversion(events, funnel).withColumns(texts).groupBy(*K).agg(
        F.min("event_timestamp").alias("opened"), F.min(before("event_timestamp")).alias("low"), F.max(before("event_timestamp")).alias("high"),
        F.count_if("is_model_event").alias("events"), F.size(F.collect_set(before("event_name"))).alias("names"),
        F.sum(before("engagement_time_msec")).alias("msec"), F.greatest(F.max(before("session_engaged_flag")), F.lit(0)).alias("engaged"),
        *[_known(c).alias(c) for c in _CONTEXT])
    start, end = F.coalesce("low", "opened"), F.coalesce("high", "opened")
    day = utc_date("opened")
    columns = {
        "user_session_key": F.concat("user_pseudo_id", F.lit("-"), F.col("ga_session_id").cast("string")),
        "ga_session_number": F.col("ga_session_number"),
        "session_start_ts": start, "session_end_ts": end,
        "session_start_time": micros_to_ts(start), "session_end_time": micros_to_ts(end),
        "session_date": day, "week_start_date": week_start(day),
        "session_duration_seconds": (end - start) / F.lit(MICROS_PER_SECOND),
        **{name: F.coalesce(value, F.lit(0)).cast("bigint") for name, value in (
            ("n_events", "events"), ("n_distinct_event_names", "names"),
            ("engagement_time_msec_sum", "msec"), ("session_engaged_flag_max", "engaged"))},
        **{c: F.col(c) for c in _CONTEXT if c not in ("ga_session_number", "channel_term")},
        "channel_segment": F.concat("channel_source", F.lit(" / "), "channel_medium"),
        "channel_term": F.col("channel_term"),
    }
    return rolled.select(*K, *[v.alias(c) for c, v in columns.items()])


def funnel_steps(events: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """First time each session reached each step, up to and including its first purchase."""
    marked = mark_pre_conversion(events, funnel).where(F.col("event_name").isin(*funnel.steps))
    counted = F.col("is_model_event") | (
        (F.col("event_name") == F.lit(funnel.purchase))
        & (F.col("event_timestamp") == F.col("first_purchase_ts")))
    first = (marked.where(counted)
             .groupBy(*K, F.col("event_name").alias("funnel_step"))
             .agg(F.min("event_timestamp").alias("first_step_ts")))
    return first.select(
        *K, "funnel_step", "first_step_ts",
        micros_to_ts("first_step_ts").alias("first_step_time"),
        utc_date("first_step_ts").alias("first_step_date"),
    )


def session_label(sessions_df: DataFrame, steps: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """``y_purchase`` 1 when the session has a purchase step row, matched on non-null keys."""
    # At most one purchase row per session, so no de-duplication is needed.
    buyers = (steps.where(F.col("funnel_step") == F.lit(funnel.purchase))
              .select(*K).withColumn("bought", F.lit(1)))
    return (sessions_df.select(*K).join(buyers, on=K, how="left")
            .select(*K, F.coalesce("bought", F.lit(0)).cast("bigint").alias("y_purchase")))


def funnel_features(events: DataFrame, sessions_df: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Per session: reach flags and seconds between first occurrences of adjacent steps."""
    marked = mark_pre_conversion(events, funnel).where(F.col("event_name").isin(*funnel.steps) & F.col("user_pseudo_id").isNotNull())
    pre = F.col("is_model_event")
    firsts = marked.groupBy(*K).agg(
        *[F.min(F.when(pre & (F.col("event_name") == F.lit(s)), F.col("event_timestamp"))).alias(f"{s}_ts")
          for s in funnel.pre_purchase],
        F.min("first_purchase_ts").alias(f"{funnel.purchase}_ts"),
    )
    joined = sessions_df.select(*K).join(firsts, on=K, how="left")
    reached = [F.col(f"{s}_ts").isNotNull().cast("bigint").alias(f"reached_{s}") for s in funnel.steps]
    latencies = []
    for (a, b), name in zip(funnel.transitions, funnel.latency_names):
        if b == funnel.purchase:
            latencies.append(F.lit(None).cast("double").alias(name))
            continue
        ta, tb = F.col(f"{a}_ts"), F.col(f"{b}_ts")
        latencies.append(F.when(tb >= ta, (tb - ta) / F.lit(MICROS_PER_SECOND)).alias(name))
    return joined.select(*K, *reached, *latencies)


def items_session(events: DataFrame, sessions_df: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Per session: counts, prices and quantities of items in pre-purchase events."""
    rows = (mark_pre_conversion(events, funnel).where("is_model_event AND user_pseudo_id IS NOT NULL")
            .select(*K, "event_timestamp", F.explode("items").alias("it")))
    it = F.col("it")
    agg = rows.groupBy(*K).agg(
        F.count(F.lit(1)).alias("n_item_rows"),
        F.count_distinct(F.coalesce(it["item_id"], it["item_name"], it["item_category"]))
        .alias("n_distinct_item_id"),
        F.count_distinct(it["item_category"]).alias("n_distinct_item_category"),
        F.avg(it["price"]).alias("avg_item_price"),
        F.max(it["price"]).alias("max_item_price"),
        F.sum(F.coalesce(it["quantity"], F.lit(1))).alias("qty_sum"),
        earliest(it["item_brand"]).alias("example_brand"),
        earliest(it["item_category"]).alias("example_category"),
    )
    return (sessions_df.select(*K).join(agg, on=K, how="left")
            .select(*K,
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ["n_item_rows", "n_distinct_item_id", "n_distinct_item_category"]],
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["avg_item_price", "max_item_price"]],
                    F.coalesce("qty_sum", F.lit(0)).cast("bigint").alias("qty_sum"),
                    "example_brand", "example_category"))


def first_purchases(events: DataFrame, also: list[str] = (), funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """The earliest purchase event per session and purchase key as the struct ``first``, with the columns ``also``.

    The key is the transaction id, or the timestamp as text when that is
    NULL. The earliest row is picked by an aggregation on a struct ordered by
    timestamp then the ecommerce fields, so repeats collapse and the choice
    is deterministic without a window over the group.
    """
    purchases = events.where(F.col("ga_session_id").isNotNull()
                             & (F.col("event_name") == F.lit(funnel.purchase)))
    key = F.coalesce(F.col("ecommerce.transaction_id"), F.col("event_timestamp").cast("string"))
    return (purchases.groupBy(*K, key.alias("purchase_key"))
            .agg(F.min(F.struct("event_timestamp", "ecommerce", *also)).alias("first")))


def purchase_orders(events: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """One row per order: the earliest purchase event per session and purchase key."""
    first = first_purchases(events, funnel=funnel)
    ts = F.col("first.event_timestamp")
    day = utc_date(ts)
    return first.select(
        *K,
        ts.alias("event_timestamp"),
        micros_to_ts(ts).alias("purchase_time"),
        day.alias("purchase_date"),
        week_start(day).alias("week_start_date"),
        *[F.col(f"first.ecommerce.{f}").alias(f) for f in
          ["transaction_id", "purchase_revenue", "total_item_quantity", "tax_value",
           "shipping_value", "unique_items"]],
    )


def fact_sessions_weekly(sessions_df: DataFrame, label: DataFrame) -> DataFrame:
    """Sessions, purchasing sessions, rate and mean duration and engagement per week and segment."""
    joined = sessions_df.join(label, on=K, how="left")
    agg = joined.groupBy(*DIMS).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.coalesce(F.sum("y_purchase"), F.lit(0)).cast("bigint").alias("n_purchases"),
        F.avg("session_duration_seconds").alias("avg_session_duration_sec"),
        F.avg("engagement_time_msec_sum").alias("avg_engagement_time_msec"),
    )
    return agg.select(*DIMS, "n_sessions", "n_purchases",
                      F.try_divide(F.col("n_purchases").cast("double"), F.col("n_sessions")).alias("purchase_rate"),
                      "avg_session_duration_sec", "avg_engagement_time_msec")


def fact_funnel_weekly(sessions_df: DataFrame, steps: DataFrame) -> DataFrame:
    """Sessions reaching each step per week and segment, in the session's week."""
    joined = sessions_df.select(*K, *DIMS).join(steps.select(*K, "funnel_step"), on=K, how="inner")
    return (joined.groupBy(*DIMS, "funnel_step")
            .agg(F.count(F.lit(1)).alias("n_sessions_reaching_step")))
