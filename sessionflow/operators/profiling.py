"""Profiles of the raw and flattened events, over whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.columns import WHITESPACE, param_entry, utc_date, week_start

# Parameter keys the models and the reports read.
MODELLING_KEYS = ["ga_session_id", "ga_session_number", "session_engaged", "engagement_time_msec",
                  "page_location", "page_referrer", "page_title", "source", "medium", "campaign", "term",
                  "content"]
REPORTING_KEYS = ["transaction_id", "shipping_tier", "payment_type", "tax", "shipping", "coupon", "currency",
                  "value"]

# Nested context fields used as segments.
SEGMENT_PATHS = ["device.category", "device.operating_system", "device.web_info.browser", "geo.country",
                 "geo.region", "geo.city", "traffic_source.source", "traffic_source.medium",
                 "traffic_source.name"]


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: declared type, null rate and an all-null flag, in one pass."""
    cols = df.columns
    agg = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(f"_{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                              F.coalesce(F.col(f"_{i}"), F.lit(0.0)).alias("null_rate"))
                     for i, c in enumerate(cols)])
    return agg.select(F.inline(rows)).withColumn("all_null", F.col("null_rate") == 1.0)


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of the named tables with its place, type, and the table's rows and the column's nulls."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("column_position"), F.lit(kind).alias("data_type"),
                     F.col("n").alias("n_rows"), F.col(f"_{i}").alias("n_nulls")) for i, (c, kind) in enumerate(df.dtypes)]))))
    return reduce(DataFrame.unionByName, parts)


def value_counts(df: DataFrame, columns: list[str], n: int = 20) -> DataFrame:
    """Most frequent values per column with the distinct count; NULL and empty text are values."""
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string")
                                                    .alias("value")) for c in columns])))
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column_name")
    ranked = counts.select("*", F.row_number().over(w.orderBy(F.desc("n_rows"), F.asc_nulls_first("value")))
                           .alias("value_rank"), F.count(F.lit(1)).over(w).alias("n_distinct"))
    return ranked.where(F.col("value_rank") <= n).select("column_name", "value_rank", "value", "n_rows",
                                                          "n_distinct")


def event_mix(raw: DataFrame, n: int = 50) -> DataFrame:
    """Per event name: events, events with items and the share with items; the n most common."""
    agg = raw.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.coalesce(F.size("items"), F.lit(0)) > 0).alias("n_events_with_items"))
    return (agg.withColumn("share_with_items", F.col("n_events_with_items") / F.col("n_events"))
            .orderBy(F.desc("n_events"), "event_name").limit(n))


def param_key_frequency(raw: DataFrame, n: int = 200) -> DataFrame:
    """Occurrences of each parameter key, a repeated key counting each time."""
    keys = raw.select(F.explode("event_params.key").alias("param_key"))
    return (keys.groupBy("param_key").agg(F.count(F.lit(1)).alias("n_occurrences"))
            .orderBy(F.desc("n_occurrences"), F.asc_nulls_first("param_key")).limit(n))


def param_key_availability(raw: DataFrame, modelling=MODELLING_KEYS, reporting=REPORTING_KEYS) -> DataFrame:
    """Whether each expected key occurs in any event."""
    spark = raw.sparkSession
    wanted = spark.createDataFrame([(k, "modelling") for k in modelling] + [(k, "reporting") for k in reporting],
                                   "param_key string, key_group string")
    seen = raw.select(F.explode("event_params.key").alias("param_key")).distinct().withColumn("_seen", F.lit(True))
    return wanted.join(seen, "param_key", "left").select(
        "param_key", "key_group", F.coalesce("_seen", F.lit(False)).alias("found"))


def param_coverage(raw: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows, rows with the key and rows where it yields a value."""
    def entry(k):
        return param_entry(k)

    def value(k):
        v = entry(k)["value"]
        return F.coalesce(v["string_value"], v["int_value"].cast("string"), v["double_value"].cast("string"),
                          v["float_value"].cast("string"))

    agg = raw.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(entry(k).isNotNull()).alias(f"k{i}") for i, k in enumerate(keys)],
                  *[F.count_if(value(k).isNotNull()).alias(f"v{i}") for i, k in enumerate(keys)])
    rows = F.array(*[F.struct(F.lit(k).alias("param_key"), F.col("n_rows"), F.col(f"k{i}").alias("n_with_key"),
                              F.col(f"v{i}").alias("n_with_value")) for i, k in enumerate(keys)])
    return agg.select(F.inline(rows)).withColumn("value_rate", F.col("n_with_value") / F.col("n_rows"))


def segment_field_profile(raw: DataFrame, paths: list[str] = SEGMENT_PATHS) -> DataFrame:
    """Null and blank rates of nested context fields; a NULL parent makes the field missing."""
    blank = f"^{WHITESPACE}*$"
    agg = raw.agg(*[F.avg(F.col(p).isNull().cast("double")).alias(f"n{i}") for i, p in enumerate(paths)],
                  *[F.avg(F.coalesce(F.col(p).rlike(blank), F.lit(False)).cast("double")).alias(f"e{i}")
                    for i, p in enumerate(paths)])
    rows = F.array(*[F.struct(F.lit(p).alias("field_path"), F.col(f"n{i}").alias("null_rate"),
                              F.col(f"e{i}").alias("empty_rate")) for i, p in enumerate(paths)])
    return agg.select(F.inline(rows))


def approx_weekly_distinct_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC week and device (HyperLogLog++), exact event counts."""
    device = F.when(F.col("device_category").isNull() | (F.col("device_category") == ""), F.lit("(not set)")) \
        .otherwise(F.col("device_category"))
    return (events.select(week_start(utc_date("event_timestamp")).alias("week_start_date"),
                          device.alias("device_category"), "user_pseudo_id")
            .groupBy("week_start_date", "device_category")
            .agg(F.approx_count_distinct("user_pseudo_id", rsd).alias("n_users_approx"),
                 F.count(F.lit(1)).alias("n_events")))
