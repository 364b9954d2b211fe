"""Stored tables: one pass for cut-offs, joins without a shuffle, names that switch, and shards that change."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sessionflow.functions.columns import SESSION_KEY
from sessionflow.operators import curated, profiling, quality
from sessionflow.plans.workload import CURATED_TABLES, Workload
from sessionflow.session import compiled_functions
from sessionflow.sources import TableStore, export_tables, preview
from sessionflow.streaming.sessions import load_shards
from tests.events_factory import T0, event, frame
from tests.frames import assert_same, spark_rows

KEYS = "user_pseudo_id string, ga_session_id bigint"


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-test-"), "store_test", 4)


def test_a_refresh_finds_cutoffs_once(spark, monkeypatch):
    calls, find = [], curated.purchase_cutoffs
    monkeypatch.setattr(curated, "purchase_cutoffs", lambda *args: calls.append(1) or find(*args))
    work = Workload(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), reuse=False)
    sizes = {r.table_name: (r.n_rows, r.n_columns) for r in work.table_dictionary.collect()}
    assert len(calls) == 1
    # Row counts come from the writes; here they are counted again.
    assert sizes == {name: (getattr(work, name).count(), len(getattr(work, name).columns)) for name in CURATED_TABLES}


@pytest.fixture
def export(spark):
    """An export of two sessions, one of them with a purchase, and one event without a session."""
    folder = tempfile.mkdtemp(prefix="export-test-")
    rows = [event("page_view", 1), event("purchase", 5), event("page_view", 9), event("page_view", 2, user="u2"), event("page_view", 3, sid=None)]
    frame(spark, rows).write.parquet(f"{folder}/web_events.parquet")
    return folder


def test_session_tables_need_no_stored_events(spark, export):
    direct, stored = (Workload(spark, export, start="20240101", end="20240131", reuse=False) for _ in range(2))
    marked = direct.session_events
    assert "events_base" not in direct.store.newest
    stored.events_base
    assert_same(marked, spark_rows(stored.session_events))
    assert sorted((r.event_timestamp, r.is_model_event) for r in marked.where("user_pseudo_id = 'u1'").collect()) == [
        (T0 + 1_000_000, True), (T0 + 5_000_000, False), (T0 + 9_000_000, False)]


def test_events_meet_few_cutoffs_without_a_shuffle(spark, store, export):
    events = store.write(curated.events_base(spark.read.parquet(f"{export}/web_events.parquet")), "events")
    cutoffs = store.write(curated.purchase_cutoffs(events), "cutoffs")
    plan = curated.mark_pre_conversion(events, cutoffs=cutoffs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_session_tables_join_without_a_shuffle(spark, store):
    rows = [(None if i % 9 == 0 else f"u{i % 50}", i) for i in range(500)]
    a = store.write(spark.createDataFrame(rows, KEYS).withColumn("a", F.lit(1)), "a", SESSION_KEY)
    b = store.write(spark.createDataFrame(rows, KEYS).withColumn("b", F.lit(2)), "b", SESSION_KEY)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)
    try:
        joined = a.join(b, SESSION_KEY).groupBy(*SESSION_KEY).agg(F.sum("b"))
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == sum(u is not None for u, _ in rows)
    finally:
        spark.conf.set(limit, before)


def test_names_switch_to_the_newest_version(spark, store):
    store.write(spark.range(3), "numbers")
    store.publish("numbers")
    old = spark.table("store_test.numbers")
    store.write(spark.range(5).withColumn("more", F.lit("x")), "numbers")
    assert spark.table("store_test.numbers").count() == 3
    store.publish("numbers")
    assert spark.table("store_test.numbers").columns == ["id", "more"]
    assert (spark.table("store_test.numbers").count(), old.count()) == (5, 3)
    assert store.write(spark.range(0), "none").count() == store.newest["none"].n_rows == 0


def test_exports_are_read_by_name(spark):
    folder = tempfile.mkdtemp(prefix="named-export-")
    for fmt, rows in (("csv", [("a\n\"b\"", 1), ("", None)]), ("json", [("é", 2)]), ("parquet", [])):
        df = spark.createDataFrame(rows, "t string, n bigint")
        export_tables({"one": df}, folder, fmt, "export_test")
        assert_same(spark.table("export_test.one"), spark_rows(df))


def test_missing_and_extra_keys(spark):
    keys = lambda *rows: spark.createDataFrame(list(rows), KEYS)
    left = keys(("a", 1), ("a", 1), (None, 1), ("b", None))
    tables = {"same": keys(("b", None), (None, 1), ("a", 1)), "missing": keys(("a", 1), (None, 1)),
              "extra": keys(("a", 1), (None, 1), ("b", None), ("c", 3)), "swapped": keys(("a", 1), ("1", None), ("b", None)), "none": keys()}
    got = {r.table_name: tuple(r)[1:] for r in quality.key_alignment(left, tables).collect()}
    assert got == {"same": (3, 3, 0, 0, True), "missing": (3, 2, 1, 0, False), "extra": (3, 4, 0, 1, False),
                   "swapped": (3, 3, 1, 1, False), "none": (3, 0, 3, 0, False)}


def test_late_rows_of_a_loaded_shard(spark):
    scratch = tempfile.mkdtemp(prefix="late-test-")
    path, state = f"{scratch}/events", f"{scratch}/state"
    day = 86_400
    first = [event("view_item", 0), event("view_item", day, user="u2"), event("purchase", day + 5, user="u2")]
    frame(spark, first).coalesce(1).write.parquet(path)
    batches = [["20240101"], ["20240102"]]
    assert load_shards(spark, path, state, batches).sessions.current().count() == 2
    version = load_shards(spark, path, state, batches).sessions.current_version()
    assert version == 2  # nothing changed, nothing loaded
    late = [event("page_view", 3, user="u3"), event("add_to_cart", 9)]
    frame(spark, late).coalesce(1).write.mode("append").parquet(path)
    got = load_shards(spark, path, state, [["20240102", "20240101"]]).sessions
    want = curated.sessions(curated.events_base(frame(spark, first + late)))
    assert_same(got.current().select(*want.columns), spark_rows(want))
    assert (got.current().count(), got.current_version()) == (3, 3)


def test_dictionary_and_preview(spark):
    df = spark.createDataFrame([(1, None, ("x",)), (2, "", (None,)), (3, None, None)], "a int, b string, c struct<d: string>")
    got = [tuple(r) for r in profiling.data_dictionary({"t": df, "none": df.limit(0).select("a")}).collect()]
    assert got == [("t", "a", 1, "int", 3, 0), ("t", "b", 2, "string", 3, 2), ("t", "c", 3, "struct<d:string>", 3, 1), ("none", "a", 1, "int", 0, 0)]
    assert [r.a for r in preview(df, 2, [F.desc("a")]).collect()] == [3, 2]
    assert preview(df, 1).count() == 1


def test_failed_audit_is_recorded(spark):
    """A table with a leak: the session counts its purchase, an item row is invented, and a step follows the purchase."""
    events = curated.events_base(frame(spark, [event("view_item", 0), event("purchase", 5), event("add_to_cart", 9)]))
    sessions, steps = curated.sessions(events), curated.funnel_steps(events)
    items = curated.items_session(events, sessions)
    good = quality.leakage_validation(events, sessions, items, steps)
    assert tuple(good.first()) == (1, 0, 1, 0, 0, True)
    late = steps.unionByName(steps.withColumns({"funnel_step": F.lit("add_to_cart"), "first_step_ts": F.col("first_step_ts") + 9_000_000}).limit(1))
    bad = quality.leakage_validation(events, sessions.withColumn("n_events", F.lit(2)), items.withColumn("n_item_rows", F.lit(1)), late)
    assert tuple(bad.first()) == (1, 1, 1, 1, 1, False)
    duplicates = quality.duplicate_keys(sessions, SESSION_KEY, "sessions").unionByName(quality.duplicate_keys(sessions, SESSION_KEY, "purchase_orders"))
    reach = quality.funnel_reach_totals(curated.funnel_features(events, sessions))
    counts = {"n_sessions": 1, "n_session_label": 1, "n_funnel_features": 1, "n_items_session": 1, "n_orders": 1}
    aligned = quality.key_alignment(sessions, {"items_session": items})
    assert quality.curated_audit(counts, duplicates, aligned, good, reach).first().all_checks_passed
    failed = quality.curated_audit(counts | {"n_items_session": 2}, duplicates, aligned, bad, reach).first()
    assert (failed.same_session_grain, failed.leakage_passed, failed.session_keys_unique, failed.all_checks_passed) == (False, False, True, False)


def test_coverage_of_weeks(spark):
    fact = spark.createDataFrame([(dt.date(2024, 1, 1), 10, 1), (dt.date(2024, 1, 15), 30, 3), (dt.date(2024, 1, 15), 0, 0)],
                                 "week_start_date date, n_sessions bigint, n_purchases bigint")
    dates = spark.createDataFrame([("20240102", "20240117")], "min_event_date string, max_event_date string")
    assert tuple(quality.weekly_coverage(fact, dates, "20240101", "20240131").first()) == (
        2, dt.date(2024, 1, 1), dt.date(2024, 1, 15), 40, 4, 0.1, "20240101", "20240131", "20240102", "20240117")


def test_wide_queries_run_as_compiled_code(spark):
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting)
    with pytest.raises(ValueError), compiled_functions(spark):
        assert spark.conf.get(setting) == "8000"
        raise ValueError
    assert spark.conf.get(setting) == before
