"""Incremental and streaming maintenance ends equal to the batch build."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sessionflow.operators import curated, evaluation
from sessionflow.sources.events import PROPENSITY_SCORES_SCHEMA, scan_scores
from sessionflow.streaming.scores import stream_scores
from sessionflow.streaming.sessions import load_shards, stream_events, touched_events
from tests.events_factory import event, frame
from tests.frames import assert_same, spark_rows


def _split_files(spark, src: str, folder: str, parts: int) -> str:
    """Write the table as several files, rows spread by a hash so late rows land in later files."""
    df = spark.read.parquet(src)
    df.repartition(parts, F.xxhash64(*df.columns)).write.mode("overwrite").parquet(folder)
    return folder


def test_stream_equals_batch(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    events = _split_files(spark, f"{src}/web_events.parquet", f"{scratch}/events", 3)
    m = stream_events(spark, events, f"{scratch}/state", keep_funnel=True, max_files_per_trigger=1)
    ev = curated.events_base(spark.read.parquet(f"{src}/web_events.parquet"))
    want_sessions = curated.sessions(ev)
    assert_same(m.sessions.current().select(*want_sessions.columns), spark_rows(want_sessions))
    want_fact = curated.fact_funnel_weekly(want_sessions, curated.funnel_steps(ev))
    assert_same(m.fact.current().select(*want_fact.columns), spark_rows(want_fact))
    # A rerun over the same files finds nothing new and keeps the table.
    again = stream_events(spark, events, f"{scratch}/state", keep_funnel=True)
    assert again.sessions.current().count() == want_sessions.count()


def test_shard_batches_in_any_order_and_reloads(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    path = f"{src}/web_events.parquet"
    scratch = tempfile.mkdtemp(prefix="shard-test-")
    dates = sorted(r[0] for r in spark.read.parquet(path).select("event_date").distinct().collect())
    batches = [dates[i::3] for i in range(3)]
    load_shards(spark, path, f"{scratch}/state", batches)
    # Loading the first batch again under a new record replaces its rows.
    m = load_shards(spark, path, f"{scratch}/state2", [batches[0], batches[1], batches[0], batches[2]])
    want = curated.sessions(curated.events_base(spark.read.parquet(path)))
    assert_same(m.sessions.current().select(*want.columns), spark_rows(want))


def test_score_stream_equals_batch(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    scratch = tempfile.mkdtemp(prefix="score-test-")
    scores = _split_files(spark, f"{src}/propensity_scores.parquet", f"{scratch}/scores", 3)
    table = stream_scores(spark, scores, f"{scratch}/state", max_files_per_trigger=1)
    want = evaluation.latest_session_scores(scan_scores(spark, f"{src}/propensity_scores.parquet"))
    assert_same(table.current().select(*want.columns), spark_rows(want))


def test_waiting_event_files_make_one_batch(spark):
    scratch = tempfile.mkdtemp(prefix="backlog-test-")
    frame(spark, [event("page_view", i, user=f"u{i % 5}") for i in range(30)]).repartition(3).write.parquet(f"{scratch}/events")
    sessions = stream_events(spark, f"{scratch}/events", f"{scratch}/state").sessions
    assert sessions.current_version() == 0 and sessions.current().count() == 5


def test_waiting_score_files_make_one_batch(spark):
    scratch = tempfile.mkdtemp(prefix="backlog-test-")
    rows = [(f"u{i % 5}", 1, "m", "v1", i / 30, dt.datetime(2024, 1, 1, 0, i)) for i in range(30)]  # made up
    spark.createDataFrame(rows, PROPENSITY_SCORES_SCHEMA).repartition(3).write.parquet(f"{scratch}/scores")
    table = stream_scores(spark, f"{scratch}/scores", f"{scratch}/state")
    assert table.current_version() == 0 and table.current().count() == 5


def test_events_of_a_load_are_taken_without_a_join(spark):
    rows = [("new", "u1", 1), ("new", None, 1), ("new", "u1", None), ("old", "u1", 1), ("old", None, 1), ("old", "u2", 1), ("older", "u2", 1)]
    log = spark.createDataFrame(rows, "load_id string, user_pseudo_id string, ga_session_id bigint")
    touched = spark.createDataFrame([("u1", 1), (None, 1)], "user_pseudo_id string, ga_session_id bigint")
    found = touched_events(log, touched, ["new"])
    assert sorted(map(tuple, found.collect()), key=str) == [("u1", 1)] * 2 + [(None, 1)] * 2
    alone = touched_events(log.where("load_id = 'new'"), touched, ["new"])
    assert alone.count() == 2 and "Join" not in alone._jdf.queryExecution().optimizedPlan().toString()
