"""Keeping the session and weekly funnel tables current as events arrive.

Flattened events are appended to a log partitioned by load (a stream
micro-batch or a date shard). Each load recomputes only the sessions it
touches, from all their logged events, and merges them into the stored
tables by session key. Only loads that hold such sessions are read in full. A late purchase therefore moves its session's
cut-off, and a session's week or segment can change, exactly as in a full
rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.columns import SESSION_KEY
from sessionflow.functions.funnel import FUNNEL, FunnelSpec
from sessionflow.operators import curated
from sessionflow.sources.events import WEB_EVENTS_SCHEMA
from sessionflow.streaming.tables import VersionedTable, file_stream, null_safe_on, read_existing

K = SESSION_KEY
FACT_KEY = [*curated.DIMS, "funnel_step"]


def touched_events(log: DataFrame, touched: DataFrame, newest: list[str]) -> DataFrame:
    """All logged events of the sessions that the ``newest`` loads touch.

    Every session of these loads is touched, so their events are taken as they are. Earlier loads that hold touched
    sessions are found by their keys alone, and whole events are read only from these.
    """
    events = log.where(F.col("load_id").isin(newest) & F.col("ga_session_id").isNotNull())
    keys = log.where(~F.col("load_id").isin(newest)).select(*K, "load_id")
    holding = [r.load_id for r in keys.join(touched, null_safe_on(keys, touched, K), "left_semi").select("load_id").distinct().collect()]
    if holding:
        earlier = log.where(F.col("load_id").isin(holding))
        events = events.unionByName(earlier.join(touched, null_safe_on(earlier, touched, K), "left_semi"))
    return events.drop("load_id")


class SessionMaintainer:
    """Event log plus versioned ``sessions``, ``funnel_steps`` and ``fact_funnel_weekly`` tables."""

    def __init__(self, spark: SparkSession, root: str, funnel: FunnelSpec = FUNNEL,
                 keep_funnel: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.funnel = funnel
        self.keep_funnel = keep_funnel
        self.sessions = VersionedTable(spark, f"{self.root}/sessions", K)
        self.steps = VersionedTable(spark, f"{self.root}/funnel_steps", K)
        self.fact = VersionedTable(spark, f"{self.root}/fact_funnel_weekly", FACT_KEY)

    @property
    def log_path(self) -> str:
        return f"{self.root}/events"

    def _log(self) -> DataFrame | None:
        return read_existing(self.spark, self.log_path)

    def apply(self, raw: DataFrame, load_ids: list[str] | DataFrame, version: int) -> None:
        """Log one load (replacing earlier copies of the same loads) and update the tables."""
        flat = curated.events_base(raw)
        if isinstance(load_ids, DataFrame):
            flat = flat.join(load_ids, "event_date", "inner")
            ids = [r["load_id"] for r in load_ids.select("load_id").distinct().collect()]
        else:
            flat = flat.withColumn("load_id", F.lit(load_ids[0]))
            ids = list(load_ids)
        # Keys previously logged under these loads also change when a load is replaced.
        old = self._log()
        touched_path = f"{self.root}/touched/v={version:09d}"
        touched = flat.select(*K)
        if old is not None:
            touched = touched.unionByName(old.where(F.col("load_id").isin(ids)).select(*K))
        touched.where(F.col("ga_session_id").isNotNull()).distinct().write.mode("overwrite").parquet(touched_path)
        touched = self.spark.read.parquet(touched_path)
        (flat.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(self.log_path))
        events = touched_events(self.spark.read.parquet(self.log_path), touched, ids)
        new_sessions = curated.sessions(events, self.funnel)
        prev_sessions = self.sessions.current(before=version)
        self.sessions.merge(new_sessions, touched, version)
        if not self.keep_funnel:
            return
        new_steps = curated.funnel_steps(events, self.funnel)
        prev_steps = self.steps.current(before=version)
        self.steps.merge(new_steps, touched, version)
        added = curated.fact_funnel_weekly(new_sessions, new_steps)
        if prev_sessions is not None and prev_steps is not None:
            old_s = prev_sessions.join(touched, null_safe_on(prev_sessions, touched, K), "left_semi")
            old_f = prev_steps.join(touched, null_safe_on(prev_steps, touched, K), "left_semi")
            removed = curated.fact_funnel_weekly(old_s, old_f).withColumn(
                "n_sessions_reaching_step", -F.col("n_sessions_reaching_step"))
            delta = added.unionByName(removed)
        else:
            delta = added
        prev_fact = self.fact.current(before=version)
        parts = delta if prev_fact is None else prev_fact.unionByName(delta)
        fact = (parts.groupBy(*FACT_KEY).agg(F.sum("n_sessions_reaching_step").alias("n_sessions_reaching_step"))
                .where(F.col("n_sessions_reaching_step") != 0))
        self.fact.commit(fact, version)


def stream_events(spark: SparkSession, events_path: str, root: str, keep_funnel: bool = False,
                  max_files_per_trigger: int | None = None, funnel: FunnelSpec = FUNNEL) -> SessionMaintainer:
    """Process every event file available under ``events_path`` and stop.

    All waiting files make one micro-batch unless ``max_files_per_trigger`` limits it. Each micro-batch looks for
    its sessions in the whole event log, so a backlog taken file by file costs time with the square of its length.

    Progress lives in a checkpoint beside the tables, so a rerun or a restart
    after a stop continues where the last committed micro-batch ended.
    """
    maintainer = SessionMaintainer(spark, root, funnel, keep_funnel)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        maintainer.apply(batch, [f"b{batch_id:09d}"], batch_id)

    stream = file_stream(spark, events_path, WEB_EVENTS_SCHEMA, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{maintainer.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return maintainer


def shard_contents(events: DataFrame) -> DataFrame:
    """What each shard date holds: its number of rows and a sum of their hashes, in any order of rows."""
    rows = F.xxhash64(*events.columns).cast("decimal(38,0)")
    return events.groupBy("event_date").agg(F.count("*").alias("n_rows"), F.sum(rows).alias("digest"))


def load_shards(spark: SparkSession, events_path: str, root: str, shards: list[list[str]],
                funnel: FunnelSpec = FUNNEL) -> SessionMaintainer:
    """Load date shards batch by batch and merge affected sessions into the session table.

    Each loaded shard is recorded with what it held. It is skipped while it still holds the same, so a rerun
    after a stop resumes after the last completed batch. Once late or corrected rows change a shard, it is loaded
    again and replaces its logged rows, as does one that a stop left unrecorded.
    """
    maintainer = SessionMaintainer(spark, root, funnel)
    done_path = f"{maintainer.root}/loaded_shards"
    events = spark.read.schema(WEB_EVENTS_SCHEMA).parquet(events_path)
    asked = sorted({d for batch in shards for d in batch})
    held = {r.event_date: (r.n_rows, r.digest) for r in shard_contents(events.where(F.col("event_date").isin(*asked))).collect()}  # one row per date
    recorded = read_existing(spark, done_path)
    latest = [] if recorded is None else recorded.groupBy("event_date").agg(F.max_by(F.struct("n_rows", "digest"), "version").alias("held")).collect()
    done = {r.event_date: tuple(r.held) for r in latest}
    for batch in shards:
        dates = [d for d in dict.fromkeys(batch) if d in held and done.get(d) != held[d]]
        if not dates:
            continue
        version = (maintainer.sessions.current_version() or 0) + 1
        ids = spark.createDataFrame([(d, f"d{d}") for d in dates], "event_date string, load_id string")
        maintainer.apply(events.where(F.col("event_date").isin(*dates)), F.broadcast(ids), version)
        rows = [(d, *held[d], version) for d in dates]
        (spark.createDataFrame(rows, "event_date string, n_rows bigint, digest decimal(38,0), version bigint")
         .write.mode("append").parquet(done_path))
        done |= {d: held[d] for d in dates}
    return maintainer
