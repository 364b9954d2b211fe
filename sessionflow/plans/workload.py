"""Lazy, shared access to the raw tables and the curated tables built from them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sessionflow.functions.funnel import FUNNEL, FunnelSpec
from sessionflow.operators import channels, curated, diagnostics, evaluation, modeling, quality, review
from sessionflow.session import shared_dir
from sessionflow.sources.events import DEFAULT_END, DEFAULT_START, WEB_EVENTS_SCHEMA, scan_events, scan_scores
from sessionflow.sources.store import StoredTable, TableStore


# Stored tables built in this process by (application, store, inputs, table name).
_BUILT: dict[tuple, StoredTable] = {}

#: Input bytes behind each bucket of the session tables, at most.
BUCKET_BYTES = 1 << 26


class Workload:
    """One run over an input folder holding ``web_events``, ``propensity_scores`` and
    the small rule tables, one Parquet data set each.

    Each curated table is built the first time it is asked for, written to
    the store (as its newest version) and read back, so every later
    stage of the run shares one stored copy instead of recomputing it.
    Tables with one or a few rows per session are bucketed by the session
    key, so they join without a shuffle.
    """

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore | None = None,
                 start: str = DEFAULT_START, end: str = DEFAULT_END, funnel: FunnelSpec = FUNNEL,
                 min_sessions: int = 100, top_n_issues: int = 3, reuse: bool = True, database: str = "sessionflow"):
        self.spark = spark
        self.min_sessions = min_sessions
        self.top_n_issues = top_n_issues
        self.source_dir = source_dir.rstrip("/")
        self.start, self.end = start, end
        self.funnel = funnel
        self.reuse = reuse
        settings = (self.source_dir, start, end, funnel.steps, min_sessions, top_n_issues)
        self.tag = hashlib.sha1(repr(settings).encode()).hexdigest()[:16]
        buckets = 1 + sum(size for _, size, _ in self.input_files) // BUCKET_BYTES
        self.store = store or TableStore(spark, f"{shared_dir(spark)}/tables/{self.tag}", database, buckets)

    @cached_property
    def input_files(self) -> list[tuple[str, int, int]]:
        """Names, sizes and modification times of the input files, read through Hadoop."""
        sc = self.spark.sparkContext
        jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
        parts = []
        for name in ("web_events", "propensity_scores", "channel_rules", "action_playbook", "review_groups"):
            path = jvm.org.apache.hadoop.fs.Path(self.source(name))
            fs = path.getFileSystem(conf)
            if not fs.exists(path):
                continue
            found = fs.listFiles(path, True)  # files in date folders too
            while found.hasNext():
                st = found.next()
                parts.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        return sorted(parts)

    def input_fingerprint(self) -> str:
        return hashlib.sha1(repr(self.input_files).encode()).hexdigest()

    def _stored(self, name: str, build: Callable[[], DataFrame], bucket_by: list[str] | None = None) -> DataFrame:
        """The stored table ``name``: reused when this application already built it from
        identical inputs and settings, otherwise built, written and recorded."""
        key = self._key(name)
        if self.reuse and key in _BUILT:
            self.store.newest[name] = _BUILT[key]
        else:
            self.store.write(build(), name, bucket_by)
            _BUILT[key] = self.store.newest[name]
        return self.store.read(name)

    def _key(self, name: str) -> tuple:
        return (self.spark.sparkContext.applicationId, self.store.root, self.input_fingerprint(), name)

    def sizes(self, names: list[str]) -> dict[str, tuple[int, int]]:
        """Rows and columns of stored tables, as counted while they were written."""
        tables = {name: getattr(self, name) for name in names}
        return {name: (self.store.newest[name].n_rows, len(df.columns)) for name, df in tables.items()}

    def source(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def read_small(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.source(name))

    @cached_property
    def raw_events(self) -> DataFrame:
        return scan_events(self.spark, self.source("web_events"), self.start, self.end)

    @cached_property
    def raw_events_all(self) -> DataFrame:
        """Every raw event row, whatever its shard date."""
        return self.spark.read.schema(WEB_EVENTS_SCHEMA).parquet(self.source("web_events"))

    @cached_property
    def raw_scores(self) -> DataFrame:
        return scan_scores(self.spark, self.source("propensity_scores"))

    @cached_property
    def channel_rules(self) -> DataFrame:
        return self.read_small("channel_rules")

    @cached_property
    def action_playbook(self) -> DataFrame:
        return self.read_small("action_playbook")

    @cached_property
    def review_groups(self) -> DataFrame:
        return self.read_small("review_groups")

    # Curated layer -------------------------------------------------------

    @cached_property
    def events_base(self) -> DataFrame:
        return self._stored("events_base", lambda: curated.events_base(self.raw_events))

    @cached_property
    def session_events(self) -> DataFrame:
        """Events with a session id, marked as before their session's first purchase or not. The session tables read this copy."""
        return self._stored("session_events", self._mark_events)

    def _mark_events(self) -> DataFrame:
        # Without a stored event table, only the columns in use are read from the export.
        stored = "events_base" in vars(self) or (self.reuse and self._key("events_base") in _BUILT)
        events = self.events_base if stored else curated.events_base(self.raw_events)
        cutoffs = self.store.write(curated.purchase_cutoffs(events, self.funnel), "purchase_cutoffs")
        return curated.mark_pre_conversion(events, self.funnel, cutoffs).select(*curated.MARKED_COLUMNS)

    @cached_property
    def sessions(self) -> DataFrame:
        return self._stored("sessions", lambda: curated.sessions(self.session_events, self.funnel), curated.K)

    @cached_property
    def funnel_steps(self) -> DataFrame:
        return self._stored("funnel_steps", lambda: curated.funnel_steps(self.session_events, self.funnel), curated.K)

    @cached_property
    def session_label(self) -> DataFrame:
        return self._stored("session_label", lambda: curated.session_label(self.sessions, self.funnel_steps, self.funnel), curated.K)

    @cached_property
    def funnel_features(self) -> DataFrame:
        return self._stored("funnel_features", lambda: curated.funnel_features(self.session_events, self.sessions, self.funnel), curated.K)

    @cached_property
    def items_session(self) -> DataFrame:
        return self._stored("items_session", lambda: curated.items_session(self.session_events, self.sessions, self.funnel), curated.K)

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self._stored("purchase_orders", lambda: curated.purchase_orders(self.events_base, self.funnel))

    @cached_property
    def fact_sessions_weekly(self) -> DataFrame:
        return self._stored("fact_sessions_weekly", lambda: curated.fact_sessions_weekly(self.sessions, self.session_label))

    @cached_property
    def fact_funnel_weekly(self) -> DataFrame:
        return self._stored("fact_funnel_weekly", lambda: curated.fact_funnel_weekly(self.sessions, self.funnel_steps))

    # Funnel diagnostics ----------------------------------------------------

    @cached_property
    def channel_labels(self) -> DataFrame:
        """Readable label of every clean channel segment of the sessions."""
        segs = channels.clean_dimensions(self.sessions.select("channel_segment"), ["channel_segment"])
        return self._stored("channel_labels", lambda: channels.label_channels(segs, self.channel_rules))

    @cached_property
    def funnel_weekly_rates(self) -> DataFrame:
        return self._stored("funnel_weekly_rates", lambda: diagnostics.funnel_weekly_rates(self.fact_sessions_weekly, self.fact_funnel_weekly, self.funnel))

    @cached_property
    def segment_step_metrics_weekly(self) -> DataFrame:
        base = diagnostics.segment_base_weekly(self.fact_sessions_weekly, self.fact_funnel_weekly,
                                               funnel=self.funnel)
        metrics = diagnostics.segment_step_metrics(base, self.funnel_weekly_rates, self.channel_labels,
                                                   min_sessions=self.min_sessions, funnel=self.funnel)
        return self._stored("segment_step_metrics_weekly", lambda: metrics)

    @cached_property
    def scored_issues(self) -> DataFrame:
        return diagnostics.score_issues(self.segment_step_metrics_weekly, funnel=self.funnel)

    @cached_property
    def top_issues_weekly(self) -> DataFrame:
        return self._stored("top_issues_weekly", lambda: diagnostics.top_issues_weekly(self.scored_issues, self.top_n_issues))

    # Scores and models -----------------------------------------------------

    @cached_property
    def model_table(self) -> DataFrame:
        rows = modeling.model_table(self.sessions, self.funnel_features, self.items_session, self.session_label,
                                    self.channel_labels)
        return self._stored("model_table", lambda: rows, curated.K)

    @cached_property
    def time_split(self) -> DataFrame:
        return self._stored("time_split", lambda: modeling.time_split(self.model_table), curated.K)

    @cached_property
    def modelling_rows(self) -> DataFrame:
        """Model table rows with their data split."""
        return self.model_table.join(self.time_split.select(*curated.K, "data_split"), curated.K, "inner")

    @cached_property
    def latest_scores(self) -> DataFrame:
        return self._stored("latest_session_scores", lambda: evaluation.latest_session_scores(self.raw_scores))

    @cached_property
    def predictions(self) -> DataFrame:
        preds = evaluation.evaluation_predictions(self.model_table, self.time_split, self.latest_scores)
        return self._stored("evaluation_predictions", lambda: preds)

    @cached_property
    def ranked_predictions(self) -> DataFrame:
        """Predictions in score order with hits so far, which every score metric reads."""
        return self._stored("ranked_predictions", lambda: evaluation.ranked_predictions(self.predictions))

    @cached_property
    def model_comparison(self) -> DataFrame:
        return self._stored("model_comparison_metrics", lambda: evaluation.model_comparison(self.ranked_predictions))

    @cached_property
    def ranking_cutoffs(self) -> DataFrame:
        return self._stored("ranking_cutoff_metrics", lambda: evaluation.ranking_cutoffs(self.ranked_predictions))

    @cached_property
    def session_score_ranks(self) -> DataFrame:
        return self._stored("session_score_ranks", lambda: evaluation.session_score_ranks(self.predictions))

    # Review lists ------------------------------------------------------------

    @cached_property
    def path_labels(self) -> DataFrame:
        return review.funnel_path_labels(self.model_table, self.funnel)

    @cached_property
    def pool_members(self) -> DataFrame:
        return review.review_pool_members(self.session_score_ranks, self.model_table)

    @cached_property
    def priority_candidates(self) -> DataFrame:
        cands = review.priority_candidates(self.pool_members, self.latest_scores, self.review_groups,
                                           self.path_labels)
        return self._stored("combined_priority_candidates", lambda: cands)

    @cached_property
    def review_group_summary(self) -> DataFrame:
        return review.review_group_summary(self.priority_candidates)

    # Audits ------------------------------------------------------------------

    @cached_property
    def events_quality(self) -> DataFrame:
        return self.store.save_record(quality.events_quality(self.events_base), "events_base_quality")

    @cached_property
    def leakage_validation(self) -> DataFrame:
        out = quality.leakage_validation(self.events_base, self.sessions, self.items_session, self.funnel_steps,
                                         self.funnel)
        return self.store.save_record(out, "pre_purchase_feature_validation")

    @cached_property
    def duplicate_keys(self) -> DataFrame:
        from pyspark.sql import functions as F
        orders_key = F.coalesce(F.col("transaction_id"), F.col("event_timestamp").cast("string"))
        return (quality.duplicate_keys(self.sessions, curated.K, "sessions")
                .unionByName(quality.duplicate_keys(self.purchase_orders, [*curated.K, orders_key],
                                                    "purchase_orders")))

    @cached_property
    def key_alignment(self) -> DataFrame:
        return quality.key_alignment(self.sessions, {name: getattr(self, name) for name in ("session_label", "funnel_features", "items_session")})

    @cached_property
    def funnel_reach_totals(self) -> DataFrame:
        return quality.funnel_reach_totals(self.funnel_features, self.funnel)

    @cached_property
    def curated_audit(self) -> DataFrame:
        sizes = self.sizes(["sessions", "session_label", "funnel_features", "items_session", "purchase_orders"])
        counts = dict(zip(["n_sessions", "n_session_label", "n_funnel_features", "n_items_session", "n_orders"], [n for n, _ in sizes.values()]))
        out = quality.curated_audit(counts, self.duplicate_keys, self.key_alignment, self.leakage_validation,
                                    self.funnel_reach_totals)
        return self.store.save_record(out, "gold_tables_sanity")

    @cached_property
    def table_dictionary(self) -> DataFrame:
        """Rows, columns, grain and purpose of the nine curated tables."""
        return self.store.save_record(quality.table_dictionary(self.spark, self.sizes(CURATED_TABLES)), "table_dictionary")


CURATED_TABLES = ["events_base", "sessions", "funnel_steps", "session_label", "funnel_features",
                  "items_session", "purchase_orders", "fact_sessions_weekly", "fact_funnel_weekly"]
