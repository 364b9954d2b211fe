"""Runnable jobs: each takes a Spark session and the folder of input tables.

The input folder holds one Parquet data set per table (``web_events``,
``propensity_scores``, ``channel_rules``, ``action_playbook``,
``review_groups``). Tables a job writes go to the shared folder named by
``spark.checkpoint.dir``. Every job returns a DataFrame; report jobs return
the stored table. Settings such as ``start`` and ``end`` (shard dates,
``yyyyMMdd``) go to :class:`Workload`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.columns import SESSION_KEY
from sessionflow.operators import channels, curated, decisions, diagnostics, evaluation, modeling, monitoring, profiling
from sessionflow.operators import quality, reports, review, significance
from sessionflow.plans.propensity import PropensityRun
from sessionflow.plans.scoring import StoredModels, append_scores
from sessionflow.plans.workload import CURATED_TABLES, Workload
from sessionflow.session import shared_dir
from sessionflow.sources.store import export_tables

K = SESSION_KEY


def _work(spark: SparkSession, source_dir: str, **kw) -> Workload:
    return Workload(spark, source_dir, **kw)


# Curated tables ------------------------------------------------------------

def events_base_flatten(spark, source_dir, start="20250801", end="20251231") -> DataFrame:
    """Flatten the event shards of a date range into the events_base table."""
    return _work(spark, source_dir, start=start, end=end, reuse=False).events_base


def build_sessions(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, reuse=False, **settings).sessions


def build_funnel_steps(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, reuse=False, **settings).funnel_steps


def build_session_label(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, reuse=False, **settings).session_label


def build_funnel_features(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, reuse=False, **settings).funnel_features


def build_items_session(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, reuse=False, **settings).items_session


def build_purchase_orders(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, reuse=False, **settings).purchase_orders


def build_fact_sessions_weekly(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, reuse=False, **settings).fact_sessions_weekly


def build_fact_funnel_weekly(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, reuse=False, **settings).fact_funnel_weekly


def curated_tables_refresh(spark, source_dir, **settings) -> DataFrame:
    """Rebuild all nine curated tables and the three audits; return the table dictionary."""
    w = _work(spark, source_dir, reuse=False, **settings)
    dictionary = w.table_dictionary
    w.events_quality
    w.curated_audit
    return dictionary


def publish_curated_tables(spark, source_dir, **settings) -> DataFrame:
    """Rebuild the nine curated tables, let the names ``database.table`` switch to them, and list their columns."""
    w = _work(spark, source_dir, reuse=False, **settings)
    for name in CURATED_TABLES:
        getattr(w, name)
    w.store.publish(*CURATED_TABLES)
    return profiling.data_dictionary({name: spark.table(f"{w.store.database}.{name}") for name in CURATED_TABLES})


# Funnel diagnostics and issues ---------------------------------------------

def funnel_weekly_rates(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).funnel_weekly_rates


def segment_step_metrics_weekly(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).segment_step_metrics_weekly


def issue_significance(spark, source_dir, **settings) -> DataFrame:
    """Whether chance explains each segment's weekly funnel gap."""
    w = _work(spark, source_dir, **settings)
    return significance.issue_significance(w.segment_step_metrics_weekly, w.funnel_weekly_rates, w.funnel)


def score_issues(spark, source_dir, **settings) -> DataFrame:
    scored = _work(spark, source_dir, **settings).scored_issues
    return scored.select("week_start_date", "segment_type", "segment_value", "step_from", "step_to",
                         "estimated_lost_purchases", "conversion_gap", "impact_pct", "severity_pct",
                         "issue_score", "issue_label")


def top_issues_weekly(spark, source_dir, n=3, **settings) -> DataFrame:
    """Raw events to the n best-scoring funnel drop-off issues per week."""
    return _work(spark, source_dir, top_n_issues=n, **settings).top_issues_weekly


def clean_dimensions(spark, source_dir, **settings) -> DataFrame:
    return channels.clean_dimensions(_work(spark, source_dir, **settings).fact_sessions_weekly)


def label_channels(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).channel_labels


def rollup_sessions(spark, source_dir, by=("week_start_date", "device_category"), **settings) -> DataFrame:
    fact = channels.clean_dimensions(_work(spark, source_dir, **settings).fact_sessions_weekly)
    return diagnostics.rollup_sessions(fact, list(by))


def pivot_funnel_steps(spark, source_dir, by=("week_start_date", "geo_country"), **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return diagnostics.pivot_funnel(channels.clean_dimensions(w.fact_funnel_weekly), list(by), w.funnel)


def funnel_reach_share(spark, source_dir, **settings) -> DataFrame:
    return diagnostics.funnel_reach_share(_work(spark, source_dir, **settings).funnel_weekly_rates)


def largest_segments(spark, source_dir, n=8, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return diagnostics.largest_segments(w.fact_sessions_weekly, w.channel_labels, n)


def device_transition_rates(spark, source_dir, **settings) -> DataFrame:
    return diagnostics.segment_transition_rates(_work(spark, source_dir, **settings).segment_step_metrics_weekly)


def largest_losses(spark, source_dir, n=10, **settings) -> DataFrame:
    return diagnostics.largest_losses(_work(spark, source_dir, **settings).segment_step_metrics_weekly, n)


def channel_label_volume(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return diagnostics.channel_label_volume(w.sessions, w.channel_labels)


def noisy_label_audit(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return diagnostics.noisy_label_audit({"segment_step_metrics_weekly": w.segment_step_metrics_weekly,
                                          "top_issues_weekly": w.top_issues_weekly})


# Scores and evaluation -----------------------------------------------------

def latest_session_scores(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).latest_scores


def evaluation_predictions(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).predictions


def average_precision(spark, source_dir, **settings) -> DataFrame:
    return evaluation.average_precision(_work(spark, source_dir, **settings).ranked_predictions)


def roc_auc(spark, source_dir, **settings) -> DataFrame:
    return evaluation.roc_auc(_work(spark, source_dir, **settings).ranked_predictions)


def brier_score(spark, source_dir, **settings) -> DataFrame:
    return evaluation.brier_score(_work(spark, source_dir, **settings).predictions)


def pr_curve(spark, source_dir, **settings) -> DataFrame:
    return evaluation.pr_curve(_work(spark, source_dir, **settings).ranked_predictions)


def model_comparison_metrics(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).model_comparison


def ranking_cutoff_metrics(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).ranking_cutoffs


def session_score_ranks(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).session_score_ranks


def approx_score_percentiles(spark, source_dir, **settings) -> DataFrame:
    return evaluation.approx_score_percentiles(_work(spark, source_dir, **settings).predictions)


def calibrate_scores(spark, source_dir, **settings) -> DataFrame:
    """Fit a sigmoid on validation-week raw boosted scores of the score log; apply it to the test week."""
    preds = _work(spark, source_dir, **settings).predictions.where(F.col("model") == "boosted_raw")
    fit = modeling.fit_sigmoid(preds.where(F.col("data_split") == "validation")
                               .select(F.col("score").alias("raw_score"), "y_purchase"))
    test = preds.where(F.col("data_split") == "test").select(*K, F.col("score").alias("raw_score"))
    return test.select(*K, "raw_score", fit.apply("raw_score").alias("calibrated_score"),
                       F.lit(fit.a).alias("a"), F.lit(fit.b).alias("b"))


# Model training ------------------------------------------------------------

def model_table(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).model_table


def time_split(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).time_split


def split_summary(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return modeling.split_summary(w.model_table, w.time_split)


def feature_preprocessing_stats(spark, source_dir, **settings) -> DataFrame:
    run = PropensityRun.shared(_work(spark, source_dir, **settings))
    return run.preprocessing.stats(spark)


def fit_logistic_baseline(spark, source_dir, **settings) -> DataFrame:
    """Fit the logistic baseline; return its coefficient for each feature and category level."""
    run = PropensityRun(_work(spark, source_dir, **settings))
    return modeling.coefficients(run.logistic, run.rows, run.preprocessing.levels)


def fit_boosted_trees(spark, source_dir, **settings) -> DataFrame:
    """Fit the boosted trees; return the number of trees kept and the held-out metrics of the raw score."""
    run = PropensityRun(_work(spark, source_dir, **settings))
    trees = run.boosted.stages[-1]
    metrics = run.held_out_metrics.where(F.col("model") == "boosted_raw")
    return metrics.withColumn("n_trees", F.lit(trees.getNumTrees))


def score_sessions(spark, source_dir, **settings) -> DataFrame:
    return PropensityRun.shared(_work(spark, source_dir, **settings)).session_scores


def propensity_model_train_evaluate(spark, source_dir, **settings) -> DataFrame:
    """Fit, calibrate, score and evaluate on the held-out weeks; persist models and tables."""
    run = PropensityRun(_work(spark, source_dir, **settings))
    PropensityRun.remember(run)
    comp = run.held_out_metrics
    run.importance
    run.saved_models
    return comp.select("data_split", "model", "n_obs", "n_positive", "prevalence", "pr_auc", "roc_auc",
                       "brier_score", "top_frac", "k_n", "precision_at_k", "recall_at_k", "lift_at_k")


def weekly_scoring_run(spark, source_dir, **settings) -> DataFrame:
    """Store the fitted models, load them again, and append the newest week's scores to the score log.

    With fewer than three weeks of sessions nothing is fitted or logged.
    """
    w = _work(spark, source_dir, **settings)
    if w.time_split.isEmpty():
        return w.raw_scores.where("false")
    models = StoredModels(spark, PropensityRun.shared(w).saved_models)
    scored = w.store.write(models.score(w.modelling_rows.where("data_split = 'test'")), "trained/week_scores")
    return append_scores(scored, f"{w.store.root}/score_log", w.raw_scores)


def grouped_feature_importance(spark, source_dir, **settings) -> DataFrame:
    return PropensityRun.shared(_work(spark, source_dir, **settings)).importance


def feature_ablation(spark, source_dir, **settings) -> DataFrame:
    return PropensityRun(_work(spark, source_dir, **settings)).ablation()


# Review lists --------------------------------------------------------------

def funnel_path_labels(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).path_labels


def non_monotonic_sessions(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return review.non_monotonic_sessions(w.model_table, w.funnel)


def review_pools(spark, source_dir, **settings) -> DataFrame:
    return review.review_pools(_work(spark, source_dir, **settings).pool_members)


def priority_candidates(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).priority_candidates


def review_group_summary(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).review_group_summary


def review_channel_mix(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return review.review_channel_mix(w.priority_candidates, w.channel_labels)


def top_review_rows(spark, source_dir, n=5, **settings) -> DataFrame:
    return review.top_review_rows(_work(spark, source_dir, **settings).priority_candidates, n)


# Decision tables -----------------------------------------------------------

def latest_top_issues(spark, source_dir, **settings) -> DataFrame:
    return decisions.latest_top_issues(_work(spark, source_dir, **settings).top_issues_weekly)


def issue_trends(spark, source_dir, **settings) -> DataFrame:
    return decisions.issue_trends(_work(spark, source_dir, **settings).top_issues_weekly)


def issue_actions(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return decisions.issue_actions(w.top_issues_weekly, w.action_playbook)


def issue_evidence(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return decisions.issue_evidence(w.top_issues_weekly, w.funnel)


def best_model(spark, source_dir, **settings) -> DataFrame:
    return decisions.best_model(_work(spark, source_dir, **settings).model_comparison)


def model_evidence(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return decisions.model_evidence(w.model_comparison, w.ranking_cutoffs)


def _latest_week(w: Workload) -> DataFrame:
    """The latest week with a top issue, which the report is about; null while there are none."""
    return w.top_issues_weekly.agg(F.max("week_start_date").alias("week_start_date"))


def _log_importance(w: Workload) -> DataFrame:
    """Feature-group importance of the freshly fitted boosted model."""
    return PropensityRun.shared(w).importance


def model_evidence_rows(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    ev = decisions.model_evidence(w.model_comparison, w.ranking_cutoffs)
    return decisions.model_evidence_rows(ev, _log_importance(w), _latest_week(w))


def review_group_rows(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return decisions.review_group_rows(w.review_group_summary, w.review_groups, _latest_week(w))


def _decision_summary(w: Workload) -> DataFrame:
    issues = w.top_issues_weekly
    part_issues = decisions.issue_rows(issues, decisions.issue_trends(issues),
                                       decisions.issue_actions(issues, w.action_playbook),
                                       decisions.issue_evidence(issues, w.funnel))
    ev = decisions.model_evidence(w.model_comparison, w.ranking_cutoffs)
    part_model = decisions.model_evidence_rows(ev, _log_importance(w), _latest_week(w))
    part_groups = decisions.review_group_rows(w.review_group_summary, w.review_groups, _latest_week(w))
    summary = decisions.weekly_decision_summary(part_issues, part_model, part_groups)
    return w.store.write(summary, "weekly_decision_summary")


def weekly_decision_summary(spark, source_dir, **settings) -> DataFrame:
    """Issue, model and review-group rows stacked into one weekly decision table."""
    return _decision_summary(_work(spark, source_dir, **settings))


def decision_audit(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    summary = _decision_summary(w)
    return quality.decision_audit(summary, w.funnel_weekly_rates, w.priority_candidates,
                                  decisions.best_model(w.model_comparison))


# Profiles and audits -------------------------------------------------------

def null_profile(spark, source_dir, **settings) -> DataFrame:
    return profiling.null_profile(_work(spark, source_dir, **settings).events_base)


def value_counts(spark, source_dir, n=20, **settings) -> DataFrame:
    return profiling.value_counts(_work(spark, source_dir, **settings).events_base, ["device_category", "geo_country"], n)


def event_mix(spark, source_dir, n=50) -> DataFrame:
    return profiling.event_mix(_work(spark, source_dir).raw_events_all, n)


def param_key_frequency(spark, source_dir, n=200) -> DataFrame:
    return profiling.param_key_frequency(_work(spark, source_dir).raw_events_all, n)


def param_key_availability(spark, source_dir, **settings) -> DataFrame:
    return profiling.param_key_availability(_work(spark, source_dir, **settings).raw_events_all)


def param_coverage(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    avail = profiling.param_key_availability(w.raw_events_all)
    found = [r["param_key"] for r in avail.where("found AND key_group = 'modelling'").collect()]
    keys = [k for k in profiling.MODELLING_KEYS if k in found]
    return profiling.param_coverage(w.raw_events_all, keys)


def segment_field_profile(spark, source_dir, **settings) -> DataFrame:
    return profiling.segment_field_profile(_work(spark, source_dir, **settings).raw_events_all)


def events_quality(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).events_quality


def leakage_validation(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).leakage_validation


def table_row_counts(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).table_dictionary


def duplicate_keys(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).duplicate_keys


def key_alignment(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).key_alignment


def funnel_reach_totals(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).funnel_reach_totals


def funnel_monotonicity(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return quality.funnel_monotonicity(w.funnel_weekly_rates, w.funnel)


def curated_audit(spark, source_dir, **settings) -> DataFrame:
    return _work(spark, source_dir, **settings).curated_audit


def weekly_coverage(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return quality.weekly_coverage(w.fact_sessions_weekly, w.events_quality, w.start, w.end)


def reconcile_facts(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return quality.reconcile_facts(w.fact_sessions_weekly, w.fact_funnel_weekly, w.sessions, w.session_label,
                                   w.funnel_steps, w.funnel)


def feature_audit(spark, source_dir, **settings) -> DataFrame:
    return quality.feature_audit(_work(spark, source_dir, **settings).model_table, modeling.NUMERIC, modeling.CATEGORICAL,
                                 modeling.FEATURE_GROUPS)


def approx_weekly_distinct_users(spark, source_dir, **settings) -> DataFrame:
    return profiling.approx_weekly_distinct_users(_work(spark, source_dir, **settings).events_base)


# Shop reports ----------------------------------------------------------------

def period_comparison(spark, source_dir, current=("20251101", "20251130"), previous=("20251002", "20251031")) -> DataFrame:
    """Sessions and purchase rate of two ranges of shard dates, each computed from its own events."""
    periods = [_work(spark, source_dir, start=start, end=end) for start, end in (current, previous)]
    return reports.period_comparison(*[reports.labelled_sessions(w.sessions, w.session_label) for w in periods])


def revenue_attribution(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return reports.revenue_attribution(w.purchase_orders, w.sessions)


def product_funnel(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return reports.product_funnel(w.events_base, w.funnel)


def order_revenue_weekly(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return reports.order_revenue_weekly(w.purchase_orders, w.sessions, w.channel_labels)


def segment_weekly_trend(spark, source_dir, **settings) -> DataFrame:
    return reports.segment_weekly_trend(_work(spark, source_dir, **settings).segment_step_metrics_weekly)


def user_retention_weekly(spark, source_dir, **settings) -> DataFrame:
    return reports.user_retention_weekly(_work(spark, source_dir, **settings).sessions)


def score_reliability_weekly(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return reports.score_reliability_weekly(w.latest_scores, reports.labelled_sessions(w.sessions, w.session_label))


def landing_page_conversion(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return reports.landing_page_conversion(w.events_base, w.session_label)


def funnel_cube_weekly(spark, source_dir, **settings) -> DataFrame:
    return reports.funnel_cube_weekly(_work(spark, source_dir, **settings).fact_funnel_weekly)


def products_bought_together(spark, source_dir, **settings) -> DataFrame:
    w = _work(spark, source_dir, **settings)
    return reports.products_bought_together(w.events_base, w.funnel)


def abandoned_carts(spark, source_dir, **settings) -> DataFrame:
    """Products and value left in carts that no order followed."""
    w = _work(spark, source_dir, **settings)
    return reports.abandoned_carts(w.store.write(reports.cart_events(w.raw_events, w.funnel), "cart_events"), w.funnel)


# Monitoring --------------------------------------------------------------------

def daily_tracking_check(spark, source_dir) -> DataFrame:
    return monitoring.daily_tracking_check(_work(spark, source_dir).raw_events_all)


def feature_drift(spark, source_dir, **settings) -> DataFrame:
    return monitoring.feature_drift(_work(spark, source_dir, **settings).modelling_rows, modeling.NUMERIC, modeling.CATEGORICAL)


def link_user_devices(spark, source_dir) -> DataFrame:
    w = _work(spark, source_dir)
    return monitoring.link_user_devices(w.raw_events_all, w.store)


# Exports -----------------------------------------------------------------------

def export_report_tables(spark, source_dir, format="csv", folder=None, **settings) -> DataFrame:
    """Export the report tables, the decision summary and the feature importances; list the report tables.

    ``folder`` defaults to ``exports`` in the shared folder; ``sources.current_exports`` finds the files.
    """
    w = _work(spark, source_dir, **settings)
    tables = {name: getattr(w, name) for name in (
        "fact_sessions_weekly", "fact_funnel_weekly", "funnel_weekly_rates", "segment_step_metrics_weekly", "top_issues_weekly")}
    tables |= {"model_comparison_metrics": w.model_comparison, "ranking_cutoff_metrics": w.ranking_cutoffs,
               "combined_priority_candidates": w.priority_candidates}
    more = {"weekly_decision_summary": _decision_summary(w), "grouped_feature_importance": _log_importance(w)}
    written = export_tables(tables | more, folder or f"{shared_dir(spark)}/exports", format)
    return written.where(F.col("table_name").isin(*tables)).select("table_name", "n_rows", "n_columns")


# Continuous and incremental maintenance ------------------------------------

def _stream_root(spark, source_dir: str, kind: str) -> str:
    import hashlib
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/streams/{kind}-{tag}"


def streaming_sessions(spark, source_dir) -> DataFrame:
    """Maintain the session table from the event file stream; returns the current table."""
    from sessionflow.streaming.sessions import stream_events
    m = stream_events(spark, f"{source_dir.rstrip('/')}/web_events.parquet",
                      _stream_root(spark, source_dir, "sessions"))
    return m.sessions.current()


def streaming_funnel_weekly(spark, source_dir) -> DataFrame:
    """Maintain the weekly funnel fact from the event file stream; returns the current table."""
    from sessionflow.streaming.sessions import stream_events
    m = stream_events(spark, f"{source_dir.rstrip('/')}/web_events.parquet",
                      _stream_root(spark, source_dir, "funnel"), keep_funnel=True)
    return m.fact.current().select(*curated.DIMS, "funnel_step", "n_sessions_reaching_step")


def incremental_session_upsert(spark, source_dir, shards_per_batch: int = 14) -> DataFrame:
    """Load the event shards in date batches (newest first) and merge sessions after each batch."""
    from sessionflow.streaming.sessions import load_shards
    path = f"{source_dir.rstrip('/')}/web_events.parquet"
    dates = [r["event_date"] for r in
             spark.read.parquet(path).select("event_date").distinct().orderBy(F.desc("event_date")).collect()]
    batches = [dates[i:i + shards_per_batch] for i in range(0, len(dates), shards_per_batch)]
    m = load_shards(spark, path, _stream_root(spark, source_dir, "shards"), batches)
    return m.sessions.current()


def streaming_score_upsert(spark, source_dir) -> DataFrame:
    """Maintain the current score per session and model from the score log stream."""
    from sessionflow.streaming.scores import stream_scores
    table = stream_scores(spark, f"{source_dir.rstrip('/')}/propensity_scores.parquet",
                          _stream_root(spark, source_dir, "scores"))
    return table.current()
