"""Report, evaluation and audit jobs equal their DuckDB statements."""

import os

import pytest

from sessionflow.operators import report_sql as R
from sessionflow.plans import jobs
from tests.frames import assert_same, duck

CASES = [
    ("funnel_weekly_rates", R.FUNNEL_WEEKLY_RATES_SQL), ("latest_session_scores", R.LATEST_SESSION_SCORES_SQL),
    ("events_quality", R.EVENTS_QUALITY_SQL), ("event_mix", R.EVENT_MIX_SQL),
    ("param_key_frequency", R.PARAM_KEY_FREQUENCY_SQL), ("funnel_reach_totals", R.FUNNEL_REACH_TOTALS_SQL),
    ("duplicate_keys", R.DUPLICATE_KEYS_SQL), ("reconcile_facts", R.RECONCILE_FACTS_SQL),
    ("evaluation_predictions", R.EVALUATION_PREDICTIONS_SQL), ("brier_score", R.BRIER_SCORE_SQL),
    ("average_precision", R.AVERAGE_PRECISION_SQL), ("roc_auc", R.ROC_AUC_SQL), ("pr_curve", R.PR_CURVE_SQL),
    ("ranking_cutoff_metrics", R.RANKING_CUTOFF_METRICS_SQL),
    ("model_comparison_metrics", R.MODEL_COMPARISON_METRICS_SQL),
    ("time_split", R.TIME_SPLIT_SQL), ("non_monotonic_sessions", R.NON_MONOTONIC_SESSIONS_SQL),
    ("funnel_monotonicity", R.FUNNEL_MONOTONICITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, sql):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = getattr(jobs, name)(spark, src)
    expected = duck(src, sql)
    assert list(expected.columns) == got.columns
    assert_same(got, expected)
