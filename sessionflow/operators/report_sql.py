"""DuckDB statements stating what several report, evaluation and audit jobs return.

They build on the curated-table statements in :mod:`curated_sql` and are run
by the tests next to the Spark jobs.
"""

from sessionflow.operators.curated_sql import CURATED_CTES

_STEPS = ["view_item", "add_to_cart", "begin_checkout", "add_shipping_info", "add_payment_info", "purchase"]
_PAIRS = list(zip(_STEPS[:-1], _STEPS[1:]))


def _with(extra: str, select: str) -> str:
    return f"WITH {CURATED_CTES},\n{extra}\n{select}"


FUNNEL_WEEKLY_RATES_SQL = _with(
    """
site AS (
  SELECT week_start_date, sum(n_sessions) AS n_sessions, sum(n_purchases) AS n_purchases,
         sum(avg_session_duration_sec * n_sessions)
           / sum(CASE WHEN avg_session_duration_sec IS NOT NULL THEN n_sessions END) AS avg_session_duration_sec,
         sum(avg_engagement_time_msec * n_sessions)
           / sum(CASE WHEN avg_engagement_time_msec IS NOT NULL THEN n_sessions END) AS avg_engagement_time_msec
  FROM fact_sessions_weekly GROUP BY week_start_date
),
steps AS (
  SELECT week_start_date, """ + ", ".join(
        f"CAST(coalesce(sum(n_sessions_reaching_step) FILTER (WHERE funnel_step = '{s}'), 0) AS BIGINT) AS {s}"
        for s in _STEPS) + """
  FROM fact_funnel_weekly GROUP BY week_start_date
),
w AS (
  SELECT s.week_start_date, CAST(s.n_sessions AS BIGINT) AS n_sessions, CAST(s.n_purchases AS BIGINT) AS n_purchases,
         CASE WHEN s.n_sessions > 0 THEN s.n_purchases / s.n_sessions END AS purchase_rate,
         s.avg_session_duration_sec, s.avg_engagement_time_msec, """ + ", ".join(
        f"CAST(coalesce(t.{st}, 0) AS BIGINT) AS {st}" for st in _STEPS) + """
  FROM site s LEFT JOIN steps t ON s.week_start_date = t.week_start_date
)""",
    "SELECT week_start_date, n_sessions, n_purchases, purchase_rate, avg_session_duration_sec, "
    "avg_engagement_time_msec, " + ", ".join(_STEPS) + ", "
    "CASE WHEN n_sessions > 0 THEN view_item / n_sessions END AS pct_sessions_reaching_view_item, "
    + ", ".join(f"CASE WHEN {a} > 0 THEN least({b} / {a}, 1.0) END AS {a}_to_{b}_rate" for a, b in _PAIRS) + ", "
    + ", ".join(f"{b} > {a} AS {a}_to_{b}_nonstandard_flag" for a, b in _PAIRS) + ", "
    "CASE WHEN n_sessions > 0 THEN n_purchases / n_sessions END AS overall_purchase_rate, "
    "(" + " OR ".join(f"{b} > {a}" for a, b in _PAIRS) + ") AS any_nonstandard_step_flag FROM w")

LATEST_SESSION_SCORES_SQL = """
SELECT user_pseudo_id, ga_session_id, model_name, b.model_version AS model_version, b.score AS score,
       b.scored_at AS scored_at, n_scorings
FROM (
  SELECT user_pseudo_id, ga_session_id, model_name,
         max(struct_pack(scored_at := scored_at, score := score, model_version := model_version)) AS b,
         count(*) AS n_scorings
  FROM propensity_scores WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
)"""

EVENTS_QUALITY_SQL = _with("x AS (SELECT 1)", """
SELECT count(*) AS n_rows, count(DISTINCT user_pseudo_id) AS n_users,
       count(DISTINCT user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR)) AS approx_user_session_pairs,
       count(ga_session_id) AS n_rows_with_session_id,
       count(*) FILTER (WHERE coalesce(len(items), 0) > 0) AS n_rows_with_items,
       count(*) FILTER (WHERE event_name = 'purchase') AS n_purchase_rows,
       min(event_date) AS min_event_date, max(event_date) AS max_event_date
FROM events_base""")

EVENT_MIX_SQL = """
SELECT event_name, count(*) AS n_events, count(*) FILTER (WHERE coalesce(len(items), 0) > 0) AS n_events_with_items,
       (count(*) FILTER (WHERE coalesce(len(items), 0) > 0)) / count(*) AS share_with_items
FROM web_events GROUP BY event_name ORDER BY n_events DESC, event_name LIMIT 50"""

PARAM_KEY_FREQUENCY_SQL = """
SELECT p.key AS param_key, count(*) AS n_occurrences
FROM (SELECT unnest(event_params) AS p FROM web_events)
GROUP BY p.key ORDER BY n_occurrences DESC, param_key NULLS FIRST LIMIT 200"""

FUNNEL_REACH_TOTALS_SQL = _with("x AS (SELECT 1)", "SELECT " + ", ".join(
    f"CAST(coalesce(sum(reached_{s}), 0) AS BIGINT) AS sessions_reached_{s}" for s in _STEPS) + ", " + " AND ".join(
    f"sum(reached_{a}) >= sum(reached_{b})" for a, b in _PAIRS[:-1]) + " AS non_increasing_through_payment, "
    "sum(reached_purchase) > sum(reached_add_payment_info) AS purchases_exceed_payments FROM funnel_features")

DUPLICATE_KEYS_SQL = _with("""
s AS (SELECT count(*) AS n FROM sessions GROUP BY user_pseudo_id, ga_session_id HAVING count(*) > 1),
o AS (SELECT count(*) AS n FROM purchase_orders
      GROUP BY user_pseudo_id, ga_session_id, coalesce(transaction_id, CAST(event_timestamp AS VARCHAR))
      HAVING count(*) > 1)""", """
SELECT 'sessions' AS table_name, count(*) AS n_duplicate_groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows_in_groups,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS n_surplus_rows FROM s
UNION ALL
SELECT 'purchase_orders', count(*), CAST(coalesce(sum(n), 0) AS BIGINT), CAST(coalesce(sum(n), 0) - count(*) AS BIGINT)
FROM o""")

RECONCILE_FACTS_SQL = _with("x AS (SELECT 1)", """
SELECT 'sessions' AS check_name, (SELECT CAST(sum(n_sessions) AS BIGINT) FROM fact_sessions_weekly) AS fact_value,
       (SELECT count(*) FROM sessions) AS session_value,
       (SELECT sum(n_sessions) FROM fact_sessions_weekly) = (SELECT count(*) FROM sessions) AS matches
UNION ALL
SELECT 'purchasing_sessions', (SELECT CAST(sum(n_purchases) AS BIGINT) FROM fact_sessions_weekly),
       (SELECT CAST(sum(y_purchase) AS BIGINT) FROM session_label),
       (SELECT sum(n_purchases) FROM fact_sessions_weekly) = (SELECT sum(y_purchase) FROM session_label)
UNION ALL
SELECT 'purchase_step',
       (SELECT CAST(coalesce(sum(n_sessions_reaching_step), 0) AS BIGINT) FROM fact_funnel_weekly WHERE funnel_step = 'purchase'),
       (SELECT count(*) FROM funnel_steps WHERE funnel_step = 'purchase' AND user_pseudo_id IS NOT NULL),
       (SELECT coalesce(sum(n_sessions_reaching_step), 0) FROM fact_funnel_weekly WHERE funnel_step = 'purchase')
         = (SELECT count(*) FROM funnel_steps WHERE funnel_step = 'purchase' AND user_pseudo_id IS NOT NULL)
UNION ALL
SELECT 'view_step',
       (SELECT CAST(coalesce(sum(n_sessions_reaching_step), 0) AS BIGINT) FROM fact_funnel_weekly WHERE funnel_step = 'view_item'),
       (SELECT count(*) FROM funnel_steps WHERE funnel_step = 'view_item' AND user_pseudo_id IS NOT NULL),
       (SELECT coalesce(sum(n_sessions_reaching_step), 0) FROM fact_funnel_weekly WHERE funnel_step = 'view_item')
         = (SELECT count(*) FROM funnel_steps WHERE funnel_step = 'view_item' AND user_pseudo_id IS NOT NULL)""")

_PREDICTIONS_CTE = """
model_rows AS (
  SELECT s.user_pseudo_id, s.ga_session_id, s.week_start_date, l.y_purchase
  FROM sessions s
  JOIN funnel_features f ON s.user_pseudo_id = f.user_pseudo_id AND s.ga_session_id = f.ga_session_id
  JOIN items_session i ON s.user_pseudo_id = i.user_pseudo_id AND s.ga_session_id = i.ga_session_id
  JOIN session_label l ON s.user_pseudo_id = l.user_pseudo_id AND s.ga_session_id = l.ga_session_id
),
weeks AS (
  SELECT week_start_date, dense_rank() OVER (ORDER BY week_start_date DESC) AS r, count(*) OVER () AS n_weeks
  FROM (SELECT DISTINCT week_start_date FROM model_rows WHERE week_start_date IS NOT NULL)
),
split AS (
  SELECT m.user_pseudo_id, m.ga_session_id, m.y_purchase,
         CASE WHEN w.r = 1 THEN 'test' WHEN w.r = 2 THEN 'validation' ELSE 'train' END AS data_split
  FROM model_rows m LEFT JOIN weeks w ON m.week_start_date = w.week_start_date
  WHERE (SELECT max(n_weeks) FROM weeks) >= 3
),
latest AS (""" + LATEST_SESSION_SCORES_SQL + """),
preds AS (
  SELECT s.user_pseudo_id, s.ga_session_id, s.data_split, l.model_name AS model, s.y_purchase, l.score
  FROM split s JOIN latest l ON s.user_pseudo_id = l.user_pseudo_id AND s.ga_session_id = l.ga_session_id
  WHERE l.score IS NOT NULL
),
by_score AS (
  SELECT data_split, model, score, count(*) AS n, sum(y_purchase) AS pos
  FROM preds GROUP BY ALL
),
cum AS (
  SELECT *, sum(n) OVER w AS cum_n, sum(pos) OVER w AS cum_pos,
         sum(n) OVER g AS n_obs, sum(pos) OVER g AS n_positive
  FROM by_score
  WINDOW w AS (PARTITION BY data_split, model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY data_split, model)
)"""

EVALUATION_PREDICTIONS_SQL = _with(_PREDICTIONS_CTE, "SELECT * FROM preds")

BRIER_SCORE_SQL = _with(_PREDICTIONS_CTE, """
SELECT data_split, model, avg((score - y_purchase) * (score - y_purchase)) AS brier_score FROM preds GROUP BY ALL""")

AVERAGE_PRECISION_SQL = _with(_PREDICTIONS_CTE, """
SELECT data_split, model,
       CASE WHEN max(n_positive) > 0 THEN sum(pos * (cum_pos / cum_n)) / max(n_positive) END AS pr_auc
FROM cum GROUP BY ALL""")

ROC_AUC_SQL = _with(_PREDICTIONS_CTE, """
SELECT data_split, model,
       CASE WHEN max(n_positive) > 0 AND max(n_obs) > max(n_positive) THEN
         sum(pos * ((max_neg - (cum_n - cum_pos)) + (n - pos) / 2.0)) / (max(n_positive) * (max(n_obs) - max(n_positive)))
       END AS roc_auc
FROM (SELECT *, n_obs - n_positive AS max_neg FROM cum) GROUP BY ALL""")

PR_CURVE_SQL = _with(_PREDICTIONS_CTE, """
SELECT data_split, model, score AS threshold, CAST(cum_n AS BIGINT) AS n_selected, CAST(cum_pos AS BIGINT) AS n_hits,
       cum_pos / cum_n AS precision, CASE WHEN n_positive > 0 THEN cum_pos / n_positive ELSE 1.0 END AS recall
FROM cum
UNION ALL
SELECT DISTINCT data_split, model, CAST(NULL AS DOUBLE), CAST(0 AS BIGINT), CAST(0 AS BIGINT), 1.0, 0.0 FROM preds""")

_RANKED_CTE = _PREDICTIONS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY data_split, model ORDER BY score DESC, user_pseudo_id, ga_session_id) AS rn,
         sum(y_purchase) OVER (PARTITION BY data_split, model ORDER BY score DESC, user_pseudo_id, ga_session_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits
  FROM preds
),
groups AS (SELECT data_split, model, count(*) AS n_obs, sum(y_purchase) AS n_positive FROM preds GROUP BY ALL),
spec AS (
  SELECT * FROM (VALUES ('top_1pct', 'share', CAST(0.01 AS DOUBLE)), ('top_2pct', 'share', CAST(0.02 AS DOUBLE)),
                        ('top_5pct', 'share', CAST(0.05 AS DOUBLE)), ('top_100', 'count', CAST(100 AS DOUBLE)),
                        ('top_250', 'count', CAST(250 AS DOUBLE))) t(cutoff_label, cutoff_type, cutoff_value)
),
cut AS (
  SELECT g.*, s.*, CAST(CASE WHEN cutoff_type = 'share' THEN greatest(1, ceil(n_obs * cutoff_value))
                            ELSE least(n_obs, cutoff_value) END AS BIGINT) AS k_n
  FROM groups g CROSS JOIN spec s
),
cut_metrics AS (
  SELECT c.data_split AS split, c.data_split, c.model, c.cutoff_label, c.cutoff_type, c.cutoff_value,
         CAST(c.n_obs AS BIGINT) AS n_obs, CAST(c.n_positive AS BIGINT) AS n_positive,
         c.n_positive / c.n_obs AS prevalence, c.k_n, CAST(r.hits AS BIGINT) AS positives_captured_n,
         r.hits / c.k_n AS precision_at_k,
         CASE WHEN c.n_positive > 0 THEN r.hits / c.n_positive END AS recall_at_k,
         CASE WHEN c.n_positive > 0 THEN (r.hits / c.k_n) / (c.n_positive / c.n_obs) END AS lift_at_k,
         CASE c.model WHEN 'logistic_baseline' THEN 'Logistic regression baseline'
                      WHEN 'boosted_raw' THEN 'Boosted trees raw score'
                      WHEN 'boosted_calibrated' THEN 'Boosted trees calibrated likelihood'
                      ELSE c.model END AS model_display_name
  FROM cut c LEFT JOIN ranked r ON c.data_split = r.data_split AND c.model = r.model AND r.rn = c.k_n
)"""

RANKING_CUTOFF_METRICS_SQL = _with(_RANKED_CTE, "SELECT * FROM cut_metrics")

MODEL_COMPARISON_METRICS_SQL = _with(_RANKED_CTE + """,
ap AS (SELECT data_split, model,
              CASE WHEN max(n_positive) > 0 THEN sum(pos * (cum_pos / cum_n)) / max(n_positive) END AS pr_auc
       FROM cum GROUP BY ALL),
roc AS (SELECT data_split, model,
               CASE WHEN max(n_positive) > 0 AND max(n_obs) > max(n_positive) THEN
                 sum(pos * ((n_obs - n_positive - (cum_n - cum_pos)) + (n - pos) / 2.0))
                   / (max(n_positive) * (max(n_obs) - max(n_positive))) END AS roc_auc
        FROM cum GROUP BY ALL),
brier AS (SELECT data_split, model, avg((score - y_purchase) * (score - y_purchase)) AS brier_score
          FROM preds GROUP BY ALL)""", """
SELECT m.split, m.data_split, m.model, m.n_obs, m.n_positive, m.prevalence, ap.pr_auc, roc.roc_auc, brier.brier_score,
       CAST(0.05 AS DOUBLE) AS top_frac, m.k_n, m.precision_at_k, m.recall_at_k, m.lift_at_k, m.model_display_name
FROM cut_metrics m
JOIN ap ON m.data_split = ap.data_split AND m.model = ap.model
JOIN roc ON m.data_split = roc.data_split AND m.model = roc.model
JOIN brier ON m.data_split = brier.data_split AND m.model = brier.model
WHERE m.cutoff_label = 'top_5pct'""")

TIME_SPLIT_SQL = _with(_PREDICTIONS_CTE, """
SELECT m.user_pseudo_id, m.ga_session_id, m.week_start_date,
       CASE WHEN w.r = 1 THEN 'test' WHEN w.r = 2 THEN 'validation' ELSE 'train' END AS data_split
FROM model_rows m LEFT JOIN weeks w ON m.week_start_date = w.week_start_date
WHERE (SELECT max(n_weeks) FROM weeks) >= 3""")

NON_MONOTONIC_SESSIONS_SQL = _with(_PREDICTIONS_CTE, """
SELECT f.user_pseudo_id, f.ga_session_id,
       CAST(CASE WHEN (f.reached_add_to_cart = 1 AND f.reached_view_item = 0)
                   OR (f.reached_begin_checkout = 1 AND f.reached_add_to_cart = 0)
                   OR (f.reached_add_shipping_info = 1 AND f.reached_begin_checkout = 0)
                   OR (f.reached_add_payment_info = 1 AND f.reached_add_shipping_info = 0)
                 THEN 0 ELSE 1 END AS BIGINT) AS is_monotonic_funnel_path
FROM model_rows m JOIN funnel_features f ON m.user_pseudo_id = f.user_pseudo_id AND m.ga_session_id = f.ga_session_id""")

FUNNEL_MONOTONICITY_SQL = "WITH rates AS (" + FUNNEL_WEEKLY_RATES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS step_from, '{b}' AS step_to, count(*) AS n_rows_checked, "
    f"count(*) FILTER (WHERE coalesce({b}, 0) > coalesce({a}, 0)) AS n_violations, "
    f"count(*) FILTER (WHERE coalesce({b}, 0) > coalesce({a}, 0)) = 0 AS monotonic FROM rates"
    for a, b in _PAIRS)
