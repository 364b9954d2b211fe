"""Score log resolution and binary-classifier evaluation per (data split, model).

Predictions are a long table ``(user_pseudo_id, ga_session_id, data_split,
model, y_purchase, score)``. Threshold metrics first collapse rows to one per
distinct score (map-side combined), then take exact running totals with
:func:`sessionflow.functions.ranking.running_totals`, so no task ever holds a
whole split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.columns import SESSION_KEY, lookup
from sessionflow.functions.ranking import row_positions, running_totals

K = SESSION_KEY
BY = ["data_split", "model"]

# Readable model names for reports.
MODEL_DISPLAY_NAMES = {
    "logistic_baseline": "Logistic regression baseline",
    "boosted_raw": "Boosted trees raw score",
    "boosted_calibrated": "Boosted trees calibrated likelihood",
}

SHARE_CUTOFFS = (0.01, 0.02, 0.05)
COUNT_CUTOFFS = (100, 250)


def display_name(model_col: str = "model"):
    return F.coalesce(lookup(MODEL_DISPLAY_NAMES, model_col), F.col(model_col))


def latest_session_scores(scores: DataFrame) -> DataFrame:
    """Current score per session and model: latest ``scored_at``, then the highest score.

    One aggregation with a struct maximum, so re-scorings and repeats resolve
    with a map-side combine and no window.
    """
    best = (scores.where(F.col("user_pseudo_id").isNotNull())
            .groupBy(*K, "model_name")
            .agg(F.max(F.struct("scored_at", "score", "model_version")).alias("b"),
                 F.count(F.lit(1)).alias("n_scorings")))
    return best.select(*K, "model_name", F.col("b.model_version").alias("model_version"),
                       F.col("b.score").alias("score"), F.col("b.scored_at").alias("scored_at"), "n_scorings")


def evaluation_predictions(model_rows: DataFrame, split: DataFrame, current_scores: DataFrame) -> DataFrame:
    """Each modelling session's label and split with its current non-null score from every model."""
    rows = model_rows.select(*K, "y_purchase").join(split.select(*K, "data_split"), K, "inner")
    scores = current_scores.where(F.col("score").isNotNull()).select(
        *K, F.col("model_name").alias("model"), "score")
    return rows.join(scores, K, "inner").select(*K, "data_split", "model", "y_purchase", "score")


def _group_totals(preds: DataFrame, by: list[str]) -> DataFrame:
    return preds.groupBy(*by).agg(F.count(F.lit(1)).alias("n_obs"),
                                  F.sum("y_purchase").cast("bigint").alias("n_positive"))


def ranked_predictions(preds: DataFrame, by: list[str] = BY) -> DataFrame:
    """Rows with their rank in the group (score descending, then session key) and hits so far.

    All score metrics follow from this table. Rows that are already ranked come back as they are, so a stored
    copy serves every metric and predictions are sorted once.
    """
    if "position" in preds.columns:
        return preds
    return running_totals(preds, by, [F.desc("score"), *K],
                          {"position": F.lit(1).cast("bigint"), "hits": F.col("y_purchase").cast("bigint")})


def _thresholds(preds: DataFrame, by: list[str]) -> DataFrame:
    """One row per distinct score with counts at and at-or-above it."""
    return ranked_predictions(preds, by).groupBy(*by, "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y_purchase").cast("bigint").alias("pos"),
        F.max("position").alias("cum_n"), F.max("hits").alias("cum_pos"))


def pr_curve(preds: DataFrame, by: list[str] = BY) -> DataFrame:
    """Precision and recall at each distinct score, plus an end point with no threshold."""
    totals = _group_totals(preds, by)  # a handful of rows, one per (split, model)
    points = _thresholds(preds, by).join(F.broadcast(totals), by, "inner").select(
        *by, F.col("score").alias("threshold"), F.col("cum_n").alias("n_selected"),
        F.col("cum_pos").alias("n_hits"),
        (F.col("cum_pos") / F.col("cum_n")).alias("precision"),
        F.when(F.col("n_positive") > 0, F.col("cum_pos") / F.col("n_positive")).otherwise(F.lit(1.0)).alias("recall"))
    ends = totals.select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("n_selected"),
        F.lit(0).cast("bigint").alias("n_hits"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def score_metrics(preds: DataFrame, by: list[str] = BY) -> DataFrame:
    """Step-wise average precision, area under the ROC curve and Brier score in one pass over the distinct scores.

    Average precision is NULL without positives, the area with a single class. Ties count half in the area.
    """
    pos, neg, above = F.col("pos"), F.col("n") - F.col("pos"), F.col("cum_n") - F.col("cum_pos")
    sums = _thresholds(preds, by).groupBy(*by).agg(
        F.sum(pos).alias("p"), F.sum(neg).alias("q"), F.sum(pos * F.col("cum_pos") / F.col("cum_n")).alias("steps"),
        # Negatives that no positive beats: those above it, and half of those beside it.
        F.sum(pos.cast("double") * (above - neg / 2.0)).alias("lost"),
        F.sum(pos * F.pow(F.col("score") - 1, 2) + neg * F.pow("score", 2)).alias("squares"))
    pairs = F.col("p").cast("double") * F.col("q")
    return sums.select(*by, F.when(F.col("p") > 0, F.col("steps") / F.col("p")).alias("pr_auc"),
                       F.when(pairs > 0, (pairs - F.col("lost")) / pairs).alias("roc_auc"),
                       (F.col("squares") / (F.col("p") + F.col("q"))).alias("brier_score"))


def average_precision(preds: DataFrame, by: list[str] = BY) -> DataFrame:
    return score_metrics(preds, by).select(*by, "pr_auc")


def roc_auc(preds: DataFrame, by: list[str] = BY) -> DataFrame:
    return score_metrics(preds, by).select(*by, "roc_auc")


def brier_score(preds: DataFrame, by: list[str] = BY) -> DataFrame:
    """Mean squared difference between score and label; needs no order, so any predictions will do."""
    return preds.groupBy(*by).agg(F.avg(F.pow(F.col("score") - F.col("y_purchase"), 2)).alias("brier_score"))


def _cutoff_rows(totals: DataFrame, fracs, counts) -> DataFrame:
    n = F.col("n_obs")
    specs = [F.struct(F.lit(f"top_{int(round(f * 100))}pct").alias("cutoff_label"), F.lit("share").alias("cutoff_type"),
                      F.lit(float(f)).alias("cutoff_value"),
                      F.greatest(F.lit(1), F.ceil(n * F.lit(float(f)))).cast("bigint").alias("k_n"))
             for f in fracs]
    specs += [F.struct(F.lit(f"top_{c}").alias("cutoff_label"), F.lit("count").alias("cutoff_type"),
                       F.lit(float(c)).alias("cutoff_value"), F.least(n, F.lit(c)).cast("bigint").alias("k_n"))
              for c in counts]
    return totals.select("*", F.inline(F.array(*specs)))


def ranking_cutoffs(preds: DataFrame, fracs=SHARE_CUTOFFS, counts=COUNT_CUTOFFS, by: list[str] = BY) -> DataFrame:
    """Precision, recall, lift and positives captured at each cut-off.

    Positives among the first k rows are the running hit count of the row at
    position k, found by an equi-join, so each cut-off costs one lookup.
    """
    totals = _group_totals(preds, by)
    cuts = _cutoff_rows(totals, fracs, counts)
    ranked = ranked_predictions(preds, by).select(*by, F.col("position").alias("k_n"), "hits")
    joined = cuts.join(ranked, [*by, "k_n"], "left")
    prevalence = F.col("n_positive") / F.col("n_obs")
    precision = F.col("hits") / F.col("k_n")
    return joined.select(
        F.col("data_split").alias("split"), *by, "cutoff_label", "cutoff_type", "cutoff_value", "n_obs",
        "n_positive", prevalence.alias("prevalence"), "k_n", F.col("hits").alias("positives_captured_n"),
        precision.alias("precision_at_k"),
        F.when(F.col("n_positive") > 0, F.col("hits") / F.col("n_positive")).alias("recall_at_k"),
        F.when(F.col("n_positive") > 0, precision / prevalence).alias("lift_at_k"),
        display_name("model").alias("model_display_name"))


def model_comparison(preds: DataFrame, top_frac: float = 0.05, by: list[str] = BY) -> DataFrame:
    """Counts, prevalence, PR-AUC, ROC-AUC, Brier score and top-share metrics per split and model."""
    ranked = ranked_predictions(preds, by)
    out = ranking_cutoffs(ranked, fracs=(top_frac,), counts=(), by=by).join(score_metrics(ranked, by), by, "left")
    return out.select("split", *by, "n_obs", "n_positive", "prevalence", "pr_auc", "roc_auc", "brier_score",
                      F.lit(float(top_frac)).alias("top_frac"), "k_n", "precision_at_k", "recall_at_k",
                      "lift_at_k", "model_display_name")


def session_score_ranks(preds: DataFrame, likelihood_model: str = "boosted_calibrated",
                        raw_model: str = "boosted_raw") -> DataFrame:
    """Sessions with a likelihood score: raw score, global rank and percentile within the split."""
    lik = preds.where(F.col("model") == likelihood_model).select(
        *K, "data_split", "y_purchase", F.col("score").alias("purchase_likelihood_score"))
    raw = preds.where(F.col("model") == raw_model).select(*K, F.col("score").alias("raw_purchase_model_score"))
    rows = lik.join(raw, K, "left")
    ranked = row_positions(rows, [], [F.desc("purchase_likelihood_score"), *K], "model_ranking_rank")
    within = row_positions(ranked, ["data_split"],
                           [F.asc("purchase_likelihood_score"), F.desc(K[0]), F.desc(K[1])], "_asc_pos")
    sizes = rows.groupBy("data_split").agg(F.count(F.lit(1)).alias("_n"))
    return within.join(F.broadcast(sizes), "data_split", "inner").select(
        *K, "data_split", "y_purchase", "purchase_likelihood_score", "raw_purchase_model_score",
        "model_ranking_rank", (F.col("_asc_pos") / F.col("_n")).alias("split_percentile"))


def approx_score_percentiles(preds: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000,
                             by: list[str] = BY) -> DataFrame:
    """Approximate score percentiles per split and model, from a mergeable quantile sketch."""
    names = [f"p{int(round(q * 100))}" for q in qs]
    agg = preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.percentile_approx("score", list(qs), accuracy).alias("_p"))
    return agg.select(*by, "n_obs", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def required_accuracy(rank_error: float) -> int:
    """Sketch accuracy for a relative rank error (``1 / accuracy`` in Spark)."""
    return int(math.ceil(1.0 / rank_error))
