"""How likely chance alone explains a segment's funnel gap."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sessionflow.functions.columns import positive_ratio
from sessionflow.functions.funnel import FUNNEL, FunnelSpec
from sessionflow.operators.diagnostics import WEEK


def chance_of_at_most(found: int, drawn: int, marked: int, total: int) -> float:
    """Probability that ``drawn`` of ``total`` items, of which ``marked`` are marked, hold at most ``found`` marked ones.

    Only counts near the mean are added up, about the square root of ``drawn`` many. By Hoeffding's bound, all
    others together are less likely than the smallest double.
    """
    mean, reach = drawn * marked / total, 20 * np.sqrt(min(drawn, total - drawn, marked, total - marked)) + 2
    low = max(0, drawn + marked - total, int(mean - reach))
    high = min(drawn, marked, int(mean + reach) + 1)
    if found < low or found >= high:
        return float(found >= high)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1)))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.exp(weights - weights.max())
    return float(weights[:found - low + 1].sum() / weights.sum())


@F.pandas_udf(DoubleType())
def _chances(found: pd.Series, drawn: pd.Series, marked: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([chance_of_at_most(*map(int, r)) for r in zip(found, drawn, marked, total)], dtype="float64")


def issue_significance(metrics: DataFrame, site: DataFrame, funnel: FunnelSpec = FUNNEL) -> DataFrame:
    """Each segment's step rate beside the rest of the site, and whether chance explains the difference.

    ``p_value`` is exact: of the site's sessions at the earlier step, those that go on are taken as drawn at random.
    ``q_value`` is the share of false alarms to expect among all segments of the week that are at least as striking
    (Benjamini-Hochberg). ``metrics`` are the weekly segment metrics, ``site`` the weekly funnel of the whole site.
    """
    steps = F.array(*[F.struct(F.lit(a).alias("step_from"), F.col(a).alias("A"), F.col(b).alias("B")) for a, b in funnel.transitions])
    totals = site.select(WEEK, F.inline(steps))  # five rows a week
    e, l = F.col("earlier_step_sessions"), F.col("later_step_sessions")
    rows = metrics.join(F.broadcast(totals), [WEEK, "step_from"]).withColumns({"E": F.col("A") - e, "L": F.col("B") - l})
    testable = (e > 0) & (F.col("E") > 0) & (l <= e) & (F.col("L") <= F.col("E"))
    # Others get a draw that is always possible, as the function sees every row.
    given = [F.when(testable, c).otherwise(F.lit(1)) for c in (l, e, F.col("B"), F.col("A"))]
    rows = rows.withColumn("chance", _chances(*given)).withColumn("p_value", F.when(testable, F.col("chance")))
    # Windows hold a row per segment and step of one week.
    week = Window.partitionBy(WEEK)
    upto, above = week.orderBy("p_value"), week.orderBy(F.desc_nulls_last("p_value"))
    expected = F.count("p_value").over(week) * F.col("p_value") / F.count("p_value").over(upto)
    return rows.withColumn("expected", expected).select(
        WEEK, "segment_type", "segment_value", "step_from", "step_to", positive_ratio(l, e).alias("segment_rate"),
        positive_ratio("L", "E").alias("rest_rate"), "p_value",
        F.when(F.col("p_value").isNotNull(), F.min("expected").over(above)).alias("q_value"), "issue_candidate_flag")
