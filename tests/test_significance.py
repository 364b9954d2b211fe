"""Chances of funnel gaps against whole sums, on made-up counts."""

import datetime as dt
from math import comb

import pytest

from sessionflow.functions.funnel import FUNNEL
from sessionflow.operators.significance import chance_of_at_most, issue_significance


def whole_sum(found, drawn, marked, total):
    return sum(comb(marked, k) * comb(total - marked, drawn - k) for k in range(found + 1)) / comb(total, drawn)


@pytest.mark.parametrize("drawn, marked, total", [(1, 1, 2), (5, 3, 9), (40, 70, 100), (300, 900, 5000), (4999, 2500, 5000)])
def test_chance_equals_the_whole_sum(drawn, marked, total):
    for found in range(max(0, drawn + marked - total), min(drawn, marked) + 1):
        assert chance_of_at_most(found, drawn, marked, total) == pytest.approx(whole_sum(found, drawn, marked, total), rel=1e-9)


def test_very_large_counts():
    assert chance_of_at_most(50_000_000, 100_000_000, 500_000_000, 1_000_000_000) == pytest.approx(0.5, abs=1e-4)
    assert chance_of_at_most(0, 100_000_000, 500_000_000, 1_000_000_000) == 0


def test_segments_of_a_week(spark):
    week, (a, b), rest = dt.date(2024, 1, 1), FUNNEL.steps[:2], FUNNEL.steps[2:]
    # Segment, sessions at the earlier and the later step; the last three cannot be tested.
    rows = [("phone", 60, 10), ("tablet", 20, 8), ("tv", 20, 12), ("all", 100, 30), ("none", 0, 0), ("odd", 1, 2)]
    metrics = spark.createDataFrame([(week, "device_category", s, a, b, e, l, s == "phone") for s, e, l in rows],
                                    "week_start_date date, segment_type string, segment_value string, step_from string, step_to string, "
                                    "earlier_step_sessions bigint, later_step_sessions bigint, issue_candidate_flag boolean")
    site = spark.createDataFrame([(week, 100, 30, *[0] * len(rest))], f"week_start_date date, {', '.join(f'{s} bigint' for s in FUNNEL.steps)}")
    got = {r.segment_value: r for r in issue_significance(metrics, site).collect()}
    p = {s: whole_sum(l, e, 30, 100) for s, e, l in rows[:3]}
    ordered = sorted(p, key=p.get)
    for s in p:
        assert got[s].p_value == pytest.approx(p[s])
        assert got[s].q_value == pytest.approx(min(3 * p[x] / (ordered.index(x) + 1) for x in ordered[ordered.index(s):]))
    assert (got["phone"].segment_rate, got["phone"].rest_rate, got["phone"].issue_candidate_flag) == (10 / 60, 20 / 40, True)
    assert [(got[s].p_value, got[s].q_value) for s in ("all", "none", "odd")] == [(None, None)] * 3
    assert (got["all"].rest_rate, got["none"].segment_rate, got["none"].rest_rate) == (None, None, 0.3)
