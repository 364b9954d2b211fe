"""Purchase models on made-up sessions whose answer is known."""

import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import modeling

SPLITS = ["train"] * 6 + ["validation", "test"]


def test_calibration_is_the_best_sigmoid(spark):
    rows = [(s / 10, int(i < s)) for s in range(1, 10) for i in range(10)]
    fit = modeling.fit_sigmoid(spark.createDataFrame(rows, "raw_score double, y_purchase bigint"))
    high, low = (sum(y for _, y in rows) + 1) / (sum(y for _, y in rows) + 2), 1 / (sum(1 - y for _, y in rows) + 2)

    def loss(a, b):
        p = [1 / (1 + math.exp(a * s + b)) for s, _ in rows]
        return -sum(t * math.log(q) + (1 - t) * math.log(1 - q) for q, t in zip(p, [high if y else low for _, y in rows]))

    assert all(loss(fit.a, fit.b) <= loss(fit.a + da, fit.b + db) for da in (-0.01, 0, 0.01) for db in (-0.01, 0, 0.01))


def test_split_summary(spark):
    week = lambda n: dt.date(2024, 1, 1) + dt.timedelta(weeks=n)
    rows = spark.createDataFrame([(f"u{i}", i, None if i == 9 else week(i // 2), int(i % 2)) for i in range(10)],
                                 "user_pseudo_id string, ga_session_id bigint, week_start_date date, y_purchase bigint")
    split = modeling.time_split(rows)
    assert {(r.week_start_date, r.data_split) for r in split.collect()} == {
        (week(0), "train"), (week(1), "train"), (week(2), "train"), (week(3), "validation"), (week(4), "test"), (None, "train")}
    got = {(r.data_split, r.week_start_date): (r.n_sessions, r.n_purchases, r.purchase_rate) for r in modeling.split_summary(rows, split).collect()}
    assert got == {**{("train", week(i)): (2, 1, 0.5) for i in range(3)}, ("validation", week(3)): (2, 1, 0.5), ("test", week(4)): (1, 0, 0.0),
                   ("train", None): (1, 1, 1.0), ("all", None): (10, 5, 0.5)}
    assert modeling.time_split(rows.where("ga_session_id < 4")).count() == 0


def test_training_rows_per_task_are_bounded(spark):
    n = 100 * spark.sparkContext.defaultParallelism
    rows = spark.range(2 * n).selectExpr("cast(id as string) user_pseudo_id", "id ga_session_id").coalesce(2)
    sizes = [r[0] for r in modeling.spread(rows, 100).groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 2 * n and max(sizes) < 200
    assert modeling.spread(rows, 200) is rows


def test_many_category_levels_mean_fewer_rows_per_task(spark, monkeypatch):
    asked, deal = [], modeling.spread
    monkeypatch.setattr(modeling, "spread", lambda rows, most=None: asked.append(most) or deal(rows))
    monkeypatch.setattr(modeling, "VALUES_PER_TASK", 1000, raising=False)
    rows = spark.range(400).selectExpr("cast(id as string) user_pseudo_id", "id ga_session_id", "cast(id % 7 as double) x", "cast(id % 99 as double) c__idx", "id % 2 y_purchase")
    settings = modeling.BoostedSettings(max_iter=1, max_depth=1)
    for categorical in (["c"], []):
        modeling.fit_boosted(rows, rows, ["x"], categorical, {0: 1.0, 1: 1.0}, settings)
    assert asked == [10, 1000]  # vectors of 100 numbers and of one
