"""Results that must not change once data spans many range partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionflow.operators import evaluation, modeling


@pytest.fixture(scope="module")
def predictions(spark, tmp_path_factory):
    n = 360_000
    rows = spark.range(n).select(
        F.concat(F.lit("u"), "id").alias("user_pseudo_id"), F.col("id").alias("ga_session_id"),
        F.when(F.col("id") % 3 == 0, "test").otherwise("train").alias("data_split"),
        (F.xxhash64("id") % 10 == 0).cast("bigint").alias("y_purchase"),
        (F.pmod(F.xxhash64("id", F.lit(7)), F.lit(50_000)) / 50_000).alias("score"))
    models = F.explode(F.array(F.lit("boosted_calibrated"), F.lit("boosted_raw")))
    path = str(tmp_path_factory.mktemp("scale") / "predictions")
    rows.withColumn("model", models).write.parquet(path)
    return spark.read.parquet(path)


def test_ranks_equal_a_window(predictions):
    got = evaluation.session_score_ranks(predictions)
    order = [F.desc("score"), "user_pseudo_id", "ga_session_id"]
    calibrated = predictions.where("model = 'boosted_calibrated'")
    want = calibrated.select("ga_session_id", F.row_number().over(Window.orderBy(*order)).alias("r"),
                             ((F.count("*").over(Window.partitionBy("data_split")) - F.row_number().over(Window.partitionBy("data_split").orderBy(*order)) + 1)
                              / F.count("*").over(Window.partitionBy("data_split"))).alias("p"))
    same = got.join(want, "ga_session_id").where("model_ranking_rank = r and abs(split_percentile - p) < 1e-12")
    assert got.count() == same.count() == 360_000


def test_areas_equal_a_plain_computation(predictions):
    some = predictions.where("model = 'boosted_raw'")
    auc = {r.data_split: r.roc_auc for r in evaluation.roc_auc(some).collect()}
    precision = {r.data_split: r.pr_auc for r in evaluation.average_precision(some).collect()}
    for split, rows in some.toPandas().groupby("data_split"):
        ranks, positive = rows.score.rank(), rows.y_purchase == 1
        p, n = positive.sum(), (~positive).sum()
        assert auc[split] == pytest.approx((ranks[positive].sum() - p * (p + 1) / 2) / (p * n), abs=1e-9)
        steps = rows.groupby("score").y_purchase.agg(["sum", "count"]).sort_index(ascending=False)
        hits, seen = steps["sum"].cumsum(), steps["count"].cumsum()
        assert precision[split] == pytest.approx((steps["sum"] * hits / seen).sum() / p, abs=1e-9)


def test_medians_and_modes(spark):
    df = spark.createDataFrame([(1.0, None, "b"), (2.0, None, "a"), (4.0, None, "a"), (9.0, None, "b"), (None, None, None)], "x double, y double, c string")
    assert modeling.exact_medians(df, ["x", "y"]) == {"x": 3.0, "y": None}
    assert modeling.exact_modes(modeling.category_levels(df, ["c"]), ["c"]) == {"c": "a"}


def test_levels_come_from_training_rows(spark):
    rows = [(float(i % 9), ("seen", "other", "", None)[i % 4], i % 2, i) for i in range(200)]
    train = spark.createDataFrame(rows, "x double, c string, y_purchase int, k int")
    late = spark.createDataFrame([(1.0, "late", 1, 0), (2.0, "other", 0, 1)] * 50, train.schema)
    pre = modeling.fit_preprocessing(train, ["x"], ["c"])
    assert [tuple(r) for r in pre.levels.orderBy("idx").collect()] == [("c", "", 0), ("c", "other", 1), ("c", "seen", 2)]
    assert (pre.modes, pre.n_levels) == ({"c": ""}, {"c": 3})
    model = modeling.fit_boosted(pre.encode(train), pre.encode(late), ["x"], ["c"], {0: 1.0, 1: 1.0}, modeling.BoostedSettings(max_iter=2))
    vectors = {r.c: r.features.toArray().tolist()[1:] for r in model.transform(pre.encode(train.union(late))).collect()}
    assert vectors == {"": [1, 0, 0], None: [1, 0, 0], "other": [0, 1, 0], "seen": [0, 0, 1], "late": [0, 0, 0]}


def test_many_levels_keep_exact_indexes(spark):
    """More levels than a range partition holds, one of them in a third of the rows."""
    df = spark.range(90_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("l"), F.col("id") % 40_000)).alias("c"))
    levels = modeling.category_levels(df, ["c"])
    counts = df.groupBy("c").count().toPandas().sort_values(["count", "c"], ascending=[False, True])
    assert [r.level for r in levels.orderBy("idx").collect()] == counts.c.tolist()
    pre = modeling.fit_preprocessing(df, [], ["c"])
    wrong = pre.encode(df).join(levels, (F.col("level") == F.col("c")) & (F.col("idx") == F.col("c__idx")), "left_anti")
    assert wrong.count() == 0
