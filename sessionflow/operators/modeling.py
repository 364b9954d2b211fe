"""Purchase-propensity modelling with MLlib: model table, time split, preprocessing,
class-balanced logistic and boosted-tree fits, sigmoid calibration and importances.

Only fitted parameters (medians, scales, coefficients, trees) reach the
Spark driver; category levels stay in a table, and every pass over sessions is a distributed job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.ranking import row_positions, running_totals
from sessionflow.functions.columns import SESSION_KEY, clean_label, positive_ratio
from sessionflow.functions.funnel import FUNNEL

K = SESSION_KEY

BASIC_SESSION = ["ga_session_number", "session_engaged_flag_max"]
ENGAGEMENT = ["n_events", "n_distinct_event_names", "session_duration_seconds", "engagement_time_msec_sum",
              "events_per_event_type", "engagement_time_per_event"]
ITEM = ["n_item_rows", "n_distinct_item_id", "n_distinct_item_category", "avg_item_price", "max_item_price",
        "qty_sum", "has_item_activity", "item_rows_per_distinct_item"]
FUNNEL_FEATURES = [f"reached_{s}" for s in FUNNEL.pre_purchase] + list(FUNNEL.latency_names[:-1])
NUMERIC = BASIC_SESSION + ENGAGEMENT + ITEM + FUNNEL_FEATURES
CATEGORICAL = ["device_category", "device_os", "device_browser", "geo_country", "geo_region",
               "channel_source", "channel_medium", "channel_segment"]

# Feature -> (ablation block, report group).
FEATURE_GROUPS = {
    **{f: ("basic_session", "session behaviour") for f in BASIC_SESSION},
    **{f: ("engagement", "session behaviour") for f in ENGAGEMENT},
    **{f: ("item", "item intensity") for f in ITEM},
    **{f: ("funnel", "funnel progression") for f in FUNNEL_FEATURES},
    **{f: ("contextual", "device") for f in ["device_category", "device_os", "device_browser"]},
    **{f: ("contextual", "geography") for f in ["geo_country", "geo_region"]},
    **{f: ("contextual", "traffic source / medium") for f in ["channel_source", "channel_medium", "channel_segment"]},
}

# Nested feature sets for the ablation: behaviour, plus context, plus funnel.
ABLATION_SETS = {
    "behaviour": (BASIC_SESSION + ENGAGEMENT + ITEM, []),
    "behaviour_context": (BASIC_SESSION + ENGAGEMENT + ITEM, CATEGORICAL),
    "all_features": (NUMERIC, CATEGORICAL),
}

MODEL_TABLE_COLUMNS = [
    *K, "week_start_date", "y_purchase", "ga_session_number", "session_duration_seconds", "n_events",
    "n_distinct_event_names", "engagement_time_msec_sum", "session_engaged_flag_max", "events_per_event_type",
    "engagement_time_per_event", *[f"reached_{s}" for s in FUNNEL.pre_purchase], *FUNNEL.latency_names[:-1],
    "n_item_rows", "n_distinct_item_id", "n_distinct_item_category", "avg_item_price", "max_item_price",
    "qty_sum", "has_item_activity", "item_rows_per_distinct_item", *CATEGORICAL, "channel_label",
]


def model_table(sessions_df: DataFrame, features: DataFrame, items: DataFrame, label: DataFrame,
                labels: DataFrame) -> DataFrame:
    """One modelling row per session with a non-null key: features, ratios, channel label and label.

    The four session tables share the session key, so the joins are
    co-partitioned on it.
    """
    joined = (sessions_df.join(features, K, "inner").join(items, K, "inner").join(label, K, "inner"))
    lab = labels.select(F.col("channel_segment").alias("_seg"), F.col("channel_label"))
    joined = joined.withColumn("_seg", clean_label("channel_segment")).join(lab, "_seg", "left")
    derived = joined.withColumns({
        "events_per_event_type": positive_ratio("n_events", "n_distinct_event_names"),
        "engagement_time_per_event": positive_ratio("engagement_time_msec_sum", "n_events"),
        "item_rows_per_distinct_item": F.coalesce(positive_ratio("n_item_rows", "n_distinct_item_id"), F.lit(0.0)),
        "has_item_activity": (F.col("n_item_rows") > 0).cast("bigint"),
    })
    return derived.select(*MODEL_TABLE_COLUMNS)


def time_split(rows: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Latest observed week is test, the one before validation, the rest (and NULL weeks) train.

    Week ranks come from the small table of distinct weeks, broadcast back.
    With fewer than ``min_weeks`` weeks the result is empty.
    """
    weeks = rows.where(F.col("week_start_date").isNotNull()).select("week_start_date").distinct()
    order = Window.orderBy(F.desc("week_start_date"))
    ranked = weeks.select("week_start_date", F.dense_rank().over(order).alias("_r"),
                          F.count(F.lit(1)).over(Window.partitionBy()).alias("_n_weeks"))
    n_weeks = ranked.agg(F.max("_n_weeks").alias("_total"))
    out = (rows.select(*K, "week_start_date")
           .join(F.broadcast(ranked.select("week_start_date", "_r")), "week_start_date", "left")
           .crossJoin(F.broadcast(n_weeks))
           .where(F.col("_total") >= min_weeks))
    split = F.when(F.col("_r") == 1, "test").when(F.col("_r") == 2, "validation").otherwise("train")
    return out.select(*K, "week_start_date", split.alias("data_split"))


def split_summary(rows: DataFrame, split: DataFrame) -> DataFrame:
    """Sessions, purchases and rate per split and week, plus an overall row (``all``)."""
    joined = rows.select(*K, "y_purchase").join(split, K, "inner")
    agg = joined.groupingSets([["data_split", "week_start_date"], []], "data_split", "week_start_date").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("y_purchase").cast("bigint").alias("n_purchases"),
        F.grouping_id().alias("_g"))
    return agg.select(
        F.when(F.col("_g") == 0, F.col("data_split")).otherwise(F.lit("all")).alias("data_split"),
        F.when(F.col("_g") == 0, F.col("week_start_date")).alias("week_start_date"),
        "n_sessions", "n_purchases", positive_ratio("n_purchases", "n_sessions").alias("purchase_rate"))


@dataclass
class Preprocessing:
    """Fitted imputation values, scale factors and category levels.

    ``levels`` is a table ``feature, level, idx`` with the most frequent level of each feature first. However many
    levels there are, rows meet them in joins; only their number and the top one are known here.
    """

    numeric: list[str]
    categorical: list[str]
    levels: DataFrame
    medians: dict[str, float | None] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    n_levels: dict[str, int] = field(default_factory=dict)

    def encode(self, df: DataFrame) -> DataFrame:
        """Fill missing numbers and add ``{c}__idx`` for each category ``c``; an unseen level gets the number of levels.

        A number without any value in training is filled with 0. Spark broadcasts the levels of a feature only while they are few.
        """
        out = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c] or 0.0)) for c in self.numeric})
        for c in self.categorical:
            known = self.levels.where(F.col("feature") == c).select(F.col("level").alias(f"{c}__level"), F.col("idx").alias(f"{c}__idx"))
            out = out.join(known, F.coalesce(F.col(c), F.lit(self.modes[c])) == F.col(f"{c}__level"), "left").drop(f"{c}__level")
        return out.withColumns({f"{c}__idx": F.coalesce(f"{c}__idx", F.lit(self.n_levels[c])).cast("double") for c in self.categorical})

    def scaled(self, encoded: DataFrame) -> DataFrame:
        """Divide the numeric features of encoded rows by their scale (no centring)."""
        return encoded.withColumns({c: F.col(c) / F.lit(self.scales[c]) for c in self.numeric})

    def stats(self, spark) -> DataFrame:
        rows = [(c, "numeric", self.medians[c], self.scales[c], None, None) for c in self.numeric]
        rows += [(c, "categorical", None, None, self.modes[c], self.n_levels[c]) for c in self.categorical]
        return spark.createDataFrame(
            rows, "feature string, kind string, impute_number double, scale double, impute_text string, n_levels bigint")


def _value_counts(df: DataFrame, columns: list[str], type_name: str) -> DataFrame:
    """``feature, value, n`` of all non-null values of the columns."""
    if not columns:
        return df.sparkSession.createDataFrame([], f"feature string, value {type_name}, n bigint")
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(type_name).alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where("value is not null").groupBy("feature", "value").agg(F.count("*").alias("n"))


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Median of each numeric column, nulls left out.

    Values are counted first and the counts added up in order across chunks, so no task holds a column.
    """
    counts = _value_counts(df, columns, "double")
    upto = running_totals(counts, ["feature"], ["value"], {"upto": "n"})
    total = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    # The lower and upper middle values; they coincide for an odd count.
    middle = [F.floor((F.col("total") + k) / 2) for k in (1, 2)]
    holds = [(F.col("upto") >= m) & (F.col("upto") - F.col("n") < m) for m in middle]
    found = (upto.join(total, "feature").groupBy("feature")
             .agg(*[F.max(F.when(h, F.col("value"))).alias(f"v{i}") for i, h in enumerate(holds)]).collect())
    return dict.fromkeys(columns) | {r.feature: (r.v0 + r.v1) / 2 for r in found}


def category_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """``feature, level, idx`` of all non-null values, the most frequent first and ties in text order."""
    ranked = row_positions(_value_counts(df, columns, "string"), ["feature"], [F.desc("n"), "value"])
    return ranked.select("feature", F.col("value").alias("level"), (F.col("position") - 1).alias("idx"))


def exact_modes(levels: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent value of each column; ties go to the smallest."""
    return dict.fromkeys(columns) | {r.feature: r.level for r in levels.where("idx = 0").collect()}


def fit_preprocessing(train: DataFrame, numeric: list[str] = NUMERIC, categorical: list[str] = CATEGORICAL,
                      keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> Preprocessing:
    """Medians, category levels and population deviations after imputing, all of the train rows.

    ``keep`` may store the table of levels, which several later steps read.
    """
    levels = keep(category_levels(train, categorical))
    counts = {r.feature: r.n for r in levels.groupBy("feature").agg(F.count("*").alias("n")).collect()}
    pre = Preprocessing(numeric, categorical, levels, medians=exact_medians(train, numeric), modes=exact_modes(levels, categorical),
                        n_levels=dict.fromkeys(categorical, 0) | counts)
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(pre.medians[c]).cast("double")) for c in numeric]
    found = train.agg(F.count("*"), *[F.stddev_pop(v) for v in filled]).first()[1:]
    pre.scales = {c: s if s is not None and s == s and s > 0 else 1.0 for c, s in zip(numeric, found)}
    return pre


def class_weights(train: DataFrame, label: str = "y_purchase") -> dict[int, float]:
    """Balanced weights ``n / (2 * n_class)`` from the training rows."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    return {k: n / (2.0 * v) for k, v in counts.items() if v}


def with_weights(df: DataFrame, weights: dict[int, float], label: str = "y_purchase") -> DataFrame:
    w = F.lit(1.0)
    for k, v in weights.items():
        w = F.when(F.col(label) == k, F.lit(v)).otherwise(w)
    return df.withColumn("class_weight", w)


def vector_stages(numeric: list[str], categorical: list[str]) -> list:
    """Stages from encoded rows to one ``features`` vector of the named columns. Unseen levels are all zeros."""
    vec = [f"{c}__ohe" for c in categorical]
    one_hot = [OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical], outputCols=vec, dropLast=True, handleInvalid="keep")] if vec else []
    return [*one_hot, VectorAssembler(inputCols=[*numeric, *vec], outputCol="features", handleInvalid="keep")]


@dataclass
class BoostedSettings:
    """Boosted-tree settings; depth stands in for a leaf budget."""

    max_iter: int = 1000  # a bound only: the validation week stops the trees
    max_depth: int = 5
    step_size: float = 0.1
    min_instances_per_node: int = 50
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    validation_tol: float = 0.001
    seed: int = 42


#: Training rows of one task, and numbers in their feature vectors. Tree fits hold every row with all its features in
#: memory, zeros included, so rows with many category levels are dealt to more tasks.
ROWS_PER_TASK = 50_000
VALUES_PER_TASK = 1 << 24


def spread(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal rows with unique session keys to more tasks once the scan, which makes about one task per core, would give each too many."""
    n_rows = rows.count()
    if n_rows <= rows_per_task * rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    # In a fixed order, so that fits can be repeated.
    return rows.repartition(-(-n_rows // rows_per_task), *K).sortWithinPartitions(*K)


def fit_logistic(train: DataFrame, pre: Preprocessing, weights: dict[int, float]) -> PipelineModel:
    """Class-balanced logistic regression on the scaled features of encoded training rows.

    The L2 strength matches a unit inverse-regularisation constant on the
    summed loss: ``regParam = 1 / sum(weights)``.
    """
    data = with_weights(pre.scaled(spread(train)), weights)
    total = data.agg(F.sum("class_weight")).first()[0] or 0.0
    lr = LogisticRegression(featuresCol="features", labelCol="y_purchase", weightCol="class_weight",
                            standardization=False, regParam=1.0 / max(total, 1.0), elasticNetParam=0.0,
                            maxIter=100, tol=1e-6)
    return Pipeline(stages=[*vector_stages(pre.numeric, pre.categorical), lr]).fit(data)


def fit_boosted(train: DataFrame, validation: DataFrame, numeric: list[str], categorical: list[str], weights: dict[int, float],
                settings: BoostedSettings = BoostedSettings()) -> PipelineModel:
    """Class-balanced gradient-boosted trees on the named features of encoded rows, stopping early on the validation week."""
    rows = with_weights(train.withColumn("is_validation", F.lit(False)).unionByName(validation.withColumn("is_validation", F.lit(True))), weights)
    gbt = GBTClassifier(featuresCol="features", labelCol="y_purchase", weightCol="class_weight",
                        validationIndicatorCol="is_validation", maxIter=settings.max_iter,
                        maxDepth=settings.max_depth, stepSize=settings.step_size,
                        minInstancesPerNode=settings.min_instances_per_node,
                        subsamplingRate=settings.subsampling_rate,
                        featureSubsetStrategy=settings.feature_subset,
                        validationTol=settings.validation_tol, seed=settings.seed)
    # The vector's layout comes from the training rows alone; the validation week only stops the trees.
    encoder = Pipeline(stages=vector_stages(numeric, categorical)).fit(train)
    width = len(numeric) + (sum(encoder.stages[0].categorySizes) if categorical else 0)
    rows_per_task = min(ROWS_PER_TASK, -(-VALUES_PER_TASK // width))
    return PipelineModel(stages=[*encoder.stages, gbt.fit(encoder.transform(spread(rows, rows_per_task)))])


def positive_probability(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Append the model's probability of a purchase as column ``name``."""
    scored = model.transform(df)
    return scored.withColumn(name, vector_to_array("probability")[1])


@dataclass
class SigmoidCalibration:
    """``p = 1 / (1 + exp(a * s + b))`` fitted on held-out raw scores."""

    a: float
    b: float

    def apply(self, score_col: str = "raw_score"):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(self.a) * F.col(score_col) + F.lit(self.b)))


def fit_sigmoid(scored: DataFrame, score_col: str = "raw_score", label: str = "y_purchase") -> SigmoidCalibration:
    """Platt scaling with smoothed targets, fitted as an unpenalised logistic regression.

    A soft target ``t`` is the same cross-entropy as two rows, label 1 with
    weight ``t`` and label 0 with weight ``1 - t``, so Spark's logistic
    regression fits it exactly.
    """
    counts = {r[label]: r["n"] for r in scored.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    hi = (n_pos + 1.0) / (n_pos + 2.0)
    lo = 1.0 / (n_neg + 2.0)
    target = F.when(F.col(label) == 1, F.lit(hi)).otherwise(F.lit(lo))
    doubled = (scored.select(F.col(score_col).cast("double").alias("s"), target.alias("t"))
               .select("s", F.inline(F.array(
                   F.struct(F.lit(1.0).alias("y"), F.col("t").alias("w")),
                   F.struct(F.lit(0.0).alias("y"), (F.lit(1.0) - F.col("t")).alias("w"))))))
    data = VectorAssembler(inputCols=["s"], outputCol="features").transform(doubled)
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", regParam=0.0,
                            standardization=False, maxIter=100, tol=1e-9).fit(data)
    return SigmoidCalibration(a=-float(lr.coefficients[0]), b=-float(lr.intercept))


def slot_names(model: PipelineModel, encoded: DataFrame) -> list[tuple[str, int | None]]:
    """Feature of each slot of the assembled vector, and the index of its level for a category."""
    meta = model.transform(encoded.limit(0)).schema["features"].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for kind in meta.values() for a in kind)
    parts = [name.partition("__ohe_") for _, name in slots]
    return [(feature, int(level) if found else None) for feature, found, level in parts]


def coefficients(model: PipelineModel, encoded: DataFrame, levels: DataFrame) -> DataFrame:
    """``feature, level, coefficient`` of a logistic model, with its intercept."""
    lr = model.stages[-1]
    rows = [(*slot, float(c)) for slot, c in zip(slot_names(model, encoded), lr.coefficients.toArray())]
    slots = encoded.sparkSession.createDataFrame([*rows, ("(intercept)", None, float(lr.intercept))], "feature string, idx bigint, coefficient double")
    return slots.join(levels, ["feature", "idx"], "left").select("feature", "level", "coefficient")


def grouped_importance(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Sum the boosted model's feature importances into report groups, with each group's share."""
    spark = df.sparkSession
    trees = model.stages[-1]
    importances = trees.featureImportances.toArray().tolist()
    rows = [(feature, float(v)) for (feature, _), v in zip(slot_names(model, df), importances)]
    slots = spark.createDataFrame(rows, "feature string, importance double")
    groups = spark.createDataFrame([(f, g[1]) for f, g in FEATURE_GROUPS.items()], "feature string, feature_group string")
    agg = slots.join(groups, "feature", "left").groupBy(
        F.coalesce("feature_group", F.lit("other")).alias("feature_group")).agg(F.sum("importance").alias("importance"))
    total = F.sum("importance").over(Window.partitionBy())
    return agg.select("feature_group", "importance", (F.col("importance") / total).alias("importance_share"))
