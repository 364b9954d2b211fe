"""Current score per session and model from the streaming score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.columns import SESSION_KEY
from sessionflow.sources.events import PROPENSITY_SCORES_SCHEMA
from sessionflow.streaming.tables import VersionedTable, file_stream

KEY = [*SESSION_KEY, "model_name"]


def stream_scores(spark: SparkSession, scores_path: str, root: str, max_files_per_trigger: int | None = None) -> VersionedTable:
    """Keep the latest score per (session, model) as score rows arrive, in any order.

    A streaming aggregation holds one small state row per key (the best
    (scored_at, score, version) so far and the row count); every micro-batch
    emits the keys it changed, which are merged into the stored table. An
    older scoring arriving late cannot win the maximum. All waiting files make
    one micro-batch unless ``max_files_per_trigger`` limits it.
    """
    table = VersionedTable(spark, f"{root.rstrip('/')}/latest_scores", KEY)
    stream = file_stream(spark, scores_path, PROPENSITY_SCORES_SCHEMA, max_files_per_trigger).where(F.col("user_pseudo_id").isNotNull())
    state = stream.groupBy(*KEY).agg(F.max(F.struct("scored_at", "score", "model_version")).alias("b"),
                                     F.count(F.lit(1)).alias("n_scorings"))
    current = state.select(*KEY, F.col("b.model_version").alias("model_version"), F.col("b.score").alias("score"),
                           F.col("b.scored_at").alias("scored_at"), "n_scorings")

    staging = f"{root.rstrip('/')}/latest_scores_changes"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage the changed keys of this micro-batch (rewritten on replay), then merge.
        path = f"{staging}/v={batch_id:09d}"
        batch.write.mode("overwrite").parquet(path)
        changed = spark.read.parquet(path)
        table.merge(changed, changed.select(*KEY), batch_id)

    query = (current.writeStream.outputMode("update").foreachBatch(each_batch)
             .option("checkpointLocation", f"{root.rstrip('/')}/latest_scores_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table
