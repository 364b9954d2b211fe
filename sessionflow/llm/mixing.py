"""Mix sources to target weights: entropy balancing with document rates rounded into whole copies.

Among all mixes whose words per source meet the targets, the one closest to taking every document
once (least relative entropy) takes each document at the rate ``min(cap, exp(lambda * size))`` with
one ``lambda`` per source. The dual is convex; Newton steps find all sources' ``lambda`` together,
each step one aggregation over counts of documents per source and size.

Rates depend on source and size alone, so copies are dealt out per such class, largest sizes first,
with the rounding error carried on to the next smaller size. What is left in the end is less than
the smallest documents' size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.llm.staging import Staging

WORD = r"[^\x20\x09-\x0D]+"
_SPREAD = 256  # parts in which a class of equal documents is ranked
_TOLERANCE = 1e-6
_STEPS = 60


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...] = (5, 2, 1), cap: float = 2.0) -> DataFrame:
    """Words wanted from each source.

    Sources in code-point order, null last, have ``weights`` in turn and share ``share`` times all
    words. No target passes ``cap`` times its source's words; the excess goes to the others by weight.
    ``sizes``: ``source`` and ``source_size``, one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    rated = sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words per weight for sources below their cap; only rises
    while True:
        full = F.col("_w") * level >= cap * F.col("source_size")
        capped, open_weight = rated.agg(F.sum(F.when(full, cap * F.col("source_size")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("_w")))).first()
        new = (total - capped) / open_weight if open_weight else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return rated.select("source", "source_size", F.least(F.col("_w") * level, cap * F.col("source_size")).alias("target"))


def mix_sources(docs: DataFrame, stage: Staging, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), cap: int = 2) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``cap``) to every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A null source is a source of its own; a
    text without words has size 0 and is taken once, which adds no words. Reruns agree: copies
    depend on ids and texts only.
    """
    sized = stage.write(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                                    F.pmod(F.xxhash64("doc_id"), F.lit(_SPREAD)).alias("part")), "sizes")
    parts = stage.write(sized.groupBy("source", "size", "part").agg(F.count("*").alias("n")), "parts")
    classes = stage.write(parts.groupBy("source", "size").agg(F.sum("n").alias("n")), "classes")
    targets = stage.write(source_targets(classes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), share, weights, cap), "targets")

    # Bracketed Newton: lambda * mean size stays within (low, high); a step that leaves it halves the bracket.
    same = F.col("c.source").eqNullSafe(F.col("s.source"))
    state = stage.write(classes.filter("size > 0").groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean")).alias("c")
                        .join(targets.alias("s"), same).select("s.source", "mean", "target", "source_size", F.lit(0.0).alias("x"),
                                                               F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(1.0).alias("error")), "state0")
    for step in range(1, _STEPS):
        z = F.col("size") / F.col("mean")
        rate = F.least(F.lit(float(cap)), F.exp(F.least(F.col("x") * z, F.lit(50.0))))
        got = (classes.filter("size > 0").alias("c").join(state.alias("s"), same)
               .select("s.*", (F.col("n") * F.col("size") * rate).alias("f"), F.when(rate < cap, F.col("n") * F.col("size") * rate * z).otherwise(0.0).alias("g"))
               .groupBy("source", "mean", "target", "source_size", "x", "low", "high").agg(F.sum("f").alias("f"), F.sum("g").alias("g")))
        over = F.col("f") > F.col("target")
        moved = (got.withColumns({"low": F.when(over, F.col("low")).otherwise(F.col("x")), "high": F.when(over, F.col("x")).otherwise(F.col("high")),
                                  "newton": F.col("x") + F.when(F.col("g") > 0, (F.col("target") - F.col("f")) / F.col("g"))})
                 .withColumn("x", F.when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                             .otherwise((F.col("low") + F.col("high")) / 2))
                 .select("source", "mean", "target", "source_size", "x", "low", "high", (F.abs(F.col("f") - F.col("target")) / F.col("source_size")).alias("error")))
        state = stage.write(moved, f"state{step}")
        stage.drop(f"state{step - 1}")
        # A source that must be taken cap times in full has its solution at infinity.
        if (state.filter(F.col("target") < cap * F.col("source_size") * (1 - 1e-9)).agg(F.max("error")).first()[0] or 0) < _TOLERANCE:
            break

    rate = (F.when(F.col("target") >= cap * F.col("source_size") * (1 - 1e-9), float(cap))
            .otherwise(F.least(F.lit(float(cap)), F.exp(F.least(F.col("x") * F.col("size") / F.col("mean"), F.lit(50.0))))))
    rated = classes.filter("size > 0").alias("c").join(state.alias("s"), same).select("c.source", "size", "n", rate.alias("rate"))

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        """Whole copies for each size of one source; there are no more rows than distinct sizes."""
        rows, carry, copies = rows.sort_values("size", ascending=False), 0.0, []
        for size, n, want in zip(rows["size"].tolist(), rows["n"].tolist(), (rows["n"] * rows["rate"]).tolist()):
            taken = min(cap * n, max(0, round(want + carry / size)))
            carry += (want - taken) * size
            copies.append(taken)
        return rows.assign(taken=copies)[["source", "size", "n", "taken"]]

    dealt = rated.groupBy("source").applyInPandas(deal, "source string, size bigint, n bigint, taken bigint")
    upto = Window.partitionBy("p.source", "p.size").orderBy("part")
    seen = F.sum("p.n").over(upto)
    # Each part of a class gets its share of the copies; the shares add up to the whole.
    shares = (parts.alias("p").join(dealt.alias("d"), F.col("p.source").eqNullSafe(F.col("d.source")) & (F.col("p.size") == F.col("d.size")))
              .select("p.source", "p.size", "part", F.col("p.n").alias("n"),
                      (F.floor(F.col("taken") * seen / F.col("d.n")) - F.floor(F.col("taken") * (seen - F.col("p.n")) / F.col("d.n"))).alias("taken")))
    shares = stage.write(shares, "shares")
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    copies = F.floor(F.col("h.taken") / F.col("h.n")) + (F.col("place") <= F.col("h.taken") % F.col("h.n")).cast("bigint")
    return (sized.withColumn("place", place).alias("d")
            .join(shares.alias("h"), F.col("d.source").eqNullSafe(F.col("h.source")) & (F.col("d.size") == F.col("h.size")) & (F.col("d.part") == F.col("h.part")), "left")
            .select("doc_id", F.col("d.source").alias("source"), F.col("d.size").alias("size"), F.coalesce(copies, F.lit(1)).alias("copies")).alias("d")
            .join(targets.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("doc_id", "d.source", "size", "source_size", "target", "copies"))


def mixed_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix at 150% of the corpus takes from every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mixed = mix_sources(docs, Staging(spark, "mixing"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
