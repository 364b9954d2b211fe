"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.line_runs import delete_repeated_lines
from sessionflow.llm.mixing import mix_sources
from sessionflow.llm.near_duplicates import near_duplicates
from sessionflow.llm.packing import pack
from sessionflow.llm.quality import judge, trusted_sample
from sessionflow.llm.staging import Staging


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    trusted = trusted_sample(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _chosen(docs, judge(docs, trusted, Staging(spark, "pipeline")).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs, and documents of which nothing is left."""
    left = delete_repeated_lines(docs, Staging(spark, "pipeline"))
    return left.filter((F.col("removed_lines") == 0) | F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))).withColumn(
        "n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicates(docs, Staging(spark, "pipeline"))
    return _chosen(docs, groups.filter("doc_id = component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks; a second copy gets a negative id of its own. Given ids are not negative."""
    mixed = mix_sources(docs, Staging(spark, "pipeline")).select(F.struct("doc_id", "copies").alias("mixed"))
    # Whole rows as one column, so that no names can clash.
    joined = docs.select(F.struct("*").alias("doc")).join(mixed, F.col("doc.doc_id") == F.col("mixed.doc_id")).filter("mixed.copies > 0")
    repeated = joined.select("doc", F.explode(F.sequence(F.lit(1), F.col("mixed.copies"))).alias("copy"))
    doc_id = F.when(F.col("copy") == 1, F.col("doc.doc_id")).otherwise(-1 - F.col("doc.doc_id"))
    return repeated.select(*[(doc_id if c == "doc_id" else F.col("doc")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1024."""
    return pack(docs, Staging(spark, "pipeline"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the stored table of the one before."""
    stage = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage.write(step(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
