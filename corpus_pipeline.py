"""Training-corpus pipeline: from raw documents to a weighted mix of clean ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import decontaminate, fingerprints, mixing, personal, quality
from eventloom.llm.common import materialise


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality(docs, quality.labelled(spark, sf_dir))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.ACCEPT)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    groups = fingerprints.group_near_copies(docs)
    return docs.join(materialise(groups.where("doc_id <> component_id").select("doc_id")), "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaks = materialise(decontaminate.find_items(docs, benchmark).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their personal data replaced by its kind."""
    found = personal.find_personal_data(docs)
    text = personal.masked(F.col("text"), F.concat("fixed_spans", "found_spans"))
    return found.select(*[(text if c == "text" else F.col(c)).alias(c) for c in docs.columns]).withColumn(
        "n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark items", drop_leaks),
    ("personal data", mask_personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on what the one before it kept."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
