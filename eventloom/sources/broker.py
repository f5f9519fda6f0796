"""Broker (Kafka-style) records.

A broker record is identified by (topic, partition, offset) and carries a
timestamp, an optional key and a value. Batch jobs read records that were
landed as a table with columns ``topic, kpartition, koffset, kts, msg_key, line``;
stream jobs read either a Kafka cluster (when the connector is on the class
path) or a landing folder of such record files, replayed in file order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def _topic_list(topics: str | list[str]) -> list[str]:
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    names = [t.strip() for t in names if t.strip()]
    if not names:
        raise ValueError("at least one topic is required")
    return names


def read_topics(records: DataFrame, topics: str | list[str]) -> DataFrame:
    """Records of the listed topics, each (topic, partition, offset) once.

    Returns ``topic, kpartition, koffset, kts, key, value`` with the value decoded
    as text and the key null when absent.
    """
    picked = records.filter(F.col("topic").isin(_topic_list(topics)))
    return picked.select("topic", "kpartition", "koffset", "kts", F.col("msg_key").alias("key"),
                         F.col("line").alias("value")).distinct()


def topic_pattern_filter(pattern: str) -> F.Column:
    """Whole-name regular-expression match on ``topic`` (``wc-topic-[0-9]`` excludes ``wc-topic-12``)."""
    re.compile(pattern)
    return F.col("topic").rlike("^(?:" + pattern + r")\z")


def read_pattern(records: DataFrame, pattern: str) -> DataFrame:
    """Rows of every topic whose whole name matches ``pattern``, unchanged."""
    return records.filter(topic_pattern_filter(pattern))


def kafka_stream(spark: SparkSession, bootstrap: str, starting: str, topics: str | list[str] | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Kafka records as a stream of broker-record columns.

    ``starting`` (``earliest``, ``latest`` or per-partition offsets as JSON) and
    exactly one of ``topics`` and ``pattern`` are required; offsets are kept in
    the query's checkpoint, so a restarted query resumes where it stopped.
    """
    if not starting:
        raise ValueError("a starting position is required")
    if (topics is None) == (pattern is None):
        raise ValueError("give either topics or pattern")
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("startingOffsets", starting))
    reader = reader.option("subscribe", ",".join(_topic_list(topics))) if topics else \
        reader.option("subscribePattern", pattern)
    return reader.load().select(
        "topic", F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
        F.col("timestamp").alias("kts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("line"))


def landed_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of record files (parquet) arriving in ``folder``; progress lives in the checkpoint."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
