"""Jobs that keep reports in order: names to add to the dimensions, and daily counts restated as records arrive late."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.timefmt import utc_date
from eventloom.operators.enrich import current_versions
from eventloom.operators.records import RECORD_KEY
from eventloom.plans.activity import both_records
from eventloom.plans.sqlparts import CURRENT_NAMES_CTE, USER_RECORDS_CTE
from eventloom.session import checkpoint_root
from eventloom.sources.jdbc import table_key_lookup
from eventloom.sources.tables import read_table, table_path
from eventloom.streaming.sinks import MergeTable


# --- names to add ------------------------------------------------------------------------

def without_name(recs: DataFrame, column: str, kind: str, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Values of ``column`` for which ``find`` has no row (``unknown``) or no name (``unnamed``), with their records.

    ``find`` gets every value once and returns the rows ``(column, name)`` that it knows.
    """
    cited = recs.groupBy(column).agg(F.count(F.lit(1)).alias("records"), F.min("kts").alias("first_kts"), F.max("kts").alias("last_kts"))
    known = find(cited.select(column)).select(column, "name", F.lit(True).alias("_known"))
    reason = F.when(F.col("_known").isNull(), F.lit("unknown")).when(F.col("name").isNull(), F.lit("unnamed"))
    return cited.join(known, column, "left").withColumn("reason", reason).filter("reason is not null").select(
        F.lit(kind).alias("kind"), F.col(column).alias("id"), "reason", "records", "first_kts", "last_kts")


def missing_names_report(spark: SparkSession, folder: str) -> DataFrame:
    """Users and activities that the log cites but that have no name on file, with the records affected."""
    recs = both_records(read_table(spark, folder, "activity_log"), ["uid", "aid", "kts"])
    users = without_name(recs, "uid", "user", table_key_lookup(table_path(folder, "app_users"), "uid", ["name"]))
    names = current_versions(read_table(spark, folder, "activities"))
    return users.unionByName(without_name(recs, "aid", "activity", lambda cited: names.join(cited, "aid", "left_semi")))


# --- daily counts ------------------------------------------------------------------------

def restate_days(log: DataFrame, landed: MergeTable, published: str) -> None:
    """Take in new log records and publish the counts of every day that they touch anew.

    ``landed`` keeps each record once under the day of its event, so a day is counted from its
    own records only and other days stay as they are. A run that is repeated, or that
    was broken off, gives the same table.
    """
    spark = log.sparkSession
    recs = both_records(log, ["aid", "event_time", "kts"], True).withColumn("event_date", utc_date(F.col("event_time"))).drop("event_time")
    landed.merge_batch(recs, 0, uuid.uuid4().hex)
    days = [row[0] for row in recs.select("event_date").distinct().collect()]
    if not days:
        return
    closes = F.unix_date(F.date_add("event_date", 1)).cast("long") * 86_400_000_000
    counts = landed.read(spark).filter(F.col("event_date").isin(days)).groupBy("event_date", "aid").agg(
        F.count_if(F.unix_micros("kts") < closes).alias("at_close"), F.count(F.lit(1)).alias("final_count"),
        utc_date(F.max("kts")).alias("last_change"))
    (counts.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(published))


def daily_counts_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's records per activity as known at midnight and as known now, with the date of the last change."""
    place = f"{checkpoint_root(spark)}/eventloom-days-{uuid.uuid4().hex}"
    restate_days(read_table(spark, folder, "activity_log"), MergeTable(f"{place}/records", RECORD_KEY), f"{place}/published")
    kinds = "aid string, at_close long, final_count long, last_change date, event_date date"
    return spark.read.schema(kinds).parquet(f"{place}/published").select("event_date", "aid", "at_close", "final_count", "last_change")


# --- reference SQL -----------------------------------------------------------------------

MISSING_NAMES_SQL = "WITH " + USER_RECORDS_CTE + "," + CURRENT_NAMES_CTE + """,
c AS (SELECT 'user' AS kind, uid AS id, count(*) AS records, min(kts) AS first_kts, max(kts) AS last_kts FROM u GROUP BY uid
      UNION ALL SELECT 'activity', aid, count(*), min(kts), max(kts) FROM u GROUP BY aid),
f AS (SELECT 'user' AS kind, uid AS id, name FROM app_users UNION ALL SELECT 'activity', aid, name FROM names)
SELECT c.kind, c.id, CASE WHEN f.id IS NULL THEN 'unknown' ELSE 'unnamed' END AS reason, records, first_kts, last_kts
FROM c LEFT JOIN f ON f.kind = c.kind AND f.id = c.id WHERE f.name IS NULL"""

DAILY_COUNTS_SQL = "WITH " + USER_RECORDS_CTE + """,
d AS (SELECT aid, CAST(timezone('UTC', event_time) AS DATE) AS event_date, timezone('UTC', kts) AS came FROM u WHERE event_time IS NOT NULL)
SELECT event_date, aid, count(*) FILTER (WHERE came < event_date + INTERVAL 1 DAY) AS at_close, count(*) AS final_count,
       CAST(max(came) AS DATE) AS last_change
FROM d GROUP BY event_date, aid"""
