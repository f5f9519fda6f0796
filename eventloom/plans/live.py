"""Stream jobs over stored tables: each reads its table as a stream to the end and returns what the stream wrote.

State, checkpoints and results go to a new folder in the cluster's shared checkpoint folder.
For a stream that goes on, start the same jobs from ``eventloom.streaming`` with places of your own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import records
from eventloom.plans.activity import both_records
from eventloom.plans.behaviour import FLOOD_RUN
from eventloom.plans.sqlparts import USER_RECORDS_CTE
from eventloom.plans.traffic import TRAFFIC_PARSED_CTE, in_calendar
from eventloom.session import checkpoint_root
from eventloom.sources.tables import stream_table
from eventloom.streaming import processors, traces
from eventloom.streaming.jobs import dedupe_records, run_to_end
from eventloom.streaming.sinks import KeyedStore


def _place(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/eventloom-live-{uuid.uuid4().hex}"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    log = stream_table(spark, folder, "activity_log")
    return dedupe_records(both_records(log, ["uid", "aid", "kts"], dedupe=False), None)


def user_participation_trace(spark: SparkSession, folder: str) -> DataFrame:
    """With each activity record, how often its user has joined that activity so far, and how many activities in all."""
    place = _place(spark)
    recs = _records(spark, folder)
    run_to_end(traces.participation_stream(recs, f"{place}/out", f"{place}/check"))
    return spark.read.parquet(f"{place}/out").drop("batch_id")


def user_flood_watch(spark: SparkSession, folder: str) -> DataFrame:
    """First and last broker time and distinct activities of every five consecutive records of a user."""
    place = _place(spark)
    recs = _records(spark, folder)
    run_to_end(traces.count_window_stream(
        recs, ["uid"], traces.ARRIVAL, FLOOD_RUN,
        [F.min("kts").alias("first_kts"), F.max("kts").alias("last_kts"), F.size(F.collect_set("aid")).cast("long").alias("activities")],
        f"{place}/out", f"{place}/check", "run_no"))
    return spark.read.parquet(f"{place}/out").drop("batch_id")


def busiest_sensors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest sensors of the last 10 s, every 5 s of event time, under a 2 s watermark delay."""
    place = _place(spark)
    rankings = traces.WindowRankings(f"{place}/out", f"{place}/check")
    readings = in_calendar(records.valid_traffic(stream_table(spark, folder, "traffic_lines")))
    run_to_end(rankings.start(readings))
    return rankings.read(spark, complete=True)


def sensor_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of more than 5 s of every sensor; the last one of each still lasts when the table ends."""
    place = _place(spark)
    alerts = KeyedStore(f"{place}/alerts", ["sensor", "silent_since"])
    processors.watch_until_silent(records.valid_traffic(stream_table(spark, folder, "traffic_lines"), 2), alerts, f"{place}/check")
    return processors.current_alerts(spark, alerts)


# --- reference SQL -----------------------------------------------------------------------

PARTICIPATION_SQL = "WITH " + USER_RECORDS_CTE + """,
n AS (SELECT *, row_number() OVER (PARTITION BY uid, aid ORDER BY kts, topic, kpartition, koffset) AS times_so_far FROM u)
SELECT topic, kpartition, koffset, uid, aid, times_so_far, CAST(count(*) FILTER (WHERE times_so_far = 1) OVER (
       PARTITION BY uid ORDER BY kts, topic, kpartition, koffset ROWS UNBOUNDED PRECEDING) AS BIGINT) AS activities_so_far
FROM n"""

SILENCE_SQL = f"""WITH {TRAFFIC_PARSED_CTE},
n AS (SELECT sensor, arrival_ts, lead(arrival_ts) OVER (PARTITION BY sensor ORDER BY arrival_ts, seq) AS next FROM tr2)
SELECT sensor, arrival_ts AS silent_since, next AS resumed_at FROM n
WHERE next IS NULL OR next - arrival_ts > INTERVAL 5 SECOND"""
