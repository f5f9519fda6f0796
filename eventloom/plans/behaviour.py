"""How users behave over time: funnels, retention, name versions in use and floods of records.

The jobs read the whole ``activity_log``. Every record counts once, however often it was
redelivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions.timefmt import utc_date
from eventloom.operators import enrich, records
from eventloom.operators.running import ROWS_PER_BUCKET, number_rows
from eventloom.plans.activity import both_records
from eventloom.plans.sqlparts import ACTIVITY_PARSED_CTE, REPLIES_RESOLVED_CTE, USER_RECORDS_CTE
from eventloom.sources.tables import read_table

# Event types of the conversion steps, in order.
FUNNEL = (1, 2, 3, 4)
FLOOD_RUN = 5
HOUR_S = 3600


# --- conversion ------------------------------------------------------------------------

def _advance(step: Column, events: Column) -> Column:
    """The step reached from ``step`` after ordered events, each of which leads one step on or nowhere."""
    return F.aggregate(events, step, lambda at, e: F.when(e["step"] == at + 1, at + 1).otherwise(at))


def steps_reached(recs: DataFrame, funnel: tuple[int, ...] = FUNNEL) -> DataFrame:
    """``(uid, aid, reached)``: how many steps of the funnel each user went through in order.

    Each hour of a user is reduced to the step it leads to from every step it may start
    at, then the hours are chained. An hour has at most 3600 different events a type, so
    no task holds a busy user's records.
    """
    step = F.array_position(F.array(*map(F.lit, funnel)), F.col("event_type")).cast("int")
    second = F.unix_seconds("event_time")
    event = F.when(step > 0, F.struct(second.alias("at"), step.alias("step")))
    hours = recs.groupBy("uid", "aid", F.floor(second / HOUR_S).alias("hour")).agg(
        F.sort_array(F.collect_set(event)).alias("events"))
    moves = F.transform(F.sequence(F.lit(0), F.lit(len(funnel))), lambda start: _advance(start, F.col("events")))
    chained = hours.select("uid", "aid", "hour", moves.alias("moves")).groupBy("uid", "aid").agg(
        F.sort_array(F.collect_list(F.struct("hour", "moves"))).alias("hours"))
    return chained.select("uid", "aid", F.aggregate(
        "hours", F.lit(0), lambda at, h: F.get(h["moves"], at)).alias("reached"))


def activity_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users of each activity who reach event type 1, then 2, 3 and 4, each at or after the one before."""
    # Copies of a record cannot change the order of a user's events.
    recs = both_records(read_table(spark, folder, "activity_log"), ["uid", "aid", "event_type", "event_time"], True, False)
    return steps_reached(recs).groupBy("aid").agg(*[
        F.count_if(F.col("reached") >= n).alias(f"step{n}") for n in range(1, len(FUNNEL) + 1)])


# --- retention -------------------------------------------------------------------------

def activity_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users per day of first activity and number of days after it on which they were active."""
    recs = both_records(read_table(spark, folder, "activity_log"), ["uid", "event_time"], True, False)
    days = recs.groupBy("uid").agg(F.collect_set(utc_date(F.col("event_time"))).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    counted = active.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_later")).agg(
        F.count(F.lit(1)).alias("users"))
    # Day 0 has every user of the cohort.
    whole = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_date"))
    return counted.select("cohort_date", "days_later", whole.alias("cohort_users"), "users")


# --- versions in force -------------------------------------------------------------------

def version_periods(dim: DataFrame) -> DataFrame:
    """``(aid, version, name, since, until)``: when each version was the highest one known."""
    known = dim.dropDuplicates(["aid", "version"])
    by_time = Window.partitionBy("aid").orderBy("updated_at", F.desc("version"))
    before = F.max("version").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    leading = known.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col("version") > F.col("_before")))
    return leading.select("aid", "version", "name", F.col("updated_at").alias("since"),
                          F.lead("updated_at").over(Window.partitionBy("aid").orderBy("updated_at")).alias("until"))


def activity_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Records and users of each activity under the version in force when the records arrived."""
    recs = both_records(read_table(spark, folder, "activity_log"), ["uid", "aid", "kts"])
    periods = version_periods(read_table(spark, folder, "activities")).withColumnRenamed("aid", "_aid")
    in_force = ((F.col("aid") == F.col("_aid")) & (F.col("kts") >= F.col("since"))
                & (F.col("until").isNull() | (F.col("kts") < F.col("until"))))
    return recs.join(periods, in_force, "left").groupBy("aid", "version", "name").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("uid").alias("users"))


# --- points to ask about again -----------------------------------------------------------

def geocode_retry_list(spark: SparkSession, folder: str) -> DataFrame:
    """Points without a usable service reply, why, and how many records wait for them.

    Points that cannot exist on earth are left out, as no service will ever place them.
    """
    recs = records.valid_activity(read_table(spark, folder, "activity_log"), (records.GEO_TOPIC,), False,
                                  ["longitude", "latitude"])
    # NaN is greater than any number, so it lies outside both ranges.
    waiting = (recs.filter(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))
               .groupBy(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
               .agg(F.count(F.lit(1)).alias("records")))
    replies = enrich.resolve_replies(read_table(spark, folder, "geo_replies")).select("lon", "lat", "replies", "outcome")
    reason = F.coalesce("outcome", F.lit("missing"))
    return (waiting.join(replies, ["lon", "lat"], "left").filter(~reason.isin("province", "empty"))
            .select("lon", "lat", reason.alias("reason"), "records",
                    F.coalesce("replies", F.lit(0)).cast("long").alias("attempts")))


# --- floods ------------------------------------------------------------------------------

def user_flood_watch(spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """First and last broker time and distinct activities of every five consecutive records of a user."""
    log = read_table(spark, folder, "activity_log")
    recs = both_records(log, ["uid", "aid", "kts"])
    numbered = number_rows(recs, ["uid"], ["kts", "topic", "kpartition", "koffset"], "_n", rows_per_bucket, log)
    runs = numbered.groupBy("uid", F.floor((F.col("_n") - 1) / FLOOD_RUN).cast("long").alias("run_no")).agg(
        F.min("kts").alias("first_kts"), F.max("kts").alias("last_kts"),
        F.size(F.collect_set("aid")).cast("long").alias("activities"), F.count(F.lit(1)).alias("_rows"))
    return runs.filter(F.col("_rows") == FLOOD_RUN).drop("_rows")


# --- reference SQL -----------------------------------------------------------------------

CONVERSION_FUNNEL_SQL = "WITH " + USER_RECORDS_CTE + """,
e AS (SELECT uid, aid, event_type, event_time FROM u WHERE event_time IS NOT NULL),
a AS (SELECT uid, aid, min(event_time) FILTER (WHERE event_type = 1) AS t FROM e GROUP BY ALL),
b AS (SELECT a.uid, a.aid, a.t AS t1, min(e.event_time) AS t FROM a LEFT JOIN e
      ON e.uid = a.uid AND e.aid = a.aid AND e.event_type = 2 AND e.event_time >= a.t GROUP BY ALL),
c AS (SELECT b.uid, b.aid, t1, b.t AS t2, min(e.event_time) AS t FROM b LEFT JOIN e
      ON e.uid = b.uid AND e.aid = b.aid AND e.event_type = 3 AND e.event_time >= b.t GROUP BY ALL),
d AS (SELECT c.uid, c.aid, t1, t2, c.t AS t3, min(e.event_time) AS t4 FROM c LEFT JOIN e
      ON e.uid = c.uid AND e.aid = c.aid AND e.event_type = 4 AND e.event_time >= c.t GROUP BY ALL)
SELECT aid, count(t1) AS step1, count(t2) AS step2, count(t3) AS step3, count(t4) AS step4 FROM d GROUP BY aid"""

RETENTION_SQL = "WITH " + USER_RECORDS_CTE + """,
d AS (SELECT DISTINCT uid, CAST(timezone('UTC', event_time) AS DATE) AS day FROM u WHERE event_time IS NOT NULL),
c AS (SELECT uid, min(day) AS cohort_date FROM d GROUP BY uid),
n AS (SELECT cohort_date, count(*) AS cohort_users FROM c GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_later, cohort_users, count(*) AS users
FROM d JOIN c USING (uid) JOIN n USING (cohort_date) GROUP BY ALL"""

VERSION_USAGE_SQL = "WITH " + USER_RECORDS_CTE + """,
v AS (SELECT u.*, (SELECT max(version) FROM activities a WHERE a.aid = u.aid AND a.updated_at <= u.kts) AS version FROM u),
names AS (SELECT DISTINCT aid, version, name FROM activities)
SELECT v.aid, v.version, n.name, count(*) AS records, count(DISTINCT uid) AS users
FROM v LEFT JOIN names n ON n.aid = v.aid AND n.version = v.version GROUP BY ALL"""

GEOCODE_RETRY_SQL = "WITH " + ACTIVITY_PARSED_CTE + "," + REPLIES_RESOLVED_CTE + """
SELECT a.lon, a.lat, coalesce(any_value(r.outcome), 'missing') AS reason, count(*) AS records,
       coalesce(any_value(r.replies), 0) AS attempts
FROM act a LEFT JOIN rep_resolved r ON a.lon = r.lon AND a.lat = r.lat
WHERE a.valid AND a.topic = 'act.geo' AND abs(a.lon) <= 180 AND abs(a.lat) <= 90
  AND (r.outcome IS NULL OR r.outcome NOT IN ('province', 'empty'))
GROUP BY a.lon, a.lat"""

FLOOD_WATCH_SQL = "WITH " + USER_RECORDS_CTE + """,
n AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY kts, topic, kpartition, koffset) - 1 AS i FROM u)
SELECT uid, i // 5 AS run_no, min(kts) AS first_kts, max(kts) AS last_kts, count(DISTINCT aid) AS activities
FROM n GROUP BY uid, i // 5 HAVING count(*) = 5"""
