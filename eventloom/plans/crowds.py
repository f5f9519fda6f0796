"""What users do together: related activities, ways from one activity to the next, and the fullest moment of each.

The jobs read the whole ``activity_log``. Every record counts once, however often it was redelivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.operators.running import ROWS_PER_BUCKET, previous_row, running_aggregate
from eventloom.operators.windows import session_summary
from eventloom.plans.activity import both_records
from eventloom.plans.sqlparts import USER_RECORDS_CTE
from eventloom.session import materialise
from eventloom.sources.tables import read_table

# A user who is silent for longer has left.
STAY_US = 30 * 60 * 1_000_000


def related_activities(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """For each activity, the others whose users overlap most with its own.

    Each user is reduced to the set of their activities, and equal sets are counted together,
    so pairs are made of activities, of which there are few, and never of records or users.
    """
    # Copies of a record cannot change a user's set.
    recs = both_records(read_table(spark, folder, "activity_log"), ["uid", "aid"], dedupe=False)
    sets = (recs.groupBy("uid").agg(F.sort_array(F.collect_set("aid")).alias("aids"))
            .groupBy("aids").agg(F.count(F.lit(1)).alias("n")))
    members = sets.select(F.explode("aids").alias("aid"), "n").groupBy("aid").agg(F.sum("n").alias("users"))
    pairs = F.flatten(F.transform("aids", lambda a, i: F.transform(
        F.slice("aids", i + 2, F.size("aids")), lambda b: F.struct(a.alias("aid"), b.alias("related_aid")))))
    shared = sets.select("n", F.inline(pairs)).groupBy("aid", "related_aid").agg(F.sum("n").alias("shared_users"))
    both = shared.unionByName(shared.select(F.col("related_aid").alias("aid"), F.col("aid").alias("related_aid"), "shared_users"))
    sized = both.join(members, "aid").join(members.select(F.col("aid").alias("related_aid"), F.col("users").alias("others")), "related_aid")
    scored = sized.withColumn("similarity", F.col("shared_users") / (F.col("users") + F.col("others") - F.col("shared_users")))
    order = Window.partitionBy("aid").orderBy(F.desc("similarity"), "related_aid")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select("aid", "rank", "related_aid", "shared_users", "similarity"))


def activity_transitions(spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """How often users go straight from one activity to the next, at most 30 minutes later, and how many users do."""
    recs = both_records(read_table(spark, folder, "activity_log"), ["uid", "aid", "event_time", "kts"], True)
    steps = previous_row(recs, ["uid"], ["event_time", "kts", "topic", "kpartition", "koffset"], ["aid", "event_time"],
                         "_before", rows_per_bucket)
    apart = F.unix_micros("event_time") - F.unix_micros("_before.event_time")
    return steps.filter(apart <= STAY_US).groupBy(F.col("_before.aid").alias("from_aid"), F.col("aid").alias("to_aid")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("uid").alias("users"))


def activity_peak_users(spark: SparkSession, folder: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The most users present in each activity at one moment, and when that was first so.

    A record keeps its user present for 30 minutes. Stays become arrivals and departures, which
    are summed up in order of time.
    """
    log = read_table(spark, folder, "activity_log")
    recs = both_records(log, ["uid", "aid", "event_time"], True, False)
    stays = session_summary(recs, ["uid", "aid"], "event_time", STAY_US, [], range_source=log)
    turns = stays.select("aid", F.inline(F.array(
        F.struct(F.col("session_start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("session_end").alias("at"), F.lit(-1).alias("change")))))
    # The running sum reads its rows several times; written down, they are worked out once.
    changes = materialise(turns.groupBy("aid", "at").agg(F.sum("change").alias("change")))
    present = running_aggregate(changes, ["aid"], ["at"], "change", "sum", "users", rows_per_bucket=rows_per_bucket)
    best = present.groupBy("aid").agg(F.min(F.struct((-F.col("users")).alias("fewest"), "at")).alias("best"))
    return best.select("aid", (-F.col("best.fewest")).alias("peak_users"), F.col("best.at").alias("peak_at"))


# --- reference SQL -----------------------------------------------------------------------

RELATED_SQL = "WITH " + USER_RECORDS_CTE + """,
m AS (SELECT DISTINCT uid, aid FROM u),
n AS (SELECT aid, count(*) AS users FROM m GROUP BY aid),
p AS (SELECT a.aid, b.aid AS related_aid, count(*) AS shared_users FROM m a JOIN m b ON a.uid = b.uid AND a.aid <> b.aid GROUP BY ALL),
s AS (SELECT p.*, shared_users / (x.users + y.users - shared_users) AS similarity
      FROM p JOIN n x ON x.aid = p.aid JOIN n y ON y.aid = p.related_aid),
r AS (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY similarity DESC, related_aid) AS rank FROM s)
SELECT aid, rank, related_aid, shared_users, similarity FROM r WHERE rank <= 10"""

TRANSITIONS_SQL = "WITH " + USER_RECORDS_CTE + """,
n AS (SELECT uid, aid AS to_aid, event_time, lag(aid) OVER w AS from_aid, lag(event_time) OVER w AS before
      FROM u WHERE event_time IS NOT NULL
      WINDOW w AS (PARTITION BY uid ORDER BY event_time, kts, topic, kpartition, koffset))
SELECT from_aid, to_aid, count(*) AS moves, count(DISTINCT uid) AS users
FROM n WHERE event_time - before <= INTERVAL 30 MINUTE GROUP BY ALL"""

PEAK_USERS_SQL = "WITH " + USER_RECORDS_CTE + """,
e AS (SELECT DISTINCT uid, aid, event_time AS t FROM u WHERE event_time IS NOT NULL),
moments AS (SELECT DISTINCT aid, t FROM e),
c AS (SELECT m.aid, m.t, count(DISTINCT e.uid) AS users FROM moments m
      JOIN e ON e.aid = m.aid AND e.t <= m.t AND m.t < e.t + INTERVAL 30 MINUTE GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY aid ORDER BY users DESC, t) AS rn FROM c)
SELECT aid, users AS peak_users, t AS peak_at FROM r WHERE rn = 1"""
