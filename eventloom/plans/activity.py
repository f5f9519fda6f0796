"""Jobs over broker activity messages, the activity dimension, boxes and geocoder replies.

Every job reads whole tables from a folder (``activity_log``, ``activities``,
``province_boxes``, ``geo_replies``, ``app_users``), parses with
``eventloom.operators.records`` and counts each broker record (topic, partition,
offset) once, however often it was redelivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions.timefmt import utc_date
from eventloom.operators import enrich, lateness, records, windows
from eventloom.operators.partitions import spread
from eventloom.operators.records import GEO_TOPIC, PROV_TOPIC, RECORD_KEY
from eventloom.operators.running import ROWS_PER_BUCKET, running_aggregate
from eventloom.plans.sqlparts import (
    ACTIVITY_PARSED_CTE, BOX_PROVINCE_CTE, CURRENT_NAMES_CTE, REPLIES_RESOLVED_CTE, bucket_sql,
)
from eventloom.sources.tables import read_table

# Hash that holds activity counts in the key-value store.
ACTIVITY_COUNT_HASH = "act_count"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_log")


def geo_records(log: DataFrame, columns: list[str], require_time: bool = False) -> DataFrame:
    return records.valid_activity(log, (GEO_TOPIC,), require_time, columns, rows=log.count())


def prov_records(log: DataFrame, columns: list[str], require_time: bool = False) -> DataFrame:
    return records.valid_activity(log, (PROV_TOPIC,), require_time, columns, rows=log.count())


def both_records(log: DataFrame, columns: list[str], require_time: bool = False, dedupe: bool = True) -> DataFrame:
    """Valid records of both line forms for jobs that read no coordinates, which may then be anything."""
    return records.valid_activity(log, records.ACTIVITY_TOPICS, require_time, columns, dedupe, require_point=False,
                                  rows=log.count() if dedupe else None)


# --- counts ------------------------------------------------------------------------

def geo_service_counts(recs: DataFrame, replies: DataFrame) -> DataFrame:
    """Count records per (aid, event_type, province) with provinces from service replies.

    Records are first counted per coordinate pair, so the reply join sees one row
    per (aid, event_type, point) instead of one per record.
    """
    per_point = recs.groupBy("aid", "event_type", "longitude", "latitude").agg(F.count(F.lit(1)).alias("n"))
    located = enrich.assign_service_province(per_point, enrich.resolve_replies(replies))
    return located.groupBy("aid", "event_type", "province").agg(F.sum("n").cast("long").alias("counts"))


def activity_geo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (aid, event_type, service-geocoded province), nulls grouped."""
    recs = geo_records(_log(spark, folder), ["aid", "event_type", "longitude", "latitude"])
    return geo_service_counts(recs, read_table(spark, folder, "geo_replies"))


def activity_type_counts(recs: DataFrame) -> DataFrame:
    return recs.groupBy("aid", "event_type").agg(F.count(F.lit(1)).alias("counts"))


def activity_type_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Valid coordinate-form records per (aid, event_type): the upserted table's content."""
    return activity_type_counts(geo_records(_log(spark, folder), ["aid", "event_type"]))


def province_counts(recs: DataFrame) -> DataFrame:
    return recs.groupBy("aid", "event_type", "province").agg(F.count(F.lit(1)).alias("counts"))


def activity_province_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid province-form records per (aid, event_type, stated province)."""
    return province_counts(prov_records(_log(spark, folder), ["aid", "event_type", "province"]))


def hash_entries(counts: DataFrame, key_cols: list[str], hash_name: str, value: str = "counts") -> DataFrame:
    """Render counts as (hash, field, value) entries; key parts joined by ``_``, nulls as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in key_cols]
    return counts.select(F.lit(hash_name).alias("hash"), F.concat_ws("_", *parts).alias("field"),
                         F.col(value).cast("string").alias("value"))


def activity_hash_entries_from_counts(counts: DataFrame) -> DataFrame:
    """Entries of hash ``act_count`` for counts per (aid, event_type, province)."""
    return hash_entries(counts, ["aid", "event_type", "province"], ACTIVITY_COUNT_HASH)


def activity_hash_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Province-form counts as entries of hash ``act_count``."""
    counts = province_counts(prov_records(_log(spark, folder), ["aid", "event_type", "province"]))
    return hash_entries(counts, ["aid", "event_type", "province"], ACTIVITY_COUNT_HASH)


def activity_counts_trace(spark: SparkSession, folder: str,
                          rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For each valid province-form record, the running count of its group in broker order."""
    recs = prov_records(_log(spark, folder), ["kts", "aid", "event_type", "province"])
    traced = running_aggregate(recs, ["aid", "event_type", "province"], ["kts", "kpartition", "koffset"],
                               None, "count", "running_count", rows_per_bucket=rows_per_bucket,
                               range_source=_log(spark, folder))
    return traced.select(*RECORD_KEY, "aid", "event_type", "province", "running_count")


def activity_box_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid coordinate-form records per (aid, event_type, box province)."""
    recs = geo_records(_log(spark, folder), ["aid", "event_type", "longitude", "latitude"])
    per_point = recs.groupBy("aid", "event_type", "longitude", "latitude").agg(F.count(F.lit(1)).alias("n"))
    located = enrich.assign_box_province(per_point, read_table(spark, folder, "province_boxes"))
    return located.groupBy("aid", "event_type", "province").agg(F.sum("n").cast("long").alias("counts"))


def top_activities_per_province(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent aids per stated province (ties by aid, binary order)."""
    counts = (prov_records(_log(spark, folder), ["province", "aid"])
              .groupBy("province", "aid").agg(F.count(F.lit(1)).alias("counts")))
    w = Window.partitionBy("province").orderBy(F.desc("counts"), F.asc("aid"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("province", "rank", "aid", "counts")


def activity_daily_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct uids per (aid, UTC event day). Copies cannot change a distinct count."""
    recs = both_records(_log(spark, folder), ["uid", "aid", "event_time"], require_time=True, dedupe=False)
    return (recs.groupBy("aid", utc_date(F.col("event_time")).alias("event_date"))
            .agg(F.count_distinct("uid").alias("users")))


def approx_unique_users_per_activity(spark: SparkSession, folder: str, log2_size: int = 14) -> DataFrame:
    """Estimated distinct uids per aid from one sketch each, exact for small activities and about 1% off for large ones.

    Sketches merge map-side, so no task ever holds one activity's users.
    """
    recs = both_records(_log(spark, folder), ["aid", "uid"], dedupe=False)
    sketched = recs.groupBy("aid").agg(F.hll_sketch_agg("uid", log2_size).alias("sketch"))
    return sketched.select("aid", F.hll_sketch_estimate("sketch").cast("double").alias("users_est"))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per uid: name, record count, distinct aids, geo records, first and last broker time."""
    recs = both_records(_log(spark, folder), ["uid", "aid", "kts"])
    prof = recs.groupBy("uid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("aid").alias("activities"),
        F.count(F.when(F.col("topic") == GEO_TOPIC, 1)).alias("geo_records"),
        F.min("kts").alias("first_kts"), F.max("kts").alias("last_kts"))
    users = read_table(spark, folder, "app_users").select("uid", F.col("name").alias("user_name"))
    joined = prof.join(users, "uid", "left")
    return joined.select("uid", "user_name", "records", "activities", "geo_records", "first_kts", "last_kts")


def replay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per (topic, partition): distinct records, redelivered copies, first and last broker time."""
    log = _log(spark, folder)
    per_offset = log.groupBy("topic", "kpartition", "koffset").agg(
        F.count(F.lit(1)).alias("n"), F.min("kts").alias("lo"), F.max("kts").alias("hi"))
    return per_offset.groupBy("topic", "kpartition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("copies"),
        F.min("lo").alias("first_kts"), F.max("hi").alias("last_kts"))


# --- enrichment -------------------------------------------------------------------

def current_activity_names(spark: SparkSession, folder: str) -> DataFrame:
    """Highest-version row per aid of the activity dimension."""
    return enrich.current_versions(read_table(spark, folder, "activities"))


def activity_name_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Valid province-form records with the current activity name."""
    recs = prov_records(_log(spark, folder), ["uid", "aid", "time_text", "event_type", "province"])
    activities = read_table(spark, folder, "activities")
    names = enrich.current_versions(activities)
    out = enrich.lookup_join(recs, names, "aid", {"name": "activity_name"})
    return out.select(*RECORD_KEY, "uid", "aid", "activity_name", "time_text", "event_type", "province")


def activity_box_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Valid coordinate-form records with a province from bounding boxes."""
    recs = geo_records(_log(spark, folder), ["uid", "aid", "time_text", "event_type", "longitude", "latitude"])
    out = enrich.assign_box_province(recs, read_table(spark, folder, "province_boxes"))
    return out.select(*RECORD_KEY, "uid", "aid", "time_text", "event_type", "longitude", "latitude", "province")


def activity_service_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Valid coordinate-form records with a province from recorded service replies."""
    recs = geo_records(_log(spark, folder), ["uid", "aid", "time_text", "event_type", "longitude", "latitude"])
    replies = read_table(spark, folder, "geo_replies")
    out = enrich.assign_service_province(recs, enrich.resolve_replies(replies))
    return out.select(*RECORD_KEY, "uid", "aid", "time_text", "event_type", "province")


def geo_reply_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """One row per requested coordinate pair: reply count, outcome class and province."""
    resolved = enrich.resolve_replies(read_table(spark, folder, "geo_replies"))
    return resolved.select("lon", "lat", "replies", "outcome", "province")


def user_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Valid activity records with the user's name (exact uid match)."""
    recs = both_records(_log(spark, folder), ["uid"])
    users = read_table(spark, folder, "app_users")
    return enrich.lookup_join(recs, users, "uid", {"name": "user_name"}) \
        .select(*RECORD_KEY, "uid", "user_name")


def enriched_records(log: DataFrame, activities: DataFrame, boxes: DataFrame) -> DataFrame:
    """Valid records of both forms with activity name, province and event date."""
    parsed = records.parse_activity(log, records.ACTIVITY_TOPICS).filter("valid")
    recs = records.distinct_records(parsed.select(
        *RECORD_KEY, "kts", "form", "uid", "aid", "event_time", "event_type", "province", "longitude", "latitude"))
    boxed = enrich.assign_box_province(recs, boxes, out="_box_province")
    located = boxed.withColumn(
        "province", F.when(F.col("form") == "geo", F.col("_box_province")).otherwise(F.col("province")))
    named = enrich.lookup_join(located, enrich.current_versions(activities), "aid", {"name": "activity_name"})
    return named.select(*RECORD_KEY, "uid", "aid", "activity_name", "event_time", "event_type", "province",
                        utc_date(F.col("kts")).alias("event_date"))


def activity_enriched_table(spark: SparkSession, folder: str) -> DataFrame:
    """Content of the merged fact table of enriched activity records."""
    return enriched_records(_log(spark, folder), read_table(spark, folder, "activities"),
                            read_table(spark, folder, "province_boxes"))


# --- parsing, ingestion and reads ------------------------------------------------

def parse_quarantine(log: DataFrame) -> DataFrame:
    """Every distinct record of every topic, parsed or marked invalid."""
    parsed = records.parse_activity(log, topics=None)
    valid = F.col("valid")
    geo = F.col("form") == "geo"
    out = parsed.select(
        *RECORD_KEY,
        F.when(valid, F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        F.when(valid, F.col("uid")).alias("uid"),
        F.when(valid, F.col("aid")).alias("aid"),
        F.when(valid, F.col("event_time")).alias("event_time"),
        F.when(valid, F.col("event_type")).alias("event_type"),
        F.when(valid & ~geo, F.col("province")).alias("province"),
        F.when(valid & geo, F.col("longitude")).alias("longitude"),
        F.when(valid & geo, F.col("latitude")).alias("latitude"),
    )
    return records.distinct_records(out)


def activity_log_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """All records of all topics with status valid or invalid; invalid rows carry nulls."""
    return parse_quarantine(_log(spark, folder))


def raw_records(log: DataFrame) -> DataFrame:
    """Broker records once each, unchanged, with the UTC date of the broker time."""
    return records.distinct_records(log.select(*RECORD_KEY, "kts", "msg_key", "line")) \
        .withColumn("event_date", utc_date(F.col("kts")))


def activity_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Content of the raw landing table: every record of the three activity topics once."""
    log = _log(spark, folder).filter(F.col("topic").isin(GEO_TOPIC, PROV_TOPIC, records.AUDIT_TOPIC))
    return raw_records(log)


def broker_topic_read(spark: SparkSession, folder: str,
                      topics: str = "act.geo,act.prov") -> DataFrame:
    """Records of a comma list of topics from the earliest offset, values decoded as text."""
    from eventloom.sources.broker import read_topics
    return read_topics(_log(spark, folder), topics)


# --- event-time windows, lateness and sessions ---------------------------------

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def hourly_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (aid, event_type, 1 h event-time window), late records included."""
    recs = both_records(_log(spark, folder), ["aid", "event_type", "event_time"], require_time=True)
    return (windows.with_window(recs, "event_time", "1 hour")
            .groupBy("aid", "event_type", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("counts")))


def activity_type_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct users per (event_type, 6 h window sliding by 2 h)."""
    log = _log(spark, folder)
    placed = windows.with_window(both_records(log, ["uid", "event_type", "event_time"], require_time=True), "event_time", "6 hours", "2 hours")
    # Each record lies in three windows.
    users = (spread(placed, 3 * log.count(), ["event_type", "window_start", "uid"])
             .groupBy("event_type", "window_start", "window_end", "uid").agg(F.count(F.lit(1)).alias("n")))
    return users.groupBy("event_type", "window_start", "window_end").agg(F.sum("n").alias("counts"), F.count("uid").alias("users"))


def province_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct aids per (service province, 1 h event-time window)."""
    recs = geo_records(_log(spark, folder), ["aid", "event_time", "longitude", "latitude"], require_time=True)
    hourly = windows.with_window(recs, "event_time", "1 hour")
    per_point = hourly.groupBy("window_start", "window_end", "aid", "longitude", "latitude") \
        .agg(F.count(F.lit(1)).alias("n"))
    replies = read_table(spark, folder, "geo_replies")
    located = enrich.assign_service_province(per_point, enrich.resolve_replies(replies))
    return located.groupBy("province", "window_start", "window_end").agg(
        F.sum("n").cast("long").alias("counts"), F.count_distinct("aid").alias("activities"))


def activity_lateness_report(spark: SparkSession, folder: str, delay_us: int = 20 * MINUTE_US,
                             lateness_us: int = HOUR_US) -> DataFrame:
    """Each valid record's status against 1 h windows, in broker order (kts, topic, partition, offset)."""
    recs = both_records(_log(spark, folder), ["kts", "event_time"], require_time=True)
    timed = recs.withColumn("_t", F.unix_micros("event_time"))
    order = F.struct("kts", "topic", "kpartition", "koffset")
    out = lateness.classify(timed, "_t", order, HOUR_US, delay_us, lateness_us)
    return out.select(*RECORD_KEY, "event_time", "status")


def activity_late_hourly_counts(spark: SparkSession, folder: str, delay_us: int = 20 * MINUTE_US,
                                lateness_us: int = HOUR_US) -> DataFrame:
    """Final hourly counts per (aid, event_type) under a 20 min delay and 1 h allowed lateness.

    Records are classified in broker order as in the lateness report; too-late
    records are left out, on-time and late ones are counted.
    """
    recs = both_records(_log(spark, folder), ["kts", "aid", "event_type", "event_time"], require_time=True)
    timed = recs.withColumn("_t", F.unix_micros("event_time"))
    order = F.struct("kts", "topic", "kpartition", "koffset")
    cls = lateness.classify(timed, "_t", order, HOUR_US, delay_us, lateness_us).filter(F.col("status") != "too_late")
    counted = cls.groupBy("aid", "event_type", "window_start").agg(F.count(F.lit(1)).alias("counts"))
    return counted.select("aid", "event_type", F.timestamp_micros("window_start").alias("window_start"),
                          F.timestamp_micros(F.col("window_start") + F.lit(HOUR_US)).alias("window_end"), "counts")


def geocode_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often bounding-box and service geocoding agree, per box province.

    Per valid coordinate-form record: ``agree`` (both provinces equal), ``differ``,
    ``box_only``, ``service_only`` or ``neither``. Records are counted per coordinate
    pair first, so both lookups run once per distinct point.
    """
    recs = geo_records(_log(spark, folder), ["longitude", "latitude"])
    per_point = recs.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("n"))
    boxed = enrich.assign_box_province(per_point, read_table(spark, folder, "province_boxes"), out="box_province")
    replies = read_table(spark, folder, "geo_replies")
    served = enrich.assign_service_province(boxed, enrich.resolve_replies(replies), out="service_province")
    box, service = F.col("box_province"), F.col("service_province")
    outcome = (F.when(box.isNotNull() & service.isNotNull() & (box == service), F.lit("agree"))
               .when(box.isNotNull() & service.isNotNull(), F.lit("differ"))
               .when(box.isNotNull(), F.lit("box_only"))
               .when(service.isNotNull(), F.lit("service_only"))
               .otherwise(F.lit("neither")))
    return served.groupBy("box_province", outcome.alias("outcome")).agg(F.sum("n").cast("long").alias("records"))


def user_activity_sessions(spark: SparkSession, folder: str, gap_us: int = 30 * MINUTE_US) -> DataFrame:
    """Event-time sessions per uid closed by more than 30 minutes without a record."""
    recs = both_records(_log(spark, folder), ["uid", "aid", "event_time"], require_time=True)
    return windows.session_summary(
        recs, ["uid"], "event_time", gap_us,
        [F.count(F.lit(1)).alias("records"), F.count_distinct("aid").alias("activities")],
        range_source=_log(spark, folder).select(F.col("kts").alias("event_time"))) \
        .select("uid", "session_start", "session_end", "records", "activities")


# --- reference SQL -----------------------------------------------------------------

def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


GEO_SERVICE_COUNTS_SQL = _with(ACTIVITY_PARSED_CTE, REPLIES_RESOLVED_CTE) + """
SELECT a.aid, a.event_type, r.province, count(*)::BIGINT AS counts
FROM act a LEFT JOIN rep_resolved r ON a.lon = r.lon AND a.lat = r.lat
WHERE a.valid AND a.topic = 'act.geo'
GROUP BY ALL"""

TYPE_COUNTS_SQL = _with(ACTIVITY_PARSED_CTE) + """
SELECT aid, event_type, count(*)::BIGINT AS counts FROM act
WHERE valid AND topic = 'act.geo' GROUP BY ALL"""

PROVINCE_COUNTS_SQL = _with(ACTIVITY_PARSED_CTE) + """
SELECT aid, event_type, province, count(*)::BIGINT AS counts FROM act
WHERE valid AND topic = 'act.prov' GROUP BY ALL"""

HASH_ENTRIES_SQL = _with(ACTIVITY_PARSED_CTE) + """
SELECT 'act_count' AS hash,
       coalesce(aid, 'null') || '_' || coalesce(event_type::VARCHAR, 'null') || '_' || coalesce(province, 'null') AS field,
       count(*)::VARCHAR AS value
FROM act WHERE valid AND topic = 'act.prov' GROUP BY aid, event_type, province"""

COUNTS_TRACE_SQL = _with(ACTIVITY_PARSED_CTE) + """
SELECT topic, kpartition, koffset, aid, event_type, province,
       count(*) OVER (PARTITION BY aid, event_type, province ORDER BY kts, kpartition, koffset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_count
FROM act WHERE valid AND topic = 'act.prov'"""

BOX_COUNTS_SQL = _with(ACTIVITY_PARSED_CTE, BOX_PROVINCE_CTE) + """
SELECT a.aid, a.event_type, b.box_province AS province, count(*)::BIGINT AS counts
FROM act a LEFT JOIN box_hit b ON a.lon = b.lon AND a.lat = b.lat
WHERE a.valid AND a.topic = 'act.geo' GROUP BY ALL"""

TOP_ACTIVITIES_SQL = _with(ACTIVITY_PARSED_CTE) + """,
c AS (SELECT province, aid, count(*)::BIGINT AS counts FROM act WHERE valid AND topic = 'act.prov' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY counts DESC, aid::BLOB ASC)::INTEGER AS rank FROM c)
SELECT province, rank, aid, counts FROM r WHERE rank <= 3"""

DAILY_UNIQUE_USERS_SQL = _with(ACTIVITY_PARSED_CTE) + """
SELECT aid, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(DISTINCT uid)::BIGINT AS users
FROM act WHERE complete AND event_time IS NOT NULL AND topic IN ('act.geo', 'act.prov') GROUP BY ALL"""

USER_PROFILE_SQL = _with(ACTIVITY_PARSED_CTE) + """,
p AS (SELECT uid, count(*)::BIGINT AS records, count(DISTINCT aid)::BIGINT AS activities,
             count(*) FILTER (WHERE topic = 'act.geo')::BIGINT AS geo_records,
             min(kts) AS first_kts, max(kts) AS last_kts
      FROM act WHERE complete AND topic IN ('act.geo', 'act.prov') GROUP BY uid)
SELECT p.uid, u.name AS user_name, records, activities, geo_records, first_kts, last_kts
FROM p LEFT JOIN app_users u ON p.uid = u.uid"""

REPLAY_REPORT_SQL = """
SELECT topic, kpartition, count(DISTINCT koffset)::BIGINT AS records,
       (count(*) - count(DISTINCT koffset))::BIGINT AS copies, min(kts) AS first_kts, max(kts) AS last_kts
FROM activity_log GROUP BY ALL"""

CURRENT_NAMES_SQL = _with(CURRENT_NAMES_CTE) + " SELECT * FROM names"

NAME_ENRICH_SQL = _with(ACTIVITY_PARSED_CTE, CURRENT_NAMES_CTE) + """
SELECT a.topic, a.kpartition, a.koffset, a.uid, a.aid, n.name AS activity_name, a.time_text, a.event_type, a.province
FROM act a LEFT JOIN names n ON a.aid = n.aid WHERE a.valid AND a.topic = 'act.prov'"""

BOX_GEOCODE_SQL = _with(ACTIVITY_PARSED_CTE, BOX_PROVINCE_CTE) + """
SELECT a.topic, a.kpartition, a.koffset, a.uid, a.aid, a.time_text, a.event_type,
       a.lon AS longitude, a.lat AS latitude, b.box_province AS province
FROM act a LEFT JOIN box_hit b ON a.lon = b.lon AND a.lat = b.lat WHERE a.valid AND a.topic = 'act.geo'"""

SERVICE_GEOCODE_SQL = _with(ACTIVITY_PARSED_CTE, REPLIES_RESOLVED_CTE) + """
SELECT a.topic, a.kpartition, a.koffset, a.uid, a.aid, a.time_text, a.event_type, r.province
FROM act a LEFT JOIN rep_resolved r ON a.lon = r.lon AND a.lat = r.lat WHERE a.valid AND a.topic = 'act.geo'"""

REPLY_RESOLUTION_SQL = _with(REPLIES_RESOLVED_CTE) + """
SELECT lon, lat, replies::BIGINT AS replies, outcome, province FROM rep_resolved"""

USER_NAME_LOOKUP_SQL = _with(ACTIVITY_PARSED_CTE) + """
SELECT a.topic, a.kpartition, a.koffset, a.uid, u.name AS user_name
FROM act a LEFT JOIN app_users u ON a.uid = u.uid WHERE a.complete AND a.topic IN ('act.geo', 'act.prov')"""

ENRICHED_TABLE_SQL = _with(ACTIVITY_PARSED_CTE, CURRENT_NAMES_CTE, BOX_PROVINCE_CTE) + """
SELECT a.topic, a.kpartition, a.koffset, a.uid, a.aid, n.name AS activity_name, a.event_time, a.event_type,
       CASE WHEN a.is_geo THEN b.box_province ELSE a.province END AS province,
       CAST(a.kts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM act a LEFT JOIN names n ON a.aid = n.aid LEFT JOIN box_hit b ON a.is_geo AND a.lon = b.lon AND a.lat = b.lat
WHERE a.valid AND a.topic IN ('act.geo', 'act.prov')"""

PARSE_QUARANTINE_SQL = _with(ACTIVITY_PARSED_CTE) + """
SELECT topic, kpartition, koffset, CASE WHEN valid THEN 'valid' ELSE 'invalid' END AS status,
       CASE WHEN valid THEN uid END AS uid, CASE WHEN valid THEN aid END AS aid,
       CASE WHEN valid THEN event_time END AS event_time, CASE WHEN valid THEN event_type END AS event_type,
       CASE WHEN valid AND NOT is_geo THEN province END AS province,
       CASE WHEN valid AND is_geo THEN lon END AS longitude, CASE WHEN valid AND is_geo THEN lat END AS latitude
FROM act"""

LOG_INGEST_SQL = """
SELECT DISTINCT topic, kpartition, koffset, kts, msg_key, line, CAST(kts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM activity_log WHERE topic IN ('act.geo', 'act.prov', 'act.audit')"""

TOPIC_READ_SQL = """
SELECT DISTINCT topic, kpartition, koffset, kts, msg_key AS key, line AS value
FROM activity_log WHERE topic IN ('act.geo', 'act.prov')"""

HOURLY_COUNTS_SQL = _with(ACTIVITY_PARSED_CTE) + """
SELECT aid, event_type, """ + bucket_sql("event_time", 3_600_000_000) + """ AS window_start,
       """ + bucket_sql("event_time", 3_600_000_000) + """ + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS counts
FROM act WHERE complete AND event_time IS NOT NULL AND topic IN ('act.geo', 'act.prov') GROUP BY ALL"""

SLIDING_COUNTS_SQL = _with(ACTIVITY_PARSED_CTE) + """,
w AS (SELECT uid, event_type, """ + bucket_sql("event_time", 7_200_000_000, "k") + """ AS window_start
      FROM act, range(3) t(k)
      WHERE complete AND event_time IS NOT NULL AND topic IN ('act.geo', 'act.prov'))
SELECT event_type, window_start, window_start + INTERVAL 6 HOUR AS window_end,
       count(*)::BIGINT AS counts, count(DISTINCT uid)::BIGINT AS users
FROM w GROUP BY ALL"""

PROVINCE_HOURLY_SQL = _with(ACTIVITY_PARSED_CTE, REPLIES_RESOLVED_CTE) + """
SELECT r.province, """ + bucket_sql("a.event_time", 3_600_000_000) + """ AS window_start,
       """ + bucket_sql("a.event_time", 3_600_000_000) + """ + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS counts, count(DISTINCT a.aid)::BIGINT AS activities
FROM act a LEFT JOIN rep_resolved r ON a.lon = r.lon AND a.lat = r.lat
WHERE a.valid AND a.event_time IS NOT NULL AND a.topic = 'act.geo' GROUP BY ALL"""

LATENESS_REPORT_SQL = _with(ACTIVITY_PARSED_CTE) + """,
v AS (SELECT topic, kpartition, koffset, kts, event_time, epoch_us(event_time) AS t FROM act
      WHERE complete AND event_time IS NOT NULL AND topic IN ('act.geo', 'act.prov')),
m AS (SELECT *, max(t) OVER (ORDER BY kts, topic, kpartition, koffset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1200000000 AS wm,
             t - (t % 3600000000) + 3600000000 - 1 AS last FROM v)
SELECT topic, kpartition, koffset, event_time,
       CASE WHEN wm IS NULL OR wm < last THEN 'on_time' WHEN wm < last + 3600000000 THEN 'late'
            ELSE 'too_late' END AS status
FROM m"""

USER_SESSIONS_SQL = _with(ACTIVITY_PARSED_CTE) + """,
v AS (SELECT uid, aid, event_time FROM act WHERE complete AND event_time IS NOT NULL AND topic IN ('act.geo', 'act.prov')),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) IS NULL
                      OR event_time - lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS brk FROM v),
s AS (SELECT *, sum(brk) OVER (PARTITION BY uid ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT uid, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS records, count(DISTINCT aid)::BIGINT AS activities
FROM s GROUP BY uid, sid"""

LATE_HOURLY_COUNTS_SQL = _with(ACTIVITY_PARSED_CTE) + """,
v AS (SELECT topic, kpartition, koffset, kts, aid, event_type, epoch_us(event_time) AS t FROM act
      WHERE complete AND event_time IS NOT NULL AND topic IN ('act.geo', 'act.prov')),
m AS (SELECT *, max(t) OVER (ORDER BY kts, topic, kpartition, koffset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1200000000 AS wm,
             t - (t % 3600000000) AS ws FROM v)
SELECT aid, event_type, timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + 3600000000)) AS window_end, count(*)::BIGINT AS counts
FROM m WHERE wm IS NULL OR wm < ws + 3600000000 - 1 + 3600000000 GROUP BY aid, event_type, ws"""

GEOCODE_AGREEMENT_SQL = _with(ACTIVITY_PARSED_CTE, REPLIES_RESOLVED_CTE, BOX_PROVINCE_CTE) + """
SELECT b.box_province,
       CASE WHEN b.box_province IS NOT NULL AND r.province IS NOT NULL AND b.box_province = r.province THEN 'agree'
            WHEN b.box_province IS NOT NULL AND r.province IS NOT NULL THEN 'differ'
            WHEN b.box_province IS NOT NULL THEN 'box_only'
            WHEN r.province IS NOT NULL THEN 'service_only' ELSE 'neither' END AS outcome,
       count(*)::BIGINT AS records
FROM act a LEFT JOIN box_hit b ON a.lon = b.lon AND a.lat = b.lat
           LEFT JOIN rep_resolved r ON a.lon = r.lon AND a.lat = r.lat
WHERE a.valid AND a.topic = 'act.geo' GROUP BY ALL"""
