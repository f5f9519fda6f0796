"""Jobs over sensor readings (``traffic_lines``: seq, arrival_ts, ``sensor car_count ts_ms``).

Processing-time jobs window on ``arrival_ts``; event-time jobs window on the
reading's own epoch-millisecond time and decide lateness per reading with the
watermark rule of ``eventloom.operators.lateness`` over the arrival order ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.functions.timefmt import epoch_millis_to_ts
from eventloom.operators import lateness, records, windows
from eventloom.operators.running import ROWS_PER_BUCKET, running_aggregate
from eventloom.plans.sqlparts import int_sql, ms_ts_sql, split_sql
from eventloom.sources.tables import read_table

SECOND_MS = 1000


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "traffic_lines")


def readings(spark: SparkSession, folder: str, fields_required: int = 3) -> DataFrame:
    return records.valid_traffic(_lines(spark, folder), fields_required)


def in_calendar(timed: DataFrame) -> DataFrame:
    """Readings whose event time lies in the years 1 to 9999.

    A reading outside them has no window, and counting its time would close every
    other window for good.
    """
    return timed.filter(F.col("ts_ms").between(-62_135_596_800_000, 253_402_300_799_999))


def timed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return in_calendar(readings(spark, folder, 3))


def _ts(col: str) -> F.Column:
    return epoch_millis_to_ts(F.col(col))


# --- parsing -----------------------------------------------------------------------

def parse_traffic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every line typed or marked invalid: seq, status, sensor, car_count, event_ts."""
    parsed = records.parse_traffic(_lines(spark, folder), 3)
    return parsed.select("seq", records.status_label(F.col("valid")).alias("status"),
                         "sensor", "car_count", _ts("ts_ms").alias("event_ts"))


# --- batch aggregates --------------------------------------------------------------

def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total cars per sensor over all valid readings (time field optional)."""
    r = readings(spark, folder, 2)
    return r.groupBy("sensor").agg(F.sum(F.col("car_count").cast("long")).alias("total"))


def global_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """One row: total cars, readings and the sensor of the last reading by seq; none when empty."""
    r = readings(spark, folder, 2)
    out = r.agg(F.sum(F.col("car_count").cast("long")).alias("total"),
                F.count(F.lit(1)).alias("readings"),
                F.max_by("sensor", "seq").alias("last_sensor"))
    return out.filter(F.col("readings") > 0)


def approx_sensor_count_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of car counts per sensor, exact reading count.

    Quantile summaries are merged map-side, so a sensor with most of the rows is
    never gathered in one task; rank error is at most 1 / ``accuracy``.
    """
    r = readings(spark, folder, 2)
    q = F.percentile_approx("car_count", [0.5, 0.95], accuracy)
    return (r.groupBy("sensor")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("sensor", "readings", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95")))


# --- processing-time windows -------------------------------------------------------

def _processing(spark: SparkSession, folder: str, keys: list[str], size: str, slide: str | None) -> DataFrame:
    r = readings(spark, folder, 2)
    out = windows.windowed_sum(r, keys, "arrival_ts", "car_count", size, slide)
    return out.select(*keys, "window_start", "window_end", "total")


def sensor_tumbling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per sensor in 5 s arrival-time windows."""
    return _processing(spark, folder, ["sensor"], "5 seconds", None)


def global_tumbling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Cars over all sensors in 5 s arrival-time windows."""
    return _processing(spark, folder, [], "5 seconds", None)


def sensor_sliding_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per sensor in 10 s arrival-time windows every 5 s."""
    return _processing(spark, folder, ["sensor"], "10 seconds", "5 seconds")


def global_sliding_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Cars over all sensors in 10 s arrival-time windows every 5 s."""
    return _processing(spark, folder, [], "10 seconds", "5 seconds")


def sensor_processing_sessions(spark: SparkSession, folder: str, gap_us: int = 5_000_000) -> DataFrame:
    """Per-sensor bursts of arrivals closed by more than 5 s without one."""
    r = readings(spark, folder, 2)
    return windows.session_summary(
        r, ["sensor"], "arrival_ts", gap_us,
        [F.sum(F.col("car_count").cast("long")).alias("total"), F.count(F.lit(1)).alias("lines")],
        range_source=_lines(spark, folder)).select("sensor", "session_start", "session_end", "total", "lines")


# --- event-time windows with watermark lateness ------------------------------------

def classified(spark: SparkSession, folder: str, size_ms: int, delay_ms: int, lateness_ms: int,
               slide_ms: int | None = None) -> DataFrame:
    """Valid readings with their event window (ms) and lateness status in seq order."""
    r = timed_readings(spark, folder)
    return lateness.classify(r, "ts_ms", F.col("seq"), size_ms, delay_ms, lateness_ms, slide_ms)


def _window_cols(df: DataFrame) -> list[F.Column]:
    return [_ts("window_start").alias("window_start"), _ts("window_end").alias("window_end")]


def kept_window_totals(cls: DataFrame, extra: list[F.Column] | None = None) -> DataFrame:
    grouped = cls.groupBy("sensor", "window_start", "window_end").agg(
        F.sum(F.col("car_count").cast("long")).alias("total"), *(extra or []))
    return grouped.select("sensor", *_window_cols(grouped), *[c for c in grouped.columns
                                                             if c not in ("sensor", "window_start", "window_end")])


def sensor_event_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per sensor in 5 s event-time windows; readings arriving after their window closed are dropped."""
    cls = classified(spark, folder, 5 * SECOND_MS, 0, 0).filter(F.col("status") == "on_time")
    return kept_window_totals(cls)


def sensor_event_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Cars per sensor in 6 s event-time windows every 2 s; a closed window refuses readings."""
    cls = classified(spark, folder, 6 * SECOND_MS, 0, 0, 2 * SECOND_MS).filter(F.col("status") == "on_time")
    return kept_window_totals(cls)


def rank_sensors(totals: DataFrame, most: int = 3) -> DataFrame:
    """The sensors with the highest ``total`` of each window, ties by sensor."""
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc("total"), "sensor")
    return (totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select("window_start", "window_end", "rank", "sensor", "total"))


def busiest_sensors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest sensors of the last 10 s, every 5 s of event time, under a 2 s watermark delay."""
    cls = classified(spark, folder, 10 * SECOND_MS, 2 * SECOND_MS, 0, 5 * SECOND_MS).filter(F.col("status") == "on_time")
    return rank_sensors(kept_window_totals(cls))


def sensor_minute_stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor 1 min event-time totals under a 10 s watermark delay; late readings dropped."""
    cls = classified(spark, folder, 60 * SECOND_MS, 10 * SECOND_MS, 0).filter(F.col("status") == "on_time")
    return kept_window_totals(cls, [F.count(F.lit(1)).alias("readings")])


def watermark_drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrive before their 5 s window closes under a 2 s delay."""
    cls = classified(spark, folder, 5 * SECOND_MS, 2 * SECOND_MS, 0).filter(F.col("status") == "on_time")
    return cls.select("seq", "sensor", "car_count", "event_ts")


def late_traffic_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Final 5 s window totals with 2 s delay and 5 s allowed lateness; last_ts of the last-arrived counted reading."""
    cls = classified(spark, folder, 5 * SECOND_MS, 2 * SECOND_MS, 5 * SECOND_MS) \
        .filter(F.col("status") != "too_late")
    out = kept_window_totals(cls, [F.max_by("ts_ms", "seq").alias("_last")])
    return out.select("sensor", "window_start", "window_end", "total", _ts("_last").alias("last_ts"))


def late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late even for the allowed lateness, with their window start."""
    cls = classified(spark, folder, 5 * SECOND_MS, 2 * SECOND_MS, 5 * SECOND_MS) \
        .filter(F.col("status") == "too_late")
    return cls.select("seq", "sensor", "car_count", "event_ts", _ts("window_start").alias("window_start"))


def allowed_lateness_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Every emission of 5 s window totals: the watermark firing and one corrected total per late reading.

    A window's on-time readings all arrive no later than the reading whose event
    time first pushes the watermark past the window (``fire_order``), which is the
    firing emission; each later accepted (late) reading emits the total so far.
    A window the watermark never passes emits once at the end, with null emit_seq.
    """
    cls = classified(spark, folder, 5 * SECOND_MS, 2 * SECOND_MS, 5 * SECOND_MS)
    keys = ["sensor", "window_start", "window_end"]
    on_time = (cls.filter(F.col("status") == "on_time").groupBy(*keys)
               .agg(F.sum(F.col("car_count").cast("long")).alias("_on"), F.min("fire_order").alias("_fire")))
    late = cls.filter(F.col("status") == "late")
    w = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = late.withColumn("_late_sum", F.sum(F.col("car_count").cast("long")).over(w))
    late = late.join(on_time, keys, "left")
    firings = on_time.select(*keys, F.col("_fire").cast("long").alias("emit_seq"), F.col("_on").alias("total"))
    updates = late.select(*keys, F.col("seq").alias("emit_seq"),
                          (F.coalesce(F.col("_on"), F.lit(0)) + F.col("_late_sum")).alias("total"))
    both = firings.unionByName(updates)
    return both.select("sensor", *_window_cols(both), "emit_seq", "total")


def window_apply_last_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Per (sensor, 5 s event window): total, readings and event time of the last-arrived reading."""
    r = timed_readings(spark, folder).withColumn("window_start", F.col("ts_ms") - F.pmod("ts_ms", F.lit(5000))) \
        .withColumn("window_end", F.col("window_start") + F.lit(5000))
    out = kept_window_totals(r, [F.count(F.lit(1)).alias("readings"), F.max_by("ts_ms", "seq").alias("_last")])
    return out.select("sensor", "window_start", "window_end", "total", "readings", _ts("_last").alias("last_ts"))


def sensor_event_sessions(spark: SparkSession, folder: str, gap_ms: int = 5 * SECOND_MS,
                          rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per-sensor event-time sessions (5 s gap) under a zero-delay watermark.

    A reading is dropped when the watermark before it (highest event time of all
    earlier readings) has already passed the end of its own gap window
    (``ts + gap - 1``). Kept readings form sessions; readings exactly one gap apart
    share a session.
    """
    r = timed_readings(spark, folder)
    marked = running_aggregate(r, [], ["seq"], "ts_ms", "max", "_wm", inclusive=False,
                               rows_per_bucket=rows_per_bucket, range_source=_lines(spark, folder))
    kept = marked.filter(F.col("_wm").isNull() | (F.col("_wm") < F.col("ts_ms") + F.lit(gap_ms - 1)))
    return windows.session_summary(
        kept, ["sensor"], "event_ts", gap_ms * 1000,
        [F.sum(F.col("car_count").cast("long")).alias("total"), F.count(F.lit(1)).alias("lines")],
        range_source=_lines(spark, folder).select(F.col("arrival_ts").alias("event_ts"))).select("sensor", "session_start", "session_end", "total", "lines")


# --- reference SQL -----------------------------------------------------------------

TRAFFIC_PARSED_CTE = f"""
tr_split AS (SELECT seq, arrival_ts, {split_sql('line', ' ')} AS f FROM traffic_lines),
tr AS (SELECT seq, arrival_ts, f, len(f) AS nf, f[1] AS sensor,
              {int_sql('trim(f[2])')} AS car_count, {int_sql('trim(f[3])', 'BIGINT')} AS ts_ms FROM tr_split),
tr2 AS (SELECT * FROM tr WHERE nf >= 2 AND car_count IS NOT NULL),
tr3 AS (SELECT * FROM tr2 WHERE nf >= 3 AND ts_ms IS NOT NULL)"""

LATENESS_CTE = """
wm AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
              ts_ms - (ts_ms % {size}) + CASE WHEN ts_ms % {size} < 0 THEN -{size} ELSE 0 END AS ws
       FROM tr3),
cls AS (SELECT *, ws + {size} - 1 AS last,
               CASE WHEN prev_max IS NULL OR prev_max - {delay} < ws + {size} - 1 THEN 'on_time'
                    WHEN prev_max - {delay} < ws + {size} - 1 + {lateness} THEN 'late'
                    ELSE 'too_late' END AS status
        FROM wm)"""


def _lateness_cte(size: int, delay: int, lateness_ms: int) -> str:
    return LATENESS_CTE.format(size=size, delay=delay, lateness=lateness_ms)


PARSE_TRAFFIC_SQL = f"""WITH {TRAFFIC_PARSED_CTE}
SELECT seq, CASE WHEN nf >= 3 AND car_count IS NOT NULL AND ts_ms IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN nf >= 3 AND car_count IS NOT NULL AND ts_ms IS NOT NULL THEN sensor END AS sensor,
       CASE WHEN nf >= 3 AND car_count IS NOT NULL AND ts_ms IS NOT NULL THEN car_count END AS car_count,
       CASE WHEN nf >= 3 AND car_count IS NOT NULL AND ts_ms IS NOT NULL THEN {ms_ts_sql('ts_ms')} END AS event_ts
FROM tr"""

GROUP_SUM_SQL = f"WITH {TRAFFIC_PARSED_CTE} SELECT sensor, sum(car_count)::BIGINT AS total FROM tr2 GROUP BY sensor"

GLOBAL_REDUCE_SQL = f"""WITH {TRAFFIC_PARSED_CTE}
SELECT sum(car_count)::BIGINT AS total, count(*)::BIGINT AS readings, arg_max(sensor, seq) AS last_sensor
FROM tr2 HAVING count(*) > 0"""


def _proc_sql(keys: str, size_s: int, slide_s: int) -> str:
    k = f"{keys}, " if keys else ""
    n = size_s // slide_s
    return f"""WITH {TRAFFIC_PARSED_CTE},
w AS (SELECT {k}car_count,
             epoch_us(arrival_ts) - (epoch_us(arrival_ts) % {slide_s * 1_000_000}) - k * {slide_s * 1_000_000} AS ws
      FROM tr2, range({n}) t(k))
SELECT {k}timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + {size_s * 1_000_000})) AS window_end, sum(car_count)::BIGINT AS total
FROM w GROUP BY ALL"""


SENSOR_TUMBLING_SQL = _proc_sql("sensor", 5, 5)
GLOBAL_TUMBLING_SQL = _proc_sql("", 5, 5)
SENSOR_SLIDING_SQL = _proc_sql("sensor", 10, 5)
GLOBAL_SLIDING_SQL = _proc_sql("", 10, 5)

PROCESSING_SESSIONS_SQL = f"""WITH {TRAFFIC_PARSED_CTE},
g AS (SELECT *, CASE WHEN lag(arrival_ts) OVER (PARTITION BY sensor ORDER BY arrival_ts) IS NULL
                      OR arrival_ts - lag(arrival_ts) OVER (PARTITION BY sensor ORDER BY arrival_ts) > INTERVAL 5 SECOND
                 THEN 1 ELSE 0 END AS brk FROM tr2),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT sensor, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 5 SECOND AS session_end,
       sum(car_count)::BIGINT AS total, count(*)::BIGINT AS lines
FROM s GROUP BY sensor, sid"""


def _kept_totals_sql(size: int, delay: int, extra: str = "") -> str:
    return f"""WITH {TRAFFIC_PARSED_CTE}, {_lateness_cte(size, delay, 0)}
SELECT sensor, {ms_ts_sql('ws')} AS window_start, {ms_ts_sql(f'ws + {size}')} AS window_end,
       sum(car_count)::BIGINT AS total{extra}
FROM cls WHERE status = 'on_time' GROUP BY sensor, ws"""


EVENT_TUMBLING_SQL = _kept_totals_sql(5000, 0)
MINUTE_STREAM_TOTALS_SQL = _kept_totals_sql(60000, 10000, ", count(*)::BIGINT AS readings")

EVENT_SLIDING_SQL = f"""WITH {TRAFFIC_PARSED_CTE},
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM tr3),
w AS (SELECT *, ts_ms - (ts_ms % 2000) + CASE WHEN ts_ms % 2000 < 0 THEN -2000 ELSE 0 END - k * 2000 AS ws
      FROM m, range(3) t(k))
SELECT sensor, {ms_ts_sql('ws')} AS window_start, {ms_ts_sql('ws + 6000')} AS window_end, sum(car_count)::BIGINT AS total
FROM w WHERE ts_ms < ws + 6000 AND (prev_max IS NULL OR ws + 6000 - 1 > prev_max) GROUP BY sensor, ws"""

BUSIEST_SENSORS_SQL = f"""WITH {TRAFFIC_PARSED_CTE},
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm FROM tr3),
w AS (SELECT *, ts_ms - (ts_ms % 5000) + CASE WHEN ts_ms % 5000 < 0 THEN -5000 ELSE 0 END - k * 5000 AS ws
      FROM m, range(2) t(k)),
s AS (SELECT sensor, ws, sum(car_count)::BIGINT AS total FROM w WHERE wm IS NULL OR wm < ws + 10000 - 1 GROUP BY sensor, ws),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY total DESC, sensor) AS rank FROM s)
SELECT {ms_ts_sql('ws')} AS window_start, {ms_ts_sql('ws + 10000')} AS window_end, rank, sensor, total FROM r WHERE rank <= 3"""

DROP_LATE_SQL = f"""WITH {TRAFFIC_PARSED_CTE}, {_lateness_cte(5000, 2000, 0)}
SELECT seq, sensor, car_count, {ms_ts_sql('ts_ms')} AS event_ts FROM cls WHERE status = 'on_time'"""

LATE_WINDOWS_SQL = f"""WITH {TRAFFIC_PARSED_CTE}, {_lateness_cte(5000, 2000, 5000)}
SELECT sensor, {ms_ts_sql('ws')} AS window_start, {ms_ts_sql('ws + 5000')} AS window_end,
       sum(car_count)::BIGINT AS total, {ms_ts_sql('arg_max(ts_ms, seq)')} AS last_ts
FROM cls WHERE status <> 'too_late' GROUP BY sensor, ws"""

SIDE_OUTPUT_SQL = f"""WITH {TRAFFIC_PARSED_CTE}, {_lateness_cte(5000, 2000, 5000)}
SELECT seq, sensor, car_count, {ms_ts_sql('ts_ms')} AS event_ts, {ms_ts_sql('ws')} AS window_start
FROM cls WHERE status = 'too_late'"""

LATENESS_UPDATES_SQL = f"""WITH {TRAFFIC_PARSED_CTE}, {_lateness_cte(5000, 2000, 5000)},
run AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2000 AS wm_after FROM cls),
wins AS (SELECT sensor, ws, sum(car_count) FILTER (WHERE status = 'on_time') AS on_sum,
                bool_or(status = 'on_time') AS has_on FROM cls WHERE status <> 'too_late' GROUP BY sensor, ws),
fire AS (SELECT w.sensor, w.ws, (SELECT min(r.seq) FROM run r WHERE r.wm_after >= w.ws + 5000 - 1) AS fire_seq, w.on_sum
         FROM wins w WHERE w.has_on),
late AS (SELECT c.sensor, c.ws, c.seq,
                coalesce(w.on_sum, 0) + sum(c.car_count) OVER (PARTITION BY c.sensor, c.ws ORDER BY c.seq
                                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
         FROM cls c JOIN wins w ON c.sensor = w.sensor AND c.ws = w.ws WHERE c.status = 'late'),
em AS (SELECT sensor, ws, fire_seq AS emit_seq, on_sum AS total FROM fire
       UNION ALL SELECT sensor, ws, seq, total FROM late)
SELECT sensor, {ms_ts_sql('ws')} AS window_start, {ms_ts_sql('ws + 5000')} AS window_end,
       emit_seq::BIGINT AS emit_seq, total::BIGINT AS total FROM em"""

WINDOW_APPLY_SQL = f"""WITH {TRAFFIC_PARSED_CTE},
w AS (SELECT *, ts_ms - (ts_ms % 5000) + CASE WHEN ts_ms % 5000 < 0 THEN -5000 ELSE 0 END AS ws FROM tr3)
SELECT sensor, {ms_ts_sql('ws')} AS window_start, {ms_ts_sql('ws + 5000')} AS window_end,
       sum(car_count)::BIGINT AS total, count(*)::BIGINT AS readings, {ms_ts_sql('arg_max(ts_ms, seq)')} AS last_ts
FROM w GROUP BY sensor, ws"""

EVENT_SESSIONS_SQL = f"""WITH {TRAFFIC_PARSED_CTE},
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM tr3),
k AS (SELECT * FROM m WHERE prev_max IS NULL OR prev_max < ts_ms + 4999),
g AS (SELECT *, CASE WHEN lag(ts_ms) OVER (PARTITION BY sensor ORDER BY ts_ms) IS NULL
                      OR ts_ms - lag(ts_ms) OVER (PARTITION BY sensor ORDER BY ts_ms) > 5000 THEN 1 ELSE 0 END AS brk FROM k),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT sensor, {ms_ts_sql('min(ts_ms)')} AS session_start, {ms_ts_sql('max(ts_ms) + 5000')} AS session_end,
       sum(car_count)::BIGINT AS total, count(*)::BIGINT AS lines
FROM s GROUP BY sensor, sid"""
