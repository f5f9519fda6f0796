"""Event-time window totals on a stream with the exact per-row watermark rule.

Spark's own watermark moves only between micro-batches, so which borderline
rows count depends on how the input is cut into batches. This job applies the
row-by-row rule instead (watermark before a row = highest event time of all
earlier rows minus the delay; a row is dropped when that has passed its
window's last instant) and gives the same windows however the input is cut.

Per micro-batch it reads two small tables kept under ``state_path`` by batch
id: the highest event time seen before the batch (``carry``) and the windows
still open (``open``). Rows of the batch are classified against earlier rows of
the batch (``eventloom.operators.lateness``) and against the carry; kept rows
are added to the open windows; windows whose last instant the new watermark
has passed are appended to the output under the batch id, the others are kept
as open state. Every write is keyed by batch id, so a retried batch rewrites
the same files and a restarted query continues from the last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.functions.timefmt import epoch_millis_to_ts
from eventloom.operators import lateness, records
from eventloom.streaming.sinks import stored_table

WINDOW_KEY = ["sensor", "window_start"]


def _latest_before(spark: SparkSession, path: str, batch_id: int, batches: str) -> DataFrame | None:
    """Rows under ``path`` of the newest batch below ``batch_id`` that ``batches`` lists as finished.

    ``batches`` has a row for every finished batch, so a batch that left no row under
    ``path`` gives an empty table, not the rows of an older batch.
    """
    finished = stored_table(spark, batches)
    newest = finished.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0] if finished is not None else None
    return None if newest is None else spark.read.parquet(path).filter(F.col("batch_id") == newest).drop("batch_id")


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the batch's rows; its folder has a file with the columns even without rows."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def exact_window_totals_stream(lines: DataFrame, out_path: str, state_path: str, checkpoint: str,
                               size_ms: int = 60_000, delay_ms: int = 10_000,
                               available_now: bool = True) -> StreamingQuery:
    """Per-sensor totals of kept readings per event-time window, appended when windows close.

    ``lines`` is a stream of raw sensor lines (``seq``, ``arrival_ts``, ``line``);
    ``seq`` must rise from batch to batch. Output columns: sensor, window_start,
    window_end, total, readings.
    """
    carry_path, open_path = f"{state_path}/carry", f"{state_path}/open"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = records.valid_traffic(batch, 3).select("seq", "sensor", "car_count", "ts_ms").persist()
        try:
            carry_row = _latest_before(spark, carry_path, batch_id, carry_path)
            carry = carry_row.first()["high"] if carry_row is not None else None
            cls = lateness.classify(rows, "ts_ms", F.col("seq"), size_ms, delay_ms, 0)
            kept = cls.filter(F.col("status") == "on_time")
            if carry is not None:
                kept = kept.filter(F.lit(carry - delay_ms) < F.col("window_end") - 1)
            added = kept.groupBy("sensor", "window_start").agg(
                F.sum(F.col("car_count").cast("long")).alias("total"), F.count(F.lit(1)).alias("readings"))
            previous = _latest_before(spark, open_path, batch_id, carry_path)
            merged = added if previous is None else previous.unionByName(added)
            merged = merged.groupBy(*WINDOW_KEY).agg(F.sum("total").alias("total"),
                                                     F.sum("readings").alias("readings"))
            batch_high = rows.agg(F.max("ts_ms")).first()[0]
            highs = [h for h in (carry, batch_high) if h is not None]
            high = max(highs) if highs else None
            merged = merged.persist()
            if high is None:
                closed = merged.limit(0)
            else:
                # Closed: the watermark after this batch reached the window's last instant.
                closed = merged.filter(F.col("window_start") + F.lit(size_ms - 1) <= F.lit(high - delay_ms))
            still_open = merged.join(closed.select(*WINDOW_KEY), WINDOW_KEY, "left_anti")
            _write(closed.select("sensor", "window_start", "total", "readings"), out_path, batch_id)
            _write(still_open, open_path, batch_id)
            _write(spark.createDataFrame([(high,)], "high long"), carry_path, batch_id)
            merged.unpersist()
        finally:
            rows.unpersist()

    writer = lines.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_window_totals(spark: SparkSession, out_path: str, state_path: str | None = None,
                       size_ms: int = 60_000) -> DataFrame:
    """Emitted windows; with ``state_path``, windows still open at the end are added (input declared complete)."""
    emitted = stored_table(spark, out_path)
    emitted = emitted.drop("batch_id") if emitted is not None else None
    if state_path is not None:
        newest = _latest_before(spark, f"{state_path}/open", 1 << 62, f"{state_path}/carry")
        if newest is not None:
            emitted = newest if emitted is None else emitted.unionByName(newest)
    return emitted.select("sensor", epoch_millis_to_ts(F.col("window_start")).alias("window_start"),
                          epoch_millis_to_ts(F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                          "total", "readings")


def exact_lateness_stream(lines: DataFrame, emit_path: str, side_path: str, state_path: str, checkpoint: str,
                          size_ms: int = 5_000, delay_ms: int = 2_000, lateness_ms: int = 5_000,
                          available_now: bool = True) -> StreamingQuery:
    """Window totals with allowed lateness on a stream, exact per row.

    Emissions (sensor, window_start, emit_seq, total) are appended per batch:
    one when the watermark first passes a window's last instant (the firing
    row's seq) and one corrected total per late reading. Too-late readings go to
    the side table. Window state (total so far, fired or not) is carried per
    batch id and dropped once the watermark is past ``last + lateness``.
    """
    carry_path, wins_path = f"{state_path}/carry", f"{state_path}/windows"
    keys = WINDOW_KEY

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = records.valid_traffic(batch, 3).select("seq", "sensor", "car_count", "ts_ms").persist()
        try:
            carry_row = _latest_before(spark, carry_path, batch_id, carry_path)
            high_prev = carry_row.first()["high"] if carry_row is not None else None
            cls = lateness.classify(rows, "ts_ms", F.col("seq"), size_ms, delay_ms, lateness_ms)
            last = F.col("window_end") - 1
            if high_prev is None:
                before_last, before_late = F.lit(True), F.lit(True)
            else:
                wm_prev = F.lit(high_prev - delay_ms)
                before_last, before_late = wm_prev < last, wm_prev < last + F.lit(lateness_ms)
            status = (F.when(before_last & (F.col("status") == "on_time"), F.lit("on_time"))
                      .when(before_late & (F.col("status") != "too_late"), F.lit("late"))
                      .otherwise(F.lit("too_late")))
            cls = cls.withColumn("status", status).persist()
            _write(cls.filter(F.col("status") == "too_late")
                   .select("seq", "sensor", "car_count", "ts_ms", "window_start"), side_path, batch_id)

            counted = cls.filter(F.col("status") != "too_late")
            prev = _latest_before(spark, wins_path, batch_id, carry_path)
            if prev is None:
                prev = spark.createDataFrame([], "sensor string, window_start long, total long, fired boolean")
            per_window = counted.groupBy(*keys).agg(
                F.sum(F.when(F.col("status") == "on_time", F.col("car_count"))).cast("long").alias("on_sum"),
                F.sum(F.col("car_count").cast("long")).alias("batch_sum"),
                F.max(F.col("status") == "late").alias("has_late"))
            joined = prev.join(per_window, keys, "full_outer")
            # Firing row in this batch for every window, also those with no rows here.
            fire_any = lateness.first_reaching(
                rows, "ts_ms", F.col("seq"), size_ms, delay_ms - 1,
                joined.select(*keys).withColumn("_j", (F.col("window_start") / F.lit(size_ms)).cast("long") + 1))
            fire_any = fire_any.select(*keys, F.col("_reach").alias("fire_seq"))
            wins = (joined.join(fire_any, keys, "left")
                    .withColumn("total_prev", F.coalesce("total", F.lit(0)))
                    .withColumn("fired_prev", F.coalesce("fired", F.lit(False))))
            # Windows that held counted rows when the watermark passed them fire once, at that row.
            had_rows = (F.col("total").isNotNull()) | F.col("on_sum").isNotNull()
            fires = wins.filter(~F.col("fired_prev") & had_rows & F.col("fire_seq").isNotNull()).select(
                *keys, F.col("fire_seq").alias("emit_seq"),
                (F.col("total_prev") + F.coalesce("on_sum", F.lit(0))).alias("total"))
            w = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            late_rows = (counted.withColumn("_run", F.sum(F.col("car_count").cast("long")).over(w))
                         .filter(F.col("status") == "late")
                         .join(wins.select(*keys, "total_prev"), keys, "left")
                         .select(*keys, F.col("seq").alias("emit_seq"),
                                 (F.col("total_prev") + F.col("_run")).alias("total")))
            _write(fires.unionByName(late_rows), emit_path, batch_id)

            batch_high = rows.agg(F.max("ts_ms")).first()[0]
            highs = [h for h in (high_prev, batch_high) if h is not None]
            high = max(highs) if highs else None
            fired_now = (F.col("fired_prev") | F.coalesce("has_late", F.lit(False))
                         | (had_rows & F.col("fire_seq").isNotNull()))
            state = wins.filter(F.col("total").isNotNull() | F.col("batch_sum").isNotNull()).select(
                *keys, (F.col("total_prev") + F.coalesce("batch_sum", F.lit(0))).alias("total"),
                fired_now.alias("fired"))
            if high is not None:
                state = state.filter(F.col("window_start") + F.lit(size_ms - 1 + lateness_ms) > F.lit(high - delay_ms))
            _write(state, wins_path, batch_id)
            _write(spark.createDataFrame([(high,)], "high long"), carry_path, batch_id)
            cls.unpersist()
        finally:
            rows.unpersist()

    writer = lines.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_lateness_emissions(spark: SparkSession, emit_path: str, state_path: str, size_ms: int = 5_000) -> DataFrame:
    """All emissions, plus a final one (null emit_seq) for windows never fired when input ended."""
    emitted = spark.read.parquet(emit_path).drop("batch_id")
    state = _latest_before(spark, f"{state_path}/windows", 1 << 62, f"{state_path}/carry")
    if state is not None:
        never = state.filter(~F.col("fired")).select(
            *WINDOW_KEY, F.lit(None).cast("long").alias("emit_seq"), "total")
        emitted = emitted.unionByName(never)
    return emitted.select("sensor", epoch_millis_to_ts(F.col("window_start")).alias("window_start"),
                          epoch_millis_to_ts(F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                          "emit_seq", "total")
