"""Stream forms of the jobs: incremental, checkpointed and idempotent.

Each function takes a streaming DataFrame of raw records (from
``eventloom.sources.broker.kafka_stream``, ``landed_stream`` or any source with
the same columns), sink locations and a checkpoint folder, starts the query and
returns it. With ``available_now=True`` the query processes everything present
and stops, which makes scheduled incremental runs and tests deterministic; a
stopped query restarted on the same checkpoint continues where it stopped.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventloom.functions.timefmt import utc_date
from eventloom.operators import enrich, records
from eventloom.operators.records import GEO_TOPIC, PROV_TOPIC, RECORD_KEY
from eventloom.plans.activity import ACTIVITY_COUNT_HASH, enriched_records, hash_entries
from eventloom.plans.counters import WORD_TOTAL_HASH
from eventloom.streaming.sinks import ChangelogTable, KeyedStore, MergeTable, stored_table, writer_name


def _start(writer, checkpoint: str, available_now: bool, trigger_seconds: int | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; with ``timeout_s``, stop it if it overruns."""
    finished = query.awaitTermination(timeout_s)
    if finished is False:
        query.stop()
        raise TimeoutError(f"query {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception():
        raise query.exception()


def dedupe_records(recs: DataFrame, redelivery_horizon: str | None) -> DataFrame:
    """Drop redelivered broker records in state.

    Without a horizon every record key stays in state (RocksDB holds it beyond
    memory), because copies may come arbitrarily late. With a horizon such as
    ``"7 days"`` keys expire once the broker time passed them by that much, so
    state stays bounded; copies arriving later than that would count again.
    """
    if redelivery_horizon is None:
        return recs.dropDuplicates(RECORD_KEY)
    return recs.withWatermark("kts", redelivery_horizon).dropDuplicatesWithinWatermark(RECORD_KEY)


def quarantine_query(parsed: DataFrame, ok_col: str, path: str, checkpoint: str,
                     available_now: bool = True, columns: list[str] | None = None) -> StreamingQuery:
    """Append the raw rows that failed parsing to a parquet quarantine table (exactly once)."""
    bad = parsed.filter(~F.col(ok_col)).select(*(columns or parsed.columns))
    return _start(bad.writeStream.format("parquet").option("path", path).outputMode("append"),
                  checkpoint, available_now)


# --- activity counts into stores -------------------------------------------------

def activity_geo_counts_stream(log: DataFrame, replies: DataFrame, store: KeyedStore, checkpoint: str,
                               available_now: bool = True, redelivery_horizon: str | None = None) -> StreamingQuery:
    """Flagship stream: coordinate-form records counted per (aid, event_type, province).

    Records are deduplicated on (topic, partition, offset) in state, provinces come
    from the resolved replies by a stream-static join, and the running counts are
    kept in the state store. Each micro-batch upserts the absolute counts of the
    changed keys as fields of hash ``act_count``.
    """
    parsed = records.parse_activity(log, (GEO_TOPIC,)).filter("valid")
    recs = dedupe_records(parsed.select(*RECORD_KEY, "kts", "aid", "event_type", "longitude", "latitude"),
                          redelivery_horizon)
    located = enrich.assign_service_province(recs, enrich.resolve_replies(replies))
    counts = located.groupBy("aid", "event_type", "province").agg(F.count(F.lit(1)).alias("counts"))
    def render(batch: DataFrame) -> DataFrame:
        return hash_entries(batch, ["aid", "event_type", "province"], ACTIVITY_COUNT_HASH)

    writer = counts.writeStream.outputMode("update").foreachBatch(store.foreach_batch(render))
    return _start(writer, checkpoint, available_now)


def service_geocode_stream(log: DataFrame, resolver_factory, reply_store: str, out_path: str,
                           checkpoint: str, pool_size: int = 10, available_now: bool = True) -> StreamingQuery:
    """Coordinate-form records with a province from a live geocoding service.

    Per micro-batch: the distinct coordinates without a stored reply are looked
    up once each (bounded concurrency on executors), the replies are appended to
    ``reply_store`` under the batch id (replaced if the batch is retried), and the
    records are joined with the latest stored reply per point and appended to
    ``out_path`` under the batch id. Reruns reuse stored replies, so they give the
    same provinces.
    """
    from eventloom.operators import service
    from eventloom.session import ship_by_value

    ship_by_value(service)

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = records.parse_activity(batch, (GEO_TOPIC,)).filter("valid")
        recs = records.distinct_records(parsed.select(
            *RECORD_KEY, "uid", "aid", "time_text", "event_type", "longitude", "latitude")).persist()
        try:
            points = recs.select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
            earlier = stored_table(spark, reply_store)
            if earlier is not None:
                # Failed lookups are asked again, so an outage leaves no point without its province.
                stored = earlier.filter((F.col("batch_id") != batch_id) & (F.col("status") == 200) & F.col("body").isNotNull())
                points = points.join(stored.select("lon", "lat").distinct(), ["lon", "lat"], "left_anti")
            fresh = service.request_replies(points, resolver_factory, pool_size)
            # One request per point and batch: the batch id orders replies of a point.
            fresh = fresh.withColumn("request_id", F.lit(int(batch_id)).cast("long")) \
                         .withColumn("batch_id", F.lit(int(batch_id)))
            fresh.drop("batch_id").write.mode("overwrite").parquet(f"{reply_store.rstrip('/')}/batch_id={int(batch_id)}")
            replies = spark.read.parquet(reply_store)
            located = enrich.assign_service_province(recs, enrich.resolve_replies(replies))
            (located.select(*RECORD_KEY, "uid", "aid", "time_text", "event_type", "province")
             .withColumn("batch_id", F.lit(int(batch_id)))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(out_path))
        finally:
            recs.unpersist()

    return _start(log.writeStream.foreachBatch(enrich_batch), checkpoint, available_now)


def activity_type_counts_stream(log: DataFrame, table: KeyedStore, checkpoint: str,
                                available_now: bool = True, redelivery_horizon: str | None = None) -> StreamingQuery:
    """Counts per (aid, event_type) kept current in a keyed table by replacing upserts."""
    parsed = records.parse_activity(log, (GEO_TOPIC,)).filter("valid")
    recs = dedupe_records(parsed.select(*RECORD_KEY, "kts", "aid", "event_type"), redelivery_horizon)
    counts = recs.groupBy("aid", "event_type").agg(F.count(F.lit(1)).alias("counts"))
    writer = counts.writeStream.outputMode("update").foreachBatch(table.foreach_batch())
    return _start(writer, checkpoint, available_now)


# --- landing and enriched fact tables ------------------------------------------------

def ingest_stream(log: DataFrame, table: MergeTable, checkpoint: str,
                  topics: tuple[str, ...] = (GEO_TOPIC, PROV_TOPIC, records.AUDIT_TOPIC),
                  available_now: bool = True) -> StreamingQuery:
    """Land every broker record once, unchanged, in a table partitioned by broker date."""
    writer = writer_name(checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        raw = (batch.filter(F.col("topic").isin(list(topics)))
               .select(*RECORD_KEY, "kts", "msg_key", "line")
               .withColumn("event_date", utc_date(F.col("kts"))))
        table.merge_batch(raw, batch_id, writer)

    return _start(log.writeStream.foreachBatch(merge), checkpoint, available_now)


def enriched_table_stream(log: DataFrame, activities: DataFrame, boxes: DataFrame, table: MergeTable,
                          quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge parsed, named and located records into a fact table; invalid lines to quarantine."""
    writer = writer_name(checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            table.merge_batch(enriched_records(batch, activities, boxes), batch_id, writer)
            bad = records.parse_activity(batch, records.ACTIVITY_TOPICS).filter(~F.col("valid"))
            (bad.select(*RECORD_KEY, "kts", "line").withColumn("batch_id", F.lit(int(batch_id)))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(quarantine_path))
        finally:
            batch.unpersist()

    return _start(log.writeStream.foreachBatch(merge), checkpoint, available_now)


def user_name_stream(log: DataFrame, users, out_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Valid activity records with the user's name, looked up anew in every batch.

    ``users`` is the path of a parquet table ``(uid, name)`` or a function that finds the rows
    of the given uids, such as ``eventloom.sources.jdbc.database_key_lookup``. It is asked only for users
    of the batch. A stream-static join would keep the names as they were when the query started.
    """
    from eventloom.sources.jdbc import table_key_lookup

    find = table_key_lookup(users, "uid", ["name"]) if isinstance(users, str) else users

    def lookup(batch: DataFrame, batch_id: int) -> None:
        recs = records.valid_activity(batch, records.ACTIVITY_TOPICS, columns=["uid"], require_point=False)
        named = enrich.lookup_join(recs, find(recs.select("uid")), "uid", {"name": "user_name"})
        (named.select(*RECORD_KEY, "uid", "user_name").withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_path))

    return _start(log.writeStream.foreachBatch(lookup), checkpoint, available_now)


# --- word messages ------------------------------------------------------------------

def word_totals_stream(lines: DataFrame, store: KeyedStore, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running total per word mirrored into hash ``wordcount`` (absolute values per batch)."""
    msgs = records.valid_counter(lines)
    totals = msgs.groupBy("word").agg(F.sum(F.col("n").cast("long")).alias("total"))
    def render(batch: DataFrame) -> DataFrame:
        return batch.select(F.lit(WORD_TOTAL_HASH).alias("hash"), F.col("word").alias("field"),
                            F.col("total").cast("string").alias("value"))

    writer = totals.writeStream.outputMode("update").foreachBatch(store.foreach_batch(render))
    return _start(writer, checkpoint, available_now)


def token_count_stream(lines: DataFrame, text_col: str, sep: str, store: KeyedStore, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running token frequencies kept in a keyed store (word -> counts)."""
    tokens = records.tokenize(lines.select(text_col), text_col, sep, "word")
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("counts"))
    writer = counts.writeStream.outputMode("update").foreachBatch(store.foreach_batch())
    return _start(writer, checkpoint, available_now)


def whole_line_count_stream(lines: DataFrame, store: KeyedStore, quarantine_path: str, checkpoint: str,
                            available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Running counts of identical whole lines in a keyed store, and the rejected marker lines in a table.

    Returns both queries; each continues from its own folder under ``checkpoint``.
    """
    marked = lines.withColumn("_counted", ~F.col("line").startswith(records.REJECT_MARKER))
    counts = marked.filter("_counted").groupBy("line").agg(F.count(F.lit(1)).alias("counts"))
    counting = _start(counts.writeStream.outputMode("update").foreachBatch(store.foreach_batch()),
                      f"{checkpoint}/counts", available_now)
    return counting, quarantine_query(marked, "_counted", quarantine_path, f"{checkpoint}/quarantine", available_now, lines.columns)


def running_trace_state(key: str, value: str | None, how: str):
    """State function for ``applyInPandasWithState``: one output row per input row.

    The state holds the key's aggregate (sum, count or max) of everything seen in
    earlier micro-batches; rows of the current batch are sorted by ``seq`` before
    folding, so the trace follows arrival order across batches.
    """
    def fold(keys, batches, state: GroupState):
        frame = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        carried = state.get[0] if state.exists else None
        vals = pd.Series(1, index=frame.index, dtype="int64") if value is None else frame[value].astype("int64")
        if how == "max":
            running = vals.cummax()
            if carried is not None:
                running = running.clip(lower=carried)
        else:
            running = vals.cumsum() + (carried or 0)
        state.update((int(running.iloc[-1]),))
        yield pd.DataFrame({"seq": frame["seq"].astype("int64"), key: frame[key],
                            "value": running.astype("int64")})
    return fold


def changelog_stream(lines: DataFrame, table: ChangelogTable, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Running total per word, one record per valid message, recorded in a changelog table."""
    msgs = records.valid_counter(lines).select("seq", "word", "n")
    traced = msgs.groupBy("word").applyInPandasWithState(
        running_trace_state("word", "n", "sum"), "seq long, word string, value long", "total long",
        "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch.withColumnRenamed("value", "total"), batch_id)

    return _start(traced.writeStream.outputMode("append").foreachBatch(write), checkpoint, available_now)


def minute_totals_stream(readings: DataFrame, path: str, checkpoint: str, delay: str = "10 seconds",
                         size: str = "1 minute", available_now: bool = True, slide: str | None = None) -> StreamingQuery:
    """Per-sensor event-time window totals appended once each window closes; windows overlap with ``slide``.

    Uses Spark's watermark (``withWatermark``): a window is written when the
    watermark passes its end and late rows for closed windows are dropped. Spark
    advances the watermark between micro-batches, so which borderline rows count
    depends on batch boundaries; the batch job applies the exact per-row rule.
    """
    timed = readings.withWatermark("event_ts", delay)
    totals = timed.groupBy("sensor", F.window("event_ts", size, slide)).agg(
        F.sum(F.col("car_count").cast("long")).alias("total"), F.count(F.lit(1)).alias("readings"))
    out = totals.select("sensor", F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "total", "readings")
    return _start(out.writeStream.format("parquet").option("path", path).outputMode("append"),
                  checkpoint, available_now)


def map_state_sum_stream(lines: DataFrame, store: KeyedStore, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Totals of word numbers per (topic, word), kept current in a keyed store."""
    msgs = records.valid_counter(lines)
    totals = msgs.groupBy("topic", "word").agg(F.sum(F.col("n").cast("long")).alias("total"))
    return _start(totals.writeStream.outputMode("update").foreachBatch(store.foreach_batch()),
                  checkpoint, available_now)


def fold_stream(msgs: DataFrame, key: str, fold, initial, state_schema: str, output_schema: str,
                path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-key running fold with user logic, one output row per input row, in ``seq`` order.

    ``fold(state, row) -> (state, output)`` takes the state tuple and a row (a
    named tuple of ``msgs``' columns) and returns the new state and a dict for
    ``output_schema``; ``initial(key)`` gives the state of a new key. This runs
    Python per row, so it is for folds no built-in aggregate expresses; running
    sums, counts and maxima use ``running_trace_stream``.
    """
    def run(keys, batches, state: GroupState):
        frame = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        acc = tuple(state.get) if state.exists else initial(keys[0])
        out = []
        for row in frame.itertuples(index=False):
            acc, emitted = fold(acc, row)
            out.append(emitted)
        state.update(tuple(acc))
        yield pd.DataFrame(out)

    folded = msgs.groupBy(key).applyInPandasWithState(run, output_schema, state_schema, "append",
                                                      GroupStateTimeout.NoTimeout)
    return _start(folded.writeStream.format("parquet").option("path", path).outputMode("append"),
                  checkpoint, available_now)


def event_sessions_stream(readings: DataFrame, path: str, checkpoint: str, gap: str = "5 seconds",
                          delay: str = "0 seconds", available_now: bool = True) -> StreamingQuery:
    """Per-sensor event-time sessions appended once the watermark closes them.

    Spark's ``session_window`` merges readings at most ``gap`` apart per sensor;
    late readings for closed sessions are dropped by the watermark (``delay``).
    """
    sessions = (readings.withWatermark("event_ts", delay)
                .groupBy("sensor", F.session_window("event_ts", gap))
                .agg(F.sum(F.col("car_count").cast("long")).alias("total"), F.count(F.lit(1)).alias("lines")))
    out = sessions.select("sensor", F.col("session_window.start").alias("session_start"),
                          F.col("session_window.end").alias("session_end"), "total", "lines")
    return _start(out.writeStream.format("parquet").option("path", path).outputMode("append"),
                  checkpoint, available_now)


def processing_window_stream(readings: DataFrame, keys: list[str], store: KeyedStore, checkpoint: str,
                             size: str = "5 seconds", slide: str | None = None, time_col: str = "arrival_ts",
                             available_now: bool = True) -> StreamingQuery:
    """Car totals per key and arrival-time window, kept current in a keyed store.

    ``time_col`` is the recorded arrival time; for live sockets stamp
    ``current_timestamp()`` on arrival instead. Each micro-batch upserts the
    absolute totals of the windows it changed.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    totals = readings.groupBy(*keys, w.alias("w")).agg(F.sum(F.col("car_count").cast("long")).alias("total"))
    out = totals.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    return _start(out.writeStream.outputMode("update").foreachBatch(store.foreach_batch()), checkpoint, available_now)
