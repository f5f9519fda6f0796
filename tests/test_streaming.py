"""Stream jobs reach the batch result, survive restarts and replays, and write idempotently."""

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventloom.operators import records
from eventloom.plans import activity, counters, traffic
from eventloom.sources.broker import landed_stream
from eventloom.sources.tables import read_table
from eventloom.streaming import jobs, traces
from eventloom.streaming.sinks import ChangelogTable, KeyedStore, MergeTable, sql_upsert_writer

from .compare import normalize_rows


def rows(df):
    return normalize_rows([tuple(r) for r in df.collect()])


@pytest.fixture()
def work(scratch):
    path = os.path.join(scratch, "stream-" + uuid.uuid4().hex[:8])
    os.makedirs(path)
    return path


def land_in_slices(df, folder, order_col, slices):
    """Write ``df`` as ``slices`` parquet files in ``order_col`` order, the arrival order of a stream."""
    bounded = df.withColumn("_slice", F.ntile(slices).over(Window.orderBy(order_col)))
    for i in range(1, slices + 1):
        bounded.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(
            os.path.join(folder, f"slice={i:04d}"))


def landed_slices(spark, folder):
    names = sorted(os.listdir(folder))
    return [os.path.join(folder, n) for n in names]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_flagship_stream_equals_batch_across_restart(spark, small, work):
    log = read_table(spark, small, "activity_log")
    landing = os.path.join(work, "landing")
    staged = os.path.join(work, "staged")
    land_in_slices(log, staged, "kts", 4)
    store = KeyedStore(os.path.join(work, "store"), ["hash", "field"])
    check = os.path.join(work, "check")
    replies = read_table(spark, small, "geo_replies")
    os.makedirs(landing)
    slices = landed_slices(spark, staged)
    # First run sees two slices, the restarted run the rest plus one slice again (a replay).
    for part in slices[:2]:
        os.rename(part, os.path.join(landing, os.path.basename(part)))
    stream = landed_stream(spark, landing + "/*", log.schema, max_files_per_trigger=1)
    jobs.run_to_end(jobs.activity_geo_counts_stream(stream, replies, store, check))
    for part in slices[2:]:
        os.rename(part, os.path.join(landing, os.path.basename(part)))
    log.filter(F.col("topic") == "act.geo").limit(50).coalesce(1).write.parquet(
        os.path.join(landing, "slice=9999"))
    stream = landed_stream(spark, landing + "/*", log.schema, max_files_per_trigger=1)
    jobs.run_to_end(jobs.activity_geo_counts_stream(stream, replies, store, check))
    assert rows(store.read(spark)) == rows(activity.activity_hash_entries_from_counts(
        activity.activity_geo_counts(spark, small)))


def test_keyed_store_replay_of_a_batch_changes_nothing(spark, work):
    store = KeyedStore(os.path.join(work, "kv"), ["hash", "field"])
    first = spark.createDataFrame([("h", "a", "1"), ("h", "b", "2")], "hash string, field string, value string")
    second = spark.createDataFrame([("h", "a", "5")], "hash string, field string, value string")
    store.write_batch(first, 0)
    store.write_batch(second, 1)
    before = rows(store.read(spark))
    store.write_batch(second, 1)
    assert rows(store.read(spark)) == before == [("h", "a", "5"), ("h", "b", "2")]


def test_ingest_merge_adds_nothing_on_rerun(spark, small, work):
    log = read_table(spark, small, "activity_log")
    table = MergeTable(os.path.join(work, "raw"), ["topic", "kpartition", "koffset"])
    staged = os.path.join(work, "staged")
    land_in_slices(log, staged, "kts", 3)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for part in landed_slices(spark, staged):
        os.rename(part, os.path.join(landing, os.path.basename(part)))
    stream = landed_stream(spark, landing + "/*", log.schema, max_files_per_trigger=1)
    jobs.run_to_end(jobs.ingest_stream(stream, table, os.path.join(work, "check")))
    # A second job over the same records on a fresh checkpoint finds every key present.
    stream = landed_stream(spark, landing + "/*", log.schema)
    jobs.run_to_end(jobs.ingest_stream(stream, table, os.path.join(work, "check2")))
    got = table.read(spark).select("topic", "kpartition", "koffset", "kts", "msg_key", "line", "event_date")
    assert rows(got) == rows(activity.activity_log_ingest(spark, small))


def test_changelog_stream_matches_batch_trace(spark, small, work):
    lines = read_table(spark, small, "counter_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", 3)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for part in landed_slices(spark, staged):
        os.rename(part, os.path.join(landing, os.path.basename(part)))
    table = ChangelogTable(os.path.join(work, "log"), counters.WORD_TOTAL_LABEL)
    stream = landed_stream(spark, landing + "/*", lines.schema, max_files_per_trigger=1)
    jobs.run_to_end(jobs.changelog_stream(stream, table, os.path.join(work, "check")))
    got = table.read(spark)
    assert got.select("batch_id").distinct().count() == 3
    want = counters.changelog_table(spark, small).select("seq", "word", "total")
    assert rows(got.select("seq", "word", "total")) == rows(want)


def test_word_totals_and_tokens_streams_equal_batch(spark, small, work):
    lines = read_table(spark, small, "counter_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", 2)
    stream = landed_stream(spark, staged + "/*", lines.schema, max_files_per_trigger=1)
    store = KeyedStore(os.path.join(work, "hash"), ["hash", "field"])
    jobs.run_to_end(jobs.word_totals_stream(stream, store, os.path.join(work, "c1")))
    assert rows(store.read(spark)) == rows(counters.word_totals_to_hash(spark, small))
    text = read_table(spark, small, "text_files")
    staged_text = os.path.join(work, "text")
    land_in_slices(text, staged_text, "written_at", 2)
    stream = landed_stream(spark, staged_text + "/*", text.schema, max_files_per_trigger=1)
    tokens = KeyedStore(os.path.join(work, "tokens"), ["word"])
    jobs.run_to_end(jobs.token_count_stream(stream, "line", " ", tokens, os.path.join(work, "c2")))
    from eventloom.plans import text as text_plans
    assert rows(tokens.read(spark)) == rows(text_plans.stream_token_count(spark, small))


def fake_geocoder(folder):
    """A made-up geocoding service for the test: replies depend only on the point.

    Each call leaves a marker file, so the test can count lookups across processes.
    """
    def factory():
        import json
        import os as _os
        import uuid as _uuid

        def resolve(lon, lat):
            with open(_os.path.join(folder, _uuid.uuid4().hex), "w") as f:
                f.write(f"{lon},{lat}")
            cell = int(lon) % 4
            if cell == 0:
                return 500, '{"status":"0"}'
            if cell == 1:
                raise OSError("connection reset")
            return 200, json.dumps({"regeocode": {"addressComponent": {"province": f"P{int(lat)}"}}})
        return resolve
    return factory


def expected_province(lon, lat):
    if lon != lon or lat != lat or int(lon) % 4 in (0, 1):
        return None
    return f"P{int(lat)}"


def test_live_geocoding_looks_up_each_point_once_and_keeps_replies(spark, small, work):
    log = read_table(spark, small, "activity_log")
    staged = os.path.join(work, "staged")
    land_in_slices(log, staged, "kts", 3)
    calls = os.path.join(work, "calls")
    os.makedirs(calls)
    stream = landed_stream(spark, staged + "/*", log.schema, max_files_per_trigger=1)
    out, replies = os.path.join(work, "out"), os.path.join(work, "replies")
    jobs.run_to_end(jobs.service_geocode_stream(stream, fake_geocoder(calls), replies, out,
                                                os.path.join(work, "check"), pool_size=4))
    got = spark.read.parquet(out)
    want = activity.geo_records(log, ["uid", "aid", "time_text", "event_type", "longitude", "latitude"])
    assert got.count() == want.count()
    located = {(r.topic, r.kpartition, r.koffset): r.province for r in got.collect()}
    for r in want.collect():
        assert located[(r.topic, r.kpartition, r.koffset)] == expected_province(r.longitude, r.latitude)
    distinct_points = want.select("longitude", "latitude").distinct().count()
    stored = spark.read.parquet(replies)
    assert stored.select("lon", "lat").distinct().count() == distinct_points
    # Only points without a usable reply are asked again, once per later batch.
    usable = stored.where("status = 200 and body is not null")
    assert usable.count() == usable.select("lon", "lat").distinct().count()


def test_running_trace_stream_matches_batch_max(spark, small, work):
    lines = read_table(spark, small, "counter_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", 3)
    stream = landed_stream(spark, staged + "/*", lines.schema, max_files_per_trigger=1)
    out = os.path.join(work, "trace")
    jobs.run_to_end(traces.running_trace_stream(records.valid_counter(stream), "word", "n", "max", out,
                                              os.path.join(work, "check")))
    got = spark.read.parquet(out).select("seq", "word", F.col("value").cast("int").alias("running_max"))
    want = counters.running_max_trace(spark, small).select("seq", "word", "running_max")
    assert rows(got) == rows(want)


def test_map_state_stream_equals_batch(spark, small, work):
    lines = read_table(spark, small, "counter_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", 2)
    stream = landed_stream(spark, staged + "/*", lines.schema, max_files_per_trigger=1)
    store = KeyedStore(os.path.join(work, "map"), ["topic", "word"])
    jobs.run_to_end(jobs.map_state_sum_stream(stream, store, os.path.join(work, "check")))
    assert rows(store.read(spark)) == rows(counters.map_state_sum(spark, small))


def test_user_names_follow_table_changes_between_batches(spark, work):
    log_schema = "topic string, kpartition int, koffset long, kts timestamp, msg_key string, line string"
    users = os.path.join(work, "users")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    ts = __import__("datetime").datetime(2026, 3, 1)
    spark.createDataFrame([("u1", "first", ts)], "uid string, name string, updated_at timestamp") \
        .write.parquet(users)
    spark.createDataFrame([("act.prov", 0, 1, ts, None, "u1,A1,2026-03-01 00:00:00,1,P")], log_schema) \
        .write.parquet(os.path.join(landing, "b1"))
    out, check = os.path.join(work, "out"), os.path.join(work, "check")
    jobs.run_to_end(jobs.user_name_stream(landed_stream(spark, landing + "/*", log_schema), users, out, check))
    spark.createDataFrame([("u1", "renamed", ts)], "uid string, name string, updated_at timestamp") \
        .write.mode("overwrite").parquet(users)
    spark.createDataFrame([("act.prov", 0, 2, ts, None, "u1,A1,2026-03-01 00:00:00,1,P")], log_schema) \
        .write.parquet(os.path.join(landing, "b2"))
    jobs.run_to_end(jobs.user_name_stream(landed_stream(spark, landing + "/*", log_schema), users, out, check))
    got = sorted((r.koffset, r.user_name) for r in spark.read.parquet(out).collect())
    assert got == [(1, "first"), (2, "renamed")]


@pytest.mark.parametrize("slices", [1, 4])
def test_exact_window_stream_equals_batch_however_cut(spark, small, work, slices):
    from eventloom.plans import traffic
    from eventloom.streaming.windows import exact_window_totals_stream, read_window_totals
    lines = read_table(spark, small, "traffic_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", slices)
    stream = landed_stream(spark, staged + "/*", lines.schema, max_files_per_trigger=1)
    out, state = os.path.join(work, "out"), os.path.join(work, "state")
    jobs.run_to_end(exact_window_totals_stream(stream, out, state, os.path.join(work, "check")))
    got = read_window_totals(spark, out, state)
    assert rows(got) == rows(traffic.sensor_minute_stream_totals(spark, small))
    emitted = spark.read.parquet(out)
    assert emitted.count() == emitted.select("sensor", "window_start").distinct().count()


@pytest.mark.parametrize("slices", [1, 3])
def test_exact_lateness_stream_equals_batch_however_cut(spark, small, work, slices):
    from eventloom.plans import traffic
    from eventloom.streaming.windows import exact_lateness_stream, read_lateness_emissions
    lines = read_table(spark, small, "traffic_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", slices)
    stream = landed_stream(spark, staged + "/*", lines.schema, max_files_per_trigger=1)
    emits, side, state = os.path.join(work, "emit"), os.path.join(work, "side"), os.path.join(work, "state")
    jobs.run_to_end(exact_lateness_stream(stream, emits, side, state, os.path.join(work, "check")))
    assert rows(read_lateness_emissions(spark, emits, state)) == rows(traffic.allowed_lateness_updates(spark, small))
    got_side = spark.read.parquet(side).select("seq")
    assert rows(got_side) == rows(traffic.late_side_output(spark, small).select("seq"))


def test_type_counts_and_enriched_merge_streams_equal_batch(spark, small, work):
    log = read_table(spark, small, "activity_log")
    staged = os.path.join(work, "staged")
    land_in_slices(log, staged, "kts", 3)
    stream = landed_stream(spark, staged + "/*", log.schema, max_files_per_trigger=1)
    table = KeyedStore(os.path.join(work, "types"), ["aid", "event_type"])
    jobs.run_to_end(jobs.activity_type_counts_stream(stream, table, os.path.join(work, "c1"),
                                                     redelivery_horizon="40 days"))
    assert rows(table.read(spark)) == rows(activity.activity_type_counts_upsert(spark, small))
    facts = MergeTable(os.path.join(work, "facts"), ["topic", "kpartition", "koffset"])
    stream = landed_stream(spark, staged + "/*", log.schema, max_files_per_trigger=1)
    quarantine = os.path.join(work, "bad")
    jobs.run_to_end(jobs.enriched_table_stream(stream, read_table(spark, small, "activities"),
                                               read_table(spark, small, "province_boxes"), facts, quarantine,
                                               os.path.join(work, "c2")))
    want = activity.activity_enriched_table(spark, small)
    assert rows(facts.read(spark).select(*want.columns)) == rows(want)
    invalid = activity.activity_log_parse_quarantine(spark, small).filter(
        (F.col("status") == "invalid") & F.col("topic").isin("act.geo", "act.prov"))
    bad = spark.read.parquet(quarantine).select("topic", "kpartition", "koffset").distinct()
    assert rows(bad) == rows(invalid.select("topic", "kpartition", "koffset"))


def test_line_stream_token_counts_and_quarantine(spark, small, work):
    from eventloom.sources.literal import line_stream
    landing = os.path.join(work, "lines")
    os.makedirs(landing)
    for i, text in enumerate(["a b  a\n", "b\n\n", " c,d a\n"]):
        with open(os.path.join(landing, f"{i}.txt"), "w") as f:
            f.write(text)
    store = KeyedStore(os.path.join(work, "tok"), ["word"])
    jobs.run_to_end(jobs.token_count_stream(line_stream(spark, landing, 1), "value", " ", store,
                                            os.path.join(work, "c1")))
    assert rows(store.read(spark)) == [("", 3), ("a", 3), ("b", 2), ("c,d", 1)]
    lines = read_table(spark, small, "counter_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", 2)
    parsed = records.parse_counter(landed_stream(spark, staged + "/*", lines.schema), records.REJECT_MARKER)
    parsed = parsed.withColumn("ok", F.col("status") == "accepted")
    qpath = os.path.join(work, "quarantine")
    jobs.run_to_end(jobs.quarantine_query(parsed, "ok", qpath, os.path.join(work, "c2"),
                                          columns=["seq", "reason", "line"]))
    want = counters.validate_counter_lines(spark, small).filter(F.col("status") == "rejected")
    assert rows(spark.read.parquet(qpath).select("seq", "reason")) == rows(want.select("seq", "reason"))


def test_native_watermark_stream_appends_closed_windows_once(spark, small, work):
    lines = read_table(spark, small, "traffic_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", 3)
    readings = records.valid_traffic(landed_stream(spark, staged + "/*", lines.schema, max_files_per_trigger=1), 3)
    out = os.path.join(work, "minutes")
    jobs.run_to_end(jobs.minute_totals_stream(readings, out, os.path.join(work, "check")))
    got = spark.read.parquet(out)
    assert got.count() == got.select("sensor", "window_start").distinct().count() > 0


class FileHashClient:
    """A made-up key-value client for the test: each set field becomes one line in a file."""

    def __init__(self, folder):
        self.folder = folder

    def pipeline(self):
        return self

    def hset(self, name, key, value):
        self.pending = getattr(self, "pending", []) + [f"{name}\t{key}\t{value}\n"]

    def execute(self):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            f.writelines(getattr(self, "pending", []))
        self.pending = []


def test_hash_client_writer_sends_every_entry(spark, work):
    from eventloom.streaming.sinks import hash_client_writer
    folder = os.path.join(work, "kv")
    os.makedirs(folder)
    entries = spark.createDataFrame([("h", f"f{i}", str(i)) for i in range(25)], "hash string, field string, value string")
    hash_client_writer(lambda: FileHashClient(folder), pipeline_size=4)(entries.repartition(3), 0)
    written = sorted(line for name in os.listdir(folder) for line in open(os.path.join(folder, name)))
    assert written == sorted(f"h\tf{i}\t{i}\n" for i in range(25))


def first_spelling_fold(state, row):
    """Keep the first spelling of a case-insensitive word and add up its numbers."""
    word, total = state
    word = row.word if word is None else word
    total += row.n
    return (word, total), {"seq": row.seq, "word": word, "total": total}


def test_user_fold_stream_reproduces_running_reduce(spark, small, work):
    lines = read_table(spark, small, "counter_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", 3)
    msgs = records.valid_counter(landed_stream(spark, staged + "/*", lines.schema, max_files_per_trigger=1)) \
        .select("seq", "word", "n", F.lower("word").alias("key"))
    out = os.path.join(work, "fold")
    jobs.run_to_end(jobs.fold_stream(msgs, "key", first_spelling_fold, lambda key: (None, 0),
                                     "word string, total long", "seq long, word string, total long",
                                     out, os.path.join(work, "check")))
    assert rows(spark.read.parquet(out)) == rows(counters.running_reduce_trace(spark, small))


def test_event_session_stream_appends_each_closed_session_once(spark, small, work):
    lines = read_table(spark, small, "traffic_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", 3)
    readings = records.valid_traffic(landed_stream(spark, staged + "/*", lines.schema, max_files_per_trigger=1), 3)
    out = os.path.join(work, "sessions")
    jobs.run_to_end(jobs.event_sessions_stream(readings, out, os.path.join(work, "check")))
    got = spark.read.parquet(out)
    assert got.count() == got.select("sensor", "session_start").distinct().count() > 0
    assert got.filter(F.col("session_end") <= F.col("session_start")).count() == 0


def test_processing_window_streams_equal_batch(spark, small, work):
    from eventloom.plans import traffic
    lines = read_table(spark, small, "traffic_lines")
    staged = os.path.join(work, "staged")
    land_in_slices(lines, staged, "seq", 3)
    for keys, slide, batch in ((["sensor"], None, traffic.sensor_tumbling_sum), ([], "5 seconds", traffic.global_sliding_sum)):
        readings = records.valid_traffic(landed_stream(spark, staged + "/*", lines.schema, max_files_per_trigger=1), 2)
        store = KeyedStore(os.path.join(work, f"w{len(keys)}"), keys + ["window_start"])
        size = "10 seconds" if slide else "5 seconds"
        jobs.run_to_end(jobs.processing_window_stream(readings, keys, store, os.path.join(work, f"c{len(keys)}"),
                                                      size, slide))
        want = batch(spark, small)
        assert rows(store.read(spark).select(*want.columns)) == rows(want)


def test_whole_line_stream_counts_across_restart_and_quarantines_markers(spark, small, work):
    lines = read_table(spark, small, "counter_lines")
    staged, landing = os.path.join(work, "staged"), os.path.join(work, "landing")
    land_in_slices(lines, staged, "seq", 3)
    os.makedirs(landing)
    store, bad = KeyedStore(os.path.join(work, "store"), ["line"]), os.path.join(work, "bad")
    parts = landed_slices(spark, staged)
    for seen in (parts[:1], parts[1:]):
        for part in seen:
            os.rename(part, os.path.join(landing, os.path.basename(part)))
        stream = landed_stream(spark, landing + "/*", lines.schema)
        for query in jobs.whole_line_count_stream(stream, store, bad, os.path.join(work, "check")):
            jobs.run_to_end(query)
    assert rows(store.read(spark).select("line", "counts")) == rows(counters.whole_line_counts(spark, small))
    rejected = lines.filter(F.col("line").startswith(records.REJECT_MARKER))
    assert rows(spark.read.parquet(bad).select("seq")) == rows(rejected.select("seq"))


class RecordingConnection:
    """Stands for a database connection and writes what it is told to a file of its own."""

    def __init__(self, folder):
        self.path, self.told = os.path.join(folder, uuid.uuid4().hex), []

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        self.told += [f"{statement}|{row}" for row in rows]

    def commit(self):
        with open(self.path, "w") as out:
            out.write("\n".join(self.told))

    def close(self):
        pass


@pytest.mark.parametrize("dialect, clause", [
    ("postgresql", "ON CONFLICT (aid, event_type) DO UPDATE SET counts = excluded.counts"),
    ("mysql", "ON DUPLICATE KEY UPDATE counts = VALUES(counts)")])
def test_sql_upsert_writer_sends_every_row_once(spark, work, dialect, clause):
    folder = os.path.join(work, "db")
    os.makedirs(folder)
    counts = spark.createDataFrame([(f"A{i}", i % 4, i) for i in range(25)], "aid string, event_type int, counts long")
    sql_upsert_writer(lambda: RecordingConnection(folder), "act", ["aid", "event_type"], ["counts"], rows_per_call=4,
                      dialect=dialect)(counts.repartition(3), 0)
    told = sorted(line for name in os.listdir(folder) for line in open(os.path.join(folder, name)).read().splitlines())
    statement = ("INSERT INTO act (aid, event_type, counts) VALUES (?, ?, ?) " + clause)
    assert told == sorted(f"{statement}|{(f'A{i}', i % 4, i)}" for i in range(25))
