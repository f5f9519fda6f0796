"""Operators on small rows built here, including odd rows, against values worked out by hand."""

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from eventloom.functions.text import split_fields, strict_int, strict_long
from eventloom.operators import enrich, lateness
from eventloom.operators.running import running_aggregate
from eventloom.plans import activity, counters, traffic

UTC = dt.timezone.utc


def table_folder(spark, scratch, **tables):
    """Write each given DataFrame as ``<name>.parquet`` in a new folder."""
    folder = os.path.join(scratch, "tables-" + uuid.uuid4().hex[:8])
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def at(ms):
    return dt.datetime.fromtimestamp(ms / 1000, UTC)


def traffic_table(spark, readings):
    """readings: (seq, sensor, count, ts_ms) in arrival order."""
    rows = [(seq, at(1_700_000_000_000 + seq), f"{sensor} {n} {ts}") for seq, sensor, n, ts in readings]
    return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string")


def ms(ts):
    return None if ts is None else int(ts.timestamp() * 1000)


# --- text ----------------------------------------------------------------------

def test_split_keeps_leading_and_inner_empty_fields(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("a,,",), (None,)], "s string")
    got = [r[0] for r in df.select(split_fields("s", " ")).collect()]
    assert got[:3] == [["", "a", "", "b"], [""], []]
    assert got[4] is None
    assert df.select(split_fields("s", ",")).collect()[3][0] == ["a"]


def test_strict_integers(spark):
    df = spark.createDataFrame([(" 1",), ("+5",), ("-3",), ("2.0",), ("7a",), ("99999999999",), ("",)], "s string")
    got = [tuple(r) for r in df.select(strict_int("s"), strict_long("s")).collect()]
    assert got == [(None, None), (5, 5), (-3, -3), (None, None), (None, None), (None, 99999999999), (None, None)]


# --- lateness --------------------------------------------------------------------

LATE_READINGS = [  # seq, sensor, n, ts: the worked example with 5 s windows, 2 s delay, 5 s lateness
    (1, "s", 1, 1000), (2, "s", 2, 6999), (3, "s", 4, 2000), (4, "s", 8, 11998),
    (5, "s", 16, 3000), (6, "s", 32, 11999), (7, "s", 64, 4000),
]


@pytest.fixture(scope="module")
def late_folder(spark, scratch):
    return table_folder(spark, scratch, traffic_lines=traffic_table(spark, LATE_READINGS))


def test_lateness_statuses(spark, late_folder):
    cls = traffic.classified(spark, late_folder, 5000, 2000, 5000)
    got = sorted((r.seq, r.status) for r in cls.collect())
    assert got == [(1, "on_time"), (2, "on_time"), (3, "late"), (4, "on_time"), (5, "late"),
                   (6, "on_time"), (7, "too_late")]


def test_allowed_lateness_emissions(spark, late_folder):
    got = sorted(((ms(r.window_start), r.emit_seq, r.total) for r in
                  traffic.allowed_lateness_updates(spark, late_folder).collect()),
                 key=lambda x: (x[0], x[1] is None, x[1] or 0))
    assert got == [(0, 2, 1), (0, 3, 5), (0, 5, 21), (5000, 6, 2), (10000, None, 40)]


def test_late_side_output_and_final_windows(spark, late_folder):
    side = traffic.late_side_output(spark, late_folder).collect()
    assert [(r.seq, r.car_count, ms(r.window_start)) for r in side] == [(7, 64, 0)]
    final = sorted((ms(r.window_start), r.total, ms(r.last_ts)) for r in
                   traffic.late_traffic_windows(spark, late_folder).collect())
    assert final == [(0, 21, 3000), (5000, 2, 6999), (10000, 40, 11999)]


def test_drop_late_keeps_only_on_time(spark, late_folder):
    kept = sorted(r.seq for r in traffic.watermark_drop_late(spark, late_folder).collect())
    assert kept == [1, 2, 4, 6]


def test_sliding_event_windows(spark, scratch):
    folder = table_folder(spark, scratch, traffic_lines=traffic_table(
        spark, [(1, "s", 3, 1000), (2, "s", 2, 2000), (3, "s", 1, 6000)]))
    got = sorted((ms(r.window_start), r.total) for r in traffic.sensor_event_sliding(spark, folder).collect())
    assert got == [(-4000, 3), (-2000, 5), (0, 5), (2000, 3), (4000, 1), (6000, 1)]


def test_event_sessions_merge_rows_one_gap_apart(spark, scratch):
    folder = table_folder(spark, scratch, traffic_lines=traffic_table(
        spark, [(1, "s", 1, 0), (2, "s", 1, 5000), (3, "s", 1, 10001)]))
    got = sorted((ms(r.session_start), ms(r.session_end), r.lines) for r in
                 traffic.sensor_event_sessions(spark, folder).collect())
    assert got == [(0, 10000, 2), (10001, 15001, 1)]


def brute_force_status(rows, size, delay, late):
    out, high = {}, None
    for seq, ts in rows:
        last = ts - ts % size + size - 1
        wm = None if high is None else high - delay
        out[seq] = ("on_time" if wm is None or wm < last else "late" if wm < last + late else "too_late")
        high = ts if high is None else max(high, ts)
    return out


@pytest.mark.parametrize("seed", range(6))
def test_threshold_classification_equals_row_by_row_watermark(spark, seed):
    rng = random.Random(seed)
    size, delay, late = rng.choice([(5, 0, 0), (5, 2, 5), (10, 3, 7), (4, 1, 8)])
    rows, clock = [], 0
    for seq in range(1, 120):
        clock += rng.randint(0, 3)
        rows.append((seq, clock - rng.choice([0, 0, 0, 1, 4, 9, 15, 30])))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "seq long, t long")
    got = {r.seq: r.status for r in lateness.classify(df, "t", F.col("seq"), size, delay, late).collect()}
    assert got == brute_force_status(sorted(rows), size, delay, late)


# --- count windows, running aggregates -------------------------------------------

def counter_table(spark, messages):
    rows = [(seq, "wc-topic-0", 0, seq, at(1_700_000_000_000 + seq), line) for seq, line in messages]
    return spark.createDataFrame(rows, "seq long, topic string, kpartition int, koffset long, "
                                       "arrival_ts timestamp, line string")


def test_count_windows_drop_incomplete_runs(spark, scratch):
    msgs = [(i, f"a {i}") for i in range(1, 8)] + [(100 + i, f"b {i}") for i in range(1, 5)]
    folder = table_folder(spark, scratch, counter_lines=counter_table(spark, msgs))
    got = [(r.word, r.window_no, r.total) for r in counters.word_count_windows(spark, folder).collect()]
    assert got == [("a", 0, 15)]
    numbers = table_folder(spark, scratch, counter_lines=counter_table(spark, [(i, f"x {i}") for i in range(1, 13)]))
    got = sorted((r.window_no, r.total, r.first_seq, r.last_seq)
                 for r in counters.global_count_windows(spark, numbers, rows_per_bucket=3).collect())
    assert got == [(0, 15, 1, 5), (1, 40, 6, 10)]


def test_running_max_keeps_negatives(spark, scratch):
    folder = table_folder(spark, scratch, counter_lines=counter_table(
        spark, [(1, "k -5"), (2, "k -2"), (3, "k 3"), (4, "k 1"), (5, "abort 9"), (6, "k x1")]))
    got = sorted((r.seq, r.running_max) for r in counters.running_max_trace(spark, folder).collect())
    assert got == [(1, -5), (2, -2), (3, 3), (4, 3), (5, 9)]
    kept = sorted((r.seq, r.running_total) for r in counters.reject_marker_running_sum(spark, folder).collect())
    assert kept == [(1, -5), (2, -7), (3, -4), (4, -3)]


def test_running_aggregate_across_many_buckets_equals_plain_window(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randint(-9, 9)) for i in rng.sample(range(5000), 600)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    for how in ("sum", "count", "max", "min"):
        got = running_aggregate(df, ["k"], ["seq"], "v", how, "out", rows_per_bucket=23)
        want, state = {}, {}
        for seq, k, v in sorted(rows):
            prev = state.get(k)
            cur = {"sum": (prev or 0) + v, "count": (prev or 0) + 1,
                   "max": v if prev is None else max(prev, v), "min": v if prev is None else min(prev, v)}[how]
            state[k] = cur
            want[seq] = cur
        assert {r.seq: r.out for r in got.collect()} == want, how


def test_running_reduce_keeps_first_spelling(spark, scratch):
    folder = table_folder(spark, scratch, counter_lines=counter_table(
        spark, [(1, "Word 1"), (2, "WORD 2"), (3, "word 3"), (4, "other 4")]))
    got = sorted((r.seq, r.word, r.total) for r in counters.running_reduce_trace(spark, folder).collect())
    assert got == [(1, "Word", 1), (2, "Word", 3), (3, "Word", 6), (4, "other", 4)]


# --- enrichment ----------------------------------------------------------------------

def test_lookup_takes_highest_version_and_never_multiplies(spark, scratch):
    log = spark.createDataFrame(
        [("act.prov", 0, 1, at(0), "u", "u1,A1,2026-03-01 00:00:00,1,P"),
         ("act.prov", 0, 1, at(0), "u", "u1,A1,2026-03-01 00:00:00,1,P"),
         ("act.prov", 0, 2, at(0), None, "u2,A9,2026-03-01 00:00:00,2,P"),
         ("act.prov", 0, 3, at(0), None, "u3,A1,2026-03-01 00:00:00,two,P")],
        "topic string, kpartition int, koffset long, kts timestamp, msg_key string, line string")
    dim = spark.createDataFrame([("A1", "old", 1, at(0)), ("A1", "new", 2, at(0)), ("A1", "new", 2, at(0))],
                                "aid string, name string, version int, updated_at timestamp")
    folder = table_folder(spark, scratch, activity_log=log, activities=dim)
    got = sorted((r.koffset, r.activity_name) for r in activity.activity_name_enrich(spark, folder).collect())
    assert got == [(1, "new"), (2, None)]


def test_reply_outcomes(spark):
    replies = spark.createDataFrame([
        (1, 1.0, 1.0, at(0), None, None),
        (2, 2.0, 2.0, at(0), 500, '{"status":"0"}'),
        (3, 3.0, 3.0, at(0), 200, '{"regeocode":{"addr'),
        (4, 4.0, 4.0, at(0), 200, '{"regeocode":{"addressComponent":{"province":"P"}}}'),
        (5, 5.0, 5.0, at(0), 200, '{"regeocode":{}}'),
        (6, 6.0, 6.0, at(0), 200, '{"regeocode":[]}'),
        (7, 7.0, 7.0, at(0), 200, '{"regeocode":{"addressComponent":{"province":[]}}}'),
        (8, 8.0, 8.0, at(0), 200, '{"regeocode":{"addressComponent":{"province":""}}}'),
        (9, 4.0, 4.0, at(-1), 200, '{"regeocode":{"addressComponent":{"province":"older"}}}'),
    ], "request_id long, lon double, lat double, requested_at timestamp, status int, body string")
    got = {r.lon: (r.replies, r.outcome, r.province) for r in enrich.resolve_replies(replies).collect()}
    assert got == {1.0: (1, "timeout", None), 2.0: (1, "http_error", None), 3.0: (1, "bad_json", None),
                   4.0: (2, "province", "P"), 5.0: (1, "empty", None), 6.0: (1, "empty", None),
                   7.0: (1, "empty", None), 8.0: (1, "empty", None)}


def test_box_province_half_open_and_lowest_region(spark):
    boxes = spark.createDataFrame(
        [(2, "B", 0.0, 0.0, 10.0, 10.0), (1, "A", 5.0, 5.0, 15.0, 15.0), (3, "C", 10.0, 0.0, 20.0, 5.0)],
        "region_id int, province string, min_lon double, min_lat double, max_lon double, max_lat double")
    pts = spark.createDataFrame([(0, 0.0, 0.0), (1, 10.0, 1.0), (2, 7.0, 7.0), (3, 20.0, 1.0),
                                 (4, float("nan"), 1.0), (5, -0.5, 3.0), (6, 9.999, 9.999)],
                                "id int, longitude double, latitude double")
    got = {r.id: r.province for r in enrich.assign_box_province(pts, boxes).collect()}
    assert got == {0: "B", 1: "C", 2: "A", 3: None, 4: None, 5: None, 6: "A"}


def test_hash_fields_write_null_as_text(spark):
    counts = spark.createDataFrame([("A1", 2, None, 3)], "aid string, event_type int, province string, counts long")
    got = activity.activity_hash_entries_from_counts(counts).collect()
    assert [(r.hash, r.field, r.value) for r in got] == [("act_count", "A1_2_null", "3")]


# --- sessions stitched across cells ----------------------------------------------

def test_sessions_stitched_across_cells_equal_single_scan(spark):
    from eventloom.operators.windows import session_summary
    rng = random.Random(3)
    rows, t = [], 0
    for i in range(400):
        t += rng.choice([1, 2, 3, 5, 8, 40])
        rows.append((rng.choice(["u", "u", "u", "v"]), at(t * 1000)))
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = session_summary(df, ["k"], "ts", 6_000_000, [F.count(F.lit(1)).alias("n")], cell_us=20_000_000)
    adaptive = session_summary(df, ["k"], "ts", 6_000_000, [F.count(F.lit(1)).alias("n")], cell_us=None,
                               rows_per_cell=9)
    want = []
    for key in ("u", "v"):
        times = sorted(ms(ts) for k, ts in rows if k == key)
        start = prev = times[0]
        count = 1
        for x in times[1:]:
            if x - prev > 6000:
                want.append((key, start, prev + 6000, count))
                start, count = x, 0
            count += 1
            prev = x
        want.append((key, start, prev + 6000, count))
    assert sorted((r.k, ms(r.session_start), ms(r.session_end), r.n) for r in got.collect()) == sorted(want)
    assert sorted((r.k, ms(r.session_start), ms(r.session_end), r.n) for r in adaptive.collect()) == sorted(want)


def test_schema_driven_parse_and_fail_fast(spark):
    from eventloom.operators.records import fail_on_invalid, parse_delimited
    lines = spark.createDataFrame([("a 1 5",), ("b x 5",), ("c 2",), ("d 3 7 extra",)], "line string")
    spec = [("name", 1, "string", False), ("n", 2, "int", True), ("t", 3, "bigint", True)]
    got = [tuple(r) for r in parse_delimited(lines, "line", " ", spec, 3, keep=[]).collect()]
    assert got == [(True, "a", 1, 5), (False, None, None, None), (False, None, None, None), (True, "d", 3, 7)]
    with pytest.raises(Exception):
        fail_on_invalid(parse_delimited(lines, "line", " ", spec, 3)).collect()


def test_headerless_csv_round_trip_keeps_odd_tokens(spark, scratch):
    from eventloom.plans.text import write_headerless_csv
    from eventloom.sources.files import scan_csv_typed
    counts = spark.createDataFrame([("", 3), (' a "quoted" b ', 2), ("x;y", 1), ("ü", 4)], "word string, counts long")
    path = os.path.join(scratch, "csv-" + uuid.uuid4().hex[:8])
    write_headerless_csv(counts, path)
    assert not any(open(os.path.join(path, f)).read().startswith("word") for f in os.listdir(path)
                   if f.endswith(".csv"))
    back = scan_csv_typed(spark, path, "word string, counts long")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
    write_headerless_csv(counts.limit(1), path)
    assert scan_csv_typed(spark, path, "word string, counts long").count() == 1


def test_split_writer_separates_valid_and_quarantined_rows(spark, scratch):
    from eventloom.operators.records import parse_traffic
    from eventloom.streaming.sinks import write_split
    lines = traffic_table(spark, [(1, "s", 3, 1000)]).unionByName(
        spark.createDataFrame([(2, at(0), "s 7a 100")], "seq long, arrival_ts timestamp, line string"))
    base = os.path.join(scratch, "split-" + uuid.uuid4().hex[:8])
    write_split(parse_traffic(lines), "valid", ["seq", "sensor", "car_count", "ts_ms"], ["seq", "line"],
                os.path.join(base, "ok"), os.path.join(base, "bad"))
    assert [tuple(r) for r in spark.read.parquet(os.path.join(base, "ok")).collect()] == [(1, "s", 3, 1000)]
    assert [tuple(r) for r in spark.read.parquet(os.path.join(base, "bad")).collect()] == [(2, "s 7a 100")]


def test_null_keys_form_their_own_group_in_traces_and_sessions(spark):
    from eventloom.operators.windows import session_summary
    df = spark.createDataFrame([(1, None, 5, at(0)), (2, "", 7, at(1000)), (3, None, 1, at(2000))],
                               "seq long, k string, v int, ts timestamp")
    got = sorted((r.seq, r.out) for r in running_aggregate(df, ["k"], ["seq"], "v", "sum", "out").collect())
    assert got == [(1, 5), (2, 7), (3, 6)]
    sessions = session_summary(df, ["k"], "ts", 5_000_000, [F.count(F.lit(1)).alias("n")]).collect()
    assert {(r.k, r.n) for r in sessions} == {("", 1), (None, 2)}
