"""Ordered stream results: equal to the batch result however the input is cut, and across restarts."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventloom.operators import records
from eventloom.plans import activity, behaviour, counters, live, traffic
from eventloom.sources.broker import landed_stream
from eventloom.sources.tables import read_table
from eventloom.streaming import processors, traces
from eventloom.streaming.carried import BatchTable, CarriedTotals
from eventloom.streaming.jobs import run_to_end
from eventloom.streaming.sinks import KeyedStore

from .compare import assert_same, duck
from .test_streaming import land_in_slices, landed_slices, rows


@pytest.fixture()
def work(scratch):
    path = os.path.join(scratch, "trace-" + uuid.uuid4().hex[:8])
    os.makedirs(path)
    return path


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def in_runs(spark, df, order, work, cuts, start):
    """Land ``df`` in ``order``, in as many files as ``cuts`` adds up to, and start the job anew after each cut."""
    staged, landing = os.path.join(work, "staged"), os.path.join(work, "landing")
    land_in_slices(df, staged, order, sum(cuts))
    os.makedirs(landing)
    parts = landed_slices(spark, staged)
    for cut in cuts:
        for part in parts[:cut]:
            os.rename(part, os.path.join(landing, os.path.basename(part)))
        parts = parts[cut:]
        run_to_end(start(landed_stream(spark, landing + "/*", df.schema, max_files_per_trigger=1)))


CUTS = [[1], [2, 1, 2]]


@pytest.mark.parametrize("cuts", CUTS)
def test_participation_trace(spark, small, work, cuts):
    recs = activity.both_records(read_table(spark, small, "activity_log"), ["uid", "aid", "kts"])
    out = os.path.join(work, "out")
    in_runs(spark, recs, F.struct(*traces.ARRIVAL), work, cuts, lambda s: traces.participation_stream(s, out, os.path.join(work, "check")))
    got = spark.read.parquet(out)
    assert_same(got.drop("batch_id"), duck(small), live.PARTICIPATION_SQL)
    assert got.select("batch_id").distinct().count() == sum(cuts)


@pytest.mark.parametrize("cuts", CUTS)
def test_runs_of_records_per_user(spark, small, work, cuts):
    recs = activity.both_records(read_table(spark, small, "activity_log"), ["uid", "aid", "kts"])
    out = os.path.join(work, "out")
    in_runs(spark, recs, F.struct(*traces.ARRIVAL), work, cuts, lambda s: traces.count_window_stream(
        s, ["uid"], traces.ARRIVAL, 5, [F.min("kts").alias("first_kts"), F.max("kts").alias("last_kts"),
                                        F.size(F.collect_set("aid")).cast("long").alias("activities")],
        out, os.path.join(work, "check"), "run_no"))
    assert rows(spark.read.parquet(out).drop("batch_id")) == rows(behaviour.user_flood_watch(spark, small))


@pytest.mark.parametrize("keys, batch", [(["word"], counters.word_count_windows), ([], counters.global_count_windows)])
def test_count_windows_of_a_stream(spark, small, work, keys, batch):
    lines = read_table(spark, small, "counter_lines")
    out = os.path.join(work, "out")
    whole = batch(spark, small)
    totals = [F.sum(F.col("n").cast("long")).alias("total"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")]
    in_runs(spark, lines, "seq", work, [3, 2], lambda s: traces.count_window_stream(
        records.valid_counter(s).select("seq", "word", "n"), keys, ["seq"], 5, totals, out, os.path.join(work, "check")))
    assert rows(spark.read.parquet(out).select(whole.columns)) == rows(whole) != []


@pytest.mark.parametrize("cuts", CUTS)
def test_sensor_rankings_have_every_window_once(spark, small, work, cuts):
    lines = read_table(spark, small, "traffic_lines")
    rankings = traces.WindowRankings(os.path.join(work, "out"), os.path.join(work, "check"))
    in_runs(spark, lines, "seq", work, cuts, lambda s: rankings.start(traffic.in_calendar(records.valid_traffic(s))))
    assert rows(rankings.read(spark, complete=True)) == rows(traffic.busiest_sensors_stream(spark, small))
    closed = rankings.read(spark)
    assert 0 < closed.count() == closed.select("window_start", "rank").distinct().count()


def test_carried_totals_count_a_repeated_batch_once(spark, work):
    totals = CarriedTotals(work, ["k"], {"n": "sum"}, every=2)
    added = [[("a", 1), (None, 5)], [("a", 2)], [("b", 3), (None, 1)]]
    for batch_id, part in enumerate(added):
        for _ in range(2):
            totals.add(spark.createDataFrame(part, "k string, n long"), batch_id)
    assert rows(totals.before(spark, 3)) == rows(spark.createDataFrame([("a", 3), ("b", 3), (None, 6)], "k string, n long"))
    assert rows(totals.before(spark, 1)) == [("a", 1), (None, 5)] and totals.before(spark, 0) is None
    asked = spark.createDataFrame([("a",), (None,), ("c",)], "k string")
    assert {tuple(r) for r in totals.attach(asked, 3, {"n": "before"}).collect()} == {("a", 3), (None, 6), ("c", None)}


def test_batches_that_broke_off_are_not_read(spark, work):
    table = BatchTable(os.path.join(work, "t"))
    table.write(spark.range(3), 0)
    os.makedirs(os.path.join(work, "t", "batch_id=1"))
    assert table.batches(spark) == [0] and table.read(spark).count() == 3


def test_map_totals_survive_a_restart(spark, small, work):
    lines = read_table(spark, small, "counter_lines")
    out = os.path.join(work, "out")
    in_runs(spark, lines, "seq", work, [2, 1], lambda s: processors.map_trace_stream(
        records.valid_counter(s), out, os.path.join(work, "check")))
    got = {r.seq: (r.topic, r.word, r.total) for r in spark.read.parquet(out).collect()}
    want, totals = {}, {}
    for r in sorted(counters.messages(spark, small).collect(), key=lambda r: r.seq):
        totals[r.topic, r.word] = totals.get((r.topic, r.word), 0) + r.n
        want[r.seq] = (r.topic, r.word, totals[r.topic, r.word])
    assert got == want


def test_silences_are_reported_early_and_across_a_restart(spark, work):
    # Arrival times in seconds, made up for the test: sensor a pauses for 9 s and for exactly 2 s, b comes once.
    parts = [[("a", 0), ("a", 1), ("b", 1)], [("a", 3), ("a", 12)]]
    alerts = KeyedStore(os.path.join(work, "alerts"), ["sensor", "silent_since"])
    landing = os.path.join(work, "landing")
    seen = []
    for i, part in enumerate(parts):
        spark.createDataFrame(part, "sensor string, s long").select("sensor", F.timestamp_seconds("s").alias("arrival_ts")) \
            .coalesce(1).write.parquet(os.path.join(landing, str(i)))
        stream = landed_stream(spark, landing + "/*", "sensor string, arrival_ts timestamp")
        processors.watch_until_silent(stream, alerts, os.path.join(work, "check"), gap_ms=2000)
        found = processors.current_alerts(spark, alerts)
        seen.append({(r[0], r[1], r[2]) for r in found.select("sensor", F.unix_seconds("silent_since"), F.unix_seconds("resumed_at")).collect()})
    assert seen == [{("a", 1, None), ("b", 1, None)}, {("a", 3, 12), ("a", 12, None), ("b", 1, None)}]


def test_a_key_with_most_rows_is_traced_in_pieces(spark, work, monkeypatch):
    monkeypatch.setattr("eventloom.streaming.traces.ROWS_PER_BUCKET", 50)
    msgs = spark.range(600).selectExpr("id AS seq", "if(id % 3 = 0, concat('k', id % 5), 'hot') AS word", "cast(id % 11 - 5 AS int) AS n")
    for how in ("sum", "max", "count"):
        place = os.path.join(work, how)
        in_runs(spark, msgs, "seq", place, [1, 2], lambda s: traces.running_trace_stream(
            s, "word", None if how == "count" else "n", how, os.path.join(place, "out"), os.path.join(place, "check")))
        want, state = {}, {}
        for r in msgs.collect():
            old = state.get(r.word)
            state[r.word] = {"sum": (old or 0) + r.n, "max": r.n if old is None else max(old, r.n), "count": (old or 0) + 1}[how]
            want[r.seq] = state[r.word]
        assert {r.seq: r.value for r in spark.read.parquet(os.path.join(place, "out")).collect()} == want
