"""Inputs that once gave wrong results: changed tables, odd line ends, extreme times, restarts."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from eventloom.functions.text import split_fields
from eventloom.operators.enrich import reply_outcome
from eventloom.operators.running import add_order_bucket
from eventloom.plans import activity, behaviour, traffic
from eventloom.sources import files
from eventloom.streaming.sinks import KeyedStore


def lines(spark, rows):
    return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string").withColumn(
        "arrival_ts", F.timestamp_seconds("seq"))


def test_rows_added_from_outside_count_in_the_same_session(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    path = os.path.join(folder, "traffic_lines.parquet")
    lines(spark, [(1, None, "100001 1 1000"), (3, None, "100001 1 1500")]).coalesce(1).write.parquet(path)
    assert {r.seq for r in traffic.watermark_drop_late(spark, folder).collect()} == {1, 3}
    lines(spark, [(2, None, "100001 1 90000")]).coalesce(1).write.mode("append").parquet(path)
    assert {r.seq for r in traffic.watermark_drop_late(spark, folder).collect()} == {1, 2}
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_final_line_breaks_are_text(spark):
    df = spark.createDataFrame([("a,b,,\r",), ("a,b\n",), ("a,,",)], "s string")
    assert [r[0] for r in df.select(split_fields("s", ",")).collect()] == [["a", "b", "", "\r"], ["a", "b\n"], ["a"]]


def test_many_inner_separators_split_fast(spark):
    df = spark.createDataFrame([("a" + " " * 100_000 + "b",)], "s string")
    start = time.time()
    assert df.select(F.size(split_fields("s", " "))).first()[0] == 100_001
    assert time.time() - start < 10


@pytest.mark.parametrize("job", ["sensor_event_tumbling", "sensor_event_sliding", "sensor_minute_stream_totals",
                                 "watermark_drop_late", "late_traffic_windows", "late_side_output",
                                 "allowed_lateness_updates", "window_apply_last_ts", "sensor_event_sessions"])
def test_extreme_event_times_are_left_out(spark, scratch, job):
    folder = tempfile.mkdtemp(dir=scratch)
    rows = [(1, None, "100001 1 9223372036854775807"), (2, None, "100001 2 -9223372036854775808"),
            (3, None, "100001 4 5000")]
    lines(spark, rows).write.parquet(os.path.join(folder, "traffic_lines.parquet"))
    found = getattr(traffic, job)(spark, folder).collect()
    assert len(found) == {"sensor_event_sliding": 3, "late_side_output": 0}.get(job, 1)


def test_replies_are_valid_only_as_whole_json_texts(spark):
    good = '{"regeocode":{"addressComponent":{"province":"P"}}}'
    bodies = {good: "province", good + " x": "bad_json", good + "," + good: "bad_json", good + "]": "bad_json",
              good[:-1] + ',"a":1,"a":2}': "province", "{": "bad_json", "{}": "empty", " {} ": "empty"}
    df = spark.createDataFrame([(200, b) for b in bodies], "status int, body string")
    outcome, province = reply_outcome(F.col("status"), F.col("body"))
    rows = df.select("body", outcome.alias("o"), province.alias("p")).collect()
    assert {r.body: r.o for r in rows} == bodies
    assert all((r.p == "P") == (r.o == "province") for r in rows)


def test_texts_with_line_breaks_survive_csv(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "csv")
    rows = [(1, "a\rb"), (2, "a\nb"), (3, "a\r\nb"), (4, None), (5, "")]
    files.write_csv(spark.createDataFrame(rows, "id int, name string"), path)
    assert sorted(map(tuple, files.scan_csv_typed(spark, path, "id int, name string", multi_line=True).collect())) == rows


def test_a_new_run_replaces_values_of_the_runs_before(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "store")
    first = KeyedStore(path, ["k"])
    for batch, n in enumerate((1, 2, 3)):
        first.write_batch(spark.createDataFrame([("a", n)], "k string, n int"), batch)
    KeyedStore(path, ["k"]).write_batch(spark.createDataFrame([("a", 4)], "k string, n int"), 0)
    assert [tuple(r) for r in first.read(spark).select("k", "n").collect()] == [("a", 4)]


def test_jobs_that_read_no_coordinates_keep_records_with_unusable_ones(spark, tmp_path):
    # Messages made up for the test: the second one has no number as longitude.
    rows = [("act.geo", 0, 0, "u1,A1,2026-03-02 10:00:00,1,,12.5,30.5"), ("act.geo", 0, 1, "u2,A1,2026-03-02 10:30:00,2,,abc,30.5"),
            ("act.prov", 0, 0, "u1,A1,2026-03-02 10:45:00,2,P"), ("act.geo", 0, 2, "u1,A1,2026-03-02 10:50:00,1,P")]
    log = spark.createDataFrame(rows, "topic string, kpartition int, koffset long, line string").selectExpr(
        "topic", "kpartition", "koffset", "timestamp_seconds(1772449200 + koffset) AS kts", "'' AS msg_key", "line")
    log.write.parquet(str(tmp_path / "activity_log.parquet"))
    hourly = activity.hourly_activity_counts(spark, str(tmp_path)).groupBy("event_type").sum("counts").collect()
    assert {tuple(r) for r in hourly} == {(1, 1), (2, 2)}
    assert [tuple(r) for r in activity.approx_unique_users_per_activity(spark, str(tmp_path)).collect()] == [("A1", 2.0)]
    funnel = behaviour.activity_conversion_funnel(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in funnel] == [("A1", 1, 1, 0, 0)]
    assert activity.activity_type_counts_upsert(spark, str(tmp_path)).count() == 1


def test_far_off_values_do_not_crowd_all_rows_into_one_bucket(spark):
    far = spark.range(10_000).selectExpr("if(id = 0, 1000000000000, id) AS t")
    counts = add_order_bucket(far, "t", 100).groupBy("_bucket").agg(F.count("t").alias("n"), F.min("t"), F.max("t")).orderBy("_bucket").collect()
    assert max(r.n for r in counts) <= 400
    assert all(a[3] < b[2] for a, b in zip(counts, counts[1:]))
