"""Work that is done once, and tasks whose memory does not grow with the table."""

import os
import random

from pyspark.sql import functions as F

from eventloom.operators import partitions
from eventloom.operators.windows import session_summary
from eventloom.plans import activity, crowds
from eventloom.sources.tables import read_table

from .compare import assert_same, duck


def test_session_bounds_need_no_aggregates(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["u", "u", "v", None]), rng.choice([None, *range(0, 4_000, 5)])) for _ in range(600)]
    df = spark.createDataFrame(rows, "k string, s int").select("k", F.timestamp_seconds("s").alias("ts"))
    for gap in (0, 5_000_000, 7_000_000, 20_000_000):
        counted = session_summary(df, ["k"], "ts", gap, [F.count(F.lit(1)).alias("n")], rows_per_cell=50).drop("n")
        plain = session_summary(df, ["k"], "ts", gap, [])
        assert plain.columns == counted.columns
        assert sorted(map(str, plain.collect())) == sorted(map(str, counted.collect())), gap


def test_peak_users_reads_the_log_once(spark, data_root, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    folder = os.path.join(data_root, "sf0.001")
    peaks = crowds.activity_peak_users(spark, folder)
    assert not any("activity_log" in file for file in peaks.inputFiles())
    assert_same(peaks, duck(folder), crowds.PEAK_USERS_SQL)


def test_large_logs_are_spread_over_more_tasks(spark, data_root, monkeypatch, capsys):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    folder = os.path.join(data_root, "sf0.001")
    log = read_table(spark, folder, "activity_log")
    tasks = -(-log.count() // 100)
    assert activity.both_records(log, ["uid"]).rdd.getNumPartitions() == tasks
    sliding = activity.activity_type_sliding_counts(spark, folder)
    sliding.explain()
    # One exchange for the copies of records and one for the users of a window, in which each record lies three times.
    plan = capsys.readouterr().out
    assert f", {tasks})" in plan.replace(", REPARTITION_BY_NUM", ")") and plan.count("REPARTITION_BY_NUM") == 2
    assert_same(sliding, duck(folder), activity.SLIDING_COUNTS_SQL)
