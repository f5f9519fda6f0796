"""Properties: lateness matches a row-by-row replay, partitioning never changes results,
lookups never change row counts."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventloom.operators import lateness
from eventloom.operators.running import running_aggregate
from eventloom.plans import activity, counters

from .compare import normalize_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def replay(rows, size, delay, late):
    status, high = {}, None
    for seq, t in sorted(rows):
        last = t - t % size + size - 1
        wm = None if high is None else high - delay
        status[seq] = "on_time" if wm is None or wm < last else "late" if wm < last + late else "too_late"
        high = t if high is None else max(high, t)
    return status


@SETTINGS
@given(times=st.lists(st.integers(min_value=-40, max_value=200), min_size=1, max_size=60),
       size=st.sampled_from([3, 5, 10]), delay=st.integers(0, 6), late=st.integers(0, 12))
def test_lateness_classes_partition_rows_and_match_replay(spark, times, size, delay, late):
    rows = list(enumerate(times, start=1))
    df = spark.createDataFrame(rows, "seq long, t long")
    got = {r.seq: r.status for r in lateness.classify(df, "t", F.col("seq"), size, delay, late).collect()}
    assert set(got) == {s for s, _ in rows}
    assert got == replay(rows, size, delay, late)


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["a", "b", "hot", "hot", "hot"]), st.integers(-5, 5)),
                     min_size=1, max_size=80),
       bucket=st.integers(1, 30))
def test_running_sum_matches_brute_force_for_any_bucket_size(spark, data, bucket):
    rows = [(i * 7 + 3, k, v) for i, (k, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    got = {r.seq: r.out for r in running_aggregate(df, ["k"], ["seq"], "v", "sum", "out",
                                                   rows_per_bucket=bucket).collect()}
    totals, want = {}, {}
    for seq, k, v in rows:
        totals[k] = totals.get(k, 0) + v
        want[seq] = totals[k]
    assert got == want


def test_partition_counts_and_buckets_never_change_results(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions, bucket in (("1", 1_000_000), ("7", 97), ("13", 11)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append((
                normalize_rows([tuple(r) for r in activity.activity_geo_counts(spark, folder).collect()]),
                normalize_rows([tuple(r) for r in counters.running_sum_trace(spark, folder, bucket).collect()]),
                normalize_rows([tuple(r) for r in counters.word_count_windows(spark, folder, 5, bucket).collect()]),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_lookups_never_change_row_counts(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        log = spark.read.parquet(os.path.join(folder, "activity_log.parquet"))
        prov = activity.prov_records(log, ["uid"]).count()
        both = activity.both_records(log, ["uid"]).count()
        geo = activity.geo_records(log, ["uid"]).count()
        assert activity.activity_name_enrich(spark, folder).count() == prov
        assert activity.user_name_lookup(spark, folder).count() == both
        assert activity.activity_service_geocode(spark, folder).count() == geo
        assert activity.activity_box_geocode(spark, folder).count() == geo


def test_estimates_stay_within_their_bounds(spark, data_root):
    from eventloom.operators import records
    from eventloom.plans import traffic
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        log = spark.read.parquet(os.path.join(folder, "activity_log.parquet"))
        exact = dict(activity.both_records(log, ["aid", "uid"]).groupBy("aid").agg(F.count_distinct("uid")).collect())
        got = {r.aid: r.users_est for r in activity.approx_unique_users_per_activity(spark, folder).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[a] - exact[a]) <= 0.05 * exact[a] for a in exact)
        lines = spark.read.parquet(os.path.join(folder, "traffic_lines.parquet"))
        values = {r.sensor: r.v for r in records.valid_traffic(lines, 2).groupBy("sensor")
                  .agg(F.collect_list("car_count").alias("v")).collect()}
        for r in traffic.approx_sensor_count_quantiles(spark, folder).collect():
            vals = values[r.sensor]
            n = len(vals)
            assert r.readings == n
            for q, v in ((0.5, r.p50), (0.95, r.p95)):
                slack = max(1, 0.01 * n)
                assert sum(x < v for x in vals) - slack <= q * n <= sum(x <= v for x in vals) + slack
