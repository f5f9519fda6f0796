"""Physical plans stay on the JVM, push filters into the scan and prune columns."""

import os

import pytest

from eventloom.plans import activity, counters, text, traffic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    (activity, "activity_geo_counts"), (activity, "activity_box_counts"), (activity, "activity_enriched_table"),
    (activity, "activity_lateness_report"), (activity, "user_activity_sessions"),
    (traffic, "allowed_lateness_updates"), (traffic, "approx_sensor_count_quantiles"),
    (counters, "running_reduce_trace"), (counters, "global_count_windows"), (text, "tokenize_lines"),
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", JVM_ONLY, ids=[j for _, j in JVM_ONLY])
def test_no_python_in_plan(spark, data_root, module, job):
    text_plan = plan(getattr(module, job)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in text_plan for node in PYTHON_NODES)


def test_topic_filter_and_projection_reach_the_scan(spark, data_root):
    df = activity.activity_province_counts(spark, os.path.join(data_root, "sf0.001"))
    text_plan = plan(df)
    assert "PushedFilters: [In(topic, [act.prov])]" in text_plan or "PushedFilters: [IsNotNull(topic), EqualTo(topic,act.prov)]" in text_plan
    scan = [line for line in text_plan.splitlines() if "ReadSchema" in line][0]
    assert "msg_key" not in scan and "kts" not in scan


def test_counts_aggregate_map_side_before_the_shuffle(spark, data_root):
    df = activity.activity_type_counts_upsert(spark, os.path.join(data_root, "sf0.001"))
    text_plan = plan(df)
    assert "partial_count" in text_plan
