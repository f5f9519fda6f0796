"""User-defined reductions, chosen decoders, lookups by key and restated days."""

import os
import sqlite3
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventloom.operators.combine import apply_in_order, combine_by_key
from eventloom.plans import upkeep
from eventloom.plans.traffic import WINDOW_APPLY_SQL, timed_readings
from eventloom.sources.decoders import csv_fields, json_fields, read_messages, text_fields
from eventloom.sources.jdbc import database_key_lookup
from eventloom.sources.tables import read_table
from eventloom.streaming.sinks import MergeTable

from .compare import duck, normalize_rows


@pytest.fixture()
def work(scratch):
    path = os.path.join(scratch, "combine-" + uuid.uuid4().hex[:8])
    os.makedirs(path)
    return path


@pytest.mark.parametrize("rows_per_piece", [10, 10_000])
def test_combiner_is_applied_in_order_for_a_hot_key(spark, rows_per_piece):
    rows = spark.range(900).selectExpr("if(id % 3 = 0, 'hot', if(id % 7 = 0, null, concat('k', id % 50))) AS k", "900 - id AS seq",
                                       "chr(97 + cast(id % 26 AS int)) AS text")
    got = {r.k: r.text for r in combine_by_key(rows, ["k"], "seq", ["text"], lambda a, b: (a[0] + b[0],), rows_per_piece).collect()}
    want = {}
    for r in sorted(rows.collect(), key=lambda r: r.seq):
        want[r.k] = want.get(r.k, "") + r.text
    assert got == want and len(want["hot"]) == 300


def test_window_function_sees_all_rows_in_order_and_in_pieces(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")

    def report(key, pieces):
        total, count, last, ordered, before, most = 0, 0, None, True, -1, 0
        for part in pieces:
            total, count, last, most = total + int(part["car_count"].sum()), count + len(part), part["ts_ms"].iloc[-1], max(most, len(part))
            ordered &= part["seq"].is_monotonic_increasing and part["seq"].iloc[0] > before
            before = part["seq"].iloc[-1]
        yield pd.DataFrame({"sensor": [key[0]], "start": [key[1]], "total": [total], "n": [count], "last": [last],
                            "ordered": [ordered], "most": [most]})

    rows = timed_readings(spark, folder).select("seq", "sensor", "car_count", "ts_ms", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(5000))).alias("start"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        got = apply_in_order(rows, ["sensor", "start"], ["seq"], report,
                             "sensor string, start long, total long, n long, last long, ordered boolean, most long").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = duck(folder).sql(f"SELECT sensor, epoch_ms(window_start), total, readings, epoch_ms(last_ts) FROM ({WINDOW_APPLY_SQL})").fetchall()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    assert all(r.ordered and r.most <= 2 for r in got) and max(r.n for r in got) > 2


def test_decoders_agree_and_bad_bytes_are_set_aside(spark):
    fields = ["a b", "", 'say "hi"', "ünï,", "  x "]
    sent = {"text": "|".join(fields), "csv": ",".join('"' + f.replace('"', '""') + '"' for f in fields),
            "json": '{"f1":"a b","f2":"","f3":"say \\"hi\\"","f4":"ünï,","f5":"  x ","more":1}'}
    decoders = {"text": text_fields("|"), "csv": csv_fields(5), "json": json_fields([f"f{i}" for i in range(1, 6)])}
    for kind, text in sent.items():
        # Corrupted on purpose: bytes that are no UTF-8, a cut-off message, an empty one and none at all.
        values = [text.encode(), b"\xff\xfe|||||", text.encode()[:5], b"", None]
        messages = spark.createDataFrame([(i, bytearray(v) if v is not None else None) for i, v in enumerate(values)], "id int, value binary")
        good, bad = read_messages(messages, decoders[kind], lambda f: F.size(f) >= 5)
        assert [(r.id, r.fields) for r in good.collect()] == [(0, fields)], kind
        assert good.columns == ["id", "fields"]
        assert {r.id: r.value for r in bad.collect()} == dict(list(enumerate(values))[1:])


class RecordingDatabase:
    """A database file that only the task's own process opens, which notes each request beside it."""

    def __init__(self, path):
        self.path, self.inner = path, sqlite3.connect(path, check_same_thread=False)

    def cursor(self):
        return self

    def execute(self, sql, keys):
        with open(f"{self.path}-{uuid.uuid4().hex}.asked", "w") as note:
            note.write("\n".join(keys))
        assert sql.startswith("SELECT uid, name FROM t_user WHERE uid IN (?")
        self.answer = self.inner.execute(sql, keys)

    def fetchall(self):
        return self.answer.fetchall()

    def close(self):
        self.inner.close()


def test_database_is_asked_once_for_each_key_that_occurs(spark, work):
    path = os.path.join(work, "users.db")
    made = sqlite3.connect(path)
    made.execute("CREATE TABLE t_user (uid TEXT PRIMARY KEY, name TEXT)")
    made.executemany("INSERT INTO t_user VALUES (?, ?)", [(f"u{i}", None if i % 10 == 0 else f"n{i}") for i in range(1000)])
    made.commit()
    made.close()
    cited = spark.range(400).selectExpr("concat('u', id % 40 * 30) AS uid").union(spark.sql("SELECT cast(null AS string)")).repartition(4)
    find = database_key_lookup(lambda: RecordingDatabase(path), "t_user", "uid", ["name"], keys_per_request=4)
    got = {r.uid: r.name for r in find(cited).collect()}
    assert got == {f"u{i}": None for i in range(0, 1000, 30)}
    asked = [open(os.path.join(work, n)).read().split("\n") for n in os.listdir(work) if n.endswith(".asked")]
    assert sorted(k for keys in asked for k in keys) == sorted(f"u{i * 30}" for i in range(40)) and max(map(len, asked)) <= 4


def test_days_are_restated_run_by_run(spark, data_root, work):
    folder = os.path.join(data_root, "sf0.001")
    log = read_table(spark, folder, "activity_log")
    landed, published = MergeTable(os.path.join(work, "records"), ["topic", "kpartition", "koffset"]), os.path.join(work, "days")

    def result():
        return normalize_rows([tuple(r) for r in spark.read.parquet(published).select(
            "event_date", "aid", "at_close", "final_count", "last_change").collect()])

    middle = log.agg(F.percentile_approx(F.unix_seconds("kts"), 0.5)).first()[0]
    upkeep.restate_days(log.where(F.unix_seconds("kts") <= middle), landed, published)
    early = result()
    upkeep.restate_days(log.where(F.unix_seconds("kts") > middle), landed, published)
    whole = result()
    upkeep.restate_days(log, landed, published)
    want = normalize_rows(duck(folder).sql(upkeep.DAILY_COUNTS_SQL).fetchall())
    assert result() == whole == want != early
