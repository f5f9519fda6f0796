"""Ordered results on streams: running totals, runs of rows and rankings, for keys of any size.

Inside a micro-batch rows are numbered and summed by distributed scans
(``eventloom.operators.running``), so no task holds all rows of a key. What earlier batches
contributed comes from ``eventloom.streaming.carried``. Results are the same however
the input is cut, as long as no batch holds rows that come before those of an earlier one.
Every job keeps its state beside its checkpoint and writes the rows of a batch to a folder of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.functions.timefmt import epoch_millis_to_ts
from eventloom.operators import lateness
from eventloom.operators.records import RECORD_KEY
from eventloom.operators.running import ROWS_PER_BUCKET, number_rows, running_aggregate
from eventloom.plans.traffic import rank_sensors
from eventloom.streaming.carried import BatchTable, CarriedTotals

ARRIVAL = ["kts", "topic", "kpartition", "koffset"]


def each_batch(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``step`` on every micro-batch, which is read once however often the step uses it."""
    def run(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            step(kept, batch_id)
        finally:
            kept.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def running_trace_stream(msgs: DataFrame, key: str, value: str | None, how: str, path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """With each row, the sum, count or maximum of its key so far: ``(seq, key, value)`` under ``path``.

    ``msgs`` has ``seq``, the arrival order, ``key`` and ``value`` (not read for ``count``).
    """
    merge = "max" if how == "max" else "sum"
    totals = CarriedTotals(f"{checkpoint}-totals", [key], {"total": merge})
    out = BatchTable(path)

    def step(batch: DataFrame, batch_id: int) -> None:
        local = running_aggregate(batch, [key], ["seq"], value, how, "_own", rows_per_bucket=ROWS_PER_BUCKET)
        known = totals.attach(local, batch_id, {"total": "_before"})
        so_far = F.greatest("_before", "_own") if merge == "max" else F.coalesce("_before", F.lit(0)) + F.col("_own")
        out.write(known.select("seq", key, so_far.cast("long").alias("value")), batch_id)
        own = F.count(F.lit(1)) if value is None else F.max(value) if merge == "max" else F.sum(value)
        totals.add(batch.groupBy(key).agg(own.cast("long").alias("total")), batch_id)

    return each_batch(msgs.select("seq", key, *([value] if value else [])), step, checkpoint, available_now)


def participation_stream(recs: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """With each record, how often its user has joined the activity so far, and how many activities in all.

    ``recs`` holds every record (record key, kts, uid, aid) once.
    """
    joined = CarriedTotals(f"{checkpoint}-joined", ["uid", "aid"], {"times": "sum"})
    users = CarriedTotals(f"{checkpoint}-users", ["uid"], {"activities": "sum"})
    out = BatchTable(path)

    def step(batch: DataFrame, batch_id: int) -> None:
        local = number_rows(batch, ["uid", "aid"], ARRIVAL, "_times")
        known = joined.attach(local, batch_id, {"times": "_before"}).withColumn(
            "times_so_far", F.coalesce("_before", F.lit(0)) + F.col("_times"))
        first = known.withColumn("_first", (F.col("times_so_far") == 1).cast("long"))
        counted = users.attach(running_aggregate(first, ["uid"], ARRIVAL, "_first", "sum", "_new"), batch_id, {"activities": "_had"})
        out.write(counted.select(*RECORD_KEY, "uid", "aid", "times_so_far",
                                 (F.coalesce("_had", F.lit(0)) + F.col("_new")).alias("activities_so_far")), batch_id)
        # The written rows hold what the batch added: a user's new activities and the records of each.
        written = out.read(batch.sparkSession, [batch_id])
        joined.add(written.groupBy("uid", "aid").agg(F.count(F.lit(1)).alias("times")), batch_id)
        users.add(written.groupBy("uid").agg(F.count_if(F.col("times_so_far") == 1).alias("activities")), batch_id)

    return each_batch(recs.select(*ARRIVAL, "uid", "aid"), step, checkpoint, available_now)


def count_window_stream(rows: DataFrame, keys: list[str], order: list[str], n: int, aggregates: list[Column],
                        path: str, checkpoint: str, number: str = "window_no", available_now: bool = True) -> StreamingQuery:
    """``aggregates`` over every run of ``n`` consecutive rows of a key, appended once when the run is full.

    Without ``keys`` the runs are those of the whole stream. Runs are numbered from 0. At
    most ``n - 1`` rows of a key wait for the next batch.
    """
    seen = CarriedTotals(f"{checkpoint}-seen", keys, {"rows": "sum"})
    waiting, out = BatchTable(f"{checkpoint}-waiting"), BatchTable(path)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        numbered = seen.attach(number_rows(batch, keys, order, "_n"), batch_id, {"rows": "_before"})
        place = F.coalesce("_before", F.lit(0)) + F.col("_n") - 1
        run = numbered.select(*batch.columns, F.floor(place / n).cast("long").alias(number))
        earlier = waiting.read(spark, [i for i in waiting.batches(spark) if i < batch_id][-1:])
        every = run if earlier is None else run.unionByName(earlier)
        sized = every.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys, number))).persist()
        out.write(sized.where(F.col("_rows") == n).groupBy(*keys, number).agg(*aggregates), batch_id)
        waiting.write(sized.where(F.col("_rows") < n).drop("_rows"), batch_id)
        sized.unpersist()
        seen.add(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")), batch_id)

    return each_batch(rows, step, checkpoint, available_now)


class WindowRankings:
    """The busiest sensors of each event-time window, appended once when the window closes.

    A reading counts in each of its windows that the watermark, the highest event time of all
    earlier readings less ``delay_ms``, has not passed. Spark's own watermark moves between
    micro-batches only; here the rule holds for every reading, in the order ``seq``.
    """

    def __init__(self, path: str, checkpoint: str, size_ms: int = 10_000, slide_ms: int = 5_000, delay_ms: int = 2_000):
        self.size, self.slide, self.delay, self.checkpoint = size_ms, slide_ms, delay_ms, checkpoint
        self.out = BatchTable(path)
        self.high = CarriedTotals(f"{checkpoint}-high", [], {"high": "max"})
        self.totals = CarriedTotals(f"{checkpoint}-totals", ["sensor", "window_start", "window_end"], {"total": "sum"})

    def watermark(self, spark: SparkSession, batch_id: int) -> int | None:
        """The watermark after all batches before ``batch_id``."""
        carried = self.high.before(spark, batch_id)
        high = carried.first()["high"] if carried is not None else None
        return None if high is None else high - self.delay

    def open_after(self, watermark: int | None) -> Column:
        return F.lit(True) if watermark is None else F.col("window_end") - 1 > F.lit(watermark)

    @staticmethod
    def ranked(totals: DataFrame) -> DataFrame:
        return rank_sensors(totals.withColumns({c: epoch_millis_to_ts(F.col(c)) for c in ("window_start", "window_end")}))

    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.watermark(spark, batch_id)
        judged = lateness.classify(batch, "ts_ms", F.col("seq"), self.size, self.delay, 0, self.slide)
        kept = judged.where((F.col("status") == "on_time") & self.open_after(before))
        self.high.add(batch.agg(F.max("ts_ms").alias("high")), batch_id)
        after = self.watermark(spark, batch_id + 1)
        self.totals.add(kept.groupBy("sensor", "window_start", "window_end").agg(F.sum(F.col("car_count").cast("long")).alias("total")),
                        batch_id, keep=self.open_after(after))
        closed = self.totals.before(spark, batch_id + 1).where(self.open_after(before) & ~self.open_after(after))
        self.out.write(self.ranked(closed), batch_id)

    def start(self, readings: DataFrame, available_now: bool = True) -> StreamingQuery:
        return each_batch(readings.select("seq", "sensor", "car_count", "ts_ms"), self.step, self.checkpoint, available_now)

    def read(self, spark: SparkSession, complete: bool = False) -> DataFrame:
        """Rankings written so far; with ``complete``, those of the windows still open too, as no reading follows."""
        written = self.out.read(spark).drop("batch_id")
        if not complete:
            return written
        last = self.out.batches(spark)[-1] + 1
        return written.unionByName(self.ranked(self.totals.before(spark, last).where(self.open_after(self.watermark(spark, last)))))
