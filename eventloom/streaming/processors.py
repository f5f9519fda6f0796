"""Jobs with keyed state and timers of their own, kept by Spark in RocksDB."""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eventloom.session import ship_by_value
from eventloom.streaming.sinks import KeyedStore

GAP_MS = 5000


class MapTotals(StatefulProcessor):
    """With each message, the total that its word has in the map of its topic; a missing entry counts as 0.

    The messages that a group gets in one micro-batch are sorted in memory, so bound the batch at the source.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState("totals", "word string", "total long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        part = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        before = {word: self.totals.getValue((word,))[0] if self.totals.containsKey((word,)) else 0 for word in part["word"].unique()}
        total = part.groupby("word")["n"].cumsum() + part["word"].map(before)
        for word, last in total.groupby(part["word"]).last().items():
            self.totals.updateValue((word,), (int(last),))
        yield pd.DataFrame({"topic": key[0], "seq": part["seq"], "word": part["word"], "total": total})

    def close(self) -> None:
        pass


def joined_islands(starts: np.ndarray, ends: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans of time, those at most ``gap`` apart joined to one."""
    order = np.argsort(starts, kind="stable")
    starts, reached = starts[order], np.maximum.accumulate(ends[order])
    cuts = np.flatnonzero(starts[1:] - reached[:-1] > gap)
    return starts[np.r_[0, cuts + 1]], reached[np.r_[cuts, len(starts) - 1]]


class SilenceWatch(StatefulProcessor):
    """A sensor's silences: reported once nothing came for ``gap_ms``, and again when the sensor is back.

    The state is the time of the last line and whether its silence is reported. A timer on
    the cluster's clock reports a silence although no further line comes from any sensor. Where
    old lines are read again more slowly than they once came, that is too early; such a
    report is withdrawn with the next line. Lines of a batch are reduced to their spans part by part.
    """

    def __init__(self, gap_ms: int):
        self.gap_ms = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "us long, reported boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        gap = self.gap_ms * 1000
        before, reported = self.last.get() if self.last.exists() else (None, False)
        starts = ends = np.array([] if before is None else [before], np.int64)
        for part in rows:
            times = part["us"].to_numpy()
            starts, ends = joined_islands(np.r_[starts, times], np.r_[ends, times], gap)
        silences = [(int(a), int(b), False) for a, b in zip(ends[:-1], starts[1:])]
        if reported and (not silences or silences[0][0] != before):
            silences.append((before, None, True))
        self.last.update((int(ends[-1]), False))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.gap_ms)
        yield self.report(key[0], silences)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last = self.last.get()[0]
        self.last.update((last, True))
        yield self.report(key[0], [(last, None, False)])

    @staticmethod
    def report(sensor: str, silences: list[tuple[int, int | None, bool]]) -> pd.DataFrame:
        return pd.DataFrame({"sensor": pd.Series([sensor] * len(silences), dtype=object),
                             "silent_us": pd.array([a for a, _, _ in silences], "Int64"),
                             "resumed_us": pd.array([b for _, b, _ in silences], "Int64"),
                             "withdrawn": pd.array([w for _, _, w in silences], "boolean")})

    def close(self) -> None:
        pass


def start_with_state(writer: DataStreamWriter, session: SparkSession) -> StreamingQuery:
    """Start a query whose state lives in RocksDB, whatever the session uses for other queries."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = session.conf.get(name)
    session.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        session.conf.set(name, before)


def map_trace_stream(msgs: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """With each message ``(topic, seq, word, n)``, its word's total so far in the topic's map, appended to ``path``."""
    ship_by_value(sys.modules[__name__])
    traced = msgs.select("topic", "seq", "word", F.col("n").cast("long").alias("n")).groupBy("topic").transformWithStateInPandas(
        MapTotals(), "topic string, seq long, word string, total long", "Append", "None")
    writer = traced.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return start_with_state(writer.trigger(availableNow=True) if available_now else writer, msgs.sparkSession)


def silence_stream(readings: DataFrame, alerts: KeyedStore, checkpoint: str, gap_ms: int = GAP_MS,
                   trigger: str = "1 second") -> StreamingQuery:
    """Alerts for sensors that fall silent, kept current in a store with the key ``sensor, silent_since``.

    ``readings`` has ``sensor`` and ``arrival_ts``. A batch runs at every ``trigger``, with or without new lines.
    """
    ship_by_value(sys.modules[__name__])
    found = readings.select("sensor", F.unix_micros("arrival_ts").alias("us")).groupBy("sensor").transformWithStateInPandas(
        SilenceWatch(gap_ms), "sensor string, silent_us long, resumed_us long, withdrawn boolean", "Update", "ProcessingTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts.write_batch(batch.select("sensor", F.timestamp_micros("silent_us").alias("silent_since"),
                                        F.timestamp_micros("resumed_us").alias("resumed_at"), "withdrawn"), batch_id)

    writer = found.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_with_state(writer.trigger(processingTime=trigger), readings.sparkSession)


def watch_until_silent(readings: DataFrame, alerts: KeyedStore, checkpoint: str, gap_ms: int = GAP_MS) -> None:
    """Read all there is, then wait until the silence after it is reported."""
    query = silence_stream(readings, alerts, checkpoint, gap_ms, "500 milliseconds")

    def began(batch: dict) -> float:
        return datetime.fromisoformat(batch["timestamp"]).timestamp()

    try:
        due = None
        while due is None or began(query.lastProgress) <= due:
            if not query.isActive:
                raise query.exception()
            for batch in query.recentProgress:
                if due is None or batch["numInputRows"]:
                    # Timers are set while a batch runs, and fire in the first one that begins after they are due.
                    due = began(batch) + (batch["durationMs"]["triggerExecution"] + gap_ms) / 1000
            time.sleep(0.2)
    finally:
        query.stop()


def current_alerts(spark: SparkSession, alerts: KeyedStore) -> DataFrame:
    """Every silence so far; ``resumed_at`` is null while it lasts."""
    return alerts.read(spark).where(~F.col("withdrawn")).select("sensor", "silent_since", "resumed_at")
