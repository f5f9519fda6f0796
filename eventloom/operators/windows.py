"""Time windows, sessions and count windows.

Tumbling and sliding windows are epoch-aligned and half-open; empty windows
produce no row. Sessions close after a gap without rows, rows exactly one gap
apart share a session. Count windows cut each key's rows, in order, into runs of
``n``; an incomplete last run is never emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.operators.partitions import spread
from eventloom.operators.running import ROWS_PER_BUCKET, add_order_bucket, normalized_keys, number_rows


def with_window(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (one row per window a row falls in)."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")) \
             .withColumn("window_end", F.col("_w.end")).drop("_w")


def windowed_sum(df: DataFrame, keys: list[str], ts: str, value: str, size: str,
                 slide: str | None = None, out: str = "total") -> DataFrame:
    """Sum of ``value`` per key and time window (64-bit)."""
    return (with_window(df, ts, size, slide)
            .groupBy(*keys, "window_start", "window_end")
            .agg(F.sum(F.col(value).cast("long")).alias(out)))


def sessionize(df: DataFrame, keys: list[str], ts: str, gap_us: int,
               cell_us: int | None = None, rows_per_cell: int = ROWS_PER_BUCKET,
               range_source: DataFrame | None = None) -> DataFrame:
    """Add ``session_start``: the first timestamp of each row's session.

    A session of a key ends when the next row is more than ``gap_us`` later. Rows
    are scanned per (key, time cell), so a key with a large share of the rows
    is split by time; sessions that run across cell borders are stitched through
    a per-(key, cell) summary that has one row per cell. Cells are sized from the
    data, about ``rows_per_cell`` rows of all keys each, by the times in column ``ts`` of
    ``range_source`` or of the rows themselves; ``cell_us`` sets a fixed length instead.
    """
    t = F.unix_micros(F.col(ts))
    rows = df.withColumn("_t", t)
    if cell_us is None:
        times = range_source.select(t.alias("_t")) if range_source is not None else None
        rows = add_order_bucket(rows, "_t", rows_per_cell, out="_cell", range_source=times)
    else:
        rows = rows.withColumn("_cell", F.floor(F.col("_t") / F.lit(cell_us)).cast("long"))
    rows, keys = normalized_keys(rows, keys)
    part = keys + ["_cell"]
    w = Window.partitionBy(*part).orderBy("_t")
    rows = rows.withColumn("_prev", F.lag("_t").over(w))
    rows = rows.withColumn("_new", F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_us))
    # Start of the row's island inside its cell.
    rows = rows.withColumn(
        "_island", F.max(F.when(F.col("_new"), F.col("_t"))).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cells = rows.groupBy(*part).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.max("_island").alias("_last_island"))
    wc = Window.partitionBy(*keys).orderBy("_cell") if keys else Window.orderBy("_cell")
    cells = cells.withColumn("_prev_last", F.lag("_last").over(wc))
    cells = cells.withColumn(
        "_opens", F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap_us))
    # A cell fixes the session that is open at its end when it opens a new session
    # itself or contains a break; otherwise it continues the earlier cell's session.
    cells = cells.withColumn(
        "_marker", F.when(F.col("_opens") | (F.col("_last_island") > F.col("_first")), F.col("_last_island")))
    cells = cells.withColumn(
        "_carried_in", F.when(F.col("_opens"), F.col("_first")).otherwise(
            F.last("_marker", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1))))
    joined = rows.join(cells.select(*part, "_first", "_carried_in"), part, "left") if keys else \
        rows.join(cells.select("_cell", "_first", "_carried_in"), "_cell", "left")
    start = F.when(F.col("_island") == F.col("_first"), F.col("_carried_in")).otherwise(F.col("_island"))
    return joined.withColumn("session_start", F.timestamp_micros(start)) \
                 .drop("_t", "_cell", "_prev", "_new", "_island", "_first", "_carried_in", *keys)


def session_bounds(df: DataFrame, keys: list[str], ts: str, gap_us: int, rows: int | None = None) -> DataFrame:
    """One row per session: keys, session_start and session_end (last + gap).

    Rows less than a gap apart are in one session, so of all rows of a key in a span as long as the
    gap only the first and last time count. A key's spans are then scanned in order; they
    are as many as its time range has, however many rows it holds. ``rows`` is the size of ``df``, where known.
    """
    t = F.unix_micros(F.col(ts))
    timed = df.select(*keys, t.alias("_t"), (t - F.pmod(t, F.lit(max(gap_us, 1)))).alias("_span"))
    spans = (spread(timed, rows or 0, [*keys, "_span"]).groupBy(*keys, "_span")
             .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last")))
    w = Window.partitionBy(*keys).orderBy("_span")
    near = spread(spans, rows or 0, keys) if keys else spans
    seen = near.select(*keys, "_span", "_first", "_last", F.lag("_last").over(w).alias("_before"), F.lead("_first").over(w).alias("_after"))
    opens = ~F.coalesce(F.col("_first") - F.col("_before") <= gap_us, F.lit(False))
    closes = ~F.coalesce(F.col("_after") - F.col("_last") <= gap_us, F.lit(False))
    start = F.max(F.when(opens, F.col("_first"))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (seen.select(*keys, F.timestamp_micros(start).alias("session_start"),
                        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"), closes.alias("_closes"))
            .filter("_closes").drop("_closes"))


def session_summary(df: DataFrame, keys: list[str], ts: str, gap_us: int, aggs: list[Column],
                    cell_us: int | None = None, rows_per_cell: int = ROWS_PER_BUCKET,
               range_source: DataFrame | None = None) -> DataFrame:
    """One row per session: keys, session_start, session_end (last + gap) and ``aggs``.

    Without ``aggs`` no row has to be told its session, and the bounds are found without cells.
    """
    if not aggs:
        return session_bounds(df, keys, ts, gap_us, range_source.count() if range_source is not None else None)
    tagged = sessionize(df, keys, ts, gap_us, cell_us, rows_per_cell, range_source)
    return (tagged.groupBy(*keys, "session_start")
            .agg(F.timestamp_micros(F.max(F.unix_micros(F.col(ts))) + F.lit(gap_us)).alias("session_end"),
                 *aggs))


def count_windows(df: DataFrame, keys: list[str], order: str, value: str, n: int,
                  rows_per_bucket: int = ROWS_PER_BUCKET, range_source: DataFrame | None = None) -> DataFrame:
    """Sum of each run of ``n`` consecutive rows per key; incomplete runs dropped.

    Returns keys, window_no (from 0), total, first and last order values.
    """
    numbered = number_rows(df, keys, [order], "_rn", rows_per_bucket, range_source)
    grouped = (numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / n).cast("long"))
               .groupBy(*keys, "window_no")
               .agg(F.sum(F.col(value).cast("long")).alias("total"),
                    F.count(F.lit(1)).alias("_rows"),
                    F.min(order).alias("first_" + order), F.max(order).alias("last_" + order)))
    return grouped.filter(F.col("_rows") == n).drop("_rows")
