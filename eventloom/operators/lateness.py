"""Watermark lateness decided per row, exactly and without a global scan.

Rows are taken in a total arrival order. The watermark before a row is the
highest event time among all earlier rows (all keys) minus a delay. For a window
ending at ``end`` (``last = end - 1`` unit):

* ``on_time``: the first row, or watermark < last;
* ``late``: last <= watermark < last + lateness;
* ``too_late``: watermark >= last + lateness.

"watermark < last" holds exactly when no earlier row has event time at least
``last + delay``. For a grid of window ends that is a question about the first
row, in arrival order, whose event time reaches a grid threshold: the minimum
order over rows in all threshold cells from that index up. The minimum per cell
comes from an aggregate with one row per time cell, a suffix minimum over that
small table answers every threshold, and an equi-join brings it back to rows.
The table is written before the join, so the planner knows its size: it is broadcast
while it is small, and rows are shuffled by time only beyond that. No step orders
the rows themselves across the whole input, and no task holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import materialise

# Time cells whose suffix minimum one task computes.
RANGE = 65_536


def earliest_from(cells: DataFrame, groups: list[str]) -> DataFrame:
    """``(*groups, _k, _reach)``: the least ``_first`` of all cells of the group from ``_k`` up.

    Ranges of cells are scanned on their own; only one minimum per range is carried down.
    """
    ranged = cells.withColumn("_range", F.floor(F.col("_k") / RANGE))
    down = Window.partitionBy(*groups, "_range").orderBy(F.desc("_k"))
    later = (Window.partitionBy(*groups) if groups else Window).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    above = ranged.groupBy(*groups, "_range").agg(F.min("_first").alias("_least")).select(
        *groups, "_range", F.min("_least").over(later).alias("_above"))
    own = ranged.withColumn("_own", F.min("_first").over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return own.join(above, [*groups, "_range"]).select(*groups, "_k", F.least("_own", "_above").alias("_reach"))


def _index(t: Column, step: int, offset: int) -> Column:
    """floor((t - offset) / step) for integer t, exact for negative values too."""
    shifted = t - F.lit(offset)
    return ((shifted - F.pmod(shifted, F.lit(step))) / F.lit(step)).cast("long")


def first_reaching(rows: DataFrame, t: str, order: Column, step: int, offset: int,
                   queries: DataFrame) -> DataFrame:
    """For each index ``_j`` of ``queries``: the least ``order`` among ``rows`` with
    ``t >= _j * step + offset`` (column ``_reach``, null when no row reaches it).
    """
    ord_type = rows.select(order.alias("_o")).schema["_o"].dataType
    cells = rows.select(_index(F.col(t), step, offset).alias("_k"), order.alias("_first"))
    asked = queries.select(F.col("_j").alias("_k"), F.lit(None).cast(ord_type).alias("_first"))
    table = cells.unionByName(asked).groupBy("_k").agg(F.min("_first").alias("_first"))
    reach = earliest_from(table, []).withColumnRenamed("_k", "_j")
    return queries.join(reach, "_j", "left")


def classify(rows: DataFrame, t: str, order: Column, size: int, delay: int, lateness: int,
             slide: int | None = None, status: str = "status") -> DataFrame:
    """Add ``window_start``/``window_end`` (integer units), ``status`` and ``fire_order``.

    ``t`` is an integer event-time column; ``size``, ``slide``, ``delay`` and
    ``lateness`` share its unit. With ``slide`` a row gets one output row per
    window it falls in, each classified separately. ``fire_order`` is the order
    value of the first row whose event time moves the watermark past the
    window's last instant (null when that never happens).
    """
    step = slide or size
    ordered = rows.withColumn("_ord", order)
    if slide and slide != size:
        last_start = F.col(t) - F.pmod(F.col(t), F.lit(step))
        count = -(-size // step)
        starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(count - 1)),
                                      lambda i: last_start - i * F.lit(step)),
                          lambda s: F.col(t) < s + F.lit(size))
        win = ordered.withColumn("window_start", F.explode(starts))
    else:
        win = ordered.withColumn("window_start", F.col(t) - F.pmod(F.col(t), F.lit(size)))
    win = win.withColumn("window_end", F.col("window_start") + F.lit(size)) \
             .withColumn("_j", (F.col("window_end") / F.lit(step)).cast("long"))

    # A window ending at j * step is on time for a row while no earlier row has
    # t >= j * step - 1 + delay: threshold index j on the grid with offset
    # delay - 1 (kind 0). The lateness bound is index j + lateness / step on the
    # same grid when lateness is a multiple of step, else index j on a second
    # grid (kind 1).
    ord_type = ordered.schema["_ord"].dataType
    nothing = F.lit(None).cast(ord_type)

    def piece(kind: int, k: Column, first: Column) -> Column:
        return F.struct(F.lit(kind).alias("_kind"), k.alias("_k"), first.alias("_first"))

    pieces = [piece(0, _index(F.col(t), step, delay - 1), F.col("_ord")), piece(0, F.col("_j"), nothing)]
    if lateness == 0:
        late_kind, late_key = 0, F.col("_j")
    elif lateness % step == 0:
        late_kind, late_key = 0, F.col("_j") + F.lit(lateness // step)
        pieces.append(piece(0, late_key, nothing))
    else:
        late_kind, late_key = 1, F.col("_j")
        pieces += [piece(1, _index(F.col(t), step, delay - 1 + lateness), F.col("_ord")),
                   piece(1, F.col("_j"), nothing)]
    cells = (win.select(F.explode(F.array(*pieces)).alias("_c")).select("_c.*")
             .groupBy("_kind", "_k").agg(F.min("_first").alias("_first")))
    reach = materialise(earliest_from(cells, ["_kind"]))

    on = reach.filter(F.col("_kind") == 0).select(F.col("_k").alias("_on_k"), F.col("_reach").alias("_reach_on"))
    out = win.join(on, win["_j"] == on["_on_k"], "left")
    if lateness == 0:
        out = out.withColumn("_reach_late", F.col("_reach_on"))
    else:
        late = reach.filter(F.col("_kind") == late_kind).select(
            F.col("_k").alias("_late_k"), F.col("_reach").alias("_reach_late"))
        out = out.withColumn("_lk", late_key)
        out = out.join(late, out["_lk"] == late["_late_k"], "left")
    before_on = F.col("_reach_on").isNull() | (F.col("_ord") <= F.col("_reach_on"))
    before_late = F.col("_reach_late").isNull() | (F.col("_ord") <= F.col("_reach_late"))
    label = (F.when(before_on, F.lit("on_time"))
             .when(before_late, F.lit("late"))
             .otherwise(F.lit("too_late")))
    drop = [c for c in ("_j", "_on_k", "_late_k", "_lk", "_reach_late") if c in out.columns]
    return out.withColumn(status, label).withColumnRenamed("_reach_on", "fire_order").drop(*drop)
