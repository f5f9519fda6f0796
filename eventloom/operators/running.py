"""Ordered per-key running aggregates (traces) without single-task scans.

A trace emits one row per input with the aggregate of its key up to that row in
a given order. A plain ``Window.partitionBy(key).orderBy(order)`` puts every row
of a key into one task, which fails when one key holds a large share of the data.
Here the order is cut into contiguous buckets: each (key, bucket) is scanned
separately, each bucket's total is carried forward through a small per-key table
of bucket totals, and the two are added. Work stays split however hot a key is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per order bucket; a key's rows are cut into pieces of about this size.
ROWS_PER_BUCKET = 1_000_000
# Ranges of equally many rows that buckets are laid out in.
RANGES = 64

_AGG = {
    "sum": (F.sum, F.sum),
    "count": (F.count, F.sum),
    "max": (F.max, F.max),
    "min": (F.min, F.min),
}


def _lead_value(c: Column, kind: str) -> Column:
    return F.unix_micros(c) if kind == "timestamp" else c.cast("long")


def add_order_bucket(df: DataFrame, lead: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                     out: str = "_bucket", range_source: DataFrame | None = None) -> DataFrame:
    """Add a bucket number that never decreases as ``lead`` increases.

    Approximate quantiles from one small aggregate cut the values into ranges of equally
    many rows, and each range is cut into buckets of equal width, so a few far-off values
    do not push all others into one bucket. Only monotonicity matters for correctness, so
    the quantiles may come from ``range_source``, any table with the same column and a
    like spread (such as the raw table, a one-column scan), instead of the derived rows.
    """
    kind = "timestamp" if df.schema[lead].dataType.typeName() in ("timestamp", "timestamp_ntz") else "long"
    value = _lead_value(F.col(lead), kind)
    source = range_source.select(lead) if range_source is not None else df
    stats = source.agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("n"),
                       F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)]).alias("cuts")).first()
    buckets = math.ceil(stats["n"] / max(1, rows_per_bucket))
    if buckets <= 1:
        return df.withColumn(out, F.lit(0).cast("long"))
    parts = min(RANGES, buckets)
    inner = [stats["cuts"][i * RANGES // parts - 1] for i in range(1, parts)]
    edges = sorted({stats["lo"], *inner, stats["hi"] + 1})
    each = math.ceil(buckets / parts)
    ranges = [(low, max(1, math.ceil((high - low) / each)), i * each) for i, (low, high) in enumerate(zip(edges, edges[1:]))]
    return df.withColumn(out, F.expr(_bucket_sql(_sql_value(lead, kind), ranges)))


def _bucket_sql(value: str, ranges: list[tuple[int, int, int]]) -> str:
    """Bucket of ``value`` by ranges ``(low, width, first bucket)``, found by halving."""
    if len(ranges) == 1:
        low, width, first = ranges[0]
        return f"({first}L + ({value} - ({low}L)) div {width}L)"
    half = len(ranges) // 2
    return f"if({value} < {ranges[half][0]}L, {_bucket_sql(value, ranges[:half])}, {_bucket_sql(value, ranges[half:])})"


def _sql_value(name: str, kind: str) -> str:
    quoted = f"`{name}`"
    return f"unix_micros({quoted})" if kind == "timestamp" else f"cast({quoted} as bigint)"


def normalized_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by two plain columns (value with nulls filled, null flag).

    Partitioning, aggregating and joining on these columns keeps null keys as a
    group of their own, and lets the join reuse the rows' hash partitioning
    (a null-safe join condition would be rewritten into expressions that do not).
    """
    cols = []
    for i, key in enumerate(keys):
        typ = df.schema[key].dataType.typeName()
        if typ == "string":
            filled = F.coalesce(F.col(key), F.lit(""))
        elif typ in ("integer", "long", "short", "byte", "double", "float", "decimal"):
            filled = F.coalesce(F.col(key), F.lit(0).cast(df.schema[key].dataType))
        else:
            filled = F.to_json(F.struct(F.col(key).alias("v")))
        df = df.withColumn(f"_nk{i}", filled).withColumn(f"_nn{i}", F.col(key).isNull())
        cols += [f"_nk{i}", f"_nn{i}"]
    return df, cols


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], value: str | None,
                      how: str, out: str, inclusive: bool = True,
                      rows_per_bucket: int = ROWS_PER_BUCKET, range_source: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = ``how`` (sum, count, max, min) of ``value`` over rows of the same
    ``keys`` that come at or before (``inclusive``) or strictly before each row in
    ``order``. The first column of ``order`` defines the buckets; ``order`` must be
    unique within a key.
    """
    row_fn, merge_fn = _AGG[how]
    val = F.lit(1) if value is None else F.col(value)
    rows = add_order_bucket(df, order[0], rows_per_bucket, range_source=range_source)
    rows, norm = normalized_keys(rows, keys)
    part = norm + ["_bucket"]
    upto = Window.currentRow if inclusive else -1
    w_row = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    rows = rows.withColumn("_local", row_fn(val).over(w_row))
    totals = rows.groupBy(*part).agg(row_fn(val).alias("_t"))
    w_prev = (Window.partitionBy(*norm) if norm else Window).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, merge_fn("_t").over(w_prev).alias("_carry"))
    joined = rows.join(carry, part, "left").drop(*norm)
    if how in ("sum", "count"):
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
        if how == "count":
            combined = combined.cast("long")
    else:
        pick = F.greatest if how == "max" else F.least
        combined = pick(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, combined).drop("_bucket", "_local", "_carry")


def number_rows(df: DataFrame, keys: list[str], order: list[str], out: str = "rn",
                rows_per_bucket: int = ROWS_PER_BUCKET, range_source: DataFrame | None = None) -> DataFrame:
    """1-based position of each row among the rows of its ``keys`` in ``order``."""
    return running_aggregate(df, keys, order, None, "count", out, True, rows_per_bucket, range_source)


def previous_row(df: DataFrame, keys: list[str], order: list[str], columns: list[str], out: str,
                 rows_per_bucket: int = ROWS_PER_BUCKET, range_source: DataFrame | None = None) -> DataFrame:
    """Add ``out``: a struct of ``columns`` of the row before each row among its ``keys`` in ``order``; null for the first.

    As in ``running_aggregate``, only the last row of each (key, bucket) is carried forward.
    """
    rows = add_order_bucket(df, order[0], rows_per_bucket, range_source=range_source)
    rows, norm = normalized_keys(rows, keys)
    part = norm + ["_bucket"]
    rows = rows.withColumn("_local", F.lag(F.struct(*columns)).over(Window.partitionBy(*part).orderBy(*order)))
    lasts = rows.groupBy(*part).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    before = F.lag("_last").over((Window.partitionBy(*norm) if norm else Window).orderBy("_bucket"))
    joined = rows.join(lasts.select(*part, before.alias("_carried")), part, "left")
    return joined.withColumn(out, F.coalesce("_local", "_carried")).drop("_bucket", "_local", "_carried", *norm)
