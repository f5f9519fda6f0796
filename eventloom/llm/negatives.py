"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm import heaps, vectors
from eventloom.llm.common import materialise
from eventloom.llm.heaps import Heaps, merged, whole_numbers
from eventloom.llm.vectors import matrix, usable
from eventloom.session import ship_by_value

# Anchors and candidates that one task multiplies, and the tiles in which it does so.
ANCHOR_BLOCK, ROW_BLOCK = 32_768, 131_072
ANCHOR_TILE, ROW_TILE = 512, 4096
# Matrices with a side of this length or less are multiplied directly.
DIRECT = 16


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices by seven half-sized products, down to ``DIRECT``.

    Odd sides are filled up with zeros. Sums wrap around at 64 bits and wrap back, so the
    result is exact whenever the product itself fits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return a @ b
    m, k, n = (rows + 1) // 2, (inner + 1) // 2, (columns + 1) // 2
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, 2 * m - rows), (0, 2 * k - inner)))
        b = np.pad(b, ((0, 2 * k - inner), (0, 2 * n - columns)))
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    both = strassen(a11 + a22, b11 + b22)
    low_left = strassen(a21 + a22, b11)
    high_right = strassen(a11, b12 - b22)
    low_right = strassen(a22, b21 - b11)
    top = strassen(a11 + a12, b22)
    product = np.empty((2 * m, 2 * n), np.int64)
    product[:m, :n] = both + low_right - top + strassen(a12 - a22, b21 + b22)
    product[:m, n:] = high_right + top
    product[m:, :n] = low_left + low_right
    product[m:, n:] = both - low_left + high_right + strassen(a21 - a11, b11 + b12)
    return product[:rows, :columns]


def whole_components(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, held to the range in which any score fits in 64 bits."""
    limit = math.isqrt(2**62 // max(width, 1))
    return np.clip(np.floor(scale * matrix(column, width)), -limit, limit).astype(np.int64)


def score_tiles(anchors: pa.Table, rows: pa.Table, width: int, scale: int) -> Iterator[tuple[int, slice, np.ndarray]]:
    """First anchor, rows and inner products of each tile."""
    left, right = (whole_components(t["embedding"], width, scale) for t in (anchors, rows))
    for start in range(0, len(right), ROW_TILE):
        part = slice(start, start + ROW_TILE)
        columns = np.ascontiguousarray(right[part].T)
        for first in range(0, len(left), ANCHOR_TILE):
            yield first, part, strassen(left[first:first + ANCHOR_TILE], columns)


def share_of(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of whole scores, rounded up or down, without leaving 64 bits."""
    hundreds, rest = np.divmod(score, 100)
    part = rest * percent
    return hundreds * percent + (-(-part // 100) if up else part // 100)


def deal(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int) -> tuple:
    """Both tables grouped so that each block of anchors meets each block of rows in one group."""
    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(name: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")

    left = anchors.withColumn("_a", own("anchor_id", anchor_blocks)).withColumn("_r", every(row_blocks))
    right = rows.withColumn("_r", own("vec_id", row_blocks)).withColumn("_a", every(anchor_blocks))
    return left.groupBy("_a", "_r"), right.groupBy("_a", "_r")


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for training by contrast.

    ``rows`` and ``anchors`` have the columns ``vec_id, label, embedding``. Scores are inner products
    of the vectors, each component taken as ``floor(scale * x)``. An anchor's positives are the
    ``positives`` best rows of its label with another id. The negatives of each are the best
    ``negatives`` rows of other labels that score from ``low`` to ``high`` percent of the positive.
    Equal scores go to the smaller id.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Shorter
    vectors count as filled up with zeros. A repeated row is a candidate each time; anchors that
    share an id are one anchor, with the smallest label and vector among them. Other columns are not read.
    Every block of anchors meets every block of rows, so neither table is ever in one place.
    """
    ship_by_value(sys.modules[__name__], heaps, vectors)
    columns = ["vec_id", F.col("label").cast("long").alias("label"), "embedding"]
    rows = usable(rows.select(*columns)).where("label is not null")
    asked = (usable(anchors.select(*columns)).where("label is not null").groupBy(F.col("vec_id").alias("anchor_id"))
             .agg(F.min(F.struct("label", "embedding")).alias("least")).select("anchor_id", "least.*"))
    many, widest = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    number, wide = asked.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    width = max(widest or 0, wide or 0)
    anchor_blocks = max(1, math.ceil(number / ANCHOR_BLOCK))
    row_blocks = max(math.ceil(many / ROW_BLOCK), rows.sparkSession.sparkContext.defaultParallelism)

    def own_label(left: pa.Table, right: pa.Table) -> pa.Table:
        best = Heaps(len(left), positives)
        names, ids = whole_numbers(left["anchor_id"]), whole_numbers(right["vec_id"])
        labels, others = whole_numbers(left["label"]), whole_numbers(right["label"])
        for first, part, scores in score_tiles(left, right, width, scale):
            mine = slice(first, first + len(scores))
            best.push(first, scores, ids[part], (labels[mine, None] == others[part]) & (names[mine, None] != ids[part]))
        key, score, found = best.entries()
        return pa.table({"anchor_id": names[key], "score": score, "id": found})

    left, right = deal(asked, rows, anchor_blocks, row_blocks)
    found = left.cogroup(right).applyInArrow(own_label, "anchor_id bigint, score bigint, id bigint")
    nearest = materialise(merged(found, ["anchor_id"], positives))
    targets = asked.join(nearest.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near")), "anchor_id").select(
        "anchor_id", "label", "embedding", F.transform("near", lambda p: p["score"]).alias("near"))

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        names, ids = whole_numbers(left["anchor_id"]), whole_numbers(right["vec_id"])
        labels, others = whole_numbers(left["label"]), whole_numbers(right["label"])
        near = left["near"].to_pylist()
        # Anchors with fewer positives have empty windows in the places left over.
        lowest, highest = np.ones((positives, len(left)), np.int64), np.zeros((positives, len(left)), np.int64)
        for i, scores in enumerate(near):
            own = np.array(scores, np.int64)
            lowest[:len(own), i], highest[:len(own), i] = share_of(own, low, True), share_of(own, high, False)
        best = [Heaps(len(left), negatives) for _ in range(positives)]
        for first, part, scores in score_tiles(left, right, width, scale):
            mine = slice(first, first + len(scores))
            differs = labels[mine, None] != others[part]
            for place, heap in enumerate(best):
                heap.push(first, scores, ids[part], differs & (scores >= lowest[place, mine, None]) & (scores <= highest[place, mine, None]))
        held = [heap.entries() for heap in best]
        return pa.table({
            "anchor_id": np.concatenate([names[key] for key, _, _ in held]),
            "place": np.concatenate([np.full(len(key), place + 1) for place, (key, _, _) in enumerate(held)]),
            "score": np.concatenate([score for _, score, _ in held]),
            "id": np.concatenate([found for _, _, found in held])})

    left, right = deal(targets, rows, anchor_blocks, row_blocks)
    hard = merged(left.cogroup(right).applyInArrow(other_labels, "anchor_id bigint, place bigint, score bigint, id bigint"),
                  ["anchor_id", "place"], negatives)
    return hard.join(nearest.select("anchor_id", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive_id"),
                                    F.col("score").alias("positive_score")), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
