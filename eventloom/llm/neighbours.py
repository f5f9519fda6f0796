"""Nearest vectors by a forest of random-projection trees, with exact distances for all candidates."""

from __future__ import annotations

import heapq
import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm import vectors
from eventloom.llm.common import materialise
from eventloom.llm.vectors import matrix, usable
from eventloom.session import ship_by_value

TREES = 4
# Leaves that a search visits, over all trees together.
VISITS = 64
# Trees are grown on about this many vectors, to leaves that hold about this many of all vectors.
SAMPLE_ROWS, LEAF_ROWS = 20_000, 1024
# Share of the sample's true neighbours that the visited leaves must hold, measured on some of its vectors.
RECALL, PROBES = 0.96, 200
# Vectors and queries of one leaf that one task compares, and queries compared at a time.
BLOCK, TILE = 65_536, 128


class Forest(NamedTuple):
    """Complete binary trees: node i of a tree has the children 2i and 2i + 1, and the root is 1."""

    directions: np.ndarray
    cuts: np.ndarray
    depth: int

    def to_depth(self, depth: int) -> Forest:
        return Forest(self.directions[:, :1 << depth], self.cuts[:, :1 << depth], depth)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row in every tree, numbered over the whole forest."""
        found = np.empty((len(rows), len(self.cuts)), np.int64)
        for tree, (directions, cuts) in enumerate(zip(self.directions, self.cuts)):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (np.einsum("ij,ij->i", rows, directions[node]) > cuts[node])
            found[:, tree] = node + ((tree - 1) << self.depth)
        return found

    def nearest_leaves(self, vector: np.ndarray, visits: int = VISITS) -> list[int]:
        """The most promising leaves of all trees, taken from one priority queue.

        A branch waits with the sum of the squared distances to the cuts that separate it from the vector.
        """
        queue = [(0.0, tree, 1) for tree in range(len(self.cuts))]
        found: list[int] = []
        while queue and len(found) < visits:
            far, tree, node = heapq.heappop(queue)
            while node < 1 << self.depth:
                margin = float(self.directions[tree, node] @ vector - self.cuts[tree, node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (far + margin * margin, tree, node ^ 1))
            found.append(node + ((tree - 1) << self.depth))
        return found


def grow(sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 17) -> Forest:
    """Trees that halve the sample at every node, along the line between two of its vectors drawn at random."""
    random = np.random.default_rng(seed)
    directions, cuts = np.zeros((trees, 1 << depth, sample.shape[1])), np.zeros((trees, 1 << depth))
    for tree in range(trees):
        members = {1: np.arange(len(sample))}
        for node in range(1, 1 << depth):
            own = members.pop(node)
            if len(own) > 1:
                a, b = sample[random.choice(own, 2, replace=False)]
                directions[tree, node] = (a - b) / (np.linalg.norm(a - b) or 1.0)
            along = sample[own] @ directions[tree, node]
            cuts[tree, node] = np.median(along) if len(own) else 0.0
            high = along > cuts[tree, node]
            members[2 * node], members[2 * node + 1] = own[~high], own[high]
    return Forest(directions, cuts, depth)


def share_found(forest: Forest, sample: np.ndarray, most: int, probes: int = PROBES) -> float:
    """The share of the sample's ``most`` nearest vectors that stand in the leaves a search visits."""
    leaves = forest.leaves(sample)
    hits = []
    for i in range(min(probes, len(sample))):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance, kind="stable")[:min(most, len(sample) - 1)]
        hits.append(np.isin(leaves[near], forest.nearest_leaves(sample[i])).any(axis=1))
    return float(np.concatenate(hits).mean()) if hits else 1.0


def fit_forest(sample: np.ndarray, rows: int, most: int) -> Forest:
    """Trees for ``rows`` vectors, as deep as ``VISITS`` leaves still hold ``RECALL`` of the true neighbours.

    Where vectors form clusters, trees are deep and a search reads little. Where they
    have no structure, no tree can tell near from far, and leaves grow until the search is complete.
    """
    deepest = min(math.log2(max(rows / LEAF_ROWS, 1)), math.log2(max(len(sample) / 8, 1)))
    forest = grow(sample, int(deepest))
    while forest.depth and TREES << forest.depth > VISITS and share_found(forest, sample, most) < RECALL:
        forest = forest.to_depth(forest.depth - 1)
    if TREES << forest.depth <= VISITS:  # every leaf is visited, so one tree holds all there is
        forest = Forest(forest.directions[:1], forest.cuts[:1], forest.depth)
    return forest


def closest(queries: np.ndarray, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and Euclidean distance of each query's ``most`` nearest rows, and of ties with the last of them."""
    squares = (rows ** 2).sum(axis=1)
    found = []
    for start in range(0, len(queries), TILE):
        part = queries[start:start + TILE]
        own = (part ** 2).sum(axis=1)[:, None]
        rough = own + squares - 2 * part @ rows.T
        # Rounding errors of the rough distances stay far below this margin.
        margin = 1e-12 * (own + squares.max())
        last = np.partition(rough, most - 1, axis=1)[:, most - 1:most] if len(rows) > most else np.inf
        query, row = np.nonzero(rough <= last + 2 * margin)
        exact = np.sqrt(((part[query] - rows[row]) ** 2).sum(axis=1))
        found.append((query + start, row, exact))
    return tuple(np.concatenate(x) for x in zip(*found))


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """``(embedding, ids)``: every different vector once, with its ``most`` smallest ids, which are all that can be returned."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    return (rows.withColumn("_place", F.dense_rank().over(order)).where(F.col("_place") <= most)
            .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))


def find_neighbours(rows: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``most`` nearest rows of each query by Euclidean distance.

    ``rows`` and ``queries`` have the columns ``vec_id, embedding``. A query's own id is no
    neighbour of it. Equal distances go to the smaller id. A tree's leaves hold every row;
    the distance of each candidate is exact. The forest is grown on about ``SAMPLE_ROWS`` vectors.

    Rows with a null id or vector, a null or non-finite component, or zeros only take no
    part. Shorter vectors count as filled up with zeros. Repeated rows and rows of equal
    vectors are compared once; queries that share an id are one query, near to whatever
    is near to one of its vectors. Other columns are not read.
    """
    ship_by_value(sys.modules[__name__], vectors)
    some = F.exists("embedding", lambda x: x != 0)
    different = materialise(distinct_vectors(usable(rows.select("vec_id", "embedding")).where(some), most + 1))
    asked = usable(queries.select("vec_id", "embedding")).where(some).withColumnRenamed("vec_id", "query_id")
    many, widest = different.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    number, wide = asked.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    width = max(widest or 0, wide or 0)
    picked = different if many <= SAMPLE_ROWS else different.where(
        F.xxhash64(F.lit(5), "embedding").bitwiseAND(2**31 - 1) < int(SAMPLE_ROWS / many * 2**31))
    forest = fit_forest(matrix(picked.select("embedding").toArrow()["embedding"], width), many, most)
    model = rows.sparkSession.sparkContext.broadcast(tuple(forest))

    @F.arrow_udf("array<bigint>")
    def own_leaves(embedding: pa.Array) -> pa.Array:
        return pa.array(list(Forest(*model.value).leaves(matrix(embedding, width))), pa.list_(pa.int64()))

    @F.arrow_udf("array<bigint>")
    def searched_leaves(embedding: pa.Array) -> pa.Array:
        trees = Forest(*model.value)
        return pa.array([trees.nearest_leaves(v) for v in matrix(embedding, width)], pa.list_(pa.int64()))

    # Leaves beyond the size of a block are cut into parts, and every part of the rows meets every part of the queries.
    row_parts = max(1, math.ceil(many / (1 << forest.depth) / BLOCK))
    query_parts = max(1, math.ceil(number * min(1, VISITS / (len(forest.cuts) << forest.depth)) / BLOCK))
    filed = different.select("embedding", "ids", F.explode(own_leaves("embedding")).alias("leaf")).select(
        "*", F.pmod(F.xxhash64("embedding"), F.lit(row_parts)).cast("int").alias("r"),
        F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("q"))
    sent = asked.select("query_id", "embedding", F.explode(searched_leaves("embedding")).alias("leaf")).select(
        "*", F.pmod(F.xxhash64("query_id"), F.lit(query_parts)).cast("int").alias("q"),
        F.explode(F.sequence(F.lit(0), F.lit(row_parts - 1))).alias("r"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        query, row, distance = (closest(matrix(left["embedding"], width), matrix(right["embedding"], width), most + 1)
                                if len(left) and len(right) else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)))
        return pa.table({"query_id": left["query_id"].take(pa.array(query)), "ids": right["ids"].take(pa.array(row)),
                         "score": distance})

    found = sent.groupBy("leaf", "q", "r").cogroup(filed.groupBy("leaf", "q", "r")).applyInArrow(
        compare, "query_id bigint, ids array<bigint>, score double")
    near = (found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    return find_neighbours(rows, rows.where(F.col("vec_id") % 100 == 0))
