"""Ranked word search the other way round: documents stream through an index of the questions."""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import heaps
from eventloom.llm.common import documents, materialise
from eventloom.llm.heaps import LAST, Heaps, merged, whole_numbers
from eventloom.session import ship_by_value

MOST = 20
# Text of the items that one pass over the documents looks for, in characters.
PASS_CHARS = 4_000_000
# Index entries that are added up at a time.
STEP = 1_000_000
# A-Z become small letters; ASCII characters other than letters and digits become spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str | bytes | None) -> list[bytes]:
    """The words of a text in order, repeats included."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(FOLD).split()


def count_terms(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: number of words of each document, and how often it holds each term of ``places``."""
    known = docs.sparkSession.sparkContext.broadcast(places)
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    @F.arrow_udf("n bigint, terms array<int>, counts array<bigint>")
    def counted(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.cast(pa.large_binary()):
            words = terms(text.as_py())
            held = [(known.value[word], times) for word, times in Counter(words).items() if word in known.value]
            found.append({"n": len(words), "terms": [t for t, _ in held], "counts": [c for _, c in held]})
        return pa.array(found, kind)

    return docs.select("doc_id", counted("text").alias("c")).select("doc_id", "c.*")


class Index:
    """Inverted index over the items' terms: which items hold a term, weighted by how often they do."""

    def __init__(self, items: list[Counter], places: dict[bytes, int], holding: dict[int, int], docs: int, words: int):
        self.items, self.docs, self.words = len(items), docs, words
        entries = sorted((places[term], item, times) for item, own in enumerate(items) for term, times in own.items())
        held = np.array(entries, np.int64).reshape(-1, 3)
        self.ends = np.searchsorted(held[:, 0], np.arange(len(places) + 1))
        weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * holding.get(t, 0) + 1)))
                            for t in range(len(places))], np.int64)
        self.item, self.weight = held[:, 1], held[:, 2] * weights[held[:, 0]]

    def saturation(self, n: int, counts: np.ndarray) -> np.ndarray:
        """What each term's occurrences are worth in a document of ``n`` words."""
        length = 75 + 25 * n * self.docs // self.words
        return 1_000_000_000 * counts // (1000 * counts + 12 * length)

    def scores(self, doc: np.ndarray, term: np.ndarray, worth: np.ndarray, docs: int) -> np.ndarray:
        """Score of every item (rows) in each of ``docs`` documents, from their terms."""
        sizes = self.ends[term + 1] - self.ends[term]
        entry = np.arange(sizes.sum()) + np.repeat(self.ends[term] - np.cumsum(sizes) + sizes, sizes)
        total = np.zeros(self.items * docs, np.int64)
        np.add.at(total, self.item[entry] * docs + np.repeat(doc, sizes), self.weight[entry] * np.repeat(worth, sizes))
        return total.reshape(self.items, docs)


def best_documents(batches: Iterator[pa.RecordBatch], index: Index, most: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each item among the batches of ``count_terms``."""
    best = Heaps(index.items, most)
    for batch in batches:
        ids = np.array([LAST if i is None else i for i in batch.column(0).to_pylist()], np.int64)
        sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
        term, counts = whole_numbers(batch.column(2).flatten()), whole_numbers(batch.column(3).flatten())
        starts = np.r_[0, np.cumsum(sizes)]
        worth = np.concatenate([np.zeros(0, np.int64), *(
            index.saturation(n, counts[a:b]) for n, a, b in zip(batch.column(1).to_pylist(), starts, starts[1:]) if b > a)])
        # Documents are taken together while their index entries and scores stay within a step.
        cost = np.r_[0, np.cumsum(index.ends[term + 1] - index.ends[term])][starts] + index.items * np.arange(len(starts))
        first = 0
        while first < len(ids):
            end = max(first + 1, int(np.searchsorted(cost, cost[first] + STEP, "right")) - 1)
            part = slice(starts[first], starts[end])
            scores = index.scores(np.repeat(np.arange(end - first), sizes[first:end]), term[part], worth[part], end - first)
            best.push(0, scores, ids[first:end], scores > 0)
            first = end
    item, score, found = best.entries()
    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(score), pa.array(found)], ["place", "score", "id"])


def rank_documents(docs: DataFrame, items: DataFrame, most: int = MOST, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` best documents ``(doc_id, text)`` for each item ``(item_id, text)``.

    A term counts more the fewer documents hold it, and less with each repeat and with the
    document's length. All is computed in whole numbers but the terms' weights, so results
    are the same on any cluster. Equal scores go to the smaller id.

    Null and empty texts hold no term and match nothing. Repeated rows and items are ranked
    each on their own; a null document id comes after all others of its score. Other columns are not read.
    The index of a pass over the documents has a bounded size; a longer list of items takes more passes.
    """
    ship_by_value(sys.modules[__name__], heaps)
    spark = docs.sparkSession
    items = items.select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, math.ceil(chars / pass_chars))
    passes = []
    for part in range(slices):
        mine = [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).collect()]
        own = [Counter(terms(text)) for _, text in mine]
        places = {term: i for i, term in enumerate(sorted(set().union(*own)))}
        counted = materialise(count_terms(docs.select("doc_id", "text"), places))
        filled, words = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        index = spark.sparkContext.broadcast(Index(own, places, holding, filled, words or 0))
        found = counted.where(F.size("terms") > 0).mapInArrow(
            lambda batches, index=index: best_documents(batches, index.value, most), "place bigint, score bigint, id bigint")
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(mine)], "place bigint, item_id bigint")
        passes.append(merged(found, ["place"], most).join(names, "place").select(
            "item_id", "rank", F.when(F.col("id") < LAST, F.col("id")).alias("doc_id"), "score"))
    result = passes[0]
    for more in passes[1:]:
        result = result.unionByName(more)
    return result


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that answer each benchmark item best."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
