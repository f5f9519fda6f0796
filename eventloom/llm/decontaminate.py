"""Benchmark items inside documents, found by the minima of their shingle hashes."""

from __future__ import annotations

import math
import sys

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import documents
from eventloom.session import ship_by_value

SHINGLE = 5
CONTAINED = 0.8
# Text of the benchmark that one pass over the documents looks for, in characters.
PASS_CHARS = 16_000_000
# ASCII characters other than small letters and digits become spaces.
FOLD = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def lowered(texts: pa.Array) -> list[bytes | None]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def shingles(text: bytes | None, size: int = SHINGLE) -> zip:
    """Runs of ``size`` words of a lower-case text, regardless of punctuation; none for shorter texts."""
    words = (text or b"").translate(FOLD).split()
    return zip(*(words[i:] for i in range(size)))


def index_items(items: list[tuple[int, str | None]]) -> dict:
    """Shingles of test items, with the smallest shingle hashes of each as its probes.

    Items are partitioned by size: those of up to 1, 2, 4, 8, ... shingles. All items of a
    partition take as many minima as its largest item may miss and one more, so an
    item contained to ``CONTAINED`` always has a probe in the document. Items of fewer
    words than a shingle are looked up as a whole, by their number of words.
    """
    texts = lowered(pa.array([text for _, text in items], pa.large_string()))
    kept = [(item, own) for (item, _), text in zip(items, texts) if (own := frozenset(shingles(text)))]
    probes: dict[tuple, list[int]] = {}
    for place, (_, own) in enumerate(kept):
        largest = 1 << (len(own) - 1).bit_length()
        minima = sorted(own, key=lambda s: (xxhash.xxh64_intdigest(b" ".join(s)), s))
        for probe in minima[:math.floor((1 - CONTAINED) * largest + 1e-9) + 1]:
            probes.setdefault(probe, []).append(place)
    short: dict[int, dict[tuple, list[int]]] = {}
    for (item, _), text in zip(items, texts):
        words = tuple((text or b"").translate(FOLD).split())
        if 0 < len(words) < SHINGLE:
            short.setdefault(len(words), {}).setdefault(words, []).append(item)
    return {"items": kept, "probes": probes, "keys": frozenset(probes), "short": short}


def items_in(index: dict, text: bytes | None) -> list[tuple[int, float]]:
    """Items contained in a text with the share of their shingles that it holds."""
    whole = [(item, 1.0) for size, wanted in index["short"].items()
             for words in sorted(wanted.keys() & set(shingles(text, size))) for item in wanted[words]]
    hits = index["keys"].intersection(shingles(text))
    if not hits:
        return whole
    every = set(shingles(text))
    near = [index["items"][place] for place in sorted({p for probe in hits for p in index["probes"][probe]})]
    shares = [(item, len(own & every) / len(own)) for item, own in near]
    return whole + [(item, share) for item, share in shares if share >= CONTAINED]


def contained(index: Broadcast):
    """Column function: the items of a broadcast index that each text contains."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("contained", pa.float64())]))

    @F.arrow_udf("array<struct<item_id:bigint,contained:double>>")
    def items(texts: pa.Array) -> pa.Array:
        found = [items_in(index.value, text) for text in lowered(texts)]
        return pa.array([[{"item_id": i, "contained": c} for i, c in row] for row in found], kind)

    return items


def find_items(docs: DataFrame, benchmark: DataFrame, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``(doc_id, item_id, contained)``: test items of which a document holds 80% of the shingles or more.

    Each pass over the documents takes a slice of the benchmark of bounded size, so the
    benchmark may be of any size. Items of fewer than five words match where they stand
    word for word; null and empty texts match nothing. Repeated rows and items give repeated results.
    """
    ship_by_value(sys.modules[__name__])
    spark = docs.sparkSession
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, math.ceil(chars / pass_chars))
    passes = []
    for part in range(slices):
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part)
        index = spark.sparkContext.broadcast(index_items([tuple(r) for r in mine.select("item_id", "text").collect()]))

        passes.append(docs.select("doc_id", contained(index)("text").alias("found")).select("doc_id", F.inline("found")))
    result = passes[0]
    for more in passes[1:]:
        result = result.unionByName(more)
    return result


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return find_items(documents(spark, folder), benchmark)
