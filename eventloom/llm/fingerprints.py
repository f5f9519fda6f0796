"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import documents, materialise
from eventloom.llm.components import connected
from eventloom.session import ship_by_value

SHINGLE = 4
MAX_BITS = 4
SEED = 42
# Fingerprints that differ in at most 4 of 64 bits agree in 3 of 7 blocks of 9 or 10 bits.
BLOCKS = 7
# Reference fingerprints whose distances stand in the pivot table.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(12)], dtype=np.uint64)
# Fingerprints of one block value that are compared in one piece.
PIECE = 1 << 14


def simhash(text: bytes | None, shingle: int = SHINGLE) -> int:
    """64-bit fingerprint: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated shingles
    count each time. A shorter text is one shingle; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip((ends - lengths)[:1 - shingle].tolist(), ends[shingle - 1:].tolist())], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part:part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column as a signed 64-bit number; never null."""
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t, shingle) for t in texts.cast(pa.large_binary()).to_pylist()], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def linked(values: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect the given fingerprints exactly as all links of up to ``max_bits`` bits do.

    The distances to the pivots are computed once. From each reached fingerprint, those
    not yet reached whose pivot distances differ by more than ``max_bits`` anywhere are
    discarded, the rest are compared bit by bit. Each fingerprint is reached once, so a
    group of n gives fewer than n links.
    """
    values = np.unique(values)
    table = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left = np.arange(len(values))
    links = []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.flatnonzero((np.abs(table[left] - table[at]) <= max_bits).all(axis=1))
            near = near[np.bitwise_count(values[left[near]] ^ values[at]) <= max_bits]
            if len(near):
                links += [(values[at], values[i]) for i in left[near]]
                queue += left[near].tolist()
                left = np.delete(left, near)
    return links


def linked_runs(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """``linked`` on every run of equal ``(block, piece)`` in sorted batches of ``(block, piece, fp)``."""
    def links(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(keys)]
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= max_bits]
        found = [np.stack([fps[pairs], fps[pairs + 1]], axis=1)]
        for a, b in zip(starts, ends):
            if b - a > 2 and (more := linked(fps[a:b], max_bits)):
                found.append(np.array(more, dtype=np.uint64))
        ab = np.concatenate(found).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ab[:, 0]), pa.array(ab[:, 1])], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
        fps = batch.column(2).to_numpy().view(np.uint64)
        if not len(keys):
            continue
        changed = np.flatnonzero((keys != keys[-1]).any(axis=1))
        cut = changed[-1] + 1 if len(changed) else 0
        if held and (cut or (held[-1][0][-1] != keys[0]).any()):
            keys_done = np.concatenate([*(k for k, _ in held), keys[:cut]])
            fps_done = np.concatenate([*(f for _, f in held), fps[:cut]])
            held = []
            yield links(keys_done, fps_done)
        elif cut:
            yield links(keys[:cut], fps[:cut])
        held.append((keys[cut:], fps[cut:]))
    if held:
        yield links(np.concatenate([k for k, _ in held]), np.concatenate([f for _, f in held]))


def block_values(fp: Column, max_bits: int = MAX_BITS) -> Column:
    """Every choice of blocks in which two fingerprints of up to ``max_bits`` different bits can agree, with its bits."""
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    parts = [F.shiftrightunsigned(fp, low).bitwiseAND((1 << (high - low)) - 1) for low, high in zip(edges, edges[1:])]
    values = []
    for n, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - max_bits)):
        value = F.lit(n).cast("long")
        for block in chosen:
            value = F.shiftleft(value, edges[block + 1] - edges[block]).bitwiseOR(parts[block])
        values.append(value)
    return F.array(*values)


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, piece: int = PIECE) -> DataFrame:
    """``(a, b)``: links among the distinct fingerprints ``fp`` that give the same components as all links.

    Fingerprints meet where they agree in enough blocks, which loses no link. A block
    value with many fingerprints is cut into pieces, and each pair of pieces is compared
    on its own; a sample only decides which values are cut.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    spread = fps.select("fp", F.explode(block_values(F.col("fp"), max_bits)).alias("block"))
    share = 256
    crowded = materialise(spread.where(F.xxhash64("fp").bitwiseAND(share - 1) == 0).groupBy("block").count()
                          .select("block", F.ceil(F.col("count") * share / piece).cast("int").alias("pieces")).where("pieces > 1"))
    own = F.pmod(F.hash("fp"), F.col("pieces"))
    # Piece i meets piece j under the number of the pair.
    met = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1),
                      lambda j: (F.least(own, j) * F.col("pieces") + F.greatest(own, j)).cast("long"))
    dealt = (spread.join(crowded, "block", "left")
             .select("block", F.explode(F.when(F.col("pieces").isNull(), F.array(F.lit(0).cast("long")))
                                        .otherwise(met)).alias("piece"), "fp"))
    ship_by_value(sys.modules[__name__])
    return (dealt.repartition("block", "piece").sortWithinPartitions("block", "piece")
            .mapInArrow(lambda batches: linked_runs(batches, max_bits), "a bigint, b bigint"))


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)``: documents whose fingerprints are linked share a component.

    The component's id is its smallest document id. Texts without words, null ones
    included, have fingerprint 0 and are linked like any other. Repeated rows stay. Equal
    fingerprints are reduced to one before any comparison, so copies cost nothing.
    """
    marked = materialise(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")))
    fps = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected(fingerprint_links(fps.select("fp"), max_bits))
    rooted = fps.join(roots.select(F.col("a").alias("fp"), F.col("b").alias("root")), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(materialise(rooted.join(groups, "root").select("fp", "component_id")), "fp")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = group_near_copies(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
