"""Language of documents by error-correcting output codes over character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import documents, hashed_sample
from eventloom.session import ship_by_value

BUCKETS = 8192
UNKNOWN = "und"
# Documents that the language profiles are counted on.
TRAIN_ROWS = 20_000


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray     # language x bit, -1 or 1
    weights: np.ndarray   # n-gram bucket x bit: log odds of the bit
    trust: np.ndarray     # weight of each bit's loss


def gram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the text's character trigrams, in lower case."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    mixed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A -1/1 codeword per language, far apart from each other.

    Few languages get every possible split into two groups; more get random splits, the
    best of 50 draws by the smallest distance between two codewords.
    """
    if languages <= 6:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    random = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))
    draws = [random.choice([-1, 1], (languages, bits)) for _ in range(50)]
    return max(draws, key=lambda c: bits - np.max(c @ c.T - 2 * bits * np.eye(languages)))


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum n-gram counts per language over the batches ``(lang, text)`` of a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text:
                counts = np.bincount(gram_buckets(text), minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])],
                                         ["lang", "bucket", "n"])


def train_languages(labelled: DataFrame, rows: int = TRAIN_ROWS) -> LanguageModel:
    """Fit on about ``rows`` of the rows ``(doc_id, lang, text)`` that have a language.

    Each bit's classifier holds the log odds of every n-gram between the languages whose
    codeword has the bit and the others. Its loss weighs as much as the margin it has,
    on average, on the languages' own profiles.
    """
    ship_by_value(sys.modules[__name__])
    sample = hashed_sample(labelled.where("lang is not null"), rows, 3).select("lang", "text")
    counted = sample.mapInArrow(gram_counts, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").sum("n")
    found = counted.collect()
    languages = sorted({r[0] for r in found})
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BUCKETS, 1)), np.ones(1))
    counts = np.full((len(languages), BUCKETS), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    for lang, bucket, n in found:
        counts[place[lang], bucket] += n
    profiles = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ones = [np.log(profiles[codes[:, b] == 1].mean(axis=0)) if (codes[:, b] == 1).any() else np.zeros(BUCKETS)
            for b in range(codes.shape[1])]
    zeros = [np.log(profiles[codes[:, b] == -1].mean(axis=0)) if (codes[:, b] == -1).any() else np.zeros(BUCKETS)
             for b in range(codes.shape[1])]
    weights = np.array(ones).T - np.array(zeros).T
    margins = np.maximum((codes * (profiles @ weights)).mean(axis=0), 1e-6)
    return LanguageModel(languages, codes, weights.astype(np.float32), margins / margins.sum())


def decode(model: LanguageModel, text: str | None, ambiguous_below: float) -> tuple[str, float, bool]:
    """Language, its share of the decoding weights, and whether a second language comes close."""
    if not model.languages or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, True
    buckets = gram_buckets(text if len(text) > 2 else f" {text} ")
    bits = np.bincount(buckets, minlength=BUCKETS).astype(np.float32) @ model.weights
    # Evidence grows with the root of the length, as neighbouring n-grams depend on each other.
    losses = np.logaddexp(0, -model.codes * bits / np.sqrt(len(buckets))) @ model.trust
    shares = np.exp(4 * (losses.min() - losses))
    shares /= shares.sum()
    ranked = np.sort(shares)
    close = len(ranked) > 1 and ranked[-1] - ranked[-2] < ambiguous_below
    return model.languages[int(shares.argmax())], float(shares.max()), bool(close)


def predict_language(text: Column, model: LanguageModel, ambiguous_below: float = 0.2) -> Column:
    """struct(lang, score, ambiguous) of a text column.

    A null text or one without letters is ``und`` with score 0. Equal losses go to the
    language that comes first by name.
    """
    ship_by_value(sys.modules[__name__])
    parts = tuple(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def predicted(texts: pa.Array) -> pa.Array:
        fitted = LanguageModel(*parts)
        rows = [decode(fitted, text, ambiguous_below) for text in texts.to_pylist()]
        return pa.array([dict(zip(("lang", "score", "ambiguous"), row)) for row in rows], kind)

    return predicted(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents, chosen by id, is never learned from."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous"))
