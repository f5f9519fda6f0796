"""Document quality by multiple-instance learning with gated attention over passages."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import documents, hashed_sample, materialise
from eventloom.session import ship_by_value

# Code points of one passage.
PASSAGE = 512
HIDDEN = 12
# Labelled documents that the model is fitted on.
TRAIN_ROWS = 3000
ACCEPT = 0.7

# Character classes whose shares describe a passage; letters beyond ASCII are class 0.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r", ".", ",", "!?",
           "#*$%&", "|<>", "\"'()-:;")
LOOKUP = np.full(128, len(CLASSES) + 1, np.uint8)
for _number, _characters in enumerate(CLASSES, 1):
    LOOKUP[[ord(c) for c in _characters]] = _number
# Distances at which a passage is compared with itself, to notice words said over and over.
LAGS = range(2, 26)
FEATURES = len(CLASSES) + 4


def passages(text: str | None) -> np.ndarray:
    """Feature vectors of a text's passages: class shares, self-repetition and length. Covers the whole text."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    count = max(1, -(-len(points) // PASSAGE))
    kinds = np.full(count * PASSAGE, 255, np.uint8)
    kinds[:len(points)] = np.where(points < 128, LOOKUP[np.minimum(points, 127)], 0)
    kinds = kinds.reshape(count, PASSAGE)
    # The lowest byte tells letters of one script apart and compares fastest.
    low = np.zeros(count * PASSAGE, np.uint8)
    low[:len(points)] = points & 255
    low = low.reshape(count, PASSAGE)
    sizes = np.full(count, PASSAGE)
    sizes[-1] = len(points) - (count - 1) * PASSAGE
    filled = np.maximum(sizes, 1)
    features = np.empty((count, FEATURES), np.float32)
    rows = np.arange(count)[:, None] * 256
    features[:, :-2] = np.bincount((kinds + rows).ravel(), minlength=count * 256).reshape(count, 256)[:, :FEATURES - 2] \
        / filled[:, None]
    same = [(low[:, lag:] == low[:, :-lag]).sum(axis=1, dtype=np.uint16) for lag in LAGS]
    padding = [np.maximum(PASSAGE - sizes - lag, 0) for lag in LAGS]
    features[:, -2] = np.max(np.array(same, np.int64) - padding, axis=0) / filled
    features[:, -1] = sizes / PASSAGE
    return features


def forward(p: dict[str, np.ndarray], x: np.ndarray, doc: np.ndarray, docs: int) -> dict[str, np.ndarray]:
    """Scores of ``docs`` documents; row i of ``x`` is a passage of document ``doc[i]``, in order."""
    starts = np.searchsorted(doc, np.arange(docs))
    h = np.tanh(x @ p["w"] + p["b"])
    t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-(h @ p["u"])))
    logits = (t * g) @ p["a"]
    weight = np.exp(logits - np.maximum.reduceat(logits, starts)[doc])
    attention = weight / np.add.reduceat(weight, starts)[doc]
    z = np.add.reduceat(attention[:, None] * h, starts)
    return {"h": h, "t": t, "g": g, "attention": attention, "z": z, "score": 1 / (1 + np.exp(-(z @ p["c"] + p["d"])))}


def fit(x: np.ndarray, doc: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.04, seed: int = 1) -> dict:
    """Fit encoder, gated attention and classifier together by full-batch Adam, so that scores are chances at the labels' own rates."""
    random = np.random.default_rng(seed)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 0.02
    x = (x - mean) / spread
    shapes = {"w": (x.shape[1], HIDDEN), "b": (HIDDEN,), "v": (HIDDEN, HIDDEN), "u": (HIDDEN, HIDDEN), "a": (HIDDEN,),
              "c": (HIDDEN,), "d": ()}
    p = {k: random.normal(0, 0.3, s).astype(np.float32) if s else np.float32(0) for k, s in shapes.items()}
    first, second = {k: np.zeros(s) for k, s in shapes.items()}, {k: np.zeros(s) for k, s in shapes.items()}
    y = y.astype(np.float32)
    starts = np.searchsorted(doc, np.arange(len(y)))
    for step in range(1, steps + 1):
        f = forward(p, x, doc, len(y))
        error = (f["score"] - y) / np.float32(len(y))
        to_z = error[:, None] * p["c"]
        through = (to_z[doc] * f["h"]).sum(axis=1)
        to_logit = f["attention"] * (through - np.add.reduceat(f["attention"] * through, starts)[doc])
        to_tg = to_logit[:, None] * p["a"]
        to_t, to_g = to_tg * f["g"] * (1 - f["t"] ** 2), to_tg * f["t"] * f["g"] * (1 - f["g"])
        to_h = (f["attention"][:, None] * to_z[doc] + to_t @ p["v"].T + to_g @ p["u"].T) * (1 - f["h"] ** 2)
        slopes = {"w": x.T @ to_h, "b": to_h.sum(axis=0), "v": f["h"].T @ to_t, "u": f["h"].T @ to_g,
                  "a": (f["t"] * f["g"]).T @ to_logit, "c": f["z"].T @ error, "d": error.sum()}
        for k, slope in slopes.items():
            slope = slope + 1e-4 * p[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            p[k] = p[k] - rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    # Fold the scaling into the encoder, so that scoring takes features as they are.
    p["b"], p["w"] = p["b"] - (mean / spread) @ p["w"], p["w"] / spread[:, None]
    return p


def passages_column(text: Column) -> Column:
    """All passage features of a text as float32 bytes."""
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([passages(text).tobytes() for text in texts.to_pylist()], pa.binary())

    return encoded(text)


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> dict | None:
    """Fit on about ``rows`` of the labelled documents ``(doc_id, quality)``; None without labels."""
    chosen = materialise(hashed_sample(labels.where("quality is not null").select("doc_id", "quality"), rows, 9))
    found = (docs.select("doc_id", "text").join(chosen, "doc_id")
             .select("doc_id", "quality", passages_column(F.col("text")).alias("x")).orderBy("doc_id", "x").collect())
    if not found:
        return None
    x = [np.frombuffer(r["x"], np.float32).reshape(-1, FEATURES) for r in found]
    return fit(np.concatenate(x), np.repeat(np.arange(len(x)), list(map(len, x))),
               np.array([float(r["quality"] == 1) for r in found]))


def quality_score(text: Column, model: dict | None) -> Column:
    """Chance from 0 to 1 that a text is good. Texts without any character, null ones included, get 0."""
    if model is None:
        return F.when(F.length(text) > 0, 0.5).otherwise(0.0)
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            x = passages(text)
            found.append(float(forward(model, x, np.zeros(len(x), np.int64), 1)["score"][0]) if text else 0.0)
        return pa.array(found, pa.float64())

    return scores(text)


def learned_from(doc_id: Column) -> Column:
    """Whether a labelled document may be learned from; a quarter, chosen by id, is held out."""
    return F.crc32(doc_id.cast("string")) % 4 != 2


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(learned_from(F.col("doc_id")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = train_quality(docs, labelled(spark, folder))
    scored = docs.select("doc_id", (~learned_from(F.col("doc_id"))).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
