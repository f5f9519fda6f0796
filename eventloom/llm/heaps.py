"""The best entries of many keys at once, kept in bounded memory and merged across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Marks a free place. Real scores lie above it.
FREE = np.iinfo(np.int64).min + 1
LAST = np.iinfo(np.int64).max


class Heaps:
    """For each of ``keys`` the ``size`` entries with the highest scores; equal scores go to smaller ids."""

    def __init__(self, keys: int, size: int):
        self.scores = np.full((keys, size), FREE, np.int64)
        self.ids = np.full((keys, size), LAST, np.int64)

    def push(self, first: int, scores: np.ndarray, ids: np.ndarray, valid: np.ndarray) -> None:
        """Offer ``scores`` (keys from ``first`` on, entries) of the entries ``ids``; only ``valid`` ones count."""
        count, size = len(scores), self.scores.shape[1]
        held = self.scores[first:first + count], self.ids[first:first + count]
        offered = np.where(valid, scores, FREE)
        least = held[0][:, -1]
        if offered.shape[1] > size:
            least = np.maximum(least, np.partition(offered, -size, axis=1)[:, -size])
        key, entry = np.nonzero((offered >= least[:, None]) & (offered > FREE))
        if not len(key):
            return
        keys = np.concatenate([key, np.repeat(np.arange(count), size)])
        values = np.concatenate([offered[key, entry], held[0].ravel()])
        names = np.concatenate([ids[entry], held[1].ravel()])
        order = np.lexsort((names, -values, keys))
        best = order[np.searchsorted(keys[order], np.arange(count))[:, None] + np.arange(size)]
        held[0][:], held[1][:] = values[best], names[best]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Key number, score and id of every entry held."""
        key, place = np.nonzero(self.scores > FREE)
        return key, self.scores[key, place], self.ids[key, place]


def whole_numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.asarray(column.to_numpy()).astype(np.int64, copy=False)


def merged(entries: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The first ``size`` entries ``(score, id)`` of each key over all tasks' heaps, with their ``rank`` from 1.

    Each task sends at most ``size`` entries a key, and Spark cuts them to that number again before the shuffle.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
