"""Vector columns: which rows take part, and their components as one matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows with an id whose vector is there and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows of doubles; shorter ones are filled up with zeros."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = np.zeros((len(column), width))
    at = 0
    for part in parts:
        sizes = part.value_lengths().to_numpy(zero_copy_only=False)
        filled = np.arange(width) < sizes[:, None]
        rows[at:at + len(part)][filled] = part.flatten().to_numpy(zero_copy_only=False)
        at += len(part)
    return rows
