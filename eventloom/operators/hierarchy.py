"""Expand a record into one row per level of a path of columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_levels(df: DataFrame, path_cols: list[str], keep: list[str]) -> DataFrame:
    """One row per prefix of ``path_cols``: ``level`` 1..n and ``path`` the first ``level`` values.

    Null elements stay in the path as nulls, so every record gives exactly n rows.
    """
    n = len(path_cols)
    full = F.array(*[F.col(c) for c in path_cols])
    prefixes = F.transform(F.sequence(F.lit(1), F.lit(n)),
                           lambda i: F.struct(i.alias("level"), F.slice(full, F.lit(1), i).alias("path")))
    return df.select(*keep, F.explode(prefixes).alias("_p")).select(
        *keep, F.col("_p.level").cast("int").alias("level"), F.col("_p.path").alias("path"))
