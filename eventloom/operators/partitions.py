"""Per-partition transforms with one setup and one teardown per partition, and partitions that do not grow with the input."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pandas as pd
from pyspark.sql import DataFrame

# Rows that one task groups or sorts; what it holds in memory follows from them.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, rows: int, keys: list[str]) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, out by ``keys`` for a grouping or window on these keys or more.

    The number of tasks grows with the rows, so that the memory of each does not. A small table is
    returned as it is: Spark then deals it out itself.
    """
    tasks = math.ceil(rows / ROWS_PER_TASK)
    return df if tasks <= df.sparkSession.sparkContext.defaultParallelism else df.repartition(tasks, *keys)


class NoResource:
    """Per-partition resource with nothing to open or close."""

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def map_partitions(df: DataFrame, resource: Callable[[], AbstractContextManager],
                   fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn(resource, batch)`` to Arrow batches of each partition.

    ``resource()`` is entered once when a partition starts and exited once when
    it ends, even on failure (a connection, a client, a loaded model).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with resource() as handle:
            for batch in batches:
                yield fn(handle, batch)

    return df.mapInPandas(run, schema)


def split_user_line(text: pd.Series) -> pd.DataFrame:
    """Vectorised ``id,name`` split with trailing empty fields dropped; invalid lines flagged."""
    stripped = text.str.replace(r",+$", "", regex=True)
    parts = stripped.str.split(",", regex=False)
    count = parts.str.len().where(stripped != "", 0).where(text != "", 1)
    valid = count >= 2
    return pd.DataFrame({
        "valid": valid,
        "id": parts.str[0].where(valid, None),
        "name": parts.str[1].where(valid, None),
    })
