"""Look up distinct keys in an external service from executors, with bounded concurrency.

A request per record would repeat the same lookups and pile up latency. Here the
distinct coordinate pairs are computed first (a shuffle that collapses hot
points), then each task sends its share of requests through a thread pool of a
fixed size, one pool per task, so the total in flight is pool size times running
tasks. Replies are returned as rows (status and body), to be stored and then
classified by ``eventloom.operators.enrich.reply_outcome``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = "lon double, lat double, requested_at timestamp, status int, body string"

# A resolver takes (lon, lat) and returns (status, body); status None means no reply.
Resolver = Callable[[float, float], tuple]


def request_replies(points: DataFrame, resolver_factory: Callable[[], Resolver], pool_size: int = 10,
                    lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One reply row per distinct (lon, lat) of ``points``.

    ``resolver_factory()`` runs once per task on the executor (open a client
    there); a resolver error becomes a reply without status, never a failed job.
    """
    distinct = points.select(F.col(lon).alias("lon"), F.col(lat).alias("lat")).distinct()

    def call(resolver, lo, la):
        try:
            status, body = resolver(lo, la)
            return status, body
        except Exception:
            return None, None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolver = resolver_factory()
        with ThreadPoolExecutor(max_workers=pool_size) as pool:
            for batch in batches:
                replies = list(pool.map(lambda p: call(resolver, *p), zip(batch["lon"], batch["lat"])))
                yield pd.DataFrame({
                    "lon": batch["lon"].astype("float64"),
                    "lat": batch["lat"].astype("float64"),
                    "requested_at": pd.Timestamp.now(tz="UTC"),
                    "status": pd.array([r[0] for r in replies], dtype="Int32"),
                    "body": [r[1] for r in replies],
                })

    return distinct.mapInPandas(run, REPLY_SCHEMA)
