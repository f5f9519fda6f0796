"""Rows of relational databases, for joins with records.

A table loader reads a whole table in parallel, for tables of modest size. A key
lookup asks only for the keys that occur, many in one request, for tables much larger
than what a batch needs of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from queue import SimpleQueue

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def jdbc_table_loader(url: str, table: str, properties: dict[str, str],
                      partition_column: str | None = None, lower: int | None = None,
                      upper: int | None = None, partitions: int | None = None) -> Callable[[SparkSession], DataFrame]:
    """A function that reads ``table`` each time it is called.

    With ``partition_column`` (numeric) and its bounds, ``partitions`` tasks read
    slices of the table in parallel, each over its own connection.
    """
    def load(spark: SparkSession) -> DataFrame:
        if partition_column is not None:
            return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                                   numPartitions=partitions, properties=properties)
        return spark.read.jdbc(url, table, properties=properties)

    return load


def parquet_table_loader(path: str) -> Callable[[SparkSession], DataFrame]:
    """A function that reads the parquet table at ``path`` each time it is called."""
    return lambda spark: spark.read.parquet(path)


def database_key_lookup(connect: Callable[[], object], table: str, key: str, columns: list[str], placeholder: str = "?",
                        keys_per_request: int = 500, connections: int = 4) -> Callable[[DataFrame], DataFrame]:
    """A function that finds the rows ``(key, *columns)`` of a database table for a table of text keys.

    Every different key is asked for once, ``keys_per_request`` in one query. Each task works over at
    most ``connections`` connections, which ``connect()`` opens on the executor (DB-API; its
    driver's parameter mark is ``placeholder``). Null keys are not asked for. Values come back as text.
    """
    def ask(connection, keys: tuple) -> list[tuple]:
        cursor = connection.cursor()
        cursor.execute(f"SELECT {', '.join([key, *columns])} FROM {table} WHERE {key} IN ({', '.join([placeholder] * len(keys))})", keys)
        return cursor.fetchall()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        idle: SimpleQueue = SimpleQueue()
        opened = []

        def answer(keys: tuple) -> list[tuple]:
            connection = idle.get()
            try:
                if connection is None:
                    connection = connect()
                    opened.append(connection)
                return ask(connection, keys)
            finally:
                idle.put(connection)

        for _ in range(connections):
            idle.put(None)
        try:
            with ThreadPoolExecutor(connections) as pool:
                for batch in batches:
                    for rows in pool.map(answer, batched(batch[key], keys_per_request)):
                        yield pd.DataFrame(rows, columns=[key, *columns], dtype=object)
        finally:
            for connection in opened:
                connection.close()

    def find(keys: DataFrame) -> DataFrame:
        asked = keys.select(key).where(f"{key} is not null").distinct()
        return asked.mapInPandas(run, ", ".join(f"{c} string" for c in [key, *columns]))

    return find


def table_key_lookup(path: str, key: str, columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """As ``database_key_lookup``, over a parquet table with one row per key."""
    return lambda keys: keys.sparkSession.read.parquet(path).select(key, *columns).join(keys.select(key).distinct(), key, "left_semi")
