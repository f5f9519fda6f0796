"""Small literal tables, number sequences and line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def inline_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Rows given in code as a table (a small dimension or a test input)."""
    return spark.createDataFrame(rows, schema)


def map_entries(spark: SparkSession, mapping: dict, key_type: str = "string", value_type: str = "string") -> DataFrame:
    """A dict as one row per entry (``key``, ``value``)."""
    return spark.createDataFrame(list(mapping.items()), f"key {key_type}, value {value_type}")


def sequence(spark: SparkSession, start: int, end: int, inclusive: bool = True) -> DataFrame:
    """Integers from ``start`` to ``end`` (``end`` included unless ``inclusive`` is false), column ``id``."""
    return spark.range(start, end + 1 if inclusive else end)


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines of files arriving in ``folder`` as a stream with column ``value``.

    Stands in for a socket: producers drop files into the folder, and the
    stream's progress is kept in its checkpoint, so nothing is lost on restart.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
