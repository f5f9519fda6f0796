"""What a stream job carries from one micro-batch to the next, committed under the batch id.

Everything is written to a folder of its batch, so a batch that runs again replaces what
its first attempt wrote and adds nothing twice. The folders belong to one checkpoint: batch
ids start again with a new one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.running import normalized_keys
from eventloom.streaming.sinks import path_exists

_MERGE = {"sum": F.sum, "max": F.max, "min": F.min}


class BatchTable:
    """Rows stored by the micro-batch that wrote them."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={int(batch_id)}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._folder(batch_id))

    def batches(self, spark: SparkSession) -> list[int]:
        """The batches that wrote their rows to the end, in order."""
        if not path_exists(spark, self.path):
            return []
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        numbers = sorted(int(s.getPath().getName().split("=")[1]) for s in found if s.getPath().getName().startswith("batch_id="))
        return [n for n in numbers if path_exists(spark, f"{self._folder(n)}/_SUCCESS")]

    def read(self, spark: SparkSession, batches: Iterable[int] | None = None) -> DataFrame | None:
        """The rows of the given batches, or of all; None where there is no batch."""
        paths = [self._folder(n) for n in (self.batches(spark) if batches is None else batches)]
        return spark.read.parquet(*paths) if paths else None


class CarriedTotals:
    """Totals per key over all micro-batches so far.

    Each batch adds one row for every key that it holds. Every ``every`` batches all rows are
    merged into one per key, so a batch reads at most one merged table and ``every`` small ones.
    """

    def __init__(self, path: str, keys: list[str], totals: dict[str, str], every: int = 16):
        self.keys, self.totals, self.every = keys, totals, every
        self.changes, self.merged = BatchTable(f"{path.rstrip('/')}/changes"), BatchTable(f"{path.rstrip('/')}/merged")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Totals of all batches before ``batch_id``."""
        whole = [n for n in self.merged.batches(spark) if n < batch_id][-1:]
        parts = [self.merged.read(spark, whole),
                 self.changes.read(spark, [n for n in self.changes.batches(spark) if (whole or [-1])[0] < n < batch_id])]
        rows = None
        for part in parts:
            if part is not None:
                rows = part if rows is None else rows.unionByName(part)
        return None if rows is None else rows.groupBy(*self.keys).agg(
            *[_MERGE[how](name).alias(name) for name, how in self.totals.items()])

    def add(self, changes: DataFrame, batch_id: int, keep: Column | None = None) -> None:
        """Add the batch's own totals; with ``keep``, merging forgets the keys that it refuses."""
        self.changes.write(changes.select(*self.keys, *self.totals), batch_id)
        if (batch_id + 1) % self.every == 0:
            every = self.before(changes.sparkSession, batch_id + 1)
            self.merged.write(every if keep is None else every.where(keep), batch_id)

    def attach(self, rows: DataFrame, batch_id: int, names: dict[str, str]) -> DataFrame:
        """``rows`` with their keys' totals before the batch, as columns named by ``names``; null for new keys."""
        carried = self.before(rows.sparkSession, batch_id)
        if carried is None or not self.keys:
            whole = carried.first() if carried is not None else dict.fromkeys(names)
            return rows.select("*", *[F.lit(whole[old]).cast("long").alias(new) for old, new in names.items()])
        keyed, plain = normalized_keys(rows, self.keys)
        table, _ = normalized_keys(carried, self.keys)
        return keyed.join(table.select(*plain, *[F.col(old).alias(new) for old, new in names.items()]), plain, "left").drop(*plain)
