"""Idempotent micro-batch sinks.

``KeyedStore`` models a key-value store or a keyed result table (a hash with
fields, or a table with a primary key): each micro-batch writes the absolute
values of the keys it changed into its own folder, and the newest write per
key wins when the store is read. Re-running a batch overwrites that batch's
folder, so retries never double count.

``MergeTable`` is an insert-if-absent fact table partitioned by date: a batch
adds only rows whose key no earlier batch holds.

``ChangelogTable`` records every row a job emits, one partition per
(label, batch id), replaced when the batch is retried.
"""

from __future__ import annotations

from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators.enrich import latest_by

BATCH_COLUMN = "batch_id"
RUN_COLUMN = "run_id"
WRITER_COLUMN = "writer"


def writer_name(checkpoint: str) -> str:
    """Stable short name of a stream job, derived from its checkpoint location."""
    import hashlib

    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table under ``path``, or None while no batch has written a row."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


class KeyedStore:
    """Last-write-wins store of rows keyed by ``key``, written once per micro-batch.

    Micro-batch numbers start again with a new checkpoint, so each store object that
    writes counts as a new run, whose values win over those of all runs before it.
    """

    def __init__(self, path: str, key: list[str]):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.run: int | None = None

    def _next_run(self, spark: SparkSession) -> int:
        if not path_exists(spark, self.path):
            return 0
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = [status.getPath().getName() for status in found]
        return 1 + max((int(n.split("=")[1]) for n in names if n.startswith(RUN_COLUMN + "=")), default=-1)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write absolute values for the keys in ``rows``; one write per key per batch."""
        if self.run is None:
            self.run = self._next_run(rows.sparkSession)
        rows.write.mode("overwrite").parquet(f"{self.path}/{RUN_COLUMN}={self.run}/{BATCH_COLUMN}={int(batch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Current content: the newest value per key."""
        if not path_exists(spark, self.path):
            raise FileNotFoundError(self.path)
        stored = spark.read.parquet(self.path)
        values = [c for c in stored.columns if c not in self.key and c not in (RUN_COLUMN, BATCH_COLUMN)]
        return latest_by(stored, self.key, [RUN_COLUMN, BATCH_COLUMN]).select(*self.key, *values)

    def foreach_batch(self, render=None):
        """A ``foreachBatch`` function writing (optionally rendered) update rows."""
        def write(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(render(batch) if render else batch, batch_id)
        return write


class MergeTable:
    """Insert-if-absent table keyed by ``key`` and partitioned by ``date_col``.

    A write is tagged with its writer (one stream job, named after its
    checkpoint) and micro-batch. It adds the rows whose key no other write holds
    and replaces its own earlier attempt through dynamic partition overwrite, so
    retried batches and reruns of the same input add nothing.
    """

    def __init__(self, path: str, key: list[str], date_col: str = "event_date"):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.date_col = date_col

    def merge_batch(self, rows: DataFrame, batch_id: int, writer: str = "batch") -> None:
        spark = rows.sparkSession
        fresh = rows.dropDuplicates(self.key)
        stored = stored_table(spark, self.path)
        if stored is not None:
            dates = [r[0] for r in fresh.select(self.date_col).distinct().collect()]
            own = (F.col(WRITER_COLUMN) == writer) & (F.col(BATCH_COLUMN) == batch_id)
            others = (stored.filter(~own & F.col(self.date_col).isin(dates))
                      .select(*self.key, self.date_col))
            fresh = fresh.join(others, self.key + [self.date_col], "left_anti")
        (fresh.withColumn(WRITER_COLUMN, F.lit(writer)).withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.date_col, WRITER_COLUMN, BATCH_COLUMN).parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop(WRITER_COLUMN, BATCH_COLUMN)


class ChangelogTable:
    """Every emitted row, labelled, one partition per (label, batch id)."""

    def __init__(self, path: str, label: str):
        self.path = path.rstrip("/")
        self.label = label

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("label", F.lit(self.label)).withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("label", BATCH_COLUMN).parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def hash_client_writer(client_factory, hash_col: str = "hash", field_col: str = "field",
                       value_col: str = "value", pipeline_size: int = 1000):
    """``foreachBatch`` function that sets hash fields through an injected client.

    ``client_factory()`` is called once per partition on the executors and must
    return an object with ``pipeline()`` whose result has ``hset(name, key, value)``
    and ``execute()`` (the shape of common key-value store clients). Values are
    absolute, so replaying a batch leaves the store unchanged.
    """
    def write_partition(rows):
        client = client_factory()
        try:
            pipe = client.pipeline()
            pending = 0
            for row in rows:
                pipe.hset(row[hash_col], row[field_col], row[value_col])
                pending += 1
                if pending >= pipeline_size:
                    pipe.execute()
                    pipe, pending = client.pipeline(), 0
            if pending:
                pipe.execute()
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(hash_col, field_col, value_col).foreachPartition(write_partition)

    return write


# What each kind of database does with a row whose key is there already.
UPSERTS = {
    "mysql": lambda key, values: "ON DUPLICATE KEY UPDATE " + ", ".join(f"{c} = VALUES({c})" for c in values or key[:1]),
    "postgresql": lambda key, values: f"ON CONFLICT ({', '.join(key)}) " + (
        "DO UPDATE SET " + ", ".join(f"{c} = excluded.{c}" for c in values) if values else "DO NOTHING"),
}
UPSERTS["sqlite"] = UPSERTS["postgresql"]


def sql_upsert_writer(connection_factory, table: str, key: list[str], values: list[str],
                      placeholder: str = "?", rows_per_call: int = 1000, dialect: str = "postgresql"):
    """``foreachBatch`` function that inserts rows into a database table or replaces those with the same key.

    ``connection_factory()`` is called once per partition on the executors and returns a
    DB-API connection; ``placeholder`` is its driver's parameter mark (``%s`` for most MySQL
    drivers) and ``dialect`` one of ``UPSERTS``. ``key`` needs a unique index. Each partition
    commits once. Values are absolute, so replaying a batch leaves the table unchanged.
    """
    columns = [*key, *values]
    statement = (f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([placeholder] * len(columns))}) "
                 f"{UPSERTS[dialect](key, values)}")

    def write_partition(rows):
        connection = connection_factory()
        try:
            cursor = connection.cursor()
            rows = iter(rows)
            while part := [tuple(row) for row in islice(rows, rows_per_call)]:
                cursor.executemany(statement, part)
            connection.commit()
        finally:
            connection.close()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).foreachPartition(write_partition)

    return write


def write_split(parsed: DataFrame, valid: str, good_cols: list[str], bad_cols: list[str],
                good_path: str, bad_path: str) -> None:
    """Write accepted rows and quarantined raw rows of one parsed input to two tables.

    The input is persisted for the two writes, so it is parsed once.
    """
    parsed = parsed.persist()
    try:
        parsed.filter(F.col(valid)).select(*good_cols).write.mode("overwrite").parquet(good_path)
        parsed.filter(~F.col(valid)).select(*bad_cols).write.mode("overwrite").parquet(bad_path)
    finally:
        parsed.unpersist()
