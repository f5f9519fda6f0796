"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC for all timestamp arithmetic, adaptive
# execution for runtime re-planning (partition coalescing, skewed joins).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting point for a large cluster (about 1000 executors, inputs of 100 TB):
# many initial shuffle partitions that adaptive execution coalesces to ~256 MB
# each, 256 MB input splits, skew splitting for joins, and RocksDB for stream
# state that outgrows executor memory (deduplication keys, running totals).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16000",
    "spark.sql.files.maxPartitionBytes": "268435456",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "268435456",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "536870912",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "eventloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut and stream state is kept only there, never in a machine-local
    temporary folder. On a cluster, a session without the setting is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # One machine runs everything in local mode, so a temporary folder is shared by all there.
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventloom-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    Cuts lineage without depending on any executor staying alive, stops expensive
    scans from running again for each use, and gives the planner the true
    size of the table, so that it broadcasts only what is small.
    """
    path = f"{checkpoint_root(df.sparkSession)}/eventloom-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(*modules) -> None:
    """Pickle the given modules' functions and classes by value.

    Python code that runs on executors (pandas batches, data sources) then needs
    no installed copy of this package on the workers.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
