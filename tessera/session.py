"""Session construction and shared-storage helpers.

Jobs that cut lineage or keep intermediate tables write them below the folder named by the
session setting ``spark.checkpoint.dir``; on a cluster that is a shared file system, so any
executor can read what another wrote and lost executors do not lose the data.
"""

from __future__ import annotations

import os
import pickle
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job here relies on.

    UTC session time (all hour and window arithmetic is UTC), adaptive execution with
    partition coalescing and skew-join splitting, Arrow for pandas transfers, dynamic
    partition overwrite, and the RocksDB state store for streaming aggregations.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # streaming state in RocksDB (off-heap, spills to local disk) with changelog checkpoints
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; jobs fail clearly when it is unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder every executor can reach before running this job")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder (not created; writers create it)."""
    return os.path.join(shared_dir(spark), "tessera", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder so later stages and retries
    start from stored data instead of recomputing the whole plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder that holds one Parquet table per ``<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def shared_value(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value`` to every executor once; tasks call the result to get it.

    Objects of this package's classes go along with their class, so workers need not import it.
    The caller answers for the size of the value.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
