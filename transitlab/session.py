"""Session construction and shared working folders.

Jobs that persist intermediate or final tables write below the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage; the library never falls back to a machine-local folder there.
Only a local-mode session without the setting gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "transitlab", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at run time: a join side whose measured
    shuffle output is small becomes a broadcast, skewed partitions (for example
    the stop visits of a central interchange) are split, and small shuffle
    partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh scratch folder is created and set;
    on a cluster an unset folder is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="transitlab-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def stored(table: DataFrame) -> DataFrame:
    """``table``, written once below the shared folder and read from there.

    For tables that a loop joins again and again. A checkpoint keeps the planner's
    guess of its size, and every join multiplies the guesses of both sides: after a
    few rounds the number has millions of digits. Files have a size of their own.
    """
    path = new_work_path(table.sparkSession, "stored")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_exists(path: str) -> bool:
    return is_local_path(path) and os.path.exists(path.replace("file:", ""))


#: RocksDB keeps a stream's state on disk. It would also reserve several MB for each
#: partition, most of them for nothing where partitions are many and small.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this context keep their state on the executors' disks and
    may hold more of it than fits in memory. It is saved in the shared folder."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
