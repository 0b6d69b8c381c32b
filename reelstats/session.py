"""Session settings and the shared work folder.

Every job that writes tables (stored statistics, exports, stream sinks and
their checkpoints) writes under one shared folder: the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder must be on a
filesystem every executor sees (HDFS, S3, ...), never a machine-local path.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings the jobs rely on. The UTC zone makes epoch conversions and day or
# month buckets independent of where the driver runs; ANSI mode makes a bad
# cast an error rather than a silent NULL.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (per day, per day and tag, per movie) lives in RocksDB
    # on local disk with changelog checkpoints, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app_name: str = "reelstats") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to a session someone else created."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.
    Raises when neither is set: writing to an invented local folder would
    break on a multi-node cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        # A single-process session: the driver's own disk is the shared folder.
        root = tempfile.mkdtemp(prefix="reelstats-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared root."""
    return f"{checkpoint_root(spark)}/reelstats/{name}-{uuid.uuid4().hex[:12]}"


def resumed_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which the job ``name`` goes on with ``source`` when it is run again."""
    return f"{checkpoint_root(spark)}/reelstats/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Let Python workers run this package's functions without installing it.

    Jobs with a Pandas or Arrow stage run library code inside executors.
    Registered once, the package's functions travel inside each task by
    value, so no archive has to be written to a folder or added at submit time.
    """
    import reelstats

    cloudpickle.register_pickle_by_value(reelstats)
