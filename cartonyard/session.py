"""Session and shared-storage helpers.

Jobs that keep state (restartable runs, streams) write it below the
checkpoint folder the cluster names in ``spark.checkpoint.dir``.  A local
session without one gets a fresh scratch folder, which is the only place a
machine-local path is used.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[8]", app: str = "cartonyard",
                  shuffle_partitions: int = 8, driver_memory: str = "12g", rocksdb_state: bool | None = None,
                  **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    The streams keep one state entry per event id or carton.  On a cluster
    (or with ``rocksdb_state=True``) that state lives in RocksDB, on local
    disk with checkpointed changes instead of on the executor heap; a
    single-machine session keeps the faster in-memory store.

    In local mode the driver is the only JVM, so its heap is the memory knob.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    use_rocksdb = rocksdb_state if rocksdb_state is not None else not master.startswith("local")
    if use_rocksdb:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``; a local-mode session without one gets
    a new scratch folder so tests and single-machine runs still work.  On a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    root = tempfile.mkdtemp(prefix="cartonyard-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def state_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job's state below the checkpoint root.

    ``key`` names the run (for example its as-of date) so a rerun with the
    same key resumes in place; without it every call gets a fresh folder.
    """
    key = key or uuid.uuid4().hex
    return os.path.join(checkpoint_root(spark), "cartonyard", job, key)
