"""Session settings and the shared checkpoint folder.

Jobs read the checkpoint folder from the session (``spark.checkpoint.dir``),
which on a cluster must name shared storage.  Only a local session without one
gets a fresh folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Checkpoint folders made for local sessions without the setting, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "sieve",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for: UTC time, adaptive
    execution with skew-join splitting, and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Checkpoints go when nothing refers to them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state (one row per submission) lives in RocksDB rather than
        # on the executor heap, so it can grow with the log; each micro-batch
        # commits it to the stream's checkpoint folder.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  A session on one machine without the
    setting gets a new temporary folder, the same one for every job of its
    Spark context; any other session must set it.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_ROOTS.get(context.applicationId)
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="sieve-checkpoint-")
        _LOCAL_ROOTS[context.applicationId] = root
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
