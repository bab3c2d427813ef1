"""Spark session defaults for running the jobs.

On a cluster the session normally comes from the platform; ``get_session``
only fills settings that are still unset, so cluster-wide choices win.
"""

from __future__ import annotations

import os
import tempfile

from pyspark import SparkConf
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings the jobs rely on: zone-independent date logic, runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion when a
# side turns out small) and no web UI.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Wide staging projections generate methods above the JVM's 8000-byte JIT
    # limit; at this limit Spark splits them into compilable pieces instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state (one entry per claim id) kept in RocksDB, off the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def sized_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` (compressed).

    Starts with enough shuffle partitions that each holds about
    ``target_partition_bytes`` before adaptive execution coalesces small ones,
    so a stage never has to fit a multi-gigabyte partition in one task's
    memory; skewed partitions above five times the median are split by AQE.
    """
    partitions = max(200, -(-input_bytes * 3 // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes * 2, 1 << 30)),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 4),
    }


def get_session(app_name: str = "claimlens", master: str | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """The active session, or a new one.

    ``DEFAULTS`` fill only settings the cluster leaves unset (those not in
    ``spark-defaults.conf`` or ``--conf``); ``extra`` is applied as given,
    since the caller asked for it.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        started_with = active.sparkContext.getConf()
        for k, v in DEFAULTS.items():
            if not started_with.contains(k):
                _try_set(active, k, v)
        for k, v in (extra or {}).items():
            _try_set(active, k, v)
        return active
    cluster = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULTS.items():
        if not cluster.contains(k):
            builder = builder.config(k, v)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _try_set(spark: SparkSession, key: str, value: str) -> None:
    """Set a runtime setting; settings fixed when the context started are left as they are."""
    try:
        spark.conf.set(key, value)
    except AnalysisException:
        return


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any.

    Jobs that cut lineage or keep streaming state write below this folder, so
    that a lost executor or a restarted job finds its state on shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return d


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; in local mode one is made if none is set.

    On a cluster a machine-local folder would not survive a lost executor, so
    an unset ``spark.checkpoint.dir`` is an error there.
    """
    d = checkpoint_dir(spark)
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    d = tempfile.mkdtemp(prefix="claimlens-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def state_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A folder for job state: below ``base`` if given, else below the checkpoint folder."""
    root = base or require_checkpoint_dir(spark)
    return os.path.join(root, name) if "://" not in root else root.rstrip("/") + "/" + name
