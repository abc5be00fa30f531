"""Session construction and shared working folders.

Jobs that cut lineage, keep streaming progress or write intermediate tables need a folder
that every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a private
folder of its own (as tests do); on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every quarry session wants: adaptive execution (runtime coalescing and skew
# splitting), UTC time, Arrow transfer for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, partition_bytes: str = "256m") -> dict:
    """Settings for a large cluster with ``total_cores`` executor cores.

    Shuffles start with three partitions per core and adaptive execution coalesces them to
    about ``partition_bytes`` each, so one setting serves small and very large stages; scans
    split files into pieces of the same size; a shuffle partition five times the median and
    over 512 MB is split by the skew-join rule.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    }


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with quarry's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``.  A local-mode session without it gets a
    fresh private folder; any other session without it is an error, because a
    machine-local folder is not reachable from other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/quarry-{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """File-system path of a ``file:`` URI (other schemes are returned unchanged)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
