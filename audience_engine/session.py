"""Session settings and the shared working folder.

Jobs that cut lineage or store tables need a folder every executor can reach.
A cluster names it in ``spark.checkpoint.dir``; we read that setting and only
create a folder of our own when it is unset (a local session, a test).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew
# splitting, and Arrow batches for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                   total_cores: int | None = None, shuffle_fraction: float = 0.1,
                   max_shuffle_partitions: int = 20_000) -> dict[str, str]:
    """Settings sized to the data.

    Scans split files into ``partition_bytes`` pieces (100 TB gives about
    400,000 scan tasks).  Shuffles carry only projected columns after partial
    aggregation, about ``shuffle_fraction`` of the input, so their partition
    count is sized to that volume, at least two per core and at most
    ``max_shuffle_partitions``: every shuffle block is a map task times a
    reduce partition, and too many reducers flood the shuffle service with
    tiny fetches.  Adaptive execution merges partitions where a stage turns
    out smaller and splits skewed ones.
    """
    shuffle_bytes = int(input_bytes * shuffle_fraction)
    partitions = max(1, -(-shuffle_bytes // partition_bytes))
    if total_cores:
        partitions = max(partitions, 2 * total_cores)
    partitions = min(partitions, max_shuffle_partitions)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def build_session(master: str | None = None, app_name: str = "audience_engine",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, creating a local one only when unset."""
    jsc = spark.sparkContext._jsc
    current = jsc.getCheckpointDir()
    if current.isPresent():
        return str(current.get())
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="audience-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return str(jsc.getCheckpointDir().get())


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "audience_engine", f"{name}-{uuid.uuid4().hex[:12]}")
