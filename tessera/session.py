"""Session-level helpers: where jobs may write intermediate and output folders.

Jobs never invent a machine-local folder. They write under the shared folder
the cluster names in ``spark.checkpoint.dir``. Only when the session has none and
runs on one machine (a laptop or a unit test) do we create a private one and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Target bytes per shuffle or scan partition: large enough to amortise task overhead,
# small enough to sort and aggregate in an executor's memory share without spilling.
PARTITION_BYTES = 128 * 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``total_cores`` cores.

    The initial shuffle width gives every partition about 128 MiB of input (at
    least three per core); adaptive execution then coalesces small partitions,
    splits skewed join and rebalance partitions, and re-plans joins from measured
    sizes. Apply them when building the session, e.g.
    ``SparkSession.builder.config(map=cluster_conf(...))``.
    """
    partitions = max(3 * total_cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
    }
