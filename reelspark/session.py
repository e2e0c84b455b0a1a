"""Session-level helpers: time zone and the shared working folder.

Jobs that write intermediate or final tables put them under the folder the cluster
names in ``spark.checkpoint.dir``: it is visible to every executor and survives the
loss of any one of them. Only a local-mode session without that setting gets a fresh
temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``, or else the checkpoint folder that the application chose.
    When neither is set and Spark runs in local mode, a new temporary folder becomes the
    checkpoint folder; on a cluster that is an error, because a machine-local folder is not
    visible to the other executors.
    """
    sc = spark.sparkContext
    value = _configured_dir(spark) or sc.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelspark-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point Spark at the shared folder if needed."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a path on a mounted file system."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def recommended_conf(input_bytes: int, cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Settings for running these jobs over ``input_bytes`` of Parquet on ``cores`` cores.

    Shuffle partitions are sized so that one partition holds about ``partition_bytes`` of
    input (at least two per core); adaptive execution then merges small partitions and
    splits skewed ones at run time. Broadcasts stay at Spark's size threshold, which every
    dictionary join relies on. Streaming state (line ids kept for deduplication, open
    windows) lives in RocksDB on local disk instead of executor memory.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
