"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    app: str = "quarry", cores: str = "*", shuffle_partitions: int = 8, driver_memory: str = "4g"
) -> SparkSession:
    """A local session for development and tests: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a machine-local folder would not survive the loss of an executor,
    so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


# Target size of one shuffle or scan partition: fits comfortably in an executor core's memory.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Spark settings for a job reading ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions are sized so each holds about ``partition_bytes``
    (and at least two per core); adaptive execution then merges small ones
    and splits skewed ones at run time. Streams keep state in RocksDB so
    large keyed state spills to local disk instead of the heap.
    """
    shuffle_partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def configure_for_scale(spark: SparkSession, input_bytes: int, total_cores: int | None = None) -> dict[str, str]:
    """Apply ``scale_settings`` to a running session (SQL settings only) and return them.

    Streaming state settings take effect for checkpoints created afterwards.
    """
    cores = total_cores or spark.sparkContext.defaultParallelism
    settings = scale_settings(input_bytes, cores)
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings


def sized_session(spark: SparkSession, input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> SparkSession:
    """A child session with the parent's settings and shuffle partitions sized for ``input_bytes``.

    Streaming state is split into as many partitions as the shuffle when its
    checkpoint is created, so a stream started from this session keeps
    partitions of about ``partition_bytes`` (at least one per core) for its
    whole life, whatever the parent session uses for batch jobs.
    """
    child = spark.newSession()
    for k, v in spark.conf.getAll.items():
        if k.startswith("spark.sql.") and child.conf.isModifiable(k):
            child.conf.set(k, v)
    parts = max(spark.sparkContext.defaultParallelism, -(-input_bytes // partition_bytes))
    child.conf.set("spark.sql.shuffle.partitions", str(parts))
    return child


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    For an intermediate result that several branches of a plan read (Spark
    cannot always reuse the branches' shuffles), and to cut a long lineage
    so a lost executor does not recompute it from the raw input.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
