"""Idempotent per-batch tables and running a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as partition ``batch_id`` of the table at ``path``, replacing any earlier attempt.

    The partition is replaced as one job commit, so a batch that Spark runs
    again after a failure leaves exactly one copy of its rows.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All stored batches; an empty table when nothing was stored yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], f"{schema_ddl}, batch_id bigint")
        raise


def snapshot_before(spark: SparkSession, path: str, batch_id: int, schema_ddl: str) -> DataFrame:
    """The latest snapshot stored before ``batch_id``; nothing before the first batch.

    Batches run in order and every batch stores a snapshot, so this is
    normally batch ``batch_id - 1``, read directly; otherwise the stored
    snapshots are searched for the latest earlier one.
    """
    empty = spark.createDataFrame([], schema_ddl)
    if batch_id == 0:
        return empty
    try:
        return spark.read.schema(schema_ddl).parquet(f"{path}/batch_id={batch_id - 1}")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    earlier = read_batches(spark, path, schema_ddl).where(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id")).first()[0]
    if last is None:
        return empty
    return earlier.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of the most recent batch that wrote it."""
    return (
        batches.groupBy(*keys)
        .agg(F.max_by(F.struct(*[c for c in batches.columns if c not in keys]), "batch_id").alias("_r"))
        .select(*keys, "_r.*")
    )


def rows_of_latest_batch(batches: DataFrame, group: list[str]) -> DataFrame:
    """For each group, all rows of the most recent batch that wrote the group."""
    w = Window.partitionBy(*group)
    return batches.withColumn("_last", F.max("batch_id").over(w)).where(F.col("batch_id") == F.col("_last")).drop(
        "_last"
    )


def run_until_caught_up(
    writer: DataStreamWriter, checkpoint: str, trigger_once: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint.

    With ``trigger_once`` (the default) it processes what is available, in
    rate-limited batches, and stops; otherwise it keeps running, a batch
    every ``interval`` (e.g. ``"3 seconds"``) when given, and the caller
    owns the returned query.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    elif interval is not None:
        writer = writer.trigger(processingTime=interval)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def console_writer(stream: DataFrame, rows: int = 20, mode: str = "append") -> DataStreamWriter:
    """Print the first ``rows`` rows of every micro-batch (a preview for development)."""
    return stream.writeStream.format("console").outputMode(mode).option("numRows", str(rows)).option(
        "truncate", "false"
    )
