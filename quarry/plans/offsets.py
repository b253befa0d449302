"""Stream positions: audits of consumed offsets and resuming from stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import offsets, recount
from quarry.session import scratch_path
from quarry.sources.tables import load
from quarry.sources.topics import distinct_records


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of the whole order topic read as one batch."""
    return offsets.offset_ranges(load(spark, tables_dir, "order_topic"))


def resume_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.resume_offsets(load(spark, tables_dir, "offset_commits"))


def resume_from_latest_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.resume_from_latest_row(load(spark, tables_dir, "offset_commits"))


def latest_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    row = offsets.latest_row(load(spark, tables_dir, "offset_commits"))
    return row.select("id", "word", "count", "offsets", F.col("time").cast("timestamp").alias("time"))


def read_topic_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words records at or after the stored positions."""
    positions = offsets.resume_offsets(load(spark, tables_dir, "offset_commits"))
    recs = offsets.read_from_positions(load(spark, tables_dir, "line_topic"), positions, topic="words")
    return recs.select(
        "topic", "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"), "value"
    )


def distinct_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(load(spark, tables_dir, "order_topic"))


def rebuild_committed_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts of every stored batch, counted again from the topic, written as a table and read back."""
    counts = recount.rebuild_committed_counts(load(spark, tables_dir, "offset_commits"), load(spark, tables_dir, "line_topic"))
    out_dir = out_dir or scratch_path(spark, "committed-counts")
    counts.write.parquet(out_dir)
    return spark.read.schema(counts.schema).parquet(out_dir)
