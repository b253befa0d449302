"""Streaming jobs run over a replay of the archived topics.

Each job stages the archived records of its topic, once each and in offset
order, as ordered slices in a landing folder, streams them with a rate limit
of one slice per micro-batch, runs until caught up and returns what its
sink stored. Given a ``folder``, a job keeps its checkpoint and output there, and
a later call resumes an interrupted run. Streams run in a child session whose shuffle and state
partitions are sized for the staged bytes. On a live cluster the same
writers take a Kafka stream from ``quarry.sources.topics.read_topic``
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.enrich import read_ip_ranges
from quarry.operators.offsets import read_from_positions, resume_offsets
from quarry.session import scratch_path, sized_session
from quarry.sources.kvstore import record_store_writes
from quarry.sources.tables import load, table_path
from quarry.sources.text import read_line_stream
from quarry.sources.topics import read_landing, stage_replay
from quarry.streaming import clicks as s_clicks
from quarry.streaming import orders as s_orders
from quarry.streaming import word_sink
from quarry.streaming import words as s_words
from quarry.streaming.batches import latest_per_key, read_batches, rows_of_latest_batch, run_until_caught_up
from quarry.streaming.hot_terms import final_hot_terms_writer

# Records of a topic that one micro-batch takes, at most. A batch starts a dozen jobs and hands its state on,
# which takes seconds whatever its size; with this many records most of its time goes into the records.
BATCH_RECORDS = 2_000_000
# Bytes of text files that one micro-batch takes.
TEXT_BATCH_BYTES = 1 << 30


def _replay(
    spark: SparkSession, records: DataFrame, name: str, folder: str | None, copies: bool = False
) -> tuple[DataFrame, str]:
    """A stream over the records and the folder for its checkpoint and output.

    In a ``folder`` where an earlier run staged records, those that the topic
    has got since then are added, and the stream's checkpoint resumes where it
    stopped.
    """
    base = folder or scratch_path(spark, name)
    replay = stage_replay(records, f"{base}/landing", batch_records=BATCH_RECORDS, copies=copies)
    stream_spark = sized_session(spark, replay.total_bytes)
    return read_landing(stream_spark, replay.landing_dir, replay.files_per_slice), base


def _topic(spark: SparkSession, tables_dir: str, table: str, topic: str) -> DataFrame:
    return load(spark, tables_dir, table).where(F.col("topic") == topic)


def stream_batch_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Word counts of each micro-batch, with its ``batch_id``."""
    stream, base = _replay(spark, _topic(spark, tables_dir, "line_topic", "words"), "batch-counts", folder)
    run_until_caught_up(s_words.batch_counts_writer(stream, f"{base}/out"), f"{base}/checkpoint")
    return read_batches(spark, f"{base}/out", "word string, count bigint").select("batch_id", "word", "count")


def stream_running_totals(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The last snapshot of cumulative word counts."""
    stream, base = _replay(spark, _topic(spark, tables_dir, "line_topic", "words"), "running-totals", folder)
    run_until_caught_up(s_words.running_totals_writer(stream, f"{base}/out"), f"{base}/checkpoint")
    snapshots = read_batches(spark, f"{base}/out", "word string, count bigint")
    last = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(last)).select("word", "count")


def stream_running_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """One row per word occurrence with the word's running count."""
    stream, base = _replay(spark, _topic(spark, tables_dir, "line_topic", "words"), "running-counts", folder)
    run_until_caught_up(s_words.running_counts_snapshot_writer(spark, stream, f"{base}/out", f"{base}/totals"), f"{base}/checkpoint")
    return read_batches(spark, f"{base}/out", "word string, running_count bigint").select("word", "running_count")


def _sliding(spark: SparkSession, tables_dir: str, name: str, folder: str | None, hot: bool) -> str:
    stream, base = _replay(spark, _topic(spark, tables_dir, "line_topic", "words"), name, folder)
    writer = s_words.sliding_counts_writer(spark, stream, f"{base}/counts", f"{base}/hot" if hot else None)
    run_until_caught_up(writer, f"{base}/checkpoint")
    return base


def stream_sliding_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Final counts per 20-second window sliding by 5 seconds and word."""
    base = _sliding(spark, tables_dir, "sliding-counts", folder, hot=False)
    counts = read_batches(spark, f"{base}/counts", s_words.SLIDING_SCHEMA)
    # counts only grow, so the last one stored is the greatest
    return counts.groupBy("window_start", "window_end", "word").agg(F.max("count").alias("count"))


def stream_hot_terms(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Final three most frequent words of each sliding window."""
    base = _sliding(spark, tables_dir, "hot-terms", folder, hot=True)
    hot = read_batches(spark, f"{base}/hot", s_words.HOT_SCHEMA)
    return rows_of_latest_batch(hot, ["window_start"]).select(
        "window_start", "window_end", "position", "word", "count"
    )


def stream_drop_blacklisted(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Clicks passed on by the stream; the blacklist is re-read every batch."""
    stream, base = _replay(spark, _topic(spark, tables_dir, "line_topic", "ad-clicks"), "drop-blacklisted", folder)
    blacklist = table_path(tables_dir, "blacklist")
    writer = s_clicks.drop_blacklisted_writer(stream, lambda: spark.read.parquet(blacklist), f"{base}/out")
    run_until_caught_up(writer, f"{base}/checkpoint")
    kept = read_batches(spark, f"{base}/out", "partition int, offset bigint, user_id string, value string")
    return kept.select("partition", "offset", "value")


def stream_hot_terms_final(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Three most frequent words of each sliding window that all topic partitions have passed."""
    words = _topic(spark, tables_dir, "line_topic", "words")
    partitions = words.select("partition").distinct().count()
    stream, base = _replay(spark, words, "hot-terms-final", folder)
    run_until_caught_up(final_hot_terms_writer(spark, stream, f"{base}/out", f"{base}/state", partitions), f"{base}/checkpoint")
    return read_batches(spark, f"{base}/out", s_words.HOT_SCHEMA).drop("batch_id")


def billable_clicks_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Billable clicks and their users per ad and day after the whole click topic has streamed through, copies included."""
    clicks = _topic(spark, tables_dir, "line_topic", "ad-clicks")
    stream, base = _replay(spark, clicks, "billable-clicks", folder, copies=True)
    blacklist = table_path(tables_dir, "blacklist")
    writer = s_clicks.billable_clicks_writer(spark, stream, lambda: spark.read.parquet(blacklist), f"{base}/out", f"{base}/state")
    run_until_caught_up(writer, f"{base}/checkpoint")
    counts = read_batches(spark, f"{base}/out", "ad_id string, day date, clicks bigint, users bigint")
    return latest_per_key(counts, ["ad_id", "day"]).select("ad_id", "day", "clicks", "users")


def text_word_counts(
    spark: SparkSession, text_dir: str, folder: str | None = None, bytes_per_trigger: int = TEXT_BATCH_BYTES
) -> DataFrame:
    """Words of all text files that have arrived in ``text_dir``, counted as a stream of lines.

    Each micro-batch leaves its own counts in the job's folder; the result adds them up.
    """
    base = folder or scratch_path(spark, "text-word-counts")
    lines = read_line_stream(spark, text_dir, bytes_per_trigger=bytes_per_trigger).withColumnRenamed("line", "value")
    run_until_caught_up(s_words.batch_counts_writer(lines, f"{base}/out", topic=None), f"{base}/checkpoint")
    return s_words.total_of_batches(read_batches(spark, f"{base}/out", "word string, count bigint"))


def order_stream_metrics(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Cumulative order metrics after the whole order topic has streamed through."""
    rules = read_ip_ranges(load(spark, tables_dir, "ip_rules")).persist()
    stream, base = _replay(spark, load(spark, tables_dir, "order_topic"), "order-metrics", folder)
    writer = s_orders.order_metrics_writer(
        spark, stream, rules, f"{base}/out", publish=record_store_writes(f"{base}/out/store_writes")
    )
    run_until_caught_up(writer, f"{base}/checkpoint")
    return s_orders.final_metrics(spark, f"{base}/out")


def word_counts_to_table(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Resume the words topic from the stored offsets and store counts per batch with offsets."""
    positions = resume_offsets(load(spark, tables_dir, "offset_commits"))
    pending = read_from_positions(load(spark, tables_dir, "line_topic"), positions, topic="words")
    stream, base = _replay(spark, pending, "word-counts", folder)
    run_until_caught_up(word_sink.word_counts_writer(stream, f"{base}/out"), f"{base}/checkpoint")
    return word_sink.stored_word_counts(spark, f"{base}/out")
