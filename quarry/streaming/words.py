"""Word-count streams: per batch, running totals, per-record running counts,
sliding-window counts and the hot terms of each window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions import tokens
from quarry.operators.words import word_count
from quarry.streaming.batches import read_batches, snapshot_before, write_batch


def stream_words(records: DataFrame, topic: str | None = "words") -> DataFrame:
    """Token occurrences of a record stream, with the record time as ``ts``."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.select(
        F.col("timestamp").cast("timestamp").alias("ts"), F.explode(tokens("value")).alias("word")
    )


def batch_counts_writer(records: DataFrame, out: str, topic: str | None = "words") -> DataStreamWriter:
    """Word counts within each micro-batch; nothing carries over between batches.

    A streaming aggregation would be cumulative, so each batch is counted on
    its own inside ``foreachBatch``.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(word_count(batch), out, batch_id)

    return records.writeStream.foreachBatch(per_batch)


def total_of_batches(batches: DataFrame) -> DataFrame:
    """Counts over the whole stream from the counts of its batches."""
    return batches.groupBy("word").agg(F.sum("count").alias("count"))


def running_totals_writer(records: DataFrame, out: str, topic: str | None = "words") -> DataStreamWriter:
    """Cumulative counts; after each batch with data, the full snapshot is appended under its batch id.

    The counts live in Spark's state store, recovered from the checkpoint
    on restart.
    """
    totals = stream_words(records, topic).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def per_batch(snapshot: DataFrame, batch_id: int) -> None:
        write_batch(snapshot, out, batch_id)

    return totals.writeStream.outputMode("complete").foreachBatch(per_batch)


def _running_counts(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (word,) = key
    total = state.get[0] if state.exists else 0
    for chunk in chunks:
        n = len(chunk)
        if n:
            yield pd.DataFrame({"word": word, "running_count": np.arange(total + 1, total + n + 1, dtype="int64")})
            total += n
    state.update((int(total),))


def running_counts_writer(records: DataFrame, out: str, topic: str | None = "words") -> DataStreamWriter:
    """One output row per word occurrence: the word and its count so far, itself included.

    Each word's count is kept in the state store; the occurrences of one word
    in a batch arrive in Arrow chunks, so a very frequent word is streamed,
    never held whole in memory.
    """
    occurrences = stream_words(records, topic).select("word")
    running = occurrences.groupBy("word").applyInPandasWithState(
        _running_counts,
        outputStructType="word string, running_count long",
        stateStructType="count long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return running.writeStream.outputMode("append").foreachBatch(per_batch)


TOTALS_SCHEMA = "word string, total bigint"


def running_counts_snapshot_writer(
    spark: SparkSession,
    records: DataFrame,
    out: str,
    totals_dir: str,
    topic: str | None = "words",
    chunk: int = 1 << 20,
) -> DataStreamWriter:
    """The per-record running counts without Python: state kept as per-batch snapshot tables.

    Each batch counts its words (partial aggregation, so a frequent word
    costs one row per task), adds them to the previous batch's totals and
    stores the new totals under its batch id. Its output rows are the
    ranges ``previous + 1 .. previous + n`` per word, generated in chunks
    of ``chunk`` numbers that are spread over tasks, so a word holding a
    third of a batch is not expanded by one task. The snapshot rewrites
    every known word each batch; the state-store version
    (``running_counts_writer``) touches only the words of the batch.
    """
    words = stream_words(records, topic).select("word")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        previous = snapshot_before(spark, totals_dir, batch_id, TOTALS_SCHEMA)
        joined = counts.join(previous, "word", "left").select(
            "word", "n", F.coalesce("total", F.lit(0)).alias("before")
        )
        pieces = joined.select(
            "word", "n", "before",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(n - 1) div {int(chunk)}"))).alias("piece"),
        )
        # a fixed number of tasks: these few rows, which grow a millionfold below, would be merged into one task
        tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = pieces.repartition(tasks, "word", "piece").select(
            "word",
            F.explode(
                F.sequence(
                    F.col("before") + F.col("piece") * F.lit(chunk) + 1,
                    F.least(F.col("before") + F.col("n"), F.col("before") + (F.col("piece") + 1) * F.lit(chunk)),
                )
            ).alias("running_count"),
        )
        write_batch(rows, out, batch_id)
        totals = (
            previous.unionByName(counts.select("word", F.col("n").alias("total")))
            .groupBy("word")
            .agg(F.sum("total").alias("total"))
        )
        write_batch(totals, totals_dir, batch_id)

    return words.writeStream.foreachBatch(per_batch)


SLIDING_SCHEMA = "window_start timestamp, window_end timestamp, word string, count bigint"
HOT_SCHEMA = "window_start timestamp, window_end timestamp, position int, word string, count bigint"


def in_windows(words: DataFrame, size: str, slide: str) -> DataFrame:
    """Each word once per sliding window it lies in, with a ``count`` of 1, to be added up with earlier counts."""
    return words.select(F.window("ts", size, slide).alias("w"), "word").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", F.lit(1).cast("bigint").alias("count")
    )


def sliding_counts(words_stream: DataFrame, size: str, slide: str, watermark: str | None) -> DataFrame:
    if watermark is not None:
        words_stream = words_stream.withWatermark("ts", watermark)
    return (
        words_stream.groupBy(F.window("ts", size, slide).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
        )
    )


def top_per_window(counts: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("window_start", "window_end", F.col("position").cast("int"), "word", "count")
    )


def sliding_counts_writer(
    spark: SparkSession,
    records: DataFrame,
    counts_out: str,
    hot_out: str | None = None,
    size: str = "20 seconds",
    slide: str = "5 seconds",
    k: int = 3,
    watermark: str | None = None,
    topic: str | None = "words",
) -> DataStreamWriter:
    """Counts per (sliding window, word) and, optionally, each window's ``k`` hot terms.

    Without a watermark every record counts however late it arrives: each
    batch stores the new counts of the words it has, its own added to those
    stored before, so a count's last value is its greatest. A window's hot
    terms after a batch are among its previous hot terms and the words that
    changed in it, since counts only grow; so only those are ranked. With a
    watermark, windows are emitted once, when final.
    """

    def emit_final(counts: DataFrame, batch_id: int) -> None:
        counts = counts.persist()
        write_batch(counts, counts_out, batch_id)
        if hot_out is not None:
            write_batch(top_per_window(counts, k), hot_out, batch_id)
        counts.unpersist()

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        hours = _hours_touched(batch, size).persist()
        earlier = _in_hours(read_batches(spark, counts_out, SLIDING_SCHEMA).where(F.col("batch_id") < batch_id), hours)
        both = in_windows(stream_words(batch, topic), size, slide).withColumn("before", F.lit(0).cast("bigint")).unionByName(
            earlier.select("window_start", "window_end", "word", F.lit(0).cast("bigint").alias("count"), F.col("count").alias("before"))
        )
        changed = (
            both.groupBy("window_start", "window_end", "word")
            .agg(F.sum("count").alias("added"), F.max("before").alias("before"))
            .where("added > 0")
            .select("window_start", "window_end", "word", (F.col("added") + F.col("before")).alias("count"))
        )
        write_batch(changed, counts_out, batch_id)
        if hot_out is not None:
            changed = read_batches(spark, counts_out, SLIDING_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")
            earlier_hot = _in_hours(read_batches(spark, hot_out, HOT_SCHEMA).where(F.col("batch_id") < batch_id), hours)
            # an older count of an earlier hot term is too low to matter
            last_hot = earlier_hot.join(changed.select("window_start").distinct(), "window_start", "left_semi")
            candidates = (
                changed.unionByName(last_hot.select(*changed.columns))
                .groupBy("window_start", "window_end", "word")
                .agg(F.max("count").alias("count"))
            )
            write_batch(top_per_window(candidates, k), hot_out, batch_id)
        hours.unpersist()

    if watermark is None:
        return records.writeStream.foreachBatch(add_batch)
    return sliding_counts(stream_words(records, topic), size, slide, watermark).writeStream.outputMode("append").foreachBatch(emit_final)


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def _hours_touched(records: DataFrame, size: str) -> DataFrame:
    """The hours, counted from 1970, in which windows with any of the ``records`` can start."""
    time = F.col("timestamp").cast("timestamp")
    hours = F.sequence(_hour(time - F.expr(f"INTERVAL {size}")), _hour(time))
    return records.select(hours.alias("hours")).distinct().select(F.explode("hours").alias("hour")).distinct()


def _in_hours(stored: DataFrame, hours: DataFrame) -> DataFrame:
    """Stored rows of windows that start in one of the ``hours``.

    The range of the hours lets Parquet statistics skip the files of batches
    that hold only other windows.
    """
    first, last = hours.agg(F.min("hour"), F.max("hour") + 1).first()
    between = [F.timestamp_seconds(F.lit(h) * 3600) for h in (first, last)]
    near = stored.where(F.col("window_start").between(*between))
    return near.join(F.broadcast(hours), _hour(F.col("window_start")) == F.col("hour"), "left_semi")


_WORDS = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_topic WHERE topic = 'words'
), t AS (
  SELECT "timestamp" AS ts, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word
  FROM r WHERE value IS NOT NULL
), wc AS (SELECT word, count(*) AS count FROM t GROUP BY word)
, sw AS (
  SELECT make_timestamp((epoch_us(ts) // 5000000 - k) * 5000000) AS window_start, word
  FROM (SELECT ts, word, unnest([0, 1, 2, 3]) AS k FROM t)
), sc AS (
  SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, word, count(*) AS count
  FROM sw GROUP BY window_start, word
)
"""

# Final cumulative counts, for checking stream_running_totals.
STREAM_RUNNING_TOTALS_SQL = _WORDS + "SELECT word, count FROM wc"
# Every (word, 1..count) pair, for checking stream_running_counts.
STREAM_RUNNING_COUNTS_SQL = _WORDS + "SELECT word, unnest(range(1, count + 1)) AS running_count FROM wc"
# Counts per 20 s window sliding by 5 s, for checking stream_sliding_counts.
STREAM_SLIDING_COUNTS_SQL = _WORDS + "SELECT * FROM sc"
# Three most frequent words per window, for checking stream_hot_terms.
STREAM_HOT_TERMS_SQL = _WORDS + """
SELECT window_start, window_end, position, word, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS position
  FROM sc) WHERE position <= 3
"""
