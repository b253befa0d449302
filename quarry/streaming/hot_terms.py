"""Hot terms of sliding windows, each window emitted once, when even the slowest topic partition has passed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarry.operators.running import running_max
from quarry.session import materialize
from quarry.streaming.batches import write_batch
from quarry.streaming.carried import CarriedTable
from quarry.streaming.words import in_windows, stream_words, top_per_window

# Offsets of a topic partition that one task looks through for late records.
STRETCH_OFFSETS = 10_000


def on_time(records: DataFrame, reached: DataFrame, delay: str) -> tuple[DataFrame, DataFrame]:
    """The records that are not late, and the highest time of each topic partition after them.

    A record is late if a lower offset of its partition is more than ``delay``
    ahead of it. ``reached`` has the partitions' highest times before these
    records.
    """
    known = reached.withColumn("offset", F.lit(-1).cast("bigint"))
    marked = records.withColumn("reached", F.col("timestamp")).unionByName(known, allowMissingColumns=True)
    judged = materialize(
        running_max(marked, ["topic", "partition"], ["offset"], F.expr(f"offset div {STRETCH_OFFSETS}"), "reached", "highest")
    )
    kept = judged.where(F.col("timestamp") >= F.col("highest") - F.expr(f"INTERVAL {delay}"))
    return kept.select(*records.columns), judged.groupBy("topic", "partition").agg(F.max("reached").alias("reached"))


def final_hot_terms_writer(
    spark: SparkSession,
    records: DataFrame,
    out: str,
    state: str,
    partitions: int,
    size: str = "20 seconds",
    slide: str = "5 seconds",
    delay: str = "1 hour",
    k: int = 3,
    topic: str = "words",
) -> DataStreamWriter:
    """The ``k`` most frequent words of each sliding window, written once.

    Spark's own watermark follows the newest record of all partitions, so one
    that lags would lose its records. Here the watermark is the lowest of the
    partitions' highest times less ``delay``, and stands still until each of
    the topic's ``partitions`` has sent something. Counts of open windows and
    the partitions' times are handed from batch to batch under ``state``;
    emitted windows are left out.
    """
    times = CarriedTable(spark, f"{state}/times", "topic string, partition int, reached timestamp_ntz")
    windows = CarriedTable(spark, f"{state}/windows", "window_start timestamp, window_end timestamp, word string, count bigint")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kept, reached = on_time(batch.where(F.col("topic") == topic), times.before(batch_id), delay)
        reached = materialize(reached)
        lowest = reached.agg(F.count(F.lit(1)).alias("seen"), (F.min("reached") - F.expr(f"INTERVAL {delay}")).cast("timestamp").alias("time"))
        counts = materialize(
            in_windows(stream_words(kept, topic), size, slide)
            .unionByName(windows.before(batch_id))
            .groupBy("window_start", "window_end", "word")
            .agg(F.sum("count").alias("count"))
            .join(F.broadcast(lowest))
            .withColumn("final", (F.col("seen") >= partitions) & (F.col("window_end") <= F.col("time")))
            .drop("seen", "time")
        )
        write_batch(top_per_window(counts.where("final"), k), out, batch_id)
        windows.after(batch_id, counts.where("not final").drop("final"))
        times.after(batch_id, reached)

    return records.writeStream.foreachBatch(per_batch)


# The three most frequent words of each window that every partition has passed by an hour, for checking stream_hot_terms_final.
STREAM_HOT_TERMS_FINAL_SQL = """
WITH r AS (
  SELECT DISTINCT ON ("partition", "offset") * FROM line_topic WHERE topic = 'words'
), judged AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest FROM r
), mark AS (
  SELECT min(reached) - INTERVAL 1 HOUR AS passed FROM (SELECT max("timestamp") AS reached FROM r GROUP BY "partition")
), t AS (
  SELECT "timestamp" AS ts, unnest(string_split(value, ' ')) AS word FROM judged
  WHERE value IS NOT NULL AND (highest IS NULL OR highest <= "timestamp" + INTERVAL 1 HOUR)
), w AS (
  SELECT make_timestamp((epoch_us(ts) // 5000000 - k) * 5000000) AS window_start, word
  FROM (SELECT ts, word, unnest([0, 1, 2, 3]) AS k FROM t WHERE word <> '')
), c AS (
  SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, word, count(*) AS count
  FROM w GROUP BY window_start, word
)
SELECT window_start, window_end, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS position, word, count
FROM c, mark WHERE window_end <= passed QUALIFY position <= 3
"""
