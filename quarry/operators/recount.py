"""Counting stored stream batches again from the topic, by the offset ranges kept with their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.offsets import OFFSET_RANGES
from quarry.operators.words import word_count
from quarry.sources.topics import distinct_records

# Offsets of one join key: a busy topic partition is as many keys as it has stretches of this length.
STRETCH_OFFSETS = 1 << 16


def merge_ranges(ranges: DataFrame, keys: list[str], start: str, until: str) -> DataFrame:
    """Ranges per ``keys`` with those that overlap or touch made one; ``until`` is exclusive, empty ranges go."""
    order = Window.partitionBy(*keys).orderBy(start, until)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col(start) > F.max(until).over(before), F.lit(True))
    groups = ranges.where(F.col(start) < F.col(until)).withColumn("_apart", apart.cast("int"))
    groups = groups.withColumn("_group", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return groups.groupBy(*keys, "_group").agg(F.min(start).alias(start), F.max(until).alias(until)).drop("_group")


def stored_batches(results: DataFrame) -> DataFrame:
    """``batch_id``, topic, partition and the merged offset ranges of each stored batch.

    Rows with the same text of ranges are one batch, named by their lowest id.
    Text that is no JSON array of ranges has none.
    """
    batches = results.groupBy("offsets").agg(F.min("id").alias("batch_id"))
    arrays = batches.where(F.ltrim("offsets").startswith("["))
    ranges = arrays.select("batch_id", F.inline(F.from_json("offsets", OFFSET_RANGES)))
    return merge_ranges(ranges, ["batch_id", "topic", "partition"], "fromOffset", "untilOffset")


def rebuild_committed_counts(results: DataFrame, records: DataFrame, stretch: int = STRETCH_OFFSETS) -> DataFrame:
    """Word counts per stored batch, from the records in its offset ranges.

    Ranges are cut to the offsets that the topic holds and then into stretches,
    on which they are joined with the records; a record in the ranges of
    several batches counts for each.
    """
    held = records.groupBy("topic", "partition").agg(F.min("offset").alias("_first"), F.max("offset").alias("_last"))
    ranges = (
        stored_batches(results)
        .join(held, ["topic", "partition"])
        .withColumn("fromOffset", F.greatest("fromOffset", "_first"))
        .withColumn("untilOffset", F.least("untilOffset", F.col("_last") + 1))
        .where("fromOffset < untilOffset")
        .withColumn("_stretch", F.explode(F.sequence(F.expr(f"fromOffset div {stretch}"), F.expr(f"(untilOffset - 1) div {stretch}"))))
        .select("batch_id", "topic", "partition", "_stretch", "fromOffset", "untilOffset")
    )
    lines = distinct_records(records.where("value is not null").select("topic", "partition", "offset", "value"))
    covered = lines.withColumn("_stretch", F.expr(f"offset div {stretch}")).join(ranges, ["topic", "partition", "_stretch"])
    return word_count(covered.where("offset >= fromOffset and offset < untilOffset"), keys=["batch_id"])


# Words per stored batch over the records its ranges cover, for checking rebuild_committed_counts.
REBUILD_COMMITTED_COUNTS_SQL = """
WITH batches AS (SELECT offsets, min(id) AS batch_id FROM offset_commits GROUP BY offsets)
, ranges AS (
  SELECT batch_id, unnest(from_json(offsets, '[{"partition":"INTEGER","fromOffset":"BIGINT","untilOffset":"BIGINT","topic":"VARCHAR"}]'), recursive := true)
  FROM batches
), covered AS (
  SELECT DISTINCT r.batch_id, l.topic, l."partition", l."offset", l.value
  FROM ranges r JOIN line_topic l ON r.topic = l.topic AND r."partition" = l."partition" AND l."offset" >= r.fromOffset AND l."offset" < r.untilOffset
)
SELECT batch_id, word, count(*) AS count
FROM (SELECT batch_id, unnest(string_split(value, ' ')) AS word FROM covered) WHERE word <> '' GROUP BY batch_id, word
"""
