"""Stream positions: offset ranges consumed, stored positions and resuming from them.

Positions are per (topic, partition); an ``until`` offset is exclusive, so it
is the next offset to read. Topic names are kept whole, hyphens included.
A results table stores, on each result row, the JSON array of ranges of the
batch that produced it: ``[{"partition", "fromOffset", "untilOffset", "topic"}]``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.topics import distinct_records

OFFSET_RANGE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("fromOffset", T.LongType()),
        T.StructField("untilOffset", T.LongType()),
        T.StructField("topic", T.StringType()),
    ]
)
OFFSET_RANGES = T.ArrayType(OFFSET_RANGE)


def offset_ranges(records: DataFrame) -> DataFrame:
    """First offset, exclusive end and record count per (topic, partition).

    Copies of a record share its offset, so the count is of distinct offsets;
    Spark spreads that count over (topic, partition, offset) before
    combining, so a busy partition is not one task's work.
    """
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("records"),
    )


def offset_ranges_json() -> F.Column:
    """Aggregate expression over offset ranges: the batch's ranges as the stored JSON array."""
    return F.to_json(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("partition"),
                    F.col("from_offset").alias("fromOffset"),
                    F.col("until_offset").alias("untilOffset"),
                    F.col("topic"),
                )
            )
        )
    )


def stored_ranges(results: DataFrame, column: str = "offsets") -> DataFrame:
    """Every stored range of every distinct batch array, one row per element."""
    arrays = results.select(column).distinct()
    return arrays.select(F.inline(F.from_json(column, OFFSET_RANGES)))


def resume_offsets(results: DataFrame, column: str = "offsets") -> DataFrame:
    """Next offset per (topic, partition): the highest stored end over all batches.

    All rows count, since a batch in which a partition was idle does not list
    that partition.
    """
    return stored_ranges(results, column).groupBy("topic", "partition").agg(
        F.max("untilOffset").alias("next_offset")
    )


def latest_row(results: DataFrame, id_column: str = "id") -> DataFrame:
    """The single row with the highest id, all columns unchanged."""
    cols = results.columns
    return results.agg(F.max_by(F.struct(*cols), id_column).alias("_r")).select("_r.*").where(
        F.col(id_column).isNotNull()
    )


def resume_from_latest_row(results: DataFrame, column: str = "offsets", id_column: str = "id") -> DataFrame:
    """Positions as stored on the most recent result row only."""
    return (
        latest_row(results.select(id_column, column), id_column)
        .select(F.inline(F.from_json(column, OFFSET_RANGES)))
        .select("topic", "partition", F.col("untilOffset").alias("next_offset"))
    )


def read_from_positions(records: DataFrame, positions: DataFrame, topic: str | None = None) -> DataFrame:
    """Records at or after their partition's next offset; unknown partitions from the start.

    Positions have one row per topic partition; adaptive execution
    broadcasts them once it has measured them.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    pos = positions.select("topic", "partition", "next_offset")
    # Copies are removed only among the records that are left.
    return distinct_records(
        records.join(pos, ["topic", "partition"], "left")
        .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
        .select("topic", "partition", "offset", "timestamp", "key", "value")
    )


def starting_offsets_json(positions: list[tuple[str, int, int]]) -> str:
    """Kafka's ``startingOffsets`` JSON for (topic, partition, next_offset) triples."""
    out: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out)


# Offset ranges of the whole order topic, for checking offset_ranges.
OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS records
FROM order_topic GROUP BY topic, "partition"
"""

_STORED = """
WITH s AS (
  SELECT id, unnest(from_json(offsets, '[{"partition":"INTEGER","fromOffset":"BIGINT","untilOffset":"BIGINT","topic":"VARCHAR"}]'), recursive := true)
  FROM offset_commits
)
"""
# Next offset per partition over all stored rows, for checking resume_offsets.
RESUME_OFFSETS_SQL = _STORED + """
SELECT topic, "partition", max(untilOffset) AS next_offset FROM s GROUP BY topic, "partition"
"""
# Positions on the latest stored row, for checking resume_from_latest_row.
RESUME_FROM_LATEST_ROW_SQL = _STORED + """
SELECT topic, "partition", untilOffset AS next_offset FROM s WHERE id = (SELECT max(id) FROM offset_commits)
"""
# The most recent stored row, for checking latest_commit.
LATEST_COMMIT_SQL = "SELECT * FROM offset_commits WHERE id = (SELECT max(id) FROM offset_commits)"
# Words records from the stored positions on, for checking read_topic_from.
READ_TOPIC_FROM_SQL = _STORED + """
, pos AS (SELECT topic, "partition", max(untilOffset) AS next_offset FROM s GROUP BY topic, "partition")
, r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_topic WHERE topic = 'words')
SELECT r.topic, r."partition", r."offset", r."timestamp", r.value
FROM r LEFT JOIN pos ON r.topic = pos.topic AND r."partition" = pos."partition"
WHERE pos.next_offset IS NULL OR r."offset" >= pos.next_offset
"""
