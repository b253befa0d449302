"""Word counts stored per batch together with the offsets that produced them.

Each stored row is ``(word, count, offsets, time)``: a batch's word counts,
the JSON array of the offset ranges the batch consumed and the write time.
A batch's rows are stored in one commit and replaced if the batch runs
again, so no batch is stored twice, also after a task retry or a restart.
Empty batches store nothing. A stopped job resumes from the stored offsets
(see ``quarry.operators.offsets.resume_offsets``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarry.operators.offsets import offset_ranges, offset_ranges_json
from quarry.operators.words import word_count
from quarry.streaming.batches import read_batches, write_batch


def batch_rows(batch: DataFrame) -> DataFrame:
    """The rows to store for one batch of records.

    The batch's offset JSON has one element per topic partition, so it is
    small by construction; it is computed once and added as a literal.
    """
    ranges_json = offset_ranges(batch).agg(offset_ranges_json().alias("offsets")).first()["offsets"]
    return word_count(batch).select(
        "word", "count", F.lit(ranges_json).alias("offsets"), F.current_timestamp().alias("time")
    )


def word_counts_writer(
    records: DataFrame, out: str, on_stored: Callable[[int], None] | None = None
) -> DataStreamWriter:
    """Store each non-empty batch's counts with its offset JSON and write time.

    ``on_stored(batch_id)`` runs after a batch is stored, e.g. to report
    progress.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write_batch(batch_rows(batch), out, batch_id)
                if on_stored is not None:
                    on_stored(batch_id)
        finally:
            batch.unpersist()

    return records.writeStream.foreachBatch(per_batch)


def stored_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts summed over all stored batches."""
    stored = read_batches(spark, out, "word string, count bigint, offsets string, time timestamp")
    return stored.groupBy("word").agg(F.sum("count").alias("count"))


def clear_staged(
    spark: SparkSession, url: str, stage: str, query_name: str, batch_id: int, properties: dict[str, str]
) -> None:
    """Drop rows that an earlier attempt of the batch staged and never promoted; their write time differs."""
    java_props = spark.sparkContext._jvm.java.util.Properties()
    for k, v in properties.items():
        java_props.setProperty(k, v)
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        clear = conn.prepareStatement(f"DELETE FROM {stage} WHERE query_name = ? AND batch_id = ?")
        clear.setString(1, query_name)
        clear.setLong(2, int(batch_id))
        clear.executeUpdate()
    finally:
        conn.close()


def write_batch_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    batch_id: int,
    url: str,
    table: str,
    query_name: str,
    properties: dict[str, str] | None = None,
) -> bool:
    """Store one batch's rows in a database table exactly once.

    Executors append the rows, tagged with the batch, to ``<table>_stage``
    (a retried task may stage a row twice). Then one transaction on the
    Spark driver checks ``<table>_batches`` for ``(query_name, batch_id)``;
    when absent it copies the batch's distinct staged rows into ``table``
    and records the key. Returns False when the batch was already stored.
    The tables must exist; ``query_name`` must change whenever the
    checkpoint does, since batch ids restart at 0.
    """
    props = dict(properties or {})
    stage = f"{table}_stage"
    tagged = rows.withColumn("query_name", F.lit(query_name)).withColumn("batch_id", F.lit(int(batch_id)))
    clear_staged(spark, url, stage, query_name, batch_id, props)
    tagged.write.jdbc(url, stage, mode="append", properties=props)
    cols = ", ".join(rows.columns)
    jvm = spark.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for k, v in props.items():
        java_props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        conn.setAutoCommit(False)
        check = conn.prepareStatement(f"SELECT 1 FROM {table}_batches WHERE query_name = ? AND batch_id = ?")
        check.setString(1, query_name)
        check.setLong(2, int(batch_id))
        if check.executeQuery().next():
            conn.rollback()
            return False
        copy = conn.prepareStatement(
            f"INSERT INTO {table} ({cols}) SELECT DISTINCT {cols} FROM {stage} WHERE query_name = ? AND batch_id = ?"
        )
        copy.setString(1, query_name)
        copy.setLong(2, int(batch_id))
        copy.executeUpdate()
        mark = conn.prepareStatement(f"INSERT INTO {table}_batches (query_name, batch_id) VALUES (?, ?)")
        mark.setString(1, query_name)
        mark.setLong(2, int(batch_id))
        mark.executeUpdate()
        clear = conn.prepareStatement(f"DELETE FROM {stage} WHERE query_name = ? AND batch_id = ?")
        clear.setString(1, query_name)
        clear.setLong(2, int(batch_id))
        clear.executeUpdate()
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _resumed_counts_sql() -> str:
    from quarry.operators.offsets import READ_TOPIC_FROM_SQL

    return (
        "WITH resumed AS (" + READ_TOPIC_FROM_SQL + """)
SELECT word, count(*) AS count
FROM (SELECT unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM resumed WHERE value IS NOT NULL)
GROUP BY word
"""
    )


# Word counts of the records after the stored positions, for checking word_counts_to_table.
WORD_COUNTS_TO_TABLE_SQL = _resumed_counts_sql()
