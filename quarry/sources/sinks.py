"""Writing records to a topic and reading or writing database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_records(records: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Send ``key`` (binary or string) and ``value`` columns to a Kafka topic.

    The key is whatever column the caller chose (for orders, the buyer id),
    so no global numbering or sort is needed.
    """
    writer = records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.option("topic", topic).save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A database table, or a parenthesised query with an alias, read in parallel.

    With ``partition_column`` and bounds, ``num_partitions`` tasks each read
    one range of that numeric column. Filters applied to the result are
    pushed into the database's WHERE clause, so parameters belong there
    rather than in string-built SQL.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append rows to a database table; each partition commits its own inserts.

    For exactly-once stream output use
    ``quarry.streaming.word_sink.write_batch_jdbc`` instead.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)
