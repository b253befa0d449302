"""A table that each micro-batch hands on to the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.streaming.batches import read_batches


class CarriedTable:
    """State of a stream as a table in ``folder``, with columns as in the DDL string ``schema``.

    Two folders take turns: a batch reads what the one before it left and
    writes to the other. So a batch that runs again finds what it found at
    first, and rows that are not handed on are gone two batches later.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{batch_id % 2}"

    def before(self, batch_id: int) -> DataFrame:
        """The table as batch ``batch_id`` finds it, empty for the first batch."""
        left = read_batches(self.spark, self._path(batch_id - 1), self.schema)
        return left.where(F.col("batch_id") == batch_id - 1).drop("batch_id")

    def after(self, batch_id: int, rows: DataFrame) -> None:
        """Leave ``rows`` for the batch after ``batch_id``."""
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(self._path(batch_id))
