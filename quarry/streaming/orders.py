"""Order metrics from the order topic, kept restartable without double counting.

Each micro-batch:

1. quarantines records that fail parsing, with the reason;
2. turns valid orders into metric rows ``(metric, name)`` for the total
   (``total``/``all``), each category and each province of the buyer's
   address, and stores the batch's increments under its batch id;
3. records the offset ranges the batch consumed;
4. adds the increments to the previous cumulative snapshot and stores the
   new snapshot under the batch id;
5. optionally publishes the changed cumulative values to a serving store.

Every store is keyed by batch id and replaced if the batch runs again, and
the serving store receives absolute values, so a crash at any point and a
restart from the checkpoint change no result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarry.operators.enrich import locate_with_buckets, rule_buckets
from quarry.operators.offsets import offset_ranges
from quarry.operators.orders import MONEY, ORDER_METRICS_SQL, classify_orders, metric_rows
from quarry.streaming.batches import read_batches, snapshot_before, write_batch

METRIC_SCHEMA = "metric string, name string, orders bigint, amount decimal(18,2)"


def add_increments(previous: DataFrame, increments: DataFrame) -> DataFrame:
    """The new cumulative snapshot: previous values plus this batch's increments."""
    both = previous.select("metric", "name", "orders", "amount").unionByName(
        increments.select("metric", "name", "orders", "amount")
    )
    return both.groupBy("metric", "name").agg(
        F.sum("orders").alias("orders"), F.sum("amount").cast(MONEY).alias("amount")
    )


def order_metrics_writer(
    spark: SparkSession,
    records: DataFrame,
    rules: DataFrame,
    out_dir: str,
    publish: Callable[[DataFrame, int], None] | None = None,
) -> DataStreamWriter:
    """The order-metrics stream; stores live under ``out_dir``.

    ``rules`` are the IP range rules, a fixed lookup. ``publish`` receives the
    changed cumulative rows of each batch and the batch id, e.g.
    ``quarry.sources.kvstore.publish_metrics`` or ``record_store_writes``.
    """
    buckets = rule_buckets(rules).persist()
    paths = {
        name: f"{out_dir}/{name}"
        for name in ("rejects", "increments", "offsets", "snapshots")
    }

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_orders(batch).persist()
        rejects = classified.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "value", "reason"
        )
        write_batch(rejects, paths["rejects"], batch_id)

        valid = classified.where(F.col("reason").isNull())
        increments = metric_rows(locate_with_buckets(valid.select("ip", "category", "amount"), buckets)).persist()
        write_batch(increments, paths["increments"], batch_id)

        write_batch(offset_ranges(classified), paths["offsets"], batch_id)

        previous = snapshot_before(spark, paths["snapshots"], batch_id, METRIC_SCHEMA)
        snapshot = add_increments(previous, increments)
        write_batch(snapshot, paths["snapshots"], batch_id)

        if publish is not None:
            changed = spark.read.schema(METRIC_SCHEMA).parquet(f"{paths['snapshots']}/batch_id={batch_id}").join(
                increments.select("metric", "name"), ["metric", "name"], "left_semi"
            )
            publish(changed, batch_id)
        increments.unpersist()
        classified.unpersist()

    return records.writeStream.foreachBatch(per_batch)


def final_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cumulative metrics after the most recent stored batch."""
    snapshots = read_batches(spark, f"{out_dir}/snapshots", METRIC_SCHEMA)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(last)).select("metric", "name", "orders", "amount")


# Final cumulative order metrics equal the batch metrics over the whole topic; for checking order_stream_metrics.
ORDER_STREAM_METRICS_SQL = ORDER_METRICS_SQL
