"""Publishing metrics to a key-value serving store (counters, hashes, sorted sets).

Metrics become a table of store writes ``(command, key, field, value)``,
then each partition sends its writes through a client made on the executor.
Values are absolute (the cumulative figure, not an increment), so sending a
batch again after a failure leaves the store unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def metric_commands(metrics: DataFrame, prefix: str = "orders") -> DataFrame:
    """Order metrics ``(metric, name, orders, amount)`` as serving-store writes.

    The total becomes two plain values, categories a hash of order counts and
    a sorted set scored by turnover, provinces two hashes. Each metric row
    expands into its two writes in one pass.
    """
    orders_txt = F.col("orders").cast("string")
    amount_txt = F.col("amount").cast("string")
    none = F.lit(None).cast("string")

    def write(command: str, key: str, field, value):
        return F.struct(
            F.lit(command).alias("command"), F.lit(f"{prefix}:{key}").alias("key"),
            field.alias("field"), value.alias("value"),
        )

    writes = (
        F.when(F.col("metric") == "total", F.array(
            write("set", "total_orders", none, orders_txt), write("set", "total_volume", none, amount_txt)))
        .when(F.col("metric") == "category", F.array(
            write("hset", "category_orders", F.col("name"), orders_txt),
            write("zadd", "category_volume", F.col("name"), amount_txt)))
        .when(F.col("metric") == "province", F.array(
            write("hset", "province_orders", F.col("name"), orders_txt),
            write("hset", "province_volume", F.col("name"), amount_txt)))
    )
    return metrics.select(F.inline(writes))


def send_commands(rows: Iterable[Row], client: Any, flush_every: int = 500) -> int:
    """Send store writes through ``client`` (a Redis-style client), pipelined when it can be.

    Returns the number of writes sent.
    """
    pipe = client.pipeline(transaction=False) if hasattr(client, "pipeline") else client
    sent = 0
    for r in rows:
        if r.command == "set":
            pipe.set(r.key, r.value)
        elif r.command == "hset":
            pipe.hset(r.key, r.field, r.value)
        elif r.command == "zadd":
            pipe.zadd(r.key, {r.field: float(r.value) if r.value is not None else 0.0})
        else:
            raise ValueError(f"unknown store command {r.command!r}")
        sent += 1
        if pipe is not client and sent % flush_every == 0:
            pipe.execute()
    if pipe is not client:
        pipe.execute()
    return sent


def publish_commands(commands: DataFrame, client_factory: Callable[[], Any], flush_every: int = 500) -> None:
    """Send every write, one client per partition, made on the executor by ``client_factory``."""

    def send_partition(rows: Iterable[Row]) -> None:
        send_commands(rows, client_factory(), flush_every)

    commands.foreachPartition(send_partition)


def publish_metrics(client_factory: Callable[[], Any], prefix: str = "orders") -> Callable[[DataFrame, int], None]:
    """A ``publish`` callback for the order-metrics stream that sends to a live store."""

    def publish(changed: DataFrame, batch_id: int) -> None:
        publish_commands(metric_commands(changed, prefix), client_factory)

    return publish


def record_store_writes(path: str, prefix: str = "orders") -> Callable[[DataFrame, int], None]:
    """A ``publish`` callback that keeps each batch's store writes as partition ``batch_id`` at ``path``.

    Useful as an audit of what was sent, or where no store is reachable;
    a re-run batch replaces its own writes.
    """
    from quarry.streaming.batches import write_batch

    def publish(changed: DataFrame, batch_id: int) -> None:
        write_batch(metric_commands(changed, prefix), path, batch_id)

    return publish
