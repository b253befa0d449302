"""Order-log metrics over the archived order topic and the IP range rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import enrich, orders
from quarry.session import scratch_path
from quarry.sources import kvstore
from quarry.sources.tables import load

ORDER_TOPIC = "order-log"


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.parse_order_log(load(spark, tables_dir, "order_topic"))


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.read_ip_ranges(load(spark, tables_dir, "ip_rules"))


def parse_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders(spark, tables_dir).select(
        "partition", "offset", F.col("timestamp").cast("timestamp").alias("timestamp"),
        "user_id", "ip", "category", "product", "amount",
    )


def order_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_log_rejects(load(spark, tables_dir, "order_topic")).select(
        "partition", "offset", "value", "reason"
    )


def total_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.total_volume(_orders(spark, tables_dir))


def orders_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.orders_by_category(_orders(spark, tables_dir))


def volume_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.volume_by_category(_orders(spark, tables_dir))


def read_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rules after the overlap check; see ``ignored_rules`` for the rest."""
    return _rules(spark, tables_dir)


def ignored_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.ignored_rule_lines(load(spark, tables_dir, "ip_rules"))


def locate_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = enrich.locate_ip(_orders(spark, tables_dir), _rules(spark, tables_dir))
    return located.select("partition", "offset", "ip", "ip_num", "province")


def orders_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = enrich.locate_ip(
        _orders(spark, tables_dir).select("ip", "amount"), _rules(spark, tables_dir)
    )
    return orders.orders_by_province(located)


def publish_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders as keyed records, written to a table in topic form and read back.

    ``quarry.sources.sinks.publish_records`` sends the same rows to Kafka.
    """
    records = orders.order_records_to_publish(_orders(spark, tables_dir))
    target = scratch_path(spark, "order-records")
    records.write.parquet(target)
    return spark.read.schema(records.schema).parquet(target)


def order_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and turnover in total, per category and per province, over the whole topic."""
    located = enrich.locate_ip(_orders(spark, tables_dir).select("ip", "category", "amount"), _rules(spark, tables_dir))
    return orders.metric_rows(located)


def write_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving-store writes for the order metrics (see ``quarry.sources.kvstore``)."""
    return kvstore.metric_commands(order_metrics(spark, tables_dir))
