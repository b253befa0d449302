"""Ad-click reports with blacklisted users removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import attribution, clicks
from quarry.session import scratch_path
from quarry.sources.tables import load, table_path


def drop_blacklisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.drop_blacklisted(load(spark, tables_dir, "line_topic"), load(spark, tables_dir, "blacklist"))


def billable_clicks_by_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks.billable_clicks_by_ad(load(spark, tables_dir, "line_topic"), load(spark, tables_dir, "blacklist"))


def ad_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billable clicks per ad, and the orders and turnover credited to the buyer's last click."""
    billable = attribution.billable_clicks(load(spark, tables_dir, "line_topic"), load(spark, tables_dir, "blacklist"))
    orders = attribution.valid_orders(load(spark, tables_dir, "order_topic"), ["timestamp", "user_id", "amount"])
    return attribution.ad_sales(billable, orders)


def refresh_blacklist(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the next blacklist as table ``blacklist`` of ``out_dir``, where the click jobs can read it, and return it."""
    found = clicks.user_clicks(load(spark, tables_dir, "line_topic"), ["timestamp", "user_id", "ad_id"])
    renewed = clicks.refresh_blacklist(found, load(spark, tables_dir, "blacklist"))
    path = table_path(out_dir or scratch_path(spark, "blacklist"), "blacklist")
    renewed.write.parquet(path)
    return spark.read.schema(renewed.schema).parquet(path)
