"""Reports about users over the search log and the click and order topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import attribution, clicks, orders, search, users, visits
from quarry.sources.tables import load


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many first-time buyers of each week order again in later weeks."""
    return users.buyer_retention(orders.classify_orders(load(spark, tables_dir, "order_topic")).where("reason is null"))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per user across searches, ad clicks and orders."""
    return users.user_activity(*[load(spark, tables_dir, t) for t in ("search_log", "line_topic", "order_topic")])


def _valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.valid_orders(load(spark, tables_dir, "order_topic"), ["timestamp", "user_id", "amount"])


def buyer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers scored from 1 to 5 by how recently, how often and for how much they order."""
    return users.buyer_segments(_valid_orders(spark, tables_dir))


def keyword_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which search terms lead to orders within a week."""
    return users.keyword_sales(search.accepted_searches(load(spark, tables_dir, "search_log")), _valid_orders(spark, tables_dir))


def shopping_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's clicks and orders, split into visits at pauses of more than half an hour."""
    clicked = clicks.user_clicks(load(spark, tables_dir, "line_topic"), ["timestamp", "user_id"])
    return visits.shopping_visits(clicked, _valid_orders(spark, tables_dir))
