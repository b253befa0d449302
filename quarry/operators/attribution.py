"""Which ads lead to sales: each order is credited to its buyer's last billable click before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.clicks import CLICK_TOPIC, CLICKS_ORACLE, blocked_users, parse_clicks, without_blocked
from quarry.operators.orders import MONEY, classify_orders
from quarry.operators.running import running_max
from quarry.sources.topics import distinct_records


def billable_clicks(records: DataFrame, blacklist: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Distinct clicks on an ad by users who are not blocked; the texts are dropped before copies are removed."""
    clicks = parse_clicks(records.where(F.col("topic") == topic)).where("user_id is not null and ad_id is not null")
    found = distinct_records(clicks.select("topic", "partition", "offset", "timestamp", "user_id", "ad_id"))
    return without_blocked(found, blocked_users(blacklist))


def valid_orders(records: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct valid orders with only the wanted columns."""
    orders = classify_orders(records).where("reason is null")
    return distinct_records(orders.select("topic", "partition", "offset", *columns))


def ad_sales(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Per clicked ad: its clicks, and number and amount of the orders credited to them.

    An order belongs to the last click of its user at or before it, however
    old; of clicks at the same time to the one with the highest partition, then
    offset. Clicks and orders run through one table in order of time, so a
    buyer with very many orders is spread over hours.
    """
    click = F.struct("timestamp", "partition", "offset", "ad_id")
    events = clicks.select(
        "user_id", "timestamp", F.lit(0).alias("is_order"), click.alias("click"), F.lit(None).cast(MONEY).alias("amount")
    ).unionByName(
        orders.select("user_id", "timestamp", F.lit(1).alias("is_order"), "amount"), allowMissingColumns=True
    )
    credited = running_max(events, ["user_id"], ["timestamp", "is_order"], F.date_trunc("hour", "timestamp"), "click", "last")
    return (
        credited.where("last is not null")
        .groupBy(F.coalesce("click.ad_id", "last.ad_id").alias("ad_id"))
        .agg(
            F.count_if(F.col("is_order") == 0).alias("clicks"),
            F.count_if(F.col("is_order") == 1).alias("orders"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
        )
    )


# Clicks, credited orders and turnover per ad, for checking ad_sales.
AD_SALES_SQL = CLICKS_ORACLE + """
, billable AS (SELECT * FROM k WHERE user_id IS NOT NULL AND ad_id IS NOT NULL)
, lines AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", string_split(value, ' ') AS f
  FROM order_topic WHERE value IS NOT NULL
), sales AS (
  SELECT *, f[1] AS user_id, CAST(f[5] AS DECIMAL(18,2)) AS amount
  FROM lines WHERE len(f) >= 5 AND regexp_full_match(f[5], '[0-9]+(\\.[0-9]+)?')
), credited AS (
  SELECT arg_max(b.ad_id, (b."timestamp", b."partition", b."offset")) AS ad_id, any_value(s.amount) AS amount
  FROM sales s JOIN billable b ON s.user_id = b.user_id AND b."timestamp" <= s."timestamp"
  GROUP BY s.topic, s."partition", s."offset"
), sold AS (SELECT ad_id, count(*) AS orders, sum(amount) AS amount FROM credited GROUP BY ad_id)
SELECT b.ad_id, b.clicks, coalesce(s.orders, 0) AS orders, CAST(coalesce(s.amount, 0) AS DECIMAL(18,2)) AS amount
FROM (SELECT ad_id, count(*) AS clicks FROM billable GROUP BY ad_id) b LEFT JOIN sold s ON b.ad_id = s.ad_id
"""
