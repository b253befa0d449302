"""Visits: a user's clicks and orders up to the next long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.orders import MONEY

PAUSE = "30 minutes"


def _joined(stretches: DataFrame, key: list[str], pause: str) -> DataFrame:
    """Put together the stretches of a key that follow each other without a pause."""
    in_time = Window.partitionBy(*key).orderBy("visit_start")
    late = F.col("visit_start") > F.lag("visit_end").over(in_time) + F.expr(f"interval {pause}")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        stretches.withColumn("_late", F.coalesce(late, F.lit(False)).cast("int"))
        .withColumn("_nth", F.sum("_late").over(so_far))
        .groupBy(*key, "_nth")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            *[F.sum(c).alias(c) for c in ("clicks", "orders", "amount")],
        )
        .drop("_nth")
    )


def shopping_visits(clicks: DataFrame, orders: DataFrame, pause: str = PAUSE) -> DataFrame:
    """One row per visit: first and last time, clicks, orders and their amount.

    ``clicks`` needs ``user_id`` and ``timestamp``, ``orders`` also ``amount``.
    A visit ends when more than ``pause`` goes by without a click or an order.

    Each user's hours are joined up first, on as many tasks as there are hours;
    what is left of an hour is a few stretches (two for half an hour's pause),
    however busy the user was, and these are then joined over all hours.
    """
    events = clicks.select("user_id", "timestamp", F.lit(1).alias("clicks")).unionByName(
        orders.select("user_id", "timestamp", F.lit(1).alias("orders"), "amount"), allowMissingColumns=True
    )
    moments = events.where(F.col("user_id") != "").select(
        "user_id",
        F.date_trunc("hour", "timestamp").alias("_hour"),
        F.col("timestamp").alias("visit_start"),
        F.col("timestamp").alias("visit_end"),
        "clicks",
        "orders",
        "amount",
    )
    visits = _joined(_joined(moments, ["user_id", "_hour"], pause), ["user_id"], pause)
    return visits.select(
        "user_id",
        *[F.col(c).cast("timestamp").alias(c) for c in ("visit_start", "visit_end")],
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("clicks", "orders")],
        F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"),
    )


# Visits of every user, for checking shopping_visits.
SHOPPING_VISITS_SQL = """
WITH clicks AS (
  SELECT f[2] AS user_id, "timestamp" AS moment, 1 AS clicks, 0 AS orders, 0 AS amount
  FROM (SELECT DISTINCT ON ("partition", "offset") "timestamp", string_split(value, ' ') AS f
        FROM line_topic WHERE topic = 'ad-clicks' AND value IS NOT NULL)
  WHERE len(f) >= 2 AND f[2] <> ''
), orders AS (
  SELECT f[1] AS user_id, "timestamp" AS moment, 0 AS clicks, 1 AS orders, CAST(f[5] AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") "timestamp", string_split(value, ' ') AS f
        FROM order_topic WHERE value IS NOT NULL)
  WHERE len(f) >= 5 AND regexp_full_match(f[5], '[0-9]+(\\.[0-9]+)?') AND f[1] <> ''
), events AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY moment) AS n FROM (SELECT * FROM clicks UNION ALL SELECT * FROM orders)
), marked AS (
  SELECT e.*, CASE WHEN e.moment > b.moment + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS late
  FROM events e LEFT JOIN events b ON b.user_id = e.user_id AND b.n = e.n - 1
), visits AS (SELECT *, sum(late) OVER (PARTITION BY user_id ORDER BY n) AS visit FROM marked)
SELECT user_id, min(moment), max(moment), sum(clicks), sum(orders), CAST(sum(amount) AS DECIMAL(18,2)) FROM visits GROUP BY user_id, visit
"""
