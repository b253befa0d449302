"""What each user does: a profile over searches, clicks and orders, and how many buyers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import field, fields, parse_ymd
from quarry.operators.clicks import CLICK_TOPIC, parse_clicks
from quarry.operators.orders import MONEY, classify_orders
from quarry.operators.ranks import share_score
from quarry.session import materialize
from quarry.sources.topics import distinct_records


def buyer_retention(orders: DataFrame) -> DataFrame:
    """Per week of first orders and weeks since then: the buyers who ordered, and all of that first week.

    ``orders`` needs ``user_id`` and ``timestamp``; archived copies may still be
    in it. Weeks start on Monday. Each buyer is one row per week before anything
    is compared, however many orders that week had.
    """
    weeks = (
        orders.where(F.col("user_id") != "")
        .select("user_id", F.trunc(F.to_date("timestamp"), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = weeks.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("buyers"))
    # In their first week all buyers of a cohort order.
    return counts.withColumn("cohort_size", F.max("buyers").over(Window.partitionBy("cohort_week")))


def _searches(lines: DataFrame) -> DataFrame:
    parts = fields("line", ",")
    return lines.where((F.size(parts) >= 6) & parse_ymd(field(parts, 0)).isNotNull()).select(
        field(parts, 1).alias("user_id"), F.lit(1).alias("searches")
    )


def _clicks(records: DataFrame, topic: str) -> DataFrame:
    clicks = parse_clicks(records.where(F.col("topic") == topic)).where("user_id is not null")
    return distinct_records(clicks.select("topic", "partition", "offset", "user_id")).select("user_id", F.lit(1).alias("clicks"))


def _orders(records: DataFrame) -> DataFrame:
    orders = classify_orders(records).where("reason is null")
    return distinct_records(orders.select("topic", "partition", "offset", "timestamp", "user_id", "category", "amount")).select(
        "user_id", F.lit(1).alias("orders"), "amount", "timestamp", "category"
    )


def user_activity(search_lines: DataFrame, clicks: DataFrame, orders: DataFrame, click_topic: str = CLICK_TOPIC) -> DataFrame:
    """One profile per user: searches, clicks, orders, turnover, last order and most frequent category.

    The three sources are added up in one table, first per user and category,
    so that only one row for each is left of even the busiest user.
    """
    events = _searches(search_lines).unionByName(_clicks(clicks, click_topic), allowMissingColumns=True)
    events = events.unionByName(_orders(orders), allowMissingColumns=True).where(F.col("user_id") != "")
    counts = ["searches", "clicks", "orders"]
    per_category = events.groupBy("user_id", "category").agg(
        *[F.sum(c).alias(c) for c in counts], F.sum("amount").alias("amount"), F.max("timestamp").alias("last_order")
    )
    # The smallest of (-orders, category): most orders first, then the first category in code-point order.
    leading = F.min(F.when(F.col("orders") > 0, F.struct(-F.col("orders"), "category")))
    return per_category.groupBy("user_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
        F.max("last_order").cast("timestamp").alias("last_order"),
        leading["category"].alias("top_category"),
    )


def buyer_segments(orders: DataFrame, scores: int = 5) -> DataFrame:
    """Per buyer the last order, number of orders and their amount, each scored against all other buyers.

    ``orders`` has one row per order with ``user_id``, ``timestamp`` and ``amount``.
    """
    buyers = materialize(
        orders.where(F.col("user_id") != "").groupBy("user_id").agg(
            F.max("timestamp").cast("timestamp").alias("last_order"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").cast(MONEY).alias("amount"),
        )
    ).withColumn("_recency", F.unix_micros("last_order"))
    measures = {"recency_score": "_recency", "frequency_score": "orders", "amount_score": "amount"}
    return buyers.withColumns({name: share_score(buyers, value, scores) for name, value in measures.items()}).drop("_recency")


def keyword_sales(searches: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Per keyword its searchers, and the buyers, orders and amount that followed within ``days`` days.

    ``searches`` has ``date``, ``user_id`` and ``keyword``; ``orders`` one row
    per order with ``user_id``, ``timestamp`` and ``amount``. An order counts
    once for each keyword its buyer searched on that day or the days before.
    Orders are added up per buyer and day before they meet the searches.
    """
    searched = materialize(searches.select("user_id", "keyword", "date").distinct())
    bought = orders.groupBy("user_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )
    # Every day on which a search leads to the day's orders.
    led = bought.withColumn("date", F.explode(F.sequence(F.date_sub("day", days), "day")))
    followed = searched.join(led, ["user_id", "date"]).select("keyword", "user_id", "day", "orders", "amount").distinct()
    nothing = searched.select("keyword", "user_id", F.lit(0).alias("orders"))
    per_user = (
        followed.drop("day").unionByName(nothing, allowMissingColumns=True)
        .groupBy("keyword", "user_id").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    )
    return per_user.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searchers"),
        F.count_if(F.col("orders") > 0).alias("buyers"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
    )


_SALES = """
WITH lines AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "timestamp", string_split(value, ' ') AS f
  FROM order_topic WHERE value IS NOT NULL
), sales AS (
  SELECT "timestamp", f[1] AS user_id, f[3] AS category, CAST(f[5] AS DECIMAL(18,2)) AS amount
  FROM lines WHERE len(f) >= 5 AND regexp_full_match(f[5], '[0-9]+(\\.[0-9]+)?') AND f[1] <> ''
)
"""

# Buyers per first week and weeks since then, for checking buyer_retention.
BUYER_RETENTION_SQL = _SALES + """
, weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', "timestamp") AS DATE) AS week FROM sales)
, firsts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS buyers, any_value(cohort_size) AS cohort_size
FROM weeks JOIN firsts USING (user_id)
JOIN (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week) USING (cohort_week)
GROUP BY cohort_week, weeks_later
"""

# One profile per user over the three sources, for checking user_activity.
USER_ACTIVITY_SQL = _SALES + """
, searches AS (
  SELECT f[2] AS user_id, count(*) AS searches
  FROM (SELECT string_split(line, ',') AS f FROM search_log)
  WHERE len(f) >= 6 AND f[2] <> '' AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
  GROUP BY f[2]
), clicks AS (
  SELECT f[2] AS user_id, count(*) AS clicks
  FROM (SELECT DISTINCT ON ("partition", "offset") string_split(value, ' ') AS f FROM line_topic WHERE topic = 'ad-clicks' AND value IS NOT NULL)
  WHERE len(f) >= 2 AND f[2] <> '' GROUP BY f[2]
), categories AS (
  SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) AS place
  FROM sales GROUP BY user_id, category
), orders AS (
  SELECT user_id, count(*) AS orders, sum(amount) AS amount, max("timestamp") AS last_order FROM sales GROUP BY user_id
)
SELECT user_id, coalesce(searches, 0), coalesce(clicks, 0), coalesce(orders, 0),
       CAST(coalesce(amount, 0) AS DECIMAL(18,2)), last_order, category
FROM searches FULL JOIN clicks USING (user_id) FULL JOIN orders USING (user_id)
LEFT JOIN (SELECT user_id, category FROM categories WHERE place = 1) USING (user_id)
"""

# Buyers with their three scores, for checking buyer_segments.
BUYER_SEGMENTS_SQL = _SALES + """
, buyers AS (
  SELECT user_id, max("timestamp") AS last_order, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM sales GROUP BY user_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER),
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER),
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER)
FROM buyers
"""

# Searchers and following sales per keyword, for checking keyword_sales.
KEYWORD_SALES_SQL = """
WITH searches AS (
  SELECT DISTINCT f[2] AS user_id, f[3] AS keyword, CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) AS day
  FROM (SELECT string_split(line, ',') AS f FROM search_log)
  WHERE len(f) >= 6 AND f[2] <> '' AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
), lines AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", string_split(value, ' ') AS f
  FROM order_topic WHERE value IS NOT NULL
), followed AS (
  SELECT DISTINCT s.keyword, s.user_id, l.topic, l."partition", l."offset", CAST(l.f[5] AS DECIMAL(18,2)) AS amount
  FROM lines l JOIN searches s ON s.user_id = l.f[1] AND CAST(l."timestamp" AS DATE) - s.day BETWEEN 0 AND 7
  WHERE len(l.f) >= 5 AND regexp_full_match(l.f[5], '[0-9]+(\\.[0-9]+)?')
), sold AS (SELECT keyword, count(DISTINCT user_id) AS buyers, count(*) AS orders, sum(amount) AS amount FROM followed GROUP BY keyword)
SELECT keyword, count(DISTINCT user_id), coalesce(any_value(buyers), 0), coalesce(any_value(orders), 0),
       CAST(coalesce(any_value(amount), 0) AS DECIMAL(18,2))
FROM searches LEFT JOIN sold USING (keyword) GROUP BY keyword
"""
