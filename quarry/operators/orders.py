"""Order-log records: parsing, quarantine and turnover metrics.

An order record's value is ``user_id ip category product amount`` split on
single spaces (empty fields count). It is valid when the value is not null,
has at least five fields and field 4 is a plain decimal number; later fields
are ignored. Amounts are ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import field, fields, is_plain_decimal
from quarry.operators.enrich import LOCATED_ORACLE, RULES_CTES
from quarry.operators.ranks import levels_over_all
from quarry.session import materialize
from quarry.sources.topics import topic_records

MONEY = "decimal(18,2)"
ORDER_FIELDS = ["user_id", "ip", "category", "product"]


def classify_orders(records: DataFrame) -> DataFrame:
    """Each record with its parsed fields and ``reason`` (null when valid).

    Reasons: ``null_value``, ``too_few_fields``, ``bad_amount``.
    """
    staged = records.withColumn("_f", fields("value", " "))
    parts = F.col("_f")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.size(parts) < 5, F.lit("too_few_fields"))
        .when(~is_plain_decimal(field(parts, 4)), F.lit("bad_amount"))
    )
    return staged.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        *[field(parts, i).alias(name) for i, name in enumerate(ORDER_FIELDS)],
        field(parts, 4).try_cast(MONEY).alias("amount"),
        reason.alias("reason"),
    )


def parse_order_log(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Valid orders, one per record, with their typed fields."""
    return (
        classify_orders(topic_records(records, topic))
        .where(F.col("reason").isNull())
        .drop("reason")
    )


def order_log_rejects(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Records that fail parsing, with the reason, for quarantine."""
    return (
        classify_orders(topic_records(records, topic))
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "value", "reason")
    )


def total_volume(orders: DataFrame) -> DataFrame:
    """One row: the number of valid orders and the sum of their amounts."""
    return orders.agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY).alias("total_volume")
    )


def orders_by_category(orders: DataFrame) -> DataFrame:
    """Valid orders per category; categories differing in case are different."""
    return orders.groupBy("category").agg(F.count(F.lit(1)).alias("orders"))


def volume_by_category(orders: DataFrame) -> DataFrame:
    """Turnover per category, with ``position`` = 1 + categories with a higher amount.

    Amounts are ranked by ranges on many tasks, so there may be any number of categories.
    """
    per = materialize(orders.groupBy("category").agg(F.sum("amount").cast(MONEY).alias("amount")))
    position = (F.col("_all") - F.col("_lower") - F.col("_n") + 1).cast("int").alias("position")
    levels = levels_over_all(per, "amount").select(F.col("amount").alias("_level"), position)
    return per.join(levels, F.col("amount").eqNullSafe(F.col("_level"))).drop("_level")


def orders_by_province(located: DataFrame) -> DataFrame:
    """Order count and turnover per province of located orders ('unknown' included)."""
    return located.groupBy("province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY).alias("amount")
    )


def metric_rows(located: DataFrame) -> DataFrame:
    """Per-batch increments: the total, each category and each province.

    One aggregation over grouping sets computes all three levels from a
    single shuffle, with partial aggregation before it.
    """
    agg = located.groupingSets(
        [[], [F.col("category")], [F.col("province")]], F.col("category"), F.col("province")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.grouping_id().alias("_level"),
    )
    # grouping_id bits: category is the high bit, province the low bit
    return agg.select(
        F.when(F.col("_level") == 3, F.lit("total"))
        .when(F.col("_level") == 1, F.lit("category"))
        .otherwise(F.lit("province"))
        .alias("metric"),
        F.when(F.col("_level") == 3, F.lit("all"))
        .when(F.col("_level") == 1, F.col("category"))
        .otherwise(F.col("province"))
        .alias("name"),
        "orders",
        "amount",
    )


def order_records_to_publish(orders: DataFrame) -> DataFrame:
    """Valid orders as topic records: key = buyer id as UTF-8 bytes, value = the original line."""
    return orders.select(F.encode("user_id", "UTF-8").alias("key"), "value")


ORDERS_ORACLE = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_topic
), p AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE string_split(value, ' ') END AS f FROM r
), c AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         f[1] AS user_id, f[2] AS ip, f[3] AS category, f[4] AS product,
         TRY_CAST(f[5] AS DECIMAL(18,2)) AS amount,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN len(f) < 5 THEN 'too_few_fields'
              WHEN NOT coalesce(regexp_full_match(f[5], '[0-9]+(\\.[0-9]+)?'), false) THEN 'bad_amount'
         END AS reason
  FROM p
), v AS (SELECT * FROM c WHERE reason IS NULL)
"""

# Valid orders, for checking parse_order_log.
PARSE_ORDER_LOG_SQL = ORDERS_ORACLE + """
SELECT "partition", "offset", "timestamp", user_id, ip, category, product, amount FROM v
"""

# Rejected records with reasons, for checking order_log_rejects.
ORDER_LOG_REJECTS_SQL = ORDERS_ORACLE + """
SELECT "partition", "offset", value, reason FROM c WHERE reason IS NOT NULL
"""

# Total turnover, for checking total_volume.
TOTAL_VOLUME_SQL = ORDERS_ORACLE + """
SELECT count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS total_volume FROM v
"""

# Orders per category, for checking orders_by_category.
ORDERS_BY_CATEGORY_SQL = ORDERS_ORACLE + """
SELECT category, count(*) AS orders FROM v GROUP BY category
"""

# Ranked turnover per category, for checking volume_by_category.
VOLUME_BY_CATEGORY_SQL = ORDERS_ORACLE + """
SELECT category, amount, CAST(rank() OVER (ORDER BY amount DESC) AS INTEGER) AS position
FROM (SELECT category, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM v GROUP BY category)
"""

# Records to publish, for checking publish_order_records.
PUBLISH_ORDER_RECORDS_SQL = ORDERS_ORACLE + """
SELECT encode(user_id) AS key, value FROM v
"""

# Orders located by IP range, for checking locate_ip.
LOCATE_IP_SQL = ORDERS_ORACLE + RULES_CTES + LOCATED_ORACLE + """
SELECT "partition", "offset", ip, ip_num, province FROM located
"""

# Orders and turnover per province, for checking orders_by_province.
ORDERS_BY_PROVINCE_SQL = ORDERS_ORACLE + RULES_CTES + LOCATED_ORACLE + """
SELECT province, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM located GROUP BY province
"""

# Order metrics in total, per category and per province, for checking order_metrics.
ORDER_METRICS_SQL = ORDERS_ORACLE + RULES_CTES + LOCATED_ORACLE + """
SELECT 'total' AS metric, 'all' AS name, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM located
UNION ALL
SELECT 'category', category, count(*), CAST(sum(amount) AS DECIMAL(18,2)) FROM located GROUP BY category
UNION ALL
SELECT 'province', province, count(*), CAST(sum(amount) AS DECIMAL(18,2)) FROM located GROUP BY province
"""
