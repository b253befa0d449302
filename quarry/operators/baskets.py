"""Items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

# Items of one order that are paired in one place; larger orders are cut into tiles of about this size.
TILE_ITEMS = 1000


def items_bought_together(lines: DataFrame, tile_items: int = TILE_ITEMS) -> DataFrame:
    """Pairs of items with the number of orders that hold both, and either.

    Only lines with a positive ``number`` count, and an item once per order.
    Pairs come from joining orders with themselves. A very large order is cut
    into tiles by item, and every two tiles meet under a key of their own, so
    its pairs are spread over tasks and all of them are kept.
    """
    held = materialize(lines.where("number > 0").select("ordernumber", "itemid").distinct())
    large = held.groupBy("ordernumber").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > tile_items)
    tiles = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_tiles", F.lit(1)) - 1)
    spread = (
        held.join(large.select("ordernumber", F.ceil(F.col("_n") / tile_items).alias("_tiles")), "ordernumber", "left")
        .select("ordernumber", "itemid", F.pmod(F.xxhash64("itemid"), F.coalesce("_tiles", F.lit(1))).alias("_tile"), F.explode(tiles).alias("_other"))
        .select("ordernumber", F.least("_tile", "_other").alias("_a"), F.greatest("_tile", "_other").alias("_b"), "_tile", "itemid")
    )
    first = spread.withColumnsRenamed({"itemid": "item_a", "_tile": "_tile_a"})
    second = spread.withColumnsRenamed({"itemid": "item_b", "_tile": "_tile_b"})
    # Two items of the same tile also meet where their tile meets others; there they do not count.
    met_once = (F.col("_a") == F.col("_b")) | (F.col("_tile_a") != F.col("_tile_b"))
    pairs = (
        first.join(second, ["ordernumber", "_a", "_b"])
        .where((F.col("item_a") < F.col("item_b")) & met_once)
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    by_item = held.groupBy("itemid").agg(F.count(F.lit(1)).alias("_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(by_item.select(F.col("itemid").alias(f"item_{side}"), F.col("_orders").alias(f"orders_{side}")), f"item_{side}")
    return pairs.select("item_a", "item_b", "orders", "orders_a", "orders_b")


# Pairs of items per order and how many orders hold them, for checking items_bought_together.
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT ordernumber, itemid FROM order_lines WHERE number > 0)
, n AS (SELECT itemid, count(*) AS orders FROM held GROUP BY itemid)
, pairs AS (
  SELECT a.itemid AS item_a, b.itemid AS item_b, count(*) AS orders
  FROM held a JOIN held b ON a.ordernumber = b.ordernumber AND a.itemid < b.itemid GROUP BY a.itemid, b.itemid
)
SELECT item_a, item_b, pairs.orders, x.orders AS orders_a, y.orders AS orders_b
FROM pairs JOIN n x ON item_a = x.itemid JOIN n y ON item_b = y.itemid
"""
