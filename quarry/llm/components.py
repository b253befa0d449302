"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Per node, the smallest of itself and its neighbours among (node, other)."""
    return links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest reachable node.

    Each round ties all larger neighbours of a node to the smallest one, then
    all smaller ones, until the links form stars. Rounds grow with the
    logarithm of a component's size; every step is a partial aggregation and a
    join, so a node with very many links is no single task's work.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        large = (
            both.join(stored(_lowest(both)), "node")
            .where("other > node and other != root")
            .select(F.col("other").alias("node"), F.col("root").alias("other"))
            .distinct()
        )
        lowest = _lowest(large)
        small = (
            large.join(lowest, "node").where("other != root").select(F.col("other").alias("a"), F.col("root").alias("b"))
            .unionByName(lowest.select(F.col("node").alias("a"), F.col("root").alias("b")))
            .distinct()
        )
        links = stored(small)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
