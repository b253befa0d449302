"""The ad-click stream: clicks of users who are not blacklisted, passed on or counted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarry.operators.clicks import CLICK_TOPIC, blocked_users, parse_clicks, without_blocked
from quarry.operators.recount import merge_ranges
from quarry.operators.running import running_max
from quarry.session import materialize
from quarry.sources.topics import distinct_records
from quarry.streaming.batches import read_batches, write_batch
from quarry.streaming.carried import CarriedTable

# Offsets of a topic partition that one task compares with those seen before.
STRETCH_OFFSETS = 10_000


def drop_blacklisted_writer(
    records: DataFrame, read_blacklist: Callable[[], DataFrame], out: str, topic: str = CLICK_TOPIC
) -> DataStreamWriter:
    """Pass clicks on unless their user is blocked.

    ``read_blacklist`` is called for every micro-batch, so changes to the
    blacklist apply to the batches after them.
    """
    clicks = records.where(F.col("topic") == topic)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kept = without_blocked(parse_clicks(batch), blocked_users(read_blacklist()))
        write_batch(kept.select("partition", "offset", "user_id", "value"), out, batch_id)

    return clicks.writeStream.foreachBatch(per_batch)


def _first_arrivals(records: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records whose offset is in none of the ``seen`` ranges, and the ranges with these added."""
    key = ["topic", "partition"]
    records = distinct_records(records).withColumn("is_record", F.lit(True))
    ranges = seen.select(*key, F.col("from_offset").alias("offset"), "until_offset")
    stretch = F.expr(f"offset div {STRETCH_OFFSETS}")
    # A range stands at its first offset; the highest end so far tells whether an offset lies in one.
    placed = running_max(
        records.unionByName(ranges, allowMissingColumns=True), key, ["offset", "is_record"], stretch, "until_offset", "covered"
    )
    new = materialize(placed.where("is_record and (covered is null or covered <= offset)").select(*records.columns).drop("is_record"))
    single = new.select(*key, F.col("offset").alias("from_offset"), (F.col("offset") + 1).alias("until_offset"), stretch.alias("_stretch"))
    joined = merge_ranges(single, [*key, "_stretch"], "from_offset", "until_offset").drop("_stretch")
    return new, merge_ranges(joined.unionByName(seen), key, "from_offset", "until_offset")


def billable_clicks_writer(
    spark: SparkSession,
    records: DataFrame,
    read_blacklist: Callable[[], DataFrame],
    out: str,
    state: str,
    topic: str = CLICK_TOPIC,
) -> DataStreamWriter:
    """Running billable clicks and distinct users per ad and day; each batch writes the rows it changed.

    A record counts once however far apart its copies arrive. Offsets seen are
    kept as ranges, of which a topic read in order has one per partition. Users
    are exact: each batch adds those that are new for an ad and day to a table,
    and looks them up only among the days it has clicks of. The blacklist is
    read again for every batch.
    """
    seen = CarriedTable(spark, f"{state}/offsets", "topic string, partition int, from_offset bigint, until_offset bigint")
    totals = CarriedTable(spark, f"{state}/totals", "ad_id string, day date, clicks bigint, users bigint")
    users = f"{state}/users"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new, ranges = _first_arrivals(batch.where(F.col("topic") == topic), seen.before(batch_id))
        clicks = parse_clicks(new).where("user_id is not null and ad_id is not null").withColumn("day", F.to_date("timestamp"))
        by_user = materialize(
            without_blocked(clicks, blocked_users(read_blacklist())).groupBy("ad_id", "day", "user_id").agg(F.count(F.lit(1)).alias("clicks"))
        )
        first, last = by_user.agg(F.min("day"), F.max("day")).first()
        earlier = read_batches(spark, users, "ad_id string, day date, user_id string").where(F.col("batch_id") < batch_id)
        earlier = earlier.where(F.col("day").between(F.lit(first), F.lit(last)))
        new_users = materialize(by_user.join(earlier, ["ad_id", "day", "user_id"], "left_anti").drop("clicks"))
        write_batch(new_users, users, batch_id)
        added = by_user.drop("user_id").withColumn("users", F.lit(0)).unionByName(
            new_users.select("ad_id", "day", F.lit(0).alias("clicks"), F.lit(1).alias("users"))
        )
        both = added.withColumn("changed", F.lit(True)).unionByName(totals.before(batch_id).withColumn("changed", F.lit(False)))
        now = materialize(
            both.groupBy("ad_id", "day").agg(F.sum("clicks").alias("clicks"), F.sum("users").alias("users"), F.max("changed").alias("changed"))
        )
        write_batch(now.where("changed").drop("changed"), out, batch_id)
        totals.after(batch_id, now.drop("changed"))
        seen.after(batch_id, ranges)

    return records.writeStream.foreachBatch(per_batch)


# Clicks passed on by the stream, for checking stream_drop_blacklisted.
STREAM_DROP_BLACKLISTED_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_topic WHERE topic = 'ad-clicks'
), c AS (
  SELECT *, CASE WHEN len(string_split(value, ' ')) >= 2 THEN string_split(value, ' ')[2] END AS user_id FROM r
)
SELECT "partition", "offset", value FROM c
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM blacklist WHERE blocked)
"""
