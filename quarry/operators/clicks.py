"""Ad clicks and the blacklist of flagged users.

A click line is ``epoch_ms user_id ad_id channel`` split on single spaces;
field 1 is the clicking user (a leading space leaves field 0 empty). A user is
blocked when any blacklist row for it says ``true``; ``false`` and null flags
do not block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import field, fields
from quarry.sources.topics import distinct_records, topic_records

CLICK_TOPIC = "ad-clicks"
# So many clicks on one ad within a day put a user on the blacklist.
REPEATED_CLICKS = 3


def parse_clicks(records: DataFrame) -> DataFrame:
    """Click records with ``user_id`` (null when the line has no field 1) and ``ad_id``."""
    parts = F.col("_f")
    return (
        records.withColumn("_f", fields("value", " "))
        .withColumn("user_id", F.when(F.size(parts) >= 2, field(parts, 1)))
        .withColumn("ad_id", F.when(F.size(parts) >= 3, field(parts, 2)))
        .drop("_f")
    )


def user_clicks(records: DataFrame, columns: list[str], topic: str = CLICK_TOPIC) -> DataFrame:
    """Distinct clicks of named users with only the wanted columns, none of them null."""
    clicks = parse_clicks(records.where(F.col("topic") == topic)).where(F.col("user_id") != "").dropna(subset=columns)
    return distinct_records(clicks.select("topic", "partition", "offset", *columns))


def blocked_users(blacklist: DataFrame) -> DataFrame:
    """One row per user flagged ``true`` at least once."""
    return blacklist.where(F.col("blocked") == F.lit(True)).select("user_id").distinct()


def without_blocked(clicks: DataFrame, blocked: DataFrame) -> DataFrame:
    """Clicks whose user is not blocked; clicks without a user pass.

    The blocked users are an aggregate of the blacklist: adaptive execution
    measures them once computed and broadcasts them when small, otherwise
    both sides shuffle on the user (with skewed users split).
    """
    return clicks.join(blocked, "user_id", "left_anti")


def drop_blacklisted(records: DataFrame, blacklist: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    clicks = parse_clicks(topic_records(records, topic))
    return without_blocked(clicks, blocked_users(blacklist)).select(
        "partition", "offset", "user_id", "value"
    )


def billable_clicks_by_ad(records: DataFrame, blacklist: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Per (ad, UTC day): clicks by unblocked users with an ad field, and their distinct users."""
    clicks = parse_clicks(topic_records(records, topic)).where(
        F.col("user_id").isNotNull() & F.col("ad_id").isNotNull()
    )
    kept = without_blocked(clicks, blocked_users(blacklist))
    return kept.groupBy("ad_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")
    )


def peak_clicks(clicks: DataFrame, hours: int = 24) -> DataFrame:
    """Per user the most clicks on one ad within any ``hours`` hours.

    ``clicks`` has one row per click with ``user_id``, ``ad_id`` and ``timestamp``.
    The busiest stretch begins with a click. Time is cut into spans of that
    length, and each click also goes to the span before its own, so that a span
    sees all stretches that begin in it and a busy pair of user and ad is many tasks' work.
    """
    length = hours * 3600 * 1_000_000
    micros = F.unix_micros(F.col("timestamp").cast("timestamp"))
    timed = clicks.select("user_id", "ad_id", micros.alias("_at")).withColumn("_own", F.expr(f"_at div {length}"))
    spans = timed.withColumn("_span", F.explode(F.array(F.col("_own"), F.col("_own") - 1)))
    stretch = Window.partitionBy("user_id", "ad_id", "_span").orderBy("_at").rangeBetween(0, length - 1)
    counted = spans.withColumn("_clicks", F.count(F.lit(1)).over(stretch)).where("_span = _own")
    return counted.groupBy("user_id").agg(F.max("_clicks").alias("peak_clicks"))


def refresh_blacklist(clicks: DataFrame, blacklist: DataFrame, repeated: int = REPEATED_CLICKS) -> DataFrame:
    """The next blacklist: all users of this one, and those who clicked an ad ``repeated`` times or more within a day.

    These and everybody blocked so far are blocked; nobody is released.
    """
    listed = blacklist.select("user_id", F.coalesce("blocked", F.lit(False)).alias("_blocked"), F.lit(True).alias("_listed"))
    users = peak_clicks(clicks).unionByName(listed, allowMissingColumns=True).groupBy("user_id").agg(
        F.coalesce(F.max("peak_clicks"), F.lit(0)).alias("peak_clicks"),
        F.coalesce(F.max("_blocked"), F.lit(False)).alias("_blocked"),
        F.coalesce(F.max("_listed"), F.lit(False)).alias("_listed"),
    )
    often = F.col("peak_clicks") >= repeated
    return users.where(F.col("_listed") | often).select("user_id", (often | F.col("_blocked")).alias("blocked"), "peak_clicks")


CLICKS_ORACLE = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_topic WHERE topic = 'ad-clicks'
), c AS (
  SELECT *, CASE WHEN len(string_split(value, ' ')) >= 2 THEN string_split(value, ' ')[2] END AS user_id,
            CASE WHEN len(string_split(value, ' ')) >= 3 THEN string_split(value, ' ')[3] END AS ad_id
  FROM r
), b AS (SELECT DISTINCT user_id FROM blacklist WHERE blocked), k AS (
  SELECT * FROM c WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM b)
)
"""

# Clicks by unblocked users, for checking drop_blacklisted.
DROP_BLACKLISTED_SQL = CLICKS_ORACLE + 'SELECT "partition", "offset", user_id, value FROM k'

# Billable clicks per ad and day, for checking billable_clicks_by_ad.
BILLABLE_CLICKS_BY_AD_SQL = CLICKS_ORACLE + """
SELECT ad_id, CAST("timestamp" AS DATE) AS day, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM k WHERE user_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY ad_id, CAST("timestamp" AS DATE)
"""

# Listed users and those with repeated clicks, for checking refresh_blacklist.
REFRESH_BLACKLIST_SQL = """
WITH clicks AS (
  SELECT "timestamp" AS moment, f[2] AS user_id, f[3] AS ad_id
  FROM (SELECT DISTINCT ON ("partition", "offset") "timestamp", string_split(value, ' ') AS f
        FROM line_topic WHERE topic = 'ad-clicks' AND value IS NOT NULL)
  WHERE len(f) >= 3 AND f[2] <> ''
), stretches AS (
  SELECT a.user_id, count(*) AS n
  FROM (SELECT DISTINCT * FROM clicks) a
  JOIN clicks b ON a.user_id = b.user_id AND a.ad_id = b.ad_id AND b.moment >= a.moment AND b.moment < a.moment + INTERVAL 24 HOUR
  GROUP BY a.user_id, a.ad_id, a.moment
), peaks AS (SELECT user_id, max(n) AS peak FROM stretches GROUP BY user_id)
, listed AS (SELECT user_id, coalesce(bool_or(blocked), false) AS blocked FROM blacklist GROUP BY user_id)
SELECT user_id, coalesce(blocked, false) OR coalesce(peak, 0) >= 3 AS blocked, coalesce(peak, 0) AS peak_clicks
FROM listed FULL JOIN peaks USING (user_id) WHERE blocked IS NOT NULL OR peak >= 3
"""
