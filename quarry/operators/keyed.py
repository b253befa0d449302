"""Key-value store state rebuilt from a log of writes, across all keys at once.

The log has ``seq`` (unique, the write order), ``op``, ``key``, ``field``,
``value`` and ``score``. Strings (``set``), hashes (``hset``), sets (``sadd``,
``srem``), sorted sets (``zadd``) and lists (``lpush``, ``rpush``) are
rebuilt as long tables, one row per key and element. Keys, fields and values
are exact text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.positions import positions_within_groups


def _last(column: str) -> F.Column:
    return F.max_by(column, "seq")


def latest_by_key(writes: DataFrame) -> DataFrame:
    """Current string values (field null) and hash fields: the last write wins.

    A null hash field is its own field.
    """
    strings = (
        writes.where(F.col("op") == "set")
        .groupBy("key")
        .agg(_last("value").alias("value"))
        .select(F.lit("set").alias("op"), "key", F.lit(None).cast("string").alias("field"), "value")
    )
    hashes = (
        writes.where(F.col("op") == "hset")
        .groupBy("key", "field")
        .agg(_last("value").alias("value"))
        .select(F.lit("hset").alias("op"), "key", "field", "value")
    )
    return strings.unionByName(hashes)


def lookup_keys(spark: SparkSession, writes: DataFrame, wanted: list[str]) -> DataFrame:
    """Current string value of each wanted key, null when it was never set.

    The wanted keys are a short parameter: they filter the log at the scan and
    are broadcast to the join.
    """
    wanted_df = spark.range(1).select(F.explode(F.array(*[F.lit(k) for k in wanted])).alias("key"))
    current = (
        writes.where((F.col("op") == "set") & F.col("key").isin(list(wanted)))
        .groupBy("key")
        .agg(_last("value").alias("value"))
    )
    return F.broadcast(wanted_df).join(current, "key", "left").select("key", "value")


def lookup_table(writes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Current string values for a table of wanted keys (column ``key``), null for a miss.

    For a long or computed list: the log is reduced to one row per key and
    joined, keeping every wanted row in its order-free form.
    """
    current = writes.where(F.col("op") == "set").groupBy("key").agg(_last("value").alias("value"))
    return wanted.select("key").join(current, "key", "left")


def lookup_hash_fields(writes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Current values of wanted hash fields (columns ``key``, ``field``), null for a miss.

    A wanted row with a null ``field`` asks for every field of its key.
    """
    hashes = writes.where(F.col("op") == "hset").select(F.col("key").alias("_key"), F.col("field").alias("_field"), "value", "seq")
    current = hashes.groupBy("_key", "_field").agg(_last("value").alias("value"))
    w = wanted.select("key", F.col("field").alias("_want"))
    cond = (F.col("key") == F.col("_key")) & (F.col("_want").isNull() | (F.col("_want") == F.col("_field")))
    return w.join(current, cond, "left").select("key", F.coalesce("_field", "_want").alias("field"), "value")


def set_members(writes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Members of each set: values whose last ``sadd``/``srem`` write is an ``sadd``."""
    ops = writes.where(F.col("op").isin("sadd", "srem"))
    if keys is not None:
        ops = ops.where(F.col("key").isin(list(keys)))
    return (
        ops.groupBy("key", "value")
        .agg(_last("op").alias("_last_op"))
        .where(F.col("_last_op") == "sadd")
        .select("key", F.col("value").alias("member"))
    )


def set_union(writes: DataFrame, a: str, b: str) -> DataFrame:
    return set_members(writes, [a, b]).select("member").distinct()


def set_difference(writes: DataFrame, a: str, b: str) -> DataFrame:
    m = set_members(writes, [a, b])
    return m.where(F.col("key") == a).select("member").subtract(m.where(F.col("key") == b).select("member"))


def set_intersection(writes: DataFrame, a: str, b: str) -> DataFrame:
    m = set_members(writes, [a, b])
    return m.where(F.col("key") == a).select("member").intersect(m.where(F.col("key") == b).select("member"))


def sample_members(
    writes: DataFrame, n: int = 3, seed: str = "0", materialize_members: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Every set member with ``drawn`` true for ``min(n, size)`` members of its set.

    The draw orders members by a hash of the seed and the member, so the same
    input and seed draw the same members. Only the ``n`` smallest per set are
    ranked, with Spark cutting each set to ``n`` rows on both sides of the
    shuffle; a large set is never sorted whole. The members are read twice;
    ``materialize_members`` (e.g. ``quarry.session.materialize``) can compute
    them once first.
    """
    members = set_members(writes).withColumn("_draw", F.xxhash64(F.lit(seed), "member"))
    if materialize_members is not None:
        members = materialize_members(members)
    w = Window.partitionBy("key").orderBy("_draw", "member")
    drawn = (
        members.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= n)
        .select("key", "member", F.lit(True).alias("drawn"))
    )
    return (
        members.join(drawn, ["key", "member"], "left")
        .select("key", "member", F.coalesce("drawn", F.lit(False)).alias("drawn"))
    )


def leaderboard_scores(writes: DataFrame) -> DataFrame:
    """Each leaderboard member's score: that of its last ``zadd`` with a score."""
    return (
        writes.where((F.col("op") == "zadd") & F.col("score").isNotNull())
        .groupBy("key", "value")
        .agg(_last("score").alias("score"))
        .select("key", F.col("value").alias("member"), "score")
    )


def leaderboard_slice(writes: DataFrame, start: int = 0, stop: int = 9, descending: bool = True) -> DataFrame:
    """Members at positions ``start..stop`` (0-based, both included) of every leaderboard.

    Ordered by score, ties by member, both descending when ``descending``.
    Only the first ``stop + 1`` per key are ranked, so a leaderboard with
    millions of members costs one small sort per task.
    """
    order = [F.col("score").desc(), F.col("member").desc()] if descending else [F.col("score"), F.col("member")]
    w = Window.partitionBy("key").orderBy(*order)
    return (
        leaderboard_scores(writes)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= stop + 1)
        .select("key", (F.col("_rn") - 1).cast("int").alias("position"), "member", "score")
        .where(F.col("position") >= start)
    )


def score_range_count(writes: DataFrame, lo: float, hi: float) -> DataFrame:
    """Members per leaderboard with ``lo <= score <= hi`` (zero allowed)."""
    return leaderboard_scores(writes).groupBy("key").agg(
        F.count_if(F.col("score").between(lo, hi)).alias("members")
    )


def ordered_lists(writes: DataFrame, width: int = 1 << 16) -> DataFrame:
    """Each list's final elements with 0-based ``position`` from the head and ``length``.

    Head pushes come first, latest first; tail pushes follow in write order.
    Ordered by side (head pushes first), then by ``-seq`` for head pushes
    and ``seq`` for tail pushes. Positions come from
    ``positions_within_groups``, so a list with millions of elements is
    numbered by many tasks.
    """
    pushes = writes.where(F.col("op").isin("lpush", "rpush")).select(
        "key",
        "value",
        F.when(F.col("op") == "lpush", F.lit(0)).otherwise(F.lit(1)).alias("_side"),
        F.when(F.col("op") == "lpush", -F.col("seq")).otherwise(F.col("seq")).alias("_order"),
    )
    return positions_within_groups(pushes, ["key"], "_order", "position", "length", width, ["_side"]).select(
        "key", "position", "value", "length"
    )


def list_range(lists: DataFrame, start: int, stop: int) -> DataFrame:
    """Elements at positions ``start..stop`` (both included) of every list.

    Negative positions count from the tail, -1 being the last element.
    """
    lo = F.lit(start) if start >= 0 else F.col("length") + F.lit(start)
    hi = F.lit(stop) if stop >= 0 else F.col("length") + F.lit(stop)
    return lists.where(F.col("position").between(lo, hi))


_SETS = """
WITH so AS (
  SELECT key, value, arg_max(op, seq) AS last_op FROM keyed_writes WHERE op IN ('sadd', 'srem') GROUP BY key, value
), members AS (SELECT key, value AS member FROM so WHERE last_op = 'sadd')
"""

# Final members of every set, for checking set_members.
SET_MEMBERS_SQL = _SETS + "SELECT key, member FROM members"
# Union of two sets, for checking set_union.
SET_UNION_SQL = _SETS + "SELECT DISTINCT member FROM members WHERE key IN ('set:p000:0', 'set:p000:1')"
# Difference of two sets, for checking set_difference.
SET_DIFFERENCE_SQL = _SETS + """
SELECT member FROM members WHERE key = 'set:p000:0'
EXCEPT SELECT member FROM members WHERE key = 'set:p000:1'
"""
# Intersection of two sets, for checking set_intersection.
SET_INTERSECTION_SQL = _SETS + """
SELECT member FROM members WHERE key = 'set:p000:0'
INTERSECT SELECT member FROM members WHERE key = 'set:p000:1'
"""
# Current strings and hash fields, for checking latest_by_key.
LATEST_BY_KEY_SQL = """
SELECT 'set' AS op, key, CAST(NULL AS VARCHAR) AS field, arg_max(value, seq) AS value
FROM keyed_writes WHERE op = 'set' GROUP BY key
UNION ALL
SELECT 'hset' AS op, key, field, arg_max(value, seq) AS value FROM keyed_writes WHERE op = 'hset' GROUP BY key, field
"""
# Values of four wanted keys, for checking lookup_keys.
LOOKUP_KEYS_SQL = """
SELECT w.key, s.value FROM (VALUES ('str:p000:0'), ('str:p000:1'), ('str:p000:2'), ('str:none')) w(key)
LEFT JOIN (SELECT key, arg_max(value, seq) AS value FROM keyed_writes WHERE op = 'set' GROUP BY key) s ON s.key = w.key
"""
_SCORES = """
WITH sc AS (
  SELECT key, value AS member, arg_max(score, seq) AS score FROM keyed_writes
  WHERE op = 'zadd' AND score IS NOT NULL GROUP BY key, value
)
"""
# Top ten of every leaderboard, for checking leaderboard_slice.
LEADERBOARD_SLICE_SQL = _SCORES + """
SELECT key, position, member, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY key ORDER BY score DESC, member DESC) - 1 AS INTEGER) AS position
  FROM sc) WHERE position <= 9
"""
# Members with a score in [500, 1500], for checking score_range_count.
SCORE_RANGE_COUNT_SQL = _SCORES + """
SELECT key, count(*) FILTER (WHERE score BETWEEN 500 AND 1500) AS members FROM sc GROUP BY key
"""
# Final list contents, for checking ordered_lists.
ORDERED_LISTS_SQL = """
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY CASE WHEN op = 'lpush' THEN 0 ELSE 1 END,
                                   CASE WHEN op = 'lpush' THEN -seq ELSE seq END) - 1 AS INTEGER) AS position,
       value, count(*) OVER (PARTITION BY key) AS length
FROM keyed_writes WHERE op IN ('lpush', 'rpush')
"""

# The first 21 elements of each list, for checking list_range.
LIST_RANGE_SQL = "SELECT key, position, value FROM (" + ORDERED_LISTS_SQL + ") WHERE position <= 20"

# Name and tier of every hash key, for checking lookup_hash_fields.
LOOKUP_HASH_FIELDS_SQL = """
WITH k AS (SELECT DISTINCT key FROM keyed_writes WHERE op = 'hset'),
f AS (SELECT key, unnest(['name', 'tier']) AS field FROM k),
v AS (SELECT key, field, arg_max(struct_pack(v := value), seq).v AS value FROM keyed_writes WHERE op = 'hset' GROUP BY key, field)
SELECT f.key, f.field, v.value FROM f LEFT JOIN v ON v.key = f.key AND v.field = f.field
"""
