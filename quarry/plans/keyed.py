"""Key-value store state rebuilt from the write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import keyed
from quarry.session import materialize
from quarry.sources.tables import load

# The two sets compared by the set reports.
SET_A = "set:p000:0"
SET_B = "set:p000:1"
# Keys looked up by the lookup report; the last one is never written.
WANTED_KEYS = ["str:p000:0", "str:p000:1", "str:p000:2", "str:none"]
# Hash fields looked up for every key.
HASH_FIELDS = ["name", "tier"]


def _writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "keyed_writes")


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.latest_by_key(_writes(spark, tables_dir))


def lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.lookup_keys(spark, _writes(spark, tables_dir), WANTED_KEYS)


def lookup_hash_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and tier of every hash key, null for a field it lacks."""
    writes = _writes(spark, tables_dir)
    keys = writes.where("op = 'hset'").select("key").distinct()
    return keyed.lookup_hash_fields(writes, keys.select("key", F.explode(F.array(*map(F.lit, HASH_FIELDS))).alias("field")))


def list_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 21 elements of every list."""
    return keyed.list_range(keyed.ordered_lists(_writes(spark, tables_dir)), 0, 20).select("key", "position", "value")


def set_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.set_members(_writes(spark, tables_dir))


def set_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.set_union(_writes(spark, tables_dir), SET_A, SET_B)


def set_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.set_difference(_writes(spark, tables_dir), SET_A, SET_B)


def set_intersection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.set_intersection(_writes(spark, tables_dir), SET_A, SET_B)


def sample_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.sample_members(_writes(spark, tables_dir), n=3, seed="0", materialize_members=materialize)


def leaderboard_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.leaderboard_slice(_writes(spark, tables_dir), 0, 9, descending=True)


def score_range_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.score_range_count(_writes(spark, tables_dir), 500, 1500)


def ordered_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.ordered_lists(_writes(spark, tables_dir))
