"""Daily search reports over the raw search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profiling, search
from quarry.session import materialize, scratch_path
from quarry.sources.tables import load

# Most files that a load writes per date.
DATE_FILES = 16

# Names of the search log's fields, as a source's description gives them.
SEARCH_COLUMNS = "date user_id keyword city platform version"


def column_profile(spark: SparkSession, tables_dir: str, names: str = SEARCH_COLUMNS) -> DataFrame:
    """What the raw search lines hold under the column ``names``, which are separated by spaces."""
    return profiling.column_profile(load(spark, tables_dir, "search_log"), names.split())


def _allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.filter_allowed(search.accepted_searches(load(spark, tables_dir, "search_log")))


def search_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed table and the quarantine, and return both: every line's status, reason and typed fields."""
    paths = write_search_log(spark, tables_dir)
    typed = "date date, user_id string, keyword string, city string, platform string, version string"
    accepted = spark.read.schema(typed).parquet(paths["accepted"])
    rejected = spark.read.schema("reason string, line string").parquet(paths["rejected"])
    none = F.lit(None).cast("string")
    ok = accepted.select(F.lit("ok").alias("status"), none.alias("reason"), none.alias("line"), *search.SEARCH_FIELDS)
    return ok.unionByName(rejected.withColumn("status", F.lit("rejected")), allowMissingColumns=True)


def write_search_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write accepted lines as a typed table and rejected lines, with reasons, to quarantine, in new folders."""
    out_dir = out_dir or scratch_path(spark, "search-log")
    lines = load(spark, tables_dir, "search_log")
    paths = {"accepted": f"{out_dir}/accepted", "rejected": f"{out_dir}/rejected"}
    # A date's lines go to a few tasks, so that it gets a few files whatever the number of input tasks.
    dealt = search.accepted_searches(lines).repartition("date", F.pmod(F.xxhash64("user_id"), F.lit(DATE_FILES)))
    dealt.write.partitionBy("date").parquet(paths["accepted"])
    search.rejected_searches(lines).write.parquet(paths["rejected"])
    return paths


def filter_allowed_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _allowed(spark, tables_dir)


def keyword_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.keyword_uv(_allowed(spark, tables_dir))


def keyword_uv_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.keyword_uv_approx(_allowed(spark, tables_dir))


def keyword_uv_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique users per keyword and day, numbered from least to most searched.

    The per-day counts are computed once into the checkpoint folder; the
    ranking reads them three times.
    """
    return search.rank_keywords(materialize(search.keyword_uv(_allowed(spark, tables_dir))))


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two most searched keywords per day."""
    return search.top_keywords(search.keyword_uv(_allowed(spark, tables_dir)), n=2)
