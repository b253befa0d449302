"""Vote counts and in-group rankings of teachers per subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import ranking
from quarry.session import materialize
from quarry.sources.tables import load


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.pair_counts(ranking.parse_votes(load(spark, tables_dir, "votes")))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir)


# The rankings read the vote counts more than once, so the counts are computed
# once into the checkpoint folder first.


def subject_teacher_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.dense_rank_in_group(materialize(_counts(spark, tables_dir)))


def rank_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_in_group(materialize(_counts(spark, tables_dir)))


def row_number_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.row_number_in_group(materialize(_counts(spark, tables_dir)))
