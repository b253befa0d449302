"""Word reports over the words topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import words
from quarry.sources.tables import load
from quarry.sources.topics import topic_records


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_records(load(spark, tables_dir, "line_topic"), words.WORDS_TOPIC)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.tokenize(_lines(spark, tables_dir), keep=["partition", "offset"])


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.top_words(words.word_count(_lines(spark, tables_dir)), 3)
