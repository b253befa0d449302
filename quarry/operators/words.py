"""Words of text lines: tokens, counts and the most frequent words.

Tokens are a line split on the space character only, empty tokens dropped;
tabs, newlines, case, punctuation and Unicode stay inside the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import tokens

WORDS_TOPIC = "words"


def tokenize(lines: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 0-based ``position`` among the line's kept tokens."""
    keep = keep if keep is not None else []
    return lines.select(*keep, F.posexplode(tokens(column)).alias("position", "word")).withColumn(
        "position", F.col("position").cast("int")
    )


def words(lines: DataFrame, column: str = "value", keys: list[str] | None = None) -> DataFrame:
    """The token column, behind the columns ``keys``, for counting."""
    return lines.select(*(keys or []), F.explode(tokens(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "value", keys: list[str] | None = None) -> DataFrame:
    """Occurrences per word (and ``keys``); partial counts are combined before the shuffle."""
    return words(lines, column, keys).groupBy(*(keys or []), "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words, ties by word (code-point order); a top-k, not a full sort."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k).select("count", "word")


WORDS_ORACLE = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_topic WHERE topic = 'words'
), t AS (
  SELECT "partition", "offset", "timestamp", unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word,
         unnest(range(len(list_filter(string_split(value, ' '), lambda x: x <> '')))) AS position
  FROM r WHERE value IS NOT NULL
), wc AS (SELECT word, count(*) AS count FROM t GROUP BY word)
"""

# Token occurrences with positions, for checking tokenize.
TOKENIZE_SQL = WORDS_ORACLE + 'SELECT "partition", "offset", CAST(position AS INTEGER) AS position, word FROM t'
# Occurrences per word, for checking word_count.
WORD_COUNT_SQL = WORDS_ORACLE + "SELECT word, count FROM wc"
# Three most frequent words, for checking top_words.
TOP_WORDS_SQL = WORDS_ORACLE + "SELECT count, word FROM wc ORDER BY count DESC, word LIMIT 3"
