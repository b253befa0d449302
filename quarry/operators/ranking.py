"""Votes per (subject, teacher) and rankings of teachers within a subject.

A vote line is ``subject teacher`` split on single spaces; later fields are
ignored, and lines with fewer than two fields or an empty subject or teacher
are dropped. Text is exact, so ``physics`` and ``Physics`` are different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import field, fields
from quarry.operators.ranks import dense_rank_within, rank_within, row_number_within


def parse_votes(lines: DataFrame, column: str = "line") -> DataFrame:
    parts = F.col("_f")
    return (
        lines.select(fields(column, " ").alias("_f"))
        .select(field(parts, 0).alias("subject"), field(parts, 1).alias("teacher"))
        .where(F.col("teacher").isNotNull() & (F.col("subject") != "") & (F.col("teacher") != ""))
    )


def pair_counts(votes: DataFrame) -> DataFrame:
    """Votes per (subject, teacher); repeated lines each count."""
    return votes.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("counts"))


def dense_rank_in_group(counts: DataFrame) -> DataFrame:
    """Ties share a rank and the next rank follows without a gap."""
    return dense_rank_within(counts, ["subject"], "counts")


def rank_in_group(counts: DataFrame) -> DataFrame:
    """Ties share a rank and leave a gap after them."""
    return rank_within(counts, ["subject"], "counts")


def row_number_in_group(counts: DataFrame) -> DataFrame:
    """Every teacher gets its own position; ties go by teacher name."""
    return row_number_within(counts, ["subject"], "counts", "teacher")


_ORACLE_COUNTS = """
WITH p AS (SELECT string_split(line, ' ') AS f FROM votes),
v AS (SELECT f[1] AS subject, f[2] AS teacher FROM p WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''),
c AS (SELECT subject, teacher, count(*) AS counts FROM v GROUP BY subject, teacher)
"""

# Votes per pair, for checking pair_counts.
PAIR_COUNTS_SQL = _ORACLE_COUNTS + "SELECT * FROM c"

# Dense ranking per subject, for checking subject_teacher_rank.
SUBJECT_TEACHER_RANK_SQL = _ORACLE_COUNTS + """
SELECT *, CAST(dense_rank() OVER (PARTITION BY subject ORDER BY counts DESC) AS INTEGER) AS rank FROM c
"""

# Ranking with gaps per subject, for checking rank_in_group.
RANK_IN_GROUP_SQL = _ORACLE_COUNTS + """
SELECT *, CAST(rank() OVER (PARTITION BY subject ORDER BY counts DESC) AS INTEGER) AS rank FROM c
"""

# Row numbers per subject, ties by teacher, for checking row_number_in_group.
ROW_NUMBER_IN_GROUP_SQL = _ORACLE_COUNTS + """
SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher) AS INTEGER) AS rank
FROM c
"""
