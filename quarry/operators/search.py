"""Search-log reports: typed ingestion, allow-list filtering, unique visitors and rankings.

A raw line is ``date,user_id,keyword,city,platform,version``. Field text is
kept exactly; fields after the sixth are ignored. A line is rejected when it
has fewer than six fields, an empty user or a date that is not ``yyyy-M-d``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import field, fields, parse_ymd
from quarry.operators.ranks import row_number_within

SEARCH_FIELDS = ["date", "user_id", "keyword", "city", "platform", "version"]

# Allow-lists of the daily search report: one city, one platform, four app versions.
DEFAULT_ALLOWED = {
    "city": ["harbourton"],
    "platform": ["android"],
    "version": ["1.0", "1.1", "1.2", "1.3"],
}


def parse_search_log(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every input line with ``status`` (ok or rejected), ``reason`` and its typed fields.

    Rejected lines keep their text and null fields; the first reason that
    applies wins: ``too_few_fields``, ``empty_user``, ``bad_date``. Each
    line is split once; the fields are read from the array.
    """
    staged = lines.select(F.col(column).alias("line"), fields(column, ",").alias("_f")).withColumn(
        "_date", parse_ymd(field(F.col("_f"), 0))
    )
    parts = F.col("_f")
    reason = (
        F.when(F.col("line").isNull() | (F.size(parts) < 6), F.lit("too_few_fields"))
        .when(field(parts, 1) == "", F.lit("empty_user"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
    )
    judged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    typed = [F.when(ok, F.col("_date")).alias("date")] + [
        F.when(ok, field(parts, i)).alias(name) for i, name in enumerate(SEARCH_FIELDS) if i > 0
    ]
    return judged.select(
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(~ok, F.col("line")).alias("line"),
        *typed,
    )


def accepted_searches(lines: DataFrame) -> DataFrame:
    """The typed rows of the lines that parse."""
    return parse_search_log(lines).where(F.col("status") == "ok").select(*SEARCH_FIELDS)


def rejected_searches(lines: DataFrame) -> DataFrame:
    """The lines that do not parse, with the reason, for quarantine."""
    return parse_search_log(lines).where(F.col("status") == "rejected").select("reason", "line")


def _allowed(column: str, values: list[str]) -> Column:
    if not values:
        return F.lit(False)
    return F.col(column).isin(list(values))


# Lists up to this length become IN predicates; longer ones a broadcast semi join.
IN_LIST_MAX = 1000
BROADCAST_LIST_MAX = 1_000_000


def filter_allowed(searches: DataFrame, allowed: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows whose every listed column holds one of its allowed values (exact match).

    An empty list keeps nothing. Short lists become ``IN`` predicates that
    Spark evaluates inside generated code (and pushes into scans); a long
    list becomes a one-column table joined with ``left_semi``.
    """
    allowed = DEFAULT_ALLOWED if allowed is None else allowed
    cond = F.lit(True)
    long_lists = {}
    for column, values in allowed.items():
        if len(values) > IN_LIST_MAX:
            long_lists[column] = values
        else:
            cond = cond & _allowed(column, values)
    out = searches.where(cond)
    spark = searches.sparkSession
    for column, values in long_lists.items():
        table = spark.createDataFrame([(v,) for v in dict.fromkeys(values)], f"{column} string")
        # the list is already held in the driver's memory; broadcast it unless it is very long
        out = out.join(F.broadcast(table) if len(values) <= BROADCAST_LIST_MAX else table, column, "left_semi")
    return out.select(*searches.columns)


def keyword_uv(searches: DataFrame) -> DataFrame:
    """Distinct users per (date, keyword).

    Spark plans the distinct count in two steps, the first keyed by
    (date, keyword, user), so a popular keyword is spread over many tasks.
    """
    return searches.groupBy("date", "keyword").agg(F.count_distinct("user_id").alias("uv"))


def keyword_uv_approx(searches: DataFrame, log2_size: int = 12) -> DataFrame:
    """Estimated distinct users per (date, keyword) from mergeable sketches, which start small and grow with their users."""
    return searches.groupBy("date", "keyword").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log2_size))).alias("uv")
    )


def rank_keywords(uv: DataFrame) -> DataFrame:
    """Number each day's keywords 1, 2, ... from least to most searched, ties by keyword.

    Computed from per-day counts of each uv value and bucketed positions
    inside ties, so a day with millions of keywords is numbered by many
    tasks rather than sorted by one.
    """
    return row_number_within(uv, ["date"], "uv", "keyword", descending=False).select("date", "keyword", "uv", "rank")


def top_keywords(uv: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` keywords with most users per day, ties by keyword; position 1 is the highest.

    The filter on the row number lets Spark cut each day to ``n`` rows before
    and after the shuffle.
    """
    w = Window.partitionBy("date").orderBy(F.col("uv").desc(), F.col("keyword").asc())
    return uv.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


_ORACLE_PARSED = """
WITH p AS (
  SELECT line, string_split(line, ',') AS f FROM search_log
), t AS (
  SELECT line, f,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS d
  FROM p
), s AS (
  SELECT line,
         CASE WHEN line IS NULL OR len(f) < 6 THEN 'too_few_fields'
              WHEN f[2] = '' THEN 'empty_user'
              WHEN d IS NULL THEN 'bad_date' END AS reason,
         d, f
  FROM t
), ok AS (
  SELECT d AS date, f[2] AS user_id, f[3] AS keyword, f[4] AS city, f[5] AS platform, f[6] AS version
  FROM s WHERE reason IS NULL
), allowed AS (
  SELECT * FROM ok
  WHERE city = 'harbourton' AND platform = 'android' AND version IN ('1.0', '1.1', '1.2', '1.3')
), uv AS (
  SELECT date, keyword, count(DISTINCT user_id) AS uv FROM allowed GROUP BY date, keyword
)
"""

# Typed ingestion with reasons, for checking search_log_ingest.
SEARCH_LOG_INGEST_SQL = _ORACLE_PARSED + """
SELECT CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NOT NULL THEN line END AS line,
       CASE WHEN reason IS NULL THEN d END AS date,
       CASE WHEN reason IS NULL THEN f[2] END AS user_id,
       CASE WHEN reason IS NULL THEN f[3] END AS keyword,
       CASE WHEN reason IS NULL THEN f[4] END AS city,
       CASE WHEN reason IS NULL THEN f[5] END AS platform,
       CASE WHEN reason IS NULL THEN f[6] END AS version
FROM s
"""

# Allowed search rows, for checking filter_allowed_searches.
FILTER_ALLOWED_SEARCHES_SQL = _ORACLE_PARSED + "SELECT * FROM allowed"

# Distinct users per day and keyword, for checking keyword_uv.
KEYWORD_UV_SQL = _ORACLE_PARSED + "SELECT * FROM uv"

# Daily keyword numbering by ascending users, for checking keyword_uv_rank.
KEYWORD_UV_RANK_SQL = _ORACLE_PARSED + """
SELECT date, keyword, uv,
       CAST(row_number() OVER (PARTITION BY date ORDER BY uv, keyword) AS INTEGER) AS rank
FROM uv
"""

# Two most searched keywords per day, for checking top_keywords.
TOP_KEYWORDS_SQL = _ORACLE_PARSED + """
SELECT * FROM (
  SELECT date, keyword, uv,
         CAST(row_number() OVER (PARTITION BY date ORDER BY uv DESC, keyword) AS INTEGER) AS position
  FROM uv
) WHERE position <= 2
"""
