"""IPv4 range rules and the province of an address.

A rule line is pipe-separated; fields 2 and 3 (from 0) are the numeric range,
both ends included, and field 6 the province. Lines whose range ends are not
integers (spaces trimmed) or that lack field 6 are ignored. Kept rules must
not overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import field, fields, ipv4_to_long
from quarry.operators.joins import broadcast_if_small

_INTEGER = r"^[+-]?[0-9]+\z"
UNKNOWN = "unknown"
# Rule rows (after spreading over address buckets) that may still be broadcast.
RULE_ROWS = 5_000_000


def _classify_rules(lines: DataFrame, column: str = "line") -> DataFrame:
    lines = lines.withColumn("_f", fields(column, "|"))
    parts = F.col("_f")
    start_txt = F.trim(field(parts, 2))
    end_txt = F.trim(field(parts, 3))
    start, end = start_txt.try_cast("bigint"), end_txt.try_cast("bigint")
    reason = (
        F.when(F.col(column).isNull() | (F.size(parts) < 7), F.lit("too_few_fields"))
        .when(~F.coalesce(start_txt.rlike(_INTEGER), F.lit(False)) | start.isNull(), F.lit("bad_start"))
        .when(~F.coalesce(end_txt.rlike(_INTEGER), F.lit(False)) | end.isNull(), F.lit("bad_end"))
    )
    return lines.select(
        F.col(column).alias("line"),
        F.when(reason.isNull(), start).alias("start_ip"),
        F.when(reason.isNull(), end).alias("end_ip"),
        F.when(reason.isNull(), field(parts, 6)).alias("province"),
        reason.alias("reason"),
    )


def parse_ip_rules(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct kept rules: ``start_ip, end_ip, province`` (no overlap check)."""
    return (
        _classify_rules(lines, column)
        .where(F.col("reason").isNull())
        .select("start_ip", "end_ip", "province")
        .distinct()
    )


def ignored_rule_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Rule lines that were not kept, with the reason."""
    return _classify_rules(lines, column).where(F.col("reason").isNotNull()).select("line", "reason")


def overlapping_rules(rules: DataFrame) -> DataFrame:
    """Rules that start at or before the end of an earlier-starting rule.

    The rules table is a fixed, small lookup, so one ordered pass over it is
    enough: a rule overlaps when the running maximum end of the rules before
    it reaches its start.
    """
    w = Window.orderBy("start_ip", "end_ip").rowsBetween(Window.unboundedPreceding, -1)
    return rules.withColumn("prev_max_end", F.max("end_ip").over(w)).where(
        F.col("prev_max_end") >= F.col("start_ip")
    )


def read_ip_ranges(lines: DataFrame, column: str = "line") -> DataFrame:
    """Kept rules, after checking that no two overlap (raises ``ValueError`` if they do)."""
    rules = parse_ip_rules(lines, column)
    clash = overlapping_rules(rules).limit(5).collect()
    if clash:
        raise ValueError(f"IP range rules overlap: {[r.asDict() for r in clash]}")
    return rules


# Smallest bucket width (as a bit shift) allowed: the bucket table then has
# at most (number of rules + 2**(32 - shift)) rows for non-overlapping rules.
MIN_SHIFT = 12


def rule_buckets(rules: DataFrame, shift: int = 16) -> DataFrame:
    """Every rule listed under each ``2**shift``-wide address bucket it touches.

    Rules do not overlap, so a bucket is shared only by the rules that start
    or end inside it, and the table has at most ``rules + 2**(32 - shift)``
    rows (65,536 plus the rules at the default shift). Broadcast when small
    enough (the check reads at most the bound); otherwise left for a
    shuffle join on the bucket.
    """
    if not MIN_SHIFT <= shift <= 32:
        raise ValueError(f"shift must be between {MIN_SHIFT} and 32, got {shift}")
    # Only the part of a rule within IPv4 can match an address.
    inside = rules.withColumns(
        {"start_ip": F.greatest("start_ip", F.lit(0)), "end_ip": F.least("end_ip", F.lit((1 << 32) - 1))}
    ).where("start_ip <= end_ip")
    buckets = inside.select(
        F.col("start_ip").alias("_start"),
        F.col("end_ip").alias("_end"),
        F.col("province").alias("_province"),
        F.explode(F.sequence(F.shiftright("start_ip", shift), F.shiftright("end_ip", shift))).alias(
            "_bucket"
        ),
    )
    return broadcast_if_small(buckets, RULE_ROWS)


def locate_with_buckets(
    rows: DataFrame, buckets: DataFrame, ip_column: str = "ip", shift: int = 16, unknown: str = UNKNOWN
) -> DataFrame:
    """``locate_ip`` with rule buckets prepared once by ``rule_buckets`` (e.g. for every micro-batch)."""
    with_num = rows.withColumn("ip_num", ipv4_to_long(ip_column)).withColumn(
        "_row_bucket", F.shiftright("ip_num", shift)
    )
    joined = with_num.join(
        buckets,
        (F.col("_row_bucket") == F.col("_bucket")) & F.col("ip_num").between(F.col("_start"), F.col("_end")),
        "left",
    )
    return joined.withColumn("province", F.coalesce(F.col("_province"), F.lit(unknown))).drop(
        "_start", "_end", "_province", "_bucket", "_row_bucket"
    )


def locate_ip(
    rows: DataFrame, rules: DataFrame, ip_column: str = "ip", shift: int = 16, unknown: str = UNKNOWN
) -> DataFrame:
    """Add ``ip_num`` and ``province`` to each row by range lookup.

    A range join made an equi-join: every rule is listed under each
    ``2**shift``-wide address bucket it touches, rows join on their address's
    bucket and then keep the rule whose range holds the address. Rules do not
    overlap, so a row matches at most one. Malformed addresses and misses get
    ``unknown``. The bucketed rules are broadcast when small enough; otherwise
    the join shuffles on the bucket.
    """
    return locate_with_buckets(rows, rule_buckets(rules, shift), ip_column, shift, unknown)


RULES_CTES = """
, rp AS (
  SELECT line, string_split(line, '|') AS f FROM ip_rules
), rules AS (
  SELECT DISTINCT CAST(trim(f[3]) AS BIGINT) AS start_ip, CAST(trim(f[4]) AS BIGINT) AS end_ip, f[7] AS province
  FROM rp
  WHERE len(f) >= 7 AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+') AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+')
)
"""

# Kept rules, for checking read_ip_ranges.
READ_IP_RANGES_SQL = "WITH _none AS (SELECT 1)" + RULES_CTES + "SELECT * FROM rules"

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]|[0-9])"

LOCATED_ORACLE = """
, n AS (
  SELECT v.*,
         CASE WHEN regexp_full_match(ip, '{o}\\.{o}\\.{o}\\.{o}')
              THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                 + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
  FROM v
), located AS (
  SELECT n.*, coalesce(rules.province, 'unknown') AS province
  FROM n LEFT JOIN rules ON n.ip_num BETWEEN rules.start_ip AND rules.end_ip
)
""".replace("{o}", _OCTET)

# Ignored rule lines with reasons, for checking ignored_rules.
IGNORED_RULES_SQL = """
WITH rp AS (SELECT line, string_split(line, '|') AS f FROM ip_rules)
SELECT line,
       CASE WHEN line IS NULL OR len(f) < 7 THEN 'too_few_fields'
            WHEN NOT coalesce(regexp_full_match(trim(f[3]), '[+-]?[0-9]+'), false) THEN 'bad_start'
            ELSE 'bad_end' END AS reason
FROM rp
WHERE line IS NULL OR len(f) < 7 OR NOT coalesce(regexp_full_match(trim(f[3]), '[+-]?[0-9]+'), false)
   OR NOT coalesce(regexp_full_match(trim(f[4]), '[+-]?[0-9]+'), false)
"""
