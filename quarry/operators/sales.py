"""Star-schema sales: order headers, order lines and a calendar of days.

Identical repeated rows count once. A header's date is its ``dateid`` read as
``yyyy-M-d`` (padding optional); headers without a readable date, lines
without a header and dates missing from the calendar drop out. Amounts are
money, summed as ``decimal(18,2)``; returns are negative and net off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import parse_ymd
from quarry.operators.joins import broadcast_if_small

MONEY = "decimal(18,2)"
# A calendar has one row per day, so a few hundred years of days are still small.
CALENDAR_ROWS = 200_000


def clean_headers(headers: DataFrame) -> DataFrame:
    """Distinct headers with a parsed ``order_date``.

    Copies of a header share its order number, so de-duplicating on it is the
    same as on the whole row, and leaves the rows hash-partitioned on the key
    the lines join on.
    """
    return (
        headers.dropDuplicates(["ordernumber"])
        .select("ordernumber", "locationid", "dateid", parse_ymd("dateid").alias("order_date"))
    )


def rejected_headers(headers: DataFrame) -> DataFrame:
    """Headers whose date is missing or unreadable, with the reason."""
    return (
        headers.dropDuplicates(["ordernumber"])
        .where(parse_ymd("dateid").isNull())
        .withColumn("reason", F.when(F.col("dateid").isNull(), "null_date").otherwise("bad_date"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines whose amount is missing: they join but add nothing to the totals."""
    return lines.where(F.col("amount").isNull()).withColumn("reason", F.lit("null_amount"))


def sales_lines(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows: each distinct order line with its header and calendar day.

    Lines are hash-partitioned on the order number once; the de-duplication
    and the join with the headers both reuse that partitioning. The calendar
    is a bounded dimension and is broadcast.
    """
    days = calendar.select(
        parse_ymd("dateid").alias("order_date"), "years", "theyear"
    ).where(F.col("order_date").isNotNull())
    dated = clean_headers(headers).where(F.col("order_date").isNotNull()).join(
        broadcast_if_small(days, CALENDAR_ROWS), "order_date"
    )
    distinct_lines = lines.repartition("ordernumber").distinct()
    return distinct_lines.join(dated, "ordernumber").select(
        "ordernumber",
        "rownum",
        "itemid",
        "number",
        F.col("amount").cast(MONEY).alias("amount"),
        "locationid",
        "order_date",
        "years",
        "theyear",
    )


def sales_report(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct orders and net amount per ``keys``.

    Aggregates per (keys, order) first, which needs no shuffle on data already
    partitioned by order number, then per ``keys`` over one row per order.
    """
    per_order = facts.groupBy(*keys, "ordernumber").agg(F.sum("amount").alias("_amount"))
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_amount").cast(MONEY).alias("total_amount"),
    )


def sales_by_calendar(headers: DataFrame, lines: DataFrame, calendar: DataFrame, grain: list[str]) -> DataFrame:
    """Distinct orders and net amount per any calendar attributes (e.g. ``["theyear", "quarter"]``).

    The grain is a parameter: any columns of the calendar table, such as
    ``years`` (yyyyMM), ``theyear``, ``quarter``, ``week`` or ``ten_day``.
    """
    days = calendar.select(parse_ymd("dateid").alias("order_date"), *grain).where(F.col("order_date").isNotNull())
    dated = clean_headers(headers).where(F.col("order_date").isNotNull()).join(
        broadcast_if_small(days, CALENDAR_ROWS), "order_date"
    )
    facts = lines.repartition("ordernumber").distinct().join(dated, "ordernumber").select(
        "ordernumber", F.col("amount").cast(MONEY).alias("amount"), *grain
    )
    return sales_report(facts, grain)


def sales_by_period(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month (``years``, yyyyMM): distinct orders and net amount, by month."""
    facts = sales_lines(headers, lines, calendar)
    return (
        sales_report(facts, ["years"])
        .select(F.col("years").alias("period"), "total_orders", "total_amount")
        .orderBy("period")
    )


def sales_by_year(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar year: distinct orders and net amount."""
    facts = sales_lines(headers, lines, calendar)
    return sales_report(facts, ["theyear"]).select(
        F.col("theyear").alias("year"), "total_orders", "total_amount"
    )


def sales_by_location(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per store and month: distinct orders and net amount; a null store is its own group."""
    facts = sales_lines(headers, lines, calendar)
    return sales_report(facts, ["locationid", "years"]).select(
        "locationid", F.col("years").alias("period"), "total_orders", "total_amount"
    )


def sales_highlights(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per month the order and the item with the highest net amount, ties in code-point order.

    Each line counts for its order and for its item in one aggregation; the best
    of a month are then minima over one row per order and item, not a sort.
    """
    named = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("name")) for k, c in (("order", "ordernumber"), ("item", "itemid"))]))
    totals = (
        sales_lines(headers, lines, calendar)
        .select("years", named.alias("of"), "amount")
        .groupBy("years", "of.kind", "of.name")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"))
    )
    best = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct((-F.col("amount")).alias("negative"), "name")))
    months = totals.groupBy(F.col("years").alias("period")).agg(best("order").alias("o"), best("item").alias("i"))
    return months.select(
        "period",
        F.col("o.name").alias("top_order"),
        (-F.col("o.negative")).cast(MONEY).alias("top_order_amount"),
        F.col("i.name").alias("top_item"),
        (-F.col("i.negative")).cast(MONEY).alias("top_item_amount"),
    )


_ORACLE_INPUTS = """
WITH h AS (
  SELECT DISTINCT ordernumber, locationid, dateid FROM order_headers
), hd AS (
  SELECT ordernumber, locationid,
         CASE WHEN regexp_full_match(dateid, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(dateid, '%Y-%m-%d') AS DATE) END AS order_date
  FROM h
), l AS (
  SELECT DISTINCT * FROM order_lines
), c AS (
  SELECT CAST(strptime(dateid, '%Y-%m-%d') AS DATE) AS order_date, years, theyear FROM calendar_days
), f AS (
  SELECT l.ordernumber, l.rownum, l.itemid, l.number, CAST(l.amount AS DECIMAL(18,2)) AS amount,
         hd.locationid, hd.order_date, c.years, c.theyear
  FROM l JOIN hd ON l.ordernumber = hd.ordernumber JOIN c ON hd.order_date = c.order_date
)
"""

# Monthly sales report over the raw tables, for checking sales_by_period.
SALES_BY_PERIOD_SQL = _ORACLE_INPUTS + """
SELECT years AS period, count(DISTINCT ordernumber) AS total_orders,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM f GROUP BY years ORDER BY period
"""

# Yearly sales report, for checking sales_by_year.
SALES_BY_YEAR_SQL = _ORACLE_INPUTS + """
SELECT theyear AS year, count(DISTINCT ordernumber) AS total_orders,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM f GROUP BY theyear
"""

# Sales per store and month, for checking sales_by_location.
SALES_BY_LOCATION_SQL = _ORACLE_INPUTS + """
SELECT locationid, years AS period, count(DISTINCT ordernumber) AS total_orders,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM f GROUP BY locationid, years
"""

# The joined fact rows, for checking sales_lines.
SALES_LINES_SQL = _ORACLE_INPUTS + """
SELECT ordernumber, rownum, itemid, number, amount, locationid, order_date, years, theyear FROM f
"""

# The largest order and best-selling item of each month, for checking sales_highlights.
SALES_HIGHLIGHTS_SQL = _ORACLE_INPUTS + """
, o AS (SELECT years, ordernumber, coalesce(sum(amount), 0) AS amount FROM f GROUP BY years, ordernumber)
, i AS (SELECT years, itemid, coalesce(sum(amount), 0) AS amount FROM f GROUP BY years, itemid)
SELECT a.years AS period, ordernumber AS top_order, CAST(a.amount AS DECIMAL(18,2)) AS top_order_amount,
       itemid AS top_item, CAST(b.amount AS DECIMAL(18,2)) AS top_item_amount
FROM (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY years ORDER BY amount DESC, ordernumber) = 1) a
JOIN (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY years ORDER BY amount DESC, itemid) = 1) b ON a.years = b.years
"""
