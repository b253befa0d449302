"""What the columns of a delimited source hold, before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.text import read_named_columns


def column_profile(lines: DataFrame, names: list[str], sep: str = ",", column: str = "line") -> DataFrame:
    """One row per name: how many lines have a value, how many different ones, and the most frequent.

    A line's fields take the names in order. Too few fields, or an empty one,
    count as missing. Equally frequent values go by code-point order. A table
    without lines has a row per name too.
    """
    if not names:
        raise ValueError("name at least one column")
    # Columns go by number here, so that names may hold any characters and differ in case only.
    numbers = range(1, len(names) + 1)
    values = read_named_columns(lines, [str(i) for i in numbers], sep, column, trim=False)
    cells = values.select(F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(str(i)).alias("value")) for i in numbers])).alias("cell"))
    value = F.nullif(F.col("cell.value"), F.lit("")).alias("value")
    counts = cells.groupBy(F.col("cell.position").alias("position"), value).agg(F.count(F.lit(1)).alias("lines"))
    none = lines.sparkSession.range(1, len(names) + 1).select(F.col("id").cast("int").alias("position"), F.lit(0).alias("lines"))
    filled = F.col("value").isNotNull()
    top = F.min(F.when(filled, F.struct(-F.col("lines"), "value")))
    return (
        counts.unionByName(none, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.coalesce(F.sum(F.when(filled, F.col("lines"))), F.lit(0)).alias("filled"),
            F.coalesce(F.sum(F.when(~filled, F.col("lines"))), F.lit(0)).alias("missing"),
            F.count("value").alias("distinct_values"),
            top["value"].alias("top_value"),
            F.coalesce(-top["col1"], F.lit(0)).alias("top_count"),
        )
        .select(F.get(F.lit(list(names)), F.col("position") - 1).alias("column_name"), "*")
    )


# Profile of the search log under its six usual names, for checking column_profile.
COLUMN_PROFILE_SQL = """
WITH names AS (
  SELECT unnest(['date', 'user_id', 'keyword', 'city', 'platform', 'version']) AS column_name, unnest(range(1, 7)) AS position
), cells AS (
  SELECT column_name, position, nullif(string_split(line, ',')[position], '') AS value FROM names, search_log
), tops AS (
  SELECT position, value, count(*) AS n, row_number() OVER (PARTITION BY position ORDER BY count(*) DESC, value) AS place
  FROM cells WHERE value IS NOT NULL GROUP BY position, value
)
SELECT c.column_name, CAST(c.position AS INTEGER), count(c.value), count(*) - count(c.value), count(DISTINCT c.value),
       any_value(t.value), coalesce(any_value(t.n), 0)
FROM cells c LEFT JOIN tops t ON t.position = c.position AND t.place = 1 GROUP BY c.column_name, c.position
"""
