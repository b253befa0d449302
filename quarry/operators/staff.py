"""Employee records from JSON lines: typed binding, quarantine and simple projections.

Each line should be one JSON object with ``name`` (string), ``age``,
``depId``, ``salary`` (integers) and ``gender`` (string). A missing or null
field, or one whose JSON value has another type, becomes null; other fields
are ignored. Empty lines and lines that are not a JSON object are rejected.
Lines are parsed once into Spark's semi-structured VARIANT type, so the JSON
type of each field can be checked inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.text import bind_json_lines, check_required

STAFF_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("depId", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("salary", T.LongType()),
    ]
)
STAFF_FIELDS = [f.name for f in STAFF_SCHEMA.fields]


def classify_staff(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every line with ``accepted`` and the five typed fields (null when rejected)."""
    bound = bind_json_lines(lines, STAFF_SCHEMA, column)
    return bound.select(F.col("_line").alias("line"), F.col("_accepted").alias("accepted"), *STAFF_FIELDS)


def staff_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """Accepted records with the five typed fields; repeated lines give repeated rows."""
    typed = classify_staff(lines, column).where("accepted").select(*STAFF_FIELDS)
    return check_required(typed, STAFF_FIELDS)


def staff_rejects(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines that are empty, not JSON or not a JSON object."""
    return classify_staff(lines, column).where(~F.col("accepted")).select("line")


def name_labels(people: DataFrame, prefix: str = "name:") -> DataFrame:
    """``prefix`` + name; a null name gives a null label."""
    return people.select(F.concat(F.lit(prefix), F.col("name")).alias("label"))


def teen_members(people: DataFrame, lo: int = 13, hi: int = 19) -> DataFrame:
    """People aged ``lo`` to ``hi`` (both included) with a name label."""
    return people.where(F.col("age").between(lo, hi)).select(
        "name", "age", F.concat(F.lit("name:"), F.col("name")).alias("label")
    )


def rows_to_map(people: DataFrame, columns: list[str]) -> DataFrame:
    """Chosen columns as a name -> text map (values cast to string so types may mix)."""
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return people.select(F.create_map(*pairs).alias("values"))


def vertex_table(people: DataFrame) -> DataFrame:
    """Distinct people as graph vertices: a stable id, the digest of all fields, and nested attributes."""
    distinct = people.distinct()
    return distinct.select(
        F.sha2(F.to_json(F.struct(*STAFF_FIELDS)), 256).alias("id"),
        F.struct("name", "age").alias("attr"),
        F.struct("depId", "gender", "salary").alias("props"),
    )


def sql_over_views(spark: SparkSession, people: DataFrame) -> DataFrame:
    """Name the people table, query it with SQL and chain one result into the next.

    The first query selects teenagers into a view; the second reports, per
    department, how many there are and their average salary.
    """
    people.createOrReplaceTempView("staff")
    spark.sql("SELECT name, age, depId, salary FROM staff WHERE age BETWEEN 13 AND 19").createOrReplaceTempView(
        "staff_teens"
    )
    return spark.sql(
        "SELECT depId, count(*) AS teens, avg(salary) AS avg_salary FROM staff_teens GROUP BY depId"
    )


STAFF_ORACLE = """
WITH j AS (
  SELECT line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END AS js FROM staff_json
), s AS (
  SELECT CASE WHEN json_type(js, '$.name') = 'VARCHAR' THEN js ->> '$.name' END AS name,
         CASE WHEN json_type(js, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js ->> '$.age' AS BIGINT) END AS age,
         CASE WHEN json_type(js, '$.depId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js ->> '$.depId' AS BIGINT) END AS depId,
         CASE WHEN json_type(js, '$.gender') = 'VARCHAR' THEN js ->> '$.gender' END AS gender,
         CASE WHEN json_type(js, '$.salary') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js ->> '$.salary' AS BIGINT) END AS salary
  FROM j WHERE js IS NOT NULL
)
"""
# Typed employee records, for checking staff_ingest.
STAFF_INGEST_SQL = STAFF_ORACLE + "SELECT * FROM s"
# Teenagers with labels, for checking teen_members.
TEEN_MEMBERS_SQL = STAFF_ORACLE + "SELECT name, age, 'name:' || name AS label FROM s WHERE age BETWEEN 13 AND 19"
# Name labels, for checking name_labels.
NAME_LABELS_SQL = STAFF_ORACLE + "SELECT 'name:' || name AS label FROM s"
# Teenagers as name/age maps, for checking rows_to_map.
ROWS_TO_MAP_SQL = STAFF_ORACLE + """
SELECT MAP {'name': name, 'age': CAST(age AS VARCHAR)} AS "values" FROM s WHERE age BETWEEN 13 AND 19
"""
# Lines set aside by the reader, for checking staff_rejects.
STAFF_REJECTS_SQL = """
SELECT line FROM staff_json
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)
"""
