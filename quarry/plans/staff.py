"""Employee records read from JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import staff
from quarry.session import scratch_path
from quarry.sources.tables import load

# Columns read as text for the label report, chosen at run time.
LABEL_COLUMNS = ["name", "age"]


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.staff_records(load(spark, tables_dir, "staff_json"))


def staff_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed records and rejected lines; return the records, registered as the ``staff`` view for SQL."""
    people = spark.read.schema(staff.STAFF_SCHEMA).parquet(write_staff(spark, tables_dir)["accepted"])
    people.createOrReplaceTempView("staff")
    return people


def staff_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are empty, not JSON or not a JSON object, for quarantine."""
    return staff.staff_rejects(load(spark, tables_dir, "staff_json"))


def write_staff(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Write accepted records as a typed table and rejected lines to quarantine, in new folders."""
    out_dir = out_dir or scratch_path(spark, "staff")
    lines = load(spark, tables_dir, "staff_json")
    paths = {"accepted": f"{out_dir}/accepted", "rejected": f"{out_dir}/rejected"}
    staff.staff_records(lines).write.parquet(paths["accepted"])
    staff.staff_rejects(lines).write.parquet(paths["rejected"])
    return paths


def teen_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.teen_members(_people(spark, tables_dir))


def name_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels from records projected under a run-time list of text columns."""
    people = _people(spark, tables_dir)
    as_text = people.select(*[F.col(c).cast("string").alias(c) for c in LABEL_COLUMNS])
    return staff.name_labels(as_text)


def rows_to_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.rows_to_map(staff.teen_members(_people(spark, tables_dir)), ["name", "age"])


def vertex_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.vertex_table(_people(spark, tables_dir))


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over the written records, so that several statements parse the lines only once."""
    return staff.sql_over_views(spark, staff_ingest(spark, tables_dir))
