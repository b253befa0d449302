"""Sales reports over order headers, order lines and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import baskets, sales
from quarry.session import scratch_path
from quarry.sources.tables import load, load_delimited


def _inputs(spark: SparkSession, tables_dir: str, read=load):
    return (
        read(spark, tables_dir, "order_headers"),
        read(spark, tables_dir, "order_lines"),
        read(spark, tables_dir, "calendar_days"),
    )


def sales_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly report: distinct orders and net amount per year-month, ascending.

    The report and the rows set aside are written first; the report is read back.
    """
    return spark.read.parquet(write_sales_report(spark, tables_dir)["report"]).orderBy("period")


def sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly report: distinct orders and net amount per calendar year."""
    return sales.sales_by_year(*_inputs(spark, tables_dir))


def sales_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and month: distinct orders and net amount."""
    return sales.sales_by_location(*_inputs(spark, tables_dir))


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined fact rows behind the sales reports."""
    return sales.sales_lines(*_inputs(spark, tables_dir))


def sales_highlights(spark: SparkSession, tables_dir: str, delimited: bool = False) -> DataFrame:
    """Largest order and best-selling item of every month.

    With ``delimited`` the inputs are folders of comma-separated text files
    without headers: ``order_headers``, ``order_lines`` and ``calendar_days``.
    """
    return sales.sales_highlights(*_inputs(spark, tables_dir, load_delimited if delimited else load))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items bought in the same order, for cross-selling."""
    return baskets.items_bought_together(load(spark, tables_dir, "order_lines"))


def write_sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Run the monthly report and write it, with the set-aside rows, as Parquet tables.

    Returns the folders written: ``report``, ``rejected_headers`` and
    ``rejected_lines``. They must not exist yet.
    """
    out_dir = out_dir or scratch_path(spark, "sales-report")
    headers, lines, calendar = _inputs(spark, tables_dir)
    paths = {
        "report": f"{out_dir}/report",
        "rejected_headers": f"{out_dir}/rejected_headers",
        "rejected_lines": f"{out_dir}/rejected_lines",
    }
    sales.sales_by_period(headers, lines, calendar).write.parquet(paths["report"])
    sales.rejected_headers(headers).write.parquet(paths["rejected_headers"])
    sales.rejected_lines(lines).write.parquet(paths["rejected_lines"])
    return paths
