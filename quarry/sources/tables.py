"""Loading the raw tables of a data folder, one Parquet file (or folder) per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.text import read_delimited, read_lines

# Declared schemas of the raw inputs. Reading with them fails fast on a changed
# layout instead of producing wrong columns further down.
ORDER_HEADERS = T.StructType(
    [
        T.StructField("ordernumber", T.StringType()),
        T.StructField("locationid", T.StringType()),
        T.StructField("dateid", T.StringType()),
    ]
)
ORDER_LINES = T.StructType(
    [
        T.StructField("ordernumber", T.StringType()),
        T.StructField("rownum", T.IntegerType()),
        T.StructField("itemid", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
    ]
)
CALENDAR_DAYS = T.StructType(
    [
        T.StructField("dateid", T.StringType()),
        T.StructField("years", T.IntegerType()),
        T.StructField("theyear", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("ten_day", T.IntegerType()),
        T.StructField("halfmonth", T.IntegerType()),
    ]
)
TEXT_LINES = T.StructType([T.StructField("line", T.StringType())])

SCHEMAS = {
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "calendar_days": CALENDAR_DAYS,
    "search_log": TEXT_LINES,
    "ip_rules": TEXT_LINES,
    "staff_json": TEXT_LINES,
    "votes": TEXT_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def load_delimited(spark: SparkSession, folder: str, name: str, sep: str = ",") -> DataFrame:
    """Table ``name`` from headerless text files at ``folder/name``, bound to its declared schema by position.

    An empty field is an empty text, or null where the column holds numbers.
    """
    return read_delimited(read_lines(spark, os.path.join(folder, name)), SCHEMAS[name], sep).drop("_fields")
