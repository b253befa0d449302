"""Text and JSON-lines inputs bound to typed columns.

Lines arrive as a one-column DataFrame (``spark.read.text`` gives ``value``;
the raw tables use ``line``). Delimited lines are split without quoting;
numbers are trimmed and cast with ``try_cast``, so a bad number is null
rather than a failed job, and fields beyond the schema are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL_JSON = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_line_stream(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """New text files in ``folder`` as an unbounded stream of ``line`` rows (replayable, parallel).

    A line ends at a line feed, a carriage return, both together, or the end
    of its file. A micro-batch takes a number of files or about a number of bytes.
    """
    reader = spark.readStream
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_trigger))
    return reader.text(folder).withColumnRenamed("value", "line")


def read_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",", column: str = "line") -> DataFrame:
    """Split each line on the literal ``sep`` and bind the fields to ``schema`` by position.

    Strings are kept exactly; numeric fields are trimmed and cast, null when
    they do not parse or are missing. Adds ``_fields``, the number of
    fields, so callers can set short lines aside.
    """
    parts = F.split(F.col(column), re.escape(sep), -1)
    cols: list[Column] = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        elif isinstance(f.dataType, _NUMERIC):
            cols.append(F.trim(raw).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(raw.try_cast(f.dataType).alias(f.name))
    return lines.select(*cols, F.size(parts).alias("_fields"))


def read_named_columns(
    lines: DataFrame, names: list[str], sep: str = ",", column: str = "line", trim: bool = True
) -> DataFrame:
    """The same scan with column names chosen at run time; all strings, trimmed unless they are to stay exact."""
    parts = F.split(F.col(column), re.escape(sep), -1)
    fields = [F.get(parts, i) for i in range(len(names))]
    return lines.select(*[(F.trim(f) if trim else f).alias(n) for f, n in zip(fields, names)])


def _json_kind(t: T.DataType) -> list[str]:
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return _INTEGRAL_JSON
    if isinstance(t, T.StringType):
        return ["STRING"]
    if isinstance(t, T.BooleanType):
        return ["BOOLEAN"]
    return []


def bind_json_lines(lines: DataFrame, schema: T.StructType, column: str = "line") -> DataFrame:
    """Parse JSON-lines into ``schema`` with strict types.

    A field that is missing, null or of another JSON type becomes null;
    other fields are ignored. ``_accepted`` is false for empty lines, lines
    that are not JSON and JSON that is not an object. Lines are parsed once
    into Spark's VARIANT type and the fields read from it, all inside
    generated code.
    """
    # A field given twice counts with its last value instead of spoiling the line.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first complete value; inside brackets of both kinds, text after it is an error.
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), F.col(column), F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), F.col(column), F.lit("]")))
    parsed = lines.select(F.col(column).alias("_line"), F.when(as_element.isNotNull(), as_field).alias("_v"))
    kind = F.schema_of_variant(F.try_variant_get(F.col("_v"), "$.v", "variant"))
    accepted = F.coalesce(kind.startswith("OBJECT"), F.lit(False))
    cols = []
    for f in schema.fields:
        path = f"$.v.{f.name}"
        kinds = _json_kind(f.dataType)
        value = F.try_variant_get(F.col("_v"), path, f.dataType.simpleString())
        if kinds:
            json_type = F.schema_of_variant(F.try_variant_get(F.col("_v"), path, "variant"))
            value = F.when(json_type.isin(kinds), value)
        cols.append(F.when(accepted, value).alias(f.name))
    return parsed.select(F.col("_line"), accepted.alias("_accepted"), *cols)


def read_json_as(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """JSON-lines files bound to ``schema``: (accepted records, rejected lines)."""
    bound = bind_json_lines(read_lines(spark, path), schema)
    accepted = check_required(bound.where("_accepted").select(*schema.fieldNames()), schema.fieldNames())
    return accepted, bound.where(~F.col("_accepted")).select(F.col("_line").alias("line"))


def check_required(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail early when a schema lacks a required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}; have {df.columns}")
    return df
