"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    Later steps then start from the files, on whichever executors are left.
    Grouped rows that are joined with many rows per key are stored first too:
    Spark splits a very frequent key over tasks only if both sides of the join
    are shuffled for it, and not if one side was grouped in the same stage.
    """
    path = scratch_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, by: list[str], number: str) -> DataFrame:
    """Add ``number``: consecutive from 0 in the order of the columns ``by``, nulls first, over the whole table.

    Rows are dealt to tasks by ranges of ``by`` and sorted there, so no task
    sorts a whole group; only one count per task is summed up in one place and
    handed to all. Rows that are equal in ``by`` share a task.
    """
    sorted_rows = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    placed = stored(sorted_rows.withColumn("__row", F.monotonically_increasing_id()))
    task = F.shiftright("__row", 33)
    earlier = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(task.alias("__task")).agg(F.count(F.lit(1)).alias("__rows")).select(
        "__task", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start")
    )
    in_task = F.col("__row") - F.shiftleft(F.col("__task"), 33)
    return (
        placed.withColumn("__task", task)
        .join(F.broadcast(starts), "__task")
        .select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("__start") + in_task).alias(number))
    )
