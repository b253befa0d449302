"""Running maxima within keys that stay parallel when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def running_max(rows: DataFrame, key: list[str], order: list[str], bucket: Column, mark: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``mark`` among the rows of the same key up to and including each row.

    Null marks are passed over; a row without any mark so far gets null. With
    structs as marks that start with the time, this is an as-of join: put the
    looked-up rows and the asking rows, whose mark is null, into one table.

    ``bucket`` must never fall along ``order``. A task sorts one bucket of a
    key, and what the buckets before it reached is carried into it, so a key is
    as many tasks' work as it has buckets.
    """
    rows = materialize(rows.withColumn("_bucket", bucket))
    reached = rows.groupBy(*key, "_bucket").agg(F.max(mark).alias("_reached"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = reached.select(*key, "_bucket", F.max("_reached").over(earlier).alias("_carried"))
    so_far = Window.partitionBy(*key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.join(carried, [*key, "_bucket"])
        .withColumn(out, F.greatest("_carried", F.max(mark).over(so_far)))
        .drop("_bucket", "_carried")
    )
