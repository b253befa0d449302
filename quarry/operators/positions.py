"""Exact 0-based positions within groups, without sorting a whole group in one task.

Rows are ordered by a unique integer key within their group. The key range
is cut into fixed-width buckets, so no bucket holds more than ``width``
rows whatever the size of the group. Counting rows per (group, bucket) gives
a small table whose running sums are each bucket's first position; a row's
position is that start plus its rank inside its bucket. A group holding a
third of all rows is therefore spread over many buckets and tasks. The small
table is joined back plainly: adaptive execution measures it once computed
and broadcasts it when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def positions_within_groups(
    df: DataFrame,
    group: list[str],
    order_key: str,
    position: str = "position",
    size: str | None = None,
    width: int = 1 << 16,
    tiers: list[str] | None = None,
    order_by: list | None = None,
) -> DataFrame:
    """Add ``position`` (0-based) and optionally the group ``size``.

    Rows are ordered by the ``tiers`` columns (e.g. a side of a list), then
    by ``order_key``, an integer column. When ``order_key`` is not unique,
    ``order_by`` gives the exact order inside a bucket; it must agree with
    ``order_key`` (rows with a smaller key come first).
    """
    tiers = list(tiers or [])
    order_by = list(order_by) if order_by else [order_key]
    # integer division: exact for 64-bit keys and never decreasing as the key grows
    bucketed = df.withColumn("_bucket", F.expr(f"`{order_key}` div {int(width)}"))
    counts = bucketed.groupBy(*group, *tiers, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(*tiers, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size is not None:
        starts = starts.withColumn(size, F.sum("_n").over(Window.partitionBy(*group)))
    starts = starts.drop("_n")
    in_bucket = Window.partitionBy(*group, *tiers, "_bucket").orderBy(*order_by)
    return (
        bucketed.join(starts, [*group, *tiers, "_bucket"])
        .withColumn(position, (F.col("_start") + F.row_number().over(in_bucket) - 1).cast("int"))
        .drop("_bucket", "_start")
    )


def text_order_key(c: str) -> F.Column:
    """A bigint that orders like the text's first seven UTF-8 bytes (code-point order).

    Texts sharing those bytes get the same key; ``order_by`` then decides.
    """
    head = F.hex(F.substring(F.encode(F.col(c), "UTF-8"), 1, 7))
    return F.conv(F.rpad(head, 14, "0"), 16, 10).cast("bigint")
