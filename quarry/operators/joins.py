"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows a lookup side may hold and still be copied to every executor.
BROADCAST_ROWS = 2_000_000
# Bytes (of column values) a lookup side may hold and still be broadcast.
BROADCAST_BYTES = 256 * 1024 * 1024


def _value_bytes(df: DataFrame) -> F.Column:
    sizes = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = sizes[0] if sizes else F.lit(0)
    for s in sizes[1:]:
        total = total + s
    return F.sum(total.cast("bigint"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` of values.

    The check reads at most ``max_rows + 1`` rows. Above either bound the
    side is returned unmarked and Spark plans a shuffle join (with adaptive
    skew handling) instead.
    """
    stats = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), _value_bytes(df).alias("bytes")).first()
    if stats["rows"] <= max_rows and (stats["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df
