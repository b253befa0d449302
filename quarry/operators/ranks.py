"""Rankings within groups that stay exact and parallel when one group is huge.

``rank`` and ``dense_rank`` depend only on how many rows (or distinct
values) beat a row, so they come from a small table of distinct
(group, value) levels with running sums, joined back; no group is sorted
whole. ``row_number`` adds, inside each tie, a position by a text column
computed with bucketed running counts (``positions_within_groups``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.positions import positions_within_groups, text_order_key
from quarry.session import materialize


def levels_over_all(rows: DataFrame, value: str) -> DataFrame:
    """Per distinct ``value`` of the whole table: ``_n`` rows, ``_lower`` rows with a lower value and ``_all`` rows.

    A null is lower than all others. The values are dealt to tasks by ranges,
    and each task adds up its own; only one sum per task is added up in one place.
    """
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    placed = materialize(counts.repartitionByRange(value).withColumn("_task", F.spark_partition_id()))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_task").agg(F.sum("_n").alias("_rows")).select(
        "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"), F.sum("_rows").over(Window.partitionBy()).alias("_all")
    )
    in_task = Window.partitionBy("_task").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(F.broadcast(starts), "_task").select(
        value, "_n", (F.col("_start") + F.coalesce(F.sum("_n").over(in_task), F.lit(0))).alias("_lower"), "_all"
    )


def share_score(rows: DataFrame, value: str, scores: int) -> Column:
    """``value`` as a score from 1 to ``scores``: 1 + the whole part of ``scores`` times the share of rows with a lower value.

    ``value`` must be a number and not null. The least value of each score is all that leaves the tasks.
    """
    score = F.expr(f"cast(1 + {scores} * _lower div _all as int)")
    least = levels_over_all(rows, value).groupBy(score.alias("score")).agg(F.min(value).alias("least")).collect()
    reached = [F.when(F.col(value) >= F.lit(row["least"]), F.lit(row["score"])) for row in least]
    return F.array_max(F.array(F.lit(1), *reached))


def value_levels(df: DataFrame, group: list[str], value: str, descending: bool = True) -> DataFrame:
    """Per (group, value): ``_rank`` (1 + rows with a better value) and ``_dense`` (1 + better values).

    ``value`` must not be null.
    """
    levels = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    better = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return levels.select(
        *group,
        value,
        (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int").alias("_rank"),
        F.row_number().over(Window.partitionBy(*group).orderBy(order)).cast("int").alias("_dense"),
    )


def _with_levels(df: DataFrame, group: list[str], value: str, descending: bool) -> DataFrame:
    # The levels table is an aggregate; adaptive execution measures it once
    # computed and broadcasts it when it is small, else shuffles both sides.
    levels = value_levels(df, group, value, descending)
    keys = [*group, value]
    levels = levels.withColumnsRenamed({c: f"_level_{c}" for c in keys})
    same = [F.col(c).eqNullSafe(F.col(f"_level_{c}")) for c in keys]
    return df.join(levels, same).select(*df.columns, "_rank", "_dense")


def rank_within(df: DataFrame, group: list[str], value: str, descending: bool = True, out: str = "rank") -> DataFrame:
    """Ties share a rank and leave a gap after them."""
    return _with_levels(df, group, value, descending).withColumnRenamed("_rank", out).drop("_dense")


def dense_rank_within(
    df: DataFrame, group: list[str], value: str, descending: bool = True, out: str = "rank"
) -> DataFrame:
    """Ties share a rank; the next rank follows without a gap."""
    return _with_levels(df, group, value, descending).withColumnRenamed("_dense", out).drop("_rank")


def row_number_within(
    df: DataFrame,
    group: list[str],
    value: str,
    tie_text: str,
    descending: bool = True,
    out: str = "rank",
    width: int = 1 << 24,
) -> DataFrame:
    """1, 2, 3 ... by ``value``, ties broken by ``tie_text`` in code-point order.

    ``tie_text`` must be unique within a group (e.g. the name being ranked).
    """
    ranked = _with_levels(df, group, value, descending).drop("_dense")
    keyed = ranked.withColumn("_text_key", text_order_key(tie_text))
    placed = positions_within_groups(
        keyed, [*group, value], "_text_key", "_tie_pos", width=width, order_by=[tie_text]
    )
    return placed.select(*df.columns, (F.col("_rank") + F.col("_tie_pos")).cast("int").alias(out))
