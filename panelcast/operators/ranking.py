"""Number the rows of a table in sorted order without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.session import materialize, new_run_dir

#: ``monotonically_increasing_id`` keeps the partition above this many bits.
_ROW_BITS = 33


def number_in_order(rows: DataFrame, order: list[str | Column], name: str, first: int = 1) -> DataFrame:
    """``rows`` with a column ``name``: ``first``, ``first`` + 1, ... in ``order``.

    The rows are split into ranges of the order, each range is sorted by a task
    of its own, and the sizes of the ranges before it give its first number.
    The sorted rows are written once, so every reader sees the same numbers;
    rows that are equal in ``order`` share a range, in any order.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        name, F.monotonically_increasing_id())
    placed = materialize(placed, new_run_dir(rows.sparkSession, "numbered"))
    part = F.shiftright(name, _ROW_BITS)
    # One row per range: as many as the table has partitions.
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"))
    numbered = placed.join(F.broadcast(sizes), part == F.col("__part"))
    place = F.col(name).bitwiseAND((1 << _ROW_BITS) - 1) + F.col("__before") + first
    return numbered.withColumn(name, place).drop("__part", "__before")
