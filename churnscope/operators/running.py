"""Running totals, gapless numbers and previous rows over whole tables, without a task that sees a whole group.

A window function puts all rows of a group into one task, and without a group
all rows of the table. Here the rows are first dealt into ranges of
neighbours, many to a group if it is large. Windows run within each range and
start from what the ranges before pass on, taken from a small table with one
row for each range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from churnscope.sources.tables import written

RANGE = "range_number"


def in_ranges(df: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """The rows with the number of the range they fall in, written down so that it stays the same in every later use."""
    return written(df.repartitionByRange(*by, *order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def _joined(ranged: DataFrame, by: list[str], summary: list[Column], carried: Callable[[WindowSpec], dict[str, Column]]) -> DataFrame:
    """The rows with what the earlier ranges of their group pass on, from a summary row of each range."""
    groups = [F.col(name).alias(f"_{name}") for name in by]
    order = Window.partitionBy(*[f"_{name}" for name in by]).orderBy("_range")
    starts = ranged.groupBy(*groups, F.col(RANGE).alias("_range")).agg(*summary).withColumns(carried(order))
    same = F.col(RANGE) == F.col("_range")
    for name in by:
        same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    return ranged.join(starts, same)


def with_running_totals(df: DataFrame, by: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """``df`` with the sum of each of ``totals`` over the rows up to and including its own, and the number of its range.

    Rows of a group are ordered by ``order``, nulls first; equal rows are counted one after another.
    """
    plain = df.withColumns({name: value.cast("long") for name, value in totals.items()})

    def before(order_of_ranges: WindowSpec) -> dict[str, Column]:
        earlier = order_of_ranges.rowsBetween(Window.unboundedPreceding, -1)
        return {f"_before_{name}": F.coalesce(F.sum(f"_own_{name}").over(earlier), F.lit(0)) for name in totals}

    rows = _joined(in_ranges(plain, by, order), by, [F.sum(name).alias(f"_own_{name}") for name in totals], before)
    within = Window.partitionBy(*by, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {name: F.col(f"_before_{name}") + F.sum(name).over(within) for name in totals}
    return rows.withColumns(running).select(*plain.columns, RANGE)


def with_running_product(ranged: DataFrame, by: list[str], order: list[str], factor: Column, name: str) -> DataFrame:
    """``ranged`` with the product of ``factor`` over the rows up to and including its own.

    ``ranged`` has the ranges that with_running_totals gave it, in the same order. Factors lie
    between 0 and 1 and rows of a group differ in ``order``; so the product never rises.
    """
    within = Window.partitionBy(*by, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ranged.withColumn(name, F.product(factor).over(within))

    def before(order_of_ranges: WindowSpec) -> dict[str, Column]:
        earlier = order_of_ranges.rowsBetween(Window.unboundedPreceding, -1)
        return {"_before": F.coalesce(F.product("_last").over(earlier), F.lit(1.0))}

    return _joined(rows, by, [F.min(name).alias("_last")], before).withColumn(name, F.col("_before") * F.col(name)).select(*rows.columns)


def with_previous(df: DataFrame, by: list[str], order: list[str], columns: list[str], name: str = "previous") -> DataFrame:
    """``df`` with a struct of the ``columns`` of the row before, in its group; null for the first one."""
    own = F.struct(*columns)
    rows = _joined(in_ranges(df, by, order), by, [F.max_by(own, F.struct(*order)).alias("_last")], lambda ranges: {"_carried": F.lag("_last").over(ranges)})
    within = Window.partitionBy(*by, RANGE).orderBy(*order)
    return rows.withColumn(name, F.coalesce(F.lag(own).over(within), "_carried")).select(*df.columns, name)


def numbered(df: DataFrame, by: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with a number for each row, from 0 without gaps within its group.

    Rows that differ in ``order`` get the same numbers whenever this is repeated.
    """
    return with_running_totals(df, by, order, {name: F.lit(1)}).withColumn(name, F.col(name) - 1).drop(RANGE)
