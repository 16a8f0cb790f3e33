"""Percentages and range labels of the reports."""

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column | str, total: Column | str) -> Column:
    """100 * part / total rounded half up to two decimals, from integer counts.

    Computed as ((20000 * part + total) div (2 * total)) / 100 in exact integer
    arithmetic, so no floating point tie decides the rounding: 1 of 32 gives
    3.13 and 23 of 4000 gives 0.58. An empty total gives 0.0.
    """
    part = _col(part).cast("long")
    total = _col(total).cast("long")
    numerator = F.lit(20000).cast("long") * part + total
    denominator = F.when(total == 0, F.lit(1).cast("long")).otherwise(F.lit(2).cast("long") * total)
    hundredths = F.call_function("div", numerator, denominator)
    return F.when(total == 0, F.lit(0.0)).otherwise(hundredths / F.lit(100.0))


def range_label(lo: Column | str, hi: Column | str) -> Column:
    """'<lo>-<hi>' from a bucket's lowest and highest value."""
    return F.concat(_col(lo).cast("string"), F.lit("-"), _col(hi).cast("string"))
