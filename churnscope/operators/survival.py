"""The share of subscribers still there at each age of their account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnscope.operators.running import with_running_product, with_running_totals


def survival(df: DataFrame, by: str, age: str, left: Column) -> DataFrame:
    """For each value of ``by`` and each ``age`` that occurs with it: rows at risk, leavers and survival.

    A row with ``left`` ended at its age. Any other row was last seen at its age, and counts
    as at risk up to then only; leaving it out, or taking it as a stayer for ever, would
    bend the curve. Rows without a group or an age are ignored.

    Rows are first counted by age inside each task. Both running figures then go
    over ranges of ages, so no task holds a whole group.
    """
    counts = df.where(F.col(by).isNotNull() & F.col(age).isNotNull()).groupBy(by, age).agg(F.count("*").alias("n"), F.count_if(left).alias("leavers"))
    totals = with_running_totals(counts, [by], [age], {"up_to": F.col("n")})
    at_risk = F.col("all_rows") - F.col("up_to") + F.col("n")
    ages = totals.join(totals.groupBy(by).agg(F.sum("n").alias("all_rows")), by).withColumn("at_risk", at_risk)
    return with_running_product(ages, [by], [age], 1 - F.col("leavers") / F.col("at_risk"), "survival").select(by, age, "at_risk", "leavers", "survival")
