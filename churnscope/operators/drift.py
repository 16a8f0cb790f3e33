"""How far two tables differ in each of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from churnscope.operators.running import with_running_totals


def drift_by_attribute(left: DataFrame, right: DataFrame, numbers: list[str], texts: list[str], names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """attribute, the rows of both tables, and how far apart its distributions are, from 0 (equal) to 1.

    For numbers that is the greatest difference between the shares of rows up to any value,
    for texts half the sum of the differences between the values' shares. It is null if a
    table is empty. Both tables are first reduced to counts by value; the shares up to a
    value are running totals over ranges of values, so no task orders a whole column.
    """
    cells = [F.struct(F.lit(name).alias("attribute"), F.col(name).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for name in numbers]
    cells += [F.struct(F.lit(name).alias("attribute"), F.lit(None).cast("double").alias("number"), F.col(name).alias("text")) for name in texts]
    both = [df.select(F.inline(F.array(*cells))).withColumns({"a": F.lit(int(side == 0)), "b": F.lit(side)}) for side, df in enumerate((left, right))]
    counts = both[0].unionByName(both[1]).groupBy("attribute", "number", "text").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = with_running_totals(counts, ["attribute"], ["number", "text"], {"a_upto": F.col("a"), "b_upto": F.col("b")})
    sums = totals.groupBy("attribute").agg(F.sum("a").alias("a_all"), F.sum("b").alias("b_all"))
    share = lambda part, all_: F.col(part) / F.when(F.col(all_) > 0, F.col(all_))
    distance = (totals.join(sums, "attribute").groupBy("attribute", "a_all", "b_all")
                .agg(F.max(F.abs(share("a_upto", "a_all") - share("b_upto", "b_all"))).alias("of_numbers"),
                     (F.sum(F.abs(share("a", "a_all") - share("b", "b_all"))) / 2).alias("of_texts")))
    every = left.sparkSession.createDataFrame([(name,) for name in numbers + texts], "attribute string")
    drift = F.when(F.col("attribute").isin(*texts), F.col("of_texts")).otherwise(F.col("of_numbers"))
    return every.join(distance, "attribute", "left").select(
        "attribute", F.coalesce("a_all", F.lit(0)).alias(names[0]), F.coalesce("b_all", F.lit(0)).alias(names[1]), drift.alias("drift"))
