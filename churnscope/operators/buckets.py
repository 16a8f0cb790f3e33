"""Equal-count buckets of an orderable column, as a report of predicted leaving.

Distinct values are taken in ascending order, and a bucket closes as soon as it
holds at least ``target`` rows, so equal values never split and fewer than
``n`` buckets may result. Spark has no operator for this (``ntile`` splits
equal values, ``QuantileDiscretizer`` is approximate), so it runs in steps:

1. a histogram: one row per distinct value with its row and leaver counts;
2. running totals of the histogram over ranges of values, written by range;
3. a search for each bucket's end, which reads only the range that holds it;
4. one aggregation of the histogram into the buckets.

No task and no row ever holds all distinct values. The search starts with one
small row for each range, and at most ``n`` numbers follow.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope.functions.rates import percent, range_label
from churnscope.operators.running import RANGE, with_running_totals
from churnscope.sources.tables import written


def histogram(df: DataFrame, key: Column, is_leaver: Column) -> DataFrame:
    """Rows and leavers for each distinct value ``v`` of the key."""
    return (df.select(key.alias("v"), is_leaver.cast("long").alias("leaver")).groupBy("v")
            .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("leaver"), F.lit(0)).alias("leavers")))


def in_buckets(hist: DataFrame, n: int) -> DataFrame:
    """A histogram's rows with their bucket's number, from 0; null orders before all values."""
    totals = written(with_running_totals(hist, [], ["v"], {"upto": F.col("rows")}), "histogram", [RANGE])
    ranges = sorted(tuple(row) for row in totals.groupBy(RANGE).agg(F.max("upto")).collect())
    ends = [upto for _, upto in ranges]
    rows = ends[-1] if ends else 0
    target = max(1, (2 * rows + n) // (2 * n))   # rows / n, rounded half up
    cuts = [0]
    while len(cuts) < n and cuts[-1] + target < rows:
        number = ranges[bisect_left(ends, cuts[-1] + target)][0]
        cuts.append(totals.where((F.col(RANGE) == number) & (F.col("upto") >= cuts[-1] + target)).agg(F.min("upto")).first()[0])
    bucket = sum((F.col("upto") > F.lit(cut)).cast("int") for cut in cuts[1:]) if cuts[1:] else F.lit(0)
    return totals.select("v", "rows", "leavers", bucket.alias("bucket"))


def equal_count_buckets(df: DataFrame, key: Column, is_leaver: Column, n: int = 10) -> DataFrame:
    """Greedy equal-count buckets of ``key``; returns range, rows, leavers, churn_rate.

    target = max(1, N / n rounded half up) over the N rows with a non-null key;
    the n-th bucket takes every remaining value. Rows with a null key form one
    extra row with a null range. ``key`` may be numeric or text; text orders by
    code point, as a store holding strings would.
    """
    hist = written(histogram(df, key, is_leaver), "histogram")
    present = in_buckets(hist.where(F.col("v").isNotNull()), n)
    buckets = present.unionByName(hist.where(F.col("v").isNull()).withColumn("bucket", F.lit(-1)))
    return (buckets.groupBy("bucket").agg(range_label(F.min("v"), F.max("v")).alias("range"), F.sum("rows").alias("rows"), F.sum("leavers").alias("leavers"))
            .select("range", "rows", "leavers", percent("leavers", "rows").alias("churn_rate")))


def document_store_buckets(df: DataFrame, key: Column, is_leaver: Column, n: int = 10) -> DataFrame:
    """Automatic buckets with the boundaries a document store's auto-bucketing stage draws.

    Every row takes part: rows without a key sort first, as null orders before
    numbers and text there. A bucket takes round(N / n) rows (at least one),
    then every further row equal to its last value; the n-th bucket takes the
    rest. ``bucket_min`` is the bucket's first key and ``bucket_max`` the next
    bucket's first key (the last bucket's own largest key), as the stage
    reports boundaries. ``range`` is '<min>-<max>' of the non-null keys in the
    bucket, null when it has none, as the dashboard labels bars.
    """
    buckets = in_buckets(histogram(df, key, is_leaver), n).groupBy("bucket").agg(
        F.min(F.struct(F.col("v").isNotNull(), "v"))["v"].alias("bucket_min"), F.min("v").alias("lowest"), F.max("v").alias("highest"),
        F.sum("rows").alias("rows"), F.sum("leavers").alias("leavers"))
    following = F.lead("bucket_min").over(Window.orderBy("bucket"))   # over at most n rows
    return buckets.select("bucket_min", F.coalesce(following, "highest").alias("bucket_max"), range_label("lowest", "highest").alias("range"),
                          "rows", "leavers", percent("leavers", "rows").alias("churn_rate"))
