"""Approximate aggregates with stated error bounds.

Distinct counts use mergeable theta sketches, which aggregate partially
inside each task, so no task sees a whole group. A sketch holds its values
themselves until it is full, so small counts are exact. Quantiles use
``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnscope.functions.rates import percent

SKETCH_LG_K = 14   # exact up to 2^14 distinct values, beyond that a relative standard error of about 0.8%


def distinct_count(df: DataFrame, value: str, by: list[str] | None = None,
                   name: str = "distinct_customers") -> DataFrame:
    """Estimated distinct non-null ``value`` per group (or overall), as a double column ``name``.

    Within 5% relative for large groups; exact for groups below 1,000.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_LG_K)).cast("double").alias(name)
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(*by).agg(sketch) if by else rows.agg(sketch)


def quantiles(df: DataFrame, value: Column, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """(q, value) rows: approximate quantiles whose rank error is at most N / accuracy."""
    arr = df.where(value.isNotNull()).agg(F.percentile_approx(value, qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return arr.select(F.explode(pairs).alias("p")).select(F.col("p.q").alias("q"), F.col("p.value").alias("value"))


def cut_point_buckets(df: DataFrame, key: str, is_leaver: Column, cuts: list) -> DataFrame:
    """Leaving rate per bucket [c(i-1), c(i)) for sorted cut points; empty buckets omitted."""
    index = sum((F.col(key) >= F.lit(c)).cast("int") for c in cuts) if cuts else F.lit(0)
    grouped = (df.where(F.col(key).isNotNull())
               .groupBy(index.alias("bucket"))
               .agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("rows"),
                    F.count_if(is_leaver).alias("leavers")))
    return grouped.select(F.concat(F.col("lo").cast("string"), F.lit("-"), F.col("hi").cast("string")).alias("range"),
                          "rows", "leavers", percent("leavers", "rows").alias("churn_rate"))


def sampled_rate(df: DataFrame, is_leaver: Column, share: float = 0.01, minimum: int = 10_000,
                 seed: int = 42) -> DataFrame:
    """Leaving percentage over a uniform random sample of ``share`` of the rows,
    but at least ``minimum`` rows (all rows when fewer exist).

    Every row is drawn by itself, without a shuffle. A tenth more than the
    minimum is aimed at, so that chance leaves no fewer.
    """
    fraction = min(1.0, max(share, 1.1 * minimum / max(1, df.count())))
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed) if fraction < 1 else df
    agg = sample.agg(F.count(F.lit(1)).alias("sampled_rows"), F.count_if(is_leaver).alias("leavers"))
    return agg.select("sampled_rows", percent("leavers", "sampled_rows").alias("rate"))
