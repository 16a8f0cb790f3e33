"""Feature preparation: split, category index, raw feature array and scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope import schema as S
from churnscope.functions.labels import customer_part, label_index


def with_part(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Add 'part' (train/test) from a seeded hash of the key; no join, no shuffle."""
    return df.withColumn("part", customer_part(key))


def training_rows(df: DataFrame, key: str = "customer_id") -> DataFrame:
    return df.where(customer_part(key) == F.lit("train"))


def raw_features(columns: list[str] = S.FEATURES) -> Column:
    """The numeric attributes as one array of doubles, in schema order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def category_index(train: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency-ordered index of each value of the text ``columns``.

    Returns (column_name, value, frequency, index): index 0.0 is the most
    frequent value and ties order by value in code-point order. The columns
    are unpivoted into one aggregation; the ranking window then sees one row
    per distinct value, never the rows themselves.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = train.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)")
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return freq.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


def feature_std(train: DataFrame, columns: list[str] = S.FEATURES) -> DataFrame:
    """Sample standard deviation (divisor n - 1) of each feature: one aggregation pass."""
    stats = train.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns])
    pairs = ", ".join(f"{i}, '{c}', `{c}`" for i, c in enumerate(columns))
    return stats.selectExpr(f"stack({len(columns)}, {pairs}) as (position, feature, std)") \
        .select(F.col("position").cast("int"), "feature", F.col("std").cast("double"))


def std_vector(train: DataFrame, columns: list[str] = S.FEATURES) -> list[float]:
    """The 16 training deviations as plain numbers (one aggregate row, fixed size)."""
    row = train.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return [row[c] for c in columns]


def scaled_features(stds: list[float], columns: list[str] = S.FEATURES) -> Column:
    """raw / std per feature without centring; 0.0 where the deviation is 0 or undefined."""
    parts = []
    for c, s in zip(columns, stds):
        if s is None or s == 0.0 or s != s:
            parts.append(F.lit(0.0))
        else:
            parts.append(F.col(c).cast("double") / F.lit(float(s)))
    return F.array(*parts)


def feature_table(cleaned: DataFrame, stds: list[float]) -> DataFrame:
    """Model-ready rows: customer_id, part, fixed label_index and scaled features."""
    return cleaned.select("customer_id", customer_part("customer_id").alias("part"),
                          label_index(S.LABEL).alias(S.LABEL_INDEX),
                          scaled_features(stds).alias("features"))


def apply_category_index(df: DataFrame, index: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_index`` from a learned category index (see :func:`category_index`).

    A value not seen in training gets the number of distinct training values of
    that column, one past the largest learned index; a null stays null. The
    index table has one row per distinct value and is joined on the value;
    adaptive execution broadcasts it when it is small.
    """
    learned = index.where(F.col("column_name") == F.lit(column))
    unseen_index = float(learned.count())   # one number: the column's distinct training values
    mapping = learned.select(F.col("value").alias(column), F.col("index").alias(f"{column}_index"))
    joined = df.join(mapping, column, "left")
    return joined.withColumn(f"{column}_index", F.when(F.col(column).isNull(), F.lit(None).cast("double"))
                             .otherwise(F.coalesce(F.col(f"{column}_index"), F.lit(unseen_index))))
