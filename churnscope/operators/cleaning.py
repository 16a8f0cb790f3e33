"""Cleaning of labelled account tables before training or scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from churnscope import schema as S


def rename_label(df: DataFrame, source: str = S.RAW_LABEL, target: str = S.LABEL) -> DataFrame:
    """The export calls the label 'churn'; model code calls it 'label'."""
    return df.withColumnRenamed(source, target)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn spaces into underscores."""
    return df.toDF(*[S.normalize_name(c) for c in df.columns])


def missing(df: DataFrame, column: str) -> Column:
    """True when the cell is null, or NaN in a floating point column."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete(df: DataFrame, columns: list[str]) -> Column:
    """True when none of ``columns`` is null or NaN."""
    return ~reduce(lambda a, b: a | b, [missing(df, c) for c in columns])


def drop_incomplete(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows with a null, or a NaN, in any column of ``subset``. Nulls are never imputed."""
    return df.where(complete(df, subset))


def drop_duplicate_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Whole-row distinct. A hash aggregate with a map-side partial step, so
    repeats collapse before the shuffle."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Labelled accounts ready for training.

    The label is renamed, rows missing any attribute or the label are dropped,
    and rows equal in every column (customer_id included) are kept once. Text
    is compared exactly, so 'Yes' and 'yes' stay different values.
    """
    df = rename_label(accounts)
    df = drop_incomplete(df, S.ATTRIBUTES + [S.LABEL])
    return drop_duplicate_rows(df).select("customer_id", *S.ATTRIBUTES, S.LABEL)


def scorable_accounts(accounts: DataFrame, keep: list[str]) -> DataFrame:
    """Rows that can be scored: no null or NaN attribute. The label is optional.

    Rows equal in every kept column are kept once.
    """
    df = drop_incomplete(accounts, S.ATTRIBUTES)
    return drop_duplicate_rows(df.select(*keep))


def quality_report(accounts: DataFrame) -> DataFrame:
    """Missing and NaN values per column, plus what cleaning removes.

    One row per column (null_count, nan_count) and a row '*' whose null_count
    is the rows dropped as incomplete and nan_count the rows then dropped as
    repeats. One scan and one shuffle: identical rows are grouped once (with
    map-side partial counts), and every figure is a weighted count over the
    groups; the complete groups are exactly the distinct rows cleaning keeps.
    """
    cols = accounts.columns
    groups = accounts.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    weight = F.col("__n")
    aggs = [F.sum(weight).alias("__rows")]
    for c in cols:
        aggs.append(F.sum(F.when(F.col(c).isNull(), weight).otherwise(0)).alias(f"n__{c}"))
        if isinstance(accounts.schema[c].dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.sum(F.when(F.isnan(F.col(c)), weight).otherwise(0)).alias(f"x__{c}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x__{c}"))
    is_complete = complete(accounts, S.ATTRIBUTES + [S.RAW_LABEL])
    aggs.append(F.sum(F.when(is_complete, weight).otherwise(0)).alias("__complete"))
    aggs.append(F.count_if(is_complete).alias("__distinct"))
    totals = groups.agg(*aggs)
    pairs = ", ".join(f"'{c}', `n__{c}`, `x__{c}`" for c in cols)
    per_column = totals.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_count, nan_count)")
    removed = totals.select(
        F.lit("*").alias("column_name"),
        (F.coalesce(F.col("__rows"), F.lit(0)) - F.coalesce(F.col("__complete"), F.lit(0))).cast("long").alias("null_count"),
        (F.coalesce(F.col("__complete"), F.lit(0)) - F.col("__distinct")).cast("long").alias("nan_count"))
    return per_column.select("column_name", F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"),
                             F.coalesce(F.col("nan_count"), F.lit(0)).cast("long").alias("nan_count")).unionByName(removed)


def label_conflicts(cleaned: DataFrame) -> DataFrame:
    """Customers with two cleaned rows equal in everything but a differing label.

    Returns customer_id and rows, the customer's cleaned row count. Cleaned
    rows are distinct over every column, so a group of equal attributes with
    more than one row differs in its label. Two aggregations with map-side
    partial counts and no join, so a customer holding many rows does not
    overload one task.
    """
    per_attributes = cleaned.groupBy("customer_id", *S.ATTRIBUTES).agg(F.count(F.lit(1)).alias("labels"))
    per_customer = per_attributes.groupBy("customer_id").agg(F.sum("labels").alias("rows"),
                                                             F.max("labels").alias("most_labels"))
    return per_customer.where(F.col("most_labels") > 1).select("customer_id", F.col("rows").cast("long"))


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in a stable order, with their 1-based rank.

    orderBy + limit plans as a top-k (TakeOrderedAndProject): each partition
    keeps n rows, so no full sort of the table happens.
    """
    top = df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)
    # The window runs over the n kept rows only.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)).cast("int"))
    return ranked.select("rank", *df.columns)
