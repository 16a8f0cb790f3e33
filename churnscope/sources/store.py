"""The prediction store: append-only scored rows, one folder per scoring batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.sources.tables import read_table

STORE_TABLE = "scored_history"


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the stored predictions that feed every report."""
    return read_table(spark, data_dir, STORE_TABLE)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Scan a prediction store written by :func:`write_batches`."""
    return spark.read.schema(S.STORE_SCHEMA).parquet(path)


ROWS_PER_FILE = 1_000_000


def write_batches(df: DataFrame, path: str, batch_column: str = "batch_id", rows: int | None = None, partition_by: list[str] | None = None) -> None:
    """Write rows partitioned by batch, replacing only the batches present in ``df``.

    Dynamic partition overwrite makes a retried batch replace its earlier copy
    instead of adding duplicates, and leaves every other batch untouched.
    Streams don't fit their tasks to the data by themselves, so they give the
    number of ``rows``; a large batch is then written by many tasks, each with
    neighbouring rows if there are further columns to partition by.
    """
    folders = [batch_column] + (partition_by or [])
    if rows is None:
        dealt = df.hint("rebalance", batch_column)
    elif partition_by:
        dealt = df.repartitionByRange(max(1, -(-rows // ROWS_PER_FILE)), *partition_by, F.xxhash64(*df.columns))
    else:
        dealt = df.repartition(max(1, -(-rows // ROWS_PER_FILE)))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)
