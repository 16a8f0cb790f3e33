"""Running streaming queries to completion and the sinks they write to.

Jobs here process whatever the source holds with ``trigger(availableNow=True)``
and stop, so the same code serves scheduled catch-up runs and tests; a
long-running deployment swaps the trigger for a processing-time one. Every
query has a checkpoint, and every sink is keyed by the micro-batch id, so a
restart after a failure neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnscope.sources.keyed_table import KeyedTable
from churnscope.sources.store import write_batches


def run_available(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query with a checkpoint and wait until the available input is processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def replace_all(current: DataFrame, updates: DataFrame) -> DataFrame:
    return updates


def snapshot_sink(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for complete-mode aggregates: each batch is a full snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, replace_all, batch_id)
    return write


def run_complete(spark: SparkSession, aggregate: DataFrame, root: str, checkpoint: str,
                 trigger: dict | None = None) -> DataFrame:
    """Run a streaming aggregate in complete mode into a snapshot table; return its latest snapshot."""
    table = KeyedTable(spark, root, aggregate.schema)
    run_available(aggregate.writeStream.outputMode("complete").foreachBatch(snapshot_sink(table)),
                  checkpoint, trigger)
    return table.current()


def batch_sink(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that writes each micro-batch's rows into a folder of its own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id)).persist()   # counted, then written
        try:
            write_batches(rows, path, rows=rows.count(), partition_by=partition_by)
        finally:
            rows.unpersist()
    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``batch_sink`` wrote, with its batch_id; no rows if there was no batch yet."""
    schema = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_keyed(spark: SparkSession, aggregate: DataFrame, key: list[str], path: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Run a keyed streaming aggregate in update mode; return the newest row of each key.

    A micro-batch writes only the keys it changed. Which row is the newest is
    settled when reading, by one aggregation over what was written.
    """
    run_available(aggregate.writeStream.outputMode("update").foreachBatch(batch_sink(path)), checkpoint, trigger)
    newest = F.max_by(F.struct(*aggregate.columns), "batch_id").alias("newest")
    return read_batches(spark, path, aggregate.schema).groupBy(*key).agg(newest).select("newest.*")


def hour_window(ts: str):
    """Start of the one-hour tumbling window, aligned to whole UTC hours."""
    return F.window(ts, "1 hour").start
