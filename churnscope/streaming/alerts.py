"""Alerts for customers whose prediction turns to leaving, kept right while rows arrive in any order.

A late row can end an alert, start one or move it, so an alert is never final.
The stream keeps every customer's history in slots of customers. A micro-batch
adds its rows, reads the histories of the customers in it again, and writes
their alerts anew; those of other customers stand. A reader takes the newest
alerts of each customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from churnscope import schema as S
from churnscope.operators.store_ops import turns_to_leaving
from churnscope.session import new_folder
from churnscope.sources.store import STORE_TABLE, write_batches
from churnscope.sources.tables import table_path
from churnscope.streaming.runner import read_batches, run_available
from churnscope.streaming.store_streams import store_stream

SLOTS = 64
HISTORY = T.StructType([T.StructField(f.name if f.name != "batch_id" else "scoring_batch", f.dataType) for f in S.STORE_SCHEMA.fields] + [T.StructField("slot", T.IntegerType())])
ALERTS = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("customer_id", T.LongType()), T.StructField("stored_at", T.TimestampType()),
                       T.StructField("model_version", T.StringType()), T.StructField("leave_probability", T.DoubleType()), T.StructField("previous_stored_at", T.TimestampType())])


def churn_alerts(spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the store's rows through the stream and return the alerts as they stand."""
    history_path, alerts_path = f"{root}/history", f"{root}/alerts"

    def process(batch: DataFrame, batch_id: int) -> None:
        slot = F.pmod(F.xxhash64("customer_id"), F.lit(SLOTS)).cast("int")
        rows = (batch.where(F.col("customer_id").isNotNull()).withColumnRenamed("batch_id", "scoring_batch")
                .withColumns({"slot": slot, "batch_id": F.lit(batch_id)}).persist())
        try:
            count = rows.count()
            if not count:
                return
            write_batches(rows, history_path, rows=count, partition_by=["slot"])
            touched = [row[0] for row in rows.select("slot").distinct().collect()]   # at most SLOTS numbers
            customers = rows.select("customer_id").distinct()
            # Batches that a failed run left behind after this one are not part of its history.
            history = read_batches(spark, history_path, HISTORY).where((F.col("batch_id") <= batch_id) & F.col("slot").isin(touched))
            alerts = turns_to_leaving(history.drop("batch_id", "slot").join(customers, "customer_id", "left_semi"))
            # A row without an alert says that the customer's earlier alerts no longer stand.
            renewed = alerts.unionByName(customers, allowMissingColumns=True)
            write_batches(renewed.withColumn("batch_id", F.lit(batch_id)), alerts_path, rows=count)
        finally:
            rows.unpersist()

    run_available(store_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint)
    written = read_batches(spark, alerts_path, ALERTS)
    newest = written.where(F.col("doc_id").isNull()).groupBy("customer_id").agg(F.max("batch_id").alias("batch_id"))
    return written.where(F.col("doc_id").isNotNull()).join(newest, ["customer_id", "batch_id"]).select(*ALERTS.names)


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert each time a customer's stored prediction turns to leaving."""
    return churn_alerts(spark, table_path(data_dir, STORE_TABLE), new_folder(spark, "alerts"), new_folder(spark, "alerts-checkpoint"))
