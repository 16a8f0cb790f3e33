"""Dashboards kept current as predictions are appended to the store.

The store is read as a stream of appended rows; each job keeps its running
aggregate in the checkpointed state store, so after any number of micro
batches, stops and restarts the result equals the batch report over the
same rows. Late rows (stored_at out of order) are counted in their own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.functions.rates import percent
from churnscope.operators import store_ops
from churnscope.session import new_folder
from churnscope.sources.store import STORE_TABLE
from churnscope.sources.tables import read_table_stream, table_path
from churnscope.streaming.runner import hour_window, run_complete, run_keyed



def _leave():
    return F.col("prediction") == F.lit(1.0)


def _stay():
    return F.col("prediction") == F.lit(0.0)


def store_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, source, S.STORE_SCHEMA, max_files_per_trigger)


def prediction_counts_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    agg = store_stream(spark, source, max_files_per_trigger).agg(
        F.count_if(_stay()).alias("prediction_0"), F.count_if(_leave()).alias("prediction_1"))
    return run_complete(spark, agg, root, checkpoint)


def churn_rate_by_state_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    agg = store_stream(spark, source, max_files_per_trigger).groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_leave()).alias("leavers"))
    counts = run_complete(spark, agg, root, checkpoint)
    return counts.select("state", percent("leavers", "rows").alias("churn_rate"))


def latest_prediction_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest prediction per customer; the state keeps the max (stored_at, doc_id) row,
    so an older row arriving later never replaces a newer one."""
    stream = store_stream(spark, source, max_files_per_trigger)
    agg = store_ops.latest_state(stream)
    state = run_keyed(spark, agg, ["customer_id"], root, checkpoint)
    return store_ops.latest_report(state, with_probability=False)


def hourly_leavers_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    agg = store_stream(spark, source, max_files_per_trigger).groupBy(
        hour_window("stored_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_leave()).alias("leavers"))
    counts = run_complete(spark, agg, root, checkpoint)
    return counts.select("window_start", "rows", "leavers", percent("leavers", "rows").alias("unsubscribing_rate"))


def _run(spark: SparkSession, data_dir: str, job, name: str) -> DataFrame:
    return job(spark, table_path(data_dir, STORE_TABLE), new_folder(spark, f"{name}-result"),
               new_folder(spark, f"{name}-checkpoint"))


def stream_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay and leave counts kept current as rows are appended to the store."""
    return _run(spark, data_dir, prediction_counts_stream, "prediction-counts")


def stream_churn_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted leaving rate per state kept current as rows are appended."""
    return _run(spark, data_dir, churn_rate_by_state_stream, "churn-by-state")


def stream_latest_prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest prediction per customer, upserted micro-batch by micro-batch."""
    return _run(spark, data_dir, latest_prediction_stream, "latest-upsert")


def stream_hourly_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions and predicted leavers per hour of storage time."""
    return _run(spark, data_dir, hourly_leavers_stream, "hourly-leavers")


STREAM_HOURLY_LEAVERS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, stored_at::TIMESTAMP) AS window_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS leavers,
       (CASE WHEN count(*) = 0 THEN 0.0 ELSE ((20000 * count(*) FILTER (WHERE prediction = 1.0) + count(*))
        // (2 * count(*))) / 100.0 END) AS unsubscribing_rate
FROM scored_history GROUP BY 1
"""
