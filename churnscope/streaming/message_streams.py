"""Streams over the scoring topic: landing, monitoring and per-customer activity.

Every job takes each message once, known by topic, partition and offset,
whatever the delay between repeat deliveries. Counts are written in parts, one
for each micro-batch, and added up when reading; a late message still counts
in its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.functions import messages as MF
from churnscope.operators import messages as MO
from churnscope.operators import offsets
from churnscope.session import new_folder
from churnscope.sources.keyed_table import KeyedTable
from churnscope.sources.tables import table_path
from churnscope.sources.topic import read_topic_stream
from churnscope.streaming.deliveries import run_new_messages
from churnscope.streaming.runner import hour_window, run_available

TOPIC_TABLE = "usage_messages"


def land_messages(spark: SparkSession, source: str, raw: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each delivered message once to a raw table partitioned by micro-batch and day of kafka_timestamp.

    A micro-batch that runs again after a failure replaces its own folder, so
    a restart neither loses nor repeats a message.
    """
    rows = lambda messages: messages.select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "value", F.to_date("kafka_timestamp").alias("day"))
    return run_new_messages(spark, source, rows, raw, checkpoint, max_files_per_trigger, ["day"]).drop("day", "batch_id")


def volume_hourly(spark: SparkSession, source: str, root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    counts = lambda messages: (MF.with_reason(messages).groupBy(hour_window("kafka_timestamp").alias("window_start"))
                               .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("valid")))
    parts = run_new_messages(spark, source, counts, root, checkpoint, max_files_per_trigger)
    return parts.groupBy("window_start").agg(F.sum("messages").alias("messages"), F.sum("valid").alias("valid"))


def quarantine_counts_hourly(spark: SparkSession, source: str, root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    counts = lambda messages: (MF.with_reason(messages).where(F.col("reason").isNotNull())
                               .groupBy(hour_window("kafka_timestamp").alias("window_start"), "reason").agg(F.count(F.lit(1)).alias("rejected")))
    parts = run_new_messages(spark, source, counts, root, checkpoint, max_files_per_trigger)
    return parts.groupBy("window_start", "reason").agg(F.sum("rejected").alias("rejected"))


def quarantine_reasons_detail(spark: SparkSession, source: str, root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    counts = lambda messages: MF.with_fields_at_fault(messages, []).groupBy("field").agg(F.count(F.lit(1)).alias("rejected"))
    parts = run_new_messages(spark, source, counts, root, checkpoint, max_files_per_trigger)
    return parts.groupBy("field").agg(F.sum("rejected").alias("rejected"))


def messages_per_customer(spark: SparkSession, source: str, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid messages, first and last producer time per customer.

    Counts are combined inside each task before any shuffle, so a customer
    sending a large share of all messages does not overload one task.
    """
    counts = lambda messages: (MF.with_reason_and_fields(messages, ["kafka_timestamp"]).where(F.col("reason").isNull() & F.col("customer_id").isNotNull())
                               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("messages"), F.min("kafka_timestamp").alias("first_seen"),
                                                           F.max("kafka_timestamp").alias("last_seen")))
    parts = run_new_messages(spark, source, counts, root, checkpoint, max_files_per_trigger)
    return parts.groupBy("customer_id").agg(F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def late_messages_stream(spark: SparkSession, source: str, raw: str, checkpoint: str,
                         threshold_us: int = 3_600_000_000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages lagging the latest earlier offset of their partition by more than the threshold.

    A message with a small offset may arrive after those it makes late, so the
    stream only lands offsets and times, and the lag is found when reading.
    """
    times = lambda messages: messages.select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp")
    return MO.late_messages(run_new_messages(spark, source, times, raw, checkpoint, max_files_per_trigger), threshold_us)


def received_offsets(spark: SparkSession, source: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbroken runs of received offsets, with all deliveries in them and the offsets lost before them.

    The stream remembers runs, not messages, so its memory grows with the
    gaps. A late message closes its gap.
    """
    runs = KeyedTable(spark, root, offsets.RUNS)
    stream = read_topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.select(*S.MESSAGE_IDENTITY).writeStream.foreachBatch(
        lambda batch, batch_id: runs.merge(offsets.runs_of(batch), lambda current, new: offsets.merged(current.unionByName(new)), batch_id)), checkpoint)
    return offsets.with_losses(runs.current())


def _run(spark: SparkSession, data_dir: str, job, name: str) -> DataFrame:
    return job(spark, table_path(data_dir, TOPIC_TABLE), new_folder(spark, f"{name}-result"),
               new_folder(spark, f"{name}-checkpoint"))


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic into a raw table holding each delivered message exactly once."""
    return _run(spark, data_dir, land_messages, "raw-messages")


def stream_message_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and valid messages per UTC hour of producer time."""
    return _run(spark, data_dir, volume_hourly, "volume-hourly")


def stream_quarantine_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per UTC hour and reason."""
    return _run(spark, data_dir, quarantine_counts_hourly, "quarantine-hourly")


def stream_quarantine_reasons_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages per field that made them so, to fix their producers."""
    return _run(spark, data_dir, quarantine_reasons_detail, "quarantine-fields")


def stream_messages_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages and first/last producer time per customer over the whole stream."""
    return _run(spark, data_dir, messages_per_customer, "per-customer")


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than an hour behind earlier offsets of their partition."""
    return _run(spark, data_dir, late_messages_stream, "late-messages")


def stream_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that never arrived, as gaps between runs of received offsets."""
    return _run(spark, data_dir, received_offsets, "received-offsets")
