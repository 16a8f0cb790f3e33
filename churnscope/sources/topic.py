"""The scoring topic: publishing messages and reading them back, in batch or as a stream.

The topic is reached through Spark's Kafka connector (format 'kafka', which
needs the connector on the classpath) or as a log of Parquet files with the
columns that a broker gives each message: topic, kafka_partition,
kafka_offset, kafka_timestamp, message_key and value. ``append_messages``
writes such a log, and every stream here can read it. A folder of plain JSON
lines can be written for other systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.operators.running import numbered
from churnscope.sources.tables import read_table_stream


def publish_messages(messages: DataFrame, target: str, transport: str = "files",
                     options: dict | None = None) -> None:
    """Write one keyless message per row from the ``value`` column.

    transport='files' appends JSON lines under the folder ``target``;
    transport='kafka' sends to the topic ``target`` (options carry
    ``kafka.bootstrap.servers`` and the like).
    """
    if transport == "files":
        messages.select(F.col("value").cast("string").alias("value")).write.mode("append").text(target)
    elif transport == "kafka":
        (messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**(options or {})).option("topic", target).save())
    else:
        raise ValueError(f"unknown transport {transport!r}")


PARTITIONS = 12


def append_messages(messages: DataFrame, log: str, batch: int, topic: str, partitions: int = PARTITIONS) -> None:
    """Append messages (``value``) to a log as its batch of that number, 0 for the first.

    A message's partition follows from its text. Offsets go on from the earlier
    batches without gaps. They are handed out in parallel: messages are counted
    by range, and each range starts from the running total of those before.
    Writing a batch again gives each message the same partition and offset and
    replaces what a failed attempt left, so readers that know a message by
    them take it in once.
    """
    spark = messages.sparkSession
    values = messages.select(F.col("value").cast("binary").alias("value")).withColumn("hash", F.xxhash64("value"))
    placed = values.withColumn("kafka_partition", F.pmod("hash", F.lit(partitions)).cast("int"))
    rows = numbered(placed, ["kafka_partition"], ["hash", "value"], "number")
    if batch:
        earlier = spark.read.schema(S.TOPIC_SCHEMA).parquet(*[batch_path(log, number) for number in range(batch)])
        ends = earlier.groupBy(F.col("kafka_partition").alias("_partition")).agg((F.max("kafka_offset") + 1).alias("end"))
        rows = rows.join(ends, F.col("kafka_partition") == F.col("_partition"), "left")
    else:
        rows = rows.withColumn("end", F.lit(0))
    rows.select(F.lit(topic).alias("topic"), "kafka_partition", (F.coalesce("end", F.lit(0)) + F.col("number")).alias("kafka_offset"),
                F.current_timestamp().alias("kafka_timestamp"), F.lit(None).cast("binary").alias("message_key"), "value") \
        .write.mode("overwrite").parquet(batch_path(log, batch))


def batch_path(log: str, batch: int) -> str:
    return f"{log.rstrip('/')}/batch-{batch:010d}"


def log_files(log: str) -> str:
    """All batches of a log, those to come included, as a path for ``read_topic_stream``."""
    return f"{log.rstrip('/')}/batch-*"


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Messages written by the folder transport, as a ``value`` column of JSON text."""
    return spark.read.text(target)


def read_published_stream(spark: SparkSession, target: str) -> DataFrame:
    """Messages of the folder transport as a stream of JSON text ``value`` rows.

    They carry no partition or offset; a stream that must know each message
    reads a log or Kafka instead.
    """
    return spark.readStream.text(target)


def read_topic_stream(spark: SparkSession, source: str, transport: str = "table",
                      options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded table with the landed topic columns.

    transport='table' replays a landed topic table or a log; 'kafka' subscribes to the
    topic named ``source`` and reads from the earliest offset so messages
    published before the stream started are not missed.
    """
    if transport == "table":
        return read_table_stream(spark, source, S.TOPIC_SCHEMA, max_files_per_trigger)
    if transport == "kafka":
        raw = (spark.readStream.format("kafka").options(**(options or {}))
               .option("subscribe", source).option("startingOffsets", "earliest").load())
        return raw.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_timestamp"),
                          F.col("key").alias("message_key"), "value")
    raise ValueError(f"unknown transport {transport!r}")
