"""Received offsets of a topic as unbroken runs: a few rows, however many messages there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

PARTITION = ["topic", "kafka_partition"]
RUNS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()), T.StructField("first_offset", T.LongType()),
                     T.StructField("last_offset", T.LongType()), T.StructField("deliveries", T.LongType())])
BLOCK = 100_000


def runs_of(messages: DataFrame) -> DataFrame:
    """Runs of the messages' offsets (topic, kafka_partition, kafka_offset; a row for each delivery), cut at every ``BLOCK`` offsets.

    The cuts keep each window small, whatever the size of a partition.
    """
    counted = messages.groupBy(*PARTITION, "kafka_offset").agg(F.count(F.lit(1)).alias("deliveries")).withColumn("block", F.floor(F.col("kafka_offset") / BLOCK))
    place = F.row_number().over(Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset"))
    return (counted.withColumn("run", F.col("kafka_offset") - place).groupBy(*PARTITION, "block", "run")
            .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"), F.sum("deliveries").alias("deliveries")).drop("block", "run"))


def merged(runs: DataFrame) -> DataFrame:
    """The same offsets in as few runs as possible; runs that touch or overlap become one, and their deliveries add up."""
    order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("starts", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int"))
    return (starts.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).groupBy(*PARTITION, "run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("deliveries").alias("deliveries")).drop("run"))


def in_both(some: DataFrame, others: DataFrame) -> DataFrame:
    """The offsets (topic, kafka_partition, kafka_offset) that lie in runs of both tables; runs of the same table must not overlap.

    Of two overlapping runs, the one that starts later meets the last run of the
    other table before it, so one pass in the order of offsets finds all.
    """
    runs = some.select(*PARTITION, "first_offset", "last_offset", F.lit(0).alias("side")).unionByName(
        others.select(*PARTITION, "first_offset", "last_offset", F.lit(1).alias("side")))
    before = Window.partitionBy(*PARTITION).orderBy("first_offset", "side").rowsBetween(Window.unboundedPreceding, -1)
    reached = [F.last(F.when(F.col("side") == side, F.col("last_offset")), ignorenulls=True).over(before) for side in (0, 1)]
    return (runs.withColumn("reached", F.when(F.col("side") == 0, reached[1]).otherwise(reached[0])).where("reached >= first_offset")
            .select(*PARTITION, F.explode(F.sequence("first_offset", F.least("last_offset", "reached"))).alias("kafka_offset")))


def with_losses(runs: DataFrame) -> DataFrame:
    """Merged runs with the number of offsets missing before each; null for a partition's first run."""
    before = F.lag("last_offset").over(Window.partitionBy(*PARTITION).orderBy("first_offset"))
    return runs.withColumn("lost_before", F.col("first_offset") - before - 1)
