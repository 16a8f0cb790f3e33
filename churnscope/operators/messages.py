"""Operators over landed topic messages: identity, decoding, quarantine, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from churnscope import schema as S
from churnscope.functions import messages as M

IDENTITY = S.MESSAGE_IDENTITY


def with_reason(topic: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a message that can be scored)."""
    return M.with_reason(topic)


def decode(topic: DataFrame, keep: list[str] = ("topic", "kafka_partition", "kafka_offset", "kafka_timestamp")) -> DataFrame:
    """Typed message fields beside the ``keep`` columns; the payload itself is dropped."""
    return M.with_fields(topic, list(keep))


def once_per_identity(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Deliveries with the same identity are copies, equal in every column, and
    so are their decoded rows; a whole-row distinct therefore keeps each
    message once. It plans as a hash aggregate with map-side partial
    de-duplication (variable-width columns are grouping keys, not buffers),
    where keeping one row per identity would need a sort-based aggregate.
    ``df`` must include the identity columns.
    """
    return df.distinct()


def decoded_messages(topic: DataFrame) -> DataFrame:
    """Each message once, decoded. Decoding runs before the de-duplicating shuffle,
    so the shuffle carries typed columns, not payloads with large unknown fields."""
    return once_per_identity(decode(topic))


def rejected_messages(topic: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Messages that cannot be scored, once each, with their reason."""
    cols = IDENTITY + (["kafka_timestamp", "value"] if keep_payload else [])
    classified = M.with_reason(topic).select(*cols, "reason")
    return once_per_identity(classified.where(F.col("reason").isNotNull()))


def valid_decoded(topic: DataFrame) -> DataFrame:
    """Scorable messages, once each, decoded (the payload is not carried further)."""
    classified = M.with_reason_and_fields(topic, ["topic", "kafka_partition", "kafka_offset", "kafka_timestamp"])
    return once_per_identity(classified.where(F.col("reason").isNull()).drop("reason"))


def quality_report(topic: DataFrame) -> DataFrame:
    """Distinct messages per outcome (valid, unparsable, invalid) and repeat deliveries.

    One shuffle on the identity with map-side partial counts, then a single
    global aggregate; every outcome appears, with 0 when it has no message.
    """
    outcome = F.coalesce(F.col("reason"), F.lit("valid"))
    # Copies share their outcome, so (identity, outcome) groups are the messages.
    per_message = (M.with_reason(topic).select(*IDENTITY, outcome.alias("outcome"))
                   .groupBy(*IDENTITY, "outcome").agg(F.count(F.lit(1)).alias("copies")))
    totals = per_message.agg(
        F.count_if(F.col("outcome") == "valid").alias("valid"),
        F.count_if(F.col("outcome") == M.UNPARSABLE).alias("unparsable"),
        F.count_if(F.col("outcome") == M.INVALID).alias("invalid"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).alias("repeat"))
    return totals.selectExpr("stack(4, 'valid', valid, 'unparsable', unparsable, 'invalid', invalid, "
                             "'repeat', repeat) as (outcome, messages)") \
        .select("outcome", F.col("messages").cast("long"))


def late_messages(messages: DataFrame, threshold_us: int = 3_600_000_000, block: int = 100_000) -> DataFrame:
    """Messages whose timestamp lags the latest earlier offset of their partition.

    m = max kafka_timestamp over smaller offsets of the same (topic, partition);
    a message is late when m - kafka_timestamp exceeds the threshold. A topic
    partition can hold a large share of all messages, so the running maximum is
    not a window over whole partitions: offsets are cut into fixed blocks, the
    running maximum runs within each block, and each block takes the maximum of
    all earlier blocks from a small per-block table. Input must hold each identity
    once.
    """
    ts = F.unix_micros("kafka_timestamp")
    df = messages.select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
                         ts.alias("ts_us"), F.floor(F.col("kafka_offset") / F.lit(block)).alias("block"))
    within = Window.partitionBy("topic", "kafka_partition", "block").orderBy("kafka_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("max_in_block", F.max("ts_us").over(within))
    block_max = df.groupBy("topic", "kafka_partition", "block").agg(F.max("ts_us").alias("block_max"))
    earlier = Window.partitionBy("topic", "kafka_partition").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    block_max = block_max.withColumn("max_before_block", F.max("block_max").over(earlier)).drop("block_max")
    df = df.join(block_max, ["topic", "kafka_partition", "block"])
    m = F.greatest(F.col("max_in_block"), F.col("max_before_block"))
    lateness = m - F.col("ts_us")
    return (df.withColumn("lateness_us", lateness)
            .where(F.col("lateness_us") > F.lit(threshold_us))
            .select("kafka_partition", "kafka_offset", "kafka_timestamp", F.col("lateness_us").cast("long")))
