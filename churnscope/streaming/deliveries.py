"""Each message once, however often and however late a topic delivers it again.

What has arrived is remembered as unbroken runs of offsets. That memory grows
with the gaps in a partition, not with its messages, and a message delivered
again after months is still known. A topic hands out offsets without gaps, so
in steady operation a partition is one run.

A micro-batch's output is written before its offsets are. If a run fails in
between, the restarted one finds the offsets as they were, passes on the same
messages and replaces the output.

Repeat deliveries are few as a rule. They are found by their identities alone,
so the payloads of all other messages need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.operators import offsets
from churnscope.operators.messages import once_per_identity
from churnscope.sources.keyed_table import KeyedTable
from churnscope.sources.topic import read_topic_stream
from churnscope.streaming.runner import batch_sink, read_batches, run_available


MOST_REPEATS = 1_000_000   # identities that every task gets


def repeats(batch: DataFrame, again: DataFrame) -> DataFrame:
    """Identities that a batch holds several times or that arrived before, and which of both."""
    several = batch.groupBy(*S.MESSAGE_IDENTITY).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    both = several.select(*S.MESSAGE_IDENTITY, F.lit(False).alias("before")).unionByName(again.dropna().withColumn("before", F.lit(True)))
    return both.groupBy(*(F.col(name).alias(f"repeated_{name}") for name in S.MESSAGE_IDENTITY)).agg(F.max("before").alias("before"))


def without_repeats(batch: DataFrame, repeated: DataFrame) -> DataFrame:
    """The messages of a batch that never arrived before, once each; only copies within the batch are shuffled."""
    same = reduce(lambda a, b: a & b, (F.col(name).eqNullSafe(F.col(f"repeated_{name}")) for name in S.MESSAGE_IDENTITY))
    copies = batch.join(F.broadcast(repeated.where("not before")), same, "left_semi")
    return batch.join(F.broadcast(repeated), same, "left_anti").unionByName(once_per_identity(copies))


def run_once_each(spark: SparkSession, source: str, process: Callable[[DataFrame, int], None], checkpoint: str,
                  max_files_per_trigger: int | None = None, transport: str = "table", spread: bool = True) -> None:
    """Pass the messages of each micro-batch that never arrived before to process(messages, batch_id).

    ``process`` may see a batch again after a failure and must then replace
    what it wrote for that batch_id. Messages are dealt to all tasks first, as
    one file may hold them all. That shuffles every payload; ``spread=False``
    leaves it out, for sources of many files or if ``process`` deals them itself.
    """
    received = KeyedTable(spark, f"{checkpoint.rstrip('/')}/received", offsets.RUNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if received.is_committed(batch_id):
            return
        arrived = offsets.runs_of(batch).persist()
        again = offsets.in_both(arrived, received.current(before=batch_id))
        repeated = repeats(batch, again).persist()
        try:
            if spread or repeated.count() > MOST_REPEATS:
                process(once_per_identity(batch).join(again, S.MESSAGE_IDENTITY, "left_anti"), batch_id)
            else:
                process(without_repeats(batch, repeated), batch_id)
            received.merge(arrived, lambda current, new: offsets.merged(current.unionByName(new)), batch_id)
        finally:
            repeated.unpersist()
            arrived.unpersist()

    stream = read_topic_stream(spark, source, transport, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(handle), checkpoint)


def run_new_messages(spark: SparkSession, source: str, result: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write result(new messages) for each micro-batch; return all that was written, with its batch_id.

    An aggregate is written as one part for each micro-batch, and the reader adds the parts up.
    """
    write = batch_sink(path, partition_by)
    run_once_each(spark, source, lambda messages, batch_id: write(result(messages), batch_id), checkpoint, max_files_per_trigger,
                  spread=not partition_by)   # rows for several folders are dealt when written
    return read_batches(spark, path, result(spark.createDataFrame([], S.TOPIC_SCHEMA)).schema)
