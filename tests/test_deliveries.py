"""Messages delivered again, against a plain set of everything seen. All messages are made up for the test."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators import offsets
from churnscope.sources.keyed_table import KeyedTable
from churnscope.streaming.deliveries import repeats, run_once_each, without_repeats


def _deliver(spark, folder, identities):
    rows = [("topic", partition, offset, None, None, f"{partition}:{offset}".encode()) for partition, offset in identities]
    spark.createDataFrame(rows, S.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_offsets_in_both_match_sets(spark):
    rng = random.Random(4)
    tables = [{(p, k) for p in range(3) for k in range(400) if rng.random() < share and k // 50 % 3 != p} for share in (0.9, 0.4)]
    runs = [offsets.runs_of(spark.createDataFrame([("topic", *x) for x in table], "topic string, kafka_partition int, kafka_offset long")) for table in tables]
    for one, two in (runs, runs[::-1]):
        found = [(r.kafka_partition, r.kafka_offset) for r in offsets.in_both(one, offsets.merged(two)).collect()]
        assert len(found) == len(set(found)) and set(found) == tables[0] & tables[1]


def test_only_copies_are_shuffled(spark):
    rows = [("topic", 0, k, None, None, b"made up") for k in [*range(400), *range(0, 400, 40), *range(7, 400, 40)]]
    batch = spark.createDataFrame(rows, S.TOPIC_SCHEMA).withColumn("task", F.lit(None).cast("int"))
    again = spark.range(0, 400, 50).select(F.lit("topic").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"))
    place = lambda messages: [(r.kafka_offset, r.task) for r in messages.withColumn("task", F.spark_partition_id()).collect()]
    before, after = place(batch), place(without_repeats(batch, repeats(batch, again)))
    assert sorted(k for k, _ in after) == [k for k in range(400) if k % 50]
    assert {x for x in after if x[0] % 40 not in (0, 7)} <= set(before)   # in the task that read them


@pytest.mark.parametrize("spread", [True, False])
def test_each_message_once_with_memory_for_gaps_only(spark, spread):
    rng = random.Random(5)
    source, checkpoint = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="ck-")
    everything = [(p, k) for p in range(2) for k in range(1000) if k != 500]
    taken, failed = {}, []

    def process(messages, batch_id):
        taken[batch_id] = [(r.kafka_partition, r.kafka_offset) for r in messages.collect()]
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("simulated failure after the batch was written")

    rng.shuffle(everything)
    for batch in range(3):
        new = everything[batch * 700:(batch + 1) * 700]
        _deliver(spark, source, new + rng.choices(everything[:(batch + 1) * 700], k=300))
        if batch == 1:
            with pytest.raises(Exception):
                run_once_each(spark, source, process, checkpoint, spread=spread)
        run_once_each(spark, source, process, checkpoint, spread=spread)
    assert sorted(x for batch in taken.values() for x in batch) == sorted(everything)
    remembered = KeyedTable(spark, f"{checkpoint}/received", offsets.RUNS).current()
    assert sorted((r.kafka_partition, r.first_offset, r.last_offset) for r in remembered.collect()) == [(0, 0, 499), (0, 501, 999), (1, 0, 499), (1, 501, 999)]
    _deliver(spark, source, everything)   # the whole topic once more
    run_once_each(spark, source, process, checkpoint, spread=spread)
    assert taken[max(taken)] == []
