"""Streams: final results equal the batch result, for any micro-batch size and across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators import messages as MO
from churnscope.operators import reports, store_ops
from churnscope.sources.store import read_store
from churnscope.streaming import message_streams as MS
from churnscope.streaming import scoring as SC
from churnscope.streaming import store_streams as SS
from churnscope.streaming.deliveries import run_once_each
from tests.compare import assert_same, bag


def _split_copy(spark, df, parts, key):
    """The table written as ``parts`` files, one slice of ``key`` order each (made for the test)."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    df.repartitionByRange(parts, *key).sortWithinPartitions(*key).write.mode("overwrite").parquet(folder)
    return folder


def _ordered_copy(spark, df, parts, key):
    """The table as ``parts`` files written one after another in ``key`` order, so a file
    stream replays them in that order, as a partitioned log delivers offsets."""
    import time
    folder = tempfile.mkdtemp(prefix="stream-src-")
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(key) > lo)
        if hi is not None:
            part = part.where(F.col(key) <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


def _same(a, b):
    assert bag([tuple(r) for r in a.collect()]) == bag([tuple(r) for r in b.collect()])


def _dirs():
    return tempfile.mkdtemp(prefix="res-"), tempfile.mkdtemp(prefix="ck-")


@pytest.mark.parametrize("files_per_trigger", [None, 1])
def test_store_streams_equal_batch_reports(spark, sf001, files_per_trigger):
    store = read_store(spark, sf001)
    src = _split_copy(spark, store, 5, ["stored_at"])
    _same(SS.prediction_counts_stream(spark, src, *_dirs(), files_per_trigger), reports.class_counts(store))
    _same(SS.churn_rate_by_state_stream(spark, src, *_dirs(), files_per_trigger), reports.churn_rate_by(store, "state"))
    _same(SS.latest_prediction_stream(spark, src, *_dirs(), files_per_trigger),
          store_ops.latest_report(store_ops.latest_state(store), with_probability=False))


def test_hourly_leavers_matches_sql(spark, sf001):
    assert_same(SS.stream_hourly_leavers(spark, sf001), sf001, SS.STREAM_HOURLY_LEAVERS_SQL)


def test_store_stream_restart_counts_each_row_once(spark, sf001):
    store = read_store(spark, sf001)
    src = tempfile.mkdtemp(prefix="stream-src-")
    first, second = store.randomSplit([0.5, 0.5], seed=3)
    first.write.mode("append").parquet(src)
    root, ck = _dirs()
    SS.prediction_counts_stream(spark, src, root, ck)
    SS.prediction_counts_stream(spark, src, root, ck)   # restart with no new input
    second.write.mode("append").parquet(src)
    out = SS.prediction_counts_stream(spark, src, root, ck)
    _same(out, reports.class_counts(store))


def test_landing_keeps_each_message_once(spark, sf001):
    topic = spark.read.parquet(os.path.join(sf001, "usage_messages.parquet"))
    src = _split_copy(spark, topic, 4, ["kafka_offset"])
    raw, ck = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="ck-")
    landed = MS.land_messages(spark, src, raw, ck, max_files_per_trigger=1)
    expected = topic.select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "value").distinct()
    _same(landed, expected)
    again = MS.land_messages(spark, src, raw, ck, max_files_per_trigger=1)
    assert again.count() == expected.count()


def test_message_streams_equal_batch(spark, sf001):
    topic = spark.read.parquet(os.path.join(sf001, "usage_messages.parquet"))
    src = _split_copy(spark, topic, 3, ["kafka_offset"])
    distinct = topic.dropDuplicates(S.MESSAGE_IDENTITY)
    classified = MO.with_reason(distinct)
    hour = F.window("kafka_timestamp", "1 hour").start.alias("window_start")
    volume = classified.groupBy(hour).agg(F.count(F.lit(1)).alias("messages"),
                                          F.count_if(F.col("reason").isNull()).alias("valid"))
    _same(MS.volume_hourly(spark, src, *_dirs(), max_files_per_trigger=1), volume)
    rejected = classified.where(F.col("reason").isNotNull()).groupBy(hour, "reason") \
        .agg(F.count(F.lit(1)).alias("rejected"))
    _same(MS.quarantine_counts_hourly(spark, src, *_dirs(), max_files_per_trigger=1), rejected)
    valid = MO.valid_decoded(topic).where(F.col("customer_id").isNotNull())
    per_customer = valid.groupBy("customer_id").agg(F.count(F.lit(1)).alias("messages"),
                                                    F.min("kafka_timestamp").alias("first_seen"),
                                                    F.max("kafka_timestamp").alias("last_seen"))
    _same(MS.messages_per_customer(spark, src, *_dirs(), max_files_per_trigger=1), per_customer)


def test_late_messages_match_brute_force(spark, sf001):
    topic = spark.read.parquet(os.path.join(sf001, "usage_messages.parquet"))
    rows = topic.dropDuplicates(S.MESSAGE_IDENTITY).select(
        "topic", "kafka_partition", "kafka_offset", F.unix_micros("kafka_timestamp").alias("ts")).collect()
    by_part = {}
    for r in rows:
        by_part.setdefault((r["topic"], r["kafka_partition"]), []).append((r["kafka_offset"], r["ts"]))
    expected = {}
    for (t, p), items in by_part.items():
        items.sort()
        running = None
        for off, ts in items:
            if running is not None and running - ts > 3_600_000_000:
                expected[(p, off)] = running - ts
            running = ts if running is None else max(running, ts)
    src = _ordered_copy(spark, topic, 3, "kafka_offset")
    got = MS.late_messages_stream(spark, src, *_dirs(), max_files_per_trigger=1)
    assert {(r["kafka_partition"], r["kafka_offset"]): r["lateness_us"] for r in got.collect()} == expected
    small_blocks = MO.late_messages(topic.dropDuplicates(S.MESSAGE_IDENTITY), block=7)
    assert {(r["kafka_partition"], r["kafka_offset"]): r["lateness_us"] for r in small_blocks.collect()} == expected


def test_scoring_stream_equals_batch_scoring(spark, sf001):
    from churnscope.operators import modeling
    from churnscope.plans.models import trained_churn_model
    model_path = trained_churn_model(spark, sf001).path
    topic = spark.read.parquet(os.path.join(sf001, "usage_messages.parquet"))
    src = _split_copy(spark, topic, 3, ["kafka_offset"])
    store, quarantine, ck = (tempfile.mkdtemp(prefix=p) for p in ("store-", "quar-", "ck-"))
    streamed = SC.score_stream(spark, src, model_path, store, quarantine, ck, max_files_per_trigger=1)
    batch = modeling.score(modeling.load_model(model_path), MO.valid_decoded(topic), SC.SCORED_COLUMNS)
    _same(streamed, batch)
    again = SC.score_stream(spark, src, model_path, store, quarantine, ck, max_files_per_trigger=1)
    assert again.count() == batch.count()
    for r in streamed.limit(100).collect():
        assert abs(sum(r["probability"]) - 1.0) < 1e-9



def test_failure_after_write_then_restart_stores_each_row_once(spark, sf001):
    from churnscope.operators import modeling
    from churnscope.plans.models import trained_churn_model
    model_path = trained_churn_model(spark, sf001).path
    model = modeling.load_model(model_path)
    topic = spark.read.parquet(os.path.join(sf001, "usage_messages.parquet"))
    src = _split_copy(spark, topic, 2, ["kafka_offset"])
    store, quarantine, ck = (tempfile.mkdtemp(prefix=p) for p in ("store-", "quar-", "ck-"))
    failed = []

    def write_then_fail_once(batch, batch_id):
        SC.score_batch(model, batch, batch_id, store, quarantine, "forest")
        if not failed:
            failed.append(batch_id)
            raise RuntimeError("simulated failure after the batch was written")

    with pytest.raises(Exception):
        run_once_each(spark, src, write_then_fail_once, ck, max_files_per_trigger=1)
    restarted = SC.score_stream(spark, src, model_path, store, quarantine, ck, max_files_per_trigger=1)
    expected = modeling.score(model, MO.valid_decoded(topic), SC.SCORED_COLUMNS)
    assert failed == [0]
    _same(restarted, expected)


def test_model_swap_scores_each_message_once_by_one_model(spark, sf0001):
    out = SC.stream_score_with_model_swap(spark, sf0001)
    rows = out.collect()
    identities = [(r["kafka_partition"], r["kafka_offset"]) for r in rows]
    assert len(identities) == len(set(identities))
    topic = spark.read.parquet(os.path.join(sf0001, "usage_messages.parquet"))
    assert len(rows) == MO.valid_decoded(topic).count()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_id"], set()).add(r["model_version"])
    assert all(len(v) == 1 for v in by_batch.values())
    assert by_batch[min(by_batch)] == {"random_forest"}
    if len(by_batch) > 1:
        assert by_batch[max(by_batch)] == {"gbt"}


def test_live_leaving_rate_equals_the_store(spark, sf0001):
    live = {r["state"]: (r["messages"], r["leavers"]) for r in SC.stream_live_churn_by_state(spark, sf0001).collect()}
    scored = SC.score_message_stream(spark, sf0001).groupBy("state").agg(F.count(F.lit(1)), F.count_if(F.col("prediction") == 1.0))
    assert live == {r[0]: (r[1], r[2]) for r in scored.collect()}
