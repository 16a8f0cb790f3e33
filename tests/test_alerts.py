"""Alerts and runs of received offsets: equal to plain Python for any arrival order, and after restarts."""

import random
import tempfile

from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.sources.store import read_store
from churnscope.streaming.alerts import churn_alerts
from churnscope.streaming.message_streams import received_offsets


def _folders():
    return tempfile.mkdtemp(prefix="result-") + "/new", tempfile.mkdtemp(prefix="checkpoint-")


def expected_alerts(rows):
    content = [name for name in S.STORE_SCHEMA.names if name not in ("doc_id", "stored_at")]
    kept = {}
    for r in rows:
        key = str([r[name] for name in content])
        if key not in kept or (r.stored_at, r.doc_id) < (kept[key].stored_at, kept[key].doc_id):
            kept[key] = r
    last, alerts = {}, set()
    for r in sorted(kept.values(), key=lambda r: (r.stored_at, r.doc_id)):
        if r.customer_id is not None:
            before = last.get(r.customer_id)
            if r.prediction == 1.0 and (before is None or before.prediction != 1.0):
                alerts.add((r.doc_id, r.customer_id, r.stored_at, r.model_version, r.probability and r.probability[1], before and before.stored_at))
            last[r.customer_id] = r
    return alerts


def test_alerts_do_not_depend_on_arrival(spark, sf001):
    store = read_store(spark, sf001)
    # More changes of mind than the stored predictions have, so that late rows matter.
    store = store.withColumn("prediction", (F.crc32("doc_id") % 3 == 0).cast("double")).withColumn("customer_id", F.when(F.col("customer_id") == 987654321, 987654321).otherwise(F.col("customer_id") % 40))
    retried = store.where(F.crc32("doc_id") % 5 == 0).withColumns({"doc_id": F.concat(F.lit("z"), F.substring("doc_id", 2, 23)), "stored_at": F.col("stored_at") + F.expr("INTERVAL 2 DAYS")})
    rows = store.unionByName(retried).persist()
    expected = expected_alerts(rows.collect())
    for seed in (1, 2):
        source, (root, checkpoint) = tempfile.mkdtemp(prefix="source-"), _folders()
        for part in rows.randomSplit([0.5, 0.2, 0.3], seed=seed):
            part.coalesce(1).write.mode("append").parquet(source)
            found = churn_alerts(spark, source, root, checkpoint)   # a restart for each part
        assert {tuple(r) for r in found.collect()} == expected
    assert churn_alerts(spark, source, root, checkpoint).count() == len(expected)
    rows.unpersist()


def test_lost_messages_are_found_and_gaps_close(spark):
    rng = random.Random(11)
    offsets = {partition: sorted(rng.sample(range(250_000, 250_900), 700)) for partition in (0, 1)} | {2: [5], 3: list(range(99_990, 100_020))}
    deliveries = [(partition, offset) for partition, own in offsets.items() for offset in own for _ in range(rng.choice([1, 1, 1, 2]))]
    rng.shuffle(deliveries)
    source, (root, checkpoint) = tempfile.mkdtemp(prefix="source-"), _folders()
    for k in range(3):
        part = spark.createDataFrame([("calls", partition, offset, None, None, b"") for partition, offset in deliveries[k::3]], S.TOPIC_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(source)
        found = received_offsets(spark, source, root, checkpoint)
    expected = []
    for partition, own in offsets.items():
        runs = []
        for offset in own:
            if runs and offset == runs[-1][1] + 1:
                runs[-1][1] = offset
            else:
                runs.append([offset, offset])
        for k, (first, last) in enumerate(runs):
            count = sum(p == partition and first <= offset <= last for p, offset in deliveries)
            expected.append(("calls", partition, first, last, count, first - runs[k - 1][1] - 1 if k else None))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
