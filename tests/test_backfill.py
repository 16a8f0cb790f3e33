"""Customers without a prediction for their newest message."""

import tempfile

from churnscope.operators import messages as MO
from churnscope.operators import modeling
from churnscope.plans.backfill import backfill
from churnscope.plans.messages import read_topic
from churnscope.plans.models import trained_churn_model
from churnscope.sources.store import read_predictions, read_store


def test_backfill_scores_stale_customers_once(spark, sf0001):
    topic, store = read_topic(spark, sf0001), read_store(spark, sf0001)
    model = modeling.load_model(trained_churn_model(spark, sf0001).path)
    newest, stored = {}, {}
    for r in MO.valid_decoded(topic).collect():
        if r.customer_id is not None:
            order = (r.kafka_timestamp, r.topic, r.kafka_partition, r.kafka_offset)
            newest[r.customer_id] = max(newest.get(r.customer_id, order), order)
    for r in store.select("customer_id", "stored_at").collect():
        stored[r.customer_id] = max(stored.get(r.customer_id, r.stored_at), r.stored_at)
    expected = {(customer, order[2], order[3], order[0], stored.get(customer)) for customer, order in newest.items()
                if customer not in stored or stored[customer] < order[0]}

    target = tempfile.mkdtemp(prefix="store-") + "/new"
    first = backfill(topic, store, model, "forest", target, 0)
    found = first.select("customer_id", "kafka_partition", "kafka_offset", "kafka_timestamp", "last_stored_at")
    assert {tuple(r) for r in found.collect()} == expected and first.count() == len(expected) > 0
    valid = modeling.score(model, MO.valid_decoded(topic), ["kafka_partition", "kafka_offset"])
    assert first.select(valid.columns).exceptAll(valid).count() == 0

    both = store.unionByName(read_predictions(spark, target))
    assert backfill(topic, both, model, "forest", target, 1).count() == 0
    assert read_predictions(spark, target).count() == len(expected)
