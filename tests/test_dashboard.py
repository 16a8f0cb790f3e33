"""Accounts published to a log, scored from it as a stream, and charted."""

import tempfile

from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators import modeling
from churnscope.plans.accounts import cleaned_accounts
from churnscope.plans.messages import encoded_accounts
from churnscope.plans.models import trained_churn_model
from churnscope.sources.store import read_predictions
from churnscope.sources.topic import append_messages, batch_path, log_files
from churnscope.streaming.dashboard import accounts_to_dashboard_stream, dashboard_charts
from churnscope.streaming.scoring import score_stream


def _folder(kind):
    return tempfile.mkdtemp(prefix=f"{kind}-") + "/new"


def test_offsets_have_no_gaps_and_survive_a_retry(spark):
    log = _folder("log")
    messages = lambda first, last: spark.range(first, last).select(F.concat(F.lit("m"), "id").alias("value"))
    append_messages(messages(0, 500), log, 0, "calls", 3)
    append_messages(messages(500, 700), log, 1, "calls", 3)
    read = lambda: {(r.kafka_partition, r.kafka_offset): bytes(r.value) for r in spark.read.parquet(log_files(log)).collect()}
    first = read()
    assert len(first) == 700
    for partition in range(3):
        offsets = sorted(offset for own, offset in first if own == partition)
        assert offsets == list(range(len(offsets)))
    append_messages(messages(500, 700).repartition(7), log, 1, "calls", 3)   # as after a failure
    assert read() == first
    earlier = spark.read.parquet(batch_path(log, 0)).groupBy("kafka_partition").agg(F.max("kafka_offset")).collect()
    later = dict(tuple(r) for r in spark.read.parquet(batch_path(log, 1)).groupBy("kafka_partition").agg(F.min("kafka_offset")).collect())
    assert all(later[partition] == last + 1 for partition, last in earlier)


def test_published_accounts_reach_the_store_once(spark, sf0001):
    log, store, quarantine, checkpoint = map(_folder, ("log", "store", "quarantine", "checkpoint"))
    model = trained_churn_model(spark, sf0001)
    accounts = encoded_accounts(spark, sf0001)
    bad = spark.createDataFrame([("{oops",), ("",)], "value string")   # made up, not scorable
    first, second = accounts.select("value").randomSplit([0.6, 0.4], seed=1)
    append_messages(first.unionByName(bad), log, 0, "calls")
    for batch in (0, 1):
        if batch:
            append_messages(second, log, batch, "calls")
        score_stream(spark, log_files(log), model.path, store, quarantine, checkpoint)
        score_stream(spark, log_files(log), model.path, store, quarantine, checkpoint)   # a restart without new messages
    stored = read_predictions(spark, store)
    expected = modeling.score(modeling.load_model(model.path), cleaned_accounts(spark, sf0001), ["customer_id", *S.ATTRIBUTES])
    found = stored.select(*expected.columns)
    assert stored.count() == expected.count() == stored.select("doc_id").distinct().count()
    assert found.exceptAll(expected).count() == 0
    assert stored.where("stored_at IS NULL OR model_version IS NULL").count() == 0
    assert spark.read.parquet(quarantine).count() == 2


def test_charts_count_every_client_once(spark, sf0001):
    rows = accounts_to_dashboard_stream(spark, sf0001).collect()
    published = cleaned_accounts(spark, sf0001).count()
    assert {chart: sum(r.clients for r in rows if r.chart == chart) for chart in {r.chart for r in rows}} == \
        dict.fromkeys(["state", "international_plan", "customer_service_calls", "account_length"], published)
    assert all(sum(r[name] is not None for name in ("state", "international_plan", "customer_service_calls", "account_length_range")) == 1 for r in rows)


def test_charts_of_a_small_store(spark):
    store = spark.createDataFrame([("NY", "Yes", 1.0, 10, 1.0), ("NY", "No", 1.0, 10, 0.0), ("ny", "No", 4.0, 20, 0.0)],
                                  "state string, international_plan string, customer_service_calls double, account_length long, prediction double")
    found = {(r.chart, r.state or r.international_plan or r.customer_service_calls or r.account_length_range): (r.clients, r.leavers, r.churn_rate)
             for r in dashboard_charts(store).collect()}
    assert found == {("state", "NY"): (2, 1, 50.0), ("state", "ny"): (1, 0, 0.0), ("international_plan", "Yes"): (1, 1, 100.0), ("international_plan", "No"): (2, 0, 0.0),
                     ("customer_service_calls", 1.0): (2, 1, 50.0), ("customer_service_calls", 4.0): (1, 0, 0.0),
                     ("account_length", "10-10"): (2, 1, 50.0), ("account_length", "20-20"): (1, 0, 0.0)}
