"""Retraining with labelled messages: what it learns from, and which model is deployed."""

from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.functions.labels import label_index
from churnscope.operators import messages as MO
from churnscope.operators import modeling
from churnscope.plans import retraining as T
from churnscope.plans.accounts import cleaned_accounts
from churnscope.plans.messages import encoded_accounts, read_topic
from churnscope.plans.models import train_and_evaluate, trained_churn_model


def test_the_better_model_is_deployed(spark, sf0001):
    before = trained_churn_model(spark, sf0001)
    found = {r.model: r for r in T.retrain_with_message_labels(spark, sf0001).collect()}
    current, retrained = found["current"], found["retrained"]
    assert retrained.deployed == (retrained.accuracy > current.accuracy) and current.deployed != retrained.deployed
    rows = T.labelled_rows(cleaned_accounts(spark, sf0001), read_topic(spark, sf0001))
    parts = dict(rows.groupBy("part").count().collect())
    assert (retrained.train_rows, retrained.test_rows, current.test_rows) == (parts["train"], parts["test"], parts["test"])
    assert current.train_rows == before.train_rows < retrained.train_rows and trained_churn_model(spark, sf0001) == before
    assert rows.groupBy("customer_id").agg(F.count_distinct("part").alias("n")).where("n > 1").isEmpty()

    deployed = T.retrained_registry(spark, sf0001).current()
    assert deployed.name == ("retrained" if retrained.deployed else "current")
    scored = modeling.score(modeling.load_model(deployed.path), rows.where("part = 'test'"), [S.LABEL_INDEX])
    assert modeling.accuracy(scored).first().accuracy == deployed.accuracy == max(current.accuracy, retrained.accuracy)


def test_accounts_that_come_back_as_messages_count_once(spark, sf0001):
    accounts = cleaned_accounts(spark, sf0001)
    sent = encoded_accounts(spark, sf0001).select(
        F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("kafka_timestamp"), F.lit(None).cast("binary").alias("message_key"), F.col("value").cast("binary").alias("value"))
    assert MO.valid_decoded(sent).count() == accounts.count()
    assert T.labelled_rows(accounts, sent).count() == accounts.where(label_index(S.LABEL).isNotNull()).distinct().count()


def test_a_planted_rule_is_learnt(spark, sf001):
    """Whoever called service four times or more leaves: the forest must find that."""
    rows = T.labelled_rows(cleaned_accounts(spark, sf001), read_topic(spark, sf001))
    planted = rows.withColumn(S.LABEL_INDEX, (F.col("customer_service_calls") >= 4).cast("double")).distinct()
    model = train_and_evaluate(spark, planted)
    assert model.accuracy > 0.97
    importances = modeling.load_model(model.path).stages[-1].featureImportances.toArray()
    assert S.FEATURES[importances.argmax()] == "customer_service_calls"
