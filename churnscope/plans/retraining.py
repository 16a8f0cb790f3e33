"""Retraining with the labelled messages received since, and deploying the new model only if it predicts better."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.functions.labels import customer_part, label_index
from churnscope.operators import messages as MO
from churnscope.operators import modeling
from churnscope.plans.accounts import cleaned_accounts
from churnscope.plans.messages import TOPIC_TABLE, read_topic
from churnscope.plans.models import train_and_evaluate, trained_churn_model
from churnscope.sources.registry import Deployed, ModelRegistry, shared_registry
from churnscope.sources.tables import table_path, written


def labelled_rows(accounts: DataFrame, topic: DataFrame) -> DataFrame:
    """Cleaned accounts and labelled messages that can be scored, each different row once, with the part of its customer."""
    columns = ["customer_id", *S.ATTRIBUTES, S.LABEL_INDEX]
    both = accounts.withColumn(S.LABEL_INDEX, label_index(S.LABEL)).select(*columns).unionByName(MO.valid_decoded(topic).select(*columns))
    known = F.col("customer_id").isNotNull() & F.col(S.LABEL_INDEX).isin(0.0, 1.0)
    return both.where(known).distinct().withColumn("part", customer_part("customer_id"))


def retrained_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Where the winner is deployed; apart from the best classifier of the accounts alone, which other jobs score with."""
    return shared_registry(spark, "retrained-" + hashlib.md5(table_path(data_dir, TOPIC_TABLE).encode()).hexdigest())


def retrain_with_message_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current forest with one that also learnt from labelled messages, and deploy the better one.

    Both are measured on the same test part, of accounts and messages. No customer is in both parts.
    """
    rows = written(labelled_rows(cleaned_accounts(spark, data_dir), read_topic(spark, data_dir)), "labelled")
    current, retrained = trained_churn_model(spark, data_dir), train_and_evaluate(spark, rows)
    test = rows.where(F.col("part") == "test")
    measured = modeling.accuracy(modeling.score(modeling.load_model(current.path), test, [S.LABEL_INDEX])).first()
    better = (retrained.accuracy or 0.0) > (measured["accuracy"] or 0.0)
    registry, winner = retrained_registry(spark, data_dir), retrained if better else current
    version = winner.path.rpartition("/")[2]
    deployed = registry.current()
    if deployed is None or deployed.version != version:
        modeling.save_model(modeling.load_model(winner.path), f"{registry.root}/{version}")
        registry.deploy(Deployed(f"{registry.root}/{version}", "retrained" if better else "current", version,
                                 accuracy=retrained.accuracy if better else measured["accuracy"]))
    report = [("current", current.train_rows, measured["rows"], measured["accuracy"], not better),
              ("retrained", retrained.train_rows, retrained.test_rows, retrained.accuracy, better)]
    return spark.createDataFrame(report, "model string, train_rows bigint, test_rows bigint, accuracy double, deployed boolean")
