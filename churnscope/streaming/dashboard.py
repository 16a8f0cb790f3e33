"""The whole way of an account to the dashboard: published, scored as a stream, stored and charted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope.functions.rates import percent
from churnscope.operators.buckets import equal_count_buckets
from churnscope.plans.messages import encoded_accounts
from churnscope.plans.models import trained_churn_model
from churnscope.session import new_folder
from churnscope.sources.store import read_predictions
from churnscope.sources.topic import append_messages, log_files
from churnscope.streaming.scoring import score_stream

TOPIC = "subscriber-usage"
# Charts with a bar for each value, and what grouping_id gives their rows: a bit for each of the others.
VALUE_CHARTS = {"state": 0b011, "international_plan": 0b101, "customer_service_calls": 0b110}


def dashboard_charts(store: DataFrame) -> DataFrame:
    """Clients, predicted leavers and leaving rate for each bar of the dashboard's four charts.

    The charts by value come from one scan of the store, each row being
    counted in all three before anything is shuffled.
    """
    leaves = F.col("prediction") == F.lit(1.0)
    columns = list(VALUE_CHARTS)
    counted = (store.groupingSets([[F.col(name)] for name in columns], *columns)
               .agg(F.grouping_id().alias("group"), F.count(F.lit(1)).alias("clients"), F.count_if(leaves).alias("leavers")))
    chart = F.coalesce(*[F.when(F.col("group") == number, F.lit(name)) for name, number in VALUE_CHARTS.items()])
    by_value = counted.select(chart.alias("chart"), *columns, F.lit(None).cast("string").alias("account_length_range"), "clients", "leavers",
                              percent("leavers", "clients").alias("churn_rate"))
    buckets = equal_count_buckets(store, F.col("account_length"), leaves)
    by_length = buckets.select(F.lit("account_length").alias("chart"), *[F.lit(None).cast(store.schema[name].dataType).alias(name) for name in columns],
                               F.col("range").alias("account_length_range"), F.col("rows").alias("clients"), "leavers", "churn_rate")
    return by_value.unionByName(by_length)


def accounts_to_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned accounts, score them as a stream into a store, and chart that store."""
    log, store = new_folder(spark, "topic"), new_folder(spark, "store")
    append_messages(encoded_accounts(spark, data_dir), log, 0, TOPIC)
    score_stream(spark, log_files(log), trained_churn_model(spark, data_dir).path, store,
                 new_folder(spark, "quarantine"), new_folder(spark, "score-checkpoint"))
    return dashboard_charts(read_predictions(spark, store))
