"""Customers whose newest message was never followed by a stored prediction, scored after the fact."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.operators import messages as MO
from churnscope.operators import modeling
from churnscope.plans.messages import read_topic
from churnscope.plans.models import trained_churn_model
from churnscope.session import new_folder
from churnscope.sources.store import read_store, write_batches
from churnscope.sources.tables import written

ORDER = ["kafka_timestamp", "topic", "kafka_partition", "kafka_offset"]


def stale_customers(topic: DataFrame, store: DataFrame) -> DataFrame:
    """The newest scorable message of each customer without a prediction stored since, and when the last one was.

    Both sides are reduced to a row for each customer before they are joined,
    inside each task first.
    """
    valid = MO.valid_decoded(topic).where(F.col("customer_id").isNotNull())
    newest = valid.groupBy("customer_id").agg(F.max(F.struct(*ORDER, *S.ATTRIBUTES, S.LABEL_INDEX)).alias("newest")).select("customer_id", "newest.*")
    stored = store.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("stored_at").alias("last_stored_at"))
    stale = F.col("last_stored_at").isNull() | (F.col("last_stored_at") < F.col("kafka_timestamp"))
    return newest.join(stored, "customer_id", "left").where(stale)


def backfill(topic: DataFrame, store: DataFrame, model: PipelineModel, model_version: str, target: str, batch_id: int) -> DataFrame:
    """Score stale customers and append them to the store at ``target`` as the batch of that number.

    ``store`` is what is stored so far. Returns the scored customers with their messages.
    A prediction never counts as older than its message, so once it is part of ``store``, another run leaves the customer alone.
    """
    columns = ["customer_id", *ORDER, *S.ATTRIBUTES, S.LABEL_INDEX, "last_stored_at"]
    scored = written(modeling.score(model, stale_customers(topic, store), columns), "backfill")
    rows = scored.withColumns({
        "doc_id": F.substring(F.md5(F.concat_ws(":", *S.MESSAGE_IDENTITY)), 1, 24), "batch_id": F.lit(batch_id).cast("long"),
        "stored_at": F.greatest(F.current_timestamp(), "kafka_timestamp"), "model_version": F.lit(model_version)})
    write_batches(rows.select(*S.STORE_SCHEMA.names), target)
    return scored


def backfill_stale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose newest message has no later prediction, score them and store the result."""
    trained = trained_churn_model(spark, data_dir)
    scored = backfill(read_topic(spark, data_dir), read_store(spark, data_dir), modeling.load_model(trained.path), trained.path.rpartition("/")[2],
                      new_folder(spark, "store"), 0)
    return scored.select("customer_id", "kafka_partition", "kafka_offset", "kafka_timestamp", "last_stored_at", "prediction", "probability")
