"""Jobs over the landed scoring topic (``usage_messages``) and message publishing."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.functions import messages as MF
from churnscope.functions.labels import label_index
from churnscope.operators.drift import drift_by_attribute
from churnscope.operators.features import scaled_features, training_rows
from churnscope.operators import messages as MO
from churnscope.operators import modeling
from churnscope.plans.accounts import cleaned_accounts
from churnscope.plans.models import trained_churn_model
from churnscope.session import new_folder
from churnscope.sources import topic
from churnscope.sources.tables import read_table

TOPIC_TABLE = "usage_messages"


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_TABLE)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payload fields of every message, once per message identity."""
    decoded = MO.decoded_messages(read_topic(spark, data_dir))
    return decoded.select("kafka_partition", "kafka_offset", "kafka_timestamp", "customer_id",
                          *S.ATTRIBUTES, "features", S.LABEL_INDEX)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be scored with the reason; written with their payload
    to a quarantine folder partitioned by reason."""
    rejected = MO.rejected_messages(read_topic(spark, data_dir), keep_payload=True)
    path = new_folder(spark, "quarantine")
    rejected.write.partitionBy("reason").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select("kafka_partition", "kafka_offset", "reason")


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, unparsable and invalid messages, and repeat deliveries."""
    return MO.quality_report(read_topic(spark, data_dir))


def score_message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid messages from their pre-scaled feature arrays with the classifier alone."""
    classifier = modeling.load_model(trained_churn_model(spark, data_dir).path).stages[-1]
    valid = MO.valid_decoded(read_topic(spark, data_dir))
    ready = valid.where(MF.scorable_features(F.col("features")))
    scored = classifier.transform(ready.withColumn("features", array_to_vector("features")))
    return scored.select("kafka_partition", "kafka_offset", "customer_id", S.LABEL_INDEX, "prediction",
                         vector_to_array("probability").alias("probability"))


def encoded_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned accounts as JSON messages with features scaled by the saved model's factors."""
    model = modeling.load_model(trained_churn_model(spark, data_dir).path)
    stds = list(model.stages[1].std.toArray())
    rows = cleaned_accounts(spark, data_dir).select(
        "customer_id", *S.ATTRIBUTES, scaled_features(stds).alias("features"),
        label_index(S.LABEL).alias(S.LABEL_INDEX))
    return rows.select("customer_id", MF.encode_message(S.ATTRIBUTES + ["features", S.LABEL_INDEX, "customer_id"])
                       .alias("value"))


def publish_account_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned accounts as keyless JSON messages to a folder of JSON lines,
    then read the published messages back."""
    target = new_folder(spark, "topic")
    topic.publish_messages(encoded_accounts(spark, data_dir), target, "files")
    published = topic.read_published(spark, target)
    return published.select(F.get_json_object("value", "$.customer_id").cast("long").alias("customer_id"), "value")


def input_drift_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the messages that arrive now have moved from the accounts the model was trained on."""
    trained_on = training_rows(cleaned_accounts(spark, data_dir)).where(label_index(S.LABEL).isNotNull())
    return drift_by_attribute(trained_on, MO.valid_decoded(read_topic(spark, data_dir)), S.FEATURES, S.TEXT_ATTRIBUTES, ("accounts", "messages"))
