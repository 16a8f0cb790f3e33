"""Scoring the message stream with the saved model.

Each message is handled once, however often it is delivered; payloads are validated and typed, bad messages go to a quarantine folder with their
reason and payload, and good ones are scored on their raw attributes by the
whole saved pipeline (incoming pre-scaled features are ignored, so nothing is
scaled twice). Both writes replace the folder of their micro-batch id, so a
batch replayed after a failure is stored exactly once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from churnscope import schema as S
from churnscope.functions import messages as MF
from churnscope.functions.rates import percent
from churnscope.operators import modeling
from churnscope.plans.models import best_model, best_model_registry, trained_churn_model, trained_classifier
from churnscope.session import new_folder
from churnscope.sources.registry import Deployed, ModelRegistry
from churnscope.sources.store import write_batches
from churnscope.sources.tables import table_path
from churnscope.streaming.deliveries import run_new_messages, run_once_each
from churnscope.streaming.message_streams import TOPIC_TABLE, land_messages

SCORED_COLUMNS = ["kafka_partition", "kafka_offset", "customer_id"] + S.ATTRIBUTES + [S.LABEL_INDEX]


def read_scored(spark: SparkSession, store: str) -> DataFrame:
    """The rows that a stream stored: those of the prediction store, with the message they came from."""
    message = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())])
    return spark.read.schema(T.StructType(message.fields + S.STORE_SCHEMA.fields)).parquet(store)


def classified(batch: DataFrame) -> DataFrame:
    """Identity, reason and typed fields of every message in one projection, so the
    payload parses are shared between validation and decoding."""
    return MF.with_reason_and_fields(batch, ["topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "value"])


def score_batch(model: PipelineModel, batch: DataFrame, batch_id: int, store: str, quarantine: str,
                model_version: str) -> None:
    rows = classified(batch).persist()
    try:
        count, bad = rows.agg(F.count(F.lit(1)), F.count("reason")).first()
        rejected = rows.where(F.col("reason").isNotNull()).select(
            "topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "value", "reason",
            F.lit(batch_id).alias("batch_id"))
        write_batches(rejected, quarantine, rows=bad)
        valid = rows.where(F.col("reason").isNull())
        # A message has the same doc_id whenever and wherever it is scored.
        doc_id = F.substring(F.md5(F.concat_ws(":", *S.MESSAGE_IDENTITY)), 1, 24)
        scored = modeling.score(model, valid, ["topic", *SCORED_COLUMNS]).withColumns({
            "doc_id": doc_id, "stored_at": F.current_timestamp(), "model_version": F.lit(model_version), "batch_id": F.lit(batch_id).cast("long")})
        write_batches(scored.drop("topic"), store, rows=count - bad)
    finally:
        rows.unpersist()


def score_stream(spark: SparkSession, source: str, model_path: str, store: str, quarantine: str,
                 checkpoint: str, max_files_per_trigger: int | None = None, transport: str = "table",
                 model_version: str | None = None) -> DataFrame:
    """Score the topic into the prediction store; returns the store's scored rows.

    The rows name the model by its version, or else by the last part of its path.
    """
    model_version = model_version or model_path.rstrip("/").rpartition("/")[2]
    model = modeling.load_model(model_path)   # loaded once, before the stream starts
    run_once_each(spark, source, lambda batch, batch_id: score_batch(model, batch, batch_id, store, quarantine, model_version),
                  checkpoint, max_files_per_trigger, transport)
    return read_scored(spark, store).select(*SCORED_COLUMNS, "prediction", "probability")


def live_churn_by_state(spark: SparkSession, source: str, model_path: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the stream and keep messages, leavers and leaving rate per state, without the store."""
    model = modeling.load_model(model_path)

    def counts_of(messages: DataFrame) -> DataFrame:
        scored = model.transform(classified(messages).where(F.col("reason").isNull()).select("state", *S.FEATURES))
        return scored.groupBy("state").agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("prediction") == F.lit(1.0)).alias("leavers"))

    parts = run_new_messages(spark, source, counts_of, root, checkpoint, max_files_per_trigger)
    counts = parts.groupBy("state").agg(F.sum("messages").alias("messages"), F.sum("leavers").alias("leavers"))
    return counts.select("state", "messages", "leavers", percent("leavers", "messages").alias("churn_rate"))


def score_stream_with_deployment(spark: SparkSession, source: str, registry: ModelRegistry, store: str,
                                 quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None,
                                 after_batch=None, spread: bool = True) -> DataFrame:
    """Score with whichever model is deployed when each micro-batch starts.

    A deployment, also one by another application, takes effect between
    micro-batches, so each message is scored by exactly one model.
    ``after_batch(batch_id)`` runs once a batch is stored (a roll-out schedule
    can deploy the next model there).
    """
    models: dict[str, PipelineModel] = {}

    def process(batch: DataFrame, batch_id: int) -> None:
        deployed = registry.current()
        if deployed.path not in models:
            models[deployed.path] = modeling.load_model(deployed.path)
        score_batch(models[deployed.path], batch, batch_id, store, quarantine, model_version=deployed.version)
        if after_batch is not None:
            after_batch(batch_id)

    run_once_each(spark, source, process, checkpoint, max_files_per_trigger, spread=spread)
    return read_scored(spark, store).select("kafka_partition", "kafka_offset", "customer_id", S.LABEL_INDEX, "model_version",
                                            "prediction", "probability", "batch_id")


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score the topic as a stream into the prediction store."""
    model = trained_churn_model(spark, data_dir)
    return score_stream(spark, table_path(data_dir, TOPIC_TABLE), model.path, new_folder(spark, "store"),
                        new_folder(spark, "quarantine"), new_folder(spark, "score-checkpoint"))


def stream_live_churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-state leaving rate of scored messages."""
    model = trained_churn_model(spark, data_dir)
    return live_churn_by_state(spark, table_path(data_dir, TOPIC_TABLE), model.path,
                               new_folder(spark, "live-state-result"), new_folder(spark, "live-state-checkpoint"))


def stream_score_with_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the landed topic while the deployed model changes from the forest to boosted trees.

    The topic is first landed into its day-partitioned raw table, then
    replayed in three micro-batches; after the first batch the boosted trees
    are deployed. Every message is scored once, by the model deployed
    when its batch started, and the row says which.
    """
    raw = new_folder(spark, "raw-messages")
    land_messages(spark, table_path(data_dir, TOPIC_TABLE), raw, new_folder(spark, "raw-checkpoint"))
    forest = trained_churn_model(spark, data_dir)
    boosted = trained_classifier(spark, data_dir, "gbt")
    registry = ModelRegistry(spark, new_folder(spark, "deployed"))
    registry.deploy(Deployed(forest.path, forest.name, forest.name))

    def roll_out(batch_id: int) -> None:
        if batch_id == 0:
            registry.deploy(Deployed(boosted.path, boosted.name, boosted.name))

    files_per_batch = max(1, -(-len(spark.read.parquet(raw).inputFiles()) // 3))
    scored = score_stream_with_deployment(spark, raw, registry, new_folder(spark, "store"),
                                          new_folder(spark, "quarantine"), new_folder(spark, "swap-checkpoint"),
                                          max_files_per_trigger=files_per_batch, after_batch=roll_out,
                                          spread=False)   # the raw table has a file for each day at least
    return scored.drop(S.LABEL_INDEX)


def stream_score_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic as a stream with the most accurate classifier, as deployed for all applications."""
    best = best_model(spark, data_dir)
    scored = score_stream_with_deployment(spark, table_path(data_dir, TOPIC_TABLE), best_model_registry(spark, data_dir), new_folder(spark, "store"),
                                          new_folder(spark, "quarantine"), new_folder(spark, "best-checkpoint"))
    return scored.select("kafka_partition", "kafka_offset", "customer_id", S.LABEL_INDEX, F.lit(best.name).alias("model"), "prediction", "probability")
