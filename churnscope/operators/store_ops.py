"""Maintenance of the prediction store: retried batches and per-customer state."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from churnscope.operators.reports import leave_probability
from churnscope.operators.running import with_previous

LATEST_FIELDS = ["stored_at", "doc_id", "model_version", "prediction", "probability"]


def dedupe_retried_batches(store: DataFrame) -> DataFrame:
    """Keep one row per batch and content: the earliest stored_at, ties to the smallest doc_id.

    Rows of one batch that agree in every column except doc_id and stored_at
    were written twice by a retry. Nulls group together and lists compare
    element-wise. Idempotent: applying it again changes nothing.
    """
    content = [c for c in store.columns if c not in ("doc_id", "stored_at")]
    kept = store.groupBy(*content).agg(F.min(F.struct("stored_at", "doc_id")).alias("first"))
    return kept.select(*[F.col("first.doc_id").alias("doc_id") if c == "doc_id"
                         else F.col("first.stored_at").alias("stored_at") if c == "stored_at"
                         else F.col(c) for c in store.columns])


def latest_state(store: DataFrame, further: list[str] = []) -> DataFrame:
    """Per customer: the latest stored row (by stored_at, then doc_id), with any further columns, and the row count.

    max over a struct orders by its fields left to right. It is a partial
    aggregate, so a customer with a large share of all rows is reduced inside
    each task before the shuffle.
    """
    return (store.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max(F.struct(*LATEST_FIELDS, *further)).alias("latest"), F.count(F.lit(1)).alias("scorings")))


def latest_report(state: DataFrame, with_probability: bool = True) -> DataFrame:
    cols = [F.col("customer_id"), F.col("latest.doc_id").alias("doc_id"),
            F.col("latest.stored_at").alias("stored_at"),
            F.col("latest.model_version").alias("model_version"),
            F.col("latest.prediction").alias("prediction")]
    if with_probability:
        cols.append(leave_probability("latest.probability").alias("leave_probability"))
    cols.append(F.col("scorings"))
    return state.select(*cols)


def turns_to_leaving(store: DataFrame) -> DataFrame:
    """Each stored row that predicts a customer leaves where the customer's row before did not, or is missing.

    Batches written twice by a retry count once, rows without a customer not at
    all. A customer's rows are ordered by stored_at, then doc_id. They may be
    a large share of the table, so they are compared in ranges, not in one task.
    """
    rows = dedupe_retried_batches(store.where(F.col("customer_id").isNotNull()))
    compared = with_previous(rows.select("customer_id", "stored_at", "doc_id", "model_version", "prediction", "probability"),
                             ["customer_id"], ["stored_at", "doc_id"], ["stored_at", "prediction"])
    turned = (F.col("prediction") == F.lit(1.0)) & ~F.coalesce(F.col("previous.prediction") == F.lit(1.0), F.lit(False))
    return compared.where(turned).select("doc_id", "customer_id", "stored_at", "model_version", leave_probability().alias("leave_probability"),
                                         F.col("previous.stored_at").alias("previous_stored_at"))
