"""Jobs that rebuild or fold the prediction store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope import schema as S
from churnscope.operators import store_ops
from churnscope.session import new_folder
from churnscope.sources.store import read_predictions, read_store, write_batches


def dedupe_retried_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store so a batch written twice by a retry counts once.

    The result is written partitioned by batch_id; writing a batch again
    replaces that batch's folder only.
    """
    deduped = store_ops.dedupe_retried_batches(read_store(spark, data_dir))
    path = new_folder(spark, "store")
    write_batches(deduped, path)
    return read_predictions(spark, path).select(*[f.name for f in S.STORE_SCHEMA.fields])


DEDUPE_RETRIED_BATCHES_SQL = """
SELECT arg_min(doc_id, (stored_at, doc_id)) AS doc_id, batch_id, min(stored_at) AS stored_at, model_version,
       customer_id, state, account_length, area_code, international_plan, voice_mail_plan, number_vmail_messages,
       total_day_minutes, total_day_calls, total_day_charge, total_eve_minutes, total_eve_calls, total_eve_charge,
       total_night_minutes, total_night_calls, total_night_charge, total_intl_minutes, total_intl_calls,
       total_intl_charge, customer_service_calls, label_index, prediction, probability
FROM scored_history
GROUP BY ALL
"""


def latest_prediction_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored prediction of every customer."""
    return store_ops.latest_report(store_ops.latest_state(read_store(spark, data_dir)))


LATEST_PREDICTION_PER_CUSTOMER_SQL = """
SELECT customer_id,
       arg_max(doc_id, (stored_at, doc_id)) AS doc_id,
       max(stored_at) AS stored_at,
       arg_max(model_version, (stored_at, doc_id)) AS model_version,
       arg_max(prediction, (stored_at, doc_id)) AS prediction,
       arg_max([probability], (stored_at, doc_id))[1][2] AS leave_probability,
       CAST(count(*) AS BIGINT) AS scorings
FROM scored_history WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
