"""Approximate reports over the prediction store and the topic, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.functions import messages as MF
from churnscope.operators import approx
from churnscope.operators import messages as MO
from churnscope.operators.reports import leave_probability
from churnscope.plans.messages import read_topic
from churnscope.sources.store import read_store

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null customers in the store: within 5%, exact below 1,000."""
    return approx.distinct_count(read_store(spark, data_dir), "customer_id")


APPROX_DISTINCT_CUSTOMERS_SQL = """
SELECT CAST(count(DISTINCT customer_id) AS DOUBLE) AS distinct_customers FROM scored_history
"""


def approx_distinct_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per state (exact text, null its own row): within 5%, exact below 1,000."""
    return approx.distinct_count(read_store(spark, data_dir), "customer_id", ["state"])


APPROX_DISTINCT_CUSTOMERS_BY_STATE_SQL = """
SELECT state, CAST(count(DISTINCT customer_id) AS DOUBLE) AS distinct_customers
FROM scored_history WHERE customer_id IS NOT NULL GROUP BY state
"""


def approx_leave_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of the stored leave probability, rank error at most 0.01% of the rows."""
    store = read_store(spark, data_dir).where(F.col("probability").isNotNull())
    return approx.quantiles(store, leave_probability(), DECILES)


def approx_account_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaving rate in ten buckets cut at approximate deciles of account length."""
    store = read_store(spark, data_dir)
    cuts_row = (store.where(F.col("account_length").isNotNull())
                .agg(F.percentile_approx("account_length", DECILES, 10000).alias("c")).first())
    cuts = sorted(cuts_row["c"]) if cuts_row and cuts_row["c"] else []
    return approx.cut_point_buckets(store, "account_length", F.col("prediction") == F.lit(1.0), cuts)


def approx_top_message_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers sending the most valid messages, with their counts.

    Counts are exact (a de-duplicating shuffle on the message identity, then a
    per-customer count with map-side partial sums, so the load-test customer
    is reduced inside each task), which satisfies the stated error bound.
    """
    senders = MF.with_reason_and_fields(read_topic(spark, data_dir), S.MESSAGE_IDENTITY)
    valid = MO.once_per_identity(senders.where(F.col("reason").isNull() & F.col("customer_id").isNotNull())
                                 .select(*S.MESSAGE_IDENTITY, "customer_id"))
    counts = valid.groupBy("customer_id").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("customer_id").asc()).limit(10)
    return top.select("customer_id", F.col("messages").cast("double"))


def approx_unsubscribing_rate_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted leaving percentage from a 1% uniform sample of at least 10,000 rows."""
    return approx.sampled_rate(read_store(spark, data_dir), F.col("prediction") == F.lit(1.0))
