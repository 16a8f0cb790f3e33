"""Jobs for the staff who keep customers: how long subscribers stay, what a score means, and why someone is about to leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.functions.labels import customer_part
from churnscope.operators import cleaning, modeling
from churnscope.operators.calibration import calibration
from churnscope.operators.explanations import explained_leavers
from churnscope.operators.reports import leave_probability
from churnscope.operators.store_ops import latest_state
from churnscope.operators.survival import survival
from churnscope.plans.accounts import CLEAN_TRAINING_ACCOUNTS_SQL, cleaned_accounts
from churnscope.plans.models import labelled_parts, trained_churn_model
from churnscope.sources.store import read_store


def subscriber_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of subscribers still there at each account age, with and without an international plan."""
    return survival(cleaned_accounts(spark, data_dir), "international_plan", "account_length", F.col(S.LABEL) == "True")


SUBSCRIBER_SURVIVAL_SQL = f"""
WITH ages AS (
  SELECT international_plan, account_length, count(*) AS n, count(*) FILTER (label = 'True') AS leavers
  FROM ({CLEAN_TRAINING_ACCOUNTS_SQL}) GROUP BY ALL),
risks AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY international_plan ORDER BY account_length DESC) AS BIGINT) AS at_risk FROM ages)
SELECT international_plan, account_length, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY international_plan ORDER BY account_length) AS survival
FROM risks
"""


def calibrate_leave_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers with a given stored leave probability really left, for each model version."""
    p = leave_probability()
    rated = read_store(spark, data_dir).where(F.col(S.LABEL_INDEX).isin(0.0, 1.0) & p.isNotNull() & ~F.isnan(p))
    return calibration(rated, "model_version", p, F.col(S.LABEL_INDEX) == 1.0).select(
        "model_version", F.col("low").alias("from_probability"), F.col("high").alias("to_probability"), "rows", F.col("hits").alias("leavers"),
        (F.col("hits") / F.col("rows")).alias("leaving_rate"))


def explain_leaving_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer now predicted to leave, the attributes that raise the risk, and by how much."""
    latest = latest_state(read_store(spark, data_dir), S.ATTRIBUTES).select("customer_id", *[f"latest.{name}" for name in S.ATTRIBUTES])
    train = labelled_parts(cleaned_accounts(spark, data_dir), customer_part("customer_id")).where(F.col("part") == "train")
    usual = train.where(F.col(S.LABEL_INDEX) == 0.0).agg(*[F.avg(name).alias(name) for name in S.FEATURES]).first().asDict()
    model = modeling.load_model(trained_churn_model(spark, data_dir).path)
    return explained_leavers(cleaning.drop_incomplete(latest, S.ATTRIBUTES), model, usual)
