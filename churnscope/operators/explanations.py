"""Which attributes raise a customer's risk, by what the model says without them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, functions as F

from churnscope import schema as S
from churnscope.operators import modeling
from churnscope.operators.reports import leave_probability

BANDS = ["day", "eve", "night", "intl"]
# A charge follows from the minutes, so both change together and only the minutes are a reason.
REASONS = {name: [name] for name in ("account_length", "area_code", "number_vmail_messages", "customer_service_calls")}
REASONS |= {f"total_{band}_calls": [f"total_{band}_calls"] for band in BANDS}
REASONS |= {f"total_{band}_minutes": [f"total_{band}_minutes", f"total_{band}_charge"] for band in BANDS}


def explained_leavers(rows: DataFrame, model: PipelineModel, usual: dict[str, float | None]) -> DataFrame:
    """For each row of ``rows`` that the model predicts to leave, what each reason adds to the leave probability.

    ``rows`` holds customer_id and complete attributes; ``usual`` a stayer's mean for each
    numeric one. A reason's effect is how far the probability falls when it alone takes its
    usual value; without such a value, the effect is null. The rows pass through the model
    twice, without a join or a shuffle, and only leavers are multiplied.
    """
    numbers = [F.col(name).cast("double").alias(name) for name in S.FEATURES]
    leavers = (modeling.score(model, rows.select("customer_id", *numbers), ["customer_id", *S.FEATURES]).where(F.col("prediction") == 1.0)
               .withColumn("leave_probability", leave_probability()).drop("prediction", "probability"))

    def changed(reason: str) -> Column:
        features = [F.coalesce(F.lit(usual[name]).cast("double"), name).alias(name) if name in REASONS[reason] else F.col(name) for name in S.FEATURES]
        return F.struct(F.lit(reason).alias("reason"), F.col(reason).alias("value"), F.lit(usual[reason]).cast("double").alias("stayer_mean"), *features)

    variants = leavers.select("customer_id", "leave_probability", F.inline(F.array(*map(changed, REASONS))))
    scored = modeling.score(model, variants, ["customer_id", "reason", "value", "stayer_mean", "leave_probability"])
    effect = F.when(F.col("stayer_mean").isNotNull(), F.col("leave_probability") - leave_probability())
    return scored.select("customer_id", "reason", "value", "stayer_mean", "leave_probability", effect.alias("effect"))
