"""Reports over the prediction store: listings, counts and predicted leaving rates.

Every report reads stored rows as they are: a row stored twice by a retried
batch counts twice, and text keys compare exactly. A rate is always the share
of rows *predicted* to leave, never of true labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope import schema as S
from churnscope.functions.rates import percent

LEAVE = 1.0
STAY = 0.0


def _is(prediction: float) -> Column:
    return F.col("prediction") == F.lit(prediction)


def customers_with_prediction(store: DataFrame, prediction: float) -> DataFrame:
    """Descriptive attributes of every stored row with the given prediction."""
    return store.where(_is(prediction)).select(*S.DESCRIPTIVE)


def leave_probability(probability: Column | str = "probability") -> Column:
    """Second element of [stay, leave]; null when the list is null or shorter."""
    probability = F.col(probability) if isinstance(probability, str) else probability
    return F.get(probability, 1)


def churn_probabilities(store: DataFrame) -> DataFrame:
    return store.select(leave_probability().alias("churn_probability"))


def scores_with_prediction(store: DataFrame, prediction: float) -> DataFrame:
    return store.where(_is(prediction)).select("prediction", "probability")


def class_counts(store: DataFrame) -> DataFrame:
    """One row of stored-row counts per class; an empty store gives zeros."""
    return store.agg(F.count_if(_is(STAY)).alias("prediction_0"),
                     F.count_if(_is(LEAVE)).alias("prediction_1"))


def total_rows(store: DataFrame) -> DataFrame:
    return store.agg(F.count(F.lit(1)).alias("total_clients"))


def staying_count(store: DataFrame) -> DataFrame:
    return store.agg(F.count_if(_is(STAY)).alias("staying"))


def distinct_values(store: DataFrame, column: str = "state") -> DataFrame:
    return store.select(column).distinct()


def class_rate(store: DataFrame, prediction: float) -> DataFrame:
    """Percentage of stored rows with the given prediction; 0.0 on an empty store."""
    counts = store.agg(F.count_if(_is(prediction)).alias("part"), F.count(F.lit(1)).alias("total"))
    return counts.select(percent("part", "total").alias("rate"))


def dashboard_summary(store: DataFrame) -> DataFrame:
    """All global figures of the dashboard in one scan of the store."""
    counts = store.agg(F.count(F.lit(1)).alias("total_clients"),
                       F.count_if(_is(STAY)).alias("prediction_0"),
                       F.count_if(_is(LEAVE)).alias("prediction_1"))
    return counts.select("total_clients", "prediction_0", "prediction_1",
                         percent("prediction_0", "total_clients").alias("subscribing_rate"),
                         percent("prediction_1", "total_clients").alias("unsubscribing_rate"))


def rates(store: DataFrame) -> DataFrame:
    return dashboard_summary(store).select("subscribing_rate", "unsubscribing_rate")


def count_by(store: DataFrame, key: str, prediction: float) -> DataFrame:
    """Rows with the given prediction per key value; the filter runs before grouping,
    so a key without such rows is absent."""
    return store.where(_is(prediction)).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def churn_rate_by(store: DataFrame, key: str, with_counts: bool = False) -> DataFrame:
    """Predicted leaving rate per key value; a group with no leaver shows 0.0.

    A single hash aggregation with map-side partial counts, so a hot key is
    reduced inside each task before the shuffle.
    """
    grouped = store.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(_is(LEAVE)).alias("leavers"))
    cols = [key]
    if with_counts:
        cols += ["rows", "leavers"]
    return grouped.select(*cols, percent("leavers", "rows").alias("churn_rate"))


def state_overview(store: DataFrame) -> DataFrame:
    grouped = store.groupBy("state").agg(F.count_if(_is(LEAVE)).alias("leaving"),
                                         F.count_if(_is(STAY)).alias("staying"))
    return grouped.select("state", "leaving", "staying",
                          percent("leaving", F.col("leaving") + F.col("staying")).alias("churn_rate"))


def leaving_customers_with_scores(store: DataFrame) -> DataFrame:
    return store.where(_is(LEAVE)).select("doc_id", "customer_id", *S.DESCRIPTIVE,
                                          leave_probability().alias("churn_probability"))


def accuracy_by_model_version(store: DataFrame) -> DataFrame:
    labelled = F.col(S.LABEL_INDEX).isNotNull()
    grouped = store.groupBy("model_version").agg(
        F.count_if(labelled).alias("labelled"),
        F.count_if(labelled & (F.col("prediction") == F.col(S.LABEL_INDEX))).alias("correct"))
    return grouped.select("model_version", "labelled", "correct",
                          F.when(F.col("labelled") == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("correct") / F.col("labelled")).alias("accuracy"))


def confusion_by_model_version(store: DataFrame) -> DataFrame:
    return (store.where(F.col(S.LABEL_INDEX).isNotNull())
            .groupBy("model_version", S.LABEL_INDEX, "prediction")
            .agg(F.count(F.lit(1)).alias("rows")))


def ranking_quality(store: DataFrame, by: str) -> DataFrame:
    """Leavers, stayers, the area under the ROC curve and the Brier score of each group's rated rows.

    Rows are first counted by probability. Probabilities then fall into slots,
    so running counts need one window within a slot and one over the slots,
    and no task orders a whole group.
    """
    p, label = leave_probability(), F.col("label_index")
    rated = F.coalesce(label.isin(0.0, 1.0) & p.isNotNull() & ~F.isnan(p), F.lit(False))
    error = F.when(rated, (p - label) * (p - label))
    counts = (store.groupBy(by, F.when(rated, p).alias("p"))
              .agg(F.count_if(rated & (label == 1.0)).alias("l"), F.count_if(rated & (label == 0.0)).alias("s"), F.sum(error).alias("e"))
              .withColumn("slot", F.floor(F.col("p") * 1000)))
    slots = counts.groupBy(by, "slot").agg(F.sum("s").alias("own"))
    before = Window.partitionBy(by).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(F.col(by).alias("_by"), F.col("slot").alias("_slot"), F.coalesce(F.sum("own").over(before), F.lit(0)).alias("lower_slots"))
    within = Window.partitionBy(by, "slot").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.join(slots, F.col(by).eqNullSafe(F.col("_by")) & F.col("slot").eqNullSafe(F.col("_slot")))
              .withColumn("lower", F.col("lower_slots") + F.coalesce(F.sum("s").over(within), F.lit(0))))
    totals = ranked.groupBy(by).agg(F.sum("l").alias("leavers"), F.sum("s").alias("stayers"), F.sum("e").alias("e"),
                                    F.sum(F.col("l") * (F.col("lower") + F.col("s") / 2)).alias("pairs"))
    both = (F.col("leavers") > 0) & (F.col("stayers") > 0)
    return totals.select(by, "leavers", "stayers", F.when(both, F.col("pairs") / (F.col("leavers").cast("double") * F.col("stayers"))).alias("auc"),
                         F.when(F.col("leavers") + F.col("stayers") > 0, F.col("e") / (F.col("leavers") + F.col("stayers"))).alias("brier_score"))
