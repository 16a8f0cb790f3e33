"""Training, comparison, selection and scoring jobs.

Training reads the labelled accounts, cleans and deduplicates them, splits by
a seeded hash of customer_id, fits scaling on the training part only and saves
the whole fitted pipeline. Fitted models are saved once per session under the
shared run folder and reused by every scoring job of the session.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.functions.labels import customer_part, label_index
from churnscope.operators import cleaning, modeling, reports
from churnscope.functions.rates import percent
from churnscope.plans.accounts import cleaned_accounts, read_accounts
from churnscope.session import new_folder, work_dir
from churnscope.sources.registry import Deployed, ModelRegistry, shared_registry
from churnscope.sources.store import read_store
from churnscope.sources.tables import table_path, table_state, written


@dataclass
class TrainedModel:
    name: str
    path: str
    train_rows: int
    test_rows: int
    accuracy: float | None


_CACHE: dict[tuple, object] = {}
_LOCKS: dict[tuple, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock(key: tuple) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(key, threading.Lock())


def _key(spark: SparkSession, data_dir: str, what: str, table: str = "subscriber_accounts") -> tuple:
    """Changes whenever the table does, so a model never outlives the rows it was trained on."""
    return (spark.sparkContext.applicationId, data_dir, table_state(spark, table_path(data_dir, table)), what)


def labelled_parts(cleaned: DataFrame, part_column) -> DataFrame:
    """Cleaned rows with the fixed label index and their split part."""
    return (cleaned.withColumn(S.LABEL_INDEX, label_index(S.LABEL))
            .where(F.col(S.LABEL_INDEX).isNotNull())
            .withColumn("part", part_column))


def train_and_evaluate(spark: SparkSession, rows: DataFrame, classifier: str | Estimator = "random_forest") -> TrainedModel:
    """Fit a classifier, given itself or by name, on the 'train' rows, measure accuracy on the 'test' rows, save it."""
    work_dir(spark)   # registers a checkpoint folder for iterative fits when none is configured
    train = rows.where(F.col("part") == "train").persist()
    test = rows.where(F.col("part") == "test")
    try:
        model = modeling.fit_model(train, classifier)
        train_rows = train.count()
    finally:
        train.unpersist()
    measured = modeling.accuracy(modeling.score(model, test, [S.LABEL_INDEX])).first()
    name = classifier if isinstance(classifier, str) else "random_forest"
    path = new_folder(spark, f"model-{name}")
    modeling.save_model(model, path)
    trained = TrainedModel(name, path, train_rows, measured["rows"], measured["accuracy"])
    # The held-out figures are kept beside the model they describe.
    _metrics_frame(spark, trained).coalesce(1).write.json(f"{path}-metrics")
    return trained


def trained_classifier(spark: SparkSession, data_dir: str, name: str) -> TrainedModel:
    """``name`` trained on the labelled accounts and saved; trained once per session."""
    key = _key(spark, data_dir, name)
    with _lock(key):
        if key not in _CACHE:
            rows = labelled_parts(cleaned_accounts(spark, data_dir), customer_part("customer_id"))
            _CACHE[key] = train_and_evaluate(spark, rows, name)
    return _CACHE[key]


def trained_churn_model(spark: SparkSession, data_dir: str) -> TrainedModel:
    """The random forest trained on the labelled accounts: the model every scoring job loads."""
    return trained_classifier(spark, data_dir, "random_forest")


def _metrics_frame(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    return spark.createDataFrame(
        [(trained.name, trained.train_rows, trained.test_rows, trained.accuracy)],
        "model string, train_rows bigint, test_rows bigint, accuracy double")


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the leave-or-stay forest, save it with its scaling, report held-out accuracy."""
    return _metrics_frame(spark, trained_churn_model(spark, data_dir))


def compared_classifiers(spark: SparkSession, data_dir: str) -> list[TrainedModel]:
    """The three classifiers, each fitted on the same training part and measured on the test part.

    The fits are independent Spark jobs, submitted from three driver threads so
    they share the cluster instead of queueing; each small iterative fit alone
    leaves most executors idle between its many short stages.
    """
    with ThreadPoolExecutor(max_workers=len(modeling.MODEL_NAMES)) as pool:
        return list(pool.map(lambda name: trained_classifier(spark, data_dir, name), modeling.MODEL_NAMES))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of a linear SVM, a random forest and gradient-boosted trees."""
    rows = [(m.name, m.test_rows, m.accuracy) for m in compared_classifiers(spark, data_dir)]
    return spark.createDataFrame(rows, "model string, test_rows bigint, accuracy double")


def best_of(metrics: list[tuple[str, float]]) -> tuple[str, float]:
    """Highest accuracy wins; ties go random_forest, then gbt, then linear_svc."""
    return min(metrics, key=lambda m: (-(m[1] if m[1] is not None else -1.0),
                                       modeling.TIE_ORDER.index(m[0])))


def best_model_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Where the best model of this account table is deployed, the same for every application."""
    return shared_registry(spark, hashlib.md5(table_path(data_dir, "subscriber_accounts").encode()).hexdigest())


def best_model(spark: SparkSession, data_dir: str) -> Deployed:
    """The most accurate classifier of this account table, deployed for all later applications.

    It is chosen anew only when the table has changed since.
    """
    table = table_path(data_dir, "subscriber_accounts")
    trained_on = f"{table}:{table_state(spark, table)}"
    registry = best_model_registry(spark, data_dir)
    with _lock(("best", trained_on)):
        deployed = registry.current()
        if deployed is None or deployed.trained_on != trained_on:
            compared = compared_classifiers(spark, data_dir)
            name, accuracy = best_of([(m.name, m.accuracy) for m in compared])
            chosen = next(m for m in compared if m.name == name)
            version = chosen.path.rpartition("/")[2]
            modeling.save_model(modeling.load_model(chosen.path), f"{registry.root}/{version}")
            deployed = Deployed(f"{registry.root}/{version}", name, version, trained_on, accuracy)
            registry.deploy(deployed)
        return deployed


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most accurate compared classifier and make it the deployed model."""
    best = best_model(spark, data_dir)
    return spark.createDataFrame([(best.name, best.accuracy)], "model string, accuracy double")


FOLDS = 3
# (trees, depth): the default, fewer and more trees, and a deeper forest.
FOREST_SIZES = [(20, 5), (10, 5), (40, 5), (20, 8)]


def cross_validated(rows: DataFrame, sizes: list[tuple[int, int]], folds: int = FOLDS) -> dict[tuple[int, int], tuple[int, int]]:
    """For each forest size: the rows predicted by models that did not see their customer, and how many of them right.

    A customer's rows lie in one fold. Scaling is fitted with the model, on the
    other folds only. The fits run side by side, as each alone leaves most of a cluster idle.
    """
    fold = F.pmod(F.xxhash64("customer_id", F.lit(modeling.SEED)), F.lit(folds))
    folded = written(rows.select("customer_id", *S.FEATURES, S.LABEL_INDEX).withColumn("fold", fold), "folds")

    def validate(task: tuple[tuple[int, int], int]) -> tuple[int, int]:
        (trees, depth), number = task
        held = folded.where(F.col("fold") == number)
        learnt = folded.where(F.col("fold") != number)
        if held.isEmpty() or learnt.isEmpty():
            return 0, 0
        model = modeling.fit_model(learnt, modeling.forest(trees, depth))
        return tuple(modeling.score(model, held, [S.LABEL_INDEX])
                     .agg(F.count(F.lit(1)), F.count_if(F.col("prediction") == F.col(S.LABEL_INDEX))).first())

    tasks = [(size, number) for size in sizes for number in range(folds)]
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(validate, tasks))
    return {size: tuple(map(sum, zip(*(count for (own, _), count in zip(tasks, counts) if own == size)))) for size in sizes}


def tuned_forest(spark: SparkSession, rows: DataFrame, sizes: list[tuple[int, int]] = FOREST_SIZES) -> tuple[DataFrame, str]:
    """Choose a forest size on the 'train' rows, fit and save that forest, and measure it on the 'test' rows.

    Returns a row for each size and the path of the saved model.
    """
    validated = cross_validated(rows.where(F.col("part") == "train"), sizes)
    share = {size: right / count if count else None for size, (count, right) in validated.items()}
    chosen = min(sizes, key=lambda size: (-(share[size] or 0.0), size))
    final = train_and_evaluate(spark, rows, modeling.forest(*chosen))
    report = [(trees, depth, validated[trees, depth][0], share[trees, depth], (trees, depth) == chosen, final.accuracy if (trees, depth) == chosen else None)
              for trees, depth in sizes]
    return spark.createDataFrame(report, "trees int, depth int, validated_rows bigint, accuracy double, chosen boolean, test_accuracy double"), final.path


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the forest's trees and depth by cross-validation over customers."""
    return tuned_forest(spark, labelled_parts(cleaned_accounts(spark, data_dir), customer_part("customer_id")))[0]


def scorable(accounts: DataFrame) -> DataFrame:
    """Accounts that can be scored: complete attributes, exact repeats once, label optional."""
    keep = ["customer_id"] + S.ATTRIBUTES + [S.RAW_LABEL]
    df = cleaning.scorable_accounts(accounts, keep)
    return df.withColumn(S.LABEL_INDEX, label_index(S.RAW_LABEL))


def score_accounts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the account table with the saved forest: prediction and [stay, leave]."""
    model = modeling.load_model(trained_churn_model(spark, data_dir).path)
    rows = scorable(read_accounts(spark, data_dir))
    return modeling.score(model, rows, ["customer_id"] + S.ATTRIBUTES + [S.LABEL_INDEX])


def service_call_churn_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score every cleaned account, and report leaving rate by service calls."""
    model = modeling.load_model(trained_churn_model(spark, data_dir).path)
    scored = modeling.score(model, cleaned_accounts(spark, data_dir), ["customer_service_calls"])
    return reports.churn_rate_by(scored, "customer_service_calls", with_counts=True) \
        .select("customer_service_calls", "rows", "churn_rate")


def rescore_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-score every complete stored row with the current model, beside the old prediction."""
    model = modeling.load_model(trained_churn_model(spark, data_dir).path)
    store = cleaning.drop_incomplete(read_store(spark, data_dir), S.ATTRIBUTES)
    stored = store.select("doc_id", "model_version", F.col("prediction").alias("old_prediction"), *S.ATTRIBUTES)
    scored = modeling.score(model, stored, ["doc_id", "model_version", "old_prediction"])
    return scored.select("doc_id", "model_version", "old_prediction",
                         F.col("prediction").alias("new_prediction"),
                         F.col("probability").alias("new_probability"))


def rescore_disagreement_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model version: re-scored rows, how many the current model now
    predicts differently, and that share as a rounded percentage."""
    rescored = rescore_prediction_store(spark, data_dir)
    grouped = rescored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("old_prediction") != F.col("new_prediction")).alias("changed"))
    return grouped.select("model_version", "rows", "changed", percent("changed", "rows").alias("changed_rate"))


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each numeric attribute decides in the forest, and its means among leavers and stayers it was trained on."""
    forest = modeling.load_model(trained_churn_model(spark, data_dir).path).stages[-1]
    shares = spark.createDataFrame(list(zip(S.FEATURES, forest.featureImportances.toArray().tolist())), "attribute string, importance double")
    train = labelled_parts(cleaned_accounts(spark, data_dir), customer_part("customer_id")).where(F.col("part") == "train")
    means = train.agg(*[F.avg(F.when(F.col(S.LABEL_INDEX) == label, F.col(name))).alias(f"{name}_{label:.0f}") for name in S.FEATURES for label in (0.0, 1.0)])
    rows = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(f"{name}_1").cast("double").alias("leaver_mean"),
                              F.col(f"{name}_0").cast("double").alias("stayer_mean")) for name in S.FEATURES])
    return shares.join(means.select(F.inline(rows)), "attribute")
