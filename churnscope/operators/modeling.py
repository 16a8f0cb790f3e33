"""Model fitting, scoring and evaluation with MLlib.

The saved model is one ``PipelineModel``: VectorAssembler over the 16 numeric
attributes, StandardScaler fitted on the training part (sample deviation, no
centring), then the classifier. Scaling is therefore part of the model and is
never refitted on the data being scored, so a row scores the same alone or
inside any table.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from churnscope import schema as S

SEED = 42
MODEL_NAMES = ["linear_svc", "random_forest", "gbt"]
# Order that breaks ties between equally accurate models.
TIE_ORDER = ["random_forest", "gbt", "linear_svc"]


def forest(trees: int = 20, depth: int = 5, seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol=S.LABEL_INDEX)


def classifier(name: str, seed: int = SEED):
    """The three compared classifiers with the parameters the job has always used."""
    common = dict(featuresCol="features", labelCol=S.LABEL_INDEX)
    if name == "random_forest":
        return forest(seed=seed)
    if name == "gbt":
        return GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.1, seed=seed, **common)
    if name == "linear_svc":
        return LinearSVC(maxIter=100, regParam=0.0, **common)
    raise ValueError(f"unknown model {name!r}")


def feature_stages():
    return [VectorAssembler(inputCols=S.FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)]


def fit_features(train: DataFrame) -> PipelineModel:
    """Fit the assembler and scaler on the training part only."""
    return Pipeline(stages=feature_stages()).fit(train)


def fit_model(train: DataFrame, learner: str | Estimator = "random_forest", features_model: PipelineModel | None = None,
              seed: int = SEED) -> PipelineModel:
    """Fit the full scoring model on labelled training rows, with a classifier or the one of that name.

    ``train`` needs the 16 numeric attributes and ``label_index``. An already
    fitted feature model can be shared between classifiers; its output is
    cached while the classifier iterates over it.
    """
    features_model = features_model or fit_features(train)
    prepared = features_model.transform(train).select("features", S.LABEL_INDEX).persist()
    try:
        fitted = (classifier(learner, seed) if isinstance(learner, str) else learner).fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=list(features_model.stages) + [fitted])


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus prediction and probability [stay, leave] as an array.

    A model without probabilities (the linear SVM) gives a null probability.
    Incoming feature columns are dropped first: the pipeline builds its own
    from the raw attributes, so nothing is scaled twice.
    """
    scored = model.transform(df.drop(*[c for c in ("raw_features", "features") if c in df.columns]))
    probability = (vector_to_array("probability") if "probability" in scored.columns
                   else F.lit(None).cast("array<double>"))
    return scored.select(*keep, F.col("prediction"), probability.alias("probability"))


def accuracy(scored: DataFrame, label: str = S.LABEL_INDEX) -> DataFrame:
    """Share of rows whose prediction equals the label; one row (rows, accuracy)."""
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def attach_predictions(rows: DataFrame, scores: DataFrame, key: list[str]) -> DataFrame:
    """Attach scores kept apart from their rows, by a unique key.

    ``scores`` holds ``key`` plus prediction and probability, one row per key
    value; every input row comes out exactly once (a left join on a unique key
    cannot multiply rows), with null scores where none exists. Joining on
    feature values instead of a key would multiply rows that share features.
    """
    return rows.drop("features").join(scores.select(*key, "prediction", "probability"), key, "left")
