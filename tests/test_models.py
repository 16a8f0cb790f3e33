"""Model jobs: held-out accuracy, save/load, scoring laws and message round trips."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F, types as T

from churnscope import schema as S
from churnscope.functions.labels import customer_part
from churnscope.operators import modeling
from churnscope.plans import messages as P
from churnscope.plans import models as M
from churnscope.operators import messages as MO
from churnscope.plans.accounts import cleaned_accounts
from churnscope.plans.messages import read_topic
from churnscope.session import shared_dir
from churnscope.sources.registry import Deployed, ModelRegistry
from churnscope.streaming.scoring import stream_score_best_model

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_best_model_tie_order():
    assert M.best_of([("linear_svc", 0.9), ("random_forest", 0.9), ("gbt", 0.8)]) == ("random_forest", 0.9)
    assert M.best_of([("linear_svc", 0.9), ("random_forest", 0.8), ("gbt", 0.9)]) == ("gbt", 0.9)
    assert M.best_of([("linear_svc", 0.95), ("random_forest", 0.9), ("gbt", 0.9)]) == ("linear_svc", 0.95)


def _majority_share(spark, data_dir):
    rows = M.labelled_parts(cleaned_accounts(spark, data_dir), customer_part("customer_id"))
    test = rows.where(F.col("part") == "test")
    share = test.agg(F.avg(S.LABEL_INDEX)).first()[0]
    return max(share, 1 - share)


def test_forest_beats_majority_at_scale(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    metrics = M.train_churn_model(spark, data_dir).first()
    assert 0.0 <= metrics["accuracy"] <= 1.0
    assert metrics["accuracy"] > _majority_share(spark, data_dir)
    assert metrics["train_rows"] > metrics["test_rows"] > 0


def test_save_then_load_changes_no_prediction(spark, sf001):
    trained = M.trained_churn_model(spark, sf001)
    model = modeling.load_model(trained.path)
    again = tempfile.mkdtemp(prefix="model-") + "/copy"
    modeling.save_model(model, again)
    rows = M.scorable(cleaned_accounts(spark, sf001).withColumnRenamed("label", "churn"))
    keep = ["customer_id"] + S.ATTRIBUTES
    a = modeling.score(model, rows, keep)
    b = modeling.score(modeling.load_model(again), rows, keep)
    assert a.exceptAll(b).count() == 0


def test_row_scores_the_same_alone_and_in_table(spark, sf001):
    scored = M.score_accounts_batch(spark, sf001)
    sample = scored.orderBy("customer_id").limit(5).collect()
    model = modeling.load_model(M.trained_churn_model(spark, sf001).path)
    for r in sample:
        alone = spark.createDataFrame([tuple(r[c] for c in S.ATTRIBUTES)],
                                      T.StructType([S.ACCOUNT_SCHEMA[c] for c in S.ATTRIBUTES]))
        got = modeling.score(model, alone, S.ATTRIBUTES).first()
        assert got["prediction"] == r["prediction"]
        assert got["probability"] == pytest.approx(r["probability"], abs=1e-12)


def test_batch_scoring_laws(spark, odd):
    scored = M.score_accounts_batch(spark, odd)
    bad = scored.where((F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1.0) > 1e-9)
                       | (F.col("prediction") != F.when(F.get("probability", 1) > F.get("probability", 0), 1.0)
                          .otherwise(0.0)))
    assert bad.count() == 0
    labels = {r[0] for r in scored.select(S.LABEL_INDEX).distinct().collect()}
    assert labels <= {0.0, 1.0, None}
    # Rows without a label are scored too.
    assert None in labels


def test_service_call_report_laws(spark, sf001):
    out = {r["customer_service_calls"]: r for r in M.service_call_churn_entry(spark, sf001).collect()}
    assert sum(r["rows"] for r in out.values()) == cleaned_accounts(spark, sf001).count()
    assert all(0.0 <= r["churn_rate"] <= 100.0 for r in out.values())
    high = [r for k, r in out.items() if k >= 4]
    high_rate = sum(r["rows"] * r["churn_rate"] for r in high) / sum(r["rows"] for r in high)
    assert high_rate > out[0.0]["churn_rate"]


def test_published_messages_round_trip(spark, sf001):
    published = P.encoded_accounts(spark, sf001)
    decoded = published.select(F.from_json("value", S.MESSAGE_SCHEMA).alias("m")).select("m.*")
    back = decoded.select("customer_id", *S.ATTRIBUTES)
    cleaned = cleaned_accounts(spark, sf001).select("customer_id", *S.ATTRIBUTES)
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0
    assert decoded.where(F.size("features") != 16).count() == 0


def test_feature_scoring_agrees_with_pipeline(spark, sf001):
    model = modeling.load_model(M.trained_churn_model(spark, sf001).path)
    decoded = (P.encoded_accounts(spark, sf001)
               .select(F.from_json("value", S.MESSAGE_SCHEMA).alias("m")).select("m.*"))
    cols = ["customer_id", S.LABEL_INDEX] + S.ATTRIBUTES
    by_features = model.stages[-1].transform(
        decoded.withColumn("features", array_to_vector("features"))).select(*cols, "prediction")
    by_pipeline = modeling.score(model, decoded, cols).select(*cols, "prediction")
    assert by_features.exceptAll(by_pipeline).count() == 0
    assert by_pipeline.exceptAll(by_features).count() == 0


def test_rescore_laws(spark, sf001):
    out = M.rescore_prediction_store(spark, sf001)
    assert out.count() == out.select("doc_id").distinct().count()
    assert out.where(F.abs(F.col("new_probability")[0] + F.col("new_probability")[1] - 1.0) > 1e-9).count() == 0


NEXT_APPLICATION = """
import sys
from churnscope.plans.models import best_model_registry
from churnscope.operators.modeling import load_model
from churnscope.session import build_session
spark = build_session("local[1]", extra={"spark.checkpoint.dir": sys.argv[1]})
best = best_model_registry(spark, sys.argv[2]).current()
print("found", best.name, best.accuracy, len(load_model(best.path).stages))
"""


def test_a_later_application_finds_the_best_model(spark, sf0001):
    best = M.select_best_model(spark, sf0001).first()
    compared = {r["model"]: r["accuracy"] for r in M.compare_classifiers(spark, sf0001).collect()}
    assert best["accuracy"] == max(compared.values()) and best["model"] in compared
    later = subprocess.run([sys.executable, "-c", NEXT_APPLICATION, shared_dir(spark), sf0001], capture_output=True, text=True, cwd=ROOT)
    assert f"found {best['model']} {best['accuracy']} 3" in later.stdout, later.stderr[-2000:]


def test_the_stream_scores_with_the_best_model(spark, sf0001):
    scored = stream_score_best_model(spark, sf0001)
    best = M.best_model(spark, sf0001)
    assert {r[0] for r in scored.select("model").distinct().collect()} == {best.name}
    topic = MO.valid_decoded(read_topic(spark, sf0001))
    expected = modeling.score(modeling.load_model(best.path), topic, ["kafka_partition", "kafka_offset"])
    found = scored.select(*expected.columns)
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0


def test_registry_keeps_the_order_of_deployments(spark):
    registry = ModelRegistry(spark, tempfile.mkdtemp(prefix="deployed-") + "/new")
    assert registry.current() is None
    models = [Deployed(f"/models/{k}", "gbt", str(k), accuracy=k / 20) for k in range(12)]
    assert [registry.deploy(model) for model in models] == list(range(1, 13))
    assert ModelRegistry(spark, registry.root).current() == models[-1]


def test_tuning_never_sees_the_test_part(spark, sf0001):
    rows = M.labelled_parts(cleaned_accounts(spark, sf0001), customer_part("customer_id"))
    turned = rows.withColumn(S.LABEL_INDEX, F.when(F.col("part") == "test", 1 - F.col(S.LABEL_INDEX)).otherwise(F.col(S.LABEL_INDEX)))
    sizes = [(4, 2), (3, 3), (3, 2)]
    (found, path), (other, _) = M.tuned_forest(spark, rows, sizes), M.tuned_forest(spark, turned, sizes)
    found, other = ({(r.trees, r.depth): r for r in frame.collect()} for frame in (found, other))
    train_rows = rows.where("part = 'train'").count()
    assert set(found) == set(sizes) and all(r.validated_rows == train_rows for r in found.values())
    assert all(found[size][:5] == other[size][:5] for size in sizes)
    chosen = [r for r in found.values() if r.chosen]
    best = min(sizes, key=lambda size: (-found[size].accuracy, size))
    assert [(r.trees, r.depth) for r in chosen] == [best]
    assert chosen[0].test_accuracy == pytest.approx(1 - other[best].test_accuracy)
    assert [r.test_accuracy for r in found.values() if not r.chosen] == [None, None]
    assert modeling.load_model(path).stages[-1].getNumTrees == best[0]


def test_attach_predictions_keeps_one_row_per_input(spark):
    rows = spark.createDataFrame([(1, 0, [1.0]), (1, 1, [1.0]), (2, 0, [2.0])],
                                 "kafka_partition int, kafka_offset long, features array<double>")
    scores = spark.createDataFrame([(1, 0, 1.0, [0.2, 0.8]), (2, 0, 0.0, [0.9, 0.1])],
                                   "kafka_partition int, kafka_offset long, prediction double, probability array<double>")
    out = modeling.attach_predictions(rows, scores, ["kafka_partition", "kafka_offset"])
    got = sorted((r["kafka_partition"], r["kafka_offset"], r["prediction"]) for r in out.collect())
    assert got == [(1, 0, 1.0), (1, 1, None), (2, 0, 0.0)]


def test_vectors_to_arrays_handles_sparse(spark):
    from pyspark.ml.linalg import SparseVector, Vectors
    from churnscope.functions.vectors import vectors_to_arrays
    df = spark.createDataFrame([(Vectors.dense([1.0, 2.0]), SparseVector(16, {0: 1.0}))], ["a", "b"])
    row = vectors_to_arrays(df).first()
    assert row["a"] == [1.0, 2.0] and len(row["b"]) == 16 and row["b"][0] == 1.0 and sum(row["b"]) == 1.0


def test_rescore_disagreement_counts(spark, sf001):
    out = M.rescore_disagreement_by_model_version(spark, sf001).collect()
    rescored = M.rescore_prediction_store(spark, sf001)
    assert sum(r["rows"] for r in out) == rescored.count()
    changed = rescored.where(F.col("old_prediction") != F.col("new_prediction")).count()
    assert sum(r["changed"] for r in out) == changed
    assert all(0.0 <= r["changed_rate"] <= 100.0 for r in out)


def test_publish_then_stream_back_gives_same_messages(spark, sf0001):
    from churnscope.sources import topic
    target = tempfile.mkdtemp(prefix="topic-") + "/messages"
    sent = P.encoded_accounts(spark, sf0001)
    topic.publish_messages(sent, target, "files")
    stream = topic.read_published_stream(spark, target)
    query = stream.writeStream.format("memory").queryName("published_back").trigger(availableNow=True).start()
    query.awaitTermination()
    back = spark.sql("SELECT value FROM published_back")
    assert back.exceptAll(sent.select("value")).count() == 0
    assert sent.select("value").exceptAll(back).count() == 0


def test_churn_drivers(spark, sf001):
    from churnscope.plans.models import churn_drivers
    rows = churn_drivers(spark, sf001).collect()
    assert sorted(r["attribute"] for r in rows) == sorted(S.FEATURES)
    assert abs(sum(r["importance"] for r in rows) - 1) < 1e-9 and all(r["importance"] >= 0 for r in rows)
    calls = next(r for r in rows if r["attribute"] == "customer_service_calls")
    assert calls["leaver_mean"] > calls["stayer_mean"]
