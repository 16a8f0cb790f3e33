"""Quality scores against the same updates in plain Python, feature by feature, and by held-out accuracy."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from churnscope.llm.quality_classifier import Settings, fit_weights, good_documents, quality_scores, score, train

DOCUMENTS, LABELS = "doc_id long, text string, score string", "doc_id long, label int, text string"


def plain_features(text):
    words = (text or "").split()
    pairs = [("same",) if a == b else (a, b) for a, b in zip(words, words[1:])]
    names = [None, *words, *pairs]
    return {name: names.count(name) / math.sqrt(len(names)) for name in names}


def plain_scores(examples, texts, settings):
    z, n = {}, {}

    def weight(name):
        if abs(z.get(name, 0)) <= settings.l1:
            return 0.0
        return -math.copysign(abs(z[name]) - settings.l1, z[name]) / ((settings.beta + math.sqrt(n[name])) / settings.alpha + settings.l2)

    def chance(features):
        return 1 / (1 + math.exp(-sum(weight(name) * value for name, value in features.items())))

    for _ in range(settings.passes):
        for text, label in examples:
            features = plain_features(text)
            error = chance(features) - label
            for name, value, old in [(name, value, weight(name)) for name, value in features.items()]:
                before, square = n.get(name, 0.0), (error * value) ** 2
                z[name] = z.get(name, 0.0) + error * value - (math.sqrt(before + square) - math.sqrt(before)) / settings.alpha * old
                n[name] = before + square
    return [chance(plain_features(text)) for text in texts]


@pytest.fixture(scope="module")
def examples():
    """Made-up texts of good and bad words, with odd ones among them."""
    rng = random.Random(3)
    texts = [(" ".join(rng.choices(["clear", "sound", "plain", "text"] if good else ["buy", "now", "win", "text"], k=rng.randint(1, 12))), float(good))
             for good in (rng.random() < 0.6 for _ in range(80))]
    return texts + [("", 1.0), ("text " * 30, 0.0), ("é clear\n\nsound", 1.0)]


def test_scores_match_plain_updates(spark, examples):
    settings = Settings()
    weights = fit_weights(pa.array([text for text, _ in examples]), np.array([label for _, label in examples]), settings)
    texts = [text for text, _ in examples] + [None, "unseen words only", "clear win " * 50]
    found = score(spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], DOCUMENTS), weights).collect()
    assert [r.score for r in sorted(found)] == pytest.approx(plain_scores(examples, texts, settings), abs=1e-4)


def test_odd_labels(spark, examples):
    documents = spark.createDataFrame([(k, text, "x") for k, (text, _) in enumerate(examples)] + [(None, "clear", "x")], DOCUMENTS)
    labels = [(k, int(label), "x") for k, (_, label) in enumerate(examples)]
    odd = [(None, 1, "x"), (999, 0, "x"), (0, None, "x"), (0, labels[0][1], "x"), (0, 1 - labels[0][1], "x"), (0, labels[0][1], "x")]
    plain = train(documents, spark.createDataFrame(labels, LABELS))
    assert (train(documents, spark.createDataFrame(labels + odd, LABELS)) == plain).all()
    kept = good_documents(documents, plain)
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()


def test_without_labels_or_documents(spark, examples):
    none, documents = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "clear", "x"), (2, None, "x")], DOCUMENTS)
    weights = train(documents, spark.createDataFrame([], LABELS))
    assert [r.score for r in score(documents, weights).collect()] == [0.5, 0.5]
    assert score(none, weights).count() == good_documents(none, weights).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    judged = [(r.predicted, labels[r.doc_id]) for r in quality_scores(spark, sf001).where("held_out").collect() if labels.get(r.doc_id) is not None]
    share = sum(label for _, label in judged) / len(judged)
    assert sum(a == b for a, b in judged) / len(judged) > max(share, 1 - share)


def test_memory_does_not_grow_with_the_texts():
    def peak(texts):
        rng = np.random.default_rng(1)
        made = pa.array([" ".join(map(str, rng.integers(0, 1 << 40, 6000))) for _ in range(texts)])
        tracemalloc.start()
        fit_weights(made, np.arange(texts) % 2, Settings(passes=1))
        found = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return found

    peak(30)
    assert peak(600) < 1.2 * peak(60)
