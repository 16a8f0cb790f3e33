"""Text quality scores from a logistic regression over hashed word n-grams.

Every word and every pair of neighbouring words of a text is hashed to one of
``2**bits`` features; all pairs of a word with itself share one. The model is fitted by follow-the-regularised-leader
updates, one labelled text after another, and a text's score is the logistic
function of a sparse dot product.

Training reads at most ``max_training_rows`` labelled texts, taken in the
order of a hash of their ids, so the sample is repeatable and the fit is one
bounded task. That task keeps the texts' features in a temporary file, so its
memory doesn't depend on their length. Scoring reads every text whole.

Defined results: a null or empty text has only the bias as feature and gets
its score; labels that are null are ignored; an id labelled more than once
counts as good if at least half its labels do; with no labelled text at all,
every score is 0.5. Rows that repeat are scored each. Further columns of the
input are ignored.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.words import Chunk, chunks, give_back_memory, run_hashes
from churnscope.sources.tables import read_table

MAX_TRAINING_ROWS = 20_000
_REPEATED = np.uint64(0xA5A5A5A5A5A5A5A5)   # any word followed by itself counts as one and the same pair


@dataclass(frozen=True)
class Settings:
    """bits: log2 of the feature count; alpha, beta: step size; l1, l2: regularisation; passes over the sample."""

    bits: int = 20
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    passes: int = 3


def _features(chunk: Chunk, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, end to end, and each text's bounds; feature 0 is the bias."""
    pairs = run_hashes(chunk.words, 2)
    pairs[chunk.words[1:] == chunk.words[:-1]] = _REPEATED
    counts = np.diff(chunk.word_bounds)
    sizes = 1 + counts + np.maximum(counts - 1, 0)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(bounds[-1], np.int64)
    shift = np.uint64(64 - bits)
    words, first = chunk.words >> shift, chunk.word_bounds[:-1]
    at = np.arange(len(words)) + np.repeat(bounds[:-1] + 1 - first, counts)
    out[at] = words
    if len(pairs):
        inside = np.ones(len(words), bool)
        inside[chunk.word_bounds[1:][counts > 0] - 1] = False   # the last word of a text starts no pair
        start = np.flatnonzero(inside)
        out[(at + np.repeat(counts, counts))[start]] = pairs[start] >> shift
    return out, bounds


def fit_weights(texts: pa.Array, labels: np.ndarray, settings: Settings) -> np.ndarray:
    """One weight for each feature, from labelled texts in the order given."""
    with tempfile.TemporaryFile() as file:
        return _fit_examples(file, _write_examples(file, [(texts, labels)], settings), settings)


def _write_examples(file: BinaryIO, batches: Iterable[tuple[pa.Array, np.ndarray]], settings: Settings) -> list[tuple[int, float]]:
    """Write each text's distinct features and their values; returns how many there are and the label."""
    written = []
    for texts, labels in batches:
        for chunk in chunks(texts, keep_case=True):
            features, bounds = _features(chunk, settings.bits)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                index, count = np.unique(features[a:b], return_counts=True)
                file.write(index.astype(np.int32).tobytes() + (count / np.sqrt(b - a)).astype(np.float32).tobytes())
                written.append((len(index), labels[chunk.first + i]))
    return written


def _fit_examples(file: BinaryIO, written: list[tuple[int, float]], settings: Settings) -> np.ndarray:
    z, n = np.zeros(1 << settings.bits), np.zeros(1 << settings.bits)

    def weights(z, n):
        steps = (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
        return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / steps

    for _ in range(settings.passes):
        file.seek(0)
        for size, label in written:
            index, value = np.frombuffer(file.read(4 * size), np.int32), np.frombuffer(file.read(4 * size), np.float32)
            own_z, own_n = z[index], n[index]
            w = weights(own_z, own_n)
            gradient = (_logistic(w @ value) - label) * value
            square = own_n + gradient * gradient
            z[index] = own_z + gradient - (np.sqrt(square) - np.sqrt(own_n)) / settings.alpha * w
            n[index] = square
    return weights(z, n).astype(np.float32)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(documents: DataFrame, labels: DataFrame, settings: Settings = Settings(),
          max_training_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit on documents (doc_id, text) and labels (doc_id, label 0 or 1)."""
    sample = (labels.where("doc_id is not null and label is not null").groupBy("doc_id")
              .agg((F.avg("label") >= 0.5).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows))
    # The sample has a fixed greatest size, so it may be sent to every executor.
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text").select("text", "label"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        with tempfile.TemporaryFile() as file:
            written = _write_examples(file, ((batch.column(0), batch.column(1).to_numpy()) for batch in batches), settings)
            found = _fit_examples(file, written, settings)
        give_back_memory()
        yield pa.RecordBatch.from_pydict({"weights": [found.tobytes()]})

    fitted = rows.mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(fitted[0].weights, np.float32) if fitted else np.zeros(1 << settings.bits, np.float32)


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    found, bits = [np.zeros(0)], len(weights).bit_length() - 1
    for chunk in chunks(texts, keep_case=True):
        features, bounds = _features(chunk, bits)
        found.append(np.add.reduceat(weights[features].astype(np.float64), bounds[:-1]) / np.sqrt(np.diff(bounds)))
    return _logistic(np.concatenate(found))


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """documents (doc_id, text) with score, the probability of a good text, and nothing else."""
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), sent.value))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def good_documents(documents: DataFrame, weights: np.ndarray, least_score: float = 0.5) -> DataFrame:
    """The documents whose texts reach a score, with all their columns."""
    sent, text = documents.sparkSession.sparkContext.broadcast(weights), documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), sent.value) >= least_score))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The third of all ids on which the classifier is judged, never fitted."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, from a model that has not seen the held-out third's labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out())
    return (score(documents, train(documents, labels))
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
