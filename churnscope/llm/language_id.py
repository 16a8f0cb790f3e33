"""The language of a text, from the ranks of its most frequent character n-grams.

A profile lists a language's ``PROFILE_SIZE`` most frequent runs of one to
three letters, where a gap between words counts as a letter. A text gets the
language whose profile is least out of place: the ranks of the text's own most
frequent runs are compared with their ranks in the profile, and a run missing
there is out of place by the whole profile's size.

Profiles are counted over all texts with a known language, so the languages
are those that occur there; there may be hundreds, not millions.

Defined results: a text that is null or holds no letter gets ``und`` and score
0. The score is 1 for a text that matches a profile exactly and 0 for one that
shares nothing with any. Equal distances go to the first language by name.
With no known language at all, every text gets ``und``. Repeated rows get the
same result each; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.linking import saved
from churnscope.llm.words import Chunk, chunks
from churnscope.sources.tables import read_table

PROFILE_SIZE = 400
UNKNOWN = "und"
_LETTERS_END = 0x32400   # no script has letters beyond
_KEPT_COUNTS = 2_000_000


@cache
def _letters() -> np.ndarray:
    """The lower-case letter for each letter, 0 for any other character."""
    table = np.zeros(_LETTERS_END + 1, np.int64)
    for code in range(_LETTERS_END):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def letter_runs(chunk: Chunk) -> Iterator[np.ndarray]:
    """For each text of the chunk, a number for every run of one to three letters in it."""
    codes, bounds = chunk.code_points
    letters = _letters()[np.minimum(codes, _LETTERS_END)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = letters[a:b]
        own = np.concatenate([[0], own[(own > 0) | (np.concatenate([[0], own[:-1]]) > 0)], [0]])
        pairs = own[:-1] << 20 | own[1:]
        yield np.concatenate([own[own > 0], pairs[pairs > 0] | 1 << 60, pairs[:-1] << 20 | own[2:] | 1 << 61]) if len(own) > 2 else own[:0]


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    runs, inverse = np.unique(np.concatenate([runs for runs, _ in parts]), return_inverse=True)
    return runs, np.bincount(inverse, np.concatenate([counts for _, counts in parts]), len(runs)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, run, n: sums over all that the task has read, or as much of it as fits in memory."""
    found: dict[str, list] = {}

    def rows():
        for lang, parts in found.items():
            runs, counts = _merge(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs), pa.array(counts)], ["lang", "run", "n"])
        found.clear()

    for batch in batches:
        langs = batch.column(0).to_pylist()
        for chunk in chunks(batch.column(1)):
            own: dict[str, list] = {}
            for lang, runs in zip(langs[chunk.first:chunk.last], letter_runs(chunk)):
                own.setdefault(lang, []).append(runs)
            for lang, parts in own.items():
                found.setdefault(lang, []).append(np.unique(np.concatenate(parts), return_counts=True))
                if len(found[lang]) > 20:
                    found[lang] = [_merge(found[lang])]
            if sum(len(runs) for parts in found.values() for runs, _ in parts) > _KEPT_COUNTS:
                yield from rows()
    yield from rows()


def profiles(documents: DataFrame) -> dict[str, np.ndarray]:
    """Each language's most frequent runs in order, from documents (text, lang)."""
    counts = documents.where("lang is not null").select("lang", "text").mapInArrow(_count, "lang string, run long, n long")
    ranked = (counts.groupBy("lang", "run").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "run"))).where(F.col("rank") <= PROFILE_SIZE))
    rows = saved(ranked.select("lang", "run", "rank"), "profiles").orderBy("lang", "rank").collect()
    return {lang: np.array([r.run for r in rows if r.lang == lang]) for lang in dict.fromkeys(r.lang for r in rows)}


def detect(documents: DataFrame, known: dict[str, np.ndarray]) -> DataFrame:
    """documents (doc_id, text) with lang_pred and score, and nothing else."""
    langs = list(known)
    runs = np.unique(np.concatenate([*known.values(), np.array([-1])]))
    ranks = np.full((len(runs), len(langs)), -PROFILE_SIZE, np.int64)   # negative: not in this profile
    for k, own in enumerate(known.values()):
        ranks[np.searchsorted(runs, own), k] = np.arange(len(own))
    sent = documents.sparkSession.sparkContext.broadcast((langs, runs, ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, runs, ranks = sent.value
        for batch in batches:
            found = []
            for chunk in chunks(batch.column(1)):
                for own in letter_runs(chunk):
                    if not len(own) or not langs:
                        found.append((UNKNOWN, 0.0))
                        continue
                    own, counts = np.unique(own, return_counts=True)
                    top = own[np.lexsort((own, -counts))[:PROFILE_SIZE]]
                    at = np.minimum(np.searchsorted(runs, top), len(runs) - 1)
                    rank = np.where((runs[at] == top)[:, None], ranks[at], -PROFILE_SIZE)
                    away = np.where(rank < 0, PROFILE_SIZE, np.abs(rank - np.arange(len(top))[:, None])).sum(axis=0)
                    best = int(away.argmin())
                    found.append((langs[best], 1 - away[best] / (PROFILE_SIZE * len(top))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The quarter of all ids whose languages no profile has seen."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by profiles of the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    found = detect(documents, profiles(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
