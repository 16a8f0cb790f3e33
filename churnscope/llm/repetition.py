"""Texts that repeat themselves, by a suffix array over their words.

All suffixes of a text are sorted; the common prefix of neighbours in that
order gives every maximal repeated stretch of words. Repeats of at least
``LEAST_REPEAT`` words are laid over the text and united. A text is dropped if
they cover more than ``MOST_COVERED`` of its words, or if one repeat is longer
than ``LONGEST_REPEAT`` words. Plainer counts go with it: words, their
characters, symbols, repeated lines and words in repeated runs of three; a
text of few words or mostly repeated runs fails by these alone.

Many texts are sorted at once: a suffix's first word is numbered by text and
word, so texts never mix, and each round doubles the number of words that the
order takes into account.

Defined results: a null or empty text has no words and fails. Repeated rows
are judged each; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.words import Chunk, RunHashes, chunks, run_hashes
from churnscope.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_REPEAT = 8
MOST_COVERED = 0.3
LONGEST_REPEAT = 200
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1
_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "covered_words"]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _numbered(*keys: np.ndarray) -> np.ndarray:
    """The place of each row in the order by the keys, first key first; equal rows share a number."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on stand somewhere else in the same text too."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    levels = [_numbered(text, words)]   # levels[k]: order by the first 2**k words
    while levels[-1].max() < n - 1:
        step = 1 << len(levels) - 1
        following = np.full(n, -1)
        following[:-step] = np.where(text[step:] == text[:-step], levels[-1][step:], -1)
        levels.append(_numbered(levels[-1], following))
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = (left < n) & (right < n)
        same[same] = levels[k][left[same]] == levels[k][right[same]]
        common += same.astype(np.int64) << k
        left += same.astype(np.int64) << k
        right += same.astype(np.int64) << k
    out = np.zeros(n, np.int64)
    out[order[1:]] = common
    out[order[:-1]] = np.maximum(out[order[:-1]], common)
    return out


def _covered(starts: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """1 for each of n places that some stretch covers."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + sizes, minlength=n + 1)
    return (np.cumsum(change)[:n] > 0).astype(np.int64)


def _figures(chunk: Chunk) -> list[np.ndarray]:
    bounds, words, n = chunk.word_bounds, chunk.words, len(chunk.words)
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    letters = chunk.word_bytes & ((chunk.data & 0xC0) != 0x80)

    breaks = np.flatnonzero(chunk.data == ord("\n"))
    starts = np.sort(np.concatenate([chunk.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, chunk.bounds[1:]]))
    line_text = np.repeat(np.arange(len(sizes)), 1 + np.diff(np.searchsorted(breaks, chunk.bounds)))
    spoken = np.searchsorted(chunk.starts, ends) > np.searchsorted(chunk.starts, starts)
    number = _numbered(line_text, RunHashes(chunk.data).of(starts, ends))
    again = np.ones(len(starts), bool)
    again[np.unique(number, return_index=True)[1]] = False
    repeated_lines = np.bincount(line_text[again & spoken], minlength=len(sizes))

    triples = run_hashes(words, 3)
    inside = np.flatnonzero(text[2:] == text[:-2]) if n > 2 else np.zeros(0, np.int64)
    number = _numbered(text[inside], triples[inside])
    twice = inside[np.bincount(number)[number] > 1] if len(inside) else inside

    repeats = longest_repeats(words, text)
    long = np.flatnonzero(repeats >= LEAST_REPEAT)
    longest = np.zeros(len(sizes), np.int64)
    np.maximum.at(longest, text, repeats)
    return [sizes, _sums(letters, chunk.bounds), _sums(_SYMBOLS[chunk.data], chunk.bounds), repeated_lines,
            _sums(_covered(twice, np.full(len(twice), 3), n), bounds), longest, _sums(_covered(long, repeats[long], n), bounds)]


def repetition_figures(documents: DataFrame) -> DataFrame:
    """documents (doc_id, text) with all counts, base_failed and kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), keep_case=True):
                yield pa.RecordBatch.from_arrays([batch.column(0)[chunk.first:chunk.last], *(pa.array(column.astype(np.int64)) for column in _figures(chunk))], ["doc_id", *_COLUMNS])

    found = (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{name} long" for name in ["doc_id", *_COLUMNS]))
             .withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")))
    return found.withColumn("kept", F.expr(f"NOT base_failed AND covered_words <= {MOST_COVERED} * n_words AND longest_repeat <= {LONGEST_REPEAT}"))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's repetition counts, and whether it is fit for training."""
    return repetition_figures(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat", "covered_words")
