"""Passages that stand more than once in a corpus, removed from every text they are in.

A window is a run of ``WINDOW_WORDS`` words of one text. A word goes if a window
around it also starts somewhere else, in another text or in the same one.

Windows are found level by level, each twice as long as the one before, and
only what repeats at one length is looked at in the next; the search ends
when nothing is left. The first level need not look at every place: of all
short windows within a long one, that with the least hash stands for it.
Equal long windows hold equal short ones, so they always choose the same.

Each level hashes windows inside the tasks and counts equal hashes by a
shuffle. Of equal windows in one piece of the input, one is counted for all,
and the others are already known to repeat, so a passage that stands in a
third of all texts is spread over all tasks.

Words are separated by white space and compared as they are. Defined results:
a null or empty text has no words and nothing to remove. Copies of a text
repeat each other, so all lose what is long enough, the first one too.
Further columns are kept by ``without_repeated_passages``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.linking import saved
from churnscope.llm.words import Chunk, chunks, mix, run_hashes, signed
from churnscope.sources.tables import read_table

WINDOW_WORDS = 35
SHORTEST_LEVEL = 12
_SCATTER = np.uint64(0xD1B54A32D192ED03)
_PLACES = "key long, place int, hash long, times int"


def levels(words: int) -> list[int]:
    """Window lengths, each at most twice the one before, up to the given one."""
    lengths = [words]
    while lengths[0] > 2 * SHORTEST_LEVEL:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _first_least(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each place, where the least hash of that many from there on stands first."""
    best, reach = np.arange(len(hashes)), 1
    while reach < span:
        step = min(reach, span - reach)
        later = best[step:]
        best = np.concatenate([np.where(hashes[later] < hashes[best[:-step]], later, best[:-step]), best[-step:]])
        reach += step
    return best


def _starts(chunk: Chunk, words: int) -> np.ndarray:
    """All places where that many words of one text follow."""
    ends = np.repeat(chunk.word_bounds[1:], np.diff(chunk.word_bounds))
    return np.flatnonzero(np.arange(len(ends)) + words <= ends)


def _standing_for(chunk: Chunk, words: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of long windows, the short window that stands for each, and the hashes of all short ones."""
    starts, hashes = _starts(chunk, words), run_hashes(chunk.words, length)
    return starts, _first_least(hashes, words - length + 1)[starts] if len(starts) else starts, hashes


def _listed(places: pa.Array, chunk: Chunk) -> np.ndarray:
    """Places given for each text of the chunk, as places in the chunk."""
    places = places[chunk.first:chunk.last]
    return places.flatten().to_numpy().astype(np.int64) + np.repeat(chunk.word_bounds[:-1], places.value_lengths().fill_null(0).to_numpy())


def _rows(keys: pa.Array, chunk: Chunk, places: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """A row for each place, where one of several equal hashes speaks for all and the others go anywhere."""
    text = np.searchsorted(chunk.word_bounds, places, side="right") - 1
    own = places - chunk.word_bounds[text]
    key = keys.to_numpy()[chunk.first + text]
    _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    scattered = mix(key.view(np.uint64) + own.astype(np.uint64) * _SCATTER)
    scattered[first] = hashes[first]
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(own.astype(np.int32)), pa.array(signed(scattered)),
                                       pa.array(np.minimum(times[which], 2).astype(np.int32))], ["key", "place", "hash", "times"])


def _first_level(words: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), keep_case=True):
                _, short, hashes = _standing_for(chunk, words, length)
                short = np.unique(short)
                yield _rows(batch.column(0), chunk, short, hashes[short])
    return run


def _next_level(words: int, before: int, length: int, first: bool):
    """Windows of the length where one that stands for them (first), or one that starts there, repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), keep_case=True):
                places = _listed(batch.column(2), chunk)
                if first:
                    starts, short, _ = _standing_for(chunk, words, before)
                    repeated = np.zeros(len(chunk.words), bool)
                    repeated[places] = True
                    places = starts[repeated[short]]
                yield _rows(batch.column(0), chunk, places, run_hashes(chunk.words, length)[places])
    return run


def _repeated(rows: DataFrame, name: str) -> DataFrame:
    """(key, places) of the texts that have rows whose hash counts twice or more."""
    counted = rows.selectExpr("key", "place", "sum(times) OVER (PARTITION BY hash) AS times").where("times > 1")
    return saved(counted.groupBy("key").agg(F.collect_set("place").alias("places")), name)


def repeated_windows(texts: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """texts (key, text), equal keys for equal texts: key and the places where repeated windows start."""
    lengths = levels(words)
    lists = _repeated(texts.mapInArrow(_first_level(words, lengths[0]), _PLACES), "repeated-windows")
    for level in range(1, len(lengths)):
        if lists.isEmpty():
            break
        candidates = texts.join(lists, "key").select("key", "text", "places")
        lists = _repeated(candidates.mapInArrow(_next_level(words, lengths[level - 1], lengths[level], level == 1), _PLACES), "repeated-windows")
    return lists


def _keep(words: int):
    """Adds n_words, n_removed and the kept words to rows of text and places, numbered by row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                found = (text.as_py() or b"").split()
                counts.append(len(found))
                if places.is_valid:
                    starts = places.values.to_numpy()
                    change = np.bincount(starts, minlength=len(found) + 1) - np.bincount(starts + words, minlength=len(found) + 1)
                    found = [found[k] for k in np.flatnonzero(np.cumsum(change)[:len(found)] == 0)]
                removed.append(counts[-1] - len(found))
                texts.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["document", "n_words", "n_removed", "kept"])
    return run


def without_repeated_passages(documents: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """All rows as document (a struct of their columns but text), n_words, n_removed and kept, the words left, one space between them."""
    key = F.xxhash64("text")
    lists = repeated_windows(documents.select(key.alias("key"), "text"), words)
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    rows = (documents.select(key.alias("key"), F.struct(*others).alias("document"), F.col("text").cast("binary").alias("text"))
            .join(lists, "key", "left").select("document", "text", "places"))
    document = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(_keep(words), f"document {document}, n_words long, n_removed long, kept string")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many of them stand in repeated passages, and a checksum of the rest."""
    documents = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return without_repeated_passages(documents).select("document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
