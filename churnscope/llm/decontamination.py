"""Benchmark passages in documents, found by spaced seeds and confirmed word by word.

A mask looks at six words within seven to nine and ignores those between, so a
changed word there does not matter. Every place of every benchmark item is
hashed under every mask, and so is every place of every document; equal
hashes say where a document may hold an item. Two changed words in any eleven,
or three in any sixteen, always leave one mask intact. Around each hit the item is laid over
the document, and the best stretch is taken, where an equal word counts 1 and
a changed one -2. A stretch with at least ``LEAST_EQUAL`` equal words, or the
whole of a shorter item, is a leak.

Two tables of a fixed size, made from the benchmark's hashes, go to every
task, so only few places of the documents take part in the join with the
benchmark. A larger benchmark fills the tables and more places take part; the
result stays the same.

Words are separated by white space; A-Z count as a-z. Defined results: null
and empty texts hold nothing. An item of fewer than ``LEAST_WORDS`` words is found
where all of it stands unchanged; as that may well be chance, ``without_leaks`` keeps
such documents. Rows of equal id and text are one
document, and of equal item_id and text one item. Further columns are ignored,
or kept by ``without_leaks``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.linking import saved, sized
from churnscope.llm.words import Chunk, chunks, mix, signed
from churnscope.sources.tables import read_table

MASKS = ("1011111", "111001011", "110111001", "11111001")
LEAST_EQUAL = 10
LEAST_WORDS = 7   # the shortest mask
TABLE_BITS = 22
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _masked(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the words that the mask looks at, for every place where it fits."""
    places = len(words) - len(mask) + 1
    total = np.full(max(places, 0), int(mask, 2), np.uint64)
    if places > 0:
        for offset, looks in enumerate(mask):
            if looks == "1":
                total *= _FACTOR
                total += words[offset:offset + places]
    return mix(total)


def _seeds(chunk: Chunk, likely=None, short=range(1, LEAST_WORDS)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes that pass likely, the texts they are in, and their word positions there.

    Without likely, the texts are items. Short ones are hashed whole; texts to search
    are hashed at every place for each length in short.
    """
    found, counts = [], np.diff(chunk.word_bounds)
    for mask in [*MASKS, *("1" * size for size in short)]:
        hashes = _masked(chunk.words, mask)
        place = np.arange(len(hashes)) if likely is None else np.flatnonzero(likely(hashes))
        text = np.searchsorted(chunk.word_bounds, place, side="right") - 1
        inside = place + len(mask) <= chunk.word_bounds[text + 1]
        if likely is None and len(mask) < LEAST_WORDS:
            inside &= counts[text] == len(mask)
        found.append((hashes[place[inside]], text[inside], place[inside] - chunk.word_bounds[text[inside]]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _hash_places(batches: Iterator[pa.RecordBatch], *search) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            hashes, text, place = _seeds(chunk, *search)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes)), batch.column(0).take(pa.array(chunk.first + text)), pa.array(place)], ["seed", "key", "place"])


def best_stretch(text: list[bytes], item: list[bytes], shift: int) -> tuple[int, int, int]:
    """Where the item's best stretch starts in the text, its length and its equal words, if the item starts at shift."""
    best, score, start, equal = (0, 0, 0, 0), 0, 0, 0
    for k in range(max(0, -shift), min(len(item), len(text) - shift)):
        if score <= 0:
            score, start, equal = 0, k, 0
        same = text[shift + k] == item[k]
        score, equal = score + (1 if same else -2), equal + same
        best = max(best, (score, -start, k + 1 - start, equal))
    return shift - best[1], best[2], best[3]


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds start, words and equal_words to rows that end with text, item text and shift, and keeps the leaks."""
    last, words = None, []
    for batch in batches:
        rows = []
        for row, (text, item, shift) in enumerate(zip(*(batch.column(k).to_pylist() for k in (3, 4, 5)))):
            if text != last:
                last, words = text, text.lower().split()
            item = item.lower().split()
            start, size, equal = best_stretch(words, item, shift)
            if equal >= min(LEAST_EQUAL, len(item)):
                rows.append((row, start, size, equal))
        row, *found = (pa.array([r[k] for r in rows], pa.int64()) for k in range(4))
        yield pa.RecordBatch.from_arrays([*(batch.column(k).take(row) for k in range(3)), *found],
                                         ["doc_id", "text_key", "item_id", "start", "words", "equal_words"])


def _word_count(text: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item in it: doc_id, text_key, item_id, first word, words and equal words."""
    context = documents.sparkSession.sparkContext
    items = benchmark.select("item_id", F.xxhash64("text").alias("item_key"), F.col("text").cast("binary").alias("item")).distinct()
    seeds = saved(benchmark.select(F.xxhash64("text"), "text").distinct().mapInArrow(_hash_places, "seed long, key long, place long"), "seeds")
    tables = []
    for slot in (F.shiftrightunsigned("seed", 64 - TABLE_BITS), F.col("seed").bitwiseAND((1 << TABLE_BITS) - 1)):
        table = np.zeros(1 << TABLE_BITS, bool)
        table[seeds.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True   # never more than the table has slots
        tables.append(table)
    sent = context.broadcast(tables)
    short = [size for size, in benchmark.select(_word_count("text").alias("size")).where(F.col("size").between(1, LEAST_WORDS - 1)).distinct().collect()]

    def places(batches):
        high, low = sent.value

        def likely(hashes):
            passed = high[hashes >> np.uint64(64 - TABLE_BITS)]
            passed[passed] = low[hashes[passed] & np.uint64((1 << TABLE_BITS) - 1)]
            return passed
        return _hash_places(batches, likely, short)

    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    hits = saved(documents.select(F.xxhash64("text"), "text").mapInArrow(places, "seed long, key long, place long")
                 .join(seeds.select("seed", F.col("key").alias("item_key"), F.col("place").alias("item_place")), "seed")
                 .select(F.col("key").alias("text_key"), "item_key", (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "hits")
    laid = texts.join(sized(hits), "text_key").join(items, "item_key").select("doc_id", "text_key", "item_id", "text", "item", "shift")
    found = laid.mapInArrow(_confirm, "doc_id long, text_key long, item_id long, start long, words long, equal_words long")
    best = F.max(F.struct("equal_words", -F.col("words"), -F.col("start"))).alias("best")
    return (found.groupBy("doc_id", "text_key", "item_id").agg(best)
            .selectExpr("doc_id", "text_key", "item_id", "-best.col3 AS start", "-best.col2 AS words", "best.equal_words"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage of LEAST_WORDS words or more, with all their columns."""
    long = benchmark.where(_word_count("text") >= LEAST_WORDS)
    leaked = saved(leaks(documents, long).select(F.col("text_key").alias("leaked_key")).distinct(), "leaked")
    whole = documents.select(F.struct("*").alias("document"))   # its columns may have any names
    return whole.join(sized(leaked), F.xxhash64("document.text") == F.col("leaked_key"), "left_anti").select("document.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, and where."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_key")
