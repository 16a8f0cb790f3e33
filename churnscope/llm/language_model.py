"""How likely texts are under a Katz back-off model of word pairs.

A text is its words, A-Z in lower case, and one end token. Pairs of
neighbours are counted over all training texts, Good-Turing discounting takes
some of the count from pairs seen up to five times, and a pair that the model
doesn't hold backs off to the single word, weighted so that the chances of all
words after each word sum to exactly one.

Every word and every pair of the training texts is part of the model. Those that
make up at least ``LEAST_SHARE`` of all training tokens form its core: whatever
the corpus, there are never more than 1 / LEAST_SHARE of either, so the core can
be sent to every task. All other pairs are dealt by their first word into buckets
that fit into a task, where the texts' rarer words and pairs are looked up. What
the core holds changes where a number is looked up, never the result. Pairs travel
packed, a bucket's share of many texts in one row.

Defined results: a null or empty text is one end token. Repeated rows count
and are scored each; further columns are ignored. Without training texts,
every word is unseen. Scores are logarithms to base 10.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.linking import saved
from churnscope.llm.words import Chunk, chunks, mix, signed
from churnscope.sources.tables import read_table

LEAST_SHARE = 2e-7
DISCOUNTED_UP_TO = 5
COUNTED_BYTES = 8 << 20   # more text at once gives fewer rows with the same word
BUCKET_TOKENS = 2_000_000   # so many training tokens' pairs are in one bucket
SPREAD = 20   # pairs that begin with one word of the core lie in another bucket for each 1 / SPREAD of a bucket's tokens
END = 0   # the end token's number; the core's words follow, and any other word's number is its hash, below 0
_TOP = np.uint64(1 << 63)


def _look_up(ordered: np.ndarray, asked: np.ndarray, *results: np.ndarray) -> tuple[np.ndarray, ...]:
    """Whether each asked number is among the ordered ones, and what it has there in each of results, or else 0."""
    if not len(ordered):
        return np.zeros(len(asked), bool), *(np.zeros(len(asked), result.dtype) for result in results)
    at = np.minimum(np.searchsorted(ordered, asked), len(ordered) - 1)
    found = ordered[at] == asked
    return found, *(np.where(found, result[at], 0) for result in results)


@dataclass
class Vocabulary:
    """The core's words in order, the counts of the end token and of these words, and totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int     # all training tokens
    types: int      # all distinct training tokens
    parts: int      # buckets that pairs are dealt into

    def numbers(self, words: np.ndarray) -> np.ndarray:
        found, numbers = _look_up(self.words, words, np.arange(len(self.words)) + END + 1)
        return np.where(found, numbers, words)

    def core_counts(self, numbers: np.ndarray) -> np.ndarray:
        return np.where(numbers >= 0, self.counts[np.maximum(numbers, 0)], 0)

    @property
    def total(self) -> int:
        """What add-one chances are fractions of; one is for all words that no training text has."""
        return self.tokens + self.types + 1

    def buckets(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Where pairs belong. All pairs that begin with the same word outside the core are together."""
        parts = (1 + SPREAD * self.parts * self.core_counts(before) // max(self.tokens, 1)).astype(np.uint64)
        mixed = mix(mix(before.view(np.uint64)) + mix(after.view(np.uint64)) % parts)
        return signed(mixed % np.uint64(self.parts))


@dataclass
class PairModel:
    """Discounts by count and, in logarithms for the core: each word's weight for backing off, what a seen
    pair that begins with it gains besides its own count, and what the core's pairs gain over backing off."""

    factors: np.ndarray
    weights: np.ndarray
    lifts: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray

    def look_up(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the core adds to each token's single-word score, and whether it holds the pair."""
        held, gains = _look_up(self.pairs, _codes(before, after), self.gains)
        return np.where(before >= 0, self.weights[np.maximum(before, 0)], 0) + gains, held


def _codes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One number for each pair, from 0 on if both words are in the core."""
    mixed = mix(mix(before.view(np.uint64)) + after.view(np.uint64)) | _TOP
    return np.where((before | after) >= 0, before << 32 | after, signed(mixed))


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed byte by byte: the upper bytes of small numbers take no room."""
    sizes = np.array([len(columns), *map(len, columns)])
    planes = b"".join(column.view(np.uint8).reshape(-1, 8).T.tobytes() for column in columns)
    return sizes.tobytes() + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> list[np.ndarray]:
    count = int(np.frombuffer(data, np.int64, 1)[0])
    ends = 8 * np.cumsum(np.frombuffer(data, np.int64, count, 8))
    planes = np.frombuffer(pa.decompress(data[8 + 8 * count:], int(ends[-1]), codec="zstd", asbytes=True), np.uint8)
    return [np.ascontiguousarray(part.reshape(8, len(part) // 8).T).view(np.int64).ravel() for part in np.split(planes, ends[:-1])]


def _pack_pairs(before: np.ndarray, after: np.ndarray, *others: np.ndarray) -> bytes:
    """Pairs in the order of their codes, and further columns."""
    codes = _codes(before, after)
    rare = np.searchsorted(codes, 0)
    return _pack(before[:rare], after[:rare], np.diff(codes[rare:], prepend=0), *others)


def _unpack_pairs(data: bytes) -> list[np.ndarray]:
    before, after, steps, *others = _unpack(data)
    codes = np.cumsum(steps)
    return [np.concatenate([before, codes >> 32]), np.concatenate([after, codes & 0xFFFFFFFF]), *others]


def _deal(vocabulary: Vocabulary, before: np.ndarray, after: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The buckets that pairs, in the order of their codes, belong to, and each one's pairs with their further columns."""
    buckets = vocabulary.buckets(before, after)
    order = np.argsort(buckets.astype(np.min_scalar_type(vocabulary.parts)), kind="stable")   # small numbers sort faster
    buckets, columns = buckets[order], [column[order] for column in (before, after, *others)]
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return buckets[starts], [_pack_pairs(*(column[a:b] for column in columns)) for a, b in zip(starts, [*starts[1:], len(order)])]


def _hashes(chunk: Chunk) -> np.ndarray:
    return signed(chunk.words | _TOP)


def _neighbours(chunk: Chunk, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of every token and of the one before it, and where each text starts; texts follow an end token."""
    sizes = np.diff(chunk.word_bounds) + 1
    starts = np.cumsum(sizes) - sizes
    after = np.full(sizes.sum(), END)
    inside = np.ones(len(after), bool)
    inside[starts + sizes - 1] = False
    after[inside] = vocabulary.numbers(_hashes(chunk))
    return np.concatenate([[END], after[:-1]]), after, starts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(0), size=COUNTED_BYTES):
            found, counts = np.unique(_hashes(chunk), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["word", "n"])


def count_words(texts: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """The table of all words (word, n), and the vocabulary of the model."""
    counts = saved(texts.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    types, words = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = texts.count()
    tokens = words + ends
    held = counts.where(F.col("n") >= LEAST_SHARE * tokens).toArrow()   # at most 1 / LEAST_SHARE rows
    hashes, own = held["word"].to_numpy(), held["n"].to_numpy()
    order = np.argsort(hashes)
    return counts, Vocabulary(hashes[order], np.concatenate([[ends], own[order]]), tokens, types + (ends > 0), 1 + tokens // BUCKET_TOKENS)


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """By which factor Good-Turing estimation lowers counts from 0 to DISCOUNTED_UP_TO; 1 where there are too few to tell."""
    n = [counts_of_counts.get(r, 0) for r in range(DISCOUNTED_UP_TO + 2)]
    out = np.ones(DISCOUNTED_UP_TO + 1)
    if n[1]:
        cut = (DISCOUNTED_UP_TO + 1) * n[-1] / n[1]
        for r in range(1, DISCOUNTED_UP_TO + 1):
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut < 1 else 1
            out[r] = factor if 0 < factor < 1 else 1
    return out


def _weigh(seen: np.ndarray, used: np.ndarray, taken: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms for words that occur seen times: the weight for backing off, and what a seen pair gains besides its own count.

    used: the discounted counts of the pairs; taken: counts, plus one each, of the distinct words that follow.
    """
    left = 1 - used / seen
    full = left < 1e-9   # where no pair is discounted, one more sighting of something else is assumed
    weights = np.log10(np.where(full, 1 / (seen + 1), left) * total / (total - taken))
    return weights, -np.log10(seen + full) - weights


def _discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * np.where(n <= DISCOUNTED_UP_TO, factors[np.minimum(n, DISCOUNTED_UP_TO)], 1)


def fit_pairs(texts: DataFrame, words: DataFrame, vocabulary: Vocabulary) -> tuple[DataFrame, PairModel]:
    """Count all neighbours in texts (text) and normalise the chances after each word.

    Returns the table of all pairs (bucket, pairs, few), a row for each bucket, and the core.
    Its pairs are packed with their counts and, for second words outside the core, these words' counts.
    """
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for chunk in chunks(batch.column(0), size=COUNTED_BYTES):
                yield _neighbours(chunk, sent.value)[:2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for before, after in neighbours(batches):
            _, first, counts = np.unique(_codes(before, after), return_index=True, return_counts=True)
            buckets, packed = _deal(sent.value, before[first], after[first], counts)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(packed, pa.binary())], ["bucket", "pairs"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words outside the core whose counts a bucket needs."""
        for before, after in neighbours(batches):
            before, after = before[after < 0], after[after < 0]
            yield pa.RecordBatch.from_arrays([pa.array(sent.value.buckets(before, after)), pa.array(after)], ["bucket", "word"])

    def merge(table: pa.Table) -> pa.Table:
        parts = [_unpack_pairs(data) for data in table["pairs"].drop_null().to_pylist()]
        before, after, n = map(np.concatenate, zip(*parts))
        _, first, place = np.unique(_codes(before, after), return_index=True, return_inverse=True)
        before, after, n = before[first], after[first], np.bincount(place, n).astype(np.int64)
        known, at = np.unique(table["word"].drop_null().to_numpy(), return_index=True)
        after_n = _look_up(known, after, table["n"].drop_null().to_numpy()[at])[1]
        few = np.bincount(np.minimum(n, DISCOUNTED_UP_TO + 2), minlength=DISCOUNTED_UP_TO + 3)[:-1]
        return pa.table({"bucket": table["bucket"][:1], "pairs": pa.array([_pack_pairs(before, after, n, after_n)], pa.binary()), "few": [few.tolist()]})

    partial = texts.select("text").mapInArrow(count, "bucket long, pairs binary")
    needed = texts.select("text").mapInArrow(rare, "bucket long, word long").join(words, "word").select("bucket", "word", "n")
    pairs = saved(partial.unionByName(needed, allowMissingColumns=True).groupBy("bucket").applyInArrow(merge, "bucket long, pairs binary, few array<long>"), "pairs")
    few = pairs.select(F.posexplode("few")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    factors = discounts({row["pos"]: row["n"] for row in few})

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                before, after, n, after_n = _unpack_pairs(data.as_py())
                after_n = after_n + sent.value.core_counts(after)
                own = before >= 0
                found, place = np.unique(before[own], return_inverse=True)
                sums = [np.bincount(place, values[own], len(found)) for values in (_discounted(n, factors), after_n + 1)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in (found, *sums)], ["before", "used", "taken"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                before, after, n, _ = _unpack_pairs(data.as_py())
                own = (n >= LEAST_SHARE * sent.value.tokens) & ((before | after) >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(before[own]), pa.array(after[own]), pa.array(n[own])], ["before", "after", "n"])

    # Both have at most 1 / LEAST_SHARE rows, and one for the end token.
    contexts = pairs.select("pairs").mapInArrow(totals, "before long, used double, taken double").groupBy("before").agg(F.sum("used").alias("used"), F.sum("taken").alias("taken")).toArrow()
    core = pairs.select("pairs").mapInArrow(frequent, "before long, after long, n long").toArrow()
    weights, lifts = np.zeros((2, len(vocabulary.counts)))
    at = contexts["before"].to_numpy()
    weights[at], lifts[at] = _weigh(vocabulary.counts[at], contexts["used"].to_numpy(), contexts["taken"].to_numpy(), vocabulary.total)
    before, after, n = (column.to_numpy() for column in core.columns)
    codes = _codes(before, after)
    order = np.argsort(codes)
    gains = _gains(n, vocabulary.counts[after], lifts[before], factors, vocabulary.total)
    return pairs, PairModel(factors, weights, lifts, codes[order], gains[order])


def _gains(n: np.ndarray, after_n: np.ndarray, lifts: np.ndarray, factors: np.ndarray, total: int) -> np.ndarray:
    """What pairs seen n times gain over backing off to their second words."""
    return np.log10(_discounted(n, factors)) - np.log10((after_n + 1) / total) + lifts


def score_texts(documents: DataFrame, pairs: DataFrame, vocabulary: Vocabulary, model: PairModel) -> DataFrame:
    """documents (doc_id, text) with n_tokens, n_known, base_score (single words, add-one) and score."""
    context = documents.sparkSession.sparkContext
    known, fitted = context.broadcast(vocabulary), context.broadcast(model)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each chunk of texts, what the core tells of them, and what to look up in each bucket."""
        number, logs = TaskContext.get().partitionId() << 32, np.log10(known.value.counts + 1.0)
        for batch in batches:
            for chunk in chunks(batch.column(1), size=COUNTED_BYTES):
                before, after, starts = _neighbours(chunk, known.value)
                sizes = np.diff(chunk.word_bounds) + 1
                common = sizes - np.add.reduceat(after < 0, starts, dtype=np.int64) - int(known.value.counts[END] == 0)
                base = np.add.reduceat(np.where(after >= 0, logs[np.maximum(after, 0)], 0), starts)
                order = np.argsort(_codes(before, after))   # sorted pairs are found faster
                before, after, text = before[order], after[order], np.repeat(np.arange(len(sizes)), sizes)[order]
                gains, held = fitted.value.look_up(before, after)
                own = _pack(sizes, common, base, np.bincount(text, gains, len(sizes)))
                buckets, asked = _deal(known.value, before[~held], after[~held], text[~held])
                ids = batch.column(0)[chunk.first:chunk.last].to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number % known.value.parts, *buckets]), pa.array([number] * (1 + len(asked))), pa.array([None, *asked], pa.binary()),
                     pa.array([ids] + [None] * len(asked), pa.list_(pa.int64())), pa.array([own] + [None] * len(asked), pa.binary())],
                    ["bucket", "chunk", "found", "doc_ids", "own"])
                number += 1

    def answer(asked: pa.Table, bucket: pa.Table) -> pa.Table:
        """The sums over each text's pairs in a bucket: known words outside the core, their logarithms, and gains."""
        total, factors = known.value.total, fitted.value.factors
        before, after, n, after_n = _unpack_pairs(bucket["pairs"][0].as_py()) if len(bucket) else np.zeros((4, 0), np.int64)
        after_n = after_n + known.value.core_counts(after)
        rare = before < 0
        words, place = np.unique(before[rare], return_inverse=True)
        seen, used, taken = (np.bincount(place, values[rare], len(words)) for values in (n, _discounted(n, factors), after_n + 1))
        weights, rare_lifts = _weigh(seen, used, taken, total)
        lifts = fitted.value.lifts[np.maximum(before, 0)]
        lifts[rare] = rare_lifts[place]
        codes, gains = _codes(before, after), _gains(n, after_n, lifts, factors, total)

        def sums(data: bytes | None) -> bytes | None:
            if data is None:
                return None
            first, second, text = _unpack_pairs(data)
            gained = _look_up(codes, _codes(first, second), gains)[1]
            found, weight, logs = _look_up(words, first, weights, np.log10(seen + 1))
            texts, at = np.unique(text, return_inverse=True)
            return _pack(texts, *(np.bincount(at, values, len(texts)) for values in (found, logs, gained + weight)))

        return pa.table({"chunk": asked["chunk"], "found": pa.array(map(sums, asked["found"].to_pylist()), pa.binary()), "doc_ids": asked["doc_ids"], "own": asked["own"]})

    def add_up(table: pa.Table) -> pa.Table:
        sizes, common, logs, gains = _unpack(table["own"].drop_null()[0].as_py())
        sums = np.stack([common, logs.view(float), gains.view(float)])
        for data in table["found"].drop_null().to_pylist():
            texts, *more = _unpack(data)
            sums[:, texts] += np.stack(more).view(float)
        base = sums[1] - sizes * np.log10(known.value.total)
        return pa.table({"doc_id": table["doc_ids"].drop_null().combine_chunks().flatten(), "n_tokens": sizes, "n_known": sums[0].astype(np.int64), "base_score": base, "score": base + sums[2]})

    answers = (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(ask, "bucket long, chunk long, found binary, doc_ids array<long>, own binary")
               .groupBy("bucket").cogroup(pairs.groupBy("bucket")).applyInArrow(answer, "chunk long, found binary, doc_ids array<long>, own binary"))
    return answers.groupBy("chunk").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The seventh of all ids that no count has seen."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likelihood under a model of the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    training = documents.where(~held_out()).select("text")
    words, vocabulary = count_words(training)
    pairs, model = fit_pairs(training, words, vocabulary)
    found = score_texts(documents, pairs, vocabulary, model)
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
