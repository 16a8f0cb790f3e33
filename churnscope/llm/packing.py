"""Packing tokenised documents into training sequences by vector best-fit.

Every document is tokenised whole and ends with one end token. Only documents
longer than a sequence are cut, into pieces of the full length and a rest.
A sequence has three capacities: tokens, documents (pieces) and attention
cost (the sum of squared piece lengths). Pieces are placed from the longest to
the shortest, each into the open sequence where it fits under every capacity
and leaves the smallest weighted norm of what then remains, or into a new one.

Pieces are dealt at random into groups of a few thousand, each packed by one
task. A group wastes at most part of its last sequences, so more groups cost
well under a thousandth more sequences, and nothing depends on the size of the
table, of one source or of one document.

Defined results: a null or empty text is one piece with the end token alone.
Repeated rows, and rows without an id, are packed each. Further columns are
ignored. An empty table gives no pieces. A piece that exceeds the attention
capacity by itself gets a sequence of its own.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm.words import chunks, give_back_memory
from churnscope.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
GROUP_DOCUMENTS = 3000
KNOWN_WORDS = 300_000
BLOCK_BYTES = 4 << 20
# Bytes that are no visible Latin-1 character are written as the characters from 256 on, in their order.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_WRITTEN_BYTES = "".join(map(chr, [byte if byte in _VISIBLE else 256 + sum(k not in _VISIBLE for k in range(byte)) for byte in range(256)]))
# Latin letters whose lower case is one letter, then punctuation that forms one word of the vocabulary's.
_PLAIN_WORD = r"^(?P<letters>[A-Za-z\x{AA}\x{B5}\x{BA}\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}]+)(?P<closing>[.,;:!?*$%&#|]*)$"
_PIECES = "doc_id long, piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most, and how much each of the three counts in the choice of a sequence.

    By default the numbers of documents and the attention cost are those that
    a full sequence can reach, so tokens alone decide how many fit.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The number of the sequence that each piece goes to."""
    full = np.array([[capacity.tokens], [capacity.documents], [capacity.attention]], float)
    scale = np.sqrt(np.array(capacity.weights))[:, None] / full
    rest = np.empty((3, len(lengths)))
    number = np.empty(len(lengths), np.int64)   # of the open sequence in each column of rest
    out, used, opened = np.empty(len(lengths), np.int64), 0, 0
    for item in np.argsort(-lengths, kind="stable"):
        size = np.array([[lengths[item]], [1], [lengths[item] ** 2]], float)
        left = rest[:, :opened] - size
        norm = np.square(left * scale).sum(axis=0)
        norm[(left < 0).any(axis=0)] = np.inf
        at = int(norm.argmin()) if opened else 0
        if not opened or norm[at] == np.inf:
            at, used, opened = opened, used + 1, opened + 1
            rest[:, at], number[at] = (full - size)[:, 0], used - 1
        else:
            rest[:, at] = left[:, at]
        out[item] = number[at]
        if rest[:, at].min() < 1:   # nothing fits any more: the last open sequence takes its column
            opened -= 1
            rest[:, at], number[at] = rest[:, opened], number[opened]
    return out


class _Encoder:
    """The token ids of texts, as little-endian unsigned 32-bit numbers.

    The vocabulary is in lower case, splits letters from other characters and
    works on bytes written as characters. So the letters of a plain Latin word
    go to the model directly, once for all its capitals and closing
    punctuation; anything else passes the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}

    def _plain(self, letters: str) -> list[int]:
        written = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_WRITTEN_BYTES)
        return [token.id for token in self._model.tokenize(written)]

    def _other(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _each(self, words: pa.Array, encode: Callable[[str], list[int]]) -> pa.Array:
        """The ids of every word, none for null; distinct words are encoded once for as long as they are remembered."""
        distinct, known, found = words.dictionary_encode(), self._known, []
        for word in distinct.dictionary.to_pylist():
            ids = known.get(word)
            if ids is None:
                numbers = encode(word)
                ids = struct.pack(f"<{len(numbers)}I", *numbers)
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                known[word] = ids
            found.append(ids)
        return pc.fill_null(pa.array(found, pa.binary()).take(distinct.indices), b"")

    def _word_ids(self, words: pa.Array) -> pa.Array:
        parts = pc.extract_regex(words, _PLAIN_WORD)
        letters, closing = pc.struct_field(parts, "letters"), pc.struct_field(parts, "closing")
        return pc.binary_join_element_wise(
            self._each(pc.utf8_lower(letters), self._plain), self._each(pc.coalesce(closing, words), self._other), b"")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text's closed by the end token, and len(texts) + 1 bounds in them."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words, ends = split.flatten().dictionary_encode(), np.diff(split.offsets.to_numpy()).cumsum()
        codes = np.insert(words.indices.to_numpy(), ends, len(words.dictionary))
        ids = pa.concat_arrays([self._word_ids(words.dictionary), pa.array([struct.pack("<I", END_ID)])]).take(pa.array(codes))
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int32)[:len(ids) + 1] // 4
        return np.frombuffer(data, "<u4")[:bounds[-1]], np.concatenate([[0], bounds[ends + np.arange(1, len(texts) + 1)]])


def _binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Token ids as one binary value from each bound to the next."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)])


def tokenized(documents: DataFrame, tokenizer_json: str, piece_tokens: int) -> DataFrame:
    """documents (doc_id, text) as pieces: doc_id, piece, start, length, ids (little-endian unsigned 32-bit).

    The vocabulary's tokens never cross white space, so each distinct word of
    a few megabytes of text is encoded once.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        encoder = _Encoder(sent.value)
        for batch in batches:
            for chunk in chunks(batch.column(1), size=BLOCK_BYTES):
                block = batch.slice(chunk.first, chunk.last - chunk.first)
                ids, bounds = encoder.encode(block.column(1))
                pieces = -(-np.diff(bounds) // piece_tokens)
                document = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(document)) - np.repeat(pieces.cumsum() - pieces, pieces)
                start = piece * piece_tokens
                cuts = np.append(bounds[document] + start, bounds[-1])
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start), pa.array(np.diff(cuts)), _binary(ids, cuts)],
                    ["doc_id", "piece", "start", "length", "ids"])
        del encoder   # with all words that the task remembers
        give_back_memory()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECES)


def pack(pieces: DataFrame, groups: int, capacity: Capacity) -> DataFrame:
    """Pieces with their sequence_id and their offset in it; other columns are kept."""
    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence = best_fit(lengths, capacity)
        order = np.argsort(sequence, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        first = np.searchsorted(sequence[order], sequence[order])
        give_back_memory()
        return (table.drop(["group"]).take(order)
                .append_column("sequence_id", pa.array((table["group"][0].as_py() << 32) + sequence[order]))
                .append_column("offset", pa.array(starts - starts[first])))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(run, f"{schema}, sequence_id long, offset long")


def packed_documents(documents: DataFrame, tokenizer_folder: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """All documents as pieces with token ids, sequence and offset; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = tokenized(documents, file.read(), capacity.tokens)
    return pack(pieces, 1 + documents.count() // GROUP_DOCUMENTS, capacity)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    return packed_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
