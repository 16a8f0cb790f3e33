"""Vectorised word hashing over Arrow text columns, shared by the text operators.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are handled in chunks of about a megabyte, so
a task's memory stays flat whatever the size of a partition; a longer single
text forms a chunk of its own. A null text counts as empty.

Word hashes are polynomials over random byte values, taken modulo 2**64, and
then mixed. Equal words have equal hashes everywhere, on every executor.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_VALUES = np.where(_SPACE, np.uint64(0), _BYTE_VALUES)
_LOWER_VALUES = _WORD_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _WORD_VALUES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_MIXED = mix(np.arange(1 << 13, dtype=np.uint64) + _BASE)   # for the characters of most alphabets


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * CHUNK_BYTES:   # a table for one huge text is not worth keeping
            _powers[int(base)] = table
    return table


def _segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of values that begins at a start and ends before the next."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.add.reduceat(values * _power_table(_BASE, len(values))[:len(values)], starts)
    return mix(sums * _power_table(_BASE_INVERSE, len(values))[starts])


@dataclass
class Chunk:
    """Some consecutive texts: rows first..last of a batch, as bytes with len(bounds) - 1 texts."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray
    keep_case: bool = False

    @cached_property
    def word_bytes(self) -> np.ndarray:
        """True for each byte that belongs to a word."""
        return ~_SPACE[self.data]

    @cached_property
    def starts(self) -> np.ndarray:
        """Byte positions where words start."""
        inside = self.word_bytes
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = self.bounds[:-1][self.bounds[:-1] < len(self.data)]
        begins[heads] = inside[heads]
        return np.flatnonzero(begins)

    @cached_property
    def words(self) -> np.ndarray:
        """A 64-bit hash of every word; A-Z count as a-z unless keep_case is set."""
        return _segment_hashes((_WORD_VALUES if self.keep_case else _LOWER_VALUES)[self.data], self.starts)

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Text i has the words word_bounds[i] to word_bounds[i + 1]."""
        return np.searchsorted(self.starts, self.bounds)

    @cached_property
    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """All characters end to end as numbers, and each text's bounds in them."""
        codes = np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        return codes, np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])[self.bounds]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of that many words within a text, and each text's bounds in them.

        A text with fewer words gives its whole sequence as one; one without words, none.
        """
        counts = np.diff(self.word_bounds)
        runs = run_hashes(self.words, size)
        made = np.where(counts >= size, counts - size + 1, counts > 0)
        bounds = np.concatenate([[0], np.cumsum(made)])
        index = np.arange(bounds[-1]) + np.repeat(self.word_bounds[:-1] - bounds[:-1], made)
        out = runs[np.minimum(index, max(len(runs) - 1, 0))] if len(runs) else np.zeros(len(index), np.uint64)
        for text in np.flatnonzero((counts > 0) & (counts < size)):
            own = self.words[self.word_bounds[text]:self.word_bounds[text + 1]]
            out[bounds[text]] = run_hashes(own, len(own))[0]
        return out, bounds


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of so many consecutive words, in order; the run's length matters."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(size))
    for offset in range(size):
        total *= _BASE
        total += words[offset:offset + n]
    return mix(total)


class RunHashes:
    """Hashes of any stretches of a long sequence of numbers, each from two prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        mixed = _MIXED[np.minimum(values, len(_MIXED) - 1)] if values.dtype == np.uint32 else mix(values.astype(np.uint64) + _BASE)
        if values.dtype == np.uint32:
            rare = np.flatnonzero(values >= len(_MIXED))
            mixed[rare] = mix(values[rare].astype(np.uint64) + _BASE)
        np.cumsum(mixed * _power_table(_BASE, len(values))[:len(values)], out=self._sums[1:])
        self._shifts = _power_table(_BASE_INVERSE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each stretch from a start to before an end; equal content gives equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def give_back_memory() -> None:
    """Return what earlier jobs in this Python worker have freed to the system; workers are used again and again."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)   # the GNU C library has it
    if trim:
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and len(column) + 1 bounds in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(column: pa.Array, keep_case: bool = False, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of whole texts of about that many bytes."""
    if not len(column):
        return
    data, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield Chunk(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], keep_case)
        first = last


def signed(x: np.ndarray) -> np.ndarray:
    """Spark's long type has no unsigned values."""
    return x.view(np.int64)
