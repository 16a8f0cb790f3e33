"""Lines that repeat, exactly or with up to two edits, and documents without the repeats.

A line is what newlines separate; white space and case count. Lines of at
least ``MIN_CHARS`` characters belong to one class if steps of at most
``EDITS`` insertions, deletions or substitutions lead from one to the other.
Between two lines of at least ``MIN_WORDS`` words each, an edit concerns a whole
word, whatever its length; otherwise it concerns a character.
A shorter line says too little to be near another one: only equal ones are a
class, and documents keep them. An empty line has no class.

Of two lines within EDITS edits, the shorter one, cut into EDITS + 1 segments,
has at least one segment that the other holds unchanged, shifted by no more
than the edits before and after it can shift it. So every line is listed
under its own segments and under the substrings where a segment of an equally
long or slightly shorter line could lie; lines listed together are compared
by an edit distance whose bit vectors cover just the diagonals within reach.
This works alike on words and on characters; lines with about ``MIN_WORDS`` words
are listed in both ways, as they may meet lines of either sort.

Defined results: a null text has one empty line. The first line of a class
stays: that of the smallest doc_id (null first), then of the smallest text
hash and line number. Rows with the same id and text are one document and
keep the same lines. Further columns are kept by ``without_repeated_lines``
and ignored otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.linking import Sides, least_reached, link, saved, sized
from churnscope.llm.words import Chunk, RunHashes, chunks, give_back_memory, mix, signed
from churnscope.sources.tables import read_table

EDITS = 2
MIN_CHARS = 20
MIN_WORDS = 25
PARTS = 2048   # of all bucket numbers; one part is sorted at a time
PAIRS_AT_ONCE = 4096
_ENTRY = np.dtype([("key", "<u4"), ("id", "<i8")])
_KINDS = 64   # of characters or words, counted in a sketch
_TOP = np.uint64(1 << 63)
_ONE = np.uint64(1)


def segment_keys(hashes: RunHashes, starts: np.ndarray, sizes: np.ndarray, edits: int) -> np.ndarray:
    """For each line, a row of bucket numbers; lines within so many edits share at least one."""
    parts, keys = edits + 1, []
    for shorter in range(edits + 1):
        total = sizes - shorter   # the length of the other line
        for part in range(parts):
            longer = np.maximum(0, part - (parts - total % parts))   # the last segments take the remainder, one each
            at = starts + part * (total // parts) + longer
            size = total // parts + (part >= parts - total % parts)
            salt = mix((total * parts + part).astype(np.uint64))
            first, last = max(-part, shorter - (edits - part)), min(part, shorter + (edits - part))
            keys += [mix(hashes.of(at + shift, at + shift + size) ^ salt) for shift in range(first, last + 1)]
    return np.stack(keys, axis=1)


def within_edits(left: list[np.ndarray], right: list[np.ndarray], edits: int) -> np.ndarray:
    """For each pair of sequences of numbers, each longer than ``edits``, whether so many edits lead from one to the other.

    Column j of all distance matrices is worked on at once. Bit 63 - k of a
    vector stands for row j + edits - k, so the vectors slide down with j and
    only cells near the diagonal are covered.
    """
    if not left:
        return np.zeros(0, bool)
    order = np.argsort([-len(text) for text in right], kind="stable")
    rows, row_starts, row_sizes = _end_to_end([left[i] for i in order], edits)
    columns, column_starts, column_sizes = _end_to_end([right[i] for i in order], edits)
    distance = np.full(len(left), edits, np.int64)
    up = np.full(len(left), ~((1 << (63 - edits)) - 1) & ((1 << 64) - 1), np.uint64)   # rows where the distance grows downwards
    down = np.zeros(len(left), np.uint64)
    distance[np.abs(row_sizes - column_sizes) > edits] = 1 << 30
    for j in range(int(column_sizes[0])):
        n = int(np.searchsorted(-column_sizes, -j, side="left"))   # lines that have a column j
        if j % 32 == 0 and distance[:n].min(initial=1 << 30) > 3 * edits:
            break   # the last columns lower a distance by 2 * edits at most
        equal = np.zeros(n, np.uint64)
        letter = columns[column_starts[:n] + j]
        for k in range(2 * edits + 1):
            row = np.minimum(row_starts[:n] + j + edits - k, len(rows) - 1)
            equal |= (rows[row] == letter).astype(np.uint64) << np.uint64(63 - k)
        u, d = up[:n], down[:n]
        diagonal = (((equal & u) + u) ^ u) | equal | d
        grows, falls = d | ~(diagonal | u), diagonal & u
        past = j + 1 + edits - row_sizes[:n]   # over 0 once the lowest row followed lies below the matrix
        last = _TOP >> np.clip(past, 0, 63).astype(np.uint64)
        distance[:n] += np.where(past <= 0, (diagonal & _TOP) == 0,
                                 ((grows & last) != 0).astype(np.int64) - ((falls & last) != 0))
        up[:n] = falls | ~((diagonal >> _ONE) | grows)
        down[:n] = (diagonal >> _ONE) & grows
    out = np.zeros(len(left), bool)
    out[order] = distance <= edits
    return out


def _end_to_end(sequences: list[np.ndarray], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All sequences in one array with gaps that equal no number in them, and each one's start and length."""
    sizes = np.array([len(sequence) for sequence in sequences])
    codes = np.full(sizes.sum() + gap * (len(sequences) + 1), 0xFFFFFFFF, np.uint32)
    starts = np.cumsum(sizes + gap) - sizes
    codes[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)] = np.concatenate(sequences)
    return codes, starts, sizes


def characters(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le"), np.uint32)


def same_line(left: list[str], right: list[str]) -> np.ndarray:
    """Which pairs of lines are within EDITS, by words if both have enough of them and by characters otherwise."""
    return _same(*_sequences(left + right), np.arange(len(left)), np.arange(len(left), 2 * len(left)))


def _sequences(lines: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Every line as numbers of its words and as code points."""
    numbers: dict[bytes, int] = {}
    return [np.array([numbers.setdefault(word, len(numbers)) for word in line.encode().split()], np.uint32) for line in lines], [characters(line) for line in lines]


def _same(words: list[np.ndarray], letters: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    enough = np.array([len(line) >= MIN_WORDS for line in words], bool)
    long = enough[left] & enough[right]
    out = np.zeros(len(left), bool)
    for chosen, sequences in ((np.flatnonzero(long), words), (np.flatnonzero(~long), letters)):
        out[chosen] = within_edits([sequences[k] for k in left[chosen]], [sequences[k] for k in right[chosen]], EDITS)
    return out


def _lines(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's code points, where its lines start and end, and how many lines each text has."""
    codes, bounds = chunk.code_points
    breaks = np.flatnonzero(codes == ord("\n"))
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    return codes, starts, ends, 1 + np.diff(np.searchsorted(breaks, bounds))


def _words(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all lines start and end; none reaches into another line."""
    inside = np.concatenate([[False], (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)), [False]])
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]   # texts follow each other without a space
    begins[starts], stops[ends] = inside[1:][starts], inside[:-1][ends]
    return np.flatnonzero(begins), np.flatnonzero(stops)


def _all_keys(codes: np.ndarray, hashes: RunHashes, starts: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the chosen lines, end to end, and how many each line has."""
    word_starts, word_ends = _words(codes, starts, ends)
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    # A character edit makes one word more at most, so a line of few words may be near one with up to EDITS more.
    by_words, by_letters = np.flatnonzero(chosen & (last - first >= MIN_WORDS)), np.flatnonzero(chosen & (last - first < MIN_WORDS + EDITS))
    found = [segment_keys(hashes, starts[by_letters], (ends - starts)[by_letters], EDITS)]
    found.append(mix(segment_keys(RunHashes(hashes.of(word_starts, word_ends)), first[by_words], (last - first)[by_words], EDITS)))
    line = np.concatenate([np.repeat(own, keys.shape[1]) for own, keys in zip((by_letters, by_words), found)])
    return np.concatenate([keys.ravel() for keys in found])[np.argsort(line, kind="stable")], np.bincount(line, minlength=len(starts))


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text_key, line, id and size of every line."""
    give_back_memory()
    for batch in batches:
        for chunk in chunks(batch.column(2)):
            codes, starts, ends, counts = _lines(chunk)
            ids = RunHashes(codes).of(starts, ends)
            row = pa.array(np.repeat(np.arange(chunk.first, chunk.last), counts))
            number = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(number.astype(np.int32)), pa.array(signed(ids)), pa.array((ends - starts).astype(np.int32))],
                ["doc_id", "text_key", "line", "id", "size"])


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """part and entries: bucket numbers with the ids of the long lines listed there, each line once in a chunk."""
    give_back_memory()
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            codes, starts, ends, _ = _lines(chunk)
            hashes = RunHashes(codes)
            ids, first = hashes.of(starts, ends), np.zeros(len(starts), bool)
            first[np.unique(ids, return_index=True)[1]] = True
            keys, listed = _all_keys(codes, hashes, starts, ends, first & (ends - starts >= MIN_CHARS))
            part = (keys % np.uint64(PARTS)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            entries = np.empty(len(keys), _ENTRY)
            entries["key"], entries["id"] = (keys >> np.uint64(32))[order], np.repeat(signed(ids), listed)[order]
            counts = np.bincount(part, minlength=PARTS)
            filled = np.flatnonzero(counts)
            offsets = np.concatenate([[0], np.cumsum(counts[filled])]) * _ENTRY.itemsize
            packed = pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(entries.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), packed], ["part", "entries"])


def _several(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers and ids of all buckets with several ids; buckets with the same ids get the same number."""
    entries = entries[np.argsort(entries["key"], kind="stable")]
    keys = entries["key"]
    again = keys[1:] == keys[:-1]
    entries = entries[np.concatenate([again, [False]]) | np.concatenate([[False], again])]
    entries = entries[np.lexsort((entries["id"], entries["key"]))]
    keys, ids = entries["key"], entries["id"]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids = keys[new], ids[new]
    if not len(keys):
        return ids, ids
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    number = mix(np.add.reduceat(mix(ids.view(np.uint64)), starts) + sizes.astype(np.uint64))
    several = np.repeat(sizes > 1, sizes)
    return signed(np.repeat(number, sizes)[several]), ids[several]


def _shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """bucket and id from rows (part, entries) in the order of their parts."""
    held, now = [], None

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in _several(np.concatenate(held))], ["bucket", "id"])

    for batch in batches:
        for part, entries in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if part != now and held:
                yield found()
                held = []
            now = part
            held.append(np.frombuffer(entries, _ENTRY))
    if held:
        yield found()


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id and line of all long lines, once in a chunk."""
    give_back_memory()
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            codes, starts, ends, _ = _lines(chunk)
            ids, first = np.unique(RunHashes(codes).of(starts, ends), return_index=True)
            long = ends[first] - starts[first] >= MIN_CHARS
            text = codes.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(ids[long])), pa.array([text[4 * a:4 * b].decode("utf-32-le") for a, b in zip(starts[first][long], ends[first][long])], pa.string())],
                ["id", "line"])


def _sketch(line: str) -> bytes:
    """How often characters and words of each kind occur, and whether there are MIN_WORDS; an edit changes two counts by one at most."""
    words = line.encode().split()
    counts = [np.bincount(kinds % _KINDS, minlength=_KINDS) for kinds in (characters(line), np.array([crc32(word) for word in words], np.int64))]
    return np.minimum(np.concatenate([*counts, [len(words) >= MIN_WORDS]]), 255).astype(np.uint8).tobytes()


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_sketch(line) for line in batch.column(1).to_pylist()], pa.binary())], ["id", "sketch"])


def _close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which sketches of one table are near enough to which of the other for their lines to be within EDITS."""
    letters, words, long = right[:, :_KINDS].astype(np.int16), right[:, _KINDS:-1].astype(np.int16), right[:, -1] > 0
    return np.stack([np.where(long & (sketch[-1] > 0), np.abs(words - sketch[_KINDS:-1]).sum(axis=1), np.abs(letters - sketch[:_KINDS]).sum(axis=1)) <= 2 * EDITS
                     for sketch in left])


def _linked(contents: pa.Array, sides: Sides) -> tuple[np.ndarray, np.ndarray]:
    """The places of as many lines within EDITS as connect all that are; lines that are connected already are not compared."""
    lines = contents.to_pylist()
    sketches = np.frombuffer(b"".join(map(_sketch, lines)), np.uint8).reshape(max(len(lines), 1), -1)
    sequences, found, waiting, n = _sequences(lines), np.zeros((2, 0), np.int64), [], 0
    for number, (one, two) in enumerate(sides, 1):
        left, right = np.nonzero(_close(sketches[one], sketches[two]))
        pairs = np.stack([one[left], two[right]])
        waiting.append(pairs[:, pairs[0] < pairs[1]] if one is two else pairs)
        n += waiting[-1].shape[1]
        if n < PAIRS_AT_ONCE and number < len(sides):
            continue   # few pairs take as long as many
        open_pairs, waiting, n = np.concatenate(waiting, axis=1), [], 0
        while open_pairs.shape[1]:
            now = open_pairs[:, :PAIRS_AT_ONCE]
            found = np.concatenate([found, now[:, _same(*sequences, *now)]], axis=1)
            open_pairs = open_pairs[:, PAIRS_AT_ONCE:]
            if open_pairs.shape[1]:
                root = least_reached(*found, len(lines))
                open_pairs = open_pairs[:, root[open_pairs[0]] != root[open_pairs[1]]]
    return tuple(found)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = same_line(batch.column(2).to_pylist(), batch.column(3).to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near))


def line_classes(documents: DataFrame) -> DataFrame:
    """documents (doc_id, text) as lines: doc_id, text_key, line (from 0), n_chars, class_id (null for empty lines) and kept."""
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    lines = saved(texts.mapInArrow(_list_lines, "doc_id long, text_key long, line int, id long, size int"), "lines")
    entries = texts.select("text").mapInArrow(_list_entries, "part int, entries binary").repartition("part").sortWithinPartitions("part")
    buckets = saved(entries.mapInArrow(_shared_entries, "bucket long, id long").distinct().withColumn("size", F.lit(0)), "buckets")
    wanted = saved(buckets.select("id").distinct(), "wanted")
    contents = saved(texts.select("text").mapInArrow(_line_texts, "id long, line string").join(sized(wanted), "id")
                     .groupBy("id").agg(F.any_value("line").alias("line")), "contents")

    def check(pairs: DataFrame) -> DataFrame:
        return (pairs.join(contents.select(F.col("id").alias("a"), F.col("line").alias("left")), "a")
                .join(contents.select(F.col("id").alias("b"), F.col("line").alias("right")), "b")
                .select("a", "b", "left", "right").mapInArrow(_near, "a long, b long"))

    sketches = saved(contents.mapInArrow(_count_kinds, "id long, sketch binary"), "sketches")
    groups = link(buckets, sketches, _close, check, lambda a, b: F.lit(True),   # a bucket's lines have about the same length
                  contents.withColumnRenamed("line", "content"), _linked)
    place = F.struct("doc_id", "text_key", "line")
    classed = (lines.join(sized(groups), "id", "left")
               .withColumn("class_id", F.when(F.col("size") > 0, F.coalesce("root", "id"))))
    repeated = saved(classed.where("class_id is not null").groupBy("class_id").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                     .where("n > 1").drop("n"), "repeated")
    return (classed.join(sized(repeated), "class_id", "left")
            .select("doc_id", "text_key", "line", F.col("size").alias("n_chars"), "class_id", (F.col("first").isNull() | F.col("first").eqNullSafe(place)).alias("kept")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with only the first line of each class of lines with at least MIN_CHARS characters; those left without a word by it are dropped."""
    gone = (line_classes(documents).where(~F.col("kept") & (F.col("n_chars") >= MIN_CHARS)).groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("gone_lines"))
            .select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"), "gone_lines"))
    whole = documents.select(F.struct("*").alias("document"))   # its columns may have any names
    parts = F.split("document.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone_lines")
    text = F.when(F.col("gone_lines").isNull(), F.col("document.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n"))
    return (whole.join(gone, (F.xxhash64("document.text") == F.col("gone_key")) & F.col("document.doc_id").cast("long").eqNullSafe(F.col("gone_id")), "left")
            .withColumn("text", text).where(F.col("gone_lines").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*(F.col("text") if name == "text" else F.col("document")[name].alias(name) for name in documents.columns)))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document with its class, and whether it is the one to keep."""
    return line_classes(read_table(spark, data_dir, "documents")).drop("text_key")
