"""Repeated lines against edit distances between all pairs of lines."""

import random

import numpy as np
import pyarrow as pa
import pytest

from churnscope.llm import line_dedup, linking
from churnscope.llm.line_dedup import MIN_CHARS, MIN_WORDS, characters, line_classes, within_edits, without_repeated_lines

SCHEMA = "doc_id long, text string, line string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "yz"])
    return "".join(text)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance(edits):
    rng = random.Random(edits)
    left = ["".join(rng.choices("abé", k=rng.randint(8, 40))) for _ in range(1500)]
    right = [edited(rng, text, rng.randint(0, 4)) for text in left]
    assert within_edits(*([characters(text) for text in texts] for texts in (left, right)), edits).tolist() == [distance(a, b) <= edits for a, b in zip(left, right)]


@pytest.fixture(scope="module")
def documents():
    """Made-up texts of a few lines, many of them repeated with up to three edits, and odd rows."""
    rng = random.Random(8)
    pool = ["".join(rng.choices("abcdefgh é", k=rng.randint(5, 60))) for _ in range(60)]
    for _ in range(12):   # lines around the number of words from which whole words are compared
        words = rng.choices(["one", "three", "eleven", "é", "of"], k=MIN_WORDS + rng.randint(-2, 6))
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = rng.choice([[], ["replacement"], ["two", "more"]])
            pool.append(" ".join(copy))
    texts = ["\n".join(edited(rng, rng.choice(pool), rng.randint(0, 3)) for _ in range(rng.randint(1, 6))) for _ in range(110)]
    return [*enumerate(texts), (3, texts[3]), (200, texts[3]), (201, None), (202, ""), (203, "\n \n"), (204, "word\n" * 30), (None, texts[5])]


def alike(a, b):
    if min(len(a), len(b)) < MIN_CHARS:
        return a == b
    words = a.split(), b.split()
    if min(map(len, words)) >= MIN_WORDS:
        a, b = words
    return abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2


def plain_classes(rows):
    """The lines of each class, as (doc_id, text, number, line), by comparing all pairs."""
    lines = [(i, t, k, line) for i, t in set(rows) for k, line in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[3]]
    group = {x: x for x in lines}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for x in lines:
        for y in lines:
            if find(x) != find(y) and alike(x[3], y[3]):
                group[find(x)] = find(y)
    classes = {}
    for x in lines:
        classes.setdefault(find(x), []).append(x)
    return classes


def test_classes_match_all_pairs(spark, documents):
    found = line_classes(spark.createDataFrame([(*row, "x") for row in documents], SCHEMA)).collect()
    classes = plain_classes(documents)
    assert len(found) == sum(len((t or "").split("\n")) for _, t in documents)
    assert sum(r.class_id is None for r in found) == sum(not line for _, t in documents for line in (t or "").split("\n"))
    assert all(r.kept for r in found if r.class_id is None)
    sizes = {}
    for r in found:
        if r.class_id is not None:
            sizes.setdefault(r.class_id, set()).add((r.doc_id, r.text_key, r.line))
    assert sorted(map(len, sizes.values())) == sorted(map(len, classes.values()))
    for own in sizes.values():
        kept = {(r.doc_id, r.text_key, r.line) for r in found if r.kept} & own
        assert len(kept) == 1 and (next(iter(kept))[0] is None or next(iter(kept))[0] == min(i for i, *_ in own if i is not None) and None not in {i for i, *_ in own})


def test_short_repeats_are_reported_and_stay(spark):
    rows = [(1, "yes\nno", "a"), (2, "yes\nnot", "b")]
    documents = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id, r.line, r.kept) for r in line_classes(documents).collect()) == [(1, 0, True), (1, 1, True), (2, 0, False), (2, 1, True)]
    assert sorted(map(tuple, without_repeated_lines(documents).collect())) == rows


def test_repeats_leave_the_texts(spark):
    footer = "All rights reserved by nobody, page {} of 9"
    rows = [(1, "first text\n" + footer.format(1), "a"), (2, footer.format(2) + "\nsecond text\n", "b"), (3, footer.format(3), "c"), (4, None, "d"), (5, "", "e")]
    found = without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "line"]
    assert sorted(map(tuple, found.collect())) == [rows[0], (2, "second text\n", "b"), rows[3], rows[4]]


def test_further_columns_of_any_name(spark):
    columns = ["gone_id", "gone_key", "gone_lines", "document", "text", "doc_id"]
    rows = [("a", "b", "c", "d", "a line that stands in two documents", k) for k in (1, 2)]
    found = without_repeated_lines(spark.createDataFrame(rows, columns))
    assert found.columns == columns and list(map(tuple, found.collect())) == rows[:1]


def test_near_lines_are_not_listed_in_pairs():
    """400 near lines in two blocks, and some further away, give one link for each line that joins another."""
    rng = random.Random(9)
    lines = sorted({edited(rng, "a line that many made-up texts share", rng.randint(0, 4)) for _ in range(400)})
    rows = [[{"id": k, "block": k % blocks, "content": line} for k, line in enumerate(lines)] for blocks in (2, 1)]
    items = pa.array(rows, pa.list_(pa.struct([("id", pa.int64()), ("block", pa.int64()), ("content", pa.string())])))
    for row, apart in ((0, True), (1, False)):
        batch = pa.RecordBatch.from_arrays([items.slice(row, 1)], ["items"])
        (found,) = linking._links_in_blocks(line_dedup._linked)(iter([batch]))
        near = [(a, b) for a in range(len(lines)) for b in range(a) if (not apart or (a - b) % 2) and alike(lines[a], lines[b])]
        wanted = linking.least_reached(*np.array(near).T, len(lines))
        assert linking.least_reached(*(column.to_numpy() for column in found.columns), len(lines)).tolist() == wanted.tolist()
        assert found.num_rows == sum(wanted != np.arange(len(lines))) < len(near)


def test_buckets_with_the_same_lines_are_one():
    entries = np.array([(1, 7), (1, 8), (2, 8), (2, 7), (2, 7), (3, 7), (3, 7), (4, 9), (5, 9), (5, 7)], line_dedup._ENTRY)
    buckets, ids = line_dedup._several(entries)
    assert sorted(ids.tolist()) == [7, 7, 7, 8, 8, 9] and len(set(buckets.tolist())) == 2


def test_empty_table(spark):
    assert line_classes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
