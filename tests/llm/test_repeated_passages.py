"""Removed passages against plain Python over the same texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from churnscope.llm.repeated_passages import levels, passages_removed, without_repeated_passages


def expected(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = {}
    for own in words:
        for k in range(len(own) - size + 1):
            window = tuple(own[k:k + size])
            seen[window] = seen.get(window, 0) + 1
    out = []
    for own in words:
        gone = {k + i for k in range(len(own) - size + 1) if seen[tuple(own[k:k + size])] > 1 for i in range(size)}
        out.append((len(own), len(gone), " ".join(word for k, word in enumerate(own) if k not in gone)))
    return out


def test_lengths_at_most_double():
    for words in range(1, 300):
        lengths = levels(words)
        assert lengths[-1] == words and all(a < b <= 2 * a for a, b in zip(lengths, lengths[1:]))


@pytest.mark.parametrize("size", [5, 35, 60])
def test_made_up_texts(spark, size):
    rng = random.Random(size)
    word = lambda: rng.choice(["a", "B", "b", "é", "cc"]) if rng.random() < 0.2 else str(rng.randrange(3000))
    passages = [[word() for _ in range(rng.randint(size - 2, 4 * size))] for _ in range(8)]
    texts = [None, "", " \n\t", "one", "x " * (size - 1), "x " * (3 * size), "y " * size, " ".join(map(str, range(size))) + "\n", " ".join(map(str, range(size)))]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += [word() for _ in range(rng.randint(0, 30))] + (rng.choice(passages)[rng.randint(0, 3):] if rng.random() < 0.5 else [])
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += texts[20:25]
    rows = spark.createDataFrame([(k, text, "x", k) for k, text in enumerate(texts)], "id long, text string, kept string, key long").repartition(5)
    found = without_repeated_passages(rows, size).select("document.*", F.col("n_words").alias("n"), "n_removed", F.col("kept").alias("left")).collect()
    assert {r.id: (r.n, r.n_removed, r.left) for r in found} == dict(enumerate(expected(texts, size)))
    assert {(r.kept, r.key - r.id) for r in found} == {("x", 0)}


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    found = [(-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in passages_removed(spark, odd).collect()]
    wanted = [(-1 if row.doc_id is None else row.doc_id, n, removed, hashlib.sha256(kept.encode()).hexdigest())
              for row, (n, removed, kept) in zip(rows, expected([row.text for row in rows], 35))]
    assert sorted(found) == sorted(wanted)
