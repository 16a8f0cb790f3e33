"""Benchmark leaks against laying every item over every place of every document."""

import random

import pytest

from churnscope.llm.decontamination import LEAST_EQUAL, benchmark_leaks, leaks, without_leaks

DOCUMENTS, ITEMS = "doc_id long, text string, item_id long", "item_id long, text string, doc_id long"


@pytest.fixture(scope="module")
def tables():
    """Made-up items, documents that hold some of them with a few changed words, and odd rows."""
    rng = random.Random(2)
    words = [f"w{k}" for k in range(500)]
    items = [rng.choices(words, k=rng.randint(11, 50)) for _ in range(20)]
    documents, held = [], set()
    for i in range(120):
        text = rng.choices(words, k=rng.randint(0, 80))
        if i % 3 == 0:
            k = rng.randrange(len(items))
            copy = list(items[k])
            for at in range(rng.randrange(16), len(copy), 16):
                copy[at] = "changed"
            if len(copy) - copy.count("changed") >= LEAST_EQUAL:
                text[len(text) // 2:len(text) // 2] = copy
                held.add((i, k))
        documents.append((i, rng.choice([" ", "\n "]).join(text).upper(), 0))
    documents += [(500, None, 0), (501, "", 0), (0, documents[0][1], 0), (502, documents[0][1], 0), (None, "clean", 0)]
    held |= {(502, k) for i, k in held if i == 0}
    return documents, [(k, " ".join(item), 0) for k, item in enumerate(items)] + [(90, None, 0), (91, "too short", 0), (0, " ".join(items[0]), 0)], held


def test_planted_passages(spark, tables):
    documents, items, held = tables
    documents, items = spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS)
    found = leaks(documents, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(held)
    assert all(LEAST_EQUAL <= r.equal_words <= r.words for r in found)
    kept = without_leaks(documents, items)
    assert kept.columns == documents.columns and kept.count() == documents.count() - len({i for i, _ in held}) - 1


def test_short_items_are_found_unchanged_and_never_drop_a_document(spark):
    items = spark.createDataFrame([(1, "Paris", 0), (2, "the  capital of France", 0), (3, "a b c d e f", 0), (4, " ", 0)], ITEMS)
    texts = ["It is paris", "The capital of\nFrance is Paris", "the capital of all France", "a b c d e", "x a b c d e f g", "parish", "France"]
    documents = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)], DOCUMENTS)
    found = sorted((r.doc_id, r.item_id, r.start, r.words, r.equal_words) for r in leaks(documents, items).collect())
    assert found == [(0, 1, 2, 1, 1), (1, 1, 5, 1, 1), (1, 2, 0, 4, 4), (4, 3, 1, 6, 6)]
    assert without_leaks(documents, items).count() == len(texts)


def test_further_columns_of_any_name(spark, tables):
    items = spark.createDataFrame(tables[1], ITEMS)
    documents = spark.createDataFrame([("a", "b", 1, "clean"), ("c", "d", 2, tables[1][0][1])], ["leaked_key", "document", "doc_id", "text"])
    assert list(map(tuple, without_leaks(documents, items).collect())) == [("a", "b", 1, "clean")]


def test_empty_tables(spark, tables):
    none, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame(tables[1], ITEMS)
    assert leaks(none, items).count() == 0
    documents = spark.createDataFrame(tables[0], DOCUMENTS)
    assert without_leaks(documents, spark.createDataFrame([], ITEMS)).count() == documents.count()


def test_documents_table(spark, sf001):
    """All items that stand whole in a text are found, and no document without a long shared run."""
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    plain = lambda text: " " + " ".join((text or "").lower().split()) + " "
    items = [(r.item_id, plain(r.text)) for r in read("benchmark").collect()]
    texts = {r.doc_id: plain(r.text) for r in read("documents").collect()}
    held = {(i, k) for i, text in texts.items() for k, item in items if item in text}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, sf001).collect()}
    assert held and held <= found
    for i, k in found - held:
        words = dict(items)[k].split()
        assert any(" " + " ".join(words[a:a + 5]) + " " in texts[i] for a in range(len(words) - 4))
