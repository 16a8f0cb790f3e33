"""Repetition counts against plain Python over the same texts."""

import random
import re

from churnscope.llm.repetition import LEAST_REPEAT, LONGEST_REPEAT, repetition_figures, repetition_report


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)
    lines = text.split("\n")
    triples = [tuple(words[k:k + 3]) for k in range(n - 2)]
    seen = {}
    for triple in triples:
        seen[triple] = seen.get(triple, 0) + 1
    repeated = {k + i for k, triple in enumerate(triples) if seen[triple] > 1 for i in range(3)}
    places = {}
    for k, word in enumerate(words):
        places.setdefault(word, []).append(k)
    longest, covered = 0, set()
    for a in range(n):
        for b in places[words[a]]:
            size = 0
            while a != b and max(a, b) + size < n and words[a + size] == words[b + size]:
                size += 1
            longest = max(longest, size)
            if size >= LEAST_REPEAT:
                covered.update(range(a, a + size))
    failed = n < 50 or 100 * len(repeated) > 50 * n
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k] for k, line in enumerate(lines)), len(repeated),
            longest, len(covered), failed, not failed and len(covered) <= 0.3 * n and longest <= LONGEST_REPEAT)


def test_made_up_texts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "a a a a", "é é\né é\n\n", "x " * 300, "# * $%&|<>\n" * 3]
    texts += [rng.choice([" ", "\n"]).join(rng.choices("abcdefgh", k=rng.randint(1, 120))) for _ in range(60)]
    found = repetition_figures(spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, n_words long")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {k: expected(text) for k, text in enumerate(texts)}
    assert repetition_figures(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_table(spark, sf0001):
    data_dir = sf0001
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    key = lambda row: tuple((x is None, x or 0) for x in row)
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.longest_repeat, r.covered_words, r.base_failed, r.kept)
             for r in repetition_report(spark, data_dir).collect()]
    assert sorted(found, key=key) == sorted(((i, *expected(text)) for i, text in rows), key=key)
