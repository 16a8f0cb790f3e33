"""The back-off model: single-word scores by plain counting, chances that sum to one, and held-out likelihood."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from churnscope.llm import language_model
from churnscope.llm.language_model import count_words, discounts, fit_pairs, score_texts, text_likelihoods


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_table(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(token for i, text in rows if not held(i) for token in tokens(text))
    total = sum(counts.values())
    key = lambda row: tuple((x is None, x or 0) for x in row)
    wanted = sorted(((i, held(i), len(own := tokens(text)), sum(t in counts for t in own), total,
                      sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)) for i, text in rows), key=key)
    found = text_likelihoods(spark, data_dir).collect()
    for got, want in zip(sorted((tuple(r)[:6] for r in found), key=key), wanted, strict=True):
        assert got[:5] == want[:5] and math.isclose(got[5], want[5], rel_tol=1e-9, abs_tol=1e-6)
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def plain_model(texts):
    """chance(before, after) of a Katz model that holds every pair; None ends a text and stands before it."""
    runs = [[None, *tokens(text)] for text in texts]
    words, pairs = Counter(t for run in runs for t in run[1:]), Counter(p for run in runs for p in zip(run, run[1:]))
    factors, total = discounts(Counter(pairs.values())), sum(words.values()) + len(words) + 1
    followers = {}
    for (before, after), n in pairs.items():
        followers.setdefault(before, {})[after] = n * (factors[n] if n <= 5 else 1)
    alone = lambda word: (words[word] + 1) / total

    def chance(before, after):
        if before not in followers:
            return alone(after)
        own, seen = followers[before], words[before]
        if seen - sum(own.values()) < 1e-9 * seen:
            seen += 1
        return own[after] / seen if after in own else (1 - sum(own.values()) / seen) * alone(after) / (1 - sum(map(alone, own)))

    return words, factors, chance


@pytest.mark.parametrize("share", [2e-7, 2e-3, 0.02, 1])
def test_every_pair_counts_whatever_the_core_holds(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "LEAST_SHARE", share)
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{int(k)}" for k in rng.zipf(1.5, 30) if k < 500) for _ in range(150)]
    training, asked = texts[:120], [*texts, texts[0] + " never seen", "w1 w1 w1", None]
    vocabulary, factors, chance = plain_model(training)
    assert factors[1] < 1
    for before in [None, "w1", "w2", "never", *list(vocabulary)[-5:]]:
        assert abs(sum(chance(before, after) for after in [*vocabulary, "never"]) - 1) < 1e-9
    table = spark.createDataFrame([(text,) for text in training], "text string")
    words, known = count_words(table)
    terms, model = fit_pairs(table, words, known)
    found = score_texts(spark.createDataFrame([*enumerate(asked)], "doc_id long, text string"), terms, known, model).collect()
    assert len(found) == len(asked)
    for row in found:
        own = tokens(asked[row.doc_id])
        assert math.isclose(row.score, sum(math.log10(chance(*pair)) for pair in zip([None, *own], own)), rel_tol=1e-9)


def test_pairs_lie_packed_in_buckets(spark, monkeypatch):
    rng = np.random.default_rng(2)
    texts = spark.createDataFrame([(i, " ".join(f"w{int(k)}" for k in rng.zipf(1.3, 300) % 5000)) for i in range(100)], "doc_id long, text string")
    found = []
    for tokens in (1_000_000, 2000):
        monkeypatch.setattr(language_model, "BUCKET_TOKENS", tokens)
        words, vocabulary = count_words(texts)
        pairs, model = fit_pairs(texts, words, vocabulary)
        sizes = [len(row.pairs) for row in pairs.collect()]
        assert len(sizes) == 1 + vocabulary.tokens // tokens and max(sizes) < 3 * sum(sizes) / len(sizes)
        assert sum(sizes) < 10 * vocabulary.tokens
        found.append([row.score for row in score_texts(texts, pairs, vocabulary, model).orderBy("doc_id").collect()])
    assert np.allclose(*found, rtol=1e-12)


def test_odd_rows(spark):
    schema = "doc_id long, text string, word string"
    texts = spark.createDataFrame([(1, "a b a b", ""), (2, None, "")], schema)
    empty = spark.createDataFrame([], schema)
    for training in (texts, empty):
        words, vocabulary = count_words(training)
        terms, model = fit_pairs(training, words, vocabulary)
        asked = spark.createDataFrame([(1, "A b", ""), (1, "A b", ""), (2, None, ""), (3, "c", ""), (None, "", "")], schema)
        found = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.score) for r in score_texts(asked, terms, vocabulary, model).collect())
        assert [r[:2] for r in found] == [(0, 1), (1, 3), (1, 3), (2, 1), (3, 2)] and found[1] == found[2]
        assert all(math.isfinite(r[3]) and r[3] <= 0 for r in found)
        assert score_texts(empty, terms, vocabulary, model).count() == 0
