"""Near-duplicate documents against a comparison of all pairs of full shingle sets."""

import random
import re

import numpy as np
import pytest

from churnscope.llm import linking
from churnscope.llm.minhash import near_duplicate_documents, near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """doc_id -> (set size, smallest doc_id reachable), by comparing all pairs."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = list(range(len(sets)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    postings = {}
    for k, (_, own) in enumerate(sets):
        for shingle in own:
            postings.setdefault(shingle, []).append(k)
    pairs = {(a, b) for found in postings.values() for b in found for a in found if a < b}
    for a, b in pairs:
        common = len(sets[a][1] & sets[b][1])
        if 100 * common >= 75 * (len(sets[a][1]) + len(sets[b][1]) - common):
            root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[find(k)] = min(i, least.get(find(k), i))
    return sorted((i, len(own), least[find(k)], i == least[find(k)]) for k, (i, own) in enumerate(sets))


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: copies with a few changed words, chains of them, repeated rows and odd ones."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for k in range(30):
        text = rng.choices(words, k=rng.randint(60, 300))
        rows.append((10 * k, " ".join(text)))
        for copy in range(rng.randint(0, 6)):
            text = list(text)
            text[rng.randrange(len(text))] = "changed"
            rows.append((10 * k + copy + 1, rng.choice([" ", "\n\t"]).join(text).upper()))
    return [*rows, (900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One  two"), (905, "one two three"), (20, rows[0][1]), (20, rows[0][1])]


def test_matches_all_pairs(spark, copies):
    found = near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in copies], "doc_id long, text string, item string"))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == expected(copies)


def test_many_near_copies_are_one_group(spark):
    base = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join([*base[:k % 190], f"new{k}", *base[k % 190 + 1:]])) for k in range(1500)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_many_near_copies_just_below_the_threshold(spark, monkeypatch):
    """Three words changed in 200 give a similarity of 0.73, and more if changes are close together."""
    monkeypatch.setattr(linking, "BLOCK_VALUES", 30_000)
    rng = random.Random(12)
    base, rows = [f"w{k}" for k in range(200)], []
    for k in range(1000):
        text = list(base)
        for place in rng.sample(range(5, 195), 3):
            text[place] = f"new{k}-{place}"
        rows.append((k, " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_common_values():
    rng = random.Random(13)
    one, two = ([np.array(sorted(rng.sample(range(9000), rng.randint(0, 6000)))) for _ in range(n)] for n in (5, 8))
    assert linking.common_values(one, two).tolist() == [[len({*a.tolist()} & {*b.tolist()}) for b in two] for a in one]


def test_short_sets_meet_in_small_blocks(spark):
    """A cluster of 2,500 short sets is no single block, though it holds few values."""
    contents = spark.createDataFrame([(k, list(range(5))) for k in range(2500)], "id long, content array<long>")

    def linked(values, sides):
        raise ValueError(f"largest side {max(len(side) for pair in sides for side in pair)}")

    alikes = spark.range(1, 2500).selectExpr("0L a", "id b")
    with pytest.raises(Exception, match=r"largest side \d{1,3}\b"):
        linking._links_in_clusters(alikes, contents, linked).collect()


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_table(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").where("doc_id is not null").collect()]
    found = near_duplicate_documents(spark, data_dir).where("doc_id is not null")
    assert sorted(map(tuple, found.collect())) == expected(rows)
