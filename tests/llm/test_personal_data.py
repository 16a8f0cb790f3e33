"""Personal data: strict spans against the plain patterns, and what the trees add. All of it is made up."""

import hashlib
import random
import re
import time

import pytest
from pyspark.ml.classification import GBTClassifier

from churnscope.llm.personal_data import KINDS, _apart, personal_data, personal_data_report, strict_spans

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 0 or kind == 1 and all(int(part) <= 255 for part in match[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                found.append((kind, *match.span()))
    return found


@pytest.mark.parametrize("text", [
    "", "a@b.c_d@e.f", "@x.y a@b a@@b.cc x@y.z.", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.1.1.001", "4111 1111-1111 1111 and 4111111111111112",
    "+1 (555) 010-9999. +12 +1(2)3", "é 4111111111111111,+49 30 1234567-", "9" * 30 + ".1.1.1", "7 " * 40])
def test_strict_spans(text):
    assert strict_spans(text) == expected(text)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_table(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    wanted = []
    for doc_id, text in rows:
        spans = expected(text)
        written = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)
        wanted.append((doc_id, *(sum(k == kind for k, *_ in spans) for kind in range(4)), hashlib.sha256(written.encode()).hexdigest()))
    found = personal_data_report(spark, data_dir).collect()
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(wanted, key=key)
    strict, all_spans = sum(sum(r[1:5]) for r in wanted), sum(len(r.spans.split(",")) for r in found if r.spans)
    assert strict <= all_spans <= 1.1 * strict + 5


def test_other_ways_of_writing_are_learnt(spark):
    rows = [(k, f"call me at +1 555 {100 + k} {2000 + 7 * k} or write to some{k}@mail.example.org; part {1000 + k}-{100000 + k * 7919 % 100000}-{9000 - k}", "") for k in range(300)]
    rows += [(1000, "write to other.name (at) mail.example.org please", ""), (1001, None, ""), (1002, "", "")]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string, strict string")).collect()}
    assert [tuple(span) for span in found[1000].added] == [(0, 9, 41)]
    assert found[1001].strict == found[1001].added == found[1002].added == []


def test_much_disguised_data_is_no_counterexample(spark):
    rows = [(k, f"call me at +1 555 {100 + k} {2000 + 7 * k} or write to some{k}@mail.example.org; part {1000 + k}-{100000 + k * 7919 % 100000}-{9000 - k}", "") for k in range(300)]
    rows += [(1000 + k, f"write to other{k} (at) mail.example.org or call me at 555 {100 + k} {3000 + 7 * k} please", "") for k in range(600)]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string, strict string")).collect()}
    for doc_id, text, _ in rows:
        wanted = [] if doc_id < 1000 else [(0, 9, text.index(" or call")), (3, text.index("me at 555 ") + 6, text.index(" please"))]
        assert sorted(tuple(span)[:3] for span in found[doc_id].added) == wanted


def test_trees_learn_from_all_examples(spark, monkeypatch):
    fit, learnt = GBTClassifier.fit, []
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, examples: learnt.append(examples.count()) or fit(self, examples))
    rows = [(k, f"part {1000 + k}-{100000 + k}-{9000 - k} " + " ".join(f"name{k}.{i}@mail.example.org" for i in range(300))) for k in range(50)]
    personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert 11_500 < learnt[0] < 12_500   # four fifths of 15,050


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_proposals_apart_from_strict_spans():
    rng = random.Random(2)
    spans = lambda n: [(0, start, start + rng.randint(1, 9)) for start in (rng.randrange(2000) for _ in range(n))]
    for n in (0, 1, 150):
        strict, proposed = spans(n), spans(300)
        assert _apart(proposed, strict) == [x for x in proposed if not any(x[1] < end and start < x[2] for _, start, end in strict)]


def test_time_grows_with_the_addresses_of_a_text():
    spans = [(0, 12 * k, 12 * k + 11) for k in range(300_000)]
    start = time.perf_counter()
    assert _apart(spans, spans) == []
    assert time.perf_counter() - start < 20   # comparing all pairs would take hours
