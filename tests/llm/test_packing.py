"""Packed sequences: exact token round trips, capacities, and how near the fewest sequences come."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnscope.llm import packing
from churnscope.llm.packing import TOKENIZER_FILE, Capacity, best_fit, packed_documents, packing_plan


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def whole_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_layout(rows, tokens):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= tokens
    return len(sequences)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_round_trip(spark, tokenizer, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = packing_plan(spark, data_dir).collect()
    expected = []
    for doc_id, text in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array(whole_ids(tokenizer, text), "<u4")
        expected += [(doc_id, k, 2048 * k, len(part := ids[2048 * k:2048 * (k + 1)]), zlib.crc32(part.tobytes())) for k in range(-(-len(ids) // 2048))]
    order = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted((tuple(r)[:5] for r in rows), key=order) == sorted(expected, key=order)
    fewest = -(-sum(r.length for r in rows) // 2048)
    assert check_layout(rows, 2048) <= 1.02 * fewest + 1


def test_odd_texts_and_clashing_columns(spark, tokenizer):
    texts = [None, "", " \n", "Ünï <|endoftext|> İ Σας a\x1cb\x85c 'sdon't", "x" * 5000, "á b", "word " * 9000]
    rows = packed_documents(spark.createDataFrame([(7, t, 1, b"") for t in texts], "doc_id long, text string, length int, ids binary")).collect()
    found = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows)
    cut = [ids[k:k + 2048] for ids in (whole_ids(tokenizer, t) for t in texts) for k in range(0, len(ids), 2048)]
    assert found == sorted(cut)
    check_layout(rows, 2048)


def test_a_word_is_encoded_once_for_all_its_forms(tokenizer, monkeypatch):
    met = []
    plain = packing._Encoder._plain
    monkeypatch.setattr(packing._Encoder, "_plain", lambda self, letters: met.append(letters) or plain(self, letters))
    encoder = packing._Encoder(tokenizer.to_str())
    for texts in (["Über über, ÜBER!", "the The"], ["über? THE."]):
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [whole_ids(tokenizer, text) for text in texts]
    assert sorted(met) == ["the", "über"]


def test_every_latin_letter(tokenizer):
    texts = [f"{chr(k)} a{chr(k)}b, {chr(k)}{chr(k)}. \t{chr(k)}'s" for k in range(0x300)]
    ids, bounds = packing._Encoder(tokenizer.to_str()).encode(pa.array(texts).slice(5))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [whole_ids(tokenizer, text) for text in texts[5:]]


def test_every_capacity_holds():
    lengths = np.random.default_rng(3).integers(1, 100, 500)
    for capacity in (Capacity(100, 3, 10_000), Capacity(100, 100, 4000)):
        sequence = best_fit(lengths, capacity)
        for k in range(sequence.max() + 1):
            own = lengths[sequence == k]
            assert len(own) and own.sum() <= 100 and len(own) <= capacity.documents
            assert (own ** 2).sum() <= capacity.attention or len(own) == 1


def test_empty_table(spark):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
