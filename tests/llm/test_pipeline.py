"""The corpus stages one after another, each judged on its own input."""

import re

import pyarrow as pa
import pytest

import corpus_pipeline
from churnscope.llm import decontamination, minhash
from churnscope.llm.linking import saved


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stages(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert decontamination.leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).count() == 0
    assert minhash.near_duplicates(docs).where("not kept and doc_id <> component_id").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns)
    texts = [r.text for r in docs.collect()]
    long = [line for t in texts for line in (t or "").split("\n") if len(re.findall(r"\S+", line)) > 10]
    assert len(long) == len(set(long))


def test_empty_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_written_tables_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('abcdefgh', 1000) text")
    assert max(row["size"] for row in saved(texts.mapInArrow(sizes, "size long"), "sizes").collect()) < 10 << 20
    assert spark.conf.get(name) == before
