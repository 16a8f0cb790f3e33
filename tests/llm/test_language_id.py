"""Language identification by held-out accuracy and on odd rows."""

from churnscope.llm.language_id import UNKNOWN, detect, document_languages, profiles

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = [r for r in document_languages(spark, sf001).collect()]
    judged = [truth[r.doc_id] == r.lang_pred for r in found if r.held_out and truth[r.doc_id]]
    assert len(found) == len(truth) and len(judged) > 150 and sum(judged) >= 0.97 * len(judged)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark, odd):
    rows = [(1, "the thing there with them", "en", ""), (2, "der die das und nicht", "de", ""), (3, "some text", None, ""), (None, "der die das", "de", "")]
    known = profiles(spark.createDataFrame(rows, SCHEMA))
    assert list(known) == ["de", "en"]
    asked = [(1, None, None, ""), (2, "", None, ""), (3, "12 + 34!", None, ""), (4, "WITH THE", None, ""), (4, "nicht, das", None, ""), (5, "\U0001f600 \U00030000", None, "")]
    found = [(r.doc_id, r.lang_pred) for r in detect(spark.createDataFrame(asked, SCHEMA), known).collect()]
    assert sorted(found)[:5] == [(1, UNKNOWN), (2, UNKNOWN), (3, UNKNOWN), (4, "de"), (4, "en")]
    empty = spark.createDataFrame([], SCHEMA)
    assert profiles(empty) == {} and detect(empty, known).count() == 0
    assert {r.lang_pred for r in detect(spark.createDataFrame(asked, SCHEMA), {}).collect()} == {UNKNOWN}
    assert document_languages(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
