"""Message decoding and validation, checked against a brute-force Python reading."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.plans import messages as P
from churnscope.plans.models import trained_churn_model

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _load(value):
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def brute_reason(value):
    obj = _load(value)
    if obj is None:
        return "unparsable"
    for name in S.TEXT_ATTRIBUTES:
        if not isinstance(obj.get(name), str):
            return "invalid"
    for name in S.LONG_ATTRIBUTES:
        if not _is_int(obj.get(name)):
            return "invalid"
    for name in S.DOUBLE_ATTRIBUTES:
        v = obj.get(name)
        if not (_is_num(v) and math.isfinite(v)):
            return "invalid"
    label = obj.get("label_index")
    if label is not None and not (_is_num(label) and label in (0, 1)):
        return "invalid"
    cid = obj.get("customer_id")
    if cid is not None and not _is_int(cid):
        return "invalid"
    return None


def brute_decode(value):
    obj = _load(value) or {}
    out = {}
    for name in S.TEXT_ATTRIBUTES:
        v = obj.get(name)
        out[name] = v if isinstance(v, str) else None
    for name in S.LONG_ATTRIBUTES + ["customer_id"]:
        v = obj.get(name)
        out[name] = v if _is_int(v) else None
    for name in S.DOUBLE_ATTRIBUTES + ["label_index"]:
        v = obj.get(name)
        out[name] = float(v) if _is_num(v) else None
    f = obj.get("features")
    out["features"] = [float(x) for x in f] if isinstance(f, list) and all(_is_num(x) for x in f) else None
    return out


def _topic(data_dir):
    return pq.read_table(os.path.join(data_dir, "usage_messages.parquet")).to_pylist()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = {}
    for r in _topic(data_dir):
        reason = brute_reason(r["value"])
        if reason:
            expected[(r["kafka_partition"], r["kafka_offset"])] = reason
    got = {(r["kafka_partition"], r["kafka_offset"]): r["reason"]
           for r in P.quarantine_bad_messages(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = {(r["kafka_partition"], r["kafka_offset"]): brute_decode(r["value"]) for r in _topic(data_dir)}
    rows = P.decode_messages(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        exp = expected[(r["kafka_partition"], r["kafka_offset"])]
        for name, v in exp.items():
            assert _same(r[name], v), (r["kafka_partition"], r["kafka_offset"], name, r[name], v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_report_counts(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = _topic(data_dir)
    identities = {}
    for r in rows:
        identities[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = r["value"]
    outcomes = {"valid": 0, "unparsable": 0, "invalid": 0}
    for v in identities.values():
        outcomes[brute_reason(v) or "valid"] += 1
    outcomes["repeat"] = len(rows) - len(identities)
    got = {r["outcome"]: r["messages"] for r in P.message_quality_report(spark, data_dir).collect()}
    assert got == outcomes


def test_handmade_payloads(spark):
    # Payloads made up for the test: good, wrongly typed, non-finite and broken ones.
    good = {n: ("NY" if n in S.TEXT_ATTRIBUTES else 1 if n in S.LONG_ATTRIBUTES else 1.5) for n in S.ATTRIBUTES}
    cases = {
        0: json.dumps(good),
        1: json.dumps({**good, "account_length": "128"}),
        2: json.dumps({**good, "account_length": 128.0}),
        3: json.dumps(good).replace('"total_day_minutes": 1.5', '"total_day_minutes": NaN'),
        4: "{oops",
        5: "",
        6: json.dumps({**good, "state": 12}),
        7: json.dumps({**good, "label_index": 2.0}),
        8: json.dumps({**good, "customer_id": None, "label_index": None, "extra": "x" * 50000}),
        9: json.dumps({**good, "customer_id": "7"}),
        10: json.dumps([good]),
        11: json.dumps(good) + "garbage",
        12: json.dumps(good) + "}",
        13: json.dumps(good) + json.dumps(good),
        14: json.dumps(good) + ", " + json.dumps(good),
        15: json.dumps(good).replace('"', "'"),
        16: json.dumps(good) + " \n",
        17: json.dumps(good) + "]}",
    }
    from churnscope.functions.messages import with_reason
    df = spark.createDataFrame([(k, v.encode()) for k, v in cases.items()], "k int, value binary")
    got = {r["k"]: r["reason"] for r in with_reason(df).collect()}
    assert got == {k: brute_reason(v.encode()) for k, v in cases.items()}
    assert got[0] is None and got[8] is None and got[4] == "unparsable" and got[3] == "invalid"
    assert {got[k] for k in (10, 11, 12, 13, 14, 15, 17)} == {"unparsable"} and got[16] is None


def test_features_with_a_null_are_no_numbers(spark):
    from churnscope.functions.messages import with_fields
    rows = [(k, json.dumps({"features": v}).encode()) for k, v in enumerate([[1, None], [1, 2.5], [], None, ["1"]])]
    got = {r["k"]: r["features"] for r in with_fields(spark.createDataFrame(rows, "k int, value binary"), ["k"]).collect()}
    assert got == {0: None, 1: [1.0, 2.5], 2: [], 3: None, 4: None}


def test_nothing_rejected_late_or_valid_gives_no_rows(spark, sf0001, tmp_path):
    from churnscope.functions.messages import with_reason
    from churnscope.streaming import message_streams, scoring
    topic = spark.read.parquet(f"{sf0001}/usage_messages.parquet")
    for name, reason in (("clean", "reason IS NULL"), ("bad", "reason IS NOT NULL")):
        rows = with_reason(topic).where(reason).drop("reason").withColumn("kafka_timestamp", F.lit("2026-03-02 10:00:00").cast("timestamp"))
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name}/usage_messages.parquet")
    assert P.quarantine_bad_messages(spark, f"{tmp_path}/clean").count() == 0
    late = message_streams.stream_late_messages(spark, f"{tmp_path}/clean")
    assert late.count() == 0 and late.columns == ["kafka_partition", "kafka_offset", "kafka_timestamp", "lateness_us"]
    model = trained_churn_model(spark, sf0001)
    scored = scoring.score_stream(spark, f"{tmp_path}/bad/usage_messages.parquet", model.path, *(f"{tmp_path}/{x}" for x in ("store", "quarantine", "checkpoint")))
    assert scored.count() == 0 and scored.columns[-2:] == ["prediction", "probability"]


def test_fields_at_fault_match_plain_python(spark, sf001):
    from churnscope.streaming.message_streams import stream_quarantine_reasons_detail
    expected = {}
    good = {n: ("NY" if n in S.TEXT_ATTRIBUTES else 1 if n in S.LONG_ATTRIBUTES else 1.5) for n in S.ATTRIBUTES}
    messages = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["value"] for r in _topic(sf001)}
    for value in messages.values():
        if brute_reason(value) == "invalid":
            payload = _load(value)
            for name in [*S.ATTRIBUTES, "label_index", "customer_id"]:
                # Alone in an otherwise good message, the field decides whether it is valid.
                if brute_reason(json.dumps({**good, name: payload.get(name)}).encode()):
                    expected[name] = expected.get(name, 0) + 1
    assert expected and {r["field"]: r["rejected"] for r in stream_quarantine_reasons_detail(spark, sf001).collect()} == expected
