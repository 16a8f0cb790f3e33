"""A customer holding a third of all rows: per-customer jobs stay exact."""

import datetime
import random

from churnscope.operators import reports, store_ops


def _skewed_store(spark, n=30_000, hot=987654321):
    # Rows made up for the test: one customer holds a third of them.
    rng = random.Random(5)
    base = datetime.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        cid = hot if i % 3 == 0 else 10_000 + rng.randrange(2_000)
        leave = 1.0 if rng.random() < 0.15 else 0.0
        rows.append((f"{i:024x}", i // 500, base + datetime.timedelta(seconds=rng.randrange(5_000_000)),
                     "rf-2026-02", cid, rng.choice(["NY", "CA", " ny"]), leave, [1.0 - leave, leave]))
    schema = "doc_id string, batch_id long, stored_at timestamp, model_version string, customer_id long, " \
             "state string, prediction double, probability array<double>"
    return spark.createDataFrame(rows, schema).repartition(8), rows


def test_latest_state_with_a_hot_customer(spark):
    df, rows = _skewed_store(spark)
    got = {r["customer_id"]: (r["doc_id"], r["scorings"])
           for r in store_ops.latest_report(store_ops.latest_state(df)).collect()}
    expected = {}
    for doc, _, ts, _, cid, _, _, _ in rows:
        best, count = expected.get(cid, ((None, None), 0))
        expected[cid] = (max(best, (ts, doc)) if best[0] else (ts, doc), count + 1)
    assert got == {cid: (v[0][1], v[1]) for cid, v in expected.items()}
    assert got[987654321][1] == 10_000


def test_rates_with_a_hot_customer(spark):
    df, rows = _skewed_store(spark)
    got = {r["state"]: r["churn_rate"] for r in reports.churn_rate_by(df, "state").collect()}
    for state in ["NY", "CA", " ny"]:
        sel = [r for r in rows if r[5] == state]
        leavers = sum(1 for r in sel if r[6] == 1.0)
        assert got[state] == ((20000 * leavers + len(sel)) // (2 * len(sel))) / 100.0
