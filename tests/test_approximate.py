import math
import os

import pytest
from pyspark.sql import functions as F

from churnscope.functions.rates import percent
from churnscope.operators import approx
from churnscope.plans import approximate as AP
from tests.compare import assert_same, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_small_distinct_counts_are_exact(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(AP.approx_distinct_customers(spark, data_dir), data_dir, AP.APPROX_DISTINCT_CUSTOMERS_SQL)
    assert_same(AP.approx_distinct_customers_by_state(spark, data_dir), data_dir,
                AP.APPROX_DISTINCT_CUSTOMERS_BY_STATE_SQL)


def test_large_distinct_count_within_five_percent(spark):
    df = spark.range(200_000).select((F.col("id") * 31 + 7).alias("customer_id"))
    est = approx.distinct_count(df, "customer_id").first()["distinct_customers"]
    assert abs(est - 200_000) / 200_000 < 0.05


def test_quantiles_within_rank_bound(spark, sf001):
    got = AP.approx_leave_probability_quantiles(spark, sf001).collect()
    _, rows = duck_rows(sf001, "SELECT probability[2] FROM scored_history WHERE probability IS NOT NULL")
    values = sorted(r[0] for r in rows if r[0] is not None)
    n = len(values)
    assert [r["q"] for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    prev = -1.0
    for r in got:
        target = math.ceil(r["q"] * n)
        lo = values.index(r["value"]) + 1
        hi = n - values[::-1].index(r["value"])
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert r["value"] >= prev
        prev = r["value"]


def test_approx_buckets_cover_all_rows(spark, sf001):
    out = AP.approx_account_length_buckets(spark, sf001).collect()
    _, n = duck_rows(sf001, "SELECT count(*) FROM scored_history WHERE account_length IS NOT NULL")
    assert sum(r["rows"] for r in out) == n[0][0]
    assert len(out) <= 10


def test_top_senders_are_exact_counts(spark, sf001):
    out = AP.approx_top_message_senders(spark, sf001).collect()
    assert len(out) == 10
    assert out[0]["customer_id"] == 987654321
    counts = [r["messages"] for r in out]
    assert counts == sorted(counts, reverse=True)


def test_sampled_rate_equals_full_rate_when_all_rows_sampled(spark, sf001):
    out = AP.approx_unsubscribing_rate_sampled(spark, sf001).first()
    _, rows = duck_rows(sf001, "SELECT count(*), count(*) FILTER (WHERE prediction = 1.0) FROM scored_history")
    total, leavers = rows[0]
    assert out["sampled_rows"] == total
    assert out["rate"] == ((20000 * leavers + total) // (2 * total)) / 100.0


def test_sampled_rate_takes_at_least_the_minimum(spark):
    df = spark.range(50_000).select((F.col("id") % 7 == 0).cast("double").alias("prediction"))
    out = approx.sampled_rate(df, F.col("prediction") == 1.0, share=0.01, minimum=10_000).first()
    assert 10_000 <= out["sampled_rows"] < 12_500
    assert abs(out["rate"] - 100.0 / 7) < 1.0


def test_samples_of_a_large_table_hold_the_minimum(spark):
    df = spark.range(1_000_500).select((F.col("id") % 7 == 0).cast("double").alias("prediction"))
    for seed in range(10):
        assert approx.sampled_rate(df, F.col("prediction") == 1.0, seed=seed).first()["sampled_rows"] >= 10_000


def test_distinct_counts_read_the_table_once(spark, sf001):
    plan = AP.approx_distinct_customers_by_state(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_percentages_of_huge_counts_are_exact(spark):
    row = spark.range(1).select(percent(F.lit(1_442_157_429_731), F.lit(8_095_685_854_485)).alias("p")).first()
    assert row["p"] == 17.81
