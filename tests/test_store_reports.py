import os
import pytest

from churnscope.plans import store_reports as R
from tests.compare import assert_same

CASES = [
    (R.leaving_customers, R.LEAVING_CUSTOMERS_SQL),
    (R.staying_customers, R.STAYING_CUSTOMERS_SQL),
    (R.churn_probabilities, R.CHURN_PROBABILITIES_SQL),
    (R.leaving_scores, R.LEAVING_SCORES_SQL),
    (R.staying_scores, R.STAYING_SCORES_SQL),
    (R.prediction_counts, R.PREDICTION_COUNTS_SQL),
    (R.total_clients, R.TOTAL_CLIENTS_SQL),
    (R.staying_count, R.STAYING_COUNT_SQL),
    (R.distinct_states, R.DISTINCT_STATES_SQL),
    (R.unsubscribing_rate, R.UNSUBSCRIBING_RATE_SQL),
    (R.subscribing_rate, R.SUBSCRIBING_RATE_SQL),
    (R.rates, R.RATES_SQL),
    (R.dashboard_summary, R.DASHBOARD_SUMMARY_SQL),
    (R.leaving_by_state, R.LEAVING_BY_STATE_SQL),
    (R.staying_by_state, R.STAYING_BY_STATE_SQL),
    (R.churn_rate_by_service_calls, R.CHURN_RATE_BY_SERVICE_CALLS_SQL),
    (R.churn_rate_by_international_plan, R.CHURN_RATE_BY_INTERNATIONAL_PLAN_SQL),
    (R.churn_rate_by_state, R.CHURN_RATE_BY_STATE_SQL),
    (R.state_overview, R.STATE_OVERVIEW_SQL),
    (R.churn_rate_by_area_code, R.CHURN_RATE_BY_AREA_CODE_SQL),
    (R.churn_rate_by_voice_mail_plan, R.CHURN_RATE_BY_VOICE_MAIL_PLAN_SQL),
    (R.leaving_customers_with_scores, R.LEAVING_CUSTOMERS_WITH_SCORES_SQL),
    (R.stored_accuracy_by_model_version, R.STORED_ACCURACY_BY_MODEL_VERSION_SQL),
    (R.prediction_confusion_by_model_version, R.PREDICTION_CONFUSION_BY_MODEL_VERSION_SQL),
    (R.churn_rate_by_account_length, R.CHURN_RATE_BY_ACCOUNT_LENGTH_SQL),
    (R.churn_rate_by_account_length_text, R.CHURN_RATE_BY_ACCOUNT_LENGTH_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, folder, request):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def _document_store_brute(values, leavers, n):
    """Row-by-row auto-bucketing: sorted rows (missing keys first), round(N/n) rows per
    bucket, then every row equal to the bucket's last key; the last bucket takes the rest."""
    rows = sorted(zip(values, leavers), key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0))
    size = max(1, int(len(rows) / n + 0.5))
    buckets, i = [], 0
    while i < len(rows) and len(buckets) < n:
        if len(buckets) == n - 1:
            j = len(rows)
        else:
            j = min(i + size, len(rows))
            while j < len(rows) and rows[j][0] == rows[j - 1][0]:
                j += 1
        buckets.append(rows[i:j])
        i = j
    out = []
    for k, b in enumerate(buckets):
        present = [v for v, _ in b if v is not None]
        upper = buckets[k + 1][0][0] if k + 1 < len(buckets) else b[-1][0]
        label = f"{min(present)}-{max(present)}" if present else None
        out.append((b[0][0], upper, label, len(b), sum(1 for _, l in b if l)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_store_buckets_match_row_walk(spark, folder):
    import pyarrow.parquet as pq
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = pq.read_table(os.path.join(data_dir, "scored_history.parquet"), columns=["account_length", "prediction"])
    values = t.column("account_length").to_pylist()
    leavers = [p == 1.0 for p in t.column("prediction").to_pylist()]
    expected = sorted(_document_store_brute(values, leavers, 10), key=str)
    got = sorted(((r["bucket_min"], r["bucket_max"], r["range"], r["rows"], r["leavers"])
                  for r in R.store_native_account_length_buckets(spark, data_dir).collect()), key=str)
    assert got == expected


def test_document_store_buckets_small_case(spark):
    from pyspark.sql import functions as F
    from churnscope.operators.buckets import document_store_buckets
    rows = [(1, 0.0), (2, 1.0), (2, 0.0), (2, 0.0), (9, 1.0), (10, 0.0), (11, 0.0), (100, 1.0), (101, 1.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "account_length long, prediction double")
    got = [(r["bucket_min"], r["bucket_max"], r["range"], r["rows"])
           for r in document_store_buckets(df, F.col("account_length"), F.col("prediction") == 1.0, 3).collect()]
    assert sorted(got, key=str) == sorted([(None, 9, "1-2", 5), (9, 100, "9-11", 3), (100, 101, "100-101", 2)], key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_quality_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(R.ranking_quality_by_model_version(spark, data_dir), data_dir, R.RANKING_QUALITY_BY_MODEL_VERSION_SQL)
