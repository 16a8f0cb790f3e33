import os

import pytest

from churnscope.plans import exports as X
from churnscope.sources import csv_export
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    typed = csv_export.ingest_lines(X.read_lines(spark, data_dir))
    assert_same(typed, data_dir, X.INGEST_ACCOUNT_EXPORTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = X.account_export_reconciliation(spark, data_dir)
    assert_same(out, data_dir, X.ACCOUNT_EXPORT_RECONCILIATION_SQL)
    for r in out.collect():
        assert r["distinct_rows"] <= r["complete_rows"] <= r["data_rows"]
        assert r["data_rows"] == r["lines"] - r["header_lines"] - r["empty_lines"]


def test_ingest_handles_dirty_lines(spark):
    header = ("State,Account length,Area code,International plan,Voice mail plan,Number vmail messages,"
              "Total day minutes,Total day calls,Total day charge,Total eve minutes,Total eve calls,"
              "Total eve charge,Total night minutes,Total night calls,Total night charge,Total intl minutes,"
              "Total intl calls,Total intl charge,Customer service calls,Churn")
    good = "NY,10,415,No,Yes,3,1.5,2,0.5,1,1,1,1,1,1,1,1,1,1,False"
    # Export lines made up for the test, each with one of the known defects.
    lines = [
        ("f_train.csv", 1, "\ufeff" + header),
        ("f_train.csv", 2, good + "\r"),
        ("f_train.csv", 3, '"AK",128.0,n/a, yes,No,1,NaN,2,x,1,1,1,1,1,1,1,1,1,1'),
        ("f_train.csv", 4, ""),
        ("f_train.csv", 5, header),
        ("f_train.csv", 6, good + ",extra,fields"),
    ]
    df = spark.createDataFrame([(i, f, n, t) for i, (f, n, t) in enumerate(lines)],
                               "line_id long, file_name string, line_no long, line string")
    rows = {r["line_no"]: r for r in csv_export.ingest_lines(df).collect()}
    assert sorted(rows) == [2, 3, 6]
    assert rows[2]["churn"] == "False" and rows[2]["total_day_minutes"] == 1.5
    odd_row = rows[3]
    assert odd_row["state"] == "AK" and odd_row["account_length"] is None
    assert odd_row["area_code"] is None and odd_row["international_plan"] == " yes"
    assert odd_row["total_day_minutes"] != odd_row["total_day_minutes"]  # NaN
    assert odd_row["total_day_charge"] is None and odd_row["churn"] is None
    assert rows[6]["churn"] == "False"


def test_read_subscribers_binds_csv_by_position(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    path.write_text("State,Account length,Area code,International plan,Voice mail plan,Number vmail messages,"
                    "Total day minutes,Total day calls,Total day charge,Total eve minutes,Total eve calls,"
                    "Total eve charge,Total night minutes,Total night calls,Total night charge,Total intl minutes,"
                    "Total intl calls,Total intl charge,Customer service calls,Churn\n"
                    "NY,10,415,No,Yes,3,1.5,2,0.5,1,1,1,1,1,1,1,1,1,1,False\n"
                    "NY,1.0,415,No,Yes,3,1.5,2,0.5,1,1,1,1,1,1,1,1,1,1,True\n")
    df = csv_export.read_subscribers(spark, str(path))
    assert df.columns[1] == "account_length" and df.columns[-1] == "churn"
    got = {(r["account_length"], r["churn"]) for r in df.collect()}
    assert got == {(10, "False"), (None, "True")}


def test_export_training_and_scoring(spark, sf001):
    metrics = X.train_from_account_export(spark, sf001).first()
    assert 0.0 <= metrics["accuracy"] <= 1.0 and metrics["train_rows"] > metrics["test_rows"] > 0
    scored = X.score_account_export(spark, sf001)
    for r in scored.limit(200).collect():
        stay, leave = r["probability"]
        assert abs(stay + leave - 1.0) < 1e-9
        assert r["prediction"] == (1.0 if leave > stay else 0.0)
