import os

import pytest
from pyspark.sql import functions as F

from churnscope.operators import cleaning, features
from churnscope.plans import accounts as A
from tests.compare import assert_same

CASES = [
    (A.clean_training_accounts, A.CLEAN_TRAINING_ACCOUNTS_SQL),
    (A.account_quality_report, A.ACCOUNT_QUALITY_REPORT_SQL),
    (A.customer_label_conflicts, A.CUSTOMER_LABEL_CONFLICTS_SQL),
    (A.preview_accounts, A.PREVIEW_ACCOUNTS_SQL),
    (A.split_train_test, A.SPLIT_TRAIN_TEST_SQL),
    (A.index_categories, A.INDEX_CATEGORIES_SQL),
    (A.assemble_features, A.ASSEMBLE_FEATURES_SQL),
    (A.scale_features, A.SCALE_FEATURES_SQL),
    (A.build_feature_table, A.BUILD_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_category_index_orders_by_frequency_then_value(spark):
    df = spark.createDataFrame([(v,) for v in "z z b b a c".split()], "state string")
    got = {r["value"]: r["index"] for r in features.category_index(df, ["state"]).collect()}
    assert got == {"b": 0.0, "z": 1.0, "a": 2.0, "c": 3.0}


def test_scaling_divides_by_sample_std_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stds = features.std_vector(df, ["a", "b"])
    got = [r[0] for r in df.select(features.scaled_features(stds, ["a", "b"])).collect()]
    assert sorted(got) == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_cleaning_drops_nulls_nan_and_exact_repeats(spark):
    from churnscope import schema as S
    base = [1, "NY", 10, 415, "No", "No", 0, 1.0, 1, 1.0, 1.0, 1, 1.0, 1.0, 1, 1.0, 1.0, 1, 1.0, 1.0, "False"]
    flipped = base[:-1] + ["True"]
    with_nan = base[:7] + [float("nan")] + base[8:]
    with_null = base[:2] + [None] + base[3:]
    df = spark.createDataFrame([tuple(base), tuple(base), tuple(flipped), tuple(with_nan), tuple(with_null)],
                               S.ACCOUNT_SCHEMA)
    out = cleaning.clean_accounts(df)
    assert out.count() == 2
    assert cleaning.label_conflicts(out).collect()[0]["rows"] == 2


def test_split_ignores_partitioning(spark, sf001):
    df = A.cleaned_accounts(spark, sf001)
    one = features.with_part(df.coalesce(1)).select("customer_id", "part")
    four = features.with_part(df.repartition(4)).select("customer_id", "part")
    assert one.exceptAll(four).count() == 0 and four.exceptAll(one).count() == 0
    assert features.with_part(df).groupBy("customer_id").agg(F.count_distinct("part").alias("n")) \
        .where("n > 1").count() == 0


def test_unseen_category_gets_distinct_count(spark):
    train = spark.createDataFrame([(v,) for v in "z z b b a c".split()], "state string")
    index = features.category_index(train, ["state"])
    scored = spark.createDataFrame([("b",), ("q",), (None,)], "state string")
    got = {r["state"]: r["state_index"] for r in features.apply_category_index(scored, index, "state").collect()}
    assert got == {"b": 0.0, "q": 4.0, None: None}
