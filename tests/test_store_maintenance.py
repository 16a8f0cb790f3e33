import os

import pytest

from churnscope.operators import store_ops
from churnscope.plans import store_maintenance as SM
from churnscope.sources.store import read_store
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(SM.dedupe_retried_batches(spark, data_dir), data_dir, SM.DEDUPE_RETRIED_BATCHES_SQL)


def test_dedupe_is_idempotent(spark, sf001):
    once = store_ops.dedupe_retried_batches(read_store(spark, sf001))
    twice = store_ops.dedupe_retried_batches(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(SM.latest_prediction_per_customer(spark, data_dir), data_dir,
                SM.LATEST_PREDICTION_PER_CUSTOMER_SQL)
