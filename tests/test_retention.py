"""Survival, calibration and explanations against plain versions and the laws they follow."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope import schema as S
from churnscope.operators import modeling
from churnscope.operators.calibration import calibration
from churnscope.operators.explanations import REASONS, explained_leavers
from churnscope.operators.survival import survival
from churnscope.plans import models as M
from churnscope.plans import retention as R
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(R.subscriber_survival(spark, data_dir), data_dir, R.SUBSCRIBER_SURVIVAL_SQL)


def test_survival_of_a_group_over_many_ranges_never_rises(spark):
    rng = np.random.default_rng(2)
    rows = [("a" if k % 10 else "b", int(age), bool(left)) for k, (age, left) in enumerate(zip(rng.integers(0, 900, 5000), rng.random(5000) < 0.3))]
    rows += [(None, 3, True), ("a", None, True), ("c", 5, True)]
    found = survival(spark.createDataFrame(rows, "plan string, age long, left boolean"), "plan", "age", F.col("left")).collect()
    for plan in "abc":
        own = [row for row in rows if row[0] == plan and row[1] is not None]
        share, curve = 1.0, sorted((r for r in found if r.plan == plan), key=lambda r: r.age)
        assert [r.age for r in curve] == sorted({age for _, age, _ in own})
        for row in curve:
            risk, leavers = sum(age >= row.age for _, age, _ in own), sum(left for _, age, left in own if age == row.age)
            share *= 1 - leavers / risk
            assert (row.at_risk, row.leavers) == (risk, leavers) and row.survival == pytest.approx(share, abs=1e-12)
        assert all(a.survival >= b.survival for a, b in zip(curve, curve[1:]))
    assert {r.plan for r in found} == {"a", "b", "c"}


def best_rising_fit(points):
    """Each distinct probability's value in the least-squares fit that never falls: the greatest, over starts, of the least mean onwards."""
    ps = sorted({p for p, _ in points})
    hits, rows = (np.array([sum(f(hit) for q, hit in points if q == p) for p in ps]) for f in (int, lambda _: 1))
    mean = lambda a, b: hits[a:b + 1].sum() / rows[a:b + 1].sum()
    return {p: max(min(mean(a, b) for b in range(i, len(ps))) for a in range(i + 1)) for i, p in enumerate(ps)}


def test_calibration_is_the_best_rising_fit(spark):
    rng = np.random.default_rng(3)
    rows = [(group, round(float(p), 2), bool(rng.random() < p)) for group, n in (("a", 400), ("b", 60), ("c", 1)) for p in rng.random(n)]
    rows += [("down", 0.1, True), ("down", 0.5, False), ("down", 0.5, True), ("level", 0.2, False), ("level", 0.4, False)]
    table = spark.createDataFrame(rows, "version string, p double, hit boolean")
    found = calibration(table, "version", F.col("p"), F.col("hit")).collect()
    for group in {row[0] for row in rows}:
        points = [(p, hit) for own, p, hit in rows if own == group]
        stretches = sorted((r for r in found if r.version == group), key=lambda r: r.low)
        rates = [r.hits / r.rows for r in stretches]
        assert all(a < b for a, b in zip(rates, rates[1:])) and sum(r.rows for r in stretches) == len(points)
        for p, value in best_rising_fit(points).items():
            assert [r.hits / r.rows for r in stretches if r.low <= p <= r.high] == [pytest.approx(value)]
    twice = calibration(table.union(table), "version", F.col("p"), F.col("hit")).collect()
    assert {(r.version, r.low, r.high, r.rows, r.hits) for r in twice} == {(r.version, r.low, r.high, 2 * r.rows, 2 * r.hits) for r in found}
    assert calibration(table.limit(0), "version", F.col("p"), F.col("hit")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibration_covers_every_rated_row(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rated = {r.model_version: (r.leavers + r.stayers, r.leavers) for r in R.read_store(spark, data_dir)
             .where("label_index in (0, 1) and not isnan(coalesce(get(probability, 1), double('nan')))")
             .groupBy("model_version").agg(F.count_if(F.expr("label_index = 1")).alias("leavers"), F.count_if(F.expr("label_index = 0")).alias("stayers")).collect()}
    found = R.calibrate_leave_probability(spark, data_dir).groupBy("model_version").agg(F.sum("rows"), F.sum("leavers")).collect()
    assert {version: (rows, leavers) for version, rows, leavers in found} == rated


def test_explanations_repeat_the_model_with_one_attribute_changed(spark, sf001):
    found = R.explain_leaving_predictions(spark, sf001).collect()
    customers = {r.customer_id for r in found}
    assert customers and len(found) == len(REASONS) * len(customers) and all(r.leave_probability > 0.5 for r in found)
    latest = R.latest_state(R.read_store(spark, sf001)).select("customer_id", F.col("latest.doc_id").alias("doc_id"))
    rescored = {r.customer_id: r for r in M.rescore_prediction_store(spark, sf001).join(latest, "doc_id").collect()}
    assert customers == {c for c, r in rescored.items() if r.new_prediction == 1.0}
    assert all(r.leave_probability == pytest.approx(rescored[r.customer_id].new_probability[1], abs=1e-12) for r in found)

    model = modeling.load_model(M.trained_churn_model(spark, sf001).path)
    one = R.read_store(spark, sf001).join(latest, "doc_id", "left_semi").where(F.col("customer_id") == min(customers)).drop("prediction", "probability")
    usual = {r.reason: r.stayer_mean for r in found}
    calls = one.withColumn("customer_service_calls", F.lit(usual["customer_service_calls"]))
    without = modeling.score(model, calls, []).first().probability[1]
    effect = next(r for r in found if r.customer_id == min(customers) and r.reason == "customer_service_calls")
    assert effect.effect == pytest.approx(effect.leave_probability - without, abs=1e-12)

    unknown = explained_leavers(one, model, dict.fromkeys(S.FEATURES)).collect()
    assert len(unknown) == len(REASONS) and all(r.effect is None and r.stayer_mean is None for r in unknown)
