"""Distances between distributions against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from churnscope.functions.labels import customer_part
from churnscope.operators import messages as MO
from churnscope.operators.drift import drift_by_attribute
from churnscope.plans.accounts import cleaned_accounts
from churnscope.plans.messages import input_drift_by_attribute, read_topic


def number_drift(a, b):
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


def text_drift(a, b):
    return sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2


def test_small_tables(spark):
    rng = random.Random(9)
    rows = lambda n, most: [(rng.randint(0, most), rng.gauss(most, 3), rng.choice(["Yes", "yes", "No"])) for _ in range(n)]
    left, right = rows(300, 9), rows(170, 12)
    frame = lambda rows: spark.createDataFrame(rows, "whole long, real double, plan string")
    drift = lambda a, b: {r.attribute: r.drift for r in drift_by_attribute(a, b, ["whole", "real"], ["plan"]).collect()}
    columns = [list(zip(*left)), list(zip(*right))]
    expected = {"whole": number_drift(columns[0][0], columns[1][0]), "real": number_drift(columns[0][1], columns[1][1]), "plan": text_drift(columns[0][2], columns[1][2])}
    found = drift(frame(left), frame(right))
    assert found == pytest.approx(expected)
    assert drift(frame(right), frame(left)) == pytest.approx(found)
    assert drift(frame(left), frame(left + left)) == pytest.approx(dict.fromkeys(found, 0.0), abs=1e-12)
    assert drift(frame(left), frame([])) == drift(frame([]), frame([])) == dict.fromkeys(found)


def test_messages_against_accounts(spark, sf0001):
    accounts = cleaned_accounts(spark, sf0001).where(customer_part("customer_id") == F.lit("train")).collect()
    messages = MO.valid_decoded(read_topic(spark, sf0001)).collect()
    for r in input_drift_by_attribute(spark, sf0001).collect():
        values = [[row[r.attribute] for row in rows] for rows in (accounts, messages)]
        expected = (text_drift if isinstance(values[0][0], str) else number_drift)(*values)
        assert (r.accounts, r.messages, r.drift) == (len(accounts), len(messages), pytest.approx(expected))
