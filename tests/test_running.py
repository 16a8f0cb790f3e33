"""Running totals, gapless numbers and equal-count buckets against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from churnscope.operators.buckets import document_store_buckets, equal_count_buckets
from churnscope.operators.running import RANGE, numbered, with_previous, with_running_totals


@pytest.fixture(autouse=True)
def several_ranges(spark):
    """Keeps Spark from putting small tables like these into a single range."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_running_totals(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "a", "a", "b", None]), k if k else None, rng.randint(0, 9)) for k in rng.sample(range(900), 600)]
    df = spark.createDataFrame(rows, "g string, o long, x int")
    found = with_running_totals(df, ["g"], ["o"], {"total": F.col("x")}).collect()
    expected = {(g, o): sum(x for g2, o2, x in rows if g2 == g and (o2 or 0) <= (o or 0)) for g, o, _ in rows}
    assert {(r.g, r.o): r.total for r in found} == expected
    assert len({r[RANGE] for r in found if r.g == "a"}) > 1   # the large group is spread over several ranges
    assert with_running_totals(df.limit(0), [], ["o"], {"total": F.col("x")}).count() == 0


def test_numbers_have_no_gaps_and_repeat(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), F.md5(F.col("id").cast("string")).alias("text"))
    first = {(r.g, r.text): r.n for r in numbered(df, ["g"], ["text"], "n").collect()}
    assert {g: sorted(n for (own, _), n in first.items() if own == g) for g in range(3)} == {g: list(range(1000)) for g in range(3)}
    again = numbered(df.repartition(13), ["g"], ["text"], "n").collect()
    assert {(r.g, r.text): r.n for r in again} == first


def test_previous_rows(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "a", "a", "b", None]), k if k else None, rng.choice([None, 1, 2])) for k in rng.sample(range(900), 600)]
    found = with_previous(spark.createDataFrame(rows, "g string, o long, x int"), ["g"], ["o"], ["o", "x"]).collect()
    expected, last = {}, {}
    for g, o, x in sorted(rows, key=lambda row: row[1] or 0):
        expected[g, o] = last.get(g)
        last[g] = (o, x)
    assert {(r.g, r.o): r.previous and tuple(r.previous) for r in found} == expected


def greedy(values, n, with_null):
    """Buckets of (value, leaves) pairs by walking over the distinct values."""
    order = lambda v: (v is not None, v or 0)
    counts = {}
    for v, leaves in values:
        if v is not None or with_null:
            rows, leavers = counts.get(v, (0, 0))
            counts[v] = rows + 1, leavers + leaves
    total = sum(rows for rows, _ in counts.values())
    target, buckets = max(1, int(total / n + 0.5)), []
    for v in sorted(counts, key=order):
        if not buckets or (buckets[-1][1] >= target and len(buckets) < n):
            buckets.append([[], 0, 0])
        buckets[-1][0].append(v)
        buckets[-1][1] += counts[v][0]
        buckets[-1][2] += counts[v][1]
    return buckets


def test_equal_count_buckets(spark):
    rng = random.Random(8)
    for size, spread in ((0, 1), (1, 1), (7, 50), (500, 3), (500, 12), (2000, 100000)):
        values = [(rng.choice([None, *range(spread)]) if spread < 20 else rng.randrange(spread), rng.random() < 0.3) for _ in range(size)]
        df = spark.createDataFrame(values, "v long, leaves boolean")
        found = [tuple(r)[:3] for r in equal_count_buckets(df, F.col("v"), F.col("leaves")).collect()]
        expected = [(f"{v[0]}-{v[-1]}", rows, leavers) for v, rows, leavers in greedy(values, 10, False)]
        missing = [leaves for v, leaves in values if v is None]
        assert sorted(found, key=str) == sorted(expected + [(None, len(missing), sum(missing))] * bool(missing), key=str)

        found = [tuple(r)[:5] for r in document_store_buckets(df, F.col("v"), F.col("leaves")).collect()]
        buckets, expected = greedy(values, 10, True), []
        for k, (v, rows, leavers) in enumerate(buckets):
            own = [x for x in v if x is not None]
            end = buckets[k + 1][0][0] if k + 1 < len(buckets) else v[-1]
            expected.append((v[0], end, f"{own[0]}-{own[-1]}" if own else None, rows, leavers))
        assert sorted(found, key=str) == sorted(expected, key=str)
