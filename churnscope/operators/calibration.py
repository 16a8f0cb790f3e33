"""How often a stated probability comes true: the best fit that never falls as the probability grows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from churnscope.operators.running import RANGE, in_ranges

RANGES_AT_ONCE = 64


def _pooled(stretches: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbours until the rate of hits rises from each stretch to the next."""
    kept = []
    for low, high, rows, hits in stretches.sort_values("low")[["low", "high", "rows", "hits"]].itertuples(index=False):
        # Rates are compared as products of whole numbers, so equal ones always merge.
        while kept and kept[-1][3] * rows >= hits * kept[-1][2]:
            before = kept.pop()
            low, rows, hits = before[0], before[2] + rows, before[3] + hits
        kept.append((low, high, int(rows), int(hits)))
    return pd.DataFrame(kept, columns=["low", "high", "rows", "hits"])


def calibration(df: DataFrame, by: str, probability: Column, hit: Column) -> DataFrame:
    """The stretches of ``probability`` on which the least-squares fit to ``hit`` that never falls is constant.

    Returns by, low and high (the least and greatest probability of a stretch),
    rows and hits; hits / rows is the fit's value. Every row counts; filter out
    those without a probability or an outcome first.

    Rows are counted by probability, dealt into ranges of neighbours and merged
    within each range. What is merged there stays together in the whole fit, so
    only the few remaining stretches go on: those of RANGES_AT_ONCE ranges
    first, then those of a whole group.
    """
    counts = (df.select(by, probability.alias("low"), hit.cast("long").alias("hit")).groupBy(by, "low")
              .agg(F.count("*").alias("rows"), F.sum("hit").alias("hits")).withColumn("high", F.col("low")))
    merged = in_ranges(counts, [by], ["low"])
    group_type = df.schema[by].dataType.simpleString()
    schema = f"`{by}` {group_type}, {RANGE} int, low double, high double, rows long, hits long"

    def merge(key: tuple, stretches: pd.DataFrame) -> pd.DataFrame:
        out = _pooled(stretches)
        out.insert(0, RANGE, key[1])
        out.insert(0, by, key[0])
        return out

    for number in (F.col(RANGE), F.floor(F.col(RANGE) / RANGES_AT_ONCE), F.lit(0)):
        merged = merged.withColumn(RANGE, number.cast("int")).groupBy(by, RANGE).applyInPandas(merge, schema)
    return merged.drop(RANGE)
