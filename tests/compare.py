"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["account_csv_lines", "subscriber_accounts", "usage_messages", "scored_history"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        # Spark hands back naive UTC datetimes (session time zone UTC), DuckDB aware ones.
        return round((v if v.tzinfo else v.replace(tzinfo=datetime.timezone.utc)).timestamp(), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    b_got, b_exp = bag(got), bag(expected)
    if b_got != b_exp:
        missing = list((b_exp - b_got).items())[:5]
        extra = list((b_got - b_exp).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}; missing {missing}; extra {extra}")
