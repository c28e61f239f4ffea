"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import math
from collections import Counter

import duckdb

SNAPSHOT_TABLES = ["athletes", "coaches", "entries_gender", "medals", "teams", "bronze_files"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SNAPSHOT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same_bag(spark_df, folder, sql):
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    eb, gb = bag(expected), bag(got)
    missing = eb - gb
    extra = gb - eb
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
