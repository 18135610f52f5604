"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math
import os
from collections import Counter

import duckdb

TABLES = ("mix_tests", "mix_csv_lines", "news_articles", "request_log", "reply_log",
          "model_registry")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, ordered=False):
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    if ordered:
        assert got == want
    else:
        diff_got = Counter(got) - Counter(want)
        diff_want = Counter(want) - Counter(got)
        assert not diff_got and not diff_want, (
            f"{len(got)} vs {len(want)} rows; only in spark: {list(diff_got.items())[:5]}; "
            f"only in sql: {list(diff_want.items())[:5]}")
