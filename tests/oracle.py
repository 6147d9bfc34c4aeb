"""Comparison of a Spark result with a DuckDB statement over the same tables."""

import math
import os

import duckdb

TABLES = ["transactions", "upload_lines", "score_requests", "labelled_customers"]


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else f"{v:.6g}"
    return v


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-9):
    def key(r):
        return tuple((x is None, str(_norm(x))) for x in r)

    a = sorted((tuple(r[c] for c in columns) for r in spark_rows), key=key)
    b = sorted(duck_rows, key=key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"{ra} != {rb}"


def compare(df, folder, sql, rel=1e-9):
    cols, rows = duck(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows(df.collect(), rows, df.columns, rel)
