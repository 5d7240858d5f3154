"""Compare a Spark result with oracle SQL run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["ledger_lines", "ledger_archives", "operator_registry", "listing_pages", "expense_staging"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")) if v.as_tuple().exponent >= -2 else v, "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def sql_rows(folder: str, sql: str, columns):
    con = duck(folder)
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False):
    columns = df.columns
    got = rows_of(df, columns)
    want = sql_rows(folder, sql, columns)
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
