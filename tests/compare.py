"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[tuple], list[str]]:
    rel = con.sql(sql)
    rows = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=_key)
    return rows, list(rel.columns)


def assert_same(df, con, sql: str) -> None:
    expected, columns = duck_rows(con, sql)
    assert df.columns == columns
    got = spark_rows(df)
    if got != expected:
        only_got = sorted(set(got) - set(expected), key=_key)[:5]
        only_exp = sorted(set(expected) - set(got), key=_key)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"only in result {only_got}; only expected {only_exp}")
