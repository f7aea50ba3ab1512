"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def data_root() -> str:
    """The folder that holds the landed test tables, one folder per size."""
    return os.environ["TEST_DATA_DIR"]


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table of a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    """A hashable, type-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("n", format(value.normalize(), "f") if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", float(f"{value:.10g}"))
    if isinstance(value, int):
        return ("n", str(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, dict):
        return ("l", tuple(canon(v) for v in value.values()))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(canon(v) for v in value))
    if hasattr(value, "asDict"):
        return ("l", tuple(canon(v) for v in value))
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, columns: list[str] | None = None) -> None:
    got = rows_of_spark(df.select(*columns) if columns else df)
    want = rows_of_duck(con, f"SELECT {', '.join(columns)} FROM ({sql})" if columns else sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
