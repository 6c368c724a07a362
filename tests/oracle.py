"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}")
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat(timespec="milliseconds")
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(df, folder: str, sql: str, digits: int = 9, drop: tuple[str, ...] = ()) -> int:
    """Assert the DataFrame and the SQL return the same multiset of rows (columns by name)."""
    columns, expected = duck_rows(folder, sql)
    df = df.drop(*drop)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns if c not in drop], (
        df.columns,
        columns,
    )
    keep = [i for i, c in enumerate(columns) if c not in drop]
    want = sorted((tuple(_norm(r[i], digits) for i in keep) for r in expected), key=_key)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"rows differ: spark={len(got)} sql={len(want)}\nmissing from spark: {missing}\nextra in spark: {extra}"
        )
    return len(got)
