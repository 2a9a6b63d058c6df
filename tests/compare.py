"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from freightline.sources.schemas import SOURCE_TABLES


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, spark_cols, duck_rows, duck_cols, digits: int = 6, rel: float = 1e-9) -> list[str]:
    """Differences between two results as sorted multisets (empty when equal)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    unmatched_b = list(only_b)
    for row in only_a:
        match = next((r for r in unmatched_b if _close(row, r, rel)), None)
        if match is None:
            problems.append(f"only in spark: {row}")
        else:
            unmatched_b.remove(match)
    for row in unmatched_b:
        problems.append(f"only in duckdb: {row}")
    return problems[:20]
