"""Column names that do not clash with those of a caller's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_prefix(*frames: DataFrame, start: str = "_w") -> str:
    """A prefix that no column of ``frames`` begins with (names compare without case, as in Spark SQL)."""
    names = [c.lower() for df in frames for c in df.columns]
    prefix = start
    while any(c.startswith(prefix) for c in names):
        prefix += "_"
    return prefix
