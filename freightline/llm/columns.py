"""Helpers for columns: names that do not clash, and values that are computed only once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightline.functions.names import unused_prefix

__all__ = ["computed_once", "unused_prefix"]


def computed_once(value: Column) -> Column:
    """The same value as a generated column.

    Spark repeats the expression of an ordinary column wherever later steps use it, in filters too. That is
    harmful for long expressions and Python functions.
    """
    return F.explode(F.array(value))
