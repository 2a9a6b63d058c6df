"""Dimension history: surrogate keys, versioned merges and keyed appends.

Parquet has no ``UPDATE`` or ``MERGE``, so a load computes the next full state
of the dimension as a DataFrame (untouched history, untouched current rows,
expired rows and inserted rows) and the caller writes it as a new snapshot.
Existing surrogate keys are carried through unchanged; new rows are numbered
after the largest existing key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.functions.dates import ts_lit
from freightline.operators.joins import lookup_join
from freightline.operators.ranking import global_rank


def max_key(table: DataFrame | None, key_col: str) -> int:
    """Largest surrogate key in ``table`` (0 when empty or absent); one value to the driver."""
    if table is None:
        return 0
    value = table.agg(F.max(key_col)).first()[0]
    return int(value or 0)


def assign_keys(rows: DataFrame, business_key: str, key_col: str, after: int = 0) -> DataFrame:
    """Give each row a surrogate key ``after + 1, after + 2, ...`` in business-key order.

    The rank is computed per range partition (no single-task window), so new
    keys follow the sort order of the business keys they are given to.
    """
    ranked = global_rank(rows, [F.col(business_key).asc_nulls_first()], "_rank")
    return ranked.select((F.col("_rank") + F.lit(after)).cast("long").alias(key_col), *rows.columns)


def changed_condition(compare_columns: Sequence[str]):
    """True when any compared attribute differs between ``new`` and ``old`` (null equals null)."""
    diffs = [~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in compare_columns]
    return reduce(lambda a, b: a | b, diffs) if diffs else F.lit(False)


def merge_versions(
    current: DataFrame | None,
    batch: DataFrame,
    business_key: str,
    key_col: str,
    compare_columns: Sequence[str],
    as_of: dt.datetime,
) -> DataFrame:
    """Next state of a versioned dimension after applying ``batch`` at ``as_of``.

    ``batch`` holds one current-stamped row per business key. A key absent from
    the current rows is inserted; a key whose compared attributes differ has its
    current row expired (``ExpiryDate = as_of``, ``IsCurrent = false``) and the new
    version inserted; an unchanged key is left alone; current keys missing from
    the batch stay current. Applying the same batch twice changes nothing.
    """
    columns = [key_col, *batch.columns]
    if current is None:
        return assign_keys(batch, business_key, key_col).select(columns)

    old_current = current.where(F.col("IsCurrent"))
    history = current.where(~F.col("IsCurrent"))
    joined = batch.alias("new").join(
        old_current.alias("old"), F.col(f"new.{business_key}") == F.col(f"old.{business_key}"), "left"
    )
    is_new = F.col(f"old.{key_col}").isNull()
    is_changed = ~is_new & changed_condition(compare_columns)
    to_insert = joined.where(is_new | is_changed).select("new.*")
    changed_keys = joined.where(is_changed).select(F.col(f"old.{key_col}").alias("_expire_key"))

    flagged = old_current.join(changed_keys, old_current[key_col] == changed_keys["_expire_key"], "left")
    expire = F.col("_expire_key").isNotNull()
    kept_current = flagged.select(
        *[
            F.when(expire, ts_lit(as_of)).otherwise(F.col("ExpiryDate")).alias("ExpiryDate")
            if c == "ExpiryDate"
            else F.when(expire, F.lit(False)).otherwise(F.col("IsCurrent")).alias("IsCurrent")
            if c == "IsCurrent"
            else F.col(c)
            for c in columns
        ]
    )
    inserted = assign_keys(to_insert, business_key, key_col, after=max_key(current, key_col)).select(columns)
    return history.select(columns).unionByName(kept_current).unionByName(inserted)


def append_new_keys(current: DataFrame | None, batch: DataFrame, business_key: str, key_col: str) -> DataFrame:
    """Next state of an append-only dimension: only business keys not loaded yet are added."""
    columns = [key_col, *batch.columns]
    if current is None:
        return assign_keys(batch, business_key, key_col).select(columns)
    fresh = batch.join(current.select(business_key), business_key, "left_anti")
    inserted = assign_keys(fresh, business_key, key_col, after=max_key(current, key_col)).select(columns)
    return current.select(columns).unionByName(inserted)


def replace_all(batch: DataFrame, business_key: str, key_col: str) -> DataFrame:
    """Full refresh: the table becomes exactly ``batch`` with keys 1..n."""
    return assign_keys(batch, business_key, key_col).select(key_col, *batch.columns)


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, effective: str, take: Sequence[str]) -> DataFrame:
    """Each row with the columns ``take`` of the version of its ``key`` that was in force at time ``at``.

    That is the version with the latest ``effective`` time not after ``at``, or the first one if all are later. Keys without
    versions get nulls. The few versions of a key travel as one array, so rows are joined by key alone.
    """
    one = F.struct(F.col(effective).alias("since"), *take)
    listed = versions.groupBy(F.col(key).alias("_version_of")).agg(F.array_sort(F.collect_list(one)).alias("_versions"))
    joined = lookup_join(rows, listed, [key], ["_version_of"], "left")
    past = F.filter("_versions", lambda v: v["since"] <= F.col(at))
    version = F.coalesce(F.try_element_at(past, F.lit(-1)), F.try_element_at("_versions", F.lit(1)))
    return joined.withColumn("_version", version).select(*rows.columns, *[F.col(f"_version.{c}").alias(c) for c in take])
