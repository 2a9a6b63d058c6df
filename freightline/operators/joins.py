"""Lookup joins of a large fact-side table against a keyed lookup table.

A lookup table (a dimension, a name-to-key map) is broadcast only when its row
count is known to be under ``BROADCAST_ROW_LIMIT``. Above it, the join is
salted: the lookup rows are replicated ``salt_buckets`` times and each fact row
picks one copy from a hash of its own columns, so a hot key (one client name on
a tenth of all lines) is spread over ``salt_buckets`` tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.functions.names import unused_prefix
from freightline.session import cut_lineage

# A lookup side of up to this many rows is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000
DEFAULT_SALT_BUCKETS = 32


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None (reads at most limit + 1 rows)."""
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    big_keys: Sequence[str],
    small_keys: Sequence[str],
    how: str = "inner",
    small_rows: int | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to the lookup ``small`` on equal keys (``inner`` or ``left``).

    ``small_rows`` is the lookup's row count when the caller already knows it
    (for instance from the table's commit record); otherwise it is measured.
    The lookup's key columns are dropped from the result.
    """
    if small_rows is None:
        small_rows = bounded_rows(small)
    cond = [big[b] == small[s] for b, s in zip(big_keys, small_keys)]
    if small_rows is not None and small_rows <= BROADCAST_ROW_LIMIT:
        joined = big.join(F.broadcast(small), cond, how)
        return joined.drop(*[small[s] for s in small_keys])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)).cast("int")
    big_s = big.withColumn("_salt", salt)
    small_s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond_s = [big_s[b] == small_s[s] for b, s in zip(big_keys, small_keys)] + [big_s["_salt"] == small_s["_salt"]]
    joined = big_s.join(small_s, cond_s, how)
    return joined.drop(*[small_s[s] for s in small_keys], small_s["_salt"], big_s["_salt"])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked to be sent to every task if it has at most ``BROADCAST_ROW_LIMIT`` rows; it should be materialised."""
    return df if bounded_rows(df) is None else F.broadcast(df)


def least_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], largest: bool = False, repeated: DataFrame | None = None
) -> DataFrame:
    """Keep, per key, the row that is least (or greatest) under ``order``.

    Most keys have one row, which is kept as it is: only keys are counted and shuffled, not whole rows. Keys with
    several rows are reduced by ``min``/``max`` of a struct whose leading fields are the order columns, so Spark
    aggregates map-side first: a key holding a third of all rows is reduced inside each input task before the shuffle.
    ``order`` columns must already encode null placement (see ``nulls_last_asc``). ``df`` is read more than once.
    ``repeated`` holds the keys with several rows if the caller has them already (materialised, see ``repeated_keys``).
    """
    others = [c for c in df.columns if c not in keys]
    own = unused_prefix(df, start="_k")
    if repeated is None:
        repeated = cut_lineage(repeated_keys(df, keys))
    repeated = broadcast_if_small(repeated.select(*[F.col(k).alias(f"{own}{i}") for i, k in enumerate(keys)]))
    same = [F.col(k).eqNullSafe(F.col(f"{own}{i}")) for i, k in enumerate(keys)]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    agg = F.max(packed) if largest else F.min(packed)
    best = df.join(repeated, same, "left_semi").groupBy(*keys).agg(agg.alias("_w"))
    single = df.join(repeated, same, "left_anti").select(*keys, *others)
    return single.unionByName(best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others]))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that more than one row has."""
    n = unused_prefix(df, start="_n")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n)).where(F.col(n) > 1).select(*keys)


def nulls_last_asc(c: str) -> list[Column]:
    """Order fields for an ascending, nulls-last ``min``: (is null, value)."""
    return [F.col(c).isNull(), F.col(c)]


def nulls_last_desc(c: str) -> list[Column]:
    """Order fields for a descending, nulls-last ``max``: (is not null, value)."""
    return [F.col(c).isNotNull(), F.col(c)]
