"""One-row-per-key selection, duplicate reports, surrogate keys and global ranks.

None of these puts a whole table into one task: windows are partitioned by the
business key, and global ranks are numbered inside sorted ranges of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.names import unused_prefix
from freightline.session import cut_lineage


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under a total ``order`` (Spark plans a WindowGroupLimit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def split_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """Return (winners, losers): the first row per key and every other row."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    return ranked.where("_rn = 1").drop("_rn"), ranked.where("_rn > 1").drop("_rn")


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    out_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank rows 1..n by a total ``order``, over the whole table or per group of ``within`` columns.

    Rows are sorted into ranges once and that layout is written to the shared
    checkpoint folder, so counting the rows of each range and numbering them see
    the same ranges. A range, not a group, is what one task holds: a group with a
    third of all rows is spread over many tasks.
    """
    groups, own = [F.col(c) for c in within], unused_prefix(df, start="_rank")
    part, pos, of, shift = (own + name for name in ("part", "pos", "of", "shift"))
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = cut_lineage(
        df.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumns({part: F.spark_partition_id(), pos: local})
    )
    runs = ranged.groupBy(part, *within).agg(F.min(pos).alias(pos), F.count(F.lit(1)).alias(shift))
    earlier = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(shift).over(earlier), F.lit(0)) - F.col(pos) + 1
    runs = runs.select(F.col(part).alias(of), *[F.col(c).alias(f"{own}g{i}") for i, c in enumerate(within)], before.alias(shift))
    same = [F.col(part) == F.col(of)] + [F.col(c).eqNullSafe(F.col(f"{own}g{i}")) for i, c in enumerate(within)]
    numbered = ranged.join(runs, same).withColumn(out_col, F.col(pos) + F.col(shift))
    return numbered.select(*dict.fromkeys([*df.columns, out_col]))


def rank_quartile(rank: Column, n: Column) -> Column:
    """Quartile 1..4 of rank ``r`` among ``n``: max(1, floor((4(r-1) + n - 2) / (n - 1))).

    Equal to cutting the ranks 1..n into four equal-width intervals; ``n = 1``
    gives 1. It differs from ``ntile(4)`` when n mod 4 is 2 or 3.
    """
    q = F.floor((F.lit(4) * (rank - 1) + n - 2) / (n - 1))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.least(F.lit(4), q))).cast("int")
