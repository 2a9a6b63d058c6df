"""A uniformly random shuffle of a table into shards of equal size.

Sorting a whole table by a random key would do, but then the sort decides how many rows a shard gets.
Here the counts come first: how many rows each input partition sends to each shard is drawn from the law
that a uniform shuffle follows, the multivariate hypergeometric one, given the exact shard sizes. Each
partition then puts its own rows into random order and deals them out by those counts, and each shard
puts what it received into random order. Every placement of rows is equally likely.

The counts are drawn by halving: the shards' sizes are first split between the two halves of all
partitions, then each part between its halves, and so on, so the work is spread over tasks.

Shard sizes differ by one row at most. The same input layout and seed give the same shuffle. Values are
never looked at, so nulls and repeated rows are placed like any other; an empty table stays empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.llm.columns import unused_prefix
from freightline.operators.ranking import global_rank
from freightline.session import cut_lineage

#: Standard deviations around the mean among which a count is drawn; what lies beyond has a chance below 1e-20.
SPREAD = 12


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add the columns ``shard`` (from 0) and ``slot`` (position in the shard, from 0, without gaps).

    Columns of these names are replaced.
    """
    rows = rows.drop(shard, slot)
    p = unused_prefix(rows)
    rows = rows.withColumn(p + "from", F.spark_partition_id()).withColumn(p + "id", F.monotonically_increasing_id())
    rows = cut_lineage(rows)  # from here on each row has a fixed partition and number
    sizes = rows.groupBy(F.col(p + "from").alias("node")).agg(F.count(F.lit(1)).alias("n"))
    counts = transfer_counts(sizes, shards, seed).select(F.col("node").alias(p + "node"), F.col("counts").alias(p + "counts"))
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    mixed = (
        rows.withColumn(p + "r", F.xxhash64(F.lit(seed), F.lit("deal"), p + "id"))
        .sortWithinPartitions(p + "from", p + "r", p + "id")
        .withColumn(p + "at", local)
    )
    before = F.aggregate(
        p + "counts",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).alias("shard")),
        lambda a, c: F.struct(
            (a["end"] + c).alias("end"), (a["shard"] + F.when(F.col(p + "at") >= a["end"] + c, 1).otherwise(0)).alias("shard")
        ),
    )
    dealt = mixed.join(counts, F.col(p + "from") == F.col(p + "node")).withColumn(shard, before["shard"])
    dealt = dealt.drop(p + "node", p + "counts", p + "at", p + "from")
    dealt = dealt.withColumn(p + "r", F.xxhash64(F.lit(seed), F.lit("place"), p + "id"))
    placed = global_rank(dealt, [F.col(p + "r"), F.col(p + "id")], slot, within=[shard])
    return placed.withColumn(slot, F.col(slot) - 1).drop(p + "r", p + "id")


def transfer_counts(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Rows that each partition (``node``, with ``n`` rows) sends to each shard: column ``counts``."""
    last, total = sizes.agg(F.coalesce(F.max("node"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    depth = last.bit_length()
    capacities = [total // shards + (s < total % shards) for s in range(shards)]
    spark = sizes.sparkSession
    nodes = spark.range(1).select(F.lit(0).alias("node"), F.lit(total).cast("long").alias("n"), F.array(*map(F.lit, capacities)).cast("array<bigint>").alias("counts"))
    for level in range(depth - 1, -1, -1):
        left = sizes.where(F.expr(f"(node >> {level}) & 1 = 0")).groupBy(F.shiftright("node", level + 1).alias("node")).agg(F.sum("n").alias("left"))
        split = nodes.join(left, "node", "left").withColumn("left", F.coalesce("left", F.lit(0)))
        taken = split.withColumn("taken", _draw_each("counts", "n", "left", F.xxhash64(F.lit(seed), F.lit(level), "node")))
        rest = F.zip_with("counts", "taken", lambda c, t: c - t)
        halves = F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("n"), F.col("taken").alias("counts")),
            F.struct((F.col("node") * 2 + 1).alias("node"), (F.col("n") - F.col("left")).alias("n"), rest.alias("counts")),
        )
        nodes = cut_lineage(taken.select(F.inline(halves)).where("n > 0"))
    return nodes.select("node", "counts")


def _draw_each(counts: str, total: str, draws: str, seed: Column) -> Column:
    """How many of ``draws`` rows, taken from ``total``, fall on each of the given counts."""

    def take(state: Column, count: Column) -> Column:
        u = (F.xxhash64(seed, F.size(state["taken"])).bitwiseAND(F.lit((1 << 53) - 1)) + 0.5) / float(1 << 53)
        k = hypergeometric(state["total"], count, state["draws"], u)
        return F.struct(
            (state["total"] - count).alias("total"),
            (state["draws"] - k).alias("draws"),
            F.concat(state["taken"], F.array(k)).alias("taken"),
        )

    start = F.struct(F.col(total).alias("total"), F.col(draws).cast("long").alias("draws"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(counts, start, take)["taken"]


def hypergeometric(total: Column, marked: Column, draws: Column, u: Column) -> Column:
    """The number of marked rows among ``draws`` of ``total``, at quantile ``u`` of its distribution."""
    share = draws / F.greatest(total, F.lit(1))
    spread = SPREAD * F.sqrt(marked * share * (1 - share)) + SPREAD
    low = F.greatest(F.lit(0), marked + draws - total, F.floor(marked * share - spread)).cast("long")
    high = F.least(marked, draws, F.ceil(marked * share + spread)).cast("long")
    ways = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    found = F.aggregate(
        F.sequence(low, high),
        F.struct(F.lit(0.0).alias("sum"), low.alias("k")),
        lambda a, k: F.struct(
            (a["sum"] + F.exp(ways(marked, k) + ways(total - marked, draws - k) - ways(total, draws))).alias("sum"),
            F.when(a["sum"] < u, k).otherwise(a["k"]).alias("k"),
        ),
    )
    return found["k"]


def _log_factorial(n: Column) -> Column:
    """Stirling's series for log n!, moved up by eight places so that it is exact for small n too."""
    x, steps = n + 9.0, F.lit(1.0)
    for k in range(1, 9):
        steps = steps * (n + float(k))
    return (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x) - F.log(steps)
