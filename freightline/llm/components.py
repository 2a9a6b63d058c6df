"""Connected components of a graph given as links, as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.session import cut_lineage


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``root``.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. All links end up pointing at the smallest node of their
    component after a few passes, whatever the shape. No node's neighbours are ever collected; the
    smallest node itself and nodes without links are not returned. Null nodes are ignored.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v")
    links, before = cut_lineage(links.distinct()), None
    while (state := _state(links)) != before:
        before = state
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u").where("v != low").select("v", "low")
        links = cut_lineage(smaller.union(low).toDF("u", "v").distinct())
    return links.toDF("node", "root")


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
