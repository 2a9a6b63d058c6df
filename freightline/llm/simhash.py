"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits: a bit is set if it is set in more than half of the hashes of the text's word
shingles. Documents are linked if their fingerprints differ in few bits, and grouped by following links.

All pairs of distinct fingerprints are covered exactly. They are dealt into tiles by their number of set
bits; two tiles are compared only if those numbers are within the distance, since each differing bit
changes the number by one. A tile comparison returns a spanning set of its links, not all of them, so a
group of a thousand near copies costs a thousand rows, not a million.

Texts are lower-cased (A-Z) and split at blanks. A text with fewer words than a shingle is one shingle;
null and blank texts have fingerprint zero. Copies share a fingerprint and therefore a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from freightline.llm.columns import unused_prefix
from freightline.llm.components import component_roots
from freightline.llm.words import word_blocks
from freightline.session import cut_lineage

SHINGLE_WORDS = 4
DISTANCE = 4
#: Fingerprints in a tile, on average at most.
TILE = 32_768
#: Pairs that numpy compares at once.
BLOCK_PAIRS = 1 << 17
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit number."""
    ones, total, rest = np.zeros(64, np.int64), 0, []
    for words in word_blocks((text or b"").lower()):
        rest += words
        if len(rest) >= shingle_words:
            hashes = _shingle_hashes(rest, shingle_words)
            ones += _bit_counts(hashes)
            total += len(hashes)
            rest = rest[len(hashes) :]
    if not total and rest:
        ones, total = _bit_counts(_shingle_hashes(rest, len(rest))), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """One row per document: its id, ``text_key`` (MD5), ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the document's group; null ids are passed over, and a group
    without any other has a null one.
    """
    marked = cut_lineage(_fingerprints(documents, id, text, shingle_words))
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = component_roots(_links(firsts.select("fingerprint"), distance), "a", "b")
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(F.col("id").alias(id), "text_key", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, groups: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of every group, with all its columns.

    Rows that repeat both the id and the text of the document to keep are dropped too.
    """
    p = unused_prefix(documents)
    groups = cut_lineage(groups)  # apart from the count below, Spark can split the copies of one text over tasks
    rows = groups.groupBy(F.col(id).alias(p + "id"), F.col("text_key").alias(p + "key"), "fingerprint", "component_id").count()
    order = F.struct(F.col(p + "id").isNull(), p + "id", p + "key")
    # without any id there is no component_id: such a group is told apart by its text alone
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    kept = rows.groupBy(*group).agg(F.min_by(F.struct(p + "id", p + "key", "count"), order).alias("k")).select("k.*")
    kept = cut_lineage(kept)
    keyed = documents.withColumn(p, F.md5(_utf8(text)))
    same = keyed[id].eqNullSafe(kept[p + "id"]) & (keyed[p] == kept[p + "key"])
    once = keyed.join(kept.where("count = 1"), same, "left_semi")
    repeated = keyed.join(kept.where("count > 1"), same, "left_semi").dropDuplicates([id, p])
    return once.unionByName(repeated).drop(p)


def _utf8(text: str) -> F.Column:
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")


def _fingerprints(documents: DataFrame, id: str, text: str, shingle_words: int) -> DataFrame:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marks, pa.int64())], ["id", "text_key", "fingerprint"])

    rows = documents.select(F.col(id).alias("id"), F.md5(_utf8(text)).alias("text_key"), _utf8(text).alias("text"))
    return rows.mapInArrow(mark, StructType([*rows.schema.fields[:2], StructField("fingerprint", LongType())]))


def _shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    spans = zip((ends - lengths).tolist(), ends[size - 1 :].tolist())
    return np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, lowest bit first."""
    return np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits of each other: columns ``a`` and ``b``."""
    prints = prints.withColumn("ones", F.bit_count("fingerprint"))
    sizes = prints.groupBy("ones").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("parts"))  # 65 rows at most
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = prints.join(F.broadcast(sizes), "ones").groupBy("ones", part.alias("part")).agg(F.collect_list("fingerprint").alias("tile"))
    tiles = cut_lineage(tiles)
    partners = (
        tiles.withColumn("ones2", F.explode(F.sequence("ones", F.col("ones") + distance)))
        .join(F.broadcast(sizes.withColumnRenamed("ones", "ones2")), "ones2")
        .withColumn("part2", F.explode(F.expr("sequence(0, parts - 1)")))
        .where("ones2 > ones or part2 >= part")
        .select("ones2", "part2", F.col("tile").alias("left"))
    )
    pairs = partners.join(tiles.toDF("ones2", "part2", "right"), ["ones2", "part2"]).select("left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                a, b = tile_links(left.values.to_numpy(), right.values.to_numpy(), distance)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def tile_links(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles that join what any pair within ``distance`` bits joins."""
    nodes, root = np.concatenate([left, right]), np.arange(len(left) + len(right))
    x, y = left.view(np.uint64), right.view(np.uint64)  # numpy counts the bits of a signed number's absolute value
    rows = max(1, BLOCK_PAIRS // len(right))
    for at in range(0, len(left), rows):
        near = np.bitwise_count(x[at : at + rows, None] ^ y[None, :]) <= distance
        if near.any():
            i, j = np.divmod(np.flatnonzero(near), len(right))
            _unite(root, i + at, j + len(left))
    moved = nodes != nodes[root]
    return nodes[moved], nodes[root[moved]]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of the nodes ``a`` and ``b``; ``root`` holds the root of every node before and after."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up
