"""Finding benchmark passages in training documents by winnowing.

A benchmark item counts as leaked where ten of its words in a row occur in a document; a shorter item
counts where all of it occurs. Every ten-word window holds six runs of five words. The run with the
smallest hash is the window's fingerprint, and the same window picks the same run in any text, so a
shared window always shares a fingerprint. Documents are joined to items on fingerprints, and each match
is extended word by word to see whether a whole window is shared.

Before the join, documents drop fingerprints that no item has, with the help of a bit table of fixed size.
It can let some through that the join then drops; it never loses one. So the document side of the join
holds little more than real matches, however large the corpus.

Texts are lower-cased (A-Z); words are runs of ASCII letters, digits and any characters beyond ASCII.
Null and wordless texts match nothing. Repeated items count once per ``item_id``; an item without an id
marks words but is not listed. Repeated documents each get their own, equal row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.llm.columns import unused_prefix
from freightline.session import cut_lineage

#: Words that a shared passage has at least.
WINDOW = 10
#: Words in a fingerprint.
RUN = 5
#: The bit table holds two to this power bits: 2 MB.
TABLE_BITS = 24

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MATCH = "fp bigint, at array<int>, size int, words array<bigint>"


class _WordHashes(dict):
    """Hashes of words, each computed once while it stays in the table."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: bytes | None, known: dict[bytes, int]) -> np.ndarray:
    words = (text or b"").lower().translate(_LETTERS).split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    value = np.full(n, size, np.uint64)
    for k in range(size):
        value = (value ^ words[k : k + n]) * _MIX
        value ^= value >> np.uint64(29)
    return value


def fingerprint_starts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the fingerprints of all ten-word windows start, ascending, and their hashes."""
    hashes = run_hashes(words, RUN)
    width = WINDOW - RUN + 1
    if len(hashes) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    starts = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return starts, hashes[starts]


def leaked_passages(documents: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: id, ``text_key`` (MD5), ``n_words``, ``n_hit`` and the sorted ``items`` found.

    ``n_hit`` counts the words inside a leaked passage.
    """
    known = cut_lineage(_item_matches(items, item_id, item_text))
    short = sorted(r[0] for r in known.where(f"size < {WINDOW}").select("size").distinct().collect())  # 9 at most
    scanned = cut_lineage(_scan(documents, id, text, short, _bit_table(known)))
    found = scanned.select("text_key", F.inline("matches")).distinct().join(known.toDF("fp", "at2", "size", "words2", "item"), ["fp", "size"])
    spans = found.select("text_key", "item", F.explode("at").alias("at"), *_extended(F.col("words"), F.col("words2"), F.col("size")))
    spans = spans.where(F.col("before") + F.col("after") + F.col("core") >= F.col("needed"))
    begin, end = F.col("at") - F.col("before"), F.col("at") + F.col("core") + F.col("after")
    hits = spans.groupBy("text_key").agg(
        _union_length(F.array_sort(F.collect_set(F.struct(begin.alias("a"), end.alias("b"))))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
    )
    # written apart, so that Spark can split the join where one text has very many copies
    return scanned.join(cut_lineage(hits), "text_key", "left").select(
        F.col("id").alias(id),
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_leaks(documents: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no passage was found, with all their columns."""
    key = unused_prefix(documents) + "leaked"
    leaked = found.where("n_hit > 0").select(F.col("text_key").alias(key)).distinct()
    return documents.join(leaked, F.md5(_utf8(text)) == F.col(key), "left_anti")


def _utf8(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")


def _context(words: np.ndarray, start: int, edge: int) -> np.ndarray:
    """The words of all windows around a fingerprint; ``edge`` stands for words beyond the text."""
    padded = np.full(2 * WINDOW - RUN, edge, np.uint64)
    a, b = max(0, start - WINDOW + RUN), min(len(words), start + WINDOW)
    padded[a - start + WINDOW - RUN :][: b - a] = words[a:b]
    return padded.view(np.int64)


def _item_matches(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Fingerprints of all items, or the one hash of a short item."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            rows = []
            for item, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_hashes(value.as_py(), hashes)
                if 0 < len(words) < WINDOW:
                    rows.append((run_hashes(words, len(words)).view(np.int64)[0], [0], len(words), [], item))
                for at, fp in zip(*fingerprint_starts(words)):
                    rows.append((fp.view(np.int64), [at], WINDOW, _context(words, at, 1), item))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)

    names = ["fp", "at", "size", "words", "item"]
    kinds = [pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.int64()), pa.string()]
    source = items.select(F.col(item_id).cast("string"), _utf8(text)).distinct()
    return source.mapInArrow(scan, f"{_MATCH}, item string")


def _bit_table(known: DataFrame) -> np.ndarray:
    """A bit for each value that the upper bits of an item's hash take; at most 2**18 rows reach the driver."""
    slot = F.shiftrightunsigned("fp", 64 - TABLE_BITS)
    bits = known.groupBy(F.shiftright(slot, 6).alias("w")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fp, {64 - TABLE_BITS}) & 63 as int))")))
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for word, value in bits.collect():
        table[word] = value
    return table.view(np.uint64)


def _scan(documents: DataFrame, id: str, text: str, short: list[int], table: np.ndarray) -> DataFrame:
    """Word counts, and the fingerprints and short runs that an item may have too."""
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def maybe(hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - TABLE_BITS)
        return np.flatnonzero(shared.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))

    def matches(words: np.ndarray) -> list[dict]:
        starts, hashes = fingerprint_starts(words)
        found = [
            {"fp": hashes[i].view(np.int64), "at": [starts[i]], "size": WINDOW, "words": _context(words, int(starts[i]), 0)}
            for i in maybe(hashes)
        ]
        for size in short:
            hashes = run_hashes(words, size)
            at = maybe(hashes)
            for fp in np.unique(hashes[at]):
                found.append({"fp": fp.view(np.int64), "at": at[hashes[at] == fp], "size": size, "words": []})
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            counts, found = [], []
            for value in batch.column(2):
                words = word_hashes(value.as_py(), hashes)
                counts.append(len(words))
                found.append(matches(words))
            columns = [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "n_words", "matches"])

    kind = pa.list_(pa.struct([("fp", pa.int64()), ("at", pa.list_(pa.int32())), ("size", pa.int32()), ("words", pa.list_(pa.int64()))]))
    rows = documents.select(F.col(id).alias("id"), F.md5(_utf8(text)).alias("text_key"), _utf8(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {id_type}, text_key string, n_words bigint, matches array<struct<{_MATCH.replace(' ', ':').replace(',:', ',')}>>")


def _extended(doc: Column, item: Column, size: Column) -> list[Column]:
    """How many words agree before and after the matched run, and how long a passage has to be."""
    middle = WINDOW - RUN

    def agreeing(places: Callable[[], range]) -> Column:
        length, still = F.lit(0), F.lit(True)
        for k in places:
            still = still & (F.get(doc, k) == F.get(item, k))
            length = length + F.coalesce(still.cast("int"), F.lit(0))  # no context beside a short item
        return length

    whole = size < WINDOW
    return [
        agreeing(range(middle - 1, -1, -1)).alias("before"),
        agreeing(range(WINDOW, 2 * WINDOW - RUN)).alias("after"),
        F.when(whole, size).otherwise(F.lit(RUN)).alias("core"),
        size.alias("needed"),
    ]


def _union_length(spans: Column) -> Column:
    """Length of the union of spans sorted by their beginning."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["end"], x["b"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["end"], x["a"]))).alias("n"),
        ),
    )["n"]
