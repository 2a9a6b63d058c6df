"""What follows which words: contexts of one word or more, learned from whole texts and kept as rows.

A gram is a run of tokens, named by a 64-bit hash that grows by a token at a time. Contexts are learned level by
level: first single words, then pairs, up to LONGEST words. A gram is listed if it was seen LISTED times; since its
beginning and its end were then seen as often, each level counts just the grams for which both are listed. A context
stays if what follows it clearly differs from what follows its shorter form: twice the log-likelihood ratio has to
reach MIN_GAIN. What isn't listed after a context makes up its share for everything else, which is dealt out like
the distribution of the shorter form. So each context's chances add up to one.

The chance of a token after the longest kept context is that without a context times one factor for each level. A
factor belongs either to the context alone or to context and token together, so the logarithm for a text is a
plain sum over its grams, and a table (gram, value) is the whole model. It grows with the training texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from freightline.llm.words import word_blocks
from freightline.session import checkpoint_dir

#: Words in the longest contexts.
LONGEST = 2
MIN_GAIN = 30.0
#: How often a gram has to be seen to get a chance of its own.
LISTED = 4
#: How many observations the shorter form of a context is worth, besides those not listed.
SMOOTHING = 2.0
#: Grams that a task counts before it passes them on.
HELD = 1 << 21
#: A gram filter holds two to this power bits: 8 MB.
FILTER_BITS = 26
#: Bits that a hash turns by for each further token.
TURN = 21

END = b"\n"


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the session's shared folder: columns of Parquet take less than half the room of a checkpoint."""
    path = f"{checkpoint_dir(rows.sparkSession)}/scoring-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def tokens(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased (A-Z) words of a text in blocks, then an end mark."""
    yield from word_blocks(text.lower())
    yield [END]


def gram_blocks(text: bytes, longest: int) -> Iterator[tuple[list[bytes], list[np.ndarray]]]:
    """Tokens in blocks, with the grams of one token, of two, and so on that end in each block.

    A gram that would begin before the text is missing, so lists of longer grams may be shorter; all end at the last token.
    """
    last = [np.empty(0, np.uint64)] * longest
    for block in tokens(text):
        words = np.fromiter((xxh64_intdigest(w, 42) for w in block), np.uint64, len(block))
        grams = [words]
        for k in range(longest - 1):
            before = np.concatenate([last[k], grams[k]])[:-1]
            grams.append(longer(before, words[len(words) - len(before) :]))
        last = [new[-1:] if len(new) else old for new, old in zip(grams, last)]
        yield block, grams


def longer(gram: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The gram with one more token."""
    return (gram << np.uint64(TURN) | gram >> np.uint64(64 - TURN)) ^ word


def _longer(gram: str, word: str) -> Column:
    return F.shiftleft(gram, TURN).bitwiseOR(F.shiftrightunsigned(gram, 64 - TURN)).bitwiseXOR(F.col(word))


class GramFilter:
    """Tells which grams are surely not in a table. However large that is, the filter has a fixed size."""

    def __init__(self, grams: DataFrame):
        slot = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 as int))")
        found = grams.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()  # 2**20 rows at most
        table = np.zeros(1 << FILTER_BITS - 6, np.int64)
        table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
        self.table = table.view(np.uint64)

    def maybe(self, grams: np.ndarray) -> np.ndarray:
        slot = grams >> np.uint64(64 - FILTER_BITS)
        return (self.table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_grams(texts: DataFrame, size: int, known: GramFilter) -> DataFrame:
    """The listed grams of ``size`` tokens: ``context`` (all but the last), ``word`` (the last), ``n``."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def ends(text: bytes) -> Iterator[np.ndarray]:
        """Context and last word of each gram."""
        last = np.empty(0, np.uint64)
        for _, grams in gram_blocks(text, size - 1):
            inner, words = grams[-1], grams[0]
            context = np.concatenate([last, inner])[:-1]
            pairs = np.stack([context, words[len(words) - len(context) :]])
            last = inner[-1:] if len(inner) else last
            yield pairs[:, shared.value.maybe(context) & shared.value.maybe(inner[len(inner) - len(context) :])]

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.concatenate([np.empty((2, 0), np.uint64), *held], axis=1)
        pairs = pairs[:, np.lexsort(pairs[::-1])]  # rows of one context lie together, which halves the shuffled bytes
        first = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))[: pairs.shape[1]])
        columns = [*pairs[:, first].view(np.int64), np.diff(first, append=pairs.shape[1])]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                for pairs in ends(text.as_py()):
                    held.append(pairs)
                    size += pairs.shape[1]
                    if size > HELD:
                        yield summed(held)
                        held, size = [], 0
        yield summed(held)

    found = texts.mapInArrow(count, "context bigint, word bigint, n bigint")
    return found.groupBy("context", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= LISTED)


def learn_contexts(texts: DataFrame, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The model of the ``text`` column: values of single words as contexts, and of longer grams.

    ``words`` holds each training token as ``gram``, with its count ``n`` and its chance ``p`` without a context. Both
    results have one row per gram: ``gram``, ``value`` (log10) and, to tell the frequent ones, ``n``.
    """
    shorter, levels = words.where(F.col("n") >= LISTED).withColumn("short", F.lit(0).cast("long")), []
    for size in range(2, LONGEST + 2):
        levels.append(_with_chances(_count_grams(texts, size, GramFilter(shorter)), shorter, size))
        shorter = levels[-1].select("gram", "n", "p", "short")
    factors = [level.where("rest is not null").groupBy(F.col("context").alias("gram")).agg(F.first("rest").alias("value"), F.first("total").alias("n")) for level in levels]
    values = [level.where("rest is not null").select("gram", (F.log10(F.col("p") / F.col("p_short")) - F.col("rest")).alias("value"), "n") for level in levels]
    grams = values[0]
    for more in values[1:] + factors[1:]:
        grams = grams.union(more)
    return factors[0], stored(grams.groupBy("gram").agg(F.sum("value").alias("value"), F.max("n").alias("n")))


def _with_chances(grams: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """The chance ``p`` of each gram's last token after the others, and ``rest``, the factor of its context if that is kept."""
    contexts = shorter.select(F.col("gram").alias("context"), F.col("n").alias("total"), F.col("short").alias("inner"))
    ends = shorter.select(F.col("gram").alias("short"), F.col("p").alias("p_short"))
    found = grams.join(contexts, "context").withColumn("short", F.col("word") if size == 2 else _longer("inner", "word")).join(ends, "short")
    found = stored(found.select("context", _longer("context", "word").alias("gram"), "short", "n", "total", "p_short"))

    rest = F.col("total") - F.col("listed")
    other = rest * F.log(rest / F.col("total") / F.greatest(1 - F.col("expected"), F.lit(1e-12)))
    kept = (
        found.groupBy("context", "total")
        .agg(F.sum("n").alias("listed"), F.sum("p_short").alias("expected"), F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("p_short"))).alias("ratio"))
        .where(2 * (F.col("ratio") + F.coalesce(other, F.lit(0.0))) >= MIN_GAIN)
        .select("context", F.log10((rest + SMOOTHING) / (F.col("total") + SMOOTHING)).alias("rest"))
    )
    own = F.col("n") / (F.col("total") + SMOOTHING) + F.pow(F.lit(10.0), "rest") * F.col("p_short")
    return stored(found.join(kept, "context", "left").withColumn("p", F.coalesce(own, "p_short")))
