"""Scoring texts with a probabilistic suffix tree, and with word frequencies as a baseline.

A text is read as tokens: its lower-cased (A-Z) words and one end mark. Each is predicted from the longest kept run of
words before it (see ``word_contexts``). Without such a context its chance is its share of the training tokens,
mixed with the chance that its letters give it; the letters weigh as much as the tokens seen only once.

Letters are predicted byte by byte. Here a context is the last bytes before a position, back to the space before
the word, DEPTH at most. A longer context is kept only if what follows it clearly differs from what follows its
shorter form: twice the log-likelihood ratio of the two has to reach MIN_GAIN. Frequencies of a kept context are
smoothed with those of its shorter form, and the longest kept context that fits is used.

The score of a text is a sum over its tokens and longer grams. The most frequent ones, HOT and HOT_GRAMS at most, go to
every task; the rest meet their documents in a join, by 64-bit hashes. A task that spells tokens holds one part of
the byte tree: contexts are dealt to parts by their last byte, so that one part scores a whole position, and the
scores of all parts are added.

A null text has no words, and a document without an id belongs to the training texts. Repeated documents
count as often as they occur, and each gets its own row. Without training texts all bytes are equally likely.
An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.llm.word_contexts import END, LONGEST, GramFilter, gram_blocks, learn_contexts, stored, tokens

DEPTH = 5
MIN_GAIN = 30.0
#: How many observations the shorter form of a context is worth.
SMOOTHING = 4.0
#: Tokens, and longer grams, that every scoring task holds.
HOT = 100_000
HOT_GRAMS = 1_000_000
#: Frequencies in one part of the tree, about; each takes 24 bytes.
PART = 4_000_000
#: Distinct tokens that a task counts before it passes them on.
HELD = 400_000


def score_texts(documents: DataFrame, held_out: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Documents for which ``held_out`` is true are scored but not learned from.
    """
    rows = documents.select(F.col(id).alias("id"), held_out.alias("held_out"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    counted = stored(_count_tokens(rows))
    stats = counted.where("n_train > 0").agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n_train") == 1))
    total, distinct, once = stats.first()

    new = (once + 1) / (total + 1)  # the chance that a token was never seen
    seen = F.log10((1 - new) * F.col("n_train") / float(max(total, 1)))
    spelled = _score_tokens(counted, _tree(counted)).withColumn("score", _log_sum(F.col("score") + math.log10(new), seen))
    spelled = stored(spelled.withColumn("gram", F.xxhash64("token")))
    known = spelled.where("n_train > 0").select("gram", F.col("n_train").alias("n"), F.pow(F.lit(10.0), "score").alias("p"))
    contexts, grams = learn_contexts(rows.where("not held_out").select("text"), known)
    scored = spelled.join(contexts.select("gram", "value"), "gram", "left")
    scored = stored(scored.withColumn("score", F.col("score") + F.coalesce("value", F.lit(0.0))).drop("value"))

    summed = stored(_sum_hot(rows, scored, grams).withColumn("row", F.monotonically_increasing_id()))
    values = scored.select("gram", (F.col("n_train") > 0).cast("long").alias("known"), F.log10(F.col("n_train") + 1).alias("base"), "score")
    values = values.union(grams.select("gram", F.lit(0).cast("long"), F.lit(0.0), "value"))
    rare = (
        summed.select("row", F.explode("rare").alias("gram"))
        .join(values, "gram")
        .groupBy("row")
        .agg(F.sum("known").alias("known2"), F.sum("base").alias("base2"), F.sum("score").alias("score2"))
    )
    both = lambda name: F.col(name) + F.coalesce(name + "2", F.lit(0))
    return summed.join(rare, "row", "left").select(
        F.col("id").alias(id),
        "held_out",
        "n_tokens",
        both("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        both("score").alias("score"),
    )


def _log_sum(a: Column, b: Column) -> Column:
    """log10 of the sum of two chances given as log10; a null ``b`` stands for no chance."""
    top = F.greatest(a, b)
    return F.when(b.isNull(), a).otherwise(top + F.log10(1 + F.pow(F.lit(10.0), F.least(a, b) - top)))


def _count_tokens(rows: DataFrame) -> DataFrame:
    """How often each token occurs in training texts (``n_train``) and in all (``n``)."""

    def batch(train: Counter, other: Counter) -> pa.RecordBatch:
        names = list(train.keys() | other.keys())
        counts = [[c[x] for x in names] for c in (train, other)]
        return pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), *[pa.array(c, pa.int64()) for c in counts]], ["token", "n_train", "n_other"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train, other = Counter(), Counter()
        for rows in batches:
            for held_out, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                for block in tokens(text.as_py()):
                    (other if held_out else train).update(block)
                if len(train) + len(other) > HELD:
                    yield batch(train, other)
                    train, other = Counter(), Counter()
        yield batch(train, other)

    counts = rows.select("held_out", "text").mapInArrow(count, "token binary, n_train bigint, n_other bigint")
    return counts.groupBy("token").agg(F.sum("n_train").alias("n_train"), F.sum(F.col("n_train") + F.col("n_other")).alias("n"))


def _frequent(rows: DataFrame, count: str, most: int, name: str = "token") -> pa.Table:
    """The most frequent tokens or grams, ``most`` at most, largest count first.

    Counts are put into levels, each an eighth of a doubling wide, and whole levels are taken while they fit. So
    no task has to sort all candidates.
    """
    level = F.floor(8 * F.log2(count))
    sizes = sorted(rows.groupBy(level).agg(F.count(F.lit(1))).collect(), reverse=True)  # some hundred rows
    taken = np.searchsorted(np.cumsum([n for _, n in sizes]), most, side="right")
    lowest = sizes[taken - 1][0] if taken else None
    return rows.where(level >= F.lit(lowest)).toArrow().sort_by([(count, "descending"), (name, "ascending")])


def byte_runs(names: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each token with the DEPTH bytes before it, as one number, and the token it belongs to.

    A word begins after a space and ends with one; the end mark is a byte of its own.
    """
    closed = [name if name == END else name + b" " for name in names]
    edge = b"\0" * (DEPTH - 1) + b" "
    data = np.frombuffer(edge + edge.join(closed), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, closed), np.int64, len(closed))
    owner = np.repeat(np.arange(len(closed)), lengths)
    at = np.arange(len(owner)) + (owner + 1) * DEPTH
    code = np.zeros(len(owner), np.int64)
    for back in range(DEPTH, -1, -1):
        code = code << 8 | data[at - back]
    return code, owner


def _low_bytes(column: str, size: Column) -> Column:
    """The last ``size`` bytes of a number."""
    return F.col(column).bitwiseAND(F.element_at(F.array(*[F.lit((1 << 8 * k) - 1) for k in range(DEPTH + 2)]), size + 1))


def _tree(counted: DataFrame) -> DataFrame:
    """Frequencies of the next byte in every kept context: ``size`` of the context, ``run`` (context and next byte), ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            code, owner = byte_runs(batch.column(0).to_pylist())
            weight = batch.column(1).to_numpy()[owner]
            runs, place = np.unique(np.concatenate([runs, code]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, weight]), len(runs)).astype(np.int64)
            if len(runs) > 4 * HELD:
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(counts)], ["run", "n"])
                runs, counts = runs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(counts)], ["run", "n"])

    # unseen words are like rare ones, so each distinct token counts once
    longest = counted.where("n_train > 0").select("token", F.lit(1).cast("long").alias("n")).mapInArrow(count, "run bigint, n bigint")
    longest = stored(longest.groupBy("run").agg(F.sum("n").alias("n")))
    sizes = longest.select(F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("size"), "run", "n")
    runs = sizes.groupBy("size", _low_bytes("run", F.col("size") + 1).alias("run")).agg(F.sum("n").alias("n"))
    contexts = runs.groupBy("size", F.shiftright("run", 8).alias("context")).agg(F.sum("n").alias("total"))
    runs = stored(runs.withColumn("context", F.shiftright("run", 8)).join(contexts, ["size", "context"]))

    shorter = runs.select((F.col("size") + 1).alias("size"), F.col("run").alias("short"), (F.col("n") / F.col("total")).alias("p"))
    ratio = F.col("n") * F.log(F.col("n") / F.col("total") / F.col("p"))
    kept = (
        runs.withColumn("short", _low_bytes("run", F.col("size")))
        .join(shorter, ["size", "short"])
        .groupBy("size", "context")
        .agg((2 * F.sum(ratio)).alias("gain"))
        .where(F.col("gain") >= MIN_GAIN)
    )
    # with a context, all its shorter forms are kept
    kept = kept.select(F.explode(F.sequence(F.lit(0), "size")).alias("size"), "context")
    kept = kept.select("size", _low_bytes("context", F.col("size")).alias("context")).union(runs.where("size = 0").select("size", "context")).distinct()
    return stored(runs.join(kept, ["size", "context"]).select("size", "run", "n"))


class SuffixTree:
    """A part of the tree, as sorted arrays for each context size."""

    def __init__(self, size: np.ndarray, run: np.ndarray, n: np.ndarray):
        self.runs, self.logs, self.contexts, self.rests = [], [], [], []
        below = np.empty(0)
        for k in range(DEPTH + 1):
            order = np.flatnonzero(size == k)
            order = order[np.argsort(run[order])]
            runs, counts = run[order], n[order]
            contexts, place = np.unique(runs >> 8, return_inverse=True)
            total = np.bincount(place, counts, len(contexts))
            shorter = below[np.searchsorted(self.runs[-1], runs & (1 << 8 * k) - 1)] if k else 1 / 256
            below = (counts + SMOOTHING * shorter) / (total[place] + SMOOTHING)
            self.runs.append(runs)
            self.logs.append(np.log10(below))
            self.contexts.append(contexts)
            self.rests.append(np.log10(SMOOTHING / (total + SMOOTHING)))

    def score(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each run after the bytes before it."""
        score, open_ = np.zeros(len(runs)), np.arange(len(runs))
        for k in range(DEPTH, -1, -1):
            at, found = _find(self.runs[k], runs[open_] & (1 << 8 * k + 8) - 1)
            score[open_[found]] += self.logs[k][at[found]]
            open_ = open_[~found]
            at, found = _find(self.contexts[k], runs[open_] >> 8 & (1 << 8 * k) - 1)
            score[open_[found]] += self.rests[k][at[found]]
        score[open_] -= np.log10(256)
        return score


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), max(0, len(table) - 1))
    return at, table[at] == values if len(table) else np.zeros(len(values), bool)


def _score_tokens(counted: DataFrame, tree: DataFrame) -> DataFrame:
    """Every token with ``n_train``, ``n`` and its log10 probability ``score``."""
    parts = -(-tree.count() // PART) or 1
    last = F.pmod(F.shiftright("run", 8).bitwiseAND(F.lit(255)), F.lit(parts))
    scored = []
    for part in range(parts):
        own = tree.where((last == part) | (F.col("size") == 0)).toArrow()
        scored.append(_score_part(counted, SuffixTree(*(own.column(c).to_numpy() for c in ("size", "run", "n"))), part, parts))
    if parts == 1:
        return scored[0]
    all_parts = scored[0]
    for more in scored[1:]:
        all_parts = all_parts.union(more)
    return all_parts.groupBy("token", "n_train", "n").agg(F.sum("score").alias("score"))


def _score_part(counted: DataFrame, tree: SuffixTree, part: int, parts: int) -> DataFrame:
    shared = counted.sparkSession.sparkContext.broadcast(tree)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, owner = byte_runs(batch.column(0).to_pylist())
            own = (runs >> 8 & 255) % parts == part
            distinct, place = np.unique(runs[own], return_inverse=True)
            sums = np.bincount(owner[own], shared.value.score(distinct)[place], batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.float64())], ["token", "n_train", "n", "score"])

    return counted.mapInArrow(score, "token binary, n_train bigint, n bigint, score double")


def _sum_hot(rows: DataFrame, scored: DataFrame, grams: DataFrame) -> DataFrame:
    """Sums over the frequent tokens and grams of each document, and the hashes of its others."""
    hot = _frequent(scored, "n", HOT)
    place = {token: i for i, token in enumerate(hot.column("token").to_pylist())}
    n_train = hot.column("n_train").to_numpy()
    values = np.stack([n_train > 0, np.log10(n_train + 1), hot.column("score").to_numpy()])
    hot = _frequent(grams, "n", HOT_GRAMS, "gram").sort_by("gram")
    known = hot.column("gram").to_numpy(), hot.column("value").to_numpy().astype(np.float32)
    shared = rows.sparkSession.sparkContext.broadcast((place, values, *known, GramFilter(grams)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, values, known, worth, listed = shared.value
        for batch in batches:
            sizes, sums, rest = [], [], []
            for text in batch.column(2):
                size, total, rare = 0, np.zeros(3), [np.empty(0, np.int64)]
                for block, (words, *longer) in gram_blocks(text.as_py(), LONGEST + 1):
                    at = np.fromiter(map(place.get, block, repeat(-1)), np.int64, len(block))
                    size += len(block)
                    total += values[:, at[at >= 0]].sum(axis=1)
                    rare.append(words[at < 0].view(np.int64))
                    for found in longer:
                        found = found[listed.maybe(found)].view(np.int64)
                        at, hit = _find(known, found)
                        total[2] += worth[at[hit]].sum(dtype=np.float64)
                        rare.append(found[~hit])
                sizes.append(size)
                sums.append(total)
                rest.append(np.concatenate(rare))
            found, base, score = np.stack(sums).T if sums else np.empty((3, 0))
            columns = [pa.array(sizes, pa.int64()), pa.array(found.astype(np.int64)), pa.array(base), pa.array(score), pa.array(rest, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["id", "held_out", "n_tokens", "known", "base", "score", "rare"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(add, f"id {id_type}, held_out boolean, n_tokens bigint, known bigint, base double, score double, rare array<bigint>")
