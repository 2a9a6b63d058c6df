"""Grouping spelling variants: words that differ by one letter, and the usual form that each belongs to.

A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; capitals A-Z count as small letters. The
vocabulary holds the words of at least ``min_length`` letters that occur at least ``min_count`` times. Two of them
are near if one inserted, deleted or replaced letter makes one from the other.

Near words are found by composing automata: the smallest acceptor of the vocabulary, a transducer that makes
exactly one edit, and the acceptor again. A path through the three spells two near words at once. The work
is divided by the states in which such a path begins. Since the edit leaves either the first or the last half
of the longer word alone, words are dealt by their length and the half that they share, and each task composes
the acceptors of the rest. So a group holds words of one length (and one less) that have half of their
letters in common, and pairs are counted where they are found instead of being passed on.

Null and empty texts have no words. Repeated documents count as often as they occur. Among near words with
equal counts the first in code-point order wins. Without words there are no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.session import cut_lineage

#: Distinct words that a task counts before it passes them on.
HELD = 120_000

#: For texts in Latin-1: small letters stay, capitals A-Z become small, all else becomes a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def spaced_words(text: str) -> bytes:
    """The words of a text in Latin-1, with a space for every other character; places stay the same."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def spelling_variants(documents: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """One row per word of the vocabulary: ``word, form, root, n, n_near, form_n``.

    ``form`` is the near word that occurs most often, if at least twice as often as the word itself. ``root`` is
    reached by going on from form to form.
    """
    vocabulary = cut_lineage(word_counts(documents, text).where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    near = near_words(vocabulary)
    usual = F.col("near_n") >= 2 * F.col("n")
    forms = cut_lineage(
        vocabulary.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("near")).alias("form"),
            F.when(usual, F.col("near_n")).alias("form_n"),
        )
    )
    roots = last_forms(forms.where("form is not null").select("word", "form"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs: ``word, n``."""

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for texts in batches:
            for value in texts.column(0):
                counts.update(spaced_words(value.as_py() or "").split())
                if len(counts) > HELD:
                    yield batch(counts)
                    counts = Counter()
        yield batch(counts)

    texts = documents.select(F.col(text).cast("string").alias("text"))
    counted = texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.select(F.decode("word", "ISO-8859-1").alias("word"), "n")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word with near words: how many (``n_near``), and the most frequent one with its count (``near, near_n``)."""
    shared = []
    for longer in (F.length("word"), F.length("word") + 1):  # the word is the longer one of a pair, or one letter shorter
        half = F.floor(longer / 2).cast("int")
        shared += [F.struct(longer.alias("size"), F.lit(side).alias("side"), part.alias("half")) for side, part in (("front", F.left("word", half)), ("back", F.right("word", half)))]
    dealt = vocabulary.select(F.explode(F.array(*shared)).alias("start"), "word", "n").select("start.*", "word", "n")
    dealt = dealt.repartition("size", "side", "half").sortWithinPartitions("size", "side", "half", "word")
    found = dealt.mapInArrow(_compose_groups, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n"))


def last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word -> form`` to the end: ``word, root``.

    Each step at least doubles the count of the word, so chains are short; each pass halves what is left of them.
    """
    ways = cut_lineage(links.toDF("word", "root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ways = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return ways


class Acceptor:
    """The smallest automaton that accepts the given words, which are distinct and in order.

    ``ways[q]`` leads from state q by a letter to ``(next state, skipped)``: the number of words accepted from q that come
    before those beginning with the letter. Summed along a path, this gives the place of a word in the list.
    """

    def __init__(self, words: list[str]):
        self.ways: list[dict[str, tuple[int, int]]] = []
        self.ends: list[bool] = []
        self.sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        path, last = [[False, {}]], ""
        for word in words:
            shared = 0
            while shared < len(last) and last[shared] == word[shared : shared + 1]:
                shared += 1
            self._close(path, last, shared)
            path += [[False, {}] for _ in range(len(word) - shared)]
            path[-1][0] = True
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list[list], word: str, keep: int) -> None:
        """States of the last word that no later word shares are complete."""
        while len(path) > keep + 1:
            done = self._state(*path.pop())
            path[-1][1][word[len(path) - 1]] = done

    def _state(self, end: bool, ways: dict[str, int]) -> int:
        """States that accept the same endings are one."""
        key = (end, *ways.items())
        if key not in self._known:
            self._known[key] = len(self.ways)
            placed, size = {}, int(end)
            for letter, to in ways.items():
                placed[letter] = to, size
                size += self.sizes[to]
            self.ways.append(placed)
            self.ends.append(end)
            self.sizes.append(size)
        return self._known[key]

    def near_pairs(self) -> list[tuple[int, int]]:
        """All pairs of words that are one edit apart, as places in the list; each pair once."""
        found, edits, open_ = [], {}, [(self.start, 0)]
        while open_:
            state, at = open_.pop()
            if state not in edits:
                edits[state] = self._edits(state)
            found += [(at + i, at + j) for i, j in edits[state]]
            open_ += [(to, at + skipped) for to, skipped in self.ways[state].values()]
        return found

    def _edits(self, state: int) -> list[tuple[int, int]]:
        """Pairs of endings from one state whose first letters are where the edit is made."""
        here, both, found = self.ways[state], [], []
        ways = list(here.items())
        for place, (letter, (to, at)) in enumerate(ways):
            both += [(to, other, at, at2) for _, (other, at2) in ways[place + 1 :]]  # another letter instead
            if self.ends[state] and self.ends[to]:  # a letter more, at the end
                found.append((at, 0))
            for after, (next_, at2) in self.ways[to].items():  # a letter more; before its like it would be met again later
                if after != letter and after in here:
                    both.append((next_, here[after][0], at + at2, here[after][1]))
        while both:  # after the edit, both words go on alike
            one, two, i, j = both.pop()
            if self.ends[one] and self.ends[two]:
                found.append((i, j))
            second = self.ways[two]
            for letter, (to, at) in self.ways[one].items():
                if letter in second:
                    to2, at2 = second[letter]
                    both.append((to, to2, i + at, j + at2))
        return found


def near_in_group(size: int, side: str, words: list[str]) -> list[tuple[int, int]]:
    """Near pairs in a group, the longer word having ``size`` letters; pairs that share both halves belong to the front."""
    half = size // 2
    rests = [w[half:] if side == "front" else w[: len(w) - half][::-1] for w in words]
    order = sorted(range(len(words)), key=rests.__getitem__)
    pairs = []
    for i, j in Acceptor([rests[i] for i in order]).near_pairs():
        i, j = order[i], order[j]
        if max(len(words[i]), len(words[j])) == size and (side == "front" or words[i][:half] != words[j][:half]):
            pairs.append((i, j))
    return pairs


def _compose_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    start, words, counts, rows = None, [], [], []
    for batch in batches:
        for size, side, half, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (size, side, half) != start:
                rows += _best_of_group(start, words, counts)
                start, words, counts = (size, side, half), [], []
            words.append(word)
            counts.append(n)
        yield _found(rows)
        rows = []
    yield _found(_best_of_group(start, words, counts))


def _found(rows: list[tuple]) -> pa.RecordBatch:
    types = {"word": pa.string(), "n_near": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def _best_of_group(start: tuple | None, words: list[str], counts: list[int]) -> list[tuple[str, int, str, int]]:
    if len(words) < 2:
        return []
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    rank = [0] * len(words)
    for place, i in enumerate(order):
        rank[i] = place
    near, best = [0] * len(words), [len(words)] * len(words)
    for i, j in near_in_group(*start[:2], words):
        near[i] += 1
        near[j] += 1
        best[i] = min(best[i], rank[j])
        best[j] = min(best[j], rank[i])
    return [(words[i], n, words[order[best[i]]], counts[order[best[i]]]) for i, n in enumerate(near) if n]
