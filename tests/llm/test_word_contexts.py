"""Contexts of words: against plain counting, and what they do to scores."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightline.llm import suffix_tree
from freightline.llm import word_contexts as W


def gram(words: tuple) -> int:
    """The hash of a gram; the end mark comes in a block of its own."""
    ended = words[-1] == W.END
    blocks = list(W.gram_blocks(b" ".join(words[:-1] if ended else words), len(words)))
    return int(blocks[-1 if ended else 0][1][-1].view(np.int64)[-1])


def plain_model(texts: list[list[bytes]], chance: dict) -> tuple[dict, dict]:
    """Chance of each listed gram's last word, and of all else, by counting in dictionaries."""
    p, rest = {(w,): x for w, x in chance.items()}, {}
    for size in range(2, W.LONGEST + 2):
        counts = Counter(tuple(t[i : i + size]) for t in texts for i in range(len(t) - size + 1))
        after = defaultdict(dict)
        for g, n in counts.items():
            after[g[:-1]][g[-1]] = n
        for context, following in after.items():
            total = sum(following.values())
            listed = {w: n for w, n in following.items() if n >= W.LISTED}
            if not listed:
                continue
            short = {w: p[context[1:] + (w,)] for w in listed}
            others = total - sum(listed.values())
            gain = sum(n * math.log(n / total / short[w]) for w, n in listed.items())
            gain += others * math.log(others / total / max(1 - sum(short.values()), 1e-12)) if others else 0
            if 2 * gain >= W.MIN_GAIN:
                rest[context] = (others + W.SMOOTHING) / (total + W.SMOOTHING)
            for w, n in listed.items():
                p[context + (w,)] = n / (total + W.SMOOTHING) + rest[context] * short[w] if context in rest else short[w]
    return p, rest


@pytest.mark.parametrize("held", [1 << 20, 50])
def test_contexts_equal_plain_counting(spark, monkeypatch, held):
    monkeypatch.setattr(W, "HELD", held)
    draw = random.Random(8)
    phrases = ["a b c d", "b a d", "c c a b", "e", "f g a b e", "d d d"]  # made-up words
    texts = [" ".join(draw.choice(phrases) for _ in range(draw.randint(0, 40))) for _ in range(60)]
    split = [t.encode().split() + [W.END] for t in texts]
    counts = Counter(w for t in split for w in t)
    chance = {w: n / sum(counts.values()) for w, n in counts.items()}
    words = spark.createDataFrame([(gram((w,)), n, chance[w]) for w, n in counts.items()], "gram long, n long, p double")
    singles, grams = W.learn_contexts(spark.createDataFrame([(t.encode(),) for t in texts], "text binary").repartition(3), words)

    p, rest = plain_model(split, chance)
    want = defaultdict(float)
    for context, share in rest.items():
        want[context] += math.log10(share)
    for g, x in p.items():
        if g[:-1] in rest:
            want[g] += math.log10(x / p[g[1:]]) - math.log10(rest[g[:-1]])
    got = {r.gram: r.value for r in grams.collect()} | {r.gram: r.value for r in singles.collect()}
    want = {gram(g): x for g, x in want.items()}
    assert any(len(c) == W.LONGEST for c in rest) and got.keys() == want.keys()
    assert all(math.isclose(got[g], want[g], abs_tol=1e-9) for g in want)
    for context in rest:  # the chances after each context add up to one
        assert math.isclose(sum(back(p, rest, context, w) for w in chance), 1, abs_tol=1e-9)


def back(p: dict, rest: dict, context: tuple, word: bytes) -> float:
    """Chance of a word after a context that may not be listed with it."""
    if not context or context + (word,) in p:
        return p[context + (word,)]
    return rest.get(context, 1) * back(p, rest, context[1:], word)


@pytest.mark.parametrize("hot", [1000, 2])
def test_words_in_their_usual_order_are_likelier(spark, monkeypatch, hot):
    monkeypatch.setattr(suffix_tree, "HOT", hot)
    monkeypatch.setattr(suffix_tree, "HOT_GRAMS", hot)
    draw = random.Random(2)
    words = "one two three four five six seven eight".split()
    phrase = "the early bird catches the worm"
    rows = [(i, " ".join([draw.choice(words), phrase, draw.choice(words)])) for i in range(300)]
    rows += [(1000, phrase), (1001, "worm the catches bird early the"), (1002, None), (1003, "")]
    found = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 1000)
    scores = {r.doc_id: r.score for r in found.collect()}
    assert scores[1000] > scores[1001] + 3 and scores[1002] == scores[1003] < 0


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert all(math.isfinite(r.score) for r in suffix_tree.score_texts(rows, F.lit(True)).collect())
    assert suffix_tree.score_texts(rows.limit(0), F.lit(False)).count() == 0
