"""Spelling variants against comparisons of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from freightline.llm import spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(texts: list[str | None], min_length: int, min_count: int) -> list[tuple]:
    small = lambda word: re.sub("[A-Z]", lambda c: c.group().lower(), word)
    counts = Counter(small(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w], 0)) for w in n)


def found(spark, texts, **limits) -> list[tuple]:
    documents = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    rows = spelling.spelling_variants(documents, **limits).collect()
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in rows)


def test_equals_a_comparison_of_all_words(spark):
    draw = random.Random(5)
    words = ["".join(draw.choice("abÉé") for _ in range(draw.randint(1, 7))) for _ in range(300)]  # made up: near words abound
    texts = [" ".join(draw.choices(words, range(len(words)), k=200)) for _ in range(20)] + [None, "", " \n", "Don't-stop ÷×÷×÷ 東京", "q" * 3000 + " " + "q" * 3001]
    assert found(spark, texts, min_length=1, min_count=1) == expected(texts, 1, 1)
    assert found(spark, texts, min_length=5, min_count=3) == expected(texts, 5, 3)


def test_follows_forms_to_the_last_and_breaks_ties_by_code_point(spark):
    texts = ["parcel " * 40, "parcels " * 9, "parcelss " * 4, "parcellss", "orders ordert " * 8, "orderz"]
    rows = {r[0]: r[1:3] for r in found(spark, texts, min_count=1)}
    assert rows["parcellss"] == ("parcelss", "parcel") and rows["parcel"] == ("", "parcel")
    assert rows["orderz"] == ("orders", "orders") and rows["orders"] == ("", "orders")


def test_no_texts_give_no_rows(spark):
    assert found(spark, []) == found(spark, [None, ""]) == []


def test_automaton_is_minimal():
    acceptor = spelling.Acceptor(["tap", "taps", "top", "tops"])
    assert len(acceptor.ways) == 5
    assert sorted(map(sorted, acceptor.near_pairs())) == [[0, 1], [0, 2], [1, 3], [2, 3]]
