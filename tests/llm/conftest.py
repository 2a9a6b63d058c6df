"""Small made-up documents with the oddities that real ones have."""

from __future__ import annotations

import random

import pytest

#: Rows (doc_id, text): nulls, blanks, repeated rows and ids, other blanks than spaces, text beyond ASCII.
ODD = [
    (None, "A row without an id"),
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "One"),
    (4, "One"),
    (5, "Élan\x0bvital – “naïve” 東京 😀\r\nand  more\ttext"),
]


def sentence(draw: random.Random, size: int) -> str:
    """Made-up words, some of them with capitals or marks."""
    syllables = ["ta", "ri", "mo", "Ke", "lu", "an", "es", "po#", "it,", "or."]
    return " ".join("".join(draw.choice(syllables) for _ in range(draw.randint(1, 3))) for _ in range(size))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    draw = random.Random(3)
    rows = [(10 + i, sentence(draw, draw.randint(1, 60))) for i in range(60)]
    passage = sentence(draw, 12)
    rows += [(100 + i, f"{sentence(draw, i)} {passage} {sentence(draw, 3)}\n{passage}") for i in range(8)]
    return ODD + rows + [(200, sentence(draw, 30_000))]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The rows as a table, with columns whose names operators might want to use themselves."""
    rows = [(i, t, "x", 7, 1) for i, t in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, _w string, id int, shard int").repartition(3)
