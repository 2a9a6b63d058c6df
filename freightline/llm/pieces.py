"""SentencePiece BPE vocabularies: encoding texts into piece ids, decoding them, and counting pieces.

A word's pieces come from a lattice: every substring that is a piece is an edge, and edges that end at the
same place compete. BPE has no sum of scores to maximise; instead two pieces can stand side by side only if
no merge across their border would have come before the merges that made them. With that rule as the
transition between edges exactly one path reaches each place, so a single pass over the word keeps one
state per place, and that path is what the merges themselves produce.

Two words that begin alike share the states of their common beginning. Counting works through the distinct
words of a block in sorted order, which is a walk over their prefix tree: each shared prefix is solved once.

Words never depend on each other, so no shuffle is needed, and tasks hold only the vocabulary and a bounded
table of recent words. A null or empty text has no pieces. Every word has exactly one path, so there are no ties; repeated
rows each get the same pieces, and an empty table gives none. Spaces are written as U+2581, so that character
itself decodes to a space; every other text comes back exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose pieces a task remembers, and as many pairs of pieces.
REMEMBERED = 200_000
#: Characters of text whose words are solved together.
BLOCK_CHARS = 1 << 20


class PieceModel:
    """A BPE vocabulary with the merges that its scores imply."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        names = {i: model.id_to_piece(i) for i in range(model.get_piece_size())}
        self.ids = {name: i for i, name in names.items() if not special(i)}
        self.rank = {name: -model.get_score(i) if len(name) > 1 else -1.0 for name, i in self.ids.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [b"" if special(i) else name.replace(SPACE, " ").encode() for i, name in names.items()]
        for value, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([value])
        self.longest = max(map(len, self.ids))
        alone = "".join(c for c in "\n\t" if not any(c in name for name in self.ids))
        self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        #: For each piece, itself and the parts down its right or left edge: (part, rank when made, rank when merged away).
        self.right: dict[str, list[tuple[str, float, float]]] = {}
        self.left: dict[str, list[tuple[str, float, float]]] = {}
        for name in sorted(self.ids, key=lambda x: (self.rank[x], len(x))):
            self._learn(name)
        self.fits = _Fits(self)
        #: Finds every piece in a word in one pass.
        self.edges = ahocorasick.Automaton()
        for name in self.right:
            self.edges.add_word(name, name)
        self.edges.make_automaton()

    def _learn(self, name: str) -> None:
        """Find the last merge that makes a piece; a piece that no merge can make is left out."""
        rank, own = self.rank[name], (name, self.rank[name], inf)
        if len(name) == 1:
            self.right[name] = self.left[name] = [own]
            return
        for cut in range(len(name) - 1, 0, -1):
            a, b = self.right.get(name[:cut]), self.left.get(name[cut:])
            if a and b:
                a, b = [(*a[0][:2], rank), *a[1:]], [(*b[0][:2], rank), *b[1:]]
                if not self.merged_across(a, b):
                    self.right[name] = [own, *_under(self.right[name[cut:]], rank)]
                    self.left[name] = [own, *_under(self.left[name[:cut]], rank)]
                    return

    def merged_across(self, a: list[tuple[str, float, float]], b: list[tuple[str, float, float]]) -> bool:
        """Whether some part at the end of one piece would have merged with one at the start of the next."""
        return any(
            (m := self.rank.get(x + y)) is not None and m < gone_x and m <= gone_y and made_x <= gone_y and made_y < gone_x
            for x, made_x, gone_x in a
            for y, made_y, gone_y in b
        )

    def extend(self, word: str, path: list[tuple[str, int, int]]) -> None:
        """Complete the states of a word; ``path`` holds those of a beginning of it.

        The state of a place is the piece that ends there, where it starts, and the number of pieces so far.
        """
        fits = self.fits
        for last, piece in self.edges.iter(word, max(0, len(path) - self.longest)):
            if last + 1 < len(path):
                continue
            self._stand_alone(word, path, last)
            start = last + 1 - len(piece)
            before, _, count = path[start]
            if not before or fits[before, piece]:
                path.append((piece, start, count + 1))
        self._stand_alone(word, path, len(word))

    def _stand_alone(self, word: str, path: list[tuple[str, int, int]], end: int) -> None:
        """Characters that the vocabulary lacks stand alone, as their bytes."""
        for at in range(len(path) - 1, end):
            path.append(("", at, path[at][2] + len(word[at].encode())))

    def encode_word(self, word: str) -> list[int]:
        path: list[tuple[str, int, int]] = [("", 0, 0)]
        self.extend(word, path)
        found, end = [], len(word)
        while end:
            piece, start, _ = path[end]
            if piece:
                found.append(self.ids[piece])
            else:
                found += [self.byte_ids[b] for b in reversed(word[start:end].encode())]
            end = start
        found.reverse()
        return found

    def split(self, text: str | None) -> list[str]:
        """The words of a text, each with the spaces before it."""
        return self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


class _Recent(dict):
    """Results for recent keys, at most REMEMBERED: those used since the last clearing survive the next."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.older: dict = {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.work_out(key)
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found

    def __reduce__(self):
        return type(self), (self.model,)


class _Fits(_Recent):
    """Whether one piece can follow another."""

    def work_out(self, pair: tuple[str, str]) -> bool:
        return not self.model.merged_across(self.model.right[pair[0]], self.model.left[pair[1]])


class _WordPieces(_Recent):
    """Piece ids of words."""

    def work_out(self, word: str) -> tuple[int, ...]:
        return tuple(self.model.encode_word(word))


def word_counts(model: PieceModel, words: set[str]) -> Iterator[tuple[str, int]]:
    """The number of pieces of each word; words are visited in prefix-tree order."""
    path: list[tuple[str, int, int]] = [("", 0, 0)]
    last = ""
    for word in sorted(words):
        shared = len(os.path.commonprefix([last, word]))
        del path[shared + 1 :]
        model.extend(word, path)
        yield word, path[-1][2]
        last = word


def encoder(spark: SparkSession, model: PieceModel):
    """A column function: the piece ids of a text."""
    shared = spark.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        known = _remembered(shared)
        ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, known.model.split(t.as_py()))), np.int32) for t in texts]
        return _lists(ids)

    return F.arrow_udf(encode, "array<int>")


def checked_encoder(spark: SparkSession, model: PieceModel):
    """A column function: the piece ids of a text, and whether decoding them gives it back (with U+2581 as a space)."""
    shared = spark.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        known = _remembered(shared)
        ids, restored = [], []
        for text in texts:
            value = text.as_py() or ""
            own = list(chain.from_iterable(map(known.__getitem__, known.model.split(value))))
            restored.append(known.model.decode(own) == value.replace(SPACE, " "))
            ids.append(np.array(own, np.int32))
        return pa.StructArray.from_arrays([_lists(ids), pa.array(restored, pa.bool_())], ["piece_ids", "restored"])

    return F.arrow_udf(encode, "struct<piece_ids:array<int>,restored:boolean>")


def decoder(spark: SparkSession, model: PieceModel):
    """A column function: the text of piece ids."""
    shared = spark.sparkContext.broadcast(model)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in ids], pa.string())

    return F.arrow_udf(decode, "string")


def piece_counter(spark: SparkSession, model: PieceModel):
    """A column function: the number of pieces of a text."""
    shared = spark.sparkContext.broadcast(model)

    def count(texts: pa.Array) -> pa.Array:
        counts, known = [], {}
        for block in _blocks(texts, shared.value):
            known = known if len(known) < REMEMBERED else {}
            known.update(word_counts(shared.value, set(chain.from_iterable(block)) - known.keys()))
            counts += [sum(map(known.__getitem__, words)) for words in block]
        return pa.array(counts, pa.int64())

    return F.arrow_udf(count, "bigint")


def _under(edge: list[tuple[str, float, float]], rank: float) -> list[tuple[str, float, float]]:
    return [(*edge[0][:2], rank), *edge[1:]]


def _remembered(shared) -> _WordPieces:
    """The task's table of words; it stays with the vocabulary between batches."""
    model = shared.value
    if not hasattr(model, "known"):
        model.known = _WordPieces(model)
    return model.known


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def _blocks(texts: pa.Array, model: PieceModel) -> Iterator[list[list[str]]]:
    """The words of each text, for so many texts at a time as make up a block."""
    block, size = [], 0
    for text in texts:
        value = text.as_py()
        block.append(model.split(value))
        size += len(value or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block
