"""Prefix tries against dictionaries of all prefixes, and chat texts read back."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from freightline.llm import chat_format, prefix_trie
from freightline.llm.chats import gather_turns

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, path string, node int"


def expected_nodes(conversations: list[tuple]) -> list[tuple]:
    members = defaultdict(list)
    said = [(c, tuple((r or "", t or "") for r, t in turns or ())) for c, turns in conversations if c is not None]
    for c, turns in sorted(said):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((c, depth == len(turns)))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    ends = lambda inside: hashlib.sha256(",".join(str(c) for c, last in inside if last).encode()).hexdigest()
    above = lambda node: members[node[:-1]][0][0] if node else -1
    return sorted((m[0][0], len(k), above(k), len(m), children[k], leaves[k], saved[k], ends(m)) for k, m in members.items())


def found_nodes(spark, conversations: list[tuple], **options) -> list[tuple]:
    rows = prefix_trie.prefix_trie(spark.createDataFrame([(*c, "x", 1) for c in conversations], CONVERSATIONS), **options).collect()
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in rows)


@pytest.fixture
def conversations() -> list[tuple]:
    """Made-up turns of few different texts, so that many beginnings are shared."""
    draw = random.Random(2)
    turns = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("assistant", ""), (None, "a"), ("user", None), ("user", "a")]
    rows = [(i, [draw.choice(turns) for _ in range(draw.randint(0, 6))]) for i in range(300)]
    rows += [(1000 + i, [("user", "hello"), ("assistant", "hi")]) for i in range(150)]
    return rows + [(7, [("user", "a")]), (7, [("user", "a")]), (8, None), (None, [("user", "a")]), (5000, [("user", str(i)) for i in range(400)])]


@pytest.mark.parametrize("shard_turns", [1, 20, prefix_trie.SHARD_TURNS])
def test_trie_equals_a_dictionary_of_prefixes(spark, conversations, shard_turns):
    assert found_nodes(spark, conversations, shard_turns=shard_turns) == expected_nodes(conversations)


def test_trie_of_turnless_and_of_no_conversations(spark):
    assert found_nodes(spark, []) == []
    assert found_nodes(spark, [(4, []), (3, None)]) == expected_nodes([(4, []), (3, None)])


def test_small_shards_share_their_upper_nodes():
    key = lambda name: hashlib.sha256(name.encode()).digest() + (5).to_bytes(4, "big")
    paths = sorted([key("a") + key("b"), key("a") + key("c"), key("a")])
    nodes = prefix_trie.shard_nodes(paths, [[1, i, hashlib.sha256(b"%d" % i)] for i in range(3)]).to_pylist()
    assert [(n["depth"], n["n_convs"]) for n in nodes] == [(0, 3), (1, 3), (2, 1), (2, 1)]
    assert [n["node"] is not None for n in nodes].count(True) == 3


def messages(spark, rows):
    return spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat_format.PARTS}, text string, segments int")


def part(kind: str | None, text: str | None = None, **more):
    names = ("uri", "width", "height", "seconds", "pages")
    return (kind, text, *map(more.get, names))


def test_parts_become_placeholders_with_their_tokens(spark):
    parts = [part("text", "Look:"), part("image", uri="a.png", width=57, height=28), part("text", "and"), part("text", "<|image|>"), None]
    more = [part("audio", uri="b.wav", seconds=1.5), part("document", uri="c.pdf", pages=2), part("map", uri="d"), part("image")]
    rows = [(1, 1, "assistant", [part("text", "Nice")], "x", 1), (1, 0, "user", parts, "x", 1), (1, 2, "user", more, "x", 1), (1, 3, None, None, "x", 1)]
    chat = chat_format.format_chats(messages(spark, rows)).select("*", chat_format.formatted_text().alias("written"), chat_format.trained_text().alias("loss")).first()
    assert chat.written == (
        "<|im_start|>user<|im_sep|>Look:<|image|>and<|part|><\\|image|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Nice<|im_end|>"
        "<|im_start|>user<|im_sep|><|audio|><|document|><|file|><|image|><|im_end|>"
        "<|im_start|><|im_sep|><|im_end|>"
    )
    assert [tuple(a) for a in chat.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("file", "d", 0), ("image", None, 0)]
    assert chat.loss == "Nice"


def test_any_text_is_read_back(spark):
    draw = random.Random(1)
    bits = ["<", "|", "\\", "<|im_end|>", "<|im_start|>", "<|im_sep|>", "<|image|>", "<|part|>", "assistant", "\n", "é😀", " "]  # made up to break out of a turn
    texts = [None, "", "x" * 300_000, *["".join(draw.choices(bits, k=draw.randint(1, 9))) for _ in range(200)]]
    rows = [(i // 4, i % 4, draw.choice(["user", "assistant", "<|im_end|>", None]), text) for i, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = chat_format.format_chats(turns.withColumn("parts", chat_format.text_part(F.col("text"))))
    read = chats.select("conv_id", chat_format.read_chats(chat_format.formatted_text()).alias("turns"), chat_format.trained_text().alias("loss")).collect()
    said = defaultdict(list)
    for conv_id, _, role, text in rows:
        said[conv_id].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == said
    assert {r.conv_id: r.loss for r in read} == {c: "".join(t for role, t in turns if role == "assistant") for c, turns in said.items()}


def test_turns_are_ordered_by_number_then_content(spark):
    rows = [(1, 2, "b"), (1, None, "z"), (1, 2, "a"), (1, 2, "a"), (None, 1, "n"), (1, 1, None)]
    gathered = gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, text string"), "text").collect()
    assert {r.conv_id: [t.text for t in r.turns] for r in gathered} == {1: ["z", None, "a", "a", "b"], None: ["n"]}
    empty = spark.createDataFrame([], f"conv_id long, turn int, role string, parts {chat_format.PARTS}")
    assert chat_format.format_chats(empty).count() == 0
