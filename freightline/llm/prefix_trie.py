"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

Every distinct sequence of first turns is a node, and a conversation belongs to all nodes that it begins with. A
turn is its role and text; two turns are the same if both are equal.

Conversations are sorted by their turns, so those with a common beginning stand together. Each task cuts its range into
shards of bounded size and packs every shard's trie into a double array: turns get dense numbers, and the child of
node s for turn t lies at ``base[s] + t`` if ``check`` holds s there. Walking all conversations of a shard through the
arrays counts its nodes. Only nodes on the first or last path of a shard can occur in another shard as well. These few upper
nodes are merged by the digest of their turns, and then pass their sums on to the nodes above them.

So a very common beginning is spread over many shards. Only the ids of conversations that are the same from end to end meet
in one task, where they pass by in order, because a node's digest covers all of them.

Ids are whole numbers; conversations without one are left out. A conversation without turns, or with a null list of
them, belongs to the root alone. Null roles and texts are empty. Repeated ids count as often as they occur. Without
conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.session import cut_lineage

#: Bytes of a turn's key: a SHA-256 digest and the number of characters of the text.
KEY = 36
#: Turns that one double array is built for, about.
SHARD_TURNS = 250_000
#: Places that are tried for the children of a node before they go to the end.
TRIES = 50

#: What a shard says of a node. ``node``, ``top`` and ``chars`` are set for upper nodes, ``parent`` for nodes below one.
_NODE = {
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
    "saved_chars": pa.int64(), "ends_sha256": pa.string(), "node": pa.binary(), "parent": pa.binary(), "top": pa.binary(), "chars": pa.int64(),
}
_SCHEMA = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, ends_sha256 string, node binary, parent binary, top binary, chars long"


def prefix_trie(conversations: DataFrame, id: str = "conv_id", turns: str = "turns", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node, for conversations with an array ``turns`` of ``role`` and ``text``.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the node above; ``n_leaves`` and ``saved_chars`` cover the
    subtree. A node saves the characters of its last text for each member but one. ``ends_sha256`` is the SHA-256 of the ids of
    members that end here, in ascending order and joined by commas.
    """
    keys = F.transform(F.coalesce(turns, F.array()), _turn_key)
    paths = conversations.select(F.unhex(F.array_join(keys, "")).alias("path"), F.col(id).cast("long").alias("conv_id")).where("conv_id is not null")
    nodes = cut_lineage(paths.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(lambda rows: _shards(rows, shard_turns), _SCHEMA))

    upper = cut_lineage(_merge_upper(nodes.where("node is not null")))
    lower = nodes.where("node is null")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    below = lower.where("parent is not null").unionByName(upper.drop("node"), allowMissingColumns=True).drop("parent_conv_id")
    named = below.join(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    return lower.where("parent is null").select(*columns).union(named.select(*columns))


def _turn_key(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.sha2(said, 256), F.lpad(F.hex(F.length(text)), 2 * KEY - 64, "0"))


class DoubleArray:
    """A trie packed into two arrays; node 0 is the root, and turns are numbers from 1."""

    def __init__(self, turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Paths must be in order; path i is ``turns[starts[i]:][:lengths[i]]``."""
        self.turns, self.starts, self.lengths = turns, starts, lengths
        self._used, self._end = bytearray(b"\1"), 1
        self.base, self.check = np.zeros(1, np.int64), np.full(1, -1)
        at = np.zeros(len(lengths), np.int64)
        for depth in range(lengths.max(initial=0)):
            open_ = np.flatnonzero(lengths > depth)
            pairs = np.stack([at[open_], turns[starts[open_] + depth]])
            pairs = pairs[:, np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))]
            for children in np.split(pairs, np.flatnonzero(np.diff(pairs[0])) + 1, axis=1):
                self._place(int(children[0, 0]), children[1])
            at[open_] = self.base[at[open_]] + turns[starts[open_] + depth]
        self.base, self.check = self.base[: self._end], self.check[: self._end]

    def _place(self, parent: int, children: np.ndarray) -> None:
        """Find free places for the children of a node, all at the same distance from their numbers."""
        low, reach = int(children.min()), int(children.max() - children.min()) + 1
        place = low - 1
        for _ in range(TRIES):
            place = self._used.find(0, place + 1)
            if place < 0 or len(children) == 1 or not self._taken(place - low + children):
                break
        else:
            place = -1
        if place < 0:
            place = max(low, self._end)
        if place + reach > len(self._used):
            more = max(place + reach - len(self._used), len(self._used))
            self._used += bytes(more)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))
        places = place - low + children
        for at in places.tolist():
            self._used[at] = 1
        self._end = max(self._end, place + reach)
        self.base[parent] = place - low
        self.check[places] = parent

    def _taken(self, places: np.ndarray) -> bool:
        return bool(self.check[places[places < len(self.check)]].max(initial=-1) >= 0)

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from the root on: the paths that reach it, and their nodes."""
        open_, at = np.arange(len(self.lengths)), np.zeros(len(self.lengths), np.int64)
        depth = 0
        while len(open_):
            yield open_, at
            longer = self.lengths[open_] > depth
            open_, above = open_[longer], at[longer]
            at = self.base[above] + self.turns[self.starts[open_] + depth]
            assert (self.check[at] == above).all()
            depth += 1


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard. Equal paths follow each other, with their ids in order."""
    paths, members, size = [], [], 0
    for batch in batches:
        for path, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if not paths or path != paths[-1]:
                if size >= shard_turns * KEY:
                    yield shard_nodes(paths, members)
                    paths, members, size = [], [], 0
                paths.append(path)
                members.append([0, conv_id, hashlib.sha256()])
                size += len(path)
            same = members[-1]
            same[2].update(b",%d" % conv_id if same[0] else b"%d" % conv_id)
            same[0] += 1
    if paths:
        yield shard_nodes(paths, members)


def shard_nodes(paths: list[bytes], members: list[list]) -> pa.RecordBatch:
    """The trie of distinct paths in order; members are (number, smallest id, digest of ids) of each path."""
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // KEY
    keys, turns = np.unique(np.frombuffer(b"".join(paths), f"V{KEY}"), return_inverse=True)
    chars = np.array([int.from_bytes(k.tobytes()[32:], "big") for k in keys], np.int64)
    trie = DoubleArray(turns + 1, np.cumsum(lengths) - lengths, lengths)

    places = len(trie.base)
    number, first = (np.fromiter((m[i] for m in members), np.int64, len(members)) for i in (0, 1))
    n_convs, smallest, ending = np.zeros(places, np.int64), np.full(places, np.iinfo(np.int64).max), np.full(places, -1)
    levels, borders = [], [{}, {}]  # the places on the first and the last path, with their digests
    digests = [hashlib.sha256(), hashlib.sha256()]
    for depth, (open_, at) in enumerate(trie.walk()):
        np.add.at(n_convs, at, number[open_])
        np.minimum.at(smallest, at, first[open_])
        ended = lengths[open_] == depth
        ending[at[ended]] = open_[ended]
        levels.append(np.unique(at))
        for side, path in enumerate((0, len(paths) - 1)):
            if lengths[path] >= depth:
                digests[side].update(paths[path][(depth - 1) * KEY : depth * KEY] if depth else b"")
                borders[side][int(at[0 if path == 0 else -1])] = digests[side].digest()
    tops = {place: list(border.values())[1] if depth else None for border in borders for depth, place in enumerate(border)}
    upper = borders[0] | borders[1]

    nodes = np.concatenate(levels)
    above = trie.check
    last_chars = np.zeros(places, np.int64)
    last_chars[nodes[1:]] = chars[nodes[1:] - trie.base[above[nodes[1:]]] - 1]
    sums = np.zeros((3, places), np.int64)
    inner = np.ones(places, bool)
    inner[list(upper)] = False
    add_up([level[inner[level]] for level in levels], above, n_convs, last_chars, sums)

    listed = nodes.tolist()
    parents = [upper.get(p) for p in above[nodes].tolist()]
    above_known = pa.array(smallest[above[nodes]], mask=np.array([p is not None for p in parents]) | (nodes == 0))
    depths = np.repeat(np.arange(len(levels)), [len(level) for level in levels])
    nobody = hashlib.sha256().hexdigest()
    ends = [members[i][2].hexdigest() if i >= 0 else nobody for i in ending[nodes].tolist()]
    columns = [smallest[nodes], depths, above_known, n_convs[nodes], *sums[:, nodes], ends, [upper.get(s) for s in listed], parents, [tops.get(s) for s in listed], last_chars[nodes]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) if not isinstance(c, pa.Array) else c for c, t in zip(columns, _NODE.values())], list(_NODE))


def add_up(levels: list[np.ndarray], above: np.ndarray, n_convs: np.ndarray, chars: np.ndarray, sums: np.ndarray) -> None:
    """Complete the sums of nodes, given from the root down by depth, and add them to the nodes above.

    The rows of ``sums`` are the number of children, and leaves and saved characters in the subtree.
    """
    children, leaves, saved = sums
    for level in reversed(levels):
        leaves[level] += children[level] == 0
        saved[level] += (n_convs[level] - 1) * chars[level]
        np.add.at(children, above[level], 1)
        np.add.at(leaves, above[level], leaves[level])
        np.add.at(saved, above[level], saved[level])


def _merge_upper(parts: DataFrame) -> DataFrame:
    """Upper nodes, each once and with the sums of its subtree."""
    sums = ["n_convs", "n_children", "n_leaves", "saved_chars"]
    merged = parts.groupBy("node", "parent", "top", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums], F.array_sort(F.collect_set("ends_sha256")).alias("ends")
    )
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    merged = merged.withColumn("ends_sha256", F.coalesce(F.get(F.filter("ends", lambda e: e != nobody), F.lit(0)), nobody)).drop("ends")
    columns = ["node", "parent", "depth", "conv_id", *sums, "ends_sha256"]
    schema = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, ends_sha256 string"
    below = merged.where("depth > 0").groupBy("top").applyInPandas(lambda nodes: _complete(nodes)[columns], schema)
    # the root has a part of its own and the sums of the nodes below it
    tops = below.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))
    root = merged.where("depth = 0").unionByName(tops, allowMissingColumns=True).agg(
        F.max("node").alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.max("conv_id").alias("conv_id"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256"),
    )
    root = root.where("node is not null").withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")))
    return below.unionByName(root)


def _complete(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sums of the upper nodes below one first turn."""
    nodes = nodes.sort_values("depth", ignore_index=True)
    above = np.append(pd.Index(nodes["node"]).get_indexer(nodes["parent"]), -1)  # the last place stands for the root
    padded = lambda column: np.append(nodes[column].to_numpy(np.int64), 0)
    names = ["n_children", "n_leaves", "saved_chars"]
    sums = np.stack([padded(c) for c in names])
    levels = np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(nodes["depth"])) + 1)
    add_up(levels, above, padded("n_convs"), padded("chars"), sums)
    return nodes.assign(**dict(zip(names, sums[:, :-1])))
