"""The tree of openings that conversations share.

Conversations that begin with the same turns can share the work done on those turns, such as
cached attention states. Every distinct opening is a node; its figures say how many conversations
pass through it and how many bytes are saved when each text below it is processed only once.

Conversations are sorted by their turns and cut into shards of about equal size. Each shard packs
its openings into a double array, so that a step along a conversation is one look-up for all
conversations at once. Openings that reach into another shard lie on the first conversation of a
shard; only those few are merged across shards. All figures add up: each opening is counted by the
last shard that holds it, which that shard can tell from the first conversation of the next.
"""
from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopreel.session import stored

#: A turn in a path: 16 bytes of its SHA-256, then the length of its text in UTF-8 bytes.
TURN_BYTES = 20
IDS_PER_PIECE = 1000
_TURN = np.dtype([("hash", "V16"), ("size", ">u4")])
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A trie in two arrays: turn ``c`` leads from node ``s`` to ``t = base[s] + c`` if ``check[t] == s``."""

    def __init__(self) -> None:
        self.base = np.zeros(64, np.int64)
        self.check = np.full(64, -1, np.int64)
        self.check[0] = -2  # the root has no parent
        self.top = 1
        self._low = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _gap(self, offsets: np.ndarray) -> int:
        """The first place where all offsets hit free slots."""
        at, width = self._low, 64
        while at < self.top:
            self._reserve(at + width + int(offsets[-1]) + 1)
            starts = at + np.flatnonzero(self.check[at:at + width] == -1)
            fits = np.flatnonzero((self.check[starts[:, None] + offsets] == -1).all(axis=1))
            if len(fits):
                return int(starts[fits[0]])
            if not len(starts) and at == self._low:
                self._low += width
            at, width = at + width, min(2 * width, 4096)
        return self.top

    def add(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Nodes for distinct (parent, turn) pairs, sorted; all children of a parent come at once."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        span = turns[first + sizes - 1] - turns[first] + 1
        starts = np.full(len(first), -1, np.int64)
        for i in np.flatnonzero(span > sizes):  # children with gaps between their ids are fitted one by one
            offsets = turns[first[i]:first[i] + sizes[i]] - turns[first[i]]
            starts[i] = self._gap(offsets)
            self._reserve(int(starts[i] + span[i]))
            self.check[starts[i] + offsets] = parents[first[i]]
            self.top = max(self.top, int(starts[i] + span[i]))
        single = np.flatnonzero((starts < 0) & (sizes == 1))
        free = self._low + np.flatnonzero(self.check[self._low:self.top] == -1)[:len(single)]
        starts[single[:len(free)]] = free
        rest = np.flatnonzero(starts < 0)
        ends = self.top + np.cumsum(sizes[rest])
        starts[rest] = ends - sizes[rest]
        self.top = int(ends[-1]) if len(rest) else self.top
        self._reserve(self.top)
        self.base[parents[first]] = starts - turns[first]
        nodes = self.base[parents] + turns
        self.check[nodes] = parents
        return nodes

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children reached by the turns; -1 where there is none."""
        to = self.base[nodes] + turns
        known = (to >= 0) & (to < self.top)
        return np.where(known & (self.check[np.where(known, to, 0)] == nodes), to, -1)


class ShardTree:
    """The openings of one shard's conversations, with their figures by node."""

    def __init__(self, conv_ids: np.ndarray, paths: list[bytes]) -> None:
        lengths = np.array([len(p) // TURN_BYTES for p in paths])
        begins = np.cumsum(lengths) - lengths
        self.turns, turn = np.unique(np.frombuffer(b"".join(paths), f"S{TURN_BYTES}"), return_inverse=True)
        text_bytes = self.turns.view(_TURN)["size"].astype(np.int64)
        # Turns are numbered as the tree meets them, so the children of a node have ids close together.
        self.ids, known = np.full(len(self.turns), -1, np.int64), 0
        self.trie, self.ends, self.levels = DoubleArray(), np.zeros(len(paths), np.int64), [np.zeros(1, np.int64)]
        visits, last_turn = [self.ends.copy()], []
        alive = np.flatnonzero(lengths > 0)
        while len(alive):
            here, said = self.ends[alive], turn[begins[alive] + len(self.levels) - 1]
            pairs = np.unique(here * len(self.turns) + said)
            parents, new = pairs // len(self.turns), pairs % len(self.turns)
            fresh, place = np.unique(new[self.ids[new] < 0], return_index=True)
            self.ids[fresh[np.argsort(place)]] = known + np.arange(len(fresh))
            known += len(fresh)
            order = np.lexsort((self.ids[new], parents))
            self.levels.append(self.trie.add(parents[order], self.ids[new[order]]))
            last_turn.append(new[order])
            self.ends[alive] = self.trie.step(here, self.ids[said])
            visits.append(self.ends[alive])
            alive = alive[lengths[alive] >= len(self.levels)]
        size = self.trie.top
        self.n_convs = np.bincount(np.concatenate(visits), minlength=size)
        self.text_bytes = np.zeros(size, np.int64)
        if last_turn:
            self.text_bytes[np.concatenate(self.levels[1:])] = text_bytes[np.concatenate(last_turn)]
        self.smallest = np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(self.smallest, self.ends, conv_ids)
        self.conv_ids = conv_ids

    def walk(self, path: bytes) -> list[int]:
        """The nodes of the path that this shard has, from the root."""
        nodes = [0]
        for at in range(0, len(path), TURN_BYTES):
            turn = np.frombuffer(path, f"S{TURN_BYTES}", 1, at)
            place = np.searchsorted(self.turns, turn)
            if place[0] == len(self.turns) or self.turns[place[0]] != turn[0]:
                break
            node = int(self.trie.step(np.array(nodes[-1:]), self.ids[place])[0])
            if node < 0:
                break
            nodes.append(node)
        return nodes

    def summary(self, elsewhere: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Children, leaves below and bytes saved below each node; nodes ``elsewhere`` are counted by a later shard."""
        counted = np.ones(self.trie.top, np.int64)
        counted[elsewhere] = 0
        children, leaves = np.zeros_like(counted), np.zeros_like(counted)
        saved = (self.n_convs - counted) * self.text_bytes
        for level in reversed(self.levels):
            leaves[level] += counted[level] * (children[level] == 0)
            if level[0]:
                parents = self.trie.check[level]
                np.add.at(children, parents, counted[level])
                np.add.at(leaves, parents, leaves[level])
                np.add.at(saved, parents, saved[level])
                np.minimum.at(self.smallest, parents, self.smallest[level])
        return children, leaves, saved

    def end_ids(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each node where conversations end, with their ids in ascending order."""
        order = np.lexsort((self.conv_ids, self.ends))
        nodes, begins = np.unique(self.ends[order], return_index=True)
        yield from zip(nodes.tolist(), np.split(self.conv_ids[order], begins[1:]))


NODE_COLUMNS = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
                "ends_sha256 string, key binary, parent_key binary, piece int, ends string")


def shard_nodes(conv_ids: np.ndarray, paths: list[bytes], before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """Nodes of one shard. Those that other shards may hold too have a ``key``, and their ending ids in pieces.

    ``before`` is the shard's smallest path, if a shard comes before it, and ``after`` the next shard's.
    """
    tree = ShardTree(conv_ids, paths)
    elsewhere = [] if after is None else tree.walk(after)
    children, leaves, saved = tree.summary(elsewhere)
    keys: dict[int, bytes] = {}
    for path in filter(lambda p: p is not None, (before, after)):
        opening = hashlib.sha256()
        for depth, node in enumerate(tree.walk(path)):
            opening.update(path[(depth - 1) * TURN_BYTES:depth * TURN_BYTES] if depth else b"")
            keys[node] = opening.digest()
    nodes = np.concatenate(tree.levels)
    parents = np.where(nodes > 0, tree.trie.check[nodes], 0)
    shared = np.zeros(tree.trie.top, bool)
    shared[list(keys)] = True
    hashes, pieces = {}, []
    for node, ids in tree.end_ids():
        if shared[node]:
            pieces += [(keys[node], i, ",".join(map(str, ids[at:at + IDS_PER_PIECE].tolist())))
                       for i, at in enumerate(range(0, len(ids), IDS_PER_PIECE))]
        else:
            hashes[node] = hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()
    found = pd.DataFrame({
        "conv_id": tree.smallest[nodes], "depth": np.repeat(np.arange(len(tree.levels)), [len(level) for level in tree.levels]),
        "parent_conv_id": pd.array(tree.smallest[parents], "Int64"), "n_convs": tree.n_convs[nodes], "n_children": children[nodes],
        "n_leaves": leaves[nodes], "saved_tokens": saved[nodes], "ends_sha256": [hashes.get(n, _NO_ENDS) for n in nodes.tolist()],
        "key": [keys.get(n) for n in nodes.tolist()],
        "parent_key": [keys.get(p) if n else None for n, p in zip(nodes.tolist(), parents.tolist())], "piece": pd.NA, "ends": None})
    found.loc[(nodes == 0) | shared[parents], "parent_conv_id"] = pd.NA
    found["piece"] = found["piece"].astype("Int32")
    more = pd.DataFrame(pieces, columns=["key", "piece", "ends"]).astype({"piece": "Int32"})
    return pd.concat([found.astype({"conv_id": "Int64"}), more], ignore_index=True)[[c.split()[0] for c in NODE_COLUMNS.split(", ")]]


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One hash per key over pieces that arrive in order; only the running hash is kept."""
    key, running = None, None
    for batch in batches:
        done = []
        for k, ends in zip(batch["key"], batch["ends"]):
            if k != key:
                if key is not None:
                    done.append((key, running.hexdigest()))
                key, running = k, hashlib.sha256(ends.encode())
            else:
                running.update(b"," + ends.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(key, running.hexdigest())], columns=["key", "ends_sha256"])


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, the fixed-length keys of its turns one after another."""
    def key(turn):
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.concat(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32),
                        F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    turns = F.coalesce(F.transform("turns", key), F.array().cast("array<string>"))
    return conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(turns, "")).alias("path"))


def opening_tree(conversations: DataFrame, turns_per_shard: int = 250_000) -> DataFrame:
    """One row per distinct opening of ``conversations`` (``conv_id``, ``turns``: array of ``role`` and ``text``).

    ``conv_id`` names a node by its smallest member, ``parent_conv_id`` its parent (root: NULL).
    ``n_convs`` counts its members, ``n_children`` its children and ``n_leaves`` the childless nodes
    from it downwards. ``saved_tokens`` sums, from it downwards, the text bytes that members after
    the first repeat. ``ends_sha256`` is the SHA-256 of the comma-joined, ascending ids of the
    conversations that end there.

    A NULL role or text counts as empty, and NULL turns as none: such conversations end at the root.
    Rows without an id are left out; a repeated row counts as one more member. An empty table gives
    no rows. Texts of any length are whole parts of their turn's key. Other columns are ignored. Only
    20 bytes a turn leave the tasks that read the texts, and the ending ids of one opening are hashed in
    a single pass that keeps none of them in memory.
    """
    paths = stored(turn_paths(conversations), "turn-paths")
    n_turns = paths.agg(F.sum(F.octet_length("path"))).first()[0]
    if n_turns is None:
        return paths.sparkSession.createDataFrame([], ", ".join(NODE_COLUMNS.split(", ")[:8]))
    shards = stored(paths.repartitionByRange(max(1, math.ceil(n_turns / TURN_BYTES / turns_per_shard)), "path", "conv_id")
                    .withColumn("shard", F.spark_partition_id()), "turn-shards")
    # One path per shard: as many rows as the shuffle has partitions.
    firsts = {r.shard: bytes(r.path) for r in shards.groupBy("shard").agg(F.min("path").alias("path")).collect()}
    following = dict(zip(sorted(firsts), sorted(firsts)[1:]))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(key[0])
        before = firsts[shard] if shard > min(firsts) else None
        nodes = shard_nodes(rows["conv_id"].to_numpy(), [bytes(p) for p in rows["path"]], before, firsts.get(following.get(shard)))
        return nodes.assign(shard=shard)

    nodes = stored(shards.groupBy("shard").applyInPandas(run, NODE_COLUMNS + ", shard int"), "opening-nodes")
    final = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    spread = nodes.where("key IS NOT NULL")
    ends = (spread.where("ends IS NOT NULL").select("key", "shard", "piece", "ends").repartition("key")
            .sortWithinPartitions("key", "shard", "piece").mapInPandas(_hash_ends, "key binary, ends_sha256 string"))
    merged = stored(
        spread.where("ends IS NULL").groupBy("key").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
            *[F.sum(c).alias(c) for c in final[3:7]])
        .join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))), "shared-openings")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    own = nodes.where("key IS NULL")
    below = own.where("parent_key IS NOT NULL").drop("parent_conv_id").join(parents, "parent_key")
    return (own.where("parent_key IS NULL").select(final).unionByName(below.select(final))
            .unionByName(merged.join(parents, "parent_key", "left").select(final)))
