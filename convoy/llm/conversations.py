"""Which beginnings conversations share, and what sharing them would save.

Conversations that begin with the same turns form a tree: a node is a distinct
sequence of first turns, its members are the conversations that begin so. A
turn is known by its digest, so texts are read once and not moved.

Conversations are sorted by their turns, which puts the members of each node in
a row, and are cut into shards of bounded size. A task writes the tree of a
shard as balanced parentheses (``parentheses``): where a node's pair closes
bounds its subtree, and differences of running counts give its members, leaves
and savings. Only nodes on the first and last path of a shard can go on in
another one, also when thousands of conversations are equal. Those paths are
merged in one task, which sees two paths a shard and no other node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.parentheses import Parentheses, interval_minima
from convoy.llm.tables import saved

TURN_BYTES = 20
SHARD_TURNS = 1_000_000
SPACES = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = pa.schema([("shared", pa.bool_()), ("shard", pa.int64()), ("key", pa.binary()), ("above", pa.binary()),
                   ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                   ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_tokens", pa.int64()), ("words", pa.int64()), ("ends", pa.string())])
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the digests and numbers of words of its turns, for each conversation.

    ``turns`` has conv_id, turn, role and text and is ordered by turn, missing
    numbers first, equal ones by digest. ``ids`` names conversations that may
    have no turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(SPACES))), 8, "0")
    rows = turns.select("conv_id", F.struct("turn", F.concat(digest, words).alias("code")).alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    # Nothing is collected of a missing turn.
    codes = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["code"])
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("path"))


class Shard:
    """The tree of conversations sorted by path and id."""

    def __init__(self, ids: np.ndarray, paths: list[bytes]):
        self.ids = ids
        length = np.array([len(p) // TURN_BYTES for p in paths])
        turns = np.frombuffer(b"".join(paths), ">u4").reshape(-1, TURN_BYTES // 4)
        first = np.cumsum(length) - length
        conv = np.repeat(np.arange(len(ids)), length)
        depth = np.arange(len(turns)) - first[conv]
        # A turn opens a node unless all turns up to it are those of the conversation before.
        before = np.r_[0, length[:-1]][conv]
        beside = np.where(depth < before, np.r_[0, first[:-1]][conv] + depth, 0)
        differs = (depth >= before) | (turns != turns[beside]).any(axis=1) if len(turns) else np.zeros(0, bool)
        common = length.copy()
        np.minimum.at(common, conv[differs], depth[differs])
        opens = depth >= common[conv]

        self.depth = np.r_[0, depth[opens] + 1]
        self.words = np.r_[0, turns[opens, -1].astype(np.int64)]
        closes = np.cumsum(np.r_[0, length[:-1]] - common)
        places = np.r_[0, np.arange(1, len(self.depth)) + closes[conv[opens]]]
        self.size = (Parentheses(places).closed() - places + 1) // 2
        self.node = np.arange(len(self.depth))
        self.last = np.cumsum(length - common)  # the node at which each conversation ends
        self.parent = self._parents()

        counts = np.bincount(self.last, minlength=len(self.node))
        least = np.full(len(self.node), np.iinfo(np.int64).max)
        np.minimum.at(least, self.last, ids)
        self.n_convs = self.total(counts)
        self.conv_id = interval_minima(least, self.node, self.size)
        self.edges = [list(range(length[0] + 1)), self._way_up(len(self.node) - 1)]
        self.shared = np.zeros(len(self.node), bool)
        self.shared[self.edges[0] + self.edges[1]] = True
        own = ~self.shared
        self.n_leaves = self.total((self.size == 1) & own)
        self.saved_tokens = self.total((self.n_convs - 1) * self.words * own)
        self.n_children = np.bincount(self.parent[1:][own[1:]], minlength=len(self.node))
        self.codes = [paths[0], paths[-1]]

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        running = np.r_[0, np.cumsum(values, dtype=np.int64)]
        return running[self.node + self.size] - running[self.node]

    def _parents(self) -> np.ndarray:
        """Each node's parent: the last node before it that lies one step higher."""
        n = len(self.node)
        keys = np.sort(self.depth * n + self.node)
        return np.r_[0, keys[np.searchsorted(keys, (self.depth[1:] - 1) * n + self.node[1:]) - 1] % n]

    def _way_up(self, node: int) -> list[int]:
        way = [node]
        while way[-1]:
            way.append(int(self.parent[way[-1]]))
        return way[::-1]

    def edge_keys(self) -> dict[int, bytes]:
        """Names, the same in every shard, of the nodes on the first and last path."""
        keys = {0: b""}
        for nodes, codes in zip(self.edges, self.codes):
            for i, node in enumerate(nodes[1:]):
                if node not in keys:
                    turn = codes[i * TURN_BYTES:(i + 1) * TURN_BYTES]
                    keys[node] = hashlib.md5(keys[nodes[i]] + turn).digest()
        return keys

    def rows(self, shard: int) -> pa.RecordBatch:
        keys = self.edge_keys()
        ends = np.full(len(self.node), NO_ENDS, object)
        ends[self.shared] = ""
        starts = np.flatnonzero(np.r_[True, np.diff(self.last) > 0])
        for a, b in zip(starts, [*starts[1:], len(self.ids)]):
            listed = ",".join(map(str, self.ids[a:b].tolist()))
            node = self.last[a]
            ends[node] = listed if self.shared[node] else hashlib.sha256(listed.encode()).hexdigest()
        above = [keys.get(p) for p in self.parent.tolist()]
        above[0] = None
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((
            self.shared, np.full(len(self.node), shard), [keys.get(v) for v in range(len(self.node))], above,
            self.conv_id, self.depth, self.conv_id[self.parent], self.n_convs, self.n_children, self.n_leaves,
            self.saved_tokens, self.words, ends), NODES)], schema=NODES)


def sharded(limit: int):
    """A function for the sorted conversations of a partition that gives the nodes of each shard."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, paths, turns = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for conv, path in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist()):
                ids.append(conv)
                paths.append(path)
                turns += len(path) // TURN_BYTES + 1
                if turns >= limit:
                    yield Shard(np.array(ids), paths).rows(shard)
                    shard, ids, paths, turns = shard + 1, [], [], 0
        if ids:
            yield Shard(np.array(ids), paths).rows(shard)
    return nodes


def merged_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the parts of nodes that shards share, sorted by key and shard."""
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    found: list[dict] = []
    ends = None
    for batch in batches:
        for part in batch.to_pylist():
            if not found or found[-1]["key"] != part["key"]:
                if found:
                    found[-1]["ends"] = ends.hexdigest()
                ends, listed = hashlib.sha256(), False
                found.append(part)
            else:
                node = found[-1]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in sums:
                    node[name] += part[name]
            # The list may be long, so it is digested part by part.
            if part["ends"]:
                ends.update(("," if listed else "").encode() + part["ends"].encode())
                listed = True
            part["ends"] = None
    if not found:
        return
    found[-1]["ends"] = ends.hexdigest()
    place = {node["key"]: node for node in found}
    for node in found:
        if node["above"] is not None:
            place[node["above"]]["n_children"] += 1
    # Shards have summed up all nodes that are theirs alone; those on the edges remain to be added.
    added = {node["key"]: [int(node["n_children"] == 0), (node["n_convs"] - 1) * node["words"]] for node in found}
    for node in sorted(found, key=lambda n: -n["depth"]):
        leaves, words = added[node["key"]]
        node["n_leaves"] += leaves
        node["saved_tokens"] += words
        above = place.get(node["above"])
        node["parent_conv_id"] = above and above["conv_id"]
        if above:
            added[above["key"]][0] += leaves
            added[above["key"]][1] += words
    for at in range(0, len(found), 10_000):
        yield pa.RecordBatch.from_pylist(found[at:at + 10_000], schema=NODES)


def shared_beginnings(turns: DataFrame, ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id (not null), turn, role and text, a missing role or text being
    empty; ``ids`` (conv_id) may name conversations without turns. A node has
    ``conv_id``, its smallest member; ``depth``, its number of turns;
    ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs``,
    ``n_children`` and ``n_leaves``, the nodes without children in its subtree;
    ``saved_tokens``, the words that need not be read again if every beginning
    in its subtree is read once; and ``ends_sha256``, the digest of the ids of
    conversations that end here. Equal conversations are members of the same
    nodes. Other columns are left out. An empty table gives an empty result.
    """
    schema = ("shared boolean, shard long, key binary, above binary, conv_id long, depth long, parent_conv_id long, "
              "n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends string")
    paths = conversation_paths(turns, ids).select(F.col("conv_id").cast("long"), "path")
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = saved(sorted_paths.mapInArrow(sharded(shard_turns), schema), "beginnings")
    parts = nodes.where("shared")
    edges = saved(parts.repartition(1).sortWithinPartitions("key", "shard").mapInArrow(merged_edges, schema), "edges")
    # Nodes below an edge learn its smallest member, each from its own shard's copy.
    known = (parts.select("shard", F.col("key").alias("above"))
             .join(edges.select(F.col("key").alias("above"), F.col("conv_id").alias("parent")), "above"))
    inner = (nodes.where("not shared").join(known, ["shard", "above"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent", "parent_conv_id")))
    columns = [*NODE_COLUMNS, F.col("ends").alias("ends_sha256")]
    return inner.select(*columns).union(edges.select(*columns))
