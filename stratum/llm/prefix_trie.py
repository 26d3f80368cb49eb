"""Which conversations begin alike: a trie of turns with counts and savings per node.

Each node stands for a distinct beginning, a sequence of turns.  Its counts tell
how many conversations share it, how it branches, and how many characters a cache
of shared prefixes saves.

A turn becomes a short key and a conversation the string of its keys.  These
strings are range-partitioned in order, so that conversations with a common
beginning lie together however many there are.  Every task packs its stretch,
shard by shard, into a double-array trie: the child of node ``s`` by turn ``t`` is
slot ``BASE[s] + t`` if ``CHECK`` of that slot is ``s``.  Walking the
conversations through the arrays gives the nodes and their counts.

Only nodes on the first and the last conversation of a shard can continue in
another shard.  These few are merged globally, and sums over their subtrees are
added up by doubling: after round ``i`` a node knows the sums of all nodes less
than ``2 ** i`` below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import stored

#: Bytes of a turn's key: a digest of role and text, then the text's code points.
KEY_BYTES, LENGTH_BYTES = 20, 4
#: Conversations and bytes of keys that are packed into one trie.
SHARD_ROWS, SHARD_BYTES = 50_000, 16 << 20
#: Free slots tried for a node with several children before its children go to the end of the arrays.
TRIES = 64
#: Merged nodes up to which they are sent to every executor instead of being shuffled.
BROADCAST_NODES = 100_000

NODES = (
    "open boolean, node binary, parent binary, parent_conv_id long, conv_id long, depth long, chars long, n_convs long, "
    "n_children long, n_leaves long, saved_chars long, first_end long, ends string"
)
NO_ENDS = hashlib.sha256().hexdigest()


class DoubleArray:
    """BASE and CHECK arrays of a trie whose root is slot 0 and whose labels are 0, 1, 2, ..."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0], self.size, self.low = 0, 1, 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, n: int) -> np.ndarray:
        """At least ``n`` free slots in order, the last of them beyond all that are taken."""
        window = self.check[self.low : min(self.size, self.low + 4 * n)]
        found = self.low + np.flatnonzero(window < 0)
        if not len(found):
            self.low += len(window)
        return np.concatenate([found, np.arange(self.size, self.size + n)])

    def _take(self, parents: np.ndarray | int, slots: np.ndarray) -> None:
        self.size = max(self.size, int(slots.max()) + 1)
        self._reserve(self.size)
        self.check[slots] = parents

    def add(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Give nodes their children: pairs sorted by parent, all children of a parent at once."""
        starts = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(np.append(starts, len(parents)))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
            of_node = np.sort(labels[start : start + size])
            shifts = of_node - of_node[0]
            self._reserve(self.size + TRIES + int(shifts[-1]) + 1)
            slots = next(slot for slot in self._free(TRIES) if slot == self.size or (self.check[slot + shifts] < 0).all()) + shifts
            self.base[parents[start]] = slots[0] - of_node[0]
            self._take(parents[start], slots)
        single = starts[sizes == 1]
        if len(single):
            slots = self._free(len(single))[: len(single)]
            self._take(parents[single], slots)
            self.base[parents[single]] = slots - labels[single]

    def walk(self, labels: np.ndarray) -> list[int]:
        """The nodes on a path from the root, which must exist."""
        nodes = [0]
        for label in labels.tolist():
            nodes.append(int(self.base[nodes[-1]]) + label)
        return nodes


def _prefix_digests(path: bytes) -> list[bytes]:
    digest, found = hashlib.blake2b(digest_size=16), [b""]
    for at in range(0, len(path), KEY_BYTES):
        digest.update(path[at : at + KEY_BYTES])
        found.append(digest.copy().digest())
    return found


def pack_shard(paths: list[bytes], conv_ids: np.ndarray) -> pa.RecordBatch:
    """The nodes of some conversations, which are sorted by path and id, as rows of ``NODES``.

    Nodes that may continue in another shard are ``open``: a digest names them,
    their sums leave out themselves and each other, and ``ends`` lists the ids
    that end at them.  Other nodes are final, and ``ends`` is that list's digest.
    """
    starts = np.array([i for i, path in enumerate(paths) if i == 0 or path != paths[i - 1]])
    stops = np.append(starts[1:], len(paths))
    distinct = [paths[i] for i in starts]
    depths = np.array([len(path) // KEY_BYTES for path in distinct])
    offsets = np.cumsum(depths) - depths
    keys = np.frombuffer(b"".join(distinct), np.uint8).reshape(-1, KEY_BYTES)
    labels = np.unique(keys.view(f"S{KEY_BYTES}").ravel(), return_inverse=True)[1]
    lengths = np.ascontiguousarray(keys[:, -LENGTH_BYTES:]).view(">u4").ravel().astype(np.int64)

    trie, reached, walking = DoubleArray(), np.zeros(len(distinct), np.int64), np.arange(len(distinct))
    levels, chars_of = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    for depth in range(int(depths.max())):
        walking = walking[depths[walking] > depth]
        turns, parents = offsets[walking] + depth, reached[walking]
        new = np.append(True, (parents[1:] != parents[:-1]) | (labels[turns[1:]] != labels[turns[:-1]]))
        trie.add(parents[new], labels[turns[new]])
        reached[walking] = trie.base[parents] + labels[turns]
        levels.append(reached[walking[new]])
        chars_of.append(lengths[turns[new]])
    slots, chars = np.concatenate(levels), np.zeros(trie.size, np.int64)
    chars[slots] = np.concatenate(chars_of)

    names: dict[int, bytes] = {}
    for i in (0, len(distinct) - 1):
        names |= zip(trie.walk(labels[offsets[i] : offsets[i] + depths[i]]), _prefix_digests(distinct[i]), strict=True)
    is_open = np.zeros(trie.size, bool)
    is_open[list(names)] = True

    n_convs, children, leaves, saved = np.zeros((4, trie.size), np.int64)
    first = np.full(trie.size, np.iinfo(np.int64).max)
    n_convs[reached], first[reached] = stops - starts, conv_ids[starts]
    for level in reversed(levels[1:]):
        np.add.at(n_convs, trie.check[level], n_convs[level])
        np.minimum.at(first, trie.check[level], first[level])
        closed = level[~is_open[level]]
        leaves[closed] += children[closed] == 0
        saved[closed] += (n_convs[closed] - 1) * chars[closed]
        for sums, values in ((children, 1), (leaves, leaves[closed]), (saved, saved[closed])):
            np.add.at(sums, trie.check[closed], values)

    listed = {node: ",".join(map(str, conv_ids[i:j].tolist())) for node, i, j in zip(reached.tolist(), starts, stops, strict=True)}
    first_end = {node: int(conv_ids[i]) for node, i in zip(reached.tolist(), starts, strict=True)}
    rows = []
    for node, depth in zip(slots.tolist(), np.repeat(np.arange(len(levels)), list(map(len, levels))).tolist(), strict=True):
        parent = int(trie.check[node]) if depth else None
        if is_open[node]:
            ends = listed.get(node)
        else:
            ends = hashlib.sha256(listed[node].encode()).hexdigest() if node in listed else NO_ENDS
        above = None if parent is None or parent in names else int(first[parent])
        rows.append((node in names, names.get(node), names.get(parent), above, depth, first_end.get(node), ends))
    is_open_, node_, parent_, above_, depth_, first_end_, ends_ = map(list, zip(*rows, strict=True))
    whole = pa.int64()
    return pa.RecordBatch.from_arrays(
        [
            pa.array(is_open_), pa.array(node_, pa.binary()), pa.array(parent_, pa.binary()), pa.array(above_, whole),
            pa.array(first[slots]), pa.array(depth_, whole), *(pa.array(x[slots]) for x in (chars, n_convs, children, leaves, saved)),
            pa.array(first_end_, whole), pa.array(ends_, pa.string()),
        ],
        [column.split()[0] for column in NODES.split(", ")],
    )


def _packed(batches: Iterator[pa.RecordBatch], shard_rows: int) -> Iterator[pa.RecordBatch]:
    paths: list[bytes] = []
    conv_ids: list[int] = []
    size = 0
    for batch in batches:
        for path, conv_id in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            paths.append(path)
            conv_ids.append(conv_id)
            size += len(path)
            if len(paths) >= shard_rows or size >= SHARD_BYTES:
                yield pack_shard(paths, np.array(conv_ids))
                paths, conv_ids, size = [], [], 0
    if paths:
        yield pack_shard(paths, np.array(conv_ids))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its lists of ids, which follow one another in order."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for of_node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if of_node == node:
                digest.update(b",")
            else:
                if digest:
                    yield row()
                node, digest = of_node, hashlib.sha256()
            digest.update(ends.encode())
    if digest:
        yield row()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and ``path``, the keys of its turns in order, of every conversation."""
    text, role = (F.coalesce(name, F.lit("")) for name in ("text", "role"))
    key = F.concat(F.md5(F.concat(F.md5(role), text)), F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", key.alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    path = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["key"]), ""))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))


def _subtree_sums(nodes: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``nodes`` (node, parent, depth) with ``columns`` summed over all nodes below and the node itself."""
    depth, reach = nodes.agg(F.max("depth")).first()[0] or 0, 1
    sums = nodes.select("node", F.col("parent").alias("up"), *columns)
    while reach <= depth:
        gained = sums.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(*(F.sum(name).alias(f"_{name}") for name in columns))
        further = sums.select(F.col("node").alias("up"), F.col("up").alias("next"))
        more = [(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in columns]
        sums = stored(sums.join(gained, "node", "left").join(further, "up", "left").select("node", F.col("next").alias("up"), *more))
        reach *= 2
    return nodes.drop(*columns).join(sums.drop("up"), "node")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is named by ``conv_id``, its smallest member, and ``depth``; the root,
    which has no turn, has depth 0 and no ``parent_conv_id``.  ``n_convs`` counts
    the members, ``n_children`` the branches, ``n_leaves`` the childless nodes of
    the subtree, and ``saved_chars`` the code points of last turns that all nodes
    of the subtree hold more than once.  ``ends_sha256`` digests the ascending,
    comma-joined ids of the members that have no further turn.

    Turns are ordered by ``turn``, null first, those of equal number by content.
    Null roles and texts are empty, and turns without a conv_id are left out.
    ``conversations`` adds ids that may have no turns.  Without any conversation
    there are no nodes.  The turns' keys of one conversation must fit in memory.
    """
    paths = conversation_paths(turns, conversations)
    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(sorted_paths.mapInArrow(lambda batches: _packed(batches, shard_rows), NODES), "trie-nodes")

    merged = nodes.where("open").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_chars")),
    )
    merged = stored(merged, "trie-merged")
    among_them = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    merged = merged.join(among_them, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
    merged = _subtree_sums(stored(merged.withColumns({
        "n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"),
        "saved_chars": F.col("saved_chars") + (F.col("n_convs") - 1) * F.col("chars"),
    })), ("n_leaves", "saved_chars"))
    lists = nodes.where("open AND ends IS NOT NULL").select("node", "first_end", "ends").repartition("node")
    ends = lists.sortWithinPartitions("node", "first_end").mapInArrow(_digested, "node binary, ends_sha256 string")
    merged = stored(merged.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))

    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"))
    if merged.count() <= BROADCAST_NODES:
        above = F.broadcast(above)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    closed = nodes.where("NOT open").withColumnRenamed("ends", "ends_sha256")
    below_merged = closed.where("parent IS NOT NULL").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    below_merged = below_merged.join(above, "parent", "left").withColumnRenamed("of_parent", "parent_conv_id")
    return closed.where("parent IS NULL").select(*columns).union(below_merged.select(*columns))
