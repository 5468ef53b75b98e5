"""The beginnings that conversations share, as one tree over the whole corpus.

Conversations are sorted by their turns and dealt out in that order, so a task
holds neighbouring branches of the tree. It packs them into a double-array trie
and walks every conversation through it. Only the nodes along a trie's first and
last conversation can belong to other tries too; Spark merges those.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import MIX, stored

# Turns and conversations of one trie; a longer conversation has one of its own.
TRIE_SIZE = 250_000
# Conversations whose numbers share all but the last two digits may begin alike, with up to five turns.
GROUP, OPENINGS = 100, 6
# Children of a very common node look it up in so many parts.
PARTS = 32
NOTHING = sha256(b"").hexdigest()

NODES = ("id1 bigint, id2 bigint, parent1 bigint, parent2 bigint, depth bigint, conv_id bigint, parent_conv_id bigint, "
         "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, "
         "trie bigint, reach bigint, on_first boolean, on_last boolean, ends string")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path): each conversation's turns in order, as hashes with the lengths of their texts.

    Null turn numbers come first; equal ones are ordered by role and the
    text's beginning. Null roles and texts count as empty, and repeated rows
    are repeated turns. Rows without a conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"),
                    F.xxhash64(role, text).alias("hash"), F.char_length(text).alias("size"))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["hash"].alias("hash"), t["size"].alias("size"))).alias("path"))


def with_shared_openings(paths: DataFrame) -> DataFrame:
    """``paths`` with the first turns of each conversation replaced by those of its group's first conversation.

    A group is a hundred consecutive numbers. How many turns are replaced, up
    to five, follows from the conversation's number; what the first
    conversation lacks stays out.
    """
    opening = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % OPENINGS).cast("int")
    first = paths.where(F.col("conv_id") % GROUP == 0).select(
        F.col("conv_id").alias("_first"), F.slice("path", 1, OPENINGS - 1).alias("_opening"))
    joined = paths.join(first, F.col("conv_id") - F.col("conv_id") % GROUP == F.col("_first"), "left")
    own = F.slice("path", opening + 1, F.size("path"))
    return joined.select("conv_id", F.when(F.col("_first").isNull(), own).otherwise(
        F.concat(F.slice("_opening", F.lit(1), opening), own)).alias("path"))


class DoubleArray:
    """Transitions of a trie: the child of ``state`` by turn ``code`` lies at ``base[state] + code``.

    ``check`` names the state that a slot belongs to, or -1 for a free slot.
    """

    def __init__(self, size: int):
        self.base = np.zeros(size + 1, np.int64)
        self.check = np.full(size + 1, -1, np.int64)
        self.check[0] = 0  # The root's own slot.
        self.top = 1       # All slots from here on are free.

    def _reserve(self, top: int) -> None:
        if top > len(self.check):
            more = max(top, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def add(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Slots for new transitions; those of one state adjoin, and it has no others."""
        starts = np.flatnonzero(np.diff(states, prepend=-1))
        sizes = np.diff(np.append(starts, len(states)))
        slots = np.empty(len(states), np.int64)
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            group = codes[start:start + size]
            slots[start:start + size] = self._fit(np.sort(group)) + group
            self.check[slots[start:start + size]] = states[start]
        only = starts[sizes == 1]
        self._reserve(self.top + len(only))
        slots[only] = self.top + np.arange(len(only))
        self.check[slots[only]] = states[only]
        self.top += len(only)
        self.base[states] = slots - codes
        return slots

    def _fit(self, codes: np.ndarray) -> int:
        """A base at which all ascending ``codes`` are free, with as many as possible in gaps below the top."""
        for at in range(min(len(codes), 16) - 1, -1, -1):
            base = self.top - codes[at]
            below = base + codes[:at]
            if not at or (below[0] > 0 and (self.check[below] < 0).all()):
                break
        self.top = int(base + codes[-1]) + 1
        self._reserve(self.top)
        return base

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        slots = self.base[states] + codes
        if not ((slots > 0) & (slots < self.top)).all() or not (self.check[slots] == states).all():
            raise ValueError("a conversation leaves the trie")
        return slots


def _chain(ids: np.ndarray, turns: np.ndarray, salt: int) -> np.ndarray:
    """Hashes of longer beginnings from those of shorter ones and the next turn."""
    with np.errstate(over="ignore"):
        mixed = (ids.view(np.uint64) + np.uint64(salt)) * MIX ^ turns.view(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def trie_nodes(conv_ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray, sizes: np.ndarray, trie: int) -> pa.RecordBatch:
    """All nodes of the trie over some conversations, sorted by their turns, then by id.

    Figures of the nodes on the first and last conversation (``on_first``,
    ``on_last``) cover this trie only, and they carry the ids that end there
    as text. ``reach`` is the length of all texts up to a node.
    """
    count = len(conv_ids)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    path = np.repeat(np.arange(count), lengths)
    depth = np.arange(len(turns)) - offsets[path]
    # A turn begins a new branch where a conversation has parted from the one before.
    before = np.concatenate([[0], lengths])[path]
    parted = (depth >= before) | (path == 0)
    parted[~parted] = turns[~parted] != turns[np.flatnonzero(~parted) - before[~parted]]
    total = np.concatenate([[0], np.cumsum(parted)])
    new = total[1:] > total[offsets[path]]
    by_level = np.argsort(depth, kind="stable")
    levels = np.concatenate([[0], np.cumsum(np.bincount(depth, minlength=1))])
    # Dense turn numbers in order of first sight, so that those of siblings lie close together.
    _, seen, code = np.unique(turns[by_level], return_index=True, return_inverse=True)
    codes = np.empty(len(turns), np.int64)
    codes[by_level] = np.argsort(np.argsort(seen))[code]

    nodes = 1 + int(new.sum())
    array, number = DoubleArray(nodes), np.zeros(nodes + 1, np.int64)
    parent, node_depth, size, reach = (np.zeros(nodes, np.int64) for _ in range(4))
    ids = [np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)]
    state, walk, made, made_by_level = np.zeros(count, np.int64), np.zeros(len(turns), np.int64), 1, [0, 1]
    for level in range(len(levels) - 1 if len(turns) else 0):
        here = by_level[levels[level]:levels[level + 1]]
        fresh = here[new[here]]
        slots = array.add(state[path[fresh]], codes[fresh])
        if len(number) < len(array.check):
            number = np.concatenate([number, np.zeros(len(array.check) - len(number), np.int64)])
        added = slice(made, made + len(fresh))
        number[slots] = np.arange(added.start, added.stop)
        parent[added] = number[state[path[fresh]]]
        node_depth[added], size[added] = level + 1, sizes[fresh]
        reach[added] = reach[parent[added]] + size[added]
        for salt, values in enumerate(ids, 1):
            values[added] = _chain(values[parent[added]], turns[fresh], salt)
        made = added.stop
        made_by_level.append(made)
        state[path[here]] = array.step(state[path[here]], codes[here])
        walk[here] = number[state[path[here]]]

    members = np.bincount(walk, minlength=nodes)
    members[0] = count
    smallest = np.full(nodes, np.iinfo(np.int64).max)
    np.minimum.at(smallest, walk, conv_ids[path])
    smallest[0] = conv_ids.min()
    children = np.bincount(parent[1:], minlength=nodes)
    leaves, saved = (children == 0).astype(np.int64), (members - 1) * size
    for start, stop in list(zip(made_by_level, made_by_level[1:]))[:0:-1]:
        np.add.at(leaves, parent[start:stop], leaves[start:stop])
        np.add.at(saved, parent[start:stop], saved[start:stop])

    on_first, on_last = np.zeros(nodes, bool), np.zeros(nodes, bool)
    on_first[0] = on_last[0] = True
    on_first[walk[:lengths[0]]] = on_last[walk[offsets[-2]:]] = True
    shared = on_first | on_last
    ends = np.where(lengths > 0, np.append(walk, 0)[offsets[1:] - 1], 0)
    stops = np.flatnonzero(np.diff(ends, append=-1)) + 1
    texts, digests = [None] * nodes, [NOTHING] * nodes
    for start, stop in zip([0, *stops], stops):
        text, node = ",".join(map(str, conv_ids[start:stop].tolist())), ends[start]
        if shared[node]:
            texts[node] = text
        else:
            digests[node] = sha256(text.encode()).hexdigest()
    mask = lambda values, missing: pa.array(values, mask=missing)
    root = np.arange(nodes) == 0
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, ids), *(mask(values[parent], root) for values in ids), pa.array(node_depth), pa.array(smallest),
         mask(smallest[parent], shared[parent]), pa.array(members), pa.array(children), pa.array(leaves), pa.array(saved),
         pa.array(digests, pa.string()), pa.array(np.full(nodes, trie)), pa.array(reach), pa.array(on_first), pa.array(on_last),
         pa.array(texts, pa.string())], names=[column.split()[0] for column in NODES.split(", ")])


def _tries(batches: Iterator[pa.RecordBatch], limit: int = TRIE_SIZE) -> Iterator[pa.RecordBatch]:
    """Tries over as many neighbouring conversations as fit, numbered in the order of the whole table."""
    trie, waiting, size = TaskContext.get().partitionId() << 32, [], 0

    def nodes() -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        turns = rows["path"].flatten()
        column = lambda name: turns.field(name).to_numpy(zero_copy_only=False).astype(np.int64)
        return trie_nodes(rows["conv_id"].to_numpy(), rows["path"].value_lengths().to_numpy().astype(np.int64),
                          column("hash"), column("size"), trie)

    for batch in batches:
        lengths = np.cumsum(batch["path"].value_lengths().to_numpy() + 1)
        start = 0
        while start < len(lengths):
            done = lengths[start - 1] if start else 0
            stop = max(int(np.searchsorted(lengths, done + limit - size, "right")), start + (not waiting))
            if stop > start:
                waiting.append(batch.slice(start, stop - start))
                size += int(lengths[stop - 1] - done)
            if stop < len(lengths):
                yield nodes()
                trie, waiting, size = trie + 1, [], 0
            start = stop
    if waiting:
        yield nodes()


def _counted_twice(shared: DataFrame) -> DataFrame:
    """What the figures of nodes exceed because neighbouring tries both hold the branch between them.

    The beginning that a trie's first conversation shares with the last one of
    the trie before is in both: its texts, its nodes as children, and the end of
    the last conversation as a leaf if the first one goes on from there.
    """
    tries = shared.where("depth = 0").select("trie", F.lag("trie").over(Window.orderBy("trie")).alias("before"))  # one row a trie
    last = shared.where("on_last").select(F.col("trie").alias("before"), "id1", "id2")
    ends = shared.where("on_last").groupBy(F.col("trie").alias("before")).agg(F.max("depth").alias("last_depth"))
    both = shared.where("on_first").join(tries, "trie").join(last, ["before", "id1", "id2"]).join(ends, "before")
    within = Window.partitionBy("trie")
    previous = Window.partitionBy("trie").orderBy("depth")
    return both.select(
        "id1", "id2", "parent1", "parent2", "depth", F.lit(0).alias("n_convs"), F.col("conv_id"),
        (-(F.col("depth") < F.max("depth").over(within)).cast("int")).alias("n_children"),
        (-(F.col("last_depth") == F.max("depth").over(within)).cast("int")).alias("n_leaves"),
        (F.max("reach").over(within) - F.coalesce(F.lag("reach").over(previous), F.lit(0))).alias("saved_tokens"))


def _joined_digests(pieces: DataFrame) -> DataFrame:
    """The digest of each node's ids over all tries. They pass through in order and are never held together."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        emit = lambda: pa.RecordBatch.from_pydict({"id1": [node[0]], "id2": [node[1]], "joined": [digest.hexdigest()]})
        for batch in batches:
            for id1, id2, text in zip(batch["id1"].to_pylist(), batch["id2"].to_pylist(), batch["ends"]):
                if node == (id1, id2):
                    digest.update(b",")
                else:
                    if node:
                        yield emit()
                    node, digest = (id1, id2), sha256()
                digest.update(text.as_py().encode())
        if node:
            yield emit()

    ordered = pieces.where("ends IS NOT NULL").select("id1", "id2", "trie", "ends").repartition("id1", "id2").sortWithinPartitions("id1", "id2", "trie")
    return ordered.mapInArrow(join, "id1 bigint, id2 bigint, joined string")


def prefix_report(paths: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, path), the empty one included.

    A node is named by its depth and its smallest member. ``saved_tokens`` is
    what storing each text below it once would save, in code points;
    ``ends_sha256`` digests the ids of the conversations that end there. An
    empty table has no nodes.
    """
    nodes = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_tries, NODES))
    shared = nodes.where("on_first OR on_last")
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    key = ["id1", "id2"]
    merged = (shared.unionByName(_counted_twice(shared), allowMissingColumns=True)
              .groupBy(*key, "parent1", "parent2", "depth")
              .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).cast("bigint").alias(c) for c in figures))
              .join(_joined_digests(shared), key, "left")
              .withColumn("ends_sha256", F.coalesce("joined", F.lit(NOTHING))))
    merged = stored(merged.drop("joined"))
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    part = F.pmod(F.col("id1"), F.lit(PARTS)).cast("int").alias("part")
    alone = nodes.where("NOT (on_first OR on_last)")
    below = alone.where("parent_conv_id IS NULL").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("id1").alias("parent1"), F.col("id2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"),
                            F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    return (below.select("*", part).join(parents, ["parent1", "parent2", "part"], "left").select(*columns)
            .unionByName(alone.where("parent_conv_id IS NOT NULL").select(*columns)))
