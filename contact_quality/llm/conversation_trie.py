"""A prefix tree of conversations: which openings are shared, and what caching them saves.

Every distinct sequence of first turns is a node; conversations that begin with it are its
members.  The tree of a whole corpus is built in shards:

1. A turn becomes a digest of its role and text and the length of the text, so texts are
   read once and not moved.  A conversation is the sequence of its turns.
2. Equal conversations become one sequence with a count.
3. Sequences are put in order over all tasks.  Runs of neighbours are shards, so most
   nodes lie in one shard alone.
4. In a shard, turns are numbered by a dictionary and the sequences inserted into a ternary
   search tree, each time the median of those left, which keeps it balanced.  One
   pass from the last node to the first adds up members, leaves and savings.
5. Only nodes on a shard's first or last sequence can go on in the next one.  These
   few are merged in order, with a stack as high as the longest conversation.

Defined results: a null role or text counts as empty; turns with equal numbers come in an order
fixed by their content, those without number first; repeated rows are repeated turns;
rows without a conversation id are left out; without conversations there are no nodes, not
even a root.  A conversation is held as 20 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contact_quality.session import new_run_dir

#: Bytes of a turn: its digest, and the length of its text.
DIGEST, TURN = 16, 20
#: Turns in a shard.
SHARD_TURNS = 200_000

NO_ENDS = hashlib.sha256(b"").hexdigest()
NUMBERS = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: Nodes of shards: ``slot`` is the place of one that may go on in the next shard, ``up_slot``
#: that of the parent if the parent may.
NODES = f"shard long, slot long, up_slot long, parent_conv_id long, {NUMBERS}, turn binary, ends_sha256 string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, the sequence of its turns (``path``) and a digest of that (``name``)."""
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    digest = F.left(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), F.lit(2 * DIGEST))
    turn = F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * (TURN - DIGEST), "0"))
    rows = turns.select(
        "conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", turn.alias("code")).alias("turn")
    )
    if conversations is not None:  # those without turns count too
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("turn")), lambda x: x["code"])
    path = F.unhex(F.array_join(codes, ""))
    paths = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(path.alias("path"))
    return paths.select(F.col("conv_id").cast("long"), "path", F.unhex(F.sha2("path", 256)).alias("name"))


def equal_conversations(paths: DataFrame) -> DataFrame:
    """name, smallest conv_id, copies and the digest of all ids of each distinct sequence.

    Ids are joined in runs first, so that many equal conversations are few rows.
    """

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(*[x.to_pylist() for x in batch.columns], strict=True)
            runs = [(name, [x[1] for x in rows]) for name, rows in groupby(pairs, lambda x: x[0])]
            yield pa.RecordBatch.from_pydict(
                {
                    "name": pa.array([x[0] for x in runs], pa.binary()),
                    "conv_id": pa.array([x[1][0] for x in runs], pa.int64()),
                    "copies": pa.array([len(x[1]) for x in runs], pa.int64()),
                    "ids": pa.array([",".join(map(str, x[1])) for x in runs], pa.string()),
                }
            )

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, None
        for batch in _with_end(batches):
            done = []
            rows = [None] if batch is None else zip(*[x.to_pylist() for x in batch.columns], strict=True)
            for row in rows:
                if last is not None and (row is None or row[0] != last[0]):
                    done.append((*last, seen.hexdigest()))
                    last = None
                if row is not None and last is None:
                    last, seen = row[:3], hashlib.sha256(row[3].encode())
                elif row is not None:
                    last = (*last[:2], last[2] + row[2])
                    seen.update(b"," + row[3].encode())
            yield _batch(done, "name binary, conv_id long, copies long, ends_sha256 string")

    by_name = paths.select("name", "conv_id").repartitionByRange("name", "conv_id")
    runs = by_name.sortWithinPartitions("name", "conv_id").mapInArrow(
        join, "name binary, conv_id long, copies long, ids string"
    )
    return runs.repartition("name").sortWithinPartitions("name", "conv_id").mapInArrow(
        digest, "name binary, conv_id long, copies long, ends_sha256 string"
    )


def _with_end(batches: Iterable) -> Iterator:
    yield from batches
    yield None


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    names = [column.split() for column in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    arrays = [pa.array(x, kinds[kind]) for x, (_, kind) in zip(columns, names, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in names])


def medians(count: int) -> Iterator[int]:
    """All numbers below ``count``, each the median of those left between earlier ones."""
    ranges = deque([(0, count)])
    while ranges:
        low, high = ranges.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class TurnTree:
    """A ternary search tree over numbered turns; node 0 is the root without a turn.

    ``lower`` and ``higher`` lead to other turns after the same opening, ``down`` to a turn
    that follows, and ``up`` back to the opening.
    """

    def __init__(self):
        self.turn, self.lower, self.higher, self.down = [-1], [0], [0], [0]
        self.up, self.depth, self.first, self.members, self.ends = [-1], [0], [None], [0], [None]

    def _new(self, turn: int, up: int) -> int:
        for column, value in (
            (self.turn, turn), (self.lower, 0), (self.higher, 0), (self.down, 0), (self.up, up),
            (self.depth, self.depth[up] + 1), (self.first, None), (self.members, 0), (self.ends, None),
        ):
            column.append(value)
        return len(self.turn) - 1

    def _follow(self, node: int, turn: int) -> int:
        """The node for ``turn`` after an opening; it is made if it isn't there."""
        links, at = self.down, node
        while links[at]:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.lower if turn < self.turn[at] else self.higher
        links[at] = new = self._new(turn, node)
        return new

    def insert(self, turns: list[int], conv_id: int, copies: int, ends: str) -> list[int]:
        """Add equal conversations; return the nodes that they pass."""
        passed = [0]
        for turn in turns:
            passed.append(self._follow(passed[-1], turn))
        for node in passed:
            self.members[node] += copies
            if self.first[node] is None or conv_id < self.first[node]:
                self.first[node] = conv_id
        self.ends[passed[-1]] = ends
        return passed


def shard_nodes(shard: int, sequences: list[tuple]) -> list[tuple]:
    """Rows of ``NODES`` for ordered sequences (path, conv_id, copies, digest of ids).

    Nodes with a slot hold only what the others below them add up to.
    """
    turns, number = np.unique(
        np.frombuffer(b"".join(x[0] for x in sequences), f"V{TURN}"), return_inverse=True
    )
    codes = turns.tobytes()
    lengths = np.frombuffer(codes, np.uint8).reshape(-1, TURN)[:, DIGEST:].copy().view(">u4").ravel().tolist()
    bounds = np.cumsum([0, *(len(x[0]) // TURN for x in sequences)]).tolist()
    number = number.tolist()
    tree, edges = TurnTree(), {}
    for at in medians(len(sequences)):
        passed = tree.insert(number[bounds[at] : bounds[at + 1]], *sequences[at][1:])
        if at in (0, len(sequences) - 1):
            edges[at] = passed
    # In the order of the sequences: the first one's nodes, then those of the last alone.
    slots = {node: slot for slot, node in enumerate(dict.fromkeys(edges[0] + edges[len(sequences) - 1]))}
    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    rows = []
    for node in range(size - 1, -1, -1):
        up, slot = tree.up[node], slots.get(node)
        code = b""
        if slot is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (tree.members[node] - 1) * lengths[tree.turn[node]]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
        elif node:
            code = codes[TURN * tree.turn[node] :][:TURN]
        up_slot = slots.get(up)
        rows.append(
            (
                shard, slot, up_slot, tree.first[up] if node and up_slot is None else None, tree.first[node],
                tree.depth[node], tree.members[node], children[node], leaves[node], saved[node], code,
                tree.ends[node] or NO_ENDS,
            )
        )
    return rows


def trees_of_shards(sequences: DataFrame) -> DataFrame:
    """The nodes of every shard of (path, conv_id, copies, ends_sha256)."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in _with_end(batches):
            for row in zip(*[x.to_pylist() for x in batch.columns], strict=True) if batch else ():
                held.append(row)
                size += len(row[0]) // TURN
                if size >= SHARD_TURNS:
                    yield _batch(shard_nodes(shard, held), NODES)
                    shard, held, size = shard + 1, [], 0
        if held:
            yield _batch(shard_nodes(shard, held), NODES)

    ordered = sequences.select("path", "conv_id", "copies", "ends_sha256").repartitionByRange("path")
    return ordered.sortWithinPartitions("path").mapInArrow(build, NODES)


@dataclass
class OpenNode:
    """A node that the next shard may add to; ``places`` are its (shard, slot)."""

    turn: bytes
    up_slot: int | None
    sums: list[int]  # members, children, leaves and savings
    conv_id: int
    ends: str = NO_ENDS
    places: list[tuple[int, int]] = field(default_factory=list)


MERGED = f"shard long, slot long, up_slot long, {NUMBERS}, ends_sha256 string, whole boolean"


def merge_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the nodes with slots, which come by shard and slot.

    One row per shard and slot gives the node's smallest conv_id; the first of a node,
    marked ``whole``, also all its numbers.
    """
    stack: list[OpenNode] = []

    def close(depth: int) -> Iterator[tuple]:
        while len(stack) > depth:
            node = stack.pop()
            members, children, leaves, saved = node.sums
            saved += (members - 1) * int.from_bytes(node.turn[DIGEST:], "big")
            leaves = leaves or 1
            if stack:
                above = stack[-1].sums
                above[1], above[2], above[3] = above[1] + 1, above[2] + leaves, above[3] + saved
            for at, (shard, slot) in enumerate(node.places):
                numbers = (node.conv_id, len(stack), members, children, leaves, saved)
                yield (shard, slot, node.up_slot, *numbers, node.ends, at == 0)

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            depth, own = row["depth"], [row[x] for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
            if len(stack) <= depth or stack[depth].turn != row["turn"]:
                done += close(depth)
                stack.append(OpenNode(row["turn"], row["up_slot"], [0] * 4, row["conv_id"]))
            node = stack[depth]
            node.sums = [a + b for a, b in zip(node.sums, own, strict=True)]
            node.conv_id = min(node.conv_id, row["conv_id"])
            node.places.append((row["shard"], row["slot"]))
            if row["ends_sha256"] != NO_ENDS:
                node.ends = row["ends_sha256"]
        yield _batch(done, MERGED)
    yield _batch(list(close(0)), MERGED)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in (conv_id, turn, role, text).

    ``conversations`` may name more ids: those that aren't in ``turns`` have none.
    A node is told by its smallest member and its depth.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "conversation-trie")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    paths = saved(conversation_paths(turns, conversations), "paths")
    distinct = equal_conversations(paths).drop("name").join(paths.drop("name"), "conv_id")
    nodes = saved(trees_of_shards(distinct), "shards")
    edges = nodes.where(F.col("slot").isNotNull()).drop("parent_conv_id")
    merged = saved(edges.coalesce(1).sortWithinPartitions("shard", "slot").mapInArrow(merge_edges, MERGED), "edges")

    numbers = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where(F.col("slot").isNull())
    settled = inner.where(F.col("up_slot").isNull()).select("conv_id", "depth", "parent_conv_id", *numbers)
    parents = merged.select("shard", F.col("slot").alias("up_slot"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["shard", "up_slot", "conv_id", "depth", *numbers]
    below = inner.where(F.col("up_slot").isNotNull()).select(columns).unionByName(merged.where("whole").select(columns))
    return settled.unionByName(
        below.join(parents, ["shard", "up_slot"], "left").select("conv_id", "depth", "parent_conv_id", *numbers)
    )
