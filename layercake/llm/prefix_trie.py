"""A trie of conversations by their common first turns, built with vertical bitmaps.

Conversations are sorted by their turns, so those that start alike stand together, and are cut
into shards of bounded size. A shard indexes which of its conversations hold a given turn at a
given position, as one bitset for each (position, turn). Depth first, the bitset of a node is
intersected with these postings to get its children: their bits are their members, and the
members without a further turn end at the node.

Only the nodes along a shard's first and last conversation can go on in the next shard. These
alone are merged afterwards. How many turns the neighbours share tells each shard which of its
nodes began earlier or go on later, so that every node and every leaf counts once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.common import materialize

CONVERSATIONS, TURNS = 2048, 1 << 16  # of a shard, at most; a longer conversation is one shard
WIDTH = 16  # bytes of a turn's digest
PIECES = (
    "node binary, parent binary, shard long, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)


def _sequences(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """One row for each conversation: the digests of its turns in order, and their lengths."""
    said = F.coalesce(F.col(role), F.lit(""))
    digest = F.md5(F.concat(F.octet_length(said).cast("string"), F.lit(":"), said, F.col(text)))
    one = F.when(
        F.col(text).isNotNull(),
        F.struct(
            F.col(turn).alias("turn"), digest.alias("digest"), F.length(text).cast("long").alias("size")
        ),
    )
    listed = (
        turns.where(F.col(conv).isNotNull())
        .select(F.col(conv).cast("long").alias("conv_id"), one.alias("said"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("said")).alias("said"))
    )
    return listed.select(
        F.unhex(F.array_join(F.transform("said", lambda s: s["digest"]), "")).alias("turns"),
        "conv_id",
        F.transform("said", lambda s: s["size"]).alias("sizes"),
    )


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many first turns two sequences share; -1 if there is no neighbour."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax() if differ.any() else n) // WIDTH


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the last conversation of each task shares with the first one of the next."""
    before, found = None, []
    for batch in batches:
        for task, first, last in zip(*(c.to_pylist() for c in batch.columns)):
            found.append((task, shared_turns(before, first)))
            before = last
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["task", "shared"])


def shard_nodes(rows: list[tuple[bytes, int, list[int]]], left: int, right: int) -> Iterator[tuple]:
    """The trie of one shard, as rows of `PIECES` without the shard's number.

    `rows` are sorted (turns, conversation, lengths). `left` and `right` tell how many turns the
    first and last of them share with their neighbours outside. Nodes that may go on elsewhere
    come with a digest of their turns as `node`, and with the plain list of what ends there.
    """
    first, last = rows[0][0], rows[-1][0]
    rows = sorted(rows, key=lambda r: r[1])  # the lowest bit is then the smallest conversation
    postings: dict[tuple[int, bytes], int] = {}
    for i, (turns, _, _) in enumerate(rows):
        for depth in range(len(turns) // WIDTH + 1):  # past the last turn, an empty one
            key = depth, turns[WIDTH * depth : WIDTH * depth + WIDTH]
            postings[key] = postings.get(key, 0) | 1 << i
    nodes: list[list] = []  # parent, depth, members, ends, began earlier, goes on
    sums: list[list[int]] = []  # children, leaves, saved
    stack = [((1 << len(rows)) - 1, 0, -1)]
    while stack:
        members, depth, parent = stack.pop()
        at = len(nodes)
        turns, _, sizes = rows[(members & -members).bit_length() - 1]
        path = turns[: WIDTH * depth]
        earlier = depth <= left and first.startswith(path)
        later = depth <= right and last.startswith(path)
        ends = members & postings.get((depth, b""), 0)
        rest = members ^ ends
        text = sizes[depth - 1] if depth else 0
        leaf = not rest and not later
        nodes.append([parent, depth, members, ends, path if earlier or later else None])
        sums.append([0, int(leaf), (members.bit_count() - (not earlier)) * text])
        if parent >= 0 and not earlier:
            sums[parent][0] += 1
        while rest:
            turns = rows[(rest & -rest).bit_length() - 1][0]
            child = members & postings[depth, turns[WIDTH * depth : WIDTH * depth + WIDTH]]
            stack.append((child, depth + 1, at))
            rest ^= child
    for at in range(len(nodes) - 1, 0, -1):
        above = sums[nodes[at][0]]
        above[1] += sums[at][1]
        above[2] += sums[at][2]
    for (parent, depth, members, ends, path), (children, leaves, saved) in zip(nodes, sums):
        listed = []
        while ends:
            low = ends & -ends
            listed.append(str(rows[low.bit_length() - 1][1]))
            ends ^= low
        text = ",".join(listed)
        above = nodes[parent] if parent >= 0 else None
        going = above is not None and above[4] is not None
        yield (
            None if path is None else _name(path),
            _name(above[4]) if going else None,
            rows[(members & -members).bit_length() - 1][1],
            depth,
            None if above is None or going else rows[(above[2] & -above[2]).bit_length() - 1][1],
            members.bit_count(),
            children,
            leaves,
            saved,
            hashlib.sha256(text.encode()).hexdigest() if path is None else text,
        )


def _name(path: bytes) -> bytes:
    return hashlib.blake2b(path, digest_size=WIDTH).digest()


def _grow(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Cut a task's sorted conversations into shards and give the nodes of each."""
    schema = pa.schema(
        [(n, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[t])
         for n, t in (c.split() for c in PIECES.split(", "))]
    )
    rows: list[tuple] = []
    turns = number = 0
    left = right = -1

    def shard(right: int) -> pa.RecordBatch:
        made = [(*n[:2], number, *n[2:]) for n in shard_nodes(rows, left, right)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)

    for batch in batches:
        for task, sequence, conv, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            if not rows and not turns:
                number, (left, right) = task << 32, borders[task]
            elif len(rows) == CONVERSATIONS or turns + len(sizes) > TURNS:
                shared = shared_turns(rows[-1][0], sequence)
                yield shard(shared)
                rows, turns, left, number = [], 0, shared, number + 1
            rows.append((sequence, conv, sizes))
            turns += len(sizes) + 1
    if rows:
        yield shard(right)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists, joined in the order in which they come."""
    open_, digest = None, None
    for batch in batches:
        names, digests = [], []
        for node, text in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if node != open_:
                if digest:
                    names.append(open_)
                    digests.append(digest.hexdigest())
                open_, digest = node, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["node", "sha"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([open_], pa.binary()), pa.array([digest.hexdigest()])], ["node", "sha"])


def conversation_trie(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every distinct start of a conversation, down from the empty one, as one row.

    Gives conv_id (the smallest member), depth (in turns), parent_conv_id (the parent's
    conv_id), n_convs (members), n_children, n_leaves (childless nodes below or at it),
    saved_tokens (characters that need not be stored again if its common turns are stored once)
    and ends_sha256 (SHA-256 of the comma-joined ids of the conversations that end there, in
    ascending order; the list itself may be as long as the table).

    Turns are equal if role and text are. They are ordered by `turn`, null first; turns with
    equal numbers follow by a digest of role and text. A null role counts as empty. A row whose
    text is null adds its conversation, but no turn. Rows without a conversation id are ignored.
    An empty table gives an empty result. A conversation is held in one task, 16 bytes and one
    number for each turn.
    """
    placed = materialize(
        _sequences(turns, conv, turn, role, text)
        .repartitionByRange("turns", "conv_id")
        .sortWithinPartitions("turns", "conv_id")
        .select(F.spark_partition_id().cast("long").alias("task"), "turns", "conv_id", "sizes")
    )
    ends = placed.groupBy("task").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    # One short row for each task, in order.
    shared = [tuple(r) for r in ends.coalesce(1).sortWithinPartitions("task").mapInArrow(
        _borders, "task long, shared long").collect()]
    after = [s for _, s in shared[1:]] + [-1]
    borders = {task: (before, later) for (task, before), later in zip(shared, after)}
    pieces = materialize(placed.mapInArrow(lambda batches: _grow(batches, borders), PIECES))

    split = pieces.where("node is not null")
    lists = (
        split.where("ends <> ''").select("node", "shard", "ends")
        .repartition("node").sortWithinPartitions("node", "shard")
        .mapInArrow(_digest_lists, "node binary, sha string")
    )
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = split.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("parent").alias("parent"), *totals
    )
    merged = materialize(
        merged.join(lists, "node", "left").withColumn("ends", F.coalesce("sha", F.sha2(F.lit(""), 256)))
    )
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = [
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.col("ends").alias("ends_sha256"),
    ]
    whole = pieces.where("node is null")
    return (
        whole.where("parent is null").select(columns)
        .union(whole.where("parent is not null").drop("parent_conv_id").join(names, "parent").select(columns))
        .union(merged.join(names, "parent", "left").select(columns))
    )
