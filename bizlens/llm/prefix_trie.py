"""The tree of shared beginnings of conversations.

Conversations are sorted by their turns, and neighbours are compared for how many
first turns they share.  The conversations that begin with some turns are then a
run of neighbours, whose two ends are found by binary search over the minima of
these numbers (a sparse table).  What is below a node follows from running totals
over its run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.storage import stored

DIGEST = 16
ROOT = bytes(DIGEST)
WORDS = r"[^\x20\x09-\x0D]+"
PIECES = ("piece long, node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, open boolean")


class Trie(NamedTuple):
    """``nodes``, and for every conversation (``conv_id``) the ``node`` at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def least_table(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: row ``k`` holds the least of every ``2 ** k`` neighbouring values."""
    table, step = [values], 1
    while 2 * step <= len(values):
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
        step *= 2
    return table


def first_members(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The first row of the run around each row ``at`` in which neighbours share at least ``depth`` turns."""
    at = at.copy()
    for k in reversed(range(len(table))):
        start = at - (1 << k) + 1
        at -= ((start >= 1) & (table[k][np.maximum(start, 0)] >= depth)).astype(np.int64) << k
    return at


def last_members(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last row of that run."""
    at = at.copy()
    for k in reversed(range(len(table))):
        last = len(table[k]) - 1
        at += ((at + 1 <= last) & (table[k][np.minimum(at + 1, last)] >= depth)).astype(np.int64) << k
    return at


def least_between(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from each row ``first`` to ``last``."""
    found, level = np.empty(len(first), table[0].dtype), np.frexp(last - first + 1)[1] - 1
    for k in np.unique(level):
        own = level == k
        found[own] = np.minimum(table[k][first[own]], table[k][last[own] - (1 << int(k)) + 1])
    return found


class Block:
    """Some neighbouring conversations: their ids, the digests of their beginnings, and running totals of words."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch.column("conv_id").to_numpy()
        words = batch.column("words")
        self.lengths = words.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = np.concatenate([[0], np.cumsum(words.flatten().to_numpy(zero_copy_only=False).astype(np.int64))])
        self.digests = np.frombuffer(b"".join(batch.column("path").to_pylist()), np.uint64).reshape(-1, 2)

    def upto(self, rows: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Words in the first ``depth`` turns of each row."""
        return self.words[self.starts[rows] + depth] - self.words[self.starts[rows]]

    def path(self, row: int) -> np.ndarray:
        return self.digests[self.starts[row]:self.starts[row] + self.lengths[row]]


def shared_turns(one: np.ndarray, other: np.ndarray) -> int:
    """How many beginnings two conversations have in common."""
    n = min(len(one), len(other))
    return int((one[:n] == other[:n]).all(1).sum())


def ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of ``counts`` members: the group of every member, and its place in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def block_nodes(block: Block, before: int, after: int, piece: int) -> pa.RecordBatch:
    """The nodes met in a block whose first and last rows share ``before`` and ``after`` turns with their outer neighbours.

    A node that reaches over an end of the block is marked as open; adding up its rows from all blocks gives its totals.
    """
    n, lengths = len(block.ids), block.lengths
    pair, place = ragged(np.minimum(lengths[:-1], lengths[1:]))
    equal = (block.digests[block.starts[pair] + place] == block.digests[block.starts[pair + 1] + place]).all(1)
    shared = np.concatenate([[before], np.bincount(pair, equal, n - 1).astype(np.int64)])
    table = least_table(shared)

    # A beginning is met where the row before doesn't have it; all beginnings of the first row are met there.
    lowest = np.concatenate([[0], shared[1:] + 1])
    row, place = ragged(lengths + 1 - lowest)
    depth, index = lowest[row] + place, np.cumsum(lengths + 1 - lowest) - (lengths + 1 - lowest)
    last = last_members(table, row, depth)
    above = np.maximum(depth - 1, 0)
    parent_row = first_members(table, row, above)
    parent = index[parent_row] + above - lowest[parent_row]

    total = block.upto(np.arange(n), lengths)
    sums = lambda values: np.concatenate([[0], np.cumsum(values)])
    totals, fresh = sums(total), sums(total - block.upto(np.arange(n), shared))
    childless = sums(np.append(shared[1:], after) < lengths)
    count = last - row + 1
    known = np.where(row == 0, np.maximum(above, before), above)
    saved = (totals[last + 1] - totals[row] - count * block.upto(row, above)
             - (fresh[last + 1] - fresh[row + 1] + total[row] - block.upto(row, known)))
    new = (depth > 0) & ((row > 0) | (depth > before))
    opened = ((row == 0) & (depth <= before)) | ((last == n - 1) & (depth <= after))

    ids = least_between(least_table(block.ids), row, last)
    keys = np.full(len(row), ROOT, f"V{DIGEST}")
    keys[depth > 0] = block.digests.view(f"V{DIGEST}").ravel()[(block.starts[row] + above)[depth > 0]]
    binary = lambda values, missing: pa.array([None if m else v.tobytes() for v, m in zip(values, missing)], pa.binary())
    nowhere = np.zeros(len(row), bool)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(row), piece)), binary(keys, nowhere), binary(keys[parent], ~opened[parent] | (depth == 0)), pa.array(depth),
        pa.array(ids), pa.array(ids[parent], mask=opened[parent] | (depth == 0)), pa.array(count),
        pa.array(np.bincount(parent[new], minlength=len(row))), pa.array(childless[last + 1] - childless[row]), pa.array(saved),
        pa.array(opened)], [c.split()[0] for c in PIECES.split(", ")])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn's digest becomes that of the conversation up to it."""
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            path, digest = [], ROOT
            for turn in turns:
                digest = hashlib.md5(digest + turn["key"]).digest()
                path.append(digest)
            paths.append(b"".join(path))
        words = batch.column("turns")
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(paths, pa.binary()),
             pa.ListArray.from_arrays(_ends(words), pa.array(words.flatten().field("words")))], ["conv_id", "path", "words"])


def _ends(lists: pa.ListArray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int32))


def _nodes(before: dict[int, int], after: dict[int, int]):
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, joint, number = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            block = Block(batch)
            if held is None:
                part = batch.column("part")[0].as_py()
                now = before[part]
            else:
                now = shared_turns(held.path(-1), block.path(0))
                yield block_nodes(held, joint, now, (part << 32) + number)
                number += 1
            held, joint = block, now
        if held is not None:
            yield block_nodes(held, joint, after[part], (part << 32) + number)
    return nodes


def prefix_trie(turns: DataFrame, others: DataFrame | None = None) -> Trie:
    """Every distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``, from the empty one.

    ``nodes`` has, for each: ``node`` (its digest), ``conv_id`` (its smallest member), ``depth`` (turns), the
    ``parent_conv_id`` of the node one turn shorter, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below
    it), and ``saved_tokens``: the words that need not be read again below it if every node is read once.

    Turns are ordered by ``turn``, nulls first; of equal ones, by digest.  A null role or text counts as empty; turns
    without ``conv_id`` belong to no conversation.  ``others(conv_id)`` may name conversations without turns, which are
    members of the empty beginning.  No conversations give no nodes.  Turns are told apart by 128-bit digests, and
    a conversation's digests have to fit into memory; no node's members have to.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("key"),
                    F.regexp_count(text, F.lit(WORDS)).alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if others is not None:
        rows = rows.unionByName(others.select("conv_id").withColumn("turn", F.lit(None).cast(rows.schema["turn"].dataType)))
    conversations = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(conversations.mapInArrow(_paths, "conv_id long, path binary, words array<int>")
                     .repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                     .withColumn("part", F.spark_partition_id()))

    # One row per part tells how many turns its first conversation shares with the last one of the part before.
    piece = f"substring({{}}, {DIGEST} * d - {DIGEST - 1}, {DIGEST})"
    edges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).withColumn(
        "last", F.lag("last").over(Window.orderBy("part"))).withColumn("n", F.least(F.length("first"), F.length("last")) / DIGEST)
    shared = edges.select("part", F.expr(
        f"if(n >= 1, size(filter(sequence(1, int(n)), d -> {piece.format('first')} = {piece.format('last')})), 0)").alias("shared"))
    before = {r.part: r.shared for r in shared.collect()}
    names = sorted(before)
    after = dict(zip(names, [before[p] for p in names[1:]] + [0]))

    pieces = stored(ordered.mapInArrow(_nodes(before, after), PIECES))
    partial = pieces.where("open")
    merged = stored(partial.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))))
    named = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A node with very many children is joined once per piece, so that they spread over the cluster.
    by_piece = partial.select("piece", F.col("node").alias("parent")).join(named, "parent")
    below = pieces.where("not open and parent is not null").drop("parent_conv_id").join(by_piece, ["piece", "parent"])
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = (pieces.where("not open and parent is null").select(columns).unionByName(below.select(columns))
             .unionByName(merged.join(named, "parent", "left").select(columns))
             .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))))
    ends = ordered.select("conv_id", F.when(F.length("path") > 0, F.substring("path", -DIGEST, DIGEST)).otherwise(F.lit(ROOT)).alias("node"))
    return Trie(nodes, ends)
