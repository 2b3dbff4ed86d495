"""The trie of conversations by common first turns, with totals for every subtree.

Training on conversations that begin alike can reuse the work on their common
part.  The trie says where: each node is a distinct sequence of first turns.

Conversations are sorted by their turns and cut into ranges, the shards.  All
nodes strictly between the first and the last conversation of a shard lie in
that shard alone.  Within a shard, nodes are processed in reverse level order
(Spark sorts them, on disk if need be), and each one sends its totals forward
in time to its parent through a priority queue that spills.  The nodes along a
shard's first and last conversation may go on in the next shard.  Their totals are
added up between shards, and then passed upwards in the same way.

So a first turn that a third of all conversations share is spread over many
shards, and no task holds a subtree.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.session import materialize

# Characters of a turn's digest (120 bits), and bytes of a node's.
TURN = 20
NODE = 16
# Entries that a task's queue holds in memory.
QUEUE_ENTRIES = 200_000
ROWS_OUT = 10_000
NOBODY = 2**63 - 1

NODES = (
    "node binary, up binary, depth int, chars long, edge boolean, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long"
)
_COLUMNS = [c.split()[0] for c in NODES.split(", ")]


@dataclass(frozen=True)
class Trie:
    """``nodes``: one row per node; ``ends``: the node at which each conversation ends, ``(conv_id, node)``."""

    nodes: DataFrame
    ends: DataFrame


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory.

    When it is full, its entries go sorted to an unnamed scratch file of the task,
    as in Spark's own sorts.  The least entry is then the least of all files' heads.
    """

    def __init__(self, limit: int = QUEUE_ENTRIES):
        self.limit = limit
        self.recent: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.spills = 0

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.recent, entry)
        if len(self.recent) > self.limit:
            self._advance(self.spills, self._spilled(sorted(self.recent)))
            self.recent = []
            self.spills += 1

    @staticmethod
    def _spilled(entries: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            for entry in entries:
                pickle.dump(entry, file)
            count = len(entries)
            del entries
            file.seek(0)
            for _ in range(count):
                yield pickle.load(file)

    def _advance(self, number: int, run: Iterator[tuple]) -> None:
        head = next(run, None)
        if head is not None:
            heapq.heappush(self.runs, (head, number, run))

    def least(self) -> tuple | None:
        heads = self.recent[:1] + [run[0] for run in self.runs[:1]]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if not self.runs or self.recent and self.recent[0] <= self.runs[0][0]:
            return heapq.heappop(self.recent)
        head, number, run = heapq.heappop(self.runs)
        self._advance(number, run)
        return head


def _frames(rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_OUT:
            yield _frame(held)
            held = []
    yield _frame(held)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_COLUMNS).astype({"parent_conv_id": "Int64", "edge": "bool"})


def _rows(batches: Iterable[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch[c].tolist() for c in columns])


def shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct nodes of a shard's sorted conversations, with those that end at each.

    Nodes along the first and the last conversation are marked ``edge``.
    """

    def nodes() -> Iterator[tuple]:
        path, states, open_nodes = None, [], []

        def closed(depth: int, last: bool = False) -> Iterator[tuple]:
            while len(open_nodes) > depth:
                node, up, chars, edge, least, ended = open_nodes.pop()
                states.pop()
                yield node, up, len(open_nodes), chars, edge or last, least, None, ended, 0, 0, 0

        for conv_id, turns, lengths in _rows(batches, ["conv_id", "path", "lengths"]):
            first = path is None
            if first:
                states.append(hashlib.sha256())
                open_nodes.append([states[0].digest()[:NODE], b"", 0, True, NOBODY, 0])
            same = 0
            while not first and same < min(len(path), len(turns)) and path[same : same + TURN] == turns[same : same + TURN]:
                same += TURN
            yield from closed(1 + same // TURN)
            for at in range(same, len(turns), TURN):
                state = states[-1].copy()
                state.update(turns[at : at + TURN].encode())
                states.append(state)
                open_nodes.append([state.digest()[:NODE], open_nodes[-1][0], int(lengths[at // TURN]), first, NOBODY, 0])
            end = open_nodes[-1]
            end[4], end[5] = min(end[4], conv_id), end[5] + 1
            path = turns
        yield from closed(0, last=True)

    return _frames(nodes())


def pass_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up subtrees, given nodes from the deepest level to the root, each level by ``node``.

    A node's totals and members are complete once its children's have arrived.
    The child with the smallest member arrives first, so the node's own smallest
    member is known when its children are put out.  Edge nodes are put out as
    they are; their children have ``up`` in place of the parent's smallest member.
    """

    def finished() -> Iterator[tuple]:
        queue = SpillingQueue()
        for node, up, depth, chars, edge, least, _, n, children, leaves, saved in _rows(batches, _COLUMNS):
            while (head := queue.least()) is not None and head[:2] == (-depth, node):
                _, _, member, child, child_chars, child_n, child_children, child_leaves, child_saved = queue.pop()
                least = min(least, member)
                parent = (node, None) if edge else (None, least)
                yield child, parent[0], depth + 1, child_chars, False, member, parent[1], child_n, child_children, child_leaves, child_saved
                n, children, leaves, saved = n + child_n, children + 1, leaves + child_leaves, saved + child_saved
            if edge:
                yield node, up, depth, chars, True, least, None, n, children, leaves, saved
                continue
            leaves, saved = leaves or 1, saved + (n - 1) * chars
            if depth:
                queue.push((1 - depth, up, least, node, chars, n, children, leaves, saved))
            else:
                yield node, None, 0, chars, False, least, None, n, children, leaves, saved

    return _frames(finished())


def _upwards(nodes: DataFrame) -> DataFrame:
    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInPandas(pass_totals, NODES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie over ``turns`` of ``(conv_id long, turn, role, text)``.

    A node of depth ``d`` is a distinct sequence of ``d`` first turns, equal in role
    and text; the root has none.  Conversations that begin with it are its members.
    ``nodes`` has ``node`` (a digest of the sequence), ``depth``, ``conv_id`` (the
    smallest member), ``parent_conv_id`` (that of the parent, null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of its
    subtree, itself included) and ``saved_tokens``: what its subtree saves if
    each node's last text is processed once rather than once per member, in
    characters.

    ``conversations`` names, in ``conv_id``, conversations to include even if
    they have no turns.  Turns are ordered by ``turn``, null first; turns of
    equal number by a digest of their content.  A null role or text counts as
    empty, repeated rows are turns of their own, and rows with a null
    ``conv_id`` are left out.  Without conversations there are no nodes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct("turn", F.base64(F.unhex(F.left(digest, F.lit(30)))).alias("digest"), F.length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("entry"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["entry"].dataType)))
    entries = F.array_sort(F.collect_list("entry"))  # nulls are not collected
    paths = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(entries.alias("entries")).select(
        "conv_id", F.array_join("entries.digest", "").alias("path"), F.col("entries.chars").alias("lengths")
    )
    paths = materialize(paths, "conversation-paths")

    # Copies of one conversation are cut by their ids.
    shards = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    within = materialize(_upwards(shards.mapInPandas(shard_nodes, NODES)), "trie-shards")
    edges = within.where("edge").groupBy("node", "up", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ).select("node", "up", "depth", "chars", F.lit(False).alias("edge"), "conv_id", F.lit(None).cast("long").alias("parent_conv_id"),
             "n_convs", "n_children", "n_leaves", "saved_tokens")
    # At most two paths of nodes per shard.
    across = materialize(_upwards(edges.coalesce(1)), "trie-edges")

    inner = within.where(~F.col("edge"))
    known = across.select(F.col("node").alias("up"), F.col("conv_id").alias("member"))
    below_edges = inner.where(F.col("up").isNotNull()).join(known, "up").withColumn("parent_conv_id", F.col("member"))
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = inner.where(F.col("up").isNull()).select(columns).union(below_edges.select(columns)).union(across.select(columns))
    ends = paths.select("conv_id", F.unhex(F.left(F.sha2("path", 256), F.lit(2 * NODE))).alias("node"))
    return Trie(nodes, ends)
