"""The tree of all openings that conversations share, with totals for every subtree.

Conversations are sorted by their turns, so each task holds neighbours of the tree: a
shard.  Only the openings of a shard's first and last conversation can go on in other
shards.  Each shard sorts its nodes from the deepest level upwards and sends the totals
of every subtree forward to the parent, through a priority queue that spills.  What the
shards have in common is then added up in the same way.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from hashlib import md5, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.lineage import discard, materialize
from termweave.llm.common import batches, tuples

ROOT = b""
#: Subtrees that wait for their parent in memory; more go to a scratch file of the task.
QUEUE_ROWS = 200_000
#: Rows of one turn number follow each other by role and by this much of the text.
TIE_CHARS = 32

_FIELDS = {
    "level": pa.int64(),  # minus the depth, so that the deepest nodes come first
    "node": pa.binary(),
    "shard": pa.int64(),
    "parent": pa.binary(),
    "open": pa.bool_(),  # whether other shards may hold the node too
    "conv_id": pa.int64(),
    "size": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved": pa.int64(),
    "ends": pa.binary(),  # ids of the conversations that end here
    "parent_conv_id": pa.int64(),
    "ends_sha256": pa.string(),
}
_ARROW = pa.schema(list(_FIELDS.items()))
_SPARK = (
    "level long, node binary, shard long, parent binary, open boolean, conv_id long, size long, n_convs long, "
    "n_children long, n_leaves long, saved long, ends binary, parent_conv_id long, ends_sha256 string"
)


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from the rows ``conv_id, turn, role, text``, one row for each conversation.

    Each turn is its digest (``name``) and the bytes of its text (``size``).  A null
    turn number comes first, and a null role or text counts as empty.  Turns with
    equal numbers follow each other by role and text.  Rows without a ``conv_id``
    belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        F.col("turn").alias("turn"),
        role.alias("role"),
        F.left(text, F.lit(TIE_CHARS)).alias("start"),
        name.alias("name"),
        F.octet_length(text).cast("long").alias("size"),
    )
    listed = turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    in_order = F.sort_array(F.collect_list(turn))
    return listed.agg(F.transform(in_order, lambda t: F.struct(t["name"].alias("name"), t["size"].alias("size"))).alias("turns"))


def shared_prefixes(conversations: DataFrame, queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """One row for each distinct opening of ``conversations`` (``conv_id, turns`` as in ``turn_lists``).

    An opening is a node of depth d: the first d turns of its members.  The root, of
    depth 0, has them all.  Columns: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``
    of the subtree (for each node, the bytes of its last text for all members but
    one), and ``ends_sha256`` of the ids of members that end there.  Conversations
    without turns belong to the root alone; without conversations there is no node.
    An id may occur once.
    """
    names, sizes = F.col("turns.name").alias("names"), F.col("turns.size").alias("sizes")
    ordered = conversations.select("conv_id", names, sizes).orderBy("names", "conv_id")
    # The sort within each task doesn't deal the rows out again.
    local = ordered.mapInArrow(_nodes, _SPARK).sortWithinPartitions("level", "node")
    shards = materialize(local.mapInArrow(partial(_send_up, queue_rows=queue_rows, across=False), _SPARK), "shards")

    # A few rows for each shard and level; their number doesn't follow that of the conversations.
    common = shards.where("open").coalesce(1).sortWithinPartitions("level", "node", "shard")
    tops = materialize(common.mapInArrow(partial(_send_up, queue_rows=queue_rows, across=True), _SPARK), "tops")
    owners = (
        shards.where("open").select("shard", "node")
        .join(tops.select("node", F.col("conv_id").alias("owner")), "node")
        .select(F.col("shard").alias("_shard"), F.col("node").alias("_node"), "owner")
    )
    closed = shards.where("NOT open")
    below = closed.where(F.col("parent_conv_id").isNull()).join(
        owners, (F.col("shard") == F.col("_shard")) & (F.col("parent") == F.col("_node"))
    )
    columns = ["n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256"]
    shape = lambda df, parent: df.select("conv_id", (-F.col("level")).alias("depth"), F.col(parent).alias("parent_conv_id"), *columns)
    result = shape(closed.where(F.col("parent_conv_id").isNotNull()), "parent_conv_id").union(shape(below, "owner"))
    return result.union(shape(tops, "parent_conv_id"))


@dataclass
class Node:
    """An opening, as far as it is known."""

    level: int
    node: bytes
    shard: int
    parent: bytes | None
    open: bool
    conv_id: int
    size: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: bytes = b""
    parent_conv_id: int | None = None
    ends_sha256: str | None = None

    def row(self) -> tuple:
        return tuple(getattr(self, name) for name in _FIELDS)


def _nodes(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return batches(_walk(source, TaskContext.get().partitionId()), _ARROW)


def _walk(source: Iterable[pa.RecordBatch], shard: int) -> Iterator[tuple]:
    """The nodes of one shard's conversations, which come in the order of their turns.

    Only the openings of the last conversation are held.
    """
    path: list[Node] = []
    ends: list[bytearray] = []
    last: list[bytes] = []

    def leave(depth: int, still_open: bool = False) -> Iterator[tuple]:
        while len(path) > depth:
            node = path.pop()
            node.ends, node.open = bytes(ends.pop()), node.open or still_open
            yield node.row()

    for batch in source:
        for conv_id, names, sizes in tuples(batch):
            common = 0
            while common < min(len(last), len(names)) and last[common] == names[common]:
                common += 1
            first = not path
            if first:
                path, ends = [Node(0, ROOT, shard, None, True, conv_id, 0)], [bytearray()]
            yield from leave(common + 1)
            for depth in range(common, len(names)):
                node = md5(path[-1].node + names[depth]).digest()
                path.append(Node(-depth - 1, node, shard, path[-1].node, first, conv_id, sizes[depth]))
                ends.append(bytearray())
            for node in path:
                node.n_convs += 1
                node.conv_id = min(node.conv_id, conv_id)
            ends[-1] += b"%s%d" % (b"," if ends[-1] else b"", conv_id)
            last = names
    yield from leave(0, still_open=True)


@dataclass
class SpillingQueue:
    """Items in order of their keys; a full memory goes to a scratch file that ends with the task."""

    most: int
    held: list[tuple] = field(default_factory=list)
    runs: list[tuple] = field(default_factory=list)
    added: int = 0

    def push(self, key: tuple, item: object) -> None:
        self.added += 1
        heapq.heappush(self.held, (key, self.added, item))
        if len(self.held) > self.most:
            file = tempfile.TemporaryFile()
            for entry in sorted(self.held, key=lambda e: e[:2]):
                pickle.dump(entry, file)
            file.seek(0)
            self.held, size = [], len(self.held)
            self._advance(file, size)

    def take(self, key: tuple) -> Iterator[object]:
        """Remove and return all items with this key, which no other key precedes."""
        while True:
            if self.held and self.held[0][0] == key:
                yield heapq.heappop(self.held)[2]
            elif self.runs and self.runs[0][0] == key:
                _, _, item, file, left = heapq.heappop(self.runs)
                self._advance(file, left)
                yield item
            else:
                return

    def _advance(self, file, left: int) -> None:
        if left:
            heapq.heappush(self.runs, (*pickle.load(file), file, left - 1))
        else:
            file.close()


def _send_up(source: Iterable[pa.RecordBatch], queue_rows: int, across: bool) -> Iterator[pa.RecordBatch]:
    return batches(_totals(_merged(source, across), SpillingQueue(queue_rows), across), _ARROW)


def _merged(source: Iterable[pa.RecordBatch], across: bool) -> Iterator[tuple[Node, Callable[[], str]]]:
    """The nodes with a digest of their ends; what several shards know about one is added up."""
    held, digest = None, sha256()
    for batch in source:
        for values in tuples(batch):
            row = Node(*values)
            if held is not None and held.node == row.node and held.level == row.level:
                held.conv_id = min(held.conv_id, row.conv_id)
                for name in ("n_convs", "n_children", "n_leaves", "saved"):
                    setattr(held, name, getattr(held, name) + getattr(row, name))
                digest.update(b"," * bool(held.ends and row.ends) + row.ends)
                held.ends = held.ends or row.ends
                continue
            if held is not None:
                yield held, digest.hexdigest()
            held, digest = row, sha256(row.ends)
    if held is not None:
        yield held, digest.hexdigest()


def _totals(nodes: Iterable[tuple[Node, str]], queue: SpillingQueue, across: bool) -> Iterator[tuple]:
    """Every node once its parent is known, from the deepest level upwards.

    Within a shard, a node that others may hold too keeps what it has gathered, and
    its children leave without the parent's id.
    """
    for node, ends_sha256 in nodes:
        final = across or not node.open
        for child in queue.take((node.level, node.node)):
            node.n_children += 1
            node.n_leaves += child.n_leaves
            node.saved += child.saved
            child.parent_conv_id = node.conv_id if final else None
            yield child.row()
        if final:
            node.n_leaves += node.n_children == 0
            node.saved += (node.n_convs - 1) * node.size
            node.ends, node.ends_sha256 = b"", ends_sha256
        if final and node.parent is not None:
            queue.push((node.level + 1, node.parent), node)
        else:
            yield node.row()
