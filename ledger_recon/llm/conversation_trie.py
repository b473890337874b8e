"""The prefix tree of a set of conversations: which beginnings they share, and what sharing them saves.

Every turn gets an id of 16 bytes, so a conversation is a byte string and a
beginning of whole turns a prefix whose length 16 divides. Equal conversations
are merged first. The others are dealt out by ranges, and each task puts its
range into a radix tree. Only the paths to a range's first and last
conversation can go on in neighbouring ranges; they are sewn together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.radix_tree import Node, insert
from ledger_recon.session import saved

WIDTH = 16
#: Turns of distinct conversations that one task's tree holds, on average.
TASK_TURNS = 250_000
#: Conversations that are listed together before their lists are joined.
LIST_IDS = 1 << 16
TURNS = "array<struct<id: binary, bytes: int>>"


def sequences(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
              text_col: str = "text") -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``turns``, the id and UTF-8 size of each turn in order.

    Turns are equal if role and text are, a null counting as empty. They are
    ordered by ``turn_col``, null first; turns with the same number are
    ordered by id. Rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    coded = F.struct(F.col(turn_col).alias("turn"),
                     F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
                     F.octet_length(text).alias("bytes"))
    return (turns.filter(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv_id"), coded.alias("coded"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("coded")).alias("coded"))
            .select("conv_id", F.transform("coded", lambda t: F.struct(t.id.alias("id"), t.bytes.alias("bytes"))).alias("turns")))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, as ``sequences`` gives them, with what it holds.

    A node is a sequence of turns with which at least one conversation begins;
    the root is the empty one. Returns ``conv_id`` (smallest conversation that
    begins so) and ``depth`` (number of turns), which together name the node,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_bytes`` (size of the texts that need not be stored again if each
    node of the subtree stores its last turn once) and ``ends_sha256`` (SHA-256
    of the ids of the conversations that end here, in order, joined by commas).
    Without conversations there are no nodes. ``conv_id`` must be unique.
    """
    distinct = saved(_merged(conversations), "distinct-conversations")
    parts = max(1, -(-(distinct.agg(F.sum(F.size("turns"))).first()[0] or 0) // TASK_TURNS))
    found = saved(distinct.select("turns", "n_convs", "conv_id").repartitionByRange(parts, "turns").mapInArrow(_nodes, NODE),
                  "trie-nodes")
    seams = saved(found.filter("side > 0").repartition(1).sortWithinPartitions("part", "side", "depth")
                  .mapInArrow(_sewn, NODE), "sewn-nodes")
    # Seam rows without members only tell a range's nodes which parent they got.
    parents = seams.filter("n_convs = 0").select("part", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("sewn_conv_id"))
    inner = found.filter("side = 0")
    nodes = (inner.filter("parent_side = 0")
             .unionByName(inner.filter("parent_side > 0").join(parents, ["part", "parent_side", "depth"])
                          .withColumn("parent_conv_id", F.col("sewn_conv_id")).select(inner.columns))
             .unionByName(seams.filter("n_convs > 0")))
    ends = distinct.select(F.col("conv_id").alias("end_conv_id"), "ends_sha256")
    return nodes.join(ends, "end_conv_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _merged(conversations: DataFrame) -> DataFrame:
    """Equal conversations as one row, with their number, smallest id and the digest of all ids.

    Ids are listed by ranges of ``LIST_IDS``, so no list is longer however many
    conversations are equal; the lists then stream through the digest.
    """
    lists = (conversations.groupBy("turns", F.floor(F.col("conv_id") / LIST_IDS).alias("range"))
             .agg(F.sort_array(F.collect_list("conv_id")).alias("ids")))
    return (lists.select("turns", "range", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("conv_id"),
                         F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
            .repartition("turns").sortWithinPartitions("turns", "range")
            .mapInArrow(_digested, f"turns {TURNS}, n_convs bigint, conv_id bigint, ends_sha256 string"))


def _keys(turns: pa.ListArray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The byte string of each conversation, the sizes of all turns, and where each conversation's sizes begin."""
    starts = turns.offsets.to_numpy()
    flat = turns.values
    ids = b"".join(flat.field("id").slice(starts[0], starts[-1] - starts[0]).to_pylist())
    at = (starts - starts[0]) * WIDTH
    return [ids[a:z] for a, z in zip(at[:-1].tolist(), at[1:].tolist())], flat.field("bytes").to_numpy(), starts


def _digested(batches):
    last, row, n, conv, digest = None, None, 0, None, None

    def group():
        return pa.record_batch([row, pa.array([n], pa.int64()), pa.array([conv], pa.int64()), [digest.hexdigest()]],
                               ["turns", "n_convs", "conv_id", "ends_sha256"])
    done = []
    for b in batches:
        keys = _keys(b["turns"])[0]
        for i, (key, size, first, ids) in enumerate(zip(keys, b["n"].to_pylist(), b["conv_id"].to_pylist(), b["ids"].to_pylist())):
            if key == last:
                digest.update(b"," + ids.encode())
                n += size
                continue
            if last is not None:
                done.append(group())
            last, row, n, conv, digest = key, b["turns"].slice(i, 1), size, first, hashlib.sha256(ids.encode())
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if last is not None:
        yield group()


NODE = ("part int, side int, depth int, parent_side int, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_bytes bigint, end_conv_id bigint, turn_id binary, bytes int")
_KINDS = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
_COLUMNS = {c.split()[0]: _KINDS[c.split()[1]] for c in NODE.split(", ")}
#: On the path to a range's first conversation, or only on the one to its last.
FIRST, LAST = 1, 2


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == 1 << 14:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*waiting), _COLUMNS.values())], list(_COLUMNS))
            waiting = []
    if waiting:
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*waiting), _COLUMNS.values())], list(_COLUMNS))


def _nodes(batches):
    root, any_row = Node(), False
    for b in batches:
        keys, sizes, starts = _keys(b["turns"])
        for key, n, conv, at in zip(keys, b["n_convs"].to_pylist(), b["conv_id"].to_pylist(), starts.tolist()):
            insert(root, key, (n, conv, sizes[at:at + len(key) // WIDTH]))
            any_row = True
    if any_row:
        yield from _batches(_turn_nodes(root, TaskContext.get().partitionId()))


class _Place:
    """What a node of the radix tree has below it, and the turns that end on the way to it."""

    __slots__ = ("node", "above", "side", "first", "depth", "turns", "n", "conv", "sizes", "children", "leaves", "saved", "ids")

    def __init__(self, node: Node, above: _Place | None, start: int, side: int):
        self.node, self.above, self.side, self.first = node, above, side, start
        self.depth = start + len(node.path)
        # The turns that end on this edge, as depths; the root is a turn of its own.
        self.turns = range(start // WIDTH + 1, self.depth // WIDTH + 1) if above else range(1)
        self.n, self.conv, self.sizes = node.value or (0, None, None)
        self.children = self.leaves = self.saved = 0


def _turn_nodes(root: Node, part: int) -> Iterator[tuple]:
    """Rows of all whole-turn depths of a tree; those on its first and last path only hold what is beside that path."""
    places = [_Place(root, None, 0, FIRST | LAST)]
    waiting = [places[0]]
    while waiting:
        above = waiting.pop()
        below = list(above.node.children)
        for i, node in enumerate(below):
            side = (above.side & FIRST if i == 0 and above.node.value is None else 0) | (above.side & LAST if i == len(below) - 1 else 0)
            place = _Place(node, above, above.depth, side)
            places.append(place)
            waiting.append(place)
    for p in reversed(places):
        if not p.side and not p.children:
            p.leaves = 1
        above = p.above
        if above:
            above.n += p.n
            if above.conv is None or p.conv < above.conv:
                above.conv = p.conv
            above.sizes = p.sizes if above.sizes is None else above.sizes
            if not p.turns:
                above.children += p.children
            if not p.turns or not p.side:
                above.children += bool(p.turns)
                above.leaves += p.leaves
                above.saved += p.saved + sum((p.n - 1) * int(p.sizes[d - 1]) for d in p.turns)
    owner: dict[int, _Place] = {}
    for p in places:
        # The place whose last turn is the parent of the first turn here.
        above = owner[id(p.above)] if p.above else None
        owner[id(p)] = p if p.turns else above
        saved_bytes, side = p.saved, FIRST if p.side & FIRST else p.side
        rows = []
        for d in reversed(p.turns):
            size, low, top = int(p.sizes[d - 1]) if d else 0, d == p.turns[-1], d == p.turns[0]
            if side:
                held = (p.children, p.leaves, p.saved) if low else (0, 0, 0)
            else:
                saved_bytes += (p.n - 1) * size
                held = (p.children if low else 1, p.leaves, saved_bytes)
            parent = above if top else p
            parent_side = 0 if parent is None else FIRST if parent.side & FIRST else parent.side
            at = d * WIDTH - p.first
            rows.append((part, side, d, parent_side, p.conv, parent.conv if parent else None, p.n, *held,
                         p.node.value[1] if low and p.node.value and p.depth == d * WIDTH else None,
                         _turn_id(p, d, at) if side else None, size))
        yield from rows


def _turn_id(place: _Place, depth: int, at: int) -> bytes:
    """The id of the turn that ends ``at`` bytes into a place's path; it may begin further up."""
    found = place.node.path[max(0, at - WIDTH):at]
    while depth and len(found) < WIDTH:
        place = place.above
        found = place.node.path[-(WIDTH - len(found)):] + found
    return found


class _Open:
    """A node on the path where ranges are sewn together."""

    def __init__(self, row: dict):
        self.row, self.met, self.below = row, [], []


def _sewn(batches):
    """Join the first and last paths of neighbouring ranges; rows come in the order of ranges, first paths first."""
    return _batches(_sew(r for b in batches for r in b.to_pylist()))


def _sew(rows: Iterator[dict]) -> Iterator[tuple]:
    path: list[_Open] = []

    def close():
        node = path.pop()
        row = node.row
        row["n_leaves"] += not row["n_children"]
        row["saved_bytes"] += (row["n_convs"] - 1) * row["bytes"]
        if path:
            above = path[-1].row
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_bytes"] += row["saved_bytes"]
            path[-1].below.append(row)
        # The parent is complete only now, so its children's rows have waited for it.
        for child in node.below:
            yield tuple((child | {"parent_conv_id": row["conv_id"]}).values())
        for part, side in node.met:
            yield tuple((row | {"part": part, "side": side, "n_convs": 0}).values())
        if not path:
            yield tuple((row | {"parent_conv_id": None}).values())

    for row in rows:
        depth, where = row["depth"], (row["part"], row["side"])
        same = depth < len(path) and row["side"] == FIRST and path[depth].row["turn_id"] == row["turn_id"] and (
            depth == 0 or where in path[depth - 1].met)
        if same:
            old = path[depth].row
            for c in ("n_convs", "n_children", "n_leaves", "saved_bytes"):
                old[c] += row[c]
            old["conv_id"] = min(old["conv_id"], row["conv_id"])
            old["end_conv_id"] = row["end_conv_id"] if old["end_conv_id"] is None else old["end_conv_id"]
        else:
            while len(path) > depth:
                yield from close()
            path.append(_Open(row))
        path[depth].met.append(where)
    while path:
        yield from close()
