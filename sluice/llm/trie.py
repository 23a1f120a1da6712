"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

A burst trie: conversations hang as suffixes in containers under the heads of a
trie. A container with too many different conversations bursts: its head becomes
a node of the trie, and the next turn's id deals the conversations to containers
one level below. The remaining containers are sorted, and a sweep over the sorted
suffixes finds their nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import join_light, range_parts, stored

# Different conversations that a container holds at most.
CONTAINER = 1_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SWEPT = NODE + ", head string, above string, kind string"


def _id(*parts) -> F.Column:
    """128 bits of a SHA-256 in hexadecimal."""
    return F.substring(F.sha2(F.concat(*parts), 256), 1, 32)


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Different conversations: ``ids`` and ``sizes`` of their turns, and who holds them.

    The members of one sequence can be very many. They are joined to text in
    ranges of ascending ids, so a sequence has a row for each range ``part``.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("has_turn"), "turn", role.alias("role"),
        _id(F.length(role).cast("string"), F.lit(" "), role, text).alias("id"), F.length(text).cast("long").alias("size"),
    )
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("entry"))
    if conversations is not None:
        without = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["entry"].dataType))
        rows = rows.union(without)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    whole = whole.select("conv_id", F.col("entries.id").alias("ids"), F.col("entries.size").alias("sizes"))
    placed = range_parts(whole.withColumn("key", _id(F.array_join("ids", ""))), ["key", "conv_id"])
    members = F.sort_array(F.collect_list("conv_id"))
    parts = placed.groupBy("key", "part").agg(members.alias("members"), F.first("ids").alias("ids"), F.first("sizes").alias("sizes"))
    return parts.select("part", "ids", "sizes", F.size("members").cast("long").alias("n"), F.col("members")[0].alias("least"), F.array_join("members", ",").alias("members"))


@dataclass
class _Node:
    depth: int
    size: int
    n: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = None
    done: list[tuple] = field(default_factory=list)  # children that wait for this node's smallest member

    def add(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)

    def finished(self) -> tuple:
        digest = (self.ends or hashlib.sha256()).hexdigest()
        return self.least, self.depth, self.n, self.children, self.leaves or 1, self.saved + (self.n - 1) * self.size, digest


def _close(path: list[_Node], depth: int) -> Iterator[tuple]:
    """Finish the nodes of the path below ``depth``; gives the rows of their children, whose parent is known by then."""
    while len(path) > 1 and path[-1].depth > depth:
        node = path.pop()
        yield from _children(node)
        row, parent = node.finished(), path[-1]
        parent.add(node.n, node.least)
        parent.children += 1
        parent.leaves += row[4]
        parent.saved += row[5]
        parent.done.append(row)


def _children(node: _Node) -> Iterator[tuple]:
    for least, depth, *rest in node.done:
        yield (least, depth, node.least, *rest, None, None, "node")


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of containers, from rows sorted by container, turn ids and part."""
    names = [c.split()[0] for c in SWEPT.split(", ")]
    path: list[_Node] = []
    head, last, top = None, [], None

    def closed() -> Iterator[tuple]:
        if path:
            yield from _close(path, -1)
            yield from _children(path[0])
            least, depth, *rest = path[0].finished()
            yield (least, depth, top[1], *rest, head[0], top[0], head[1])

    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            ids = list(row.ids)
            if (row.head, row.kind) != head:
                out += closed()
                head, top, last = (row.head, row.kind), (row.above, row.parent), ids[: row.depth]
                path = [_Node(row.depth, row.sizes[row.depth - 1] if row.depth else 0)]
            shared = row.depth
            while shared < min(len(ids), len(last)) and ids[shared] == last[shared]:
                shared += 1
            out += _close(path, shared)
            path += [_Node(d + 1, row.sizes[d]) for d in range(path[-1].depth, len(ids))]
            end = path[-1]
            end.add(row.n, row.least)
            if end.ends is None:
                end.ends = hashlib.sha256(row.members.encode())
            else:
                end.ends.update(b"," + row.members.encode())
            last = ids
        yield pd.DataFrame(out, columns=names).astype({"parent_conv_id": "Int64"})
    yield pd.DataFrame(list(closed()), columns=names).astype({"parent_conv_id": "Int64"})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row per different opening of the conversations, from the root (no turns) down.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may add
    ``conv_id`` values without turns. ``conv_id`` is the node's smallest member and
    ``parent_conv_id`` its parent's (null for the root). ``n_convs`` conversations start this
    way, ``n_children`` openings go one turn on, ``n_leaves`` of the subtree go no further.
    ``saved_tokens`` counts the characters of the subtree that need not be processed
    again when each turn is processed once. ``ends_sha256`` is the SHA-256 of the ids of the
    conversations that end here, ascending and joined by commas.

    Turns without a number come first; turns with equal numbers are ordered by role,
    then by a digest. Null roles and texts count as empty. Turns without a
    ``conv_id`` belong to no conversation. Without conversations there are no nodes.
    Other columns are ignored. A task holds the turn ids of one conversation at a time.
    """
    none = F.lit(None)
    open_ = stored(
        sequences(turns, conversations).withColumns({"head": F.lit(""), "above": none.cast("string"), "parent": none.cast("long"), "depth": F.lit(0)})
    )
    filled, burst, depth = None, [], 0
    while True:
        size = F.max(F.coalesce(F.get("sizes", F.lit(depth - 1)), F.lit(0)) if depth else F.lit(0)).alias("size")
        heads = open_.groupBy("head").agg(
            F.count("*").alias("held"), F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"), size, F.first("above").alias("above"), F.first("parent").alias("parent_conv_id")
        )
        full = stored(heads.filter((F.col("held") > container)))
        marked = join_light(open_, full.select("head", F.col("conv_id").alias("head_least")), "head", "left")
        # What ends at a burst head stays there, in a container of its own.
        stays = marked.filter(F.col("head_least").isNull() | (F.size("ids") == depth)).withColumn("kind", F.when(F.col("head_least").isNull(), "top").otherwise("end"))
        filled = stays if filled is None else filled.union(stays)
        if full.isEmpty():
            break
        burst.append(full)
        open_ = stored(
            marked.filter(F.col("head_least").isNotNull() & (F.size("ids") > depth)).select(
                "part", "ids", "sizes", "n", "least", "members", _id("head", F.col("ids")[depth]).alias("head"),
                F.col("head").alias("above"), F.col("head_least").alias("parent"), F.lit(depth + 1).alias("depth"),
            )
        )
        depth += 1
    swept = stored(filled.drop("head_least").repartition("head").sortWithinPartitions("head", "kind", "ids", "part").mapInPandas(_sweep, SWEPT))
    nodes = [swept.filter("kind != 'end'")]
    below = swept.filter("kind = 'top'").select("above", "depth", "n_leaves", "saved_tokens")
    ends = swept.filter("kind = 'end'").select("head", "ends_sha256")
    for depth in reversed(range(len(burst))):
        sums = below.filter(F.col("depth") == depth + 1).groupBy(F.col("above").alias("head")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved")
        )
        level = burst[depth].join(sums, "head", "left").join(ends, "head", "left").select(
            "conv_id", F.lit(depth).cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), (F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "head", "above", F.lit("top").alias("kind"),
        )
        level = stored(level)
        nodes.append(level)
        below = below.union(level.select("above", "depth", "n_leaves", "saved_tokens"))
    found = nodes[0]
    for level in nodes[1:]:
        found = found.union(level)
    return found.select(*[c.split()[0] for c in NODE.split(", ")])
