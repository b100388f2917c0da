"""The tree of conversation openings: how many conversations share each sequence of first turns.

Every distinct sequence of first turns is a node. Nodes whose subtree holds more than ``SHARD_TURNS`` turns are upper
nodes; the subtrees below them are prefix shards, and no shard is larger than that, however many
conversations begin alike. Equal conversations count but are stored once.

* A task packs some shards into a double-array trie. Turns get dense ids; BASE of a node plus a turn's id is the
  place of the child, and CHECK of that place names the node. Walking all conversations through it, and then up
  again, gives every node's aggregates.
* What the shards below an upper node add up to is merged globally. Sums over the upper nodes themselves are taken by
  doubling: in round i each node passes its sum on to its ancestor 2**i levels up.

Turns are known by hashes, sequences by 128 bits of them, so texts are never shuffled.

Defined cases: turns are ordered by number, null first; rows that repeat a number follow each other by role, then in
a fixed order; null roles and texts are empty; rows with a null conversation id form one conversation; a
conversation without turns is a member of the root alone; without conversations there is no root.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.keys import id_key, join_groups, plain_id, settle

SHARD_TURNS = 1 << 15
FREE = -1

NODES = ("first long, depth int, parent_first long, n_convs long, n_children long, n_leaves long, saved long, "
         "end_first long, top_a long, top_b long")
PATH = ["a", "b"]


@dataclass
class PrefixTree:
    """``nodes``: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_bytes`` (of the texts below and at the node, what storing them once would save) and ``end_key``, null if no
    conversation ends there. ``ends``: each ``conv_id`` with the ``end_key`` of the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


class DoubleArray:
    """A trie over sequences of small numbers, built level by level. Place 0 is the root."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, FREE)
        self.check[0] = 0
        self.low, self.end = 1, 1  # no place before low is free, all from end on are
        wide, at = int(codes.max(initial=0)) + 1, np.zeros(len(starts), np.int64)
        for level in range(int(lengths.max(initial=0))):
            going = np.flatnonzero(lengths > level)
            edges, child = np.unique(at[going] * wide + codes[starts[going] + level], return_inverse=True)
            at[going] = self._add(edges // wide, edges % wide)[child]

    def _add(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Find places for the children of some nodes; an only child takes any free place."""
        edges = np.append(np.flatnonzero(np.diff(parents, prepend=-1)), len(parents))
        places, alone = np.zeros(len(parents), np.int64), np.repeat(np.diff(edges) == 1, np.diff(edges))
        for lo, hi in zip(edges[:-1], edges[1:]):
            if hi - lo > 1:
                places[lo:hi] = self._fit(codes[lo:hi])
                self.check[places[lo:hi]] = parents[lo]
        self._reserve(self.end + int(alone.sum()))
        places[alone] = (self.low + np.flatnonzero(self.check[self.low: self.end + alone.sum()] == FREE))[: alone.sum()]
        self.check[places] = parents
        self.base[parents] = places - codes
        self.end = max(self.end, int(places.max()) + 1)
        free = np.flatnonzero(self.check[self.low: self.end] == FREE)
        self.low = self.low + int(free[0]) if len(free) else self.end
        return places

    def _fit(self, codes: np.ndarray, tries: int = 256) -> np.ndarray:
        """Places for several children: the first free ones that lie as far apart as their codes."""
        apart = codes - codes[0]
        self._reserve(self.end + int(apart[-1]) + 1)
        free = self.low + np.flatnonzero(self.check[self.low: self.end] == FREE)[:tries]
        free = free[free + apart[-1] < len(self.check)]
        place = next((p for p in free.tolist() if (self.check[p + apart] == FREE).all()), self.end)
        self.end = max(self.end, place + int(apart[-1]) + 1)
        return place + apart

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, FREE))

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children that codes lead to."""
        places = self.base[nodes] + codes
        if (self.check[places] != nodes).any():
            raise KeyError("no such child")
        return places


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """All nodes of some shards. A shard's own first turn goes by its whole path, as the turns before are not here."""
    rows = rows.sort_by([("conv", "ascending"), ("depth", "ascending")])
    r = {name: rows[name].to_numpy() for name in rows.column_names}
    starts = np.append(0, np.flatnonzero(np.diff(r["conv"])) + 1)
    lengths = np.diff(np.append(starts, len(rows)))
    key = r["key"].copy()
    key[starts] = r["a"][starts]
    codes = np.unique(key, return_inverse=True)[1] + 1
    trie = DoubleArray(codes, starts, lengths)

    size, at, levels = trie.end, np.zeros(len(starts), np.int64), []
    many, last = np.zeros((4, size), np.int64), np.iinfo(np.int64).max
    convs, leaves, saved, depth = many
    first, end, any_row = np.full(size, last), np.full(size, last), np.zeros(size, np.int64)
    for level in range(int(lengths.max())):
        going = np.flatnonzero(lengths > level)
        row = starts[going] + level
        at[going] = here = trie.step(at[going], codes[row])
        np.add.at(convs, here, r["n"][row])
        np.minimum.at(first, here, r["conv"][row])
        any_row[here] = row
        levels.append(np.unique(here))
    np.minimum.at(end, at, r["conv"][starts])
    nodes = np.concatenate(levels)
    parent = trie.check[nodes]
    children = np.bincount(parent, minlength=size)
    depth[nodes] = r["depth"][any_row[nodes]]
    leaves[nodes] = children[nodes] == 0
    saved[nodes] = (convs[nodes] - 1) * r["bytes"][any_row[nodes]]
    for level in levels[:0:-1]:
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])
    top, at_top = parent == 0, any_row[nodes]
    parent_first = np.where(top, r["above_first"][at_top], first[parent])
    return pa.table([pa.array(first[nodes]), pa.array(depth[nodes].astype(np.int32)), pa.array(parent_first), pa.array(convs[nodes]),
                     pa.array(children[nodes]), pa.array(leaves[nodes]), pa.array(saved[nodes]),
                     pa.array(end[nodes], mask=end[nodes] == last), pa.array(r["above_a"][at_top], mask=~top),
                     pa.array(r["above_b"][at_top], mask=~top)], [column.split()[0] for column in NODES.split(", ")])


def _steps(turns: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Each turn with its depth, the hash of its content and that of the path to it."""
    role, text = (F.coalesce(F.col(columns[c]), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "key")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (turns.select(id_key(columns["conv"]).alias("conv"), F.col(columns["turn"]).alias("turn"), role.alias("role"),
                           F.xxhash64(role, text).alias("key"), F.xxhash64(F.lit(1), text, role).alias("other"),
                           F.octet_length(text).alias("bytes"))
              .withColumn("depth", F.row_number().over(order)))
    paths = {"a": F.xxhash64("depth", "key", "other"), "b": F.xxhash64("other", "depth", "key")}
    return (placed.withColumns({f"own_{name}": own for name, own in paths.items()})
            .withColumns({name: F.bit_xor(f"own_{name}").over(so_far) for name in paths})
            .select("conv", "depth", "key", "bytes", "a", "b", *((F.col(p).bitwiseXOR(F.col(f"own_{p}"))).alias(f"above_{p}") for p in PATH)))


def _sum_up(upper: DataFrame, lower: DataFrame, equal: DataFrame) -> DataFrame:
    """Aggregates of the upper nodes, from those of the shards below them and from each other."""
    handed = lower.filter("top_a IS NOT NULL").groupBy(F.col("top_a").alias("a"), F.col("top_b").alias("b")).agg(
        F.count("*").alias("shards"), F.sum("n_leaves").alias("below_leaves"), F.sum("saved").alias("below_saved"))
    inner = upper.filter("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("inner"))
    parents = upper.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("first").alias("parent_first"))
    children = F.coalesce("shards", F.lit(0)) + F.coalesce("inner", F.lit(0))
    nodes = settle(upper.join(handed, PATH, "left").join(inner, PATH, "left").join(parents, ["above_a", "above_b"], "left")
                   .join(equal.select(*PATH, "end_first"), PATH, "left")
                   .withColumns({"n_children": children, "n_leaves": F.coalesce("below_leaves", (children == 0).cast("long")),
                                 "saved": F.coalesce("below_saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("bytes")}))
    sums = nodes.select(*PATH, F.col("above_a").alias("to_a"), F.col("above_b").alias("to_b"), "n_leaves", "saved")
    for _ in range(nodes.agg(F.max("depth")).first()[0].bit_length()):
        passed = sums.filter("to_a IS NOT NULL").groupBy(F.col("to_a").alias("a"), F.col("to_b").alias("b")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = sums.select(F.col("a").alias("to_a"), F.col("b").alias("to_b"), F.col("to_a").alias("next_a"), F.col("to_b").alias("next_b"))
        sums = settle(sums.join(passed, PATH, "left").join(further, ["to_a", "to_b"], "left")
                      .select(*PATH, F.col("next_a").alias("to_a"), F.col("next_b").alias("to_b"),
                              (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                              (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")))
    return nodes.drop("n_leaves", "saved").join(sums, PATH)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", shard_turns: int = SHARD_TURNS) -> PrefixTree:
    """The tree of all conversations in ``turns``. ``conversations`` may name further ones, which have no turns."""
    steps = settle(_steps(turns, {"conv": conv_col, "turn": turn_col, "role": role_col, "text": text_col}))
    whole = steps.groupBy("conv").agg(F.max(F.struct("depth", *PATH)).alias("last")).select("conv", "last.*")
    if conversations is not None:
        bare = conversations.select(id_key(conv_col).alias("conv")).distinct().join(whole, "conv", "left_anti")
        whole = whole.unionByName(bare.select("conv", F.lit(0).alias("depth"), *(F.lit(0).cast("long").alias(p) for p in PATH)))
    whole = settle(whole)
    equal = settle(whole.groupBy(*PATH).agg(F.min("conv").alias("end_first"), F.count("*").alias("n"), F.max("depth").alias("length")))

    # One conversation stands for all equal ones.
    once = settle(steps.join(equal.select(F.col("end_first").alias("conv"), "n", "length"), "conv"))
    below = F.col("length") - F.col("depth") + 1
    upper = once.groupBy(*PATH, "above_a", "above_b", "depth", "bytes").agg(
        F.sum(below).alias("turns"), F.sum("n").alias("n_convs"), F.min("conv").alias("first")).filter(F.col("turns") > shard_turns)
    none = F.lit(None).cast("long")
    root = equal.agg(F.sum("n").alias("n_convs"), F.min("end_first").alias("first")).filter("n_convs > 0").select(
        *(F.lit(0).cast("long").alias(p) for p in PATH), none.alias("above_a"), none.alias("above_b"),
        F.lit(0).alias("depth"), F.lit(0).alias("bytes"), "n_convs", "first")
    upper = settle(upper.drop("turns").unionByName(root))
    n_tasks, first = 1 + once.count() // shard_turns, upper.filter("depth = 0").first()

    known = upper.filter("depth > 0").select(*PATH, F.col("first").alias("upper_first"))
    order = Window.partitionBy("conv").orderBy("depth")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shards = (once.join(known, PATH, "left")
              .withColumns({"shard": F.first(F.when(F.col("upper_first").isNull(), F.col("a")), True).over(so_far),
                            "above_first": F.coalesce(F.lag("upper_first").over(order), F.lit(first and first["first"]).cast("long"))})
              .filter("upper_first IS NULL").withColumn("task", F.pmod("shard", F.lit(n_tasks)))
              .select("task", "conv", "depth", "key", "bytes", "n", "a", "above_a", "above_b", "above_first"))
    lower = settle(shards.groupBy("task").applyInArrow(_shard_nodes, NODES))
    columns = [plain_id("first").alias("conv_id"), "depth", plain_id("parent_first").alias("parent_conv_id"), "n_convs", "n_children",
               "n_leaves", F.col("saved").alias("saved_bytes"), F.col("end_first").alias("end_key")]
    nodes = lower.select(columns)
    if first:
        nodes = _sum_up(upper, lower, equal).select(columns).unionByName(nodes)
    ends = join_groups(whole, equal.select(*PATH, "end_first", "n"), PATH, "n")
    return PrefixTree(nodes, ends.select(plain_id("conv").alias("conv_id"), F.col("end_first").alias("end_key")))
