"""A Merkle manifest of a dataset: one digest for all rows, and proofs for every single one.

Rows are the leaves of one hash tree for each group (say, a source), in order of a key; the
groups' roots are the leaves of a last tree.  A parent is the SHA-256 of up to ARITY children,
written as hexadecimal text.  It keeps a copy of the hash state before each child, so a changed
child is folded upwards by going on from that state with the new digest and the siblings to its
right.  The siblings to the left are never hashed again.

Trees are built and climbed in subtrees of LEVELS levels, each in one task, so a group of any size
is spread over many tasks.  The way from a subtree to the root reaches it once, not once for each
row; hash states can't be sent, so a task makes those of that way anew from the siblings.

Null values have a notation of their own, and null keys and groups come first.  Rows with equal keys
are ordered by their digests; equal rows get the same digests in any order.  Texts of any length
are hashed whole.  Only the named columns are read, so no other one can clash.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

ARITY = 3
LEVELS = 7

#: The way from a node to the root: at each parent, all its children and the place among them.
PATH = "array<struct<place:int,children:array<string>>>"


class Parent:
    """A node over up to ARITY digests, with the hash state before each of them."""

    def __init__(self, children: list[str]) -> None:
        self.children, self.states = children, []
        state = sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def replaced(self, place: int, digest: str) -> str:
        """The parent's digest if one child has another digest."""
        state = self.states[place].copy()
        state.update("".join([digest, *self.children[place + 1 :]]).encode())
        return state.hexdigest()

    def siblings(self, place: int) -> str:
        return "".join(self.children[:place] + self.children[place + 1 :])


class Subtree:
    """All parents over some leaves, up to a number of levels."""

    def __init__(self, leaves: list[str], levels: int) -> None:
        self.levels: list[list[Parent]] = []
        for _ in range(levels):
            self.levels.append([Parent(leaves[i : i + ARITY]) for i in range(0, len(leaves), ARITY)])
            leaves = [parent.digest for parent in self.levels[-1]]
        self.root = leaves[0]

    def way(self, leaf: int) -> Iterator[tuple[Parent, int]]:
        """The parents above a leaf, and the place under each."""
        for parents in self.levels:
            leaf, place = divmod(leaf, ARITY)
            yield parents[leaf], place


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of values as text: `-` for null, else the number of UTF-8 bytes, `:`, the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def placed_leaves(leaves: DataFrame, key: str) -> DataFrame:
    """Give the leaves of every tree their position by key, and the number of levels above them."""
    unique = leaves.withColumn("_tie", F.monotonically_increasing_id())
    order = ["tree", key, "leaf", "_tie"]
    ranged = unique.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
    ranged = stored(ranged.withColumn("_place", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_place", 33)
    runs = ranged.groupBy("tree", part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    levels = sum((F.sum("_n").over(tree) > ARITY**n).cast("int") for n in range(39))
    runs = runs.select(
        F.col("tree").alias("_tree"),
        "_part",
        (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
        levels.alias("levels"),
    )
    same = (part == F.col("_part")) & F.col("tree").eqNullSafe(F.col("_tree"))
    position = (F.col("_place") + F.col("_shift")).alias("position")
    return ranged.join(runs, same).select(*leaves.columns, position, "levels")


def _subtrees(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("subtree", F.floor(F.col("position") / ARITY**height))


def _subtree(nodes: pa.Table, height: int) -> Subtree:
    return Subtree(nodes["leaf"].to_pylist(), min(height, nodes["levels"][0].as_py()))


def parents(nodes: DataFrame, tree: str, height: int) -> DataFrame:
    """The roots of all subtrees over nodes (tree, position, levels, leaf), as nodes of the same form."""

    def root(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        left = max(0, nodes["levels"][0].as_py() - height)
        row = [nodes["tree"].slice(0, 1), nodes["subtree"].slice(0, 1), pa.array([left], pa.int32()), pa.array([_subtree(nodes, height).root])]
        return pa.table(row, ["tree", "position", "levels", "leaf"])

    schema = f"tree {tree}, position bigint, levels int, leaf string"
    return _subtrees(nodes, height).groupBy("tree", "subtree").applyInArrow(root, schema)


def heights(leaves: DataFrame, tree: str, height: int) -> list[DataFrame]:
    """Placed leaves, the roots of their subtrees, the roots of subtrees over these, up to each tree's root."""
    found = [leaves]
    levels = leaves.agg(F.max("levels")).first()[0] or 0
    for _ in range(max(1, -(-levels // height))):
        found.append(stored(parents(found[-1].select("tree", "position", "levels", "leaf"), tree, height), "nodes"))
    return found


def ways(nodes: DataFrame, above: DataFrame, tree: str, height: int) -> DataFrame:
    """The way from each node to the root of all: tree, position, path.

    `above` has the same for the roots of the subtrees over nodes.
    """

    def lead(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        subtree, rest = _subtree(nodes, height), above["path"][0].as_py()
        own = [[{"place": at, "children": parent.children} for parent, at in subtree.way(i)] for i in range(len(nodes))]
        path = pa.array([steps + rest for steps in own], above.schema.field("path").type)
        return pa.table([nodes["tree"], nodes["position"], path], ["tree", "position", "path"])

    under = above.withColumnRenamed("position", "subtree").groupBy("tree", "subtree")
    return _subtrees(nodes, height).groupBy("tree", "subtree").cogroup(under).applyInArrow(
        lead, f"tree {tree}, position bigint, path {PATH}"
    )


def merkle_manifest(rows: DataFrame, height: int = LEVELS) -> DataFrame:
    """Build the manifest over rows and check a second version of each against it.

    rows has key, tree (the group, of a type that sorts), leaf (a digest, see row_digest) and changed
    (the digest of what is found in place of the row).  Returns for each row its key, leaf, subroot
    (of its group), root (of all), proof (the digest of all siblings on its way up, from left to
    right) and folded, the root that follows if `changed` stands in the row's place.
    `height` is the number of levels that one task handles.
    """
    rows = stored(rows, "digests")
    tree = rows.schema["tree"].dataType.simpleString()
    groups = heights(placed_leaves(rows, "key"), tree, height)
    tops = groups[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "leaf")
    top = heights(placed_leaves(tops, "group"), "int", height)

    above = top[-1].select("tree", "position", F.array().cast(PATH).alias("path"))
    for nodes in reversed(top[:-1]):
        above = stored(ways(nodes.select("tree", "position", "levels", "leaf"), above, "int", height), "ways")
    group = top[0].select("position", F.col("group").alias("tree"))
    above = above.select("position", "path").join(group, "position").select("tree", F.lit(0).cast("bigint").alias("position"), "path")
    for nodes in reversed(groups[1:-1]):
        above = stored(ways(nodes, above, tree, height), "ways")

    def check(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        subtree, levels = _subtree(rows, height), rows["levels"][0].as_py()
        rest = [(Parent(step["children"]), step["place"]) for step in above["path"][0].as_py()]
        nodes = [subtree.root, *(parent.digest for parent, _ in rest)]
        proofs, folded = [], []
        for i, digest in enumerate(rows["changed"].to_pylist()):
            siblings = []
            for parent, place in (*subtree.way(i), *rest):
                siblings.append(parent.siblings(place))
                digest = parent.replaced(place, digest)
            proofs.append(sha256("".join(siblings).encode()).hexdigest())
            folded.append(digest)
        roots = [pa.array([node] * len(rows)) for node in (nodes[max(0, levels - height)], nodes[-1])]
        return pa.table([rows["key"], rows["leaf"], *roots, pa.array(proofs), pa.array(folded)], names)

    names = ["key", "leaf", "subroot", "root", "proof", "folded"]
    key = rows.schema["key"].dataType.simpleString()
    under = above.withColumnRenamed("position", "subtree").groupBy("tree", "subtree")
    return _subtrees(groups[0], height).groupBy("tree", "subtree").cogroup(under).applyInArrow(
        check, f"key {key}, leaf string, subroot string, root string, proof string, folded string"
    )
