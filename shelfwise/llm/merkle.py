"""Merkle manifests of a data set: one root digest that every row can be checked against.

Each row's fields are hashed to a leaf. In every group the leaves are ordered, and consecutive runs of
`WIDTH` nodes are hashed to their parent until one node is left: the group's root. The groups' roots
are joined to the root of the data set in the same way. A row's proof holds the siblings on the way.

A parent keeps a copy of its hash state from before each child. To fold a changed leaf, the state
before its place is resumed with the new digest and the siblings to its right, so what lies to its
left is never hashed again.

Trees of any size are climbed in steps of `LEVELS` levels. A step sees at most `WIDTH ** LEVELS` nodes
and `PIECE` rows at a time; rows below one large subtree are dealt to many tasks, each with the few
nodes that it needs.

Null fields count as `-`. Rows of equal order are placed by their leaf, and null groups and keys come
first. An empty table has an empty manifest.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.ranking import rank_within_groups
from shelfwise.session import materialize

WIDTH = 2
LEVELS = 10
PIECE = 1 << 14


def leaf(*fields: Column) -> Column:
    """SHA-256 (hex) over each field's length in bytes, `:` and value, or `-` where it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


class Parent:
    """A node with the hash state from before each of its children."""

    def __init__(self, children: list[bytes]):
        self._children = children
        self._states = []
        state = hashlib.sha256()
        for child in children:
            self._states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, place: int) -> bytes:
        return b"".join(self._children[:place] + self._children[place + 1:])

    def fold(self, place: int, child: bytes) -> bytes:
        """The parent's digest with `child` at `place`."""
        state = self._states[place].copy()
        for each in (child, *self._children[place + 1:]):
            state.update(each)
        return state.hexdigest().encode()


def build(nodes: list[bytes], levels: int) -> tuple[bytes, list[list[Parent]]]:
    """The node above `nodes` after `levels` levels, and the parents of every level."""
    above = []
    for _ in range(levels):
        parents = [Parent(nodes[i:i + WIDTH]) for i in range(0, len(nodes), WIDTH)]
        above.append(parents)
        nodes = [p.digest for p in parents]
    return nodes[0], above


def climb(above: list[list[Parent]], place: int, digest: bytes) -> tuple[bytes, bytes]:
    """Siblings on the way up from `place`, and what `digest` there folds to."""
    siblings = []
    for parents in above:
        place, child = divmod(place, WIDTH)
        siblings.append(parents[place].siblings(child))
        digest = parents[place].fold(child, digest)
    return b"".join(siblings), digest


def levels_above(nodes: Column) -> Column:
    """How many levels lie above `nodes` nodes: the digits of the last place, in base `WIDTH`."""
    last = F.conv((nodes - 1).cast("string"), 10, WIDTH)
    return F.when(nodes > 1, F.length(last)).otherwise(0)


def _climb_step(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Take every row up to `LEVELS` levels towards the root of its tree.

    Rows hold tree, place (of their node in it), levels (left above that node), piece, folded, proof
    and what else they need; nodes hold tree, place and digest. `node` is the digest reached.
    """
    keys = ("tree", "block", "piece")
    block = F.floor(F.col("place") / WIDTH ** LEVELS).cast("long")
    rows = rows.withColumn("block", block)
    dealt = nodes.withColumn("block", block).join(
        rows.select(*keys).distinct(), ["tree", "block"]).select(
        *[F.col(k).alias(f"for_{k}") for k in keys], F.col("place").alias("node_place"),
        F.col("digest").alias("node_digest"))
    schema = T.StructType([f for f in rows.schema if f.name not in ("block", "node")]).add(
        "node", "binary")

    def step(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("node_place")
        start, levels = right["node_place"][0].as_py(), min(LEVELS, left["levels"][0].as_py())
        node, above = build(right["node_digest"].to_pylist(), levels)
        places = left["place"].to_pylist()
        climbed = [climb(above, place - start, digest)
                   for place, digest in zip(places, left["folded"].to_pylist())]
        count = len(places)
        changed = {
            "place": pa.array([place // WIDTH ** levels for place in places], pa.int64()),
            "levels": pa.array([left["levels"][0].as_py() - levels] * count, pa.int32()),
            "folded": pa.array([digest for _, digest in climbed], pa.binary()),
            "proof": pa.array([before + siblings for before, (siblings, _) in zip(
                left["proof"].to_pylist(), climbed)], pa.binary()),
            "node": pa.array([node] * count, pa.binary()),
        }
        return pa.table({name: changed.get(name, left[name] if name in left.column_names else None)
                         for name in schema.names})

    below = dealt.groupBy(*[f"for_{k}" for k in keys])
    return materialize(rows.groupBy(*keys).cogroup(below).applyInArrow(step, schema), "merkle")


def _climb(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Climb until every row has reached the root of its tree, given as `node`."""
    while True:
        rows = _climb_step(rows, nodes)
        if rows.where("levels > 0").isEmpty():
            return rows
        nodes = rows.groupBy("tree", "place").agg(F.first("node").alias("digest"))


def verify(df: DataFrame, recorded: Column, found: Column, key: str, group: str) -> DataFrame:
    """The manifest of the leaves `recorded`, and whether each row as `found` now still fits it.
    Where `found` is null, the row is as recorded.

    Returns per row the key, `leaf`, `subroot` (of its group), `root`, `proof` (the siblings' digests as
    hex text, from the leaf up), `folded_root` (what the found leaf leads to) and `verified`.
    """
    # Stored once, so that whole rows are hashed once and only digests are sorted.
    leaves = materialize(df.select(F.col(key).alias("key"), F.col(group).alias("group"),
                                   recorded.alias("leaf"), found.alias("found")), "leaves")
    placed = rank_within_groups(leaves, "group", [F.col("key").asc_nulls_first(), F.col("leaf")],
                                rank_col="position", count_col="members")
    groups = placed.select("group", "members").distinct().withColumn("all", F.lit(0))
    trees = rank_within_groups(groups, "all", [F.col("group").asc_nulls_first()], rank_col="number",
                               count_col="trees")
    trees = trees.select(F.col("group").alias("_group"), (F.col("number") - 1).alias("tree"),
                         levels_above(F.col("members")).alias("levels"),
                         levels_above(F.col("trees")).alias("top_levels"))
    place = F.col("position") - 1
    rows = placed.join(trees, F.col("group").eqNullSafe(F.col("_group"))).select(
        "key", "leaf", "tree", place.alias("place"), "levels", "top_levels",
        F.struct("tree", F.floor(place / PIECE).alias("part")).alias("piece"),
        F.coalesce("found", "leaf").cast("binary").alias("folded"), F.lit(b"").alias("proof"))
    nodes = rows.select("tree", "place", F.col("leaf").cast("binary").alias("digest"))
    rows = _climb(rows, nodes)
    # The groups' roots are the nodes of one more tree.
    rows = rows.withColumns({"place": F.col("tree"), "tree": F.lit(0).cast("long"),
                             "levels": F.col("top_levels"), "subroot": F.col("node")})
    rows = _climb(rows, rows.select("tree", "place", F.col("node").alias("digest")).distinct())
    text = {c: F.col(c).cast("string") for c in ("subroot", "node", "folded", "proof")}
    return rows.select(
        F.col("key").alias(key), "leaf", text["subroot"].alias("subroot"), text["node"].alias("root"),
        text["proof"].alias("proof"), text["folded"].alias("folded_root"),
        (F.col("folded") == F.col("node")).alias("verified"))
