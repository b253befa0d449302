"""A Merkle manifest of a table, and proofs of single rows against it.

Rows are leaves. Per group (a source), every sixteen consecutive nodes have the
hash of their digests as parent until one node is left; the groups' last nodes
then form a tree in the same way, and its last node is the root.

A parent keeps a copy of its hash state from before each child. To see what the
root would be with another leaf, hashing resumes from the copy that belongs to
the leaf's place: it takes in the new digest and the siblings to the right, not
those to the left, and so on up to the root.

A task handles subtrees of at most 4096 nodes. Larger trees take further rounds
over the subtrees' top nodes, each 4096 times fewer, so a group that holds most
of the table is many tasks' work. On the way down each subtree gets the one path
that leads from it to the root.

Null values, texts and groups are hashed as such, repeated rows are leaves of
their own, and an empty table has an empty result.
"""

from __future__ import annotations

import hashlib
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import numbered, stored

CHILDREN = 16
# Levels that one task builds; it then holds 16 ** 3 nodes at most.
LEVELS = 3
BLOCK = CHILDREN**LEVELS

NODE = "tree bigint, at bigint, height int, digest string"
PATH = "tree bigint, at bigint, subroot string, left array<string>, right array<string>"
PROVED = "doc_id bigint, leaf string, subroot string, proof_sha256 string, folded_root string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 in hex over the columns: ``-`` for a null, else byte count, colon and value."""
    values = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


class Slot(NamedTuple):
    """A child's place below its parent: the digests beside it and the hash state from before it."""

    left: bytes
    right: bytes
    state: Any


def parent_of(children: list[bytes]) -> tuple[bytes, list[Slot]]:
    """The parent's digest and one slot per child."""
    together, state, slots = b"".join(children), hashlib.sha256(), []
    for i, child in enumerate(children):
        slots.append(Slot(together[: 64 * i], together[64 * i + 64 :], state.copy()))
        state.update(child)
    return state.hexdigest().encode(), slots


def paths_up(digests: list[bytes], levels: int) -> tuple[list[bytes], list[list[Slot]]]:
    """The nodes ``levels`` above consecutive nodes, and each node's slots on the way there."""
    slots_by_level = []
    for _ in range(levels):
        parents = [parent_of(digests[i : i + CHILDREN]) for i in range(0, len(digests), CHILDREN)]
        slots_by_level.append([slot for _, slots in parents for slot in slots])
        digests = [digest for digest, _ in parents]
    count = len(slots_by_level[0]) if levels else len(digests)
    return digests, [[slots[i // CHILDREN**up] for up, slots in enumerate(slots_by_level)] for i in range(count)]


def fold(digest: bytes, path: list[Slot]) -> bytes:
    """The top digest when ``digest`` stands at the start of ``path``."""
    for slot in path:
        state = slot.state.copy()
        state.update(digest + slot.right)
        digest = state.hexdigest().encode()
    return digest


def _column(table: pa.Table, name: str) -> list[bytes]:
    return [value.encode() for value in table.column(name).to_pylist()]


def _top_node(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    height = nodes["height"][0].as_py()
    levels = min(LEVELS, height)
    (top,), _ = paths_up(_column(nodes, "digest"), levels)
    at = nodes["at"][0].as_py() // BLOCK
    return pa.table({"tree": nodes["tree"][:1], "at": [at], "height": pa.array([height - levels], pa.int32()), "digest": [top.decode()]})


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the top nodes of their subtrees, round by round, until each tree has one node."""
    rounds = [nodes]
    highest = nodes.agg(F.max("height")).first()[0] or 0
    for _ in range(0, max(highest, 1), LEVELS):
        blocks = rounds[-1].select("tree", "at", "height", "digest").groupBy("tree", F.expr(f"at div {BLOCK}"))
        rounds.append(stored(blocks.applyInArrow(_top_node, NODE)))
    return rounds


def _all_paths(nodes: pa.Table, above: pa.Table) -> tuple[pa.Table, list[list[Slot]]]:
    """A subtree's nodes in order and their paths to the root, given the subtree's own path."""
    nodes = nodes.sort_by("at")
    sides = zip(above["left"][0].as_py(), above["right"][0].as_py())
    upper = [Slot(a.encode(), b.encode(), hashlib.sha256(a.encode())) for a, b in sides]
    _, paths = paths_up(_column(nodes, "digest"), min(LEVELS, nodes["height"][0].as_py()))
    return nodes, [path + upper for path in paths]


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, paths = _all_paths(nodes, above)
    strings = pa.list_(pa.string())
    return pa.table(
        {
            "tree": nodes["tree"],
            "at": nodes["at"],
            "subroot": pa.array(above["subroot"].to_pylist() * len(paths), pa.string()),
            "left": pa.array([[slot.left.decode() for slot in path] for path in paths], strings),
            "right": pa.array([[slot.right.decode() for slot in path] for path in paths], strings),
        }
    )


def _proved_leaves(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, paths = _all_paths(nodes, above)
    proofs = [hashlib.sha256(b"".join(side for slot in path for side in slot[:2])).hexdigest() for path in paths]
    folded = [fold(leaf, path).decode() for leaf, path in zip(_column(nodes, "replacement"), paths)]
    return pa.table(
        {
            "doc_id": nodes["doc_id"],
            "leaf": nodes["digest"],
            "subroot": pa.array(above["subroot"].to_pylist() * len(paths), pa.string()),
            "proof_sha256": pa.array(proofs, pa.string()),
            "folded_root": pa.array(folded, pa.string()),
        }
    )


def _descend(nodes: DataFrame, paths: DataFrame, leave, schema: str) -> DataFrame:
    """Hand each subtree of ``nodes`` the path of its top node."""
    below = nodes.groupBy("tree", F.expr(f"at div {BLOCK}"))
    return below.cogroup(paths.groupBy("tree", "at")).applyInArrow(leave, schema)


def _height(count: Column) -> Column:
    # Levels until one node is left: the hexadecimal digits of the last place.
    return F.when(count == 1, 0).otherwise(F.length(F.hex(count - 1))).cast("int")


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest and fold a replacement of every leaf.

    ``leaves`` has ``source`` (the group), ``doc_id``, ``leaf`` and
    ``replacement`` (digests in hex). Returns per leaf ``doc_id``, ``leaf``, its
    group's ``subroot``, the ``root``, ``proof_sha256`` (the hash of all siblings
    on its path, left to right and upwards) and ``folded_root``, the root with
    the replacement in the leaf's place and every sibling as it was.
    """
    order = ["source", "doc_id", "leaf", "replacement"]
    placed = numbered(stored(leaves.select(*order)), order, "number")
    groups = placed.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = stored(numbered(stored(groups), ["first"], "tree").withColumnRenamed("source", "group"))
    rows = stored(
        placed.join(groups, F.col("source").eqNullSafe(F.col("group"))).select(
            "tree", (F.col("number") - F.col("first")).alias("at"), _height(F.col("size")).alias("height"),
            F.col("leaf").alias("digest"), "replacement", "doc_id",
        )
    )
    rounds = _rounds(rows)
    subroots = rounds[-1].select(
        F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), _height(F.lit(groups.count())).alias("height"), "digest"
    )
    upper = _rounds(subroots)
    top = upper[-1].first()
    none = F.array().cast("array<string>")
    paths = upper[-1].select("tree", "at", F.lit("").alias("subroot"), none.alias("left"), none.alias("right"))
    for nodes in reversed(upper[:-1]):
        paths = _descend(nodes, paths, _node_paths, PATH)
    # From here on the paths belong to whole groups.
    paths = paths.select(F.col("at").alias("tree"), "left", "right").join(
        rounds[-1].select("tree", "at", F.col("digest").alias("subroot")), "tree"
    ).select("tree", "at", "subroot", "left", "right")
    for nodes in reversed(rounds[1:-1]):
        paths = _descend(nodes, paths, _node_paths, PATH)
    proved = _descend(rows, stored(paths), _proved_leaves, PROVED)
    root = F.lit(top and top["digest"]).cast("string")
    return proved.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root")
