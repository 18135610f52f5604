"""A Merkle manifest of a table: one digest that vouches for every row, and a proof for each.

Each row is a leaf, each group of rows (a source, say) a tree, and the groups' roots are the
leaves of one more tree. A tree's nodes never change. Checking a row that may have been altered
makes a new version of the tree, which copies only the nodes between the row and the root and
shares all others.

A tree is cut into aligned blocks of leaves, each built by one task, and the blocks' roots are the
leaves of the tree above, which is cut in the same way. A version starts in its row's block and
goes on along the path that leads from this block to the root.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitserve.llm.order import numbered
from fitserve.workspace import staged

FANOUT = 3
_DIGEST_BYTES = 32


def combined(digests: bytes) -> bytes:
    """The parent of one or more nodes: SHA-256 of their digests as lower-case hex text."""
    return hashlib.sha256(digests.hex().encode()).digest()


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) of a row: for each value ``-`` if null, else its UTF-8 length, ``:`` and
    itself as text, so that no two different rows read alike."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                                F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Node(NamedTuple):
    """A node that never changes; versions of a tree share those they have in common."""

    digest: bytes
    children: tuple[Node, ...] = ()


def build(leaves: list[bytes], levels: int) -> Node:
    """The tree over ``leaves`` whose root stands ``levels`` above them."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(levels):
        runs = [tuple(nodes[start:start + FANOUT]) for start in range(0, len(nodes), FANOUT)]
        nodes = [Node(combined(b"".join(node.digest for node in run)), run) for run in runs]
    return nodes[0]


def replaced(root: Node, levels: int, place: int, leaf: bytes) -> Node:
    """A version of the tree with another leaf at ``place``; only its ancestors are copied."""
    if not levels:
        return Node(leaf)
    width = FANOUT ** (levels - 1)
    at = place // width
    child = replaced(root.children[at], levels - 1, place % width, leaf)
    children = (*root.children[:at], child, *root.children[at + 1:])
    return Node(combined(b"".join(node.digest for node in children)), children)


def proof(root: Node, levels: int, place: int) -> tuple[bytes, bytes]:
    """What leads from a leaf to the root, from the bottom up: for each level how many siblings
    stand before and after the node (a byte each), and the siblings' digests."""
    steps, siblings = [], []
    for level in range(levels, 0, -1):
        at, place = divmod(place, FANOUT ** (level - 1))
        digests = [node.digest for node in root.children]
        steps.append(bytes([at, len(digests) - at - 1]))
        siblings.append(b"".join(digests[:at] + digests[at + 1:]))
        root = root.children[at]
    return b"".join(reversed(steps)), b"".join(reversed(siblings))


def folded(leaf: bytes, steps: bytes, siblings: bytes) -> bytes:
    """The root that a leaf and its proof give."""
    for before, after in zip(steps[::2], steps[1::2]):
        middle, end = before * _DIGEST_BYTES, (before + after) * _DIGEST_BYTES
        leaf = combined(siblings[:middle] + leaf + siblings[middle:end])
        siblings = siblings[end:]
    return leaf


def height(leaves: int) -> int:
    """Levels between the leaves and the root; a lone leaf is its own root."""
    levels = 0
    while leaves > 1:
        leaves = -(-leaves // FANOUT)
        levels += 1
    return levels


def _sorted_block(rows: pa.Table, block_levels: int) -> tuple[pa.Table, Node, int]:
    """A block's rows by position, its tree and how many levels this has above them."""
    rows = rows.sort_by("position")
    total = rows["total"][0].as_py()
    levels = min(block_levels, height(total))
    return rows, build(rows["digest"].to_pylist(), levels), levels


def _block_roots(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The roots of all blocks, as the nodes of a tree above."""
    size = FANOUT ** block_levels

    def run(rows: pa.Table) -> pa.Table:
        rows, root, _ = _sorted_block(rows, block_levels)
        return pa.table({"tree": rows["tree"][:1],
                         "position": [rows["position"][0].as_py() // size],
                         "total": [-(-rows["total"][0].as_py() // size)],
                         "digest": [root.digest]})

    return (nodes.groupBy("tree", _block(block_levels))
            .applyInArrow(run, "tree string, position long, total long, digest binary"))


def _block(block_levels: int) -> Column:
    return F.expr(f"position div {FANOUT ** block_levels}").alias("block")


def _levels(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """``nodes``, their blocks' roots, the roots of these and so on to the roots of the trees."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("total > 1").isEmpty():
        levels.append(staged(_block_roots(levels[-1], block_levels), "block_roots"))
    return levels


def _versions(nodes: DataFrame, above: DataFrame, block_levels: int) -> DataFrame:
    """For each node its proof and the root of the version that has ``present`` in its place.

    ``above`` holds the same of each block's root: ``steps`` and ``siblings`` up to ``root``, and
    the ``subroot`` of its tree.
    """
    key_type = nodes.schema["key"].dataType.simpleString() if "key" in nodes.columns else "long"
    if "present" not in nodes.columns:
        nodes = nodes.withColumn("key", F.lit(None).cast(key_type)).withColumn(
            "present", F.col("digest"))

    def run(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, tree, levels = _sorted_block(rows, block_levels)
        upper = above.to_pylist()[0]
        steps, siblings, roots = [], [], []
        for place, present in enumerate(rows["present"].to_pylist()):
            own_steps, own_siblings = proof(tree, levels, place)
            steps.append(own_steps + upper["steps"])
            siblings.append(own_siblings + upper["siblings"])
            version = replaced(tree, levels, place, present)
            roots.append(folded(version.digest, upper["steps"], upper["siblings"]))
        return pa.table({
            "tree": rows["tree"], "position": rows["position"], "key": rows["key"],
            "digest": rows["digest"], "subroot": [upper["subroot"]] * len(rows),
            "root": [upper["root"]] * len(rows), "steps": pa.array(steps, pa.binary()),
            "siblings": pa.array(siblings, pa.binary()), "folded_root": roots})

    return (nodes.groupBy("tree", _block(block_levels))
            .cogroup(above.groupBy("tree", F.col("position").alias("block")))
            .applyInArrow(run, f"tree string, position long, key {key_type}, digest binary, "
                               "subroot binary, root binary, steps binary, siblings binary, "
                               "folded_root binary"))


def _down(levels: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    """The versions of the lowest level, given those of the highest."""
    for nodes in reversed(levels[:-1]):
        above = _versions(nodes, above, block_levels)
    return above


def verify(rows: DataFrame, group: str, key: str, digest: Column, present: Column,
           block_levels: int = 7) -> DataFrame:
    """Build the manifest of ``rows`` and check every row's present state against it.

    ``digest`` is the hex digest of a row as published and ``present`` that of the same row as
    found now (see :func:`row_digest`). Trees have one leaf for each row of a group, by ``key``
    and digest (nulls first); groups stand in byte order, null first. Every three neighbours have
    one parent, as has a rest of one or two.

    Returns for each row ``group``, ``key``, ``leaf``, the group's ``subroot``, the ``root``, the
    proof as ``steps`` and ``siblings`` (:func:`folded` takes both), ``folded_root``, which the
    present state gives, and ``verified``, whether this is the root. Repeated rows are leaves of
    their own. An empty table gives no rows. A task builds a block of three to the power of
    ``block_levels`` leaves at once.
    """
    name = F.col(group).cast("string")
    leaves = numbered(staged(rows.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), F.col(key).alias("key"),
        F.unhex(digest).alias("digest"), F.unhex(present).alias("present")), "digests"),
        "tree", ["key", "digest"], "leaves")
    trees = _levels(leaves, block_levels)

    subroots = numbered(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"),
                                         "digest", F.col("digest").alias("present")),
                        "tree", ["key"], "subroots")
    top = _levels(subroots, block_levels)
    nothing = F.lit(b"")
    root = top[-1].select("tree", "position", F.col("digest").alias("subroot"),
                          F.col("digest").alias("root"), nothing.alias("steps"),
                          nothing.alias("siblings"))
    tops = _down(top, root, block_levels).select(
        F.col("key").alias("tree"), F.lit(0).cast("long").alias("position"),
        F.col("digest").alias("subroot"), "root", "steps", "siblings")

    def text(column: str) -> Column:
        return F.lower(F.hex(column)).alias(column)

    return _down(trees, tops, block_levels).select(
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias(group),
        F.col("key").alias(key), text("digest").alias("leaf"), text("subroot"), text("root"),
        "steps", "siblings", text("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"))


def verify_documents(documents: DataFrame) -> DataFrame:
    """Check the text that a copy of ``documents`` holds now (``present_text``) against the
    manifest of the published table.

    A leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``. The proof is
    returned as one digest of its siblings.
    """
    published = ["doc_id", "source", "lang", "n_chars"]
    checked = verify(documents, "source", "doc_id", row_digest(*published, "text"),
                     row_digest(*published, "present_text"))
    siblings = F.lower(F.hex("siblings")).cast("binary")
    return checked.select("doc_id", "leaf", "subroot", "root",
                          F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
