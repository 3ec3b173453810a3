"""A Merkle tree over a dataset, and what it becomes when single rows are tampered with.

Every row is a leaf. The leaves of a group, in order of their ids, are hashed eight at a time, level by level, to
one digest for the group, and the groups' digests in the same way to the root. A node's digest is the SHA-256 of
its children's digests, written in hexadecimal one after another.

The tree is stored as tables of aligned blocks of 512 nodes, three levels high. The tops of a table's blocks are the
nodes of the next table, so each table is 512 times smaller, and no task holds more than one block at a time.

A block is a persistent tree: its nodes never change. Replacing a leaf makes a new version, which copies the leaf's
ancestors and shares all other nodes. A version goes on from the top of its block through the blocks above, of
which a row needs only the siblings along its way to the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertape.llm.texts import read_texts
from tickertape.session import stored

ARITY = 8
LEVELS = 3  # of a block
BLOCK = ARITY ** LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<left: string, right: string>>"  # for each level up to the root, what stands beside a node


class Node(NamedTuple):
    """A node of a block; leaves have no children."""

    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(sha256("".join([child.digest for child in children]).encode()).hexdigest(), children)


def block_tree(leaves: list[str], alone: bool) -> Node:
    """The tree of a block's leaves. That of a block ``alone`` in its group ends where one node is left."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(LEVELS):
        if alone and len(nodes) == 1:
            break
        nodes = [parent(tuple(nodes[at:at + ARITY])) for at in range(0, len(nodes), ARITY)]
    return nodes[0]


def way_to(tree: Node, leaf: int) -> list[tuple[Node, int]]:
    """The nodes from the top down to a leaf, each with the place of the next one among its children."""
    height, node = 0, tree
    while node.children:
        height, node = height + 1, node.children[0]
    way, node = [], tree
    for level in reversed(range(height)):
        place = leaf // ARITY ** level % ARITY
        way.append((node, place))
        node = node.children[place]
    return way


def version(way: list[tuple[Node, int]], leaf: str) -> Node:
    """The tree with another leaf at the end of ``way``: copies the nodes on the way and shares all others."""
    node = Node(leaf)
    for above, place in reversed(way):
        node = parent((*above.children[:place], node, *above.children[place + 1:]))
    return node


def beside(way: list[tuple[Node, int]]) -> list[tuple[str, str]]:
    """The digests to the left and to the right of the way, from the lowest level up."""
    return [("".join([child.digest for child in above.children[:place]]),
             "".join([child.digest for child in above.children[place + 1:]])) for above, place in reversed(way)]


def tops(nodes: DataFrame) -> DataFrame:
    """The next table of nodes: a digest for each block of ``tree, n, at, digest``, where ``n`` counts the tree's nodes."""
    def top(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        tree, n, at = (value.as_py() for value in key)
        digest = block_tree(block.sort_by("at")["digest"].to_pylist(), n <= BLOCK).digest
        return pa.Table.from_pydict({"tree": [tree], "n": [-(-n // BLOCK)], "at": [at], "digest": [digest]})

    return nodes.select("tree", "n", "at", "digest").groupBy("tree", "n", F.expr(f"at div {BLOCK}")) \
        .applyInArrow(top, "tree string, n long, at long, digest string")


def siblings(nodes: DataFrame, above: DataFrame, versions: bool = False) -> DataFrame:
    """Adds to each node ``siblings``, ``subroot`` and ``root``, given the same for the tops of the blocks.

    With ``versions``, also adds the root that the tree has when the node's digest is that in ``changed``.
    """
    def descend(block: pa.Table, tops: pa.Table) -> pa.Table:
        upper = [(step["left"], step["right"]) for step in tops["siblings"][0].as_py()]
        tree = block_tree(block["digest"].to_pylist(), block["n"][0].as_py() <= BLOCK)
        ways = [way_to(tree, at % BLOCK) for at in block["at"].to_pylist()]
        steps = [[{"left": left, "right": right} for left, right in beside(way) + upper] for way in ways]
        out = block.append_column("siblings", pa.array(steps, pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))))
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array(tops[name].to_pylist() * len(block), pa.string()))
        if versions:
            roots = []
            for way, changed in zip(ways, block["changed"].to_pylist()):
                node = version(way, changed).digest
                for left, right in upper:
                    node = sha256((left + node + right).encode()).hexdigest()
                roots.append(node)
            out = out.append_column("version_root", pa.array(roots, pa.string()))
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", siblings {SIBLINGS}, subroot string, root string"
    return nodes.groupBy("tree", F.expr(f"at div {BLOCK}")).cogroup(above.groupBy("tree", "at")).applyInArrow(
        lambda block, tops: descend(block.sort_by("at"), tops), schema + ", version_root string" * versions)


def grown(leaves: DataFrame) -> list[DataFrame]:
    """The tables of nodes above ``leaves``, up to that with one node for each tree."""
    tables = [leaves]
    while len(tables) == 1 or not tables[-1].where("n > 1").isEmpty():
        tables.append(stored(tops(tables[-1]), "merkle-nodes"))
    return tables


def in_order(leaves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``at``, the place of a leaf in its tree in the order of ``keys``, and ``n``, the tree's number of leaves.

    Leaves are sorted by ranges, so that a large tree is many tasks' work; places go on from one task to the next.
    """
    placed = stored(leaves.repartitionByRange("tree", *keys).sortWithinPartitions("tree", *keys)
                    .withColumn("row", F.monotonically_increasing_id()), "merkle-leaves") \
        .withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("here"), F.min("row").alias("first"))
    shifts = parts.select("tree", "part", F.sum("here").over(tree).alias("n"),
                          (F.sum("here").over(tree.orderBy("part")) - F.col("here") - F.col("first")).alias("shift"))
    return placed.join(shifts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(docs: DataFrame, tampered: Mapping[str, Column] | None = None, columns: Sequence[str] = COLUMNS,
             doc_id: str = "doc_id", group: str = "lang") -> DataFrame:
    """The tree's digests for every row, and the root it would have if that row alone were tampered with.

    Leaves cover ``columns``. ``tampered`` gives the values that take the place of some of them; a row is
    tampered with where these differ. Returns ``doc_id, leaf, subroot, root, siblings, version_root``: the digests of
    the row, of its group and of the dataset, what stands beside the row's way to the root, and the root of its version,
    which equals ``root`` if nothing was changed. Groups are ordered bytewise, a null group first; rows by id, a null id
    first, and rows with one id by their digests. Repeated rows are leaves of their own. An empty table has no root.
    """
    changed = [(tampered or {}).get(name, F.col(name)) for name in columns]
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # keeps the order, and nulls apart
    leaves = docs.select(key.alias("tree"), F.col(doc_id).alias("doc_id"), leaf_digest([F.col(c) for c in columns]).alias("digest"),
                         leaf_digest(changed).alias("changed"))
    tables = grown(in_order(stored(leaves, "merkle-digests"), ["doc_id", "digest"]))
    groups = tables[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), F.count("*").over(Window.partitionBy()).alias("n"),
        (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("at"), "digest")
    upper = grown(stored(groups, "merkle-groups"))
    no_steps = F.from_json(F.lit("[]"), SIBLINGS).alias("siblings")
    above = upper[-1].select("tree", "at", no_steps, F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = siblings(nodes, above)
    above = above.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "siblings", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(tables[1:-1]):
        above = siblings(nodes, above)
    return siblings(tables[0], stored(above, "merkle-ways"), versions=True).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "version_root")


def documents_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' digests; a third of the documents, chosen by the checksum of the id, is tampered with in turn."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.expr("crc32(CAST(doc_id AS STRING)) % 3 = 0"), F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    proof = F.array_join(F.transform("siblings", lambda step: F.concat(step["left"], step["right"])), "")
    return manifest(read_texts(spark, folder, "documents"), {"text": lowered}).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), F.col("version_root").alias("folded_root"),
        (F.col("version_root") == F.col("root")).alias("verified"))
