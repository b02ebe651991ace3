"""Merkle manifest: one hash that vouches for a whole dataset, and a proof for each of its rows.

A row's leaf is the SHA-256 of its values.  The leaves of a group (such as a language), in order of
their ids, are hashed in runs of ``arity`` until one hash is left, and the groups' hashes likewise,
until one root is left.

Parents retain copied hash states: the state of the unfinished SHA-256 before each child.  To see
which root a changed leaf would give, its parent's state is resumed with the new leaf and the
siblings to its right, and so on upwards; nothing to its left is hashed again.

Trees are handled in blocks of BLOCK_NODES neighbours, which tasks take on their own: first up, from
leaves to blocks to blocks of blocks; then down, where each block is told the siblings above it.

Defined results for odd rows: null values, null groups and null ids count as such and come first;
rows with the same id are put in order of their leaves; repeated rows have leaves of their own; a
group with one row is its leaf; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetcourt.llm.durable import durable
from streetcourt.llm.ordering import numbered, with_columns_of

ARITY = 2
#: Levels of a tree that one task works on; a block has ``arity ** LEVELS`` nodes.
LEVELS = 10
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_PATH_SQL = "array<struct<left: string, right: string>>"


@dataclass
class Parent:
    """A hash over children, with its state before each of them."""

    children: list[bytes]
    states: list = field(default_factory=list)
    digest: bytes = b""

    def __post_init__(self) -> None:
        state = sha256()
        for child in self.children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def with_child(self, slot: int, child: bytes) -> bytes:
        """The digest if the child at ``slot`` were ``child``."""
        state = self.states[slot].copy()
        state.update(child)
        for right in self.children[slot + 1 :]:
            state.update(right)
        return state.hexdigest().encode()


class Block:
    """The part of a tree above neighbouring nodes."""

    def __init__(self, digests: list[bytes], alone: bool, arity: int, levels: int):
        """A tree's only block ends with one node; any other goes up ``levels`` levels."""
        self.arity = arity
        self.levels: list[list[Parent]] = []
        while len(digests) > 1 if alone else len(self.levels) < levels:
            parents = [Parent(digests[i : i + arity]) for i in range(0, len(digests), arity)]
            self.levels.append(parents)
            digests = [parent.digest for parent in parents]
        self.head = digests[0]

    def path(self, slot: int) -> list[tuple[bytes, bytes]]:
        """For each level, the joined siblings to the left and to the right of the node at ``slot``."""
        siblings = []
        for parents in self.levels:
            slot, at = divmod(slot, self.arity)
            children = parents[slot].children
            siblings.append((b"".join(children[:at]), b"".join(children[at + 1 :])))
        return siblings

    def head_with(self, slot: int, digest: bytes) -> bytes:
        """The block's head if the node at ``slot`` were ``digest``."""
        for parents in self.levels:
            slot, at = divmod(slot, self.arity)
            digest = parents[slot].with_child(at, digest)
        return digest


class Above:
    """The levels above a block: for each the state before the block's own node, and the siblings to its right."""

    def __init__(self, path: Sequence[Mapping[str, str]]):
        self.siblings = b"".join((level["left"] + level["right"]).encode() for level in path)
        self.resumed = [(sha256(level["left"].encode()), level["right"].encode()) for level in path]

    def root_with(self, digest: bytes) -> bytes:
        """The root if the block's head were ``digest``."""
        for before, right in self.resumed:
            state = before.copy()
            state.update(digest)
            state.update(right)
            digest = state.hexdigest().encode()
        return digest


def leaf(columns: Mapping[str, Column]) -> Column:
    """The SHA-256 of the values in order, each as its number of bytes, a colon and the value, or ``-`` for null."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(value) for value in columns.values()]), 256)


def _blocks(nodes: DataFrame, width: int, *more: str) -> DataFrame:
    """``nodes`` (tree, nodes_in_tree, place, digest) in rows of ``width`` neighbours."""
    return durable(
        nodes.groupBy("tree", "nodes_in_tree", F.floor(F.col("place") / width).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", *more))).alias("nodes")
        )
    )


def _block(row: Mapping, width: int, arity: int, levels: int) -> Block:
    return Block([node["digest"].encode() for node in row["nodes"]], row["nodes_in_tree"] <= width, arity, levels)


def _heads(blocks: DataFrame, width: int, arity: int, levels: int) -> DataFrame:
    """Each block's head as a node of the next tier."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))
            found = [
                (row["tree"], -(-row["nodes_in_tree"] // width), row["block"], _block(row, width, arity, levels).head.decode())
                for row in rows
            ]
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)],
                names=["tree", "nodes_in_tree", "place", "digest"],
            )

    return blocks.mapInArrow(climb, "tree long, nodes_in_tree long, place long, digest string")


def _climb(nodes: DataFrame, most_nodes: int, width: int, arity: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of blocks above ``nodes``, and each tree's last head."""
    tiers = []
    while True:
        tiers.append(_blocks(nodes, width))
        nodes = durable(_heads(tiers[-1], width, arity, levels))
        if most_nodes <= width:
            return tiers, nodes
        most_nodes = -(-most_nodes // width)


def _told(blocks: DataFrame, paths: DataFrame | None) -> DataFrame:
    """``blocks`` with ``above``, the siblings on the way from the block to the root."""
    if paths is None:
        return blocks.withColumn("above", F.array().cast(_PATH_SQL))
    return blocks.join(paths, ["tree", "block"])


def _paths(blocks: DataFrame, width: int, arity: int, levels: int) -> DataFrame:
    """(tree, block, above) for the blocks that the nodes of ``blocks`` are the heads of."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _block(row, width, arity, levels)
                paths = [
                    [{"left": left.decode(), "right": right.decode()} for left, right in block.path(slot)] + row["above"]
                    for slot in range(len(row["nodes"]))
                ]
                places = [node["place"] for node in row["nodes"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * len(places), pa.int64()), pa.array(places, pa.int64()), pa.array(paths, _PATH)],
                    names=["tree", "block", "above"],
                )

    return durable(blocks.mapInArrow(descend, f"tree long, block long, above {_PATH_SQL}"))


def manifest(
    docs: DataFrame,
    received: Mapping[str, Column] | None = None,
    columns: Sequence[str] = LEAF_COLUMNS,
    group_column: str = "lang",
    id_column: str = "doc_id",
    arity: int = ARITY,
    levels: int = LEVELS,
) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof, folded_root, verified.

    ``subroot`` is the hash of the document's group.  ``proof`` joins the siblings on the way to
    the root.  ``received`` gives the values of columns as a reader got them, where these may
    differ from the original ones; ``folded_root`` is the root that follows from them and the
    siblings, and the document is ``verified`` if that is the root.
    """
    width = arity**levels
    original = {name: F.col(name) for name in columns}
    seen = leaf(original | dict(received or {})) if received else F.lit(None).cast("string")
    leaves = durable(
        docs.select(
            F.col(group_column).cast("string").alias("group"),
            F.col(id_column).cast("long").alias("doc_id"),
            leaf(original).alias("digest"),
            seen.alias("seen"),
        )
    )
    placed = durable(numbered(leaves, F.asc_nulls_first("group"), F.asc_nulls_first("doc_id"), "digest", "seen"))
    sizes = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("nodes_in_tree"))
    groups = durable(numbered(sizes, "first").withColumnRenamed("place", "tree"))
    trees, most_nodes = groups.agg(F.count("*"), F.max("nodes_in_tree")).first()
    schema = "doc_id long, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"
    if not trees:
        return docs.sparkSession.createDataFrame([], schema)

    nodes = with_columns_of(placed, groups, "group").withColumn("place", F.col("place") - F.col("first"))
    bottom = _blocks(nodes, width, "doc_id", "seen")
    heads = durable(_heads(bottom, width, arity, levels))
    tiers: list[DataFrame] = []
    if most_nodes > width:
        tiers, heads = _climb(heads, -(-most_nodes // width), width, arity, levels)
    subroots = heads.select("tree", F.col("digest").alias("subroot"))
    tops = heads.select(
        F.lit(0).cast("long").alias("tree"), F.lit(trees).cast("long").alias("nodes_in_tree"), F.col("tree").alias("place"), "digest"
    )
    top_tiers, last = _climb(tops, trees, width, arity, levels)
    root = last.first()["digest"]

    paths = None
    for blocks in reversed(top_tiers):
        paths = _paths(_told(blocks, paths), width, arity, levels)
    # a node of the upper tree stands for the only block of a group's last tier
    paths = paths.select(F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "above")
    for blocks in reversed(tiers):
        paths = _paths(_told(blocks, paths), width, arity, levels)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block, above = _block(row, width, arity, levels), Above(row["above"])
                found = []
                for slot, node in enumerate(row["nodes"]):
                    inner = b"".join(left + right for left, right in block.path(slot))
                    folded = above.root_with(block.head_with(slot, (node["seen"] or node["digest"]).encode())).decode()
                    proof = (inner + above.siblings).decode()
                    found.append((node["doc_id"], node["digest"], row["subroot"], root, proof, folded, folded == root))
                types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, t) for column, t in zip(zip(*found, strict=True), types, strict=True)],
                    names=["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"],
                )

    return _told(bottom, paths).join(subroots, "tree").mapInArrow(fold, schema)
