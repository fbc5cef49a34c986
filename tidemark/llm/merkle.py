"""A manifest of a dataset as a tree of SHA-256 hashes, and the check of a copy of the data against it.

Each document is a leaf, each source's leaves make a tree, and the sources' roots make another one above
them.  Up to three neighbouring nodes have one parent, the hash of their hexadecimal digests.  A parent
keeps a copy of its hash state before each child's slot, so folding a replaced child up to the root
resumes that state and hashes only the replacement and the siblings right of it.

Trees are built in blocks of neighbouring nodes, each by one task, and blocks of blocks, so a source with
any number of documents needs a few steps.  Hash states cannot leave their process: for what lies above a
block, its task makes the states anew, once for all of the block's documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_dir

CHILDREN = 3
#: Levels that a task builds at once, and the nodes under a block of so many levels.
LEVELS = 7
BLOCK_NODES = CHILDREN ** LEVELS
ROWS_AT_ONCE = 10_000

_ABOVE = "path string, subroot string, root string"
_PROVED = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row's values: each its length in bytes, a colon and itself, or ``-`` if it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(n: int) -> int:
    """Levels above ``n`` nodes: a lone node is its own root."""
    levels = 0
    while n > 1:
        n, levels = -(-n // CHILDREN), levels + 1
    return levels


class Subtree:
    """The levels above neighbouring nodes, with each parent's hash states before its children's slots."""

    def __init__(self, nodes: list[bytes], levels: int):
        self.levels = []
        for _ in range(levels):
            states, parents = [], []
            for at in range(0, len(nodes), CHILDREN):
                state = sha256()
                for node in nodes[at:at + CHILDREN]:
                    states.append(state.copy())
                    state.update(node)
                parents.append(state.hexdigest().encode())
            self.levels.append((nodes, states))
            nodes = parents
        self.top = nodes[0]

    def siblings(self, at: int) -> list[tuple[bytes, bytes]]:
        """Per level what stands left and right of the node or its ancestor."""
        found = []
        for nodes, _ in self.levels:
            first = at - at % CHILDREN
            found.append((b"".join(nodes[first:at]), b"".join(nodes[at + 1:first + CHILDREN])))
            at //= CHILDREN
        return found

    def fold(self, at: int, node: bytes) -> bytes:
        """The top if ``node`` stood at this place."""
        for nodes, states in self.levels:
            state = states[at].copy()
            state.update(node + b"".join(nodes[at + 1:at - at % CHILDREN + CHILDREN]))
            node, at = state.hexdigest().encode(), at // CHILDREN
        return node


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each block, from rows in order of tree, block and place."""
    rows, key = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if (row["tree"], row["block"]) != key and rows:
                yield rows
                rows = []
            key = row["tree"], row["block"]
            rows.append(row)
    if rows:
        yield rows


def _batched(rows: Iterator[tuple], names: tuple[str, ...], types: tuple) -> Iterator[pa.RecordBatch]:
    waiting = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting, strict=True), types, strict=True)], list(names))

    for row in rows:
        waiting.append(row)
        if len(waiting) == ROWS_AT_ONCE:
            yield batch()
            waiting = []
    if waiting:
        yield batch()


def _subtree(nodes: list[dict]) -> Subtree:
    return Subtree([n["digest"].encode() for n in nodes], min(LEVELS, height(nodes[0]["n"])))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((nodes[0]["tree"], nodes[0]["block"], -(-nodes[0]["n"] // BLOCK_NODES), _subtree(nodes).top.decode()) for nodes in _blocks(batches))
    return _batched(rows, ("tree", "place", "n", "digest"), (pa.string(), pa.int64(), pa.int64(), pa.string()))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way from each node to the root: per level the digests left and right of it."""
    def rows() -> Iterator[tuple]:
        for above, *nodes in _blocks(batches):
            tree = _subtree(nodes)
            for at, node in enumerate(nodes):
                own = "".join([f"{left.decode()},{right.decode()};" for left, right in tree.siblings(at)])
                yield node["tree"], node["place"], own + above["path"], above["subroot"], above["root"]

    return _batched(rows(), ("tree", "place", "path", "subroot", "root"), (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()))


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for above, *leaves in _blocks(batches):
            tree = _subtree(leaves)
            higher = [tuple(side.encode() for side in step.split(",")) for step in above["path"].split(";")[:-1]]
            states = [(sha256(left), right) for left, right in higher]
            rest = b"".join([left + right for left, right in higher])
            for at, leaf in enumerate(leaves):
                proof = sha256(b"".join([left + right for left, right in tree.siblings(at)]) + rest).hexdigest()
                folded = tree.fold(at, leaf["found"].encode())
                for before, right in states:
                    state = before.copy()
                    state.update(folded + right)
                    folded = state.hexdigest().encode()
                yield (leaf["doc_id"], leaf["digest"], above["subroot"], above["root"], proof, folded.decode(), folded.decode() == above["root"])

    return _batched(rows(), _PROVED, (pa.int64(), *[pa.string()] * 5, pa.bool_()))


def _stored(rows: DataFrame) -> DataFrame:
    folder = run_dir(rows.sparkSession, "merkle")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``place`` in its ``tree`` and the tree's number of nodes ``n``."""
    nodes = _stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    nodes = nodes.withColumn("part", F.shiftright("at", 33))  # the id's upper bits number the partition
    parts = nodes.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", (F.sum("held").over(tree.orderBy("part")) - F.col("held") - F.col("first")).alias("shift"),
                         F.sum("held").over(tree).alias("n"))
    return nodes.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _in_blocks(rows: DataFrame) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of blocks, lowest first, and each tree's root."""
    levels = []
    while True:
        levels.append(nodes.withColumn("block", F.floor(F.col("place") / BLOCK_NODES)))
        nodes = _stored(_in_blocks(levels[-1].select("tree", "block", "place", "n", "digest"))
                        .mapInArrow(_tops, "tree string, place long, n long, digest string"))
        if nodes.where("n > 1").isEmpty():
            return levels, nodes


def _under(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Blocks of nodes, each after a row with the way from the block to the root."""
    above = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "path", "subroot", "root")
    return _in_blocks(nodes.unionByName(above, allowMissingColumns=True))


def descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The way to the root from every node of the lowest level, given that from each tree's root."""
    for nodes in reversed(levels):
        above = _under(nodes, above).mapInArrow(_paths, f"tree string, place long, {_ABOVE}")
    return above


def merkle_manifest(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """Per document its leaf, its source's ``subroot``, the dataset's ``root`` and a proof, checked against a copy.

    ``found`` is the text that the copy holds for the row (default: the same text).  ``folded_root`` is the
    root that follows from it and the original siblings, and ``verified`` says if that is the root.
    ``proof_sha256`` is the hash of all siblings from the leaf up to the root, left to right.

    ``docs`` needs doc_id, source, lang, n_chars and text; other columns are ignored.  Leaves are in order
    of doc_id, equal ones in order of their hashes; nulls come first and are values of their own, so rows
    without a source make a tree too.  Repeated rows are leaves each.  An empty table gives no rows.
    """
    def leaf(text: Column) -> Column:
        return leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), leaf(F.col("text")).alias("digest"),
                         leaf(F.col("text") if found is None else found).alias("found"))
    levels, subroots = climb(numbered(leaves, "doc_id", "digest", "found"))
    sources = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source")
    upper, roots = climb(sources)
    root = roots.select("tree", "place", F.lit("").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = (descend([n.drop("source") for n in upper], root).drop("tree", "subroot")
             .join(sources.select("place", F.col("source").alias("tree"), F.col("digest").alias("subroot")), "place")
             .withColumn("place", F.lit(0).cast("long")))
    for_blocks = descend(levels[1:], above)
    return _under(levels[0], for_blocks).mapInArrow(
        _proofs, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
