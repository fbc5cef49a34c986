"""Near-duplicate embeddings: small-world graphs per shard, audited against exact search.

Vectors of one label are dealt into shards, each shard builds its graph, and all vectors of the label
are searched in every shard.  A sample of the queries is also compared with the whole shard; while the
beam misses links of the sample it is doubled, and a query whose whole beam is linked is compared with
the whole shard.  Cosines are verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.small_world import BATCH, SmallWorld
from tidemark.session import ensure_checkpoint_dir

LEAST_COSINE = 0.93
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 65_536
#: Queries compared exactly at a time, until so many of them have links or all have been compared.
AUDITED, AUDITED_LINKED = 256, 64
#: Pairs verified at a time.
VERIFIED = 1 << 17
LEAST_RECALL = 0.995
_SLACK = 1e-4


def _exact(queries: np.ndarray, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(queries @ vectors.T >= least - _SLACK)


def near_pairs(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, least: float, seed: int = 0):
    """Batches of (query, vector) places whose likeness is at least ``least`` within float precision.

    ``own`` is each query's own place among the vectors, or -1.
    """
    world, beam = SmallWorld(vectors, seed), 24
    drawn = np.random.default_rng(seed).permutation(len(queries))

    def found(some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes, likeness = world.search(queries[some], beam)
        hit = likeness >= least - _SLACK
        full = hit.all(1) & (nodes.shape[1] < len(vectors))
        row, column = np.nonzero(hit & ~full[:, None])
        node, row = nodes[row, column], some[row]
        if full.any():
            more, whole = _exact(queries[some[full]], vectors, least)
            row, node = np.append(row, some[full][more]), np.append(node, whole)
        return row, node, full

    def audit(some: np.ndarray) -> np.ndarray:
        """The share of its links that each query finds, of those that have links and aren't compared with the whole shard."""
        asked, want = _exact(queries[some], vectors, least)
        other = want != own[some[asked]]
        asked, want = asked[other], want[other]
        row, node, full = found(some)
        got = np.isin(some[asked] * len(vectors) + want, row * len(vectors) + node)
        links = np.where(full, 0, np.bincount(asked, minlength=len(some)))
        return np.bincount(asked, got, len(some))[links > 0] / links[links > 0]

    while beam < len(vectors):
        recall = np.zeros(0)  # each query counts alike, however many links it has
        for at in range(0, len(drawn), AUDITED):
            recall = np.append(recall, audit(np.sort(drawn[at:at + AUDITED])))
            if len(recall) >= AUDITED_LINKED:
                break
        if not len(recall) or recall.mean() >= LEAST_RECALL:
            break
        beam *= 2
    for at in range(0, len(queries), BATCH):
        yield found(np.arange(at, min(at + BATCH, len(queries))))[:2]


def join_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of linked places; a group is named by its smallest place."""
    while True:
        a, b = group[left], group[right]
        apart = a != b
        if not apart.any():
            return group
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def _linked(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, indexed, asks = (table[c].to_numpy() for c in ("vec_id", "copies", "indexed", "asks"))
        raw = np.array(table["embedding"].to_pylist(), np.float64)
        unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        q, v = np.flatnonzero(asks), np.flatnonzero(indexed)
        group, n = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        single = unit.astype(np.float32)
        place = np.where(indexed, np.cumsum(indexed) - 1, -1)
        for left, right in near_pairs(single[q], single[v], place[q], least) if len(q) and len(v) else ():
            for at in range(0, len(left), VERIFIED):
                one, other = q[left[at:at + VERIFIED]], v[right[at:at + VERIFIED]]
                good = (one != other) & (np.einsum("pd,pd->p", unit[one], unit[other]) >= least)
                one, other = one[good], other[good]
                np.add.at(n, one, copies[other])
                group = join_groups(group, one, other)
        lowest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(lowest, group, ids)
        return pa.table({"vec_id": ids[q], "links": n[q], "root": lowest[group[q]]})

    return run


def embedding_dedup(vectors: DataFrame, least: float = LEAST_COSINE, shard_vectors: int = SHARD_VECTORS,
                    block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors of equal, non-null label are linked when their cosine is at least ``least``.  ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest vec_id that links reach,
    and the vector with that id is ``kept``.

    ``vectors`` needs vec_id, embedding and label; other columns are ignored.  Vectors that are null,
    empty, zero or hold null or non-finite components, and those without a label, link with nothing.
    Vectors of different lengths are not compared.  Equal vectors are searched once; rows
    that repeat a vec_id each get a row.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string").alias("label"))
    finite = ("label IS NOT NULL AND vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND "
              "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    usable = rows.where(finite)
    group = ["label", F.size("embedding").alias("length")]
    classes = (usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint())
    sizes = (classes.groupBy(*group).agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"),
                                         F.ceil(F.count("*") / block_queries).cast("int").alias("blocks")))
    dealt = (classes.select(*group, "embedding", "copies", F.col("first_id").alias("vec_id")).join(sizes, ["label", "length"])
             .withColumn("my_shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
             .withColumn("my_block", F.pmod(F.xxhash64("vec_id", F.lit(1)), "blocks").cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("indexed", F.col("shard") == F.col("my_shard")).withColumn("asks", F.col("block") == F.col("my_block"))
             .where("indexed OR asks"))
    linked = (dealt.select("label", "length", "shard", "block", "vec_id", "embedding", "copies", "indexed", "asks")
              .groupBy("label", "length", "shard", "block").applyInArrow(_linked(least), "vec_id long, links long, root long").checkpoint())
    found = components(linked.select("vec_id", "root"), "vec_id", "root").withColumnRenamed("node", "first_id")
    totals = linked.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    named = classes.join(totals, "first_id").join(found, "first_id", "left")
    named = named.select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    return (rows.join(named, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
