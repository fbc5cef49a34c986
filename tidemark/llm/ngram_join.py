"""Near-duplicate documents by exact Jaccard similarity of their five-word shingle sets.

Two sets with similarity of at least ``t`` differ in at most ``(1 - t) / (1 + t)`` of their summed
sizes.  The hash universe is partitioned into segments, more of them for larger sets (size bands), so
that by the pigeonhole principle such a pair agrees on a whole segment.  Each set therefore files one
signature for each of its first non-empty segments, as many as the differences it may have plus one.
That is the cheapest way to buy a unit of certainty; a set with too few non-empty segments buys the
rest with one-deletion neighbourhoods, which find segments that differ by one shingle.

All sets that share a signature meet at the smallest of them, where their texts are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.shingles import shingle_sets
from tidemark.llm.text import hash_words, mix, text_slices
from tidemark.session import ensure_checkpoint_dir

SIMILARITY_PERCENT = 80
#: Signatures that a task gathers before it hands them on.
FLUSH_SIGNATURES = 1 << 21
#: Documents of one signature that a task hands on singly; of more it hands on only the smallest and who belongs to it.
CROWD = 64
#: Texts compared in one task; a larger meeting is dealt into blocks, each with the meeting's centre.
BLOCK_TEXTS = 2048
#: Shingles compared in one task: of long texts it gets fewer.
BLOCK_SHINGLES = 1 << 24
#: Shingles whose signatures meet in one task; with more data there are more such groups, not larger ones.
GROUP_SHINGLES = 1 << 23


def _ratio(percent: int) -> tuple[int, int]:
    """Differences allowed between sets of sizes a and b: ``(a + b) * up // down``."""
    return 100 - percent, 100 + percent


def band_edges(percent: int, top: int) -> np.ndarray:
    """Smallest set size of each size band; a set's partners lie in its own band or a neighbouring one."""
    edges = [1]
    while edges[-1] <= top:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent)))
    return np.array([*edges, max(edges[-1] + 1, -(-edges[-1] * 100 // percent))], np.int64)


def signatures(hashes: np.ndarray, bounds: np.ndarray, percent: int = SIMILARITY_PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets ``hashes[bounds[i]:bounds[i + 1]]`` (ascending): (signature, set index)."""
    sizes = np.diff(bounds)
    up, down = _ratio(percent)
    edges = band_edges(percent, int(sizes.max(initial=0)))
    band = np.searchsorted(edges, sizes, "right") - 1
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for step in (0, 1):
        at = band - step
        top = edges[np.clip(at, 0, None) + 1] - 1
        partner = np.minimum(top, sizes) if step else sizes * 100 // percent
        use = (sizes > 0) & (at >= 0) & (partner * 100 >= sizes * percent)
        need = (sizes + partner) * up // down + 1
        segments = (top + top * 100 // percent) * up // down * 11 // 10 + 3
        found += _file(hashes, bounds, use, need, segments, at)
    return np.concatenate([s for s, _ in found]), np.concatenate([r for _, r in found])


def _file(hashes, bounds, use, need, segments, band) -> list[tuple[np.ndarray, np.ndarray]]:
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    mine = use[row]
    row, own = row[mine], hashes[mine]
    if not len(own):
        return []
    # Hashes ascend within a set, so each segment is a run of them.
    segment = ((own >> np.uint64(32)) * segments[row].astype(np.uint64)) >> np.uint64(32)
    fresh = np.ones(len(own), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (segment[1:] != segment[:-1])
    start = np.flatnonzero(fresh)
    values = mix(own)
    total = np.add.reduceat(values, start)
    of, count = row[start], np.diff(np.append(start, len(own)))
    salt = mix(segment[start] + (band[of].astype(np.uint64) << np.uint64(40)))
    filled = np.bincount(of, minlength=len(sizes))
    place = np.arange(len(of)) - (np.cumsum(filled) - filled)[of]
    keep = place < need[of]
    out = [(mix(total[keep] + salt[keep]), of[keep])]
    short = use & (filled < need)
    if short.any():
        piece = np.repeat(np.arange(len(start)), count)
        cut = short[row] & (count[piece] > 1)
        out.append((mix(total[piece[cut]] - values[cut] + salt[piece[cut]]), row[cut]))
        bought = np.bincount(of, 1 + (count > 1), minlength=len(sizes))
        single = (short & (bought < need))[row]
        out.append((mix(values[single] ^ mix(band[row[single]].astype(np.uint64))), row[single]))
    return out


def _shingled(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for row, end, data, offsets in text_slices(batch.column("text")):
        yield ids[row:end], *shingle_sets(hash_words(data, offsets))


def _set_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, hashes, bounds in _shingled(batch):
            sums = [np.append(np.cumsum(mix(hashes ^ np.uint64(k))), np.uint64(0)) for k in (1, 2)]
            keys = [(s[bounds[1:] - 1] - s[bounds[:-1] - 1]).astype(np.int64) for s in sums]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.diff(bounds)), *map(pa.array, keys)],
                                             ["doc_id", "n_shingles", "key_a", "key_b"])


#: What a filed pair says: a document has a signature; the smallest of a crowd has it; a document belongs to that smallest one.
SINGLE, LEADER, FOLLOWER = 0, 1, 2


def split_crowds(filed: np.ndarray, ids: np.ndarray, crowd: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs (signature, document) by what they say; those of followers are (leader, document)."""
    order = np.argsort(filed)
    ranked, owners = filed[order], ids[order]
    start = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    length = np.diff(np.append(start, len(ranked)))
    many, leader = length > crowd, np.minimum.reduceat(owners, start)
    inside = np.repeat(many, length)
    follow = np.stack([np.repeat(leader, length)[inside], owners[inside]], 1)
    follow = np.unique(follow, axis=0) if len(follow) else follow
    single = np.ones(len(filed), bool)
    single[order[inside]] = False
    return [(filed[single], ids[single]), (ranked[start[many]], leader[many]), (follow[:, 0].astype(np.uint64), follow[:, 1])]


def _filed(buckets: int, percent: int, crowd: int):
    """Signatures packed by bucket: each row holds those of many documents as raw arrays."""

    def pack(parts):
        rows = {"bucket": [], "kind": [], "filed": [], "ids": [], "counts": []}
        for kind, (filed, ids) in enumerate(split_crowds(*(np.concatenate(x) for x in zip(*parts, strict=True)), crowd)):
            bucket = (filed % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, filed, ids = bucket[order], filed[order], ids[order]
            cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, int)
            for a, b in zip(cuts, np.append(cuts[1:], len(bucket)), strict=False):
                runs = np.flatnonzero(np.append(True, ids[a + 1:b] != ids[a:b - 1]))
                rows["bucket"].append(bucket[a])
                rows["kind"].append(kind)
                rows["filed"].append(filed[a:b].tobytes())
                rows["ids"].append(ids[a:b][runs].tobytes())
                rows["counts"].append(np.diff(np.append(runs, b - a)).astype(np.uint32).tobytes())
        return pa.RecordBatch.from_pydict(rows, schema=pa.schema([
            ("bucket", pa.int32()), ("kind", pa.int32()), ("filed", pa.binary()), ("ids", pa.binary()), ("counts", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for ids, hashes, bounds in _shingled(batch):
                filed, row = signatures(hashes, bounds, percent)
                parts.append((filed, ids[row]))
                held += len(filed)
                if held >= FLUSH_SIGNATURES:
                    yield pack(parts)
                    parts, held = [], 0
        if held:
            yield pack(parts)

    return run


def _meetings(table: pa.Table) -> pa.Table:
    """Pair every document that shares a signature with the smallest one that has it; followers pass as they are."""
    rows = zip(*(table.column(c).to_pylist() for c in ("kind", "filed", "ids", "counts")), strict=True)
    parts = [(np.frombuffer(f, np.uint64), np.repeat(np.frombuffer(i, np.int64), np.frombuffer(c, np.uint32)), k) for k, f, i, c in rows]
    filed, ids = (np.concatenate([p[n] for p in parts]) for n in (0, 1))
    kind = np.repeat([k for _, _, k in parts], [len(f) for f, _, _ in parts])
    follower = kind == FOLLOWER
    pairs = [np.stack([filed[follower].astype(np.int64), ids[follower], kind[follower]], 1)]
    filed, ids, kind = filed[~follower], ids[~follower], kind[~follower]
    if len(filed):
        order = np.argsort(filed)
        filed, ids, kind = filed[order], ids[order], kind[order]
        start = np.flatnonzero(np.append(True, filed[1:] != filed[:-1]))
        center = np.repeat(np.minimum.reduceat(ids, start), np.diff(np.append(start, len(ids))))
        # A crowd's leader is told its centre even where that is itself: its followers go there too.
        pairs.append(np.stack([center, ids, kind], 1)[(center != ids) | (kind == LEADER)])
    met = np.concatenate(pairs)
    met = np.unique(met, axis=0) if len(met) else met
    return pa.table({"center": met[:, 0], "member": met[:, 1], "kind": met[:, 2].astype(np.int32)})


def links_among(ids: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, joined: np.ndarray,
                percent: int = SIMILARITY_PERCENT) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that join the same groups as all links between the given sets would, and the place of each set's group.

    Sets marked ``joined`` are of one group from the start.  A set is compared with all others at once
    through the list of sets that hold each shingle; sets already in the first group are not compared again.
    """
    sizes, n = np.diff(bounds), len(ids)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(hashes, kind="stable")
    ranked, holders = hashes[order], owner[order]
    fresh = np.append(True, ranked[1:] != ranked[:-1])
    begin = np.flatnonzero(fresh)
    length = np.diff(np.append(begin, len(ranked)))
    shingle = np.empty(len(hashes), np.int64)
    shingle[order] = np.cumsum(fresh) - 1
    group, links = np.arange(n), []
    anchor = int(joined.argmax())
    group[joined] = anchor
    for i in range(n):
        if group[i] == group[anchor] and (i or joined[anchor]):
            continue  # whatever is like it and not yet joined compares itself with it
        own = shingle[bounds[i]:bounds[i + 1]]
        own = own[length[own] > 1]
        if not len(own):
            continue
        spans = length[own]
        at = np.arange(spans.sum()) + np.repeat(begin[own] - np.cumsum(spans) + spans, spans)
        common = np.bincount(holders[at], minlength=n)
        like = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (group != group[i]))
        for j in like:
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                a, b = sorted((group[i], group[j]))
                group[group == b] = a
    return links, group


def _compared(percent: int):
    """Links within a task, and as (document, null, centre) those that a part of a meeting leaves apart from its centre."""

    def run(table: pa.Table) -> pa.Table:
        ids, sets = [], []
        for batch in table.combine_chunks().to_batches():
            for of, hashes, bounds in _shingled(batch):
                ids.append(of)
                sets += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
        ids, joined = np.concatenate(ids), table["joined"].to_numpy()
        links, group = links_among(ids, np.concatenate(sets), bounds, joined, percent)
        rows = [(a, b, None) for a, b in links]
        if table["partial"][0].as_py():
            center = table["center"][0].as_py()
            rows += [(i, None, center) for i in ids[group != group[joined.argmax()]].tolist()]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["left", "right", "center"])

    return run


def _second_seats(seats: DataFrame, apart: DataFrame, fitting: DataFrame) -> DataFrame:
    """Where the documents still apart from the centre of a large meeting are compared with all others of it.

    Blocks of those apart meet each other and the blocks of those joined; the latter don't meet among themselves.
    ``fitting`` says how many texts of each meeting are a block.
    """
    members = (seats.join(apart.select("center").distinct(), "center", "left_semi").select("center", "doc_id").distinct()
               .join(apart, ["center", "doc_id"], "left").withColumn("joined", F.coalesce("joined", F.lit(True))))
    counts = members.groupBy("center").agg(F.count_if(~F.col("joined")).alias("apart"), F.count_if("joined").alias("together"))
    sizes = counts.join(fitting, "center").select("center", F.ceil(F.col("apart") / F.col("texts")).cast("int").alias("loose"),
                                                  F.ceil(F.col("together") / F.col("texts")).cast("int").alias("firm"))
    mark = F.xxhash64("doc_id")
    return (members.join(sizes, "center")
            .withColumn("mine", F.when(F.col("joined"), F.col("loose") + F.pmod(mark, "firm")).otherwise(F.pmod(mark, "loose")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("loose") - 1 + F.when(F.col("joined"), 0).otherwise(F.col("firm")))))
            .select("center", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "doc_id", "joined"))


def ngram_join(docs: DataFrame, percent: int = SIMILARITY_PERCENT, block_texts: int = BLOCK_TEXTS, crowd: int = CROWD) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at
    least ``percent`` hundredths; ``component_id`` is the smallest doc_id that links reach.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  A text without words (null,
    empty, only white space) has no shingles and links with nothing; one of fewer than five words has
    its whole sequence as one shingle.  Rows without a doc_id are left out; rows that repeat a doc_id
    are one node and each get a row.  Documents with equal sets are one node of the search.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    keyed = docs.mapInArrow(_set_keys, "doc_id long, n_shingles long, key_a long, key_b long").checkpoint()
    first = (keyed.where("n_shingles > 0").groupBy("key_a", "key_b", "n_shingles")
             .agg(F.min("doc_id").alias("first_id")))
    twins = (keyed.join(first, ["key_a", "key_b", "n_shingles"]).where("doc_id <> first_id")
             .select("doc_id", "first_id").distinct().checkpoint())

    shingles = keyed.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-shingles // GROUP_SHINGLES))
    met = (docs.mapInArrow(_filed(buckets, percent, crowd), "bucket int, kind int, filed binary, ids binary, counts binary")
           .groupBy("bucket").applyInArrow(_meetings, "center long, member long, kind int").distinct().checkpoint())
    leaders = met.where(F.col("kind") == LEADER).select("center", F.col("member").alias("leader"))
    followers = met.where(F.col("kind") == FOLLOWER).select(F.col("center").alias("leader"), "member")
    meetings = (met.where(F.col("kind") != FOLLOWER).select("center", "member")
                .union(followers.join(leaders, "leader").select("center", "member")))
    for side in ("center", "member"):  # equal sets are represented by their first document
        meetings = (meetings.join(twins.withColumnRenamed("doc_id", side), side, "left")
                    .withColumn(side, F.coalesce("first_id", side)).drop("first_id"))
    meetings = meetings.where("center <> member").distinct().checkpoint()

    # Texts that share a signature are of about one length, so the centre's tells how many fit into a task.
    fitting = F.greatest(F.lit(1), F.least(F.lit(block_texts), F.floor(F.try_divide(F.lit(BLOCK_SHINGLES), F.max("n_shingles"))))).alias("texts")
    lengths = keyed.withColumnRenamed("doc_id", "center").groupBy("center").agg(fitting)
    sizes = (meetings.groupBy("center").agg(F.count("*").alias("members")).join(lengths, "center")
             .select("center", "texts", F.ceil(F.col("members") / F.col("texts")).cast("int").alias("blocks")))
    divided = F.col("blocks") > 1  # the texts of other meetings have no block
    seats = (meetings.join(sizes.drop("texts"), "center")
             .select("center", F.when(divided, F.pmod(F.xxhash64("member"), "blocks").cast("int")).alias("block"), F.col("member").alias("doc_id"))
             .union(sizes.select("center", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
                    .select("center", F.when(divided, F.col("block")), "center")))

    def compared(seated: DataFrame, task: list[str], joined, partial) -> DataFrame:
        return (seated.join(docs, "doc_id").withColumns({"joined": joined, "partial": partial}).groupBy("center", *task)
                .applyInArrow(_compared(percent), "left long, right long, center long").checkpoint())

    links = compared(seats, ["block"], F.col("doc_id") == F.col("center"), F.col("block").isNotNull())
    apart = links.where("center IS NOT NULL").select("center", F.col("left").alias("doc_id"), F.lit(False).alias("joined")).distinct()
    if not apart.isEmpty():
        links = links.union(compared(_second_seats(seats, apart, sizes.select("center", "texts")), ["low", "high"], F.col("joined"), F.lit(False)))
    links = links.where("right IS NOT NULL").select("left", "right")

    twin_links = twins.select(F.col("doc_id").alias("left"), F.col("first_id").alias("right"))
    found = components(links.union(twin_links)).withColumnRenamed("node", "doc_id")
    return (keyed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
