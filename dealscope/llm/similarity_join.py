"""Near-duplicate documents by word n-gram sets, with an exact Jaccard threshold.

*Routing.* Two sets of similar size that reach the threshold differ in at most
r elements. With shingles dealt into more than r groups by hash, at least one
group is then the same in both. Documents that share a whole group become
candidates, and candidates that hang together form a neighbourhood.

*Joining.* Within a neighbourhood each document is a point: its number of
shingles in each of a few hash groups. The points are indexed in an R-tree
whose boxes bound every overlap by the summed minima of coordinates. Only
pairs that survive the bound have their sets compared; where components alone
are asked for, pairs that a chain of links connects already are left out. Large neighbourhoods are cut into blocks, and every pair of
blocks is a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.text import LOWERED_SYMBOLS, SpanHash, blocks, mix, text_buffers, word_symbols
from dealscope.operators.graph import component_roots
from dealscope.operators.sizing import broadcast_if_small
from dealscope.session import stored

SHINGLE_WORDS = 5
PERCENT = 80  # least Jaccard similarity of a link, in hundredths
BLOCK_SHINGLES = 1_500_000
BUCKET_BYTES = 32 << 20
# Shingles found in so many documents of a sample of this size count as common. They only steer the
# routing: whatever the sample holds, no link is lost.
SAMPLE_DOCUMENTS, COMMON_IN = 8192, 4
MOST_COMMON = 200_000
BROADCAST_IDS = 2_000_000  # up to so many ids go to the texts; with more, the texts are shuffled
_COORDINATES = 32
_LEAF = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, end to end, and the row offsets into them.

    Words are taken with A-Z lowered. A row with fewer than ``n`` words has
    them all as its only shingle; a row without words has none.
    """
    symbols, rows = word_symbols(data, offsets, LOWERED_SYMBOLS)
    n_words = np.diff(rows)
    count = np.where(n_words >= n, n_words - n + 1, np.minimum(n_words, 1))
    row = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + rows[row]
    hashes = SpanHash(symbols).spans(start, np.minimum(start + n, rows[row + 1]))
    order = np.argsort(hashes)
    order = order[np.argsort(row[order].astype(np.uint16 if len(count) < 1 << 16 else np.int64), kind="stable")]
    hashes, row = hashes[order], row[order]
    first = np.ones(len(row), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[first], np.searchsorted(row[first], np.arange(len(count) + 1))


@dataclass(frozen=True)
class Grouping:
    """How sets of each size are cut into groups for a threshold.

    Sizes fall into classes so that linked sets lie in the same or in
    neighbouring ones. A set is grouped by the scheme of its own class and by
    that of the class below, where it meets its smaller partners.

    A group that is empty or holds ``common`` shingles alone is weak: it would
    bring together documents that share a passage and nothing else. There are
    some groups more than needed, so a document with few weak groups need not
    name them; one with more names all its groups.
    """

    percent: int
    common: np.ndarray  # sorted

    def size_class(self, size: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(size, 1)) / -np.log(self.percent / 100) + 1e-9).astype(np.int64)

    def scheme(self, size_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of groups, and how many of them may be weak without the document naming them."""
        t = self.percent / 100
        low, high = t ** -size_class.astype(float), t ** -(size_class + 1.0)
        differing = np.floor(high * (1 - t) / t + 1e-6)
        spare = np.zeros_like(differing)
        for _ in range(3):  # more groups are smaller groups, of which more are weak
            n_groups = differing + 1 + spare
            weak = n_groups * np.exp(-0.8 * np.maximum(low, 1) / n_groups)
            spare = np.where(differing > 0, np.minimum(np.ceil(weak + 4 * np.sqrt(weak)), differing + 1), 0)
        return (differing + 1 + spare).astype(np.int64), spare.astype(np.int64)

    def keys(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names of the groups of all sets, and the row of each name."""
        size, found = np.diff(rows), []
        mixed = mix(hashes * np.uint64(0x9E3779B97F4A7C15))
        rare = self.common[np.maximum(np.searchsorted(self.common, hashes, side="right") - 1, 0)] != hashes if len(self.common) else np.ones(len(hashes), bool)
        for below in (0, 1):
            kind = self.size_class(size) - below
            n_groups, spare = self.scheme(kind)
            n_groups = np.where(size > 0, n_groups, 0)
            base = np.cumsum(n_groups) - n_groups
            at = np.repeat(base, size) + (hashes % np.repeat(np.maximum(n_groups, 1), size).astype(np.uint64)).astype(np.int64)
            total = np.zeros(int(n_groups.sum()), np.uint64)
            np.add.at(total, at, mixed)
            row = np.repeat(np.arange(len(size)), n_groups)
            group = np.arange(len(total)) - base[row]
            strong = np.bincount(at[rare], minlength=len(total)) > 0
            named = strong | (np.bincount(row[~strong], minlength=len(size)) > spare)[row]
            name = mix(total + mix((kind[row] * 1_000_003 + group).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)))
            found.append((name[named], row[named]))
        return tuple(np.concatenate(c) for c in zip(*found))


def _batch_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = text_buffers(batch.column("text"))
    for a, b in blocks(offsets):
        yield a, *shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], n)


def _spread(ends: tuple[np.ndarray, ...], bucket: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Arrays cut by bucket, as bytes."""
    order = np.argsort(bucket, kind="stable")
    names, at = np.unique(bucket[order], return_index=True)
    for name, part in zip(names.tolist(), np.split(order, at[1:])):
        yield name, [x[part].tobytes() for x in ends]


def _stars(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys with the smallest document of each, and every other document of a key linked to it."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    least = np.repeat(docs[first], np.diff(np.r_[np.flatnonzero(first), len(keys)]))
    links = np.unique(np.stack([docs, least], 1)[docs != least], axis=0)
    return keys[first], docs[first], links


def _collapse(links: np.ndarray) -> np.ndarray:
    """The fewest links that connect the same documents: each to the smallest one it hangs together with."""
    ids, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root, before = np.arange(len(ids)), None
    while before is None or (root != before).any():
        before = root.copy()
        low = np.minimum(root[a], root[b])
        for end in (a, b):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        root = root[root]
    hangs = root != np.arange(len(ids))
    return np.stack([ids[hangs], ids[root[hangs]]], 1)


def common_shingles(docs: DataFrame, n_docs: int, n: int) -> np.ndarray:
    """Hashes of the most common shingles, by a sample of about ``SAMPLE_DOCUMENTS`` documents."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _ in _batch_sets(batch, n):
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["shingle"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(-(-n_docs // SAMPLE_DOCUMENTS) or 1)) == 0)
    counts = sample.select("text").mapInArrow(take, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON_IN)
    most = counts.orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).select("shingle").toArrow()
    return np.sort(most["shingle"].to_numpy().view(np.uint64))


def candidate_links(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``a, b``: links that connect all documents sharing a group of shingles."""
    spark = docs.sparkSession
    size, n_docs = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    n_buckets = max(-(-(size or 0) // BUCKET_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    grouping = Grouping(percent, common_shingles(docs, n_docs, n))

    def name_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").cast(pa.int64()).to_numpy(), []
            for first, hashes, rows in _batch_sets(batch, n):
                keys, row = grouping.keys(hashes, rows)
                found.append((keys, ids[row + first]))
            if not found:
                continue
            keys, least, links = _stars(*(np.concatenate(c) for c in zip(*found)))
            links = _collapse(links)
            out = [(b, k, d, b"") for b, (k, d) in _spread((keys, least), ((keys >> np.uint64(20)) % np.uint64(n_buckets)).astype(np.int64))]
            out += [(b, b"", b"", x) for b, (x,) in _spread((links,), links[:, 0] % n_buckets)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))]
                                             if out else [pa.array([], t) for t in (pa.int32(), pa.binary(), pa.binary(), pa.binary())],
                                             ["bucket", "keys", "docs", "links"])

    def meet(rows: pa.Table) -> pa.Table:
        keys, ids, links = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("docs", np.int64), ("links", np.int64)))
        links = _collapse(np.concatenate([_stars(keys, ids)[2], links.reshape(-1, 2)]))
        parts = list(_spread((links,), links[:, 0] % n_buckets))
        return pa.table({"part": pa.array([p for p, _ in parts], pa.int32()), "links": pa.array([x for _, (x,) in parts], pa.binary())})

    def gather(rows: pa.Table) -> pa.Table:
        # A document hangs on much the same others in every bucket.
        links = _collapse(np.frombuffer(b"".join(rows["links"].to_pylist()), np.int64).reshape(-1, 2))
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    named = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(name_groups, "bucket int, keys binary, docs binary, links binary")
    return (named.groupBy("bucket").applyInArrow(meet, "part int, links binary")
            .groupBy("part").applyInArrow(gather, "a long, b long"))


class OverlapTree:
    """Points of hash-group counts, packed into boxes in order of set size."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.size = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), self.size)
        group = (np.concatenate(sets) >> np.uint64(40)).astype(np.int64) % _COORDINATES
        self.points = np.bincount(row * _COORDINATES + group, minlength=len(sets) * _COORDINATES).reshape(-1, _COORDINATES).astype(np.int32)
        self.order = np.argsort(self.size, kind="stable")
        self.begin = np.arange(0, len(sets), _LEAF)
        self.upper = np.maximum.reduceat(self.points[self.order], self.begin)
        self.least = self.size[self.order][self.begin]

    def enough(self, overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether sets of these summed sizes reach the threshold with this overlap."""
        return 100 * overlap >= self.percent * (sizes - overlap)

    def links(self, side: np.ndarray | None = None, every: bool = False) -> list[tuple[int, int]]:
        """Links that connect all sets which links connect, or ``every`` link; with ``side``, only links between different sides count."""
        root, found = np.arange(len(self.sets)), []
        for i in range(len(self.begin)):
            bound = np.minimum(self.upper[i], self.upper[i:]).sum(1)
            for j in np.flatnonzero(self.enough(bound, self.least[i] + self.least[i:])) + i:
                a, b = (self.order[self.begin[k]:self.begin[k] + _LEAF] for k in (i, j))
                open_ = root[a][:, None] != root[b]
                if side is not None:
                    open_ &= side[a][:, None] != side[b]
                if i == j:
                    open_ = np.triu(open_)
                if not open_.any():
                    continue
                bound = np.minimum(self.points[a][:, None], self.points[b]).sum(2)
                for x, y in np.argwhere(open_ & self.enough(bound, self.size[a][:, None] + self.size[b])):
                    x, y = a[x], b[y]
                    if root[x] == root[y]:
                        continue
                    one, other = self.sets[x], self.sets[y]
                    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
                    if self.enough(np.count_nonzero(other[at] == one), len(one) + len(other)):
                        found.append((x, y))
                        if not every:
                            root[root == root[y]] = root[x]
        return found


def _verify(rows: pa.Table, percent: int, every: bool) -> pa.Table:
    """Links within every task of the rows: as many as connect them, or ``every`` one."""
    task = rows["task"].to_numpy()
    order = np.argsort(task, kind="stable")
    ids, side = rows["doc_id"].to_numpy(), rows["side"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for chunk in rows["shingles"].chunks for x in chunk]
    out = []
    for part in np.split(order, np.flatnonzero(np.diff(task[order])) + 1):
        between = side[part] if len(set(side[part].tolist())) > 1 else None
        out += [(ids[part[x]], ids[part[y]]) for x, y in OverlapTree([sets[i] for i in part], percent).links(between, every)]
    links = np.array(out, np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def similar_documents(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT, count_links: bool = False) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row; with ``count_links`` also ``n_links``, to how many other rows with an id it links.

    Two documents link when their sets of ``n``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    id that links reach. Rows without words link with nothing. Ids should be
    unique: where one repeats, links only name the id, not which of its texts
    they mean. A row with a NULL id takes the component of equal texts, if any.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, rows in _batch_sets(batch, n):
                size = np.diff(rows)
                marks = []
                for seed in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
                    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(hashes * np.uint64(seed)))]
                    marks.append(pa.array((sums[rows[1:]] - sums[rows[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(size)).cast(pa.int64()), pa.array(size), *marks],
                                                 ["doc_id", "n_shingles", "mark1", "mark2"])

    def take_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, rows in _batch_sets(batch, n):
                sets = pa.array([hashes[x:y].tobytes() for x, y in zip(rows[:-1], rows[1:])], pa.binary())
                part = batch.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("hood"), part.column("n_blocks"), sets, pa.array(np.diff(rows))],
                                                 ["doc_id", "hood", "n_blocks", "shingles", "n_shingles"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(docs.mapInArrow(describe, "doc_id long, n_shingles long, mark1 long, mark2 long"), "shingle-counts")
    marks = ["n_shingles", "mark1", "mark2"]
    # Of documents with the same set, the first stands for all.
    classes = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*marks).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_equal"))
    hoods = component_roots(candidate_links(docs, n, percent))
    hoods = hoods.unionByName(hoods.select(F.col("component").alias("node"), "component").distinct())
    members = classes.join(hoods, F.col("first_id") == F.col("node")).select("first_id", "n_shingles", F.col("component").alias("hood"))
    volume = members.groupBy("hood").agg(F.sum("n_shingles").alias("volume"), F.count("*").alias("n")).where("n > 1")
    members = members.join(volume, "hood").select("first_id", "hood", F.ceil(F.col("volume") / BLOCK_SHINGLES).cast("int").alias("n_blocks")).distinct()
    members = broadcast_if_small(stored(members, "members"), BROADCAST_IDS)
    sets = docs.join(members, docs.doc_id == members.first_id).select("doc_id", "text", "hood", "n_blocks").mapInArrow(
        take_sets, "doc_id long, hood long, n_blocks int, shingles binary, n_shingles long").where("n_shingles > 0")
    # A neighbourhood of several blocks has a task for each pair of blocks.
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    tasks = (sets.withColumn("side", block).withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
             .withColumn("task", F.xxhash64("hood", F.least("side", "other"), F.greatest("side", "other"))))
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    links = (tasks.select("doc_id", "shingles", "side", "task", F.pmod("task", F.lit(n_parts)).alias("part"))
             .groupBy("part").applyInArrow(lambda rows: _verify(rows, percent, count_links), "a long, b long"))
    found = ["doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")]
    near = []
    if count_links:
        # A block pair may find a link that one of its blocks finds by itself.
        links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        others = (both.join(classes.select(F.col("first_id").alias("b"), "n_equal"), "b")
                  .groupBy(F.col("a").alias("first_id")).agg(F.sum("n_equal").alias("n_near")))
        classes = classes.join(others, "first_id", "left")
        near = [(F.col("n_equal") + F.coalesce("n_near", F.lit(0))).alias("n_near")]
        found.append(F.coalesce(F.col("n_near") - F.col("doc_id").isNotNull().cast("long"), F.lit(0)).alias("n_links"))
    roots = component_roots(links)
    classes = classes.join(roots, F.col("first_id") == F.col("node"), "left").select(
        *marks, F.coalesce("component", "first_id").alias("component_id"), *near)
    return described.join(classes, marks, "left").select(*found)
