"""Ranked search for the documents that share the most telling terms with an item.

A term is a run of ASCII letters and digits and of characters beyond ASCII, in
lower case. Documents are indexed in blocks: for each term that an item holds,
the list of documents with their gains, and the list's highest score. For pairs
of an item's terms the index also keeps the highest score that both together
reach in one document of the block. Rare terms seldom meet, so a pair's bound
is often not above that of one term.

A search adds up these bounds. Lists that can't lift a document to the item's
20th best score so far are not searched for new documents, only looked up for
those that the other lists found, and blocks whose bounds stay below are
skipped. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.text import LOWERED_SYMBOLS, SpanHash, blocks, text_buffers, word_spans
from dealscope.session import stored

BLOCK_DOCS = 4096
FIRST_BLOCKS = 8  # searched beforehand for scores to start from; they only save work
# Items that are searched for at once; more are taken in turn, so what is sent to the tasks stays small.
MOST_ITEMS, MOST_ITEM_BYTES = 4096, 1 << 25
_IS_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_NO_ID = np.iinfo(np.int64).max
POSTINGS = "ids binary, sizes binary, ends binary, docs binary, counts binary"
INDEX = "ids binary, ends binary, docs binary, gains binary, best binary, joint binary"


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each term, and each row's offset into them."""
    starts, ends, rows = word_spans(data, offsets, _IS_GAP)
    return SpanHash(LOWERED_SYMBOLS[data]).spans(starts, ends), rows


def _binary(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([a.tobytes()], pa.binary()) for a in arrays]


def _arrays(row: dict, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(row[name], kind) for name, kind in kinds.items()]


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


class Items:
    """The terms of the items to search for, numbered, with how often each item holds them."""

    def __init__(self, texts: list[str]):
        hashes, rows = term_hashes(*text_buffers(pa.array(texts, pa.string())))
        self.terms, which = np.unique(hashes, return_inverse=True)
        self.of_item = [np.unique(which[a:b], return_counts=True) for a, b in zip(rows[:-1], rows[1:])]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.terms >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the items' terms among some hashes, and the terms' numbers."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        term = np.searchsorted(self.terms, hashes[at])
        term[term == len(self.terms)] = 0
        hit = self.terms[term] == hashes[at]
        return at[hit], term[hit]

    def weigh(self, n_docs: int, n_terms: int, with_term: dict[int, int]) -> None:
        """Take the corpus counts, and pair each item's terms: the two of the greatest weight, the next two, and so on."""
        self.n_docs, self.n_terms = n_docs, n_terms
        held = np.array([with_term.get(t, 0) for t in range(len(self.terms))], float)
        self.weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
        numbers: dict[tuple[int, int], int] = {}
        self.groups = []  # of each item: terms, their repeats, and the number of the pair or -1
        for terms, repeats in self.of_item:
            order = np.argsort(-self.weight[terms], kind="stable")
            terms, repeats = terms[order].tolist(), repeats[order].tolist()
            groups = []
            for i in range(0, len(terms), 2):
                pair = tuple(terms[i:i + 2])
                groups.append((pair, repeats[i:i + 2], numbers.setdefault(pair, len(numbers)) if len(pair) == 2 else -1))
            self.groups.append(groups)
        self.pairs = list(numbers)


def _postings(docs: DataFrame, items: Items) -> DataFrame:
    """Blocks of documents: ids, numbers of terms, and for each item term the documents that hold it and how often."""
    n_terms = len(items.terms)

    def block(parts: list[tuple]) -> pa.RecordBatch:
        ids, sizes, doc, term, count = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((doc, term))
        ends = np.cumsum(np.bincount(term, minlength=n_terms))
        return pa.RecordBatch.from_arrays(_binary(ids, sizes, ends.astype(np.int64), doc[order].astype(np.int32), count[order].astype(np.int64)), _names(POSTINGS))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for a, b in blocks(offsets):
                hashes, rows = term_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                at, term = items.find(hashes)
                key, count = np.unique((np.searchsorted(rows, at, side="right") - 1) * n_terms + term, return_counts=True)
                parts.append((ids[a:b], np.diff(rows), key // n_terms + held, key % n_terms, count))
                held += b - a
                if held >= BLOCK_DOCS:
                    yield block(parts)
                    parts, held = [], 0
        if parts:
            yield block(parts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, POSTINGS)


def _weigh(items: Items, postings: DataFrame) -> None:
    """Count over all documents: those with terms, their terms, and those that hold each item term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.terms) + 2, np.int64)  # the last two: documents with terms, and terms
        for batch in batches:
            for row in batch.to_pylist():
                sizes, ends = _arrays(row, sizes=np.int64, ends=np.int64)
                total += np.r_[np.diff(ends, prepend=0), np.count_nonzero(sizes), sizes.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    counted = postings.select("sizes", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in counted.collect()}  # one row for each term of the items
    n = len(items.terms)
    items.weigh(found.get(n, 0), found.get(n + 1, 0), found)


def _index(postings: DataFrame, items: Items) -> DataFrame:
    """The blocks with gains in place of counts, each list's best score and each pair's best joint score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes, ends, docs, counts = _arrays(row, sizes=np.int64, ends=np.int64, docs=np.int32, counts=np.int64)
                spread = 75 + 25 * sizes * items.n_docs // max(items.n_terms, 1)
                gains = 1_000_000_000 * counts // (1000 * counts + 12 * spread[docs])
                begin, best = np.r_[0, ends[:-1]], np.zeros(len(ends), np.int64)
                some = np.flatnonzero(ends > begin)
                if len(some):
                    best[some] = np.maximum.reduceat(gains, begin[some]) * items.weight[some]
                joint = np.zeros(len(items.pairs), np.int64)
                for i, (one, other) in enumerate(items.pairs):
                    a, b = docs[begin[one]:ends[one]], docs[begin[other]:ends[other]]
                    if len(a) and len(b):
                        at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                        both = np.flatnonzero(a[at] == b)
                        if len(both):
                            joint[i] = (gains[begin[one] + at[both]] * items.weight[one] + gains[begin[other] + both] * items.weight[other]).max()
                yield pa.RecordBatch.from_arrays([pa.array([row["ids"]], pa.binary()), pa.array([row["ends"]], pa.binary()), pa.array([row["docs"]], pa.binary()),
                                                  *_binary(gains.astype(np.int32), best, joint)], _names(INDEX))

    return postings.mapInArrow(score, INDEX)


def search_block(row: dict, items: Items, item: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that reach the score ``least`` (above 0) for an item, and their scores."""
    ids, ends, docs, gains, best, joint = _arrays(row, ids=np.int64, ends=np.int64, docs=np.int32, gains=np.int32, best=np.int64, joint=np.int64)
    bounded = []
    for terms, repeats, pair in items.groups[item]:
        alone = [int(best[t]) * n for t, n in zip(terms, repeats)]
        bound = max(alone)
        if pair >= 0 and joint[pair]:
            bound = max(bound, int(joint[pair]) + sum(a - a // n for a, n in zip(alone, repeats)))
        if bound:
            bounded.append((bound, terms, repeats))
    bounded.sort()
    reach = np.cumsum([b for b, _, _ in bounded])
    if not len(reach) or reach[-1] < least:
        return ids[:0], ids[:0]

    def postings(group: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for t, n in zip(*bounded[group][1:]):
            a, b = (ends[t - 1] if t else 0), ends[t]
            yield docs[a:b], gains[a:b] * (items.weight[t] * n)

    optional = int(np.searchsorted(reach, least))  # even together, these groups' lists stay below
    scores = np.zeros(len(ids), np.int64)
    for group in range(optional, len(bounded)):
        for doc, gain in postings(group):
            scores[doc] += gain
    left = int(reach[optional - 1]) if optional else 0
    found = np.flatnonzero((scores > 0) & (scores + left >= least))
    for group in reversed(range(optional)):
        left -= bounded[group][0]
        for doc, gain in postings(group):
            if len(doc):
                at = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                scores[found] += np.where(doc[at] == found, gain[at], 0)
        found = found[scores[found] + left >= least]
    return ids[found], scores[found]


def _best(index: DataFrame, items: Items, k: int, least: dict[int, int]) -> DataFrame:
    """``item, doc_id, score``: the best documents of each task, and so of all of them."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = {i: (none, none, least.get(i, 1)) for i in range(len(items.groups))}
        for batch in batches:
            for row in batch.to_pylist():
                for item, (ids, scores, needed) in best.items():
                    more, gained = search_block(row, items, item, needed)
                    if len(more):
                        ids, scores = np.r_[ids, more], np.r_[scores, gained]
                        order = np.lexsort((ids, -scores))[:k]
                        ids, scores = ids[order], scores[order]
                        best[item] = ids, scores, max(needed, int(scores[-1])) if len(ids) == k else needed
        lengths = [len(ids) for ids, _, _ in best.values()]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(lengths)), lengths), pa.int64()),
                                          *[pa.array(np.concatenate([none, *[b[i] for b in best.values()]])) for i in (0, 1)]], ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (index.mapInArrow(search, "item long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each row of ``items`` the ``k`` documents with the highest scores above 0.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are not read. NULL texts
    hold no term. Equal scores go by ascending ``doc_id``, NULL last. Repeated rows of ``docs`` are found each;
    repeated rows of ``items`` are asked once. Items without a known term have no result.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    n, size = asked.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    turns, found = max(1, -(-n // MOST_ITEMS), -(-(size or 0) // MOST_ITEM_BYTES)), None
    for turn in range(turns):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).orderBy("item_id", "text").collect()
        wanted = Items([r.text for r in rows])
        if not len(wanted.terms):
            continue
        postings = stored(_postings(docs, wanted), "postings")
        _weigh(wanted, postings)
        index = stored(_index(postings, wanted), "search-index")
        first = _best(index.limit(FIRST_BLOCKS), wanted, k, {}).where(F.col("rank") == k).collect()
        best = _best(index, wanted, k, {r["item"]: r.score for r in first})
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = best.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return asked.where(F.lit(False)).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return found
