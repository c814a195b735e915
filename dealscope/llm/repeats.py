"""Finding passages that repeat across documents, wherever in the corpus they stand.

A *window* is a fixed number of consecutive symbols (bytes or words) of one
document. Each window is keyed by the smallest hash among its short grams, so
equal windows share a key and neighbouring windows mostly share theirs. Only
keys, never whole texts, are compared across the corpus at first; pieces of
text move only where a key occurs in two documents. Equal windows then meet
in one bucket, whose matcher decides exactly.

Documents are dealt into shards by hash. Every shard names a key or a piece
only once, whatever the number of copies it holds, so a passage shared by
very many documents costs a bucket at most one entry for each shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.text import SpanHash, blocks, text_buffers

SHARD_BYTES = 8 << 20
_LONGEST_RUN = 64  # windows in a piece: one bit each
_NO_ID = np.iinfo(np.int64).max  # rows without an id count as later than all others
_GROUP_SYMBOLS = 60_000  # symbols that one call of a matcher handles, unless one key has more


@dataclass(frozen=True)
class Pieces:
    """Distinct pieces laid end to end, with the smallest document and one shard that hold each."""

    symbols: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    docs: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """What a repeat is made of.

    ``symbols`` turns UTF-8 rows into symbols of type ``dtype`` and row offsets, ``hashes`` gives
    symbols their 64-bit numbers, and ``first_docs`` gives for each window of some pieces, in
    order, a document of smaller id that holds an equal one, or else the piece's own.
    """

    window: int
    gram: int
    dtype: type
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    hashes: Callable[[np.ndarray], np.ndarray]
    first_docs: Callable[[Pieces, int], np.ndarray]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start, ``length`` numbers each, end to end."""
    shift = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - shift, lengths)


def keyed_runs(hashes: SpanHash, rows: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one key: first window, number of windows, key."""
    smallest, span, width = hashes.grams(gram), 1, window - gram + 1
    if hashes.n < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    while span * 2 <= width:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if span < width:
        smallest = np.minimum(smallest[:span - width], smallest[width - span:])
    # Windows must end in the document they start in.
    crossing = np.bincount(np.maximum(rows[:-1], rows[1:] - window + 1), minlength=hashes.n + 1) - np.bincount(rows[1:], minlength=hashes.n + 1)
    inside = np.cumsum(crossing)[:len(smallest)] == 0
    first = np.r_[0, np.flatnonzero((smallest[1:] != smallest[:-1]) | (inside[1:] != inside[:-1])) + 1]
    length = np.diff(np.r_[first, len(smallest)])
    first, length = first[inside[first]], length[inside[first]]
    parts = -(-length // _LONGEST_RUN)
    part = ranges(np.zeros(len(parts), np.int64), parts)
    first, length = np.repeat(first, parts) + part * _LONGEST_RUN, np.repeat(length, parts) - part * _LONGEST_RUN
    return first, np.minimum(length, _LONGEST_RUN), smallest[first]


class Shard:
    """The rows of one shard in a fixed order, with the keyed runs of all its windows."""

    def __init__(self, rows: pa.Table, search: RepeatSearch):
        ids = rows["doc_id"].cast(pa.int64())
        rows = rows.set_column(rows.schema.get_field_index("doc_id"), "doc_id", ids)
        self.rows = rows.take(pc.sort_indices(rows, [("doc_id", "ascending"), ("text", "ascending")]))
        self.docs = self.rows["doc_id"].fill_null(_NO_ID).to_numpy()
        self.data, self.offsets = text_buffers(self.rows["text"])
        self.search = search

    def find_runs(self, with_symbols: bool) -> None:
        search, found, base = self.search, [], 0
        for a, b in blocks(self.offsets):
            symbols, rows = search.symbols(self.data[self.offsets[a]:self.offsets[b]], self.offsets[a:b + 1] - self.offsets[a])
            hashes = SpanHash(search.hashes(symbols))
            first, length, key = keyed_runs(hashes, rows, search.window, search.gram)
            if with_symbols:
                row = np.searchsorted(rows, first, side="right") - 1 + a
                found.append((first + base, length, key, row, hashes.spans(first, first + length + search.window - 1), symbols))
            else:
                found.append((np.unique(key),))
            base += len(symbols)
        columns = [np.concatenate(c) for c in zip(*found)]
        if with_symbols:
            self.first, self.length, self.key, self.row, self.piece, self.symbols = columns
        else:
            self.key = np.unique(columns[0]) if columns else np.zeros(0, np.uint64)


def _binary(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())


def _column(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for chunk in table[name].chunks for x in chunk]


def _cut(order_key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and where each begins, with the end added."""
    at = np.r_[0, np.flatnonzero(order_key[1:] != order_key[:-1]) + 1] if len(order_key) else np.zeros(0, np.int64)
    return order_key[at], np.r_[at, len(order_key)]


def remove_repeats(docs: DataFrame, search: RepeatSearch, finish: Callable[[Shard, Callable[[int], np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """Mark all symbols that lie in a window which also starts in a document of smaller id.

    ``finish`` receives each shard, and a function that flags its marked symbols
    given their number, and builds the result rows. Texts may be NULL; rows without an id are compared as later
    than all others and never as earlier; rows that share an id don't mark each other.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(-(-size // SHARD_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = docs.withColumn("__shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")).repartition(n, "__shard")

    def bucket_of(key: np.ndarray) -> np.ndarray:
        return ((key >> np.uint64(20)) % np.uint64(n)).astype(np.int32)

    def name_keys(rows: pa.Table) -> pa.Table:
        shard = Shard(rows, search)
        shard.find_runs(with_symbols=False)
        bucket = bucket_of(shard.key)
        order = np.argsort(bucket, kind="stable")
        names, at = _cut(bucket[order])
        return pa.table({"bucket": pa.array(names), "shard": pa.array(np.full(len(names), rows["__shard"][0].as_py(), np.int32)),
                         "keys": _binary(np.split(shard.key[order], at[1:-1]) if len(names) else [])})

    def shared_keys(rows: pa.Table) -> pa.Table:
        parts = _column(rows, "keys", np.uint64)
        distinct, seen = np.unique(np.concatenate(parts), return_counts=True)
        shared = distinct[seen > 1]
        kept = [np.intersect1d(p, shared, assume_unique=True) for p in parts]
        some = np.array([len(k) > 0 for k in kept])
        return pa.table({"__shard": rows["shard"].filter(pa.array(some)), "keys": _binary([k for k in kept if len(k)])})

    def cut_pieces(rows: pa.Table, found: pa.Table) -> pa.Table:
        empty = pa.schema([("bucket", pa.int32()), ("shard", pa.int32())] + [(c, pa.binary()) for c in ("slots", "firsts", "lengths", "docs", "symbols")]).empty_table()
        shard = Shard(rows, search)
        shard.find_runs(with_symbols=True)
        if not len(shard.key):
            return empty
        shared = np.sort(np.concatenate([np.zeros(1, np.uint64), *_column(found, "keys", np.uint64)]))
        wanted = shared[np.searchsorted(shared, shard.key, side="right") - 1] == shard.key
        # Keys that two documents of this very shard have; rows lie in order of id.
        order = np.argsort(shard.key, kind="stable")
        _, at = _cut(shard.key[order])
        doc = shard.docs[shard.row[order]]
        wanted[order] |= np.repeat(doc[at[1:] - 1] > doc[at[:-1]], np.diff(at))
        # Of equal pieces in this shard, those of later documents are repeats for certain.
        use = np.flatnonzero(wanted)
        use = use[np.argsort(shard.piece[use], kind="stable")]
        _, at = _cut(shard.piece[use])
        doc = shard.docs[shard.row[use]]
        later = doc > np.repeat(doc[at[:-1]], np.diff(at))
        known, open_ = np.sort(use[later]), use[~later]
        bucket = bucket_of(shard.key[open_])
        slot = (shard.key[open_] & np.uint64(0xFFFF)).astype(np.uint16)
        order = np.lexsort((slot, bucket))
        open_, slot = open_[order], slot[order]
        names, at = _cut(bucket[order])
        out = []
        for a, b in zip(at[:-1], at[1:]):
            one = open_[a:b]
            symbols = shard.symbols[ranges(shard.first[one], shard.length[one] + search.window - 1)]
            out.append((slot[a:b], shard.first[one].astype(np.uint32), shard.length[one].astype(np.uint8), shard.docs[shard.row[one]], symbols))
        number = rows["__shard"][0].as_py()
        if len(known):  # passed on as settled: no symbols
            names = np.r_[names, number % n].astype(np.int32)
            out.append((np.zeros(0, np.uint16), shard.first[known].astype(np.uint32), shard.length[known].astype(np.uint8), np.zeros(0, np.int64), shard.symbols[:0]))
        columns = [_binary(list(c)) for c in zip(*out)] or [_binary([])] * 5
        return pa.table([pa.array(names, pa.int32()), pa.array(np.full(len(names), number, np.int32)), *columns], schema=empty.schema)

    def match(rows: pa.Table) -> pa.Table:
        firsts, lengths = _column(rows, "firsts", np.uint32), _column(rows, "lengths", np.uint8)
        slots, docs_ = _column(rows, "slots", np.uint16), _column(rows, "docs", np.int64)
        numbers = rows["shard"].to_numpy()
        settled = np.array([len(s) == 0 for s in slots])
        marks = [(numbers[i], firsts[i], np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - lengths[i].astype(np.uint64))) for i in np.flatnonzero(settled)]
        at = np.flatnonzero(~settled)
        if len(at):
            slot, first, length, doc = (np.concatenate([c[i] for i in at]) for c in (slots, firsts, lengths, docs_))
            length = length.astype(np.int64)
            shard = np.repeat(numbers[at], [len(slots[i]) for i in at])
            parts = _column(rows, "symbols", search.dtype)
            symbols = np.concatenate([parts[i] for i in at])
            del parts
            size = length + search.window - 1
            begin = np.cumsum(size) - size
            order = np.argsort(slot, kind="stable")
            _, cuts = _cut(slot[order])
            volume = np.r_[0, np.cumsum(size[order])]
            mask, a = np.zeros(len(slot), np.uint64), 0
            while a < len(cuts) - 1:
                b = max(a + 1, int(np.searchsorted(volume[cuts], volume[cuts[a]] + _GROUP_SYMBOLS, side="right")) - 1)
                own = order[cuts[a]:cuts[b]]
                mask[own] = repeated_windows(symbols[ranges(begin[own], size[own])], length[own], doc[own], shard[own])
                a = b
            for number in np.unique(shard):
                hit = (shard == number) & (mask != 0)
                marks.append((number, first[hit], mask[hit]))
        return pa.table({"__shard": pa.array([m[0] for m in marks], pa.int32()), "firsts": _binary([m[1] for m in marks]), "masks": _binary([m[2] for m in marks])})

    def repeated_windows(symbols: np.ndarray, length: np.ndarray, doc: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """For each piece, a bit for every window that a document of smaller id holds too."""
        size = length + search.window - 1
        begin = np.cumsum(size) - size
        name = SpanHash(search.hashes(symbols)).spans(begin, begin + size)
        order = np.lexsort((doc, name))
        _, at = _cut(name[order])
        one = order[at[:-1]]  # of equal pieces, the one of the smallest document
        one = one[np.argsort(shard[one], kind="stable")]
        kept = size[one]
        pieces = Pieces(symbols[ranges(begin[one], kept)], np.cumsum(kept) - kept, length[one], doc[one], shard[one])
        first_doc = search.first_docs(pieces, search.window)
        place = np.empty(len(at) - 1, np.int64)  # of each distinct name among the pieces
        place[np.searchsorted(name[order][at[:-1]], name[one])] = np.arange(len(one))
        which = place[np.searchsorted(name[order][at[:-1]], name)]
        window_at = np.cumsum(pieces.n_windows) - pieces.n_windows
        earlier = first_doc[ranges(window_at[which], length)] < np.repeat(doc, length)
        bit = ranges(np.zeros(len(length), np.int64), length).astype(np.uint64)
        return np.add.reduceat(earlier.astype(np.uint64) << bit, np.cumsum(length) - length)

    def complete(rows: pa.Table, marks: pa.Table) -> pa.Table:
        firsts, masks = (np.concatenate([np.zeros(0, t), *_column(marks, c, t)]) for c, t in (("firsts", np.uint32), ("masks", np.uint64)))

        def marked(n_symbols: int) -> np.ndarray:
            i, j = np.nonzero(np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            start = firsts[i].astype(np.int64) + j
            edge = np.bincount(start, minlength=n_symbols + 1) - np.bincount(start + search.window, minlength=n_symbols + 1)
            return np.cumsum(edge[:-1]) > 0

        return finish(Shard(rows, search), marked)

    by_shard = dealt.groupBy("__shard")
    keys = by_shard.applyInArrow(name_keys, "bucket int, shard int, keys binary")
    shared = keys.groupBy("bucket").applyInArrow(shared_keys, "__shard int, keys binary")
    pieces = by_shard.cogroup(shared.groupBy("__shard")).applyInArrow(
        cut_pieces, "bucket int, shard int, slots binary, firsts binary, lengths binary, docs binary, symbols binary")
    marks = pieces.groupBy("bucket").applyInArrow(match, "__shard int, firsts binary, masks binary")
    return by_shard.cogroup(marks.groupBy("__shard")).applyInArrow(complete, schema)
