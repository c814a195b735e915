"""Removing repeated byte strings with merged Burrows-Wheeler transforms.

The suffixes of every shard are sorted on their own and kept as a transform:
the bytes that precede each suffix, in suffix order. The transforms are merged
without sorting suffixes again. The merge starts from any interleaving of the
shards and refines it: a stable sort by preceding bytes turns an order that is
right for the first h bytes into one that is right for h more. Places where
neighbours begin to differ are noted on the way. After as many bytes as a
match needs, the intervals between such places are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dealscope.llm.repeats import Pieces, RepeatSearch, Shard, ranges, remove_repeats
from dealscope.llm.text import BYTE_SYMBOLS, mix

MATCH_BYTES = 50
NEW_COLUMNS = ("n_bytes", "n_removed", "n_spans", "kept")
_TRANSFORM_BYTES = 12_000  # shards that begin within so many bytes of a group share a transform
_MOST_ROUNDS = 5  # refinements of the merge; each adds an equal part of the match length


def prefix_names(shards: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each place of each shard, a small number for the ``length`` bytes from there on; equal for equal bytes."""
    values = []
    for data in shards:
        symbols = BYTE_SYMBOLS[data]
        value, have = symbols, 1
        for bit in bin(length)[3:]:  # double the length, and add one byte where the binary digit is 1
            value = mix(value * np.uint64(0x9E3779B97F4A7C15) + np.roll(value, -have))
            have *= 2
            if bit == "1":
                value = mix(value * np.uint64(0xC2B2AE3D27D4EB4F) + np.roll(symbols, -have))
                have += 1
        values.append(value)
    value = np.concatenate(values)
    order = np.argsort(value)
    value = value[order]
    rank = np.cumsum(np.r_[False, value[1:] != value[:-1]])
    out = np.empty(len(order), np.uint16 if rank[-1] < 1 << 16 else np.uint32)
    out[order] = rank
    return np.split(out, np.cumsum([len(data) for data in shards])[:-1])


def transform(names: np.ndarray, step: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """One shard's suffixes in order of their first ``rounds * step`` bytes, and the names of the bytes before each."""
    suffixes = np.argsort(np.roll(names, -step * (rounds - 1)), kind="stable")
    for part in range(rounds - 2, -1, -1):
        suffixes = suffixes[np.argsort(np.roll(names, -step * part)[suffixes], kind="stable")]
    return suffixes, np.roll(names, step)[suffixes]


def merged_intervals(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of the shards, laid end to end, in merged suffix order, and where each interval of suffixes with ``depth`` equal bytes begins.

    The text of each shard is closed to a ring, so that every byte has a full suffix.
    """
    rounds = max(r for r in range(1, _MOST_ROUNDS + 1) if depth % r == 0)
    step, sizes = depth // rounds, [len(data) for data in shards]
    suffixes, before = zip(*(transform(names, step, rounds) for names in prefix_names(shards, step)))
    suffixes = np.concatenate(suffixes) + np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = np.concatenate(before)
    # The interleaving says which shard the next suffix comes from; at first shard follows shard.
    origin = np.repeat(np.arange(len(shards), dtype=np.uint16 if len(shards) < 1 << 16 else np.uint32), sizes)
    interval = np.zeros(len(origin), np.int32)
    for _ in range(rounds):
        preceding = np.empty_like(before)
        preceding[np.argsort(origin, kind="stable")] = before
        move = np.argsort(preceding, kind="stable")
        origin, interval, preceding = origin[move], interval[move], preceding[move]
        interval = np.cumsum(np.r_[False, (preceding[1:] != preceding[:-1]) | (interval[1:] != interval[:-1])], dtype=np.int32)
    order = np.empty_like(suffixes)
    order[np.argsort(origin, kind="stable")] = suffixes
    return order, np.r_[0, np.flatnonzero(interval[1:] != interval[:-1]) + 1]


def first_docs(pieces: Pieces, window: int) -> np.ndarray:
    """For each window of the pieces, the smallest document with an equal string.

    Shards with few bytes here share a transform with their neighbours.
    """
    _, begin = np.unique(pieces.shards, return_index=True)
    begin = pieces.starts[begin]
    _, first = np.unique(begin // _TRANSFORM_BYTES, return_index=True)
    order, intervals = merged_intervals(np.split(pieces.symbols, begin[first[1:]]), window)
    places = ranges(pieces.starts, pieces.n_windows)
    doc = np.full(len(pieces.symbols), np.iinfo(np.int64).max)
    doc[places] = np.repeat(pieces.docs, pieces.n_windows)
    smallest = np.minimum.reduceat(doc[order], intervals)
    doc[order] = np.repeat(smallest, np.diff(np.r_[intervals, len(order)]))
    return doc[places]


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


def byte_search(window: int = MATCH_BYTES) -> RepeatSearch:
    return RepeatSearch(window, min(16, window), np.uint8, _bytes, lambda data: BYTE_SYMBOLS[data], first_docs)


def remove_repeated_bytes(docs: DataFrame, window: int = MATCH_BYTES, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary) added.

    A byte is removed if a string of ``window`` bytes covers it that also
    starts in a document of smaller id; all strings are judged on the input.
    ``n_spans`` counts the maximal removed runs. With ``whole_characters``, a
    character that loses a byte goes as a whole, so ``kept`` is valid text. NULL text counts as empty. Columns of
    ``docs`` with the new names are replaced. Rows without id lose what others hold, not the reverse.
    """
    docs = docs.drop(*NEW_COLUMNS)
    schema = T.StructType(docs.schema.fields + [T.StructField(c, T.LongType()) for c in NEW_COLUMNS[:3]]
                          + [T.StructField("kept", T.BinaryType())])
    names = docs.columns

    def finish(shard: Shard, marked: Callable[[int], np.ndarray]) -> pa.Table:
        gone, offsets = marked(len(shard.data)), shard.offsets
        if whole_characters and len(gone):
            heads = np.flatnonzero((shard.data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, heads), np.diff(np.r_[heads, len(gone)]))
        removed = np.diff(np.r_[0, np.cumsum(gone)][offsets])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = offsets[:-1][np.diff(offsets) > 0]
        begins[heads] = gone[heads]
        spans = np.diff(np.r_[0, np.cumsum(begins)][offsets])
        size = np.diff(offsets)
        ends = np.r_[0, np.cumsum(size - removed)].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(shard.data[~gone].tobytes())])
        return pa.table([*[shard.rows[c] for c in names], pa.array(size), pa.array(removed), pa.array(spans), kept],
                        names=[*names, *NEW_COLUMNS])

    return remove_repeats(docs, byte_search(window), finish, schema)
