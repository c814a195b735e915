"""Removing repeated word sequences by relative Lempel-Ziv parsing.

The pieces of a bucket are each other's reference: an index tells in which
document each word window stands first. A piece is parsed from left to right.
If an earlier document holds the window at hand, the match is extended as far
as it goes and becomes a factor; all windows inside it are repeats. The next
look-up is for the window that runs over the factor's end. Windows that no
earlier document holds are passed one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dealscope.llm.repeats import Pieces, RepeatSearch, Shard, ranges, remove_repeats
from dealscope.llm.text import SpanHash, blocks, word_spans, word_symbols

MATCH_WORDS = 13


class Reference:
    """The pieces of a bucket with an index of their word windows."""

    def __init__(self, pieces: Pieces, window: int):
        self.window, self.spans = window, SpanHash(pieces.symbols)
        by_doc = np.argsort(pieces.docs, kind="stable")
        place = ranges(pieces.starts[by_doc], pieces.n_windows[by_doc])  # all windows, documents by id
        self.names, first = np.unique(self.spans.spans(place, place + window), return_index=True)
        self.places = place[first]
        length = np.diff(np.r_[pieces.starts, len(pieces.symbols)])
        self.doc = np.repeat(pieces.docs, length)
        self.left = np.repeat(pieces.starts + pieces.n_windows, length) - np.arange(len(pieces.symbols))  # windows up to a piece's end

    def find(self, places: np.ndarray) -> np.ndarray:
        """Where the windows at some places stand first."""
        return self.places[np.searchsorted(self.names, self.spans.spans(places, places + self.window))]

    def extend(self, places: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The number of windows from each place on that are equal at the other place; the first ones are."""
        length, most = np.ones(len(places), np.int64), np.minimum(self.left[places], self.left[others])
        step = 1 << int(most.max(initial=1)).bit_length()
        while step := step // 2:
            at = np.flatnonzero(length + step <= most)
            size = length[at] + step + self.window - 1
            equal = self.spans.spans(places[at], places[at] + size) == self.spans.spans(others[at], others[at] + size)
            length[at[equal]] += step
        return length


def first_docs(pieces: Pieces, window: int) -> np.ndarray:
    """For each window of the pieces, a document of smaller id that holds it too, or else the piece's own."""
    reference, found = Reference(pieces, window), np.repeat(pieces.docs, pieces.n_windows)
    shift = np.cumsum(pieces.n_windows) - pieces.n_windows - pieces.starts  # from a window's place to its number
    at, end, parsed = pieces.starts.copy(), pieces.starts + pieces.n_windows, np.arange(len(pieces.docs))
    while len(parsed):
        here, factor = at[parsed], np.ones(len(parsed), np.int64)
        source = reference.find(here)
        known = np.flatnonzero(reference.doc[source] < pieces.docs[parsed])
        here, source = here[known], source[known]
        factor[known] = length = reference.extend(here, source)
        words = length + window - 1
        if not np.array_equal(pieces.symbols[ranges(here, words)], pieces.symbols[ranges(source, words)]):
            raise RuntimeError("two different word sequences have the same 64-bit hash")
        found[ranges(here + shift[parsed[known]], length)] = np.repeat(reference.doc[source], length)
        at[parsed] += factor
        parsed = parsed[at[parsed] < end[parsed]]
    return found


def word_search(window: int = MATCH_WORDS) -> RepeatSearch:
    return RepeatSearch(window, min(4, window), np.uint64, word_symbols, lambda words: words, first_docs)


def remove_repeated_phrases(docs: DataFrame, window: int = MATCH_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept`` (the kept words, joined by one blank) added.

    A word is removed if ``window`` consecutive words cover it that also stand
    in a document of smaller id; all windows are judged on the input. NULL text
    has no words. Columns of ``docs`` with the new names are replaced. Rows
    without id lose what others hold, not the reverse.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    schema = T.StructType(docs.schema.fields + [T.StructField(c, T.LongType()) for c in ("n_words", "n_removed")]
                          + [T.StructField("kept", T.StringType())])
    names = docs.columns

    def finish(shard: Shard, marked: Callable[[int], np.ndarray]) -> pa.Table:
        found = []
        for a, b in blocks(shard.offsets):
            base = shard.offsets[a]
            starts, ends, rows = word_spans(shard.data[base:shard.offsets[b]], shard.offsets[a:b + 1] - base)
            found.append((starts + base, ends + base, np.diff(rows)))
        starts, ends, count = (np.concatenate(c) for c in zip(*found))
        gone = marked(len(starts))
        rows = np.r_[0, np.cumsum(count)]
        removed = np.diff(np.r_[0, np.cumsum(gone)][rows])
        # Kept words with the byte behind each; that byte becomes a blank, and the last one of a row is left out.
        size = (ends - starts + 1)[~gone]
        row = np.repeat(np.arange(len(count)), count)[~gone]
        take = ranges(starts[~gone], size)
        text = np.r_[shard.data, np.uint8(32)][take]
        stop = np.cumsum(size) - 1
        text[stop] = 32
        last = np.r_[row[1:] != row[:-1], True] if len(row) else np.zeros(0, bool)
        text = np.delete(text, stop[last])
        length = np.bincount(row, size - last, len(count)).astype(np.int64)
        kept = pa.Array.from_buffers(pa.string(), len(count), [None, pa.py_buffer(np.r_[0, np.cumsum(length)].astype(np.int32).tobytes()), pa.py_buffer(text.tobytes())])
        return pa.table([*[shard.rows[c] for c in names], pa.array(count), pa.array(removed), kept],
                        names=[*names, "n_words", "n_removed", "kept"])

    return remove_repeats(docs, word_search(window), finish, schema)
