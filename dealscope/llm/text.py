"""Shared text helpers: words as SQL columns, and hashed symbols of Arrow text in numpy.

A *word* is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. NULL text counts as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "\t\n\x0b\x0c\r "


def words(text: Column) -> Column:
    """The words of a text as an array; empty for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t-\r]+"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.size(words(text)).cast("long")


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the row offsets into them, without copying row by row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def blocks(offsets: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows holding about ``limit`` symbols each; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n; kept and regrown when a longer block comes."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _POWERS[base] = np.multiply.accumulate(have)
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


# One fixed random 64-bit number for each byte value; the second table reads A-Z as a-z.
BYTE_SYMBOLS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LOWERED_SYMBOLS = BYTE_SYMBOLS.copy()
LOWERED_SYMBOLS[65:91] = BYTE_SYMBOLS[97:123]
_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[[ord(c) for c in SEPARATORS]] = True


class SpanHash:
    """64-bit hashes of any spans of a symbol sequence, from one running sum.

    Equal spans hash alike wherever they stand.
    """

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(symbols * _powers(_BASE, self.n), out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers(_INVERSE, self.n + 1)[starts])

    def grams(self, k: int) -> np.ndarray:
        """The hash of the ``k`` symbols from each position on."""
        m = max(0, self.n - k + 1)
        return mix((self.sums[k:k + m] - self.sums[:m]) * _powers(_INVERSE, m))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_separator: np.ndarray = _IS_SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the offset of its first word (plus the total)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(is_separator[data], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    # Adjacent rows may touch without a separator; a row edge inside a run ends one word and starts another.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    at = np.flatnonzero(edge)
    starts, ends = at[::2], at[1::2]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_symbols(data: np.ndarray, offsets: np.ndarray,
                 table: np.ndarray = BYTE_SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash for each word, and each row's offset into them."""
    starts, ends, rows = word_spans(data, offsets)
    return SpanHash(table[data]).spans(starts, ends), rows
