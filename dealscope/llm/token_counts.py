"""Counting byte-pair tokens by rank-synchronous array merging.

Distinct pre-tokens of a batch lie side by side in ragged arrays. In each step
every pre-token merges its best-ranked neighbouring pair, all at the same
time; when no pair is left, the surviving symbols are its tokens. Very long
pre-tokens, which would need very many steps, merge from a queue of pairs instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dealscope.llm.piece_model import PieceModel, load_pieces, pre_tokens

# Counts of so many distinct pre-tokens are remembered in a worker before it starts afresh.
CACHE_SIZE = 400_000
LONG_PRE_TOKEN = 1000  # characters
_NONE = np.iinfo(np.int32).max


class MergeTable:
    """Symbols as numbers, and for each pair of symbols that forms a piece its rank and the piece."""

    def __init__(self, model: PieceModel):
        pieces = sorted(model.scores, key=lambda p: -model.scores[p])
        levels = {s: i for i, s in enumerate(sorted(set(model.scores.values()), reverse=True))}
        self.number = {p: i for i, p in enumerate(pieces)}
        self.base = len(pieces) + 1
        rank = np.array([levels[model.scores[p]] for p in pieces], np.int32)
        pairs, self.single = {}, np.ones(len(pieces), bool)
        for piece, made in self.number.items():
            for cut in range(1, len(piece)):
                left, right = self.number.get(piece[:cut]), self.number.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = made
                    # Merging such a part can open a pair that must come before the part's other places.
                    for part in (left, right):
                        self.single[part] &= rank[part] < rank[made]
        for level in set(rank[~self.single].tolist()):
            self.single[rank == level] = False
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.rank = rank[self.made]
        self._pairs: dict[int, tuple[int, int]] = {}  # the same for single look-ups, made when needed

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(hit, self.rank[at], _NONE), np.where(hit, self.made[at], -1)

    def count_long(self, text: str) -> int:
        """Number of tokens of one long pre-token; the time grows little faster than its length."""
        pairs = self._pairs = self._pairs or dict(zip(self.keys.tolist(), zip(self.rank.tolist(), self.made.tolist())))
        symbols = [self.number.get(c, -1) for c in text]
        total = sum(len(c.encode()) - 1 for c, s in zip(text, symbols) if s < 0) + len(symbols)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def pair(i: int) -> tuple | None:
            """Rank, place and contents of the pair that begins at a place, if it forms a piece."""
            j = after[i]
            if j == len(symbols) or symbols[i] < 0 or symbols[j] < 0:
                return None
            key = symbols[i] * self.base + symbols[j]
            return (pairs[key][0], i, key) if key in pairs else None

        queue = [p for p in map(pair, range(len(symbols))) if p]
        heapify(queue)
        while queue:
            found = heappop(queue)
            i = found[1]
            if symbols[i] < 0 or pair(i) != found:  # one of its symbols has changed since
                continue
            j = after[i]
            symbols[i], symbols[j], after[i] = pairs[found[2]][1], -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            total -= 1
            for p in (pair(before[i]) if before[i] >= 0 else None, pair(i)):
                if p:
                    heappush(queue, p)
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text. A character that is no piece counts its UTF-8 bytes."""
        out, number = np.zeros(len(texts), np.int64), self.number
        for i in [i for i, t in enumerate(texts) if len(t) > LONG_PRE_TOKEN]:
            out[i] = self.count_long(texts[i])
        texts = ["" if len(t) > LONG_PRE_TOKEN else t for t in texts]
        chars = "".join(texts)
        symbol = np.fromiter((number.get(c, -1) for c in chars), np.int64, len(chars))
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        unknown = np.flatnonzero(symbol < 0)
        np.add.at(out, owner[unknown], [len(chars[i].encode()) for i in unknown.tolist()])
        while len(symbol) > 1:
            rank, made = self.look_up(symbol[:-1], symbol[1:])
            rank[owner[:-1] != owner[1:]] = _NONE
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(np.r_[rank, _NONE], first)
            group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(owner)]))
            alive = best[group] < _NONE
            at = np.flatnonzero((rank == best[group[:-1]]) & alive[:-1])
            # Only a text's first place merges, unless its piece can't open a pair that must come sooner.
            leads = np.r_[True, group[at[1:]] != group[at[:-1]]][:len(at)]
            at = at[leads | self.single[made[at]]]
            # Places that overlap (as in "aaa") merge from the left, every second of a run.
            run = np.r_[True, np.diff(at) != 1] if len(at) else np.zeros(0, bool)
            begin = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - begin) % 2 == 0]
            symbol[at] = made[at]
            keep = alive.copy()
            keep[at + 1] = False
            np.add.at(out, owner[~alive & (symbol >= 0)], 1)
            symbol, owner = symbol[keep], owner[keep]
        np.add.at(out, owner[symbol >= 0], 1)
        return out


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row, in one pass without a shuffle.

    Texts are taken whole; NULL and empty texts have no bytes and no tokens.
    Special strings inside a text are plain text. Repeated ids give a row each.
    """
    model = load_pieces(docs.sparkSession, model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = MergeTable(model), {}
        for batch in batches:
            text, totals = batch.column("text"), []
            for first in range(0, len(text), 256):
                parts = [pre_tokens(t or "") for t in text.slice(first, 256).to_pylist()]
                new = list(set().union(*parts).difference(known))
                if len(known) + len(new) > CACHE_SIZE:
                    known, new = {}, list(set().union(*parts))
                known.update(zip(new, table.count(new).tolist()))
                totals += [sum(map(known.__getitem__, p)) for p in parts]
            sizes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), sizes, pa.array(totals, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
