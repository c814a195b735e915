"""Packing documents into training sequences by the sum-of-squares rule.

A document fills whole sequences first. What is left over goes, undivided,
into a partly filled sequence or a new one. Of all fill levels that have room,
the rule takes the one after which the squared numbers of sequences on each
level have the smallest sum. No level then piles up, so a partner for the next
document is likely to be at hand. The numbers are kept in an array with one
entry for each level.

Documents are packed where they are read; no text or token is shuffled. At
the end of each task the emptiest sequences are cut up to fill the others,
and the last one is cut into sequences whose lengths are powers of two. So
nothing needs padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.byte_tokens import ByteTokenizer
from dealscope.llm.piece_model import read_file

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
MOST_OPEN = 4096  # partly filled sequences that a task holds before it fills them up
_BATCH_TOKENS = 1 << 20
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Piece:
    """Consecutive tokens of one document; ``start`` counts the document's tokens before them."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens))


def take(pieces: list[Piece], n_tokens: int) -> list[Piece]:
    """Remove up to ``n_tokens`` tokens from the end of a list of pieces; the last piece taken may be cut."""
    taken = []
    while n_tokens and pieces:
        piece = pieces.pop()
        if len(piece.ids) > n_tokens:
            piece, rest = piece.cut(n_tokens)
            pieces.append(rest)
        taken.append(piece)
        n_tokens -= len(piece.ids)
    return taken


class Packer:
    """Packs documents one after the other; finished sequences gather in ``done``."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = MOST_OPEN):
        self.size, self.most_open = size, most_open
        self.done: list[list[Piece]] = []
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]  # partly filled sequences by fill
        self.counts = np.zeros(size + 1, np.int64)  # of open sequences on each level

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        rest = Piece(doc_id, 0, ids, len(ids))
        while len(rest.ids) >= self.size:
            whole, rest = rest.cut(self.size)
            self.done.append([whole])
        if len(rest.ids):
            level = self.best_level(len(rest.ids))
            sequence = self.open[level].pop() if level else []
            self.counts[level] -= bool(level)
            self._keep([*sequence, rest])
        if self.counts.sum() > self.most_open:
            self.fill_up()

    def best_level(self, length: int) -> int:
        """The fill to which ``length`` tokens are best added; 0 opens a sequence. Ties go to the fullest."""
        # A level with n sequences adds 2n + 1 to the sum of squares when one comes, and takes off 2n - 1 when one goes.
        come, go = 2 * self.counts[length:] + 1, 2 * self.counts[:self.size - length + 1] - 1
        come[-1] = go[0] = 0  # full and new sequences are on no level
        change = np.where(go < 0, np.iinfo(np.int64).max, come - go)
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def _keep(self, sequence: list[Piece]) -> None:
        fill = sum(len(p.ids) for p in sequence)
        if fill == self.size:
            self.done.append(sequence)
        elif fill:
            self.open[fill].append(sequence)
            self.counts[fill] += 1

    def fill_up(self) -> None:
        """Cut up the emptiest open sequences to fill the fullest, until at most one is open."""
        waiting = deque(s for level in self.open for s in level)
        self.open, spare = [[] for _ in range(self.size)], []
        self.counts[:] = 0
        while waiting:
            sequence = waiting.pop()
            room = self.size - sum(len(p.ids) for p in sequence)
            while room and (spare or waiting):
                spare = spare or waiting.popleft()
                sequence += (more := take(spare, room))
                room -= sum(len(p.ids) for p in more)
            self._keep(sequence)
        self._keep(spare)

    def finish(self) -> None:
        """Complete all sequences. The last tokens go to sequences whose lengths are different powers of two."""
        self.fill_up()
        left = int(self.counts @ np.arange(self.size + 1))
        pieces = self.open[left].pop() if left else []
        self.counts[left] = 0
        pieces.reverse()
        for power in reversed(range(left.bit_length())):
            if left >> power & 1:
                self.done.append(take(pieces, 1 << power))


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """The token ids of every row of ``docs`` (``doc_id``, ``text``) in sequences of ``size`` tokens.

    One row for each piece of a document: ``doc_id``, ``start`` (the document's
    tokens before it), ``length``, ``ids`` (32-bit little-endian numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there). Every
    document ends with ``end_id``, so NULL and empty texts have one token. Each
    row counts as a document of its own, also if its id is NULL or repeated.
    Sequences are full; the last few of each task are shorter, each as long as a power of two.
    An empty table gives no rows; other columns are not read.
    """
    content = read_file(docs.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = ByteTokenizer(content), Packer(size)
        first, waiting = TaskContext.get().partitionId() << 32, 0

        def written() -> pa.RecordBatch:
            nonlocal first
            rows = []
            for i, sequence in enumerate(packer.done, first):
                offset = 0
                for p in sequence:
                    rows.append((p.doc_id, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.doc_tokens, i, offset))
                    offset += len(p.ids)
            first, packer.done = first + len(packer.done), []
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id))
                packer.add(doc_id, ids)
                waiting += len(ids)
                if waiting > _BATCH_TOKENS:
                    yield written()
                    waiting = 0
        packer.finish()
        yield written()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, length, ids``: the packed sequences themselves, each from its pieces in order."""
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(in_order, F.lit(b""), lambda so_far, piece: F.concat(so_far, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
