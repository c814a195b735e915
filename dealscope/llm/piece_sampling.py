"""Sampled, reproducible and lossless segmentation into SentencePiece pieces.

All ways to split a pre-token into pieces form a lattice. Forward filtering
sums their probabilities from the left; backward sampling then walks from the
end, choosing each piece in proportion to the mass that leads to it. Random
numbers follow from the row's key and the place in the text, so a rerun gives
the same pieces on any number of machines. Characters that no piece covers
become byte pieces, which keeps decoding exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealscope.llm.piece_model import SPACE, PieceModel, load_pieces, pre_tokens
from dealscope.llm.repeats import ranges
from dealscope.llm.text import SpanHash, blocks, mix, text_buffers

BLOCK_BYTES = 1 << 19  # text that is sampled at once
# A worker keeps the lattices of pre-tokens it has met. Before a block it starts afresh if they have more choices than this.
KEPT_CHOICES = 3_000_000
LATTICE_CHARS = 1 << 17  # characters whose lattices are built at once
LONGEST_PART = 256  # characters; longer pre-tokens are cut into such parts, each with a lattice of its own
# 1 samples by the pieces' estimated frequency; higher values come closer to the single best split.
SHARPNESS = 1.0
CHARACTER = 1 << 30  # plus a code point: a character that is to be spelled in bytes
_LITERAL_MARK = "\udfff"  # stands for a "▁" that the text itself holds; never part of valid text


def short_parts(pieces: list[str]) -> list[str]:
    """The same text with no part longer than ``LONGEST_PART``."""
    if max(map(len, pieces), default=0) <= LONGEST_PART:
        return pieces
    return [p[i:i + LONGEST_PART] for p in pieces for i in range(0, len(p), LONGEST_PART)]


class Lattices:
    """The lattices of some distinct pre-tokens in flat arrays, one node behind each character.

    ``last`` is the final node of each pre-token and ``first`` the first choice
    that ends at each node. A choice has its piece, the node before it (-1 for
    the start) and ``upto``, the cumulative probability of the node's choices.
    """

    def __init__(self, sampler: PieceSampler, texts: list[str]):
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        length = np.array([len(t) for t in texts], np.int64)
        begin = np.cumsum(length) - length
        self.last = begin + length - 1
        begin, left = np.repeat(begin, length), np.repeat(begin + length, length) - np.arange(len(chars))
        spans, starts, sizes, pieces, scores = SpanHash(mix(chars + np.uint64(1))), [], [], [], []
        room = np.arange(len(chars))  # places from which that many characters follow
        for size in range(1, sampler.longest + 1):
            room = room[left[room] >= size]
            name = spans.spans(room, room + size)
            maybe = sampler.maybe[name >> np.uint64(44)]
            at, name = room[maybe], name[maybe]
            entry = np.minimum(np.searchsorted(sampler.names, name), len(sampler.names) - 1)
            hit = sampler.names[entry] == name
            at, entry = at[hit], entry[hit]
            if size == 1:
                alone = np.ones(len(chars), bool)
                alone[at] = False
                alone = np.flatnonzero(alone)  # characters that only bytes can spell
                starts, sizes, scores = [alone], [np.ones(len(alone), np.int64)], [np.full(len(alone), sampler.scores.min() - 10)]
                pieces = [chars[alone].astype(np.int32) + np.int32(CHARACTER)]
            starts, sizes = starts + [at], sizes + [np.full(len(at), size)]
            pieces, scores = pieces + [sampler.ids[entry]], scores + [sampler.scores[entry]]
        start, end = np.concatenate(starts), np.concatenate(starts) + np.concatenate(sizes) - 1
        order = np.argsort(end, kind="stable")
        start, score, self.piece = start[order], np.concatenate(scores)[order], np.concatenate(pieces)[order]
        self.source = np.where(start > begin[start], start - 1, -1).astype(np.int32)
        n_choices = np.bincount(end, minlength=len(chars))
        self.first = np.cumsum(n_choices) - n_choices
        self.upto = np.empty(len(start))
        mass = np.zeros(len(chars) + 1)  # logarithms; the last entry is for the start
        depth = np.arange(len(chars)) - begin
        by_depth = np.argsort(depth, kind="stable")
        for nodes in np.split(by_depth, np.cumsum(np.bincount(depth))[:-1]) if len(chars) else []:
            several = n_choices[nodes]
            choices, group = ranges(self.first[nodes], several), np.cumsum(several) - several
            value = mass[self.source[choices]] + score[choices]
            most = np.maximum.reduceat(value, group)
            value = np.exp(value - np.repeat(most, several))
            total = np.add.reduceat(value, group)
            mass[nodes] = most + np.log(total)
            self.upto[choices] = value / np.repeat(total, several)
        for i in range(1, int(n_choices.max(initial=0))):
            at = self.first[n_choices > i] + i
            self.upto[at] += self.upto[at - 1]
        self.upto[self.first + n_choices - 1] = 2.0  # the last choice takes what rounding leaves

    def extend(self, more: Lattices) -> None:
        """Take in the lattices of other pre-tokens."""
        nodes, choices = len(self.first), len(self.piece)
        self.last = np.concatenate([self.last, more.last + nodes])
        self.source = np.concatenate([self.source, np.where(more.source < 0, -1, more.source + nodes).astype(np.int32)])
        self.first = np.concatenate([self.first, more.first + choices])
        self.piece = np.concatenate([self.piece, more.piece])
        self.upto = np.concatenate([self.upto, more.upto])


class PieceSampler:
    """Samples segmentations of texts; made once for each task."""

    def __init__(self, model: PieceModel, sharpness: float):
        pieces = sorted(model.scores, key=lambda p: -model.scores[p])
        symbols = SpanHash(mix(np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32) + np.uint64(1)))
        ends = np.cumsum([len(p) for p in pieces])
        names = symbols.spans(np.r_[0, ends[:-1]], ends)
        order = np.argsort(names)
        self.names, self.longest = names[order], model.longest
        self.ids = np.array([model.ids[p] for p in pieces], np.int32)[order]
        # Merge ranks stand in for frequency ranks: the share of the r-th piece falls as 1 / r.
        self.scores = (-sharpness * np.log((np.arange(len(pieces)) + 2) * np.log(len(pieces) + 2)))[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[names >> np.uint64(44)] = True
        self.byte_ids = np.array(model.byte_ids, np.int32)
        self._forget()

    def _forget(self) -> None:
        self.numbers = defaultdict(count().__next__)  # of the pre-tokens met, in order
        self.lattices = Lattices(self, [])

    def sample(self, texts: list[str | None], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the number of each text's pieces."""
        parts = [short_parts(pre_tokens((t or "").replace(SPACE, _LITERAL_MARK))) for t in texts]
        if len(self.lattices.piece) > KEPT_CHOICES:
            self._forget()
        lattices, known = self.lattices, len(self.numbers)
        sizes = np.array([len(p) for p in parts], np.int64)
        which = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
        new = list(islice(self.numbers, known, None))
        for first, last in blocks(np.cumsum([0, *map(len, new)]), LATTICE_CHARS):
            lattices.extend(Lattices(self, new[first:last]))
        at = lattices.last[which]
        place = ranges(np.zeros(len(sizes), np.int64), sizes)
        seed = mix(np.repeat(keys, sizes) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        steps, length, active = [], np.zeros(len(at), np.int64), np.arange(len(at))
        while len(active):
            seed = mix(seed + np.uint64(0xD1B54A32D192ED03))
            chance, choice = (seed >> np.uint64(11)) * 2.0 ** -53, lattices.first[at]
            on = np.flatnonzero(chance >= lattices.upto[choice])
            while len(on):
                choice[on] += 1
                on = on[chance[on] >= lattices.upto[choice[on]]]
            steps.append((active, lattices.piece[choice]))
            length[active] += 1
            at = lattices.source[choice]
            more = at >= 0
            active, at, seed = active[more], at[more], seed[more]
        ends = np.cumsum(length)
        out = np.zeros(int(length.sum()), np.int32)
        for step, (who, pieces) in enumerate(steps):
            out[ends[who] - 1 - step] = pieces
        return self._spell(out, np.diff(np.r_[0, ends][np.r_[0, np.cumsum(sizes)]]))

    def _spell(self, pieces: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace single characters by their byte pieces."""
        at = np.flatnonzero(pieces >= CHARACTER)
        kinds, which = np.unique(pieces[at], return_inverse=True)
        raw = [chr(c - CHARACTER).replace(_LITERAL_MARK, SPACE).encode() for c in kinds.tolist()]
        width = np.ones(len(pieces), np.int64)
        n_bytes = np.array([len(r) for r in raw], np.int64)
        width[at] = n_bytes[which]
        row = np.repeat(np.arange(len(sizes)), sizes)
        out, begin = np.repeat(pieces, width), np.cumsum(width) - width
        spelled = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)] if raw else np.zeros(0, np.int32)
        out[ranges(begin[at], width[at])] = spelled[ranges((np.cumsum(n_bytes) - n_bytes)[which], width[at])]
        return out, np.bincount(row, width, len(sizes)).astype(np.int64)


class PieceDecoder:
    """Turns piece ids back into text."""

    def __init__(self, model: PieceModel):
        self.raw = [b""] * (max([*model.ids.values(), *model.byte_ids]) + 1)
        for piece, i in model.ids.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(model.byte_ids):
            self.raw[i] = bytes([byte])

    def decode(self, lists: pa.Array) -> pa.Array:
        return pa.array([None if ids.values is None else b"".join(map(self.raw.__getitem__, ids.values.to_numpy().tolist()))[1:].decode()
                         for ids in lists], pa.string())


def encode_sampled(docs: DataFrame, model_path: str, key: str = "doc_id", sharpness: float = SHARPNESS,
                   decoded: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids`` (array<int>) added: a sampled segmentation of the whole text.

    NULL text gives NULL, empty text an empty array. Rows with equal key and
    text get equal pieces; a NULL key is one more key. Runs of over 256 characters without a blank are cut into
    parts of that length, which no piece spans. ``decoded`` names a column for the text that the pieces decode
    to, as a check in the same pass. Columns of ``docs`` with the new names are replaced.
    """
    model = load_pieces(docs.sparkSession, model_path)
    docs = docs.drop("piece_ids", *[decoded] * bool(decoded))
    rows = docs.selectExpr("*", f"xxhash64(`{key}`) AS __seed")
    schema = docs.selectExpr("*", "cast(null AS array<int>) AS piece_ids", *[f"cast(null AS string) AS `{decoded}`"] * bool(decoded)).schema
    kept = docs.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, decoder = PieceSampler(model, sharpness), PieceDecoder(model)
        for whole in batches:
            for first, last in blocks(text_buffers(whole.column("text"))[1], BLOCK_BYTES):
                batch = whole.slice(first, last - first)
                seeds = batch.column("__seed").to_numpy().astype(np.uint64)
                text = batch.column("text")
                ids, sizes = sampler.sample(text.to_pylist(), seeds)
                offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
                columns = [batch.column(c) for c in kept] + [pa.ListArray.from_arrays(offsets, pa.array(ids), mask=text.is_null())]
                if decoded:
                    columns.append(decoder.decode(columns[-1]))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(encode, schema)


def decode_pieces(rows: DataFrame, model_path: str, into: str = "decoded") -> DataFrame:
    """``rows`` with the text of ``piece_ids`` added as column ``into``; NULL for NULL."""
    model = load_pieces(rows.sparkSession, model_path)
    kept = rows.drop(into)
    schema = kept.selectExpr("*", f"cast(null AS string) AS `{into}`").schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decoder.decode(batch.column("piece_ids"))], [*batch.schema.names, into])

    return kept.mapInArrow(decode, schema)
