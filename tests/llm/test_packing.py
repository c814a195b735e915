"""Packing: every token in exactly one place, full sequences, and the level rule against a plain version."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealscope.llm import packing, queries
from dealscope.llm.byte_tokens import ByteTokenizer

# Made-up texts: special strings, runs of blanks, no blanks, several scripts.
ODD_TEXTS = [None, "", " ", "a", "x<|endoftext|>  y", " " * 300_000, "ab" * 5000, "日本語 text 😀 é", "\n\n \t it's  they'll", "word " * 9000]


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER)


def test_ids_equal_the_library(monkeypatch):
    library = Tokenizer.from_file(path())
    with open(path(), "rb") as file:
        own = ByteTokenizer(file.read())
    rnd = random.Random(2)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rnd.choices("ab1 \n'sé!  <|", k=rnd.randint(1, 200))) for _ in range(300)]
    monkeypatch.setattr("dealscope.llm.byte_tokens.PART_CHARS", 50)
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_the_level_with_the_smallest_sum_of_squares_is_chosen():
    rnd = random.Random(3)
    for _ in range(500):
        packer = packing.Packer(12)
        packer.counts[1:12] = [rnd.choice([0, 0, 1, 2, 5]) for _ in range(11)]
        length, sums = rnd.randint(1, 11), {}
        for level in range(13 - length):
            if level and not packer.counts[level]:
                continue
            after = packer.counts.copy()
            after[level] -= 1
            after[level + length] += 1
            sums[level] = int((after[1:12] ** 2).sum())
        best = packer.best_level(length)
        assert sums[best] == min(sums.values()) and best == max(k for k, v in sums.items() if v == sums[best])


def test_open_sequences_stay_few_and_documents_mostly_whole():
    packer, rnd = packing.Packer(64, most_open=1000), random.Random(5)
    lengths = [rnd.randint(1, 63) for _ in range(20_000)]
    for i, n in enumerate(lengths):
        packer.add(i, np.arange(n, dtype=np.uint32))
    assert packer.counts.sum() < 0.05 * len(lengths)
    packer.finish()
    pieces = [p for s in packer.done for p in s]
    assert len(pieces) < 1.05 * len(lengths) and sum(len(p.ids) for p in pieces) == sum(lengths)


def test_all_ids_are_packed_once_without_gaps(spark):
    library = Tokenizer.from_file(path())
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3)
    pieces = packing.pack_documents(docs, path(), size=256).collect()
    documents, places = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        documents[p.doc_id].append((p.start, p.doc_tokens, np.frombuffer(p.ids, "<u4").tolist()))
        places[p.sequence_id].append((p.offset, p.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end < 256 and end & (end - 1) == 0
    for doc_id, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        got = sorted(documents[doc_id])
        copies = 2 if doc_id == 3 else 1
        assert sorted(sum((ids for _, _, ids in got), [])) == sorted(want * copies) and {n for _, n, _ in got} == {len(want)}
        assert copies == 2 or sum((ids for _, _, ids in got), []) == want


def test_sequences_hold_their_pieces_in_order(spark):
    docs = spark.createDataFrame([(i, "some words " * i) for i in range(40)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, path(), size=64).cache()
    want = defaultdict(bytes)
    for p in pieces.orderBy("sequence_id", "offset").collect():
        want[p.sequence_id] += p.ids
    got = {r.sequence_id: (r.length, r.ids) for r in packing.sequences(pieces).collect()}
    assert got == {k: (len(v) // 4, v) for k, v in want.items()}
    assert packing.pack_documents(docs.where(F.lit(False)), path()).count() == 0
