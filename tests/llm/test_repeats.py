"""Byte and phrase deduplication and the similarity join, against brute force on made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from dealscope.llm import phrase_dedup, similarity_join, suffix_dedup
from dealscope.llm.repeats import Pieces

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, shard int, source string"


def corpus(seed: int = 1) -> list[tuple]:
    """Made-up documents: shared passages, copies, near copies, runs, NULLs, repeated ids and clashing column names."""
    rnd = random.Random(seed)
    vocab = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choices(vocab, k=n))
    shared = [prose(40) for _ in range(4)]
    texts = [prose(rnd.randint(1, 120)) + rnd.choice(["", " ", "\n", "\t\x0b"]) + rnd.choice(shared + [""] * 3) + " " + prose(30) for _ in range(60)]
    texts += texts[:10] + [t.replace(" a", " A", 1) + " end" for t in texts[10:20]] + ["ab" * 400, "ab" * 90, "x " * 200, "", None, "  \n ", "one two", "one two", prose(6000)]
    rows = [(i * 3, t, "k", i, "s") for i, t in enumerate(texts)]
    return rows + [rows[5], (9, shared[0], "k", 0, None), (None, shared[1], "k", 0, "s"), (None, None, None, None, None)]


def covered(rows: list[tuple], parts, window: int) -> dict:
    """For every row, which parts lie in a window that a smaller id holds too."""
    late = float("inf")
    first = defaultdict(lambda: late)
    split = [(late if r[0] is None else r[0], parts((r[1] or "").encode())) for r in rows]
    for i, p in split:
        for a in range(len(p) - window + 1):
            first[p[a:a + window]] = min(first[p[a:a + window]], i)
    out = []
    for i, p in split:
        gone = [False] * len(p)
        for a in range(len(p) - window + 1):
            if first[p[a:a + window]] < i:
                gone[a:a + window] = [True] * window
        out.append((i, p, gone))
    return out


def as_sorted(rows) -> list[tuple]:
    return sorted(rows, key=repr)


@pytest.mark.parametrize("window", [50, 7])
def test_repeated_bytes_match_brute_force(spark, window):
    rows = corpus()
    got = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), window).collect()
    expected = [(None if i == float("inf") else i, len(p), sum(g), len(re.findall("1+", "".join("01"[x] for x in g))),
                 bytes(c for c, x in zip(p, g) if not x)) for i, p, g in covered(rows, bytes, window)]
    assert as_sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == as_sorted(expected)


def test_whole_characters_leave_valid_text(spark):
    # Two made-up texts whose common part begins inside a character: é and ĩ share their last byte.
    rows = [(1, "x" + "é" * 3 + "passage " * 9), (2, "yĩ" + "é" * 2 + "passage " * 9)]
    got = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True)
    assert {r.doc_id: bytes(r.kept).decode() for r in got.collect()} == {1: rows[0][1], 2: "y"}


def test_repeated_phrases_match_brute_force(spark):
    rows = corpus(2)
    got = phrase_dedup.remove_repeated_phrases(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = [(None if i == float("inf") else i, len(p), sum(g), b" ".join(w for w, x in zip(p, g) if not x).decode())
                for i, p, g in covered(rows, lambda b: tuple(WORD.findall(b)), 13)]
    assert as_sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == as_sorted(expected)


def test_merged_transforms_find_all_equal_strings():
    data = np.frombuffer(b"abcabcabcabdabcabcxx" * 3 + b"abcabcabcabz" * 2, np.uint8)
    order, starts = suffix_dedup.merged_intervals(np.split(data, [21, 42, 63]), 10)
    ring = lambda i: bytes(data[i // 21 * 21 + (i % 21 + k) % 21] for k in range(10))
    groups = [{ring(int(i)) for i in part} for part in np.split(order, starts[1:])]
    assert sorted(order.tolist()) == list(range(84)) and all(len(g) == 1 for g in groups)
    assert len(set().union(*groups)) == len(groups)


def test_merging_keeps_the_order_within_each_shard():
    data = np.random.Generator(np.random.PCG64(3)).integers(97, 99, 300, np.uint8)
    shards = np.split(data, [90, 200])
    order, _ = suffix_dedup.merged_intervals(shards, 10)
    names = suffix_dedup.prefix_names(shards, 2)
    own = [suffix_dedup.transform(n, 2, 5)[0] + at for n, at in zip(names, (0, 90, 200))]
    for (a, b), suffixes in zip(((0, 90), (90, 200), (200, 300)), own):
        assert order[(order >= a) & (order < b)].tolist() == suffixes.tolist()
    assert order.tolist() != np.concatenate(own).tolist()  # equal strings of different shards meet only by the merge


def test_factors_go_on_while_the_reference_does(monkeypatch):
    words = np.array([1, 2, 3, 4, 5, 2, 3, 4, 5, 9, 1, 2], np.uint64)
    pieces = Pieces(words, np.array([0, 5]), np.array([4, 6]), np.array([1, 2]), np.array([0, 0]))
    asked, find = [], phrase_dedup.Reference.find
    monkeypatch.setattr(phrase_dedup.Reference, "find", lambda self, places: asked.extend(places) or find(self, places))
    assert phrase_dedup.first_docs(pieces, 2).tolist() == [1, 1, 1, 1, 1, 1, 1, 2, 2, 1]
    assert asked == [0, 5, 1, 8, 2, 9, 3, 10]  # the windows at 6 and 7 lie in a factor


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_match_brute_force(spark, monkeypatch, n, percent):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 300)  # so that neighbourhoods span several blocks
    rnd, rows = random.Random(n), [r for r in corpus(3) if r[0] is not None]
    rows = list({r[0]: r for r in rows}.values())
    for k in range(60):  # a chain of near copies, each a few words from the one before
        words = rows[-1 if k else 0][1].split()
        words[rnd.randrange(len(words))] = f"w{k}"
        rows.append((1000 + k, " ".join(words), "k", 0, "s"))
    sets = {}
    for r in rows:
        w = WORD.findall((r[1] or "").encode().lower())
        sets[r[0]] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    root, n_links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                n_links[a] += 1
                n_links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {i: low if x == high else x for i, x in root.items()}
    got = similarity_join.similar_documents(spark.createDataFrame(rows, SCHEMA), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}
    got = similarity_join.similar_documents(spark.createDataFrame(rows, SCHEMA), n, percent, count_links=True).collect()
    assert {r.doc_id: (r.component_id, r.n_links) for r in got} == {i: (root[i], n_links[i]) for i in sets}


def test_linked_sets_share_a_group():
    rnd = np.random.Generator(np.random.PCG64(5))
    for percent in (80, 90):
        for size in range(1, 400, 7):
            a = np.unique(rnd.integers(0, 1 << 63, size, np.uint64))
            # Whatever counts as common, at least one group that both name is the same.
            grouping = similarity_join.Grouping(percent, a[:rnd.integers(0, len(a) + 1)])
            differing = int(len(a) * (100 - percent) / percent)
            for b in (a[:len(a) - int(len(a) * (100 - percent) / 100)], np.unique(np.r_[a, rnd.integers(0, 1 << 63, differing, np.uint64)])):
                keys, row = grouping.keys(np.r_[a, b], np.array([0, len(a), len(a) + len(b)]))
                assert set(keys[row == 0]) & set(keys[row == 1])


@pytest.mark.parametrize("remove", [suffix_dedup.remove_repeated_bytes, phrase_dedup.remove_repeated_phrases, similarity_join.similar_documents])
def test_empty_tables(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
