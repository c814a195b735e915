"""Lexical search against plain scoring of every document. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from dealscope.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> dict:
    counts = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held, found = Counter(t for _, c in counts for t in c), {}
    for item_id, text in items:
        scored = []
        for doc_id, count in counts:
            m = 75 + 25 * sum(count.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * count[t] // (1000 * count[t] + 12 * m)) for t in terms(text) if count[t])
            if score:
                scored.append((-score, doc_id is None, doc_id or 0))
        best = sorted(scored)[:k]
        if best:
            found[item_id] = [(i + 1, None if gone else d, -s) for i, (s, gone, d) in enumerate(best)]
    return found


@pytest.mark.parametrize("n_blocks,k", [(4, 20), (40, 3)])
def test_equals_plain_scoring(spark, n_blocks, k):
    rnd = random.Random(k)
    words = [f"w{int(rnd.paretovariate(0.6))}" for _ in range(400)] + ["É", "Été", "x_y", "A1", "don't", "日本語", "\x00", "--"]
    docs = [(i, " ".join(rnd.choices(words, k=int(rnd.paretovariate(0.7)) % 400))) for i in range(500)]
    docs += docs[:30] + [(1000 + i, docs[7][1]) for i in range(60)] + [(None, docs[8][1]), (2000, None), (2001, ""), (2002, " .. "), (2003, "w1 " * 30_000)]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randint(1, 30)))) for i in range(40)]
    items += [(100, None), (101, "unheard"), (102, docs[7][1]), (103, "w1"), (104, "É é A1 a1 A1")]
    got = defaultdict(list)
    found = lexical_search.search_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item string").repartition(n_blocks),
                                            spark.createDataFrame(items + items[:3], "item_id int, text string"), k)
    for r in found.orderBy("item_id", "rank").collect():
        got[r.item_id].append((r.rank, r.doc_id, r.score))
    assert dict(got) == plain_search(docs, items, k)


def test_items_in_turns_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i} b{i % 3}") for i in range(20)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i}") for i in range(9)], "item_id int, text string")
    monkeypatch.setattr(lexical_search, "MOST_ITEMS", 2)
    found = lexical_search.search_documents(docs, items).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in found) == [(i, 1, i) for i in range(9)]
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
