"""The jobs over stored tables, with the digests they derive, on made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from dealscope.llm import queries


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder with made-up documents, and their texts by id."""
    rnd = random.Random(21)
    prose = lambda n: " ".join("".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(2, 8))) for _ in range(n))
    shared = prose(30)
    texts = [prose(rnd.randint(5, 150)) for _ in range(50)] + [f"{prose(40)}\n{shared} {prose(9)}" for _ in range(4)]
    texts += [texts[0], texts[0], "so it goes " * 60, prose(6000), "", None, " \n "]
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, rnd.choice(["xx", "yy", None]), rnd.choice(["a", "b", None])) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    return root, dict(enumerate(texts))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("job, parts, window, glue", [
    (queries.repeated_bytes, lambda t: [bytes([c]) for c in (t or "").encode()], 50, b""),
    (queries.repeated_phrases, lambda t: [w.encode() for w in words(t)], 13, b" "),
])
def test_digests_of_what_repeats_leave(spark, stored, job, parts, window, glue):
    root, texts = stored
    first, expected = {}, {}
    for i, text in texts.items():  # in order of id
        p = parts(text)
        windows = [tuple(p[a:a + window]) for a in range(len(p) - window + 1)]
        gone = {a + k for a, w in enumerate(windows) if first.setdefault(w, i) < i for k in range(window)}
        expected[i] = len(p), len(gone), hashlib.sha256(glue.join(x for a, x in enumerate(p) if a not in gone)).hexdigest()
    assert sum(n > 0 for _, n, _ in expected.values()) >= 5
    assert {r.doc_id: (r[1], r.n_removed, r.kept_sha256) for r in job(spark, root).collect()} == expected


def test_held_out_documents_and_token_limits(spark, stored):
    root, texts = stored
    got = {r.doc_id: r for r in queries.document_languages(spark, root).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all((r.lang_pred == "und") == (not words(texts[i])) for i, r in got.items())
    counts = {r.doc_id: r for r in queries.document_token_counts(spark, root).collect()}
    assert all(r.over_limit == (r.n_tokens > 4096) and r.n_bytes == len((texts[i] or "").encode()) for i, r in counts.items())
    assert [i for i, r in counts.items() if r.over_limit] == [57] and len(counts) == len(texts)


def test_short_and_repetitive_texts_fail_outright(spark, stored):
    root, texts = stored
    got = {r.doc_id: r for r in queries.document_quality(spark, root).collect()}
    assert got.keys() == texts.keys()
    for i, r in got.items():
        assert r.n_words == len(words(texts[i])) and r.base_failed == (r.n_words < 50 or i == 56)
        assert not (r.base_failed and r.kept)


def test_words_taken_come_near_the_targets(spark, stored):
    root, texts = stored
    got = queries.source_mixture(spark, root).collect()
    taken, size, target = defaultdict(int), Counter(), {}
    for r in got:
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert len(got) == len(texts) and all(r.source_size == size[r.source] for r in got)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    # One document outweighs all others of its source; taking it once and them twice comes nearest.
    long = next(r for r in got if r.doc_id == 57)
    assert taken.pop(long.source) == 2 * long.source_size - long.size
    assert all(abs(n - target[s]) <= 150 for s, n in taken.items())  # within one usual document
    assert {tuple(r) for r in got} == {tuple(r) for r in queries.source_mixture(spark, root).collect()}
