"""Sharding, mixing, quality, search, tokens, sampling and language, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from dealscope.llm import language_id, mixing, piece_sampling, quality, sharding, token_counts, topk
from dealscope.llm.queries import PIECE_MODEL
from dealscope.llm.text import word_count

DOCS = "doc_id long, text string, lang string, source string, slot int"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  blanks ", "▁ literal ▁▁ marks", "tab\tand\r\nline", "<s> </s> <unk> <0x0A>", "日本語 text 😀 é",
             "aaaaaaaaaaaaaaaaaaaaaaa", " " * 40 + "x" + " " * 17, "word " * 3000, "ababab\x00ab", "x" * 3000, "".join(random.Random(9).choices("abcdefghé", k=5000))]


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def odd_docs(spark):
    rnd = random.Random(4)
    noise = ["".join(rnd.choices("ab ▁\n'éz.the in", k=rnd.randint(1, 60))) for _ in range(150)]
    rows = [(i, t, None, "s", 1) for i, t in enumerate(ODD_TEXTS + noise)]
    return spark.createDataFrame(rows + [rows[7], (None, "no id", None, None, None)], DOCS)


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    rows = spark.range(20000).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("old"))
    placed = {r.doc_id: r.shard for r in sharding.assign_shards(rows, "doc_id", names).collect()}
    assert len(placed) == 20000 and max(Counter(placed.values()).values()) < 1.15 * 2000
    fewer = {r.doc_id: r.shard for r in sharding.assign_shards(rows, "doc_id", names[:-1]).collect()}
    moved = sum(fewer[i] != s for i, s in placed.items() if s != "s9")
    assert moved < 0.15 * 20000
    odd = sharding.assign_shards(odd_docs(spark), "doc_id", names)
    assert odd.count() == odd_docs(spark).count() and odd.where("shard IS NULL").count() == 0
    with pytest.raises(ValueError):
        sharding.slot_table(spark, names, 100)


def test_tokens_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    docs = odd_docs(spark)
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model_path()).collect())
    assert got == Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect())


def test_sampled_pieces_decode_exactly_and_repeat(spark):
    encoded = piece_sampling.encode_sampled(odd_docs(spark), model_path())
    decoded = piece_sampling.decode_pieces(encoded, model_path()).collect()
    assert all(r.decoded == r.text and (r.piece_ids is None) == (r.text is None) for r in decoded)
    again = piece_sampling.encode_sampled(odd_docs(spark).repartition(5), model_path()).collect()
    assert sorted(map(repr, again)) == sorted(repr(r) for r in encoded.collect())


def test_kept_lattices_do_not_change_samples(monkeypatch):
    from dealscope.llm.piece_model import load_pieces

    model, keys = load_pieces(None, model_path()), np.arange(4, dtype=np.uint64)
    groups = [["the cat", None, "", "é the"], ["", None, "", ""], ["the dog 😀", "cat", "a  b", "the cat"]]
    kept = piece_sampling.PieceSampler(model, 1.0)
    together = [kept.sample(texts, keys) for texts in groups]
    monkeypatch.setattr(piece_sampling, "KEPT_CHOICES", 0)
    forgetful = piece_sampling.PieceSampler(model, 1.0)
    for texts, (ids, sizes) in zip(groups, together):
        for other in (forgetful, piece_sampling.PieceSampler(model, 1.0)):
            again = other.sample(texts, keys)
            assert np.array_equal(ids, again[0]) and np.array_equal(sizes, again[1])


def test_samples_follow_the_lattice_probabilities():
    from dealscope.llm.piece_model import PieceModel

    # A made-up model: four pieces over two letters and the leading blank.
    scores = {"▁": 0.0, "a": -1.0, "b": -2.0, "ab": -3.0, "▁a": -4.0}
    model = PieceModel(scores, {p: i for i, p in enumerate(scores)}, list(range(100, 356)))
    sampler = piece_sampling.PieceSampler(model, 1.0)
    ids, sizes = sampler.sample(["ab"] * 20000, np.arange(20000, dtype=np.uint64))
    seen = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(sizes)[:-1]))
    share = {p: 1 / ((r + 2) * np.log(len(scores) + 2)) for r, p in enumerate(scores)}
    splits = {(0, 1, 2): ("▁", "a", "b"), (0, 3): ("▁", "ab"), (4, 2): ("▁a", "b")}
    mass = {k: np.prod([share[p] for p in v]) for k, v in splits.items()}
    assert set(seen) == set(splits)
    assert all(abs(seen[k] / 20000 - m / sum(mass.values())) < 0.02 for k, m in mass.items())


def test_mix_reaches_its_targets(spark):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randint(0, 60), None, rnd.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(9000)]
    docs = spark.createDataFrame(rows + rows[:3], DOCS)
    got = mixing.choose_copies(docs, word_count(F.col("text"))).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r.copies <= 2 for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items())
    again = mixing.choose_copies(docs.repartition(7), word_count(F.col("text"))).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    mixed = mixing.mix_documents(docs, word_count(F.col("text")))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_targets_stop_at_twice_a_source():
    got = mixing.source_targets({"a": 10, "b": 1000, None: 0})
    assert got["a"] == 20 and got[None] == 0 and got["b"] == pytest.approx(1495)
    assert mixing.source_targets({}) == {}


def test_rounding_keeps_words_and_is_fair():
    size, part = np.array([5.0, 3, 8, 2, 9, 4]), np.array([0.3, 0.5, 0.2, 0.9, 0.4, 0.6])
    rounded = [mixing.round_pairs(size, part, seed) for seed in range(4000)]
    assert all(abs((r * size).sum() - (part * size).sum()) < 1e-6 and ((r > 0) & (r < 1)).sum() <= 1 for r in rounded)
    assert np.abs(np.mean(rounded, 0) - part).max() < 0.04
    large = [mixing.settle_large(size, 0.3, 400.0, seed) for seed in range(4000)]
    assert all(set(r) <= {0.0, 1.0} and (r * size).sum() + 400 * rest == pytest.approx(0.3 * 431) for r, rest in large)
    assert np.abs(np.mean([r for r, _ in large], 0) - 0.3).max() < 0.04


@pytest.mark.parametrize("longest", [20_000, 60_000])
def test_a_long_document_leaves_no_difference(spark, longest):
    rnd = random.Random(longest)
    rows = [(i, "s", rnd.randint(1, 80)) for i in range(4000)] + [(9000, "s", longest), (9001, "s", longest // 9), (9002, "t", 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    got = [r for r in mixing.choose_copies(docs, F.col("n")).collect() if r.source == "s"]
    assert sum(r.copies * r.size for r in got) == pytest.approx(got[0].target, rel=0.002) and max(r.copies for r in got) <= 2


def test_a_document_that_outweighs_the_others_ends_near_the_target():
    for seed in range(50):
        # 8,000 words with a target of 30 percent: 2,000 for the others come nearer than 6,000 for the long one.
        assert mixing.settle_large(np.array([6000.0]), 0.3, 2000.0, seed) == (np.array([0.0]), 1.0)
        # Only without the long one can the others meet the target; then the only one left is rounded.
        assert mixing.settle_large(np.array([5000.0]), 0.2, 5000.0, seed) == (np.array([0.0]), pytest.approx(0.4))
        assert mixing.settle_large(np.array([10.0]), 0.7, 0.0, seed)[0] == [1.0]


def test_clean_texts_are_kept_however_many_are_bad():
    clean = {(1, 1, 1, 1, 1, 1, 1): 0.6, (0, 1, 1, 1, 1, 1, 1): 0.3, (0, 1, 0, 1, 1, 1, 0): 0.1}
    faults = [tuple(-1 if i == k else int(i != 6) for i in range(7)) for k in (2, 3, 4, 5)]
    for bad in (0.01, 0.1, 0.3, 0.5, 0.9):
        patterns = [(v, int(100_000 * (1 - bad) * p)) for v, p in clean.items()] + [(v, int(25_000 * bad)) for v in faults]
        good = quality.fit_votes(patterns)
        assert min(good[:3]) > 0.99 and max(good[3:]) < 0.5


def test_a_rule_loses_trust_where_the_others_contradict_it():
    # The second rule's bad votes fall on texts that the third calls bad too, but for a few that it calls good like all good ones.
    good = quality.fit_votes([((1, 1, 1), 900), ((0, 1, 1), 80), ((0, -1, -1), 500), ((1, -1, 1), 20)])
    assert good[0] == good[1] == 1 and good[2] < 0.1 < good[3]


def test_bad_text_is_told_from_good(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choices("abcdefghij", k=rnd.randint(2, 8)))
    prose = [" ".join(word() for _ in range(rnd.randint(60, 300))) + "." for _ in range(400)]
    junk = [" ".join(word() + "###" for _ in range(120)) for _ in range(30)] + [f"{word()} " * 200 for _ in range(30)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(prose + junk + [None, ""])], DOCS)
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert all(kept[i] for i in range(400)) and not any(kept[i] for i in range(400, 462))
    assert quality.judge_quality(docs.limit(0)).count() == 0


def plain_statistics(text: str | None) -> tuple:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for w in found for c in w), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if w in often for k in range(3)}))


def test_statistics_equal_a_plain_count(spark):
    rnd = random.Random(8)
    texts = ["".join(rnd.choices("ab #é\n|A \t", k=rnd.randint(0, 120))) for _ in range(300)] + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    for r in quality.text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(texts[r.doc_id])


def test_repeats_are_counted_in_whole_texts(spark):
    text = "a b c d a b c\nx\n\nx\n \n x"
    row = quality.text_statistics(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (10, 10, 1, 6)


def test_search_matches_brute_force(spark):
    rnd = np.random.Generator(np.random.PCG64(3))
    vectors = rnd.normal(0, 0.3, (300, 8)).round(1)
    vectors[50:120] = vectors[50]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (320, [None] * 8), (340, [float("nan")] * 8), (360, [float("inf")] + [0.0] * 7)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    ints = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, 300, 20):
        score = ints @ ints[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-score[i], i))[:20]
        expected |= {(q, k + 1, i, int(score[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in topk.exact_top_k(df, F.col("vec_id") % 20 == 0).collect()} == expected
    few = topk.exact_top_k(df.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert [r.rank for r in few] == [1, 2, 3, 4]
    assert topk.exact_top_k(df.limit(0), F.lit(True)).count() == 0


def test_search_over_many_blocks_broadcasts_no_copies(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", (200, 200))
    monkeypatch.setattr(topk, "_PART", 8)
    vectors = np.random.Generator(np.random.PCG64(4)).integers(-40, 40, (900, 6))
    vectors[100:400] = vectors[100]
    df = spark.createDataFrame([(i, (v / 64).tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = topk.exact_top_k(df, F.col("vec_id") % 20 == 0, k=5)
    scores = vectors @ vectors.T
    best = lambda q: sorted((i for i in range(900) if i != q), key=lambda i: (-scores[q, i], i))[:5]
    assert {tuple(r) for r in found.collect()} == {(q, n + 1, i, int(scores[q, i])) for q in range(0, 900, 20) for n, i in enumerate(best(q))}
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
    joins = [i for i, line in enumerate(plan) if "BroadcastHashJoin" in line]
    below = lambda i: next((j for j in range(i + 1, len(plan)) if depth(plan[j]) <= depth(plan[i])), len(plan))
    assert not any("Generate" in line for i in joins for line in plan[i:below(i)])


def test_languages_of_held_out_and_mixed_text(spark):
    rnd = random.Random(6)
    endings = {"xx": ["ung", "heit", "en"], "yy": ["ado", "mente", "ar"]}  # two made-up languages
    text = lambda lang, n: " ".join("".join(rnd.choices("bdgklmnrst", k=3)) + rnd.choice(endings[lang]) for _ in range(n))
    model = language_id.fit([(text(lang, 80), lang) for lang in endings for _ in range(40)])
    rows = [(i, text(lang, 30), lang, None, None) for i, lang in enumerate(["xx", "yy"] * 30)]
    rows += [(100, text("xx", 40) + " " + text("yy", 15), "xx", None, None), (101, None, "und", None, None), (102, "12 -- 7", "und", None, None)]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, DOCS), model).collect()}
    assert all(got[r[0]].lang_pred == r[2] and 0 <= got[r[0]].score <= 1 for r in rows)
    labelled = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, DOCS), model, label_words=True).collect()}
    assert all(labelled[i][:3] == tuple(got[i]) for i in got) and labelled[101].words == labelled[102].words == []
    assert [w.word for w in labelled[100].words] == rows[60][1].split()
    assert sum(w.lang == lang for w, lang in zip(labelled[100].words, ["xx"] * 40 + ["yy"] * 15)) >= 53
    nothing = language_id.identify_languages(spark.createDataFrame(rows, DOCS), language_id.fit([])).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_a_repeated_id_is_learned_once(spark):
    docs = spark.createDataFrame([(1, "b", "xx", None, None)] * 50 + [(1, "a", "xx", None, None), (2, "c", "yy", None, None), (3, None, "yy", None, None)], DOCS)
    assert language_id.training_sample(docs, F.lit(True)) == [("a", "xx"), ("c", "yy")]


def test_languages_without_letter_case(spark):
    rnd = random.Random(8)
    # Made-up languages: two share a script without letter case, one puts no blanks between words, one is Latin.
    letters = {"aa": "אבגדהוזח", "bb": "חטיכלמנס", "cc": "天地玄黄宇宙洪荒", "dd": "bdgklmno"}
    word = lambda lang: "".join(rnd.choices(letters[lang], k=4))
    text = lambda lang, n: ("" if lang == "cc" else " ").join(word(lang) for _ in range(n))
    model = language_id.fit([(text(lang, n), lang) for lang in letters for n in [60, 6] * 20])
    rows = [(i, text(lang, 12), lang, None, None) for i, lang in enumerate([*letters] * 5)]
    rows += [(100 + i, f"{text('dd', 3)} {text(lang, 20)} {text('dd', 2)}", lang, None, None) for i, lang in enumerate(["aa", "bb", "cc"])]
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(spark.createDataFrame(rows, DOCS), model).collect()}
    assert got == {r[0]: r[2] for r in rows}
    short = language_id.fit([(text(lang, 5), lang) for lang in letters for _ in range(60)])
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(spark.createDataFrame(rows, DOCS), short).collect()}
    assert got == {r[0]: r[2] for r in rows}
