"""Quality filtering by weak supervision.

Rules vote good (+1), bad (-1) or abstain (0) on each document. No rule
decides alone: expectation-maximisation over the counts of vote patterns
estimates how often each rule is right, and a document is kept when its
posterior probability of being good reaches one half. Everything per row is
SQL expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.text import SEPARATORS, words
from dealscope.session import stored

SYMBOLS = "#*$%&|<>"
KEEP_PROBABILITY = 0.5
TRUST = 0.75  # share of a rule's bad votes that are taken to be right before anything is known
SMALL_CLASS = 20.0  # texts that a class needs before its own votes count more than the usual ones


def text_statistics(docs: DataFrame) -> DataFrame:
    """The statistics the rules read, one row per document; NULL text counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_upper``, ASCII capitals; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words``, words inside three-word windows that
    occur at least twice; ``n_distinct_words``; ``text_hash``, of the text as it is.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("t"), words(F.col("text")).alias("w"))
    joined = F.array_join("w", "")
    lines = F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(SEPARATORS)) != "")
    base = base.select("doc_id", "text_hash", "w", joined.alias("j"), lines.alias("l"))
    # Windows carry a hash and their place; sorting brings equal ones together.
    windows = F.expr("""sort_array(transform(sequence(0, size(w) - 3),
                        i -> struct(xxhash64(w[i], w[i + 1], w[i + 2]) AS h, i AS i)))""")
    base = base.withColumn("s", F.when(F.size("w") >= 4, windows))
    repeated = F.expr("""size(array_distinct(flatten(transform(
        filter(s, (x, k) -> x.h = s[greatest(k - 1, 0)].h AND k > 0
                         OR x.h = s[least(k + 1, size(s) - 1)].h AND k < size(s) - 1),
        x -> array(x.i, x.i + 1, x.i + 2)))))""")
    return base.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.length("j").cast("long").alias("word_chars"),
        (F.length("j") - F.length(F.translate("j", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("j", "[^A-Z]+", "")).cast("long").alias("n_upper"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        F.size("l").cast("long").alias("n_lines"),
        F.when(F.col("s").isNull(), F.lit(0)).otherwise(repeated).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("w")).cast("long").alias("n_distinct_words"), "text_hash")


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules as columns over ``text_statistics``. Ratios are of the document's own size.

    Each rule knows one kind of bad text, votes good where a text is plainly ordinary in that respect, and
    abstains in between. Being short is no fault, so length only speaks for a text.
    """
    n, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    mean_length, distinct = F.col("word_chars") / n, F.col("n_distinct_words") / n
    symbols, capitals, repeats = F.col("n_symbols") / chars, F.col("n_upper") / chars, F.col("n_repeat_words") / n
    return {
        "length": _vote(F.lit(False), F.col("n_words") >= 100),
        "word_length": _vote((mean_length < 2) | (mean_length > 14), mean_length.between(3, 10)),
        "symbols": _vote(symbols > 0.05, symbols < 0.01),
        "capitals": _vote(capitals > 0.4, capitals < 0.1),
        "lines": _vote(F.col("n_dup_lines") * 3 > F.col("n_lines"), F.col("n_dup_lines") == 0),
        "repeats": _vote(repeats > 0.5, repeats < 0.1),
        "vocabulary": _vote(distinct < 0.1, distinct > 0.3),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """The probability that a text is good, for each of some counted vote patterns, by expectation-maximisation.

    Bad texts differ in kind, so each rule has a class for the texts that it rejects rightly; one more
    class holds the good texts, those rejected by mistake included. A class is described by how often each
    rule votes which way on its texts. So a bad vote loses weight where the other rules judge like on good texts
    and unlike on most that the rule rejects; where they tell nothing, ``TRUST`` decides. A text without any bad
    vote is good, however many bad ones there are.
    """
    if not patterns:
        return []
    votes, counts = np.array([v for v, _ in patterns]), np.array([n for _, n in patterns], float)
    rejected = votes < 0
    n_bad, n_rejected = rejected.sum(1, keepdims=True), counts @ rejected
    mistaken = (1 - TRUST) ** n_bad
    share = np.hstack([mistaken, (1 - mistaken) * rejected / np.maximum(n_bad, 1)])  # of each class in each pattern
    possible = np.hstack([np.ones_like(n_bad, bool), rejected])
    for _ in range(rounds):
        weight = share * counts[:, None]
        size = weight.sum(0)
        # Half of what is known about a rule stays the first belief; else a fit without evidence would drift.
        good = {vote: (weight[:, 0] @ (votes == vote) + 0.5) / (size[0] + 1.5) for vote in (0, 1)}
        good[-1] = ((weight[:, 0] @ rejected + (1 - TRUST) * n_rejected) / 2 + 0.5) / (size[0] + 1.5)
        fits = np.tile(np.log(np.r_[size[0] + 1.5, (size[1:] + TRUST * n_rejected) / 2 + 0.5]), (len(votes), 1))
        for vote, usual in good.items():
            cast = votes == vote
            fits[:, 0] += cast @ np.log(usual)
            # Small classes vote as good texts do until they show otherwise. A class's own rule always rejects.
            chance = (weight[:, 1:].T @ cast + SMALL_CLASS * usual) / (size[1:, None] + SMALL_CLASS)
            np.fill_diagonal(chance, 1.0)
            fits[:, 1:] += cast @ np.log(chance).T
        fits = np.where(possible, fits, -np.inf)
        share = np.exp(fits - fits.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
    return share[:, 0].tolist()


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics of every document with ``quality`` (probability that it is good, 0 to 1) and ``kept``.

    The fit sees all documents, as counts of vote patterns: at most 3 to the
    power of the number of rules, however many documents there are. Rows with
    NULL or repeated ids are judged one by one; other columns are not read.
    """
    rules = rule_votes()
    stats = stored(text_statistics(docs), "text-statistics")
    voted = stats.select("*", *[c.cast("int").alias(f"vote_{name}") for name, c in rules.items()])
    names = [f"vote_{name}" for name in rules]
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*names).count().orderBy(*names).collect()]
    # Patterns are numbered in base 3, and the list of their probabilities is a constant.
    quality = ["0"] * 3 ** len(names)
    for (votes, _), good in zip(patterns, fit_votes(patterns)):
        quality[sum((vote + 1) * 3 ** i for i, vote in enumerate(votes))] = repr(good)
    number = sum((F.col(name) + 1) * 3 ** i for i, name in enumerate(names))
    return (voted.withColumn("quality", F.get(F.split(F.lit(" ".join(quality)), " "), number).cast("double"))
            .withColumn("kept", F.col("quality") >= KEEP_PROBABILITY))
