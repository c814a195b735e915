"""Language identification of code-switched text by a linear-chain conditional random field.

Every word gets a language. Affixes, character n-grams and the word itself
(its lexicon entry) speak for languages, learned transitions say how rarely
the language changes from word to word, and forward-backward combines both
into each word's probabilities. A document takes the language with the
highest mean probability over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.text import BYTE_SYMBOLS, SpanHash

# The fit reads at most so many labelled documents of each language, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 250
FEATURE_BITS = 17
RUN = 16  # words taken from one document before a training sequence may change to another
UNDETERMINED = "und"
CACHE_SIZE = 500_000
# Scripts that put no blanks between words, in parts about as long as a word: kana and Han; Thai, Lao, Burmese and Khmer.
UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{1,2}"
                      "|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{1,4}")


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of distinct words, flat, and where each word's features start."""
    raw = [b"^" + w.encode() + b"$" for w in words]
    ends = np.cumsum([len(r) for r in raw])
    starts = np.r_[0, ends[:-1]]
    spans = SpanHash(BYTE_SYMBOLS[np.frombuffer(b"".join(raw), np.uint8)])
    found, owner = [spans.spans(starts, ends)], [np.arange(len(raw))]
    for k in (2, 3, 4):  # these hold the affixes too: the word's edges are marked
        grams = spans.grams(k)
        who = np.repeat(np.arange(len(raw)), ends - starts)[:len(grams)]
        inside = np.arange(len(grams)) + k <= ends[who]
        found.append(grams[inside])
        owner.append(who[inside])
    order = np.argsort(np.concatenate(owner), kind="stable")
    flat = (np.concatenate(found)[order] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return flat, np.searchsorted(np.concatenate(owner)[order], np.arange(len(raw)))


@dataclass
class LanguageModel:
    """Feature weights (features x languages) and transition scores (languages x languages)."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        """What each word alone says for each language, as factors; 1 for words without letters."""
        if not words or not self.languages:
            return np.ones((len(words), len(self.languages)), np.float32)
        flat, starts = word_features(words)
        score = np.add.reduceat(self.weights[flat], starts)
        return np.exp(np.clip(score - score.max(1, keepdims=True), -30, 0)).astype(np.float32)


class Chains:
    """Word sequences of different lengths, walked side by side.

    Sequence i has the ``length[i]`` rows of ``factors`` from ``first[i]`` on.
    """

    def __init__(self, factors: np.ndarray, transitions: np.ndarray, first: np.ndarray, length: np.ndarray):
        order = np.argsort(-length, kind="stable")
        self.factors, self.change = factors, np.exp(transitions).astype(np.float32)
        self.first, self.length = first[order], length[order]
        steps = int(length.max(initial=0))
        self.active = np.searchsorted(-self.length, -np.arange(steps), side="left")  # sequences longer than each step

    def forward(self) -> np.ndarray:
        """Language probabilities of every word, given the words up to it."""
        out, state = np.empty_like(self.factors), None
        for t, n in enumerate(self.active):
            at = self.first[:n] + t
            state = self.factors[at] if state is None else (state[:n] @ self.change) * self.factors[at]
            state /= state.sum(1, keepdims=True)
            out[at] = state
        return out

    def smooth(self, filtered: np.ndarray) -> np.ndarray:
        """Language probabilities of every word, given the whole sequence."""
        out = filtered.copy()
        back = np.ones((len(self.first), self.factors.shape[1]), np.float32)
        for t in range(len(self.active) - 1, -1, -1):
            n = self.active[t]
            at = self.first[:n] + t
            out[at] *= back[:n]
            message = (self.factors[at] * back[:n]) @ self.change.T
            back[:n] = message / message.sum(1, keepdims=True)
        return out / out.sum(1, keepdims=True)


def _letters_only(text: str) -> list[str]:
    """The words that hold a letter of any script, in small letters."""
    text = text.lower() if text.isascii() else UNSPACED.sub(r" \g<0> ", text.lower())
    return [w for w in text.split() if w.isalpha() or any(map(str.isalpha, w))]


def fit(texts: list[tuple[str, str]], rounds: int = 40, rate: float = 0.3) -> LanguageModel:
    """Learn from ``(text, language)`` pairs.

    Runs of words from different documents are strung together, so that the
    transitions see changes of language; a document shorter than a run is
    repeated to fill one. Maximises the conditional likelihood
    by full-gradient steps of adaptive size.
    """
    languages = sorted({lang for _, lang in texts})
    random, index = np.random.Generator(np.random.PCG64(11)), {}
    runs, labels = [], []
    for text, lang in texts:
        ids = [index.setdefault(w, len(index)) for w in _letters_only(text)]
        if 0 < len(ids) < RUN:
            ids = (ids * RUN)[:RUN]
        for i in range(0, len(ids) - RUN + 1, RUN):
            runs.append(ids[i:i + RUN])
            labels.append(languages.index(lang))
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, len(languages)), np.float32),
                          np.zeros((len(languages), len(languages)), np.float32))
    if not runs:
        return model
    word, label = np.array(runs), np.array(labels)
    swap = np.arange(len(word))
    mixed = np.flatnonzero(random.random(len(word)) < 0.2)
    swap[mixed] = random.permutation(mixed)
    order = np.c_[np.arange(len(word)), np.r_[swap[1:], swap[0]]]
    word, truth = word[order].reshape(len(order), -1), np.repeat(label[order], RUN, axis=1)
    flat, starts = word_features(list(index))
    sizes, n_labels = np.diff(np.r_[starts, len(flat)]), len(languages)
    grad_w, grad_t = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    first, length = np.arange(len(word)) * word.shape[1], np.full(len(word), word.shape[1])
    hit = np.eye(n_labels, dtype=np.float32)[truth.ravel()]
    ids = word.ravel()
    pairs = np.zeros((n_labels, n_labels))
    np.add.at(pairs, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    for _ in range(rounds):
        score = np.add.reduceat(model.weights[flat], starts)
        factors = np.exp(np.clip(score - score.max(1, keepdims=True), -30, 0))[ids]
        chains = Chains(factors, model.transitions, first, length)
        filtered = chains.forward()
        p = chains.smooth(filtered)
        error = np.stack([np.bincount(ids, (hit - p)[:, y], len(index)) for y in range(n_labels)], 1) / len(ids)
        step = np.stack([np.bincount(flat, np.repeat(error[:, y], sizes), len(model.weights)) for y in range(n_labels)], 1)
        grad_w += step ** 2
        model.weights += (rate * step / np.sqrt(grad_w)).astype(np.float32)
        # Expected steps from language to language, from the filtered and the smoothed neighbours.
        shape = (len(word), -1, n_labels)
        before, after = filtered.reshape(shape)[:, :-1].reshape(-1, n_labels), p.reshape(shape)[:, 1:].reshape(-1, n_labels)
        expected = chains.change * (before.T @ (after / (before @ chains.change)))
        change = (pairs - expected) / len(ids)
        grad_t += change ** 2
        model.transitions += (rate * change / np.sqrt(grad_t)).astype(np.float32)
    return model


def training_sample(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, str]]:
    """``(text, lang)`` of at most ``per_language`` usable labelled documents of each language."""
    labelled = docs.where(usable & F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= per_language).select("doc_id"))
    ids = [r.doc_id for r in chosen.collect()]
    # However often an id repeats, one of its rows comes to the driver.
    one = F.min(F.struct("text", "lang")).alias("row")
    rows = labelled.where(F.col("doc_id").isin(ids)).groupBy("doc_id").agg(one).collect() if ids else []
    return [(r.row.text, r.row.lang) for r in sorted(rows)]


def identify_languages(docs: DataFrame, model: LanguageModel, label_words: bool = False) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text.

    ``score`` is the mean probability of the predicted language over the words
    with letters. Texts that are NULL or have no letter get ``und`` and 0; so
    does every text if the model knows no language. With ``label_words``, the
    column ``words`` lists the words with letters, in small letters and in
    order, each with the language it is most probably in.
    """
    schema = "doc_id long, lang_pred string, score double" + (", words array<struct<word: string, lang: string>>" if label_words else "")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table = model.emissions([])
        for whole in batches:
            for begin in range(0, whole.num_rows, 2048):
                batch = whole.slice(begin, 2048)
                texts = batch.column("text").to_pylist()
                words = [_letters_only(t) if t else [] for t in texts]
                new = list(set().union(*words).difference(known))
                if len(known) + len(new) > CACHE_SIZE:
                    known, table, new = {}, model.emissions([]), list(set().union(*words))
                known.update(zip(new, range(len(known), len(known) + len(new))))
                table = np.concatenate([table, model.emissions(new)])
                length = np.array([len(w) for w in words])
                factors = table[np.fromiter((known[x] for w in words for x in w), np.int64, int(length.sum()))]
                label, score, word_label = np.full(len(texts), -1), np.zeros(len(texts)), np.full(len(factors), -1)
                some = np.flatnonzero(length) if model.languages else []
                if len(some):
                    first = (np.cumsum(length) - length)[some]
                    chains = Chains(factors, model.transitions, first, length[some])
                    by_word = chains.smooth(chains.forward())
                    word_label = by_word.argmax(1)
                    mean = np.add.reduceat(by_word, first, dtype=float) / length[some][:, None]
                    label[some], score[some] = mean.argmax(1), np.minimum(mean.max(1), 1.0)
                name = lambda labels: pa.array([model.languages[i] if i >= 0 else UNDETERMINED for i in labels.tolist()], pa.string())
                columns = {"doc_id": batch.column("doc_id").cast(pa.int64()), "lang_pred": name(label), "score": pa.array(score)}
                if label_words:
                    flat = pa.StructArray.from_arrays([pa.array([x for w in words for x in w], pa.string()), name(word_label)], ["word", "lang"])
                    columns["words"] = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)], pa.int32()), flat)
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(predict, schema)
