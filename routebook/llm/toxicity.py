"""Toxic spans and document scores from a conditional random field over words.

Only documents are labelled, so words are labelled first: inside a toxic
document a word counts as toxic when it, or one of its first letters' groups,
occurs in toxic documents far more often than in clean ones. The field learns
these labels from each word and its neighbours. For a new text it gives every
word the probability of being toxic; their squares add up to the document's
score, so that many unlikely words in a long text don't count as one likely word, and the likely words are returned as spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.llm import crf
from routebook.llm.common import per_text, table
from routebook.llm.labelled import held_out, labelled_sample

WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
PER_CLASS = 1000
THRESHOLD = 0.3
CACHED_WORDS = 300_000


def word_keys(word: str) -> list[str]:
    """What is known of a word: itself, and how it begins."""
    return [word] + [f"{word[:n]}*" for n in PREFIXES if len(word) > n]


class Kinds(dict):
    """The kind of each word: words with the same known keys are of one kind, and unknown words of kind 0."""

    def __init__(self, keys: dict[str, int]):
        super().__init__()
        self.keys_, self.kinds = keys, {(): 0}

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        have = tuple(self.keys_[k] for k in word_keys(word) if k in self.keys_)
        self[word] = kind = self.kinds.setdefault(have, len(self.kinds))
        return kind

    def table(self) -> np.ndarray:
        """One row for each kind, with a 1 for each key it has."""
        rows = np.zeros((len(self.kinds), len(self.keys_)), np.float32)
        for have, kind in self.kinds.items():
            rows[kind, list(have)] = 1
        return rows


@dataclass
class ToxicityModel:
    """Keys that have weights, the field over words, and the logistic curve from toxic words to a score."""

    keys: dict[str, int]
    chain: crf.Chain
    curve: np.ndarray


def _read(texts: list[str], kinds: Kinds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind of each word of all texts end to end, where texts begin, and the number of words of each."""
    parts, sizes = [], np.empty(len(texts), int)
    for i, text in enumerate(texts):
        words = WORD.findall(text.lower())
        sizes[i] = len(words)
        parts.append(np.fromiter(map(kinds.__getitem__, words), np.int32, len(words)))
    found = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    first = np.zeros(len(found), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    return found, first, sizes


def _around(found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kinds of the words before and after each word of the same text, else 0."""
    before, after = np.roll(found, 1), np.roll(found, -1)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return before, after


def _score(found: np.ndarray, first: np.ndarray, rows: np.ndarray, w: np.ndarray) -> np.ndarray:
    before, after = _around(found, first)
    k = rows.shape[1]
    return w[-1] + (rows @ w[:k])[found] + (rows @ w[k:2 * k])[before] + (rows @ w[2 * k:3 * k])[after]


def _total(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def _evidence(toxic_words: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(toxic_words, 0) + 1e-3)[:, None]


def telling_keys(toxic: Counter, clean: Counter) -> set[str]:
    """Keys whose share of toxic uses is above that of all keys by more than chance explains, even over this many keys."""
    share = sum(toxic.values()) / max(sum(toxic.values()) + sum(clean.values()), 1)
    needed = np.log(len(toxic) + 1) + 3
    marks = set()
    for key, n in toxic.items():
        own = n / (n + clean[key])
        if own > max(share, 0.8):
            chance = own * np.log(own / share) + (1 - own) * np.log(max(1 - own, 1e-12) / (1 - share))
            if (n + clean[key]) * chance > needed:
                marks.add(key)
    return marks


def _uses(texts: list[str]) -> Counter:
    """How many different words each key follows. Copies of a text add nothing, however many there are."""
    follows = set()
    for text in texts:
        words = WORD.findall(text.lower())
        follows.update(zip(words, words[1:]))
    uses = Counter(word for _, word in follows)
    for word, n in list(uses.items()):
        for key in word_keys(word)[1:]:
            uses[key] += n
    return uses


def fit_toxicity(sample: pd.DataFrame, common: int = 300) -> ToxicityModel:
    """Fit on (text, label, weight) rows.

    Telling keys and the ``common`` most frequent words have weights. Without
    documents of both labels, or without telling keys, every score is the
    share of toxic ones in the sample.
    """
    texts, labels = list(sample["text"]), sample["label"].to_numpy(float)
    toxic, clean = (_uses([t for t, x in zip(texts, labels) if x == label]) for label in (1, 0))
    marks = telling_keys(toxic, clean) if toxic and clean else set()
    usual = [k for k, _ in clean.most_common(4 * common) if not k.endswith("*")][:common]
    keys = {k: i for i, k in enumerate(sorted(marks.union(usual)))}
    if not marks:
        share = (labels @ sample["weight"].to_numpy(float) + 0.1) / (len(labels) + 1)
        return ToxicityModel({}, crf.Chain(np.array([-20.0]), np.zeros((2, 2))), np.array([0.0, np.log(share / (1 - share))]))
    kinds = Kinds(keys)
    found, first, sizes = _read(texts, kinds)
    rows = kinds.table()
    marked = rows[:, [keys[k] for k in sorted(marks)]].any(1)
    tags = (marked[found] & np.repeat(labels > 0, sizes)).astype(float)
    before, after = _around(found, first)

    def gather(x: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(f, x, len(rows)) @ rows for f in (found, before, after)] + [[x.sum()]])

    chain = crf.fit(tags, first, 3 * len(keys) + 1, lambda w: _score(found, first, rows, w), gather, rounds=40)
    p, _ = crf.marginals(_score(found, first, rows, chain.weights), first, chain.pairs)
    curve = crf.fit_logistic(_evidence(_total(p**2, sizes)), labels, sample["weight"].to_numpy(float))
    return ToxicityModel(keys, chain, curve)


def toxicity_of(spark: SparkSession, model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function from a text to (score, spans).

    ``score`` runs from 0 to 1; ``spans`` holds start, end and p of each likely
    toxic word. Null and empty texts have no spans and the score of a text
    without toxic words.
    """
    sent = spark.sparkContext.broadcast(model)

    def begin() -> Callable[[list[str]], pd.DataFrame]:
        m = sent.value
        kinds = Kinds(m.keys)

        def work(texts: list[str]) -> pd.DataFrame:
            found, first, sizes = _read(texts, kinds)
            p, _ = crf.marginals(_score(found, first, kinds.table(), m.chain.weights), first, m.chain.pairs)
            starts, likely = np.cumsum(sizes) - sizes, np.flatnonzero(p > 0.5)
            hits = np.split(likely, np.searchsorted(likely, starts[1:])) if texts else []
            return pd.DataFrame({"score": crf.logistic(_evidence(_total(p**2, sizes)), m.curve),
                                 "spans": [_spans(t, h - s, p[h]) for t, h, s in zip(texts, hits, starts)]})

        return work

    return per_text("score double, spans array<struct<start: int, end: int, p: double>>", begin)


def _spans(text: str, at: np.ndarray, p: np.ndarray) -> list[dict]:
    """Places in the text of its words number ``at``."""
    if not len(at):
        return []
    wanted = dict(zip(at.tolist(), p.tolist()))
    # Lower-casing can lengthen a text, so places are those of the words as written.
    return [{"start": m.start(), "end": m.end(), "p": wanted[i]} for i, m in enumerate(WORD.finditer(text)) if i in wanted]


def toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` documents of each label that aren't held out."""
    return fit_toxicity(labelled_sample(docs, labels, "toxic", ~held_out(4, 2), per_class))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score, decision and toxic spans of every document."""
    docs = table(spark, folder, "documents")
    judge = toxicity_of(spark, toxicity_model(docs, table(spark, folder, "labels")))
    return docs.select("doc_id", judge("text").alias("t")).select(
        "doc_id", held_out(4, 2).alias("held_out"), "t.score",
        (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), "t.spans")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns as they were."""
    judge = toxicity_of(docs.sparkSession, model)
    return docs.filter(judge("text")["score"] < threshold)
