"""Document quality from a conditional random field over lines.

Every line is described by its own characters and words and by those of the
lines beside it. The field labels lines good or bad; it learns from labelled
documents, whose lines first take the document's label and then, within bad
documents, the label that the field itself finds likelier, since good prose
often precedes or follows junk. A new document's score comes from the
probabilities of its lines, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.llm import crf
from routebook.llm.common import per_text, table
from routebook.llm.labelled import held_out, labelled_sample

PER_CLASS = 3000
THRESHOLD = 0.3

# Kinds of bytes in UTF-8: capitals, digits, the punctuation of prose, other signs, blanks.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"-()", "!#$%&*+/<=>@[\\]^_`{|}~", " \t\r")
_KIND = np.zeros((256, len(KINDS)), np.float32)
for _i, _signs in enumerate(KINDS):
    _KIND[[ord(c) for c in _signs], _i] = 1


@dataclass
class QualityModel:
    """The centre and scale of each line feature, the field over lines, and the curve from good lines to a score."""

    centre: np.ndarray
    scale: np.ndarray
    chain: crf.Chain
    curve: np.ndarray


def _words(line: str) -> tuple[float, float, float, float]:
    """Number of words, and the shares of different words, of words that repeat the last one, and of one-letter words."""
    words = line.split()
    n = len(words)
    if not n:
        return 0.0, 1.0, 0.0, 0.0
    again = sum(map(str.__eq__, words, words[1:]))
    return float(n), len(set(words)) / n, again / n, sum(len(w) == 1 for w in words) / n


def describe(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that isn't blank, end to end; where texts begin; lines of each text; bytes of each line."""
    lines, sizes = [], np.empty(len(texts), int)
    for i, text in enumerate(texts):
        own = [x for x in text.split("\n") if x and not x.isspace()]
        sizes[i] = len(own)
        lines += own
    first = np.zeros(len(lines), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    if not lines:
        return np.zeros((0, 3 * 13 + 1)), first, sizes, np.zeros(0)
    coded = [x.encode("utf-8", "replace") for x in lines]
    length = np.fromiter(map(len, coded), float, len(coded))
    data = np.frombuffer(b"".join(coded), np.uint8)
    starts = (np.cumsum(length) - length).astype(int)
    shares = np.stack([np.add.reduceat(_KIND[:, k][data], starts) for k in range(len(KINDS))], 1) / length[:, None]
    words = np.array([_words(x) for x in lines])
    opened = np.array([x[0].islower() for x in lines], float)
    own = np.column_stack([
        shares, np.sqrt(shares[:, 3]), np.log1p(length), np.log1p(words[:, 0]), words[:, 1:],
        np.log(length / np.maximum(words[:, 0], 1)), opened])
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = own[first]  # the first and last lines are their own neighbours
    last = np.roll(first, -1)
    after[last] = own[last]
    return np.column_stack([own, before, after, np.ones(len(own))]), first, sizes, length


def _share(good: np.ndarray, length: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text: the log odds of its length-weighted share of good lines, and of its worst line."""
    ends = np.cumsum(sizes)
    sums = lambda x: np.concatenate([[0.0], np.cumsum(x)])[ends] - np.concatenate([[0.0], np.cumsum(x)])[ends - sizes]
    share = (sums(good * length) + 0.5) / (sums(length) + 1)
    odds = lambda x: np.log((x + 1e-3) / (1 - x + 1e-3))
    worst = np.ones(len(sizes))
    some = sizes > 0
    if some.any():
        worst[some] = np.minimum.reduceat(good, (ends - sizes)[some])
    return np.column_stack([odds(share), odds(worst), ~some])


def fit_quality(sample: pd.DataFrame) -> QualityModel:
    """Fit on (text, label, weight) rows. Without documents of both labels every score is the share of good ones."""
    labels = sample["label"].to_numpy(float)
    x, first, sizes, length = describe(list(sample["text"]))
    if not len(x) or labels.min(initial=1) == labels.max(initial=0):
        share = (labels.sum() + 0.1) / (len(labels) + 1) if len(labels) else 0.5
        width = 3 * 13 + 1
        return QualityModel(np.zeros(width), np.ones(width), crf.Chain(np.zeros(width), np.zeros((2, 2))),
                            np.array([0, 0, 0, np.log(share / (1 - share))]))
    centre, scale = x.mean(0), x.std(0) + 1e-3
    centre[-1], scale[-1] = 0, 1
    z = (x - centre) / scale
    document = np.repeat(labels, sizes)
    tags = document.copy()
    for _ in range(2):
        chain = crf.fit(tags, first, z.shape[1], lambda w: z @ w, lambda r: r @ z, rate=0.1)
        good, _ = crf.marginals(z @ chain.weights, first, chain.pairs)
        tags = np.where(document > 0, 1.0, (good > 0.5).astype(float))
    curve = crf.fit_logistic(_share(good, length, sizes), labels, sample["weight"].to_numpy(float))
    return QualityModel(centre, scale, chain, curve)


def quality_of(spark: SparkSession, model: QualityModel) -> Callable:
    """A column function from a text to (score, bad_lines).

    ``score`` runs from 0 to 1, higher for better texts; ``bad_lines`` counts
    the lines likelier bad than good. Texts without any words, null ones too,
    share one score that the sample decides.
    """
    sent = spark.sparkContext.broadcast(model)

    def begin() -> Callable[[list[str]], pd.DataFrame]:
        m = sent.value

        def work(texts: list[str]) -> pd.DataFrame:
            x, first, sizes, length = describe(texts)
            good, _ = crf.marginals(((x - m.centre) / m.scale) @ m.chain.weights, first, m.chain.pairs)
            bad = np.concatenate([[0], np.cumsum(good < 0.5)])
            ends = np.cumsum(sizes)
            return pd.DataFrame({"score": crf.logistic(_share(good, length, sizes), m.curve),
                                 "bad_lines": (bad[ends] - bad[ends - sizes]).astype(np.int64)})

        return work

    return per_text("score double, bad_lines long", begin)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score, decision and number of bad lines of every document."""
    docs = table(spark, folder, "documents")
    sample = labelled_sample(docs, table(spark, folder, "labels"), "quality", ~held_out(5, 0), PER_CLASS)
    judge = quality_of(spark, fit_quality(sample))
    return docs.select("doc_id", judge("text").alias("q")).select(
        "doc_id", held_out(5, 0).alias("held_out"), "q.score",
        (F.col("q.score") >= THRESHOLD).cast("int").alias("predicted"), "q.bad_lines")
