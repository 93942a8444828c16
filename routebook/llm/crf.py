"""A linear-chain conditional random field over two labels, in numpy.

Many sequences lie end to end in one array; ``first`` marks where each begins.
The probability of a labelling is proportional to the product of each item's
factor, exp(score) for label 1 and 1 for label 0, and of a factor for every
pair of neighbouring labels. Forward and backward messages run over blocks of
the array side by side: each block is first reduced to one 2 x 2 matrix, the
matrices are chained, and then all blocks are filled in at once. That is exact
and costs a few hundred array operations whatever the number of sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


def marginals(scores: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 for every item, and the expected number of each pair of neighbouring labels.

    ``pairs`` holds the 2 x 2 log factors of (previous label, label).
    """
    n = len(scores)
    if n == 0:
        return np.zeros(0), np.zeros((2, 2))
    length = max(8, int(np.sqrt(n) / 4))
    blocks = -(-n // length)
    pad = blocks * length - n
    one = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    lay = lambda x, fill: np.concatenate([x, np.full(pad, fill)]).reshape(blocks, length).T.copy()
    emit = np.stack([lay(1 - one, 0.5), lay(one, 0.5)])
    starts = lay(first.astype(bool), True)
    factor = np.exp(pairs)
    # step[i, j]: from label i to label j; where a sequence begins, the previous label has no say.
    step = np.where(starts, 1.0, factor[:, :, None, None]) * emit[None]

    whole = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, blocks)).copy()
    for t in range(length):
        whole = np.einsum("ijb,jkb->ikb", whole, step[:, :, t])
        whole /= whole.sum((0, 1))
    ahead, back = np.empty((2, blocks)), np.empty((2, blocks))
    row, column = np.array([0.5, 0.5]), np.array([0.5, 0.5])
    for b in range(blocks):
        ahead[:, b] = row
        row = row @ whole[:, :, b]
        row /= row.sum()
    for b in range(blocks - 1, -1, -1):
        back[:, b] = column
        column = whole[:, :, b] @ column
        column /= column.sum()

    forward = np.empty((length + 1, 2, blocks))
    forward[0] = ahead
    for t in range(length):
        message = np.einsum("ib,ijb->jb", forward[t], step[:, :, t])
        forward[t + 1] = message / message.sum(0)
    result, expected = np.empty((length, blocks)), np.zeros((2, 2))
    for t in range(length - 1, -1, -1):
        joint = forward[t][:, None] * step[:, :, t] * back[None]
        joint /= joint.sum((0, 1))
        result[t] = joint[:, 1].sum(0)
        expected += (joint * ~starts[t]).sum(2)
        back = np.einsum("ijb,jb->ib", step[:, :, t], back)
        back /= back.sum(0)
    return result.T.reshape(-1)[:n], expected


@dataclass
class Chain:
    """Fitted weights: of the features, and the log factors of neighbouring labels."""

    weights: np.ndarray
    pairs: np.ndarray


def fit(labels: np.ndarray, first: np.ndarray, size: int, score: Callable[[np.ndarray], np.ndarray],
        gather: Callable[[np.ndarray], np.ndarray], rounds: int = 60, rate: float = 0.3, ridge: float = 1e-4) -> Chain:
    """Maximise the penalised likelihood of labelled sequences by gradient ascent with adaptive steps.

    ``score`` turns ``size`` weights into one score for each item; ``gather``
    is its transpose and turns one number for each item into ``size`` sums.
    """
    n = max(len(labels), 1)
    seen = np.zeros((2, 2))
    inner = np.flatnonzero(~first.astype(bool))
    np.add.at(seen, (labels[inner - 1].astype(int), labels[inner].astype(int)), 1)
    x = np.zeros(size + 4)
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    for k in range(1, rounds + 1):
        p, expected = marginals(score(x[:size]), first, x[size:].reshape(2, 2))
        slope = np.concatenate([gather(labels - p), (seen - expected).reshape(-1)]) / n - ridge * x
        # Steps follow each weight's own scale, so rare but telling features learn as fast as common ones.
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        x += rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-9)
    return Chain(x[:size], x[size:].reshape(2, 2))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the constant."""
    x = np.column_stack([features, np.ones(len(labels))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - ridge * w
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return w


def logistic(features: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.column_stack([features, np.ones(len(features))]) @ w, -30, 30)))
