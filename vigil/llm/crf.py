"""A linear-chain conditional random field with two labels, for whole batches.

The tokens of a batch form one long chain in which the first token of each
document forgets what came before.  The chain is folded into lanes of equal
length: one pass multiplies each lane's transfer matrices, the few lanes are
joined one after the other, and two more passes run all lanes side by side.
With two labels a message is a single number, the weight of label 1 over label 0.
"""

from __future__ import annotations

import numpy as np


def marginals(emission: np.ndarray, first: np.ndarray, arcs: np.ndarray):
    """The marginal of label 1 per token and the expected counts of label pairs.

    ``emission``: log weight of label 1 over label 0 per token; ``first``: whether a
    token starts a document; ``arcs``: 2 x 2 weights of label pairs."""
    n = len(emission)
    steps = max(1, int(np.ceil(np.sqrt(n))))
    lanes = -(-n // steps)
    fold = lambda x, rest: np.ascontiguousarray(np.concatenate(
        [x, np.full(steps * lanes - n, rest, x.dtype)]).reshape(lanes, steps).T)
    gain = fold(np.exp(np.clip(emission, -30, 30)), 1.0)
    start = fold(first, True)
    w00, w01, w10, w11 = (np.where(start, 1.0, w) for w in arcs.ravel())
    w01, w11 = w01 * gain, w11 * gain
    a, b, c, d = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)
    for t in range(steps):
        a, b = a * w00[t] + b * w10[t], a * w01[t] + b * w11[t]
        c, d = c * w00[t] + d * w10[t], c * w01[t] + d * w11[t]
        size = a + b + c + d
        a, b, c, d = a / size, b / size, c / size, d / size
    ahead, behind = np.ones(lanes), np.ones(lanes)
    for k in range(lanes - 1):
        ahead[k + 1] = (b[k] + d[k] * ahead[k]) / (a[k] + c[k] * ahead[k])
        behind[-2 - k] = (c[-1 - k] + d[-1 - k] * behind[-1 - k]) / (a[-1 - k] + b[-1 - k] * behind[-1 - k])
    left, right = np.empty((steps, lanes)), np.empty((steps, lanes))
    for t in range(steps):
        left[t] = ahead = (w01[t] + w11[t] * ahead) / (w00[t] + w10[t] * ahead)
        right[-1 - t] = behind
        behind = (w10[-1 - t] + w11[-1 - t] * behind) / (w00[-1 - t] + w01[-1 - t] * behind)
    unfold = lambda x: x.T.ravel()[:n]
    left, right = unfold(left), unfold(right)
    odds = left * right

    def pairs() -> np.ndarray:
        inner = np.flatnonzero(~first[1:])
        before, after = left[inner], right[inner + 1] * np.exp(np.clip(emission[inner + 1], -30, 30))
        x = np.array([arcs[0, 0] + 0 * after, arcs[0, 1] * after, arcs[1, 0] * before, arcs[1, 1] * before * after])
        return (x / x.sum(0)).sum(1)
    return odds / (1 + odds), pairs


def train(features: np.ndarray, words: np.ndarray, labels: np.ndarray, first: np.ndarray, size: int,
          rounds: int = 40, rate: float = 0.3, decay: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood weights per feature and per pair of labels (logarithms).

    ``features``: one row of feature numbers per distinct word; ``words``: the word
    of each token; ``labels``: its label, 0 or 1."""
    weights, arcs = np.zeros(size + 4), None
    slope, scale = np.zeros_like(weights), np.zeros_like(weights)
    inner = ~first[1:]
    seen = np.bincount(labels[:-1][inner] * 2 + labels[1:][inner], minlength=4)
    for step in range(1, rounds + 1):
        arcs = weights[-4:].reshape(2, 2)
        per_word = weights[features].sum(1)
        expected, pairs = marginals(per_word[words], first, np.exp(arcs))
        error = np.bincount(words, labels - expected, len(features))
        grad = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), size)
        grad = np.r_[grad, seen - pairs()] - decay * len(words) * weights
        # Adam, full batch
        slope = 0.9 * slope + 0.1 * grad
        scale = 0.99 * scale + 0.01 * grad ** 2
        weights += rate * (slope / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-3)
    return weights[:-4], np.exp(weights[-4:].reshape(2, 2))
