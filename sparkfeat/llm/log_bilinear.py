"""A log-bilinear model of the next word, trained by noise-contrastive estimation with array operations.

The two words before a word add up to a state. The state gives the probability of the word's class, and then that of the
word among the members of its class, so that a probability needs about twice the square root of the vocabulary's size in
products instead of all of it, and the probabilities of all words still sum to 1.

All weights are rows of one matrix, so that parts of it can be learned from different texts and averaged row by row.
"""

from __future__ import annotations

import numpy as np

DIMENSIONS = 24
BATCH = 4096
NOISE_WORDS = 3  # drawn from a word's class, for each word
NOISE_CLASSES = 100.0  # there are few enough classes to take the expectation over them instead of samples
RATE = 0.15


class Vocabulary:
    """Words by descending count, cut into classes of consecutive words; a class holds about as much as any other.

    The number after the last word stands for the start of a text. It occurs in contexts only.
    """

    def __init__(self, counts: np.ndarray):
        self.size = n = len(counts)
        weight = np.cumsum(np.sqrt(counts + 0.5))
        wanted = int(np.ceil(np.sqrt(n)))
        self.bounds = np.unique(np.concatenate([[0], np.searchsorted(weight, weight[-1] * np.arange(1, wanted) / wanted) + 1, [n]])).clip(max=n)
        self.classes = len(self.bounds) - 1
        self.of = np.repeat(np.arange(self.classes), np.diff(self.bounds))
        self.mass = np.concatenate([[0.0], np.cumsum(counts + 0.5)])
        inside = np.diff(self.mass[self.bounds])
        self.share = (np.diff(self.mass) / inside[self.of]).astype(np.float32)  # of a word in its class
        self.class_share = (inside / self.mass[-1]).astype(np.float32)
        self.far, self.words, self.heads = n + 1, 2 * n + 2, 3 * n + 2  # first rows after the vectors of the word before
        self.rows = self.heads + self.classes

    def start(self) -> np.ndarray:
        """Weights that give every word its share of the counts, whatever comes before it."""
        weights = np.zeros((self.rows, DIMENSIONS + 1), np.float32)
        weights[: self.words, :-1] = np.random.default_rng(3).normal(0, 0.3, (self.words, DIMENSIONS))
        weights[self.words : self.heads, -1] = np.log(self.share)
        weights[self.heads :, -1] = np.log(self.class_share)
        return weights


def contexts(words: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word and the one before that; ``first`` are the places where texts start."""
    before, earlier = np.roll(words, 1), np.roll(words, 2)
    before[first] = earlier[first] = start
    second = first + 1
    earlier[second[second < len(words)]] = start
    return before, earlier


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(-x, -60, 60)))


class Learner:
    """Learns from one text after another, starting from given weights. ``seen`` counts how often a row was changed."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self.v, self.weights = vocabulary, weights.copy()
        self.seen = np.zeros(len(weights), np.int64)
        self.slopes = np.full(len(weights), 1e-2, np.float32)
        self.draw = np.random.default_rng(5)

    def learn(self, words: np.ndarray, first: np.ndarray) -> None:
        before, earlier = contexts(words, first, self.v.size)
        mixed = self.draw.permutation(len(words))
        for at in range(0, len(words), BATCH):
            here = mixed[at : at + BATCH]
            self._step(words[here], before[here], earlier[here] + self.v.far)

    def _step(self, word: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        v, w = self.v, self.weights
        state = w[near, :-1] + w[far, :-1]
        own = v.of[word]
        # classes: is a class the one that followed, or noise?
        heads = w[v.heads :]
        noise = NOISE_CLASSES * v.class_share
        real = _chance(state @ heads[:, :-1].T + heads[:, -1] - np.log(noise))
        slope = real * noise
        each = np.arange(len(word))
        slope[each, own] -= 1 - real[each, own]
        back = slope @ heads[:, :-1]
        self._change(np.arange(v.heads, v.rows), np.column_stack([slope.T @ state, slope.sum(0)]), np.bincount(own, minlength=v.classes))
        # words: the one that followed, and noise from the same class
        low, high = v.mass[v.bounds[own]], v.mass[v.bounds[own + 1]]
        drawn = np.searchsorted(v.mass, low[:, None] + (high - low)[:, None] * self.draw.random((len(word), NOISE_WORDS)), "right") - 1
        tried = np.column_stack([word, np.clip(drawn, v.bounds[own][:, None], v.bounds[own + 1][:, None] - 1)])
        found = w[tried + v.words]
        slope = _chance(np.einsum("bd,bkd->bk", state, found[:, :, :-1]) + found[:, :, -1] - np.log(NOISE_WORDS * v.share[tried]))
        slope[:, 0] -= 1
        back += np.einsum("bk,bkd->bd", slope, found[:, :, :-1])
        full = np.column_stack([state, np.ones(len(word), np.float32)])
        back = np.column_stack([back, np.zeros(len(word), np.float32)])
        for rows, slopes, times in ((near, back, None), (far, back, None), (tried.ravel() + v.words, full, slope.ravel())):
            order = np.argsort(rows)
            rows = rows[order]
            cuts = np.flatnonzero(np.diff(rows, prepend=-1))
            slopes = slopes[order] if times is None else slopes[order // tried.shape[1]] * times[order, None]
            self._change(rows[cuts], np.add.reduceat(slopes, cuts), np.diff(np.append(cuts, len(rows))))

    def _change(self, rows: np.ndarray, slopes: np.ndarray, times: np.ndarray) -> None:
        self.slopes[rows] += np.square(slopes).mean(1)
        self.weights[rows] -= RATE * slopes / np.sqrt(self.slopes[rows])[:, None]
        self.seen[rows] += times


def _of_each(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The normalised log-probability of one column of each row."""
    scores -= scores.max(1, keepdims=True)
    return scores[np.arange(len(own)), own] - np.log(np.exp(scores).sum(1))


def log_probabilities(v: Vocabulary, weights: np.ndarray, words: np.ndarray, before: np.ndarray, earlier: np.ndarray, size: int = 1 << 15) -> np.ndarray:
    """The natural logarithm of each word's probability after the two words before it."""
    out = np.zeros(len(words))
    for at in range(0, len(words), size):
        word = words[at : at + size]
        state = weights[before[at : at + size], :-1] + weights[earlier[at : at + size] + v.far, :-1]
        own, heads = v.of[word], weights[v.heads :]
        part = _of_each(state @ heads[:, :-1].T + heads[:, -1], own).astype(np.float64)
        order = np.argsort(own, kind="stable")
        cuts = np.searchsorted(own[order], np.arange(v.classes + 1))
        for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(v.bounds) > 1)):
            rows, (a, b) = order[cuts[k] : cuts[k + 1]], v.bounds[k : k + 2]
            members = weights[v.words + a : v.words + b]
            part[rows] += _of_each(state[rows] @ members[:, :-1].T + members[:, -1], word[rows] - a)
        out[at : at + size] = part
    return out
