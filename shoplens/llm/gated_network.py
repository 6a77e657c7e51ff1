"""A small gated recurrent network over word ids, in numpy.

The output softmax is factored: first the class of the next word, then the word
within its class.  Documents run side by side in streams.  Training cuts the
gradient at the end of each window but carries the state on, and scoring
carries it through a whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Words the network tells apart, in CLASSES classes of CLASSES words.
CLASSES = 32
WORDS = CLASSES * CLASSES
HIDDEN = 16
WINDOW = 32
STREAMS = 256
RATE = 0.01

Weights = dict[str, np.ndarray]


def initial(frequency: np.ndarray, seed: int = 1) -> Weights:
    """Weights that start from the words' frequencies; the row after the last word stands for a text's start."""
    rng = np.random.default_rng(seed)
    by_class = np.log(np.maximum(frequency, 0.5)).reshape(CLASSES, CLASSES)
    within = np.log(np.exp(by_class).sum(axis=1))
    weights = {
        "input": rng.normal(0, 0.3, (WORDS + 1, 3 * HIDDEN)), "state": rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)),
        "class": rng.normal(0, 0.05, (HIDDEN, CLASSES)), "class_bias": within - within.max(),
        "word": rng.normal(0, 0.05, (CLASSES, HIDDEN, CLASSES)), "word_bias": by_class - within[:, None],
    }
    return {k: v.astype(np.float32) for k, v in weights.items()}


@dataclass
class _Streams:
    """Texts laid end to end in parallel streams: ids, which text each belongs to (-1: none), and where texts start."""

    ids: np.ndarray
    text: np.ndarray
    starts: np.ndarray


def _side_by_side(texts: list[np.ndarray], most: int) -> _Streams:
    total = sum(map(len, texts))
    count = int(np.clip(total // 2000, 1, most))
    loads, members = np.zeros(count, np.int64), [[] for _ in range(count)]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        k = int(loads.argmin())
        members[k].append(i)
        loads[k] += len(texts[i])
    steps = -(-int(loads.max()) // WINDOW) * WINDOW
    ids, text = np.zeros((steps, count), np.int16), np.full((steps, count), -1, np.int32)
    starts = np.zeros((steps, count), bool)
    for k, chosen in enumerate(members):
        at = 0
        for i in chosen:
            end = at + len(texts[i])
            ids[at:end, k], text[at:end, k], starts[at, k] = texts[i], i, True
            at = end
    return _Streams(ids, text, starts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _chosen_log(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log softmax of each column at its chosen row; sums over long rows are fast."""
    most = x.max(axis=0)
    return x[chosen, np.arange(x.shape[1])] - most - np.log(np.exp(x - most).sum(axis=0))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _forward(w: Weights, inputs: np.ndarray, starts: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each step of a window, and what the way back needs."""
    states, kept, n = [], [], HIDDEN
    for x, start in zip(inputs, starts, strict=True):
        h = h * ~start[:, None]
        a, g = w["input"][x], h @ w["state"]
        gates = _sigmoid(a[:, :2 * n] + g[:, :2 * n])
        z, r = gates[:, :n], gates[:, n:]
        new = np.tanh(a[:, 2 * n:] + r * g[:, 2 * n:])
        kept.append((h, z, r, new, g[:, 2 * n:]))
        h = new + z * (h - new)
        states.append(h)
    return np.array(states), kept


def _windows(s: _Streams) -> Iterator[tuple[np.ndarray, ...]]:
    before = np.vstack([np.full((1, s.ids.shape[1]), WORDS, np.int16), s.ids[:-1]])
    before = np.where(s.starts, WORDS, before)
    for at in range(0, len(s.ids), WINDOW):
        part = slice(at, at + WINDOW)
        yield before[part], s.starts[part], s.ids[part].ravel(), s.text[part].ravel()


def _by_class(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Classes and where their tokens lie, in tokens sorted by class."""
    ends = np.searchsorted(groups, np.arange(CLASSES + 1))
    for c in range(CLASSES):
        if ends[c] < ends[c + 1]:
            yield c, slice(ends[c], ends[c + 1])


def log_likelihood(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each whole text."""
    total = np.zeros(len(texts))
    if not texts:
        return total
    streams = _side_by_side(texts, STREAMS)
    h = np.zeros((streams.ids.shape[1], HIDDEN), np.float32)
    for inputs, starts, ids, text in _windows(streams):
        states, _ = _forward(w, inputs, starts, h)
        h = states[-1]
        real = np.flatnonzero(text >= 0)
        if not len(real):
            continue
        real = real[np.argsort(ids[real], kind="stable")]
        flat, (groups, places) = states.reshape(-1, HIDDEN)[real].T, np.divmod(ids[real], CLASSES)
        chance = _chosen_log(w["class"].T @ flat + w["class_bias"][:, None], groups)
        for c, part in _by_class(groups):
            chance[part] += _chosen_log(w["word"][c].T @ flat[:, part] + w["word_bias"][c][:, None], places[part])
        total += np.bincount(text[real], chance, len(texts))
    return total


def _gradient(w: Weights, inputs: np.ndarray, starts: np.ndarray, ids: np.ndarray, text: np.ndarray,
              h: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradient of the mean loss of a window, by backpropagation cut at its start, and the last state."""
    states, kept = _forward(w, inputs, starts, h)
    real = np.flatnonzero(text >= 0)
    real = real[np.argsort(ids[real], kind="stable")]
    flat, ids, scale = states.reshape(-1, HIDDEN)[real], ids[real], np.float32(1 / max(1, len(real)))
    groups, rows = ids // CLASSES, np.arange(len(real))
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    d = _softmax(flat @ w["class"] + w["class_bias"])
    d[rows, groups] -= 1
    d *= scale
    grad["class"], grad["class_bias"] = flat.T @ d, d.sum(axis=0)
    of_flat = d @ w["class"].T
    for c, part in _by_class(groups):
        d = _softmax(flat[part] @ w["word"][c] + w["word_bias"][c])
        d[rows[:len(d)], ids[part] % CLASSES] -= 1
        d *= scale
        grad["word"][c], grad["word_bias"][c] = flat[part].T @ d, d.sum(axis=0)
        of_flat[part] += d @ w["word"][c].T
    up = np.zeros((states.size // HIDDEN, HIDDEN), np.float32)
    up[real] = of_flat
    up, back, through = up.reshape(states.shape), np.zeros_like(h), np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
    for t in range(len(inputs) - 1, -1, -1):
        before, z, r, new, g = kept[t]
        dh = up[t] + back
        d_new = dh * (1 - z) * (1 - new * new)
        d_z, d_r = dh * (before - new) * z * (1 - z), d_new * g * r * (1 - r)
        inner = np.concatenate([d_z, d_r, d_new * r], axis=1)
        through[t] = np.concatenate([d_z, d_r, d_new], axis=1)
        grad["state"] += before.T @ inner
        back = (dh * z + inner @ w["state"].T) * ~starts[t][:, None]
    through, x = through.reshape(-1, 3 * HIDDEN), inputs.ravel()
    order = np.argsort(x, kind="stable")
    words, first = np.unique(x[order], return_index=True)
    grad["input"][words] = np.add.reduceat(through[order], first)
    return grad, states[-1]


def train(w: Weights, texts: list[np.ndarray], rate: float = RATE) -> Weights:
    """One pass over texts by truncated backpropagation through time, with Adam steps."""
    streams = _side_by_side(texts, STREAMS)
    w = {k: v.copy() for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    h = np.zeros((streams.ids.shape[1], HIDDEN), np.float32)
    for step, (inputs, starts, ids, text) in enumerate(_windows(streams), 1):
        grad, h = _gradient(w, inputs, starts, ids, text, h)
        for k, g in grad.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return w
