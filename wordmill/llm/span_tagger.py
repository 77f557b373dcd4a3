"""A small character tagger in NumPy: bidirectional LSTM emissions, CRF transitions.

Characters enter as one of a few classes, so the first layer is a table lookup.
Training and tagging work on many windows of equal length at once; tag 0 means
outside of any span, class 0 is padding.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(classes: np.ndarray, enter: np.ndarray, recur: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (steps x windows x units) and what the backward pass needs."""
    units = len(recur)
    h = c = np.zeros((classes.shape[1], units), enter.dtype)
    states, memory = [], []
    for step in classes:
        gates = enter[step] + h @ recur
        gate = _sigmoid(gates[:, :3 * units])
        new = np.tanh(gates[:, 3 * units:])
        i, f, o = gate[:, :units], gate[:, units:2 * units], gate[:, 2 * units:]
        before, c = c, f * c + i * new
        squashed = np.tanh(c)
        memory.append((i, f, o, new, before, squashed, h))
        h = o * squashed
        states.append(h)
    return np.stack(states), memory


def _lstm_gradient(classes, enter, recur, memory, upstream) -> tuple[np.ndarray, np.ndarray]:
    d_enter, d_recur = np.zeros_like(enter), np.zeros_like(recur)
    dh = dc = np.zeros_like(upstream[0])
    for t in range(len(classes) - 1, -1, -1):
        i, f, o, new, before, squashed, h = memory[t]
        dh = dh + upstream[t]
        dc = dc + dh * o * (1 - squashed**2)
        d = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
        np.add.at(d_enter, classes[t], d)
        d_recur += h.T @ d
        dh, dc = d @ recur.T, dc * f
    return d_enter, d_recur


def _emissions(classes: np.ndarray, w: Weights) -> tuple[np.ndarray, tuple]:
    ahead, a = _lstm(classes, w["enter_ahead"], w["recur_ahead"])
    back, b = _lstm(classes[::-1], w["enter_back"], w["recur_back"])
    both = np.concatenate([ahead, back[::-1]], axis=2)
    return both @ w["out"] + w["bias"], (both, a, b)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _gradient(classes: np.ndarray, tags: np.ndarray, w: Weights) -> Weights:
    """Gradient of the mean negative log-likelihood of the tags."""
    scores, (both, a, b) = _emissions(classes, w)
    steps, n, n_tags = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + w["moves"], 1)
    for t in range(steps - 2, -1, -1):
        back[t] = _log_sum(w["moves"] + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    hot = np.eye(n_tags, dtype=scores.dtype)[tags]
    d_scores = (np.exp(ahead + back - total[:, None]) - hot) / n
    pairs = ahead[:-1, :, :, None] + w["moves"] + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]
    d = {"moves": (np.exp(pairs).sum((0, 1)) - np.einsum("tni,tnj->ij", hot[:-1], hot[1:])) / n,
         "out": np.einsum("tnh,tnk->hk", both, d_scores), "bias": d_scores.sum((0, 1))}
    upstream = d_scores @ w["out"].T
    units = len(w["recur_ahead"])
    d["enter_ahead"], d["recur_ahead"] = _lstm_gradient(classes, w["enter_ahead"], w["recur_ahead"], a, upstream[:, :, :units])
    d["enter_back"], d["recur_back"] = _lstm_gradient(classes[::-1], w["enter_back"], w["recur_back"], b, upstream[::-1, :, units:])
    return d


def train(classes: np.ndarray, tags: np.ndarray, n_classes: int, n_tags: int, units: int = 12,
          epochs: int = 12, batch: int = 64, rate: float = 0.02, seed: int = 1) -> Weights:
    """Fit the tagger on windows (windows x length) of classes and tags, by Adam."""
    random = np.random.default_rng(seed)
    shapes = {"enter_ahead": (n_classes, 4 * units), "recur_ahead": (units, 4 * units), "enter_back": (n_classes, 4 * units),
              "recur_back": (units, 4 * units), "out": (2 * units, n_tags), "bias": (n_tags,), "moves": (n_tags, n_tags)}
    w = {name: random.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
    mean, square, step = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}, 0
    for epoch in range(epochs):
        order = random.permutation(len(classes))
        for i in range(0, len(order), batch):
            chosen, step = order[i:i + batch], step + 1
            pace = rate * (1 - epoch / epochs)
            for name, d in _gradient(classes[chosen].T, tags[chosen].T, w).items():
                d = np.clip(d, -5, 5)
                mean[name] = 0.9 * mean[name] + 0.1 * d
                square[name] = 0.99 * square[name] + 0.01 * d * d
                w[name] = w[name] - (pace * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return w


def tag(classes: np.ndarray, w: Weights) -> np.ndarray:
    """Best tag sequence of each window (windows x length), by Viterbi."""
    scores, _ = _emissions(classes.T, w)
    best, choices = scores[0], []
    for step in scores[1:]:
        paths = best[:, :, None] + w["moves"]
        choices.append(paths.argmax(1))
        best = paths.max(1) + step
    tags = [best.argmax(1)]
    for choice in reversed(choices):
        tags.append(np.take_along_axis(choice, tags[-1][:, None], 1)[:, 0])
    return np.stack(tags[::-1], axis=1)
