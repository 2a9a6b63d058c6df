"""A character tagger: a bidirectional LSTM whose outputs feed a CRF, written in numpy.

It is trained on windows of WINDOW characters with one tag each. Texts of any length are tagged through
overlapping windows: what the windows say about a character is averaged, with most weight to the window in
whose middle it lies, and the best sequence of tags is then found over the whole stretch of text at once.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
STEP = WINDOW // 2
HIDDEN = 16
#: Windows that go through the network together.
BATCH = 512

_WEIGHT = np.minimum(np.arange(WINDOW) + 1, np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]


def codes(text: str) -> np.ndarray:
    """Characters as numbers: ASCII as itself, 128 for all others."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128).astype(np.int64)


class CharTagger:
    """Tag 0 means that a character belongs to nothing."""

    def __init__(self, tags: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"in_f": (129, 4 * HIDDEN), "in_b": (129, 4 * HIDDEN), "re_f": (HIDDEN, 4 * HIDDEN), "re_b": (HIDDEN, 4 * HIDDEN)}
        shapes |= {"out": (2 * HIDDEN, tags), "bias": (tags,), "start": (tags,), "step": (tags, tags)}
        self.weights = {k: (draw.standard_normal(s) * 0.2).astype(np.float32) for k, s in shapes.items()}

    def fit(self, texts: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Minimise the negative log-likelihood of the tags with Adam. Both arrays have a row per window."""
        draw, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        power = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for at in range(0, len(order), batch):
                rows, step = order[at : at + batch], step + 1
                for k, g in self._gradients(texts[rows].T, tags[rows].T).items():
                    g = np.clip(g / len(rows), -1, 1)
                    mean[k] += 0.1 * (g - mean[k])
                    power[k] += 0.001 * (g * g - power[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(power[k] / (1 - 0.999**step)) + 1e-8)

    def tag(self, text: np.ndarray, where: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Tags of the stretches of text around the places ``where``: (first character, tags)."""
        if not len(where):
            return []
        last = max(0, (len(text) - 1) // STEP - 1)
        grid = where // STEP
        starts = np.unique(np.clip(np.concatenate([grid - 1, grid]), 0, last))
        padded = np.zeros((last + 2) * STEP, np.int64)
        padded[: len(text)] = text
        windows = padded[starts[:, None] * STEP + np.arange(WINDOW)]
        scores = np.concatenate([self.scores(windows[i : i + BATCH].T).transpose(1, 0, 2) for i in range(0, len(windows), BATCH)])
        found = []
        for run in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts) > 1) + 1):
            total = np.zeros(((len(run) + 1) * STEP, scores.shape[2]), np.float32)
            weight = np.zeros((len(total), 1), np.float32)
            for place, i in enumerate(run):
                total[place * STEP :][:WINDOW] += scores[i] * _WEIGHT
                weight[place * STEP :][:WINDOW] += _WEIGHT
            first = int(starts[run[0]]) * STEP
            found.append((first, self.best(total / weight)[: len(text) - first]))
        return found

    def scores(self, texts: np.ndarray) -> np.ndarray:
        """Scores of the tags; arrays have the characters of a window along their first axis."""
        w = self.weights
        ahead, _ = _lstm(w["in_f"][texts], w["re_f"])
        back, _ = _lstm(w["in_b"][texts[::-1]], w["re_b"])
        return np.concatenate([ahead, back[::-1]], axis=2) @ w["out"] + w["bias"]

    def best(self, scores: np.ndarray) -> np.ndarray:
        """The most likely sequence of tags (Viterbi)."""
        step = self.weights["step"]
        value, back = scores[0] + self.weights["start"], np.empty(scores.shape, np.int64)
        for t in range(1, len(scores)):
            options = value[:, None] + step
            back[t] = options.argmax(axis=0)
            value = options.max(axis=0) + scores[t]
        path = np.empty(len(scores), np.int64)
        path[-1] = value.argmax()
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = back[t, path[t]]
        return path

    def _gradients(self, texts: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        w, (length, n) = self.weights, texts.shape
        ahead, kept_f = _lstm(w["in_f"][texts], w["re_f"])
        back, kept_b = _lstm(w["in_b"][texts[::-1]], w["re_b"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        scores = states @ w["out"] + w["bias"]

        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0] + w["start"]
        for t in range(1, length):
            alpha[t] = _log_sum(alpha[t - 1][:, :, None] + w["step"], 1) + scores[t]
        for t in range(length - 2, -1, -1):
            beta[t] = _log_sum(w["step"] + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        error = np.exp(alpha + beta - total[None, :, None])
        pairs = np.exp(alpha[:-1, :, :, None] + w["step"] + (scores + beta)[1:, :, None, :] - total[None, :, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        error[np.arange(length)[:, None], np.arange(n), tags] -= 1

        grads = {"step": pairs, "start": error[0].sum(axis=0), "bias": error.sum(axis=(0, 1))}
        grads["out"] = np.einsum("tnh,tnk->hk", states, error)
        inner = error @ w["out"].T
        for side, kept, d, x in (("f", kept_f, inner[:, :, :HIDDEN], texts), ("b", kept_b, inner[::-1, :, HIDDEN:], texts[::-1])):
            gates, grads["re_" + side] = _lstm_back(d, kept, w["re_" + side])
            grads["in_" + side] = np.zeros_like(w["in_" + side])
            np.add.at(grads["in_" + side], x, gates)
        return grads


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _lstm(inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, tuple]:
    """States after each character; inputs are the characters' shares of the gates (keep, write, show, new)."""
    length, n, _ = inputs.shape
    states, cells = np.zeros((length + 1, n, HIDDEN), np.float32), np.zeros((length + 1, n, HIDDEN), np.float32)
    gates = np.empty_like(inputs)
    for t in range(length):
        z = inputs[t] + states[t] @ recurrent
        g = gates[t]
        g[:, : 3 * HIDDEN] = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
        g[:, 3 * HIDDEN :] = np.tanh(z[:, 3 * HIDDEN :])
        keep, write, show, new = np.split(g, 4, axis=1)
        cells[t + 1] = keep * cells[t] + write * new
        states[t + 1] = show * np.tanh(cells[t + 1])
    return states[1:], (states, cells, gates)


def _lstm_back(errors: np.ndarray, kept: tuple, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients with respect to the inputs and the recurrent weights."""
    states, cells, gates = kept
    out, weights = np.empty_like(gates), np.zeros_like(recurrent)
    d_state, d_cell = np.zeros_like(states[0]), np.zeros_like(cells[0])
    for t in range(len(gates) - 1, -1, -1):
        keep, write, show, new = np.split(gates[t], 4, axis=1)
        d_state = d_state + errors[t]
        bent = np.tanh(cells[t + 1])
        d_cell = d_cell + d_state * show * (1 - bent * bent)
        parts = (d_cell * cells[t] * keep * (1 - keep), d_cell * new * write * (1 - write), d_state * bent * show * (1 - show), d_cell * write * (1 - new * new))
        out[t] = np.concatenate(parts, axis=1)
        weights += states[t].T @ out[t]
        d_state, d_cell = out[t] @ recurrent.T, d_cell * keep
    return out, weights
