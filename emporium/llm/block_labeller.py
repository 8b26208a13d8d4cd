"""A bidirectional LSTM in numpy that labels every item of a sequence.

One network reads a sequence forwards, one backwards, and a logistic layer
decides on each item from both, so every label can depend on the whole
sequence. Sequences of like length are run together, filled up with zeros."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Time by sequence by feature, and which places are filled."""
    x = np.zeros((max(map(len, sequences)), len(sequences), sequences[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, s in enumerate(sequences):
        x[: len(s), k] = s
        mask[: len(s), k] = 1
    return x, mask


class BlockLabeller:
    """``weights`` holds, for each direction, input, recurrent and bias
    weights of the four gates, and the output layer."""

    def __init__(self, features: int, hidden: int = 12, seed: int = 0, weights: dict | None = None):
        self.hidden = hidden
        rng = np.random.default_rng(seed)
        self.weights = weights or {
            f"{part}{way}": (rng.standard_normal(shape) * scale).astype(np.float32)
            for way in "fb"
            for part, shape, scale in (("x", (features, 4 * hidden), 0.2), ("h", (hidden, 4 * hidden), 0.2), ("b", (4 * hidden,), 0))
        } | {"out": np.zeros(2 * hidden + 1, np.float32)}

    def _forward(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        n, w = self.hidden, self.weights
        given = x @ w["x" + way] + w["b" + way]
        h = c = np.zeros((x.shape[1], n), np.float32)
        out, kept = np.zeros((*x.shape[:2], n), np.float32), []
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            z = given[t] + h @ w["h" + way]
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            m, before = mask[t][:, None], (h, c)
            c = m * (f * c + i * new)
            h = o * np.tanh(c)
            out[t] = h
            kept.append((t, i, f, o, new, c, before))
        return out, kept

    def _score(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
        runs = {way: self._forward(x, mask, way) for way in "fb"}
        both = np.concatenate((runs["f"][0], runs["b"][0]), 2)
        return _sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1]), both, runs

    def predict(self, sequences: list[np.ndarray], at_once: int = 20_000) -> list[np.ndarray]:
        """Probability of label 1 for each item of each sequence."""
        found: list = [np.zeros(0, np.float32)] * len(sequences)
        order = sorted((k for k in range(len(sequences)) if len(sequences[k])), key=lambda k: len(sequences[k]))
        while order:
            n = max(1, at_once // len(sequences[order[-1]]))
            group, order = order[-n:], order[:-n]
            p = self._score(*_padded([sequences[k] for k in group]))[0]
            for column, k in enumerate(group):
                found[k] = p[: len(sequences[k]), column]
        return found

    def _slopes(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, both, runs = self._score(x, mask)
        d = (p - y) * mask / mask.sum()
        slopes = {"out": np.append((both * d[..., None]).sum((0, 1)), d.sum())}
        for k, way in enumerate("fb"):
            n = self.hidden
            to_h = d[..., None] * self.weights["out"][k * n : (k + 1) * n]
            dz, dh, dc = np.zeros((*x.shape[:2], 4 * n), np.float32), 0, 0
            recurrent = np.zeros_like(self.weights["h" + way])
            for t, i, f, o, new, c, (h0, c0) in reversed(runs[way][1]):
                dh, bent = dh + to_h[t], np.tanh(c)
                dc = (dc + dh * o * (1 - bent**2)) * mask[t][:, None]
                dz[t] = np.concatenate((dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)), 1)
                recurrent += h0.T @ dz[t]
                dh, dc = dz[t] @ self.weights["h" + way].T, dc * f
            slopes |= {"x" + way: np.tensordot(x, dz, ((0, 1), (0, 1))), "h" + way: recurrent, "b" + way: dz.sum((0, 1))}
        return slopes

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], steps: int = 250, batch: int = 32, rate: float = 0.02) -> None:
        """Adam over random batches of labelled sequences."""
        rng = np.random.default_rng(1)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(sequences), batch)
            x, mask = _padded([sequences[k] for k in chosen])
            y = _padded([labels[k][:, None] for k in chosen])[0][..., 0]
            for k, slope in self._slopes(x, mask, y).items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                step_size = rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                self.weights[k] = (self.weights[k] - step_size * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
