"""A small character tagger in numpy: LSTM cells in both directions under a CRF.

Sequences are rows of symbol numbers, all of one length; tags are numbers too.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _lstm(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of (time, row, feature) input, and what the way back needs."""
    size = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], size), x.dtype)
    states, steps = np.empty((*x.shape[:2], size), x.dtype), []
    for t in range(len(x)):
        joined = np.hstack([x[t], h])
        gates = joined @ w + b
        opened = _sigmoid(gates[:, : 3 * size])
        new = np.tanh(gates[:, 3 * size :])
        keep, write, show = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
        before, c = c, keep * c + write * new
        shown = np.tanh(c)
        h = states[t] = show * shown
        steps.append((joined, before, keep, write, show, new, shown))
    return states, steps


def _lstm_back(d_states: np.ndarray, steps: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the input, the weights and the bias."""
    size = w.shape[1] // 4
    features = w.shape[0] - size
    d_x = np.empty((*d_states.shape[:2], features), w.dtype)
    d_w, d_b = np.zeros_like(w), np.zeros(w.shape[1], w.dtype)
    d_h = d_c = np.zeros(d_states.shape[1:], w.dtype)
    for t in reversed(range(len(steps))):
        joined, before, keep, write, show, new, shown = steps[t]
        d_h = d_h + d_states[t]
        d_c = d_c + d_h * show * (1 - shown**2)
        d_gates = np.hstack(
            [d_c * before * keep * (1 - keep), d_c * new * write * (1 - write), d_h * shown * show * (1 - show), d_c * write * (1 - new**2)]
        )
        d_w += joined.T @ d_gates
        d_b += d_gates.sum(axis=0)
        d_joined = d_gates @ w.T
        d_x[t], d_h = d_joined[:, :features], d_joined[:, features:]
        d_c = d_c * keep
    return d_x, d_w, d_b


class Tagger:
    """Tags of symbol sequences; ``fit`` learns them from tagged sequences."""

    def __init__(self, symbols: int, tags: int, features: int = 12, hidden: int = 20, seed: int = 1):
        draw = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {
            "symbol": weights(symbols, features) * np.float32(np.sqrt(symbols)) / 2,
            "ahead": weights(features + hidden, 4 * hidden),
            "ahead_bias": np.zeros(4 * hidden, np.float32),
            "back": weights(features + hidden, 4 * hidden),
            "back_bias": np.zeros(4 * hidden, np.float32),
            "out": weights(2 * hidden, tags),
            "out_bias": np.zeros(tags, np.float32),
            "next": np.zeros((tags, tags), np.float32),
        }
        self.draw = draw

    def _scores(self, rows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each tag at each (time, row)."""
        p, x = self.p, self.p["symbol"][rows.T]
        ahead, steps = _lstm(x, p["ahead"], p["ahead_bias"])
        back, back_steps = _lstm(x[::-1], p["back"], p["back_bias"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ p["out"] + p["out_bias"], (states, steps, back_steps)

    def loss(self, rows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradients."""
        p, gold = self.p, tags.T
        scores, (states, steps, back_steps) = self._scores(rows)
        length, count, _ = scores.shape
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, length):
            forward[t] = scores[t] + _log_sum(forward[t - 1][:, :, None] + p["next"], 1)
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum(p["next"] + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        total = _log_sum(forward[-1], 1)
        times, places = np.arange(length)[:, None], np.arange(count)[None]
        gold_score = scores[times, places, gold].sum(axis=0) + p["next"][gold[:-1], gold[1:]].sum(axis=0)

        d_scores = np.exp(forward + backward - total[None, :, None])
        d_scores[times, places, gold] -= 1
        pairs = forward[:-1, :, :, None] + p["next"] + (scores[1:] + backward[1:])[:, :, None, :] - total[None, :, None, None]
        d_next = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(d_next, (gold[:-1], gold[1:]), 1)
        d_scores /= count

        hidden = states.shape[2] // 2
        d_states = d_scores @ p["out"].T
        d_x, d_ahead, d_ahead_bias = _lstm_back(d_states[:, :, :hidden], steps, p["ahead"])
        d_back_x, d_back, d_back_bias = _lstm_back(d_states[::-1, :, hidden:], back_steps, p["back"])
        d_symbol = np.zeros_like(p["symbol"])
        np.add.at(d_symbol, rows.T, d_x + d_back_x[::-1])
        return float((total - gold_score).mean()), {
            "symbol": d_symbol,
            "ahead": d_ahead,
            "ahead_bias": d_ahead_bias,
            "back": d_back,
            "back_bias": d_back_bias,
            "out": np.tensordot(states, d_scores, ((0, 1), (0, 1))),
            "out_bias": d_scores.sum(axis=(0, 1)),
            "next": d_next / count,
        }

    def fit(self, rows: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.01) -> None:
        """Adam with a falling rate."""
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            some = self.draw.integers(0, len(rows), batch)
            _, slopes = self.loss(rows[some], tags[some])
            now = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, slope in slopes.items():
                slope = np.clip(slope, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                self.p[k] = (self.p[k] - now * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)

    def tag(self, rows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row."""
        scores, _ = self._scores(rows)
        best, came_from = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.p["next"]
            came_from[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.empty(rows.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = came_from[t][np.arange(len(rows)), tags[:, t]]
        return tags
