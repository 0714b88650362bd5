"""A character tagger in numpy: bidirectional LSTM with CRF transitions, trained from labelled spans.

Batches have one column for each window: arrays run (time, window, unit).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters with an input of their own; all others share one, and 0 is padding.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 @.+-()_%\n:/=\"',#[]"
_CODES = np.full(1 << 8, len(ALPHABET) + 1, np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(1, len(ALPHABET) + 1)


def codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CODES[np.minimum(points, 255)]


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _logsum(x, axis):
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights by name: character inputs, two LSTMs, tag scores and CRF transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, tags: int, size: int, hidden: int, seed: int) -> "Tagger":
        chance = np.random.default_rng(seed)
        normal = lambda *shape: chance.normal(0, 0.2, shape)
        weights = {"chars": normal(len(ALPHABET) + 2, size), "tag": normal(2 * hidden, tags), "tag0": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for way in "fb":
            weights |= {f"x{way}": normal(size, 4 * hidden), f"h{way}": normal(hidden, 4 * hidden), f"b{way}": np.repeat([0.0, 1.0, 0.0, 0.0], hidden)}
        return cls(weights)

    def _lstm(self, inputs, way):
        w, hidden = self.weights, len(self.weights[f"h{way}"])
        h = c = np.zeros((inputs.shape[1], hidden))
        kept, outputs = [], np.empty((*inputs.shape[:2], hidden))
        given = inputs @ w[f"x{way}"] + w[f"b{way}"]
        for t in range(len(inputs)) if way == "f" else reversed(range(len(inputs))):
            gates = given[t] + h @ w[f"h{way}"]
            i, f, o = (_sigmoid(gates[:, k * hidden : (k + 1) * hidden]) for k in range(3))
            g = np.tanh(gates[:, 3 * hidden :])
            before, last = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            kept.append((t, i, f, o, g, before, last, c))
            outputs[t] = h
        return outputs, kept

    def scores(self, chars: np.ndarray):
        """Tag scores (time, window, tag) and what the backward pass needs."""
        w = self.weights
        inputs = w["chars"][chars]
        (forward, kf), (backward, kb) = self._lstm(inputs, "f"), self._lstm(inputs, "b")
        states = np.concatenate([forward, backward], 2)
        return states @ w["tag"] + w["tag0"], (inputs, states, kf, kb)

    def marginals(self, scores: np.ndarray):
        """Log sums of all taggings' scores, and the probability of each tag at each place."""
        moves = self.weights["moves"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, len(scores)):
            alpha[t] = scores[t] + _logsum(alpha[t - 1][:, :, None] + moves, 1)
        for t in reversed(range(len(scores) - 1)):
            beta[t] = _logsum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _logsum(alpha[-1], 1)
        return total, alpha, beta, np.exp(alpha + beta - total[:, None])

    def gradients(self, chars: np.ndarray, tags: np.ndarray):
        """Mean loss of the labelled tags and its gradient by weight."""
        w, n = self.weights, chars.shape[1]
        scores, (inputs, states, kf, kb) = self.scores(chars)
        total, alpha, beta, chances = self.marginals(scores)
        hot = np.eye(scores.shape[2])[tags]
        loss = (total - (scores * hot).sum((0, 2)) - w["moves"][tags[:-1], tags[1:]].sum(0)).mean()
        pairs = np.exp(alpha[:-1, :, :, None] + w["moves"] + (scores + beta)[1:, :, None, :] - total[:, None, None])
        wrong = (chances - hot) / n
        grads = {"moves": (pairs.sum((0, 1)) - np.einsum("tni,tnj->ij", hot[:-1], hot[1:])) / n, "tag": np.einsum("tnh,tnk->hk", states, wrong), "tag0": wrong.sum((0, 1))}
        into = np.zeros_like(inputs)
        back = wrong @ w["tag"].T
        hidden = states.shape[2] // 2
        for way, kept, outer in (("f", kf, back[:, :, :hidden]), ("b", kb, back[:, :, hidden:])):
            gates = np.empty((*inputs.shape[:2], 4 * hidden))
            lasts = np.empty((*inputs.shape[:2], hidden))
            dh = dc = np.zeros((n, hidden))
            for t, i, f, o, g, before, last, c in reversed(kept):
                dh = dh + outer[t]
                flat = np.tanh(c)
                dc = dc + dh * o * (1 - flat**2)
                gates[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * flat * o * (1 - o), dc * i * (1 - g**2)], 1)
                lasts[t], dc = last, dc * f
                dh = gates[t] @ w[f"h{way}"].T
            grads |= {f"x{way}": np.einsum("tns,tng->sg", inputs, gates), f"h{way}": np.einsum("tnh,tng->hg", lasts, gates), f"b{way}": gates.sum((0, 1))}
            into += gates @ w[f"x{way}"].T
        grads["chars"] = np.zeros_like(w["chars"])
        np.add.at(grads["chars"], chars, into)
        return loss, grads

    def train(self, chars: np.ndarray, tags: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 0) -> list[float]:
        """Adam over random batches of labelled windows; returns the losses."""
        chance, losses = np.random.default_rng(seed), []
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = chance.integers(0, chars.shape[1], batch)
            loss, grads = self.gradients(chars[:, rows], tags[:, rows])
            losses.append(float(loss))
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                now = rate * (1 - 0.9 * step / steps)
                self.weights[k] -= now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return losses

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The best tagging of one sequence of scores (time, tag)."""
        moves, best, came = self.weights["moves"], scores[0], []
        for own in scores[1:]:
            ways = best[:, None] + moves
            came.append(ways.argmax(0))
            best = ways.max(0) + own
        path = [int(best.argmax())]
        for step in reversed(came):
            path.append(int(step[path[-1]]))
        return np.array(path[::-1])
