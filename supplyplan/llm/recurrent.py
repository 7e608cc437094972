"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


@dataclass
class RecurrentClassifier:
    """Scores sequences of vectors, given as (steps, sequences, inputs)."""

    parameters: Parameters
    hidden: int

    @classmethod
    def start(cls, inputs: int, hidden: int, seed: int = 0) -> RecurrentClassifier:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        parameters = {"attend": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}
        for way in ("forth", "back"):
            parameters |= {f"{way}_in": draw(inputs, 3 * hidden), f"{way}_state": draw(hidden, 3 * hidden),
                           f"{way}_bias": np.zeros(3 * hidden, np.float32)}
        return cls(parameters, hidden)

    def _read(self, x: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """State after each step in one direction, and what the gradient needs if ``keep``."""
        p, n = self.parameters, self.hidden
        driven = x @ p[f"{way}_in"] + p[f"{way}_bias"]
        states, state, kept = np.empty((*x.shape[:2], n), np.float32), np.zeros((x.shape[1], n), np.float32), []
        for step in range(len(x)) if way == "forth" else reversed(range(len(x))):
            recurrent = state @ p[f"{way}_state"]
            gates = _sigmoid(driven[step, :, :2 * n] + recurrent[:, :2 * n])
            stay, reset = gates[:, :n], gates[:, n:]
            fresh = np.tanh(driven[step, :, 2 * n:] + reset * recurrent[:, 2 * n:])
            if keep:
                kept.append((step, state, stay, reset, fresh, recurrent[:, 2 * n:]))
            state = fresh + stay * (state - fresh)
            states[step] = state
        return states, kept

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = states @ self.parameters["attend"]
        weights = np.exp(weights - weights.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("ts,tsh->sh", weights, states)
        return weights, pooled, pooled @ self.parameters["out"] + self.parameters["bias"]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each sequence."""
        return self._pool(np.concatenate([self._read(x, way, False)[0] for way in ("forth", "back")], axis=2))[2]

    def gradients(self, x: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> Parameters:
        """Of the weighted mean log loss."""
        p, n = self.parameters, self.hidden
        read = {way: self._read(x, way, True) for way in ("forth", "back")}
        states = np.concatenate([read["forth"][0], read["back"][0]], axis=2)
        attention, pooled, scores = self._pool(states)
        error = ((_sigmoid(scores) - labels) * weight / weight.sum()).astype(np.float32)
        gradient = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * p["out"]
        to_weight = attention * (np.einsum("tsh,sh->ts", states, to_pooled) - (pooled * to_pooled).sum(axis=1))
        gradient["attend"] = np.einsum("ts,tsh->h", to_weight, states)
        to_states = attention[:, :, None] * to_pooled + to_weight[:, :, None] * p["attend"]
        for way, part in (("forth", slice(0, n)), ("back", slice(n, 2 * n))):
            to_driven, to_recurrent = np.zeros((*x.shape[:2], 3 * n), np.float32), np.zeros((n, 3 * n), np.float32)
            later = np.zeros((x.shape[1], n), np.float32)
            for step, state, stay, reset, fresh, recurrent in reversed(read[way][1]):
                later = later + to_states[step, :, part]
                to_fresh = later * (1 - stay) * (1 - fresh**2)
                to_stay = later * (state - fresh) * stay * (1 - stay)
                to_reset = to_fresh * recurrent * reset * (1 - reset)
                to_driven[step] = np.concatenate([to_stay, to_reset, to_fresh], axis=1)
                through = np.concatenate([to_stay, to_reset, to_fresh * reset], axis=1)
                to_recurrent += state.T @ through
                later = later * stay + through @ p[f"{way}_state"].T
            gradient |= {f"{way}_in": np.einsum("tsi,tsh->ih", x, to_driven), f"{way}_state": to_recurrent,
                         f"{way}_bias": to_driven.sum(axis=(0, 1))}
        return gradient

    def fit(self, x: np.ndarray, labels: np.ndarray, weight: np.ndarray, steps: int = 200, batch: int = 192,
            rate: float = 0.02, seed: int = 0) -> None:
        """Adam on random batches."""
        random = np.random.default_rng(seed)
        mean = {name: np.zeros_like(value) for name, value in self.parameters.items()}
        square = {name: np.zeros_like(value) for name, value in self.parameters.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(labels), min(batch, len(labels)))
            for name, slope in self.gradients(x[:, rows], labels[rows], weight[rows]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                self.parameters[name] = (self.parameters[name] - rate * (1 - step / (steps + 1)) * change).astype(np.float32)
