"""Small networks for one-step forecasts, one per series and many side by side.

``mlp`` has two layers of 50 ReLU units; ``lstm`` has 50 LSTM units that see a single time step,
so that only the input, candidate and output gates matter.  Both minimise squared error with Adam
over a fixed number of shuffled epochs.  Every array has a leading axis for the series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

UNITS = 50
BATCH = {"mlp": 16, "lstm": 1}
RATE, FADE_MEAN, FADE_SQUARE, EPSILON = 0.001, 0.9, 0.999, 1e-7


def _turned(a: np.ndarray) -> np.ndarray:
    return np.swapaxes(a, -1, -2)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def _layers(network: str, inputs: int) -> dict[str, tuple[int, int]]:
    if network == "mlp":
        return {"first": (inputs, UNITS), "second": (UNITS, UNITS), "out": (UNITS, 1)}
    return {"input": (inputs, UNITS), "candidate": (inputs, UNITS), "output": (inputs, UNITS), "out": (UNITS, 1)}


def _start(network: str, inputs: int, rngs: list[np.random.Generator]) -> dict[str, np.ndarray]:
    """Uniform weights scaled by the layer's width; the last row of each layer is its bias, 0."""
    weights = {}
    for name, (wide, out) in _layers(network, inputs).items():
        limit = np.sqrt(6.0 / (wide + out))
        weights[name] = np.stack([np.vstack([r.uniform(-limit, limit, (wide, out)), np.zeros(out)]) for r in rngs])
    return weights


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((*x.shape[:-1], 1))], axis=-1)


def _forward(network: str, w: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, tuple]:
    x = _with_one(x)
    if network == "mlp":
        first = _with_one(np.maximum(x @ w["first"], 0))
        last = _with_one(np.maximum(first @ w["second"], 0))
        seen = x, first, last
    else:
        gates = _sigmoid(x @ w["input"]), np.tanh(x @ w["candidate"]), _sigmoid(x @ w["output"])
        last = _with_one(gates[2] * np.tanh(gates[0] * gates[1]))
        seen = x, gates, last
    return (last @ w["out"])[..., 0], seen


def _gradients(network: str, w: dict[str, np.ndarray], seen: tuple, slope: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the loss, given its ``slope`` at each prediction."""
    x, middle, last = seen
    slope = slope[..., None]
    found = {"out": _turned(last) @ slope}
    back = slope @ _turned(w["out"][:, :-1])
    if network == "mlp":
        back = back * (last[..., :-1] > 0)
        found["second"] = _turned(middle) @ back
        found["first"] = _turned(x) @ (back @ _turned(w["second"][:, :-1]) * (middle[..., :-1] > 0))
        return found
    enter, candidate, leave = middle
    state = np.tanh(enter * candidate)
    cell = back * leave * (1 - state * state)
    found["input"] = _turned(x) @ (cell * candidate * enter * (1 - enter))
    found["candidate"] = _turned(x) @ (cell * enter * (1 - candidate * candidate))
    found["output"] = _turned(x) @ (back * state * leave * (1 - leave))
    return found


def _batches(sizes: np.ndarray, batch: int, rngs: list[np.random.Generator]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One epoch: per step the sample numbers of every series and which of them count."""
    steps = -(-sizes.max() // batch)
    order = np.zeros((len(sizes), steps * batch), int)
    for row, size, rng in zip(order, sizes, rngs):
        row[:size] = rng.permutation(size)
    for start in range(0, steps * batch, batch):
        yield order[:, start:start + batch], np.arange(start, start + batch) < sizes[:, None]


def train(network: str, x: np.ndarray, y: np.ndarray, sizes: np.ndarray, seeds: list[int],
          epochs: int = 20) -> dict[str, np.ndarray]:
    """Weights of one network per series, from samples ``x`` (series, sample, input) and ``y``
    (series, sample), of which the first ``sizes`` of each series count.

    A series' network depends on its own samples and seed alone.
    """
    rngs = [np.random.default_rng(seed) for seed in seeds]
    w = _start(network, x.shape[2], rngs)
    means, squares = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    taken, rows = np.zeros((len(x), 1, 1)), np.arange(len(x))[:, None]
    for _ in range(epochs):
        for picked, counts in _batches(sizes, BATCH[network], rngs):
            predicted, seen = _forward(network, w, x[rows, picked])
            here = counts.sum(axis=1, keepdims=True)
            slope = 2.0 * (predicted - y[rows, picked]) * counts / np.maximum(here, 1)
            # Shorter series are done earlier in each epoch and stay as they are until the next.
            active = here[..., None] > 0
            taken = taken + active
            step = np.maximum(taken, 1)
            rate = RATE * np.sqrt(1 - FADE_SQUARE ** step) / (1 - FADE_MEAN ** step)
            for name, g in _gradients(network, w, seen, slope).items():
                means[name] = np.where(active, FADE_MEAN * means[name] + (1 - FADE_MEAN) * g, means[name])
                squares[name] = np.where(active, FADE_SQUARE * squares[name] + (1 - FADE_SQUARE) * g * g, squares[name])
                w[name] = w[name] - active * rate * means[name] / (np.sqrt(squares[name]) + EPSILON)
    return w


def predict(network: str, weights: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Predictions (series, sample) of each series' own network."""
    return _forward(network, weights, x)[0]
