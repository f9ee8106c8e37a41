"""Forward selection of least-squares features from sums of products.

Spark adds up the products of all columns once per split; every candidate of every step is then
judged from these small matrices, without reading the rows again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Step(NamedTuple):
    """A feature and the errors of the model that has it and all before it."""

    feature: str | None
    train_rmse: float
    valid_rmse: float


def _explained(column: int, train: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices after taking from every other column what ``column`` explains of it on the
    training rows."""
    move = np.eye(len(train))
    move[:, column] -= train[:, column] / train[column, column]
    move[column, column] = 1.0
    return move @ train @ move.T, move @ valid @ move.T


def forward_selection(train: np.ndarray, valid: np.ndarray, candidates: Sequence[str],
                      least_gain: float = 0.001) -> list[Step]:
    """Add the feature that lowers the validation error most, until none lowers it by the share
    ``least_gain``.

    ``train`` and ``valid`` hold the sums of products of ``[1, candidates..., target]`` and need a
    row each at least.  The first step has no feature and predicts the training mean.  Ties go to
    the earlier candidate; features that are constant or follow from the chosen ones on the
    training rows are passed over.
    """
    target = len(candidates) + 1
    rows, held_out = train[0, 0], valid[0, 0]
    raw = np.diag(train)
    train, valid = _explained(0, train, valid)
    spread = np.diag(train)
    left = [i for i in range(1, target) if spread[i] > 1e-12 * raw[i]]

    def step(feature: str | None) -> Step:
        return Step(feature, *(math.sqrt(max(m[target, target], 0.0) / n) for m, n in ((train, rows), (valid, held_out))))

    steps = [step(None)]
    while True:
        best, error = None, math.inf
        for i in left:
            if train[i, i] <= 1e-9 * spread[i]:
                continue
            slope = train[i, target] / train[i, i]
            squares = valid[target, target] - 2 * slope * valid[i, target] + slope * slope * valid[i, i]
            found = math.sqrt(max(squares, 0.0) / held_out)
            # Features that explain the same differ by rounding alone.
            if found < error * (1 - 1e-10):
                best, error = i, found
        if best is None or steps[-1].valid_rmse - error < least_gain * steps[-1].valid_rmse or error >= steps[-1].valid_rmse:
            return steps
        train, valid = _explained(best, train, valid)
        left.remove(best)
        steps.append(step(candidates[best - 1]))
