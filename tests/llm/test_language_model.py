"""Language-model scores on small made-up texts."""

from __future__ import annotations

import itertools
import math

import numpy as np

from gridform.llm import attention


def test_gradients_match_small_steps():
    p = {k: v.astype(np.float64) for k, v in attention.initial(7, 5, 6, dim=4, hidden=6).items()}
    inputs, targets = np.random.default_rng(1).integers(0, 7, (3, 6)), np.random.default_rng(2).integers(-1, 5, (3, 6))
    slopes, _ = attention.gradients(p, inputs, targets)
    for name, value in p.items():
        at = np.unravel_index(np.argmax(np.abs(slopes[name])), value.shape)
        up, down = ({**p, name: value + sign * 1e-5 * (np.arange(value.size).reshape(value.shape) == np.ravel_multi_index(at, value.shape))} for sign in (1, -1))
        measured = (attention.gradients(up, inputs, targets)[1] - attention.gradients(down, inputs, targets)[1]) / 2e-5
        assert abs(measured - slopes[name][at]) < 1e-4


def test_gradients_of_words_match_small_steps():
    rng = np.random.default_rng(4)
    p = {k: v.astype(np.float64) for k, v in attention.initial(7, 3, 6, dim=4, hidden=6, shares=np.full(6, 0.5)).items()}
    p["word"] += rng.normal(size=p["word"].shape)
    bounds, words = np.array([0, 1, 4, 6]), rng.integers(-1, 6, (3, 6))
    given = rng.integers(0, 7, (3, 6)), np.where(words < 0, -1, np.searchsorted(bounds, words, side="right") - 1), words, bounds
    slopes, _ = attention.gradients(p, *given)
    for name, value in p.items():
        at = np.unravel_index(np.argmax(np.abs(slopes[name])), value.shape)
        step = np.zeros_like(value)
        step[at] = 1e-5
        measured = (attention.gradients({**p, name: value + step}, *given)[1] - attention.gradients({**p, name: value - step}, *given)[1]) / 2e-5
        assert abs(measured - slopes[name][at]) < 1e-4
