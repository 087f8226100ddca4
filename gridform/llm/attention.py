"""A small causal self-attention model in numpy: forward pass, gradients and local training.

Inputs are token numbers, outputs are token classes and the words within them.
One attention layer with a residual and a hidden layer reads each window; a mask
keeps every position from seeing later ones. Parameters are float32 arrays by name.

Words are numbered by class. A class is a range of words, and only the words of
the class that a position's target has are compared there, so that a step costs
about the square root of the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Parameters = dict[str, np.ndarray]


def initial(n_inputs: int, n_classes: int, length: int, dim: int = 16, hidden: int = 32, seed: int = 11, shares: np.ndarray | None = None) -> Parameters:
    """Random weights; those of words, if their ``shares`` are given, start at these in any state."""
    rng = np.random.default_rng(seed)
    shapes = {
        "embed": (n_inputs, dim), "place": (length, dim), "query": (dim, dim), "key": (dim, dim), "value": (dim, dim),
        "up": (dim, hidden), "down": (hidden, dim), "out": (dim, n_classes), "bias": (1, n_classes),
    }
    scale = {"embed": 0.3, "place": 0.1, "bias": 0.0}
    p = {k: (rng.normal(size=s) * scale.get(k, s[0] ** -0.5)).astype(np.float32) for k, s in shapes.items()}
    if shares is not None:
        p["word"] = np.column_stack([np.zeros((len(shares), dim)), np.log(shares)]).astype(np.float32)
    return p


def _with_ones(x: np.ndarray) -> np.ndarray:
    """``x`` with a last column of ones, so that a product with it also gives sums."""
    return np.concatenate([x, np.ones((*x.shape[:-1], 1), dtype=x.dtype)], axis=-1)


def _odds(x: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(x, -60, 60, out=x), out=x)


def _hidden_states(p: Parameters, inputs: np.ndarray, last: int) -> tuple[np.ndarray, ...]:
    """States of the ``last`` positions of each window, and what the gradients need."""
    length = inputs.shape[1]
    x = p["embed"][inputs]
    x += p["place"][:length]
    own = x[:, length - last :]
    q, k, v = own @ (p["query"] * np.float32(x.shape[-1] ** -0.5)), x @ p["key"], _with_ones(x @ p["value"])
    odds = _odds(q @ k.transpose(0, 2, 1))
    odds *= np.tri(length, dtype=x.dtype)[length - last :]  # no position sees a later one
    read = odds @ v
    total = read[..., -1:]
    read = read[..., :-1] / total
    h = read + own
    up = np.maximum(h @ p["up"], 0)
    return x, q, k, v, odds, total, read, h, up, h + up @ p["down"]


def _class_odds(p: Parameters, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of each class after each state, and their sums."""
    odds = _odds(states @ np.concatenate([p["out"], p["bias"]]))
    return odds, odds @ np.ones(odds.shape[-1], dtype=odds.dtype)


def _by_class(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Positions whose word has others in its class, by class; and for each such class its part of these positions and its words.

    ``bounds`` are the first words of the classes, and the number of words.
    """
    order = np.argsort(words, kind="stable")
    cuts = np.searchsorted(words[order], bounds)
    classes = np.flatnonzero((np.diff(bounds) > 1) & (np.diff(cuts) > 0)).tolist()
    return order, [(slice(cuts[k], cuts[k + 1]), slice(bounds[k], bounds[k + 1])) for k in classes]


def probabilities(p: Parameters, inputs: np.ndarray, targets: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the class ``targets`` after each position, and of the word in its class (1 for words under 0).

    Targets and words cover the last positions of each window.
    """
    states = _hidden_states(p, inputs, targets.shape[1])[-1]
    states = _with_ones(states.reshape(-1, states.shape[-1]))
    odds, total = _class_odds(p, states)
    in_class = np.ones(targets.size)
    order, classes = _by_class(words.ravel(), bounds)
    states, words = states[order], words.ravel()[order]
    for at, members in classes:
        own = _odds(states[at] @ p["word"][members].T)
        in_class[order[at]] = own[np.arange(len(own)), words[at] - members.start] / own.sum(axis=1)
    return (odds[np.arange(targets.size), targets.ravel()] / total).reshape(targets.shape), in_class.reshape(targets.shape)


def gradients(p: Parameters, inputs: np.ndarray, targets: np.ndarray, words: np.ndarray | None = None, bounds: np.ndarray | None = None) -> tuple[Parameters, float]:
    """Gradients of the mean loss, and the loss; targets and words under 0 don't count.

    Odds are never divided by their sums: the division moves to the narrower
    arrays that they are multiplied with.
    """
    flat = lambda a: a.reshape(-1, a.shape[-1])
    x, q, k, v, odds, total, read, h, up, states = _hidden_states(p, inputs, inputs.shape[1])
    states = _with_ones(flat(states))
    slope, sums = _class_odds(p, states)
    places, real, target = np.arange(targets.size), targets.ravel() >= 0, np.maximum(targets.ravel(), 0)
    n = max(1, int(real.sum()))
    loss = -float(np.log(slope[places, target] / sums + 1e-30)[real].sum()) / n
    slope[places, target] -= sums
    share = (real / (sums * np.float32(n)))[:, None]
    out = (slope.T @ (states * share)).T
    g = {"out": out[:-1], "bias": out[-1:]}
    d_states = slope @ p["out"].T * share
    if words is not None:
        g["word"] = np.zeros_like(p["word"])
        order, classes = _by_class(words.ravel(), bounds)
        states, words, d_words = states[order], words.ravel()[order], np.zeros_like(d_states)
        for at, members in classes:
            own = _odds(states[at] @ p["word"][members].T)
            own /= own.sum(axis=1, keepdims=True)
            picked = np.arange(len(own)), words[at] - members.start
            loss -= float(np.log(own[picked] + 1e-30).sum()) / n
            own[picked] -= 1
            g["word"][members] = own.T @ states[at] / n
            d_words[at] = own @ p["word"][members, :-1] / n
        d_states[order] += d_words
    d_states = d_states.reshape(h.shape)
    g["down"] = flat(up).T @ flat(d_states)
    d_up = (d_states @ p["down"].T) * (up > 0)
    g["up"] = flat(h).T @ flat(d_up)
    d_h = d_states + d_up @ p["up"].T
    d_read = d_h / total
    d_v = odds.transpose(0, 2, 1) @ d_read
    d_odds = np.concatenate([d_read, -(d_read * read).sum(axis=-1, keepdims=True)], axis=-1) @ v.transpose(0, 2, 1)
    d_odds *= odds
    d_q, d_k = d_odds @ k * x.shape[-1] ** -0.5, d_odds.transpose(0, 2, 1) @ q
    d_x = d_h.copy()
    for name, part in (("query", d_q), ("key", d_k), ("value", d_v)):
        g[name] = flat(x).T @ flat(part)
        d_x += part @ p[name].T
    g["place"] = np.zeros_like(p["place"])
    g["place"][: inputs.shape[1]] = d_x.sum(axis=0)
    g["embed"] = np.stack([np.bincount(inputs.ravel(), weights=c, minlength=len(p["embed"])) for c in flat(d_x).T], axis=1).astype(np.float32)
    return g, loss


class Trainer:
    """Stochastic gradient descent with steps scaled by each parameter's past gradients (Adam)."""

    def __init__(self, parameters: Parameters, rate: float = 0.01, windows: int = 128):
        self.p = {k: v.copy() for k, v in parameters.items()}
        self.mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.square = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.rate, self.windows, self.steps = rate, windows, 0

    def learn(self, inputs: np.ndarray, targets: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> float:
        """One pass over these windows; returns the mean loss."""
        losses = []
        for at in range(0, len(inputs), self.windows):
            part = slice(at, at + self.windows)
            g, loss = gradients(self.p, inputs[part], targets[part], words[part], bounds)
            losses.append(loss)
            self.steps += 1
            rate = self.rate * min(1.0, self.steps / 20) / (1 + self.steps / 500)
            for k, slope in g.items():
                self.mean[k] += 0.1 * (slope - self.mean[k])
                self.square[k] += 0.01 * (slope * slope - self.square[k])
                self.p[k] -= rate * (self.mean[k] / (1 - 0.9**self.steps)) / (np.sqrt(self.square[k] / (1 - 0.99**self.steps)) + 1e-8)
        return float(np.mean(losses)) if losses else 0.0
