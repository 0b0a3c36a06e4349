"""A small causal self-attention language model in numpy.

One attention head and one hidden layer predict the class of the next token from
the tokens before it in a window. Gradients are written out by hand; training
uses Adam. Arrays are float32 throughout.
"""

from __future__ import annotations

import numpy as np

CLASSES = 128  # token classes, the last one marks the start of a text
WINDOW = 32  # tokens that one prediction can look back on, at most
OVERLAP = 8  # tokens of a later window that only serve as context
_EMBED, _KEY, _HIDDEN = 24, 16, 48

SHAPES = {
    "token": (CLASSES, _EMBED),
    "place": (WINDOW, _EMBED),
    "query": (_EMBED, _KEY),
    "key": (_EMBED, _KEY),
    "value": (_EMBED, _EMBED),
    "hidden": (2 * _EMBED, _HIDDEN),
    "hidden_bias": (_HIDDEN,),
    "out": (_HIDDEN, CLASSES),
    "out_bias": (CLASSES,),
}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())
_LATER = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


def parts(vector: np.ndarray) -> dict[str, np.ndarray]:
    """Named views into a parameter vector."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        n = int(np.prod(shape))
        out[name] = vector[at : at + n].reshape(shape)
        at += n
    return out


def initial(class_counts: np.ndarray, seed: int = 3) -> np.ndarray:
    """Random parameters whose first predictions are the classes' shares."""
    rng = np.random.default_rng(seed)
    vector = np.zeros(SIZE, np.float32)
    for name, view in parts(vector).items():
        if not name.endswith("bias"):
            view[:] = rng.normal(0, 0.5 if name == "token" else view.shape[0] ** -0.5, view.shape)
    p = parts(vector)
    p["out"] *= 0.1
    p["place"] *= 0.3
    p["out_bias"][:] = np.log((class_counts + 0.5) / (class_counts + 0.5).sum())
    return vector


def _attend(p: dict[str, np.ndarray], tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden state of every position of windows of token classes."""
    n, w = tokens.shape
    x = p["token"][tokens] + p["place"][:w]
    flat = x.reshape(-1, _EMBED)
    q, k, v = (np.dot(flat, p[name]).reshape(n, w, -1) for name in ("query", "key", "value"))
    a = np.matmul(q, k.transpose(0, 2, 1))
    a *= _KEY**-0.5
    a += _LATER[:w, :w]
    np.exp(np.minimum(a, 30, out=a), out=a)
    a /= a.sum(-1, keepdims=True)
    both = np.concatenate([x, np.matmul(a, v)], -1).reshape(-1, 2 * _EMBED)
    h = np.tanh(np.dot(both, p["hidden"]) + p["hidden_bias"])
    return x, q, k, v, a, both, h


def _sum_by(tokens: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    """Add up ``rows`` by token."""
    order = np.argsort(tokens, kind="stable")
    found, begin = np.unique(tokens[order], return_index=True)
    out[found] = np.add.reduceat(rows[order], begin, axis=0)


def log_probabilities(
    vector: np.ndarray, tokens: np.ndarray, targets: np.ndarray, scored: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probabilities at each scored position, in row order: of the target class, and of any class in ``group``.

    ``group`` has 1 for the classes that belong to it, else 0.
    """
    p = parts(vector)
    h = _attend(p, tokens)[-1][scored.ravel()]
    logits = np.dot(h, p["out"])
    logits += p["out_bias"]
    chosen = logits[np.arange(len(h)), targets[scored]]
    np.exp(logits, out=logits)
    total = np.log(logits.sum(-1))
    return chosen - total, np.log(np.dot(logits, group) + np.float32(1e-30)) - total


def loss_gradient(vector: np.ndarray, tokens: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean loss of windows and its gradient; targets below 0 are padding and don't count."""
    p, grad = parts(vector), np.zeros_like(vector)
    g = parts(grad)
    n, w = tokens.shape
    x, q, k, v, a, both, h = _attend(p, tokens)
    y = np.exp(np.dot(h, p["out"]) + p["out_bias"])
    y /= y.sum(-1, keepdims=True)
    used = targets.ravel() >= 0
    at = np.flatnonzero(used), targets.ravel()[used]
    loss = -float(np.log(y[at]).mean())
    y[at] -= 1
    y[~used] = 0
    y /= max(len(at[0]), 1)
    g["out"][:], g["out_bias"][:] = np.dot(h.T, y), y.sum(0)
    dh = np.dot(y, p["out"].T) * (1 - h * h)
    g["hidden"][:], g["hidden_bias"][:] = np.dot(both.T, dh), dh.sum(0)
    dboth = np.dot(dh, p["hidden"].T).reshape(n, w, -1)
    dx, dmix = dboth[..., :_EMBED].copy(), dboth[..., _EMBED:]
    da = np.matmul(dmix, v.transpose(0, 2, 1))
    ds = a * (da - (da * a).sum(-1, keepdims=True)) * _KEY**-0.5
    flat = x.reshape(-1, _EMBED)
    sides = (("query", np.matmul(ds, k)), ("key", np.matmul(ds.transpose(0, 2, 1), q)), ("value", np.matmul(a.transpose(0, 2, 1), dmix)))
    for name, d in sides:
        d = d.reshape(len(flat), -1)
        g[name][:] = np.dot(flat.T, d)
        dx += np.dot(d, p[name].T).reshape(n, w, -1)
    g["place"][:w] = dx.sum(0)
    _sum_by(tokens.ravel(), dx.reshape(-1, _EMBED), g["token"])
    return loss, grad


class Adam:
    """Adam steps on one parameter vector."""

    def __init__(self, vector: np.ndarray):
        self.vector, self.mean, self.square, self.steps = vector, np.zeros_like(vector), np.zeros_like(vector), 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        size = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8
        self.vector -= rate * self.mean / (1 - 0.9**self.steps) / size
