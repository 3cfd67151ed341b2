"""A one-layer LSTM regressor in NumPy: forward pass, backward pass and
Adam (Hochreiter and Schmidhuber, 1997; Kingma and Ba, 2015).

The network reads a window of ``n`` steps of ``D`` inputs; its last hidden
state feeds Linear(16), ReLU, dropout and Linear(1).  Gradients are of the
*sum* of squared errors over the rows given, so sums over partitions add up
to the full-batch gradient whatever the partitioning.
"""

from __future__ import annotations

import numpy as np

HEAD = 16
SHAPES_ORDER = ("Wx", "Wh", "b", "W1", "b1", "W2", "b2")


def shapes(d: int, h: int) -> dict[str, tuple[int, ...]]:
    return {"Wx": (d, 4 * h), "Wh": (h, 4 * h), "b": (4 * h,), "W1": (h, HEAD),
            "b1": (HEAD,), "W2": (HEAD, 1), "b2": (1,)}


def init_params(d: int, h: int, seed: int) -> dict[str, np.ndarray]:
    """Uniform initialisation in +-1/sqrt(fan), from ``seed``."""
    rng = np.random.default_rng(seed)
    out = {}
    for name, shape in shapes(d, h).items():
        fan = h if name in ("Wx", "Wh", "b", "W1", "b1") else HEAD
        k = 1.0 / np.sqrt(fan)
        out[name] = rng.uniform(-k, k, size=shape)
    return out


def flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in SHAPES_ORDER])


def unflatten(v: np.ndarray, d: int, h: int) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name in SHAPES_ORDER:
        shape = shapes(d, h)[name]
        size = int(np.prod(shape))
        out[name] = v[at:at + size].reshape(shape)
        at += size
    return out


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def mix64(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser, elementwise on uint64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def dropout_mask(row_keys: np.ndarray, epoch: int, seed: int, p: float) -> np.ndarray:
    """Inverted-dropout mask (rows x HEAD) from the row keys, the epoch and
    the seed only, so it does not depend on how rows are partitioned."""
    if p <= 0:
        return np.ones((row_keys.shape[0], HEAD))
    with np.errstate(over="ignore"):
        base = row_keys.astype(np.uint64) ^ mix64(np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
                                                   + np.uint64(epoch))
        units = np.arange(HEAD, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        bits = mix64(base[:, None] ^ units[None, :])
    u = (bits >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return (u >= p) / (1.0 - p)


def _category_rows(p: dict[str, np.ndarray], inputs: int, category: np.ndarray) -> np.ndarray:
    """What each row's category adds to the gates: its own row of ``Wx``."""
    own = p["Wx"][inputs + category]
    own[category < 0] = 0.0  # a category without an input
    return own


def forward(p: dict[str, np.ndarray], x: np.ndarray, mask: np.ndarray | None = None,
            category: np.ndarray | None = None):
    """Predictions for windows ``x`` (rows x steps x inputs) and the cache.

    With ``category``, an index per row or -1, the rows of ``Wx`` after those of
    the inputs belong to the categories, as if each had an indicator input.
    """
    rows, steps, inputs = x.shape
    hidden = p["Wh"].shape[0]
    h = np.zeros((rows, hidden))
    c = np.zeros((rows, hidden))
    own = p["b"] if category is None else p["b"] + _category_rows(p, inputs, category)
    cache = []
    for t in range(steps):
        xt = x[:, t, :]
        z = xt @ p["Wx"][:inputs] + h @ p["Wh"] + own
        i = _sigmoid(z[:, :hidden])
        f = _sigmoid(z[:, hidden:2 * hidden])
        g = np.tanh(z[:, 2 * hidden:3 * hidden])
        o = _sigmoid(z[:, 3 * hidden:])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        cache.append((xt, h, c, i, f, g, o, tc))
        h, c = o * tc, c_new
    z1 = h @ p["W1"] + p["b1"]
    a1 = np.maximum(z1, 0.0)
    d1 = a1 * mask if mask is not None else a1
    y = (d1 @ p["W2"] + p["b2"])[:, 0]
    return y, (cache, h, z1, d1, mask, category)


def backward(p: dict[str, np.ndarray], dy: np.ndarray, state) -> dict[str, np.ndarray]:
    """Gradients given ``dy``, the derivative of the loss by each prediction."""
    cache, h_last, z1, d1, mask, category = state
    g = {k: np.zeros_like(v) for k, v in p.items()}
    dy = dy[:, None]
    g["W2"] = d1.T @ dy
    g["b2"] = dy.sum(axis=0)
    da1 = dy @ p["W2"].T
    if mask is not None:
        da1 = da1 * mask
    dz1 = da1 * (z1 > 0)
    g["W1"] = h_last.T @ dz1
    g["b1"] = dz1.sum(axis=0)
    dh = dz1 @ p["W1"].T
    dc = np.zeros_like(dh)
    dz_all = np.zeros((len(dy), p["b"].size))
    inputs = cache[0][0].shape[1]
    for xt, h_prev, c_prev, i, f, gg, o, tc in reversed(cache):
        do = dh * tc
        dc = dc + dh * o * (1.0 - tc * tc)
        dz = np.concatenate([dc * gg * i * (1.0 - i), dc * c_prev * f * (1.0 - f),
                             dc * i * (1.0 - gg * gg), do * o * (1.0 - o)], axis=1)
        g["Wx"][:inputs] += xt.T @ dz
        g["Wh"] += h_prev.T @ dz
        dz_all += dz
        dh = dz @ p["Wh"].T
        dc = dc * f
    g["b"] = dz_all.sum(axis=0)
    if category is not None and len(category):
        order = np.argsort(category, kind="stable")
        found, starts = np.unique(category[order], return_index=True)
        sums = np.add.reduceat(dz_all[order], starts, axis=0)
        g["Wx"][inputs + found[found >= 0]] = sums[found >= 0]
    return g


def sse_gradient(p, x, y, mask=None, category=None) -> tuple[np.ndarray, float]:
    """Flat gradient of the sum of squared errors and that sum."""
    pred, state = forward(p, x, mask, category)
    err = pred - y
    grads = backward(p, 2.0 * err, state)
    return flatten(grads), float(np.sum(err * err))


class Adam:
    """Adam on a flat parameter vector."""

    def __init__(self, size: int, lr: float, beta1: float = 0.9, beta2: float = 0.999,
                 eps: float = 1e-8):
        self.lr, self.beta1, self.beta2, self.eps = lr, beta1, beta2, eps
        self.m = np.zeros(size)
        self.v = np.zeros(size)
        self.t = 0

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m = self.beta1 * self.m + (1 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1 - self.beta2) * grad * grad
        m_hat = self.m / (1 - self.beta1 ** self.t)
        v_hat = self.v / (1 - self.beta2 ** self.t)
        return params - self.lr * m_hat / (np.sqrt(v_hat) + self.eps)
