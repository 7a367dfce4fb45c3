"""A bidirectional LSTM in numpy, with its gradients.

Sequences lie side by side: arrays are (time, sequence, feature). A mask marks the
steps that belong to a sequence; at other steps the state stays as it is.
"""

from __future__ import annotations

import numpy as np

Arrays = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(inputs: int, hidden: int, outputs: int, rng: np.random.Generator) -> Arrays:
    """Small random weights; the forget gates start open."""
    out: Arrays = {}
    for side in ("forward", "backward"):
        out[f"{side}_w"] = rng.normal(0, 1 / np.sqrt(inputs + hidden), (inputs + hidden, 4 * hidden)).astype(np.float32)
        out[f"{side}_b"] = np.repeat(np.array([0, 1, 0, 0], dtype=np.float32), hidden)
    out["out_w"] = rng.normal(0, 1 / np.sqrt(2 * hidden), (2 * hidden, outputs)).astype(np.float32)
    out["out_b"] = np.zeros(outputs, dtype=np.float32)
    return out


def _run(x: np.ndarray, mask: np.ndarray, w: np.ndarray, b: np.ndarray, keep: list | None) -> np.ndarray:
    steps, n, size = x.shape
    hidden = len(b) // 4
    h = c = np.zeros((n, hidden), dtype=np.float32)
    out = np.empty((steps, n, hidden), dtype=np.float32)
    drive = x @ w[:size] + b
    recur = w[size:]
    for t in range(steps):
        z = drive[t] + h @ recur
        gates = _sigmoid(z[:, : 3 * hidden])
        i, f, o = gates[:, :hidden], gates[:, hidden : 2 * hidden], gates[:, 2 * hidden :]
        g = np.tanh(z[:, 3 * hidden :])
        on = mask[t][:, None]
        c_new = on * (f * c + i * g) + (1 - on) * c
        squashed = np.tanh(c_new)
        h_new = on * (o * squashed) + (1 - on) * h
        if keep is not None:
            keep.append((h, c, i, f, o, g, squashed, on))
        h, c = h_new, c_new
        out[t] = h
    return out


def _run_back(dout: np.ndarray, x: np.ndarray, w: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the inputs, the weights and the bias."""
    steps, n, size = x.shape
    dz_all = np.empty((steps, n, w.shape[1]), dtype=np.float32)
    dh = dc = np.zeros((n, w.shape[1] // 4), dtype=np.float32)
    for t in range(steps - 1, -1, -1):
        h, c, i, f, o, g, squashed, on = kept[t]
        dh = dh + dout[t]
        live = dh * on
        dc_new = dc + live * o * (1 - squashed**2)
        dcell = dc_new * on
        dz = np.concatenate(
            [dcell * g * i * (1 - i), dcell * c * f * (1 - f), live * squashed * o * (1 - o), dcell * i * (1 - g**2)], axis=1
        )
        dz_all[t] = dz
        dh = dh * (1 - on) + dz @ w[size:].T
        dc = dcell * f + dc_new * (1 - on)
    before = np.stack([k[0] for k in kept])
    flat = dz_all.reshape(-1, w.shape[1])
    dw = np.concatenate([x.reshape(-1, size).T @ flat, before.reshape(-1, before.shape[2]).T @ flat])
    return dz_all @ w[:size].T, dw, flat.sum(0)


def forward(p: Arrays, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Output scores at every step. ``keep`` collects what ``backward`` needs."""
    kept: tuple[list | None, list | None] = ([], []) if keep is not None else (None, None)
    ahead = _run(x, mask, p["forward_w"], p["forward_b"], kept[0])
    back = _run(x[::-1], mask[::-1], p["backward_w"], p["backward_b"], kept[1])[::-1]
    both = np.concatenate([ahead, back], axis=2)
    if keep is not None:
        keep.update(x=x, kept=kept, both=both)
    return both @ p["out_w"] + p["out_b"]


def backward(p: Arrays, dscores: np.ndarray, keep: dict) -> tuple[Arrays, np.ndarray]:
    """Gradients of the parameters and of the inputs."""
    both, x = keep["both"], keep["x"]
    flat = dscores.reshape(-1, dscores.shape[2])
    grads = {"out_w": both.reshape(-1, both.shape[2]).T @ flat, "out_b": flat.sum(0)}
    dboth = dscores @ p["out_w"].T
    hidden = both.shape[2] // 2
    dx, grads["forward_w"], grads["forward_b"] = _run_back(dboth[:, :, :hidden], x, p["forward_w"], keep["kept"][0])
    dback, grads["backward_w"], grads["backward_b"] = _run_back(dboth[::-1, :, hidden:], x[::-1], p["backward_w"], keep["kept"][1])
    return grads, dx + dback[::-1]


class Adam:
    """Adam steps on a set of parameters, with the gradient's norm bounded."""

    def __init__(self, p: Arrays, rate: float):
        self.p, self.rate, self.steps = p, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in p.items()}
        self.square = {k: np.zeros_like(v) for k, v in p.items()}

    def step(self, grads: Arrays) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        for k, g in grads.items():
            g = g * min(1.0, 5.0 / max(norm, 1e-9))
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.99 * self.square[k] + 0.01 * g**2
            mean = self.mean[k] / (1 - 0.9**self.steps)
            self.p[k] -= (self.rate * mean / (np.sqrt(self.square[k] / (1 - 0.99**self.steps)) + 1e-7)).astype(self.p[k].dtype)
