"""A small bidirectional gated recurrent network that labels every byte of a text, in numpy.

Arrays hold one column per window of text, so a step of the recurrence is one
matrix product and a few passes over contiguous rows.  Gates are piecewise
linear and states softsign, which cost a fraction of exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW = 64  # bytes read at once; the state starts anew in each window
HIDDEN = 10
BATCH = 128
LEARNING_RATE = 0.03


class ByteTagger:
    """One recurrence forwards and one backwards; their states together give a label per position."""

    def __init__(self, labels: int, seed: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(HIDDEN)).astype(np.float32)

        # For each direction: what a byte adds to both gates and the candidate, and what the state adds.
        self.weights = [start(3 * HIDDEN, 256), start(3 * HIDDEN, HIDDEN), start(3 * HIDDEN, 256), start(3 * HIDDEN, HIDDEN),
                        start(labels, 2 * HIDDEN), np.zeros((labels, 1), np.float32)]

    def _states(self, codes: np.ndarray, direction: int) -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, ...]]]:
        """Place, new state and what the backward pass needs, along one direction of ``codes`` (places x windows)."""
        byte, back = self.weights[2 * direction], self.weights[2 * direction + 1]
        h = np.zeros((HIDDEN, codes.shape[1]), np.float32)
        for t in range(len(codes))[:: -1 if direction else 1]:
            given = byte.take(codes[t], axis=1)
            held = back @ h
            gates = given[: 2 * HIDDEN]
            gates += held[: 2 * HIDDEN]
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            z, r = gates[:HIDDEN], gates[HIDDEN:]
            c = given[2 * HIDDEN :]
            c += r * held[2 * HIDDEN :]
            c /= 1 + np.abs(c)
            new = c - h
            new *= z
            new += h
            yield t, new, (h, z, r, c, held)
            h = new

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each label at each position: places x labels x windows."""
        out = np.empty((len(codes), len(self.weights[5]), codes.shape[1]), np.float32)
        for t, h, _ in self._states(codes, 0):
            np.matmul(self.weights[4][:, :HIDDEN], h, out=out[t])
        for t, h, _ in self._states(codes, 1):
            out[t] += self.weights[4][:, HIDDEN:] @ h
        out += self.weights[5]
        np.clip(out, -30, 30, out=out)
        np.exp(out, out=out)
        out /= out.sum(1, keepdims=True)
        return out

    def gradients(self, codes: np.ndarray, inside: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over the positions ``inside`` the texts, and its gradient by propagation back through time."""
        steps = [list(self._states(codes, d)) for d in (0, 1)]
        states = np.concatenate([np.stack([s[1] for s in steps[0]]), np.stack([s[1] for s in steps[1][::-1]])], axis=1)
        score = np.einsum("lh,thb->tlb", self.weights[4], states) + self.weights[5]
        score -= score.max(1, keepdims=True)
        p = np.exp(score)
        p /= p.sum(1, keepdims=True)
        each = np.arange(len(label))
        share = inside / max(1, inside.sum())
        loss = -float((np.log(p[:, label, each] + 1e-9) * share).sum())
        p[:, label, each] -= 1
        p *= share[:, None, :]
        grads = [np.zeros_like(w) for w in self.weights]
        grads[4] = np.einsum("tlb,thb->lh", p, states)
        grads[5] = p.sum((0, 2))[:, None]
        above = np.einsum("lh,tlb->thb", self.weights[4], p)
        for d in (0, 1):
            back = self.weights[2 * d + 1]
            later = np.zeros_like(steps[d][0][1])
            given = np.empty((len(codes), *steps[d][0][2][4].shape), np.float32)
            for t, _, (h, z, r, c, held) in reversed(steps[d]):
                dh = later + above[t, d * HIDDEN : (d + 1) * HIDDEN]
                dc = dh * z * (1 - np.abs(c)) ** 2
                dz = 0.25 * dh * (c - h) * ((z > 0) & (z < 1))
                dr = 0.25 * dc * held[2 * HIDDEN :] * ((r > 0) & (r < 1))
                given[t] = np.concatenate([dz, dr, dc])
                own = np.concatenate([dz, dr, dc * r])
                grads[2 * d + 1] += own @ h.T
                later = dh * (1 - z) + back.T @ own
            flat = codes.ravel()
            grads[2 * d] = np.stack([np.bincount(flat, given[:, k].ravel(), 256) for k in range(3 * HIDDEN)]).astype(np.float32)
        return loss, grads

    def train(self, codes: np.ndarray, inside: np.ndarray, label: np.ndarray, steps: int, seed: int = 0) -> None:
        """Fit to windows (places x windows) and their labels by Adam, the step size falling to zero."""
        rng = np.random.default_rng(seed)
        mean = [np.zeros_like(w) for w in self.weights]
        square = [np.zeros_like(w) for w in self.weights]
        for k in range(1, steps + 1):
            pick = rng.integers(0, codes.shape[1], min(BATCH, codes.shape[1]))
            _, grads = self.gradients(codes[:, pick], inside[:, pick], label[pick])
            rate = LEARNING_RATE * (1 - (k - 1) / steps)
            for w, g, m, s in zip(self.weights, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**k)) / (np.sqrt(s / (1 - 0.99**k)) + 1e-8)
