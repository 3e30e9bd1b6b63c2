"""A bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as three embeddings: of the word without punctuation around it, of
its beginning, and averaged over its groups of four bytes. So unseen forms of a known
stem are still recognized. The states
of both directions are averaged with learnt attention and give one number per window.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

HIDDEN = 8
WORDS, WORD_SIZE = 1 << 18, 4
STEMS, STEM_SIZE, STEM_BYTES = 1 << 17, 4, 7
GROUPS, GROUP_SIZE = 1 << 17, 4
INPUT = WORD_SIZE + STEM_SIZE + GROUP_SIZE
#: Embeddings learn more slowly than the network, or it would know its few texts by heart.
EMBEDDING_RATE = 0.05
PUNCTUATION = b"""!"#$%&'()*+,-./:;<=>?@[]^_`{|}~"""

Weights = dict[str, np.ndarray]


class Vocabulary(NamedTuple):
    """For distinct words: the hashes of each word and its beginning, and those of its byte groups end to end."""

    words: np.ndarray
    stems: np.ndarray
    groups: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> "Vocabulary":
        words = [w.strip(PUNCTUATION) or w for w in words]
        data = np.frombuffer(b"\2" + b"\3\3\2".join(words) + b"\3\3", np.uint8).astype(np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        hashes = data[:-3] << np.uint32(24) | data[1:-2] << np.uint32(16) | data[2:-1] << np.uint32(8) | data[3:]
        hashes = (hashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - GROUPS.bit_length() + 1)
        begins = np.cumsum(lengths + 3) - lengths - 3
        inside = np.ones(len(hashes), bool)
        for back in (1, 2, 3):  # groups that reach into the next word
            inside[begins[1:] - back] = False
        hashed, stems = (np.fromiter(map(zlib.crc32, some), np.int64, len(words)) for some in (words, [w[:STEM_BYTES] for w in words]))
        return cls(hashed % WORDS, stems % STEMS, hashes[inside].astype(np.int64), begins - 3 * np.arange(len(words)))

    def inputs(self, w: Weights) -> np.ndarray:
        counts = np.diff(np.r_[self.starts, len(self.groups)])[:, None]
        groups = np.add.reduceat(w["groups"][self.groups], self.starts, axis=0) / counts if len(self.words) else np.zeros((0, GROUP_SIZE))
        return np.hstack([w["words"][self.words], w["stems"][self.stems], groups]).astype(np.float32)


def new_weights(seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale=0.3: (rng.standard_normal(shape) * scale).astype(np.float32)
    w = {"words": draw(WORDS, WORD_SIZE, scale=0.02), "stems": draw(STEMS, STEM_SIZE, scale=0.02), "groups": draw(GROUPS, GROUP_SIZE, scale=0.02), "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    for side in ("ahead", "back"):
        w |= {f"in_{side}": draw(INPUT, 3 * HIDDEN), f"bias_{side}": np.zeros(3 * HIDDEN, np.float32), f"state_{side}": draw(HIDDEN, 3 * HIDDEN)}
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * (1 + np.tanh(np.float32(0.5) * x))


def _run(gates: np.ndarray, windows: np.ndarray, state: np.ndarray, steps: range, keep: list | None = None) -> np.ndarray:
    """States (step, window, unit) of one direction. `gates` has each word's input to the gates, its last row that of padding."""
    h = np.zeros((len(windows), HIDDEN), np.float32)
    out = np.empty((windows.shape[1], len(windows), HIDDEN), np.float32)
    for t in steps:
        given, own = gates[windows[:, t]], h @ state
        both = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((t, h, update, reset, new, own[:, 2 * HIDDEN :]))
        h = new + update * (h - new)
        out[t] = h
    return out


def _gates(inputs: np.ndarray, w: Weights, side: str) -> np.ndarray:
    return np.vstack([inputs, np.zeros((1, inputs.shape[1]), np.float32)]) @ w[f"in_{side}"] + w[f"bias_{side}"]


def _pool(states: np.ndarray, windows: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window scores, attention (step, window) and pooled states. Padding gets no attention."""
    attention = states @ w["attend"]
    attention[windows.T < 0] = -np.inf
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", attention, states)
    return pooled @ w["out"] + w["bias"][0], attention, pooled


def window_scores(words: Vocabulary, windows: np.ndarray, w: Weights, at_once: int = 1024) -> np.ndarray:
    """The log-odds of each window: rows of positions in `words`, padded with -1 after at least one word."""
    inputs = words.inputs(w)
    ahead, back = _gates(inputs, w, "ahead"), _gates(inputs, w, "back")
    scores = []
    for at in range(0, len(windows), at_once):
        part = windows[at : at + at_once]
        steps = range(part.shape[1])
        states = np.concatenate([_run(ahead, part, w["state_ahead"], steps), _run(back, part, w["state_back"], steps[::-1])], axis=2)
        scores.append(_pool(states, part, w)[0])
    return np.concatenate(scores) if scores else np.zeros(0, np.float32)


def gradients(words: Vocabulary, windows: np.ndarray, labels: np.ndarray, w: Weights) -> Weights:
    """Of the mean log loss, with respect to all weights; for the embeddings as (rows, values)."""
    inputs = words.inputs(w)
    kept: dict[str, list] = {"ahead": [], "back": []}
    steps = range(windows.shape[1])
    states = np.concatenate([_run(_gates(inputs, w, s), windows, w[f"state_{s}"], o, kept[s]) for s, o in (("ahead", steps), ("back", steps[::-1]))], axis=2)
    scores, attention, pooled = _pool(states, windows, w)
    error = ((_sigmoid(scores) - labels) / len(labels)).astype(np.float32)
    g: Weights = {"out": pooled.T @ error, "bias": np.array([error.sum()], np.float32)}
    to_pooled = error[:, None] * w["out"]
    to_attention = attention * (np.einsum("tbh,bh->tb", states, to_pooled) - (pooled * to_pooled).sum(axis=1))
    g["attend"] = np.einsum("tb,tbh->h", to_attention, states)
    to_states = attention[:, :, None] * to_pooled + to_attention[:, :, None] * w["attend"]
    to_inputs = np.zeros((len(inputs) + 1, inputs.shape[1]), np.float32)
    for side, half in (("ahead", to_states[:, :, :HIDDEN]), ("back", to_states[:, :, HIDDEN:])):
        to_state, to_gates = np.zeros_like(w[f"state_{side}"]), np.zeros((len(inputs) + 1, 3 * HIDDEN), np.float32)
        to_h = np.zeros((len(windows), HIDDEN), np.float32)
        for t, h, update, reset, new, own in reversed(kept[side]):
            to_h = to_h + half[t]
            d_new = to_h * (1 - update) * (1 - new * new)
            d_update = to_h * (h - new) * update * (1 - update)
            d_reset = d_new * own * reset * (1 - reset)
            to_own = np.hstack([d_update, d_reset, d_new * reset])
            np.add.at(to_gates, windows[:, t], np.hstack([d_update, d_reset, d_new]))
            to_state += h.T @ to_own
            to_h = to_h * update + to_own @ w[f"state_{side}"].T
        g |= {f"state_{side}": to_state, f"bias_{side}": to_gates.sum(axis=0), f"in_{side}": inputs.T @ to_gates[:-1]}
        to_inputs += to_gates @ w[f"in_{side}"].T
    counts = np.diff(np.r_[words.starts, len(words.groups)])
    g["words"] = _by_row(words.words, to_inputs[:-1, :WORD_SIZE])
    g["stems"] = _by_row(words.stems, to_inputs[:-1, WORD_SIZE:-GROUP_SIZE])
    g["groups"] = _by_row(words.groups, np.repeat(to_inputs[:-1, -GROUP_SIZE:] / counts[:, None], counts, axis=0))
    return g


def _by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a table that were used, and the sum of values for each."""
    used, place = np.unique(rows, return_inverse=True)
    sums = np.zeros((len(used), values.shape[1]), np.float32)
    np.add.at(sums, place, values)
    return used, sums


class Adam:
    """Adam steps; rows of the embeddings move only when they are used."""

    def __init__(self, w: Weights, rate: float) -> None:
        self.w, self.rate, self.t = w, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))

    def step(self, g: Weights) -> None:
        self.t += 1
        for k, v in g.items():
            rate = self.rate * (EMBEDDING_RATE if isinstance(v, tuple) else 1)
            rows, v = v if isinstance(v, tuple) else (slice(None), v)
            self.mean[k][rows] += 0.1 * (v - self.mean[k][rows])
            self.square[k][rows] += 0.001 * (v * v - self.square[k][rows])
            self.w[k][rows] -= rate * (self.mean[k][rows] / (1 - 0.9**self.t)) / (np.sqrt(self.square[k][rows] / (1 - 0.999**self.t)) + 1e-7)
