"""Character tagger in numpy: a bidirectional LSTM whose scores feed a CRF over span tags.

Tags are O and, for each kind of span, B (first character) and I (further
characters). Training follows the exact gradient of the CRF likelihood.
"""

from __future__ import annotations

import numpy as np

WINDOW = 64
HIDDEN = 16
OWN_CLASS = " \n\t@.-+()_%:/,#[]'\""
N_CLASSES = 5 + len(OWN_CLASS)

Weights = dict[str, np.ndarray]


def classes(text: str) -> np.ndarray:
    """Character classes: other, a-z, A-Z, digit, letter beyond ASCII, then the marks of OWN_CLASS."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.zeros(128, np.int64)
    low[97:123], low[65:91], low[48:58] = 1, 2, 3
    for k, mark in enumerate(OWN_CLASS):
        low[ord(mark)] = 5 + k
    return np.where(codes < 128, low[np.minimum(codes, 127)], 4)


def new_weights(n_kinds: int, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    n_tags = 1 + 2 * n_kinds
    draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    return {
        "in_f": draw(N_CLASSES, 4 * HIDDEN), "in_b": draw(N_CLASSES, 4 * HIDDEN),
        "rec_f": draw(HIDDEN, 4 * HIDDEN), "rec_b": draw(HIDDEN, 4 * HIDDEN),
        "out": draw(2 * HIDDEN, n_tags), "bias": np.zeros(n_tags, np.float32), "move": draw(n_tags, n_tags),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(inputs: np.ndarray, rec: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (T, B, H) and what the gradient needs of every step."""
    h = c = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states, steps = [], []
    for x in inputs:
        z = x + h @ rec
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = np.split(gates, 3, axis=1)
        before, last = c, h
        c = f * c + i * new
        squashed = np.tanh(c)
        h = o * squashed
        states.append(h)
        steps.append((i, f, o, new, before, squashed, last))
    return np.stack(states), steps


def _lstm_gradient(d_states: np.ndarray, steps: list, rec: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_inputs, d_rec = np.zeros((*d_states.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(rec)
    dh = dc = np.zeros_like(d_states[0])
    for t in range(len(steps) - 1, -1, -1):
        i, f, o, new, before, squashed, last = steps[t]
        dh = dh + d_states[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([
            dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)
        ], axis=1)
        d_inputs[t], d_rec = dz, d_rec + last.T @ dz
        dh, dc = dz @ rec.T, dc * f
    return d_inputs, d_rec


def _scores(w: Weights, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    forward, steps_f = _lstm(w["in_f"][chars.T], w["rec_f"])
    backward, steps_b = _lstm(w["in_b"][chars.T[::-1]], w["rec_b"])
    both = np.concatenate([forward, backward[::-1]], axis=2)
    return both @ w["out"] + w["bias"], both, steps_f, steps_b


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def gradient(w: Weights, chars: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log-likelihood of the tags of windows (B, T), and its gradient."""
    scores, both, steps_f, steps_b = _scores(w, chars)
    n_steps, n, n_tags = scores.shape
    ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
    for t in range(1, n_steps):
        ahead.append(_log_sum(ahead[-1][:, :, None] + w["move"], 1) + scores[t])
    for t in range(n_steps - 1, 0, -1):
        behind.append(_log_sum(w["move"] + (scores[t] + behind[-1])[:, None, :], 2))
    behind.reverse()
    total = _log_sum(ahead[-1], 1)
    d_scores = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
    rows, gold, d_move = np.arange(n), 0.0, np.zeros_like(w["move"])
    for t in range(n_steps):
        gold += scores[t, rows, tags[:, t]].sum()
        d_scores[t, rows, tags[:, t]] -= 1
        if t:
            pair = ahead[t - 1][:, :, None] + w["move"] + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
            d_move += np.exp(pair).sum(0)
            np.subtract.at(d_move, (tags[:, t - 1], tags[:, t]), 1)
            gold += w["move"][tags[:, t - 1], tags[:, t]].sum()
    d_scores /= n
    d_both = d_scores @ w["out"].T
    d_in_f, d_rec_f = _lstm_gradient(d_both[:, :, :HIDDEN], steps_f, w["rec_f"])
    d_in_b, d_rec_b = _lstm_gradient(d_both[::-1, :, HIDDEN:], steps_b, w["rec_b"])
    out = {k: np.zeros_like(v) for k, v in w.items()}
    np.add.at(out["in_f"], chars.T, d_in_f)
    np.add.at(out["in_b"], chars.T[::-1], d_in_b)
    out |= {
        "rec_f": d_rec_f, "rec_b": d_rec_b, "move": d_move / n, "bias": d_scores.sum((0, 1)),
        "out": np.einsum("tbh,tbk->hk", both, d_scores),
    }
    return float((total.sum() - gold) / n), out


def train(chars: np.ndarray, tags: np.ndarray, n_kinds: int, epochs: int = 8, batch: int = 64, rate: float = 0.02, seed: int = 7) -> Weights:
    """Fit by Adam; equal input gives equal weights."""
    w, rng = new_weights(n_kinds, seed), np.random.default_rng(seed)
    mean, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(chars))
        for at in range(0, len(order), batch):
            step += 1
            _, slope = gradient(w, chars[order[at : at + batch]], tags[order[at : at + batch]])
            for k, d in slope.items():
                mean[k] = 0.9 * mean[k] + 0.1 * d
                square[k] = 0.99 * square[k] + 0.01 * d * d
                w[k] = (w[k] - rate * 0.85**epoch * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return w


def decode(w: Weights, chars: np.ndarray) -> np.ndarray:
    """The likeliest tags (B, T) of windows (B, T)."""
    scores = _scores(w, chars)[0]
    best, back = scores[0], []
    for x in scores[1:]:
        step = best[:, :, None] + w["move"]
        back.append(step.argmax(1))
        best = step.max(1) + x
    tags = [best.argmax(1)]
    for came in reversed(back):
        tags.append(came[np.arange(len(chars)), tags[-1]])
    return np.stack(tags[::-1], axis=1)


def spans(tags: np.ndarray) -> list[tuple[int, int, int]]:
    """(kind, start, end) of a tag row."""
    found, start = [], None
    for t, tag in enumerate([*tags.tolist(), 0]):
        if start is not None and tag != 2 * kind + 2:
            found.append((kind, start, t))
            start = None
        if tag % 2:
            kind, start = tag // 2, t
    return found
