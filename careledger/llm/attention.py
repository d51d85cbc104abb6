"""A small causal self-attention language model over token ids, in numpy.

Tokens fall into classes by the tokens around them. One attention layer over
the classes of up to ``CONTEXT`` tokens gives the next token's class; within it
a token is as likely as it is after the class of the token before. Longer texts
are read in overlapping windows: each token is scored once, with at least half
a window before it.

Classes and frequencies come from counts of all pairs of neighbouring tokens.
The weights are learnt apart on any number of parts of a corpus, which all give
windows in proportion to their length, and averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTEXT = 16
STEP = CONTEXT // 2
CLASSES = 64
WIDTH = 16
#: Windows scored at a time.
WINDOWS = 512
#: Times that a corpus is learnt from. Each pass takes other windows, and together they score every token.
PASSES = 2
STRIDE = PASSES * STEP
#: Windows in a step of learning.
BATCH = 256
#: The most frequent tokens, whose places beside a token tell its class.
NEIGHBOURS = 64
#: Scores and logits stay within this, so their exponentials fit 32-bit floats.
LIMIT = np.float32(60)


@dataclass
class AttentionModel:
    """Parameters by name; class ``CLASSES`` is the start of a text."""

    classes: np.ndarray
    #: log of each token's share of its class, by the class before it.
    share: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log probability of each text; ``ids`` holds all texts in a row."""
        ends = np.cumsum(lengths)
        begins = ends - lengths
        known = self.classes[ids]
        # Every window scores STEP tokens and sees as many before them.
        counts = -(-lengths // STEP)
        text = np.repeat(np.arange(len(lengths)), counts)
        step = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        totals = np.zeros(len(lengths))
        for part in range(0, len(text), WINDOWS):
            owner = text[part : part + WINDOWS]
            first = begins[owner] + step[part : part + WINDOWS] * STEP
            targets = first[:, None] + np.arange(STEP)
            inputs = first[:, None] + np.arange(-STEP, STEP) - 1
            inside = inputs >= begins[owner][:, None]
            context = np.where(inside, known[np.clip(inputs, 0, len(ids) - 1)], CLASSES)
            valid = targets < ends[owner][:, None]
            targets = np.minimum(targets, len(ids) - 1)
            hidden = inputs < begins[owner][:, None] - 1
            logits, _ = forward(self.weights, context, hidden)
            chosen = np.take_along_axis(logits, known[targets][:, :, None], 2)[:, :, 0] - _log_sum(logits)
            scored = np.where(valid, chosen + self.share[context[:, STEP:], ids[targets]], 0.0).sum(1, dtype=np.float64)
            totals += np.bincount(owner, scored, minlength=len(lengths))
        return totals


def _log_sum(logits: np.ndarray) -> np.ndarray:
    return np.log(_sum(np.exp(logits)))


def _sum(x: np.ndarray) -> np.ndarray:
    """The sum over the last axis; as a product it takes a third of the time."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], x.dtype)).reshape(x.shape[:-1])


_CAUSAL = (np.arange(CONTEXT) <= np.arange(STEP, CONTEXT)[:, None]).astype(np.float32)


def forward(w: dict[str, np.ndarray], context: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Logits of the next class at the last ``STEP`` places of each window.

    ``hidden`` marks places before the start of the text, which no place sees.
    """
    last = context[:, STEP:]
    late = w["embed"].take(last, 0) + w["place"][STEP:]
    # Few classes and places: their projections are looked up.
    q = (w["embed"] @ w["query"]).take(last, 0) + w["place"][STEP:] @ w["query"]
    k = (w["embed"] @ w["key"]).take(context, 0) + w["place"] @ w["key"]
    v = (w["embed"] @ w["value"]).take(context, 0) + w["place"] @ w["value"]
    scores = np.exp(np.clip(q @ np.ascontiguousarray(k.transpose(0, 2, 1)), -LIMIT, LIMIT))
    scores *= _CAUSAL
    scores *= ~hidden[:, None, :]
    scores /= _sum(scores)[:, :, None]
    seen = late + scores @ v
    logits = (seen.reshape(-1, WIDTH) @ w["out"]).reshape(*last.shape, -1)
    logits += w["pair"].take(last, 0)
    return np.clip(logits, -LIMIT, LIMIT, out=logits), (late, q, k, v, scores, seen)


def gradients(w: dict, context: np.ndarray, hidden: np.ndarray, targets: np.ndarray) -> tuple[float, dict]:
    """Mean loss over the targets that are not negative, and its gradient for every parameter."""
    logits, (late, q, k, v, scores, seen) = forward(w, context, hidden)
    x = w["embed"][context] + w["place"]
    valid = targets >= 0
    safe = np.where(valid, targets, 0)[:, :, None]
    total = _log_sum(logits)
    loss = float((total - np.take_along_axis(logits, safe, 2)[:, :, 0])[valid].mean())
    error = np.exp(logits - total[:, :, None])
    np.put_along_axis(error, safe, np.take_along_axis(error, safe, 2) - 1, 2)
    error *= valid[:, :, None] / np.float32(valid.sum())
    flat = lambda a: a.reshape(-1, a.shape[-1])
    d_seen = error @ w["out"].T
    d_scores = d_seen @ v.transpose(0, 2, 1)
    d_scores = scores * (d_scores - (d_scores * scores).sum(2, keepdims=True))
    d_q, d_k, d_v = d_scores @ k, d_scores.transpose(0, 2, 1) @ q, scores.transpose(0, 2, 1) @ d_seen
    d_x = d_k @ w["key"].T + d_v @ w["value"].T
    d_x[:, STEP:] += d_seen + d_q @ w["query"].T
    found = {
        "out": flat(seen).T @ flat(error),
        "query": flat(late).T @ flat(d_q),
        "key": flat(x).T @ flat(d_k),
        "value": flat(x).T @ flat(d_v),
        "place": d_x.sum(0),
        "embed": np.zeros_like(w["embed"]),
        "pair": np.zeros_like(w["pair"]),
    }
    np.add.at(found["embed"], context, d_x)
    np.add.at(found["pair"], context[:, STEP:], error)
    return loss, found


def neighbour_cells(line: np.ndarray, column: np.ndarray) -> np.ndarray:
    """A cell ``token * 2 * NEIGHBOURS + column`` for every frequent token before or after a token.

    ``column`` numbers the frequent tokens and is negative for all others.
    """
    found = []
    for side, (token, other) in enumerate(((line[1:], line[:-1]), (line[:-1], line[1:]))):
        near = column[other] >= 0
        found.append((token[near] * 2 + side) * NEIGHBOURS + column[other[near]])
    return np.concatenate(found)


def group_tokens(beside: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """A class for each token, by k-means over its counts of ``neighbour_cells``."""
    seen = np.flatnonzero(counts)
    if not len(seen):
        return np.arange(len(counts)) % CLASSES
    points = np.sqrt(beside[seen] / counts[seen, None]).astype(np.float32)
    weight = counts[seen].astype(np.float64)
    pick = np.random.default_rng(seed)
    centres = points[pick.choice(len(seen), min(CLASSES, len(seen)), replace=False, p=weight / weight.sum())]
    for _ in range(12):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, 1)
        for c in range(len(centres)):
            own = nearest == c
            if own.any():
                centres[c] = np.average(points[own], 0, weight[own])
    # Tokens that the corpus lacks join those it has least often.
    least = nearest[counts[seen] == counts[seen].min()]
    classes = np.full(len(counts), np.bincount(least).argmax())
    classes[seen] = nearest
    return classes


def start_model(classes: np.ndarray, follows: np.ndarray, seed: int = 0) -> AttentionModel:
    """A model that knows only ``follows``: how often each token comes after each class (last row: starts a text)."""
    after = np.stack([np.bincount(classes, row, minlength=CLASSES) for row in follows])
    smooth = follows.sum(0) + 0.1
    plain = smooth / np.bincount(classes, smooth, minlength=CLASSES)[classes]
    # After a class that says little, a token's plain share of its class counts more.
    share = np.log((follows + 5 * plain) / (after[:, classes] + 5)).astype(np.float32)
    pick = np.random.default_rng(seed)
    shapes = {
        "embed": (CLASSES + 1, WIDTH), "place": (CONTEXT, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
        "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES),
    }
    weights = {name: pick.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    weights["out"] *= 0.1
    weights["pair"] = np.log((after + 1) / (after + 1).sum(1, keepdims=True)).astype(np.float32)
    return AttentionModel(classes, share, weights)


def training_windows(rows: list[np.ndarray], phase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``context, hidden, targets`` of windows from every text, given as classes of its tokens.

    Windows begin at every ``STRIDE`` tokens, and ``phase`` moves them. Those of
    ``phase`` 0, ``STEP`` and so on, up to ``STRIDE``, score every token.
    """
    padded = [np.concatenate((np.full(STEP, -1), [CLASSES], row, np.full(STEP, -1))) for row in rows]
    line = np.concatenate(padded)
    begins = np.cumsum([0, *map(len, padded[:-1])])
    # A window may begin at any place whose scored half starts inside a text.
    starts = [at + np.arange(phase % min(len(row), STRIDE), len(row), STRIDE) for row, at in zip(rows, begins.tolist())]
    at = np.concatenate(starts)[:, None]
    window = line[at + np.arange(CONTEXT)]
    # Places before the start of the text, and whatever lies past its end, are never scored.
    hidden = (np.cumsum(window == CLASSES, 1) == 0) & (window == CLASSES).any(1, keepdims=True)
    past = np.cumsum(window[:, STEP:] < 0, 1) > 0
    targets = np.where(past, -1, line[at + np.arange(STEP, CONTEXT) + 1])
    return np.where(window < 0, CLASSES, window), hidden, np.where(targets == CLASSES, -1, targets)


class Learner:
    """Improves a copy of a model's weights, chunk by chunk of texts."""

    def __init__(self, weights: dict[str, np.ndarray], seed: int = 0):
        self.weights = {name: x.copy() for name, x in weights.items()}
        self.steps = 0
        self._pick = np.random.default_rng(seed)
        self._first = {name: np.zeros_like(x) for name, x in weights.items()}
        self._second = {name: np.zeros_like(x) for name, x in weights.items()}

    def learn(self, rows: list[np.ndarray], phase: int) -> None:
        context, hidden, targets = training_windows(rows, phase)
        order = self._pick.permutation(len(context))
        for start in range(0, len(order), BATCH):
            at = order[start : start + BATCH]
            self._step(gradients(self.weights, context[at], hidden[at], targets[at])[1], len(at) / BATCH)

    def _step(self, found: dict[str, np.ndarray], part: float) -> None:
        self.steps += 1
        rate = 0.01 * part / np.sqrt(1 + self.steps / 100)
        for name, g in found.items():
            first, second = self._first[name], self._second[name]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            up, down = first / (1 - 0.9**self.steps), second / (1 - 0.99**self.steps)
            self.weights[name] -= (rate * up / (np.sqrt(down) + 1e-6)).astype(np.float32)
