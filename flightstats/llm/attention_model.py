"""A small causal self-attention language model over subword ids, in numpy.

Each position attends to the ids before it within its window; from what it
gathers, a hidden layer weighs a few learnt id distributions and what followed
the last id in the corpus, and their mixture is the prediction for the next id:

    p(next | context) = sum over k of weight_k(context) * distribution_k(next)

So a token costs a few dozen operations instead of one per vocabulary entry,
and every probability is exact.  Frequent ids have places of their own; the
others share a place and are told apart by how often they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTEXT, SCORED = 8, 24  # a window: ids read only, then ids predicted
WIDTH, HIDDEN, MIXED = 16, 32, 23


@dataclass
class Vocabulary:
    """Places of ids: 0 for padding, 1 for text borders, then frequent ids, then one for all others."""

    place: np.ndarray  # by id
    rare: np.ndarray  # natural log of an id's share of the last place; 0 for the others

    @classmethod
    def of_counts(cls, counts: np.ndarray, size: int = 2048) -> Vocabulary:
        own = np.argsort(-counts, kind="stable")[:size - 3]
        own = own[counts[own] > 0]
        place = np.full(len(counts), len(own) + 2)
        place[own] = np.arange(len(own)) + 2
        others = place == len(own) + 2
        smoothed = (counts + 1.0) * others
        return cls(place.astype(np.int32), np.where(others, np.log(np.maximum(smoothed, 1) / max(1, smoothed.sum())), 0).astype(np.float32))

    @property
    def size(self) -> int:
        return int(self.place.max(initial=1)) + 1


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows that predict each id of each text, and each text's end, exactly once.

    Returns places of shape (n, CONTEXT + SCORED + 1), padded with 0, and the
    text each window belongs to.
    """
    lengths = np.array([len(t) for t in texts]) + 1
    blocks = -(-lengths // SCORED)
    starts = CONTEXT + np.concatenate([[0], np.cumsum(blocks * SCORED + CONTEXT + 1)[:-1]])
    stream = np.zeros(starts[-1] + blocks[-1] * SCORED + 1, texts[0].dtype)
    for start, text in zip(starts, texts):
        stream[start], stream[start + len(text) + 1] = 1, 1
        stream[start + 1:start + 1 + len(text)] = text
    owner = np.repeat(np.arange(len(texts)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = starts[owner] + nth * SCORED - CONTEXT
    return np.lib.stride_tricks.sliding_window_view(stream, CONTEXT + SCORED + 1)[first], owner


def neighbours(texts: list[np.ndarray], size: int) -> np.ndarray:
    """``before * size + after`` for all neighbouring places, each text with a border before and after it."""
    border = np.ones(1, np.int32)
    stream = np.concatenate([border, *(part for text in texts for part in (text, border))])
    return stream[:-1] * size + stream[1:]


def new_weights(vocabulary: int, counts: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """Random weights; every mixed distribution starts near the ids' own frequencies."""
    rng = np.random.default_rng(seed)

    def draw(*shape, scale=None):
        return rng.normal(0, scale or shape[0] ** -0.5, shape).astype(np.float32)

    return {"ids": draw(vocabulary, WIDTH, scale=0.3), "positions": draw(CONTEXT + SCORED, WIDTH, scale=0.1),
            "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH), "value": draw(WIDTH, WIDTH),
            "hidden": draw(WIDTH, HIDDEN), "hidden0": np.zeros(HIDDEN, np.float32),
            "mix": draw(HIDDEN, MIXED + 1), "mix0": np.zeros(MIXED + 1, np.float32),
            "logits": (draw(MIXED, vocabulary, scale=0.5) + np.log(counts + 0.5)).astype(np.float32)}


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


SEES = np.tril(np.ones((SCORED, CONTEXT + SCORED), np.float32), CONTEXT)


def followers(places: np.ndarray, size: int) -> np.ndarray:
    """How often each place follows each other one in the predicted part of some windows."""
    pairs = places[:, CONTEXT:-1].astype(np.int64) * size + places[:, CONTEXT + 1:]
    return np.bincount(pairs[places[:, CONTEXT + 1:] > 0], minlength=size * size).reshape(size, size).astype(np.float32)


def mixed_distributions(logits: np.ndarray) -> np.ndarray:
    """The mixed distributions by id; a last column leaves room for what followed the last id."""
    table = np.zeros((logits.shape[1], MIXED + 1), logits.dtype)
    table[:, :MIXED] = softmax(logits).T
    return table


def forward(w: dict, places: np.ndarray, table: np.ndarray, follows: np.ndarray) -> tuple:
    """Probability of each predicted id, and what the gradient needs.

    ``table`` holds the mixed distributions by id, ``follows`` the chance of
    each predicted id to follow the one before it.  Attention and mixture are
    divided by their sums only after they have been applied, and padding counts
    for nothing because its values, with the 1 that adds up the sum, are 0.
    """
    read, target = places[:, :-1], places[:, CONTEXT + 1:]
    x = w["ids"].take(read, axis=0)
    x += w["positions"]
    own = np.ascontiguousarray(x[:, CONTEXT:])
    q = (own.reshape(-1, WIDTH) @ (w["query"] * np.float32(WIDTH ** -0.5))).reshape(own.shape)
    k = (x.reshape(-1, WIDTH) @ w["key"]).reshape(x.shape)
    v = np.ones((*read.shape, WIDTH + 1), x.dtype)
    v[..., :WIDTH] = (x.reshape(-1, WIDTH) @ w["value"]).reshape(x.shape)
    if not read.all():
        v[read == 0] = 0
    attention = q @ k.transpose(0, 2, 1)
    np.exp(np.clip(attention, -np.inf, 60, out=attention), out=attention)
    attention *= SEES
    gathered = attention @ v
    weight = gathered[..., WIDTH:] + np.float32(1e-20)
    found = gathered[..., :WIDTH] / weight
    seen = (found + own).reshape(-1, WIDTH)
    hidden = seen @ w["hidden"]
    hidden += w["hidden0"]
    np.clip(hidden, 0, np.inf, out=hidden)
    mix = hidden @ w["mix"]
    mix += w["mix0"]
    np.exp(np.clip(mix, -60, 60, out=mix), out=mix)
    chances = table.take(target.ravel(), axis=0)
    chances[:, MIXED] = follows.ravel()
    chances *= mix
    each = np.ones(MIXED + 1, x.dtype)
    whole = mix @ each
    chance = chances @ each
    chance /= whole
    return chance.reshape(target.shape), (read, target, x, own, q, k, v, attention, weight, found, seen, hidden, mix, whole, chances)


def gradient(w: dict, places: np.ndarray, counts: np.ndarray | tuple[np.ndarray, np.ndarray]) -> tuple[float, dict]:
    """Mean surprise (in nats) per id and its gradient by all weights.

    The windows are part of the corpus that ``counts`` (of followers) comes
    from, so each pair is left out of its own prediction.  The counts may come
    with their sums by row, which many steps can share.
    """
    counts, sums = counts if isinstance(counts, tuple) else (counts, counts.sum(axis=1))
    before, after = places[:, CONTEXT:-1], places[:, CONTEXT + 1:]
    follows = np.maximum(counts[before, after] - 1, 0) / np.maximum(sums[before] - 1, 1)
    table = mixed_distributions(w["logits"])
    chance, (read, target, x, own, q, k, v, attention, weight, found, seen, hidden, mix, whole, each) = forward(w, places, table, follows)
    chance, real = np.maximum(chance.ravel(), 1e-30), (target.ravel() > 0).astype(x.dtype)
    total = max(1.0, float(real.sum()))
    loss = -float(np.log(chance) @ real) / total
    real /= whole * x.dtype.type(total)
    g, duty, d_mix = {}, each, mix
    duty *= (real / chance)[:, None]
    d_mix *= real[:, None]
    d_mix -= duty
    ones = np.ones(len(duty), x.dtype)
    g["logits"] = (table * (ones @ duty) - sum_by(target.ravel(), duty, len(table)))[:, :MIXED].T
    g["mix"], g["mix0"] = hidden.T @ d_mix, ones @ d_mix
    d_hidden = d_mix @ w["mix"].T
    d_hidden *= hidden > 0
    g["hidden"], g["hidden0"] = seen.T @ d_hidden, ones @ d_hidden
    d_seen = (d_hidden @ w["hidden"].T).reshape(own.shape)
    d_gathered = np.empty((*target.shape, WIDTH + 1), x.dtype)
    np.divide(d_seen, weight, out=d_gathered[..., :WIDTH])
    d_gathered[..., WIDTH] = -np.einsum("nij,nij->ni", d_gathered[..., :WIDTH], found)
    d_v = (attention.transpose(0, 2, 1) @ d_gathered[..., :WIDTH])
    if not read.all():
        d_v[read == 0] = 0
    d_s = d_gathered @ v.transpose(0, 2, 1)
    d_s *= attention
    d_q, d_k = (d_s @ k).reshape(-1, WIDTH), (d_s.transpose(0, 2, 1) @ q).reshape(-1, WIDTH)
    d_q *= np.float32(WIDTH ** -0.5)
    d_v, flat = d_v.reshape(-1, WIDTH), x.reshape(-1, WIDTH)
    g["query"], g["key"], g["value"] = own.reshape(-1, WIDTH).T @ d_q, flat.T @ d_k, flat.T @ d_v
    d_x = (d_k @ w["key"].T + d_v @ w["value"].T).reshape(x.shape)
    d_x[:, CONTEXT:] += d_seen
    d_x[:, CONTEXT:] += (d_q @ w["query"].T).reshape(own.shape)
    g["positions"] = d_x.sum(axis=0)
    g["ids"] = sum_by(read.ravel(), d_x.reshape(-1, WIDTH), len(w["ids"]))
    return loss, g


def sum_by(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of each key."""
    keys = keys.astype(np.min_scalar_type(size))  # short keys are sorted by counting
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    out = np.zeros((size, rows.shape[1]), rows.dtype)
    out[keys[first]] = np.add.reduceat(rows.take(order, axis=0), first, axis=0)
    return out


def train(w: dict, places: np.ndarray, counts: np.ndarray, steps: int, rate: float, seed: int = 0, batch: int = 256) -> dict:
    """Adam over shuffled batches of windows, each drawn once before any is drawn again; returns new weights."""
    w = {name: value.copy() for name, value in w.items()}
    mean, spread = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    rng, order, at = np.random.default_rng(seed), np.empty(0, np.int64), 0
    for step in range(1, steps + 1):
        if at >= len(order):
            order, at = rng.permutation(len(places)), 0
        _, g = gradient(w, places[order[at:at + batch]].astype(np.int64), counts)
        at += batch
        now = rate * min(1, step / 20) * (1 - 0.9 * step / steps)
        for name, d in g.items():
            mean[name] += 0.1 * (d - mean[name])
            spread[name] += 0.02 * (d * d - spread[name])
            w[name] -= now * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(spread[name] / (1 - 0.98 ** step)) + 1e-8)
    return w


class Scorer:
    """Log10 probabilities of texts under fixed weights."""

    def __init__(self, weights: dict, vocabulary: Vocabulary, counts: np.ndarray):
        self.weights, self.vocabulary = weights, vocabulary
        self.follows = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).ravel()
        self.table = mixed_distributions(weights["logits"])

    def log_chances(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each id of each text and of the text's end, one after the other."""
        if not texts:
            return np.zeros(0)
        places, _ = windows([self.vocabulary.place[t] for t in texts])
        found = []
        for at in range(0, len(places), 128):  # what a step computes stays in the processor's cache
            part = places[at:at + 128]
            follows = self.follows[part[:, CONTEXT:-1] * len(self.table) + part[:, CONTEXT + 1:]]
            chance = forward(self.weights, part, self.table, follows)[0]
            found.append(np.log(np.maximum(chance[part[:, CONTEXT + 1:] > 0], 1e-30)))
        logs = np.concatenate(found).astype(float)
        rare = np.concatenate([np.append(self.vocabulary.rare[t], 0) for t in texts])
        return (logs + rare) / np.log(10)
