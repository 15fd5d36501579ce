"""A small gated recurrent network over word symbols, in numpy.

The output softmax is factored by class: first the class of the next word,
then, for frequent words, the word within its class.  Other words share a
class; their part of it is settled by the caller.  Documents are laid into
lanes that run side by side, and a lane's state goes on from window to window
until its document ends, so probabilities are those of complete documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 32
CLASS_WORDS = 32  # frequent words of a class
WINDOW = 32  # steps computed together, and steps that an error is followed back
LANES = 256  # documents scored side by side
TRAINED_LANES = 256

Weights = dict[str, np.ndarray]


def fresh_weights(frequent: int, shared: int, seed: int = 0) -> Weights:
    """Weights for ``frequent`` words with a symbol each and ``shared`` classes of other words."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
    classes = -(-frequent // CLASS_WORDS)
    return {
        "input": normal(frequent + shared, 3 * HIDDEN, by=0.3),
        "recurrent": normal(HIDDEN, 3 * HIDDEN, by=HIDDEN**-0.5),
        "class": normal(classes + shared, HIDDEN, by=0.1),
        "class_bias": np.zeros(classes + shared, np.float32),
        "word": normal(frequent, HIDDEN, by=0.1),
        "word_bias": np.zeros(frequent, np.float32),
    }


class Lanes:
    """Documents of ``symbols`` laid into lanes of about equal length, the longest lane first."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, lanes: int, end: int):
        heap = [(0, k) for k in range(min(lanes, len(lengths)))]
        lane = np.empty(len(lengths), np.int64)
        for doc in np.argsort(-lengths, kind="stable").tolist():
            held, k = heap[0]
            lane[doc] = k
            heapq.heapreplace(heap, (held + int(lengths[doc]), k))
        sizes = np.bincount(lane, weights=lengths).astype(np.int64)
        rank = np.empty(len(sizes), np.int64)
        rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
        order = np.lexsort((np.arange(len(lengths)), rank[lane]))
        self.sizes = np.sort(sizes)[::-1]
        self.first = np.cumsum(self.sizes) - self.sizes
        # The lanes' common array: each place's symbol, the one before it, and its document.
        starts = (np.cumsum(lengths) - lengths)[order]
        own = lengths[order]
        self.doc = np.repeat(order, own).astype(np.int32)
        self.symbols = symbols[np.arange(len(symbols)) + np.repeat(starts - (np.cumsum(own) - own), own)]
        self.begins = np.zeros(len(symbols), bool)
        self.begins[np.cumsum(own) - own] = True
        self.previous = np.where(self.begins, np.asarray(end, symbols.dtype), np.roll(self.symbols, 1))

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(previous symbol, symbol, document begins, document, real) by (step, lane)."""
        for low in range(0, int(self.sizes[0]) if len(self.sizes) else 0, WINDOW):
            active = int(np.searchsorted(-self.sizes, -low))
            step = low + np.arange(min(WINDOW, int(self.sizes[0]) - low))[:, None]
            real = step < self.sizes[:active]
            at = np.minimum(self.first[:active] + step, len(self.symbols) - 1)
            yield self.previous[at], self.symbols[at], self.begins[at], self.doc[at], real


def by_gate(rows: np.ndarray) -> np.ndarray:
    """Weights of the update gate, the reset gate and the new state, each in one piece."""
    return np.ascontiguousarray(rows.reshape(len(rows), 3, HIDDEN).transpose(1, 0, 2))


def side_by_side(gates: np.ndarray) -> np.ndarray:
    """The reverse of ``by_gate``."""
    return gates.transpose(1, 0, 2).reshape(gates.shape[1], 3 * HIDDEN)


def run(w: Weights, previous: np.ndarray, begins: np.ndarray, h: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after each step, which predict that step's symbol, and what going back needs."""
    inputs, recurrent = by_gate(w["input"]), by_gate(w["recurrent"])
    # A gate is 1 / (1 + exp(-x)), which is (1 + tanh(x / 2)) / 2.
    inputs[:2] *= 0.5
    recurrent[:2] *= 0.5
    fed = inputs.take(previous, axis=1)
    states = np.empty((*previous.shape, HIDDEN), np.float32)
    fresh = begins.any(axis=1)
    tape = []
    for t in range(len(previous)):
        if fresh[t]:
            h = h * ~begins[t][:, None]
        own = np.matmul(h, recurrent)
        gates = own[:2] + fed[:2, t]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates
        new = reset * own[2]
        new += fed[2, t]
        np.tanh(new, out=new)
        if keep:
            tape.append((h, update, reset, new, own[2]))
        h = h - new
        h *= update
        h += new
        states[t] = h
    return states, tape


def chosen(logits: np.ndarray, own: np.ndarray, errors: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each column's ``own`` row and, with ``errors``, the loss's slope by logit; overwrites ``logits``."""
    logits -= logits.max(axis=0)
    at = own, np.arange(len(own))
    found = logits[at]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if errors:
        logits /= total
        logits[at] -= 1
    return found - np.log(total), logits if errors else None


def by_class(symbols: np.ndarray, most: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The symbols below ``most`` in groups of neighbours, and the positions at which one of a group occurs."""
    groups = -(-most // CLASS_WORDS)
    # Short integers are sorted by their digits, which is several times faster.
    classes = np.where(symbols < most, symbols // CLASS_WORDS, groups).astype(np.int16)
    order = np.argsort(classes, kind="stable")
    ends = np.cumsum(np.bincount(classes, minlength=groups + 1)).tolist()
    for k, (low, high) in enumerate(zip([0, *ends], ends[:groups])):
        if high > low:
            yield slice(k * CLASS_WORDS, min(most, (k + 1) * CLASS_WORDS)), order[low:high]


def class_of(symbols: np.ndarray, frequent: int) -> np.ndarray:
    return np.where(symbols < frequent, symbols // CLASS_WORDS, symbols - frequent + -(-frequent // CLASS_WORDS))


def log_probabilities(w: Weights, states: np.ndarray, symbols: np.ndarray, grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each symbol and, with ``grads``, the loss's slope by state."""
    frequent, errors = len(w["word"]), grads is not None
    out, wrong = chosen(w["class"] @ states.T + w["class_bias"][:, None], class_of(symbols, frequent), errors)
    slope = None
    if errors:
        slope = wrong.T @ w["class"]
        grads["class"], grads["class_bias"] = wrong @ states, wrong.sum(1)
        grads["word"], grads["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
    slopes, places = [], []
    for words, at in by_class(symbols, frequent):
        own = states.take(at, axis=0)
        found, wrong = chosen(w["word"][words] @ own.T + w["word_bias"][words, None], symbols[at] - words.start, errors)
        out[at] += found
        if errors:
            slopes.append(wrong.T @ w["word"][words])
            places.append(at)
            grads["word"][words], grads["word_bias"][words] = wrong @ own, wrong.sum(1)
    if slopes:
        # Reading rows from their places is faster than adding to places.
        slopes.append(np.zeros_like(slope[:1]))
        source = np.full(len(symbols), -1)
        source[np.concatenate(places)] = np.arange(sum(map(len, places)))
        slope += np.concatenate(slopes).take(source, axis=0, mode="wrap")
    return out, slope


def go_back(w: Weights, previous: np.ndarray, begins: np.ndarray, tape: list, slope: np.ndarray, grads: Weights) -> None:
    """Follow the slopes by state back through a window."""
    back = by_gate(w["recurrent"]).transpose(0, 2, 1)
    fed = np.empty((3, *previous.shape, HIDDEN), np.float32)  # slopes by what the gates and the new state are fed
    kept = np.empty((*previous.shape, HIDDEN), np.float32)  # slopes by what the reset gate lets through
    later = np.zeros((previous.shape[1], HIDDEN), np.float32)
    fresh = begins.any(axis=1)
    for t in range(len(previous) - 1, -1, -1):
        h, update, reset, new, own = tape[t]
        now = slope[t] + later
        by_new = now * (1 - update)
        fed[0, t] = by_new * update * (h - new)
        by_new *= 1 - new * new
        fed[2, t] = by_new
        by_new *= reset
        kept[t] = by_new
        fed[1, t] = by_new * own * (1 - reset)
        later = now * update
        later += fed[0, t] @ back[0]
        later += fed[1, t] @ back[1]
        later += kept[t] @ back[2]
        if fresh[t]:
            later *= ~begins[t][:, None]
    before = np.concatenate([step[0] for step in tape]).T
    fed = fed.reshape(3, -1, HIDDEN)
    grads["recurrent"] = np.concatenate([before @ fed[0], before @ fed[1], before @ kept.reshape(-1, HIDDEN)], axis=1)
    symbols, sums = previous.ravel(), np.zeros((3, len(w["input"]), HIDDEN), np.float32)
    for group, at in by_class(symbols, len(w["input"])):
        member = np.eye(group.stop - group.start, dtype=np.float32)[symbols[at] - group.start]
        sums[:, group] = member.T @ fed.take(at, axis=1)
    grads["input"] = side_by_side(sums)


def train(w: Weights, symbols: np.ndarray, lengths: np.ndarray, end: int, rate: float, moments: dict) -> None:
    """One pass over documents by truncated backpropagation; ``w`` changes in place.

    Documents too long for one lane go on in another, so that all lanes end together.
    """
    size = max(WINDOW, -(-len(symbols) // TRAINED_LANES))
    pieces = -(-lengths // size)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    lengths = np.minimum(size, np.repeat(lengths, pieces) - nth * size)
    h = np.zeros((0, HIDDEN), np.float32)
    for previous, targets, begins, _, real in Lanes(symbols, lengths, TRAINED_LANES, end).windows():
        h = h[: previous.shape[1]] if len(h) else np.zeros((previous.shape[1], HIDDEN), np.float32)
        states, tape = run(w, previous, begins, h, keep=True)
        grads: Weights = {}
        if real.all():
            slope = log_probabilities(w, states.reshape(-1, HIDDEN), targets.ravel(), grads)[1].reshape(states.shape)
        else:
            slope = np.zeros_like(states)
            slope[real] = log_probabilities(w, states[real], targets[real], grads)[1]
        go_back(w, previous, begins, tape, slope, grads)
        h = states[-1]
        moments["t"] = t = moments.get("t", 0) + 1
        for name, g in grads.items():
            g /= np.float32(real.sum())
            m, v = moments.setdefault(name, (np.zeros_like(g), np.zeros_like(g)))
            m += np.float32(0.1) * (g - m)
            v += np.float32(0.01) * (g * g - v)
            w[name] -= np.float32(rate / (1 - 0.9**t)) * m / (np.sqrt(v / np.float32(1 - 0.99**t)) + np.float32(1e-6))


def score(w: Weights, symbols: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """Log10 probability of each document's symbols."""
    total = np.zeros(len(lengths))
    h = np.zeros((0, HIDDEN), np.float32)
    for previous, targets, begins, doc, real in Lanes(symbols, lengths, LANES, end).windows():
        h = h[: previous.shape[1]] if len(h) else np.zeros((previous.shape[1], HIDDEN), np.float32)
        states, _ = run(w, previous, begins, h)
        h = states[-1]
        total += np.bincount(doc[real], weights=log_probabilities(w, states[real], targets[real])[0], minlength=len(total))
    return total / np.log(10)
