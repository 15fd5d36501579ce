"""Toxicity scores from a small recurrent network.

A text is read as lower-case words in windows of 64 words, each window
overlapping the next by 16.  A word enters the network twice: as itself, if
the training sample knows it, and as the mean of its character n-grams, so
inflected and unseen words still carry their stem.  A gated recurrent layer
runs over the window in both directions, attention pools its states, and a
logistic unit gives the window's score.  A document scores as its most toxic
window does.

The network is fitted in numpy on a bounded sample of labelled documents and
then scores every window of every document inside the executors.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockbook.llm.frames import free_name
from stockbook.llm.memory import give_back, map_texts
from stockbook.llm.tokens import word_encoder
from stockbook.plans.workspace import stored

WORD = re.compile(r"\w+")
WINDOW, STRIDE = 64, 48
INPUT, HIDDEN = 16, 16
NGRAMS = (3, 4, 5)
NGRAM_BUCKETS = 1 << 15
CHUNK = 512  # windows computed at once
CACHED_WORDS = 100_000
NUMBERED_WORDS = 20_000  # words whose n-grams are numbered or embedded at once
SCORED_ROWS, GROUPED_WORDS = 2000, 100_000  # of the texts scored together
STEPS = 40  # of an epoch at least, about; small samples are shown several times
DECAY = 0.5  # of embeddings, by step and learning rate

# Bounds of the training sample for each class: documents, and characters of them all.
SAMPLE_PER_CLASS = 3000
SAMPLE_CHARS = 9_000_000
SHOWN = 8  # windows of a document in an epoch, until the network can tell which ones matter


def ngram_ids(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of ``words``: (flat ids, first position of each word)."""
    ids, starts, length = [np.empty(0, np.uint16)], [np.empty(0, np.int64)], 0
    for k in range(0, len(words), NUMBERED_WORDS):
        found, first = some_ngram_ids(words[k : k + NUMBERED_WORDS])
        ids.append(found)
        starts.append(first + length)
        length += len(found)
    return np.concatenate(ids), np.concatenate(starts)


def some_ngram_ids(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``ngram_ids`` of some thousand words.

    Words are laid out in one array with a line break around each; an n-gram
    may touch the breaks but not cross them.  Bucket 0 marks the ones that do.
    """
    codes = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    breaks = codes == 10
    padded = np.concatenate([codes, np.full(max(NGRAMS), 10, np.uint64)])
    inside = np.concatenate([breaks, np.ones(max(NGRAMS), bool)])
    n = len(codes) - 1
    ids = np.zeros((n, len(NGRAMS)), np.uint16)
    for k, size in enumerate(NGRAMS):
        mixed = np.full(n, size, np.uint64)
        crossed = np.zeros(n, bool)
        for j in range(size):
            mixed = (mixed ^ padded[j : j + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            if 0 < j < size - 1:
                crossed |= inside[j : j + n]
        ids[:, k] = np.where(crossed, 0, mixed % np.uint64(NGRAM_BUCKETS - 1) + np.uint64(1))
    starts = np.flatnonzero(breaks[:n])
    return ids.ravel(), starts * len(NGRAMS)


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window over texts laid end to end: (text, first word, words in it)."""
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = (np.cumsum(lengths) - lengths)[text] + nth * STRIDE
    return text, first, np.minimum(WINDOW, lengths[text] - nth * STRIDE)


def gather(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Word ids by (position, window); 0 beyond a window's end."""
    at = np.arange(WINDOW)[:, None]
    return np.where(at < size, ids[np.minimum(first + at, len(ids) - 1)], 0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Weights of the recurrent layer (both directions stacked), the attention and the output."""

    weights: dict[str, np.ndarray]
    vocabulary: dict[str, int]
    scale: tuple[float, float] = (1.0, 0.0)
    state: dict = field(default_factory=dict)

    @staticmethod
    def fresh(vocabulary: dict[str, int], rng: np.random.Generator) -> Network:
        normal = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        return Network(
            {
                "words": normal(len(vocabulary) + 1, INPUT, by=0.1),
                "ngrams": normal(NGRAM_BUCKETS, INPUT, by=0.3),
                "input": normal(2, INPUT, 3 * HIDDEN, by=INPUT**-0.5),
                "recurrent": normal(2, HIDDEN, 3 * HIDDEN, by=HIDDEN**-0.5),
                "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
                "attention": normal(2 * HIDDEN, by=0.1),
                "output": normal(2 * HIDDEN, by=0.1),
                "offset": np.zeros(1, np.float32),
            },
            vocabulary,
        )

    def embed(self, known: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Input vectors of words, and how many n-grams each has."""
        w = self.weights
        vectors = w["words"][known]
        vectors[known == 0] = 0
        counts = np.empty(len(starts), np.float32)
        ends = np.append(starts[1:], len(ids))
        for k in range(0, len(starts), NUMBERED_WORDS):
            part = slice(k, k + NUMBERED_WORDS)
            own = ids[starts[k] : ends[part][-1]]
            counts[part] = np.maximum(np.add.reduceat((own > 0).astype(np.float32), starts[part] - starts[k]), 1)
            grams = w["ngrams"][own]
            grams[own == 0] = 0
            vectors[part] += np.add.reduceat(grams, starts[part] - starts[k], axis=0) / counts[part, None]
        return vectors, counts

    def forward(self, x: np.ndarray, size: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows whose inputs are ``x`` (position, window, input)."""
        w, steps, n = self.weights, x.shape[0], x.shape[1]
        both = np.stack([x, x[::-1]])
        fed = np.matmul(both.reshape(2, steps * n, INPUT), w["input"]) + w["bias"]
        fed = fed.reshape(2, steps, n, 3 * HIDDEN)
        h = np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((2, steps, n, HIDDEN), np.float32)
        tape = []
        for t in range(steps):
            own = np.matmul(h, w["recurrent"])
            gates = 1 / (1 + np.exp(-(fed[:, t, :, : 2 * HIDDEN] + own[..., : 2 * HIDDEN])))
            update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(fed[:, t, :, 2 * HIDDEN :] + reset * own[..., 2 * HIDDEN :])
            if keep:
                tape.append((h, update, reset, new, own[..., 2 * HIDDEN :]))
            h = new + update * (h - new)
            states[:, t] = h
        joined = np.concatenate([states[0], states[1, ::-1]], axis=-1)
        marks = joined @ w["attention"]
        marks = np.where(np.arange(steps)[:, None] < size, marks, -1e9)
        shares = np.exp(marks - marks.max(0))
        shares /= shares.sum(0)
        pooled = np.einsum("tn,tnh->nh", shares, joined)
        logits = pooled @ w["output"] + w["offset"]
        return logits, {"both": both, "tape": tape, "joined": joined, "shares": shares, "pooled": pooled} if keep else {}

    def backward(self, slope: np.ndarray, kept: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights and of the inputs; ``slope`` is the loss's by logit."""
        w, both, joined, shares = self.weights, kept["both"], kept["joined"], kept["shares"]
        steps, n = shares.shape
        grads = {"offset": slope.sum(keepdims=True), "output": kept["pooled"].T @ slope}
        pooled = slope[:, None] * w["output"]
        by_share = np.einsum("nh,tnh->tn", pooled, joined)
        by_mark = shares * (by_share - (shares * by_share).sum(0))
        grads["attention"] = np.einsum("tn,tnh->h", by_mark, joined)
        out = shares[..., None] * pooled + by_mark[..., None] * w["attention"]
        out = np.stack([out[..., :HIDDEN], out[::-1, :, HIDDEN:]])
        fed = np.empty((2, steps, n, 3 * HIDDEN), np.float32)
        grads["recurrent"] = np.zeros_like(w["recurrent"])
        later = np.zeros((2, n, HIDDEN), np.float32)
        back = w["recurrent"].transpose(0, 2, 1)
        for t in range(steps - 1, -1, -1):
            h, update, reset, new, own = kept["tape"][t]
            now = out[:, t] + later
            by_new = now * (1 - update) * (1 - new * new)
            by_gates = np.concatenate(
                [now * (h - new) * update * (1 - update), by_new * own * reset * (1 - reset), by_new * reset], axis=-1
            )
            fed[:, t, :, : 2 * HIDDEN] = by_gates[..., : 2 * HIDDEN]
            fed[:, t, :, 2 * HIDDEN :] = by_new
            grads["recurrent"] += np.matmul(h.transpose(0, 2, 1), by_gates)
            later = now * update + np.matmul(by_gates, back)
        flat = fed.reshape(2, steps * n, 3 * HIDDEN)
        grads["bias"] = flat.sum(1, keepdims=True)
        grads["input"] = np.matmul(both.reshape(2, steps * n, INPUT).transpose(0, 2, 1), flat)
        inputs = np.matmul(flat, w["input"].transpose(0, 2, 1)).reshape(2, steps, n, INPUT)
        return grads, inputs[0] + inputs[1, ::-1]

    def step(self, grads: dict[str, np.ndarray], rate: float) -> None:
        """One Adam step."""
        self.state["t"] = t = self.state.get("t", 0) + 1
        for name, g in grads.items():
            m, v = self.state.get(name) or (np.zeros_like(g), np.zeros_like(g))
            m += np.float32(0.1) * (g - m)
            v += np.float32(0.01) * (g * g - v)
            self.state[name] = m, v
            self.weights[name] -= np.float32(rate / (1 - 0.9**t)) * m / (np.sqrt(v / np.float32(1 - 0.99**t)) + np.float32(1e-6))
            if name in ("words", "ngrams"):
                self.weights[name] *= np.float32(1 - DECAY * rate)


def add_rows(ids: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``rows`` by id."""
    return np.stack([np.bincount(ids, weights=rows[:, d], minlength=size) for d in range(rows.shape[1])], axis=1).astype(np.float32)


def some_windows(windows: np.ndarray, text: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Up to ``SHOWN`` of the windows of each text, at random."""
    mixed = rng.permutation(windows)
    mixed = mixed[np.argsort(text[mixed], kind="stable")]
    _, first, counts = np.unique(text[mixed], return_index=True, return_counts=True)
    return mixed[np.arange(len(mixed)) - np.repeat(first, counts) < SHOWN]


def fit(texts: list[str], toxic: np.ndarray, epochs: int = 6, seed: int = 7) -> Network:
    """Fit the network to labelled texts.

    A label is about the document, not about each window: after two epochs,
    windows of toxic documents that the network finds clean are left out,
    except for the most toxic one of each document, and the clean windows
    that it finds most toxic are shown again.  Until then a long document
    shows some of its windows, drawn anew in each epoch.  A fifth of the texts
    is set aside to scale document scores to probabilities.
    """
    rng = np.random.default_rng(seed)
    split = [[sys.intern(w) for w in WORD.findall(t.lower())] for t in texts]
    seen = Counter(w for words in split for w in set(words))
    vocabulary = {w: k for k, w in enumerate(sorted(w for w, n in seen.items() if n >= 3), 1)}
    net = Network.fresh(vocabulary, rng)
    words = sorted(seen)
    if not words or toxic.min() == toxic.max():
        return Network(net.weights, vocabulary, (0.0, 10.0 * (2 * float(toxic.mean()) - 1) if len(toxic) else -10.0))
    number = {w: k for k, w in enumerate(words, 1)}
    known = np.array([0] + [vocabulary.get(w, 0) for w in words])
    grams, starts = ngram_ids(words)
    ends = np.append(starts[1:], len(grams))
    ids = np.array([number[w] for ws in split for w in ws])
    text, first, size = windows_of(np.array([len(ws) for ws in split]))
    del split, seen, words, number
    apart = rng.random(len(texts)) < 0.2
    dirty = np.flatnonzero(~apart[text] & (toxic[text] == 1))
    clean = rng.permutation(np.flatnonzero(~apart[text] & (toxic[text] == 0)))
    few = 1 + len(some_windows(dirty, text, rng)) * 3 // 2
    for epoch in range(epochs):
        if epoch < 2:
            use = np.concatenate([some_windows(dirty, text, rng), clean[:few]])
        if epoch in (2, 4):
            table = np.concatenate([np.zeros((1, INPUT), np.float32), net.embed(known[1:], grams, starts)[0]])
            logits = score_windows(net, table, ids, first, size)
            top = np.full(len(texts), -np.inf)
            np.maximum.at(top, text, logits)
            dirty = dirty[(logits[dirty] > 0) | (logits[dirty] == top[text[dirty]])]
            hard = clean[np.argsort(-logits[clean])]
            use = np.concatenate([dirty, hard[: few // 2], rng.choice(clean, min(len(clean), few // 2), replace=False)])
        passes = 1 + STEPS * 384 // (2 * len(use))
        shown = np.concatenate([rng.permutation(use) for _ in range(passes)])
        for batch in np.array_split(shown, max(1, len(shown) // 384)):
            at = gather(ids, first[batch], size[batch])
            own, where = np.unique(at, return_inverse=True)
            real = own[own > 0] - 1
            counts = ends[real] - starts[real]
            flat = np.repeat(starts[real] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            begins = np.cumsum(counts) - counts
            vectors, n_grams = net.embed(known[real + 1], grams[flat], begins)
            pad = len(own) - len(real)
            table = np.concatenate([np.zeros((pad, INPUT), np.float32), vectors])
            logits, kept = net.forward(table[where.reshape(at.shape)], size[batch], keep=True)
            slope = ((sigmoid(logits) - toxic[text[batch]]) / len(batch)).astype(np.float32)
            grads, inputs = net.backward(slope, kept)
            by_word = add_rows(where.ravel(), inputs.reshape(-1, INPUT), len(own))[pad:]
            grads["words"] = add_rows(known[real + 1], by_word, len(vocabulary) + 1)
            grads["ngrams"] = add_rows(grams[flat], np.repeat(by_word / n_grams[:, None], counts, axis=0), NGRAM_BUCKETS)
            net.step(grads, 0.01 if epoch < epochs - 2 else 0.003)
    table = np.concatenate([np.zeros((1, INPUT), np.float32), net.embed(known[1:], grams, starts)[0]])
    logits = score_windows(net, table, ids, first, size)
    top = np.full(len(texts), -10.0)
    np.maximum.at(top, text, logits)
    checked = apart if 0 < toxic[apart].sum() < apart.sum() else np.ones(len(texts), bool)
    return Network(net.weights, vocabulary, scaled(top[checked], toxic[checked]))


def scaled(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn a document's highest logit into a probability.

    The offset puts an even score at the cut with the fewest errors, midway
    through the gap there.
    """
    order = np.argsort(logits)
    x, y = logits[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([[0], np.cumsum((1 - y)[::-1])])[::-1]
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
    return 1.0, -float(np.median(edges[best]))


def score_windows(net: Network, table: np.ndarray, ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Logit of every window, some thousand at a time."""
    out = np.empty(len(first), np.float32)
    for k in range(0, len(first), CHUNK):
        part = slice(k, k + CHUNK)
        out[part] = net.forward(table[gather(ids, first[part], size[part])], size[part])[0]
    return out


class Scorer:
    """Scores texts, remembering the input vectors of words it has met."""

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.ids: dict[str, int] = {}
        self.table = np.zeros((1, INPUT), np.float32)

    def number(self, words: list[str]) -> np.ndarray:
        if len(self.ids) > CACHED_WORDS:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.ids]
        if new:
            known = np.array([self.net.vocabulary.get(w, 0) for w in new])
            self.table = np.concatenate([self.table, self.net.embed(known, *ngram_ids(new))[0]])
            self.ids.update(zip(new, range(len(self.ids) + 1, len(self.ids) + 1 + len(new))))
        return np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability that each text is toxic; 0 for texts without a word."""
        out = np.zeros(len(texts))
        group: list[list[str]] = []
        at: list[int] = []
        held = 0
        for k, text in enumerate(texts):
            words = WORD.findall((text or "").lower())
            if words:
                group.append(words)
                at.append(k)
                held += len(words)
            if group and (held > GROUPED_WORDS or k == len(texts) - 1):
                ids = self.number([w for words in group for w in words])
                text_of, first, size = windows_of(np.array([len(words) for words in group]))
                top = np.full(len(group), -np.inf)
                np.maximum.at(top, text_of, score_windows(self.net, self.table, ids, first, size))
                slope, offset = self.net.scale
                out[at] = sigmoid(slope * top + offset)
                group, at, held = [], [], 0
        return out


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[str], np.ndarray]:
    """Up to ``per_class`` labelled texts of each class, in an order that hashing the ids gives.

    Texts of every length are taken whole, until a class has ``SAMPLE_CHARS``
    characters; its first text is always taken.  Labels of both classes with
    texts for only one are an error, as nothing could be learnt from them.
    """
    order = F.xxhash64("doc_id")
    known = labels.filter("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    sizes = docs.select("doc_id", F.length("text").alias("chars")).filter("chars > 0").groupBy("doc_id").agg(F.sum("chars").alias("chars"))
    sizes = stored(known.join(sizes, "doc_id"), "labelled_sizes")
    chosen = []
    for kind in (0, 1):
        held = 0
        for row in sizes.filter(F.col("toxic") == kind).orderBy(order, "doc_id").limit(per_class).collect():
            held += row.chars
            if held > SAMPLE_CHARS and held > row.chars:
                break
            chosen.append((row.doc_id, kind))
    kinds = {kind for _, kind in chosen}
    if len(kinds) == 1 and known.select("toxic").distinct().count() == 2:
        raise ValueError(f"no document with a text is labelled toxic = {1 - kinds.pop()}, though such labels exist")
    ids = docs.sparkSession.createDataFrame(chosen, T.StructType([known.schema["doc_id"], T.StructField("kind", T.IntegerType())]))
    texts = docs.select("doc_id", "text").filter(F.length("text") > 0).join(F.broadcast(ids), "doc_id")
    found = sorted((r.kind, r.doc_id, r.text) for r in texts.collect())
    found = [(text, kind) for kind, _, text in found]
    return [text for text, _ in found], np.array([kind for _, kind in found], np.float32)


def score_toxicity(docs: DataFrame, net: Network, score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``: 0 to 1, higher when the text is likelier toxic.

    Null and empty texts score 0.  All other columns and repeated rows stay
    as they are.
    """
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast((net.weights, net.vocabulary, net.scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder.cache_clear()  # an earlier stage's words, if this Python worker ran it
        give_back()
        scorer = Scorer(Network(*shared.value))
        for batch in batches:
            parts = (batch.column(at).slice(k, SCORED_ROWS).to_pylist() for k in range(0, batch.num_rows, SCORED_ROWS))
            scores = pa.array(np.concatenate([np.empty(0), *map(scorer.scores, parts)]), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score])

    return map_texts(docs, run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def held_out() -> F.Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fitted(docs: DataFrame, labels: DataFrame) -> Network:
    """A network fitted to the labels outside the held-out fifth."""
    return fit(*training_sample(docs, labels.filter(~held_out())))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score, decision and whether the label was held out, for every document.

    Null and empty texts score 0, and repeated rows are each scored.  Without
    labels no document is found toxic; an empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    return score_toxicity(texts, fitted(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the network doesn't find toxic, with their own columns."""
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, fitted(docs, labels), score).filter(F.col(score) < 0.5).drop(score)
