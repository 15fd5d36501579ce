"""The document model against plain counting, exact sums and unseen text; all texts are made up."""

import math
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stockbook.llm import language_model as lm
from stockbook.llm import word_network as net
from stockbook.llm.language_model import score_documents

DOCS = "doc_id long, text string, lang string, n_tokens string, score string"


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def sentences(rng, n):
    """Two made-up languages that share one word."""
    syllables = rng.choice([["ka", "ko", "tik", "ru"], ["éle", "mi", "sòn", "va"]])
    return " ".join("und" if rng.random() < 0.1 else "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3]))) for _ in range(n))


def test_counts_are_exact_and_unseen_documents_are_likelier_than_by_counts(spark):
    rng = random.Random(3)
    texts = [sentences(rng, rng.randint(5, 120)) for _ in range(400)]
    texts += [None, "", " \n\x0b", "ÀB Ab aB x \x1cy", "same text", "same text", "nie gesehen zzz", sentences(rng, 20_000)]
    docs = [(k, t) for k, t in enumerate(texts)] + [(5, texts[5]), (None, texts[0])]
    got = score_documents(spark.createDataFrame([(d, t, "x", "own", "own") for d, t in docs], DOCS).repartition(3)).collect()
    out = lambda d: d is None or zlib.crc32(str(d).encode()) % 10 == 0
    seen = Counter(w for d, t in docs if not out(d) for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    expected = sorted(
        (d if d is not None else -1, out(d), len(tokens(t)), sum(w in seen for w in tokens(t)), n, sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t)))
        for d, t in docs
    )
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert np.allclose([r[5] for r in found], [r[5] for r in expected])
    long = [r for r in got if r.held_out and r.n_tokens > 30]
    assert len(long) > 10 and all(r.score > r.base_score for r in long) and all(r.score < 0 for r in got)


def test_no_documents_and_none_to_learn_from(spark):
    empty = spark.createDataFrame([], DOCS)
    assert score_documents(empty).count() == 0
    row = score_documents(spark.createDataFrame([(None, "a b", "", "", "")], DOCS)).withColumn("finite", F.abs("score") < float("inf")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.finite) == (3, 0, 0, True)


def test_several_documents_and_none_to_learn_from(spark):
    rows = score_documents(spark.createDataFrame([(None, t, "", "", "") for t in ("a b", "", "c")], DOCS).coalesce(1)).collect()
    assert sorted((r.n_tokens, r.n_known, math.isfinite(r.score)) for r in rows) == [(1, 0, True), (2, 0, True), (3, 0, True)]


def test_words_are_split_and_looked_up_as_by_python():
    texts = [b"A b  \xc3\x80B", None, b" \n\x0b", b"x \x1cy\x0cb", b"Z\xff b " + b"long" * 50, b""] * 3
    words = [b"b", lm.END, b"x"]
    reader = lm.Reader(lm.Lexicon(words, np.ones(3), 3, 3, np.random.default_rng(1).random((lm.TRIPLES, lm.LETTER_CLASSES), np.float32)))
    for part in (pa.array(texts), pa.array(texts).slice(4, 9)):
        split = [[*(t or b"").lower().split(), lm.END] for t in part.to_pylist()]
        _, sizes, places, rare, at = reader.read(part)
        flat = [w for s in split for w in s]
        assert sizes.tolist() == [*map(len, split)]
        assert places.tolist() == [words.index(w) if w in words else -1 for w in flat]
        assert rare.to_pylist() == [w for w in flat if w not in words] == [flat[k] for k in at]


def test_probabilities_add_up_to_one_and_do_not_depend_on_company():
    w = net.fresh_weights(40, 3, seed=5)
    start = np.array([7, 41, 0])
    each = [net.score(w, np.append(start[:2], k), np.array([3]), 0)[0] for k in range(43)]
    first = net.score(w, start[:2], np.array([2]), 0)[0]
    assert abs(sum(10 ** (s - first) for s in each) - 1) < 1e-4
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 90, 50)
    symbols = rng.integers(0, 43, lengths.sum())
    alone = [net.score(w, part, np.array([len(part)]), 0)[0] for part in np.split(symbols, np.cumsum(lengths)[:-1])]
    assert np.allclose(net.score(w, symbols, lengths, 0), alone, rtol=1e-4)


def test_errors_are_followed_back_exactly():
    w = {k: v.astype(float) for k, v in net.fresh_weights(40, 3, seed=1).items()}
    rng = np.random.default_rng(0)
    lengths = np.array([4, 1, 9, 20])
    previous, symbols, begins, _, real = next(net.Lanes(rng.integers(0, 43, 34), lengths, 2, 0).windows())
    h = np.zeros((2, net.HIDDEN))
    loss = lambda: -net.log_probabilities(w, net.run(w, previous, begins, h)[0][real], symbols[real])[0].sum()
    states, tape = net.run(w, previous, begins, h, keep=True)
    grads, slope = {}, np.zeros_like(states)
    slope[real] = net.log_probabilities(w, states[real], symbols[real], grads)[1]
    net.go_back(w, previous, begins, tape, slope, grads)
    for name, g in grads.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[name][at] += 1e-3
        high = loss()
        w[name][at] -= 2e-3
        assert abs((high - loss()) / 2e-3 - g[at]) < 1e-3 * abs(g[at])
        w[name][at] += 1e-3


def test_network_reads_every_document_it_may_learn_from(spark, monkeypatch, tmp_path):
    docs = spark.createDataFrame([(k, b"a b" * (k + 1)) for k in range(60)], "doc_id long, text binary")
    table = np.zeros((lm.TRIPLES, lm.LETTER_CLASSES), np.float32)
    lexicon = lm.Lexicon([b"a", lm.END], np.ones(2), 10**9, 2, table)  # as large as a corpus of a billion tokens
    folder = str(tmp_path)

    class Noting:
        """Takes the network's place in the tasks and notes the lengths of the documents it is given."""

        fresh_weights = staticmethod(net.fresh_weights)

        @staticmethod
        def train(w, symbols, lengths, end, rate, moments):
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
                out.write(" ".join(map(str, lengths.tolist())))
            moments["t"] = 10**6

    monkeypatch.setattr(lm, "net", Noting)
    lm.trained(docs, lexicon, 60)
    read = [int(n) for path in tmp_path.iterdir() for n in path.read_text().split()]
    assert sorted(read) == [k + 3 for k in range(60)]
