"""How probable whole documents are, by word counts and by a recurrent network.

The corpus's words are counted first, all of them.  The most frequent ones get
a symbol each in the network's factored output; every other word belongs to one of
some classes that its letters decide, and has the share of its class that its
count gives it.  A word that was never met counts as one more word of its
class, so text of made-up words stays improbable.

The network is trained in the executors on every document that may be learnt
from: every trainer starts from the common weights, reads its part of a turn's
documents, and the trainers' weights are averaged after each turn.  Scoring looks up frequent words in a
table of fixed size and joins the counts of all others.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.llm import word_network as net
from stockbook.llm.memory import map_texts
from stockbook.llm.multi_index import codebook, nearest
from stockbook.plans.workspace import stored

END = b"\n"  # no word holds it
FREQUENT = 512  # words that the network tells apart
LETTER_CLASSES = 24  # of all other words
LOOKED_UP = 1 << 17  # words whose counts every executor gets
PRIOR = 0.1  # added to every count

# The letter classes start from about so many documents, and are then drawn from all.
LETTER_SEEDS = 2000
LETTER_PASSES = 2
TRIPLES = 2048

TRAINER_TOKENS = 400_000  # for one trainer, at least
TURNS, STEPS = 3, 100  # averaging turns, and steps of a trainer in each, at least

GROUPED_WORDS = 600_000  # looked up together
SPELLED = 64  # letters of a word that are added up side by side with those of others
CHUNK_TOKENS = 2_000_000  # scored side by side


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of UTF-8 texts, A to Z in lower case, and how many each text has; bytes split at ASCII white space only."""
    # Not large strings: pyarrow 23 lowers a slice of those wrongly.
    bare = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").cast(pa.string(), safe=False)))
    split = pc.ascii_split_whitespace(bare)
    words, sizes = split.flatten(), pc.list_value_length(split).to_numpy().astype(np.int64)
    blank = pc.binary_length(bare).to_numpy() == 0
    if blank.any():  # they were split into one empty word
        words, sizes = words.filter(pc.not_equal(words, "")), np.where(blank, 0, sizes)
    return words.cast(pa.binary()), sizes


def held_out() -> F.Column:
    """True for the tenth of the documents that is never learnt from; rows without an id belong to it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all ``texts``; each text also counts one end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(split_words(batch.column(0))[0])
            words = pa.concat_arrays([found.field(0), pa.array([END])])
            yield pa.RecordBatch.from_arrays([words, pa.concat_arrays([found.field(1), pa.array([batch.num_rows])])], names=["word", "n"])

    return map_texts(texts, run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest count, in steps of a few per cent, that no more than ``most`` words exceed."""
    step = F.floor(F.log2("n") * 32)
    held, least = 0, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            least = row.step + 1
            break
    return counts.filter(step >= least)


def letter_triples(lines: bytes) -> np.ndarray:
    """Buckets of three neighbouring bytes of words that each stand on a line, ends included."""
    codes = np.frombuffer(b"\n" + lines + b"\n", np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(21)).astype(np.int64)


def letter_classes(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """The class whose texts use a word's letter triples most."""
    if not words:
        return np.empty(0, np.int64)
    out = []
    for k in range(0, len(words), 50_000):
        lines = b"\n".join(words[k : k + 50_000])
        triples = letter_triples(lines)
        # A triple in whose middle two words meet belongs to the word before.
        starts = np.append(0, np.flatnonzero(np.frombuffer(lines, np.uint8) == 10) + 1)
        sizes = np.diff(starts, append=len(triples))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        sums = table.take(triples[starts], axis=0)
        for nth in range(1, min(SPELLED, sizes[0])):
            longer = np.searchsorted(-sizes, -nth)
            sums[:longer] += table.take(triples[starts[:longer] + nth], axis=0)
        for word in range(np.searchsorted(-sizes, -SPELLED)):
            sums[word] += table.take(triples[starts[word] + SPELLED : starts[word] + sizes[word]], axis=0).sum(axis=0)
        found = np.empty(len(order), np.int64)
        found[order] = sums.argmax(axis=1)
        out.append(found)
    return np.concatenate(out)


def triple_shares(batch: pa.RecordBatch) -> np.ndarray:
    """Square roots of the shares of the letter triples, a row for each text that has words."""
    words, sizes = split_words(batch.column(0))
    # Each text's words, a line each.
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), words), b"\n")
    rows = [np.bincount(letter_triples(text), minlength=TRIPLES) for text in lines.to_pylist() if text]
    counts = np.array(rows, np.float32).reshape(-1, TRIPLES)
    return np.sqrt(counts / counts.sum(1, keepdims=True))


def letter_table(texts: DataFrame, documents: int, classes: int = LETTER_CLASSES) -> np.ndarray:
    """Log share of every letter triple in groups of the ``documents`` texts that use similar ones.

    Some texts give the groups to start with; then every text joins the
    nearest group, and the groups become the means of all their texts.
    """
    spark = texts.sparkSession

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in triple_shares(batch)], pa.binary())], names=["triples"])

    some = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, documents // LETTER_SEEDS))) == 0).select("text")
    found = [np.frombuffer(r.triples, np.float32) for r in some.mapInArrow(seeds, "triples binary").collect()]
    if not found:
        return np.zeros((TRIPLES, classes), np.float32)
    centres = codebook(np.stack(sorted(found, key=bytes)), classes)
    for _ in range(LETTER_PASSES):
        shared = spark.sparkContext.broadcast(centres)

        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            sums, sizes = np.zeros(known.shape), np.zeros(len(known))
            for batch in batches:
                for k in range(0, batch.num_rows, 1000):
                    shares = triple_shares(batch.slice(k, 1000))
                    member = np.eye(len(known), dtype=np.float32)[nearest(shares, known)]
                    sums += member.T @ shares
                    sizes += member.sum(0)
            if sizes.any():
                packed = pickle.dumps({"sums": sums, "sizes": sizes})
                yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary()), pa.array([1], pa.int64())], names=["weights", "n"])

        joined = map_texts(texts.select("text"), join, "weights binary, n long")
        mean = averaged(joined, spark.sparkContext.defaultParallelism**2)
        if mean:
            sizes = mean["sizes"][:, None]
            centres = np.where(sizes > 0, mean["sums"] / np.where(sizes > 0, sizes, 1), centres)
    centres = centres**2
    table = np.full((TRIPLES, classes), -np.inf, np.float32)
    table[:, : len(centres)] = np.log(centres / centres.sum(1, keepdims=True) + 1e-5).T
    return table


@dataclass
class Lexicon:
    """What the executors know of the words: sizes, the most frequent words, and the classes of all others."""

    words: list[bytes]  # by falling count, the frequent ones first
    counts: np.ndarray
    tokens: int
    distinct: int
    table: np.ndarray
    class_sizes: np.ndarray | None = None  # log10 of what a class's counts are divided by
    symbols: np.ndarray = field(init=False)  # of the words

    def __post_init__(self) -> None:
        classes = self.frequent + letter_classes(self.words[self.frequent :], self.table)
        self.symbols = np.concatenate([np.arange(self.frequent), classes]).astype(np.int16)

    @property
    def frequent(self) -> int:
        return min(FREQUENT, len(self.words))


class Reader:
    """Turns texts into the network's symbols."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.words = pa.array(lexicon.words, pa.binary())
        self.end = lexicon.words.index(END) if END in lexicon.words else -1

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """(symbols, tokens of each text, places in the lexicon or -1, words not there, their tokens)."""
        words, sizes = split_words(texts)
        sizes += 1
        ends = np.cumsum(sizes) - 1
        places = np.full(sizes.sum(), self.end)
        inside = np.ones(len(places), bool)
        inside[ends] = False
        places[inside] = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy()
        at = np.flatnonzero(places < 0)
        # The ends before a token are no words; an end itself is the last of all words.
        source = np.where(inside[at], at - np.searchsorted(ends, at), len(words))
        rare = pa.concat_arrays([words, pa.array([END])]).take(pa.array(source))
        symbols = self.lexicon.symbols[places] if len(self.words) else np.zeros(len(places), np.int16)
        spelled = rare.to_numpy(zero_copy_only=False).tolist()
        if self.end < 0:  # nothing was learnt, so ends are among them, and an end would take up several lines
            spelled = [b" " if word == END else word for word in spelled]
        symbols[at] = self.lexicon.frequent + letter_classes(spelled, self.lexicon.table)
        return symbols, sizes, places, rare, at


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, some hundred thousand words at a time; the text comes last."""
    for batch in batches:
        held = np.cumsum(pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy().astype(np.int64)) // (6 * GROUPED_WORDS)
        for low, high in itertools.pairwise([0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), batch.num_rows]):
            if high > low:
                yield batch.slice(low, high - low)


def averaged(results: DataFrame, trainers: int) -> net.Weights | None:
    """Mean of the trainers' weights, added up in the executors before the driver gets some sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for packed, count in ((p.as_py(), c.as_py()) for b in batches for p, c in zip(*b.columns)):
            weights = pickle.loads(packed)
            total = weights if total is None else {k: total[k] + v for k, v in weights.items()}
            n += count
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary()), pa.array([n], pa.int64())], names=["weights", "n"])

    sums = results.repartition(int(np.ceil(np.sqrt(trainers)))).mapInArrow(add, "weights binary, n long").collect()
    n = sum(r.n for r in sums)
    parts = [pickle.loads(r.weights) for r in sums]
    return {k: (sum(p[k].astype(float) for p in parts) / n).astype(np.float32) for k in parts[0]} if n else None


def trained(texts: DataFrame, lexicon: Lexicon, documents: int) -> net.Weights:
    """Weights learnt from all ``documents`` texts, each read in one of the turns, by several trainers at once."""
    spark = texts.sparkSession
    weights = net.fresh_weights(max(1, lexicon.frequent), LETTER_CLASSES)
    trainers = int(min(max(1, lexicon.tokens // TRAINER_TOKENS), spark.sparkContext.defaultParallelism))
    turns = min(TURNS, max(1, documents // trainers))
    for turn in range(turns):
        shared = spark.sparkContext.broadcast((lexicon, weights))
        rate = 0.01 / (1 + turn)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = Reader(shared.value[0])
            for batch in groups(batches):
                symbols, sizes = reader.read(batch.column(0))[:2]
                ends = np.append(0, np.cumsum(sizes)) * symbols.itemsize
                packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(symbols)])
                yield pa.RecordBatch.from_arrays([packed], names=["symbols"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, start = shared.value
            end, own, moments = max(0, Reader(known).end), {k: v.copy() for k, v in start.items()}, {}
            parts, held = [], 0
            for text in itertools.chain.from_iterable(b.column(0) for b in batches):
                parts.append(np.frombuffer(text.as_py(), np.int16))
                held += len(parts[-1])
                if held > TRAINER_TOKENS:
                    net.train(own, np.concatenate(parts), np.array([*map(len, parts)]), end, rate, moments)
                    parts, held = [], 0
            while parts:
                net.train(own, np.concatenate(parts), np.array([*map(len, parts)]), end, rate, moments)
                if moments["t"] >= STEPS:
                    break
            if moments:
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(own)], pa.binary()), pa.array([1], pa.int64())], names=["weights", "n"])

        part = texts.filter(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(turns)) == turn)
        # Symbols are a few times smaller than the texts, so they are what is dealt out.
        dealt = map_texts(part.select("text"), read, "symbols binary").repartition(trainers)
        weights = averaged(dealt.mapInArrow(run, "weights binary, n long"), trainers) or weights
    return weights


def learnt(docs: DataFrame) -> tuple[DataFrame, Lexicon, net.Weights]:
    """Word counts, lexicon and network of all documents outside the held-out tenth."""
    texts = docs.filter(~held_out()).select("doc_id", F.col("text").cast("binary").alias("text"))
    counts = stored(word_counts(texts.select("text")), "word_counts")
    tokens, distinct, documents = counts.agg(F.sum("n"), F.count("*"), F.max(F.when(F.col("word") == END, F.col("n")))).first()
    top = most_frequent(counts, LOOKED_UP).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    lexicon = Lexicon(top["word"].to_pylist(), top["n"].to_numpy().astype(float), tokens or 0, distinct, letter_table(texts, documents or 0))
    own = lexicon.words[: lexicon.frequent]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set(own)
        for batch in batches:
            kept = [(w, n) for w, n in zip(*[c.to_pylist() for c in batch.columns]) if w not in known]
            found = letter_classes([w for w, _ in kept], lexicon.table)
            n = np.bincount(found, weights=[n for _, n in kept], minlength=LETTER_CLASSES) if kept else np.zeros(LETTER_CLASSES)
            columns = [np.arange(LETTER_CLASSES), n.astype(np.int64), np.bincount(found, minlength=LETTER_CLASSES)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["class", "n", "words"])

    sizes = np.full(LETTER_CLASSES, PRIOR)
    for row in counts.mapInArrow(classify, "class long, n long, words long").groupBy("class").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).collect():
        sizes[row["class"]] += row.n + PRIOR * row.words
    lexicon.class_sizes = np.log10(sizes)
    return counts, lexicon, trained(texts, lexicon, documents or 0)


SCORED = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<binary>"


def scored(docs: DataFrame, lexicon: Lexicon, weights: net.Weights) -> DataFrame:
    """Every row's sums, but for the counts of its rare words, which it lists."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, weights))
    base_size = np.log10(lexicon.tokens + PRIOR * (lexicon.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, w = shared.value
        reader = Reader(known)
        logs = np.log10(np.append(known.counts, 1 - PRIOR) + PRIOR)  # 0 for words not there
        held: list[tuple] = []

        def finish() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            lengths = np.concatenate([h[1] for h in held])
            found = net.score(w, np.concatenate([h[0] for h in held]), lengths, max(0, reader.end))
            first = 0
            for _, sizes, columns in held:
                columns[6] = pa.array(columns[6] + found[first : first + len(sizes)])
                first += len(sizes)
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in SCORED.split(", ")])
            held.clear()

        for batch in groups(batches):
            symbols, sizes, places, rare, at = reader.read(batch.column(3))
            text = np.repeat(np.arange(len(sizes)), sizes)
            total = lambda values: np.bincount(text, weights=values, minlength=len(sizes))
            inside = np.maximum(symbols - known.frequent, 0)
            base = total(logs[places])
            shares = np.where(symbols < known.frequent, 0, logs[places] - known.class_sizes[inside])
            ends = np.concatenate([[0], np.cumsum(np.bincount(text[at], minlength=len(sizes)))])
            columns = [
                *batch.columns[:3], pa.array(sizes), pa.array(total(places >= 0).astype(np.int64)), pa.array(base - sizes * base_size), total(shares),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare),
            ]
            held.append((symbols, sizes, columns))
            if sum(len(h[0]) for h in held) > CHUNK_TOKENS:
                yield from finish()
        yield from finish()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), held_out(), F.col("text").cast("binary"))
    return map_texts(rows, run, SCORED)


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document by word counts (``base_score``) and by the network (``score``).

    Both are learnt from the documents outside the held-out tenth, and give
    each of the words met there and one unknown word a probability.  A null or
    empty text has an end only.  Repeated rows are scored each; rows without
    an id are scored but not learnt from.  An empty table gives no rows.
    """
    counts, lexicon, weights = learnt(docs)
    found = stored(scored(docs, lexicon, weights), "scored")
    rare = found.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    sums = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("logs"), F.count("n").alias("known"))
    logs, known = F.coalesce("logs", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return found.drop("rare").join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("score") + logs).alias("score"),
    )
