"""Near-duplicate documents by weighted minhashing of five-word shingles.

A text is the multiset of its five-word shingles, in lower case.  Its
signature estimates the weighted Jaccard similarity: each component keeps the
earliest point of a Poisson process over all shingles and weights, the
processes being hierarchical over weight ranges that double, so a shingle
that occurs a thousand times costs ten processes and not a thousand.
Documents that agree in a band of the signature are candidates, and the exact
multiset overlap of their shingles decides.

Equal texts are one class from the start.  A band that few texts share is
compared in full; in a band that many share, every text is first compared with
a few leaders, which joins most of its texts into classes.  Texts of such a band
that are still in different classes are then compared exactly, in blocks of
similar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockbook.llm.frames import free_name
from stockbook.llm.memory import map_texts
from stockbook.plans.workspace import stored

WORDS = 5
SIMILARITY = 0.8
COMPONENTS = 128
BANDS, BAND_ROWS = 40, 8
# A band shared by up to so many texts is compared in full, a larger one with so many leaders first.
SMALL_BAND, LEADERS = 8, 6
# When the classes of large bands are compared: texts of a block, shingles of all of them, and shingles looked at together.
BLOCK_TEXTS, BLOCK_SIZE, BLOCK_SHINGLES = 512, 2_000_000, 4096
# Texts are sketched together up to about so many characters.
CHUNK_CHARS = 250_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers; one-to-one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of normalised texts: (hash, text), in text order.

    A text of fewer than five words is one shingle, an empty one none.  A
    shingle's hash is that of its characters, from running sums of a
    polynomial over the whole chunk.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    powers = np.cumprod(np.full(len(codes) + 1, _FACTOR))
    inverse = np.cumprod(np.full(len(codes) + 1, np.uint64(pow(int(_FACTOR), -1, 1 << 64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * powers[:-1])])
    gaps = np.flatnonzero((codes == 32) | (codes == 10))
    begins = np.concatenate([[0], gaps[:-1] + 1]) if len(gaps) else gaps
    real = gaps > begins
    text_of_gap = np.cumsum(codes[gaps] == 10) - (codes[gaps] == 10)
    begins, ends, text = begins[real], gaps[real], text_of_gap[real]
    counts = np.bincount(text, minlength=len(texts))
    first = np.repeat(np.cumsum(counts) - counts, counts)
    place = np.arange(len(text)) - first
    starts = np.flatnonzero((place == 0) | (place <= counts[text] - WORDS))
    last = np.minimum(starts + WORDS, first[starts] + counts[text[starts]]) - 1
    hashed = (sums[ends[last]] - sums[begins[starts]]) * inverse[begins[starts]]
    return mix(hashed), text[starts]


def weigh(hashed: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text with their counts, and a key for each single occurrence."""
    order = np.lexsort((hashed, text))
    hashed, text = hashed[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(text)))
    nth = np.arange(len(text)) - np.repeat(at, counts)
    keys = ((hashed >> np.uint64(32)) + nth.astype(np.uint64) * np.uint64(0x9E3779B1)).astype(np.uint32)
    return hashed[at], text[at], counts, keys


def signatures(hashed: np.ndarray, text: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Weighted minhash signature of every text, as the times of its earliest points.

    A shingle's weights from 0 to 1, 1 to 2, 2 to 4, 4 to 8 and so on have a
    Poisson process each, with a point's component and weight drawn with it.
    A text sees the points below its own weight.  Points are drawn in order
    of time up to a horizon that suits the text's total weight, and further
    only for texts that have a component without a point by then.
    """
    found = np.full((texts, COMPONENTS), np.inf)
    total = np.bincount(text, weights=weight, minlength=texts)
    todo = total > 0
    expected = 7.0
    while todo.any():
        horizon = np.where(todo, expected / np.maximum(total, 1), 0)
        found[todo] = np.inf
        level = 0
        part = np.flatnonzero(todo[text])
        while len(part):
            low, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
            key = mix(hashed[part] + np.uint64((level + 1) * int(_FACTOR) % (1 << 64)))
            at, limit, own = text[part], horizon[text[part]], weight[part]
            time = np.zeros(len(part))
            while len(key):
                key = mix(key + _FACTOR)
                time = time - np.log(((key >> np.uint64(11)) + 0.5) / float(1 << 53)) / (COMPONENTS * width)
                alive = time <= limit
                key, at, limit, own, time = key[alive], at[alive], limit[alive], own[alive], time[alive]
                drawn = mix(key ^ np.uint64(0xA5A5A5A5A5A5A5A5))
                seen = low + (drawn >> np.uint64(32)) * (width / float(1 << 32)) < own
                cell = at[seen] * COMPONENTS + (drawn[seen] % np.uint64(COMPONENTS)).astype(np.int64)
                np.minimum.at(found.reshape(-1), cell, time[seen])
            level += 1
            part = part[weight[part] > (1 << (level - 1))]
        todo &= np.isinf(found).any(axis=1)
        expected *= 2
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key for each band; a band is a fixed random choice of components."""
    rng = np.random.default_rng(1)
    keys = np.empty((len(found), BANDS), np.uint64)
    bits = found.view(np.uint64)
    for band in range(BANDS):
        key = np.full(len(found), band + 1, np.uint64)
        for k in rng.choice(COMPONENTS, BAND_ROWS, replace=False):
            key = mix(key * _FACTOR + bits[:, k])
        keys[:, band] = key
    return keys.view(np.int64)


SKETCH = "doc_id long, text_key binary, n long, bands array<long>, shingles binary"


def sketch(docs: DataFrame) -> DataFrame:
    """Text key, bands and shingles of every document; null texts count as empty."""

    def rows(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        hashed, text = shingles(texts)
        single, own, weight, keys = weigh(hashed, text)
        bands = band_keys(signatures(single, own, weight, len(texts)))
        counts = np.bincount(text, minlength=len(texts))
        ends = np.cumsum(counts)
        packed = keys.tobytes()
        columns = [
            pa.array(ids, pa.int64()),
            pa.array([xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")) for t in texts], pa.binary()),
            pa.array(counts, pa.int64()),
            pa.array([b if n else [] for b, n in zip(bands, counts)], pa.list_(pa.int64())),
            pa.array([packed[4 * (e - n) : 4 * e] for e, n in zip(ends, counts)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n", "bands", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append(" ".join((text.as_py() or "").lower().split()))
                held += len(texts[-1])
                if held > CHUNK_CHARS:
                    yield rows(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield rows(ids, texts)

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL"), run, SKETCH)


@F.pandas_udf(T.LongType())
def common_shingles(a: pd.Series, b: pd.Series) -> pd.Series:
    """Size of the multiset overlap of two texts' shingles."""
    out, last, held = [], None, None
    for x, y in zip(a, b):
        if y is not last:
            last, held = y, np.frombuffer(y, np.uint32)
        both = np.sort(np.concatenate([np.frombuffer(x, np.uint32), held]), kind="stable")
        out.append(int((both[1:] == both[:-1]).sum()))
    return pd.Series(out, dtype="int64")


def shared_bands(singles: DataFrame) -> DataFrame:
    """(band, doc_id, texts) for every band that several texts share."""
    bands = singles.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("texts")).filter("texts > 1")
    return bands.join(shared, "band")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts: all that share a small band, and those of large bands with their leaders."""
    few = members.filter(F.col("texts") <= SMALL_BAND).select("band", "doc_id")
    full = few.select("band", F.col("doc_id").alias("a")).join(few.select("band", F.col("doc_id").alias("b")), "band").filter("a < b")
    many = members.filter(F.col("texts") > SMALL_BAND).select("band", "doc_id")
    # A leader is the first of its band in one of several random orders, kept as the hash that orders it.
    order = [F.xxhash64(F.lit(k), "doc_id") for k in range(LEADERS)]
    leads = many.groupBy("band").agg(*[F.min(o).alias(f"lead{k}") for k, o in enumerate(order)])
    led = many.join(leads, "band").select("doc_id", F.array(*[f"lead{k}" for k in range(LEADERS)]).alias("leads"))
    stars = led.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("leads"))).alias("leads"))
    named = many.select("doc_id").distinct().select(F.col("doc_id").alias("b"), F.explode(F.array(*[F.xxhash64(F.lit(k), "doc_id") for k in range(LEADERS)])).alias("lead"))
    starred = stars.select(F.col("doc_id").alias("a"), F.explode("leads").alias("lead")).join(named, "lead").filter("a != b")
    return full.select("a", "b").union(starred.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).distinct()


def links(sketches: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose shingle multisets overlap by ``similarity`` or more."""
    side = lambda x: sketches.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"shingles_{x}"))
    alike = F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b")
    joined = pairs.join(side("a"), "a").join(side("b"), "b").filter(alike)
    both = common_shingles("shingles_a", "shingles_b")
    return joined.select("a", "b", "n_a", "n_b", both.alias("both")).filter(
        F.col("both") >= similarity * (F.col("n_a") + F.col("n_b") - F.col("both"))
    ).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every end of an edge; the class is the smallest id it reaches.

    Each round hangs all larger neighbours, then all smaller ones, on the
    smallest neighbour, until nothing moves.
    """
    edges = edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).filter("u < v").distinct()
    state = None
    while True:
        both = edges.union(edges.select("u", "v"))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.filter("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v")
        edges = stored(
            small.select(F.col("u").alias("v"), F.col("m").alias("u")).union(least).filter("u < v").distinct(), "components"
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("v").alias("doc_id"), F.col("u").alias("class_id"))
        state = now


def unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """(doc_id, class_id, family) for the texts of large bands that hold several classes.

    Classes that meet in such a band are of one family, so texts of different
    families have no large band in common.
    """
    many = members.filter(F.col("texts") > SMALL_BAND).select("band", "doc_id").join(classes, "doc_id", "left")
    many = many.select("band", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    mixed = many.groupBy("band").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).filter("least < most")
    met = stored(many.join(mixed, "band").select("doc_id", "class_id", "least").distinct(), "unsettled")
    families = components(met.select(F.col("class_id").alias("a"), F.col("least").alias("b")))
    families = families.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("family"))
    return met.select("doc_id", "class_id").distinct().join(families, "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("family", "class_id").alias("family")
    )


def linked_classes(n: np.ndarray, classes: np.ndarray, packed: list[bytes], right: np.ndarray, similarity: float) -> np.ndarray:
    """Pairs of different classes that a link joins, of texts left and ``right`` of a block pair, or all if none is right.

    A text can only have a link if enough of its shingles occur in other texts
    too; the overlaps of those that remain are products of 0/1 matrices.
    """
    keys, row = np.concatenate([np.frombuffer(p, np.uint32) for p in packed]), np.repeat(np.arange(len(n)), n)
    while True:
        _, column, counts = np.unique(keys, return_inverse=True, return_counts=True)
        common = counts[column] > 1
        able = np.bincount(row[common], minlength=len(n)) >= similarity * n
        keep = common & able[row]
        if keep.all():
            break
        keys, row = keys[keep], row[keep]
    a = np.flatnonzero(able & ~right)
    b = np.flatnonzero(able & right) if right.any() else a
    if not len(a) or not len(b):
        return np.empty((0, 2), np.int64)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    both = np.zeros((len(a), len(b)), np.float32)
    for low in range(0, len(counts), BLOCK_SHINGLES):
        part = slice(*np.searchsorted(column, [low, low + BLOCK_SHINGLES]))
        has = np.zeros((len(n), BLOCK_SHINGLES), np.float32)
        has[row[part], column[part] - low] = 1
        both += has[a] @ has[b].T
    x, y = np.nonzero((both >= similarity * (n[a][:, None] + n[b] - both)) & (classes[a][:, None] != classes[b]))
    return np.unique(np.sort(np.stack([classes[a[x]], classes[b[y]]], axis=1), axis=1), axis=0)


def class_links(sketches: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of classes of one family that have a link between their texts.

    A family's texts are dealt into blocks by length, so that linked texts are
    in blocks of the same level or the next.  Each pair of such blocks is
    compared by itself, however large the family is.
    """
    step = float(np.log(max(1 / similarity, 1.01)))
    sized = stored(
        texts.join(sketches.select("doc_id", "n", "shingles"), "doc_id").withColumn("level", F.floor(F.log("n") / step)), "unsettled_texts"
    )
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SIZE))
    sizes = sized.groupBy("family", "level").agg(parts.alias("parts"))
    blocks = sizes.select("family", "level", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part"))
    other = blocks.select("family", F.col("level").alias("level_b"), F.col("part").alias("part_b"))
    near = "level_b = level + 1 OR level_b = level AND part_b >= part"
    pairs = blocks.join(other, "family").filter(near).withColumn("pair", F.struct("level", "part", "level_b", "part_b"))
    left = pairs.select("family", "level", "part", "pair", F.lit(False).alias("right"))
    right = pairs.filter("level != level_b OR part != part_b").select(
        "family", F.col("level_b").alias("level"), F.col("part_b").alias("part"), "pair", F.lit(True).alias("right")
    )
    dealt = sized.join(sizes, ["family", "level"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    placed = dealt.join(left.union(right), ["family", "level", "part"]).select(
        "family", F.to_json("pair").alias("pair"), "right", "class_id", "n", "shingles"
    )

    def compare(block: pa.Table) -> pa.Table:
        n, classes, right = (block.column(c).to_numpy() for c in ("n", "class_id", "right"))
        found = linked_classes(n, classes, block.column("shingles").to_pylist(), right.astype(bool), similarity)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return placed.groupBy("family", "pair").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every document: the smallest id among its near duplicates.

    Texts without a word are equal to one another and to nothing else.  Rows
    that share an id are one document; rows without an id aren't returned.  No
    documents give no rows.
    """
    sketches = stored(sketch(docs), "sketches")
    repeated = sketches.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    # Stored, so that the join deals out the documents anew and can split the copies of one text.
    texts = stored(repeated.select("text_key", "first"), "repeated_texts")
    same = stored(
        sketches.select("doc_id", "text_key").join(texts, "text_key", "left").select("doc_id", F.coalesce("first", "doc_id").alias("first_id")),
        "equal_texts",
    )
    singles = sketches.join(same.filter("doc_id = first_id").select("doc_id").distinct(), "doc_id", "left_semi")
    members = stored(shared_bands(singles), "bands")
    first = components(links(sketches, stored(candidate_pairs(members), "pairs"), similarity))
    joined = components(stored(class_links(sketches, unsettled(members, first), similarity), "class_links"))
    # The text that names a class has no row of its own in ``first``.
    joined = stored(joined.select(F.col("doc_id").alias("old"), F.col("class_id").alias("new")), "joined_classes")
    moved = first.join(joined, F.col("class_id") == F.col("old"), "left").select("doc_id", F.coalesce("new", "class_id").alias("class_id"))
    found = moved.union(joined.select("old", "new"))
    named = same.join(found.select(F.col("doc_id").alias("first_id"), "class_id"), "first_id", "left")
    return named.groupBy("doc_id").agg(F.min(F.coalesce("class_id", "first_id")).alias("class_id"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id, with its own columns.

    Of rows that share an id one stays; rows without an id all stay.
    """
    spare = free_name(docs, "spare_id")
    # Stored, so that the texts are only shuffled if more ids go than can be sent to every executor.
    gone = stored(near_duplicate_classes(docs, similarity).filter("doc_id != class_id").select(F.col("doc_id").alias(spare)), "gone")
    kept = docs.join(gone, F.col("doc_id") == F.col(spare), "left_anti")
    repeated = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).union(kept.filter("doc_id IS NULL"))
