"""Packing documents into training sequences of fixed length, best two fit.

A sequence is filled greedily with the longest piece that still fits.  If
room is left, its smallest piece is taken out again and two unpacked pieces
are sought that together fill the wider gap more tightly.  Only lengths are
packed: texts are tokenized once and never shuffled.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.llm.memory import map_texts
from stockbook.llm.tokens import default_tokenizer, shared_tokenizer, word_encoder
from stockbook.plans.workspace import stored

SEQUENCE = 2048
END = b"\0\0\0\0"  # id 0 ends each document
# Pieces packed together; each such group leaves at most a few sequences unfilled.
GROUP = 20_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_pair(sizes: np.ndarray, left: np.ndarray, room: int) -> tuple[int, int]:
    """The two unpacked sizes with the largest sum that ``room`` holds, or (0, 0)."""
    sizes = sizes[: np.searchsorted(sizes, room)]
    if not len(sizes):
        return 0, 0
    other = np.searchsorted(sizes, room - sizes, "right") - 1
    other -= (other == np.arange(len(sizes))) & (left[sizes] < 2)
    sums = np.where(other >= 0, sizes + sizes[other], 0)
    k = int(sums.argmax())
    return (int(sizes[k]), int(sizes[other[k]])) if sums[k] else (0, 0)


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths`` (each from 1 to ``capacity``)."""
    order = np.argsort(-lengths, kind="stable")
    at: dict[int, list[int]] = {}
    for k in order[::-1].tolist():
        at.setdefault(int(lengths[k]), []).append(k)
    sizes = sorted(at)
    left = np.bincount(lengths, minlength=capacity + 1)

    def take(size: int) -> None:
        left[size] -= 1
        if not left[size]:
            del sizes[bisect_right(sizes, size) - 1]

    out = []
    while sizes:
        chosen, gap = [], capacity
        while k := bisect_right(sizes, gap):
            chosen.append(sizes[k - 1])
            gap -= chosen[-1]
            take(chosen[-1])
        while gap and sizes and len(chosen) > 1:
            smallest = min(chosen)
            pair = best_pair(np.array(sizes), left, gap + smallest)
            if sum(pair) <= smallest:
                break
            chosen.remove(smallest)
            for size in pair:
                take(size)
            if not left[smallest]:
                insort(sizes, smallest)
            left[smallest] += 1
            chosen += pair
            gap += smallest - sum(pair)
        out.append([at[size].pop() for size in chosen])
    return out


def tokenized_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Each document's ids and end mark, cut every ``sequence`` ids, as places and checksums."""
    shared = shared_tokenizer(docs.sparkSession.sparkContext, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids += END
                for piece, start in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[start : start + 4 * sequence]
                    rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)], names=names)

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece with its sequence and its place there.

    Pieces are dealt at random into groups of some 20,000, each packed by one
    task.  A null or empty text is its end mark alone; rows that repeat a
    document are packed as often as they occur; no documents give no rows.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer or default_tokenizer(), sequence), "pieces")
    groups = 1 + pieces.count() // GROUP
    dealt = pieces.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32")).sortWithinPartitions(*pieces.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = table.column("length").to_numpy()
        number = np.empty(len(lengths), np.int64)
        offset = np.empty(len(lengths), np.int64)
        for k, chosen in enumerate(best_two_fit(lengths, sequence)):
            number[chosen] = (TaskContext.get().partitionId() << 32) + k
            offset[chosen] = np.cumsum(lengths[chosen]) - lengths[chosen]
        table = table.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))
        yield from table.to_batches()

    return dealt.mapInArrow(run, PIECES + ", sequence_id long, offset long")
