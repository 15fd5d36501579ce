"""Binary token files: ids in byte planes, compressed plane by plane.

A file holds the ids of consecutive documents in chunks of 65,536.  A chunk
is transposed: first the lowest byte of every id, then the next byte, and so
on, each such plane compressed with zstandard.  High bytes hardly vary, so
their planes shrink to almost nothing.  After the chunks come the documents
(id and number of token ids), an index of where each chunk's planes lie, and
a tail of fixed size that says where to find both.  A reader can decode any
range of ids from the chunks that hold it.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockbook.llm.files import committed, opened
from stockbook.llm.tokens import default_tokenizer, shared_tokenizer, word_encoder
from stockbook.plans.workspace import fresh_workspace, stored

CHUNK = 1 << 16
END = b"\1\0\0\0"  # id 1 ends each document
TAIL = "<QQ8s"  # where the documents and the index begin, and a mark
MARK = b"IDPLANES"
NO_ID = np.iinfo(np.int64).min  # stands for a null document id


class PlaneWriter:
    """Writes documents' ids to an open file."""

    def __init__(self, out: BinaryIO):
        self.out, self.at = out, 0
        self.waiting = bytearray()
        self.index: list[list[int]] = []  # per chunk: position, ids, compressed bytes of each plane
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.packer = zstandard.ZstdCompressor(level=3)

    def put(self, data: bytes) -> int:
        self.out.write(data)
        self.at += len(data)
        return len(data)

    def add(self, doc: int | None, ids: bytes) -> None:
        """One document with its ids as little-endian unsigned 32-bit integers."""
        self.ids.append(NO_ID if doc is None else doc)
        self.lengths.append(len(ids) // 4)
        self.waiting += ids
        while len(self.waiting) >= 4 * CHUNK:
            self.chunk(bytes(self.waiting[: 4 * CHUNK]))
            del self.waiting[: 4 * CHUNK]

    def chunk(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T
        entry = [self.at, len(ids) // 4]
        self.index.append(entry + [self.put(self.packer.compress(np.ascontiguousarray(p).tobytes())) for p in planes])

    def close(self) -> None:
        if self.waiting:
            self.chunk(bytes(self.waiting))
        documents = self.at
        self.put(self.packer.compress(np.array([self.ids, self.lengths], "<i8").tobytes()))
        index = self.at
        self.put(self.packer.compress(json.dumps(self.index).encode()))
        self.put(struct.pack(TAIL, documents, index, MARK))


class PlaneReader:
    """Reads a file that ``PlaneWriter`` wrote."""

    def __init__(self, found: pa.NativeFile):
        self.found = found
        self.unpacker = zstandard.ZstdDecompressor()
        end = found.size() - struct.calcsize(TAIL)
        documents, index, mark = struct.unpack(TAIL, self.part(end, struct.calcsize(TAIL)))
        if mark != MARK:
            raise ValueError("not a token file")
        self.index = json.loads(self.unpacker.decompress(self.part(index, end - index)))
        self.ids, self.lengths = np.frombuffer(
            self.unpacker.decompress(self.part(documents, index - documents)), "<i8"
        ).reshape(2, -1)

    def part(self, start: int, size: int) -> bytes:
        self.found.seek(start)
        return self.found.read(size)

    def chunk(self, k: int) -> bytes:
        at, count, *sizes = self.index[k]
        planes = np.empty((len(sizes), count), np.uint8)
        for plane, size in zip(planes, sizes):
            plane[:] = np.frombuffer(self.unpacker.decompress(self.part(at, size)), np.uint8)
            at += size
        return np.ascontiguousarray(planes.T).tobytes()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, counted over the whole file."""
        first = start // CHUNK
        held = b"".join(self.chunk(k) for k in range(first, min(len(self.index), -(-stop // CHUNK))))
        return np.frombuffer(held, "<u4")[start - first * CHUNK : stop - first * CHUNK]

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """(id, ids before it in this file, its ids as bytes), in file order, a chunk in memory at a time."""
        held, start, k = bytearray(), 0, 0
        for doc, length in zip(self.ids.tolist(), self.lengths.tolist()):
            while len(held) < 4 * length:
                held += self.chunk(k)
                k += 1
            yield None if doc == NO_ID else doc, start, bytes(held[: 4 * length])
            del held[: 4 * length]
            start += length


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize all documents into files below ``folder``; returns the manifest.

    Files follow one another in ascending document id (null first, repeated
    ids next to each other).  The manifest has a row per file: its number,
    path, documents and token ids, and the ids in all files before it.
    """
    shared = shared_tokenizer(docs.sparkSession.sparkContext, tokenizer or default_tokenizer())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (b for b in batches if b.num_rows)
        first = next(held, None)
        if first is None:
            return
        number = TaskContext.get().partitionId()
        path = f"{folder}/{number:06d}.ids"
        encoder = word_encoder(shared.value)
        with committed(path) as out:
            writer = PlaneWriter(out)
            batch: pa.RecordBatch | None = first
            while batch is not None:
                for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                    writer.add(doc, ids + END)
                batch = next(held, None)
            writer.close()
        yield pa.RecordBatch.from_pydict(
            {"number": [number], "path": [path], "documents": [len(writer.ids)], "ids": [sum(writer.lengths)]}
        )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("text"))
    files = stored(ordered.mapInArrow(run, "number long, path string, documents long, ids long"), "token_manifest")
    before = F.sum("ids").over(Window.orderBy("number")) - F.col("ids")
    return files.withColumn("ids_before", before)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a manifest's files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                with opened(file["path"]) as found:
                    rows = [
                        (doc, file["ids_before"] + start, len(ids) // 4, zlib.crc32(ids))
                        for doc, start, ids in PlaneReader(found).documents()
                    ]
                names = ("doc_id", "start", "n_tokens", "ids_crc32")
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    spread = manifest.select("path", "ids_before").repartition(max(1, manifest.count()))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_read_back(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to token files in a new folder and list what the files hold."""
    return read_token_files(write_token_files(docs, fresh_workspace(docs.sparkSession, "token_files"), tokenizer))
