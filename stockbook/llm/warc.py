"""Web archives written in shards, the same bytes from the same pages every time.

Pages are sorted by id into ranges; each task writes its range to WARC 1.1
files of gzip members, one per record, and starts a new file when the
compressed size reaches a limit.  Headers, dates, record ids and digests
derive from the page alone.  A payload of at least 100 bytes that several
pages share is stored once, with the smallest page id; the others become
revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockbook.llm.files import committed, opened
from stockbook.plans.workspace import fresh_workspace, stored

SHARED_BYTES = 100
FILE_BYTES = 1 << 30
DATE = "2020-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {digest}')}>"


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One page as a response record, or as a revisit of the page ``refers_to``."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{sha256(block)}",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to, digest),
        "Page-ID": page,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def compressed(data: bytes) -> bytes:
    """A gzip member without a time stamp."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def read_records(found: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one in memory at a time."""
    with gzip.GzipFile(fileobj=found) as lines:
        while line := lines.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError("not at the start of a record")
            fields = {}
            while (line := lines.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "surrogatepass").partition(": ")
                fields[name] = value
            yield fields, lines.read(int(fields["Content-Length"]))
            lines.read(4)


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of every page that repeats the payload of one with a smaller id."""
    text = F.coalesce("html", F.lit(""))
    payloads = pages.filter(F.octet_length(text) >= SHARED_BYTES).select("page_id", F.sha2(text, 256).alias("digest"))
    first = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1")
    return payloads.join(first.drop("pages"), "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write all pages below ``folder``; returns the manifest: path, records and bytes of each file.

    Null payloads count as empty, and pages without an id come first, always
    as responses.  Rows that repeat a page id are each written.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    notes = revisits(pages).select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "refers_to"
    )
    rows = pages.select("*", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to")).union(notes)
    # A page's note comes just before the page, so payloads are shuffled once and joined to nothing.
    ordered = rows.repartitionByRange("page_id").sortWithinPartitions(
        "page_id", F.col("refers_to").desc_nulls_last(), "url", F.crc32("html")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        files: list[dict] = []
        noted: tuple[int | None, dict[str, int]] = None, {}
        with ExitStack() as stack:
            out = None
            for batch in batches:
                for row in batch.to_pylist():
                    page = row["page_id"]
                    if page != noted[0]:
                        noted = page, {}
                    if row["refers_to"] is not None:
                        noted[1][row["digest"]] = row["refers_to"]
                        continue
                    if out is None or files[-1]["bytes"] >= file_bytes:
                        stack.close()
                        files.append({"path": f"{folder}/{part:06d}-{len(files):06d}.warc.gz", "records": 0, "bytes": 0})
                        out = stack.enter_context(committed(files[-1]["path"]))
                    payload = (row["html"] or "").encode("utf-8", "surrogatepass")
                    digest = sha256(payload)
                    data = compressed(record(page, row["url"], payload, digest, noted[1].get(digest), date))
                    out.write(data)
                    files[-1]["records"] += 1
                    files[-1]["bytes"] += len(data)
        if files:
            yield pa.RecordBatch.from_pylist(files)

    return stored(ordered.mapInArrow(run, "path string, records long, bytes long"), "warc_manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """What the archives of a manifest hold: a row per record.

    A response's payload is measured and hashed anew; a revisit's size and
    digest are those that its headers give.
    """

    def listed(fields: dict[str, str], block: bytes) -> tuple:
        head, _, payload = block.partition(b"\r\n\r\n")
        page = fields.get("Page-ID")
        page = None if page is None else int(page)
        if fields["WARC-Type"] == "response":
            return page, len(payload), sha256(payload), "response", None
        size = int(re.search(rb"(?m)^Content-Length: (\d+)", head)[1])
        return page, size, fields["WARC-Payload-Digest"].partition(":")[2], "revisit", int(fields["Refers-To-Page-ID"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with opened(path) as found:
                    rows = [listed(*r) for r in read_records(found)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    spread = manifest.select("path").repartition(max(1, manifest.count()))
    return spread.mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archives_read_back(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in a new folder and list what the archives hold."""
    return read_archives(write_archives(pages, fresh_workspace(pages.sparkSession, "archives")))
