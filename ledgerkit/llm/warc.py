"""Write web pages to WARC archives and read selected records back.

Every record is a gzip member of its own.  Writing returns an index first of
all: where each record lies, its length, URL and payload digest.  A reader
picks records in the index, and the byte ranges it needs are sorted and joined
into few large reads.  A payload that occurs again is written once; its other
pages get a revisit record that names the first.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.documents import join_per_document
from ledgerkit.session import new_run_dir, stage

INDEX = "archive string, offset bigint, length bigint, url string, digest string"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"

#: Bytes between two wanted records that are read along rather than skipped, and the longest single read.
MAX_GAP = 64 << 10
MAX_READ = 8 << 20

_STRETCH = 64 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARROW_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    digits = (name or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def make_record(page_id, url, payload: bytes, sha1: str, first, revisit: bool, date: str) -> bytes:
    """One record, compressed.  ``sha1`` is the payload's digest in hexadecimal, ``first`` the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(content)}",
    ]
    if url is not None:
        # A line break would end the header.
        head.append(f"WARC-Target-URI: {url.replace(chr(13), '%0D').replace(chr(10), '%0A')}")
    if revisit:
        head += [f"WARC-Refers-To: {_name(first)}", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + content + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """The fields of RECORD from a compressed record; a revisit has no payload."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields["WARC-Refers-To"]) if revisit else None,
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str | None = None, min_bytes: int = 0, captured: datetime | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the index.

    Of payloads that are equal and have at least ``min_bytes`` bytes, that of the
    smallest page_id is written in full and the others refer to it.  A null html
    is an empty payload.  Pages without an id refer to a page that has one;
    rows that are wholly equal are written alike.

    Each task writes one archive under ``folder``, by default a new one in the
    session's shared folder, which executors must reach by pyarrow's file
    systems.  A task that is run again writes a new archive, and the index only
    names archives of tasks that succeeded.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    # Digests alone decide who refers to whom; payloads are then shuffled by page, so one frequent payload spreads.
    light = keyed.where(F.octet_length("payload") >= min_bytes).select("page_id", "sha1")
    first = light.groupBy("sha1").agg(F.min("page_id").alias("first"))
    revisits = light.join(first, "sha1").where("not page_id <=> first").distinct().withColumn("revisit", F.lit(True))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                index = []
                for row in zip(*(batch.column(i) for i in range(batch.num_columns)), strict=True):
                    page_id, sha1, url, payload, first, revisit = (x.as_py() for x in row)
                    record = make_record(page_id, url, payload, sha1, first, bool(revisit), date)
                    out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(record)
                    index.append((f"{folder}/{name}", offset, len(record), url, sha1))
                    offset += len(record)
                columns = zip(*index, strict=True) if index else [[]] * 5
                types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                    names=["archive", "offset", "length", "url", "digest"],
                )
        finally:
            if out:
                out.close()

    marked = join_per_document(keyed, revisits, ("page_id", "sha1"))
    return stage(marked.select("page_id", "sha1", "url", "payload", "first", "revisit").mapInArrow(write, INDEX))


def joined_ranges(records: list[tuple[int, int]], max_gap: int = MAX_GAP, max_read: int = MAX_READ) -> Iterator[tuple[int, int, list]]:
    """Few (start, end, records) reads for many (offset, length) records, sorted by offset."""
    start = end = 0
    members: list[tuple[int, int]] = []
    for offset, length in records:
        if members and (offset - end > max_gap or offset + length - start > max_read):
            yield start, end, members
            members = []
        if not members:
            start = end = offset
        members.append((offset, length))
        end = max(end, offset + length)
    if members:
        yield start, end, members


def read_records(index: DataFrame, max_gap: int = MAX_GAP, max_read: int = MAX_READ) -> DataFrame:
    """The records that the rows of ``index`` point to, whole or filtered: page_id, url, record_type and so on.

    The ranges are dealt out by archive and stretch of 64 MB and read in order,
    by as many tasks as the records' bytes call for: the index itself is small.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_archive: dict[str, list[tuple[int, int]]] = {}
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                by_archive.setdefault(archive, []).append((offset, length))
            for archive, records in by_archive.items():
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_file(path) as source:
                    for start, end, members in joined_ranges(records, max_gap, max_read):
                        source.seek(start)
                        data = source.read(end - start)
                        rows = [parse_record(data[at - start : at - start + n]) for at, n in members]
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_RECORD)

    total = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // _STRETCH)
    ranges = index.select("archive", "offset", "length")
    ranges = ranges.repartition(tasks, "archive", F.floor(F.col("offset") / _STRETCH))
    return ranges.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)
