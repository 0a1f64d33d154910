"""Web archives (WARC) with dictionary compression.

A Zstandard dictionary is built from a bounded sample of the pages. Every
archive starts with a skippable frame that holds the dictionary; then each
record is a frame of its own, so single records can be read by their offset.
Pages with equal payloads are stored once: later ones are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D

#: Size of the dictionary, and number and size of the page excerpts it is built of.
DICTIONARY_BYTES, SAMPLE_PAGES, SAMPLE_CHARS = 64_000, 400, 8_000

#: Compressed size at which a task begins another archive.
ARCHIVE_BYTES = 1_000_000_000

CAPTURED = "1970-01-01T00:00:00Z"


def build_dictionary(pages: DataFrame) -> bytes:
    """A dictionary built from the pages with the smallest hashes. With too
    little text to learn from it is empty, and records are compressed alone."""
    rows = (
        pages.where(F.length("html") > 0)
        .select(F.xxhash64("html").alias("h"), F.substring("html", 1, SAMPLE_CHARS).alias("html"))
        .orderBy("h", "html")
        .limit(SAMPLE_PAGES)
        .collect()
    )
    samples = [record("response", None, None, row.html.encode(), None) for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    """``value`` fit for one header line."""
    return "".join(c if c.isprintable() and c != "%" else "".join(f"%{b:02X}" for b in c.encode()) for c in value)


def record(kind: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC/1.1 record. A revisit keeps the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = payload_digest(payload)
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url} {digest}")
    block = http + (payload if kind == "response" else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:uuid:{name}>",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {_line(url)}")
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if kind == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"Refers-To-Page-ID: {refers_to}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``original``: the smallest ``page_id`` with the same payload."""
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2("html", 256)
    )
    return keyed.join(keyed.groupBy("digest").agg(F.min("page_id").alias("original")), "digest").drop("digest")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives in
    ``folder``, a URI that all executors reach, and return ``path`` and
    ``records`` of each archive.

    The record of the smallest ``page_id`` of equal payloads is the response;
    rows that repeat that id are responses too. NULL pages are empty, and a NULL
    id is only an original where no page with that payload has an id. An archive
    appears under its name once it is complete, so a task that is run again
    leaves no half-written one.
    """
    dictionary = build_dictionary(pages)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if known:
            known.precompute_compress(level=3)
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        pages_left = (page for batch in batches for page in batch.to_pylist())
        page = next(pages_left, None)
        while page is not None:
            path = posixpath.join(root, f"pages-{uuid.uuid4().hex}.warc.zst")
            size = count = 0
            with store.open_output_stream(f"{path}.part", compression=None) as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                while page is not None and size < ARCHIVE_BYTES:
                    kind = "response" if page["page_id"] == page["original"] else "revisit"
                    original = page["original"] if kind == "revisit" else None
                    data = record(kind, page["page_id"], page["url"], page["html"].encode(), original)
                    size += out.write(squeeze.compress(data)) or 0
                    count += 1
                    page = next(pages_left, None)
            store.move(f"{path}.part", path)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])

    return with_originals(pages).mapInArrow(rows, "path string, records bigint")


@lru_cache(maxsize=1)
def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data)


def read_records(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of one archive, a frame at a time."""
    magic, length = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    dictionary = stream.read(length)
    expand = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary) if dictionary else None)
    waiting = stream.read(1 << 20)
    while waiting:
        frame = expand.decompressobj()
        parts = [frame.decompress(waiting)]
        while not frame.eof:
            waiting = stream.read(1 << 20)
            if not waiting:
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(waiting))
        waiting = frame.unused_data or stream.read(1 << 20)
        yield b"".join(parts)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row for each record of ``archives`` (``path``) in ``folder``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                out = []
                with store.open_input_stream(path, compression=None) as stream:
                    for data in read_records(stream):
                        head, block = _headers(data)
                        http, _ = _headers(block)
                        page_id, original = head.get("Page-ID"), head.get("Refers-To-Page-ID")
                        out.append(
                            {
                                "page_id": int(page_id) if page_id else None,
                                "payload_bytes": int(http["Content-Length"]),
                                "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
                                "record_type": head["WARC-Type"],
                                "refers_to": int(original) if original else None,
                            }
                        )
                        if len(out) == 10_000:
                            yield pa.RecordBatch.from_pylist(out, schema=schema)
                            out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
        ]
    )
    ddl = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return archives.select("path").mapInArrow(rows, ddl)
