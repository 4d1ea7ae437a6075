"""Web pages in seekable Zstandard bundles of WARC records.

A bundle is a file of independent Zstandard frames, each with whole records up to about `FRAME_BYTES`, and
a seek table at its end (in a skippable frame, so that plain Zstandard readers see only the records). An
index says for each record in which bundle and frame it lies and where in that frame. Pages with equal
payloads are stored once: the one with the least id is the response, the others are revisits of it.

A task that runs again writes bundles under other names; the index names those that count.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.batches import slices, text as text_of
from plantwatch.llm.shared import computed

FRAME_BYTES = 1 << 20
BUNDLE_FRAMES = 256
LEVEL = 3
#: Parts that pages with repeated payloads are dealt to, so that no payload has all its pages in one task.
PARTS = 32
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, bundle string, frame int, start long, length long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[str, bytes]:
    """Id and bytes of a record. A revisit has the headers of the page but not its payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    name = f"urn:uuid:{uuid.uuid4()}"
    target = "".join(c for c in url or "" if c.isprintable())
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}", *([f"Page-ID: {page_id}"] if page_id is not None else []),
        *([f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nRefers-To-Page-ID: {refers_to}"] if refers_to is not None else []),
    ]
    return name, "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Page id, payload length and digest, type and response of a record; a stored payload must fit its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    sha1 = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload), digest(payload)) != (size, sha1):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, first = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
    return {"page_id": page and int(page), "payload_bytes": size, "payload_digest": sha1,
            "record_type": fields["WARC-Type"], "refers_to": first and int(first)}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    entries = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries)) + entries


def read_seek_table(file) -> list[tuple[int, int, int]]:
    """Start, compressed and full size of each frame of an open bundle."""
    size = file.seek(0, 2)
    file.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    file.seek(size - 9 - 8 * n)
    frames, at = [], 0
    for packed, full in struct.iter_unpack("<II", file.read(8 * n)):
        frames.append((at, packed, full))
        at += packed
    return frames


def with_first_page(pages: DataFrame, least: int) -> DataFrame:
    """Adds the least page id of those with an equal payload, if there are several rows of at least `least` bytes."""
    key = F.sha1(F.col("payload").cast("binary"))
    keyed = pages.withColumn("key", key).withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)))
    repeated = (keyed.where(F.octet_length("payload") >= least).groupBy("key")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    dealt = repeated.select("key", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"))
    return keyed.join(dealt, ["key", "part"], "left").select("page_id", "url", "payload", "first")


def write_bundles(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> DataFrame:
    """Writes a record for each row to bundles in `folder` (a URI that all executors reach); returns their index.

    A null page is empty. Rows with the least id of their payload are all responses. Without an id a page
    is a revisit if an equal payload has one.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        packer = zstandard.ZstdCompressor(level=LEVEL)
        name, file, frames = "", None, []
        data, entries = bytearray(), []

        def close() -> None:
            nonlocal file
            if file:
                file.write(seek_table(frames))
                file.close()
                file = None

        def flush() -> pa.RecordBatch:
            nonlocal name, file, frames, data, entries
            if file is None:
                name, frames = f"{TaskContext.get().partitionId()}-{uuid.uuid4().hex}.warc.zst", []
                file = store.open_output_stream(f"{path}/{name}", compression=None)
            packed = packer.compress(bytes(data))
            file.write(packed)
            rows = [{"record_id": r, "bundle": name, "frame": len(frames), "start": s, "length": n} for r, s, n in entries]
            frames.append((len(packed), len(data)))
            data, entries = bytearray(), []
            if len(frames) == BUNDLE_FRAMES:
                close()
            return pa.RecordBatch.from_pylist(rows, INDEX_TYPES)

        for whole in batches:
            for batch in slices(whole):
                for page_id, address, payload, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    record_id, content = record(page_id, address, payload.encode(), None if first == page_id else first, date)
                    entries.append((record_id, len(data), len(content)))
                    data += content
                    if len(data) >= FRAME_BYTES:
                        yield flush()
        if entries:
            yield flush()
        close()

    rows = pages.select(F.col(id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), text_of(html).alias("payload"))
    return computed(with_first_page(rows, least).mapInArrow(run, INDEX))


INDEX_TYPES = pa.schema([("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64())])
RECORD_TYPES = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """What the records in the index say, each read by its place in the bundles. Frames are read one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        unpacker = zstandard.ZstdDecompressor()
        name, frame, file, frames, data = None, None, None, [], b""
        for batch in batches:
            rows = []
            for bundle, number, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != name:
                    if file:
                        file.close()
                    file = store.open_input_file(f"{path}/{bundle}")
                    name, frame, frames = bundle, None, read_seek_table(file)
                if number != frame:
                    at, packed, full = frames[number]
                    file.seek(at)
                    frame, data = number, unpacker.decompress(file.read(packed), max_output_size=full)
                rows.append(parse_record(data[start : start + length]))
            yield pa.RecordBatch.from_pylist(rows, RECORD_TYPES)
        if file:
            file.close()

    placed = index.select("bundle", "frame", "start", "length")
    return placed.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "start").mapInArrow(run, RECORDS)
