"""WARC archives in which repeated payloads are stored once.

The headers of all captures (digest, page, size; never the payloads) are
shuffled by payload digest to find each payload's original capture, and joined
back so that every other capture refers to it. Archives are then written
with fresh headers: a ``response`` record with the payload for the originals,
a ``revisit`` record without it for the rest. Each record is a gzip member of
its own, as WARC readers expect.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.llm.common import stored
from cellgrid.llm.files import new_file, open_file, written

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_BYTES = 100  # smaller payloads are cheaper to store than to refer to


def captures(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The pages as stored captures: ``record`` (unique), ``page_id``, ``url``, ``payload``, ``bytes``, ``digest``.

    A null payload is an empty one.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    return stored(pages.select(F.monotonically_increasing_id().alias("record"), F.col(page_id).alias("page_id"),
                               F.col(url).alias("url"), payload.alias("payload"),
                               F.octet_length(payload).cast("long").alias("bytes"), F.sha2(payload, 256).alias("digest")), "captures")


def resolve_revisits(records: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``record``, ``original`` and its ``original_page`` and ``original_url`` for every capture that repeats one.

    The original of a payload is the capture with the smallest page id, null last;
    of repeated rows it is one.
    """
    headers = records.where(F.col("bytes") >= min_bytes).select("record", "page_id", "url", "digest")
    first = headers.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct(
        F.col("page_id").isNull().alias("missing"), "page_id", "record", "url")).alias("o")).where("n > 1")
    return headers.join(first, "digest").where("record <> o.record").select(
        "record", F.col("o.record").alias("original"), F.col("o.page_id").alias("original_page"), F.col("o.url").alias("original_url"))


def _name(record: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'capture:{record}')}>"


def _line(value: object) -> str:
    """A header value on one line: control characters and spaces percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))


def _record(row: dict, date: str) -> bytes:
    revisit = row["original"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n").encode()
    block = http if revisit else http + row["payload"]
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _name(row["record"])), ("WARC-Date", date),
              ("WARC-Target-URI", row["url"]), ("WARC-Payload-Digest", f"sha256:{row['digest']}"), ("X-Page-ID", row["page_id"])]
    if revisit:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", _name(row["original"])),
                   ("WARC-Refers-To-Target-URI", row["original_url"]), ("X-Refers-To-Page-ID", row["original_page"])]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    head = "".join(f"{k}: {_line(v)}\r\n" if k != "Content-Type" else f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, revisits: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Writes the captures as ``.warc.gz`` files and returns the manifest, a row per file."""
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        rows = (row for batch in batches for k in range(0, batch.num_rows, 500) for row in batch.slice(k, 500).to_pylist())
        row = next(rows, None)
        if row is None:
            return
        part, n = TaskContext.get().partitionId(), 0
        path = f"{folder}/part-{part:06d}.warc.gz"
        with new_file(path) as out:
            while row is not None:
                out.write(gzip.compress(_record(row, stamp), 5, mtime=0))
                n += 1
                row = next(rows, None)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "records": [n]},
                                         schema=pa.schema([("part", pa.int32()), ("path", pa.string()), ("records", pa.int64())]))

    full = records.join(revisits, "record", "left")
    return written(full.mapInArrow(write, "part int, path string, records long"), "records")


def _members(source) -> Iterator[bytes]:
    """The gzip members of a file, unpacked one at a time."""
    unpack, parts, data = zlib.decompressobj(31), [], source.read(1 << 20)
    while data:
        parts.append(unpack.decompress(data))
        if unpack.eof:
            yield b"".join(parts)
            data, unpack, parts = unpack.unused_data, zlib.decompressobj(31), []
            data = data or source.read(1 << 20)
        else:
            data = source.read(1 << 20)


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def read_archives(manifest: DataFrame) -> DataFrame:
    """A row per record: ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to``, ``payload``.

    Size and digest of a response come from the payload read; a revisit names those of its original.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def number(text):
        return None if text is None else int(text)

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with open_file(path) as source:
                    for record in _members(source):
                        fields, http, payload = parse_record(record)
                        revisit = fields["WARC-Type"] == "revisit"
                        rows.append({
                            "page_id": number(fields.get("X-Page-ID")), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
                            "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                            "refers_to": number(fields.get("X-Refers-To-Page-ID")), "payload": None if revisit else payload})
                        held += len(payload) + 500
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return manifest.select("path").mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, "
                                                    "payload_digest string, refers_to long, payload binary")
