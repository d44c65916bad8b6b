"""WARC files of web pages, written and read in chunks.

Each page becomes a record with its payload, or, if an earlier page has an equal payload,
a revisit record that points to that page. Records are compressed one by one, so any of
them can be read alone.

Reading yields a table of chunks: record, chunk number, bytes, and the digest of the
payload up to and including the chunk. No payload is held in memory as a whole, and the
last chunk carries the digest of the full payload.

Results for odd input: a null payload counts as empty; a null URL is written as an empty
one; equal rows with the same page id are all responses; other columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repscope.llm import files

CHUNK_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "chunk int, running_digest string, is_last boolean"
)


def base32_sha1(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def write_record(out, page_id: int | None, url: str | None, payload: memoryview, refers_to: int | None, date: str) -> None:
    """Write one compressed record, the payload chunk by chunk."""
    digest = hashlib.sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = payload if refers_to is None else payload[:0]
    header = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{base32_sha1(digest)}",
        f"Page-ID: {'' if page_id is None else page_id}", f"Content-Length: {len(http) + len(body)}",
    ]
    if refers_to is not None:
        header += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}", f"Refers-To-Page-ID: {refers_to}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    out.write(packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + http))
    for at in range(0, len(body), CHUNK_BYTES):
        out.write(packer.compress(body[at : at + CHUNK_BYTES]))
    out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z", id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write all pages as WARC files in ``folder``; returns a table of the files.

    Of pages with equal payloads of at least ``least_bytes``, the one with the least id is
    the response and the others revisit it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, count = files.new_file(folder, "warc.gz"), None, 0
        for batch in batches:
            out = out or files.create(path)
            count += batch.num_rows
            for page_id, url, payload, first in zip(*(batch[c] for c in ("id", "url", "payload", "first_id"))):
                data = memoryview(payload.as_buffer() if payload.is_valid else b"")
                refers_to = first.as_py()
                write_record(out, page_id.as_py(), url.as_py(), data, refers_to if refers_to != page_id.as_py() else None, date)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "n_records": [count]})

    plain = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(payload_column, F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = plain.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    plain.join(repeated, "digest", "left").select("id", "url", "payload", "first_id").mapInArrow(run, "file string, n_records long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema("file string, n_records long").parquet(f"{folder}/manifest")


def _headers(stream) -> dict[str, str]:
    """The lines up to the next empty one, by lower-case name."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def record_chunks(stream, chunk_bytes: int) -> Iterator[tuple[dict, int, bytes, str, bool]]:
    """Each chunk of each record: headers, number, bytes, digest so far, and whether it is the last."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        headers = _headers(stream)
        left = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            begin = stream.tell()
            stream.readline()
            headers["http"] = _headers(stream)
            left -= stream.tell() - begin
        digest, number = hashlib.sha1(), 0
        while True:
            data = stream.read(min(left, chunk_bytes)) if left else b""
            if left and not data:
                raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
            left -= len(data)
            digest.update(data)
            yield headers, number, data, base32_sha1(digest), not left
            number += 1
            if not left:
                break


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """One row per chunk of each record in the files of ``archives`` (column ``file``).

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for revisits that of
    the page they point to. ``running_digest`` covers the payload up to this chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["file"].to_pylist()):
            rows, held = [], 0
            with files.open_stream(path) as source, gzip.GzipFile(fileobj=source) as stream:
                for headers, number, data, running, is_last in record_chunks(stream, chunk_bytes):
                    kind = headers["warc-type"]
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if is_last and kind == "response" and running != digest:
                        raise ValueError(f"record {headers['warc-record-id']} of {path} is damaged")
                    row = {
                        "page_id": int(headers["page-id"]) if headers.get("page-id") else None, "url": headers.get("warc-target-uri"), "record_type": kind,
                        "refers_to": int(headers["refers-to-page-id"]) if "refers-to-page-id" in headers else None,
                        "payload_bytes": int(headers["http"]["content-length"]), "payload_digest": digest, "chunk": number, "running_digest": running, "is_last": is_last,
                    }
                    rows.append(row | {"data": data} if with_data else row)
                    held += len(data) * with_data
                    if held >= 16 * CHUNK_BYTES or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("chunk", pa.int32()), ("running_digest", pa.string()), ("is_last", pa.bool_())]
    schema = pa.schema(fields + [("data", pa.binary())] * with_data)
    return archives.select("file").repartition(max(1, archives.count()), "file").mapInArrow(run, CHUNK_SCHEMA + ", data binary" * with_data)
