"""WARC archives, written and read in chunks.

A payload is never joined up on its way through an archive: the writer streams
slices into a compressed member, and the reader gives rows of record id and
chunk number, each with the digest of the payload so far.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import new_run_dir

CHUNK_BYTES = 1 << 20
RECORD_ID = "<urn:page:{}>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = (
    "page_id long, record_type string, refers_to long, chunk long, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``_digest`` and ``_response``: the page whose record holds the payload.

    Of pages with equal payloads, the one with the largest id holds it.  Only
    digests are grouped, so many copies of one payload cost a few bytes each.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("_digest"), F.octet_length(payload).alias("_bytes"))
    holders = digests.groupBy("_digest").agg(F.max("page_id").alias("_response"))
    return digests.join(holders, "_digest").select("page_id", "_digest", "_response")


def record_head(page: dict) -> tuple[bytes, bytes]:
    """The WARC header and the HTTP header of a page's record."""
    n = len(page["payload"])
    revisit = page["_response"] != page["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format(page["page_id"]),
        "WARC-Date": "1970-01-01T00:00:00Z",
        # Control characters would end the header line.
        "WARC-Target-URI": "".join(c for c in page["url"] or "about:blank" if c.isprintable()),
        "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(page['_digest']))}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else n)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": RECORD_ID.format(page["_response"]), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode(), http


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page to ``folder`` and return the list of archives.

    Every task writes a file of its own name; the list, kept as a table beside
    them, names those of the attempts that succeeded.  ``pages`` has
    ``page_id``, ``url`` and ``html``; null payloads count as empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    page = {n: batch.column(n)[i].as_py() for n in ("page_id", "url", "_digest", "_response")}
                    payload = batch.column("html")[i].as_buffer() or b""
                    page["payload"] = payload
                    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
                        for part in record_head(page):
                            member.write(part)
                        if page["_response"] == page["page_id"]:
                            for at in range(0, len(payload), CHUNK_BYTES):
                                member.write(payload[at : at + CHUNK_BYTES])
                        member.write(b"\r\n\r\n")
                    count += 1
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    marked = rows.join(mark_revisits(pages), "page_id")
    marked.mapInArrow(write, "archive string, records long").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def read_fields(source: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    fields = {}
    while (line := source.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def page_of(record_id: str) -> int:
    return int(record_id.rstrip(">").rpartition(":")[2])


def record_chunks(source: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for each record of an open archive; an empty payload is one empty chunk."""
    while first := source.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {first[:40]!r}")
        fields = read_fields(source)
        start = source.tell()
        http = [source.readline(), read_fields(source)][1]
        page, kind = page_of(fields["warc-record-id"]), fields["warc-type"]
        if kind == "revisit":
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            yield page, kind, page_of(fields["warc-refers-to"]), 0, b"", int(http["content-length"]), digest, True
        else:
            left = int(fields["content-length"]) - (source.tell() - start)
            digest, done, chunk = hashlib.sha1(), 0, 0
            while left or not chunk:
                data = source.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"the record of page {page} is cut short")
                digest.update(data)
                left, done = left - len(data), done + len(data)
                yield page, kind, None, chunk, data, done, base32(digest.digest()), not left
                chunk += 1
        source.read(4)


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of every archive in the list, as rows of chunks.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the end of
    the chunk, so the row marked ``last`` has those of the whole.  A revisit is
    one row without data; it has the size and digest of the payload it stands for.
    """
    names = [field.split()[0] for field in CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                held, size = [], 0
                with store.open_input_stream(path, compression=None) as raw, gzip.open(raw) as source:
                    for row in record_chunks(source, chunk_bytes):
                        held.append(row)
                        size += len(row[4])
                        if size >= 4 * chunk_bytes or len(held) >= 2_000:
                            yield as_batch(held)
                            held, size = [], 0
                if held:
                    yield as_batch(held)

    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True), types, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(read, CHUNKS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder and read their records back as chunks.

    Page ids are unique; rows without one are left out.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    folder = new_run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages.where("page_id is not null"), folder))
