"""Web pages as WARC archives, written and read as streams of payload chunks.

Payloads travel as rows of record identifier and chunk number, so a record of any
size is never held whole by a Python task. Digests grow with the chunks. Records
with equal payloads are stored once; the others are revisits that refer to it.
Archives are gzip files with one member per record.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved
from ledgerline.session import fresh_dir

CHUNK_BYTES = 1 << 20
LEAST_REVISIT_BYTES = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_ROWS = "page_id long, record_type string, refers_to long, chunk_no long, payload_bytes long, payload_digest string"


def record_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of ``pages(page_id, url, html)``, those of a record in order and together.

    Of equal payloads of 100 bytes or more, that with the smallest ``page_id`` is
    the response; the others become revisits with one empty chunk.
    """
    records = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    large = records.where(F.col("size") >= LEAST_REVISIT_BYTES)
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    shared = saved(shared.where("copies > 1 AND first IS NOT NULL").select("digest", "first"), "shared-payloads")
    records = records.join(shared, "digest", "left").withColumn("refers_to", F.expr("if(page_id <=> first, NULL, first)"))
    payload = F.expr("if(refers_to IS NULL, payload, X'')")
    last = F.expr(f"if(refers_to IS NULL, greatest(cast(ceil(size / {chunk_bytes}) AS int), 1), 1) - 1")
    return (
        records.select("page_id", "url", "digest", "size", "refers_to", payload.alias("payload"), last.alias("last"))
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last")))
        .withColumn("chunk", F.expr(f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})"))
        .select("page_id", "url", "digest", "size", "refers_to", "chunk_no", "chunk")
    )


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _head(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, now: str) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": now,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(HTTP_HEAD) + (size if refers_to is None else 0)),
    }
    if url:
        fields["WARC-Target-URI"] = "".join(url.split())
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + HTTP_HEAD


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write ``record_chunks`` rows to archives in the new ``folder``; returns a table of their paths.

    Every task attempt writes a file of its own, and only files of attempts that
    succeeded are listed, so a lost executor leaves no half archive in the table.
    """
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = record = None
        for batch in batches:
            for page_id, url, digest, size, refers_to, chunk_no, chunk in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    system, root = pyarrow.fs.FileSystem.from_uri(_uri(folder))
                    system.create_dir(root)
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{path.rsplit('/', 1)[1]}", compression=None)
                if chunk_no == 0:
                    if record:
                        record.write(b"\r\n\r\n")
                        record.close()
                    record = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0)
                    record.write(_head(page_id, url, digest, size, refers_to, now))
                record.write(chunk)
        if record:
            record.write(b"\r\n\r\n")
            record.close()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return saved(chunks.mapInArrow(write, "path string"), "archives")


def _uri(path: str) -> str:
    """A path as a URI that has no more than one slash after an empty host."""
    scheme, found, rest = path.partition(":")
    return f"{scheme}://{rest.lstrip('/') and '/' + rest.lstrip('/')}" if found and rest[:2] != "//" else path


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    """Header lines up to the blank one."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _read_records(stream: gzip.GzipFile, chunk_bytes: int) -> Iterator[tuple]:
    while line := stream.readline():
        if not line.strip():
            continue
        fields = _fields(stream)
        left = int(fields["content-length"])
        while left > 0:  # the HTTP header ends with its first blank line
            line = stream.readline()
            left -= len(line)
            if not line.strip():
                break
        page_id, kind = _page_id(fields["warc-record-id"]), fields["warc-type"]
        refers_to = _page_id(fields["warc-refers-to"]) if kind == "revisit" else None
        digest, size, number = hashlib.sha256(), 0, 0
        while True:
            chunk = stream.read(min(left, chunk_bytes))
            left -= len(chunk)
            size += len(chunk)
            digest.update(chunk)
            known = fields["warc-payload-digest"].removeprefix("sha256:") if kind == "revisit" else digest.hexdigest()
            yield page_id, kind, refers_to, number, size, known, left == 0, chunk
            number += 1
            if left == 0:
                break
            if not chunk:
                raise EOFError(f"record {fields['warc-record-id']} ends early")


def read_archives(archives: DataFrame, payload: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of all records in the archives listed by ``archives(path)``.

    ``payload_bytes`` and ``payload_digest`` cover a record's payload up to and
    with the row's chunk; ``is_last`` marks the row in which they cover all of it.
    A revisit gives the digest that its header states. Without ``payload`` only
    the last row of each record is returned, without its bytes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = pyarrow.fs.FileSystem.from_uri(_uri(path))
                with system.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in _read_records(stream, chunk_bytes):
                        if payload or row[-2]:
                            rows.append(row if payload else (*row[:-1], None))
                            held += len(row[-1]) if payload else 1
                        if held > 8 * CHUNK_BYTES or len(rows) >= 10_000:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    # One archive per task: a file is read from its start to its end.
    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, f"{_CHUNK_ROWS}, is_last boolean, chunk binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["page_id", "record_type", "refers_to", "chunk_no", "payload_bytes", "payload_digest", "is_last", "chunk"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives and list the records read back from them.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256 in lower-case
    hex), ``record_type`` and ``refers_to`` per page; a revisit shows the size of
    the payload it refers to. A NULL page is an empty response. Pages without an
    id are archived without one, and pages that repeat an id are all archived.
    Other columns are ignored.
    """
    archives = write_archives(record_chunks(pages), fresh_dir(pages.sparkSession, "warc"))
    records = saved(read_archives(archives, payload=False).drop("chunk", "is_last", "chunk_no"), "records")
    sizes = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
    sizes = sizes.agg(F.max("payload_bytes").alias("full_bytes"))
    return records.join(sizes, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
