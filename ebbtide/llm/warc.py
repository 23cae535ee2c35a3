"""WARC archives as a table of payload chunks.

Archives are written by Spark tasks, one file each, with every record as its
own gzip member, so that a reader can start at any record.  A payload that another
page with a smaller key holds too becomes a `revisit` record that refers to
it.  Reading gives rows of record, chunk number and chunk, each with the size
and SHA-256 of the payload up to and including the chunk, so that a payload of
any size passes through without being held as a whole.

A null payload counts as empty.  Rows that repeat both key and payload are all
responses.  A row whose key is null is never referred to.  Line breaks in a
URL become spaces, and a null URL is left out.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.files import create_file, open_file

MIN_REVISIT_BYTES = 100
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
GZIP_LEVEL = 1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = (
    "record_id string, record_type string, refers_to string, url string, chunk_no int, "
    "chunk binary, payload_bytes long, payload_digest string, is_last boolean"
)


def with_first_holder(pages: DataFrame, key: str, min_bytes: int) -> DataFrame:
    """Add `refers_to`: the smallest key with the same payload, if it is another row's."""
    large = pages.where(F.octet_length("payload") >= min_bytes).select(key, "digest")
    firsts = (
        large.groupBy("digest")
        .agg(F.min(key).alias("refers_to"), F.count("*").alias("holders"))
        .where("holders > 1")
        .drop("holders")
    )
    # Payloads are joined by key, so that copies of one payload spread over all tasks.
    revisits = (
        large.distinct().join(firsts, "digest").where(~F.col(key).eqNullSafe(F.col("refers_to")))
        .select(F.col(key).alias("revisit_key"), F.col("digest").alias("revisit_digest"),
                "refers_to")
    )
    same = F.col(key).eqNullSafe(F.col("revisit_key")) & (
        F.col("digest") == F.col("revisit_digest")
    )
    return pages.join(revisits, same, "left").drop("revisit_key", "revisit_digest")


def record(key, url: str | None, digest: str, refers_to, payload: bytes, date: str) -> bytes:
    """The head of a page's record: WARC fields and HTTP head, without the payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (len(payload) if refers_to is None else 0),
    }
    if url is not None:
        fields["WARC-Target-URI"] = " ".join(url.splitlines())
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n{http}".encode()


def compressed(parts: list) -> Iterator[bytes]:
    """One gzip member that holds the parts, piece by piece."""
    member = zlib.compressobj(GZIP_LEVEL, wbits=zlib.MAX_WBITS | 16)
    for part in map(memoryview, parts):
        for start in range(0, len(part), CHUNK_BYTES):
            yield member.compress(part[start : start + CHUNK_BYTES])
    yield member.flush()


def write_warc(
    df: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a record for each row to archives in `folder`, and `index`, a table of the archives."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    pages = df.select(key, F.col(url).alias("url"), content.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )

    def write(batches):
        name, count, out = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                out = out or create_file(f"{folder}/{name}")
                columns = (batch.column(c) for c in (key, "url", "digest", "refers_to", "payload"))
                for *fields, body in zip(*columns, strict=True):
                    values, body = [f.as_py() for f in fields], memoryview(body.as_buffer())
                    content = [body] if values[-1] is None else []
                    parts = [record(*values, body, date), *content, b"\r\n\r\n"]
                    out.writelines(compressed(parts))
                count += batch.num_rows
        finally:
            if out:
                out.close()
        if count:
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    with_first_holder(pages, key, min_revisit_bytes).mapInArrow(
        write, "file string, records long"
    ).write.parquet(f"{folder}/index")


def read_head(stream: io.BufferedIOBase) -> dict[str, str]:
    """Read header lines up to the empty one; names are lower-cased."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def page_key(uri: str | None) -> str | None:
    """The key in a record's URI."""
    return uri.removeprefix("<urn:page:").removesuffix(">") or None if uri else None


def chunks_of(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[tuple]:
    """The rows of every record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = read_head(stream)
        block = int(head["content-length"])
        start = stream.tell()
        stream.readline()
        http = read_head(stream)
        left = block - (stream.tell() - start)
        kind = head["warc-type"]
        about = (page_key(head["warc-record-id"]), kind, page_key(head.get("warc-refers-to")),
                 head.get("warc-target-uri"))
        if kind == "revisit":
            digest = head["warc-payload-digest"].removeprefix("sha256:")
            yield *about, 0, None, int(http["content-length"]), digest, True
            continue
        digest, size, number = hashlib.sha256(), 0, 0
        while True:
            chunk = stream.read(min(left, chunk_bytes))
            if left and not chunk:
                raise ValueError(f"record {about[0]} is cut off")
            left, size = left - len(chunk), size + len(chunk)
            digest.update(chunk)
            yield *about, number, chunk, size, digest.hexdigest(), not left
            number += 1
            if not left:
                break


def read_warc(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The archives of `folder` as rows of chunks; `is_last` marks a payload's last one."""
    index = spark.read.parquet(f"{folder}/index")
    names = [part.strip().partition(" ")[0] for part in CHUNKS.split(",")]

    def read(batches):
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with open_file(f"{folder}/{name}") as file:
                    records = gzip.GzipFile(fileobj=io.BufferedReader(file, 1 << 20))
                    for row in chunks_of(records, chunk_bytes):
                        rows.append(row)
                        held += 500 + len(row[5] or b"")
                        if held > BATCH_BYTES:
                            yield to_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield to_batch(rows)

    kinds = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names
        )

    # One task for each archive.
    archives = max(1, len(index.inputFiles()))
    return index.select("file").repartitionByRange(archives, "file").mapInArrow(read, CHUNKS)
