"""Web pages as WARC archives, written by many tasks and the same every time.

Pages are sorted by id and digest and cut into ranges of about equal size,
whatever the gaps between ids.  Each range is written to files of its own,
rolled over at a compressed size, one gzip member per record.  Headers, lengths and digests are made anew from the
payload.  A page whose payload repeats that of a page with a smaller id
becomes a revisit record.  Files are written under temporary names and
renamed when complete; the manifest is written last, and an archive without
one is unfinished.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.session import materialise, ship_package, workspace_path
from sylva.sources.tables import table_path

#: Payload bytes, before compression, that one range and so one task holds.
RANGE_BYTES = 64 << 20
#: Compressed bytes after which a file is closed and the next one begun.
FILE_BYTES = 32 << 20
#: Shorter payloads are always written in full.
LEAST_REPEATED = 100
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "name string, records long, bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, captured: str = CAPTURED) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers only."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": captured,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _write_files(frames: Iterable[pd.DataFrame], folder: str, captured: str, file_bytes: int) -> Iterator[pd.DataFrame]:
    """Write the sorted pages of one range; a repeated payload is preceded by a row without html that names the page that has it first."""
    store, root = fs.FileSystem.from_uri(folder)
    out, name, temporary, done, repeated, original = None, "", "", [], None, None
    records = 0

    def close() -> None:
        size = out.tell()
        out.close()
        if store.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
            store.move(temporary, f"{root}/{name}")
        else:  # an earlier attempt of this task has written the same file
            store.delete_file(temporary)
        done.append((name, records, size))

    for frame in frames:
        for group, page, first, digest, url, html in zip(*(frame[c] for c in ("range", "page_id", "first", "digest", "url", "html"))):
            page = None if pd.isna(page) else int(page)
            if html is None:
                repeated, original = (page, digest), int(first)
                continue
            if out and out.tell() >= file_bytes:
                close()
                out = None
            if not out:
                records = 0
                name = f"pages-{group:06d}-{len(done):05d}.warc.gz"
                temporary = f"{root}/{name}.{uuid.uuid4().hex}.tmp"
                out = store.open_output_stream(temporary, compression=None)
            refers_to = original if (page, digest) == repeated else None
            out.write(gzip.compress(record(page, url or "", html.encode(), refers_to, captured), mtime=0))
            records += 1
    if out:
        close()
    yield pd.DataFrame(done, columns=["name", "records", "bytes"])


def write_archive(
    pages: DataFrame, folder: str, captured: str = CAPTURED, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files below ``folder`` and return the manifest.

    ``folder`` must be new and visible to all executors.  Null html is an
    empty payload, a null url an empty one.  Of equal payloads the page with
    the least id is the response; rows that repeat that id are responses too.
    An empty table gives an empty manifest.  The number of files follows the
    size of the payloads: a range holds about ``range_bytes`` of them, and a
    file is closed once it has ``file_bytes`` after compression.
    """
    ship_package(pages.sparkSession)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    ranges = 1 + (pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // range_bytes
    pages = pages.withColumn("digest", F.sha2("html", 256))
    digests = pages.where(F.octet_length("html") >= LEAST_REPEATED).select("page_id", "digest")
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    revisits = digests.join(repeated, "digest").where("page_id is null or page_id != first").select("page_id", "first", "digest").distinct()
    rows = pages.withColumn("first", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    ranged = rows.repartitionByRange(ranges, "page_id", "digest").withColumn("range", F.spark_partition_id())
    ordered = ranged.sortWithinPartitions("page_id", "digest", F.col("html").isNotNull(), "url")
    files = materialise(ordered.mapInPandas(partial(_write_files, folder=folder, captured=captured, file_bytes=file_bytes), MANIFEST))
    files.write.parquet(f"{folder}/manifest")
    return files


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(stream.readline, b"\r\n")
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines if b": " in line)


def parse_records(content: bytes) -> Iterator[tuple]:
    """The values of ``RECORDS`` for every record of one archive file; a digest that does not fit is an error."""
    with gzip.open(io.BytesIO(content)) as stream:
        while stream.readline():  # the version line
            head = _headers(stream)
            block = stream.read(int(head["Content-Length"]))
            stream.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(http.rpartition(b"Content-Length: ")[2])
            digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
            full = head["WARC-Type"] == "response"
            if full and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            kept = payload if full else None
            yield _page(head["WARC-Record-ID"]), head["WARC-Target-URI"], size, digest, head["WARC-Type"], _page(head.get("WARC-Refers-To")), kept


def _read_files(frames: Iterable[pd.DataFrame], with_payload: bool) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in RECORDS.split(", ")]
    for frame in frames:
        for content in frame["content"]:
            rows, size = [], 0
            for row in parse_records(content):
                rows.append(row if with_payload else (*row[:-1], None))
                size += len(rows[-1][-1] or b"")
                if len(rows) == 10_000 or size > 16 << 20:
                    yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64", "page_id": "Int64"})
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64", "page_id": "Int64"})


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of a finished archive, digests checked; revisits have no payload of their own."""
    spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")  # fails if the archive was never finished
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInPandas(partial(_read_files, with_payload=with_payload), RECORDS)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages to WARC files in the shared work folder and list the records read back from them."""
    folder = workspace_path(spark, f"warc-{uuid.uuid4().hex}")
    write_archive(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    records = read_archive(spark, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
