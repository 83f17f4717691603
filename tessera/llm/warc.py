"""Write pages to WARC archives and read them back in parallel, in splits of any size.

Every record is a gzip member of its own, so a reader can start anywhere.  A
task gets a range of bytes, looks for the gzip magic number, takes a candidate
only if it decodes to a WARC header, and reads all records that start inside
its range, the last one past its end.

Pages with equal payloads are stored once: the others are revisit records
that name the record holding the payload.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shards import new_file, new_folder, open_file, open_new
from tessera.session import checkpoint_root, read_table

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
SPLIT_BYTES = 32 << 20
CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def header_text(value: str) -> str:
    """A value that can't break out of its header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page is None else page}>", f"WARC-Date: {date}",
        *([] if url is None else [f"WARC-Target-URI: {header_text(url)}"]),
        *([] if refers_to is None else [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {PROFILE}"]),
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    zip_ = zlib.compressobj(6, zlib.DEFLATED, 31)
    return zip_.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + zip_.flush()


def members(f, start: int, end: int) -> Iterator[bytes]:
    """The decoded gzip members that start in ``[start, end)`` of an open file and hold WARC records."""
    base, data, more = start, b"", True
    f.seek(start)

    def fill() -> bool:
        nonlocal data, more
        chunk = f.read(CHUNK) if more else b""
        more = bool(chunk)
        data += chunk
        return more

    while True:
        at = data.find(MAGIC)
        if at < 0:
            keep = min(len(data), len(MAGIC) - 1)
            base, data = base + len(data) - keep, data[len(data) - keep:]
            if base >= end or not fill():
                return
            continue
        if base + at >= end:
            return
        base, data = base + at, data[at:]
        parts, unzip, used = [], zlib.decompressobj(31), 0
        try:
            while not unzip.eof:
                if used == len(data) and not fill():
                    break  # the file ends inside the member
                new, used = data[used:], len(data)
                parts.append(unzip.decompress(new))
                if sum(map(len, parts[:2])) >= len(VERSION) and not b"".join(parts[:2]).startswith(VERSION):
                    break
        except zlib.error:
            pass
        if unzip.eof and (whole := b"".join(parts)).startswith(VERSION):
            yield whole
            step = len(data) - len(unzip.unused_data)
        else:
            step = 1  # the magic number stood inside other data
        base, data = base + step, data[step:]


def parse(whole: bytes) -> dict:
    """A record's fields and, for a response, its payload."""
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])

    def page(name: str) -> int | None:
        value = fields.get(name, "").removeprefix(f"<{RECORD_ID}").removesuffix(">")
        return int(value) if value else None

    own = fields["WARC-Type"] == "response"
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload": payload if own else None}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives; one row per file: ``path, bytes, records``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id keeps the payload; rows that repeat that id keep it too.  A
    null html is an empty payload.  A page without an id is a revisit if
    another page has its payload, else a response.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).withColumn("sha1", F.sha1("payload"))
    # Copies are counted off on ids and digests alone; payloads move once, by page.
    slim = rows.filter(F.octet_length("payload") >= least_bytes).select("page_id", "sha1").distinct().checkpoint()
    kept = slim.groupBy("sha1").agg(F.max("page_id").alias("kept"))
    revisits = slim.join(kept, "sha1").filter(~F.col("page_id").eqNullSafe(F.col("kept"))).select(
        F.col("page_id").alias("_page"), F.col("sha1").alias("_sha1"), F.col("kept").alias("refers_to"))
    found = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("sha1") == F.col("_sha1")), "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        path, out, size, count = new_file(folder, ".warc.gz"), None, 0, 0
        for batch in batches:
            out = out or open_new(path)
            for page, url, payload, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                data = record(page, url, payload, base64.b32encode(bytes.fromhex(sha1)).decode(), refers_to, date)
                out.write(data)
                size, count = size + len(data), count + 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [count]})

    # The checkpoint keeps the list of finished files; a second run of the plan would write them again.
    return found.select("page_id", "url", "payload", "sha1", "refers_to").mapInArrow(write, "path string, bytes long, records long").checkpoint()


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """One row per record of the archives (``path, bytes``), read in splits of ``split_bytes``."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *(["payload"] if payloads else [])]
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}

    def read(batches):
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                with open_file(path) as f:
                    for whole in members(f, start, end):
                        rows.append(parse(whole))
                        size += len(whole)
                        if size > CHUNK << 4:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types.get(n, pa.string())) for n in names], names=names)

    splits = files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))))
    splits = splits.select("path", "start", F.least(F.col("start") + split_bytes, F.col("bytes")).alias("end"))
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payloads
    return splits.repartition(files.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    files = write_archives(read_table(spark, data_dir, "pages"), new_folder(spark, "warc"))
    return read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
