"""WARC archives of web pages: a writer, and a reader that salvages damaged files.

Every record is a gzip member of its own, so a damaged one costs no other.  Pages with
the same content are stored once; the others refer to it as revisits.

The reader checks each member and record: compression checksum, version line, lengths
and digests.  After a failed check it searches for the next member or version line from
which a record passes, goes on there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.sources.workdir import new_output_dir

#: Payloads shorter than this are always stored in full.
SHORTEST_REVISIT = 100
#: Records in one archive, at most.
RECORDS_PER_FILE = 2_000
#: Bytes given to the decompressor at once.
CHUNK = 1 << 16

#: An empty gzip member.  Spark's text writer puts it after every record.
SEPARATOR = gzip.compress(b"", mtime=0)
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: str, url: str, payload: bytes, digest: str, length: int, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit holds the response's head only."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n").encode()
    block = head if refers_to else head + payload
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
              f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}",
              f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new ``folder``.

    Of pages with equal content of at least ``SHORTEST_REVISIT`` bytes, the one with the
    smallest page_id is a response and the others revisit it.  NULL content is empty.
    Rows that repeat a page_id are records of their own.
    """
    spark = pages.sparkSession
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    contents = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "length": F.octet_length("payload").cast("bigint")})
    # Stored, so that Spark knows its size and need not shuffle the pages while it is small.
    repeated = f"{new_output_dir(spark, 'repeated-pages')}"
    (contents.where(F.col("length") >= SHORTEST_REVISIT).groupBy("digest")
     .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
     .select("digest", "first").write.parquet(repeated))
    marked = (contents.join(spark.read.parquet(repeated), "digest", "left")
              .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")).cast("string"))
              .select(F.col("page_id").cast("string"), F.coalesce("url", F.lit("")).alias("url"),
                      F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
                      "digest", "length", "refers_to"))

    def members(batches):
        for batch in batches:
            for row in range(batch.num_rows):  # One at a time: pages can be long.
                values = [column[row].as_py() for column in batch.columns]
                values[0] = values[0] or ""
                yield pa.RecordBatch.from_arrays([pa.array([gzip.compress(record(*values, stamp), 6, mtime=0)], pa.binary())],
                                                 ["member"])

    (marked.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR.decode("latin-1"))
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


class Record(NamedTuple):
    """A record that passed all checks, or a gap: bytes that belong to none."""

    record_type: str
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


def _matches(digest: str | None, content: bytes) -> bool:
    """Whether ``content`` has this digest, written ``algorithm:value`` in hex or base 32."""
    name, _, value = (digest or "").partition(":")
    if name.lower() not in ("sha1", "sha256", "md5"):
        return True
    actual = hashlib.new(name.lower(), content).digest()
    return value.lower() == actual.hex() or value.upper().rstrip("=") == base64.b32encode(actual).decode().rstrip("=")


def _plain_record(data: bytes, at: int) -> tuple[int, Record] | None:
    """End and content of the record that starts at ``at``, or None if a check fails."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0 or not data.startswith(b"WARC/1.", at):
        return None
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or "warc-type" not in fields:
        return None
    start, stop = end + 4, end + 4 + int(length)
    if data[stop:stop + 4] != b"\r\n\r\n":
        return None
    payload = block = data[start:stop]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        if found := re.search(rb"(?im)^content-length:[ \t]*([0-9]{1,18})[ \t]*\r?$", head):
            size = int(found[1])
    revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest")
    if not _matches(fields.get("warc-block-digest"), block) or not (revisit or _matches(digest, payload)):
        return None
    bare = (digest or "").partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
    return stop + 4, Record(fields["warc-type"], fields.get("warc-record-id"), fields.get("warc-refers-to"),
                            fields.get("warc-target-uri"), size if revisit else len(payload), bare or None, payload)


def _member(data: bytes, at: int) -> tuple[int, bytes] | None:
    """End and content of the gzip member that starts at ``at``, or None if it is damaged."""
    unpack, content, view, next_ = zlib.decompressobj(31), [], memoryview(data), at
    try:
        while not unpack.eof and next_ < len(data):
            content.append(unpack.decompress(view[next_:next_ + CHUNK]))
            next_ += CHUNK
    except zlib.error:
        return None
    return (min(next_, len(data)) - len(unpack.unused_data), b"".join(content)) if unpack.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, Record]]:
    """Offset, length and content of every sound record of an archive, and of the gaps between them.

    What is damaged inside a sound gzip member is a gap with the member's offset and length.
    """
    at, lost = 0, None
    while at < len(data):
        if data.startswith(b"\x1f\x8b", at):
            found = _member(data, at)
            inside = found and [(at, found[0] - at, r) for _, _, r in salvage(found[1])]
        else:
            found = _plain_record(data, at)
            inside = found and [(at, found[0] - at, found[1])]
        if found:
            if lost is not None:
                yield lost, at - lost, Record("gap")
                lost = None
            yield from inside
            at = found[0]
        else:
            lost = at if lost is None else lost
            ahead = START.search(data, at + 1)
            at = ahead.start() if ahead else len(data)
    if lost is not None:
        yield lost, len(data) - lost, Record("gap")


READ = ("archive string, offset bigint, length bigint, record_type string, record_id string, refers_to string, "
        "target_uri string, payload_bytes bigint, payload_digest string, payload binary")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in ``path``, gzipped or plain.

    Gaps have record_type ``gap``, their archive, offset and length, and NULL elsewhere.
    payload_bytes and payload_digest (SHA-256, lower-case hex) describe the full payload,
    for revisits as their record states them.  ``payloads=False`` leaves the payload NULL.
    A task holds one archive and one record at a time.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(spark.createDataFrame([], READ).schema)

    def rows(batches):
        for batch in batches:
            for archive, content in zip(*batch.columns):
                held, size = [], 0
                for offset, length, found in salvage(content.as_py()):
                    held.append((archive.as_py(), offset, length, *(found if payloads else found._replace(payload=None))))
                    size += 1_000 + len(held[-1][-1] or b"")
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return files.mapInArrow(rows, READ)
