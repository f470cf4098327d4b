"""Web archives (WARC 1.1): a writer that stores equal pages once, and a reader that survives damage.

Each page becomes a record in a gzip member of its own. Of pages with equal content one is
stored as a response, the others as revisits that name it. The reader checks every record:
the member's checksum, the version line, the header, the stated length and the payload's
digest. After a failed check it looks for the next place where a whole record starts, goes
on from there and reports the bytes between as a gap.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from topicmill.session import fresh_path, staged

from .corpus import read_table

PAGES_PER_FILE = 5_000
BATCH_BYTES = 1 << 24
STEP_BYTES = 1 << 15
END = b"\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
STARTS = re.compile(MEMBER + b"|" + VERSION.pattern)
UNSAFE = re.compile(rb"[\x00-\x20\x7f]")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("url", pa.string()), ("date", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])
RECORD_TYPE = (
    "archive string, offset bigint, length bigint, problem string, record_type string, record_id string, refers_to string, "
    "url string, date string, payload_digest string, payload_bytes bigint, payload binary"
)


class DamagedError(Exception):
    """A record that fails a check."""


def page_record(number: int | None, url: bytes | None, html: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A page as a WARC record: a revisit where ``first``, the page that holds the content, is another one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    revisit = first is not None and first != number
    block = http if revisit else http + html
    fields = [
        ("Type", "revisit" if revisit else "response"),
        ("Record-ID", f"<urn:page:{'' if number is None else number}>"),
        ("Date", date),
        ("Payload-Digest", f"sha1:{digest}"),
    ]
    if revisit:
        fields += [("Refers-To", f"<urn:page:{first}>"), ("Profile", REVISIT)]
    head = "".join(f"WARC-{name}: {value}\r\n" for name, value in fields).encode()
    if url is not None:  # white space and control characters would break the header
        head += b"WARC-Target-URI: %s\r\n" % UNSAFE.sub(lambda m: b"%%%02X" % m[0][0], url)
    return b"WARC/1.1\r\n%sContent-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n%s%s" % (head, len(block), block, END)


def write_archives(pages: DataFrame, path: str, compress: bool = True, date: datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files under ``path``, at most 5,000 pages a file.

    Null html counts as empty. Of pages with equal html, that with the smallest page_id is
    the response (each such row, where it is repeated); pages without a page_id are responses
    only if no equal page has one. Only the digests are shuffled, not the pages, unless
    repeated content is too plentiful to broadcast its digests.
    The files come from Spark's text sink, so their names end in ``.txt``.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(content).alias("digest"))
    repeated = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = pages.select("page_id", F.col("url").cast("binary").alias("url"), content.alias("html"), F.sha1(content).alias("digest"))
    rows = rows.join(staged(repeated, "repeated-pages"), "digest", "left")

    @arrow_udf("binary")
    def record(number: pa.Array, url: pa.Array, html: pa.Array, digest: pa.Array, first: pa.Array) -> pa.Array:
        made = []
        for n, u, h, d, f in zip(*(x.to_pylist() for x in (number, url, html, digest, first)), strict=True):
            whole = page_record(n, u, h, b32encode(bytes.fromhex(d)).decode(), f, stamp)
            if compress:
                whole = zlib.compress(whole, 6, 31)
            # the sink ends each row by a separator, which is the record's own end here: CRLF CRLF, or the
            # zero byte that ends a member of less than 16 MB (after a larger one it is mere padding)
            end = b"\0" if compress else END
            made.append(whole.removesuffix(end))
        return pa.array(made, pa.binary())

    lines = rows.select(record("page_id", "url", "html", "digest", "first").cast("string").alias("value"))
    lines.write.option("lineSep", "\0" if compress else END.decode()).option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n") if line)
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def record_at(data: bytes, at: int) -> tuple[dict, int]:
    """The uncompressed record that starts at ``at``, and where it ends. Raises DamagedError if a check fails."""
    version = VERSION.match(data, at)
    if not version:
        raise DamagedError("no version line")
    head_end = data.find(END, at)
    fields = _fields(data[version.end(): head_end]) if head_end >= 0 else {}
    if not fields.get("content-length", "").isdecimal() or "warc-type" not in fields:
        raise DamagedError("broken header")
    start = head_end + len(END)
    end = start + int(fields["content-length"])
    if data[end: end + len(END)] != END:
        raise DamagedError("wrong length")
    block, size = data[start:end], None
    if "application/http" in fields.get("content-type", ""):
        http, _, block = block.partition(END)
        stated = _fields(http.partition(b"\r\n")[2]).get("content-length", "")
        size = int(stated) if stated.isdecimal() else None
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit":
        size = len(block)
        own = b32encode(sha1(block).digest()).decode()
        if fields.get("warc-payload-digest", "").startswith("sha1:") and digest != own:
            raise DamagedError("wrong digest")
        digest = own
    return {
        "record_type": kind, "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
        "payload_digest": digest or None, "payload_bytes": size, "payload": None if kind == "revisit" else block,
    }, end + len(END)


def _whole_member(data: bytes, at: int) -> tuple[list[dict], int]:
    """The records in the gzip member at ``at``, and where the member ends."""
    member, parts, end = zlib.decompressobj(31), [], at
    while not member.eof:
        if end >= len(data):
            raise DamagedError("member without end")
        try:  # in steps, as what follows the member is copied each time
            parts.append(member.decompress(data[end: end + STEP_BYTES]))
        except zlib.error as error:
            raise DamagedError("broken member") from error
        end += STEP_BYTES
    end = min(end, len(data)) - len(member.unused_data)
    text, found, place = b"".join(parts), [], 0
    while place < len(text):
        record, place = record_at(text, place)
        found.append(record)
    return found, end


def salvaged(data: bytes) -> Iterator[dict]:
    """Records of an archive with ``offset`` and ``length``, and its gaps, which also have a ``problem``.

    Members and uncompressed records may follow each other. Zero bytes between them are padding.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                found, end = _whole_member(data, at)
            else:
                record, end = record_at(data, at)
                found = [record]
        except DamagedError as error:
            if gap is None:
                if not data[at: at + 1].strip(b"\0"):
                    at += 1
                    continue
                gap, problem = at, str(error)
            following = STARTS.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in found:
            yield {"offset": at, "length": end - at, **record}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files under ``path``, and one per gap: the rows with a ``problem``.

    ``offset`` and ``length`` give the bytes of ``archive`` that a row stands for. Revisits have the digest and
    size of the content they name, but no payload. ``payloads=False`` leaves all payloads out.
    A file is read by one task, so it must fit into a worker's memory, and Spark takes up to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for row in salvaged(content.as_py()):
                    if not payloads:
                        row["payload"] = None
                    rows.append({"archive": archive.as_py(), **row})
                    size += 500 + len(row.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return files.mapInArrow(read, RECORD_TYPE)


def gaps(records: DataFrame) -> DataFrame:
    """The damaged stretches among the rows of ``read_archives``: archive, offset, length, problem."""
    return records.where("problem is not null").select("archive", "offset", "length", "problem")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of ``folder`` written to web archives and read back: size, digest and type of its record."""
    path = fresh_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, path, payloads=False).where("problem is null")

    def page(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
