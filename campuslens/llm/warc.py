"""Web archives: writing pages as WARC records, and a reader that splits large files."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP_MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 18
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
                 "payload_digest string, payload_bytes long, payload binary")


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    number = (name or "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as one gzip member.  A revisit has the HTTP header but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "%20".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _page(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n",
                         compresslevel=4, mtime=0)


def write_warc(pages: DataFrame, path: str, dedupe_bytes: int = 1000,
               date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record for each page to compressed archives in the new folder ``path``.

    Of pages with equal payloads of at least ``dedupe_bytes`` bytes, that with the largest
    page_id is a response and the others are revisits that refer to it; rows that repeat
    its page_id are responses too.  A null html is an empty payload; a null page_id never
    is what others refer to unless all its copies have none; other columns are ignored.

    Archives are written by Spark's own text sink, so that they reach any storage and
    attempts of lost tasks leave nothing behind.  That sink ends every value with a
    separator.  A gzip member ends with the highest byte of its length, which is zero
    below 16 MiB, so the separator is a zero byte that takes its place; longer records are
    followed by an empty member, which ends with a zero as well.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"),
                           F.col("url").cast("string").alias("url"), payload.alias("payload"),
                           F.sha1(payload).alias("digest"))
    repeated = (records.where(F.octet_length("payload") >= dedupe_bytes)
                .groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1 and first is not null").drop("n"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = gzip.compress(b"", mtime=0)
        for batch in batches:
            values = []
            for r in batch.to_pylist():
                revisit = r["first"] is not None and r["first"] != r["page_id"]
                record = warc_record(r["page_id"], r["url"], r["payload"], r["digest"],
                                     r["first"] if revisit else None, revisit, date)
                if record[-1]:
                    record += empty
                values.append(record[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], names=["value"])

    (records.join(repeated, "digest", "left").mapInArrow(members, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path))


class _Source:
    """A file read forwards from one place, with the bytes that are still needed kept."""

    def __init__(self, uri: str):
        system, path = pyarrow.fs.FileSystem.from_uri(uri)
        self.file, self.data, self.at = system.open_input_file(path), b"", 0

    def seek(self, at: int) -> None:
        """Forgets what lies before ``at``."""
        if self.at <= at <= self.at + len(self.data):
            self.data = self.data[at - self.at:]
        else:
            self.data = b""
            self.file.seek(at)
        self.at = at

    def more(self) -> bool:
        self.file.seek(self.at + len(self.data))
        block = self.file.read(READ_BYTES)
        self.data += block
        return bool(block)


def _member(source: _Source) -> tuple[bytes, int] | None:
    """The content of the gzip member at the source's place and where it ends, if it is one."""
    unzip, content, done = zlib.decompressobj(31), [], 0
    try:
        while not unzip.eof:
            if done == len(source.data) and not source.more():
                return None
            block = source.data[done:]
            content.append(unzip.decompress(block))
            done += len(block) - len(unzip.unused_data)
            if len(content) == 1 and len(content[0]) >= 5 and not content[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(content), source.at + done


def read_range(uri: str, start: int, end: int) -> Iterator[bytes]:
    """The records that begin in bytes ``start`` to ``end`` of an archive.

    The range is searched for the first bytes of a gzip member.  Such bytes also occur
    inside compressed data, so a candidate counts only if it decompresses, begins like a
    WARC record, and another member or the end of the file follows it.  From then on the
    end of one record is the start of the next.
    """
    source, at, sure = _Source(uri), start, start == 0
    while at < end:
        source.seek(at)
        while len(source.data) < 3 and source.more():
            pass
        if not source.data:
            return
        if not source.data.startswith(GZIP_MAGIC):
            sure = False
            found = source.data.find(GZIP_MAGIC, 1)
            at += found if found > 0 else max(len(source.data) - 2, 1)
            continue
        member = _member(source)
        if member and not sure:
            beyond = member[1] - source.at
            while len(source.data) < beyond + 3 and source.more():
                pass
            follows = source.data[beyond:beyond + 3]
            member = member if follows in (b"", GZIP_MAGIC) else None
        if member:
            content, at = member
            sure = True
            if content:
                yield content
        else:
            # An empty member holds no record; anything else is data that looks like one.
            at += 1
            sure = False


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def parse_record(record: bytes) -> dict:
    """The parts of a response or revisit record that ``read_warc`` returns."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": _page_id(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _page_id(fields.get("warc-refers-to")) if revisit else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
        "payload_bytes": int(_fields(http).get("content-length", len(payload))) if revisit
        else len(payload),
        "payload": None if revisit else payload,
    }


def read_warc(spark: SparkSession, path: str, range_bytes: int = 64 << 20) -> DataFrame:
    """Reads all archives below ``path``, in ranges of ``range_bytes`` however long a file is.

    Executors open the archives with Arrow's file systems (local and shared folders, HDFS,
    S3, GCS).  Returns page_id, url, record_type (response or revisit), refers_to,
    payload_digest, payload_bytes and payload (null for a revisit).
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length").where("length > 0"))
    ranges = files.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        for batch in batches:
            for r in batch.to_pylist():
                some, size = [], 0
                for record in read_range(r["path"], r["start"],
                                         min(r["start"] + range_bytes, r["length"])):
                    some.append(parse_record(record))
                    size += len(record)
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(some, schema)
                        some, size = [], 0
                yield pa.RecordBatch.from_pylist(some, schema)

    tasks = max(spark.sparkContext.defaultParallelism, 1)
    return ranges.repartition(4 * tasks, "path", "start").mapInArrow(read, RECORD_SCHEMA)
