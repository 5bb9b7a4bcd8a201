"""Converts legacy ARC archives to WARC, and reads WARC archives.

An ARC archive opens with a version block that names the fields of the record
headers: five in version 1, ten in version 2. Records are cut by their declared
lengths and get the WARC fields they lack: identifier, ISO date, type, digest.
Among responses with equal payloads the one with the lowest key keeps its
payload; the others become revisit records that refer to it.

Archives are DataFrames of (path, content), as Spark's binaryFile reader gives
them. Null or empty archives have no records. A record that is longer than its
archive, or a header that does not fit the version, is an error that names the
place. Responses with equal key and payload are all written as responses if
they are the lowest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
END = "\r\n\r\n"
RECORDS_PER_FILE = 2_000  # a file is read as one row

CONVERTED = pa.schema([
    ("key", pa.string()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("type", pa.string()),
    ("content_type", pa.string()), ("head", pa.binary()), ("payload", pa.binary()), ("digest", pa.string()),
])
READ = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("date", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(path: str, content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, body) of every record, the version block first."""
    names, at = FIELDS["1"], 0
    while at < len(content):
        if content[at : at + 1] == b"\n":  # between records
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace")
        first = line.startswith("filedesc://") and at == 0
        values = line.rsplit(" ", len(FIELDS["1"] if first else names) - 1)  # a url may hold spaces
        header = dict(zip(FIELDS["1"] if first else names, values))
        size = int(header["length"]) if header.get("length", "").isdigit() else -1
        if size < 0 or end < 0 or end + 1 + size > len(content):
            raise ValueError(f"{path}: no whole record at byte {at}: {line[:80]!r}")
        body = content[end + 1 : end + 1 + size]
        if first:
            version = body[:1].decode("ascii", "replace")
            if version not in FIELDS:
                raise ValueError(f"{path}: unknown ARC version {version!r}")
            names = FIELDS[version]
        yield at, header, body
        at = end + 1 + size


def _http_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def convert(archives: DataFrame, key_header: str | None = None) -> DataFrame:
    """One row per ARC record with the parts of its WARC record.

    The key is the HTTP field ``key_header`` where a response has it, else the
    record's place (archive@offset); it makes the record's identifier.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(batch.column(k) for k in range(2))):
                found, size = [], 0
                for offset, header, body in arc_records(path.as_py(), content.as_py() or b""):
                    kind, head, payload = "resource", b"", body
                    if header["url"].startswith("filedesc://"):
                        kind = "warcinfo"
                    elif body.startswith(b"HTTP/"):
                        kind = "response"
                        head, gap, payload = body.partition(b"\r\n\r\n")
                        head += gap
                    d = header["date"].ljust(14, "0")
                    found.append({
                        "key": key_header and _http_fields(head).get(key_header.lower()) or f"{path.as_py()}@{offset}",
                        "url": header["url"], "ip": header["ip"], "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                        "type": kind, "content_type": "application/http; msgtype=response" if kind == "response" else header["type"],
                        "head": head, "payload": payload, "digest": digest(payload),
                    })
                    size += len(body)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(found, CONVERTED)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, CONVERTED)

    columns = "key string, url string, ip string, date string, type string, content_type string, head binary, payload binary, digest string"
    return archives.select("path", "content").mapInArrow(rows, columns)


def write_warc(records: DataFrame, folder: str, min_payload: int = 0) -> None:
    """Write converted records as gzip-compressed WARC files.

    Payloads of at least ``min_payload`` bytes are stored once. Keys that are
    numbers are compared as numbers.
    """
    stored = (F.col("type") == "response") & (F.length("payload") >= min_payload)
    order = lambda: F.struct(F.coalesce(F.col("key").try_cast("long"), F.lit(2**63 - 1)).alias("number"), F.col("key").alias("key"))
    firsts = records.where(stored).groupBy("digest").agg(F.min(order()).alias("first"))
    joined = records.join(firsts, "digest", "left")
    again = F.coalesce(stored & (F.col("first.key") != F.col("key")), F.lit(False))
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    identifier = lambda key: F.concat(F.lit("<urn:record:"), F.url_encode(key), F.lit(">"))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise(F.col("type"))),
        ("WARC-Record-ID", identifier(F.col("key"))),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        ("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(again, identifier(F.col("first.key")))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("Payload-Length", F.length("payload").cast("string")),  # of the full payload, also where it is stored elsewhere
        ("Content-Type", F.col("content_type")),
        ("Content-Length", F.length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    head = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END))
    record = F.concat(head.cast("binary"), block).cast("string")  # bytes stay as they are
    (joined.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def warc_records(path: str, content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of every record of an uncompressed archive."""
    at = 0
    while at < len(content):
        end = content.find(END.encode(), at)
        fields = _http_fields(content[at:end]) if end >= 0 and content.startswith(b"WARC/", at) else {}
        size = int(fields.get("content-length", -1))
        start = end + len(END)
        if size < 0 or start + size > len(content):
            raise ValueError(f"{path}: no whole record at byte {at}")
        yield fields, content[start : start + size]
        at = start + size + len(END)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per WARC record. Length and digest are those of the stored payload, or for revisits of the one referred to."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = lambda name: name and unquote_plus(name.removeprefix("<urn:record:").removesuffix(">"))
        for batch in batches:
            for path, content in zip(*(batch.column(k) for k in range(2))):
                data = content.as_py()
                found = []
                for fields, block in warc_records(path.as_py(), gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    response = fields["warc-type"] == "response"
                    payload = block.partition(b"\r\n\r\n")[2] if response else None if fields["warc-type"] == "revisit" else block
                    found.append({
                        "record_id": plain(fields["warc-record-id"]), "type": fields["warc-type"], "url": fields.get("warc-target-uri"),
                        "date": fields.get("warc-date"), "refers_to": plain(fields.get("warc-refers-to")), "payload": payload,
                        "payload_bytes": int(fields["payload-length"]) if payload is None else len(payload),
                        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if payload is None else digest(payload),
                    })
                yield pa.RecordBatch.from_pylist(found, READ)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(rows, "record_id string, type string, url string, date string, refers_to string, "
                                  "payload_bytes long, payload_digest string, payload binary")
