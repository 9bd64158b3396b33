"""WARC archives of fetched pages, written and read as Spark jobs.

Responses carry their body in chunked transfer framing; a record longer than
a segment continues in records of its own.  A payload seen before is stored
once and revisited.  Reading puts segments together again, checks their total
length and takes the framing off.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13

#: Records per archive file, which bounds what a reader holds in memory.
FILE_RECORDS = 1000

_READ = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
         "payload_digest string, intact boolean")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes) -> bytes:
    """``body`` in chunked transfer framing."""
    parts = [body[i:i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The content of a chunked body.  Raises ValueError if it is cut short."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = end + 2
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("chunk does not end where its length says")
        out.append(body[at:at + size])
        at += size + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s" % (head.encode(), len(block), block)


def page_records(page_id: int | None, url: str | None, html: str | None, origin: int | None, revisit: bool,
                 date: str, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end them."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    name = f"<urn:uuid:{uuid.uuid4()}>"
    url = None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name, "WARC-Date": date,
              "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Page-ID": page_id,
              "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["Refers-To-Page-ID"] = origin
        yield _record(fields, b"%sContent-Length: %d\r\n\r\n" % (head, len(payload)))
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    for number, at in enumerate(range(0, len(block), segment_bytes), 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                      "WARC-Segment-Origin-ID": name}
        last = at + segment_bytes >= len(block)
        yield _record(fields | {"WARC-Segment-Number": number,
                                "WARC-Segment-Total-Length": len(block) if last else None},
                      block[at:at + segment_bytes])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write every page to gzipped archives under ``path``.

    Of pages with equal payloads of ``revisit_bytes`` or more, the one with
    the largest id is a response and the others revisit it.  A null html is
    an empty payload.  Pages without an id are responses only when no page
    with an id has their payload; each repeated row gets a record.
    """
    html = F.coalesce(F.col(f"`{html_col}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").alias("url"),
                        F.col(f"`{html_col}`").alias("html"), F.sha1(html).alias("sha"),
                        (F.octet_length(html) >= revisit_bytes).alias("shared"))
    origins = rows.filter("shared").groupBy("sha").agg(F.max("page_id").alias("origin"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(page_records(**row, date=date, segment_bytes=segment_bytes)), pa.binary())],
                    ["value"])
    revisit = F.coalesce(F.col("shared") & ~F.col("page_id").eqNullSafe(F.col("origin")), F.lit(False))
    rows.join(origins, "sha", "left").select("page_id", "url", "html", "origin", revisit.alias("revisit")) \
        .mapInArrow(records, "value binary").select(_raw_string(F.col("value")).alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip") \
        .option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _raw_string(value: Column) -> Column:
    """Bytes as a string column, unchanged: text files are written from the
    bytes, and a segment may begin or end within a character."""
    return value.cast("string")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "surrogatepass").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        yield fields, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def _response(fields: dict[str, str], block: bytes) -> dict[str, object]:
    """A read row from a record's fields and its whole block.  Broken framing
    or another digest than stated make it not intact."""
    head, _, body = block.partition(b"\r\n\r\n")
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    row = {"page_id": _number(fields.get("Page-ID")), "url": fields.get("WARC-Target-URI"),
           "record_type": fields["WARC-Type"], "refers_to": _number(fields.get("Refers-To-Page-ID"))}
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        return row | {"payload": None, "payload_bytes": size, "payload_digest": stated, "intact": True}
    try:
        payload = unchunked(body) if b"Transfer-Encoding: chunked" in head else body
    except ValueError:
        payload = b""
    digest = payload_digest(payload)
    return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest,
                  "intact": digest == stated}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page of the archives under ``path``: ``page_id``, ``url``,
    ``record_type``, ``refers_to`` (the page whose response a revisit stands
    for), ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest`` and ``intact``.

    Segments are grouped by the record they continue and put in order; only
    segmented records are shuffled.  A record whose segments do not add up to
    the stated length, or whose digest differs, comes back with ``intact``
    false.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    out = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("intact", pa.bool_())])
    part = pa.schema([("origin", pa.string()), ("number", pa.int64()), ("total", pa.int64()),
                      ("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
        for batch in batches:
            for content in batch.column(0):
                yield from parse_records(gzip.decompress(content.as_py()))

    def batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in rows:
            held.append(row)
            if len(held) == FILE_RECORDS:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    def whole(batches):
        yield from batched((_response(f, b) for f, b in records(batches) if "WARC-Segment-Number" not in f), out)

    def segments(batches):
        yield from batched(({"origin": f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]),
                             "number": int(f["WARC-Segment-Number"]),
                             "total": _number(f.get("WARC-Segment-Total-Length")),
                             "fields": list(f.items()) if f["WARC-Type"] != "continuation" else None, "block": b}
                            for f, b in records(batches) if "WARC-Segment-Number" in f), part)

    def joined(batches):
        def rows():
            for batch in batches:
                for r in batch.to_pylist():
                    if not r["fields"]:
                        continue  # continuations of a record that is not in these archives
                    block = b"".join(s["block"] for s in r["segments"])
                    numbers = [s["number"] for s in r["segments"]]
                    row = _response(dict(r["fields"]), block)
                    complete = len(block) == r["total"] and numbers == list(range(1, len(numbers) + 1))
                    yield row | {"intact": row["intact"] and complete}
        yield from batched(rows(), out)
    grouped = files.mapInArrow(segments, "origin string, number long, total long, fields map<string,string>, "
                                         "block binary") \
        .groupBy("origin").agg(F.max("total").alias("total"), F.any_value("fields", True).alias("fields"),
                               F.array_sort(F.collect_list(F.struct("number", "block"))).alias("segments"))
    return files.mapInArrow(whole, _READ).unionByName(grouped.mapInArrow(joined, _READ))
