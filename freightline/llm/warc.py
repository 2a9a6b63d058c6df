"""Web archives: writing pages as WARC records and reading captures back.

Every page becomes one capture of three records: the request, the response and the metadata. The request
and the metadata name the response they belong to (``WARC-Concurrent-To``), and that is how a capture is
put together again, whatever files or order the records are in.

A payload of at least MIN_REVISIT bytes is stored once: the page with the smallest id holds it, and later
ones are ``revisit`` records that refer to it. Pages that repeat the smallest id of a payload all hold it.
Pages without an id come after those with one. A null payload is empty; line breaks in a URL are escaped.

Archives are ordinary gzip files, written and read by Spark, so they can lie in any store it reaches.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are always stored in full.
MIN_REVISIT = 100
#: Pages in one archive file at most; a reader holds one file at a time.
PAGES_PER_FILE = 4_000
#: Bytes of payload that a reader hands on at once.
BATCH_BYTES = 8 << 20

_END = "\r\n"
_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")
_FIELDS = {
    "record_id": b"warc-record-id",
    "type": b"warc-type",
    "concurrent_to": b"warc-concurrent-to",
    "target_uri": b"warc-target-uri",
    "refers_to_uri": b"warc-refers-to-target-uri",
    "date": b"warc-date",
    "stated_digest": b"warc-payload-digest",
}


def write_warc(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write a capture for every page to new archive files in the folder ``path``."""
    address = F.regexp_replace(F.coalesce(F.col(url).cast("string"), F.lit("")), r"[\r\n]", "%0A")
    body = F.coalesce(F.col(payload).cast("string").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id).cast("long").alias("id"), address.alias("url"), body.alias("body"))
    rows = rows.withColumns({"digest": F.sha2("body", 256), "size": F.length("body")})
    order = F.struct(F.col("id").isNull().alias("none"), "id", "url")
    first = rows.where(F.col("size") >= MIN_REVISIT).groupBy(F.col("digest").alias("d")).agg(F.min(order).alias("first"))
    rows = rows.join(first, F.col("digest") == F.col("d"), "left")
    later = F.coalesce(~F.col("first.id").eqNullSafe(F.col("id")), F.lit(False)) & F.col("first").isNotNull()
    ids = {name: F.expr("uuid()") for name in ("response", "request", "metadata")}
    records = rows.withColumns({"revisit": later, **ids}).select(_capture().cast("string").alias("value"))
    records.write.option("compression", "gzip").option("lineSep", _END * 2).option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archive files in ``path``, one row each.

    ``payload`` is the page itself without the HTTP header. ``payload_digest`` is the SHA-256 of the payload
    that was read, or the stated one for a revisit, which has none.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from _batches(parse_records(content.as_py()))

    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(parse, ", ".join(f"{c} string" for c in _FIELDS) + ", payload binary")
    stated = F.regexp_replace("stated_digest", "^sha256:", "")
    digest = F.when(F.col("type") == "response", F.sha2("payload", 256)).otherwise(stated)
    return records.withColumn("payload_digest", digest).drop("stated_digest")


def parse_records(archive: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Headers (names in lower case) and payload of each record in a plain or gzipped archive."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while (head := data.find(b"\r\n\r\n", at)) >= 0:
        headers = {k.lower(): v for k, v in _HEADER.findall(data, at, head + 2)}
        begin = head + 4
        at = begin + int(headers[b"content-length"]) + 4
        block = data[begin : at - 4]
        if headers.get(b"content-type", b"").startswith(b"application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield headers, block


def captures(records: DataFrame) -> DataFrame:
    """One row per capture, with its ``response`` (or revisit), ``request`` and ``metadata`` records as structs.

    Records meet on the id of the response they are concurrent to. A record that is missing is null.
    """
    body = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    kinds = {"response": ["response", "revisit"], "request": ["request"], "metadata": ["metadata"]}
    parts = [F.first(F.when(F.col("type").isin(k), body), ignorenulls=True).alias(name) for name, k in kinds.items()]
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(*parts)


def warc_field(metadata: Column, name: str) -> Column:
    """The value of a named line in a metadata record; null if it is missing or empty."""
    return F.nullif(F.regexp_extract(F.decode(metadata["payload"], "UTF-8"), rf"(?m)^{re.escape(name)}: ([^\r\n]*)", 1), F.lit(""))


def _batches(records: Iterator[tuple[dict[bytes, bytes], bytes]]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for headers, payload in records:
        rows.append([headers[k].decode() if k in headers else None for k in _FIELDS.values()] + [payload])
        size += len(payload)
        if size > BATCH_BYTES:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.string()] * len(_FIELDS) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], [*_FIELDS, "payload"])


def _capture() -> Column:
    """The three records of a page, one after the other."""
    now = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.to_timestamp_ntz(F.current_timestamp())), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": now}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest")}
    beside = {"WARC-Concurrent-To": _urn("response")}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("size").cast("string"), F.lit(_END * 2))
    full = _record("response", _urn("response"), common | digest, "application/http;msgtype=response", F.concat(http.cast("binary"), "body"))
    profile = {
        "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To-Target-URI": F.col("first.url"),
    }
    again = _record("revisit", _urn("response"), common | digest | profile, "application/http;msgtype=response", http.cast("binary"))
    asked = F.concat(F.lit("GET "), "url", F.lit(f" HTTP/1.1{_END * 2}")).cast("binary")
    notes = {"page-id": "id", "payload-length": "size", "refers-to-page": F.when(F.col("revisit"), F.col("first.id"))}
    lines = [F.concat(F.lit(f"{k}: "), F.coalesce(F.col(v).cast("string") if isinstance(v, str) else v.cast("string"), F.lit("")), F.lit(_END)) for k, v in notes.items()]
    return F.concat(
        _record("request", _urn("request"), common | beside, "application/http;msgtype=request", asked),
        F.lit(_END * 2).cast("binary"),
        F.when(F.col("revisit"), again).otherwise(full),
        F.lit(_END * 2).cast("binary"),
        _record("metadata", _urn("metadata"), common | beside, "application/warc-fields", F.concat(*lines).cast("binary")),
    )


def _urn(name: str) -> Column:
    return F.concat(F.lit("<urn:uuid:"), name, F.lit(">"))


def _record(kind: str, id: Column, headers: dict[str, Column], content_type: str, block: Column) -> Column:
    named = {"WARC-Type": F.lit(kind), "WARC-Record-ID": id, **headers, "Content-Type": F.lit(content_type), "Content-Length": F.length(block).cast("string")}
    lines = [part for k, v in named.items() for part in (F.lit(f"{k}: "), v, F.lit(_END))]
    return F.concat(F.concat(F.lit(f"WARC/1.1{_END}"), *lines, F.lit(_END)).cast("binary"), block)
