"""WARC archives of web pages: writing, reading, and assembly of captures.

A capture is a transaction of three records: the request, the response (or a
revisit, when an equal payload is already archived) and metadata. Request and
metadata name the response in ``WARC-Concurrent-To``; that is how the records
of a capture find each other again, in whatever archive and order they lie.

Records are text, so Spark's own text writer produces the archives on any
file system: the two line breaks that end a record are the line separator.
Archives are read the same way, as the pieces between double line breaks, which
are put together again in their order. So no archive is held whole, however
large it is.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.llm.scratch import Scratch

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
#: An archive is read by one task, so large ones would leave others idle.
RECORDS_PER_FILE = 6000
BATCH_ROWS, BATCH_BYTES = 5000, 16_000_000
RECORD = ("kind string, record_id string, concurrent_to string, refers_to string, url string, payload_digest string, "
          "payload_bytes long, payload binary, fields map<string,string>")


def _headers(**values: Column | str) -> Column:
    """Header lines, without those whose value is null."""
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), value if isinstance(value, Column) else F.lit(value), F.lit(END))
             for name, value in values.items()]
    return F.concat_ws("", *lines)


def _record(kind: Column | str, block: Column, **headers: Column | str) -> Column:
    head = _headers(WARC_Type=kind, **headers, Content_Length=F.octet_length(block).cast("string"))
    return F.concat(F.lit(f"WARC/1.1{END}"), head, F.lit(END), block)


def _record_id(*parts: Column | str) -> Column:
    """Record id that is always the same for the same parts."""
    digest = F.md5(F.to_json(F.array(*[F.lit(p).cast("string") for p in parts])))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write gzip-compressed WARC archives with the three records of every page.

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, that of the
    largest id is stored as a response, and the others are revisits of it. A
    null payload is empty, a null address has no header. Rows that repeat an
    id and payload are archived each, under the same record ids.
    """
    html = F.coalesce(F.col(f"`{html_col}`"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.regexp_replace(F.col(f"`{url_col}`"), r"[\r\n]", "").alias("url"),
                        html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    shared = Scratch(pages.sparkSession, "payloads").write(
        rows.filter(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest", "size")
        .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("first")).filter("n > 1 and first is not null").drop("n"), "shared")
    rows = rows.join(shared.hint("merge"), ["digest", "size"], "left").withColumn(
        "again", F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))
    own = _record_id("capture", F.col("id"), F.col("digest"))
    common = {"WARC_Target_URI": F.col("url"), "WARC_Date": date}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}"), _headers(Content_Type="text/html; charset=utf-8",
                                                           Content_Length=F.col("size").cast("string")), F.lit(END))
    request = _record("request", F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")),
                      WARC_Record_ID=_record_id("request", F.col("id"), F.col("digest")), WARC_Concurrent_To=own,
                      Content_Type="application/http; msgtype=request", **common)
    refers = F.when(F.col("again"), _record_id("capture", F.col("first"), F.col("digest")))
    response = _record(F.when(F.col("again"), "revisit").otherwise("response"),
                       F.when(F.col("again"), http).otherwise(F.concat(http, F.col("html"))), WARC_Record_ID=own,
                       WARC_Refers_To=refers, WARC_Profile=F.when(F.col("again"), REVISIT_PROFILE),
                       WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
                       Content_Type="application/http; msgtype=response", **common)
    metadata = _record("metadata", _headers(page_id=F.col("id").cast("string")),
                       WARC_Record_ID=_record_id("metadata", F.col("id"), F.col("digest")), WARC_Concurrent_To=own,
                       Content_Type="application/warc-fields", **common)
    rows.select(F.explode(F.array(request, response, metadata))).write.option("lineSep", END * 2).option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header lines up to an empty line or the end, with lower-case names."""
    found = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").rstrip(END).partition(":")
        if not name and not colon:
            break
        found[name.strip().lower()] = value.strip()
    return found


class Rejoined(io.RawIOBase):
    """The byte stream that was split at double line breaks into ``pieces``."""

    def __init__(self, pieces: Iterable[bytes]):
        self._parts = (part for piece in pieces for part in (piece, END.encode() * 2))
        self._left = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        while not self._left:
            part = next(self._parts, None)
            if part is None:
                return 0
            self._left = memoryview(part)
        size = min(len(into), len(self._left))
        into[:size], self._left = self._left[:size], self._left[size:]
        return size


def parse_archive(archive: io.BufferedIOBase, with_payload: bool = True) -> Iterator[dict]:
    """Records of one uncompressed archive, found by their declared lengths."""
    while version := archive.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:60]!r}")
        head = _fields(iter(archive.readline, b""))
        block = archive.read(int(head["content-length"]))
        record = {"kind": head["warc-type"], "record_id": head.get("warc-record-id"), "url": head.get("warc-target-uri"),
                  "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to")}
        body = io.BytesIO(block)
        if record["kind"] in ("response", "revisit"):
            body.readline()
            record["fields"] = _fields(iter(body.readline, b""))
            payload = body.read()
            if record["kind"] == "response":
                record |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
            else:
                record |= {"payload_bytes": int(record["fields"]["content-length"]),
                           "payload_digest": head["warc-payload-digest"].removeprefix("sha1:")}
            record["payload"] = payload if with_payload and record["kind"] == "response" else None
        elif record["kind"] == "metadata":
            record["fields"] = _fields(iter(body.readline, b""))
        yield record


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the gzip-compressed archives under ``path``.

    ``payload_digest`` (hex SHA-1) and ``payload_bytes`` are measured on the
    payload of a response; a revisit states those of the payload it refers to.
    A single record must fit into memory, an archive need not.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.binary() if name == "payload"
                             else pa.map_(pa.string(), pa.string()) if name == "fields" else pa.string()) for name in names])
        rows, size = [], 0
        archives = io.BufferedReader(Rejoined(piece.as_py() for batch in batches for piece in batch["piece"]))
        for record in parse_archive(archives, with_payload):
            rows.append({name: record.get(name) for name in names} | {"fields": list((record.get("fields") or {}).items())})
            size += len(record.get("payload") or b"")
            if len(rows) == BATCH_ROWS or size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Compressed archives are not split, so a task has the pieces of whole archives, one archive after the other.
    pieces = spark.read.option("lineSep", END * 2).text(path)
    return pieces.select(F.col("value").cast("binary").alias("piece")).mapInArrow(parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request`` and ``metadata`` (its fields).

    ``records`` is read three times, so it should be a written table. A
    capture without request or metadata has null there; requests and metadata
    without a response are no captures. Repeated responses give a row each.
    """
    parts = {kind: records.filter(F.col("kind") == kind) for kind in ("request", "metadata")}
    requests = parts["request"].groupBy("concurrent_to").agg(F.first(F.struct("record_id", "url")).alias("request"))
    metadata = parts["metadata"].groupBy("concurrent_to").agg(F.first("fields").alias("metadata"))
    response = records.filter("kind in ('response', 'revisit')").select(
        "record_id", F.struct("kind", "record_id", "refers_to", "url", "payload_digest", "payload_bytes", "payload",
                              F.col("fields").alias("headers")).alias("response"))
    return (response.join(requests, F.col("record_id") == requests["concurrent_to"], "left").drop("concurrent_to")
            .join(metadata, F.col("record_id") == metadata["concurrent_to"], "left").select("response", "request", "metadata"))
