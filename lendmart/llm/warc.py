"""Web archives (WARC): writing captures as request, response and metadata records, and
assembling the captures from the records again.

A capture is one exchange with a server. Its request and metadata records name the
response in WARC-Concurrent-To. A payload that another capture already holds isn't stored
again: a revisit record refers to that response.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CAPTURES_A_FILE = 5000
RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes long, fields map<string,string>, payload string")


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base32, as archives write it."""
    digits = F.sha1(payload.cast("binary"))
    groups = [F.conv(F.substring(digits, 5 * k + 1, 5), 16, 10).cast("int") for k in range(8)]
    return F.concat(*(F.substring(F.lit(BASE32), F.shiftright(g, 5 * k).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                      for g in groups for k in (3, 2, 1, 0)))


def _record(kind: str, record_id: Column, block: Column, content_type: str, **fields: Column) -> Column:
    """A record's text up to the end of its block; fields that are null are left out."""
    named = {"WARC-Type": F.lit(kind), "WARC-Record-ID": record_id, "Content-Type": F.lit(content_type),
             **{"WARC-" + name.replace("_", "-"): value for name, value in fields.items()},
             "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    return F.concat(F.concat_ws(CRLF, F.lit(VERSION), *lines), F.lit(2 * CRLF), block)


def write_archives(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a capture of every page to gzipped WARC files in ``path``, a new folder.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the
    smallest id is stored as a response and the others refer to it. Null payloads are
    empty and null addresses are left out. Pages that share the smallest id are all
    responses."""
    payload = F.coalesce(F.col(html_col), F.lit(""))
    captures = pages.select(
        F.col(id_col).cast("string").alias("page"), F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(url_col, r"\s", "%20").alias("uri"), payload.alias("payload"), payload_digest(payload).alias("digest"))
    first = captures.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A response's id follows from its page and payload, so that revisits can name it.
    urn = lambda *parts: F.concat(F.lit("<urn:sha1:"), F.sha1(F.concat_ws(" ", *parts)), F.lit(">"))
    captures = captures.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("id") != F.col("first"), F.lit(False)))
    captures = captures.withColumn("capture", F.when(F.col("revisit") | F.col("page").isNull(), F.concat(
        F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))).otherwise(urn("page", "digest")))
    shared = {"Date": F.lit(captured_at), "Target_URI": F.col("uri")}
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    http = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{2 * CRLF}")
    host_path = F.coalesce(F.regexp_extract("uri", r"^\w+://[^/?#]*([^#]*)", 1), F.lit(""))
    records = F.array(
        F.when(F.col("revisit"), _record("revisit", F.col("capture"), http, "application/http; msgtype=response", **shared,
                                         Payload_Digest=digest, Profile=F.lit(REVISIT_PROFILE),
                                         Refers_To=urn(F.col("first").cast("string"), "digest")))
        .otherwise(_record("response", F.col("capture"), F.concat(http, "payload"), "application/http; msgtype=response",
                           **shared, Payload_Digest=digest)),
        _record("request", urn(F.lit("request"), "capture"), F.concat(F.lit("GET "), F.when(host_path == "", "/").otherwise(host_path),
                F.lit(f" HTTP/1.1{2 * CRLF}")), "application/http; msgtype=request", **shared, Concurrent_To=F.col("capture")),
        _record("metadata", urn(F.lit("metadata"), "capture"), F.coalesce(F.concat(F.lit("page-id: "), "page", F.lit(CRLF)), F.lit("")),
                "application/warc-fields", **shared, Concurrent_To=F.col("capture")))
    # Every record ends with two line breaks, which the text writer puts after each row.
    (captures.select(F.explode(records).alias("value")).write.option("lineSep", 2 * CRLF).option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * CAPTURES_A_FILE).text(path))


def _fields(lines: list[bytes]) -> dict[str, str]:
    split = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in split if colon}


def parse_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and the block of each record of an uncompressed archive."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = _fields([*iter(lambda: file.readline().rstrip(b"\r\n"), b"")])
        block = file.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"the archive ends within record {fields.get('warc-record-id')}")
        yield fields, block


def _decoded(with_payload):
    import base64
    import hashlib

    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.map_(pa.string(), pa.string()), pa.string()]

    def row(fields, block):
        get = lambda name: fields.get("warc-" + name)
        size = digest = payload = None
        about = []
        if get("type") == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            payload = payload.decode(errors="replace") if with_payload else None
        elif get("type") == "metadata":
            about = list(_fields(block.split(b"\r\n")).items())
        elif get("type") == "revisit":
            digest = (get("payload-digest") or "").removeprefix("sha1:") or None
        return get("record-id"), get("type"), get("concurrent-to"), get("refers-to"), get("target-uri"), digest, size, about, payload

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_buffer())
                packed = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                rows, held = [], 0
                for fields, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=raw)) if packed else raw):
                    rows.append(row(fields, block))
                    held += len(block)
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``, gzipped or not, RECORD_SCHEMA.
    Sizes and digests of responses are computed from the payloads as read; payloads that
    aren't UTF-8 get replacement characters. A broken archive is an error."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_decoded(with_payload), RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record: capture_id, target_uri, payload_digest,
    payload_bytes, and the structs ``response``, ``request`` and ``metadata``; the last two are
    null when no record of the kind is concurrent to it, and of several the one with the
    smallest record id counts."""
    own = F.struct("record_id", "type", "refers_to", "payload")
    main = records.where("type IN ('response', 'revisit')").select(
        F.col("record_id").alias("capture_id"), "target_uri", "payload_digest", "payload_bytes", own.alias("response"))
    about = lambda kind, value: F.when(F.col("type") == kind, value)
    others = records.where("type IN ('request', 'metadata')").groupBy(F.col("concurrent_to").alias("capture_id")).agg(
        *(F.min_by(about(kind, F.struct("record_id", "fields")), about(kind, F.col("record_id"))).alias(kind) for kind in ("request", "metadata")))
    return main.join(others, "capture_id", "left")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """``captures`` with ``original``: of a revisit, the capture_id, metadata and payload_bytes of
    the response that it refers to."""
    # Only revisits are joined: responses refer to nothing, and would all meet at a null key.
    revisits, others = (captures.where(F.col("response.type").eqNullSafe("revisit") == found) for found in (True, False))
    original = captures.where("response.type = 'response'").groupBy(F.col("capture_id").alias("_id")).agg(
        F.first(F.struct("capture_id", "metadata", "payload_bytes")).alias("original"))
    found = revisits.join(original, F.col("response.refers_to") == F.col("_id"), "left").drop("_id")
    return others.withColumn("original", F.lit(None).cast(found.schema["original"].dataType)).unionByName(found)
