"""Write web pages as WARC archives, and read archives back as whole captures.

A page becomes a transaction of three records: the request, the response and a
metadata record. Request and metadata name the response in WARC-Concurrent-To,
and reading joins the three through it into one nested row per capture,
whichever files they lie in. A payload that another page already carries is
written as a revisit record without content.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import materialize

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
RECORD_FIELDS = (
    "record_id string, record_type string, concurrent_to string, target_uri string, payload_digest string, "
    "payload_bytes long, page_id long, payload binary"
)


def _record(kind: str | Column, record_id: Column, headers: list[tuple[str, Column | str]], content: Column) -> Column:
    """One WARC record as text; headers with a NULL value are left out."""
    fixed = [("WARC-Type", kind), ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), record_id, F.lit(">"))),
             ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    lines = [
        F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(CRLF)), F.lit(""))
        for name, value in [*fixed, *headers, ("Content-Length", F.octet_length(content).cast("string"))]
    ]
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), *lines, F.lit(CRLF), content, F.lit(CRLF + CRLF))


def write_archive(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
    least_shared: int = 1000, pages_per_file: int = 4000,
) -> None:
    """Write pages as gzip-compressed WARC files under ``path``, which Spark creates.

    Of pages with the same payload of at least ``least_shared`` bytes, those
    with the largest ``key`` become response records and the others revisits.
    A NULL payload is empty. Line breaks in a URL are percent-encoded; a NULL
    URL or key is left out of the records.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    base = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    base = base.withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload")})
    shared = (
        base.filter(F.col("bytes") >= least_shared).groupBy("digest")
        .agg(F.max("key").alias("kept"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    )
    # Written out first: the planner then knows its size and need not move the pages to join it.
    shared = materialize(shared.select("digest", "kept"), "shared-payloads")
    rows = base.join(shared, "digest", "left").withColumns({c: F.expr("uuid()") for c in ("request", "response", "metadata")})
    revisit = F.coalesce(F.col("kept").isNotNull() & (F.col("key").isNull() | (F.col("key") < F.col("kept"))), F.lit(False))
    uri = ("WARC-Target-URI", F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")))
    with_response = ("WARC-Concurrent-To", F.concat(F.lit("<urn:uuid:"), F.col("response"), F.lit(">")))
    asked = F.concat(F.lit("GET / HTTP/1.1"), F.lit(CRLF + CRLF))
    noted = F.coalesce(F.concat(F.lit("page-id: "), F.col("key").cast("string"), F.lit(CRLF)), F.lit(""))
    transaction = F.concat(
        _record("request", F.col("request"), [uri, with_response, ("Content-Type", "application/http; msgtype=request")], asked),
        _record(
            F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), F.col("response"),
            [uri, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
             ("Content-Type", "application/http; msgtype=response")],
            F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.col("payload"))),
        ),
        _record("metadata", F.col("metadata"), [uri, with_response, ("Content-Type", "application/warc-fields")], noted),
    )
    # The writer ends every row with a line separator, the last of the two that end a record.
    text = F.substring(transaction, F.lit(1), F.length(transaction) - 2)
    rows.select(text).write.option("compression", "gzip").option("lineSep", CRLF).option("maxRecordsPerFile", pages_per_file).text(path)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one archive: header fields by lower-case name, and content."""
    while True:
        line = file.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, file.read(int(headers.get("content-length", 0)))


def _read_files(with_payload: bool):
    def row(headers: dict[str, str], content: bytes) -> tuple:
        kind, payload, noted = headers.get("warc-type"), content, None
        if headers.get("content-type", "").startswith("application/http"):
            payload = content.partition(b"\r\n\r\n")[2]
        if kind == "metadata":
            fields = dict(x.split(": ", 1) for x in content.decode("utf-8", "replace").splitlines() if ": " in x)
            noted = int(fields["page-id"]) if "page-id" in fields else None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else hashlib.sha1(payload).hexdigest()
        return (headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-target-uri"), digest,
                len(payload), noted, payload if with_payload else None)

    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in RECORD_FIELDS.split(", ")]

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                raw = content.as_buffer()
                file = io.BytesIO(raw)
                if raw[:2] == b"\x1f\x8b":
                    file = io.BufferedReader(gzip.GzipFile(fileobj=file))
                rows = []
                for headers, body in parse_records(file):
                    rows.append(row(headers, body))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the WARC files under ``path``, compressed or not; one task reads a file at a time.

    A revisit's payload digest is the one it names; all other digests and
    sizes are those of the content read. Without ``with_payload`` the content
    is dropped once it is measured.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read_files(with_payload), RECORD_FIELDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: nested request, response (or revisit) and metadata.

    Records belong together when they name the same response in
    WARC-Concurrent-To. Parts that are missing are NULL.
    """
    def part(*kinds: str) -> Column:
        whole = F.struct("record_id", "record_type", "target_uri", "payload_digest", "payload_bytes", "page_id", "payload")
        return F.first(F.when(F.col("record_type").isin(*kinds), whole), ignorenulls=True)

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Give revisits the size of their full payload and the page that carries it.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (NULL for responses) for every capture with a response or revisit.
    """
    flat = captures.filter("response is not null").select(
        F.col("metadata.page_id").alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type"
    )
    carried = flat.filter("record_type = 'response'").groupBy("payload_digest").agg(
        F.max("page_id").alias("carrier"), F.max("payload_bytes").alias("full_bytes")
    )
    revisits = flat.filter("record_type = 'revisit'").join(carried, "payload_digest", "left")
    return flat.filter("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits.select("page_id", F.col("full_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("carrier").alias("refers_to"))
    )
