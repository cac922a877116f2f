"""Web archives (WARC 1.0) in which a payload is stored once.

Pages with equal payloads are found by digest.  One of them is written as a
response; the others become revisit records, which hold headers only and refer
to the response.  Archives are written and read through Spark, so they can lie
on any storage that the cluster reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Smaller payloads are cheaper to repeat than to refer to.
MIN_REVISIT_BYTES = 1000
# Records per file, so that a reader can hold a whole file.
RECORDS_PER_FILE = 10_000

END = "\r\n"
HTTP = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}{END}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, page_id string, url string, payload_bytes bigint, payload_digest string, refers_to string"


def resolve_payloads(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """page_id, url, html, payload_digest and `original`: the page that holds a revisit's payload, else null.

    Only digests and page ids are grouped; the page with the largest page_id
    keeps the payload.  Null html is an empty payload.  Rows that repeat this
    page_id and payload are responses too, and so are pages without page_id
    where no equal page has one.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html")).withColumn("payload_digest", F.sha1("html"))
    large = known.filter(F.octet_length("html") >= min_bytes)
    groups = large.groupBy("payload_digest").agg(F.max("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = groups.filter("_n > 1 and _first is not null").drop("_n")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return known.join(repeated, "payload_digest", "left").withColumn("original", original).drop("_first")


def _record_id(page_id: Column) -> Column:
    """From the page and its payload, since a page_id can occur with several payloads."""
    h = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(" "), "payload_digest"))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(written_at: str) -> Column:
    """A whole record as text, without the two line ends that close it."""
    revisit = F.col("original").isNotNull()
    block = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "html"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))

    return F.concat(
        F.lit(f"WARC/1.0{END}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", _record_id(F.col("page_id"))),
        header("WARC-Date", F.lit(written_at)),
        # Line ends inside an address would end its header.
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        header("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        header("WARC-Refers-To", F.when(revisit, _record_id(F.col("original")))),
        header("Page-ID", F.col("page_id").cast("string")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END),
        block,
    )


def write_archive(resolved: DataFrame, path: str, written_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write the rows of `resolve_payloads` as compressed archive files under the new folder `path`."""
    lines = resolved.select(_record(written_at).alias("value"))
    options = {"lineSep": END * 2, "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    lines.write.options(**options).text(path)


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of each record; header names in lower case."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        yield headers, block.partition(b"\r\n\r\n")[2]


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record with its headers, and the payload's own size and digest; `payloads` adds the html.

    For revisit records these describe the empty body; see `follow_revisits`.
    """
    names = RECORD.replace(" string", "").replace(" bigint", "").split(", ") + ["html"] * payloads

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                for headers, payload in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    row = (headers["warc-record-id"], headers["warc-type"], headers.get("page-id"), headers.get("warc-target-uri"),
                           len(payload), hashlib.sha1(payload).hexdigest(), headers.get("warc-refers-to"))
                    rows.append(row + (payload.decode(),) * payloads)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_typed(parse), RECORD + ", html string" * payloads)


def _typed(parse):
    """Columns that hold only nulls in a batch still need their declared type."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in parse(batches):
            kinds = [pa.int64() if n == "payload_bytes" else pa.string() for n in out.schema.names]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(out.columns, kinds)], out.schema.names)

    return run


def follow_revisits(records: DataFrame) -> DataFrame:
    """Revisit records take size, digest and html (if read) from the response they refer to.

    `refers_to` becomes that response's page_id.
    """
    body = [c for c in ("payload_bytes", "payload_digest", "html") if c in records.columns]
    originals = records.filter("record_type = 'response'").dropDuplicates(["record_id"])
    originals = originals.select(F.col("record_id").alias("_of"), F.col("page_id").alias("_page"), *[F.col(c).alias(f"_{c}") for c in body])
    plain = records.filter("record_type <> 'revisit'").withColumn("refers_to", F.lit(None).cast("string"))
    revisits = records.filter("record_type = 'revisit'").join(originals, F.col("refers_to") == F.col("_of"), "left")
    found = {c: F.col(f"_{c}") for c in body} | {"refers_to": F.col("_page")}
    return plain.unionByName(revisits.withColumns(found).select(*plain.columns))
