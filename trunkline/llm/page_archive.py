"""Write and read web pages as WARC records with deduplicated payloads."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    decode,
    instr,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    replace,
    substr,
    substring,
    translate,
    when,
)

from trunkline.llm.frames import ScratchStorage
from trunkline.llm.warc import RECORD_END, header_field
from trunkline.operators.joins import broadcast_if_small

# WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"


def write_page_archives(
    pages: DataFrame,
    output_dir: str,
    min_shared_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new directory of whole-file gzip archives.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_shared_bytes`` are deduplicated: the page with the largest id becomes the response record and the
    rest become revisit records. Only digests are aggregated, so heavily repeated payloads are safe.

    Null ids sort first. Rows tied for the largest id are all written as responses with the same record id.
    Null URLs are omitted from the header, and line breaks in URLs are percent-encoded. Other columns are
    ignored. Empty input produces an empty archive.
    """
    payload = coalesce(col("html").cast("string"), lit(""))
    pages = pages.select("page_id", col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    dedup_candidates = pages.filter(octet_length("payload") >= min_shared_bytes)
    shared_digests = dedup_candidates.groupBy("sha1").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    shared_digests = ScratchStorage(pages.sparkSession, "page-archive").keep(
        "shared", shared_digests.filter("copies > 1").drop("copies")
    )

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX),
        octet_length("payload").cast("string"),
        lit(_BLANK_LINE),
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": replace(
            replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in warc_headers.items()
    )
    record = concat(
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines),
        lit(_BLANK_LINE),
        http_header,
        body,
    )
    records = pages.join(broadcast_if_small(shared_digests), "sha1", "left").select(
        record
    )
    records.write.text(output_dir, compression="gzip", lineSep=RECORD_END.decode())


def with_payloads(records: DataFrame) -> DataFrame:
    """Add a ``payload`` column with the bytes after the HTTP header in each fetched record's ``block``."""
    header_end = instr(decode("block", "ISO-8859-1"), _BLANK_LINE)
    return records.withColumn(
        "payload", when(header_end > 0, substr("block", header_end + len(_BLANK_LINE)))
    )


def list_archived_pages(records: DataFrame) -> DataFrame:
    """List fetched page records, with payload size and digest computed from the bytes actually read.

    Revisit records inherit ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) from their response, and
    ``refers_to`` holds that response's page id. All three are null if the response is not in ``records``.
    """
    summary = with_payloads(records).select(
        header_field("Page-ID").cast("long").alias("page_id"),
        header_field("WARC-Type").alias("record_type"),
        coalesce(header_field("WARC-Refers-To"), header_field("WARC-Record-ID")).alias(
            "response_id"
        ),
        octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
    )
    summary = ScratchStorage(records.sparkSession, "page-archive").keep(
        "summary", summary
    )
    responses = summary.filter("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "response_id", "page_id AS refers_to", "payload_bytes", "sha1"
    ).distinct()
    revisits = summary.filter("record_type = 'revisit'").drop("payload_bytes", "sha1")
    # Rebalance so that AQE can split skewed join partitions when most revisits refer to the same response.
    resolved_revisits = revisits.join(
        response_lookup.hint("rebalance"), "response_id", "left"
    )
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _base32(col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = md5(concat_ws("/", "sha1", col(page_id_col).cast("string")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, encoding every 10 hex digits as 8 characters."""
    chunks = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    letters = string.ascii_uppercase
    return translate(concat(*chunks), string.digits + letters[:22], letters + "234567")
