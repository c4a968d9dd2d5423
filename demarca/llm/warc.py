"""Archiving of web pages as WARC 1.1 records with payload deduplication.

Records are rendered and parsed with Spark expressions; ``bundles`` stores them for random access
by record id.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.llm.bundles import BUNDLE_BYTES, FRAME_BYTES, read_records, write_bundles
from demarca.operators.balance import broadcast_join_if_small

# The profile of a revisit record whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_LINE_END = "\r\n"
_BLANK_LINE = _LINE_END * 2
# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    The payload is the UTF-8 encoded html. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest id is written as a response record and the
    others as revisit records that refer to it.

    A null html becomes an empty payload, and a null url becomes ``about:blank``; whitespace in a
    url is percent-encoded. Null ids sort lowest, and ties on the largest id are broken by record
    id. Rows that match on all three columns produce identical records with the same record id.
    Payloads are never truncated. Other columns are ignored, and an empty input produces an empty
    archive.
    """
    normalized = pages.select(
        "page_id",
        F.coalesce(_escape_white_space(F.col("url")), F.lit(NO_URL)).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content_key", F.sha2("payload", 256))
    normalized = normalized.withColumn("record_id", _record_id())
    originals = (
        normalized.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(
            F.count("*").alias("n_pages"),
            F.max(F.struct("page_id", "record_id")).alias("last"),
        )
        .filter("n_pages > 1")
        .selectExpr("content_key", "last.record_id AS original")
    )
    joined = broadcast_join_if_small(normalized, originals, "content_key", "left")
    joined = joined.withColumn("refers_to", F.nullif("original", "record_id"))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = joined.select("record_id", _render_record(warc_date).alias("record"))
    return write_bundles(records, archive_dir, frame_bytes, bundle_bytes)


def read_archive(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read and parse the records for the given rows of an archive's index.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest`` (as declared in
    the header), ``payload`` (null for a revisit) and ``refers_to`` (a revisit's original record id).
    """
    records = read_records(index, archive_dir).select(
        "record",
        F.substring_index(F.col("record").cast("string"), _BLANK_LINE, 2).alias(
            "heads"
        ),
    )

    def get_header(name: str) -> Column:
        return F.nullif(
            F.regexp_extract("heads", f"\r\n{name}: ([^\r]*)", 1), F.lit("")
        )

    offset = F.octet_length("heads") + len(_BLANK_LINE)
    payload = F.substring(
        "record", offset + 1, F.octet_length("record") - offset - len(_BLANK_LINE)
    )
    return records.select(
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Type").alias("record_type"),
        get_header("Page-ID").cast("long").alias("page_id"),
        get_header("WARC-Target-URI").alias("url"),
        get_header("WARC-Payload-Digest").alias("payload_digest"),
        F.when(get_header("WARC-Type") == "response", payload).alias("payload"),
        get_header("WARC-Refers-To").alias("refers_to"),
    )


def sha1_base32(data: Column | str) -> Column:
    """Return the Base32 SHA-1 digest used in WARC files. Ten hex digits map to eight in Base32."""
    groups = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0"))
    return F.translate(F.array_join(digits, ""), _SPARK_DIGITS, _RFC_DIGITS)


def _escape_white_space(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _record_id() -> Column:
    """Build a name-based UUID (version 8), so record ids are deterministic across task retries."""
    digest = F.sha2(F.to_json(F.struct("page_id", "url", "content_key")), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _render_record(warc_date: str) -> Column:
    """Serialize a record. Its content block is an HTTP response, with headers only for a revisit."""
    http_headers = _render_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.nvl2("refers_to", F.lit(b""), "payload")
    warc_headers = _render_headers(
        "WARC/1.1",
        {
            "WARC-Type": F.nvl2("refers_to", F.lit("revisit"), F.lit("response")),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.lit(warc_date),
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32("payload")),
            "WARC-Refers-To": F.col("refers_to"),
            "WARC-Profile": F.when(F.isnotnull("refers_to"), REVISIT_PROFILE),
            "Page-ID": F.col("page_id"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_headers) + F.octet_length(body),
        },
    )
    return F.concat(warc_headers, http_headers, body, F.lit(_BLANK_LINE.encode()))


def _render_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block: the start line, one line per non-null field, and a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(start_line), *lines, F.lit(_LINE_END)).cast(
        "binary"
    )
