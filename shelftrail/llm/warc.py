"""Store WARC records (ISO 28500) in a content-addressed archive with deduplicated payloads.

A record consists of a *header*, a payload and `RECORD_END`. The header is every byte before the
payload: the WARC fields and, for an HTTP message, the HTTP headers. An archive has two Parquet
tables: `payloads`, keyed by SHA-256 digest, and `headers`, which references payloads by digest.
Joining them reconstructs the records byte for byte.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    expr,
    get,
    isnull,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    unhex,
    when,
)

from shelftrail.execution import materialize_as_parquet
from shelftrail.functions.columns import ColumnOrName, as_column
from shelftrail.llm.columns import null_to_empty
from shelftrail.llm.workers import require_empty_folder
from shelftrail.operators.selection import distinct_rows
from shelftrail.operators.skew import explode_range, lookup_join
from shelftrail.sources.files import Folder, literal_path

HEADERS_SCHEMA = "header BINARY, digest BINARY"
PAYLOADS_SCHEMA = "digest BINARY, payload BINARY"

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"

# The standard WARC profile for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets: Spark's `conv` output, then RFC 4648.
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


class DigestCollisionError(RuntimeError):
    """Raised when distinct payloads share a digest, making it unusable as a key."""


class Archive:
    """Reader for an archive written by `archive_pages` or `archive_records`."""

    def __init__(self, spark: SparkSession, location: str):
        uri = literal_path(Folder(spark, location).uri)
        self.headers = spark.read.schema(HEADERS_SCHEMA).parquet(f"{uri}/headers")
        self.payloads = spark.read.schema(PAYLOADS_SCHEMA).parquet(f"{uri}/payloads")

    def records(self) -> DataFrame:
        """Each `record` as it was written. A payload that is lost or altered raises an error."""
        joined_df = lookup_join(self.headers, self.payloads, ["digest"])
        payload = coalesce("payload", lit(b""))
        record = concat("header", payload, lit(RECORD_END))
        digest_error = raise_error(
            concat(lit("payload lost or altered: "), F.hex("digest"))
        )
        is_valid = isnull("digest") | (_address(payload) == col("digest"))
        return joined_df.select(
            when(is_valid, record).otherwise(digest_error).alias("record")
        )


def archive_records(records_df: DataFrame, location: str) -> Archive:
    """Archive each non-null `record` unchanged. `location` must be empty."""
    split_df = split_records(records_df.filter("record IS NOT NULL"))
    headers_df = split_df.select("header", _address("payload").alias("digest"))
    return _write_archive(headers_df, split_df.select("payload"), location)


def archive_pages(
    pages_df: DataFrame,
    location: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
) -> Archive:
    """Archive one record per row of `page_id`, `url` and `html`. `location` must be empty.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Among pages sharing a payload
    of at least `min_revisit_bytes`, the one with the highest id becomes the response record and the
    rest become revisit records. Null ids sort first, and ties are broken by URL.

    Duplicate rows each get their own record. A null URL is written as `about:blank`, and line
    breaks in URLs are percent-encoded. Other columns are not stored. A naive `captured_at` is
    treated as UTC.
    """
    payload = null_to_empty("html").cast("binary")
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    metadata_df = pages_df.select(
        _address(payload).alias("digest"),
        unhex(F.sha1(payload)).alias("sha1"),
        octet_length(payload).alias("size"),
        col("page_id").cast("long"),
        regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
    )
    counts_df = materialize_as_parquet(
        metadata_df.groupBy(*metadata_df.columns).count()
    )
    responses_df = (
        counts_df.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url", "count")).alias("last"),
            F.sum("count").alias("rows"),
        )
        .filter("rows > 1")
    )
    exploded_df = explode_range(
        lookup_join(counts_df, responses_df, ["digest"]),
        expr("1L"),
        col("count"),
        "copy",
    )
    key = struct("page_id", "url", col("copy").alias("count"))
    keyed_df = exploded_df.withColumns(
        {"own": key, "last": when(key != col("last"), col("last"))}
    )
    headers_df = keyed_df.select(
        _build_page_header(captured_at).cast("binary").alias("header"),
        when(isnull("last"), col("digest")).alias("digest"),
    )
    return _write_archive(
        headers_df, pages_df.select(payload.alias("payload")), location
    )


def split_records(records_df: DataFrame) -> DataFrame:
    """Split each `record` into `header` and `payload` columns."""
    # Decode one character per byte so that character offsets match byte offsets.
    text = decode("record", "ISO-8859-1")
    http_lookahead = r"(?=(?:[^\r\n]++\r\n)*?(?i:Content-Type:[ \t]*application/http))"
    fields = r".*?\r\n\r\n"
    pattern = rf"(?s)\A(?:{http_lookahead}(?>{fields}){fields}(?=.{{{len(RECORD_END)}}})|{fields})"
    sized_df = records_df.select(
        "record", length(regexp_extract(text, pattern, 0)).alias("size")
    )
    payload_size = octet_length("record") - col("size") - len(RECORD_END)
    return sized_df.select(
        substring("record", 1, col("size")).alias("header"),
        substring("record", col("size") + 1, payload_size).alias("payload"),
    )


def warc_field(header: ColumnOrName, name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, or null if it is missing."""
    fields = substring_index(as_column(header).cast("string"), 2 * LINE_END, 1)
    values = regexp_extract_all(fields, lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)"), 1)
    return get(values, 0)


def index_pages(records_df: DataFrame) -> DataFrame:
    """Build a page index from WARC records, resolving each revisit to its response.

    Returns `page_id`, `payload_bytes`, `payload_digest` (Base32 SHA-1), `record_type`,
    `refers_to` (the response's page id) and `url`. Size and digest are computed from the payload,
    so they are null for a revisit whose response is missing.
    """
    parsed_df = materialize_as_parquet(
        split_records(records_df).select(
            warc_field("header", "WARC-Page-ID").try_cast("long").alias("page_id"),
            warc_field("header", "WARC-Type").alias("record_type"),
            warc_field("header", "WARC-Target-URI").alias("url"),
            warc_field("header", "WARC-Record-ID").alias("record_id"),
            warc_field("header", "WARC-Refers-To").alias("response_id"),
            octet_length("payload").cast("long").alias("size"),
            unhex(F.sha1("payload")).alias("sha1"),
        )
    )
    responses_df = parsed_df.filter("record_type = 'response'")
    lookup_df = responses_df.groupBy(col("record_id").alias("response_id")).agg(
        F.max(struct(col("page_id").alias("refers_to"), "size", "sha1")).alias(
            "response"
        )
    )
    revisits_df = lookup_join(
        parsed_df.filter("record_type = 'revisit'"), lookup_df, ["response_id"]
    )
    resolved_df = revisits_df.select("page_id", "record_type", "url", "response.*")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        col("size").alias("payload_bytes"),
        _base32("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _write_archive(
    headers_df: DataFrame, payloads_df: DataFrame, location: str
) -> Archive:
    """Write deduplicated payloads, check for digest collisions, then write the headers."""
    spark = headers_df.sparkSession
    uri = require_empty_folder(spark, location).uri
    distinct_df = distinct_rows(
        payloads_df, mostly_unique=["payload"], even_if_small=True
    )
    hashed_df = distinct_df.select(_address("payload").alias("digest"), "payload")
    hashed_df.write.parquet(f"{uri}/payloads", compression="zstd")
    stored_df = spark.read.schema(PAYLOADS_SCHEMA).parquet(
        literal_path(f"{uri}/payloads")
    )
    if (
        num_collisions := stored_df.groupBy("digest")
        .count()
        .filter("count > 1")
        .count()
    ):
        raise DigestCollisionError(
            f"{num_collisions} digests stand for more than one payload"
        )
    headers_df.write.parquet(f"{uri}/headers", compression="zstd")
    return Archive(spark, location)


def _address(payload: ColumnOrName) -> Column:
    return unhex(sha2(as_column(payload), 256))


def _base32(sha1: ColumnOrName) -> Column:
    """Encode a 20-byte SHA-1 digest as Base32, in 5-byte chunks."""
    hex_digest = F.hex(as_column(sha1))
    chunks = [
        conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
    ]
    return translate(
        concat(*[lpad(chunk, 8, "0") for chunk in chunks]), *_BASE32_DIGITS
    )


def _build_page_header(captured_at: datetime) -> Column:
    """Build the header for page `own`: a revisit of `last`, or a response if `last` is null."""
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    warc_date = lit(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = col("last").isNotNull()

    def build_record_id(page_col: str) -> Column:
        record_hash = md5(concat(to_json(page_col), F.hex("digest"), warc_date))
        uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
        return regexp_replace(record_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            concat(lit(f"{name}: "), v.cast("string")) for name, v in fields.items()
        ]
        return concat_ws(LINE_END, lit(start_line), *lines, lit(LINE_END))

    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("own"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32("sha1")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("last")),
        "WARC-Refers-To-Target-URI": col("last.url"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(format_header("WARC/1.1", warc_fields), http_header)
