"""Archiving crawled pages as WARC with payload deduplication, and listing archived records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import let
from riskloom.llm.warc_source import read_warc, write_warc
from riskloom.operators.joins import join_lookup

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisits that refer to it. Only digests are shuffled to
    find duplicates. The page id, original page id and payload length are stored in extra headers.

    Null HTML becomes an empty payload, long HTML is not truncated, and a null URL becomes
    about:blank. Rows that tie for the smallest id are all responses, and null ids sort last.
    Other columns are ignored, and empty input produces an empty directory.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    content_hash = F.unhex(F.sha2("payload", 256))
    record_key = F.to_json(F.struct("page_id", "url", "content"))
    hashed_df = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("content", content_hash)
        .withColumn("record_id", _record_id(record_key))
    )
    first = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id")).alias(
        "original"
    )
    by_hash = hashed_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = (
        by_hash.agg(first, F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )

    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = join_lookup(hashed_df, originals, ["content"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(date).alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.when(is_revisit, original["record_id"]).alias("refers_to"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.concat(F.lit("sha1:"), let(F.sha1("payload"), _base32)).alias(
            "payload_digest"
        ),
        "page_id",
        F.when(is_revisit, original["page_id"]).alias("original_page_id"),
        F.length("payload").alias("payload_length"),
        F.lit(200).alias("http_status"),
        F.lit("text/html; charset=utf-8").alias("payload_type"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """List each record's page id, payload size and digest, type, original page id and URI.

    For responses, the size and digest are computed from the stored payload. Revisits have no
    payload, so only their headers are read.
    """
    common = "page_id bigint, record_type string, target_uri string"
    response_schema = f"{common}, payload_bytes bigint, payload_sha1 string"
    revisit_schema = f"{common}, payload_length bigint, payload_digest string, original_page_id bigint"
    responses = read_warc(
        spark, path, "record_type = 'response'", response_schema
    ).select(
        "page_id",
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        F.lit(None).cast("bigint").alias("refers_to"),
        "target_uri",
    )
    revisits = read_warc(spark, path, "record_type = 'revisit'", revisit_schema).select(
        "page_id",
        F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("original_page_id").alias("refers_to"),
        "target_uri",
    )
    return responses.unionByName(revisits)


def _record_id(record_key: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its original wherever it is written."""
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(
        F.md5(record_key), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to standard Base32, mapping every ten hex digits to eight."""
    groups = (
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_ALPHABET)
