"""Archive web pages as WARC records, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm import warc
from lakegauge.llm.corpus import materialize
from lakegauge.toolkit.joins import join_lookup, tiled_join

# Below this size, a payload takes about as much space as the revisit headers that would replace it.
MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = warc.CHUNK_BYTES,
) -> DataFrame:
    """Write a WARC record per row of `page_id`, `url` and `html`, and return the archive index.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among pages with identical
    payloads of at least `min_revisit_bytes`, the one with the largest id is written as a response
    and the others as revisits of it. Null ids sort lowest, and duplicate rows produce duplicate
    records. A null URL becomes `UNKNOWN_URL`. Very large pages are passed to the writer in chunks.
    Empty input produces no archive.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    captures = (
        pages.select("page_id", _target_uri().alias("uri"), payload.alias("payload"))
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("record_id", _record_id())
    )
    # Deduplicate on SHA-256, because pages can be crafted to cause SHA-1 collisions.
    by_content = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    canonical = F.max(F.struct("page_id", "record_id", "uri")).alias("original")
    duplicates = materialize(
        by_content.agg(canonical, F.count("*").alias("count")).filter("count > 1"),
        "shared",
    )
    joined = join_lookup(
        captures, duplicates, ["content"], ["record_id"], "left", key_counts=duplicates
    )

    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    is_revisit = original.isNotNull()
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
    stored_bytes = F.when(is_revisit, 0).otherwise(F.length("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), warc.sha1_to_base32(F.col("sha1"))
        ),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + stored_bytes.cast("long"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    records = joined.withColumn("sha1", F.sha1("payload")).select(
        "record_id",
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n")).alias(
            "header"
        ),
        http_header.alias("http_head"),
        F.substring("payload", 1, stored_bytes).alias("payload"),
    )
    return warc.write_archives(warc.split_into_chunks(records, chunk_bytes), output_dir)


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Summarize each record read: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, etc.

    A revisit inherits the size and hex SHA-1 computed from its response, and `refers_to` is that
    response's page id. Its `problem` is `dangling` if no valid response was read.
    """
    records = warc.summarize_records(chunks).select(
        warc.header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to"),
        warc.header_field("WARC-Target-URI").alias("url"),
        "record_id",
        "problem",
        warc.header_field("WARC-Refers-To").alias("target"),
    )
    records = materialize(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    inherited_columns = ["refers_to", "payload_bytes", "payload_digest"]
    valid_responses = records.filter(~is_revisit & F.isnull("problem")).groupBy(
        "record_id"
    )
    targets = valid_responses.agg(
        F.max(F.struct("page_id", *inherited_columns[1:])).alias("own")
    )
    targets = targets.select("record_id", "own.*").toDF("target", *inherited_columns)
    revisits = records.filter(is_revisit).drop(*inherited_columns)
    revisits = join_lookup(revisits, targets, ["target"], ["record_id"], "left")
    problem = F.coalesce("problem", F.when(F.isnull("payload_bytes"), "dangling"))
    resolved = revisits.withColumn("problem", problem)
    return records.filter(~is_revisit).unionByName(resolved).drop("target")


def extract_page_payloads(chunks: DataFrame) -> DataFrame:
    """Return page payloads as chunks: `page_id`, `url`, `record_id`, `chunk_no`, `is_last`, `data`.

    A revisit gets the chunks of its response, and records read more than once are deduplicated.
    Pages for which `summarize_archived_pages` reports a problem are excluded. Payloads are never
    reassembled, and a payload with many revisits is spread across tasks to avoid skew.
    """
    record_type, refers_to = map(warc.header_field, ["WARC-Type", "WARC-Refers-To"])
    source_id = F.when(record_type == "revisit", refers_to).when(
        record_type == "response", F.col("record_id")
    )
    chunks = materialize(chunks, "chunks")
    records = warc.summarize_records(chunks).select(
        warc.header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        warc.header_field("WARC-Target-URI").alias("url"),
        "record_id",
        source_id.alias("source"),
        "archive",
        "problem",
    )
    records = materialize(records, "records")
    copies = records.filter("source = record_id").groupBy("record_id", "archive")
    valid_copies = copies.agg(F.count("problem").alias("problems")).filter(
        "problems = 0"
    )
    responses = materialize(
        valid_copies.groupBy("record_id").agg(F.min("archive").alias("archive")),
        "responses",
    )
    chunk_columns = ["chunk_no", "is_last", "data"]
    payload_chunks = join_lookup(
        chunks, responses, ["record_id", "archive"], ["chunk_no"], "left_semi"
    )
    payload_chunks = materialize(
        payload_chunks.select(
            F.col("record_id").alias("source"), *chunk_columns
        ).distinct(),
        "pieces",
    )
    pages = records.filter(F.isnull("problem")).drop("archive", "problem").distinct()
    page_chunks = tiled_join(
        pages, payload_chunks, ["source"], ["record_id"], ["chunk_no"]
    )
    return page_chunks.select("page_id", "url", "record_id", *chunk_columns)


def _target_uri() -> Column:
    """Return `url`, percent-encoding whitespace that would break a header."""
    uri = F.coalesce(F.col("url").cast("string"), F.lit(UNKNOWN_URL))
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _record_id() -> Column:
    """Return a name-based UUID, so that a page's record id is deterministic across task retries."""
    digest = F.md5(F.concat_ws(" ", "content", "uri", F.col("page_id").cast("string")))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
