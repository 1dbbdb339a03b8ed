"""Read and write WARC archives as a table of chunks, so records can exceed a task's memory.

A chunk is a row with a `record_id`, a zero-based `chunk_no`, an `is_last` flag, the record's WARC
`header` and `http_head`, and a slice of the payload in `data`. A record with no payload has one
empty chunk. Chunks read from an archive also carry a cumulative `payload_bytes` and `payload_sha1`,
so the last chunk describes the whole record and the payload never needs to be reassembled.
"""

import io
import itertools
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegauge.llm.batches import Columns, map_batches, map_rows
from lakegauge.llm.corpus import materialize, materialize_at
from lakegauge.llm.warc_streams import (
    Chunk,
    find_member_runs,
    read_chunks,
    write_record,
)
from lakegauge.sources.transports import ObjectStoreTransport
from lakegauge.sources.tree import FileTree
from lakegauge.toolkit import storage

CHUNK_BYTES = 1024**2
ARCHIVE_BYTES = 1024**3
SPLIT_BYTES = 64 * 1024**2
GZIP_LEVEL = 3

_BATCH_BYTES = 4 * 1024**2
_BUFFER_BYTES = 1024**2
_INDEX_ROWS = 10_000
_DIGEST_SCHEMA = "payload_bytes long, payload_sha1 string"
_CHUNK_SCHEMA = f"""
    archive string, record_id string, chunk_no int, is_last boolean, header binary,
    http_head binary, data binary, {_DIGEST_SCHEMA}, problem string"""
_MEMBER_RUN_SCHEMA = "archive string, offset long, end long, opens_record boolean"
# The base-32 alphabets used by Spark's `conv` and by RFC 4648.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def split_into_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split rows with a `record_id`, `header`, `http_head` and full binary `payload` into chunks."""
    last_chunk_no = F.greatest(
        F.ceil(F.length("payload") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).select(
        "record_id",
        "chunk_no",
        (F.col("chunk_no") == last_chunk_no).alias("is_last"),
        *(F.col(column).cast("binary") for column in ("header", "http_head")),
        F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes).alias(
            "data"
        ),
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Stream chunks into `.warc.gz` files in a new folder and return the index saved in `index/`.

    Each record's chunks must be contiguous and in order within one partition, as they are right
    after splitting or reading; otherwise the write fails. The index has each record's `archive`,
    `record_id`, the `offset` and `length` of its gzip member, and its payload size and digest.

    Each task attempt writes its own files, which have an `.open` suffix until complete. The index
    only lists files from attempts that Spark committed, so use it when reading the archives.
    """
    spark = chunks.sparkSession
    index_path = f"{folder}/index"
    file_system, root = storage.resolve_arrow_path(spark, folder)
    file_system.create_dir(root)

    def write_archive(name: str, stream: Iterator[Chunk]) -> Iterator[tuple]:
        path = f"{root}/{name}"
        with file_system.open_output_stream(
            f"{path}.open", None, _BUFFER_BYTES
        ) as sink:
            for first_chunk in stream:
                offset = sink.tell()
                payload_stats = write_record(sink, first_chunk, stream, GZIP_LEVEL)
                yield name, first_chunk.record_id, offset, sink.tell() - offset, *payload_stats
                if sink.tell() >= archive_bytes:
                    break
        file_system.move(f"{path}.open", path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        stream = map(Chunk._make, rows)
        for first_chunk in stream:
            index_rows = write_archive(
                f"{uuid.uuid4().hex}.warc.gz", itertools.chain([first_chunk], stream)
            )
            while index_batch := list(itertools.islice(index_rows, _INDEX_ROWS)):
                yield zip(*index_batch, strict=True)

    schema = (
        f"archive string, record_id string, offset long, length long, {_DIGEST_SCHEMA}"
    )
    return materialize_at(
        map_batches(chunks.select(*Chunk._fields), write_partition, schema), index_path
    )


def splits_from_index(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return record-aligned byte ranges of about `split_bytes` that cover the indexed archives."""
    grouped = index.groupBy(
        "archive", F.floor(F.col("offset") / split_bytes).alias("split")
    )
    aggregations = F.min("offset").alias("offset"), F.sum("length").alias("length")
    return grouped.agg(*aggregations).drop("split")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `.warc` and `.warc.gz` files under an unindexed folder, one byte range per file."""
    file_system, root = storage.resolve_arrow_path(spark, folder)
    files = FileTree(partial(ObjectStoreTransport, file_system), root).list_files(spark)
    archives = files.filter(
        F.col("file_path").rlike(r"\.warc(\.gz)?\z") & F.isnull("problem")
    )
    file_ranges = archives.select("file_path", F.lit(0).cast("long"), "size_bytes")
    return file_ranges.toDF("archive", "offset", "length")


def split_archives(
    archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Split `.gz` files from `list_archives` into ranges of about `split_bytes`, without an index.

    Each task scans one block for gzip members, and files are split at members that start a record.
    This lets many tasks read a large archive, and limits data loss to the corrupt members. Members
    of an archive nested in a payload may also be detected; they lie inside an outer member and are
    not used as split points. Uncompressed and single-member files remain a single range.
    """
    file_system, root = storage.resolve_arrow_path(archives.sparkSession, folder)

    def scan_block(block: pa.StructScalar) -> Iterator[Columns]:
        archive, offset, length = block.as_py().values()
        with file_system.open_input_file(f"{root}/{archive}") as file:
            runs = find_member_runs(
                io.BufferedReader(file, _BUFFER_BYTES), offset, offset + length
            )
        if runs:
            yield [archive] * len(runs), *zip(*runs, strict=True)

    gzip_archives = archives.filter(
        F.col("archive").endswith(".gz") & (F.col("length") > 0)
    )
    block_offset = F.explode(
        F.sequence("offset", F.col("length") - 1, F.lit(split_bytes))
    )
    block_length = F.least(F.col("length") - F.col("offset"), F.lit(split_bytes))
    blocks = gzip_archives.withColumn("offset", block_offset).withColumn(
        "length", block_length
    )
    runs = map_rows(_repartition_ranges(blocks), scan_block, _MEMBER_RUN_SCHEMA)

    offset_window = Window.partitionBy("archive").orderBy("offset")
    max_prior_end = F.max("end").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    split_points = runs.withColumn("covered", F.zeroifnull(max_prior_end)).filter(
        "offset >= covered"
    )
    split_points = split_points.filter("opens_record").select("archive", "offset")
    split_points = split_points.union(
        archives.select("archive", F.explode(F.array("offset", "length")))
    )
    ranges = split_points.withColumn(
        "length", F.lead("offset").over(offset_window) - F.col("offset")
    )
    return materialize(ranges.filter("length > 0"), "archive-ranges")


def read_archives(
    ranges: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the chunks in each byte range (`archive`, `offset`, `length`) of the files in `folder`.

    Ranges come from `splits_from_index`, `list_archives`, `split_archives` or, for single records,
    an index. Corrupt data does not fail the job: its range ends with a chunk that has `problem` set.
    """
    file_system, root = storage.resolve_arrow_path(ranges.sparkSession, folder)

    def read_range(archive: str, offset: int, length: int) -> Iterator[tuple]:
        with file_system.open_input_file(f"{root}/{archive}") as file:
            for chunk in read_chunks(file.get_stream(offset, length), chunk_bytes):
                yield archive, *chunk

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for byte_range in (
            byte_range for batch in batches for byte_range in batch.to_pylist()
        ):
            for row in read_range(**byte_range):
                rows.append(row)
                buffered_bytes += sum(
                    len(value) for value in row if isinstance(value, bytes)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield zip(*rows, strict=True)
                    rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows, strict=True)

    return map_batches(_repartition_ranges(ranges), read_partition, _CHUNK_SCHEMA)


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, excluding the payload. Does not require a shuffle.

    `problem` is set to `altered` if the payload does not match the SHA-1 declared in its header.
    """
    declared_digest = F.upper(header_field("WARC-Payload-Digest"))
    actual_digest = F.col("payload_sha1")
    valid_digests = [
        F.concat(F.lit("SHA1:"), d)
        for d in (sha1_to_base32(actual_digest), F.upper(actual_digest))
    ]
    is_complete = F.isnull(
        F.coalesce(*map(header_field, ["WARC-Truncated", "WARC-Segment-Number"]))
    )
    is_verifiable = (
        declared_digest.startswith("SHA1:")
        & (header_field("WARC-Type") != "revisit")
        & is_complete
    )
    problem = F.coalesce(
        "problem",
        F.when(~declared_digest.isin(valid_digests) & is_verifiable, "altered"),
    )
    last_chunks = chunks.filter("is_last").withColumn("problem", problem)
    return last_chunks.drop("chunk_no", "is_last", "data")


def header_field(name: str) -> Column:
    """Extract a WARC `header` field by case-insensitive name, or null if it is missing."""
    pattern = rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return F.get(
        F.regexp_extract_all(F.col("header").cast("string"), F.lit(pattern)), 0
    )


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 to the Base32 used in WARC headers, 10 hex digits per 8 characters."""
    parts = (
        F.lpad(F.conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 41, 10)
    )
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition to one partition per `SPLIT_BYTES`, or more if cores would otherwise be idle."""
    ranges = ranges.select("archive", "offset", "length")
    n_ranges, total_bytes = ranges.select(
        F.count("*"), F.zeroifnull(F.sum("length"))
    ).first()
    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_ranges, max(parallelism, total_bytes // SPLIT_BYTES))
    return ranges.repartition(max(n_partitions, 1))
