"""Process a batch of crawl requests against a single lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.names import ancestor_folders, is_csv_path
from lakegauge.lake import COLUMN_KEY, TABLE_KEY, collect_sorted_list
from lakegauge.operators.profile import nest_profiles, profile_files
from lakegauge.sinks.documents import build_response_document, write_documents
from lakegauge.sources.connection import resolve_requests
from lakegauge.sources.csv_files import STATUS_OK, StoredScan
from lakegauge.toolkit.joins import join_lookup, tiled_join
from lakegauge.toolkit.measured import materialize_with_metrics
from lakegauge.toolkit.scratch import materialize, scratch_scope, store

CRAWL_KEY = ["folder", "encoding_name", "wants_manifest"]
PLAIN_DOCUMENTS = 5000

_FILE_READ_KEY = ["file_path", "encoding_name"]
_EMPTY_RESPONSE = {
    "files_profiled": 0,
    "files_rejected": 0,
    "filtered": False,
    "document_count": 0,
    "column_entries": 0,
    "null_cells": 0,
    "key_entries": 0,
}


def answer_requests(
    requests: DataFrame, files: DataFrame, manifest: DataFrame, output: str
) -> DataFrame:
    """Profile the folder of every valid request and return one summary row per request.

    Equivalent requests are deduplicated into one crawl, and each file is profiled once per encoding
    across all crawls. `files` holds the lake as `file_path` and `file_bytes`. Under `output`,
    `documents` contains each request's documents tagged with its id, and `summary` the returned
    rows. Requests for the same folder produce duplicate documents that compress well, so the part
    files are gzipped when the document count exceeds `PLAIN_DOCUMENTS`.
    """
    with scratch_scope(requests.sparkSession):
        resolved_requests = resolve_requests(requests)
        valid_requests = resolved_requests.filter(F.col("status") == "ok").select(
            "request_id", *CRAWL_KEY
        )
        matched_files = materialize(
            _match_files_to_crawls(valid_requests.select(*CRAWL_KEY).distinct(), files),
            "covered",
        )
        file_profiles = _profile_matched_files(matched_files, files, manifest)
        responses = materialize(
            _build_responses(matched_files.join(file_profiles, _FILE_READ_KEY)),
            "answers",
        )

        documents = responses.filter("listed").select(
            *CRAWL_KEY, "file_path", build_response_document().alias("json")
        )
        # Keep documents on the left so the join emits all copies of a document consecutively.
        request_documents = tiled_join(
            documents, valid_requests, CRAWL_KEY, ["file_path"], ["request_id"]
        )
        envelope = F.format_string('{"request_id":%d,"document":', "request_id")
        summary, metrics = materialize_with_metrics(
            _summarize_requests(resolved_requests, responses),
            "summary",
            documents=F.sum("document_count"),
        )
        write_documents(
            request_documents,
            F.concat(envelope, "json", F.lit("}")),
            f"{output}/documents",
            compression="gzip" if metrics.documents > PLAIN_DOCUMENTS else None,
        )
        return store(summary, f"{output}/summary")


def _match_files_to_crawls(crawls: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per crawl and `.csv` file under that crawl's folder."""
    path = F.col("file_path")
    file_ancestors = files.filter(is_csv_path(path)).select(
        path, F.explode(ancestor_folders(path)).alias("folder")
    )
    return join_lookup(file_ancestors, crawls, ["folder"], ["file_path"])


def _profile_matched_files(
    matched_files: DataFrame, files: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return profile `columns` and `declared` column positions per matched file and encoding."""
    files_to_read = files.select("file_path", "file_bytes").join(
        matched_files.select(*_FILE_READ_KEY).distinct(), "file_path"
    )
    scan = StoredScan(files_to_read, F.col("encoding_name"))
    lake = scan.lake()
    declared_positions = (
        lake.file_columns()
        .join(manifest, COLUMN_KEY)
        .groupBy("file_id")
        .agg(collect_sorted_list("column_no", "line_no").alias("declared"))
    )
    file_profiles = (
        scan.files.select(
            "file_id", *_FILE_READ_KEY, *TABLE_KEY, "status", "record_count"
        )
        .join(
            nest_profiles(profile_files(lake), ["file_id", "column_count"]),
            "file_id",
            "left",
        )
        .join(declared_positions, "file_id", "left")
    )
    return materialize(file_profiles, "outcomes")


def _build_responses(crawled_files: DataFrame) -> DataFrame:
    """Determine which crawls are `filtered`, which files are `listed` and which columns to keep."""
    last_files = (
        crawled_files.filter(F.col("wants_manifest") & F.col("declared").isNotNull())
        .groupBy(*CRAWL_KEY, *TABLE_KEY)
        .agg(F.max("file_path").alias("file_path"))
        .select(*CRAWL_KEY, "file_path", F.lit(True).alias("is_last"))
    )
    filtered_crawls = last_files.select(
        *CRAWL_KEY, F.lit(True).alias("filtered")
    ).distinct()
    flagged_files = crawled_files.join(last_files, [*CRAWL_KEY, "file_path"], "left")
    declared_columns = F.transform(
        "declared", lambda position: F.get("columns", position)
    )
    return (
        join_lookup(flagged_files, filtered_crawls, CRAWL_KEY, ["file_path"], "left")
        .fillna(False, ["is_last", "filtered"])
        .withColumn(
            "listed",
            (F.col("status") == STATUS_OK) & (F.col("is_last") | ~F.col("filtered")),
        )
        .withColumn(
            "columns",
            F.when(F.col("filtered"), declared_columns).otherwise(F.col("columns")),
        )
    )


def _summarize_requests(
    resolved_requests: DataFrame, responses: DataFrame
) -> DataFrame:
    entries = F.when(F.col("listed"), F.col("columns"))
    null_count = F.aggregate(
        entries["null_row_count"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    crawl_stats = responses.groupBy(*CRAWL_KEY, "filtered").agg(
        F.count_if(F.col("status") == STATUS_OK).alias("files_profiled"),
        F.count_if(F.col("status") != STATUS_OK).alias("files_rejected"),
        F.count_if("listed").alias("document_count"),
        F.sum(F.array_size(entries)).alias("column_entries"),
        F.sum(null_count).alias("null_cells"),
        F.sum(F.array_size(F.array_remove(entries["primary_key"], False))).alias(
            "key_entries"
        ),
    )
    return (
        join_lookup(resolved_requests, crawl_stats, CRAWL_KEY, ["request_id"], "left")
        .fillna(_EMPTY_RESPONSE)
        .select(
            "request_id",
            "status",
            *(
                F.when(F.col("status") == "ok", F.col(name)).alias(name)
                for name in _EMPTY_RESPONSE
            ),
        )
    )
