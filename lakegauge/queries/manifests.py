"""Queries that compare a lake with its manifest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.lake import COLUMN_KEY, TABLE_KEY, Lake
from lakegauge.operators import conformance, manifest
from lakegauge.operators.profile import STATISTICS, nest_profiles
from lakegauge.plans.ingest import quarantine_records
from lakegauge.sinks.documents import build_table_document, write_documents
from lakegauge.sinks.reports import write_manifest
from lakegauge.sources.tables import read_declarations, read_landed_lake
from lakegauge.toolkit.scratch import resolve_output_folder, store


def manifest_json(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one JSON document per declared table, also written to `<output>/documents`."""
    tables = manifest.declared_tables(read_declarations(spark, folder))
    return _publish_documents(tables, "table_no", "manifest_doc", output)


def manifest_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the files of declared tables with the number of manifest entries each one matches."""
    return manifest.match_tables(*_read_lake_and_manifest(spark, folder))


def manifest_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the files containing each declared column, flagging the table's representative file."""
    return manifest.match_columns(*_read_lake_and_manifest(spark, folder))


def manifest_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the declared columns, falling back to all columns if the manifest matches none."""
    profiles = manifest.profile_declared_or_all(*_read_lake_and_manifest(spark, folder))
    return profiles.select("file_id", "entry_no", "filtered", *COLUMN_KEY, *STATISTICS)


def filtered_profile_json(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return a JSON profile of each table's declared columns; see `<output>/documents`."""
    lake, declarations = _read_lake_and_manifest(spark, folder)
    profiles = manifest.profile_requested(
        lake, manifest.requested_columns(lake, declarations)
    )
    tables = nest_profiles(profiles, [*TABLE_KEY, "file_id"], "entry_no")
    return _publish_documents(tables, "file_id", "profile_doc", output)


def manifest_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report tables and columns that are declared but missing, or present but undeclared."""
    return manifest.coverage(*_read_lake_and_manifest(spark, folder))


def manifest_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all values of each declared column against its declared type and width."""
    return conformance.check_declarations(*_read_lake_and_manifest(spark, folder))


def declared_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Validate columns against their declared date formats and report the time range covered."""
    return conformance.check_date_formats(*_read_lake_and_manifest(spark, folder))


def manifest_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return records that violate the manifest; write these and valid ones to `<output>/records`."""
    path = f"{resolve_output_folder(spark, output)}/records"
    return quarantine_records(*_read_lake_and_manifest(spark, folder), path).drop(
        "field_values"
    )


def manifest_draft(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Infer a manifest that the lake conforms to, also written as CSV to `<output>/manifest`."""
    output = resolve_output_folder(spark, output)
    draft = store(
        manifest.infer_manifest(read_landed_lake(spark, folder)), f"{output}/columns"
    )
    write_manifest(draft, [*TABLE_KEY, "column_no"], f"{output}/manifest")
    return draft


def _read_lake_and_manifest(spark: SparkSession, folder: str) -> tuple[Lake, DataFrame]:
    return read_landed_lake(spark, folder), read_declarations(spark, folder)


def _publish_documents(
    tables: DataFrame, id_column: str, doc_column: str, output: str | None
) -> DataFrame:
    output = resolve_output_folder(tables.sparkSession, output)
    names = F.col("columns.column_name").alias("column_names")
    documents = tables.select(
        *TABLE_KEY, id_column, names, build_table_document().alias(doc_column)
    )
    documents = store(documents, f"{output}/tables")
    write_documents(documents, doc_column, f"{output}/documents")
    return documents
