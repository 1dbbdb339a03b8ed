"""Serialize profiles and manifests as JSON Lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import TABLE_KEY


def build_profile_document() -> Column:
    """Build a file's full JSON profile from `nest_profiles` output, omitting column widths."""
    columns = F.transform("columns", lambda column: column.dropFields("type_length"))
    return _to_json_document(
        "table_name",
        "column_count",
        "record_count",
        columns.alias("columns"),
        "schema_name",
    )


def build_table_document() -> Column:
    """Build a JSON document of the table key and `columns`: declared columns or their profiles."""
    return _to_json_document(*TABLE_KEY, "columns")


def build_response_document() -> Column:
    """Build a table document for rows `filtered` by a manifest, otherwise a profile document."""
    return F.when(F.col("filtered"), build_table_document()).otherwise(
        build_profile_document()
    )


def write_documents(
    df: DataFrame, document: Column | str, path: str, compression: str | None = None
) -> None:
    """Write one UTF-8 line per row to a new folder."""
    df.select(document).write.mode("errorifexists").text(path, compression)


def write_json_rows(df: DataFrame, path: str) -> None:
    """Write each row, such as a rejected file with its reason, as one JSON object."""
    write_documents(df, _to_json_document("*"), path)


def _to_json_document(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
