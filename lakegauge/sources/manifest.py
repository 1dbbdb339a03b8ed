"""Read and parse manifests, which are CSV files with one line per declared column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.lake import COLUMN_KEY
from lakegauge.sources.csv_files import STATUS_OK, TreeScan
from lakegauge.sources.tree import FileTree
from lakegauge.toolkit.measured import materialize_lookup
from lakegauge.toolkit.ordering import with_running_total
from lakegauge.toolkit.sizing import estimate_row_bytes, with_known_size

REQUIRED_FIELDS = [*COLUMN_KEY, "data_type", "type_length"]
OPTIONAL_FIELDS = ["date_format", "date_time_format"]
FIELDS = [*REQUIRED_FIELDS, *OPTIONAL_FIELDS]

_HEADER_COLUMNS = ["file_id", "column_names", "earlier_lines"]


def parse_declarations(lines: DataFrame) -> DataFrame:
    """Normalize raw manifest lines, ordered by `line_no`, to the schema all operators expect.

    Empty fields become null, and `type_length` is cast to an integer, or null if invalid. Names are
    preserved verbatim: `NA` is not treated as null, and `007` keeps its leading zeros.
    """
    fields_df = lines.select(
        "line_no", *(F.nullif(name, F.lit("")).alias(name) for name in FIELDS)
    )
    length = F.regexp_extract("type_length", r"\A *+([+-]?[0-9]++) *+\z", 1)
    return fields_df.withColumn(
        "type_length", F.nullif(length, F.lit("")).try_cast("int")
    )


def read_manifest(spark: SparkSession, location: FileTree) -> DataFrame:
    """Read column declarations from a CSV file, or from a folder of CSV part files in name order.

    `line_no` is consecutive and starts at 1. Headers must be the uppercase field names; other
    columns are ignored.

    Raises:
        FileNotFoundError: If there is no manifest at the location.
        ValueError: If the manifest cannot be read or lacks a required column.
    """
    path = F.col("file_path")
    listing = location.list_files(spark).filter(
        F.col("problem").isNull() & ((path == "") | path.endswith(".csv"))
    )
    scan = TreeScan(location, listing)
    part_files = scan.files.withColumn("earlier_lines", F.lit(0))
    part_count, header_bytes = _validate_parts(part_files, location)

    if part_count > 1:
        lines_in_part = F.col("record_count")
        part_files = with_running_total(
            scan.files, [], ["file_path"], lines_in_part, "earlier_lines"
        )
    records = scan.lake().records_with(
        with_known_size(part_files.select(_HEADER_COLUMNS), header_bytes)
    )
    positions = {
        name: F.array_position("column_names", name.upper()).cast("int")
        for name in FIELDS
    }
    fields = (
        F.get("field_values", pos - 1).alias(name) for name, pos in positions.items()
    )
    line_no = (F.col("earlier_lines") + F.col("row_no")).alias("line_no")
    return materialize_lookup(
        parse_declarations(records.select(line_no, *fields)), "manifest"
    )


def _validate_parts(part_files: DataFrame, location: FileTree) -> tuple[int, int]:
    """Validate the manifest part files and return their count and estimated total header bytes."""
    required_columns = F.lit([name.upper() for name in REQUIRED_FIELDS])
    missing_columns = F.array_except(required_columns, F.col("column_names"))
    error = F.when(F.col("status") != STATUS_OK, F.concat(F.lit("is "), "status")).when(
        F.size(missing_columns) > 0,
        F.concat(F.lit("lacks "), F.array_join(missing_columns, ", ")),
    )
    total_bytes = F.sum(estimate_row_bytes(part_files.select(_HEADER_COLUMNS)))
    part_count, header_bytes, first_error = part_files.select(
        F.count("*"), total_bytes, F.min(error)
    ).first()
    if part_count == 0:
        raise FileNotFoundError(f"No manifest at {location.root}")
    if first_error:
        raise ValueError(f"The manifest at {location.root} {first_error}")
    return part_count, header_bytes
