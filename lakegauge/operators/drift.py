"""Schema and profile drift between consecutive files of a table, in landing order."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import COLUMN_KEY, TABLE_KEY, Lake
from lakegauge.operators.profile import describe_files
from lakegauge.toolkit.ordering import with_previous_row

LANDING_ORDER = ["landed_at", "file_id"]
MIN_NULL_SHIFT = Fraction(1, 4)

_FILE_TRANSITION_KEY = ["file_id", *TABLE_KEY, "previous_file_id"]


def detect_schema_drift(lake: Lake) -> DataFrame:
    """Find files whose column names differ from those of the table's previous file."""
    names = F.col("column_names")
    previous_names = F.col("earlier_names")
    reordered = F.array_intersect(names, previous_names) != F.array_intersect(
        previous_names, names
    )
    return _find_changed_headers(lake).select(
        *_FILE_TRANSITION_KEY,
        F.array_except(names, previous_names).alias("added_columns"),
        F.array_except(previous_names, names).alias("removed_columns"),
        reordered.alias("reordered"),
    )


def detect_renamed_columns(lake: Lake) -> DataFrame:
    """Find columns that appear to have been renamed since the table's previous file.

    A union by name splits such a column into two partly null ones. The `evidence` is "spelling" if
    a removed name differs only in case and punctuation, otherwise "position" if one had the same
    index. Each removed name maps to at most one new name, and spelling takes precedence.
    """

    def normalize(name: Column) -> Column:
        return F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))

    def filter_equivalent_names(names: Column, name: Column) -> Column:
        return F.filter(names, lambda other: normalize(other) == normalize(name))

    def match_by_spelling(
        name: Column, source_names: Column, target_names: Column
    ) -> Column:
        """Match names with the same normalized form one-to-one, in order of occurrence."""
        occurrence = F.array_position(
            filter_equivalent_names(source_names, name), name
        ).cast("int")
        return F.get(filter_equivalent_names(target_names, name), occurrence - 1)

    removed = F.array_except("earlier_names", "column_names")
    added = F.array_except("column_names", "earlier_names")
    new_name = F.col("new_name")
    by_position = F.get("earlier_names", F.col("position"))
    by_spelling = match_by_spelling(new_name, added, removed)
    is_unmatched = (
        F.array_contains(removed, by_position)
        & match_by_spelling(by_position, removed, added).isNull()
    )
    old_name = F.coalesce(by_spelling, F.when(is_unmatched, by_position))
    evidence = F.when(by_spelling.isNotNull(), "spelling").otherwise("position")
    return (
        _find_changed_headers(lake)
        .select("*", F.posexplode("column_names").alias("position", "new_name"))
        .filter(~F.array_contains("earlier_names", new_name) & old_name.isNotNull())
        .select(
            *_FILE_TRANSITION_KEY,
            old_name.alias("old_name"),
            new_name,
            evidence.alias("evidence"),
        )
    )


def profile_drift(lake: Lake, min_shift: Fraction = MIN_NULL_SHIFT) -> DataFrame:
    """Find columns whose type changed or whose null rate shifted by at least `min_shift`.

    Each non-empty file is compared with the previous non-empty file that has the column.
    """
    compared_cols = ["data_type", "null_row_count", "record_count"]
    profiles = describe_files(lake).filter(F.col("record_count") > 0)
    profiles = profiles.select(*COLUMN_KEY, *LANDING_ORDER, *compared_cols)
    nulls, rows, previous_nulls, previous_rows = (
        F.col(f"{prefix}{name}").cast("decimal(16,0)")
        for prefix in ("", "previous.")
        for name in ("null_row_count", "record_count")
    )
    # Cross-multiply so that a shift exactly at the threshold is not lost to rounding.
    shift = F.abs(nulls * previous_rows - previous_nulls * rows)
    has_null_drift = (
        shift * min_shift.denominator >= rows * previous_rows * min_shift.numerator
    )
    return (
        with_previous_row(
            profiles, COLUMN_KEY, LANDING_ORDER, ["file_id", *compared_cols]
        )
        .filter((F.col("data_type") != F.col("previous.data_type")) | has_null_drift)
        .select(
            "file_id",
            "column_name",
            *TABLE_KEY,
            F.col("previous.file_id").alias("previous_file_id"),
            "data_type",
            F.col("previous.data_type").alias("previous_data_type"),
            F.expr("null_row_count / record_count").alias("null_share"),
            F.expr("previous.null_row_count / previous.record_count").alias(
                "previous_null_share"
            ),
        )
    )


def _find_changed_headers(lake: Lake) -> DataFrame:
    files = lake.files.select(*TABLE_KEY, *LANDING_ORDER, "column_names")
    return (
        with_previous_row(files, TABLE_KEY, LANDING_ORDER, ["file_id", "column_names"])
        .withColumn("previous_file_id", F.col("previous.file_id"))
        .withColumn("earlier_names", F.col("previous.column_names"))
        .filter("column_names != earlier_names")
    )
