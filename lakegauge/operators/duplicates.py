"""Detection of duplicate records, files and tables in a lake.

All comparisons use SHA-256 digests, so only 32 bytes are shuffled instead of the full content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.names import parent_folder
from lakegauge.lake import TABLE_KEY, Lake
from lakegauge.operators.value_classes import ValueClasses
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.scratch import materialize


def duplicate_records(lake: Lake) -> DataFrame:
    """Count the groups of duplicate records in each table, comparing all columns by name."""
    group_size = F.col("copies")
    groups = (
        lake.aligned_records()
        .groupBy(
            *lake.placement.columns, *TABLE_KEY, digest(F.to_json("aligned_values"))
        )
        .agg(
            F.count("*").alias("copies"),
            (F.min("file_id") != F.max("file_id")).alias("spread"),
        )
    )
    counts = groups.groupBy(*TABLE_KEY).agg(
        F.sum(group_size).alias("record_count"),
        F.count("*").alias("distinct_records"),
        F.count_if(group_size > 1).alias("repeated_groups"),
        F.count_if("spread").alias("cross_file_groups"),
        F.max(group_size).alias("largest_group"),
    )
    return (
        lake.files.select(*TABLE_KEY)
        .distinct()
        .join(counts, TABLE_KEY, "left")
        .fillna(0)
    )


def find_overlapping_exports(lake: Lake) -> DataFrame:
    """Find files with records that already appear in an earlier file of the same table.

    A file `is_redundant` if it has no new records; dropping all such files loses no distinct record.
    """
    counts_per_file = (
        lake.aligned_records()
        .groupBy("file_id", digest(F.to_json("aligned_values")).alias("record"))
        .count()
    )
    file_metadata = lake.files.select("file_id", *TABLE_KEY, "landed_at")
    first_occurrence = F.min(F.struct("landed_at", "file_id", "count")).alias("first")
    record_counts = lake.record_counts.toDF("file_id", "count")
    new_records = (
        join_lookup(
            counts_per_file,
            file_metadata,
            ["file_id"],
            ["record"],
            key_counts=record_counts,
        )
        .groupBy("record", *TABLE_KEY)
        .agg(first_occurrence)
        .groupBy("first.file_id")
        .agg(F.sum("first.count").alias("new_records"))
    )
    overlap_count = F.col("record_count") - F.zeroifnull("new_records")
    return (
        lake.sized_files()
        .join(new_records, "file_id", "left")
        .filter(overlap_count > 0)
        .select(
            "file_id",
            *TABLE_KEY,
            "file_name",
            "record_count",
            overlap_count.alias("known_records"),
            F.col("new_records").isNull().alias("is_redundant"),
        )
    )


def find_duplicate_tables(lake: Lake, min_containment: float = 0.5) -> DataFrame:
    """Find tables, such as backups, that are mostly contained in another table of the same schema.

    Records are compared as multisets of values, so renamed or reordered columns still match.
    `containment` is the fraction of the table's distinct records that also appear in `copy_of`.
    """
    sorted_values = F.sort_array(F.array_compact("aligned_values"))
    records = (
        lake.aligned_records()
        .groupBy(
            *TABLE_KEY,
            F.lit("").alias("column_name"),
            digest(F.to_json(sorted_values)).alias("value"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    classes = ValueClasses.of_named(records)
    pairs = classes.with_totals(
        classes.mostly_shared(min_containment, "first_table != second_table")
    )
    return pairs.select(
        "schema_name",
        F.col("first_table").alias("table_name"),
        F.col("second_table").alias("copy_of"),
        F.col("distinct1").alias("distinct_records"),
        F.col("shared_values").alias("shared_records"),
        (F.col("shared_values") / F.col("distinct1")).alias("containment"),
    ).filter(F.col("containment") >= min_containment)


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return each non-empty file that is byte-identical to an older one, with the original's path.

    `files` must have the columns `file_path`, `modified_at` and `file_bytes`.
    """
    size = F.octet_length("file_bytes").cast("long").alias("size_bytes")
    digests = files.select(
        "file_path", "modified_at", size, digest("file_bytes").alias("digest")
    )
    digests = materialize(digests.filter(F.col("size_bytes") > 0), "digests")
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("modified_at", "file_path"))["file_path"].alias(
                "original_path"
            ),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    path = F.col("file_path")
    original_path = F.col("original_path")
    same_folder = (parent_folder(path) == parent_folder(original_path)).alias(
        "same_folder"
    )
    return (
        join_lookup(digests, originals, ["digest"], ["file_path"])
        .filter(path != original_path)
        .select(path, original_path, "group_size", "size_bytes", same_folder)
    )


def digest(content: Column | str) -> Column:
    """Return the binary SHA-256 digest of a string or binary column."""
    return F.unhex(F.sha2(content, 256))
