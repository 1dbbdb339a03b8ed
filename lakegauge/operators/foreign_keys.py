"""Foreign key inference from values alone; column names are ignored.

A key column has at least one non-null value, no duplicates and at most one null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import TABLE_KEY, Lake
from lakegauge.operators.value_classes import ValueClasses

CHILD = ["schema_name", "child_table", "child_column"]
PARENT = ["schema_name", "parent_table", "parent_column"]
LINK = ["schema_name", "child_table", "child_column", "parent_table", "parent_column"]

_CROSS_TABLE_CONDITION = "first_table != second_table"
_PARENT_FIRST_RENAMES = {
    "first_table": "parent_table",
    "column1": "parent_column",
    "n1": "parent_rows",
    "distinct1": "parent_values",
    "m": "matched_parent_rows",
    "second_table": "child_table",
    "column2": "child_column",
    "n2": "child_rows",
    "distinct2": "child_values",
    "m2": "matched_child_rows",
}


def directed_overlaps(
    classes: ValueClasses, parent_classes: ValueClasses | None = None
) -> DataFrame:
    """Return overlap counts for each directed, cross-table `LINK` whose columns share a value."""
    return _pairs_to_links(
        classes,
        (parent_classes or classes).shared(_CROSS_TABLE_CONDITION, second=classes),
    )


def infer_foreign_keys(lake: Lake, min_coverage_percent: int = 90) -> DataFrame:
    """Find links whose parent is a key column containing every child value.

    Any small set of numbers falls within some long ID sequence, so to avoid false positives the
    child must also cover at least `min_coverage_percent` of the parent's values.
    """
    child_values = F.col("child_values")
    parent_values = F.col("parent_values")
    return (
        _links_to_keys(lake, min_coverage_percent)
        .filter(F.col("shared_values") == child_values)
        .select(*LINK, "child_rows", child_values, parent_values)
        .withColumn("coverage", child_values / parent_values)
    )


def orphan_values(
    lake: Lake, min_match_percent: int = 90, min_coverage_percent: int = 50
) -> DataFrame:
    """Return the child values with no matching parent for each approximate foreign key.

    At least `min_match_percent`, but not all, of the child's non-null rows must match a parent, and
    they must cover at least `min_coverage_percent` of the parent's values.
    """
    lake = lake.gathered()
    matched_rows = F.col("matched_child_rows")
    child_rows = F.col("child_rows")
    partial_links = _links_to_keys(lake, min_coverage_percent).filter(
        (matched_rows < child_rows)
        & (100 * matched_rows >= min_match_percent * child_rows)
    )
    # Read both sides of a link in one scan and compare them in one aggregation.
    both_sides = F.array(
        *(
            F.struct(
                F.col(f"{side}_table").alias("table_name"),
                F.col(f"{side}_column").alias("column_name"),
            )
            for side in ("child", "parent")
        )
    )
    in_parent = F.bool_or(F.col("table_name") == F.col("parent_table"))
    return (
        lake.cells_of(partial_links.select(*LINK, F.inline(both_sides)))
        .filter(F.col("value").isNotNull())
        .groupBy(*LINK, F.col("value").alias("orphan_value"))
        .agg(F.count("*").alias("row_count"), in_parent.alias("in_parent"))
        .filter(~F.col("in_parent"))
        .drop("in_parent")
    )


def _pairs_to_links(classes: ValueClasses, overlaps: DataFrame) -> DataFrame:
    return classes.with_totals(overlaps).withColumnsRenamed(_PARENT_FIRST_RENAMES)


def _links_to_keys(lake: Lake, min_coverage_percent: int) -> DataFrame:
    """Return links to a key column whose child covers at least `min_coverage_percent` of it."""
    classes = ValueClasses.of(lake)
    key_classes = classes.restricted_to(
        classes.totals()
        .join(lake.tables(), TABLE_KEY)
        .filter("distinct_values = present_rows AND record_count - present_rows <= 1")
    )
    overlaps = key_classes.mostly_shared(
        min_coverage_percent / 100, _CROSS_TABLE_CONDITION, second=classes
    )
    return _pairs_to_links(classes, overlaps).filter(
        100 * F.col("shared_values") >= min_coverage_percent * F.col("parent_values")
    )
