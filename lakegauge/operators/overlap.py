"""Measure value overlap between columns in different tables of the same schema.

Values are compared as exact strings. For a column pair, `n1` and `n2` are the non-null row counts,
`m` counts the rows of the first column whose value occurs in the second, and `m2` is the reverse.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions.numbers import percentage, share
from lakegauge.functions.values import join_form
from lakegauge.lake import COLUMN_KEY, TABLE_KEY, Lake
from lakegauge.operators.profile import describe_tables
from lakegauge.operators.value_classes import (
    FIRST_SIDE_KEY,
    PAIR_KEY,
    SECOND_SIDE_KEY,
    ValueClasses,
    as_first_side,
    as_second_side,
)
from lakegauge.toolkit.joins import left_join_sparse, tiled_join
from lakegauge.toolkit.measured import materialize_lookup
from lakegauge.toolkit.ordering import top_n_per_group, with_running_total
from lakegauge.toolkit.scratch import materialize

COUNTS = ["n1", "n2", "m", "m2"]
PERCENTAGES = ["forward_matching", "reverse_matching", "reverse_containment"]
COMMON_VALUE_THRESHOLD = 32


def with_percentages(pairs: DataFrame) -> DataFrame:
    """Add the three `PERCENTAGES` columns.

    `forward_matching` is the percentage of the first column's rows found in the second, and
    `reverse_containment` is the reverse. `reverse_matching` divides the first column's matching
    rows by the second column's non-null rows, so it can exceed 100 in many-to-one relationships.
    """
    return pairs.withColumns(
        {
            "forward_matching": percentage("m", "n1"),
            "reverse_matching": percentage("m", "n2"),
            "reverse_containment": percentage("m2", "n2"),
        }
    )


def jaccard() -> Column:
    """Return the Jaccard similarity of the distinct values in a column pair."""
    intersection_size = F.col("shared_values")
    return intersection_size / (
        F.col("distinct1") + F.col("distinct2") - intersection_size
    )


def table_pairs(lake: Lake) -> DataFrame:
    """Count the column pairs and shared column names for each pair of tables in a schema."""
    columns = (
        lake.file_columns().groupBy(*COLUMN_KEY).agg(F.count("*").alias("row_count"))
    )
    name_classes = ValueClasses.of_named(
        columns.withColumn("value", F.col("column_name"))
    )
    table_pair_key = ["schema_name", "first_table", "second_table"]
    shared_names = (
        name_classes.shared()
        .groupBy(*table_pair_key)
        .agg(F.count("*").alias("shared_names"))
    )
    table_widths = materialize(
        lake.files.select(
            *TABLE_KEY, F.explode_outer("column_names").alias("column_name")
        )
        .groupBy(*TABLE_KEY)
        .agg(F.count_distinct("column_name").alias("width")),
        "tables",
    )
    first = table_widths.toDF("schema_name", "first_table", "first_columns")
    second = table_widths.toDF("schema_name", "second_table", "second_columns")
    union_size = (
        F.col("first_columns") + F.col("second_columns") - F.col("shared_names")
    )
    return (
        tiled_join(first, second, ["schema_name"], ["first_table"], ["second_table"])
        .filter("first_table < second_table")
        .join(shared_names, table_pair_key, "left")
        .fillna(0, ["shared_names"])
        .select(
            *table_pair_key,
            "first_columns",
            "second_columns",
            (F.col("first_columns") * F.col("second_columns")).alias("column_pairs"),
            "shared_names",
            share("shared_names", union_size).alias("name_similarity"),
        )
    )


def column_pairs(lake: Lake) -> DataFrame:
    """List the numbered pairs that `compare_columns` would compare, using only the headers."""
    columns = lake.table_columns().withColumn("present_rows", F.lit(0))
    return _numbered_pairs(columns).select(*PAIR_KEY, "comparison_count")


def compare_columns(lake: Lake) -> DataFrame:
    """Compare all column pairs, with or without matches, numbered from 1 in `comparison_count`."""
    classes = ValueClasses.of(lake)
    pairs = _numbered_pairs(_with_present_rows(lake.table_columns(), classes))
    return _with_overlap_metrics(pairs, classes).select(
        *PAIR_KEY, "comparison_count", *COUNTS, *PERCENTAGES
    )


def compare_columns_by_attributes(
    columns: DataFrame, classes: ValueClasses, *attributes: str
) -> DataFrame:
    """Compare all pairs of `columns` with equal `attributes`. The pairs are not numbered."""
    columns_with_counts = materialize(
        _with_present_rows(columns.select(*COLUMN_KEY, *attributes), classes), "columns"
    )
    attribute_aliases = {name: name for name in attributes}
    pairs = tiled_join(
        as_first_side(columns_with_counts, **attribute_aliases, present_rows="n1"),
        as_second_side(columns_with_counts, **attribute_aliases, present_rows="n2"),
        ["schema_name", *attributes],
        FIRST_SIDE_KEY,
        SECOND_SIDE_KEY,
    )
    pair_metrics = _with_overlap_metrics(
        pairs.filter("first_table < second_table"), classes
    )
    return pair_metrics.select(*PAIR_KEY, *attributes, *COUNTS, *PERCENTAGES)


def compare_same_type(lake: Lake) -> DataFrame:
    """Compare all column pairs with the same inferred `data_type`, with or without matches."""
    lake = lake.gathered()
    classes = ValueClasses.of(lake)
    return compare_columns_by_attributes(describe_tables(lake), classes, "data_type")


def find_matching_columns(lake: Lake) -> DataFrame:
    """Return the column pairs that share a value, with row and distinct-value overlap metrics."""
    classes = ValueClasses.of(lake)
    return with_percentages(classes.with_totals(classes.shared())).select(
        *PAIR_KEY,
        *COUNTS,
        *PERCENTAGES,
        "distinct1",
        "distinct2",
        "shared_values",
        jaccard().alias("jaccard"),
    )


def find_top_k_candidates(
    classes: ValueClasses, size: int, widespread: int = COMMON_VALUE_THRESHOLD
) -> DataFrame:
    """Return candidate pairs, with their `shared_values`, for each column's top `size` matches.

    Columns are paired on every value that occurs in at most `widespread` columns. More common
    values, such as 0 and 1, would pair almost all columns. Among columns with the same common
    values, only those with the lowest distinct counts (ties broken by name) can be a top match on
    common values alone.
    """
    different_tables = "first_table != second_table"
    is_rare = F.col("column_count") <= widespread
    rare, common = (
        ValueClasses(classes.members.filter(condition))
        for condition in (is_rare, ~is_rare)
    )
    rare_value_pairs = rare.shared(different_tables)
    if common.members.isEmpty():
        return rare_value_pairs
    rare_value_pairs = materialize(rare_value_pairs, "pairs")

    common_value_sets = common.totals().select(*COLUMN_KEY, "value_set")
    common_value_sets = common_value_sets.join(
        classes.totals().drop("value_set"), COLUMN_KEY
    )
    order_by = ["distinct_values", *COLUMN_KEY]
    # Keep 2 * size candidates, since up to half may belong to the first column's own table.
    top_per_table = top_n_per_group(
        common_value_sets, ["value_set", "table_name"], order_by, size, "rank"
    )
    candidates = top_n_per_group(
        top_per_table, ["value_set"], order_by, 2 * size, "rank"
    )
    common_value_pairs = common.shared(
        different_tables, common.restricted_to(candidates)
    )
    common_value_pairs = common_value_pairs.union(
        common.shared_by(rare_value_pairs)
    ).distinct()
    all_pairs = rare_value_pairs.union(common_value_pairs)
    return all_pairs.groupBy(*PAIR_KEY).agg(
        F.sum("shared_values").alias("shared_values")
    )


def find_best_matches(
    lake: Lake, size: int = 3, widespread: int = COMMON_VALUE_THRESHOLD
) -> DataFrame:
    """Return each column's top `size` matches in other tables, ranked by Jaccard similarity."""
    classes = ValueClasses.of(lake)
    candidate_pairs = find_top_k_candidates(classes, size, widespread)
    scored_pairs = (
        classes.with_totals(candidate_pairs)
        .select(*FIRST_SIDE_KEY, *SECOND_SIDE_KEY[1:], "shared_values", jaccard())
        .toDF(*COLUMN_KEY, "match_table", "match_column", "shared_values", "jaccard")
    )
    order_by = [
        F.desc("jaccard"),
        F.desc("shared_values"),
        "match_table",
        "match_column",
    ]
    return top_n_per_group(
        scored_pairs, COLUMN_KEY, order_by, size, "match_rank"
    ).select(
        *COLUMN_KEY,
        "match_rank",
        "match_table",
        "match_column",
        "shared_values",
        "jaccard",
    )


def find_normalized_matches(lake: Lake) -> DataFrame:
    """Find column pairs with more matches after normalizing padding, case and leading zeros."""
    lake = lake.gathered()
    exact = ValueClasses.of(lake)
    normalized = ValueClasses.of(lake, form=join_form(F.col("value")))
    exact_pairs = (
        exact.shared()
        .select(*PAIR_KEY, "m", "m2")
        .toDF(*PAIR_KEY, "m_exact", "m2_exact")
    )
    improved_pairs = (
        normalized.shared()
        .withColumnsRenamed({"m": "m_normalized", "m2": "m2_normalized"})
        .join(exact_pairs, PAIR_KEY, "left")
        .fillna(0, ["m_exact", "m2_exact"])
        .filter("m_normalized > m_exact OR m2_normalized > m2_exact")
    )
    return exact.with_totals(improved_pairs).select(
        *PAIR_KEY, "n1", "m_exact", "m_normalized", "n2", "m2_exact", "m2_normalized"
    )


def _with_present_rows(columns: DataFrame, classes: ValueClasses) -> DataFrame:
    totals = classes.totals().select(*COLUMN_KEY, "present_rows")
    return columns.join(totals, COLUMN_KEY, "left").fillna(0, ["present_rows"])


def _with_overlap_metrics(pairs: DataFrame, classes: ValueClasses) -> DataFrame:
    overlap_counts = materialize_lookup(classes.shared(), "shared")
    return with_percentages(
        left_join_sparse(pairs, overlap_counts, PAIR_KEY).fillna(0, ["m", "m2"])
    )


def _numbered_pairs(columns: DataFrame) -> DataFrame:
    """Return all pairs, numbered by schema, both table names and both column positions.

    Pair numbers are computed without sorting the pairs, as the sum of three offsets: the pairs of
    all earlier first tables, this first table's pairs with the tables between the two, and the
    pair's row-major position within its table pair. All three are derived from the table widths and
    their running totals.
    """
    columns = materialize(columns, "columns")
    width = F.col("width")
    schema_window = Window.partitionBy("schema_name")
    cumulative_width = F.sum(width).over(schema_window.orderBy("table_name"))
    table_offsets = (
        columns.groupBy(*TABLE_KEY)
        .agg(F.count("*").alias("width"))
        .withColumn("earlier_columns", cumulative_width - width)
        .withColumn(
            "pairs_as_first",
            width * (F.sum(width).over(schema_window) - cumulative_width),
        )
    )
    table_offsets = with_running_total(
        table_offsets, [], TABLE_KEY, F.col("pairs_as_first"), "earlier_pairs"
    )
    columns_with_offsets = materialize(
        columns.join(table_offsets, TABLE_KEY), "columns"
    )

    first = as_first_side(
        columns_with_offsets,
        present_rows="n1",
        column_no="place1",
        width="width1",
        earlier_columns="start1",
        earlier_pairs="earlier_pairs",
    )
    second = as_second_side(
        columns_with_offsets,
        present_rows="n2",
        column_no="place2",
        width="width2",
        earlier_columns="start2",
    )
    pair_number = F.expr(
        "earlier_pairs + width1 * (start2 - start1 - width1) + place1 * width2 + place2 + 1"
    )
    pairs = tiled_join(first, second, ["schema_name"], FIRST_SIDE_KEY, SECOND_SIDE_KEY)
    return pairs.filter("first_table < second_table").withColumn(
        "comparison_count", pair_number
    )
