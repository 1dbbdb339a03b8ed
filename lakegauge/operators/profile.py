"""Column profiles: type, counts, key, and the patterns that all values follow.

Types and flags need no shuffle of values, since each task reduces its cells to a few numbers per
column. Exact distinct counts need one, of each task's distinct values, and it is keyed by value, so
neither a huge file nor a dominant value can overload a task. Small CSV files do without it: they
are moved once, as text, and counted where they arrive.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.traits import Trait, date_kind, has_trait, value_traits
from lakegauge.lake import (
    COLUMN_HASH_KEY,
    FILE_COLUMN_KEY,
    TABLE_KEY,
    Lake,
    explode_columns,
    collect_sorted_list,
)

STATISTICS = [
    "data_type",
    "distinct_row_count",
    "null_row_count",
    "all_numeric",
    "all_alphabet",
    "primary_key",
    "is_date_column",
    "is_length_uniform",
    "type_length",
]

# For each inferred type: the column of `typed_cells` that holds its values, and that column's type.
VALUE_COLUMNS = {
    ("int64",): ("long_value", "long"),
    ("uint64",): ("decimal_value", "decimal(20,0)"),
    ("float64",): ("double_value", "double"),
    ("bool", "BOOLEAN"): ("boolean_value", "boolean"),
    ("VARCHAR",): ("string_value", "string"),
}

_EXACT_DOUBLE_LIMIT = 2.0**53


def describe_files(lake: Lake) -> DataFrame:
    """One row per file and column, with every statistic that needs no distinct count."""
    cells = lake.file_values().withColumn("row_count", F.lit(1))
    return _with_column_statistics(
        _file_columns(lake), _summarize(cells, FILE_COLUMN_KEY), FILE_COLUMN_KEY
    )


def describe_tables(lake: Lake) -> DataFrame:
    """Like `describe_files`, with each table's files taken together."""
    cells = lake.values().withColumn("row_count", F.lit(1))
    return _with_column_statistics(
        lake.sized_columns(), _summarize(cells, COLUMN_HASH_KEY), COLUMN_HASH_KEY
    )


def profile_files(lake: Lake) -> DataFrame:
    """One row per file and column, with the file's own data and all `STATISTICS`."""

    def summarize(part: Lake) -> DataFrame:
        values = part.file_values().groupBy(*FILE_COLUMN_KEY, "value")
        return _summarize_distinct(
            values.agg(F.count("*").alias("row_count")), FILE_COLUMN_KEY
        )

    summaries = reduce(DataFrame.union, map(summarize, lake.parts()))
    return _with_distinct_count(
        _with_column_statistics(_file_columns(lake), summaries, FILE_COLUMN_KEY)
    )


def profile_tables(lake: Lake) -> DataFrame:
    """Like `profile_files`, as if each table were one file; a column a file lacks is null there."""
    summaries = _summarize_distinct(lake.value_counts(), COLUMN_HASH_KEY)
    return _with_distinct_count(
        _with_column_statistics(lake.sized_columns(), summaries, COLUMN_HASH_KEY)
    )


def nest_profiles(
    profiles: DataFrame, keys: Sequence[str], order: str = "column_no"
) -> DataFrame:
    """One row per file, which `keys` must identify, with its profiles listed as `columns`."""
    columns = collect_sorted_list(F.struct("column_name", *STATISTICS), order)
    return profiles.groupBy(*keys).agg(columns.alias("columns"))


def nested_file_profiles(lake: Lake) -> DataFrame:
    """Each file of the lake with its counts and its profiles, in header order, as `columns`."""
    keys = ["file_id", *TABLE_KEY, "file_name", "column_count", "record_count"]
    nested = nest_profiles(profile_files(lake), keys)
    headerless = lake.sized_files().filter(F.col("column_count") == 0)
    return nested.union(headerless.select(*keys, F.array().alias("columns")))


def typed_cells(lake: Lake, file_key: str = "file_id") -> DataFrame:
    """Every cell converted to the type of its column in its own file.

    A value fills one of the `VALUE_COLUMNS`, and a null fills none. `file_key` is the column of
    `lake.files` by which the rows name their file.
    """
    details = ["column_no", "column_name", "data_type"]
    cells = lake.cells_at(describe_files(lake).select(*{"file_id", file_key}, *details))
    converted = (
        F.when(
            F.col("data_type").isin(*data_types), F.col("value").try_cast(kind)
        ).alias(name)
        for data_types, (name, kind) in VALUE_COLUMNS.items()
    )
    return cells.select(file_key, "row_no", *details, *converted)


def _file_columns(lake: Lake) -> DataFrame:
    return explode_columns(lake.sized_files())


def _to_partial_summary(values: DataFrame) -> DataFrame:
    """Each value, with its `row_count`, as the summary of a column that holds nothing else."""
    value = F.col("value")
    return values.withColumns(
        {
            "present_rows": F.col("row_count"),
            "traits": value_traits(value),
            "min_length": F.length(value),
            "max_length": F.length(value),
        }
    )


def _summary_merge_exprs() -> list[Column]:
    return [
        F.sum("present_rows").alias("present_rows"),
        F.bit_and("traits").alias("traits"),
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"),
    ]


def _summarize(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _to_partial_summary(values).groupBy(*keys).agg(*_summary_merge_exprs())


def _summarize_distinct(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Also count the values as texts, as integers and as doubles, as the type is not known yet.

    Only numbers are shuffled again, since all other values of a column fall into one group.
    Integers and doubles differ only beyond 2^53, so only such wide numbers are told apart a third
    time.
    """
    value, number = F.col("value"), F.col("number")
    as_double = F.when(has_trait(Trait.NUMBER), value.try_cast("double") + 0.0).when(
        has_trait(Trait.TRUTH), value.try_cast("boolean").cast("double")
    )
    wide = F.abs(number) >= _EXACT_DOUBLE_LIMIT
    in_64_bits = has_trait(Trait.INT64 | Trait.UINT64)
    wide_integer = F.when(
        wide & in_64_bits, value.try_cast("decimal(20,0)").cast("string")
    )
    return (
        _to_partial_summary(value_counts)
        .withColumn("number", as_double)
        .groupBy(*keys, number, wide_integer)
        .agg(*_summary_merge_exprs(), F.count("*").alias("texts"))
        .groupBy(*keys)
        .agg(
            *_summary_merge_exprs(),
            F.sum("texts").alias("distinct_texts"),
            F.count(number).alias("distinct_integers"),
            (F.count_if(~wide) + F.count_distinct(F.when(wide, number))).alias(
                "distinct_doubles"
            ),
        )
    )


def _with_column_statistics(
    columns: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    no_records = F.col("record_count") == 0
    no_values = F.col("present_rows") == 0
    no_nulls = F.col("present_rows") == F.col("record_count")
    data_type = (
        F.when(no_records, "VARCHAR")
        .when(no_values, "float64")
        .when(no_nulls & has_trait(Trait.INT64), "int64")
        .when(no_nulls & has_trait(Trait.UINT64), "uint64")
        .when(has_trait(Trait.INTEGER) & ~has_trait(Trait.INT64), "VARCHAR")
        .when(has_trait(Trait.NUMBER), "float64")
        .when(has_trait(Trait.TRUTH), F.when(no_nulls, "bool").otherwise("BOOLEAN"))
        .otherwise("VARCHAR")
    )
    is_text = F.col("data_type") == "VARCHAR"
    return (
        columns.join(summaries, list(keys), "left")
        .fillna(0, ["present_rows", "traits", "max_length"])
        .withColumns({"data_type": data_type, "date_kind": date_kind()})
        .withColumns(
            {
                "null_row_count": F.col("record_count") - F.col("present_rows"),
                "all_numeric": no_records | (no_nulls & ~is_text),
                "all_alphabet": no_values | (is_text & has_trait(Trait.LETTERS)),
                "is_date_column": F.col("date_kind").isNotNull(),
                "is_length_uniform": is_text
                & F.col("min_length").eqNullSafe(F.col("max_length")),
                "type_length": F.col("max_length"),
            }
        )
    )


def _with_distinct_count(described: DataFrame) -> DataFrame:
    data_type = F.col("data_type")
    distinct_values = (
        F.when(data_type == "VARCHAR", F.col("distinct_texts"))
        .when(data_type.isin("int64", "uint64"), F.col("distinct_integers"))
        .otherwise(F.col("distinct_doubles"))
    )
    with_null = F.zeroifnull(distinct_values) + (F.col("null_row_count") > 0).cast(
        "long"
    )
    return described.withColumn("distinct_row_count", with_null).withColumn(
        "primary_key", F.col("distinct_row_count") == F.col("record_count")
    )
