"""Validate a lake's values against the types, lengths and formats declared in a manifest.

Rules are joined onto the records in place, so no values are shuffled. Nulls never violate a rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.dates import is_usable_format, parse_with_format
from lakegauge.functions.traits import Trait, lacks_trait, value_traits
from lakegauge.functions.values import INT32_RANGE
from lakegauge.lake import COLUMN_KEY, TABLE_KEY, Lake, field_at, collect_sorted_list
from lakegauge.toolkit.scratch import materialize

# The trait a value must have for each declared type. Unlisted types accept any value.
REQUIRED_TRAITS = {
    "INT": Trait.INT32,
    "BIGINT": Trait.INT64,
    "DECIMAL": Trait.NUMBER,
    "DOUBLE": Trait.NUMBER,
    "BOOLEAN": Trait.TRUTH,
}

_UNLIMITED_LENGTH = INT32_RANGE[1]


def check_declarations(lake: Lake, manifest: DataFrame) -> DataFrame:
    """Count type and length violations for each manifest line whose column is in the lake."""
    value, row_count = F.col("value"), F.col("count")
    matched_traits = F.when(
        F.col("demanded") != 0, value_traits(value).bitwiseAND(F.col("demanded"))
    )
    # Pre-aggregate so each cell is evaluated once, however many lines declare its column.
    cell_counts = (
        lake.cells_of(_strictest_column_rules(manifest))
        .filter(value.isNotNull())
        .groupBy(
            *COLUMN_KEY, matched_traits.alias("met"), F.length(value).alias("length")
        )
        .count()
    )
    lines = _line_rules(manifest)
    rule_key = [*COLUMN_KEY, "demanded", "max_length"]
    is_type_violation = F.col("met").bitwiseAND(F.col("demanded")) != F.col("demanded")
    results = (
        cell_counts.join(lines.select(*rule_key).distinct(), COLUMN_KEY)
        .groupBy(*rule_key)
        .agg(
            F.sum(row_count).alias("present_rows"),
            F.sum(F.when(is_type_violation, row_count)).alias("type_violations"),
            F.sum(F.when(F.col("length") > F.col("max_length"), row_count)).alias(
                "length_violations"
            ),
            F.max("length").alias("longest"),
        )
    )
    conforms = F.col("type_violations") + F.col("length_violations") == 0
    return _join_results_to_lines(lake, lines, results, rule_key).withColumn(
        "conforms", conforms
    )


def check_date_formats(lake: Lake, manifest: DataFrame) -> DataFrame:
    """Compute the parsed row count and date range for each line with a usable date format."""
    formats = manifest.select(
        "line_no",
        *COLUMN_KEY,
        F.coalesce("date_format", "date_time_format").alias("format"),
    ).filter(is_usable_format(F.col("format")))
    rule_key = [*COLUMN_KEY, "format"]
    results = (
        lake.cells_of(formats.select(*rule_key).distinct())
        .withColumn("moment", parse_with_format(F.col("value"), F.col("format")))
        .groupBy(*rule_key)
        .agg(
            F.count("value").alias("present_rows"),
            F.count("moment").alias("parsed_rows"),
            F.min("moment").alias("earliest"),
            F.max("moment").alias("latest"),
        )
    )
    all_parsed = (F.col("parsed_rows") == F.col("present_rows")) & (
        F.col("parsed_rows") > 0
    )
    return _join_results_to_lines(lake, formats, results, rule_key).select(
        "line_no",
        *COLUMN_KEY,
        "present_rows",
        "parsed_rows",
        all_parsed.alias("is_date_column"),
        "earliest",
        "latest",
    )


def check_records(lake: Lake, manifest: DataFrame) -> DataFrame:
    """Return every record unchanged, with its invalid columns and an `accepted` flag.

    `bad_type_columns` and `bad_length_columns` are in header order.
    """
    rule = F.struct("column_no", "column_name", "demanded", "max_length")
    file_rules = (
        lake.file_columns()
        .join(_restrictive_rules(manifest), COLUMN_KEY)
        .groupBy("file_id")
        .agg(collect_sorted_list(rule, "column_no").alias("rules"))
    )
    files_with_rules = lake.files.select("file_id", *TABLE_KEY).join(
        file_rules, "file_id", "left"
    )

    def find_invalid_columns(violates, rule_field: str) -> Column:
        def is_violated(rule: Column) -> Column:
            return violates(field_at(rule["column_no"]), rule[rule_field])

        return F.coalesce(F.filter("rules", is_violated)["column_name"], F.array())

    validated = lake.records_with(materialize(files_with_rules, "rules")).select(
        "file_id",
        "row_no",
        *TABLE_KEY,
        "field_values",
        find_invalid_columns(_violates_type, "demanded").alias("bad_type_columns"),
        find_invalid_columns(_violates_length, "max_length").alias(
            "bad_length_columns"
        ),
    )
    violation_count = F.size("bad_type_columns") + F.size("bad_length_columns")
    return validated.withColumn("accepted", violation_count == 0)


def violation_alerts(lake: Lake, manifest: DataFrame) -> DataFrame:
    """Return the violation count and first invalid value for each affected file and column.

    The lake's records may be a stream, which makes this a streaming aggregation.
    """
    value = F.col("value")
    is_invalid = _violates_length(value, F.col("max_length")) | _violates_type(
        value, F.col("demanded")
    )
    return (
        lake.cells_of(_restrictive_rules(manifest))
        .filter(is_invalid)
        .groupBy("file_id", "column_name", *TABLE_KEY)
        .agg(
            F.count("*").alias("bad_rows"),
            F.min("row_no").alias("first_row_no"),
            F.min_by(value, "row_no").alias("first_bad_value"),
        )
    )


def _line_rules(manifest: DataFrame) -> DataFrame:
    length = F.col("type_length")
    # The regex ignores ASCII case only, whereas upper() would also turn a dotless i into I.
    trait_exprs = (
        F.when(F.col("data_type").rlike(rf"(?i)\A{name}\z"), int(trait))
        for name, trait in REQUIRED_TRAITS.items()
    )
    return manifest.select(
        "line_no",
        *COLUMN_KEY,
        F.coalesce(*trait_exprs, F.lit(0)).alias("demanded"),
        F.when(length > 0, length).otherwise(_UNLIMITED_LENGTH).alias("max_length"),
    )


def _strictest_column_rules(manifest: DataFrame) -> DataFrame:
    """Merge each column's manifest lines into one rule with the strictest constraints."""
    return (
        _line_rules(manifest)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.bit_or("demanded").alias("demanded"),
            F.min("max_length").alias("max_length"),
        )
    )


def _restrictive_rules(manifest: DataFrame) -> DataFrame:
    """Return the column rules that have a type or length constraint."""
    return _strictest_column_rules(manifest).filter(
        f"demanded != 0 OR max_length < {_UNLIMITED_LENGTH}"
    )


def _violates_type(value: Column, demanded: Column) -> Column:
    return lacks_trait(value, demanded, REQUIRED_TRAITS.values())


def _violates_length(value: Column, max_length: Column) -> Column:
    return F.length(value) > max_length


def _join_results_to_lines(
    lake: Lake, lines: DataFrame, results: DataFrame, rule_key: list[str]
) -> DataFrame:
    """Join `results` to the manifest lines whose column exists, filling missing counts with 0."""
    metric_cols = [name for name in results.columns if name not in rule_key]
    matched_lines = lines.join(lake.table_columns(), COLUMN_KEY, "left_semi")
    return (
        matched_lines.join(results, rule_key, "left")
        .select("line_no", *COLUMN_KEY, *metric_cols)
        .fillna(0)
    )
