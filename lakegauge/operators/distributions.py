"""Exact value distributions for each column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.numbers import stable_mean
from lakegauge.functions.traits import Trait, has_trait, lacks_trait, value_traits
from lakegauge.functions.values import parse_number, is_finite, value_pattern
from lakegauge.lake import COLUMN_KEY, COLUMN_HASH_KEY, FILE_COLUMN_KEY, Lake
from lakegauge.toolkit.ordering import top_n_per_group, with_running_total
from lakegauge.toolkit.scratch import materialize

QUARTILES = (25, 50, 75)
BRACKET_ACCURACY = 2000
CHECKED_TYPE_TRAITS = (Trait.NUMBER, Trait.DATE, Trait.DATE_TIME, Trait.TIME)


def top_values(lake: Lake, n: int = 10) -> DataFrame:
    """Return each column's `n` most frequent values, with their share of its non-null rows."""
    counts = lake.value_counts()
    totals = counts.groupBy(*COLUMN_HASH_KEY).agg(
        F.sum("row_count").alias("present_rows")
    )
    top = top_n_per_group(
        counts, COLUMN_HASH_KEY, [F.desc("row_count"), "value"], n, "value_rank"
    )
    return lake.named(top.join(totals, COLUMN_HASH_KEY)).select(
        *COLUMN_KEY,
        "value_rank",
        F.col("value").alias("cell_value"),
        "row_count",
        (F.col("row_count") / F.col("present_rows")).alias("row_share"),
    )


def top_patterns(lake: Lake, n: int = 5) -> DataFrame:
    """Return each column's `n` most frequent value patterns, with min and max value lengths."""
    patterns = (
        lake.values()
        .groupBy(*COLUMN_HASH_KEY, value_pattern(F.col("value")).alias("value_pattern"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    order_by = [F.desc("row_count"), "value_pattern"]
    return lake.named(
        top_n_per_group(patterns, COLUMN_HASH_KEY, order_by, n, "pattern_rank")
    ).select(
        *COLUMN_KEY,
        "pattern_rank",
        "value_pattern",
        "row_count",
        "min_length",
        "max_length",
    )


def numeric_columns(lake: Lake, *aggregates: Column) -> DataFrame:
    """Compute `aggregates` over the `finite` values of each all-numeric column that has any."""
    number = F.col("number")
    return lake.named(
        lake.values()
        .withColumn("number", parse_number(F.col("value")))
        .select(
            *COLUMN_HASH_KEY, number, F.when(is_finite(number), number).alias("finite")
        )
        .groupBy(*COLUMN_HASH_KEY)
        .agg(
            F.count("finite").alias("finite_rows"),
            (F.count(number) - F.count("finite")).alias("infinite_rows"),
            F.bool_and(number.isNotNull()).alias("only_numbers"),
            *aggregates,
        )
        .filter("only_numbers AND finite_rows > 0")
        .drop("only_numbers")
    )


def numeric_summary(
    lake: Lake, percentiles: Sequence[int] = QUARTILES, accuracy: int = BRACKET_ACCURACY
) -> DataFrame:
    """Compute the min, max, mean and exact quantiles (`p25` etc.) of each numeric column.

    Avoids a full sort. The first pass brackets each quantile using a sketch with bounded rank
    error; the second counts the rows below the bracket and ranks only the few inside it.
    `accuracy` controls the bracket width and does not affect the result.
    """
    finite = F.col("finite")
    margin = 2 / accuracy
    bounds = [
        min(max(p / 100 + offset, 0.0), 1.0)
        for p in percentiles
        for offset in (-margin, margin)
    ]
    summary = numeric_columns(
        lake,
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        stable_mean(finite).alias("mean_value"),
        F.percentile_approx(finite, bounds, accuracy).alias("borders"),
    )
    summary = materialize(summary, "numeric-columns")
    return summary.drop("borders").join(
        _quantiles_in_brackets(lake, summary, percentiles), COLUMN_KEY
    )


def find_type_outliers(lake: Lake, min_percent: int = 90) -> DataFrame:
    """Find values that do not match their column's dominant type: number, date, datetime or time.

    A column qualifies if at least `min_percent`, but not all, of its non-null rows are of one type.
    Each outlier is reported with the first file and row where it occurs.
    """
    value = F.col("value")

    def match_dominant_type(trait: Trait) -> Column:
        matched = F.sum(F.when(has_trait(trait), F.col("count")))
        total = F.sum("count")
        type_info = F.struct(
            F.lit(trait.name).alias("expected_kind"), F.lit(int(trait)).alias("trait")
        )
        return F.when(
            (matched < total) & (100 * matched >= min_percent * total), type_info
        )

    mixed_type_columns = lake.named(
        lake.values()
        .groupBy(*COLUMN_HASH_KEY, value_traits(value).alias("traits"))
        .count()
        .groupBy(*COLUMN_HASH_KEY)
        .agg(F.coalesce(*map(match_dominant_type, CHECKED_TYPE_TRAITS)).alias("nearly"))
        .filter(F.col("nearly").isNotNull())
    ).select(*COLUMN_KEY, "nearly.*")
    file_columns = lake.file_columns().select(
        *FILE_COLUMN_KEY, *COLUMN_KEY, "file_name"
    )
    first_occurrence = F.min(F.struct("file_name", "row_no"))
    return (
        lake.cells_at(file_columns.join(mixed_type_columns, COLUMN_KEY))
        .filter(lacks_trait(value, F.col("trait"), CHECKED_TYPE_TRAITS))
        .groupBy(*COLUMN_KEY, value.alias("bad_value"), "expected_kind")
        .agg(
            F.count("*").alias("row_count"),
            first_occurrence["file_name"].alias("first_file_name"),
            first_occurrence["row_no"].alias("first_row_no"),
        )
    )


def _quantiles_in_brackets(
    lake: Lake, summary: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    brackets = F.array(
        *(
            F.struct(
                F.lit(percentile).alias("percent"),
                F.expr(f"(finite_rows * {percentile:d} + 99) div 100").alias("rank"),
                F.col("borders")[2 * i].alias("low"),
                F.col("borders")[2 * i + 1].alias("high"),
            )
            for i, percentile in enumerate(percentiles)
        )
    )
    number = F.col("number")
    quantile_key = [*COLUMN_KEY, "percent", "rank"]
    # Group the finite values below a bracket under null, which sorts first.
    counts = (
        lake.cells_of(summary.select(*COLUMN_KEY, brackets.alias("brackets")))
        .withColumn("number", F.col("value").try_cast("double") + 0.0)
        .select(*COLUMN_KEY, number, F.inline("brackets"))
        .filter((number <= F.col("high")) & is_finite(number))
        .groupBy(*quantile_key, F.when(number >= F.col("low"), number).alias("number"))
        .count()
    )

    def get_quantile(percentile: int) -> Column:
        quantile = F.min(F.when(F.col("percent") == percentile, F.array(number)))[0]
        return F.coalesce(
            quantile, F.raise_error("A quantile lies outside its bracket")
        )

    ranked = with_running_total(
        counts, quantile_key, ["number"], F.col("count"), "rows_below"
    )
    reaches_rank = F.col("rows_below") + F.col("count") >= F.col("rank")
    return (
        ranked.withColumn("percent", F.when(reaches_rank, F.col("percent")))
        .groupBy(*COLUMN_KEY)
        .agg(
            *(
                get_quantile(percentile).alias(f"p{percentile}")
                for percentile in percentiles
            )
        )
    )
