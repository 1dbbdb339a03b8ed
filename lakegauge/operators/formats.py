"""Infer undeclared formats: the date format of a column and the field delimiter of a file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions import csv_text
from lakegauge.functions.dates import digit_shape, format_shape, parse_with_format
from lakegauge.functions.numbers import share
from lakegauge.lake import COLUMN_KEY, COLUMN_HASH_KEY, Lake

DAY_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyyMMdd",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "dd.MM.yyyy",
)
DATE_FORMATS = tuple(
    day_format + time_format
    for day_format in DAY_FORMATS
    for time_format in ("", " HH:mm", " HH:mm:ss")
)
PLAUSIBLE_YEARS = (1800, 2199)
ALTERNATIVE_DELIMITERS = (";", "\t", "|")

# The delimiter is not known yet, so treat any pair of quotes as a quoted field.
_QUOTED_PATTERN = r'"[^"]*+"'
_HEADER_PATTERN = rf"\A(?:[ \t]*+[\r\n])*+((?:{_QUOTED_PATTERN}|[^\r\n])*+)"


def infer_date_formats(
    lake: Lake, formats: Sequence[str] = DATE_FORMATS, min_percent: int = 90
) -> DataFrame:
    """Return the columns where one of `formats` parses at least `min_percent` of non-null rows.

    The format that parses the most rows is selected, with ties broken by order in `formats`.
    `is_ambiguous` flags a tie, e.g. when a column has no day above 12. All valid dates count,
    including 9999-12-31. To avoid mistaking IDs for dates, a digits-only format is eligible only
    if most of its parsed years are plausible.
    """
    value = F.col("value")
    date_format = F.col("date_format")
    formats_by_shape = (
        lake.files.sparkSession.range(1)
        .select(F.posexplode(F.lit(list(formats))).alias("preference", "date_format"))
        .groupBy(format_shape(date_format).alias("shape"))
        .agg(F.collect_list(F.struct("preference", date_format)).alias("formats"))
    )
    is_date_candidate = (value < "A") & F.octet_length(value).isin(
        *set(map(len, formats))
    )
    parsed = F.col("parsed")
    is_eligible = date_format.rlike("[^A-Za-z]") | (
        2 * F.col("plausible_rows") > F.col("parsed_rows")
    )
    format_stats = F.struct(
        "parsed_rows", -F.col("preference"), date_format, "earliest", "latest"
    )
    best, second_best = (F.get("trials", index) for index in (0, 1))
    return (
        lake.values()
        .withColumn("shape", F.when(is_date_candidate, digit_shape(value)))
        .join(F.broadcast(formats_by_shape), "shape", "left")
        .select(
            *COLUMN_HASH_KEY,
            value,
            F.posexplode_outer("formats").alias("trial_no", "format"),
        )
        .withColumn("parsed", parse_with_format(value, F.col("format.date_format")))
        .groupBy(*COLUMN_HASH_KEY, "format.preference", "format.date_format")
        .agg(
            F.count_if(F.zeroifnull("trial_no") == 0).alias("rows"),
            F.count(parsed).alias("parsed_rows"),
            F.count_if(F.year(parsed).between(*PLAUSIBLE_YEARS)).alias(
                "plausible_rows"
            ),
            F.min(parsed).alias("earliest"),
            F.max(parsed).alias("latest"),
        )
        .groupBy(*COLUMN_HASH_KEY)
        .agg(
            F.sum("rows").alias("present_rows"),
            F.sort_array(
                F.collect_list(F.when(is_eligible, format_stats)), asc=False
            ).alias("trials"),
        )
        .filter(100 * best["parsed_rows"] >= min_percent * F.col("present_rows"))
        .transform(lake.named)
        .select(
            *COLUMN_KEY,
            "present_rows",
            *(
                best[name].alias(name)
                for name in ("parsed_rows", "date_format", "earliest", "latest")
            ),
            best["parsed_rows"]
            .eqNullSafe(second_best["parsed_rows"])
            .alias("is_ambiguous"),
        )
    )


def detect_wrong_delimiters(
    files: DataFrame, delimiters: Sequence[str] = ALTERNATIVE_DELIMITERS
) -> DataFrame:
    """Return the files that are not comma-delimited, given their `file_path` and `file_bytes`.

    Parsing these files with commas yields malformed records or a meaningless profile. `delimiter`
    is the most frequent unquoted delimiter in the header, and must occur more often than commas.
    `field_count` is the number of header fields using that delimiter, and `fitting_share` is the
    fraction of records with the same field count.
    """

    def count_in_header(delimiter: str) -> Column:
        return F.length("header") - F.length(F.replace("header", F.lit(delimiter)))

    text = csv_text.decode(F.col("file_bytes"), F.lit(csv_text.UTF_8), F.lit(True))
    delimiter_counts = (
        F.struct(count_in_header(delimiter), F.lit(delimiter))
        for delimiter in delimiters
    )
    most_frequent = F.array(F.array_max(F.array(*delimiter_counts)))
    # Swap the delimiter and the comma so the default CSV dialect parses the file correctly.
    swapped_texts = (
        F.when(
            F.col("delimiter") == delimiter,
            F.translate("text", f"{delimiter},", f",{delimiter}"),
        )
        for delimiter in delimiters
    )
    record_widths = F.transform(
        csv_text.split_records(F.coalesce(*swapped_texts)), csv_text.field_count
    )
    field_count = F.get("widths", 0)
    record_count = F.size("widths").cast("long") - 1
    matching_count = record_count - F.size(F.array_remove("widths", field_count))
    return (
        files.select("file_path", text.alias("text"))
        .withColumn(
            "header",
            F.regexp_replace(
                F.regexp_extract("text", _HEADER_PATTERN, 1), _QUOTED_PATTERN, ""
            ),
        )
        .select("*", F.inline(most_frequent).alias("marks", "delimiter"))
        .filter(F.col("marks") > count_in_header(","))
        .withColumn("widths", record_widths)
        .select(
            "file_path",
            "delimiter",
            field_count.alias("field_count"),
            record_count.alias("record_count"),
            share(matching_count, record_count).alias("fitting_share"),
        )
    )
