"""Read CSV files with an undeclared delimiter and encoding, such as files sent by partners.

Swapping a file's delimiter with the comma converts it to the standard CSV dialect. This lets the
standard reader evaluate each candidate delimiter on the whole file. The swap is reversed in the
parsed values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions import csv_text
from lakegauge.functions.arrays import bind_once
from lakegauge.lake import Lake
from lakegauge.sources.csv_files import StoredScan

DELIMITERS = (",", ";", "\t", "|")


class SniffedScan:
    """Parse files given as `file_path` and `file_bytes`, detecting the dialect of each file.

    The encoding is UTF-8 if the bytes are valid UTF-8, otherwise Latin-1. The `DELIMITERS` that
    split the header are ranked by the fraction of records matching the header's field count. Ties
    are broken by whether the file parses, then by highest column count, then by order in
    `DELIMITERS`. If no delimiter splits the header, the comma is used.
    """

    def __init__(self, files: DataFrame):
        content = F.coalesce("file_bytes", F.lit(b""))
        is_utf8 = F.is_valid_utf8(content.cast("string"))
        encoding = (
            F.when(is_utf8, csv_text.UTF_8)
            .otherwise(csv_text.LATIN_1)
            .alias("encoding")
        )
        content_df = files.select("file_path", content.alias("content"), encoding)
        text = csv_text.decode(F.col("content"), F.col("encoding"), F.lit(True))
        best_score = F.array_max(
            F.array(*(_score_delimiter(F.col("text"), sep) for sep in DELIMITERS))
        )
        normalized_bytes = (
            _swap_delimiter_with_comma(F.col("text"), F.col("delimiter"))
            .cast("binary")
            .alias("file_bytes")
        )
        self._scan = StoredScan(
            content_df.withColumn("text", text)
            .withColumn("delimiter", F.coalesce(best_score["delimiter"], F.lit(",")))
            .select("file_path", "encoding", "delimiter", normalized_bytes)
        )

    def rejects(self) -> DataFrame:
        """Return `file_path` and `status` for each file that is empty or malformed in its dialect."""
        return self._scan.rejects()

    def lake(self) -> Lake:
        """Return a `Lake` of the readable files, with their detected `encoding` and `delimiter`."""

        def restore_delimiters(array_col: str) -> Column:
            return F.transform(
                array_col,
                lambda item: _swap_delimiter_with_comma(item, F.col("delimiter")),
            )

        normalized_lake = self._scan.lake()
        records = normalized_lake.records_with(
            normalized_lake.files.select("file_id", "delimiter")
        )
        return Lake(
            normalized_lake.files.withColumn(
                "column_names", restore_delimiters("column_names")
            ),
            records.withColumn("field_values", restore_delimiters("field_values")).drop(
                "delimiter"
            ),
            normalized_lake.record_counts,
        )


def _score_delimiter(text: Column, delimiter: str) -> Column:
    """Score a delimiter (higher is better), or return null if it does not split the header."""

    def build_score(records: Column, field_counts: Column) -> Column:
        column_count = F.get(field_counts, 0)
        has_unclosed_quote = csv_text.has_unclosed_quote(
            F.try_element_at(records, F.lit(-1))
        )
        criteria = {
            "fitting_share": 1
            - F.size(F.array_remove(field_counts, column_count)) / F.size(field_counts),
            "is_readable": (F.array_max(field_counts) == column_count)
            & ~has_unclosed_quote,
            "columns": column_count,
            "preference": F.lit(-DELIMITERS.index(delimiter)),
            "delimiter": F.lit(delimiter),
        }
        return F.when(
            column_count > 1,
            F.struct(*(expr.alias(name) for name, expr in criteria.items())),
        )

    def score_records(records: Column) -> Column:
        field_counts = F.transform(records, csv_text.field_count)
        return bind_once(field_counts, lambda counts: build_score(records, counts))

    records = csv_text.split_records(_swap_delimiter_with_comma(text, F.lit(delimiter)))
    return F.when(text.contains(delimiter), bind_once(records, score_records))


def _swap_delimiter_with_comma(text: Column, delimiter: Column) -> Column:
    other_delimiters = (sep for sep in DELIMITERS if sep != ",")
    swaps = (
        F.when(delimiter == sep, F.translate(text, f"{sep},", f",{sep}"))
        for sep in other_delimiters
    )
    return F.coalesce(*swaps, text)
