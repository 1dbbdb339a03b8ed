"""Strict date and time parsing, independent of the session time zone and parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_KINDS = ("DATE", "DATE_TIME", "TIME")

_DATE_PATTERN = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Inclusive (min, max) range for each field of a declared date format.
_FIELD_RANGES = {
    "yyyy": (1, 9999),
    "MM": (1, 12),
    "dd": (1, 31),
    "HH": (0, 23),
    "mm": (0, 59),
    "ss": (0, 59),
}
_ANY_FIELD = "|".join(_FIELD_RANGES)


def is_date(text: Column) -> Column:
    """Check for a valid calendar date in yyyy-MM-dd format."""
    return text.rlike(rf"\A{_DATE_PATTERN}\z") & _starts_with_valid_date(text)


def is_date_time(text: Column) -> Column:
    """A real moment, written as yyyy-MM-dd HH:mm:ss with up to six optional decimals."""
    return text.rlike(
        rf"\A{_DATE_PATTERN} {_TIME_PATTERN}(?:\.[0-9]{{1,6}})?\z"
    ) & _starts_with_valid_date(text)


def is_time(text: Column) -> Column:
    """Check for a valid time of day in HH:mm:ss format."""
    return text.rlike(rf"\A{_TIME_PATTERN}\z")


def is_usable_format(date_format: Column) -> Column:
    """Check whether a date format is supported.

    yyyy, MM and dd are required; HH, mm and ss are optional. No field may repeat, and all other
    characters must be separators.
    """
    return (
        date_format.rlike(rf"\A(?:{_ANY_FIELD}|[ \-/.:])++\z")
        & date_format.rlike(r"\A(?=.*yyyy)(?=.*MM)(?=.*dd)")
        & ~date_format.rlike(rf"({_ANY_FIELD}).*\1")
    )


def digit_shape(text: Column) -> Column:
    """Replace every digit with 9."""
    return F.translate(text, "012345678", "9" * 9)


def format_shape(date_format: Column) -> Column:
    """Return the `digit_shape` of values that match a supported date format."""
    return F.translate(date_format, "yMdHms", "9" * 6)


def parse_with_format(text: Column, date_format: Column) -> Column:
    """Parse `text` with a supported format that may vary by row; return null on a mismatch.

    Fields are fixed-width, so they are extracted by position instead of building a parser per row.
    """
    shape_matches = digit_shape(text) == format_shape(date_format)
    fields = []
    for symbol, (low, high) in _FIELD_RANGES.items():
        position = F.instr(date_format, symbol)
        digits = F.when(
            position > 0, text.substr(position, F.lit(len(symbol)))
        ).otherwise("0")
        number = digits.try_cast("int")
        fields.append(F.when(number.between(low, high), number))
    return F.when(shape_matches, F.try_make_timestamp_ntz(*fields))


def _starts_with_valid_date(text: Column) -> Column:
    return F.substring(text, 1, 10).try_cast("date").isNotNull()
