"""Classify and parse raw cell values as missing, numeric, boolean or alphabetic."""

import string
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values. Matching is case-sensitive and against the entire cell.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
NUMBER_PATTERN = r"(?i)\A\s*+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)\s*+\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
LETTERS_PATTERN = r"\A\p{L}++\z"

INT32_RANGE = (-(2**31), 2**31 - 1)
INT64_RANGE = (-(2**63), 2**63 - 1)
UINT64_RANGE = (0, 2**64 - 1)


def is_present(text: Column) -> Column:
    """Return a filter condition that excludes nulls and null tokens."""
    return ~text.isin(*NULL_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return F.when(is_present(text), text)


def is_integer(text: Column) -> Column:
    """Check for an integer of any length, allowing a sign and surrounding whitespace."""
    return text.rlike(INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Check for an integer, decimal or infinity.

    Stricter than a cast, which also accepts `1d` and `0x1p3`.
    """
    return text.rlike(NUMBER_PATTERN)


def is_truth_value(text: Column) -> Column:
    """Check whether the value is exactly `true` or `false` (case-insensitive)."""
    return text.rlike(BOOLEAN_PATTERN)


def is_alphabetic(text: Column) -> Column:
    """Check whether the value is non-empty and contains only Unicode letters."""
    return text.rlike(LETTERS_PATTERN)


def is_in_range(integer_text: Column, bounds: tuple[int, int]) -> Column:
    """Check whether an integer is within the inclusive bounds; null if it overflows decimal(36,0).

    Compares the distance from the range's midpoint so that the text is parsed only once.
    """
    low, high = map(Decimal, bounds)
    distance = F.abs(integer_text.try_cast("decimal(36,0)") - F.lit((low + high) / 2))
    return distance <= F.lit((high - low) / 2)


def parse_number(text: Column) -> Column:
    """Parse text to the nearest double, or null if it is not a number.

    Overflow yields infinity, and -0.0 is normalized to 0.0.
    """
    return F.when(is_number(text), text.try_cast("double") + 0.0)


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def join_form(text: Column) -> Column:
    """Normalize a join key: trim spaces, lowercase ASCII and strip leading zeros from numbers."""
    trimmed = F.trim(text)
    is_zero_padded = trimmed.startswith("0") & trimmed.rlike(r"\A[0-9]++\z")
    return (
        F.when(is_zero_padded, F.regexp_replace(trimmed, r"\A0+(?=[0-9])", ""))
        .when(F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed))
        .otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    )


def value_pattern(text: Column) -> Column:
    """Return a value's pattern, with `A` for each run of letters and `9` for each run of digits."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}++", "A"), "[0-9]++", "9")
