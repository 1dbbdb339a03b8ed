"""Encode the traits of a value as a bitmask for type inference.

A column has a trait if all its values do, so `bit_and` summarizes a column of any size in a single
pass with a few bytes of state.
"""

import operator
from collections.abc import Iterable
from enum import IntFlag, auto
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakegauge.functions import dates, values


class Trait(IntFlag):
    """Bit flags for the type properties of a value. A value can have several."""

    NUMBER = auto()
    INTEGER = auto()
    INT32 = auto()
    INT64 = auto()
    UINT64 = auto()
    TRUTH = auto()
    LETTERS = auto()
    DATE = auto()
    DATE_TIME = auto()
    TIME = auto()


_ANY_INTEGER = Trait.NUMBER | Trait.INTEGER
_LONG_INTEGER = _ANY_INTEGER | Trait.INT64 | Trait.UINT64
_TRAIT_PREDICATES = {
    Trait.NUMBER: values.is_number,
    Trait.INT32: lambda v: values.is_integer(v)
    & values.is_in_range(v, values.INT32_RANGE),
    Trait.INT64: lambda v: values.is_integer(v)
    & values.is_in_range(v, values.INT64_RANGE),
    Trait.TRUTH: values.is_truth_value,
    Trait.DATE: dates.is_date,
    Trait.DATE_TIME: dates.is_date_time,
    Trait.TIME: dates.is_time,
}


def value_traits(text: Column) -> Column:
    """Return the trait bitmask of a non-null value.

    Length and first-character checks run first, so most values are tested against only one regex.
    """
    byte_length = F.octet_length(text)
    may_be_infinity = text.startswith("i") | text.startswith("I")
    word_traits = (
        _trait_flag(values.is_alphabetic(text), Trait.LETTERS)
        + _trait_flag(
            byte_length.between(4, 5) & values.is_truth_value(text), Trait.TRUTH
        )
        + _trait_flag(may_be_infinity & values.is_number(text), Trait.NUMBER)
    )
    time_traits = F.when(
        byte_length == 8, _trait_flag(dates.is_time(text), Trait.TIME)
    ).otherwise(_trait_flag(dates.is_date_time(text), Trait.DATE_TIME))
    integer_traits = (
        F.lit(int(_ANY_INTEGER))
        + _trait_flag(values.is_in_range(text, values.INT32_RANGE), Trait.INT32)
        + _trait_flag(values.is_in_range(text, values.INT64_RANGE), Trait.INT64)
        + _trait_flag(values.is_in_range(text, values.UINT64_RANGE), Trait.UINT64)
    )
    return (
        # Digits, signs, the decimal point and whitespace all sort before letters.
        F.when(text >= "A", word_traits)
        .when(text.contains(":"), time_traits)
        .when(text.contains("."), _trait_flag(values.is_number(text), Trait.NUMBER))
        .when(
            (byte_length <= 9) & text.rlike(r"\A[0-9]++\z"),
            int(_LONG_INTEGER | Trait.INT32),
        )
        .when((byte_length == 10) & dates.is_date(text), int(Trait.DATE))
        .when(
            text.rlike(r"\A(?:[3-9][0-9]{9}|[1-9][0-9]{10,17})\z"), int(_LONG_INTEGER)
        )
        .when(values.is_integer(text), integer_traits)
        .otherwise(_trait_flag(values.is_number(text), Trait.NUMBER))
    )


def lacks_trait(
    text: Column, required_mask: Column, candidate_traits: Iterable[Trait]
) -> Column:
    """Check whether a value is missing any trait in `required_mask`. Returns false for null.

    The mask must be a subset of `candidate_traits`. Only the predicates it selects are evaluated.
    """
    failures = (
        (required_mask.bitwiseAND(int(trait)) != 0)
        & ~F.coalesce(_TRAIT_PREDICATES[trait](text), F.lit(False))
        for trait in dict.fromkeys(candidate_traits)
    )
    return text.isNotNull() & reduce(operator.or_, failures)


def has_trait(trait: Trait) -> Column:
    """Check whether the `traits` bitmask column has any of the flags in `trait` set."""
    return F.col("traits").bitwiseAND(int(trait)) != 0


def date_kind() -> Column:
    """Return DATE, DATE_TIME, TIME or null based on the `traits` bitmask column."""
    return F.coalesce(
        *(F.when(has_trait(Trait[kind]), kind) for kind in dates.DATE_KINDS)
    )


def _trait_flag(condition: Column, trait: Trait) -> Column:
    return F.when(condition, int(trait)).otherwise(0)
