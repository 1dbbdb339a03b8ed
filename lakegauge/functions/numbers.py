"""Column expressions for ratios, means and number formatting."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

_BAND_UNITS = (2.0**88, 2.0**66, 2.0**44, 2.0**22, 1.0)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage.

    Divides before multiplying; the order determines the last digit shown in reports.
    """
    return share(numerator, denominator) * 100


def stable_mean(number: Column) -> Column:
    """Compute the mean of finite doubles, avoiding overflow and catastrophic cancellation.

    A naive sum of 2^63, 5 and -2^63 loses the 5. Instead, the integer part of each value is split
    into 22-bit bands whose sums are exact for billions of rows. The band sums are then added from
    most to least significant.
    """
    rounded = [F.rint(number / unit) * (unit / _BAND_UNITS[0]) for unit in _BAND_UNITS]
    total = F.sum(rounded[0])
    for coarse, fine in pairwise(rounded):
        total += F.sum(fine - coarse)
    return F.try_divide(total, F.count(number)) * _BAND_UNITS[0] + F.avg(
        number - F.rint(number)
    )


def decimal_text(number: Column) -> Column:
    """Format a non-negative double with the fewest digits, e.g. 20.0 or 0.00025.

    Values below 0.0001 use scientific notation, e.g. 2.5e-05.
    """
    text = number.cast("string")
    mantissa = F.regexp_extract(text, r"\A(.*?)(?:\.0)?E", 1)
    exponent = F.regexp_extract(text, r"E-([0-9]+)", 1).try_cast("int")
    fixed_point = F.regexp_replace(
        text.try_cast("decimal(38,21)").cast("string"), r"(?<!\.)0+\z", ""
    )
    return (
        F.when(~text.contains("E"), text)
        .when(number < 0.0001, F.format_string("%se-%02d", mantissa, exponent))
        .otherwise(fixed_point)
    )
