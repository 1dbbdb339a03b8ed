"""Pure-Python reference implementations of CSV parsing, type inference and column statistics."""

import re
from datetime import datetime
from decimal import Decimal

NULL_TOKENS = set(
    "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a"
    "|nan|null".split("|")
)
WHITESPACE = " \t\n\r\f\v"
STATISTICS = (
    "data_type distinct_row_count null_row_count all_numeric all_alphabet primary_key "
    "is_date_column is_length_uniform type_length"
).split()


def clean(value):
    return None if value in NULL_TOKENS else value


def parse_csv(content, encoding="utf-8"):
    """Parse CSV bytes and return the parse status, header and raw records."""
    try:
        text = (content or b"").decode("utf-8-sig" if encoding == "utf-8" else encoding)
    except UnicodeDecodeError:
        return "undecodable", None, None
    records = []
    fields = []
    field = []
    state = "start"
    is_blank = True
    for char in text + "\n":
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                field.append(char)
        elif char in "\r\n":
            if not is_blank:
                records.append([*fields, "".join(field)])
            fields = []
            field = []
            state = "start"
            is_blank = True
        elif char == ",":
            fields = [*fields, "".join(field)]
            field = []
            state = "start"
            is_blank = False
        elif char == '"' and state != "plain":
            field += ['"'] if state == "closed" else []
            state, is_blank = "quoted", False
        else:
            field.append(char)
            state = "plain"
            is_blank = is_blank and char in " \t"
    if state == "quoted":
        return "malformed", None, None
    if not records:
        return "empty", None, None
    if any(len(record) > len(records[0]) for record in records):
        return "malformed", None, None
    return "ok", records[0], records[1:]


def column_names(header):
    names = [name or f"Unnamed: {index}" for index, name in enumerate(header)]
    for index, name in enumerate(names):
        if name in names[:index]:
            suffix = 1
            while f"{name}.{suffix}" in names:
                suffix += 1
            names[index] = f"{name}.{suffix}"
    return names


def fit(fields, width):
    """Replace null tokens with None and pad or truncate the record to `width` fields."""
    return [clean(value) for value in fields[:width]] + [None] * (width - len(fields))


def integer(value):
    stripped = value.strip(WHITESPACE)
    return Decimal(stripped) if re.fullmatch("[+-]?[0-9]+", stripped) else None


def number(value):
    stripped = value.strip(WHITESPACE)
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return (
        float(stripped) + 0.0
        if re.fullmatch(pattern, stripped, re.IGNORECASE | re.ASCII)
        else None
    )


def is_integer_in_range(value, low, high):
    return integer(value) is not None and low <= integer(value) < high


def is_int32(value):
    return is_integer_in_range(value, -(2**31), 2**31)


def is_int64(value):
    return is_integer_in_range(value, -(2**63), 2**63)


def is_number(value):
    return number(value) is not None


def is_truth(value):
    return value.isascii() and value.lower() in ("true", "false")


def parse_datetime(value, date_format):
    field_names = {
        "yyyy": "year",
        "MM": "month",
        "dd": "day",
        "HH": "hour",
        "mm": "minute",
        "ss": "second",
    }
    pattern = re.sub(
        "|".join(field_names),
        lambda token: f"(?P<{field_names[token[0]]}>[0-9]{{{len(token[0])}}})",
        re.escape(date_format),
    )
    match = re.fullmatch(pattern, value)
    try:
        return match and datetime(
            **{name: int(text) for name, text in match.groupdict().items()}
        )
    except ValueError:
        return None


def date_kind(value):
    if parse_datetime(value, "yyyy-MM-dd"):
        return "DATE"
    if parse_datetime(re.sub(r"\.[0-9]{1,6}\Z", "", value), "yyyy-MM-dd HH:mm:ss"):
        return "DATE_TIME"
    return "TIME" if parse_datetime("20000101" + value, "yyyyMMddHH:mm:ss") else None


def present(values):
    return [value for value in values if value is not None]


def column_date_kind(values):
    distinct = set(present(values))
    kind = date_kind(min(distinct)) if distinct else None
    return (
        kind if kind and all(date_kind(value) == kind for value in distinct) else None
    )


def data_type(values):
    non_null = set(present(values))
    has_no_nulls = None not in values
    if not values:
        return "VARCHAR"
    if not non_null:
        return "float64"
    if has_no_nulls and all(map(is_int64, non_null)):
        return "int64"
    if has_no_nulls and all(is_integer_in_range(value, 0, 2**64) for value in non_null):
        return "uint64"
    if all(integer(value) is not None for value in non_null) and not all(
        map(is_int64, non_null)
    ):
        return "VARCHAR"
    if all(map(is_number, non_null)):
        return "float64"
    if all(map(is_truth, non_null)):
        return "bool" if has_no_nulls else "BOOLEAN"
    return "VARCHAR"


def cast_value(value, dtype):
    if value is None or dtype == "VARCHAR":
        return value
    if dtype in ("bool", "BOOLEAN"):
        return value.lower() == "true"
    return number(value) if dtype == "float64" else int(integer(value))


def compute_statistics(values):
    """Return a column's statistics, keyed by the names in `STATISTICS`."""
    dtype = data_type(values)
    non_null = present(values)
    distinct_count = len({cast_value(value, dtype) for value in set(values)})
    lengths = set(map(len, non_null))
    stats = [
        dtype,
        distinct_count,
        len(values) - len(non_null),
        not values
        or (None not in values and dtype in ("int64", "uint64", "float64", "bool")),
        not non_null
        or (dtype == "VARCHAR" and all(value.isalpha() for value in non_null)),
        distinct_count == len(values),
        column_date_kind(values) is not None,
        dtype == "VARCHAR" and len(lengths) == 1,
        max(lengths, default=0),
    ]
    return dict(zip(STATISTICS, stats, strict=True))
