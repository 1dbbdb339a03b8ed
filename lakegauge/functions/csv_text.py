"""Column expressions for parsing CSV text.

Fields are comma-delimited, and records end with LF, CRLF or CR. A quote at the start of a field
opens a quoted section that may contain commas, line breaks and doubled quotes; any other quote is
a literal. Lines containing only spaces and tabs are skipped, and values are not trimmed.

All regex quantifiers are possessive, so matching takes linear time and constant stack space
regardless of field length.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

QUOTED_TEXT = r'(?:[^"]++|"")*+'
OPENING_QUOTE = r'(?<![^,\r\n])"'
LITERAL_QUOTE = r'(?<=[^,\r\n])"'
QUOTED_SECTION = rf'{OPENING_QUOTE}{QUOTED_TEXT}"'

_NON_BLANK_LINE_START = r"(?<![^\r\n])(?=[ \t]*+[^\r\n])"
_RECORD = rf'{_NON_BLANK_LINE_START}(?:[^"\r\n]++|{OPENING_QUOTE}{QUOTED_TEXT}"?|")++'
_FIELD = rf'((?:"{QUOTED_TEXT}")?+[^,]*+),'
_QUOTED_FIELD = rf'(?s)\A"({QUOTED_TEXT})"(.*)'


def normalize_encoding(name: str) -> str:
    """Resolve an encoding alias to `UTF_8` or `LATIN_1`."""
    encoding = codecs.lookup(name).name.upper().replace("ISO8859", "ISO-8859")
    if encoding not in (UTF_8, LATIN_1):
        raise ValueError(f"Unsupported encoding {name!r}: use UTF-8 or Latin-1")
    return encoding


def decode(content: Column, encoding: Column, is_file_start: Column) -> Column:
    """Decode bytes to text, or null if invalid. Strips the BOM at the start of a UTF-8 file."""
    has_bom = is_file_start & F.startswith(content, F.lit(codecs.BOM_UTF8))
    without_bom = F.when(
        has_bom, F.substr(content, F.lit(len(codecs.BOM_UTF8) + 1))
    ).otherwise(content)
    return F.when(encoding == LATIN_1, F.decode(content, LATIN_1)).otherwise(
        F.try_validate_utf8(without_bom.cast("string"))
    )


def split_records(text: Column) -> Column:
    """Split text that starts at a record boundary into records.

    An unclosed quote extends to the end of the text.
    """
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    raw_fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def field_count(record: Column) -> Column:
    """Count the fields in a record without materializing them."""
    return F.octet_length(F.regexp_replace(record, rf'"{QUOTED_TEXT}"|[^,]++', "")) + 1


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record has a quoted field with no closing quote."""
    return F.regexp_replace(record, QUOTED_SECTION, "_").rlike(OPENING_QUOTE)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(field, _QUOTED_FIELD, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
