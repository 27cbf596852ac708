"""Column expressions for parsing raw CSV bytes.

Spark's CSV source assumes one encoding and one column order for all files, rewrites line endings inside
quotes and cannot number records. These limits do not suit the exports, so they are parsed with regexes.

A quote opens a quoted field only at the start of the field, and only if it is later closed. Other quotes are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

UTF8 = "UTF-8"
FALLBACK_ENCODING = "ISO-8859-1"

# Possessive quantifiers keep matching linear in time and avoid stack growth, regardless of field length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+{_UNQUOTED}'
_RECORD = rf"(?!\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?!"{_QUOTED_CONTENT}\z){_FIELD}'
# Captures the content between the quotes if the whole field is quoted, otherwise the raw field.
_FIELD_AND_COMMA = (
    rf'"?((?<="){_QUOTED_CONTENT}(?=",)|(?<!")(?:"{_QUOTED_CONTENT}")?+[^,]*+)"?,'
)


def is_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def get_encoding_name(is_valid_utf8: Column) -> Column:
    """Return the name of the encoding used to decode a file."""
    return when(is_valid_utf8, UTF8).otherwise(FALLBACK_ENCODING)


def decode(content: Column, is_valid_utf8: Column) -> Column:
    """Decode bytes as UTF-8 if valid, otherwise with the fallback encoding."""
    return when(is_valid_utf8, content.cast("string")).otherwise(
        F.decode(content, FALLBACK_ENCODING)
    )


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines and preserving line breaks in quoted fields."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def extract_first_record(text: Column) -> Column:
    """Return the first record of a file, or an empty string if it has none."""
    return regexp_extract(text, _RECORD, 0)


def ends_inside_quotes(lines: Column) -> Column:
    """Check whether complete lines starting at a record boundary end inside a quoted field."""
    return lines.rlike(rf'\A(?:{_CLOSED_FIELD}(?:,|\r?\n))*+"')


def closes_quotes(lines: Column) -> Column:
    """Check whether the lines would close a quoted field opened on an earlier line."""
    return lines.rlike(rf'\A{_QUOTED_CONTENT}"')


def rest_of_record(lines: Column) -> Column:
    """Extract the rest of a record from lines starting inside a quoted field; empty if the record continues."""
    return regexp_extract(
        lines, rf'\A{_QUOTED_CONTENT}"{_UNQUOTED}(?:,{_CLOSED_FIELD})*+\r?\n', 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def parse_field(field: Column) -> Column:
    """Unescape doubled quotes in a field, returning null if it is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def parse_header(record: Column) -> Column:
    """Parse a header record into trimmed, lowercase column names with spaces replaced by underscores."""

    def normalize_column_name(field: Column) -> Column:
        trimmed = regexp_replace(
            coalesce(parse_field(field), lit("")), r"(?U)\A\s+|\s+\z", ""
        )
        return translate(lower(trimmed), " ", "_")

    return when(
        record != "", transform(split_fields(record), normalize_column_name)
    ).otherwise(array())
