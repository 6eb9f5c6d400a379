"""Column expressions for splitting CSV text into records and fields.

Spark's CSV reader applies one header to all files and cannot distinguish an empty field from a missing one. Source
files need both per-file headers and that distinction, so they are parsed with these expressions instead. Fields are
comma-delimited. A leading double quote opens a quoted field, which may contain commas, line breaks and escaped
(doubled) quotes. A quote anywhere else, or one that is never closed, is treated as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    upper,
    when,
)

_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+[^,\r\n]*+'
_RECORD = rf"(?!\A\x{{FEFF}})(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
)
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def split_records(content: Column) -> Column:
    """Split file content into records, skipping the byte-order mark and empty lines. A line of spaces is a record."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def first_record(content: Column) -> Column:
    """Return a file's first record without splitting the rest, or null if it has no records."""
    return regexp_substr(content, lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes, unescape doubled quotes and normalize line breaks to LF."""
    unescaped = replace(
        regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"', "$1"), lit('""'), lit('"')
    )
    return when(
        field.startswith('"'), regexp_replace(unescaped, "\r\n?", "\n")
    ).otherwise(field)


def header_names(record: Column) -> Column:
    """Parse a header record into uppercase column names, trimming whitespace inside and outside any quotes."""

    def trim_whitespace(text: Column) -> Column:
        return regexp_replace(text, _OUTER_WHITESPACE, "")

    return transform(
        split_fields(record),
        lambda name: upper(trim_whitespace(unquote(trim_whitespace(name)))),
    )


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a quoted field is still open at the end of the line."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), text.rlike(_ENDS_INSIDE_QUOTES)).otherwise(
        starts_in_quotes
    )
