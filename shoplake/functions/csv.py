r"""Parse the shops' CSV dialect with built-in Spark expressions.

Spark's CSV reader applies one header to all files in a scan, but headers vary by shop. These
expressions parse each file with its own header, so a single scan can handle any number of schemas.

The dialect matches Spark's reader with default options:

* Lines end in LF, CRLF or CR. A leading byte-order mark is dropped, and blank lines are skipped.
* Fields are comma-separated. Whitespace in values is preserved.
* A field that starts with `"` may contain commas, and uses `\"` and `\\` to escape `"` and `\`.
  An unclosed quoted field extends to the end of the record.
* A field with doubled or misplaced quotes is left unchanged.

All regex quantifiers are possessive, so matching runs in linear time and cannot overflow the
stack on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    concat,
    flatten,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    when,
)

from shoplake.functions.values import ascii_lower, let, coalesce_zero

BYTE_ORDER_MARK = "\ufeff"

_LINE_END = r"[\r\n](?:(?<=\r)\n)?+"
_QUOTED_TEXT = r'"(?:[^"\\]++|\\.?+|"")*+"?+'
_FIELD = rf"(?:{_QUOTED_TEXT})?+[^,\n]*+"
_FIELD_AFTER_COMMA = rf"(?s),({_FIELD})"
_RECORD = rf"(?s)({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"
_PROPERLY_QUOTED = r'(?s)\A"(?:[^"\\]++|\\.?+)*+"?+\z'
_SECOND_NON_BLANK_LINE = (
    rf"\A{BYTE_ORDER_MARK}?+[ \t\r\n]*+[^\r\n]++[ \t\r\n]++[^ \t\r\n]"
)
_UNQUOTE_PATTERN = r'\A"|\\(["\\])|"\z'


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(content: Column, multiline: bool = False) -> Column:
    """Split a file into lines, including blank ones. Invalid UTF-8 is replaced with U+FFFD.

    With `multiline`, a record with quoted line breaks is returned whole at the position of its
    first line and padded with a blank for each continuation line, which preserves line numbers.
    """
    text = strip_byte_order_mark(content)
    newline = lit("\n")
    if not multiline:
        # Splitting on a single literal character bypasses the regex and is several times faster.
        return split(text, when(content.contains("\r"), _LINE_END).otherwise(newline))

    def pad_with_blank_lines(record: Column) -> Column:
        return concat(
            array(record), array_repeat(lit(""), regexp_count(record, newline))
        )

    records = split_records(regexp_replace(text, _LINE_END, newline))
    return flatten(transform(records, pad_with_blank_lines))


def split_records(text: Column) -> Column:
    """Split text with LF line endings into records, preserving quoted line breaks exactly."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def is_filled(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs.

    Comparing the first character is a fast path that skips the regex for most lines.
    """
    return (line >= "!") | line.rlike(r"[^ \t]")


def header_line_no(lines: Column) -> Column:
    """Return the 1-based position of the first non-blank line, or 0 if there is none."""
    first_non_blank = array_position(transform(lines, is_filled), True)
    return (
        when(is_filled(get(lines, 0)), 1)
        .otherwise(coalesce_zero(first_non_blank))
        .cast("int")
    )


def non_blank_lines(content: Column, multiline: bool = False) -> Column:
    """Return a file's non-blank lines: the header, followed by the records."""
    return F.filter(split_lines(content, multiline), is_filled)


def has_records(content: Column) -> Column:
    """Check whether at least one non-blank line follows the header."""
    return content.rlike(_SECOND_NON_BLANK_LINE)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Empty fields are returned as empty strings."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_properly_quoted = field.startswith('"') & field.rlike(_PROPERLY_QUOTED)
    return when(
        is_properly_quoted, regexp_replace(field, _UNQUOTE_PATTERN, "$1")
    ).otherwise(field)


def join_fields(fields: Column) -> Column:
    """Serialize `fields` as a CSV line. This is the inverse of `split_fields`."""

    def quote(field: Column) -> Column:
        escaped = concat(lit('"'), regexp_replace(field, r'["\\]', r"\\$0"), lit('"'))
        return when(field.rlike(r'[",\r\n]'), escaped).otherwise(field)

    return array_join(transform(fields, quote), ",", "")


def column_names(header: Column) -> Column:
    """Parse a header into lowercase column names.

    Duplicate names are suffixed with their position, and empty names become `_c<position>`.
    """

    def disambiguate_names(names: Column) -> Column:
        def disambiguate_name(name: Column, position: Column) -> Column:
            is_duplicate = size(names) - size(array_remove(names, name)) > 1
            suffix = position.cast("string")
            return (
                when(name == "", concat(lit("_c"), suffix))
                .when(is_duplicate, concat(name, suffix))
                .otherwise(name)
            )

        # Skip the quadratic duplicate search when possible: a file without line breaks is parsed
        # as one very long header.
        are_distinct = size(array_distinct(array_remove(names, ""))) == size(names)
        return when(are_distinct, names).otherwise(transform(names, disambiguate_name))

    return let(split_fields(ascii_lower(header)), disambiguate_names)
