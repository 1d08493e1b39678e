"""Parse RFC 4180 CSV files stored in a string column, using built-in expressions.

Spark's CSV reader expects files that share a schema, but each uploaded sheet is a column value
with its own header. Lines end in LF or CRLF, and a quote inside an unquoted field is a literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# A field is an optional quoted part followed by unquoted text up to the next comma or line ending.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_LINE_END = r"(?:\r?\n|\z)"


def is_parseable(csv_text: Column) -> Column:
    """Check whether every quoted field in the CSV text is closed."""
    return csv_text.rlike(rf"^{_BYTE_ORDER_MARK}?+(?:{_RECORD}\r?\n)*+{_RECORD}\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'^(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z')


def split_records(csv_text: Column) -> Column:
    """Split parseable CSV text into raw records, skipping empty lines."""
    content = F.regexp_replace(csv_text, f"^{_BYTE_ORDER_MARK}", "")
    return F.array_remove(
        F.regexp_extract_all(content, F.lit(f"({_RECORD}){_LINE_END}"), 1), ""
    )


def split_fields(record: Column | str) -> Column:
    """Split a record into fields and unquote them, leaving the values otherwise unchanged."""

    def unquote(field: Column) -> Column:
        quoted_content, suffix = (
            F.regexp_extract(field, f'(?s)^"({_QUOTED_CONTENT})"(.*)', group)
            for group in (1, 2)
        )
        text = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), text).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.transform(fields, unquote)
