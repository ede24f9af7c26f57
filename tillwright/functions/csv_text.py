"""Splitting CSV text into records and fields.

Spark's CSV reader applies one header to all files, cannot distinguish an empty field from a missing one, and misparses
some fields in which a comma follows an escaped (doubled) quote. These expressions are used instead.

A quote starts a quoted field only as the field's first character. Anywhere else, as in `12" pipe`, it is a literal.
Text after the closing quote still belongs to the field, and an unterminated quoted field runs to the end of the file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\n]*+'
_TERMINATED_RECORD_PATTERN = rf"(?:{_CLOSED_FIELD_PATTERN},)*+{_CLOSED_FIELD_PATTERN}\n"


def split_records(text: Column) -> Column:
    """Split CSV text into an array of records, including the header. Empty lines are skipped."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    quoted_split = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), quoted_split).otherwise(F.split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes. Other fields are unchanged."""
    content = F.replace(
        F.regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1),
        F.lit('""'),
        F.lit('"'),
    )
    suffix = F.regexp_replace(field, rf'\A"{_QUOTED_CONTENT_PATTERN}"?', "")
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)


def ends_in_quotes(lines: Column, starts_in_quotes: bool) -> Column:
    """Check whether a chunk of complete lines ends inside a quoted field."""
    text = F.concat(F.lit('"' * starts_in_quotes), lines)
    return F.when(
        lines.contains('"'), ~text.rlike(rf"\A(?:{_TERMINATED_RECORD_PATTERN})*+\z")
    ).otherwise(starts_in_quotes)


def open_record_length(lines: Column) -> Column:
    """Count the characters that complete the current record in a chunk of lines starting inside a quoted field.

    Returns null if the record continues past the chunk.
    """
    record_tail = F.regexp_substr(
        F.concat(F.lit('"'), lines), F.lit(rf"\A{_TERMINATED_RECORD_PATTERN}")
    )
    return F.length(record_tail) - 1
