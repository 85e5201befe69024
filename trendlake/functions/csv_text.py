"""Split RFC 4180 text to expose details that Spark's CSV reader does not: each record's position,
raw text and field count.

A quote opens a quoted section only at the start of a field, and an unterminated quote extends to
the end of the text. The patterns behave identically in Java and Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED})?+{_UNQUOTED}"
RECORD = rf"(?!\r?\n)(?=[\s\S]){_FIELD}(?:,{_FIELD})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line endings (LF or CRLF) and blank lines."""
    return F.regexp_extract_all(text, F.lit(RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values. Fields with malformed quoting are left as is."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
