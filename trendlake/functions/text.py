"""Strict string conversions. Spark's casts are more lenient, e.g. ``yes`` is a valid boolean."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def to_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse optionally signed digits, ignoring outer spaces; null if invalid or out of range."""
    return F.when(text.rlike(r"^ *+[-+]?[0-9]++ *+\z"), text.try_cast(data_type))


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case and outer spaces; null if invalid."""
    return F.when(text.rlike(r"(?i)^ *+(true|false) *+\z"), text.try_cast("boolean"))


def cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``; invalid values become null."""
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, BooleanType):
        return to_boolean(text)
    return text.try_cast(data_type)


def parse_digits(text: Column) -> Column:
    """Parse a digits-only string as a bigint, e.g. ``'07'`` as 7; null if invalid."""
    return F.when(text.rlike(r"^[0-9]++\z"), text.try_cast("bigint"))


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def url_decode(text: Column) -> Column:
    """Decode form-encoded text (UTF-8, ``+`` for a space), keeping any ``%`` outside an escape."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def path_basename(path: Column | str) -> Column:
    """Extract the file name from a path."""
    return F.substring_index(path, "/", -1)


def row_digest(*columns: str) -> Column:
    """Return the 32-byte SHA-256 digest of ``columns``. Null and empty strings hash differently."""
    string_cols = [F.col(name).cast("string") for name in columns]
    lengths = [F.coalesce(F.octet_length(text), F.lit(-1)) for text in string_cols]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *string_cols), 256))
