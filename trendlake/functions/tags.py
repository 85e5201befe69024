"""Helpers for parsing video tags, which are pipe-delimited and usually double-quoted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_TAGS = ("", "[none]")


def parse_tags(column: str = "tags") -> Column:
    """Return the distinct tags, lowercased, unquoted and trimmed."""
    tags = F.split(F.lower(F.replace(column, F.lit('"'), F.lit(""))), r"\|")
    return F.array_except(
        F.transform(tags, lambda tag: F.trim(tag)), F.lit(list(NO_TAGS))
    )


def tag_count(column: str = "tags") -> Column:
    """Count the tags the creator entered, including duplicates."""
    tags = F.col(column)
    num_delimiters = F.octet_length(tags) - F.octet_length(
        F.replace(tags, F.lit("|"), F.lit(""))
    )
    return F.when(tags.isNull() | tags.isin(*NO_TAGS), 0).otherwise(num_delimiters + 1)
