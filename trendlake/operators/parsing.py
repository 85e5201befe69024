"""Parse a column of JSON strings."""

from pyspark.sql import Column, DataFrame

from trendlake.functions.json_values import parse_strictly
from trendlake.operators.tuning import with_column_computed_once


def with_parsed_json(
    df: DataFrame, output_col: str, json_text: Column, data_type: str
) -> DataFrame:
    """Add the result of :func:`parse_strictly` as ``output_col``.

    For duplicate keys, the last value is kept. Spark only exposes this as a session setting that
    is read at execution time, so the setting stays enabled after this function returns.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_column_computed_once(
        df, output_col, parse_strictly(json_text, data_type)
    )
