"""Select the top rows per group without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_max_rows_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the ``value_cols`` of each key's maximum row by ``order_by``, with nulls lowest.

    This is an aggregation, so each task shuffles only one row per key. Columns in ``order_by``
    after the last of the ``value_cols`` cannot affect the result and are never read.
    """
    sort_cols = order_by[: max(order_by.index(name) for name in value_cols) + 1]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols)).alias("_best"), *aggregates
    )
    agg_cols = aggregated_df.columns[len(keys) + 1 :]
    return aggregated_df.select(
        *keys, *(f"_best.{name}" for name in value_cols), *agg_cols
    )


def get_top_rows_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies limits of up to 1000 within each task before the shuffle, so a skewed key
    contributes at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
