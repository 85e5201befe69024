"""Merge a batch into a table, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.catalog import Table, declare_table, has_partitions, read_table
from trendlake.sinks.tables import (
    Layout,
    clustered,
    recover_pending_rewrites,
    replace_partitions,
    rewrite_partitions,
)
from trendlake.storage import checkpoint

COHORT_COLUMN = "cohort"
PERIOD_SECONDS = 7 * 24 * 3600


def merge_batch(
    batch_df: DataFrame,
    table: Table,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    layout: Layout | None = clustered,
) -> None:
    """Overwrite the partitions present in ``batch_df`` with ``merge_fn(existing_df, batch_df)``.

    The table must have exactly one partition column. If the table is empty, the batch is written
    without merging. ``layout`` distributes the merged rows across files; if it is ``None``, they
    keep the partitioning produced by ``merge_fn``.
    """
    if _write_if_table_empty(batch_df, table):
        return
    (partition_col,) = table.partition_by
    batch_df = checkpoint(batch_df)
    existing_df = filter_to_batch_partitions(
        read_table(batch_df.sparkSession, table), batch_df, partition_col
    )
    merged_df = merge_fn(existing_df, batch_df)
    rewrite_partitions(layout(merged_df, table) if layout else merged_df, table)


def filter_to_batch_partitions(
    existing_df: DataFrame, batch_df: DataFrame, partition_col: str
) -> DataFrame:
    """Return the existing rows whose ``partition_col`` value also appears in the batch."""
    values = [value for (value,) in batch_df.select(partition_col).distinct().collect()]
    return existing_df.filter(
        F.col(partition_col).isin(values)
        | (F.col(partition_col).isNull() & (None in values))
    )


def upsert(batch_df: DataFrame, table: Table, keys: Sequence[str]) -> None:
    """Upsert ``batch_df`` into the table, replacing existing rows with the same key.

    The batch must have one row per key, and a key must never move to another partition.
    """

    def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
            updates_df
        )

    merge_batch(batch_df, table, apply_updates)


def first_seen_period() -> Column:
    """Return a key's earliest period, as a streaming aggregate over :func:`with_batch_period`."""
    return F.min("_period").alias("_period")


def with_batch_period(stream_df: DataFrame) -> DataFrame:
    """Add ``_period`` from the micro-batch timestamp, which is stable when a batch is replayed."""
    period = F.floor(F.unix_seconds(F.current_timestamp()) / PERIOD_SECONDS)
    return stream_df.withColumn("_period", period)


def with_cohort(
    state_df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Replace :func:`first_seen_period` with ``cohort``, the key's hash bucket within that period.

    It is a good partition column for keys that are updated for a while and then become inactive,
    such as trending videos. A batch's own rows identify the few partitions to rewrite, so no other
    partitions are read.
    """
    cohort = F.col("_period") * num_buckets + F.pmod(F.xxhash64(*keys), num_buckets)
    return state_df.withColumn(COHORT_COLUMN, cohort).drop("_period")


def _write_if_table_empty(batch_df: DataFrame, table: Table) -> bool:
    """Prepare the table for a merge; if it is empty, write the batch and return ``True``.

    The initial batch is often the largest, and can skip staging because there is no data to lose.
    """
    declare_table(batch_df.sparkSession, table, batch_df.schema)
    recover_pending_rewrites(batch_df.sparkSession, table)
    if has_partitions(batch_df.sparkSession, table):
        return False
    replace_partitions(clustered(batch_df, table), table)
    return True
