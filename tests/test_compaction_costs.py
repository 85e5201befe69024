"""Test that compaction rewrites large partitions without a shuffle."""

import pytest
from pyspark.sql import functions as F

from tests.costs import measured
from tests.support import assert_same_rows
from trendlake.catalog import read_table
from trendlake.sinks.files import compact_table, get_file_inventory
from trendlake.sinks.tables import append_rows


@pytest.fixture
def table(spark, lake):
    """Create a table with two large partitions (one null) and a small one, with 12 files each."""
    source_table = lake.clean_table("loads", "region")
    region = F.when(F.col("id") % 1000 == 0, "ca").when(F.col("id") % 2 == 0, "us")
    columns = {"text": F.sha1(F.col("id").cast("string")), "region": region}
    append_rows(
        spark.range(24_000, numPartitions=12).withColumns(columns), source_table
    )
    return source_table


def test_only_small_partitions_are_shuffled(spark, lake, table):
    target_table = lake.clean_table("compacted", "region")
    with measured(spark) as metrics:
        inventory_before_df = compact_table(
            spark, table, target_table, file_bytes=400_000
        )
    assert (
        metrics["shuffled_bytes"]
        < sum(row.byte_count for row in inventory_before_df.collect()) / 10
    )
    file_counts_df = get_file_inventory(spark, target_table).select(
        "region", "file_count"
    )
    assert_same_rows(file_counts_df, [("ca", 1), ("us", 2), (None, 2)])
    assert_same_rows(read_table(spark, target_table), read_table(spark, table))


def test_in_place_compaction_does_not_shuffle_or_sort_large_partitions(spark, table):
    expected = read_table(spark, table).collect()
    with measured(spark) as metrics:
        inventory_before_df = compact_table(spark, table, file_bytes=400_000)
    assert (
        metrics["shuffled_bytes"]
        < sum(row.byte_count for row in inventory_before_df.collect()) / 10
    )
    assert metrics["writers_memory"] == 0
    file_counts_df = get_file_inventory(spark, table).select("region", "file_count")
    assert_same_rows(file_counts_df, [("ca", 1), ("us", 2), (None, 2)])
    assert_same_rows(read_table(spark, table), expected)
