"""Test that deduplication uses a single shuffle and that hot keys do not skew it."""

import pytest
from pyspark.sql import functions as F

from tests import odd_data
from tests.costs import measured
from tests.long_rows import TEXT_BYTES, make_long_rows
from tests.support import assert_same_rows, make_statistics_row
from trendlake.catalog import read_table
from trendlake.operators import tuning
from trendlake.schemas import CLEAN_COLUMNS
from trendlake.sources.inputs import stream_input
from trendlake.streaming.runs import StreamRun
from trendlake.streaming.statistics import start_deduplication


def test_batch_is_shuffled_once(spark, lake, tmp_path):
    rows = make_long_rows(500)
    table = lake.clean_table("distinct", "region", "chart_month")
    data_dir = odd_data.write_tables(tmp_path, {"raw_statistics": rows + rows[:20]})
    stream_df = stream_input(spark, data_dir, "raw_statistics")
    with measured(spark) as metrics:
        start_deduplication(
            stream_df, table, StreamRun(str(tmp_path / "run"))
        ).awaitTermination()
    assert_same_rows(
        read_table(spark, table).select("video_id"), [[r["video_id"]] for r in rows]
    )
    assert metrics["shuffled_bytes"] < 1.5 * len(rows) * TEXT_BYTES


def test_hot_key_duplicates_are_removed_before_shuffle(spark):
    df = spark.range(20_000, numPartitions=4).select(
        F.least("id", F.lit(100)).alias("key")
    )
    with measured(spark) as metrics:
        result = tuning.reduce_by_key_range(
            df, ["key"], lambda subset_df: subset_df.distinct(), 50
        ).collect()
    assert_same_rows(result, [[key] for key in range(101)])
    assert metrics["shuffled_rows"] < 500


def test_edge_case_batch_is_read_once_to_count_and_once_to_shuffle(
    spark, lake, tmp_path
):
    rows = [make_statistics_row(**{name: None}) for name in CLEAN_COLUMNS]
    rows += [
        make_statistics_row(title=title)
        for title in ("", "A title", "a title", "A title ")
    ]
    rows += [
        make_statistics_row(trending_date="24.31.02"),
        make_statistics_row(**dict.fromkeys(CLEAN_COLUMNS)),
    ]
    duplicates = [row | {"source_file": "again.csv"} for row in rows]
    data_dir = odd_data.write_tables(tmp_path, {"raw_statistics": rows + duplicates})
    stream_df = stream_input(spark, data_dir, "raw_statistics")
    table = lake.clean_table("distinct", "region", "chart_month")
    with measured(spark) as metrics:
        start_deduplication(
            stream_df, table, StreamRun(str(tmp_path / "run"))
        ).awaitTermination()
    expected = [[row[name] for name in CLEAN_COLUMNS] for row in rows]
    assert_same_rows(read_table(spark, table).select(*CLEAN_COLUMNS), expected)
    assert metrics["read_rows"] == 2 * len(rows + duplicates)


@pytest.mark.parametrize("count", [20_000, 60_000])
def test_ranges_have_bounded_size_and_span_few_table_partitions(
    spark, monkeypatch, count
):
    monkeypatch.setattr(tuning, "MAX_RANGE_ROWS", 2000)
    mostly_null = F.when(F.col("id") % 20 < 5, F.col("id") % 20)
    df = spark.range(count).withColumn("part", mostly_null)
    reduced_df = tuning.reduce_by_key_range(
        df, ["id"], lambda subset_df: subset_df.distinct(), partition_by=["part"]
    )
    tasks_df = reduced_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.collect_set("part")
    )
    _, sizes, partition_values = zip(*tasks_df.collect())
    assert sum(sizes) == count and max(sizes) < 2400
    assert sum(map(len, partition_values)) <= count // 2000 + 5


@pytest.mark.parametrize(("count", "hot_rows"), [(0, 50), (600, 50), (600, 0)])
def test_distinct_rows_of_hot_key_are_preserved(spark, count, hot_rows):
    row_id = F.col("id")
    mostly_null = F.when(row_id < 40, row_id % 20)
    df = spark.range(count).select(
        mostly_null.alias("key"), (row_id % 100).alias("value")
    )
    reduced_df = tuning.reduce_by_key_range(
        df, ["key"], lambda subset_df: subset_df.distinct(), hot_rows
    )
    assert_same_rows(reduced_df, df.distinct())


def test_hot_key_is_deduplicated_then_split_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(tuning, "MAX_RANGE_ROWS", 1000)
    value = F.least("id", F.lit(10_000)).alias("value")
    df = spark.range(100_000, numPartitions=4).select(
        (F.col("id") > 0).alias("key"), value
    )
    with measured(spark) as metrics:
        reduced_df = tuning.reduce_by_key_range(
            df, ["key"], lambda subset_df: subset_df.distinct(), 50, split_by=["value"]
        )
        sizes = [
            size
            for _, size in reduced_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 10_001 and max(sizes) < 1200
    assert metrics["shuffled_rows"] < 25_000
