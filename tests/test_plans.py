"""Test the physical plan properties required to run at scale."""

import re

import pytest

from tests.support import make_statistics_row, make_input_df
from trendlake.catalog import read_table
from trendlake.operators.categories import get_distinct_titles, with_category_name
from trendlake.operators.snapshots import filter_regions
from trendlake.operators.tuning import broadcast_if_small, spread
from trendlake.plans.categories import ingest_status_report
from trendlake.reports import creators, dashboard, lookups, tags
from trendlake.session import scoped_settings
from trendlake.sinks.tables import append_rows
from trendlake.sources.downloads import scan_csv_encodings
from trendlake.sources.inputs import read_statistics_and_categories

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_top_videos_prunes_columns_pushes_down_filter_and_avoids_sort(
    spark, sample_dir, plan_of
):
    plan = plan_of(lookups.top_videos_by_views(spark, sample_dir))
    assert "EqualTo(region,ca)" in plan
    assert "struct<title:string,category_id:bigint,views:bigint,region:string>" in plan
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan


def test_region_filter_prunes_partitions(spark, lake, plan_of):
    append_rows(
        make_input_df(spark, "raw_statistics", [make_statistics_row()]),
        lake.clean_statistics,
    )
    plan = plan_of(
        filter_regions(read_table(spark, lake.clean_statistics), ["CA", "gb"])
    )
    assert re.search(r"PartitionFilters: \[region#\d+ IN \(ca,gb\)\]", plan)


def test_latest_rows_use_partial_aggregation_and_prune_text_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(dashboard.category_popularity(spark, sample_dir))
    assert "partial_max" in plan
    assert "description" not in plan and "tags" not in plan


@pytest.mark.parametrize("query", [creators.top_creators, tags.top_tags])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of, query
):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(query(spark, sample_dir)))


@pytest.mark.parametrize(
    ("query", "parser", "uses"),
    [
        (ingest_status_report, "parseJson", 1),
        (scan_csv_encodings, "regexp_extract_all", 2),
    ],
)
def test_text_is_parsed_once_and_in_the_jvm(
    spark, sample_dir, plan_of, query, parser, uses
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count(parser) == uses
    assert "Python" not in plan


def test_broadcast_if_small_respects_size_threshold(spark, plan_of):
    with scoped_settings(spark, NO_AUTOMATIC_BROADCAST):
        for max_bytes, strategy in [
            (10_000, "BroadcastHashJoin"),
            (100, "SortMergeJoin"),
        ]:
            lookup_df = broadcast_if_small(spark.range(100), max_bytes)
            assert strategy in plan_of(spark.range(1000).join(lookup_df, "id"))


def test_distinct_category_titles_use_broadcast_join(spark, sample_dir, plan_of):
    statistics_df, categories_df = read_statistics_and_categories(spark, sample_dir)
    with scoped_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = plan_of(
            with_category_name(statistics_df, get_distinct_titles(categories_df))
        )
    assert "BroadcastHashJoin" in plan


def test_hot_category_uses_skew_join_when_broadcast_is_disabled(
    spark, sample_dir, plan_of
):
    _, categories_df = read_statistics_and_categories(spark, sample_dir)
    df = spark.range(0, 31_000, numPartitions=8)
    df = df.selectExpr("id", "if(id < 30000, 3, id) AS category_id")
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with scoped_settings(spark, NO_AUTOMATIC_BROADCAST | skew_settings):
        joined_df = with_category_name(df, categories_df)
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in plan_of(joined_df)


def test_spread_repartitions_only_inputs_with_fewer_files_than_cores(
    spark, tmp_path, plan_of
):
    cores = spark.sparkContext.defaultParallelism
    for file_count in {1, cores}:
        spark.range(0, 1000, numPartitions=file_count).write.parquet(
            str(tmp_path / str(file_count))
        )
        plan = plan_of(
            spread(spark.read.parquet(str(tmp_path / str(file_count))), "id")
        )
        assert ("Exchange" in plan) == (file_count < cores)
