"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest

from tests.support import query_shared_relation, read_table_rows
from trendlake.reports import estimates
from trendlake.sources.inputs import read_input


def test_distinct_reach_is_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in query_shared_relation(data_dir, "chart_rows"):
        if day := row["trending_day"]:
            for key in product(
                [row["region"], None], [day - timedelta(day.weekday()), None]
            ):
                groups[key].append(row)

    result = estimates.approx_distinct_reach(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(groups.keys())
    for region, week, row_count, videos, channels in result:
        assert row_count == len(groups[region, week])
        for estimate, column in [(videos, "video_id"), (channels, "channel_title")]:
            exact_count = len({row[column] for row in groups[region, week]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_statistics"):
        if None not in (row["category_id"], row["views"]):
            groups[row["region"], row["category_id"]].append(row["views"])

    result = estimates.approx_view_quantiles(spark, data_dir).collect()
    expected_keys = [
        (*group, percentile) for group in groups for percentile in (25, 50, 75, 90, 99)
    ]
    assert sorted(row[:3] for row in result) == sorted(expected_keys)
    for region, category_id, percentile, row_count, estimate in result:
        views = sorted(groups[region, category_id])
        min_rank = bisect_left(views, estimate) + 1
        max_rank = bisect_right(views, estimate)
        tolerance = 0.005 * len(views) + 1
        assert row_count == len(views) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(views) * percentile / 100
            <= max_rank + tolerance
        )


def assert_heavy_tags(result, data_dir):
    region_counts = Counter(
        row["region"] for row in read_table_rows(data_dir, "raw_statistics")
    )
    exact_counts = Counter(
        (row["region"], row["tag"])
        for row in query_shared_relation(data_dir, "row_tags")
    )
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.02 * region_counts[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in result}
    for region, tag, region_rows, estimate in result:
        assert region_rows == region_counts[region]
        assert exact_counts[region, tag] >= 0.01 * region_rows
        assert abs(estimate - exact_counts[region, tag]) <= 0.005 * region_rows


def test_frequent_tags_include_all_heavy_hitters(spark, data_dir):
    assert_heavy_tags(
        estimates.approx_frequent_tags(spark, data_dir).collect(), data_dir
    )


def test_heavy_tags_are_counted_exactly(spark, sample_dir):
    exact_counts = Counter(
        (row["region"], row["tag"])
        for row in query_shared_relation(sample_dir, "row_tags")
    )
    result = estimates.heavy_tags(
        read_input(spark, sample_dir, "raw_statistics")
    ).collect()
    assert_heavy_tags(result, sample_dir)
    assert all(
        exact_counts[region, tag] == estimate for region, tag, _, estimate in result
    )
