"""Test report edge cases that random data is unlikely to cover, using hand-computed results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_statistics_row, make_input_df
from trendlake.operators.snapshots import with_trending_day
from trendlake.reports.charts import chart_leaders, survival_on_chart
from trendlake.reports.dashboard import correlate_with_views


def test_constant_column_has_null_correlation_across_partitions(spark):
    rows = [make_statistics_row(views=n, likes=7, dislikes=2 * n) for n in range(75)]
    videos_df = with_trending_day(
        make_input_df(spark, "raw_statistics", rows).coalesce(1).repartition(3)
    )
    correlations = dict(
        correlate_with_views(videos_df).select("factor", "correlation").collect()
    )
    assert correlations["likes"] is None
    assert correlations["dislikes"] == pytest.approx(1)


def test_survival_curve_censors_streak_followed_by_missing_chart(spark):
    days_by_video = {
        "there from the start": [1, 2, 3, 4],
        "short": [2],
        "longer": [2, 3],
        "cut off": [4],
    }
    rows = [
        make_statistics_row(video_id=video_id, trending_date=f"24.0{day}.01")
        for video_id, days in days_by_video.items()
        for day in days
    ]
    survival_df = survival_on_chart(make_input_df(spark, "raw_statistics", rows))
    assert_same_rows(survival_df, [("ca", 1, 3, 1, 2 / 3), ("ca", 2, 1, 1, 0.0)])


def test_chart_leaders_report_previous_rank_outside_top_n(spark):
    tied_rows = [
        make_statistics_row(video_id=f"{n:03d}", trending_date="23.31.12")
        for n in range(200)
    ]
    leader = make_statistics_row(video_id="150", trending_date="24.01.01")
    leaders_df = chart_leaders(
        make_input_df(spark, "raw_statistics", [*tied_rows, leader])
    )
    new_year_df = leaders_df.filter(F.year("trending_day") == 2024)
    assert_same_rows(new_year_df.select("previous_rank", "places_gained"), [(151, 150)])
