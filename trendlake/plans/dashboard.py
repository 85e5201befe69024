"""Publish precomputed dashboard tables so that dashboard queries never scan the statistics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import Table, read_table
from trendlake.lake import Lake
from trendlake.operators.categories import get_distinct_titles
from trendlake.reports import dashboard
from trendlake.reports.creators import get_top_channels
from trendlake.sinks.tables import replace_table
from trendlake.sources.inputs import read_statistics_and_categories
from trendlake.storage import checkpoint, stage

DASHBOARD_TABLES = (
    "category_popularity",
    "engagement_summary",
    "ad_targeting",
    "top_creators",
    "popularity_factors",
    "engagement_trend",
)


def run_dashboard_job(
    statistics: DataFrame, categories: DataFrame, lake: Lake
) -> list[Table]:
    """Overwrite the ``DASHBOARD_TABLES`` in the lake's analytics zone and return them.

    Five of the six depend on the latest row per video. That step is expensive, so it is
    materialized once and reused.
    """
    titles = get_distinct_titles(categories)
    video_columns = [*dashboard.FACTOR_COLUMNS, "category_id", "channel_title"]
    latest_videos = stage(
        dashboard.get_latest_videos(statistics, titles, video_columns)
    )
    category_totals = checkpoint(
        dashboard.compute_category_totals(latest_videos, titles)
    )
    reports = {
        "category_popularity": dashboard.rank_categories(category_totals),
        "engagement_summary": dashboard.summarize_engagement(category_totals),
        "ad_targeting": dashboard.target_categories(category_totals),
        "top_creators": get_top_channels(latest_videos),
        "popularity_factors": dashboard.correlate_with_views(latest_videos),
        "engagement_trend": dashboard.daily_like_ratios(statistics),
    }
    tables = [lake.analytics_table(name) for name in DASHBOARD_TABLES]
    for table in tables:
        replace_table(reports[table.name], table)
    return tables


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard tables and return row counts per table and region."""
    statistics, categories = read_statistics_and_categories(spark, data_dir)
    published_dfs = [
        read_table(spark, table).select(F.lit(table.name).alias("table_name"), "region")
        for table in run_dashboard_job(statistics, categories, Lake.scratch(spark))
    ]
    combined_df = reduce(DataFrame.unionByName, published_dfs)
    return combined_df.groupBy("table_name", "region").agg(
        F.count("*").alias("row_count")
    )
