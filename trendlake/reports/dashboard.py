"""Dashboard metrics: category popularity, engagement and ad targeting.

Window functions here run over rows pre-aggregated by day or category.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.catalog import read_table
from trendlake.functions.dates import format_month, parse_publish_date, week_start
from trendlake.functions.measures import sum_engagement_metrics, like_ratio, total
from trendlake.functions.tags import tag_count
from trendlake.lake import Lake
from trendlake.operators.categories import filter_listed_categories, with_category_name
from trendlake.operators.ranking import get_top_rows_by_key
from trendlake.operators.snapshots import (
    filter_complete_rows,
    filter_dated_rows,
    days_trending,
    get_latest_rows,
    with_trending_day,
)
from trendlake.schemas import METRIC_COLUMNS
from trendlake.sinks.tables import replace_table
from trendlake.sources.inputs import read_input, read_statistics_and_categories

_CATEGORY_KEY = ("region", "category_id", "category")
FACTOR_COLUMNS = ("trending_day", *METRIC_COLUMNS, "publish_time", "tags")


def get_latest_videos(
    statistics: DataFrame,
    categories: DataFrame,
    columns: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return the latest row per region and video, considering only rows in listed categories."""
    rows = filter_listed_categories(
        filter_complete_rows(statistics, "video_id"), categories
    )
    return get_latest_rows(with_trending_day(rows), columns, *aggregates)


def build_video_snapshots(statistics: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the latest snapshot per region and video, with its trending dates and day count."""
    columns = ["trending_day", "title", "channel_title", "category_id", *METRIC_COLUMNS]
    first_day = F.min("trending_day").alias("first_day")
    latest = get_latest_videos(
        statistics, categories, columns, first_day, days_trending()
    )
    return with_category_name(latest, categories).select(
        *("region", "video_id", "title", "channel_title", "category_id", "category"),
        *METRIC_COLUMNS,
        "first_day",
        F.col("trending_day").alias("last_day"),
        "days_trending",
    )


def compute_category_totals(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate latest rows to ``video_count`` and metric totals per region and named category."""
    totals = videos.groupBy("region", "category_id").agg(
        F.count("*").alias("video_count"), *sum_engagement_metrics()
    )
    return with_category_name(totals, categories)


def rank_categories(totals: DataFrame) -> DataFrame:
    """Rank the output of :func:`compute_category_totals` by views within each region."""
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(*_order_by_views_desc())
    )
    return totals.select(
        *_CATEGORY_KEY, "video_count", "total_views", rank.alias("view_rank")
    )


def summarize_engagement(totals: DataFrame) -> DataFrame:
    """Return engagement totals, like ratio and engagement rate per region and category."""
    engagements = (
        F.col("total_likes") + F.col("total_dislikes") + F.col("total_comments")
    )
    return totals.select(
        *_CATEGORY_KEY,
        *("total_views", "total_likes", "total_dislikes", "total_comments"),
        like_ratio().alias("like_ratio"),
        F.try_divide(engagements, "total_views").alias("engagement_rate"),
    )


def target_categories(totals: DataFrame, limit: int = 5) -> DataFrame:
    """Return each region's top categories by views; ``lift`` > 1 means over-indexing there."""

    def sum_views_by(*keys: str) -> Column:
        return F.sum("total_views").over(Window.partitionBy(*keys))

    shares = totals.withColumns(
        {
            "regional_share": F.try_divide("total_views", sum_views_by("region")),
            "global_share": F.try_divide(sum_views_by("category_id"), sum_views_by()),
        }
    )
    return get_top_rows_by_key(
        shares, ["region"], _order_by_views_desc(), limit, "target_rank"
    ).select(
        *_CATEGORY_KEY,
        *("target_rank", "total_views", "regional_share", "global_share"),
        F.try_divide("regional_share", "global_share").alias("lift"),
    )


def _order_by_views_desc() -> list[Column]:
    return [F.desc("total_views"), F.asc("category_id")]


def correlate_with_views(videos: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of latest views with each of five factors, per region."""
    factors = videos.select(
        "region",
        *METRIC_COLUMNS,
        tag_count().alias("tag_count"),
        F.datediff("trending_day", parse_publish_date()).alias("age_days"),
    )
    pairs = factors.unpivot(["region", "views"], None, "factor", "value")
    is_complete = F.col("views").isNotNull() & F.col("value").isNotNull()
    views = F.when(is_complete, F.col("views"))
    value = F.when(is_complete, F.col("value"))
    # For a constant column, Spark's corr raises an error and the stddev may not be exactly 0.
    has_variance = (F.min(views) < F.max(views)) & (F.min(value) < F.max(value))
    stddev_product = F.when(has_variance, F.stddev_pop(views) * F.stddev_pop(value))
    return pairs.groupBy("region", "factor").agg(
        F.count_if(is_complete).alias("pair_count"),
        F.try_divide(F.covar_pop(views, value), stddev_product).alias("correlation"),
    )


def daily_like_ratios(statistics: DataFrame) -> DataFrame:
    """Compute the like ratio per region and day, and its change since the previous chart day."""
    window = Window.partitionBy("region").orderBy("trending_day")
    totals = [
        total("likes").alias("total_likes"),
        total("dislikes").alias("total_dislikes"),
    ]
    return (
        filter_dated_rows(statistics)
        .groupBy("region", "trending_day")
        .agg(*totals)
        .withColumn("like_ratio", like_ratio())
        .withColumn("previous_day", F.lag("trending_day").over(window))
        .withColumn(
            "ratio_change", F.col("like_ratio") - F.lag("like_ratio").over(window)
        )
    )


def weekly_category_shares(statistics: DataFrame) -> DataFrame:
    """Compute each category's weekly and previous-week share of a region's chart slots."""
    slots = filter_dated_rows(statistics, "video_id", "category_id")
    slots = slots.select("region", "category_id", "video_id", "trending_day").distinct()
    weekly = slots.groupBy(
        "region", week_start("trending_day").alias("week_start"), "category_id"
    )
    total_slots = F.sum("slot_count").over(Window.partitionBy("region", "week_start"))
    shares = weekly.agg(F.count("*").alias("slot_count"))
    shares = shares.withColumn("slot_share", F.col("slot_count") / total_slots)

    def lag_one_week(value: Column, *keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(F.unix_date("week_start"))
        return F.max(value).over(window.rangeBetween(-7, -7))

    previous_share = lag_one_week(F.col("slot_share"), "region", "category_id")
    return shares.withColumn(
        "previous_share", F.coalesce(previous_share, lag_one_week(F.lit(0.0), "region"))
    )


def roll_up_filters(statistics: DataFrame) -> DataFrame:
    """Build a metrics cube over region, category and month; a null dimension means all values.

    Distinct counts are exact. Rows are pre-aggregated per video and per channel before the cube
    expands them into eight grouping sets.
    """
    dimensions = ["region", "category_id", "chart_month"]
    rows = filter_dated_rows(statistics, "category_id")
    rows = rows.withColumn("chart_month", format_month(F.col("trending_day")))
    measures = [F.sum("row_count").alias("row_count"), F.max("views").alias("views")]
    entities = (
        rows.withColumn("row_count", F.lit(1))
        .unpivot(
            [*dimensions, "row_count", "views"],
            ["video_id", "channel_title"],
            "kind",
            "member",
        )
        .withColumn("is_video", F.col("kind") == "video_id")
        .groupBy(*dimensions, "is_video", "member")
        .agg(*measures)
    )
    for dimension in dimensions:
        entities = entities.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(None)))
        )
    entities = entities.groupBy(*dimensions, "is_video", "member").agg(*measures)
    is_video = F.col("is_video")
    return entities.groupBy(*dimensions).agg(
        F.sum(F.when(is_video, F.col("row_count"))).alias("row_count"),
        F.count(F.when(is_video, F.col("member"))).alias("video_count"),
        F.count(F.when(~is_video, F.col("member"))).alias("channel_count"),
        F.max("views").alias("max_views"),
    )


def read_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inputs in ``data_dir`` and aggregate them with :func:`compute_category_totals`."""
    statistics, categories = read_statistics_and_categories(spark, data_dir)
    videos = get_latest_videos(statistics, categories, ["category_id", *METRIC_COLUMNS])
    return compute_category_totals(videos, categories)


def latest_video_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each video per region."""
    return build_video_snapshots(*read_statistics_and_categories(spark, data_dir))


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's categories by views."""
    return rank_categories(read_category_totals(spark, data_dir))


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize likes, dislikes and comments per region and category."""
    return summarize_engagement(read_category_totals(spark, data_dir))


def ad_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories per region for ad targeting."""
    return target_categories(read_category_totals(spark, data_dir))


def popularity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each popularity factor correlates with views per region."""
    statistics, categories = read_statistics_and_categories(spark, data_dir)
    return correlate_with_views(
        get_latest_videos(statistics, categories, FACTOR_COLUMNS)
    )


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the like ratio and its change between chart days."""
    return daily_like_ratios(read_input(spark, data_dir, "raw_statistics"))


def category_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's share of chart slots week over week."""
    return weekly_category_shares(read_input(spark, data_dir, "raw_statistics"))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the metrics for every dashboard filter combination and return the table."""
    table = Lake.scratch(spark).analytics_table("dashboard_rollup")
    replace_table(roll_up_filters(read_input(spark, data_dir, "raw_statistics")), table)
    return read_table(spark, table)
