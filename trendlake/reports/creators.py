"""Channel-level reports. Channel names are case- and whitespace-sensitive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.measures import total
from trendlake.operators.ranking import get_top_rows_by_key
from trendlake.operators.running import with_running_totals
from trendlake.operators.snapshots import filter_complete_rows, filter_dated_rows
from trendlake.reports.dashboard import get_latest_videos
from trendlake.sources.inputs import read_input, read_statistics_and_categories

CHANNEL_VIDEO_KEY = ("region", "channel_title", "video_id")


def peak_views_by_channel(statistics: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the maximum ``views`` per region, channel and video. Also supports streaming input."""
    rows = filter_complete_rows(statistics, "channel_title", "video_id", "views")
    return rows.groupBy(*CHANNEL_VIDEO_KEY).agg(
        F.max("views").alias("views"), *aggregates
    )


def rank_channels(videos: DataFrame, limit: int, *aggregates: Column) -> DataFrame:
    """Return each region's top channels by total ``views``. Expects one row per video."""
    return rank_channel_totals(compute_channel_totals(videos, *aggregates), limit)


def compute_channel_totals(
    videos: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    return videos.groupBy("region", "channel_title", *by).agg(
        F.count("*").alias("video_count"),
        total("views").alias("total_views"),
        *aggregates,
    )


def rank_channel_totals(
    channel_totals: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top rows of :func:`compute_channel_totals` per region and ``by`` group."""
    order_by = [F.desc("total_views"), "channel_title"]
    ranked = get_top_rows_by_key(
        channel_totals, ["region", *by], order_by, limit, "creator_rank"
    )
    return ranked.select(
        "region", "channel_title", "creator_rank", *channel_totals.columns[2:]
    )


def get_top_channels(videos: DataFrame, limit: int = 10) -> DataFrame:
    """Return each region's top channels with their total likes, given the latest row per video."""
    valid_videos = filter_complete_rows(videos, "channel_title")
    return rank_channels(valid_videos, limit, total("likes").alias("total_likes"))


def view_concentration(statistics: DataFrame) -> DataFrame:
    """Compute each region's top-ten view share, channels needed for half the views, and Gini index.

    Channels with equal totals are interchangeable, so all three metrics are sums over a histogram
    of totals. This avoids sorting a region's channels in a single task.
    """
    videos = peak_views_by_channel(statistics.filter(F.col("views") > 0))
    channel_totals = videos.groupBy("region", "channel_title").agg(
        F.sum("views").alias("each")
    )
    histogram = channel_totals.groupBy("region", "each").agg(
        F.count("*").alias("channels"), F.sum("each").alias("views")
    )
    cumulative = with_running_totals(
        histogram, ["region"], "each", ["channels", "views"]
    )

    def sum_above(metric: str) -> Column:
        return F.col(f"{metric}_total") - F.col(f"{metric}_below") - F.col(metric)

    def clamp_to_bin(count: Column) -> Column:
        return F.greatest(F.lit(0), F.least("channels", count))

    channel_views = F.col("each")
    views_to_half = F.shiftright(F.col("views_total") + 1, 1) - sum_above("views")
    channels_to_half = F.call_function(
        "div", views_to_half + channel_views - 1, channel_views
    )
    gini_term = F.col("views").cast("decimal(19,0)") * (
        F.col("channels_below") - sum_above("channels")
    )
    channel_count = F.sum("channels")
    total_views = F.sum("views")
    return cumulative.groupBy("region").agg(
        channel_count.alias("channel_count"),
        total_views.alias("total_views"),
        (
            F.sum(channel_views * clamp_to_bin(10 - sum_above("channels")))
            / total_views
        ).alias("top_ten_share"),
        F.sum(clamp_to_bin(channels_to_half)).alias("channels_for_half"),
        (F.sum(gini_term).cast("double") / channel_count / total_views).alias("gini"),
    )


def active_channels(
    statistics: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new channels and rolling distinct channels per region and chart day.

    For each span, a channel enters the count when it first appears or returns at least that many
    days later, and exits that many days after its last appearance. Cumulative entries minus
    cumulative exits gives the exact distinct count.
    """
    channel_days = filter_dated_rows(statistics, "channel_title").select(
        "channel_title", "region", "trending_day"
    )
    channel_window = Window.partitionBy("channel_title", "region").orderBy(
        "trending_day"
    )
    appearances = channel_days.distinct().withColumns(
        {
            "since": F.datediff(
                "trending_day", F.lag("trending_day").over(channel_window)
            ),
            "until": F.datediff(
                F.lead("trending_day").over(channel_window), "trending_day"
            ),
        }
    )

    def count_gaps(gap_column: str, min_days: int) -> Column:
        return F.count_if(F.col(gap_column).isNull() | (F.col(gap_column) >= min_days))

    daily = appearances.groupBy("region", "trending_day").agg(
        *(count_gaps("since", span).alias(f"entries_{span}") for span in spans),
        *(count_gaps("until", span).alias(f"exits_{span}") for span in spans),
        F.count_if(F.col("since").isNull()).alias("new_channels"),
    )

    def running_sum(lag_days: int, column: str) -> Column:
        window = Window.partitionBy("region").orderBy(F.unix_date("trending_day"))
        cumulative = F.sum(column).over(
            window.rangeBetween(Window.unboundedPreceding, -lag_days)
        )
        return F.coalesce(cumulative, F.lit(0))

    active_counts = [
        (running_sum(0, f"entries_{span}") - running_sum(span, f"exits_{span}")).alias(
            f"channels_{span}d"
        )
        for span in spans
    ]
    return daily.select("region", "trending_day", *active_counts, "new_channels")


def top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's top ten channels by views."""
    statistics, categories = read_statistics_and_categories(spark, data_dir)
    videos = get_latest_videos(
        statistics, categories, ["channel_title", "views", "likes"]
    )
    return get_top_channels(videos)


def creator_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the concentration of views across channels in each region."""
    return view_concentration(read_input(spark, data_dir, "raw_statistics"))


def rolling_active_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active channel counts per region over rolling 1-, 7- and 28-day windows."""
    return active_channels(read_input(spark, data_dir, "raw_statistics"))
