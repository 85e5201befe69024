"""Reports on video performance in the trending charts over time.

Rows are reduced to one per video and day before any per-video window. This limits skew: even a
hot key covering a third of all rows sends at most one row per day to its window partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import parse_publish_date, parse_publish_timestamp
from trendlake.functions.measures import total
from trendlake.operators.ranking import get_top_rows_by_key
from trendlake.operators.running import with_running_totals
from trendlake.operators.snapshots import (
    VIDEO_KEY,
    video_day_window,
    filter_complete_rows,
    compute_daily_peaks,
    filter_dated_rows,
    get_latest_rows,
)
from trendlake.operators.tuning import broadcast_if_small, with_column_computed_once
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint

TRACKED_COLUMNS = (
    "title",
    "channel_title",
    "category_id",
    "tags",
    "video_error_or_removed",
)


def _days_since_last() -> Column:
    return F.datediff("trending_day", F.lag("trending_day").over(video_day_window()))


def gains_between_days(statistics: DataFrame) -> DataFrame:
    """Compute each video's view and like gains since its previous chart day in the region."""
    daily = compute_daily_peaks(
        filter_dated_rows(statistics, "video_id"), "views", "likes"
    )
    gains = daily.select(
        "*",
        _days_since_last().alias("gap_days"),
        (F.col("views") - F.lag("views").over(video_day_window())).alias("view_gain"),
        (F.col("likes") - F.lag("likes").over(video_day_window())).alias("like_gain"),
    )
    return gains.withColumn("views_per_day", F.col("view_gain") / F.col("gap_days"))


def chart_streaks(statistics: DataFrame) -> DataFrame:
    """Find streaks of consecutive chart days per region and video, with the gap before each."""
    daily = compute_daily_peaks(filter_dated_rows(statistics, "video_id"), "views")
    is_streak_start = ~F.col("days_away").eqNullSafe(0)
    streak_days = daily.withColumn("days_away", _days_since_last() - 1).withColumn(
        "streak_no", F.count_if(is_streak_start).over(video_day_window()).cast("int")
    )
    return streak_days.groupBy("region", "video_id", "streak_no").agg(
        F.min("trending_day").alias("first_day"),
        F.max("trending_day").alias("last_day"),
        F.count("*").cast("int").alias("day_count"),
        F.max(F.when(is_streak_start, F.col("days_away"))).alias("days_away"),
        F.max("views").alias("peak_views"),
    )


def survival_on_chart(statistics: DataFrame) -> DataFrame:
    """Estimate the share of chart streaks lasting longer than each ``day_count``, per region.

    Uses the Kaplan-Meier estimator. A streak is included only if the preceding day has a chart, so
    that its start is known. If the following day has no chart, the streak is right-censored.
    """
    streaks = chart_streaks(statistics).groupBy(
        "region", "first_day", "last_day", "day_count"
    )
    intervals = checkpoint(streaks.agg(F.count("*").alias("runs")))
    covered_day = F.explode(F.sequence("first_day", "last_day")).alias("day")
    chart_days = intervals.select("region", covered_day).distinct()
    observable_starts = chart_days.select(
        "region", F.date_add("day", 1).alias("first_day")
    )
    observable_ends = chart_days.select(
        "region", F.date_sub("day", 1).alias("last_day"), "day"
    )
    durations = (
        intervals.join(observable_starts, ["region", "first_day"], "left_semi")
        .join(observable_ends, ["region", "last_day"], "left")
        .groupBy("region", "day_count")
        .agg(
            F.sum("runs").alias("runs"),
            total(F.when(F.col("day").isNotNull(), F.col("runs"))).alias("ended"),
        )
    )
    window = Window.partitionBy("region")
    risk_table = durations.withColumn(
        "at_risk", F.sum("runs").over(window.orderBy(F.desc("day_count")))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        window.orderBy("day_count")
    )
    return risk_table.select(
        "region", "day_count", "at_risk", "ended", survival.alias("survival")
    )


def metadata_edits(statistics: DataFrame) -> DataFrame:
    """Return one row per tracked column that changed since the video's previous chart day."""
    keys = (*VIDEO_KEY, "trending_day")
    daily = get_latest_rows(
        filter_dated_rows(statistics, "video_id"), TRACKED_COLUMNS, keys=keys
    )
    values = F.array(*(F.col(name).cast("string") for name in TRACKED_COLUMNS))
    previous_values = F.lag(values).over(video_day_window())
    paired = daily.select(*keys, previous_values.alias("old"), values.alias("new"))
    unpivoted = F.inline(F.arrays_zip(F.lit(list(TRACKED_COLUMNS)), "old", "new"))
    changes = paired.filter(F.col("old") != F.col("new")).select(
        "region",
        "video_id",
        "trending_day",
        unpivoted.alias("column_name", "old_value", "new_value"),
    )
    return changes.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def chart_leaders(statistics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most-viewed videos per region and day, with their previous-day rank.

    The previous rank may be well outside the top ``limit``. It is computed by counting
    higher-ranked videos, which avoids sorting a full day's chart in a single task.
    """
    daily = checkpoint(
        compute_daily_peaks(filter_dated_rows(statistics, "video_id", "views"), "views")
    )
    chart_keys = ["region", "trending_day"]
    top_videos = get_top_rows_by_key(
        daily, chart_keys, [F.desc("views"), "video_id"], limit, "chart_rank"
    )
    previous_day = daily.withColumn("trending_day", F.date_add("trending_day", 1))
    previous_views = previous_day.withColumnRenamed("views", "old_views")
    top_videos = broadcast_if_small(
        top_videos.join(previous_views, [*chart_keys, "video_id"], "left")
    )

    candidates = previous_day.withColumnsRenamed(
        {"video_id": "rival", "views": "rival_views"}
    )
    ranks_at_or_above = (F.col("rival_views") > F.col("old_views")) | (
        (F.col("rival_views") == F.col("old_views"))
        & (F.col("rival") <= F.col("video_id"))
    )
    grouped = (
        candidates.join(top_videos, chart_keys)
        .filter(ranks_at_or_above)
        .groupBy(*chart_keys, "video_id")
    )
    previous_ranks = grouped.agg(F.count("*").cast("int").alias("previous_rank"))
    return top_videos.join(previous_ranks, [*chart_keys, "video_id"], "left").select(
        *chart_keys,
        *("video_id", "chart_rank", "views", "previous_rank"),
        (F.col("previous_rank") - F.col("chart_rank")).alias("places_gained"),
    )


def waits_before_trending(statistics: DataFrame) -> DataFrame:
    """Summarize days from publication to trending per region and category, with exact quantiles."""
    keys = ["region", "category_id"]
    rows = with_column_computed_once(statistics, "published", parse_publish_date())
    rows = filter_dated_rows(rows, "video_id", "category_id", "published")
    lag_days = F.col("wait")
    video_count = F.col("videos")
    lags = rows.groupBy(*keys, "video_id").agg(
        F.datediff(F.min("trending_day"), F.min("published")).alias("wait")
    )
    # Compute quantiles from a histogram, which has at most one row per group and lag in days.
    histogram = (
        lags.filter(lag_days >= 0)
        .groupBy(*keys, lag_days)
        .agg(F.count("*").alias("videos"))
    )
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(video_count).over(window.orderBy(lag_days)),
            "all": F.sum(video_count).over(window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, lag_days))

    return cumulative.groupBy(*keys).agg(
        F.sum(video_count).alias("video_count"),
        F.sum(F.when(lag_days == 0, video_count).otherwise(0)).alias("same_day_count"),
        (F.sum(lag_days * video_count) / F.sum(video_count)).alias("mean_days"),
        quantile(50).alias("median_days"),
        quantile(90).alias("p90_days"),
    )


def views_by_publish_slot(statistics: DataFrame) -> DataFrame:
    """Compute mean and exact median peak views by region and UTC publish weekday and hour."""
    rows = with_column_computed_once(statistics, "published", parse_publish_timestamp())
    videos = filter_complete_rows(rows, "video_id", "views", "published").groupBy(
        *VIDEO_KEY
    )
    videos = videos.agg(
        F.min("published").alias("published"), F.max("views").alias("views")
    )
    slot_keys = ["region", "publish_weekday", "publish_hour"]
    video_slots = videos.withColumns(
        {
            "publish_weekday": F.weekday("published") + 1,
            "publish_hour": F.hour("published"),
        }
    )
    histogram = video_slots.groupBy(*slot_keys, "views").agg(
        F.count("*").alias("videos")
    )
    cumulative = with_running_totals(histogram, slot_keys, "views", ["videos"])

    # The median averages the one or two values with at most half of the videos on either side.
    count_below = F.col("videos_below")
    total_count = F.col("videos_total")
    is_median = (2 * count_below <= total_count) & (
        2 * (count_below + F.col("videos")) >= total_count
    )
    total_views = F.sum(F.col("views").cast("decimal(19,0)") * F.col("videos")).cast(
        "double"
    )
    return cumulative.groupBy(*slot_keys).agg(
        F.sum("videos").alias("video_count"),
        (total_views / F.sum("videos")).alias("mean_views"),
        F.avg(F.when(is_median, F.col("views"))).alias("median_views"),
    )


def shared_videos_between_regions(statistics: DataFrame) -> DataFrame:
    """Count the videos shared by each pair of regions, and how many trended first in each.

    Videos with the same propagation pattern (regions and day offsets) are pre-aggregated before
    regions are paired. A pattern has one entry per region, regardless of its videos' row counts.
    """
    first_seen = filter_dated_rows(statistics, "video_id").groupBy(*VIDEO_KEY)
    first_seen = first_seen.agg(F.unix_date(F.min("trending_day")).alias("day"))
    by_video = first_seen.groupBy("video_id").agg(
        F.sort_array(F.collect_list(F.struct("region", "day"))).alias("entries"),
        F.min("day").alias("start"),
    )
    start_day = F.col("start")
    pattern = F.transform(
        "entries", lambda entry: entry.withField("day", entry.day - start_day)
    )
    patterns = by_video.groupBy(pattern.alias("entries")).agg(
        F.count("*").alias("videos")
    )
    exploded = checkpoint(patterns).withColumn("a", F.explode("entries"))
    is_ordered_pair = F.col("a.region") < F.col("b.region")
    pairs = exploded.withColumn("b", F.explode("entries")).filter(is_ordered_pair)

    lag_days = F.col("b.day") - F.col("a.day")
    video_count = F.col("videos")
    lag_conditions = {
        "a_first": lag_days > 0,
        "b_first": lag_days < 0,
        "same_day": lag_days == 0,
    }
    overlap = pairs.groupBy(
        *(F.col(f"{side}.region").alias(f"region_{side}") for side in "ab")
    ).agg(
        F.sum(video_count).alias("shared_videos"),
        *(
            F.sum(F.when(cond, video_count).otherwise(0)).alias(name)
            for name, cond in lag_conditions.items()
        ),
        (F.sum(lag_days * video_count) / F.sum(video_count)).alias("mean_lag_days"),
    )
    region_counts = exploded.groupBy("a.region").agg(F.sum(video_count))
    for side in "ab":
        overlap = overlap.join(
            region_counts.toDF(f"region_{side}", f"videos_{side}"), f"region_{side}"
        )
    union_size = F.col("videos_a") + F.col("videos_b") - F.col("shared_videos")
    jaccard = (F.col("shared_videos") / union_size).alias("jaccard")
    return overlap.select(
        "region_a",
        "region_b",
        "shared_videos",
        jaccard,
        *lag_conditions,
        "mean_lag_days",
    )


def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the views and likes each video gained between its chart days."""
    return gains_between_days(read_input(spark, data_dir, "raw_statistics"))


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each video's streaks of consecutive chart days, including re-entries."""
    return chart_streaks(read_input(spark, data_dir, "raw_statistics"))


def chart_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long videos stay on each region's chart, to inform ad booking duration."""
    return survival_on_chart(read_input(spark, data_dir, "raw_statistics"))


def video_metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metadata changes and removals of videos while they were trending."""
    return metadata_edits(read_input(spark, data_dir, "raw_statistics"))


def daily_chart_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's daily top ten videos with their day-over-day rank change."""
    return chart_leaders(read_input(spark, data_dir, "raw_statistics"))


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of days from publication to first chart appearance."""
    return waits_before_trending(read_input(spark, data_dir, "raw_statistics"))


def publish_slot_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak video views by publish weekday and hour."""
    return views_by_publish_slot(read_input(spark, data_dir, "raw_statistics"))


def region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trending video overlap between regions and where shared videos trend first."""
    return shared_videos_between_regions(read_input(spark, data_dir, "raw_statistics"))
