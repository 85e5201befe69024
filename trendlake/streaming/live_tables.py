"""Summary tables maintained incrementally by streaming aggregations.

State is held in Spark's built-in aggregations, which partially aggregate before the shuffle. Only
updated keys are written, with full values rather than deltas, so batch writes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.catalog import Table, declare_table, read_table
from trendlake.functions.dates import format_month
from trendlake.functions.measures import sum_engagement_metrics, like_ratio
from trendlake.lake import Lake
from trendlake.operators.snapshots import (
    VIDEO_KEY,
    filter_dated_rows,
    days_trending,
    get_latest_rows,
)
from trendlake.reports.creators import (
    CHANNEL_VIDEO_KEY,
    compute_channel_totals,
    peak_views_by_channel,
    rank_channels,
    rank_channel_totals,
)
from trendlake.schemas import METRIC_COLUMNS
from trendlake.sinks.merge import (
    COHORT_COLUMN,
    first_seen_period,
    with_batch_period,
    upsert,
    with_cohort,
    filter_to_batch_partitions,
)
from trendlake.sinks.tables import replace_partitions
from trendlake.sources.inputs import stream_input
from trendlake.storage import checkpoint
from trendlake.streaming.runs import StreamRun

NUM_BUCKETS = 16

_CHANNEL_KEY = ["region", "channel_title"]
_ENGAGEMENT_KEY = ("region", "trending_day", "category_id")
_DAY_COLUMNS = ("first_day", "last_day", "days_trending")
_STATE_COLUMNS = ("region", "video_id", *_DAY_COLUMNS, *METRIC_COLUMNS, "peak_views")


def start_daily_engagement(
    statistics: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert totals per region, day and category into a table partitioned by ``chart_month``."""
    totals = (
        filter_dated_rows(statistics, "category_id")
        .groupBy(*_ENGAGEMENT_KEY)
        .agg(F.count("*").alias("row_count"), *sum_engagement_metrics())
        .withColumn("like_ratio", like_ratio())
        .withColumn("chart_month", format_month(F.col("trending_day")))
    )
    declare_table(statistics.sparkSession, table, totals.schema)
    return run.for_each_batch(
        totals, lambda updates, _: upsert(updates, table, _ENGAGEMENT_KEY)
    )


def start_video_state(
    statistics: DataFrame, table: Table, run: StreamRun, num_buckets: int = NUM_BUCKETS
) -> StreamingQuery:
    """Upsert the latest metrics per region and video into a table partitioned by ``cohort``.

    ``num_buckets`` is the number of cohorts per week and must not change for an existing table.
    """
    states = get_latest_rows(
        with_batch_period(filter_dated_rows(statistics, "video_id")),
        METRIC_COLUMNS,
        F.min("trending_day").alias("first_day"),
        F.max("trending_day").alias("last_day"),
        days_trending(),
        F.max("views").alias("peak_views"),
        first_seen_period(),
    )
    states = with_cohort(states, VIDEO_KEY, num_buckets).select(
        *_STATE_COLUMNS, COHORT_COLUMN
    )
    declare_table(statistics.sparkSession, table, states.schema)
    return run.for_each_batch(
        states, lambda updates, _: upsert(updates, table, VIDEO_KEY)
    )


def start_creator_ranking(
    statistics: DataFrame,
    peaks: Table,
    ranking: Table,
    run: StreamRun,
    limit: int = 10,
    num_buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Write each region's top channels to ``ranking`` after every micro-batch.

    ``peaks``, partitioned by ``cohort``, stores the peak views per channel and video. ``ranking``
    is partitioned by ``region``. Channels are hashed into ``num_buckets`` buckets, and two auxiliary
    tables next to ``peaks`` store each bucket's channel totals per cohort and its top channels. A
    batch therefore reads only the cohorts and buckets that it updates.
    """
    spark = statistics.sparkSession
    videos = peak_views_by_channel(with_batch_period(statistics), first_seen_period())
    videos = with_cohort(videos, CHANNEL_VIDEO_KEY, num_buckets)
    totals, leaders = (peaks.beside(name, "bucket") for name in ("totals", "leaders"))
    declare_table(spark, peaks, videos.schema)
    declare_table(spark, ranking, rank_channels(read_table(spark, peaks), limit).schema)

    def update_ranking(updates: DataFrame, _: int) -> None:
        session = updates.sparkSession
        updates = checkpoint(updates)
        if updates.isEmpty():
            return
        upsert(updates, peaks, CHANNEL_VIDEO_KEY)

        bucket = F.pmod(F.xxhash64(*_CHANNEL_KEY), num_buckets)
        updated_channels = updates.select(
            *_CHANNEL_KEY, bucket.alias("bucket")
        ).distinct()
        cohort_peaks = filter_to_batch_partitions(
            read_table(session, peaks), updates, COHORT_COLUMN
        )
        cohort_totals = compute_channel_totals(cohort_peaks, by=[COHORT_COLUMN]).join(
            updated_channels, _CHANNEL_KEY
        )
        upsert(cohort_totals, totals, [*_CHANNEL_KEY, COHORT_COLUMN])

        aggregations = [
            F.sum(name).alias(name) for name in ("video_count", "total_views")
        ]
        channels = filter_to_batch_partitions(
            read_table(session, totals), updated_channels, "bucket"
        )
        channels = channels.groupBy(*_CHANNEL_KEY, "bucket").agg(*aggregations)
        replace_partitions(
            rank_channel_totals(channels, limit, ["bucket"]).drop("creator_rank"),
            leaders,
        )
        replace_partitions(
            rank_channel_totals(read_table(session, leaders).drop("bucket"), limit),
            ranking,
        )

    return run.for_each_batch(videos, update_ranking)


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw statistics and return the daily engagement totals."""
    lake = Lake.scratch(spark)
    table = lake.analytics_table("daily_engagement", "chart_month")
    statistics = stream_input(spark, data_dir, "raw_statistics")
    run = StreamRun(lake.progress_folder(table.name))
    start_daily_engagement(statistics, table, run).awaitTermination()
    return read_table(spark, table).drop("chart_month")


def stream_video_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw statistics and return the latest state per region and video."""
    lake = Lake.scratch(spark)
    table = lake.analytics_table("video_state", COHORT_COLUMN)
    statistics = stream_input(spark, data_dir, "raw_statistics")
    run = StreamRun(lake.progress_folder(table.name))
    start_video_state(statistics, table, run).awaitTermination()
    return read_table(spark, table).drop(COHORT_COLUMN)


def stream_top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw statistics and return the top ten channels per region."""
    lake = Lake.scratch(spark)
    peaks = lake.analytics_table("channel_video_peaks", COHORT_COLUMN)
    ranking = lake.analytics_table("creator_ranking", "region")
    statistics = stream_input(spark, data_dir, "raw_statistics")
    run = StreamRun(lake.progress_folder(ranking.name))
    start_creator_ranking(statistics, peaks, ranking, run).awaitTermination()
    columns = ("region", "channel_title", "creator_rank", "video_count", "total_views")
    return read_table(spark, ranking).select(*columns)
