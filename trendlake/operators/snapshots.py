"""Filtering and deduplication of video snapshots.

Chart metrics are cumulative, so summing a video's daily rows would overcount its views.
Reports first deduplicate to one row per video, or to one per video and day.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendlake.functions.dates import parse_trending_date
from trendlake.operators.ranking import get_max_rows_by_key
from trendlake.operators.tuning import with_column_computed_once
from trendlake.schemas import METRIC_COLUMNS, DELIVERED_STATISTICS_SCHEMA

# The ID comes first, because Spark sorts by a prefix of the first key and region has low cardinality.
VIDEO_KEY = ("video_id", "region")
ENTRY_KEY = (*VIDEO_KEY, "trending_date")


def filter_regions(statistics: DataFrame, regions: Iterable[str]) -> DataFrame:
    """Filter to the given regions. Arguments are case-insensitive; stored regions are lowercase."""
    return statistics.filter(
        F.col("region").isin([region.lower() for region in regions])
    )


def with_trending_day(statistics: DataFrame) -> DataFrame:
    """Add ``trending_day``, which is null where ``trending_date`` is not a valid chart date."""
    return statistics.withColumn("trending_day", parse_trending_date())


def filter_complete_rows(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``, using filters that can be pushed down."""
    for name in required_cols:
        df = df.filter(F.col(name).isNotNull())
    return df


def filter_dated_rows(statistics: DataFrame, *required_cols: str) -> DataFrame:
    """Return rows with a valid ``trending_day`` and no nulls in ``required_cols``."""
    df = with_column_computed_once(
        filter_complete_rows(statistics, *required_cols),
        "trending_day",
        parse_trending_date(),
    )
    return filter_complete_rows(df, "trending_day")


def _get_ordering_columns(primary_col: str, keys: Sequence[str]) -> list[str]:
    """Return ``primary_col``, the metrics, then the rest in schema order, excluding ``keys``."""
    order_cols = dict.fromkeys(
        [primary_col, *METRIC_COLUMNS, *DELIVERED_STATISTICS_SCHEMA.names]
    )
    return [name for name in order_cols if name not in keys]


def get_latest_rows(
    df: DataFrame,
    value_cols: Sequence[str],
    *aggregates: Column,
    keys: Sequence[str] = VIDEO_KEY
) -> DataFrame:
    """Return the row with the latest ``trending_day`` per key, breaking ties by highest metrics."""
    return get_max_rows_by_key(
        df, keys, _get_ordering_columns("trending_day", keys), value_cols, *aggregates
    )


def newest_deliveries(
    statistics: DataFrame, keys: Sequence[str] = ENTRY_KEY
) -> DataFrame:
    """Deduplicate by region, video and chart date, keeping the latest arrival.

    Rows with a null in any of these columns are dropped. ``keys`` may reorder the three columns
    and add columns derived from them.
    """
    value_cols = [
        name for name in DELIVERED_STATISTICS_SCHEMA.names if name not in ENTRY_KEY
    ]
    order_cols = _get_ordering_columns("arrived_at", ENTRY_KEY)
    latest = get_max_rows_by_key(
        filter_complete_rows(statistics, *ENTRY_KEY), keys, order_cols, value_cols
    )
    return latest.select(*DELIVERED_STATISTICS_SCHEMA.names)


def days_trending() -> Column:
    """Count distinct chart days. Aggregation state is bounded by the number of calendar days."""
    return F.size(F.collect_set("trending_day")).cast("bigint").alias("days_trending")


def compute_daily_peaks(df: DataFrame, *metric_cols: str) -> DataFrame:
    """Return the maximum of each metric per region, video and ``trending_day``."""
    peaks = [F.max(name).alias(name) for name in metric_cols]
    return df.groupBy("region", "video_id", "trending_day").agg(*peaks)


def video_day_window() -> WindowSpec:
    """Return a window per video and region, ordered by day. Assumes one row per day."""
    return Window.partitionBy(*VIDEO_KEY).orderBy("trending_day")
