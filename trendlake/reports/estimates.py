"""Approximate aggregations using fixed-size sketches, which merge without shuffling raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import read_table
from trendlake.functions.dates import week_start
from trendlake.functions.tags import parse_tags
from trendlake.lake import Lake
from trendlake.operators.snapshots import filter_complete_rows, filter_dated_rows
from trendlake.operators.tuning import broadcast_if_small, spread
from trendlake.sinks.tables import replace_table
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Appended to each row's tags to count total rows; safe because real tags are never empty.
_ANY_ROW_SENTINEL = ""


def weekly_reach_sketches(statistics: DataFrame) -> DataFrame:
    """Compute ``row_count`` and HyperLogLog sketches of videos and channels per region and week."""

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), _REGISTER_BITS
        )

    weekly = filter_dated_rows(statistics).groupBy(
        "region", week_start("trending_day").alias("week_start")
    )
    return weekly.agg(
        F.count("*").alias("row_count"),
        build_sketch("video_id").alias("video_sketch"),
        build_sketch("channel_title").alias("channel_sketch"),
    )


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels over a cube of region and week; null means all values.

    A region and week may have several sketches, so sketches of late-arriving rows can be appended.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(
            f"{name}_estimate"
        )
        for name in ("video", "channel")
    ]
    cube = sketches.cube("region", "week_start")
    return cube.agg(F.sum("row_count").alias("row_count"), *estimates)


def view_quantiles(
    statistics: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate view percentiles per region and category, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    grouped = filter_complete_rows(statistics, "category_id", "views").groupBy(
        "region", "category_id"
    )
    aggregated = grouped.agg(
        F.count("*").alias("row_count"),
        F.percentile_approx("views", fractions, _QUANTILE_ACCURACY).alias("estimates"),
    )
    percentile_pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates"))
    exploded = aggregated.select(
        "*", percentile_pairs.alias("percentile", "views_estimate")
    )
    return exploded.select(
        "region", "category_id", "percentile", "row_count", "views_estimate"
    )


def heavy_tags(statistics: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the tags that appear in at least ``min_share`` of a region's rows.

    Counts are exact. Tags are aggregated map-side before the shuffle, so a sketch would offer
    little benefit.
    """
    tags_with_sentinel = F.array_append(
        F.coalesce(parse_tags(), F.array()), _ANY_ROW_SENTINEL
    )
    rows = spread(statistics.select("region", "tags"))
    tags = rows.select("region", F.explode(tags_with_sentinel).alias("tag"))
    tag_counts = checkpoint(
        tags.groupBy("region", "tag").agg(F.count("*").alias("row_estimate"))
    )
    is_sentinel = F.col("tag") == _ANY_ROW_SENTINEL
    region_counts = broadcast_if_small(
        tag_counts.filter(is_sentinel).drop("tag").toDF("region", "region_rows")
    )
    is_frequent = F.col("row_estimate") / F.col("region_rows") >= min_share
    frequent_tags = tag_counts.join(region_counts, "region").filter(
        is_frequent & ~is_sentinel
    )
    return frequent_tags.select("region", "tag", "region_rows", "row_estimate")


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly sketches to a table and estimate distinct videos and channels from it."""
    table = Lake.scratch(spark).analytics_table("weekly_reach_sketches")
    replace_table(
        weekly_reach_sketches(read_input(spark, data_dir, "raw_statistics")), table
    )
    return merge_reach_sketches(read_table(spark, table))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate view percentiles per region and category."""
    return view_quantiles(read_input(spark, data_dir, "raw_statistics"))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tags that appear in at least 2% of each region's chart rows."""
    return heavy_tags(read_input(spark, data_dir, "raw_statistics"))
