"""Common data lake queries: table previews, region filters and category joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import read_table
from trendlake.lake import Lake
from trendlake.operators.categories import (
    join_category_items,
    with_category_name,
    with_regional_category,
)
from trendlake.operators.snapshots import filter_regions
from trendlake.plans.statistics import register_delivered_statistics, run_statistics_job
from trendlake.schemas import CATEGORY_COLUMNS, CLEAN_COLUMNS
from trendlake.sinks.tables import append_rows
from trendlake.sources.inputs import read_input, read_listed_categories


def preview(spark: SparkSession, table_name: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary rows of a registered table without a full scan."""
    return spark.table(table_name).limit(limit)


def get_most_viewed_rows(
    statistics: DataFrame, categories: DataFrame, region: str, limit: int = 10
) -> DataFrame:
    """Return a region's top chart rows by views; the same video may appear for multiple days."""
    enriched = with_category_name(filter_regions(statistics, [region]), categories)
    order_by = [
        F.desc_nulls_last("views"),
        F.asc_nulls_last("title"),
        F.asc_nulls_last("category"),
    ]
    return enriched.select("title", "views", "category").orderBy(*order_by).limit(limit)


def _read_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_statistics").select(*CLEAN_COLUMNS)


def preview_table(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Register the raw statistics table and return up to ``limit`` rows."""
    raw_table = register_delivered_statistics(spark, data_dir, Lake.scratch(spark))
    return preview(spark, raw_table.qualified_name, limit).select(*CLEAN_COLUMNS)


def filter_region_statistics(
    spark: SparkSession, data_dir: str, region: str = "ca"
) -> DataFrame:
    """Return the unmodified raw rows for one region."""
    return filter_regions(_read_statistics(spark, data_dir), [region])


def top_videos_by_views(
    spark: SparkSession, data_dir: str, region: str = "CA"
) -> DataFrame:
    """Return a region's ten most-viewed chart rows with their category names."""
    categories = read_listed_categories(spark, data_dir)
    return get_most_viewed_rows(_read_statistics(spark, data_dir), categories, region)


def join_raw_to_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw row to every matching category item, keeping all columns from both sides."""
    return join_category_items(
        _read_statistics(spark, data_dir), read_listed_categories(spark, data_dir)
    )


def join_region_titles(
    spark: SparkSession, data_dir: str, region: str = "ca"
) -> DataFrame:
    """Return one region's video titles joined to every matching category title."""
    joined = filter_regions(join_raw_to_categories(spark, data_dir), [region])
    return joined.select("title", "category_id", "snippet_title")


def join_clean_to_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the clean zone, then join its two catalog tables, keeping every match."""
    lake = Lake.scratch(spark)
    raw_table = register_delivered_statistics(spark, data_dir, lake)
    run_statistics_job(spark, raw_table, lake.clean_statistics)
    categories = read_listed_categories(spark, data_dir).select(*CATEGORY_COLUMNS)
    append_rows(categories, lake.clean_categories)
    statistics = read_table(spark, lake.clean_statistics)
    return join_category_items(statistics, read_table(spark, lake.clean_categories))


def enrich_with_regional_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw row with its region's category name, falling back to another region's."""
    columns = ("region", "video_id", "trending_date", "category_id", "views")
    statistics = _read_statistics(spark, data_dir).select(*columns)
    return with_regional_category(statistics, read_listed_categories(spark, data_dir))
