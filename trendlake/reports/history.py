"""Category name history, derived from successive uploads."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.ranking import get_max_rows_by_key
from trendlake.operators.temporal import as_of_join, build_version_history
from trendlake.sources.documents import extract_title_observations
from trendlake.sources.inputs import read_input

_CATEGORY_KEY = ("country", "category_id")


def _get_effective_titles(objects: DataFrame) -> DataFrame:
    """Deduplicate titles by country, category and upload time, keeping the last in sort order."""
    order_by = ("object_key", "item_no", "title")
    return get_max_rows_by_key(
        extract_title_observations(objects),
        ("modified_at", *_CATEGORY_KEY),
        order_by,
        ["title"],
    )


def build_title_versions(objects: DataFrame) -> DataFrame:
    """Build the name history per country and category, with validity intervals (SCD Type 2)."""
    return build_version_history(
        _get_effective_titles(objects), _CATEGORY_KEY, "modified_at", "title"
    )


def with_category_at_arrival(statistics: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the region's ``category`` name as of each row's arrival time."""
    column_mapping = {
        "country": "region",
        "modified_at": "named_at",
        "title": "category",
    }
    titles = _get_effective_titles(objects).withColumnsRenamed(column_mapping)
    joined = as_of_join(
        statistics, titles, ("region", "category_id"), "arrived_at", "named_at"
    )
    return joined.select(*statistics.columns, "category", "named_at")


def category_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each country's category names."""
    return build_title_versions(read_input(spark, data_dir, "category_objects"))


def enrich_with_category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw row with the category name in effect when it arrived."""
    columns = ("region", "video_id", "trending_date", "category_id", "arrived_at")
    statistics = read_input(spark, data_dir, "raw_statistics").select(*columns)
    return with_category_at_arrival(
        statistics, read_input(spark, data_dir, "category_objects")
    )
