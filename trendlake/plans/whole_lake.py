"""Run the end-to-end lake pipeline, from a download folder to the analytics table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trendlake.catalog import read_table, register_table
from trendlake.lake import Lake
from trendlake.operators.snapshots import filter_regions
from trendlake.plans.analytics import run_analytics_job
from trendlake.plans.landing import land_files
from trendlake.plans.raw_table import refresh_raw_table, register_raw_table
from trendlake.schemas import (
    ANALYTICS_SCHEMA,
    ANALYTICS_COLUMNS,
    CATEGORY_COLUMNS,
    CATEGORY_DOCUMENT_SCHEMA,
    CLEAN_CATEGORIES_SCHEMA,
    CLEAN_STATISTICS_SCHEMA,
    DEFAULT_REGIONS,
)
from trendlake.sinks.tables import replace_partitions, replace_table
from trendlake.sources.documents import (
    extract_category_rows,
    read_documents,
    validate_documents,
)
from trendlake.sources.inputs import read_input

_DOCUMENT_OPTIONS = {
    "multiLine": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
}


def register_lake(spark: SparkSession, lake: Lake) -> None:
    """Register the lake's three databases, five tables and all partitions in the catalog."""
    register_raw_table(spark, lake.raw_statistics)
    register_table(
        spark, lake.raw_categories, CATEGORY_DOCUMENT_SCHEMA, "json", _DOCUMENT_OPTIONS
    )
    register_table(spark, lake.clean_statistics, CLEAN_STATISTICS_SCHEMA)
    register_table(spark, lake.clean_categories, CLEAN_CATEGORIES_SCHEMA)
    register_table(spark, lake.analytics, ANALYTICS_SCHEMA)


def run_lake_build(
    files: DataFrame, lake: Lake, regions: Sequence[str] = DEFAULT_REGIONS
) -> None:
    """Land ``files``, then rebuild the clean and analytics tables from the entire raw zone.

    Every step overwrites its output, so the build is idempotent and safe to rerun if interrupted.
    """
    spark = files.sparkSession
    land_files(files, lake.raw_zone)
    register_lake(spark, lake)
    refresh_raw_table(spark, lake.raw_statistics)

    documents = validate_documents(read_documents(spark, lake.raw_zone))
    replace_table(
        extract_category_rows(documents).select(*CATEGORY_COLUMNS),
        lake.clean_categories,
    )
    filtered_df = filter_regions(read_table(spark, lake.raw_statistics), regions)
    replace_partitions(filtered_df, lake.clean_statistics)

    statistics = read_table(spark, lake.clean_statistics)
    run_analytics_job(
        statistics, read_table(spark, lake.clean_categories), lake.analytics
    )


def build_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from the downloads and return its analytics table."""
    lake = Lake.scratch(spark)
    run_lake_build(read_input(spark, data_dir, "download_files"), lake)
    return read_table(spark, lake.analytics).select(*ANALYTICS_COLUMNS)
