"""The analytics table: clean statistics with category names, partitioned by region and category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import Table, read_table
from trendlake.functions.measures import total
from trendlake.lake import Lake
from trendlake.operators.categories import get_distinct_titles, with_category_name
from trendlake.operators.snapshots import filter_regions
from trendlake.schemas import ANALYTICS_COLUMNS, CLEAN_COLUMNS, DEFAULT_REGIONS
from trendlake.sinks.tables import clustered, replace_top_level_partition, replace_table
from trendlake.sources.inputs import read_input, read_listed_categories
from trendlake.storage import checkpoint


def analytics_rows(statistics: DataFrame, categories: DataFrame) -> DataFrame:
    """Join statistics to category names, returning each row with a listed category once."""
    return with_category_name(
        statistics.select(*CLEAN_COLUMNS), categories, "snippet_title"
    )


def run_analytics_job(
    statistics: DataFrame, categories: DataFrame, table: Table
) -> None:
    """Rebuild the whole analytics table."""
    enriched = analytics_rows(statistics, get_distinct_titles(categories))
    replace_table(clustered(enriched, table), table)


def refresh_regions(
    resent_statistics: DataFrame,
    categories: DataFrame,
    table: Table,
    regions: Sequence[str] = DEFAULT_REGIONS,
) -> list[str]:
    """Rebuild the ``regions`` that appear in the re-export, and return their names.

    Category partitions that no longer have rows are dropped from storage and from the catalog.
    """
    resent_regions = (
        filter_regions(resent_statistics, regions).select("region").distinct()
    )
    refreshed_regions = sorted(row.region for row in resent_regions.collect())
    titles = get_distinct_titles(categories)
    for region in refreshed_regions:
        enriched = analytics_rows(filter_regions(resent_statistics, [region]), titles)
        replace_top_level_partition(clustered(enriched, table), table, region)
    return refreshed_regions


def _build_default_table(spark: SparkSession, data_dir: str) -> Table:
    table = Lake.scratch(spark).analytics
    statistics = filter_regions(
        read_input(spark, data_dir, "raw_statistics"), DEFAULT_REGIONS
    )
    run_analytics_job(statistics, read_listed_categories(spark, data_dir), table)
    return table


def build_analytics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics table for the default regions and return it."""
    return read_table(spark, _build_default_table(spark, data_dir)).select(
        *ANALYTICS_COLUMNS
    )


def refresh_analytics_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics table, refresh it from the re-export and report changes per partition."""
    table = _build_default_table(spark, data_dir)
    partition_cols = list(table.partition_by)
    before = (
        read_table(spark, table)
        .groupBy(partition_cols)
        .agg(F.count("*").alias("rows_before"))
    )
    before = checkpoint(before)

    resent_statistics = read_input(spark, data_dir, "resent_statistics")
    refreshed_regions = refresh_regions(
        resent_statistics, read_listed_categories(spark, data_dir), table
    )
    measures = [F.count("*").alias("rows_after"), total("views").alias("views_after")]
    after = read_table(spark, table).groupBy(partition_cols).agg(*measures)

    outcome = (
        F.when(~F.col("region").isin(refreshed_regions), "untouched")
        .when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .otherwise("replaced")
    )
    count_cols = ["rows_before", "rows_after", "views_after"]
    comparison = before.join(after, partition_cols, "full").fillna(0, count_cols)
    return comparison.select(*partition_cols, outcome.alias("outcome"), *count_cols)
