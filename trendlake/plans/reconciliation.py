"""Reconcile row counts across the raw, clean and analytics zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import read_table
from trendlake.functions.measures import total
from trendlake.lake import Lake
from trendlake.operators.categories import build_category_lookup
from trendlake.operators.snapshots import filter_regions
from trendlake.plans.analytics import run_analytics_job
from trendlake.plans.statistics import register_delivered_statistics, run_statistics_job
from trendlake.schemas import DEFAULT_REGIONS
from trendlake.sources.inputs import read_listed_categories


def reconcile_row_counts(
    raw_df: DataFrame,
    clean_df: DataFrame,
    analytics_df: DataFrame,
    categories: DataFrame,
    regions: Sequence[str] = DEFAULT_REGIONS,
) -> DataFrame:
    """Count the rows in each zone, and those the category join is expected to drop, per region.

    ``unexplained_rows`` is positive if a job lost or duplicated rows, or has not run since the last
    delivery. Zones are compared per category so that missing rows in one category do not offset
    extra rows in another.
    """

    def count_rows(df: DataFrame, count_column: str) -> DataFrame:
        grouped = filter_regions(df, regions).groupBy("region", "category_id")
        return grouped.agg(F.count("*").alias(count_column))

    count_columns = ("raw_rows", "clean_rows", "analytics_rows")
    lookup_df = build_category_lookup(categories).select(
        "category_id", F.lit(True).alias("listed")
    )
    category_counts = (
        count_rows(raw_df, "raw_rows")
        .unionByName(count_rows(clean_df, "clean_rows"), allowMissingColumns=True)
        .unionByName(
            count_rows(analytics_df, "analytics_rows"), allowMissingColumns=True
        )
        .groupBy("region", "category_id")
        .agg(*(total(name).alias(name) for name in count_columns))
        .join(lookup_df, "category_id", "left")
    )
    raw_rows, clean_rows, analytics_rows = map(F.col, count_columns)
    has_category = F.col("category_id").isNotNull()
    is_listed = F.col("listed").isNotNull()
    expected_rows = F.when(is_listed, clean_rows).otherwise(0)
    return category_counts.groupBy("region").agg(
        *(total(name).alias(name) for name in count_columns),
        total(F.when(~has_category, clean_rows)).alias("null_category_rows"),
        total(F.when(has_category & ~is_listed, clean_rows)).alias(
            "unlisted_category_rows"
        ),
        total(
            F.abs(raw_rows - clean_rows) + F.abs(expected_rows - analytics_rows)
        ).alias("unexplained_rows"),
    )


def reconcile_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean and analytics zones, then reconcile their row counts with the raw table."""
    lake = Lake.scratch(spark)
    categories = read_listed_categories(spark, data_dir)
    raw_table = register_delivered_statistics(spark, data_dir, lake)
    run_statistics_job(spark, raw_table, lake.clean_statistics)
    clean_df = read_table(spark, lake.clean_statistics)
    run_analytics_job(clean_df, categories, lake.analytics)
    analytics_df = read_table(spark, lake.analytics)
    return reconcile_row_counts(
        read_table(spark, raw_table), clean_df, analytics_df, categories
    )
