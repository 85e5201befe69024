"""Convert raw chart statistics to typed Parquet, partitioned by region."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trendlake.catalog import Table, declare_table, read_table
from trendlake.lake import Lake
from trendlake.plans.landing import land_files, land_json_lines
from trendlake.schemas import DEFAULT_REGIONS, DELIVERED_STATISTICS_SCHEMA
from trendlake.session import named_job
from trendlake.sinks.tables import write_batch
from trendlake.sources.downloads import extract_csv_region
from trendlake.sources.inputs import input_path, read_input
from trendlake.sources.raw_statistics import read_raw_statistics


def run_statistics_job(
    spark: SparkSession,
    raw: Table,
    clean: Table,
    regions: Sequence[str] = DEFAULT_REGIONS,
    *,
    job_name: str = "clean-statistics",
    raw_format: str = "csv",
    mode: str = "overwrite_partitions",
) -> None:
    """Clean the statistics for ``regions`` and register the output table.

    ``raw`` is read from the catalog if registered, and otherwise as ``raw_format`` files at its
    location. By default the processed region partitions are overwritten, so reruns are idempotent.
    There is no shuffle: each task writes the rows it reads, regardless of skew across regions.
    """
    with named_job(spark, job_name):
        df = read_raw_statistics(
            spark, raw.qualified_name, raw.location, regions, raw_format
        )
        write_batch(df, clean, mode)


def register_delivered_statistics(
    spark: SparkSession, data_dir: str, lake: Lake
) -> Table:
    """Register ``raw_statistics`` from ``data_dir`` in place as the lake's raw table."""
    location = input_path(data_dir, "raw_statistics")
    raw_table = replace(lake.raw_statistics, location=location, partition_by=())
    declare_table(spark, raw_table, DELIVERED_STATISTICS_SCHEMA)
    return raw_table


def clean_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job on a registered raw table and return the clean table."""
    lake = Lake.scratch(spark)
    raw_table = register_delivered_statistics(spark, data_dir, lake)
    run_statistics_job(spark, raw_table, lake.clean_statistics)
    return read_table(spark, lake.clean_statistics)


def clean_statistics_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job on landed CSV files not registered in the catalog."""
    lake = Lake.scratch(spark)
    files = read_input(spark, data_dir, "download_files")
    land_files(files.filter(extract_csv_region().isin(*DEFAULT_REGIONS)), lake.raw_zone)
    run_statistics_job(spark, lake.raw_statistics, lake.clean_statistics)
    return read_table(spark, lake.clean_statistics)


def clean_statistics_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job on landed JSON Lines files not registered in the catalog."""
    lake = Lake.scratch(spark)
    lines = read_input(spark, data_dir, "statistics_json_lines")
    land_json_lines(lines, lake.raw_statistics.location)
    run_statistics_job(
        spark, lake.raw_statistics, lake.clean_statistics, raw_format="json"
    )
    return read_table(spark, lake.clean_statistics)
