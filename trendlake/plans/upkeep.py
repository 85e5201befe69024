"""Maintenance jobs for statistics tables: catalog registration, file compaction and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.catalog import Table, read_table, register_table
from trendlake.functions.dates import utc_date
from trendlake.functions.measures import total
from trendlake.lake import Lake
from trendlake.operators.snapshots import filter_regions
from trendlake.schemas import CLEAN_COLUMNS, CLEAN_STATISTICS_SCHEMA, DEFAULT_REGIONS
from trendlake.sinks.files import compact_table, export_single_files, get_file_inventory
from trendlake.sinks.tables import append_rows
from trendlake.sources.inputs import read_input
from trendlake.storage import checkpoint


def append_daily_loads(statistics: DataFrame, table: Table) -> None:
    """Simulate daily loads by appending one file per partition and UTC arrival date."""
    day = F.unix_date(utc_date("arrived_at"))
    days = sorted(row[0] for row in statistics.select(day).distinct().collect())
    if days:
        # Offset by a hash of the partition columns to distribute a large day across tasks.
        partition_id = F.pmod(
            F.array_position(F.lit(days), day) + F.hash(*table.partition_by), len(days)
        )
        statistics = statistics.repartitionById(len(days), partition_id.cast("int"))
    append_rows(statistics, table)


def _compute_region_totals(spark: SparkSession, table: Table) -> DataFrame:
    agg_exprs = [F.count("*").alias("row_count"), total("views").alias("total_views")]
    return read_table(spark, table).groupBy("region").agg(*agg_exprs)


def register_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partitions directly to storage in two stages, registering the table after each.

    The default regions are written first, then the rest. Returns the region totals at each stage.
    """
    table = Lake.scratch(spark).clean_statistics
    statistics = read_input(spark, data_dir, "raw_statistics").select(*CLEAN_COLUMNS)

    def add_partitions(stage: int, df: DataFrame) -> DataFrame:
        df.write.mode("append").partitionBy("region").parquet(table.location)
        register_table(spark, table, CLEAN_STATISTICS_SCHEMA)
        return _compute_region_totals(spark, table).select(
            F.lit(stage).alias("stage"), "*"
        )

    is_default_region = F.col("region").isin(*DEFAULT_REGIONS)
    initial_totals = checkpoint(add_partitions(1, statistics.filter(is_default_region)))
    return initial_totals.unionByName(
        add_partitions(2, statistics.filter(~is_default_region))
    )


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table of daily loads and compare file counts per region before and after."""
    lake = Lake.scratch(spark)
    source, target = (
        lake.clean_table(name, "region") for name in ("daily_loads", "compacted")
    )
    append_daily_loads(read_input(spark, data_dir, "raw_statistics"), source)
    before_df = compact_table(spark, source, target).toDF(
        "region", "files_before", "bytes_before"
    )
    after_df = (
        get_file_inventory(spark, target)
        .drop("byte_count")
        .toDF("region", "files_after")
    )
    return before_df.join(after_df, "region").join(
        _compute_region_totals(spark, target), "region"
    )


def write_one_file_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one file per default region and return each region's file, row and view counts."""
    table = Lake.scratch(spark).clean_table("statistics_export", "region")
    statistics = filter_regions(
        read_input(spark, data_dir, "raw_statistics"), DEFAULT_REGIONS
    )
    export_single_files(statistics.select(*CLEAN_COLUMNS), table)
    file_counts = get_file_inventory(spark, table).select("region", "file_count")
    return file_counts.join(_compute_region_totals(spark, table), "region")
